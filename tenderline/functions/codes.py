"""Lookup tables for states, money configs, threads, cards and examination statuses."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tenderline.functions.columns import holds, is_in, translate
from tenderline.functions.text import normalize_text, folded

MAX_CODES = 10_000


@dataclass(frozen=True)
class CodeList:
    """The `entries` of one lookup table, with expressions over the `column` that holds their codes.

    Names are resolved to codes while the query plan is built. Large tables can then use an integer
    predicate that is pushed down to the Parquet scan, instead of a join to the lookup table.
    """

    entries: tuple[Row, ...]
    column: str

    @property
    def codes(self) -> list[int]:
        """The codes in this list."""
        return [entry.code for entry in self.entries]

    def where(self, predicate: Callable[[Row], bool]) -> "CodeList":
        """Return the entries that satisfy `predicate`."""
        return CodeList(tuple(filter(predicate, self.entries)), self.column)

    def live(self) -> "CodeList":
        """Filter out soft-deleted entries and those with a null `is_deleted` flag."""
        return self.where(lambda entry: entry.is_deleted is False)

    def named(self, *names: str) -> "CodeList":
        """Return the entries that match any of `names`. Several codes may share a name."""
        included_names = set(map(folded, names))
        return self.where(lambda entry: entry.folded_name in included_names)

    def not_named(self, *names: str) -> "CodeList":
        """Return the entries whose name is non-null and not in `names`."""
        excluded_names = {None, *map(folded, names)}
        return self.where(lambda entry: entry.folded_name not in excluded_names)

    def contains(self, code: Column | None = None) -> Column:
        """Check whether `code` (by default, the row's code) is in this list."""
        return is_in(self.column if code is None else code, self.codes)

    def name(self) -> Column:
        """Look up the stored name for a row's code; null if the code is not in this list."""
        return self._attribute("sys_name", "string")

    def folded_name(self) -> Column:
        """Look up the normalized name for a row's code, so that codes sharing a name group together."""
        return self._attribute("folded_name", "string")

    def number(self, attribute: str, code: Column | None = None) -> Column:
        """Look up an integer `attribute` for `code` (by default, the row's code)."""
        return self._attribute(attribute, "int", code)

    def _attribute(
        self, attribute: str, data_type: str, code: Column | None = None
    ) -> Column:
        value_by_code = {entry.code: entry[attribute] for entry in self.entries}
        return translate(
            F.col(self.column) if code is None else code, value_by_code, data_type
        )


@dataclass(frozen=True)
class CodeBook:
    """The five lookup tables stored in `code_list`."""

    states: CodeList
    configs: CodeList
    threads: CodeList
    cards: CodeList
    examination_statuses: CodeList

    @classmethod
    def read(cls, code_list_df: DataFrame) -> "CodeBook":
        """Collect the lookup tables to the driver, raising `ValueError` if they exceed `MAX_CODES` rows."""
        normalized_cols = {
            "folded_list": normalize_text("list_name"),
            "folded_name": normalize_text("sys_name"),
        }
        entries = code_list_df.withColumns(normalized_cols).take(MAX_CODES + 1)
        if len(entries) > MAX_CODES:
            raise ValueError(f"code_list has more than {MAX_CODES} entries")
        entries.sort(key=lambda entry: entry.code)

        def build_code_list(list_name: str, column: str) -> CodeList:
            return CodeList(
                tuple(entry for entry in entries if entry.folded_list == list_name),
                column,
            )

        return cls(
            states=build_code_list("state", "state_code"),
            configs=build_code_list("config", "config_code"),
            threads=build_code_list("thread", "thread_code"),
            cards=build_code_list("card", "card_id"),
            examination_statuses=build_code_list("exam_status", "status_code"),
        )

    def is_state(self, *names: str) -> Column:
        """Check whether a row's `state_code` maps to one of `names`."""
        return self.states.named(*names).contains()

    def has_state(self) -> Column:
        """Check whether a row's `state_code` maps to a state with a non-null name. Never null."""
        return holds(
            self.states.where(lambda state: state.sys_name is not None).contains()
        )

    def is_thread(self, *names: str) -> Column:
        """Check whether a row's `thread_code` maps to one of `names`."""
        return self.threads.named(*names).contains()
