"""Cut large tables down to the keys that a small piece of work is about."""

from bisect import bisect_left
from functools import cached_property
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderline.functions.columns import holds, is_in
from tenderline.operators.skew import is_small, salted_lookup_join
from tenderline.sources.scratch import materialize

MAX_LISTED_KEYS = 500
MAX_BROADCAST_KEYS = 2_000_000
MAX_RANGES = 96
RANGE_CELLS = 10_000

# Many keys leave most pages to be read, and each row of those is compared with the ranges. More ranges than
# these make the scan's generated code too long for the JVM to compile, which slows all of its stage.
MAX_JOINED_RANGES = 4


class KeySet:
    """The distinct values of a single column, counted so that they can be used in the cheapest way.

    A few become a filter, which lets a scan skip files. A set that `is_narrow` is broadcast, so no
    table is shuffled for it. A larger one is joined. If they are few and already `known`, no job is run.
    """

    def __init__(self, values: DataFrame, known: list | None = None):
        self.keys = values.toDF("key").dropna().distinct()
        self._listed = known
        if known is None:
            self.keys = materialize(self.keys, "keys")
            self._listed = [key for (key,) in self.keys.take(MAX_LISTED_KEYS + 1)]
        self.is_listed = len(self._listed) <= MAX_LISTED_KEYS
        self.size = len(self._listed) if self.is_listed else self.keys.count()
        self.is_narrow = self.size <= MAX_BROADCAST_KEYS

    def restrict(self, rows: DataFrame, column: str) -> DataFrame:
        """The `rows` whose `column` is in this set."""
        if self.is_listed:
            return rows.where(is_in(column, self._listed))
        return self._joined(rows, self.keys.toDF(column), column, "left_semi")

    def seek(
        self, rows: DataFrame, column: str, most_ranges: int | None = None
    ) -> DataFrame:
        """Like `restrict`, for a table that is more or less sorted by `column`.

        Ids and texts are also given as a few ranges. Parquet skips the pages between those, which it
        does neither for a long list nor for a join. `most_ranges` is for a table that is known to be
        sorted. That packs so tightly that listed keys get their ranges even if it has few bytes. Keys that
        are too many to list skip only their very widest gaps.
        """
        found = self.restrict(rows, column)
        is_worth_it = (most_ranges and self.is_listed) or not is_small(rows)
        if not (is_worth_it and self._spans):
            return found
        most = most_ranges or MAX_RANGES
        most = most if self.is_listed else min(most, MAX_JOINED_RANGES)
        ranges = (map(_to_sql_literal, span) for span in self._ranges(most))
        near = " OR ".join(
            f"`{column}` >= {low} AND `{column}` <= {high}" for low, high in ranges
        )
        return found.where(near)

    def may_lie_between(self, low: int | str, high: int | str) -> bool:
        """False only if no key is from `low` to `high`."""
        if self._spans is None:
            return True
        at = bisect_left(self._spans, low, key=lambda span: span[1])
        return at < len(self._spans) and self._spans[at][0] <= high

    def exclude(self, rows: DataFrame, column: str) -> DataFrame:
        """The `rows` whose `column` is null or not in this set."""
        if self.is_listed:
            return rows.where(~holds(is_in(column, self._listed)))
        return self._joined(rows, self.keys.toDF(column), column, "left_anti")

    def mark(self, rows: DataFrame, column: str, flag: str) -> DataFrame:
        """All `rows`, with a `flag` that tells whether their `column` is in this set."""
        if self.is_listed:
            return rows.withColumn(flag, holds(is_in(column, self._listed)))
        flags = self.keys.toDF(column).withColumn(flag, F.lit(True))
        return self._joined(rows, flags, column, "left").fillna({flag: False})

    def _ranges(self, most: int) -> list[tuple]:
        """Ranges that hold all keys. Those of ids leave out the widest gaps between them."""
        spans = self._spans
        if isinstance(spans[0][0], int):
            widest = nlargest(
                most - 1,
                range(1, len(spans)),
                lambda at: spans[at][0] - spans[at - 1][1],
            )
            cuts = sorted(widest)
        else:
            cuts = range(0, len(spans), -(-len(spans) // most))[1:]
        return [
            (spans[first][0], spans[end - 1][1])
            for first, end in pairwise([0, *cuts, len(spans)])
        ]

    @cached_property
    def _spans(self) -> list[tuple] | None:
        """The lowest and highest key in each of a bounded number of stretches, in order; None if unknown."""
        if not all(isinstance(key, int | str) for key in self._listed):
            return None
        if self.is_listed:
            return sorted(zip(self._listed, self._listed))
        if self.size <= RANGE_CELLS:
            return sorted(self.keys.select("key", "key").collect())
        if isinstance(self._listed[0], str):
            return None
        extremes = F.min("key"), F.max("key")
        lowest, highest = self.keys.agg(*extremes).first()
        cell = F.expr(f"key DIV {(highest - lowest) // RANGE_CELLS + 1}")
        return sorted(
            (low, high)
            for _, low, high in self.keys.groupBy(cell).agg(*extremes).collect()
        )

    def _joined(
        self, rows: DataFrame, keys: DataFrame, column: str, how: str
    ) -> DataFrame:
        if self.is_narrow:
            return rows.join(F.broadcast(keys), column, how)
        return salted_lookup_join(rows, keys, column, how)


def prefilter_by_keys(rows: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """At least the `rows` whose `column` has a value found in `batch`. A small table stays whole.

    So this is only for `rows` that are then joined to `batch`, where the others change nothing.
    """
    return rows if is_small(rows) else KeySet(batch.select(column)).seek(rows, column)


def _to_sql_literal(key: int | str) -> str:
    return str(key) if isinstance(key, int) else f"string(X'{key.encode().hex()}')"
