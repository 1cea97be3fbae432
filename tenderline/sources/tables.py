"""Typed input tables from the main database and the lot catalog."""

from collections.abc import Callable, Mapping
from typing import Any, TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tenderline.functions.calendar import WorkCalendar
from tenderline.functions.codes import CodeBook
from tenderline.functions.text import normalize_text
from tenderline.operators.hierarchy import Hierarchy
from tenderline.operators.key_sets import KeySet
from tenderline.sources.concurrency import map_concurrently
from tenderline.sources.schemas import (
    OPTIONAL_SCHEMAS,
    SCHEMAS,
    to_ddl,
    get_source_database,
)

Reader = Callable[[str], DataFrame]
Index = TypeVar("Index")


class InputError(ValueError):
    """An input table is missing or does not match its declared schema."""


class Tables:
    """Lazily loaded input tables, exposed as attributes such as `tables.purchase`.

    Args:
        spark: The session to read with.
        read: Reads a table by name using its declared schema.
        inspect: Reads a table using its stored schema, if that can differ from the declared one.
        given: DataFrames that override stored tables or supply optional ones.
        locate: Returns a table's path by name, for file-based tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        read: Reader,
        inspect: Reader | None = None,
        given: Mapping[str, DataFrame] | None = None,
        locate: Callable[[str], str] | None = None,
    ):
        self.spark = spark
        self._locate = locate
        self._read = read
        self._inspect = inspect or read
        self._given = dict(given or {})
        self._opened = dict(self._given)
        self._indexes: dict[str, Any] = {}
        if (
            unknown_tables := self._given.keys()
            - SCHEMAS.keys()
            - OPTIONAL_SCHEMAS.keys()
        ):
            raise InputError(f"unknown tables: {', '.join(sorted(unknown_tables))}")

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, main: str, catalog: str | None = None
    ) -> "Tables":
        """Load tables stored as `<folder>/<name>.parquet`. The lot catalog may have its own folder."""
        folders = {"main": main, "catalog": catalog or main}

        def get_path(name: str) -> str:
            return table_path(folders[get_source_database(name)], name)

        return cls(
            spark,
            read=lambda name: select_declared_columns(
                spark.read.schema(to_ddl(SCHEMAS[name])).parquet(get_path(name)), name
            ),
            inspect=lambda name: spark.read.parquet(get_path(name)),
            locate=get_path,
        )

    @classmethod
    def from_databases(
        cls, spark: SparkSession, main: str, catalog: str | None = None
    ) -> "Tables":
        """Load tables registered as `<database>.<name>`, in any format that the session can read."""
        databases = {"main": main, "catalog": catalog or main}

        def read_table(name: str) -> DataFrame:
            return spark.table(f"{databases[get_source_database(name)]}.{name}")

        return cls(
            spark,
            read=lambda name: select_declared_columns(read_table(name), name),
            inspect=read_table,
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._read(name)
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    @property
    def card_state(self) -> DataFrame | None:
        """User-assigned card states, if supplied through `replace`."""
        return self._given.get("card_state")

    @property
    def calendar(self) -> WorkCalendar:
        """Working-day arithmetic over `work_calendar`."""
        return self._indexed("work_calendar", WorkCalendar.read)

    @property
    def codes(self) -> CodeBook:
        """Code lookups built from `code_list`."""
        return self._indexed("code_list", CodeBook.read)

    @property
    def hierarchy(self) -> Hierarchy:
        """Parent-child joins over `activity_relation`."""
        return self._indexed("activity_relation", Hierarchy)

    def location(self, name: str) -> str | None:
        """Return the path of table `name`, or None if it is overridden or not file-based."""
        return self._locate(name) if self._locate and name not in self._given else None

    def find(self, name: str, column: str, keys: KeySet) -> DataFrame:
        """Return the rows of table `name` whose `column` is in `keys`. A string column is normalized first."""
        if (SCHEMAS | OPTIONAL_SCHEMAS)[name][column] == "string":
            return keys.restrict(
                self[name].withColumn(column, normalize_text(column)), column
            )
        return keys.seek(self[name], column)

    def replace(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the named tables replaced by `overrides`."""
        overrides = {
            name: df
            for name, df in overrides.items()
            if df is not self._opened.get(name)
        }
        tables = Tables(
            self.spark, self._read, self._inspect, self._given | overrides, self._locate
        )
        tables._opened = self._opened | overrides
        tables._indexes = {
            name: index
            for name, index in dict(self._indexes).items()
            if name not in overrides
        }
        return tables

    def reopened(self) -> "Tables":
        """Return a copy that reloads stored tables, so a long-running job sees newly added files."""
        return Tables(self.spark, self._read, self._inspect, self._given, self._locate)

    def validate(self, *names: str) -> "Tables":
        """Validate the stored schemas of `names` (default: all tables), raising one `InputError` for all failures.

        Parquet reads a missing column as nulls, so jobs that write should call this first.
        """
        errors_by_table = map_concurrently(
            self.spark, self._problems, names or SCHEMAS | self._given
        )
        if errors := [
            error for table_errors in errors_by_table for error in table_errors
        ]:
            raise InputError("; ".join(errors))
        return self

    def _indexed(self, name: str, build_index: Callable[[DataFrame], Index]) -> Index:
        if name not in self._indexes:
            self._indexes[name] = build_index(self[name])
        return self._indexes[name]

    def _problems(self, name: str) -> list[str]:
        try:
            actual_types = dict(
                (
                    self._given[name] if name in self._given else self._inspect(name)
                ).dtypes
            )
        except AnalysisException as error:
            return [f"table {name} cannot be read ({error.getCondition()})"]
        return [
            f"column {name}.{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
            for column, expected_type in (SCHEMAS | OPTIONAL_SCHEMAS)[name].items()
            if actual_types.get(column) != expected_type
        ]


def select_declared_columns(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table `name` in schema order. Partitioning can add or reorder columns."""
    columns = list(SCHEMAS[name])
    return df if df.columns == columns else df.select(columns)


def table_path(folder: str, name: str) -> str:
    """Return the path of the Parquet file or folder for table `name`."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"
