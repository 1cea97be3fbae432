"""Helpers for writing test tables and comparing results."""

from collections.abc import Callable, Hashable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from tenderline.sources.schemas import EXAMINATION, SCHEMAS, TIMESTAMP

MICROSECONDS = pa.timestamp("us")
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(32,8)": pa.decimal128(32, 8),
    "array<int>": pa.list_(pa.int32()),
    TIMESTAMP: MICROSECONDS,
    f"array<{TIMESTAMP}>": pa.list_(MICROSECONDS),
    SCHEMAS["lot_export"]["tender"]: pa.struct(
        {"tender_id": pa.int64(), "request_end": MICROSECONDS}
    ),
    f"array<{EXAMINATION}>": pa.list_(
        pa.struct(
            {
                "examination_id": pa.int64(),
                "status_code": pa.int32(),
                "expected_end": MICROSECONDS,
                "conclusion_times": pa.list_(MICROSECONDS),
            }
        )
    ),
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from `rows` with the schema of `table_name`. Omitted columns are null."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[data_type]
            for column, data_type in SCHEMAS[table_name].items()
        }
    )
    return pa.Table.from_pylist(rows, schema)


def make_dataframe(spark: SparkSession, **columns: Iterable) -> DataFrame:
    """Create a DataFrame from the given columns, using Arrow type inference."""
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through of `df` and an accumulator counting the rows read from it across all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def write_tables(
    output_dir: Path, rows_by_table: Mapping[str, list[dict]], files: int = 1
) -> str:
    """Write all input tables to `output_dir` as Parquet. Tables missing from `rows_by_table` are empty."""
    for name in SCHEMAS:
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        for part in range(files):
            pq.write_table(
                make_arrow_table(name, rows_by_table.get(name, [])[part::files]),
                table_dir / f"{part}.parquet",
            )
    return str(output_dir)


def load_duckdb(input_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Load mutable copies of the tables in `input_dir` into an in-process DuckDB database."""
    connection = duckdb.connect(config={"threads": 2})
    for name in SCHEMAS:
        connection.from_arrow(pq.read_table(f"{input_dir}/{name}.parquet")).create(name)
    return connection


def fetch_arrow(connection: duckdb.DuckDBPyConnection, statement: str) -> pa.Table:
    return connection.sql(statement).to_arrow_table()


def run_concurrently(tasks: Mapping[Hashable, Callable]) -> dict[Hashable, Future]:
    """Run `tasks` in a thread pool. On small tables, single-threaded query planning dominates Spark's runtime."""
    with ThreadPoolExecutor(6) as pool:
        return {key: pool.submit(task) for key, task in tasks.items()}


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert _get_column_types(actual) == _get_column_types(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual.column_names}: {actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _values_equal(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
