"""Run this package's Python code on the executors over Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenderline.llm.arrays import Ragged, prefix_sums
from tenderline.sources.folders import HadoopFolder
from tenderline.sources.scratch import get_application_folder

SLICE_BYTES = 1 << 20

# Per-row overhead added to the text size, so that a slice of empty texts is also bounded.
ROW_BYTES = 64

TEXT_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())

Columns = Sequence[pa.Array | np.ndarray | list]

_shipped_applications: set[str] = set()
_ship_lock = Lock()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each partition, passed as an iterator of slices of about `slice_bytes` of text.

    `func` yields columns matching `schema`. Texts are never split, so a slice can exceed the limit,
    but only by its last row.
    """
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            batch_slice
            for batch in batches
            for batch_slice in _slice_batch(batch, slice_bytes)
        ):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like `map_partitions`, but call `func` once per slice."""
    return map_partitions(df, lambda slices: map(func, slices), schema, slice_bytes)


def map_with_passthrough(
    df: DataFrame,
    passthrough_columns: Sequence[str],
    inputs: Sequence[Column],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Return `passthrough_columns` plus the `schema` columns that `func` computes from `inputs`.

    `func` must return one row per input row, in the same order.
    """
    aliased_inputs = [
        column.alias(f"input_{index}") for index, column in enumerate(inputs)
    ]
    input_df = df.select(F.struct(*passthrough_columns).alias("kept"), *aliased_inputs)

    def process_batch(batch: pa.RecordBatch) -> Columns:
        return batch["kept"], *func(batch.drop_columns("kept"))

    result_df = map_slices(
        input_df, process_batch, f"{input_df.select('kept').schema.toDDL()}, {schema}"
    )
    return result_df.select("kept.*", *result_df.columns[1:])


def _slice_batch(batch: pa.RecordBatch, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    sizes = sum(map(_row_bytes, batch.columns), np.full(len(batch), ROW_BYTES))
    _, starts = np.unique(prefix_sums(sizes)[:-1] // slice_bytes, return_index=True)
    return (
        batch.slice(start, end - start)
        for start, end in pairwise([*starts, len(batch)])
    )


def _row_bytes(column: pa.Array) -> np.ndarray:
    if column.type in TEXT_TYPES:
        return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    if not pa.types.is_list(column.type):
        return np.zeros(len(column), np.int64)
    lengths = column.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    if column.type.value_type not in TEXT_TYPES:
        return 4 * lengths
    element_bytes = _row_bytes(column.flatten())
    return Ragged.of_sizes(element_bytes, lengths).sums(element_bytes)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they do not need it installed."""
    context = spark.sparkContext
    package = Path(__file__).parents[1]
    with _ship_lock:
        if context.applicationId in _shipped_applications or not package.is_dir():
            return
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
            for source in package.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        name = f"{package.name}-{context.applicationId}.zip"
        context.addPyFile(
            HadoopFolder(spark, get_application_folder(spark)).write(
                name, buffer.getvalue()
            )
        )
        _shipped_applications.add(context.applicationId)
