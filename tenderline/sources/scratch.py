"""Intermediate tables materialized to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tenderline.sources.concurrency import map_concurrently
from tenderline.sources.folders import HadoopFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
COALESCING_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
SMALL_TABLE_BYTES_PER_CORE = 8 << 20

_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's configured checkpoint folder.

    Falls back to the system temporary folder only in local mode.
    """
    sc = spark.sparkContext
    if (
        checkpoint_folder := spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint subfolder, which is deleted on application exit."""
    checkpoint_folder = get_checkpoint_folder(spark)
    if checkpoint_folder not in _application_folders:
        _application_folders[checkpoint_folder] = HadoopFolder(
            spark, checkpoint_folder
        ).make_until_exit()
    return _application_folders[checkpoint_folder]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path, cleaned up when the enclosing `scratch_scope` or the application exits."""
    return (
        f"{_scope_folder.get() or get_application_folder(spark)}/{label}-{uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Redirect scratch data to a folder that is deleted on exit, so streams do not accumulate temporary files."""
    with HadoopFolder(spark, get_application_folder(spark)).temporary() as path:
        token = _scope_folder.set(path)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(
    df: DataFrame, label: str = "table", compression: str | None = None
) -> DataFrame:
    """Write `df` to Parquet and read it back to truncate its lineage and give Spark accurate size statistics."""
    path = scratch_path(df.sparkSession, label)
    _coalesce_if_small(df).write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_partitioned(
    df: DataFrame, partition_column: str, label: str = "table"
) -> DataFrame:
    """Materialize `df` partitioned by a low-cardinality column to enable partition pruning."""
    path = scratch_path(df.sparkSession, label)
    _coalesce_if_small(df).write.parquet(path, partitionBy=partition_column)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def get_source_sizes(df: DataFrame) -> list[int]:
    """Return the size in bytes of each source table of `df`. Unknown sizes are reported as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return [
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    ]


def materialize_all(**dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently, using their keyword names as labels."""
    spark = next(iter(dfs.values())).sparkSession
    return map_concurrently(spark, lambda label: materialize(dfs[label], label), dfs)


def _coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a small DataFrame to avoid one file per shuffle partition when AQE coalescing is disabled."""
    spark = df.sparkSession
    if all(spark.conf.get(setting) == "true" for setting in COALESCING_SETTINGS):
        return df
    cores = spark.sparkContext.defaultParallelism
    return (
        df.coalesce(cores)
        if sum(get_source_sizes(df)) <= cores * SMALL_TABLE_BYTES_PER_CORE
        else df
    )
