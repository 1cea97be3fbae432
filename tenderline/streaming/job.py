"""Base class and source reader shared by the streaming jobs.

Log rows can arrive weeks late and must still be processed, so no job sets a watermark, and a state
store could never evict a key. The jobs persist their state in tables instead, and recompute only
the keys affected by each micro-batch.
"""

import posixpath
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tenderline.settings import Settings
from tenderline.sources.folders import HadoopFolder
from tenderline.sources.schemas import SCHEMAS, to_ddl
from tenderline.sources.scratch import scratch_scope
from tenderline.sources.tables import Tables, select_declared_columns


def read_stream(
    spark: SparkSession, path: str, table_name: str, **options: str | int
) -> DataFrame:
    """Read the Parquet file or directory at `path` as a stream with the declared schema of `table_name`.

    `options` are passed to the file source, e.g. `maxFilesPerTrigger` or `maxBytesPerTrigger`.
    """
    parent, name = posixpath.split(str(path).rstrip("/"))
    if HadoopFolder(spark, parent or ".").holds_file(name):
        # The file source only accepts a single file if its path is a glob pattern.
        name = f"{{{name}}}"
    reader = spark.readStream.schema(to_ddl(SCHEMAS[table_name])).options(**options)
    return select_declared_columns(
        reader.parquet(posixpath.join(parent, name)), table_name
    )


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables under one `folder`.

    Starting a job on a previously used folder resumes from its checkpoint.
    """

    source = "activity_log"

    def __init__(self, tables: Tables, folder: str, settings: Settings):
        self.tables = tables
        self.settings = settings
        self.spark = tables.spark
        self.folder = str(folder).rstrip("/")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede `foreachBatch`."""
        return stream_df

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. The last batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with the trigger interval `every`, e.g. '1 minute', or `availableNow` if unset."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.write(batch_df, batch_id)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()
