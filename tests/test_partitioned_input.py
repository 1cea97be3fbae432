"""Tests for reading tables partitioned by columns both in and outside their declared schema."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tenderline.sources.tables import Tables
from tenderline.streaming.job import read_stream
from tests.support import make_arrow_table, assert_tables_equal

HISTORY = make_arrow_table(
    "forecast_history", [{"history_id": n, "card_id": n % 3 or None} for n in range(9)]
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("partitioned")
    with_month = HISTORY.append_column("month", pa.array(["april"] * 4 + ["may"] * 5))
    pq.write_to_dataset(
        with_month,
        input_dir / "forecast_history.parquet",
        partition_cols=["month", "card_id"],
    )
    return input_dir


def test_batch_read_matches_declared_schema(spark, folder):
    tables = Tables.from_parquet(spark, folder).validate("forecast_history")
    assert_tables_equal(tables.forecast_history.toArrow(), HISTORY)


def test_streaming_read_matches_declared_schema(spark, folder, tmp_path):
    stream = read_stream(spark, folder / "forecast_history.parquet", "forecast_history")
    writer = stream.writeStream.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    writer.trigger(availableNow=True).start(str(tmp_path / "copy")).awaitTermination()
    assert_tables_equal(spark.read.parquet(str(tmp_path / "copy")).toArrow(), HISTORY)
