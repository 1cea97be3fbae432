"""Streaming results match the batch SQL reference despite out-of-order micro-batches and two restarts."""

from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tenderline.operators.skew import DEFAULT_ROWS_PER_TASK, ROWS_PER_TASK_SETTING
from tenderline.queries.defaults import DEFAULT_SETTINGS
from tenderline.queries.plain_sql import render_plain_sql
from tenderline.sources.schemas import SCHEMAS
from tenderline.sources.tables import Tables, table_path
from tenderline.streaming import landing, monitors
from tenderline.streaming.job import read_stream
from tenderline.streaming.refresh import RefreshJob
from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    load_duckdb,
    fetch_arrow,
    run_concurrently,
    write_tables,
)

JOBS = {
    "stream_refresh": RefreshJob,
    "stream_log_ingest": landing.LogIngestJob,
    "stream_field_upsert": landing.FieldValuesJob,
    "stream_daily_transitions": monitors.DailyTransitionsJob,
    "stream_approval_times": monitors.ApprovalTimesJob,
    "stream_stalled_purchases": monitors.SilencesJob,
    "stream_slip_alerts": monitors.SlipAlertsJob,
}


def run_with_interruptions(spark, folder: str, home: Path, name: str):
    """Stream the unordered source as three files, with a clean stop after the first and a crash after the second."""
    job_class = JOBS[name]
    source_table = pq.read_table(f"{folder}/{job_class.source}.parquet")
    rows_per_file = source_table.num_rows // 3 + 1
    source_dir = home / "inbox"
    source_dir.mkdir()

    class FailingJob(job_class):
        def write(self, batch_df, batch_id):
            super().write(batch_df, batch_id)
            raise RuntimeError("stopped before the batch was confirmed")

    def write_and_process(index: int, job_factory=job_class):
        pq.write_table(
            source_table.slice(index * rows_per_file, rows_per_file),
            source_dir / f"{index}.parquet",
        )
        job = job_factory(
            Tables.from_parquet(spark, folder), home / "job", DEFAULT_SETTINGS
        )
        job.catch_up(read_stream(spark, source_dir, job.source, maxFilesPerTrigger=1))
        return job

    write_and_process(0)
    with pytest.raises(
        StreamingQueryException, match="stopped before the batch was confirmed"
    ):
        write_and_process(1, FailingJob)
    return write_and_process(2)


@pytest.fixture(scope="module")
def finished(selected_cases, spark, cramped_spark, messy_dir, tmp_path_factory):
    def make_task(size: str, name: str):
        session = {"small": spark, "large": cramped_spark}[size]
        return partial(
            run_with_interruptions,
            session,
            messy_dir,
            tmp_path_factory.mktemp("stream"),
            name,
        )

    cases = [(case["size"], case["name"]) for case in selected_cases if "name" in case]
    return run_concurrently({case: make_task(*case) for case in cases})


@pytest.mark.parametrize("size", ["small", "large"])
@pytest.mark.parametrize("name", JOBS)
def test_interrupted_stream_matches_batch_result(finished, messy_dir, size, name):
    expected = fetch_arrow(load_duckdb(messy_dir), render_plain_sql(name))
    job = finished[size, name].result()
    assert_tables_equal(job.result().select(*expected.column_names).toArrow(), expected)


@pytest.mark.parametrize("size, name", [("large", "stream_log_ingest")])
def test_ingest_preserves_distinct_rows_and_partitions_by_date(
    finished, messy_dir, size, name
):
    job = finished[size, name].result()
    columns = list(SCHEMAS["activity_log"])
    ingested_df = job.landed(job.log.latest()).select(columns)
    assert_tables_equal(
        ingested_df.toArrow(),
        fetch_arrow(load_duckdb(messy_dir), "SELECT DISTINCT * FROM activity_log"),
    )
    assert len(list(Path(job.folder).glob("accepted/*/log_date=2021-05-21"))) == 3


def test_long_running_refresh_stream_compacts_history_store(spark, messy_dir, tmp_path):
    class FrequentCompactionJob(RefreshJob):
        merge_every = 2

    log = pq.read_table(f"{messy_dir}/activity_log.parquet").sort_by("activity_id")
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    rows_per_file = log.num_rows // 6 + 1
    for index in range(6):
        pq.write_table(
            log.slice(index * rows_per_file, rows_per_file),
            source_dir / f"{index}.parquet",
        )
    job = FrequentCompactionJob(
        Tables.from_parquet(spark, messy_dir), tmp_path / "job", DEFAULT_SETTINGS
    )
    appended_df = job.catch_up(
        read_stream(spark, source_dir, job.source, maxFilesPerTrigger=1)
    )

    expected = fetch_arrow(load_duckdb(messy_dir), render_plain_sql("stream_refresh"))
    assert_tables_equal(appended_df.select(*expected.column_names).toArrow(), expected)
    assert appended_df.select("history_id").distinct().count() == expected.num_rows
    superseded = set(job.store.superseded(timedelta(0)))
    for table in ("history", "runs"):
        assert len(set(map(str, (tmp_path / "job" / table).iterdir())) - superseded) < 6


@pytest.mark.parametrize("rows_per_task", [1, DEFAULT_ROWS_PER_TASK])
def test_late_arriving_activity_is_matched_to_earlier_log_rows(
    spark, tmp_path, rows_per_task
):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, str(rows_per_task))
    sent_event = {
        "field_name": "StateId",
        "new_value": "975",
        "logged_at": datetime(2021, 1, 4),
    }

    def make_input_rows(
        activities: dict[int, str], logged_ids: list[int]
    ) -> dict[str, list[dict]]:
        return {
            "activity": [
                {"activity_id": activity_id, "kind": kind}
                for activity_id, kind in activities.items()
            ],
            "purchase": [
                {"purchase_id": activity_id}
                for activity_id, kind in activities.items()
                if kind == "purchase"
            ],
            "activity_log": [
                sent_event | {"log_id": activity_id, "activity_id": activity_id}
                for activity_id in logged_ids
            ],
        }

    input_dir = write_tables(
        tmp_path / "tables", make_input_rows({2: "request"}, logged_ids=[1, 3])
    )
    tables = Tables.from_parquet(session, input_dir)
    log_path = table_path(input_dir, "activity_log")
    approvals_job = monitors.ApprovalTimesJob(
        tables, tmp_path / "approvals", DEFAULT_SETTINGS
    )
    inactivity_job = monitors.SilencesJob(
        tables, tmp_path / "silences", DEFAULT_SETTINGS
    )
    for job in (approvals_job, inactivity_job):
        assert job.catch_up(read_stream(session, log_path, "activity_log")).isEmpty()

    for name, rows in make_input_rows(
        {1: "request", 3: "purchase"}, logged_ids=[2]
    ).items():
        pq.write_table(
            make_arrow_table(name, rows), f"{table_path(input_dir, name)}/late.parquet"
        )
    for job, expected in [(approvals_job, [1, 2]), (inactivity_job, [3])]:
        result_df = job.catch_up(read_stream(session, log_path, "activity_log"))
        assert sorted(row[0] for row in result_df.collect()) == expected
    active_days_df = inactivity_job.log.latest().read(inactivity_job.ACTIVE_DAYS)
    assert sorted(row.purchase_id for row in active_days_df.collect()) == [1, 3]
