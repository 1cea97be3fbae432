"""Streaming jobs commit their tables atomically, so readers see consistent snapshots while a job runs."""

from datetime import date, datetime, timedelta
from pathlib import Path
from shutil import copytree, ignore_patterns

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tenderline import vocabulary as v
from tenderline.queries.defaults import DEFAULT_SETTINGS
from tenderline.sources.folders import HadoopFolder
from tenderline.sources.tables import Tables
from tenderline.streaming.committing import TransactionalStreamJob, get_current_rows
from tenderline.streaming.job import read_stream
from tenderline.streaming.landing import FieldValuesJob, LogIngestJob
from tenderline.streaming.monitors import SlipAlertsJob
from tests.support import make_arrow_table, write_tables


@pytest.fixture
def tables(spark, tmp_path, monkeypatch) -> Tables:
    """Return tables with a single activity, simulating a file system without directory renames."""
    monkeypatch.delattr(HadoopFolder, "publish")
    return Tables.from_parquet(
        spark, write_tables(tmp_path / "tables", {"activity": [{"activity_id": 1}]})
    )


@pytest.fixture
def deliver(tmp_path):
    (source_dir := tmp_path / "inbox").mkdir()

    def write_and_process(job: TransactionalStreamJob, *rows: dict):
        pq.write_table(
            make_arrow_table(job.source, list(rows)),
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
        )
        return job.catch_up(read_stream(job.spark, source_dir, job.source))

    return write_and_process


def change(log_id: int, field_name: str | None = "price") -> dict:
    change_fields = {
        "field_name": field_name,
        "new_value": str(log_id),
        "logged_at": datetime(2021, 5, 3),
    }
    return {"log_id": log_id, "activity_id": 1} | change_fields


def make_late_notice(version_no: int) -> dict:
    base_fields = {
        "purchase_id": 1,
        "card_id": 23,
        "date_type": v.FORECAST,
        "indication": v.LATER_THAN_PLAN,
    }
    return base_fields | {
        "history_id": version_no,
        "version_no": version_no,
        "estimated_date": date(2021, 6, 1),
    }


def test_old_snapshot_survives_compaction_and_latest_needs_no_superseded_dirs(
    tables, deliver, tmp_path
):
    job = LogIngestJob(tables, tmp_path / "job", DEFAULT_SETTINGS)
    job.merge_every = 2
    first_df = deliver(job, change(1))
    second_df = deliver(job, *map(change, range(1, 40)), change(40, None))
    assert [row[1:] for row in first_df.collect()] == [("accepted", 1)]
    assert sorted(row[1:] for row in second_df.collect()) == [
        ("accepted", 39),
        ("no_field", 1),
    ]

    superseded = {Path(path).name for path in job.log.superseded(timedelta(0))}
    assert superseded & {Path(file).parents[1].name for file in first_df.inputFiles()}
    vacuumed_job = LogIngestJob(
        tables,
        copytree(job.folder, tmp_path / "copy", ignore=lambda *_: superseded),
        DEFAULT_SETTINGS,
    )
    assert sorted(vacuumed_job.result().collect()) == sorted(second_df.collect())


def test_tables_commit_atomically_and_incremental_read_includes_retracted_alerts(
    tables, deliver, tmp_path
):
    class FailingJob(SlipAlertsJob):
        def apply(self, batch_df, txn):
            super().apply(batch_df, txn)
            raise RuntimeError("stopped before the commit")

    job = SlipAlertsJob(tables, tmp_path / "job", DEFAULT_SETTINGS)
    deliver(job, make_late_notice(2), make_late_notice(9) | {"purchase_id": 9})
    with pytest.raises(StreamingQueryException, match="stopped before the commit"):
        deliver(FailingJob(tables, job.folder, DEFAULT_SETTINGS), make_late_notice(1))
    snapshot = job.log.latest()
    assert [get_current_rows(snapshot, table).count() for table in job.TABLES] == [2, 2]

    deliver(job)
    changes_df = get_current_rows(
        job.log.latest(), job.ALERTS, since=snapshot.manifest.commit_no
    )
    assert sorted(changes_df.select("history_id", "is_raised").collect()) == [
        (1, True),
        (2, False),
    ]


def test_missing_checkpoint_causes_no_data_loss(tables, deliver, tmp_path):
    deliver(
        FieldValuesJob(tables, tmp_path / "job", DEFAULT_SETTINGS),
        change(1),
        change(2, "name"),
    )
    restored_dir = copytree(
        tmp_path / "job", tmp_path / "restored", ignore=ignore_patterns("checkpoint")
    )
    values_df = deliver(
        FieldValuesJob(tables, restored_dir, DEFAULT_SETTINGS), change(3)
    )
    assert sorted(values_df.select("field_name", "current_value").collect()) == [
        ("name", "2"),
        ("price", "3"),
    ]


def test_replayed_batch_is_committed_once(spark, tables, tmp_path):
    job = FieldValuesJob(tables, tmp_path / "job", DEFAULT_SETTINGS)
    for _ in range(2):
        job.write(
            job.transform(
                spark.createDataFrame(make_arrow_table(job.source, [change(1)]))
            ),
            0,
        )
    assert job.log.latest().manifest.commit_no == 1


def test_rejects_existing_tables_without_manifests(tables, tmp_path):
    (tmp_path / "job" / "alerts" / "batch=000000000000").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="without manifests"):
        SlipAlertsJob(tables, tmp_path / "job", DEFAULT_SETTINGS)
