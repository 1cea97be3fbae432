from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tenderline.cli import main
from tenderline.queries.catalog import QUERIES
from tenderline.queries.defaults import DEFAULT_SETTINGS
from tenderline.queries.plain_sql import render_plain_sql
from tenderline.settings import Settings
from tenderline.sources.history_store import HistoryStore
from tests.support import load_duckdb

EXAMPLE_SETTINGS_PATH = Path(__file__).parent.parent / "settings.example.toml"


@pytest.fixture
def run(spark, data_dir):
    return lambda *args: main([*map(str, args), "--input", str(data_dir / "sf0.001")])


def test_example_settings_match_defaults():
    assert Settings.from_toml(EXAMPLE_SETTINGS_PATH) == DEFAULT_SETTINGS


def test_settings_without_today_use_system_date(tmp_path):
    (tmp_path / "settings.toml").write_text("first_schedule_year = 2020")
    stale_settings = replace(
        Settings.from_toml(tmp_path / "settings.toml"), today=DEFAULT_SETTINGS.today
    )
    assert (
        stale_settings.current().today
        > DEFAULT_SETTINGS.today
        == DEFAULT_SETTINGS.current().today
    )


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_query_uses_today_option_and_writes_output(spark, run, tmp_path):
    assert (
        run(
            "query",
            "reschedule_overdue",
            "--today",
            "2021-09-01",
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    rescheduled_df = spark.read.parquet(str(tmp_path / "out")).where("is_overdue")
    assert {row.expected_date for row in rescheduled_df.collect()} == {date(2021, 9, 2)}


def test_prediction_query_saves_model_to_given_path(run, tmp_path):
    assert run("query", "late_notice_model", "--model", tmp_path) == 0
    assert (tmp_path / "model" / "metadata").is_dir()


def test_strict_refresh_fails_but_keeps_written_rows(spark, run, tmp_path, capsys):
    assert (
        run(
            "refresh",
            "--store",
            tmp_path,
            "--settings",
            EXAMPLE_SETTINGS_PATH,
            "--strict",
        )
        == 1
    )
    assert "failed; first purchase" in capsys.readouterr().err
    assert HistoryStore(spark, tmp_path).read().count() > 0


def test_show_prints_timeline_for_purchase_code(run, data_dir, capsys):
    timeline_counts = load_duckdb(data_dir / "sf0.001").sql(
        f"SELECT code, purchase_id, count(*) FROM ({render_plain_sql('current_timeline')}) "
        "JOIN activity ON activity_id = purchase_id WHERE code IS NOT NULL GROUP BY ALL ORDER BY ALL"
    )
    code, purchase_id, row_count = timeline_counts.fetchall()[0]
    assert run("show", code.swapcase()) == 0
    assert capsys.readouterr().out.count(f"|{purchase_id}") == row_count


def test_stream_processes_available_data_and_stops(spark, run, tmp_path):
    assert run("stream", "slip-alerts", "--folder", tmp_path / "job") == 0
    assert (
        run(
            "result",
            "slip-alerts",
            "--folder",
            tmp_path / "job",
            "--output",
            tmp_path / "alerts",
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "alerts")).count() > 0


def test_daily_runs_resume_from_existing_store(spark, run, tmp_path):
    store = HistoryStore(spark, tmp_path)
    assert run("daily", "--store", tmp_path, "--since", "2021-05-21") == 0
    first_run_files = store.snapshot().runs().inputFiles()
    assert (
        run(
            "daily",
            "--store",
            tmp_path,
            "--since",
            "2021-05-21",
            "--today",
            "2021-05-24",
        )
        == 0
    )
    assert store.commits() == ["2021-05-21", "2021-05-24"]
    assert store.snapshot(as_of=1).runs().inputFiles() == first_run_files


def test_reconcile_and_retract_update_commit_log_and_change_feed(
    spark, run, tmp_path, capsys
):
    store_path = str(tmp_path / "store")
    for command in ("reconcile", "retract"):
        assert run(command, "--store", store_path, "--run-id", command) == 0
    assert (
        run(
            "changes",
            "--store",
            store_path,
            "--since",
            1,
            "--output",
            tmp_path / "changes",
        )
        == 0
    )
    assert (
        main(["commits", "--store", store_path])
        == main(["superseded", "--store", store_path, "--hours", "0"])
        == 0
    )
    assert capsys.readouterr().out.endswith("up to commit 2\n1 reconcile\n2 retract\n")
    changes_df = spark.read.parquet(str(tmp_path / "changes"))
    retracted_df = changes_df.where("estimated_date IS NULL AND date_type IS NOT NULL")
    assert retracted_df.select("commit_no", "change_type").distinct().collect() == [
        (2, "update")
    ]


def test_each_check_run_writes_separate_quarantine_batch(run, tmp_path):
    assert [run("check", "--quarantine", tmp_path) for _ in range(2)] == [0, 0]
    assert len(list(tmp_path.glob("batch=*"))) == 2


def test_missing_tables_are_reported(spark, tmp_path, capsys):
    assert (
        main(["refresh", "--input", str(tmp_path), "--store", str(tmp_path / "store")])
        == 1
    )
    assert "table activity_log cannot be read" in capsys.readouterr().err
