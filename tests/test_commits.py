"""Test that history commits are atomic and survive interrupted writes and compaction."""

from datetime import date, timedelta
from operator import itemgetter
from pathlib import Path
from shutil import copytree

import pytest

from tenderline import HistoryStore
from tenderline.operators.history import SERIES_KEY, VALUES, current_rows
from tenderline.operators.key_sets import KeySet
from tenderline.operators.skew import ROWS_PER_TASK_SETTING
from tenderline.sources.commits import CommitLog, Table
from tenderline.sources.folders import HadoopFolder
from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    make_dataframe,
    collect_records,
)

NUMBERS = Table("numbers", "id")

# One list per commit; each row is (purchase_id, version_no, day of June 2021).
COMMITS = [
    [(1, 1, 1), (2, None, 1)],
    [],
    [(1, 3, 2), (2, 1, 1)],
    [(1, 2, 9), (3, 1, None)],
    [(1, 4, 5), (1, 5, 2), (3, 1, 4)],
    [(2, 2, 7)],
]


def versions(spark, commit_no: int):
    rows = [
        {
            "history_id": 10 * commit_no + index,
            "purchase_id": purchase_id,
            "card_id": 1,
            "version_no": version_no,
        }
        | {"estimated_date": day and date(2021, 6, day)}
        for index, (purchase_id, version_no, day) in enumerate(COMMITS[commit_no - 1])
    ]
    return spark.createDataFrame(make_arrow_table("forecast_history", rows))


def commit(store: HistoryStore, commit_no: int):
    return store.append(f"load-{commit_no}", lambda _: versions(store.spark, commit_no))


def ids(df) -> list[int]:
    return sorted(row["history_id"] for row in collect_records(df))


def ids_up_to(commit_no: int) -> list[int]:
    return [
        10 * number + index
        for number, rows in enumerate(COMMITS[:commit_no], 1)
        for index in range(len(rows))
    ]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Return a populated store and the (history, current, changes) DataFrames opened after each commit.

    The store compacts eagerly and is loaded with filesystem renames disabled.
    """
    store = HistoryStore(
        spark, tmp_path_factory.mktemp("with space") / "store", merge_every=2
    )
    readers = []
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(HadoopFolder, "publish")
        for commit_no in range(1, len(COMMITS) + 1):
            commit(store, commit_no)
            if commit_no != 4:
                store.update_current()
            readers.append(
                (
                    store.read(),
                    store.snapshot().current(),
                    store.snapshot().changes(commit_no - 1),
                )
            )
    return store, readers


def test_snapshot_is_isolated_from_later_commits_and_compaction(loaded):
    store, readers = loaded
    assert store.superseded(timedelta(0))
    for commit_no, (history_df, current_df, _) in enumerate(readers, 1):
        assert (
            ids(history_df) == ids(store.read(as_of=commit_no)) == ids_up_to(commit_no)
        )
        assert (
            ids(current_df)
            == ids(store.snapshot(commit_no).current())
            == ids(current_rows(history_df))
        )
    with pytest.raises(ValueError, match="no commit 7"):
        store.snapshot(7)


def test_change_feed_omits_no_op_updates_and_replays_to_current_rows(loaded):
    store, readers = loaded
    changes = [
        row
        for *_, changes_df in readers
        for row in collect_records(changes_df.orderBy("purchase_id"))
    ]
    assert changes == collect_records(
        store.snapshot().changes().orderBy("commit_no", "purchase_id")
    )
    assert changes[3:] == collect_records(
        store.snapshot().changes(since=3).orderBy("commit_no")
    )
    get_change_fields = itemgetter(
        "commit_no", "purchase_id", "change_type", "old_date"
    )
    assert list(map(get_change_fields, changes)) == [
        (1, 1, "insert", None),
        (1, 2, "insert", None),
        (3, 1, "update", date(2021, 6, 1)),
        (4, 3, "insert", None),
        (5, 3, "update", None),
        (6, 2, "update", date(2021, 6, 1)),
    ]

    def replay(rows: list[dict]) -> dict:
        return {
            tuple(map(row.get, SERIES_KEY)): tuple(map(row.get, VALUES)) for row in rows
        }

    assert replay(changes) == replay(collect_records(store.snapshot().current()))


def test_current_rows_are_read_without_scanning_history(loaded):
    files = loaded[0].snapshot().current().inputFiles()
    assert files and all("/current/" in file for file in files)


def test_append_is_idempotent_by_commit_name_after_compaction(loaded):
    store, _ = loaded
    assert ids(store.append("load-3", lambda _: 1 / 0)) == [30, 31]
    assert store.commits() == [f"load-{commit_no}" for commit_no in range(1, 7)]


def test_superseded_folders_are_safe_to_delete(spark, loaded, tmp_path):
    store, readers = loaded
    in_use = {
        Path(file).parent.name
        for dfs in readers
        for df in dfs
        for file in df.inputFiles()
    }
    assert in_use.isdisjoint(Path(path).name for path in store.superseded())
    superseded = {Path(path).name for path in store.superseded(timedelta(0))}
    vacuumed_store = HistoryStore(
        spark, copytree(store.path, tmp_path / "copy", ignore=lambda *_: superseded)
    )
    assert vacuumed_store.superseded(timedelta(0)) == []
    assert ids(vacuumed_store.read(as_of=3)) == ids_up_to(3)
    assert_tables_equal(
        *(source.snapshot().changes().toArrow() for source in (vacuumed_store, store))
    )


@pytest.mark.parametrize("written_bytes", [None, 0, 40])
def test_commit_interrupted_during_manifest_write_is_not_visible(
    spark, tmp_path, monkeypatch, written_bytes
):
    def interrupt_manifest_write(folder, name, content, create=HadoopFolder.create):
        if "manifests" not in name:
            return create(folder, name, content)
        if written_bytes is not None:
            create(folder, name, content[:written_bytes])
        raise InterruptedError

    store = HistoryStore(spark, tmp_path)
    commit(store, 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopFolder, "create", interrupt_manifest_write)
        commit(store, 3)
    assert (ids(store.read()), store.commits()) == (ids_up_to(1), ["load-1"])
    for commit_no in (2, 3, 3):
        commit(HistoryStore(spark, tmp_path), commit_no)
    assert (ids(store.read()), store.snapshot().commit_no) == (ids_up_to(3), 3)
    assert len(store.superseded()) == 1


def test_write_conflict_fails_slower_writer_without_committing(spark, tmp_path):
    def build_after_concurrent_commit(_):
        commit(HistoryStore(spark, tmp_path), 1)
        return versions(spark, 3)

    store = HistoryStore(spark, tmp_path)
    with pytest.raises(FileExistsError, match="another writer"):
        store.append("slower", build_after_concurrent_commit)
    assert (ids(store.read()), store.commits()) == (ids_up_to(1), ["load-1"])


@pytest.mark.parametrize("name", ["..", "a/b", ""])
def test_rejects_commit_names_that_are_unsafe_in_paths(spark, tmp_path, name):
    with pytest.raises(ValueError):
        HistoryStore(spark, tmp_path).append(name, lambda _: versions(spark, 1))


def test_rejects_store_with_batches_but_no_manifests(spark, tmp_path):
    (tmp_path / "history" / "batch=nightly").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="no manifests"):
        HistoryStore(spark, tmp_path)


def test_writer_deletes_only_its_own_superseded_parts(spark, tmp_path):
    def rewrite(log: CommitLog) -> Path:
        with log.commit() as draft:
            return (
                tmp_path
                / draft.add(
                    NUMBERS, spark.range(3), replacing=draft.parts(NUMBERS)
                ).folder
            )

    default_log = CommitLog(spark, tmp_path)
    zero_retention_log = CommitLog(spark, tmp_path, patience=timedelta(0))
    folders = [
        rewrite(log)
        for log in (default_log, default_log, zero_retention_log, zero_retention_log)
    ]
    assert [folder.exists() for folder in folders] == [True, True, False, True]


def test_lookup_prunes_files_by_key(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(ROWS_PER_TASK_SETTING, "1")
    log = CommitLog(session, tmp_path)
    with log.commit() as draft:
        draft.add(
            NUMBERS,
            session.range(9000).selectExpr(
                "if(id % 3 = 0, 4000, id) AS id", "id AS value"
            ),
        )
    key_sets = (
        KeySet(make_dataframe(session, id=lookup_ids))
        for lookup_ids in ([1, 8999], [4000], [-5])
    )
    boundary_df, hot_key_df, missing_key_df = (
        log.latest().read(NUMBERS, keys=keys) for keys in key_sets
    )
    assert (sorted(boundary_df.collect()), len(boundary_df.inputFiles())) == (
        [(1, 1), (8999, 8999)],
        2,
    )
    assert hot_key_df.count() == 3001 and 2 < len(hot_key_df.inputFiles()) < 6
    assert missing_key_df.inputFiles() == missing_key_df.collect() == []
