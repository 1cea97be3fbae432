import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tenderline.analytics.quality import check_foreign_keys
from tenderline.sources.scratch import (
    materialize,
    materialize_all,
    scratch_scope,
    get_checkpoint_folder,
)
from tenderline.sources.sinks import (
    AppendTable,
    CompactingTable,
    UpsertTable,
    format_batch_name,
)
from tenderline.sources.tables import InputError, Tables
from tests.support import (
    make_arrow_table,
    make_dataframe,
    collect_records,
    write_tables,
)

KEY_VALUE_COLUMNS = {"key": "bigint", "value": "string"}

# changed_at falls in the daylight saving time gap of the test time zone.
PAYMENT = {
    "value_id": 1,
    "activity_id": 2**40,
    "config_code": None,
    "money_value": Decimal("123456789012345678.00000001"),
    "changed_at": datetime(2020, 9, 27, 2, 30, 0, 123456),
}


def collect_key_values(table) -> dict:
    rows = collect_records(table.read())
    assert len({row["key"] for row in rows}) == len(rows)
    return {row["key"]: row["value"] for row in rows}


def test_loading_preserves_values(spark, tmp_path):
    tables = Tables.from_parquet(
        spark, write_tables(tmp_path, {"financial_value": [PAYMENT]})
    ).validate()
    assert collect_records(tables.financial_value) == [PAYMENT]


def test_loads_lot_catalog_from_separate_directory(spark, tmp_path):
    main_dir = write_tables(tmp_path / "main", {"purchase": [{"purchase_id": 1}]})
    catalog_dir = write_tables(
        tmp_path / "catalog", {"lot_export": [{"lot_id": 1}, {"lot_id": 2}]}
    )
    tables = Tables.from_parquet(spark, main_dir, catalog_dir)
    assert (tables.purchase.count(), tables.lot_export.count()) == (1, 2)


def test_validation_reports_all_errors(spark, tmp_path):
    pq.write_table(pa.table({"parent_id": [1]}), tmp_path / "activity_relation.parquet")
    invalid_table = make_arrow_table("financial_value", []).set_column(
        3, "money_value", pa.array([], pa.float64())
    )
    pq.write_table(invalid_table, tmp_path / "financial_value.parquet")
    with pytest.raises(InputError) as exc_info:
        Tables.from_parquet(spark, tmp_path).validate(
            "activity_relation", "financial_value", "purchase"
        )
    assert "activity_relation.child_id is missing" in str(exc_info.value)
    assert "financial_value.money_value is double, expected decimal(32,8)" in str(
        exc_info.value
    )
    assert "table purchase cannot be read" in str(exc_info.value)


def test_loads_tables_from_two_databases(spark, tmp_path):
    parquet_tables = Tables.from_parquet(
        spark, write_tables(tmp_path, {"financial_value": [PAYMENT]})
    )
    for database, name in [("works", "financial_value"), ("lots", "lot_export")]:
        spark.sql(f"CREATE DATABASE {database}")
        parquet_tables[name].selectExpr("0 AS extra", "*").write.saveAsTable(
            f"{database}.{name}"
        )
    tables = Tables.from_databases(spark, "works", "lots").validate(
        "financial_value", "lot_export"
    )
    assert collect_records(tables.financial_value) == [PAYMENT]
    with pytest.raises(InputError, match="purchase"):
        tables.validate("purchase")


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, tmp_path, KEY_VALUE_COLUMNS)
    assert collect_key_values(table) == {}
    table.append("a", make_dataframe(spark, key=[1], value=["first"]))
    table.append("a", make_dataframe(spark, key=[1], value=["retried"]))
    failing_df = spark.range(8).selectExpr(
        "id AS key", "if(id < 7, 'x', raise_error('disk gone')) AS value"
    )
    with pytest.raises(Exception, match="disk gone"):
        table.append("b", failing_df)
    assert collect_key_values(table) == {1: "first"}

    table.append("b", make_dataframe(spark, key=[2], value=["second"]))
    assert collect_key_values(table) == {1: "first", 2: "second"}
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_append_rejects_path_traversal_in_batch_name(spark, tmp_path):
    with pytest.raises(ValueError):
        AppendTable(spark, tmp_path, KEY_VALUE_COLUMNS).append(
            "x/../..", make_dataframe(spark, key=[1], value=["a"])
        )


def test_upserts_replace_rows_before_and_after_compaction(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, KEY_VALUE_COLUMNS, ["key"], merge_every=2)
    expected = {}
    batches = [
        {1: "a", None: "b"},
        {1: "c", 2: "d"},
        {None: "e", 2: None},
        {3: "f", 1: "g"},
    ]
    for batch_id, changes in enumerate(batches):
        table.upsert(
            batch_id, make_dataframe(spark, key=changes, value=changes.values())
        )
        expected |= changes
        assert collect_key_values(table) == expected
    table.upsert(0, make_dataframe(spark, key=[1], value=["replayed"]))
    assert collect_key_values(table) == expected
    assert len({Path(file).parent for file in table.read().inputFiles()}) < len(batches)


def test_compaction_merges_small_batches_without_rewriting_large_batch(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, KEY_VALUE_COLUMNS, ["key"], merge_every=3)
    (tmp_path / "_notes.txt").write_text("not the table's")
    table.upsert(
        0,
        spark.range(20_000, numPartitions=1).selectExpr(
            "id AS key", "md5(string(id)) AS value"
        ),
    )
    for batch_id in range(1, 25):
        table.upsert(
            batch_id, make_dataframe(spark, key=[batch_id % 5], value=[str(batch_id)])
        )
        assert len(list(tmp_path.iterdir())) <= 8
    assert [collect_key_values(table)[key] for key in range(5)] == [
        "20",
        "21",
        "22",
        "23",
        "24",
    ]
    assert (tmp_path / "_notes.txt").exists() and (
        tmp_path / "batch=000000000000"
    ).exists()
    assert 20_000 < spark.read.parquet(str(tmp_path)).count() < 20_015


def test_compaction_soft_deletes_directories_from_previous_runs(
    spark, tmp_path, monkeypatch
):
    def append_batch(batch_id: int):
        table = CompactingTable(spark, tmp_path, KEY_VALUE_COLUMNS, merge_every=2)
        table.append(batch_id, make_dataframe(spark, key=[0], value=["a"]))

    append_batch(0)
    append_batch(1)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(AppendTable, "retire", lambda *_: 1 / 0)
        append_batch(2)
    assert CompactingTable(spark, tmp_path, KEY_VALUE_COLUMNS).read().count() == 3
    append_batch(2)
    assert spark.read.parquet(str(tmp_path)).count() == 3
    assert len(list(tmp_path.glob("_retired-*"))) == 2


def test_compaction_keeps_appends_idempotent_and_preserves_other_batches(
    spark, tmp_path
):
    table = AppendTable(spark, tmp_path, KEY_VALUE_COLUMNS)
    batch_names = [
        "nightly",
        f"other-{format_batch_name(1)}",
        *(f"stream-{format_batch_name(i)}" for i in range(3)),
    ]
    for value in ("first", "retried"):
        for key, batch_name in enumerate(batch_names):
            table.append(batch_name, make_dataframe(spark, key=[key], value=[value]))
            table.merge("stream-", 2, lambda df: df)
    assert table.batches() == [
        *batch_names[:2],
        f"{batch_names[3]}-from-{format_batch_name(0)}",
        batch_names[4],
    ]
    assert collect_key_values(table) == dict.fromkeys(range(5), "first")
    assert not table.has(f"other-{format_batch_name(0)}")


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    def get_file_path(table) -> Path:
        return Path(urlparse(table.inputFiles()[0]).path)

    df = spark.range(1).coalesce(1)
    existing_file = get_file_path(materialize(df))
    with scratch_scope(spark):
        scoped_files = [
            get_file_path(table)
            for table in (materialize(df), *materialize_all(a=df, b=df))
        ]
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert (
        existing_file.exists()
        and get_file_path(materialize(df)).parents[1] == existing_file.parents[1]
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_orphans_are_quarantined_with_full_row_and_foreign_key(spark, tmp_path):
    rows = {
        "activity": [{"activity_id": 1}],
        "financial_value": [
            PAYMENT,
            {"value_id": 2, "activity_id": 1},
            {"value_id": 3},
        ],
    }
    tables = Tables.from_parquet(spark, write_tables(tmp_path / "input", rows))
    counts = collect_records(check_foreign_keys(tables, tmp_path / "out", "monday"))
    report = {row.pop("reference"): row for row in counts}
    assert list(report.pop("financial_value.activity_id").values()) == [3, 1, 1, 1]
    assert [list(row.values()) for row in report.values()] == [[0, 0, 0, 0]] * 9

    (orphan,) = collect_records(spark.read.parquet(str(tmp_path / "out")))
    quarantined_row = json.loads(orphan["row_json"], parse_float=Decimal)
    assert (orphan["reference"], orphan["missing_id"]) == (
        "financial_value.activity_id",
        2**40,
    )
    assert quarantined_row["money_value"] == PAYMENT["money_value"]
    assert (
        datetime.fromisoformat(quarantined_row["changed_at"]) == PAYMENT["changed_at"]
    )
