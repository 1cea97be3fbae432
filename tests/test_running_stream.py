"""A running streaming query picks up evidence that arrives after it starts."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq

from tenderline import vocabulary as v
from tenderline.queries.defaults import DEFAULT_SETTINGS
from tenderline.sources.tables import Tables, table_path
from tenderline.streaming.job import read_stream
from tenderline.streaming.refresh import RefreshJob
from tests.dictionaries import make_calendar_rows, make_code_rows
from tests.support import make_arrow_table, write_tables

PRICE = {
    "config_code": 1,
    "money_value": Decimal(1000),
    "changed_at": datetime(2021, 5, 20),
}
IN_PREPARATION = {"state_code": v.State.PREPARATION, "is_last": True}
TWO_PURCHASES = {
    "purchase": [{"purchase_id": n} for n in (1, 2)],
    "activity": [
        {"activity_id": n, "kind": "purchase", "code": f"P-{n}"} for n in (1, 2)
    ],
    "activity_record": [
        {"record_id": n, "activity_id": n} | IN_PREPARATION for n in (1, 2)
    ],
    "financial_value": [{"value_id": n, "activity_id": n} | PRICE for n in (1, 2)],
    "activity_log": [{"log_id": 1, "activity_id": 1, "field_name": "Comment"}],
    "code_list": make_code_rows(),
    "work_calendar": make_calendar_rows(date(2021, 5, 1), date(2021, 12, 31)),
}
PREPARED_LOG_ROW = {
    "log_id": 2,
    "activity_id": 1,
    "activity_type": v.PURCHASE_TYPE,
    "element_code": v.STATE_BOX,
    "field_name": v.STATE_FIELD,
    "old_value": str(v.State.PREPARATION),
    "logged_at": datetime(2021, 5, 21, 9),
}


def test_new_evidence_creates_fact_and_updates_downstream_forecasts(spark, tmp_path):
    input_dir = write_tables(tmp_path / "tables", TWO_PURCHASES)
    log_path = table_path(input_dir, "activity_log")
    job = RefreshJob(
        Tables.from_parquet(spark, input_dir), tmp_path / "job", DEFAULT_SETTINGS
    )
    query = job.start(read_stream(spark, log_path, "activity_log"), every="1 second")
    try:
        query.processAllAvailable()
        pq.write_table(
            make_arrow_table("activity_log", [PREPARED_LOG_ROW]),
            tmp_path / "arriving.parquet",
        )
        (tmp_path / "arriving.parquet").rename(f"{log_path}/arrived.parquet")
        query.processAllAvailable()
    finally:
        query.stop()

    early_cards_df = job.result().where("card_id IN (1, 4)")
    versions_df = early_cards_df.select(
        "purchase_id", "card_id", "date_type", "version_no", "estimated_date"
    )
    assert sorted(versions_df.collect()) == [
        (1, 1, v.FORECAST, 1, date(2021, 5, 25)),
        (1, 1, v.FACT, 1, date(2021, 5, 21)),
        (1, 4, v.FORECAST, 1, date(2021, 5, 26)),
        (1, 4, v.FORECAST, 2, date(2021, 5, 24)),
    ]
