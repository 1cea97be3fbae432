"""The slack search finds the same latest dates as a brute-force forecast run for every working day."""

from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tenderline import Tables, slack, timeline
from tenderline.operators.history import current_rows
from tenderline.plans.evidence import gather
from tenderline.queries.defaults import DEFAULT_SETTINGS
from tenderline.queries.plain_sql import render_plain_sql
from tenderline.sources.scratch import materialize
from tenderline.vocabulary import MILLION
from tests.dictionaries import make_calendar_rows, make_code_rows
from tests.support import assert_tables_equal, load_duckdb, fetch_arrow, write_tables

PRICE_FIELDS = {"config_code": 1, "changed_at": datetime(2021, 5, 20)}
IN_PREPARATION = {"state_code": 413, "is_last": True}

OPEN_CARDS_SQL = f"""
CREATE TABLE run AS {render_plain_sql("forecast_timeline")};
CREATE TABLE stored AS {render_plain_sql("last_estimate")};
CREATE TABLE days AS SELECT calendar_date AS day FROM work_calendar WHERE calendar_date = working_date;
CREATE TABLE open_cards AS
SELECT purchase_id, own.card_id, own.estimated_date AS forecast_date,
       notice.estimated_date AS notice_date, limit_date
FROM (FROM run UNION ALL BY NAME FROM stored WHERE card_id IN (17, 18)) own
ANTI JOIN (FROM stored WHERE date_type = 3) USING (purchase_id, card_id)
JOIN (FROM run WHERE card_id = 23 AND date_type = 2) notice USING (purchase_id)
JOIN purchase USING (purchase_id)
WHERE own.card_id < 23 AND own.date_type = 2;
CREATE TABLE trials AS
SELECT row_number() OVER () AS trial, purchase_id, card_id, day
FROM open_cards JOIN days ON day > '2021-05-21' AND day <= limit_date
WHERE limit_date IN (SELECT calendar_date FROM work_calendar)
"""
LATEST_DATES_SQL = """
SELECT purchase_id, card_id, forecast_date, latest_date,
       (SELECT count_if(forecast_date < day AND day <= latest_date)
             - count_if(latest_date < day AND day <= forecast_date)
        FROM days HAVING latest_date IS NOT NULL)::INT AS slack_days,
       notice_date, limit_date
FROM open_cards
LEFT JOIN (
    SELECT purchase_id, card_id, max(day) AS latest_date FROM trials JOIN in_time USING (trial) GROUP BY ALL
)
USING (purchase_id, card_id)
"""


def brute_force_latest_dates(tables: Tables, input_dir: str):
    """Find the latest on-time date for each open card by trying every candidate day.

    Each trial replicates the purchase and stores the candidate day as a fact for that card.
    """
    connection = load_duckdb(input_dir)
    connection.sql(OPEN_CARDS_SQL)
    trials_df = materialize(
        tables.spark.createDataFrame(fetch_arrow(connection, "FROM trials"))
    )

    def replicate(df):
        joined_df = df.join(trials_df.select("purchase_id", "trial"), "purchase_id")
        return joined_df.withColumn("purchase_id", F.col("trial")).drop("trial")

    facts_df = trials_df.selectExpr(
        "trial AS purchase_id",
        "card_id",
        "3 AS date_type",
        "9999 AS version_no",
        "day AS estimated_date",
    )
    history_df = replicate(current_rows(tables.forecast_history)).unionByName(
        facts_df, allowMissingColumns=True
    )
    evidence_df = replicate(materialize(gather(tables, DEFAULT_SETTINGS)))
    timeline_df = timeline(
        tables.replace(forecast_history=history_df), DEFAULT_SETTINGS, evidence_df
    )
    on_time_df = timeline_df.where(
        "card_id = 23 AND date_type = 2 AND indication = 3"
    ).select("purchase_id")
    return fetch_arrow(
        connection.register("in_time", on_time_df.toDF("trial").toArrow()),
        LATEST_DATES_SQL,
    )


def make_priced_purchases(end_date: date, *purchases: dict) -> dict[str, list[dict]]:
    """Build input rows for purchases priced the day before the run date, with no other activity."""
    rows = defaultdict(
        list,
        code_list=make_code_rows(),
        work_calendar=make_calendar_rows(date(2021, 5, 1), end_date),
    )
    for purchase_id, purchase in enumerate(purchases):
        price = PRICE_FIELDS | {"money_value": Decimal(purchase.pop("price"))}
        rows["purchase"].append(
            {"purchase_id": purchase_id, "determination_method": 1} | purchase
        )
        rows["activity"].append(
            {"activity_id": purchase_id, "kind": "purchase", "code": f"P-{purchase_id}"}
        )
        rows["activity_record"].append(
            {"record_id": purchase_id, "activity_id": purchase_id} | IN_PREPARATION
        )
        rows["financial_value"].append(
            {"value_id": purchase_id, "activity_id": purchase_id} | price
        )
    return rows


@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_slack_matches_brute_force(spark, data_dir, messy_dir, tables):
    input_dir = {"sample": str(data_dir / "sf0.001"), "messy": messy_dir}[tables]
    source_tables = Tables.from_parquet(spark, input_dir)
    expected = brute_force_latest_dates(source_tables, input_dir)
    assert 0 < expected["latest_date"].null_count < expected.num_rows
    assert_tables_equal(slack(source_tables, DEFAULT_SETTINGS).toArrow(), expected)


def test_small_purchase_matches_manual_calculation(spark, tmp_path):
    """The schedule closing on 15 July gives a notice date of 28 July, so the lot must be exported by 14 July."""
    rows = make_priced_purchases(
        date(2021, 12, 31), {"price": 1000, "limit_date": date(2021, 7, 30)}
    )
    slack_df = slack(
        Tables.from_parquet(spark, write_tables(tmp_path, rows)), DEFAULT_SETTINGS
    )
    july_day_by_card = {1: 1, 4: 2, 7: 13, 9: 13, 10: 13, 11: 14, 22: 22}
    expected = [
        (card, date(2021, 7, day), 24 if card == 22 else 27)
        for card, day in july_day_by_card.items()
    ]
    assert (
        sorted(slack_df.select("card_id", "latest_date", "slack_days").collect())
        == expected
    )


def test_slack_handles_non_monotonic_results_near_calendar_end(spark, tmp_path):
    purchases = [
        {
            "price": 600 * MILLION,
            "back_office": 1,
            "lot_entity_id": 1,
            "limit_date": date(2021, 8, day),
        }
        | {"owner_code": owner, "type_group": 1}
        for day in range(5, 32, 2)
        for owner in (12, 37)
    ]
    rows = make_priced_purchases(date(2021, 8, 31), *purchases)
    rows["lot_export"] = [
        {"lot_id": 1, "lot_entity_id": 1, "created_at": datetime(2021, 5, 3)}
    ]
    rows["forecast_history"] = [
        {
            "history_id": 100 * purchase_id + card,
            "purchase_id": purchase_id,
            "card_id": card,
            "date_type": 3,
        }
        | {"estimated_date": date(2021, 5, 20)}
        for purchase_id in range(len(purchases))
        for card in (4, 18)
    ]
    tables = Tables.from_parquet(spark, input_dir := write_tables(tmp_path, rows))
    assert_tables_equal(
        slack(tables, DEFAULT_SETTINGS).toArrow(),
        brute_force_latest_dates(tables, input_dir),
    )


def test_trials_do_not_recompute_full_timeline(spark, messy_dir, capsys):
    """Links are built only in the baseline run that the search starts from."""

    def count_plan_links(df) -> int:
        df.explain("formatted")
        return capsys.readouterr().out.count(DEFAULT_SETTINGS.link_prefix)

    tables = Tables.from_parquet(spark, messy_dir)
    assert (
        0
        < count_plan_links(slack(tables, DEFAULT_SETTINGS))
        == count_plan_links(timeline(tables, DEFAULT_SETTINGS))
    )
