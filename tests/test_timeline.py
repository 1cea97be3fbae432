"""End-to-end timeline tests on synthetic purchases, with manually calculated expected results.

The as-of date is Friday 2021-05-21. Workdays are Monday to Friday, except for a holiday on Monday 2021-06-14.
"""

from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from itertools import count

import pytest

from tenderline.operators.history import build_named_timeline
from tenderline.plans import worklists
from tenderline.plans.critical_path import build_critical_paths
from tenderline.plans.timeline import (
    STATUS_COLUMNS,
    build_card_rows,
    case_files,
    entries,
    add_outcomes,
)
from tenderline.queries.defaults import DEFAULT_SETTINGS
from tenderline.sources.tables import Tables
from tenderline.vocabulary import (
    CHECKPOINT_TEMPLATE,
    FACT,
    FORECAST,
    MILLION,
    PLAN,
    Card,
)
from tests.dictionaries import (
    DELETED_CONFIG,
    NAMELESS_STATE,
    make_calendar_rows,
    make_code_rows,
)
from tests.support import make_dataframe, collect_records, write_tables

EPSILON = Decimal("1e-8")
COMMITTEES = [(17, FORECAST, "07-05"), (18, FORECAST, "07-20")]

PURCHASES = {
    "small tender": dict(price=2 * MILLION, back_office=1),
    "single supplier": dict(
        price=20 * MILLION,
        cost_estimate=20 * MILLION,
        placing_method=7,
        supplier_basis=9,
        calendar_code=1,
        duration_days=20,
        execution_date=date(2021, 8, 31),
    ),
    "very large tender": dict(
        price=600 * MILLION, placing_method=2, type_group=1, stored=COMMITTEES[1:]
    ),
    "needs a review it never gets": dict(
        price=5 * MILLION, placing_method=7, supplier_basis=1, type_group=1
    ),
    "old fact": dict(stored=[(1, FACT, "05-03")]),
    "stale card": dict(stored=[(6, FORECAST, "08-02")]),
    "stale card off the calendar": dict(stored=[(6, FORECAST, "2020-08-02")]),
    "old fact and no plan": dict(
        stored=[(11, FACT, "06-20"), (29, FACT, "05-03")], limit_date=None
    ),
    "bidding": dict(
        publishing_date=date(2021, 5, 17), bids_close=datetime(2021, 6, 1, 12)
    ),
    "executed": dict(finish_date=date(2021, 3, 1), executed_on=date(2021, 4, 30)),
    "signed without calendar": dict(finish_date=date(2021, 3, 1), calendar_code=None),
    "sits today": dict(
        placing_method=7, supplier_basis=9, stored=[(11, FACT, "05-19")]
    ),
    "has sat today": dict(
        placing_method=7, supplier_basis=9, stored=[(11, FACT, "05-19")]
    ),
    "no plan": dict(limit_date=None),
    "no calendar": dict(calendar_code=None),
    "no checkpoints": dict(contract_end_date=date(2021, 11, 1)),
    "no event": dict(is_approved_plan=True),
    "no state": dict(state=NAMELESS_STATE),
    "excluded type": dict(contract_type=34),
    "old schedule": dict(schedule_end=datetime(2020, 12, 31, 23, 59)),
    "cancelled": dict(state=498),
    "cancelled without price": dict(state=498, price=None),
    "deleted price": dict(price_config=DELETED_CONFIG),
    **{
        (millions, offset): dict(
            price=millions * MILLION + offset * EPSILON,
            cost_estimate=millions * MILLION + offset * EPSILON,
            stored=COMMITTEES,
        )
        for millions in (1, 3, 10, 50, 100, 500)
        for offset in (-1, 0, 1)
    },
}
PURCHASE_IDS = {name: 1000 + 4 * index for index, name in enumerate(PURCHASES)}
CALENDAR_ROWS = make_calendar_rows(
    date(2021, 1, 1), date(2022, 12, 31), [date(2021, 6, 14)]
)


def parse_date(text: str) -> date:
    return date.fromisoformat(f"2021-{text}"[-10:])


def make_purchase_rows(
    purchase_id: int,
    price=MILLION,
    price_config=1,
    cost_estimate=None,
    state=413,
    schedule_end=None,
    stored=(),
    bids_close=None,
    executed_on=None,
    **overrides,
):
    defaults = {
        "contract_type": 1,
        "placing_method": 14,
        "type_group": 3,
        "determination_method": 1,
        "owner_code": 1,
        "limit_date": parse_date("07-01"),
        "execution_date": parse_date("12-31"),
        "duration_days": 90,
        "calendar_code": 2,
    }
    yield "purchase", {
        "purchase_id": purchase_id,
        "lot_entity_id": purchase_id,
    } | defaults | overrides
    yield "activity", {
        "activity_id": purchase_id,
        "kind": "purchase",
        "code": f"P-{purchase_id}",
    }
    yield "activity", {
        "activity_id": purchase_id + 1,
        "kind": "schedule",
        "schedule_end": schedule_end,
    }
    yield "activity_relation", {"parent_id": purchase_id + 1, "child_id": purchase_id}
    yield "activity_record", {
        "activity_id": purchase_id,
        "state_code": state,
        "is_last": True,
    }
    for config, value in ((price_config, price), (3, cost_estimate)):
        if value is not None:
            value_fields = {"config_code": config, "money_value": Decimal(value)}
            yield "financial_value", {
                "activity_id": purchase_id,
                "changed_at": datetime(2021, 5, 20, 9),
            } | value_fields
    if bids_close:
        yield "lot_export", {
            "lot_entity_id": purchase_id,
            "tender": {"request_end": bids_close},
        }
    if executed_on:
        stage_id = purchase_id + 2
        checkpoint_id = purchase_id + 3
        checkpoint_fields = {
            "kind": "checkpoint",
            "template_code": CHECKPOINT_TEMPLATE,
            "fact_date": executed_on,
        }
        yield "activity", {"activity_id": stage_id, "kind": "stage"}
        yield "activity", {"activity_id": checkpoint_id} | checkpoint_fields
        yield "activity_relation", {"parent_id": purchase_id, "child_id": stage_id}
        yield "activity_relation", {"parent_id": stage_id, "child_id": checkpoint_id}
    for card, date_type, day in stored:
        row = {
            "card_id": card,
            "date_type": date_type,
            "version_no": 1,
            "estimated_date": parse_date(day),
        }
        yield "forecast_history", {"purchase_id": purchase_id} | row


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rows_by_table = defaultdict(
        list, code_list=make_code_rows(), work_calendar=CALENDAR_ROWS
    )
    row_ids = count()
    for name, spec in PURCHASES.items():
        for table, row in make_purchase_rows(PURCHASE_IDS[name], **spec):
            rows_by_table[table].append(
                dict.fromkeys(["record_id", "value_id", "history_id"], next(row_ids))
                | row
            )
    return Tables.from_parquet(
        spark, write_tables(tmp_path_factory.mktemp("by-hand"), rows_by_table)
    )


@pytest.fixture(scope="module")
def results(tables):
    outcomes_df = add_outcomes(
        case_files(tables, DEFAULT_SETTINGS), entries(tables, DEFAULT_SETTINGS)
    )
    by_id = {
        row["purchase_id"]: row
        for row in collect_records(outcomes_df.select(*STATUS_COLUMNS, "timeline"))
    }
    return {name: by_id[purchase_id] for name, purchase_id in PURCHASE_IDS.items()}


def dates(result: dict, date_type: int = FORECAST) -> dict[int, date]:
    rows = (row for row in result["timeline"] if row["date_type"] == date_type)
    return {row["card_id"]: row["estimated_date"] for row in rows}


def count_workdays(result: dict, start_card: int, end_card: int) -> int:
    due = {card: parse_date(day) for card, _, day in COMMITTEES} | dates(result)
    return sum(
        due[start_card] < day["working_date"] <= due[end_card]
        for day in CALENDAR_ROWS
        if day["working_date"]
    )


def format_timeline(result: dict) -> str:
    def format_entry(row: dict) -> str:
        if row["date_type"] is None:
            return str(row["card_id"])
        type_label = {PLAN: "plan", FORECAST: "", FACT: "fact"}[row["date_type"]]
        days = row["deviation_days"]
        deviation = {None: "", 2: f"+{days}", 3: f"~{days}"}[row["indication"]]
        return f"{row['card_id']}{type_label}={row['estimated_date']:%m-%d}{deviation}"

    return " ".join(map(format_entry, result["timeline"]))


@pytest.mark.parametrize(
    "name, expected",
    [
        (
            "small tender",
            "1=05-25 2=06-03 4=06-03 5 7=06-15 9=06-15 10=06-15 11=06-16 22=07-06 23plan=07-01 23=07-14+13 "
            "25 26=08-04 27=08-17 28 29=08-20 30=09-01 31 32plan=12-31 32=11-30~31",
        ),
        (
            "single supplier",
            "1=05-25 4=05-26 5 6=06-03 7=06-15 8=06-17 9=06-17 10=06-17 11=06-18 15=06-22 16=07-01 21 "
            "22=07-20 25 29=07-21 30=08-04 31 32plan=08-31 32=09-01+1",
        ),
        (
            "very large tender",
            "1=05-25 4=05-26 5 6=06-03 7=06-15 9=06-15 10=06-15 11=06-16 14=06-21 16=07-08 19=08-09 21 "
            "22=07-20 23plan=07-01 23=08-17+47 25 26=09-07 27=09-16 28 29=09-21 30=10-01 31 "
            "32plan=12-31 32=12-30~1",
        ),
        (
            "needs a review it never gets",
            "1=05-25 4=05-26 5 7=06-04 9=06-04 10=06-04 11=06-07",
        ),
    ],
    ids=lambda value: value[:28],
)
def test_full_timeline_matches_expected(results, name, expected):
    assert format_timeline(results[name]) == expected


@pytest.mark.parametrize(
    "name, status, card_id, error, last_row",
    [
        ("small tender", "ok", None, None, "32=11-30~31"),
        ("needs a review it never gets", "failed", 22, "missing_anchor", "11=06-07"),
        ("no event", "failed", 22, "missing_fact_event", "11=06-07"),
        ("no plan", "failed", 23, "missing_plan", "22=06-18"),
        ("no calendar", "failed", 32, "missing_calendar_id", "32plan=12-31"),
        ("no checkpoints", "failed", 32, "missing_anchor", "32plan=11-01"),
        ("no state", "not_found", None, "not_found", ""),
        ("excluded type", "excluded", None, None, ""),
        ("old schedule", "excluded", None, None, ""),
        ("cancelled", "cancelled", None, None, ""),
        ("cancelled without price", "no_price", None, None, "5"),
        ("deleted price", "no_start", None, None, ""),
    ],
)
def test_reports_final_status_and_error(
    results, name, status, card_id, error, last_row
):
    result = results[name]
    assert (result["status"], result["card_id"], result["error"]) == (
        status,
        card_id,
        error,
    )
    assert format_timeline(result).rpartition(" ")[2] == last_row
    assert (result["message"] is None) == (error is None)
    assert result["rows_made"] == len(result["timeline"])


def test_stored_fact_takes_precedence_over_new_forecast(results):
    assert dates(results["old fact"])[1] == parse_date("05-25")
    assert dates(results["old fact"])[4] == parse_date("05-24")


def test_stored_date_of_inapplicable_card_is_still_used_as_anchor(results):
    assert 6 not in dates(results["stale card"])
    assert dates(results["stale card"])[7] == parse_date("08-11")


def test_documents_card_falls_back_to_next_anchor_when_outside_calendar_range(results):
    assert dates(results["stale card off the calendar"])[7] == parse_date("06-04")


@pytest.mark.parametrize(
    "millions, card, below_at_above",
    [
        (3, 6, [0, 0, 1]),
        (3, 8, [0, 1, 1]),
        (3, 14, [0, 1, 1]),
        (10, 16, [0, 1, 1]),
        (500, 19, [0, 0, 1]),
    ],
)
def test_card_applicability_changes_at_amount_thresholds(
    results, millions, card, below_at_above
):
    assert [
        card in dates(results[millions, offset]) for offset in (-1, 0, 1)
    ] == below_at_above


@pytest.mark.parametrize(
    "amount, anchor, card, lead",
    [
        ((1, 0), 26, 27, 3),
        ((1, 1), 26, 27, 9),
        ((50, -1), 17, 16, 7),
        ((50, 0), 17, 16, 13),
        ((50, -1), 22, 23, 6),
        ((50, 0), 22, 23, 10),
        ((100, -1), 17, 16, 13),
        ((100, 0), 14, 16, 13),
        ((100, -1), 22, 23, 10),
        ((100, 0), 22, 23, 6),
        ((500, 0), 18, 23, 6),
        ((500, 1), 19, 23, 6),
    ],
)
def test_lead_times_change_at_amount_thresholds(results, amount, anchor, card, lead):
    assert count_workdays(results[amount], anchor, card) == lead


def test_critical_path_follows_cards_that_determine_final_date(tables):
    paths = defaultdict(list)
    for step in sorted(
        collect_records(build_critical_paths(tables, DEFAULT_SETTINGS)),
        key=lambda step: step["step_no"],
    ):
        paths[step["purchase_id"]].append(step)

    def summarize_path(name: str) -> tuple:
        steps = paths[PURCHASE_IDS[name]]
        return (
            steps[0]["cause"],
            steps[0]["after_card_id"],
            [step["card_id"] for step in steps],
        )

    tender_cards = [9, 10, 11, 22, 23, 26, 27, 30, 32]
    assert summarize_path("small tender") == (
        "price_change",
        None,
        [1, 2, 7, *tender_cards],
    )
    assert summarize_path("old fact") == ("overdue", None, [4, 7, *tender_cards])
    assert summarize_path("stale card") == ("stored_forecast", 6, [7, *tender_cards])
    assert summarize_path("very large tender") == (
        "stored_forecast",
        18,
        [19, 23, 26, 27, 30, 32],
    )
    assert [
        step["workdays_added"] for step in paths[PURCHASE_IDS["very large tender"]]
    ] == [None, 6, 15, 7, 11, 64]
    assert {step["is_whole_timeline"] for step in paths[PURCHASE_IDS["no plan"]]} == {
        False
    }
    assert summarize_path("bidding") == ("fact", 26, [27, 30, 32])
    assert not paths.keys() & {
        PURCHASE_IDS["cancelled"],
        PURCHASE_IDS["executed"],
        PURCHASE_IDS["signed without calendar"],
    }


def group_by_purchase_name(df, *columns: str) -> dict:
    names_by_id = {purchase_id: name for name, purchase_id in PURCHASE_IDS.items()}
    grouped = defaultdict(list)
    for purchase_id, *values in (
        df.select("purchase_id", *columns).orderBy(*columns).collect()
    ):
        grouped[names_by_id[purchase_id]].append(tuple(values))
    return grouped


def test_every_unfinished_purchase_has_next_milestone_or_blocker(tables):
    columns = (
        "status",
        "reached_card_id",
        "next_card_id",
        "due_on",
        "steps_ahead",
        "blocking_card_id",
    )
    milestones = group_by_purchase_name(
        worklists.find_next_milestones(tables, DEFAULT_SETTINGS), *columns
    )
    assert milestones["small tender"] == [
        ("ok", None, 1, parse_date("05-25"), 14, None)
    ]
    assert milestones["bidding"] == [("ok", 23, 26, parse_date("06-01"), 5, None)]
    assert milestones["no plan"] == [("failed", None, 1, parse_date("05-25"), 8, 23)]
    assert milestones["signed without calendar"] == [("failed", 30, 32, None, 1, 32)]
    assert milestones["deleted price"] == [("no_start", None, None, None, None, None)]
    assert PURCHASES.keys() - milestones.keys() == {
        "executed",
        "cancelled",
        "excluded type",
        "old schedule",
    }


def test_stale_dates_are_listed_with_dependent_cards(tables):
    assert group_by_purchase_name(
        worklists.find_stale_dates(tables, DEFAULT_SETTINGS),
        "card_id",
        "reason",
        "steered_card_id",
    ) == {
        "old fact": [(1, "lost_its_evidence", 4)],
        "stale card": [(6, "no_longer_applies", 7)],
        "old fact and no plan": [(11, "lost_its_evidence", 22)],
        "sits today": [(11, "lost_its_evidence", 15)],
        "has sat today": [(11, "lost_its_evidence", 15)],
    }


def test_blockers_are_ranked_by_purchase_count_then_amount(tables):
    ranked_df = worklists.summarize_blockers(tables, DEFAULT_SETTINGS).select(
        "blocker_rank", "card_id", "error", "purchases"
    )
    assert sorted(ranked_df.collect()) == [
        (1, 23, "missing_plan", 2),
        (1, 32, "missing_calendar_id", 2),
        (3, 22, "missing_anchor", 1),
        (4, 22, "missing_fact_event", 1),
        (4, 32, "missing_anchor", 1),
    ]


def test_approvals_are_due_by_notice_date_and_draft_by_signing_date(tables):
    findings = group_by_purchase_name(
        worklists.find_bypassed_approvals(tables, DEFAULT_SETTINGS),
        "card_id",
        "finding",
        "committed_date",
    )
    assert findings["bidding"] == [
        (card, "missing", parse_date("05-17")) for card in (4, 7, 9, 10)
    ]
    assert findings["executed"] == [
        (card, "missing", parse_date("03-01")) for card in (4, 7, 9, 10, 29)
    ]
    assert len(findings) == 3


def test_card_state_confirms_same_day_meeting_as_fact(spark, tables):
    pending_id = PURCHASE_IDS["sits today"]
    confirmed_id = PURCHASE_IDS["has sat today"]
    states_df = make_dataframe(
        spark,
        purchase_id=[pending_id, pending_id, confirmed_id, confirmed_id, None],
        card_id=[15, 11, 15, 15, 15],
        state_id=[1, 2, 2, 2, 2],
    )

    def get_date_types(inputs: Tables) -> list[int]:
        rows = {
            row["purchase_id"]: row
            for row in collect_records(
                build_card_rows(inputs, DEFAULT_SETTINGS, [Card.OVERSIGHT])
            )
        }
        assert (
            rows[pending_id]["estimated_date"]
            == rows[confirmed_id]["estimated_date"]
            == DEFAULT_SETTINGS.today
        )
        return [rows[pending_id]["date_type"], rows[confirmed_id]["date_type"]]

    assert get_date_types(tables) == [FORECAST, FORECAST]
    assert get_date_types(tables.replace(card_state=states_df)) == [FORECAST, FACT]
    with_state_df = build_named_timeline(
        tables.forecast_history, tables.codes, states_df
    ).dropna(subset="state_id")
    assert with_state_df.select("purchase_id", "card_id", "state_id").collect() == [
        (pending_id, 11, 2)
    ]
