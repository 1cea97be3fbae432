"""Test that critical paths match the plain SQL reference timeline on messy input tables."""

from collections import defaultdict
from itertools import pairwise

import pytest

from tenderline.queries.defaults import DEFAULT_SETTINGS
from tenderline.queries.forecast import critical_path
from tenderline.queries.plain_sql import render_plain_sql
from tenderline.vocabulary import FACT, FORECAST, SIDE_CARDS
from tests.support import load_duckdb, collect_records


@pytest.fixture(scope="module")
def paths(spark, messy_dir) -> dict[int, list[dict]]:
    steps_by_purchase = defaultdict(list)
    for step in sorted(
        collect_records(critical_path(spark, messy_dir)),
        key=lambda step: step["step_no"],
    ):
        steps_by_purchase[step["purchase_id"]].append(step)
    return steps_by_purchase


def fetch_card_dates(folder: str, from_clause: str) -> dict[int, dict[int, tuple]]:
    """Return (date_type, estimated_date) of forecasts and facts by purchase and card, in query row order."""
    card_dates = defaultdict(dict)
    rows = load_duckdb(folder).sql(
        f"SELECT purchase_id, card_id, date_type, estimated_date {from_clause}"
    )
    for purchase, card, date_type, estimated_date in rows.fetchall():
        if date_type in (FORECAST, FACT):
            card_dates[purchase][card] = (date_type, estimated_date)
    return card_dates


@pytest.fixture(scope="module")
def timelines(messy_dir):
    return fetch_card_dates(
        messy_dir, f"FROM ({render_plain_sql('forecast_timeline')}) ORDER BY seq"
    )


def test_path_contains_only_forecasts_and_ends_at_open_final_card(paths, timelines):
    forecasts = {
        purchase: [
            (card, day)
            for card, (date_type, day) in cards.items()
            if date_type == FORECAST
        ]
        for purchase, cards in timelines.items()
    }
    main_cards = {
        purchase: [card for card in cards if card not in SIDE_CARDS]
        for purchase, cards in timelines.items()
    }
    unfinished = {
        purchase
        for purchase, cards in main_cards.items()
        if timelines[purchase][cards[-1]][0] == FORECAST
    }
    assert (
        paths.keys()
        == unfinished
        < {purchase for purchase, open_cards in forecasts.items() if open_cards}
    )
    for purchase, steps in paths.items():
        visited = [(step["card_id"], step["estimated_date"]) for step in steps]
        assert visited == [
            forecast for forecast in forecasts[purchase] if forecast in visited
        ]
        assert visited[-1][0] == main_cards[purchase][-1]
        assert {(step["final_card_id"], step["final_date"]) for step in steps} == {
            visited[-1]
        }


def test_each_step_depends_on_previous_step(paths, messy_dir):
    workdays = [
        day
        for day, _ in load_duckdb(messy_dir)
        .sql(render_plain_sql("workdays"))
        .fetchall()
    ]
    for steps in paths.values():
        for previous, current in pairwise(steps):
            workdays_between = sum(
                previous["estimated_date"] < day <= current["estimated_date"]
                for day in workdays
            )
            assert (current["cause"], current["after_card_id"]) == (
                "forecast",
                previous["card_id"],
            )
            assert current["workdays_added"] == workdays_between


def test_first_step_is_not_caused_by_new_forecast(paths, timelines, messy_dir):
    stored_dates = fetch_card_dates(
        messy_dir, f"FROM ({render_plain_sql('last_estimate')})"
    )
    dates_by_cause = {
        "fact": timelines,
        "stored_fact": stored_dates,
        "stored_forecast": stored_dates,
    }
    first_steps = {purchase: steps[0] for purchase, steps in paths.items()}
    assert {step["cause"] for step in first_steps.values()} >= {
        *dates_by_cause,
        "overdue",
        "checkpoint_plan",
    }
    for purchase, step in first_steps.items():
        if step["cause"] in dates_by_cause:
            date_type, _ = dates_by_cause[step["cause"]][purchase][
                step["after_card_id"]
            ]
            assert date_type == (
                FORECAST if step["cause"] == "stored_forecast" else FACT
            )
        else:
            assert step["after_card_id"] is None
            assert (
                step["cause"] != "overdue"
                or step["estimated_date"] >= DEFAULT_SETTINGS.today
            )
