from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderline.functions.calendar import WorkCalendar
from tenderline.functions.columns import (
    all_of,
    any_of,
    constant_array,
    is_in,
    nth,
    typed_null,
    translate,
    let,
)
from tenderline.functions.dates import has_elapsed, to_timestamp_ntz
from tenderline.functions.text import link, matches_any
from tests.dictionaries import make_calendar_rows
from tests.support import make_dataframe, collect_records

TODAY = date(2021, 5, 21)


def make_calendar(rows: list[dict]) -> WorkCalendar:
    return WorkCalendar(
        {row["calendar_date"]: row["working_date"] is not None for row in rows}
    )


def evaluate(spark, *columns: Column) -> list:
    return list(
        spark.range(1)
        .select([column.alias(f"c{i}") for i, column in enumerate(columns)])
        .first()
    )


def day(month_day: str) -> Column:
    return F.lit(date.fromisoformat(f"2021-{month_day}"))


def test_calendar_returns_expected_dates(spark):
    calendar = make_calendar(
        make_calendar_rows(date(2021, 1, 1), date(2022, 12, 31), [date(2021, 6, 14)])
    )
    cases = [
        (calendar.add(1, day("05-21")), "2021-05-24"),
        (calendar.add(1, day("05-22")), "2021-05-24"),
        (calendar.add(1, day("06-11")), "2021-06-15"),
        (calendar.add(0, day("05-22")), "2021-05-22"),
        (calendar.bump(day("05-21"), TODAY), "2021-05-24"),
        (calendar.bump(day("05-22"), TODAY), "2021-05-22"),
        (calendar.rebase(2, day("05-10"), TODAY), "2021-05-25"),
        (calendar.rebase(2, day("05-26"), TODAY), "2021-05-28"),
        (calendar.next_weekly_slot(day("05-24")), "2021-05-31"),
        (calendar.next_weekly_slot(day("06-13")), "2021-06-15"),
        (calendar.next_half_month_slot(day("05-14")), "2021-05-17"),
        (calendar.next_half_month_slot(day("05-15")), "2021-06-01"),
        (calendar.next_half_month_slot(day("12-31")), "2022-01-03"),
        (calendar.add_duration(day("05-21"), F.lit(3), F.lit(1)), "2021-05-26"),
        (calendar.add_duration(day("05-21"), F.lit(-3), F.lit(2)), "2021-05-18"),
        (
            calendar.shared_by(
                lambda shared: shared.after(1, shared.roll(day("06-12")))
            ),
            "2021-06-16",
        ),
    ]
    columns, expected = zip(*cases)
    assert [str(actual) for actual in evaluate(spark, *columns)] == list(expected)


def test_calendar_propagates_null_dates(spark):
    calendar = make_calendar(make_calendar_rows(date(2021, 1, 1), date(2021, 12, 31)))
    null_date = typed_null("date")
    results = evaluate(
        spark,
        calendar.add(1, null_date),
        calendar.roll(null_date),
        calendar.bump(null_date, TODAY),
        calendar.rebase(2, null_date, TODAY),
        calendar.next_weekly_slot(null_date),
        calendar.next_half_month_slot(null_date),
        calendar.between(null_date, day("05-21")),
    )
    assert set(results) == {None}


@pytest.mark.parametrize("has_workdays", [True, False])
def test_calendar_matches_brute_force_reference(spark, has_workdays):
    rows = make_calendar_rows(date(2021, 5, 1), date(2021, 6, 20), [date(2021, 5, 10)])
    workday_flags = {
        row["calendar_date"]: has_workdays and bool(row["working_date"]) for row in rows
    }
    del workday_flags[date(2021, 5, 19)], workday_flags[date(2021, 5, 30)]
    calendar = WorkCalendar(workday_flags)
    workdays = [d for d, is_workday in workday_flags.items() if is_workday]
    days = [date(2021, 4, 25) + timedelta(offset) for offset in range(65)]
    starts, counts = zip(*product(days, [None, -1, 0, 1, 2, 30, 2**31 - 1]))
    result_df = make_dataframe(spark, d=starts, n=counts).withColumns(
        {
            "added": calendar.add(F.col("n").cast("int"), F.col("d")),
            "rolled": calendar.roll(F.col("d")),
            "since": calendar.between(F.lit(TODAY), F.col("d")),
            "until": calendar.between(F.col("d"), F.lit(TODAY)),
        }
    )
    for row in collect_records(result_df):
        start, count = row["d"], row["n"]
        dates_by_offset = [start, *(d for d in workdays if d > start)]
        in_range = (
            start in workday_flags
            and count is not None
            and 0 <= count < len(dates_by_offset)
        )
        assert row["added"] == (dates_by_offset[count] if in_range else None)
        assert row["rolled"] == next((d for d in workdays if d >= start), start)
        assert row["since"] == sum(TODAY < d <= start for d in workdays)
        assert row["until"] == sum(start < d <= TODAY for d in workdays)


def test_calendar_rejects_date_range_too_large_to_index():
    with pytest.raises(ValueError, match="work_calendar"):
        WorkCalendar({date(2021, 1, 1): True, date(9999, 12, 31): True})


def test_has_elapsed_includes_today_only_when_confirmed(spark):
    cases = [("05-20", False), ("05-21", False), ("05-21", True), ("05-22", True)]
    results = evaluate(
        spark,
        *(
            has_elapsed(day(month_day), TODAY, F.lit(confirmed))
            for month_day, confirmed in cases
        ),
    )
    assert results == [True, False, True, False]


def test_constant_array_preserves_special_characters_and_bigint_limits(spark):
    # Synthetic strings that would break an improperly escaped SQL literal.
    texts = [
        "ORG\\new\\table",
        "it's",
        "'); --",
        '"]',
        "${spark.app.name}",
        "100%_\\%",
        "Ünï\ncode",
        None,
    ]
    numbers = [-(2**63), 2**63 - 1]
    results = evaluate(
        spark, constant_array(texts, "string"), constant_array(numbers, "bigint")
    )
    assert results == [texts, numbers]


def test_to_timestamp_ntz_ignores_time_zone(spark):
    dst_gap_time = datetime(2020, 9, 27, 2, 30, 0, 1)
    results = evaluate(spark, to_timestamp_ntz(dst_gap_time), to_timestamp_ntz(TODAY))
    assert results == [dst_gap_time, datetime(2021, 5, 21)]


def test_matches_any_ignores_only_case_and_trailing_spaces(spark):
    expected = {
        "True": True,
        "TRUE  ": True,
        " true": False,
        "true\t": False,
        None: None,
    }
    assert evaluate(
        spark, *(matches_any(F.lit(text), "true") for text in expected)
    ) == list(expected.values())


def test_link_requires_non_null_code(spark):
    links = evaluate(
        spark,
        link(F.lit("A 1"), "forms/", "?view"),
        link(typed_null("string"), "forms/"),
    )
    assert links == ["forms/A 1?view", None]


def test_combinators_handle_empty_input(spark):
    results = evaluate(
        spark,
        is_in("id", []),
        all_of([]),
        any_of([]),
        translate(F.lit(1), {}, "string"),
    )
    assert results == [False, True, False, None]


def test_let_evaluates_bound_expression_once(spark):
    assert evaluate(spark, let(F.rand(), lambda x: x - x)) == [0.0]


def test_nth_evaluates_only_selected_option(spark):
    options = [*map(F.lit, "abcd"), F.raise_error("evaluated")]
    assert [
        row[0] for row in spark.range(4).select(nth(F.col("id"), options)).collect()
    ] == list("abcd")
