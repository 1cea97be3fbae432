"""Skew handling distributes hot keys across tasks without changing results."""

from itertools import groupby
from random import Random

import pytest

from tenderline.operators.relational import pick_one
from tenderline.operators.sequences import apply_in_sequence
from tenderline.operators.skew import (
    find_hot_keys,
    salted_many_to_many_join,
    salted_lookup_join,
)
from tests.support import assert_tables_equal, make_dataframe, collect_records

NUM_ROWS = 3000


@pytest.fixture(scope="module")
def uncoalesced(cramped_spark):
    cramped_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield cramped_spark
    cramped_spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module")
def skewed(uncoalesced):
    """Return a DataFrame in which about half of the rows have key 7 and a sixth have a null key."""
    rng = Random(1)
    keys = [
        rng.choice([7, 7, 7, None, rng.randrange(500), rng.randrange(500)])
        for _ in range(NUM_ROWS)
    ]
    ranks = [rng.choice([None, 1, 1, 2]) for _ in range(NUM_ROWS)]
    return make_dataframe(
        uncoalesced, key=keys, rank=ranks, id=range(NUM_ROWS)
    ).repartition(32, "id")


def max_partition_fraction(df) -> float:
    partition_sizes = (
        df.selectExpr("spark_partition_id() AS task", "*")
        .toArrow()["task"]
        .value_counts()
    )
    return max(partition_sizes.field("counts").to_pylist()) / NUM_ROWS


def test_only_frequent_keys_are_hot(skewed):
    hot_keys = find_hot_keys(skewed, "key")
    assert {row["key"] for row in collect_records(skewed.where(hot_keys.is_hot))} == {
        7,
        None,
    }


def test_small_input_is_not_scanned(spark):
    failing_df = spark.range(10).selectExpr(
        "CAST(raise_error('scanned') AS BIGINT) AS key"
    )
    assert not find_hot_keys(failing_df, "key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(uncoalesced, skewed, how):
    lookup_df = make_dataframe(
        uncoalesced, key=[7, 7, None, *range(0, 500, 2)], value=range(253)
    )
    assert_tables_equal(
        salted_lookup_join(skewed, lookup_df, "key", how).toArrow(),
        skewed.join(lookup_df, "key", how).toArrow(),
    )


def test_salted_lookup_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError):
        salted_lookup_join(skewed, skewed, "key", "full")


def test_salted_lookup_distributes_duplicate_rows(uncoalesced, skewed):
    duplicates_df = skewed.select("key")
    lookup_df = make_dataframe(uncoalesced, key=range(500), value=range(500))
    assert max_partition_fraction(duplicates_df.join(lookup_df, "key", "left")) > 0.5
    assert (
        max_partition_fraction(
            salted_lookup_join(duplicates_df, lookup_df, "key", "left")
        )
        < 0.25
    )


@pytest.mark.parametrize("row_id", [None, "id"])
def test_salted_lookup_distributes_hot_key_from_single_partition(
    uncoalesced, skewed, row_id
):
    lookup_df = make_dataframe(uncoalesced, key=range(500), value=range(500))
    assert (
        max_partition_fraction(
            salted_lookup_join(
                skewed.repartition(1), lookup_df, "key", "left", row_id=row_id
            )
        )
        < 0.25
    )


def test_salted_join_with_skew_on_both_sides_is_balanced_and_correct(
    uncoalesced, skewed
):
    keys = [*[7] * 100, *[8] * 300, *range(500), None]
    right_df = make_dataframe(
        uncoalesced, key=keys, value=range(len(keys))
    ).repartition(32, "value")
    joined_df = salted_many_to_many_join(
        skewed,
        right_df,
        "key",
        find_hot_keys(skewed, "key"),
        find_hot_keys(right_df, "key"),
    )
    expected = skewed.join(right_df, "key").toArrow()
    assert_tables_equal(joined_df.toArrow(), expected)
    assert max_partition_fraction(joined_df) * NUM_ROWS < 0.25 * expected.num_rows


def walked(df):
    def add_window_columns(subset_df, sequencer):
        return sequencer.walk(
            subset_df, previous=["id"], following=["id"], position="n"
        )

    return apply_in_sequence(df, ["key"], ["rank", "id"], add_window_columns)


def test_row_number_lag_and_lead_are_correct_across_blocks(skewed):
    rows = sorted(
        collect_records(walked(skewed)),
        key=lambda row: (str(row["key"]), row["rank"] or 0, row["id"]),
    )
    assert len(rows) == NUM_ROWS
    for _, group in groupby(rows, key=lambda row: row["key"]):
        sequence = list(group)
        ids = [{"id": row["id"]} for row in sequence]
        assert [row["n"] for row in sequence] == list(range(1, len(ids) + 1))
        assert [row["previous"] for row in sequence] == [None, *ids[:-1]]
        assert [row["following"] for row in sequence] == [*ids[1:], None]


def test_hot_key_sort_is_split_across_tasks(skewed):
    assert max_partition_fraction(walked(skewed)) < 0.2


def test_duplicate_rows_are_distributed_and_numbered_consecutively(skewed):
    numbered_df = walked(
        skewed.selectExpr(
            "sign(id + 1) AS key", "sign(id + 1) AS rank", "sign(id + 1) AS id"
        )
    )
    assert max_partition_fraction(numbered_df) < 0.3
    assert sorted(row["n"] for row in collect_records(numbered_df)) == list(
        range(1, NUM_ROWS + 1)
    )


def test_pick_one_ranks_nulls_lowest_and_preserves_entire_row(spark):
    values = ["a", "b", None, "d"]
    df = make_dataframe(
        spark,
        key=[1, 1, 1, None],
        rank=[None, 2, 2, None],
        id=[9, 1, 2, 3],
        value=values,
    )
    top_rows = collect_records(pick_one(df, ["key"], ["rank", "id"]))
    assert {row["key"]: (row["id"], row["value"]) for row in top_rows} == {
        1: (2, None),
        None: (3, "d"),
    }
