"""Tests that KeySet returns the same rows regardless of the filtering strategy chosen for its size."""

import pytest

from tenderline.operators import key_sets
from tenderline.sources.scratch import materialize
from tests.support import make_dataframe


@pytest.mark.parametrize(
    "most_listed, most_broadcast, step",
    [(3, 3, " IN ("), (2, 3, "BroadcastHashJoin"), (2, 2, "SortMergeJoin")],
)
def test_key_count_selects_strategy_without_changing_result(
    cramped_spark, monkeypatch, capsys, most_listed, most_broadcast, step
):
    monkeypatch.setattr(key_sets, "MAX_LISTED_KEYS", most_listed)
    monkeypatch.setattr(key_sets, "MAX_BROADCAST_KEYS", most_broadcast)
    keys = key_sets.KeySet(make_dataframe(cramped_spark, id=[1, 1, None, 2**40, 9]))
    df = materialize(make_dataframe(cramped_spark, activity_id=[None, 1, 1, 2, 2**40]))
    filtered_df = keys.restrict(df, "activity_id")
    assert sorted(filtered_df.collect()) == [(1,), (1,), (2**40,)]
    assert set(keys.exclude(df, "activity_id").collect()) == {(None,), (2,)}
    flagged_rows = keys.mark(df, "activity_id", "is_in").collect()
    assert len(flagged_rows) == 5
    assert dict(flagged_rows) == {None: False, 1: True, 2: False, 2**40: True}
    filtered_df.explain()
    assert step in capsys.readouterr().out


def test_seek_pushes_down_large_key_set_as_range_filters(
    cramped_spark, monkeypatch, capsys
):
    monkeypatch.setattr(key_sets, "MAX_RANGES", 3)
    ids = [-7, *range(1000, 2000, 2), *range(90_000, 90_300)]
    df = materialize(cramped_spark.range(-10, 100_000))
    filtered_df = key_sets.KeySet(make_dataframe(cramped_spark, id=ids)).seek(df, "id")
    assert sorted(key for (key,) in filtered_df.collect()) == ids
    filtered_df.explain("formatted")
    assert (
        "And(GreaterThanOrEqual(id,1000),LessThanOrEqual(id,1998))"
        in capsys.readouterr().out
    )


@pytest.mark.parametrize("count, ranges", [(400, 256), (2000, 4), (20_000, 4)])
def test_seek_uses_fewer_range_predicates_for_large_key_sets(
    cramped_spark, capsys, count, ranges
):
    df = materialize(cramped_spark.range(100_000))
    filtered_df = key_sets.KeySet(cramped_spark.range(0, 5 * count, 5)).seek(
        df, "id", most_ranges=256
    )
    filtered_df.explain("formatted")
    conditions = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("Condition")
    ]
    assert max(condition.count(">=") for condition in conditions) == ranges
    assert sorted(key for (key,) in filtered_df.collect()) == list(
        range(0, 5 * count, 5)
    )
