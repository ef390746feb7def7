"""Keyed merges: counter increments (with and without upsert) and field replacement."""

from __future__ import annotations

from conftest import bag

from cinemetrics.operators import stats


def test_totals_skip_null_ratings(spark):
    from conftest import hand_ratings_df

    df = hand_ratings_df(spark, [(1, 5, None, 1), (1, 5, 2.0, 2), (None, 5, 3.0, 3)])
    assert [tuple(r) for r in stats.rating_totals(df).collect()] == [(5, 2, 5.0)]
    assert bag(stats.row_counts(df).collect()) == bag([(1, 2)])
