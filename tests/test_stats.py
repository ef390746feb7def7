"""Exact and approximate statistics on the hand fixture and on generated data."""

from __future__ import annotations

import pytest
from conftest import bag
from pyspark.sql import functions as F

from cinemetrics.operators import stats


def test_exact_stats_hand(hand_ratings):
    got = {r.movieid: r for r in stats.exact_stats(hand_ratings).collect()}
    assert set(got) == {10, 20, 30, 99}
    assert (got[10]["count"], got[10].total, got[10].mean, got[10].median) == (4, 14.5, 3.625, 4.25)
    assert got[10].std == pytest.approx(1.796988, abs=1e-6)
    assert (got[20].median, got[20].std) == (4.0, pytest.approx(0.57735, abs=1e-5))
    assert (got[30].median, got[30].std) == (4.25, pytest.approx(1.06066, abs=1e-5))
    # One rating: the sample deviation is exactly 0.0, not NULL.
    assert (got[99]["count"], got[99].std) == (1, 0.0)


def test_approx_stats_hand(hand_ratings):
    got = {r.movieid: r for r in stats.approx_stats(hand_ratings).collect()}
    assert got[10].median == 4.0 and got[10].variance == pytest.approx(2.421875)
    assert got[30].median == 3.5 and got[30].variance == pytest.approx(0.5625)
    assert got[20].variance == pytest.approx(0.222222, abs=1e-6)
    assert got[99].variance == 0.0


def test_null_and_nan_ratings(spark):
    from conftest import hand_ratings_df

    df = hand_ratings_df(spark, [(1, 5, None, 1), (2, 5, float("nan"), 2), (3, 5, 4.0, 3), (None, None, 2.0, 4)])
    exact = {r.movieid: r for r in stats.exact_stats(df).collect()}
    assert exact[5]["count"] == 1 and exact[5].std == 0.0
    approx = {r.movieid: r for r in stats.approx_stats(df.where(~F.isnan("rating") | F.col("rating").isNull())).collect()}
    # count counts every row of the movie; the other statistics skip NULL ratings.
    assert approx[5]["count"] == 2 and approx[5].sum == 4.0
    only_null = hand_ratings_df(spark, [(1, 6, None, 1)])
    row = stats.approx_stats(only_null).collect()[0]
    assert row["count"] == 1 and row.mean is None and row.median is None and row.variance is None


def test_histogram_adds_up_to_counts(hand_ratings):
    hist = stats.rating_histogram(hand_ratings).groupBy("movieid").agg(F.sum("count").alias("n"))
    exact = stats.exact_stats(hand_ratings).select("movieid", F.col("count").alias("n"))
    assert bag(hist.collect()) == bag(exact.collect())


def test_approx_bounds_on_real_data(spark, data_dir):
    from cinemetrics.sources.catalog import Tables

    ratings = Tables(spark, f"{data_dir}/sf0.01").ratings()
    exact = ratings.where(F.col("movieid").isNotNull()).groupBy("movieid").agg(
        F.count_distinct("userid").alias("exact"), F.count(F.lit(1)).alias("rows")
    )
    est = stats.approx_distinct(ratings).join(exact, "movieid")
    rows = est.collect()
    assert all(abs(r.raters - r.exact) <= 0.15 * r.exact + 1 for r in rows)
    assert sum(abs(r.raters - r.exact) / max(r.exact, 1) for r in rows) / len(rows) <= 0.05
    assert all(r.raters <= r.row_count for r in rows)

    q = stats.approx_quantiles(ratings).collect()
    values = (
        ratings.where(F.col("movieid").isNotNull() & F.col("rating").isNotNull())
        .groupBy("movieid")
        .agg(F.collect_list("rating").alias("v"))
        .collect()
    )
    by_movie = {r.movieid: sorted(r.v) for r in values}
    for r in q:
        v = by_movie[r.movieid]
        n = len(v)
        assert r.n == n and r.p10 <= r.p50 <= r.p90
        for quant, x in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            below = sum(1 for y in v if y < x)
            at_or_below = sum(1 for y in v if y <= x)
            assert x in v and below <= (quant + 0.01) * n and at_or_below >= (quant - 0.01) * n


def test_top_rated_ties_and_threshold(spark):
    from conftest import hand_ratings_df

    rows = [(u, 1, 4.0, u) for u in range(3)] + [(u, 2, 4.0, u) for u in range(4)] + [(u, 3, 5.0, u) for u in range(2)]
    top = stats.top_rated(hand_ratings_df(spark, rows), min_count=3, k=5).collect()
    assert [(r["rank"], r.movieid) for r in top] == [(1, 2), (2, 1)]
