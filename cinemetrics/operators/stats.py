"""Per-key rating statistics, exact and approximate.

Every statistic is one ``groupBy().agg()``: Spark aggregates partially on the
map side, shuffles one small buffer per key and task, and merges.  A hot key
(one movie with a tenth of all ratings, one very active user) therefore costs
no more than any other key.  The exact median uses Spark's ``median``, whose
buffer is a value -> frequency map: a handful of entries for star ratings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetrics.functions.columns import utc_year, valid_rating

# Rank accuracy of percentile_approx: rank error is at most n / accuracy.
APPROX_ACCURACY = 10_000


def exact_stats(ratings: DataFrame, by: str = "movieid") -> DataFrame:
    """Exact statistics per ``by``: mean, interpolated median, sample std, count, total.

    Rows with a NULL key or a NULL or NaN rating are skipped; repeated rows
    all count.  ``std`` divides by n - 1 and is exactly 0.0 for one rating.
    """
    n = F.count("rating")
    return (
        ratings.where(F.col(by).isNotNull() & valid_rating("rating"))
        .groupBy(by)
        .agg(
            F.avg("rating").alias("mean"),
            F.median("rating").alias("median"),
            F.when(n == 1, F.lit(0.0)).otherwise(F.stddev_samp("rating")).alias("std"),
            n.alias("count"),
            F.sum("rating").alias("total"),
        )
    )


def approx_stats(ratings: DataFrame, by: str = "movieid", accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Statistics with an approximate, observed-value median and population variance.

    ``count`` counts every row of the key, NULL ratings included; the other
    columns use the non-NULL ratings only and are NULL when there are none.
    """
    return (
        ratings.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(
            F.avg("rating").alias("mean"),
            F.sum("rating").alias("sum"),
            F.count(F.lit(1)).alias("count"),
            F.percentile_approx("rating", 0.5, accuracy).alias("median"),
            F.var_pop("rating").alias("variance"),
        )
    )


def rating_totals(ratings: DataFrame, by: str = "movieid") -> DataFrame:
    """Loader counters per movie: rating count and rating sum (NULL ratings skipped)."""
    return (
        ratings.where(F.col(by).isNotNull() & F.col("rating").isNotNull())
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("total_rating"))
    )


def row_counts(ratings: DataFrame, by: str = "userid", name: str = "ratings") -> DataFrame:
    """Number of rows per non-NULL key (NULL ratings and repeats count)."""
    return ratings.where(F.col(by).isNotNull()).groupBy(by).agg(F.count(F.lit(1)).alias(name))


def rating_histogram(ratings: DataFrame, by: str = "movieid") -> DataFrame:
    """Rows per (key, rating value); NULL and NaN ratings are skipped."""
    return (
        ratings.where(F.col(by).isNotNull() & valid_rating("rating"))
        .groupBy(by, "rating")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def approx_quantiles(
    ratings: DataFrame,
    by: str = "movieid",
    quantiles: tuple[float, ...] = (0.1, 0.5, 0.9),
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """Approximate quantiles per key (each an observed value) and the exact n."""
    qs = F.percentile_approx("rating", list(quantiles), accuracy)
    out = (
        ratings.where(F.col(by).isNotNull() & valid_rating("rating"))
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    )
    cols = [F.col(by), F.col("n")]
    for i, q in enumerate(quantiles):
        cols.append(F.col("_q").getItem(i).alias(f"p{int(round(q * 100))}"))
    return out.select(cols)


def approx_distinct(
    ratings: DataFrame, by: str = "movieid", of: str = "userid", rsd: float = 0.02
) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``of`` per key, next to the exact row count.

    The estimate is capped by the number of non-NULL ``of`` values, which
    bounds the distinct count from above.
    """
    return (
        ratings.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(
            F.approx_count_distinct(of, rsd).alias("_est"),
            F.count(of).alias("_present"),
            F.count(F.lit(1)).alias("row_count"),
        )
        .select(by, F.least("_est", "_present").alias("raters"), "row_count")
    )


def top_rated(ratings: DataFrame, min_count: int = 50, k: int = 20) -> DataFrame:
    """The k movies of highest mean rating among those with at least min_count ratings.

    Spark plans ``orderBy().limit()`` as a distributed top-k (each task keeps
    its best k, the driver merges k per task), so nothing else is gathered.
    """
    ranked = (
        exact_counts_and_means(ratings)
        .where(F.col("count") >= min_count)
        .orderBy(F.desc("mean"), F.desc("count"), F.asc("movieid"))
        .limit(k)
    )
    # At most k rows remain, so a global window over them is bounded.
    order = Window.orderBy(F.desc("mean"), F.desc("count"), F.asc("movieid"))
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "movieid", "mean", "count")


def exact_counts_and_means(ratings: DataFrame, by: str = "movieid") -> DataFrame:
    return (
        ratings.where(F.col(by).isNotNull() & valid_rating("rating"))
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias("count"), F.avg("rating").alias("mean"))
    )


def ratings_per_year(ratings: DataFrame) -> DataFrame:
    """Ratings, mean rating and distinct raters per calendar year (UTC) of ``ts``."""
    return (
        ratings.where(F.col("ts").isNotNull() & F.col("rating").isNotNull())
        .withColumn("year", utc_year("ts"))
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.avg("rating").alias("mean"),
            F.count_distinct("userid").alias("users"),
        )
    )


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user: rows, distinct movies, first and last rating time."""
    return (
        ratings.where(F.col("userid").isNotNull())
        .groupBy("userid")
        .agg(
            F.count(F.lit(1)).alias("ratings"),
            F.count_distinct("movieid").alias("movies"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
