"""Data-quality reports over the stored tables.

Each report reduces the large side (ratings) with a partial aggregate before
it meets the catalogue or user table, so joins see one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetrics.functions.columns import relative_diff


HEAVY_PAIRS = 1000  # heavy pairs kept apart at most, whatever the number of ratings


def _heavy_pairs(keyed: DataFrame, rows: int) -> list[int]:
    """Hashes of (userid, movieid) pairs that have about ``rows`` rows or more.

    They come from a sketch of fixed size.  It decides only where rows are counted, not the counts.
    """
    pair = F.xxhash64("userid", "movieid")
    top = keyed.agg(F.call_function("approx_top_k", pair, F.lit(HEAVY_PAIRS)).alias("top")).first()["top"]
    return [x["item"] for x in top or [] if x["count"] >= rows]


def _repeated_pairs(keyed: DataFrame) -> DataFrame:
    """The repeated pairs, from one shuffle and one sort of the ratings by pair.

    Ratings of a pair are ranked by rating and time, so the last of them has the numbers of distinct
    values as its ranks.
    """
    pair = Window.partitionBy("userid", "movieid")
    ranked = keyed.select(
        "*",
        F.row_number().over(pair.orderBy("rating", "ts")).alias("_row"),
        F.dense_rank().over(pair.orderBy("rating", "ts")).alias("_combos"),
    ).withColumn("_ratings", F.dense_rank().over(pair.orderBy("rating")))
    whole = ranked.select(
        "*",
        F.count(F.lit(1)).over(pair).alias("row_count"),
        F.count("rating").over(pair).alias("_rated"),
        F.min("ts").over(pair).alias("first_ts"),
        F.max("ts").over(pair).alias("last_ts"),
    )
    null_ratings = (F.col("_rated") < F.col("row_count")).cast("long")
    return whole.where("row_count >= 2 and _row = row_count").select(
        "userid",
        "movieid",
        "row_count",
        (F.col("row_count") - F.col("_combos")).alias("identical"),
        (F.col("_ratings") - null_ratings).alias("distinct_ratings"),
        "first_ts",
        "last_ts",
    )


def _repeated_heavy_pairs(keyed: DataFrame) -> DataFrame:
    """The same by aggregation in steps: exact repeats are folded first, then the rest of a pair."""
    combos = keyed.groupBy("userid", "movieid", "rating", "ts").agg(F.count(F.lit(1)).alias("_c"))
    return (
        combos.groupBy("userid", "movieid")
        .agg(
            F.sum("_c").alias("row_count"),
            F.count(F.lit(1)).alias("_combos"),
            F.count_distinct("rating").alias("distinct_ratings"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .where(F.col("row_count") >= 2)
        .select(
            "userid",
            "movieid",
            "row_count",
            (F.col("row_count") - F.col("_combos")).alias("identical"),
            "distinct_ratings",
            "first_ts",
            "last_ts",
        )
    )


def duplicate_ratings(ratings: DataFrame, heavy: int = 100_000) -> DataFrame:
    """(userid, movieid) pairs with two or more rows.

    Ratings are shuffled once, by pair.  Pairs with ``heavy`` rows or more are aggregated in steps
    instead, so a pair rated very many times never lands in one task as raw rows.
    """
    keyed = ratings.where(F.col("userid").isNotNull() & F.col("movieid").isNotNull())
    is_heavy = F.xxhash64("userid", "movieid").isin(_heavy_pairs(keyed, heavy))
    return _repeated_pairs(keyed.where(~is_heavy)).union(_repeated_heavy_pairs(keyed.where(is_heavy)))


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL values of ``key`` (partially aggregated before the shuffle)."""
    return df.where(F.col(key).isNotNull()).select(key).distinct()


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings of movie ids no catalogue document has, per movie id.

    The missing ids are found among the distinct rated ids first.  They are few, so the ratings are
    then cut down to them by a broadcast once adaptive execution has measured the list.
    """
    missing = distinct_keys(ratings, "movieid").join(distinct_keys(movies, "movieid"), "movieid", "left_anti")
    return ratings.join(missing, "movieid", "left_semi").groupBy("movieid").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("userid").alias("users")
    )


def keys_without_ratings(docs: DataFrame, ratings: DataFrame, key: str) -> DataFrame:
    """Distinct ``key`` of ``docs`` that no ratings row has."""
    return distinct_keys(docs, key).join(distinct_keys(ratings, key), key, "left_anti")


def catalog_conflicts(parsed_movies: DataFrame) -> DataFrame:
    """Movie ids that accepted catalogue lines describe in more than one way."""
    return (
        parsed_movies.groupBy("movieid")
        .agg(
            F.count_distinct(F.struct("title", "year", "genres")).alias("versions"),
            F.count(F.lit(1)).alias("lines"),
        )
        .where(F.col("versions") >= 2)
    )


def two_sided_diff(left_ids: DataFrame, right_ids: DataFrame, key: str, left: str, right: str) -> DataFrame:
    """Keys found in exactly one of two id sets, labelled with the side that has them."""
    a = distinct_keys(left_ids, key).withColumn("_l", F.lit(True))
    b = distinct_keys(right_ids, key).withColumn("_r", F.lit(True))
    return (
        a.join(b, key, "full")
        .where(F.col("_l").isNull() | F.col("_r").isNull())
        .select(key, F.when(F.col("_l").isNotNull(), F.lit(left)).otherwise(F.lit(right)).alias("side"))
    )


STATS_FIELDS = ("mean", "median", "std", "count", "total")


def stats_audit(movies: DataFrame, stats: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Documents whose stored stats disagree with recomputed statistics."""
    fresh = stats.select("movieid", *[F.col(f).alias(f"_a_{f}") for f in STATS_FIELDS])
    joined = movies.where(F.col("stats").isNotNull()).join(fresh, "movieid", "left")
    stale = F.col("_a_count").isNull()
    for f in STATS_FIELDS:
        stored = F.col("stats").getField(f)
        actual = F.col(f"_a_{f}")
        stale = stale | stored.isNull() | (relative_diff(stored.cast("double"), actual.cast("double")) > tolerance)
    return joined.select(
        "_id",
        "movieid",
        F.col("stats.count").alias("stored_count"),
        F.col("_a_count").alias("actual_count"),
        F.coalesce(stale, F.lit(True)).alias("stale"),
    )
