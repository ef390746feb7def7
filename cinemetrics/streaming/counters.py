"""Running totals kept in Spark's state store as rating files land.

A streaming aggregation keeps one state row per key (all-time count and
sum); in update mode each micro-batch emits the new absolute totals of the
keys it touched.  ``foreachBatch`` writes them to a folder named by the batch
id, so a replayed batch rewrites the same absolute values and nothing is
counted twice.  The current totals are the latest row per key.  No watermark
is set: totals are all-time and never drop a late rating.

The rating histogram (key, rating value) -> count is kept the same way;
exact statistics, including the interpolated median, follow from it.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinemetrics.operators import counters
from cinemetrics.sources import lines
from cinemetrics.streaming.ingest import batch_path


def accepted_stream(line_stream: DataFrame) -> DataFrame:
    """Typed ratings of the accepted lines of a line stream."""
    return lines.accepted_ratings(lines.label_rating_lines(line_stream))


def running_totals(ratings: DataFrame, key: str, with_total: bool) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("n")]
    if with_total:
        aggs.append(F.sum("rating").alias("s"))
    return ratings.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def rating_histogram(ratings: DataFrame, key: str = "movieid") -> DataFrame:
    return ratings.where(F.col(key).isNotNull()).groupBy(key, "rating").agg(F.count(F.lit(1)).alias("n"))


def start_updates(
    aggregated: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    query_name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Run a streaming aggregation in update mode, writing each batch's absolute rows.

    ``state_partitions`` fixes how many partitions the state store has (one
    per core by default).  A query takes it from the session when it first
    starts and keeps it in its checkpoint, so it is set only around the start.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            batch_path(out_dir, batch_id)
        )

    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .queryName(query_name or f"totals_{abs(hash(out_dir)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    spark = aggregated.sparkSession
    partitions = state_partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def _snapshots(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}_snapshots"


def _folder_ids(spark: SparkSession, path: str, key: str) -> set[int]:
    """Ids in the ``key=<id>`` folder names under ``path``, from the file listing (no job)."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException:  # nothing written there yet
        return set()
    pattern = re.compile(rf"/{key}=(\d+)/")
    return {int(m.group(1)) for f in files if (m := pattern.search(f))}


def _newest_snapshot(spark: SparkSession, out_dir: str) -> int | None:
    """The batch id the newest snapshot covers, or None when there is none."""
    return max(_folder_ids(spark, _snapshots(out_dir), "through"), default=None)


def latest(spark: SparkSession, out_dir: str, keys: list[str], until: int | None = None) -> DataFrame:
    """The latest written row of every key (absolute values), of batches up to ``until`` if given.

    Reads the newest snapshot (if any) and only the batch folders after it;
    partition pruning skips the folders the snapshot covers.
    """
    rows = spark.read.parquet(out_dir)
    value_cols = [c for c in rows.columns if c not in keys and c not in ("_batch", "batch_id")]
    through = _newest_snapshot(spark, out_dir)
    if until is not None:
        rows = rows.where(F.col("batch_id") <= until)
    if through is not None:
        snapshot = spark.read.parquet(f"{_snapshots(out_dir)}/through={through}")
        rows = rows.where(F.col("batch_id") > through).select(*keys, *value_cols, "_batch").unionByName(
            snapshot.select(*keys, *value_cols, "_batch")
        )
    newest = F.max_by(F.struct(*value_cols), F.col("_batch")).alias("_v")
    return rows.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def batches_since_snapshot(spark: SparkSession, out_dir: str) -> int:
    """How many batch folders the newest snapshot does not cover yet."""
    through = _newest_snapshot(spark, out_dir)
    return sum(1 for b in _folder_ids(spark, out_dir, "batch_id") if through is None or b > through)


def compact(spark: SparkSession, out_dir: str, keys: list[str]) -> int | None:
    """Write the latest rows as a snapshot covering every batch before the newest one.

    A batch starts only after the one before it is complete, but the newest may be half-written
    after a crash and is written again on a restart, so no snapshot claims it.

    Later reads start from the snapshot instead of every batch folder.  The
    batch folders are kept (a replayed batch may still rewrite its own).
    Returns the batch id the snapshot covers (None when there is nothing new to cover).
    """
    newest = max(_folder_ids(spark, out_dir, "batch_id"), default=0)
    through = max((b for b in _folder_ids(spark, out_dir, "batch_id") if b < newest), default=None)
    covered = _newest_snapshot(spark, out_dir)
    if through is None or (covered is not None and covered >= through):
        return covered
    current = latest(spark, out_dir, keys, until=through).withColumn("_batch", F.lit(through).cast("bigint"))
    current.write.mode("overwrite").parquet(f"{_snapshots(out_dir)}/through={through}")
    return through


def movie_counters(movies: DataFrame, totals: DataFrame) -> DataFrame:
    """Movie documents with stored counters plus the streamed totals (no upsert)."""
    updated = counters.increment(
        movies, totals.select("movieid", F.col("n").alias("_n"), F.col("s").alias("_s")), "movieid",
        {"ratings": "_n", "total_rating": "_s"}, upsert=False,
    )
    return updated.select("_id", "movieid", "ratings", "total_rating")


def user_counters(users: DataFrame, totals: DataFrame) -> DataFrame:
    """User documents with stored counters plus the streamed totals; new users inserted."""
    updated = counters.increment(
        users, totals.select("userid", F.col("n").alias("_n")), "userid", {"ratings": "_n"}, upsert=True
    )
    return updated.select("_id", "userid", "ratings")


def stats_from_histogram(histogram: DataFrame, key: str = "movieid") -> DataFrame:
    """Exact statistics per key from (key, rating, n) rows.

    count and total are sums over the values; std is the sample standard
    deviation around the mean (0.0 for one rating); the median is the middle
    value, or the mean of the two middle values, found from cumulative counts.
    One window per key spans only that key's distinct rating values.
    """
    by_key = Window.partitionBy(key)
    running = Window.partitionBy(key).orderBy("rating").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    h = (
        histogram.where(F.col("n") > 0)
        .withColumn("_count", F.sum("n").over(by_key))
        .withColumn("_total", F.sum(F.col("rating") * F.col("n")).over(by_key))
        .withColumn("_cum", F.sum("n").over(running))
    )
    lo = F.floor((F.col("_count") + 1) / 2)
    hi = F.floor(F.col("_count") / 2) + 1
    mean = F.col("_total") / F.col("_count")
    return h.groupBy(key).agg(
        F.first("_count").alias("count"),
        F.first("_total").alias("total"),
        F.min(F.when(F.col("_cum") >= lo, F.col("rating"))).alias("_lo"),
        F.min(F.when(F.col("_cum") >= hi, F.col("rating"))).alias("_hi"),
        F.sum(F.col("n") * (F.col("rating") - mean) * (F.col("rating") - mean)).alias("_ss"),
    ).select(
        key,
        (F.col("total") / F.col("count")).alias("mean"),
        ((F.col("_lo") + F.col("_hi")) / 2).alias("median"),
        F.when(F.col("count") == 1, F.lit(0.0)).otherwise(F.sqrt(F.col("_ss") / (F.col("count") - 1))).alias("std"),
        F.col("count").cast("bigint").alias("count"),
        "total",
    )
