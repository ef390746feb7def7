"""Continuous ingest of landed rating files.

Rating files land in a folder as line tables (path, line_no, line,
written_at).  The file source hands each landed file whole to exactly one
micro-batch, oldest first, and records progress in the checkpoint.

Exactly once: every micro-batch writes its outputs to folders named by its
batch id, replacing whatever a failed earlier attempt of the same batch left.
A batch replayed after a restart therefore rewrites the same rows instead of
adding them again, and readers take the union of the batch folders.  Nothing
is dropped for lateness: the counters are all-time totals, so no watermark is
set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cinemetrics import schemas
from cinemetrics.sources import lines

LATENESS = "1 day"


def landed_rating_lines(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of rating lines from the files landing in ``landing_dir`` (declared schema)."""
    reader = spark.readStream.schema(schemas.RATING_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def batch_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/batch_id={batch_id}"


def file_report(labelled: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Per landed file: lines, accepted, rejected, late and future-stamped lines."""
    accepted = F.col("reason").isNull()
    late = accepted & (F.col("ts") < F.col("written_at") - F.expr(f"INTERVAL {lateness}"))
    future = accepted & (F.col("ts") > F.col("written_at"))
    return labelled.groupBy("path", "written_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(accepted, F.lit(1))).alias("accepted"),
        F.count(F.when(~accepted, F.lit(1))).alias("rejected"),
        F.count(F.when(late, F.lit(1))).alias("late"),
        F.count(F.when(future, F.lit(1))).alias("future"),
    )


# Stored form of a parsed line: accepted lines keep their typed fields, rejected
# ones their text and reason; ``status`` names the partition.
STORED_LINES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("userid", T.LongType()),
        T.StructField("movieid", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)


def write_ingest_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Write one micro-batch: its parsed lines once, split into accepted and rejected
    partitions, then the per-file report computed from what was stored."""
    labelled = lines.label_rating_lines(batch)
    accepted = F.col("reason").isNull()
    shaped = labelled.select(
        "path",
        "line_no",
        F.when(~accepted, F.col("line")).alias("line"),
        "reason",
        "userid",
        "movieid",
        "rating",
        "ts",
        "written_at",
        F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
    )
    target = batch_path(f"{out_dir}/lines", batch_id)
    shaped.write.mode("overwrite").partitionBy("status").parquet(target)
    stored = batch.sparkSession.read.schema(STORED_LINES).parquet(target)
    file_report(stored).write.mode("overwrite").parquet(batch_path(f"{out_dir}/file_report", batch_id))


def start_ingest(
    stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True, query_name: str | None = None
) -> StreamingQuery:
    """Start the ingest query; ``available_now`` processes what has landed, then stops."""
    writer = (
        stream.writeStream.foreachBatch(lambda df, batch_id: write_ingest_batch(df, batch_id, out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .queryName(query_name or f"ingest_{abs(hash(out_dir)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _stored_lines(spark: SparkSession, out_dir: str, status: str) -> DataFrame:
    schema = T.StructType(STORED_LINES.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(f"{out_dir}/lines").where(F.col("status") == status)


def ingested_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every rating appended by the ingest query so far."""
    return _stored_lines(spark, out_dir, "accepted").select(*schemas.PARSED_RATINGS.fieldNames())


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every line the ingest query rejected so far."""
    return _stored_lines(spark, out_dir, "rejected").select(*schemas.REJECTS.fieldNames())


def lateness_by_file(spark: SparkSession, out_dir: str) -> DataFrame:
    """The per-file report of every landed file processed so far."""
    report = spark.read.parquet(f"{out_dir}/file_report")
    return report.groupBy("path", "written_at").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("lines", "accepted", "rejected", "late", "future")]
    )
