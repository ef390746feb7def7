"""Raw text files as line tables (path, line_no, line).

``spark.read.text`` splits large files into byte ranges but yields lines without their position.  A
first pass counts the lines of each range; a line's number is its place in its range plus the lines
of the ranges before.  So one very large file spreads over the cluster like many small ones.

A stream cannot look at a file twice.  There each landed file is one row, split into lines in one task;
landing files should hold no more than some hundred thousand lines.

Line endings: a line ends at ``\\n``; a ``\\r`` before it stays on the line (the grammars remove one),
and nothing follows a final newline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"


def _lines_of(files: DataFrame, with_written_at: bool) -> DataFrame:
    pieces = files.select(
        F.col("_metadata.file_path").alias("path"),
        *([F.col("_metadata.file_modification_time").alias("written_at")] if with_written_at else []),
        F.split(F.col("value"), "\n", -1).alias("_lines"),
    )
    numbered = pieces.select(
        "path",
        *(["written_at"] if with_written_at else []),
        F.size("_lines").alias("_n"),
        F.posexplode("_lines").alias("_i", "line"),
    )
    last_empty = (F.col("_i") == F.col("_n") - 1) & (F.col("line") == "")
    return numbered.where(~last_empty).select(
        "path",
        (F.col("_i") + 1).cast("bigint").alias("line_no"),
        "line",
        *(["written_at"] if with_written_at else []),
    )


def read_text_lines(spark: SparkSession, location: str, with_written_at: bool = False) -> DataFrame:
    """Every line of the text files at ``location`` with its file and line number.

    With ``with_written_at`` the file's modification time is added as
    ``written_at`` (when the file landed).
    """
    lines = spark.read.option("lineSep", "\n").text(location).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.col("_metadata.file_size").alias("_size"),
        F.monotonically_increasing_id().alias("_at"),
        F.col("value").alias("line"),
        *([F.col("_metadata.file_modification_time").alias("written_at")] if with_written_at else []),
    )
    # One row per byte range.  The lines of a range follow one another in one task.
    ranges = lines.groupBy("path", "_start", "_size").agg(
        F.min("_at").alias("_first"), F.count("*").alias("_n"), F.sum(F.octet_length("line") + 1).alias("_bytes")
    )
    of_file = Window.partitionBy("path")
    before = F.sum("_n").over(of_file.orderBy("_start")) - F.col("_n")
    # The reader drops a byte-order mark, which the file's size still counts.
    marked = F.col("_size") - F.sum("_bytes").over(of_file) >= 2
    places = ranges.select("path", "_start", (before - F.col("_first") + 1).alias("_shift"), marked.alias("_marked"))
    numbered = lines.join(places, ["path", "_start"]).withColumn("line_no", F.col("_at") + F.col("_shift"))
    with_mark = F.when(F.col("_marked") & (F.col("line_no") == 1), F.concat(F.lit(BYTE_ORDER_MARK), F.col("line")))
    return numbered.select(
        "path",
        "line_no",
        F.coalesce(with_mark, F.col("line")).alias("line"),
        *(["written_at"] if with_written_at else []),
    )


def landed_text_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of lines of the text files landing in ``landing_dir``, with ``written_at``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _lines_of(reader.text(landing_dir, wholetext=True), with_written_at=True)
