"""Writing tables: plain, clustered for keyed reads, appended, external.

Parquet files are immutable, so every "update" writes a new version to a new
folder and an "append" adds a new folder to the table's list of locations;
existing files are never rewritten or copied.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# Cap on rows per written file, so a large partition still yields files of
# a size that scans and row-group skipping handle well.
MAX_RECORDS_PER_FILE = 5_000_000


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    cluster_by: Sequence[str] | None = None,
    num_partitions: int | None = None,
) -> str:
    """Write ``df`` as Parquet at ``path``; return the path.

    ``cluster_by`` lays the rows out for keyed reads: range-partitioned and
    sorted by those columns, so each file (and row group) covers a narrow
    key range and a lookup skips the others by their min/max statistics.
    Give a second column after a possibly hot first one, so one key that
    holds many rows is still split across files.  Without ``num_partitions``
    adaptive execution merges small neighbouring ranges, and no file holds
    more than ``MAX_RECORDS_PER_FILE`` rows.
    """
    out = df
    if cluster_by:
        if num_partitions:
            out = df.repartitionByRange(num_partitions, *cluster_by)
        else:
            out = df.repartitionByRange(*cluster_by)
        out = out.sortWithinPartitions(*cluster_by)
    out.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path)
    return path


def write_and_read(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    cluster_by: Sequence[str] | None = None,
) -> DataFrame:
    """Write ``df`` and return the stored table, read back with the same schema."""
    schema = df.schema
    write_table(df, path, mode=mode, cluster_by=cluster_by)
    return df.sparkSession.read.schema(schema).parquet(path)


def append_location(df: DataFrame, table_dir: str) -> str:
    """Append ``df`` to a table by writing it to a new folder inside ``table_dir``."""
    path = f"{table_dir.rstrip('/')}/append-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_locations(spark: SparkSession, paths: Sequence[str], schema: T.StructType) -> DataFrame:
    """One scan over every location of a layered table."""
    return spark.read.schema(schema).parquet(*paths)


def register_external(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register an external Parquet table over ``path`` without copying it.

    Dropping the table later removes only the catalogue entry; the files stay.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def write_collection(df: DataFrame, location: str, fmt: str = "parquet", mode: str = "errorifexists", **options: str) -> None:
    """Write a collection to any Spark sink; the caller chooses the mode (no silent re-append)."""
    df.write.format(fmt).mode(mode).options(**options).save(location)


def insert_into(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Append (or overwrite) rows of a registered table; columns match by position."""
    df.write.insertInto(table, overwrite=overwrite)


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Create ``table`` from ``df``, replacing any previous contents."""
    df.write.mode("overwrite").saveAsTable(table)
    return df.sparkSession.table(table)


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a table; the files of an external table stay where they are."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
