"""Declared-schema readers for the stored tables.

A data root is a folder holding one Parquet dataset per table
(``<root>/<name>.parquet``).  Every read declares the table's schema, so
nothing is inferred, and columns are pruned and filters pushed down to the
scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinemetrics.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return read_parquet(spark, table_path(root, name), TABLES[name])


def read_parquet(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read one or more Parquet locations with a declared schema."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(schema).parquet(*paths)


def read_typed(
    spark: SparkSession, path: str, stored: T.StructType, declared: dict[str, str]
) -> DataFrame:
    """Scan only the ``declared`` fields and cast them to the declared types.

    The scan itself uses the stored types (Parquet refuses to read a 64-bit
    column as 32-bit), then a projection casts.  Only the named fields reach
    the scan's read schema.
    """
    fields = {f.name: f for f in stored.fields}
    scan_schema = T.StructType([fields[name] for name in declared])
    df = spark.read.schema(scan_schema).parquet(path)
    return df.select([F.col(name).cast(kind).alias(name) for name, kind in declared.items()])


class Tables:
    """The stored tables of one data root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def movies(self) -> DataFrame:
        return self.read("movies")

    def users(self) -> DataFrame:
        return self.read("users")

    def ratings(self) -> DataFrame:
        return self.read("ratings")

    def movie_lines(self) -> DataFrame:
        return self.read("movie_lines")

    def rating_lines(self) -> DataFrame:
        return self.read("rating_lines")

    def movie_dump(self) -> DataFrame:
        return self.read("movie_dump")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Shape ``df`` to ``schema``: declared fields in order, cast, missing ones NULL.

    Stored documents are loosely typed and may lack fields; every reader
    applies the declared schema after the scan.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        source = F.col(field.name) if field.name in present else F.lit(None)
        cols.append(source.cast(field.dataType).alias(field.name))
    return df.select(cols)


def read_collection(
    spark: SparkSession,
    location: str,
    schema: T.StructType,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """Scan a whole collection from any Spark source and conform it to ``schema``.

    ``fmt`` and ``options`` pass straight to ``spark.read`` (Parquet, JSON,
    or a document-store connector where one is installed).
    """
    reader = spark.read.format(fmt).options(**options)
    return conform(reader.load(location), schema)
