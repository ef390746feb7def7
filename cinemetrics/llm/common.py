"""Helpers that the text operators share."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cinemetrics.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into a fresh folder of the shared folder and read it back.

    Later steps read the written files, so a lost executor costs no recomputation of what came
    before, and work that feeds several later steps is done once.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, data_root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data root."""
    return spark.read.parquet(f"{data_root}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
