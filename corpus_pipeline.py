"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinemetrics.llm import line_dedup, near_dups, private_data, queries, toxicity
from cinemetrics.llm.common import stored, table


def _toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier takes for toxic."""
    return toxicity.without_toxic(docs, queries.toxicity_weights(spark, sf_dir))


def _shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that many sources share."""
    return line_dedup.without_shared_lines(docs)


def _near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_dups.without_near_duplicates(docs)


def _private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal identifiers by the names of their kinds."""
    return private_data.without_private_data(docs)


def _packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokenized documents in sequences of 1024 tokens."""
    return queries.packed(docs)


STAGES = [
    ("toxicity", _toxicity),
    ("line_dedup", _shared_lines),
    ("near_duplicates", _near_duplicates),
    ("private_data", _private_data),
    ("packing", _packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each reads what the one before it wrote."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
