"""Jobs over a data root's text and embedding tables, each applying one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetrics.llm import (
    chat_format,
    divergence,
    line_dedup,
    merge_dropout,
    near_dups,
    packing,
    phrases,
    private_data,
    quality,
    sharding,
    toxicity,
    vector_search,
)
from cinemetrics.llm.common import table


def near_duplicate_groups(spark: SparkSession, data_root: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` by two-word shingles at a similarity of 0.8."""
    return near_dups.near_duplicates(table(spark, data_root, "documents"), words=2)


def quality_rules(spark: SparkSession, data_root: str) -> DataFrame:
    """Counts and verdict for each document, with cutoffs per language."""
    docs, labels = table(spark, data_root, "documents"), table(spark, data_root, "labels")
    return quality.quality_verdicts(docs, labels)


def packed(docs: DataFrame) -> DataFrame:
    """The place of each piece of ``docs(doc_id, text)`` in training sequences of 1024 tokens."""
    pieces = packing.token_pieces(docs)
    return packing.pack(
        pieces.select(
            "doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
            F.crc32("ids").alias("ids_crc32"),
        )
    )


def packed_sequences(spark: SparkSession, data_root: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed(table(spark, data_root, "documents"))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training, by the checksum of its id."""
    checksum = F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary"))
    return checksum % 4 == 2


def toxicity_weights(spark: SparkSession, data_root: str):
    """Weights learned from the labelled documents that are not held out."""
    labels = table(spark, data_root, "labels").where(~held_out())
    return toxicity.train(table(spark, data_root, "documents"), labels)


def toxic_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """Toxicity score of every document; from 0.3 on it is predicted to be toxic."""
    scores = toxicity.toxicity_scores(
        table(spark, data_root, "documents"), toxicity_weights(spark, data_root)
    )
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def byte_balanced_shards(spark: SparkSession, data_root: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together."""
    return sharding.shard_by_bytes(table(spark, data_root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def private_identifiers(spark: SparkSession, data_root: str) -> DataFrame:
    """Personal identifiers in every document: counts, and where they stand."""
    found = private_data.private_spans(table(spark, data_root, "documents"))
    return found.select(
        "doc_id", *(private_data.counted("base", kind) for kind in private_data.KINDS),
        F.sha2(private_data.joined_spans("base"), 256).alias("base_sha256"),
        private_data.joined_spans("spans").alias("spans"),
    )


def documents_without_shared_lines(spark: SparkSession, data_root: str) -> DataFrame:
    """All documents, less the lines that stand on ten or more sources."""
    return line_dedup.without_shared_lines(table(spark, data_root, "documents"))


def dropout_tokens(spark: SparkSession, data_root: str) -> DataFrame:
    """Tokens of every document under merge-dropout, and whether they decode to its text."""
    docs = table(spark, data_root, "documents")
    return merge_dropout.encode(docs, rate=0.1, seed=1, check=True)


def nearest_embeddings(spark: SparkSession, data_root: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding, on whole numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors = table(spark, data_root, "embeddings").where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double")).alias("vector"),
    )
    return vector_search.top_products(vectors, "vec_id % 20 = 0", k=20)


def collocated_phrases(spark: SparkSession, data_root: str) -> DataFrame:
    """Phrases of ``documents`` that stand together more often than their words suggest."""
    return phrases.collocations(table(spark, data_root, "documents"))


def source_divergence(spark: SparkSession, data_root: str) -> DataFrame:
    """How far the sources of ``documents`` differ in the words they use, and by which."""
    return divergence.divergence(table(spark, data_root, "documents"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Sizes and checksums of formatted conversations, as read back from the formatted text."""
    chats = chat_format.conversations(chat_format.format_chats(turns))
    read = chats.withColumn("turns", chat_format.read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "in_order",
    )
