"""Exact top-k search by inner product, with long vectors first and bounds from partial sums.

Vectors are rotated to the principal axes of all vectors, so the first coordinates carry most of an
inner product.  They are then cut into blocks by descending length.  The block of the longest
vectors gives every query a score that it must beat.  In the other blocks, the sum over the first
coordinates plus the product of the remaining lengths bounds a score from above (Cauchy-Schwarz),
and only vectors whose bound reaches the score to beat are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetrics.llm.common import stored

BLOCK = 8192  # vectors in a block
QUERIES = 2048  # queries that meet a block together
LEADING = 0.4  # share of the coordinates summed first
EXACT = 2.0**52  # product of two lengths up to which their inner product is exact in doubles
LARGEST = 2.0**62  # squared length up to which every inner product fits into 64 bits


def _gram(width: int):
    def gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch["vector"], width)
            total += rows.T @ rows
        yield pd.DataFrame({"row": range(width), "sums": list(total)})

    return gram


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows, short ones padded with zeros."""
    out = np.zeros((len(vectors), width))
    for i, vector in enumerate(vectors):
        out[i, : len(vector)] = vector
    return out


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthonormal axes of ``vectors(vector)``, by falling share of the squared lengths."""
    parts = vectors.select("vector").mapInPandas(_gram(width), "row int, sums array<double>")
    sums = parts.select("row", F.posexplode("sums").alias("column", "value")).groupBy("row", "column").agg(
        F.sum("value").alias("value")
    ).toPandas()
    gram = np.zeros((width, width))
    gram[sums["row"], sums["column"]] = sums["value"]
    return np.linalg.eigh(gram)[1][:, ::-1]


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of two sets of vectors of whole numbers."""
    products = (left @ right.T).astype(np.int64)
    lengths = np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    long = np.flatnonzero(lengths[1] * lengths[0].max() > EXACT)
    if len(long):  # whole-number arithmetic is slower, so only these go through it
        products[:, long] = left.astype(np.int64) @ right[long].astype(np.int64).T
    return products


def _best(scores: np.ndarray, ids: np.ndarray, keep: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores among ``keep``, ties to the smaller id."""
    if len(keep) > k:
        least = np.partition(scores[keep], -k)[-k]
        keep = keep[scores[keep] >= least]
    return keep[np.lexsort((ids[keep], -scores[keep]))][:k]


def _searcher(axes: np.ndarray, k: int):
    width = len(axes)
    leading = max(1, int(LEADING * width))

    def search(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(vectors):
            return pd.DataFrame({"query": [], "query_id": [], "vec_id": [], "score": []})
        q, x = _matrix(queries["vector"], width), _matrix(vectors["vector"], width)
        q_axes, x_axes = q @ axes, x @ axes
        rest = np.linalg.norm(x_axes[:, leading:], axis=1)
        bound = q_axes[:, :leading] @ x_axes[:, :leading].T
        bound += np.linalg.norm(q_axes[:, leading:], axis=1)[:, None] * rest
        slack = 1e-9 * np.linalg.norm(q, axis=1)[:, None] * np.linalg.norm(x, axis=1) + 1e-6
        reached = bound + slack >= queries["to_beat"].to_numpy()[:, None]
        ids, rows, own = vectors["vec_id"].to_numpy(), vectors["row"].to_numpy(), queries["row"].to_numpy()
        out = []
        some = np.flatnonzero(reached.any(axis=0))
        exact = np.zeros(reached.shape, np.int64)
        exact[:, some] = _products(q, x[some])
        for i in range(len(q)):
            keep = np.flatnonzero(reached[i] & (rows != own[i]))
            best = _best(exact[i], ids, keep, k)
            out.append(pd.DataFrame({
                "query": own[i], "query_id": queries["vec_id"].iloc[i], "vec_id": ids[best],
                "score": exact[i, best],
            }))
        return pd.concat(out)

    return search


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of highest inner product for each query row.

    ``vectors`` has a long ``vec_id`` and ``vector``, an array of whole numbers as doubles.
    ``is_query`` is a SQL condition on ``vec_id``.  A row is no candidate for itself; ties go to the
    smaller id.  Shorter vectors count as padded with zeros, empty ones too.  NULL vectors, those with
    NULL or non-finite components, and those whose products may pass 64 bits take no part.
    """
    squared = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    sound = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector", squared.alias("squared"))
    sound = sound.where((F.col("squared") <= LARGEST) & F.col("vec_id").isNotNull())
    sound = stored(sound, "vectors")
    count, width = sound.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return sound.selectExpr("vec_id query_id", "0 rank", "vec_id", "0L score")
    width = max(width, 1)
    axes = principal_axes(sound, width)

    blocks = -(-count // BLOCK)
    rows = stored(
        sound.repartitionByRange(blocks, F.desc("squared"), "vec_id").select(
            "vec_id", "vector", F.monotonically_increasing_id().alias("row"), F.spark_partition_id().alias("block")
        ),
        "blocks",
    )
    last = rows.agg(F.max("block")).first()[0]
    parts = -(-count // (QUERIES * 4))
    queries = rows.where(is_query).withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)))
    search = _searcher(axes, k)
    schema = "query long, query_id long, vec_id long, score long"

    def met(asking: DataFrame, low: int, high: int) -> DataFrame:
        """Every part of the queries meets the blocks ``low`` to ``high``, in a task for each pair."""
        left = asking.withColumn("with", F.explode(F.sequence(F.lit(low), F.lit(high))))
        right = rows.where(F.col("block").between(low, high)).select(
            F.col("block").alias("with_block"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("to"),
            *(F.col(x).alias(x) for x in ("vec_id", "vector", "row")),
        )
        return left.groupBy("part", "with").cogroup(right.groupBy("to", "with_block")).applyInPandas(search, schema)

    longest = stored(
        _ranked(met(queries.withColumn("to_beat", F.lit(float("-inf"))), 0, 0), k), "longest"
    )
    beat = longest.where(F.col("rank") == k).select(F.col("query").alias("row"), F.col("score").alias("to_beat"))
    asking = queries.join(beat, "row", "left").withColumn(
        "to_beat", F.coalesce(F.col("to_beat").cast("double"), F.lit(float("-inf")))
    )
    found = longest.drop("rank")
    if last > 0:
        found = found.union(met(asking, 1, last))
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")
