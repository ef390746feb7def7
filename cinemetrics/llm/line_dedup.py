"""Removal of lines that many sites share, such as licences, menus and footers.

A HyperLogLog sketch per line estimates on how many distinct sites it stands.  The sketches merge
by aggregation, so a line that a third of all documents contain costs one sketch per task.  Lines
whose estimate lies near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetrics.llm.common import stored

SITES = 10  # distinct sites from which a line is boilerplate
SKETCH = 10  # log2 of a sketch's buckets
MARGIN = 0.15  # relative distance from the threshold within which lines are counted exactly
COPY = 0.8  # share of two documents' characters in common lines from which one is a copy of the other


def _cut(lines: Column, places: Column) -> Column:
    """``lines`` without those at the rising ``places``, in time linear in the lines."""
    runs = F.arrays_zip(
        F.concat(F.array(F.lit(0)), F.transform(places, lambda x: x + 1)).alias("start"),
        F.concat(places, F.array(F.size(lines))).alias("end"),
    )
    return F.flatten(F.transform(runs, lambda x: F.slice(lines, x["start"] + 1, x["end"] - x["start"])))


def spread_lines(lines: DataFrame, sites: int = SITES) -> DataFrame:
    """(line, first) of the lines that stand on at least ``sites`` distinct sites.

    ``lines`` has ``line`` and ``site`` hashes and a ``place``; ``first`` is the smallest place.
    """
    spread = stored(
        lines.groupBy("line").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH)).alias("sites"),
            F.min("place").alias("first"),
        ).where(F.col("sites") >= sites * (1 - MARGIN)),
        "spread",
    )
    near = spread.where(F.col("sites") < sites * (1 + MARGIN)).select("line", "first")
    exact = (
        lines.join(near, "line").groupBy("line", "first")
        .agg(F.count_distinct("site").alias("sites")).where(F.col("sites") >= sites)
    )
    sure = spread.where(F.col("sites") >= sites * (1 + MARGIN))
    return sure.select("line", "first").union(exact.select("line", "first"))


def without_shared_lines(docs: DataFrame, sites: int = SITES, site: str = "source") -> DataFrame:
    """``docs`` with lines removed that stand on at least ``sites`` distinct sites.

    Needs the columns doc_id, text and the one named ``site``; all columns stay, and ``n_chars``,
    where present, is counted anew.  Lines are compared without white space at their ends; blank
    ones stay.  The first copy of a line stays, in the document with the smallest id.  A document that shares
    ``COPY`` of its own characters, and of the other's, with one such document is left whole: it is a
    copy as a whole, which is for near-duplicate removal to judge.  A NULL site is a site of its own; a NULL text stays.
    """
    key = [F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("digest")]
    lines = docs.where(F.col("text").isNotNull()).select(
        *key, F.xxhash64(F.col(site)).alias("site"), F.posexplode(F.split("text", "\n", -1)).alias("at", "value")
    ).withColumn("value", F.btrim("value", F.lit(" \t\r\x0b\x0c")))
    lines = stored(
        lines.where("value != ''").select(
            F.xxhash64("value").alias("line"), "site", F.struct("id", "digest", "at").alias("place"),
            F.length("value").alias("size"),
        ),
        "lines",
    )
    shared = spread_lines(lines, sites)
    repeated = stored(
        lines.join(shared, "line").where("place != first").select("place.*", "first", "size").distinct(), "repeated"
    )
    whole = docs.select(*key, F.length("text").alias("whole")).distinct()
    origins = whole.select(F.struct("id", "digest").alias("origin"), F.col("whole").alias("origin_whole"))
    copies = (
        repeated.groupBy("id", "digest", F.struct("first.id", "first.digest").alias("origin"))
        .agg(F.sum("size").alias("common"))
        .join(whole, ["id", "digest"]).where(F.col("common") >= COPY * F.col("whole"))
        .join(origins, "origin").where(F.col("common") >= COPY * F.col("origin_whole"))
    )
    removed = repeated.join(copies, ["id", "digest"], "left_anti").groupBy("id", "digest").agg(
        F.array_sort(F.collect_set("at")).alias("places")
    )
    fits = (docs["doc_id"].cast("long").eqNullSafe(removed["id"])) & (F.xxhash64(docs["text"]) == removed["digest"])
    places = removed["places"]
    cut = F.array_join(_cut(F.split(docs["text"], "\n", -1), places), "\n")
    new = {"text": F.when(places.isNull(), docs["text"]).otherwise(cut)}
    joined = docs.join(removed, fits, "left").select(
        *(new.get(c, docs[c]).alias(c) for c in docs.columns)
    )
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return joined
