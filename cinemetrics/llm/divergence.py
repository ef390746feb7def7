"""How far the sources of a language differ in the words they use.

Each source's share of every term is compared with that of each other source, and with that of the
whole language.  A pair of sources is one task: it gets both sources' terms as sorted arrays, looks
the shorter one up in the longer one, and prices the terms that both have, that one of them has, and
that neither has.  The vocabulary is split into blocks of bounded size, so a task never holds more
than two such arrays of one block.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetrics.llm.common import stored

SHARE = 1_000_000_000  # what all shares of a group add up to, about
DOCUMENTS = 3  # documents of its language that a term must occur in
BLOCK = 1 << 19  # terms of a language that a task compares, about
TOP = 200  # terms reported for a source

# Lower-cases A-Z; every other ASCII character but a-z ends a term.
_LETTERS = bytes(c if c >= 128 or chr(c).islower() else ord(chr(c).lower()) if chr(c).isupper() else 32 for c in range(256))

_COSTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents with it, for each group in a batch."""
    for batch in batches:
        seen: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for lang, source, text in zip(*(batch[name].to_pylist() for name in ("lang", "source", "text"))):
            terms = text.encode().translate(_LETTERS).split()
            count, docs = seen.setdefault((lang, source), (Counter(), Counter()))
            count.update(terms)
            docs.update(set(terms))
        for (lang, source), (count, docs) in seen.items():
            columns = {
                "lang": pa.array([lang] * len(count), pa.string()),
                "source": pa.array([source] * len(count), pa.string()),
                "term": pa.array(list(count), pa.binary()).cast(pa.string()),
                "n": pa.array(count.values(), pa.int64()),
                "docs": pa.array([docs[term] for term in count], pa.int64()),
            }
            yield pa.record_batch(columns)


def _share(count: str, total: str, terms: str) -> Column:
    """The share of a term with ``count`` occurrences among ``total``, exact for any numbers."""
    number = "cast({} as decimal(20, 0))".format
    return F.expr(f"1 + {SHARE} * {number(f'{count} + 1')} div {number(f'greatest({total} + {terms}, 1)')}")


def _gap(p, q):
    """What it costs to take shares ``q`` for shares ``p``, in whole numbers."""
    return (p - q) * (p - q) // q


def _side(rows: pa.Table) -> dict:
    """The one row of a source in a pair; its lists as arrays."""
    arrays = {name: rows[name].combine_chunks().flatten().to_numpy() for name in ("ids", "shares")}
    return arrays | {name: rows[name][0].as_py() for name in ("lang", "source", "absent", "terms")}


def _price_pair(left: pa.Table, right: pa.Table) -> pa.Table:
    """What each of two sources costs under the other one's shares, over one block of terms."""
    short, long = sorted((_side(left), _side(right)), key=lambda side: len(side["ids"]))
    a, p, b, q = short["ids"], short["shares"], long["ids"], long["shares"]
    # Both arrays rise, so each search can go on from where the one before it ended.
    at = np.searchsorted(b, a)
    both = at < len(b)
    both[both] = b[at[both]] == a[both]
    only_b = np.ones(len(b), bool)
    only_b[at[both]] = False
    lacks = [np.int64(side["absent"]) for side in (short, long)]
    neither = short["terms"] - len(a) - int(only_b.sum())
    p = np.concatenate([p[both], p[~both], np.full(only_b.sum(), lacks[0])])
    q = np.concatenate([q[at[both]], np.full((~both).sum(), lacks[1]), q[only_b]])
    costs = [int(_gap(x, y).sum()) + neither * int(_gap(x0, y0)) for x, y, x0, y0 in ((p, q, *lacks), (q, p, *lacks[::-1]))]
    names = short["source"], long["source"]
    return pa.table({"lang": [short["lang"]] * 2, "source": names, "item": names[::-1], "value": costs}, _COSTS)


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def divergence(docs: DataFrame, documents: int = DOCUMENTS, top: int = TOP, block: int = BLOCK) -> DataFrame:
    """What sets each source of a language apart from the others, and by which terms.

    ``docs`` needs the columns ``text``, ``lang`` and ``source``; NULL reads as an empty string.
    Terms are runs of letters, where all beyond ASCII counts as a letter.  A language keeps those in
    at least ``documents`` of its documents.  A term's share of a group is 1 + 10^9 (n + 1) / (N + V),
    rounded down, with its n occurrences among the N of all V kept terms.

    Rows with part ``pair`` hold the cost of each other source (``item``): the sum of (p - q)^2 / q,
    each rounded down, over all kept terms, for the source's shares p and the other one's q.  Rows
    with part ``term`` hold the ``top`` terms that the source uses more than its language does, by the
    same measure.  ``rank`` counts from 1 for each source and part, ties in byte order.  A source
    without terms is compared like any other.  Repeated rows count each time.
    """
    rows = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counts = stored(
        rows.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")),
        "source_terms",
    )
    kept = stored(
        counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
        .where(F.col("docs") >= documents),
        "kept_terms",
    )
    langs = kept.groupBy("lang").agg(F.count("term").alias("terms"), F.sum("lang_n").alias("lang_total"))
    blocks = -(-(langs.agg(F.max("terms")).first()[0] or 1) // block)
    kept = kept.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int"))
    place = Window.partitionBy("lang", "block").orderBy("term")
    numbered = kept.select("lang", "term", "lang_n", "block", F.row_number().over(place).alias("id"))
    used = stored(counts.drop("docs").join(numbered, ["lang", "term"]), "used_terms")

    groups = stored(
        rows.select("lang", "source").distinct()
        .join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left").na.fill(0),
        "sources",
    )
    shared = used.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total", "terms"))

    usual = _share("lang_n", "lang_total", "terms")
    distinctive = shared.withColumn("usual", usual).where("share > usual").select(
        "lang", "source", F.col("term").alias("item"), F.expr("(share - usual) * (share - usual) div usual").alias("value")
    )
    by_term = _ranked(distinctive).where(F.col("rank") <= top)

    arrays = shared.groupBy("lang", "source", "block").agg(F.array_sort(F.collect_list(F.struct("id", "share"))).alias("used"))
    sides = (
        groups.select("lang", "source", _share("0", "total", "terms").alias("absent"),
                      F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
        .join(kept.groupBy("lang", "block").agg(F.count("term").alias("terms")), ["lang", "block"], "left")
        .join(arrays, ["lang", "source", "block"], "left")
        .select("lang", "block", "source", "absent", F.coalesce("terms", F.lit(0)).alias("terms"),
                F.coalesce("used.id", F.array().cast("array<int>")).alias("ids"),
                F.coalesce("used.share", F.array().cast("array<long>")).alias("shares"))
    )
    others = groups.select("lang", F.col("source").alias("other"))
    pair = ["lang", "block", F.least("source", "other").alias("a"), F.greatest("source", "other").alias("b")]
    sides = stored(sides, "source_arrays")
    keys = ["lang", "block", "a", "b"]
    left, right = (
        sides.join(others, ["lang"]).where(rule).select(*pair, "source", "absent", "terms", "ids", "shares").toDF(
            *keys, "source", "absent", "terms", "ids", "shares"
        )
        for rule in ("source < other", "source > other")
    )
    priced = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        _price_pair, "lang string, source string, item string, value long"
    )
    by_pair = _ranked(priced.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return by_pair.withColumn("part", F.lit("pair")).select(columns).union(
        by_term.withColumn("part", F.lit("term")).select(columns)
    )
