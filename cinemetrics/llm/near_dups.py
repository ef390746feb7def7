"""Near-duplicate documents: an LSH forest of sorted MinHash signatures, confirmed on full sets.

A document is the set of its distinct word shingles.  Documents with one and the same set form a
class, and only one document of a class is compared further.  Every class has a signature of
MinHash values.  Each of ``ORDERS`` orders sorts all signatures from another starting value; what
stands close together then shares a long prefix.  A document meets its ``reach`` next neighbours
in every order, so the prefix depth at which it meets others adapts to its region: short prefixes
where signatures are sparse, long ones where they are dense.

Two passes keep groups of thousands of copies cheap.  The first compares direct neighbours only,
which connects most of a group.  The second looks further, but only across the components found.
Candidates pass a test on a sketch, two bits of each MinHash value, and are then confirmed on the
full shingle sets.

More documents than a window holds may share the beginning of an order, such as thousands of edited
copies that resemble only their original.  In such a crowd every document outside the largest
component is compared with all others on the full sets.  The second pass leaves these pairs out, so
a large group whose documents are alike, but not enough for links, makes no candidates there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetrics.llm.common import stored
from cinemetrics.llm.components import components

VALUES = 128  # MinHash values in a signature
ORDERS = 16  # sorted orders, each starting with VALUES / ORDERS values of its own
REACH = 64  # neighbours met in each order by the second pass
SHARED = 4  # first values of an order that the documents of a crowd share
BLOCK = 1000  # documents of a crowd that meet as many others in one step
DIFFERING = 37  # values whose sketches may differ: 4.5 deviations above the mean at 0.8
FILTER_WORDS = 1 << 20  # 64-bit words of the filter that spares texts a shuffle
PAIRS_PER_GROUP = 4000  # candidate pairs confirmed together

_RANDOM = np.random.default_rng(20240229)
_MULTIPLIERS = _RANDOM.integers(1, 2**63, VALUES, dtype=np.uint64) | np.uint64(1)
_MASKS = _RANDOM.integers(0, 2**63, VALUES, dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles.

    Words are runs without ASCII white space, with A-Z lower-cased.  A text with fewer than
    ``words`` words is one shingle; one without words has none.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    width = min(words, len(hashes))
    if not width:
        return hashes
    mixed = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i : len(hashes) - width + 1 + i]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _signature(hashes: np.ndarray) -> np.ndarray:
    least = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(hashes), 2048):
        part = (hashes[i : i + 2048, None] ^ _MASKS) * _MULTIPLIERS
        np.minimum(least, part.min(axis=0), out=least)
    return least


def _profiler(words: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signatures, sketches = [], [], [], []
            for text in batch.column(1).to_pylist():
                hashes = shingles(text, words)
                values = _signature(hashes) >> np.uint64(40)
                sizes.append(len(hashes))
                keys.append(xxhash.xxh3_128_digest(hashes.tobytes()))
                signatures.append((values >> np.uint64(2)).astype(">u2").tobytes())
                bits = values & np.uint64(1), values >> np.uint64(1) & np.uint64(1)
                sketches.append(np.packbits(np.concatenate(bits).astype(np.uint8)).tobytes())
            columns = [batch.column(0), pa.array(sizes, pa.int64())]
            columns += [pa.array(x, pa.binary()) for x in (keys, signatures, sketches)]
            yield pa.RecordBatch.from_arrays(
                columns, ["doc_id", "n_shingles", "set_key", "signature", "sketch"]
            )

    return profile


def _places(column: pa.Array) -> np.ndarray:
    """The crowd of each row in every order, 0 for none."""
    places = np.zeros((len(column), ORDERS), np.int64)
    places[column.is_valid().to_numpy(zero_copy_only=False)] = column.flatten().to_numpy().reshape(-1, ORDERS)
    return places


def _scanner(similarity: float, reach: int, also_ends: bool):
    """Pair each row with its next ``reach`` rows of the same order and another component.

    ``also_ends`` makes this the first pass: it pairs direct neighbours only, and for pairs further
    apart returns just the ids that no pair tells, as pairs of an id with itself.  Rows that share one
    of their ``crowds`` are not paired.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail: list[np.ndarray] = []
        for batch in batches:
            rows = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
            bits = np.frombuffer(b"".join(batch.column(4).to_pylist()), np.uint64).reshape(-1, 4)
            rows += [bits, _places(batch.column(5))]
            rows = [np.concatenate(x) for x in zip(tail, rows)] if tail else rows
            order, node, component, size, bits, crowds = rows
            old = len(node) - batch.num_rows
            first, second = [], []
            for step in range(1, min(reach, len(node) - 1) + 1):
                right = np.arange(max(old, step), len(node))
                left = right - step
                near = (order[left] == order[right]) & (component[left] != component[right])
                left, right = left[near], right[near]
                unequal = bits[left] ^ bits[right]
                differing = np.bitwise_count(unequal[:, :2] | unequal[:, 2:]).sum(axis=1)
                alike = np.minimum(size[left], size[right]) >= similarity * np.maximum(
                    size[left], size[right]
                )
                alike &= differing <= DIFFERING
                left, right = left[alike], right[alike]
                met = ((crowds[left] == crowds[right]) & (crowds[left] != 0)).any(axis=1)
                a, b = node[left[~met]], node[right[~met]]
                if also_ends and step > 1:
                    a = b = np.unique(np.concatenate([a, b]))
                first.append(np.minimum(a, b))
                second.append(np.maximum(a, b))
            tail = [x[-reach:] for x in rows]
            if first:
                found = np.unique(np.stack([np.concatenate(first), np.concatenate(second)]), axis=1)
                paired = found[0] != found[1]
                found = found[:, paired | ~np.isin(found[0], found[:, paired])]
                yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["a", "b"])

    return scan


def _neighbours(nodes: DataFrame, similarity: float, reach: int, also_ends: bool) -> DataFrame:
    """Candidate pairs (a, b) from all sorted orders of ``nodes``.

    The orders are range-partitioned and sorted as one table.  Two neighbours that a partition
    boundary parts in one order meet in the others.
    """
    width = 2 * VALUES // ORDERS
    rows = nodes.select(
        F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("turn"),
        "node", "component", "n_shingles", "sketch", "crowds", "signature",
    ).select(
        F.col("turn").cast("byte").alias("turn"), "node", "component", "n_shingles", "sketch", "crowds",
        F.substring("signature", F.col("turn") * width + 1, F.lit(width)).alias("prefix"),
    )
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.repartitionByRange(parts, "turn", "prefix", "node")
        .sortWithinPartitions("turn", "prefix", "node")
        .select("turn", "node", "component", "n_shingles", "sketch", "crowds")
        .mapInArrow(_scanner(similarity, reach, also_ends), "a long, b long")
        .distinct()
    )


def _confirmer(percent: int, words: int):
    def confirm(pairs: pd.DataFrame, texts: pd.DataFrame) -> pd.DataFrame:
        sets: dict[int, list[np.ndarray]] = {}
        for node, text in zip(texts["node"], texts["text"]):
            sets.setdefault(node, []).append(shingles(text, words))
        root: dict[int, int] = {}

        def find(x: int) -> int:
            while root.setdefault(x, x) != x:
                root[x] = x = root[root[x]]
            return x

        links = []
        for a, b in zip(pairs["a"], pairs["b"]):
            if find(a) == find(b):
                continue  # connected by links of this group already
            for x in sets.get(a, []):
                for y in sets.get(b, []):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    if 100 * both >= percent * (len(x) + len(y) - both) and find(a) != find(b):
                        links.append((a, b))
                        root[find(a)] = find(b)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return confirm


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int, words: int) -> DataFrame:
    """The pairs whose full sets are similar enough, less those that close a circle.

    Pairs are dealt into a square of blocks by the hashes of both ids, and a text goes once to each
    block that needs it.  A document with thousands of partners is thereby spread over blocks.
    """
    pairs = stored(pairs, "candidates")
    side = max(1, round((pairs.count() / PAIRS_PER_GROUP) ** 0.5) + 1)

    def block(name: str):
        return F.pmod(F.xxhash64(name), F.lit(side))

    pairs = pairs.select("a", "b", (block("a") * side + block("b")).alias("block"))
    ends = pairs.select("block", F.explode(F.array("a", "b")).alias("node")).distinct()
    needed = ends.join(texts, "node").select(F.col("block").alias("place"), "node", "text")
    return (
        pairs.groupBy("block").cogroup(needed.groupBy("place"))
        .applyInPandas(_confirmer(percent, words), "a long, b long")
    )


def _texts_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, text) of at least the documents whose ids are in ``nodes(node)``.

    A bit filter of fixed size, broadcast as at most ``FILTER_WORDS`` rows, first drops nearly all
    other documents, so that their texts are not shuffled.  A few others may pass; what joins the
    texts to pairs takes no notice of them.  A full filter would only save less.
    """
    hashed = F.pmod(F.xxhash64("node"), F.lit(FILTER_WORDS * 64))
    bit = F.expr("shiftleft(1L, cast(hashed % 64 as int))")
    word = F.floor(F.col("hashed") / 64).alias("word")
    bits = nodes.select(hashed.alias("hashed")).groupBy(word).agg(F.bit_or(bit).alias("bits"))
    likely = docs.withColumnRenamed("doc_id", "node").withColumn("hashed", hashed).withColumn("bit", bit)
    likely = likely.withColumn("word", word).join(F.broadcast(bits), "word")
    return likely.where(F.col("bits").bitwiseAND(F.col("bit")) != 0).select("node", "text")


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``left`` shares with each set of ``right``."""
    sizes = [len(x) for x in (*left, *right)]
    rows = np.repeat(np.arange(len(sizes)), sizes)
    codes = np.unique(np.concatenate([*left, *right]), return_inverse=True)[1]
    on_left = rows < len(left)
    met = np.zeros((2, len(codes) + 1), bool)
    met[0, codes[on_left]] = met[1, codes[~on_left]] = True
    on_both = met.all(axis=0)
    rows, codes = rows[on_both[codes]], (on_both.cumsum() - 1)[codes[on_both[codes]]]
    order = np.argsort(codes)
    rows, codes = rows[order], codes[order]
    out = np.zeros((len(left), len(right)))
    for start in range(0, int(on_both.sum()), 4096):
        low, high = np.searchsorted(codes, [start, start + 4096])
        table = np.zeros((len(sizes), 4096), np.float32)
        table[rows[low:high], codes[low:high] - start] = 1
        out += table[: len(left)] @ table[len(left) :].T
    return out


def _crowd_linker(percent: int, words: int):
    def link(others: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        links = []
        if len(others) and len(members):
            left, right = ([shingles(x, words) for x in side["text"]] for side in (others, members))
            both = _common(left, right)
            sizes = np.array([len(x) for x in left])[:, None] + np.array([len(x) for x in right])
            near = (both > 0) & (100 * both >= percent * (sizes - both))
            a, b = others["node"].to_numpy(), members["node"].to_numpy()
            own, met = others["component"].to_numpy(copy=True), members["component"].to_numpy(copy=True)
            for i in range(len(a)):
                at = np.flatnonzero(near[i] & (met != own[i]))
                if len(at):  # one link to each component, which then counts as this one
                    joined, first = np.unique(met[at], return_index=True)
                    links += [(a[i], x) for x in b[at[first]]]
                    met[np.isin(met, joined)] = own[i]
                    own[np.isin(own, joined)] = own[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return link


def _crowds(nodes: DataFrame) -> DataFrame:
    """(crowd, turn, node, component) for crowds of several components that exceed the window."""
    width = 2 * VALUES // ORDERS
    rows = nodes.select(
        F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("turn"), "node", "component", "signature"
    ).select("turn", "node", "component", F.xxhash64(
        "turn", F.substring("signature", F.col("turn") * width + 1, F.lit(2 * SHARED))
    ).alias("crowd"))
    crowds = rows.groupBy("crowd").agg(
        F.count("*").alias("size"), F.min("component").alias("least"), F.max("component").alias("most")
    ).where((F.col("size") > REACH + 1) & (F.col("least") < F.col("most")))
    return rows.join(crowds.select("crowd"), "crowd")


def _with_crowds(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """``nodes`` with their crowd of each order in ``crowds``, which is NULL for nodes without any."""
    places = [F.coalesce(F.max(F.when(F.col("turn") == i, F.col("crowd"))), F.lit(0)) for i in range(ORDERS)]
    return nodes.join(rows.groupBy("node").agg(F.array(*places).alias("crowds")), "node", "left")


def _crowd_links(rows: DataFrame, docs: DataFrame, percent: int, words: int) -> DataFrame:
    """Links between the components inside the crowds of ``rows``.

    A crowd is dealt into blocks, and each block of documents outside its largest component meets
    each block of the whole crowd.
    """
    largest = rows.groupBy("crowd", "component").count().groupBy("crowd").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"),
        F.ceil(F.sum("count") / BLOCK).alias("columns"),
        F.ceil((F.sum("count") - F.max("count")) / BLOCK).alias("lines"),
    )
    texts = stored(_texts_of(docs, rows.select("node").distinct()), "crowd_texts")
    rows = rows.join(F.broadcast(largest), "crowd")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return rows.select(
            "crowd", "node", "component", F.pmod(F.xxhash64("node"), F.col(own)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other),
        ).join(texts, "node").select(
            *(F.col(x).alias(x) for x in ("crowd", "lines", "columns", "node", "component", "text"))
        )

    key = "crowd", "lines", "columns"
    others = dealt(rows.where("component != largest"), "lines", "columns")
    return others.groupBy(*key).cogroup(dealt(rows, "columns", "lines").groupBy(*key)).applyInPandas(
        _crowd_linker(percent, words), "a long, b long"
    )


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs(doc_id, text)``.

    Documents are linked when their sets of ``words``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100.  ``component_id`` is the smallest doc_id that a document reaches over
    links, and ``kept`` marks that document.  Texts that are NULL or without words have no shingles
    and link with nothing.  Rows that share a doc_id count as one document for linking.  A row
    whose doc_id is NULL links with nothing, has a NULL component and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    profiles = stored(
        docs.mapInArrow(
            _profiler(words),
            "doc_id long, n_shingles long, set_key binary, signature binary, sketch binary",
        ),
        "profiles",
    )
    full = profiles.where("n_shingles > 0 and doc_id is not null")
    classes = stored(
        full.groupBy("set_key").agg(
            F.min("doc_id").alias("node"),
            *(F.first(x).alias(x) for x in ("n_shingles", "signature", "sketch")),
        ),
        "classes",
    )
    nodes = classes.withColumn("component", F.monotonically_increasing_id())
    nodes = nodes.withColumn("crowds", F.lit(None).cast("array<long>"))
    near = stored(_neighbours(nodes, percent / 100, REACH, True), "neighbours")
    ends = near.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = stored(_texts_of(docs, ends), "texts")
    links = stored(_confirmed(near.where("a < b"), texts, percent, words), "confirmed")

    first = components(links).withColumnRenamed("id", "node")
    nodes = stored(
        classes.join(first, "node", "left").withColumn("component", F.coalesce("component", "node")),
        "labelled",
    )
    met = stored(nodes.join(texts.select("node").distinct(), "node", "left_semi"), "met")
    crowds = stored(_crowds(nodes), "crowds")
    wider = _neighbours(_with_crowds(met, crowds), percent / 100, REACH, False).where("a < b")
    links = links.union(_confirmed(wider, texts, percent, words))
    links = links.union(_crowd_links(crowds, docs, percent, words))
    found = components(links).withColumnRenamed("id", "node")

    groups = classes.select("set_key", "node").join(found, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component_id")
    )
    return (
        profiles.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left")
        .select(
            "doc_id", "n_shingles",
            F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("component_id"),
        )
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(),
                                           F.coalesce("component_id", "doc_id")))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, one for each group of near-duplicate documents, columns unchanged.

    Of several rows with the kept doc_id one stays.  Rows whose doc_id is NULL all stay.
    """
    groups = near_duplicates(docs, words, percent)
    dropped = groups.where("not kept").select("doc_id").distinct()
    known = docs.where("doc_id is not null").join(dropped, "doc_id", "left_anti")
    return known.dropDuplicates(["doc_id"]).select(docs.columns).union(
        docs.where("doc_id is null")
    )
