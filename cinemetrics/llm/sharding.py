"""Shards of nearly equal bytes by differencing, with equal texts kept together.

Texts that are equal form a group that is never split.  Groups are dealt into blocks.  Within a
block every group starts as a partial partition over all shards; the two partial partitions with
the largest spread are combined in opposite order until one is left.  The partition of a block is
again a partial partition, so blocks are combined in the same way until a single one remains.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetrics.llm.common import stored

BLOCK = 50_000  # partial partitions combined in one task


def difference(loads: list[list[int]]) -> list[list[int]]:
    """For each partial partition, the shard that each of its parts goes to.

    All partitions have as many parts as there are shards.
    """
    shards = len(loads[0])
    nodes: list[tuple] = []  # a given partition, or the two combined and the order of their parts
    heap = []
    for number, parts in enumerate(loads):
        order = sorted(range(shards), key=parts.__getitem__)
        nodes.append((order,))
        ordered = [parts[i] for i in order]
        heap.append((ordered[0] - ordered[-1], number, ordered))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, left, low = heapq.heappop(heap)
        _, right, high = heapq.heappop(heap)
        high.reverse()
        sums = [a + b for a, b in zip(low, high)]
        order = sorted(range(shards), key=sums.__getitem__)
        least = sums[order[0]]
        ordered = [sums[i] - least for i in order]  # only differences matter from here on
        nodes.append((order, left, right))
        heapq.heappush(heap, (-ordered[-1], len(nodes) - 1, ordered))
    target = [[] for _ in nodes]
    target[-1] = list(range(shards))
    out: list[list[int]] = [[] for _ in loads]
    for number in range(len(nodes) - 1, -1, -1):
        order, *children = nodes[number]
        goes = [0] * shards
        for place, part in enumerate(order):
            goes[part] = target[number][place]
        if children:
            target[children[0]], target[children[1]] = goes, goes[::-1]
        else:
            out[number] = goes
        target[number] = []
    return out


def _combiner(shards: int):
    """Combine the partial partitions of a task; return each one's shards and the task's loads."""

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        rows = pa.Table.from_batches(held)
        loads = [x + [0] * (shards - len(x)) for x in rows["loads"].to_pylist()]
        goes = difference(loads)
        total = [0] * shards
        for parts, targets in zip(loads, goes):
            for part, shard in zip(parts, targets):
                total[shard] += part
        block = TaskContext.get().partitionId()
        columns = [rows["part"].combine_chunks(), pa.array([block] * len(goes), pa.int64())]
        columns += [pa.array(goes, pa.list_(pa.int32()))]
        columns += [pa.array([total] + [None] * (len(goes) - 1), pa.list_(pa.int64()))]
        yield from pa.Table.from_arrays(columns, ["part", "block", "goes", "total"]).to_batches()

    return combine


def balanced(groups: DataFrame, shards: int) -> DataFrame:
    """(part, shard) for ``groups(part, load)``: indivisible loads over shards of nearly equal sum.

    ``part`` is a unique key of any type and ``load`` a long.
    """
    level = groups.select("part", F.array("load").alias("loads"))
    placed = None
    while True:
        blocks = -(-level.count() // BLOCK) or 1
        kind = level.schema["part"].dataType.simpleString()
        done = stored(
            level.repartition(blocks).mapInArrow(
                _combiner(shards), f"part {kind}, block long, goes array<int>, total array<long>"
            ),
            "differenced",
        )
        if placed is None:
            placed = done.select("part", "block", F.col("goes")[0].alias("shard"))
        else:
            above = done.select(F.col("part").alias("block"), F.col("block").alias("upper"), "goes")
            placed = placed.join(above, "block").select(
                "part", F.col("upper").alias("block"), F.expr("goes[shard]").alias("shard")
            )
        if blocks == 1:
            return placed.select("part", "shard")
        level = done.where("total is not null").select(
            F.col("block").alias("part"), F.col("total").alias("loads")
        )


def _number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number the rows of each shard within the task."""
    seen: dict[int, int] = {}
    for batch in batches:
        batch["chunk"] = TaskContext.get().partitionId()
        batch["slot"] = batch.groupby("shard").cumcount() + batch["shard"].map(seen).fillna(0)
        batch["slot"] = batch["slot"].astype("int64")
        for shard, count in batch["shard"].value_counts().items():
            seen[shard] = seen.get(shard, 0) + int(count)
        yield batch


def shard_by_bytes(docs: DataFrame, shards: int = 16) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs(doc_id, text)``.

    ``size`` is the text's UTF-8 bytes plus one; a NULL text counts as empty.  Rows with equal
    texts share a shard, whatever their number.  ``slot`` numbers a shard's rows from 0 without
    gaps.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.unhex(F.md5(text.cast("binary"))).alias("part"),
        ),
        "sizes",
    )
    placed = balanced(rows.groupBy("part").agg(F.sum("size").alias("load")), shards)
    numbered = stored(
        rows.join(placed, "part").select("doc_id", "size", "text_crc32", "shard")
        .mapInPandas(_number, "doc_id long, size long, text_crc32 long, shard int, chunk int, slot long"),
        "numbered",
    )
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = numbered.groupBy("shard", "chunk").count().select(
        "shard", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")
    )
    return numbered.join(starts, ["shard", "chunk"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("slot")).alias("slot")
    )
