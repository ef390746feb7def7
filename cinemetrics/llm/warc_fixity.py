"""WARC records from web pages, and a fixity audit of replicated archives by hash trees.

An archive's tree has a digest for every record, for ranges of offsets of growing width, and for
each file.  Two replicas are compared from the file digests downwards, and only the children of
differing nodes are looked at.  The records found there are matched by their own ids, as a record of
another length moves all those behind it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetrics.llm.common import stored

# Offset ranges of 256 KiB, 16 MiB and 1 GiB, then the whole file.
RANGES = (18, 24, 30, 62)


def record(url: Column, body: Column, key: Column, date: Column) -> Column:
    """A WARC resource record holding ``body`` as HTML, written at the time ``date``.

    Its id derives from ``key``, which must be unique in the archive.  A NULL body or URL is empty.
    """
    body = F.coalesce(body, F.lit("")).cast("binary")
    uuid = F.regexp_replace(F.md5(key.cast("string").cast("binary")), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Record-ID: <urn:uuid:"), uuid, F.lit(">\r\nWARC-Type: resource\r\nWARC-Date: "),
        F.date_format(F.to_utc_timestamp(date, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.sha2(body, 256),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"),
    )
    return F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))


def archive(pages: DataFrame) -> DataFrame:
    """(file, position, record) of ``pages(url, html)``: one archive file per task, rows in order."""
    numbered = pages.select("url", "html", F.monotonically_increasing_id().alias("id"))
    return stored(
        numbered.select(
            F.shiftright("id", 33).alias("file"), F.col("id").bitwiseAND((1 << 33) - 1).alias("position"),
            record(F.col("url"), F.col("html"), F.col("id"), F.current_timestamp()).alias("record"),
        ),
        "archive",
    )


def hash_tree(records: DataFrame) -> DataFrame:
    """(level, file, node, parent, size, digest, id) of ``records(file, position, record)``.

    Level 0 holds the records by their offsets, the highest level the files.  A range's digest
    covers the digests of its children in order.  Records have the id that their head names, if any.
    A NULL record is empty; records that share a position stand in the order of their digests.
    """
    before = Window.partitionBy("file").orderBy("position", "digest").rowsBetween(Window.unboundedPreceding, -1)
    record = F.coalesce("record", F.lit("").cast("binary"))
    head = F.decode(F.substring(record, 1, 120), "ISO-8859-1")
    level = records.select(
        "file", "position", F.octet_length(record).cast("long").alias("size"), F.sha2(record, 256).alias("digest"),
        F.regexp_extract(head, r"\nWARC-Record-ID: <([^>]*)>", 1).alias("id"),
    ).select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("node"), "size", "digest", "id")
    level = level.withColumn("parent", F.shiftright("node", RANGES[0]))
    levels = []
    for number, bits in enumerate(RANGES):
        level = stored(level.select(F.lit(number).alias("level"), "file", "node", "parent", "size", "digest", "id"), "tree")
        levels.append(level)
        children = F.array_sort(F.collect_list(F.struct("node", "digest")))
        above = RANGES[number + 1] - bits if number + 1 < len(RANGES) else 0
        level = level.groupBy("file", F.col("parent").alias("at")).agg(
            F.sha2(F.array_join(F.transform(children, lambda x: F.concat_ws(":", x["node"], x["digest"])), ","), 256).alias("digest"),
            F.sum("size").alias("size"),
        ).select("file", F.col("at").alias("node"), F.shiftright("at", above).alias("parent"), "size", "digest", F.lit(None).cast("string").alias("id"))
    levels.append(level.withColumn("level", F.lit(len(RANGES))))
    return reduce(DataFrame.unionByName, levels)


def damage(tree: DataFrame, replica: DataFrame) -> DataFrame:
    """(file, offset, size, replica_size, state) of the records in which two trees differ.

    ``state`` is ``changed``, ``missing`` (from the replica) or ``extra``, and ``offset`` that in the
    first tree, or in the replica for extra records.  Records are matched by id, several with one id
    in their order, and what is left by offset.  A record that only moved is no damage.
    """
    suspects = None
    for level in range(len(RANGES), -1, -1):
        sides = []
        for side in (tree, replica):
            nodes = side.where(F.col("level") == level)
            if suspects is not None:
                nodes = nodes.join(suspects, ["file", "parent"], "left_semi")
            sides.append(nodes.select("file", "node", "size", "digest", "id"))
        if level:
            other = sides[1].select("file", "node", F.col("digest").alias("other"))
            differing = sides[0].join(other, ["file", "node"], "full").where(~F.col("digest").eqNullSafe(F.col("other")))
            suspects = stored(differing.select("file", F.col("node").alias("parent")), "suspects")

    unnamed = F.when(F.col("id") == "", F.col("node"))
    again = Window.partitionBy("file", "id", unnamed).orderBy("node")
    left, right = (
        side.withColumn("turn", F.when(F.col("id") != "", F.row_number().over(again)).otherwise(-F.col("node") - 1))
        .select("file", "id", "turn", F.struct("node", "size", "digest").alias(name))
        for side, name in zip(sides, ("own", "other"))
    )
    matched = left.join(right, ["file", "id", "turn"], "full").where(
        ~F.col("own.digest").eqNullSafe(F.col("other.digest"))
    )
    both = F.col("own").isNotNull() & F.col("other").isNotNull()
    # A record whose id is damaged matches none, but still stands where it stood.
    place = F.when(both, F.col("own.node")).otherwise(F.coalesce("own.node", "other.node"))
    found = matched.groupBy("file", place.alias("offset"), F.when(both, F.col("id")).alias("matched")).agg(
        F.max("own").alias("own"), F.max("other").alias("other")
    )
    state = F.when(F.col("other").isNull(), "missing").when(F.col("own").isNull(), "extra").otherwise("changed")
    return found.select(
        "file", "offset", F.col("own.size").alias("size"), F.col("other.size").alias("replica_size"), state.alias("state")
    )
