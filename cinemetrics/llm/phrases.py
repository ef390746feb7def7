"""Words that stand together more often than chance would have it, by partitioned mining.

The texts of each language are dealt into a few shards.  A phrase that occurs often enough overall
occurs, in at least one shard, as often as that shard's part of the words demands.  So each shard is
mined completely at its lowered support, from words over pairs to longer phrases, and all that any
shard found is then counted exactly over all texts.

A shard may be far larger than a task: its tasks count their own texts, and Spark adds these counts
up.  What one step found reaches the next as a bitmap of fixed size, whatever the size of the input.
A full bitmap lets more phrases through to the next count, but never holds one back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetrics.llm.common import stored

LONGEST = 5  # words in a phrase
SUPPORT = 100  # occurrences from which a phrase counts
SHARDS = 8  # parts that are mined on their own
BITS = 1 << 27  # size of the bitmap of found phrases: 16 MB
CHUNK = 1 << 21  # bytes of text that a task looks at together
TOP = 2000  # phrases reported for a language
UNKNOWN = "und"  # the language of texts that name none

# Lower-cases A-Z, and makes every separator of pieces a line feed and every tab a space.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")
_BYTE_CODES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE, _NEXT, _MIX = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD))
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


class Words:
    """The words of a plain text, in order: where each stands, its piece and its 64-bit code."""

    def __init__(self, text: bytes):
        self.text = text
        letters = np.frombuffer(text, np.uint8)
        edges = np.diff(((letters != 32) & (letters != 10)).view(np.int8), prepend=0, append=0)
        self.starts, self.ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        self.pieces = np.searchsorted(np.flatnonzero(letters == 10), self.starts)
        # A word's code is a polynomial in its letters.  All are computed at once, from their places
        # in the whole text, and then moved to the beginning.
        powers = np.cumprod(np.full(len(letters) + 1, _BASE))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[letters] * powers[:-1])])
        backwards = np.cumprod(np.full(len(letters) + 1, _INVERSE))
        self.codes = (sums[self.ends] - sums[self.starts]) * backwards[self.starts]

    def texts(self, first: np.ndarray, length: int) -> list[str]:
        """The ``length`` words from each place in ``first`` on, with single spaces between them."""
        edges = zip(self.starts[first].tolist(), self.ends[first + length - 1].tolist())
        return [b" ".join(self.text[start:end].split()).decode("utf-8") for start, end in edges]

    def phrases(self, longest: int, keep: Callable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length: the codes of the phrases and the places of their first words.

        ``keep(length, codes)`` tells which may be frequent.  A phrase is left out at once if a part
        of it was, as it cannot be more frequent than its parts.
        """
        codes, allowed = self.codes, np.ones(len(self.codes), bool)
        for length in range(1, longest + 1):
            if length > 1:
                codes = codes[:-1] * _NEXT + self.codes[length - 1 :]
                allowed = allowed[:-1] & allowed[1:] & (self.pieces[: len(codes)] == self.pieces[length - 1 :])
            places = np.flatnonzero(allowed)
            mixed = codes[places] * _MIX
            mixed ^= mixed >> np.uint64(32)
            kept = keep(length, mixed)
            allowed[places[~kept]] = False
            yield length, mixed[kept], places[kept]


def _groups(batch: pa.RecordBatch) -> Iterator[tuple[int, Words]]:
    """The words of a batch with the columns ``part`` and ``text``, for each part, in chunks.

    Chunks end at the end of a piece, so no phrase is cut.
    """
    parts = batch["part"].to_numpy()
    for part in np.unique(parts):
        texts = batch["text"].take(pa.array(np.flatnonzero(parts == part))).to_pylist()
        plain = "\n".join(texts).encode().translate(_PLAIN)
        start = 0
        while start < len(plain):
            end = plain.find(b"\n", start + CHUNK)
            end = len(plain) if end < 0 else end
            yield int(part), Words(plain[start:end])
            start = end + 1


def _filter(found, known: int, part: int) -> Callable:
    """Lets phrases of up to ``known`` words pass only if the bitmap ``found`` has them."""

    def keep(length: int, codes: np.ndarray) -> np.ndarray:
        if length > known:
            return np.ones(len(codes), bool)
        at = (codes ^ np.uint64(part % (1 << 64))) & np.uint64(BITS - 1)
        return (found.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1

    return keep


def _code_counter(lengths: tuple[int, ...], found) -> Callable:
    """Counts phrases by the lower half of their codes, which is all that the bitmap looks at.

    Phrases that share it count as one, so a few more may be found, but never fewer.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words in _groups(batch):
                for length, codes, _ in words.phrases(lengths[-1], _filter(found, lengths[0] - 1, part)):
                    if length in lengths:
                        codes, n = np.unique(codes.astype(np.uint32).view(np.int32), return_counts=True)
                        yield pa.record_batch([np.full(len(n), part), codes, n], ["part", "code", "n"])

    return count


def _phrase_counter(longest: int, found) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words in _groups(batch):
                for length, codes, places in words.phrases(longest, _filter(found, longest, part)):
                    _, first, n = np.unique(codes, return_index=True, return_counts=True)
                    texts = pa.array(words.texts(places[first], length), pa.string())
                    columns = [np.full(len(n), part), texts, np.full(len(n), length), n]
                    yield pa.record_batch(columns, ["part", "phrase", "length", "n"])

    return count


def _bitmap(found: DataFrame):
    """A broadcast bitmap of the phrases ``found(part, code)``, put together by Spark."""
    at = F.col("code").bitwiseXOR(F.col("part")).bitwiseAND(F.lit(BITS - 1)) + 1
    pages = found.groupBy(F.bitmap_bucket_number(at).alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")
    )
    bits = np.zeros(BITS // 8, np.uint8)
    for page, content in pages.toLocalIterator():
        bits[(page - 1) * len(content) : page * len(content)] = np.frombuffer(content, np.uint8)
    return found.sparkSession.sparkContext.broadcast(bits)


def frequent_phrases(
    docs: DataFrame, support: int = SUPPORT, longest: int = LONGEST, shards: int = SHARDS
) -> tuple[DataFrame, DataFrame]:
    """Every phrase with at least ``support`` occurrences in its language, and all words' number.

    ``docs`` needs the columns ``text`` and ``lang``.  Returns (lang, phrase, length, n), where n
    counts overlapping occurrences too, and (lang, total) for each language that has words.  A
    phrase does not reach over one of ``.,;:!?`` or the end of a line.
    """
    lang = F.coalesce("lang", F.lit(UNKNOWN))
    texts = docs.where("text != ''").select(lang.alias("lang"), "text")
    shard = F.pmod(F.xxhash64("text"), F.lit(shards))
    dealt = texts.select("lang", F.xxhash64("lang", shard).alias("part"), "text")
    parts = dealt.select("lang", "part").distinct()

    def mined(lengths: tuple[int, ...], found) -> DataFrame:
        counted = dealt.select("part", "text").mapInArrow(_code_counter(lengths, found), "part long, code int, n long")
        return counted.groupBy("part", "code").agg(F.sum("n").alias("n"))

    words = stored(mined((1,), None), "shard_words")
    sizes = words.groupBy("part").agg(F.sum("n").alias("size")).join(parts, "part")
    totals = stored(sizes.groupBy("lang").agg(F.sum("size").alias("total")), "total_words")
    # The smallest whole number that is no less than the shard's part of the support.
    least = F.expr(f"({support} * size + total - 1) div total")
    supports = stored(sizes.join(totals, "lang").select("lang", "part", least.alias("least")), "shard_support")

    def often(counted: DataFrame, name: str) -> DataFrame:
        return stored(counted.join(supports, "part").where("n >= least").select("lang", "part", "code"), name)

    steps = [often(words, "words_found")]
    for lengths in ((2,), tuple(range(3, longest + 1))):
        if lengths and lengths[0] <= longest:
            found = _bitmap(reduce(DataFrame.union, steps))
            steps.append(often(mined(lengths, found), "phrases_found"))
            found.destroy()
    found = _bitmap(reduce(DataFrame.union, steps).select(F.xxhash64("lang").alias("part"), "code"))
    counted = texts.select(F.xxhash64("lang").alias("part"), "text").mapInArrow(
        _phrase_counter(longest, found), "part long, phrase string, length long, n long"
    )
    exact = counted.groupBy("part", "phrase", "length").agg(F.sum("n").alias("n")).where(F.col("n") >= support)
    names = totals.select("lang", F.xxhash64("lang").alias("part"))
    frequent = stored(exact.join(names, "part").select("lang", "phrase", "length", "n"), "frequent_phrases")
    found.destroy()
    return frequent, totals


def collocations(
    docs: DataFrame, support: int = SUPPORT, longest: int = LONGEST, top: int = TOP, shards: int = SHARDS
) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    ``docs`` needs the columns ``text`` and ``lang``; a NULL text has no words and a NULL language
    is ``und``.  Repeated rows count each time.  A phrase of a words, with a occurrences among n
    words, is cut in two parts with l and r occurrences where 1000 a n / (l r) is least; that is its
    score, rounded down.  A phrase that never occurs outside a longer frequent one is left out.
    Ties go to the more frequent phrase, then to the first in byte order.  Columns: lang, rank,
    phrase, a, l, r, n, score.
    """
    frequent, totals = frequent_phrases(docs, support, longest, shards)
    known = frequent.select("lang", "phrase", "n")
    words = F.split("phrase", " ", -1)
    phrases = frequent.where("length > 1").select("lang", "phrase", "length", F.col("n").alias("a"), words.alias("words"))

    def part(first, size):
        return F.array_join(F.slice("words", first, size), " ")

    # Longer phrases need no look further than one word: what lies between is as frequent as both.
    inner = phrases.where("length > 2").select(
        "lang", "a", F.explode(F.array(part(F.lit(1), F.col("length") - 1), part(F.lit(2), F.col("length") - 1))).alias("phrase")
    )
    phrases = phrases.join(inner, ["lang", "phrase", "a"], "left_anti")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"),
        part(F.col("cut") + 1, F.col("length") - F.col("cut")).alias("right"),
    )
    scored = (
        cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .join(totals.withColumnRenamed("total", "n"), "lang")
        .withColumn("score", F.expr("(1000 * cast(a as decimal(16, 0)) * cast(n as decimal(16, 0))) div (cast(l as decimal(16, 0)) * cast(r as decimal(16, 0)))"))
    )
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
