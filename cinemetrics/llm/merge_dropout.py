"""SentencePiece BPE encoding with seeded merge-dropout, and lossless decoding.

Byte-pair encoding merges the best-scored neighbouring pair of symbols again and again.  With
merge-dropout each candidate merge is skipped with a given probability, so a text is segmented in
varied ways.  Here a keyed hash of the candidate's place decides, not a random stream: the same
seed gives the same tokens on any cluster, in any partition and on a retry.

No piece of the vocabulary spans the start of a word, so words are independent.  Words of similar
length are laid out as rows of a matrix, and every step merges the best candidate of each row.
Very long words go through a queue of candidates one by one, by the same rules.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetrics.llm.common import tokenizer_file

MODEL = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space in the vocabulary
WIDTHS = (3, 4, 6, 8, 11, 16, 32, 64)  # row widths; longer words use the queue
CHUNK = 2_000_000  # characters encoded together
VARIANTS = 4  # ways in which the dropout treats one and the same word
NONE = np.int32(2**31 - 1)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _mixed(*parts) -> np.ndarray:
    """A 64-bit hash of numbers or arrays of numbers."""
    with np.errstate(over="ignore"):
        out = np.uint64(0)
        for part in parts:
            out = (out ^ np.asarray(part).astype(np.uint64)) * _A
            out = (out ^ (out >> np.uint64(31))) * _B
        return out ^ (out >> np.uint64(29))


def read_model(path: str) -> dict:
    """Plain tables of a SentencePiece BPE model with byte fallback and under 2^15 pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts, pieces = [], {}
    first_byte = model.piece_to_id("<0x00>")
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            texts.append(bytes([i - first_byte]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            texts.append(piece.replace(SPACE, " ").encode())
            pieces[piece] = i
    symbols = np.full(0x110000, -1, np.int32)
    merges = {}
    for piece, i in pieces.items():
        if len(piece) == 1:
            symbols[ord(piece)] = i
        for cut in range(1, len(piece)):
            left, right = pieces.get(piece[:cut]), pieces.get(piece[cut:])
            if left is not None and right is not None:
                merges[left << 16 | right] = -model.get_score(i), i
    symbols[ord(" ")] = symbols[ord(SPACE)]
    symbols[ord(SPACE)] = -1  # a literal one is spelled in bytes, so it survives decoding
    order = sorted(set(merges.values()))
    rank = {x: i for i, x in enumerate(order)}
    return {
        "texts": texts, "first_byte": first_byte, "symbols": symbols,
        "results": np.array([result for _, result in order], np.int64),
        "pairs": np.array(sorted(merges), np.uint32),
        "ranks": np.array([rank[merges[x]] for x in sorted(merges)], np.int32),
    }


class MergeDropout:
    """Encoder and decoder over the tables of ``read_model``."""

    def __init__(self, model: dict, rate: float = 0.1, seed: int = 0):
        self.limit = np.uint64(min(int(rate * 2**64), 2**64 - 1))
        self.seed = seed
        self.texts, self.symbols, self.results = model["texts"], model["symbols"], model["results"]
        self.first_byte = model["first_byte"]
        pairs, ranks = model["pairs"], model["ranks"]
        # Merges are indexed by a hash of the pair; pairs that share a slot are also kept sorted.
        slots = self._slot(pairs)
        self.known, self.ranks = np.zeros(1 << 20, np.uint32), np.full(1 << 20, NONE)
        self.known[slots], self.ranks[slots] = pairs, ranks
        self.shared = np.bincount(slots, minlength=1 << 20) > 1
        more = self.shared[slots]
        self.more = np.append(pairs[more], np.uint32(2**32 - 1)), np.append(ranks[more], NONE)

    @staticmethod
    def _slot(pairs: np.ndarray) -> np.ndarray:
        return pairs * np.uint32(2654435761) >> np.uint32(12)

    def _candidates(self, left: np.ndarray, right: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Ranks of merging neighbouring cells; ``NONE`` where there is no merge or it is skipped."""
        a, b = left.astype(np.int32), right.astype(np.int32)
        pairs = (a << 16 | b).view(np.uint32)
        pairs[(a | b) < 0] = 0
        slots = self._slot(pairs)
        ranks = np.where(self.known[slots] == pairs, self.ranks[slots], NONE)
        shared = np.flatnonzero(self.shared[slots])
        if len(shared):
            at = np.searchsorted(self.more[0], pairs[shared])
            ranks[shared] = np.where(self.more[0][at] == pairs[shared], self.more[1][at], NONE)
        if self.limit:
            live = np.flatnonzero(ranks != NONE)
            place = keys[live], left[live] >> 32 << 32 | right[live] >> 32, ranks[live]
            ranks[live[_mixed(*place) < self.limit]] = NONE
        return ranks

    def _rows(self, symbols: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Merge each row of ``symbols`` (padded with -2) to its end.

        A cell holds a symbol and its place in the word.  Each step takes one cell out of every row.
        """
        out = np.full(symbols.shape, -2, np.int32)
        cells = np.arange(symbols.shape[1]) << 32 | symbols & 0xFFFFFFFF
        row, count, width = np.arange(len(cells)), len(cells), cells.shape[1]
        ranks = self._candidates(
            cells[:, :-1].ravel(), cells[:, 1:].ravel(), np.repeat(keys, width - 1)
        ).reshape(count, -1)
        while width > 1:
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(count), at]
            live = best != NONE
            if not live.all():
                out[row[~live], :width] = cells[~live].astype(np.int32)
                row, at, keys, best, cells, ranks = (x[live] for x in (row, at, keys, best, cells, ranks))
                count = len(row)
            every = np.arange(count)
            cells[every, at] = cells[every, at] >> 32 << 32 | self.results[best]
            columns = np.arange(width)
            cells = cells[columns != at[:, None] + 1].reshape(count, width - 1)
            ranks = ranks[columns[:-1] != at[:, None]].reshape(count, width - 2)
            width -= 1
            for side in (at - 1, at):
                ok = np.flatnonzero((side >= 0) & (side < width - 1))
                j = side[ok]
                ranks[ok, j] = self._candidates(cells[ok, j], cells[ok, j + 1], keys[ok])
        out[row, :width] = cells.astype(np.int32)
        return out

    def _queue(self, symbols: list[int], key: int) -> list[int]:
        """Merge one long word with a queue of candidates."""
        after = [*range(1, len(symbols)), -1]
        before = list(range(-1, len(symbols) - 1))
        queue: list[tuple] = []

        def add(lefts: list[int]) -> None:
            lefts = [i for i in lefts if i >= 0 and after[i] >= 0]
            cells = np.array([[i << 32 | symbols[i] & 0xFFFFFFFF for i in (x, after[x])] for x in lefts])
            if lefts:
                ranks = self._candidates(cells[:, 0], cells[:, 1], np.full(len(lefts), key, np.uint64))
                for rank, left in zip(ranks.tolist(), lefts):
                    if rank != NONE:
                        right = after[left]
                        heapq.heappush(queue, (rank, left, right, symbols[left], symbols[right]))

        add(list(range(len(symbols) - 1)))
        while queue:
            rank, left, right, a, b = heapq.heappop(queue)
            if symbols[left] != a or symbols[right] != b or after[left] != right:
                continue
            symbols[left], symbols[right] = int(self.results[rank]), -2
            after[left] = after[right]
            if after[left] >= 0:
                before[after[left]] = left
            add([before[left], left])
        return symbols

    def encode(self, texts: list[str], keys: list[int]) -> list[np.ndarray]:
        """Token ids of each text; ``keys`` vary the dropout from text to text."""
        codes = [np.frombuffer(f" {x}".encode("utf-32-le"), np.uint32) for x in texts]
        sizes = np.array([len(x) for x in codes])
        flat = np.concatenate(codes)
        text_start = np.cumsum(sizes) - sizes
        space = flat == 32
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[text_start] = True
        word = np.flatnonzero(begins)
        length = np.diff(word, append=len(flat))

        # Each word takes one of the variants by its place; equal words of a variant are merged once.
        owner = np.searchsorted(text_start, word, side="right") - 1
        variant = _mixed(self.seed, np.array(keys, np.uint64)[owner], word - text_start[owner])
        variant = _mixed(self.seed, variant % np.uint64(VARIANTS if self.limit else 1))
        factors = _mixed(np.arange(length.max()))
        content = np.add.reduceat((flat + _B) * factors[np.arange(len(flat)) - np.repeat(word, length)], word)
        _, first, same = np.unique(content ^ variant, return_index=True, return_inverse=True)
        merged, counts = self._merged(flat, word[first], length[first], variant[first])

        ends = np.cumsum(counts)
        sizes = counts[same]
        stops = np.cumsum(sizes)
        tokens = merged[np.arange(stops[-1]) + np.repeat((ends - counts)[same] - (stops - sizes), sizes)]
        text_end = np.append(stops[np.append(np.flatnonzero(np.diff(owner)), len(owner) - 1)], 0)
        return [self._spelled(tokens[a:b], flat) for a, b in zip(np.roll(text_end, 1), text_end[:-1])]

    def _merged(self, flat, word, length, keys) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the given words one after the other, and how many each has.

        An unknown character stays as a negative number that tells its place in ``flat``.
        """
        end = np.cumsum(length)
        start = end - length
        out = np.full(end[-1], -2, np.int32)
        low = 0
        for width in (*WIDTHS, None):
            chosen = np.flatnonzero((length > low) & (length <= (width or length.max())))
            low = width
            if width is None:
                for i in chosen:
                    at = np.arange(word[i], word[i] + length[i])
                    known = self.symbols[flat[at]]
                    out[start[i] : end[i]] = self._queue(np.where(known < 0, -3 - at, known).tolist(), keys[i])
            elif len(chosen):
                at = np.minimum(word[chosen, None] + np.arange(width), len(flat) - 1)
                inside = np.arange(width) < length[chosen, None]
                known = self.symbols[flat[at]]
                table = np.where(inside, np.where(known < 0, -3 - at, known), -2)
                out[(start[chosen, None] + np.arange(width))[inside]] = self._rows(table, keys[chosen])[inside]
        return out[out != -2], np.add.reduceat(out != -2, start)

    def _spelled(self, tokens: np.ndarray, flat: np.ndarray) -> np.ndarray:
        """Replace unknown characters by the tokens of their bytes."""
        unknown = np.flatnonzero(tokens < 0)
        if not len(unknown):
            return tokens
        spelled = [
            np.frombuffer(chr(flat[-3 - x]).encode(), np.uint8).astype(np.int32) + self.first_byte
            for x in tokens[unknown]
        ]
        out = np.repeat(tokens, np.bincount(unknown, [len(x) - 1 for x in spelled], len(tokens)).astype(int) + 1)
        out[out < 0] = np.concatenate(spelled)
        return out

    def decode(self, tokens: list[int]) -> str:
        """The text of token ids made by ``encode``."""
        return b"".join([self.texts[i] for i in tokens]).decode()[1:]


def _chunks(texts: list[str]) -> Iterator[tuple[int, int]]:
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK or i == len(texts) - 1:
            yield start, i + 1
            start, size = i + 1, 0


def encode(
    docs: DataFrame, rate: float = 0.1, seed: int = 0, check: bool = False, tokenizers: str | None = None
) -> DataFrame:
    """(doc_id, tokens) of every row of ``docs(doc_id, text)``.

    Each candidate merge is skipped with probability ``rate``; 0 gives the usual encoding.  The
    hash is keyed by ``seed``, the document's text and a word's place in it, so equal texts get
    equal tokens.  A NULL text gives NULL, an empty one a single space token.  ``check`` adds the
    column ``lossless``: whether the tokens decode to the text.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(tokenizer_file(MODEL, tokenizers)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = MergeDropout(model.value, rate, seed)
        for batch in batches:
            given = batch.column(1).to_pylist()
            texts = [x or "" for x in given]
            for a, b in _chunks(texts):
                keys = [xxhash.xxh3_64_intdigest(x.encode()) for x in texts[a:b]]
                tokens = coder.encode(texts[a:b], keys)
                ends = np.cumsum([0, *map(len, tokens)])
                starts = pa.array(ends, pa.int32(), mask=np.array([*(x is None for x in given[a:b]), False]))
                columns = [batch.column(0)[a:b], pa.ListArray.from_arrays(starts, pa.array(np.concatenate(tokens)))]
                if check:
                    columns.append(pa.array([coder.decode(x.tolist()) == y for x, y in zip(tokens, texts[a:b])]))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "tokens", "lossless"][: len(columns)])

    schema = "doc_id long, tokens array<int>" + ", lossless boolean" * check
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def decode(tokens: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """(doc_id, tokens, text) of every row of ``tokens(doc_id, tokens)``; NULL stays NULL."""
    model = tokens.sparkSession.sparkContext.broadcast(read_model(tokenizer_file(MODEL, tokenizers)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = MergeDropout(model.value)
        for batch in batches:
            texts = [None if x is None else coder.decode(x) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.string())], ["doc_id", "tokens", "text"]
            )

    return tokens.select("doc_id", "tokens").mapInArrow(run, "doc_id long, tokens array<int>, text string")
