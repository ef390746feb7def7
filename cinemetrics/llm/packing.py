"""Packing of tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut; a full-length piece is a sequence of its own.  The other
pieces are dealt evenly into blocks, and each block is packed in one task: best fit first, longest
pieces ahead, then a local search between the sequences that are not full.  A block leaves about
one sequence underfull, so the loss stays the same small share at any size.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetrics.llm.common import stored, tokenizer_file

BLOCK = 100_000  # pieces packed together in one task
END_ID = 2  # token that ends every document
SPECIAL = {"<|endoftext|>": 50256}  # strings that are a token of their own

# How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _encoder(vocabulary: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def _cutter(vocabulary, length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        for batch in batches:
            rows, pieces, starts, ids = [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                tokens = np.array([*encoder.encode(text or "", allowed_special="all"), END_ID], "<u4")
                start = 0
                for piece, end in enumerate(range((len(tokens) - 1) % length + 1,
                                                  len(tokens) + 1, length)):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    ids.append(tokens[start:end].tobytes())
                    start = end
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32())]
            columns += [pa.array(starts, pa.int64()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "ids"])

    return cut


def token_pieces(docs: DataFrame, length: int = 1024, tokenizers: str | None = None) -> DataFrame:
    """(doc_id, piece, start, ids) of ``docs(doc_id, text)``, at most ``length`` tokens a piece.

    ``ids`` holds the token ids as little-endian unsigned 32-bit numbers.  Every document ends with
    token 2; a NULL or empty text is that token alone.  Of a cut document the first piece may be
    shorter, all others are full.  ``tokenizers`` is the folder of the vocabulary file.
    """
    with open(tokenizer_file("byte_bpe_50k.tiktoken", tokenizers), "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _cutter(vocabulary, length), "doc_id long, piece int, start long, ids binary"
    )


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: each item, longest first, goes where it leaves the least room."""
    by_room: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fitting = rooms >> lengths[item]
        room = lengths[item] + (fitting & -fitting).bit_length() - 1 if fitting else capacity
        content = by_room[room].pop() if fitting else []
        if fitting and not by_room[room]:
            rooms ^= 1 << room
        content.append(item)
        by_room[room - lengths[item]].append(content)
        rooms |= 1 << (room - lengths[item])
    return [content for contents in by_room for content in contents]


class _Openings:
    """What underfull bins can take, by the length of what would come in.

    A bin takes a length of up to its room, or up to its room and the item that it gives back.
    """

    def __init__(self, capacity: int):
        self.bins: list[dict[int, dict[int, None]]] = [{} for _ in range(capacity + 1)]
        self.least_back = np.full(capacity + 1, capacity + 1)  # for each length: the shortest item given back

    def add(self, number: int, room: int, sizes: set[int]) -> None:
        for back in {0, *sizes}:
            self.bins[room + back].setdefault(back, {})[number] = None
            self.least_back[room + back] = min(self.least_back[room + back], back)

    def remove(self, number: int, room: int, sizes: set[int]) -> None:
        for back in {0, *sizes}:
            found = self.bins[room + back]
            del found[back][number]
            if not found[back]:
                del found[back]
                self.least_back[room + back] = min(found, default=len(self.bins))

    def best(self, offered: np.ndarray) -> tuple[int, int, int] | None:
        """The offered length that adds most to a bin, that bin, and the length that it gives back."""
        least = np.minimum.accumulate(self.least_back[::-1])[::-1][offered]
        at = int(np.argmax(offered - least))
        given, back = int(offered[at]), int(least[at])
        if back >= given:
            return None
        closest = given + int(np.argmax(self.least_back[given:] == back))
        return given, next(iter(self.bins[closest][back])), back


def local_search(lengths: list[int], bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Empty bins by moves and by one-for-one and two-for-one exchanges between underfull bins.

    The emptiest bin gives to the bin that can take most from it, which raises the sum of squared
    fills with every step.  The search ends when no bin can give anything to a fuller one.
    """
    bins = [list(content) for content in bins]
    fills = [sum(lengths[i] for i in content) for content in bins]

    def sizes(number: int) -> set[int]:
        return {lengths[i] for i in bins[number]}

    def take(number: int, size: int) -> int:
        return bins[number].pop(next(at for at, i in enumerate(bins[number]) if lengths[i] == size))

    helped = True
    while helped:
        helped, openings = False, _Openings(capacity)
        waiting = [(fill, number) for number, fill in enumerate(fills) if 0 < fill < capacity]
        for fill, number in waiting:
            openings.add(number, capacity - fill, sizes(number))
        heapify(waiting)
        while waiting:
            fill, giver = heappop(waiting)
            if fill != fills[giver]:
                continue  # it has taken something since and waits with its new fill
            openings.remove(giver, capacity - fill, sizes(giver))
            while bins[giver]:
                own = [lengths[i] for i in bins[giver]]
                single = sorted(set(own))
                parts = {size: (size,) for size in single}
                for at, one in enumerate(single):
                    for two in single[at if own.count(one) > 1 else at + 1 :]:
                        if one + two <= capacity:
                            parts.setdefault(one + two, (one, two))
                found = openings.best(np.fromiter(parts, np.int64, len(parts)))
                if not found:
                    break
                given, other, back = found
                openings.remove(other, capacity - fills[other], sizes(other))
                returned = [take(other, back)] if back else []
                bins[other] += [take(giver, size) for size in parts[given]]
                bins[giver] += returned
                fills[giver] -= given - back
                fills[other] += given - back
                if fills[other] < capacity:
                    openings.add(other, capacity - fills[other], sizes(other))
                    heappush(waiting, (fills[other], other))
                helped = True
    return [content for content in bins if content]


def _packer(capacity: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        rows = pa.Table.from_batches(held)
        lengths = rows["length"].to_pylist()
        bins = local_search(lengths, best_fit(lengths, capacity), capacity)
        places = np.zeros((2, len(lengths)), np.int64)
        for number, content in enumerate(bins):
            ends = np.cumsum([lengths[i] for i in content])
            places[0, content] = number
            places[1, content] = [0, *ends[:-1]]
        places[0] += (TaskContext.get().partitionId() + 1) << 36
        rows = rows.append_column("sequence_id", pa.array(places[0]))
        yield from rows.append_column("offset", pa.array(places[1])).to_batches()

    return pack


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its place in a sequence of ``capacity`` tokens.

    ``pieces`` needs a long column ``length`` between 1 and ``capacity``; its other columns stay,
    except that earlier columns named like the two new ones are replaced.  Sequence numbers are
    unique but not consecutive, and a sequence has no gaps.  The number of blocks follows from the
    number of pieces, so no task holds more than about ``BLOCK`` of them.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    full, rest = pieces.where(F.col("length") >= capacity), pieces.where(F.col("length") < capacity)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    packed = rest.repartition(-(-rest.count() // BLOCK) or 1).mapInArrow(
        _packer(capacity), f"{schema}, sequence_id long, offset long"
    )
    return full.withColumns(
        {"sequence_id": F.monotonically_increasing_id() - F.lit(2**62), "offset": F.lit(0).cast("long")}
    ).union(packed)
