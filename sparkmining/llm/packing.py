"""Packing of token streams into fixed-length training sequences by harmonic classes.

A document is its token ids and an end id. It is cut into pieces whose lengths
fit a whole number of times into a sequence: full sequences first, then at each
step the longest piece of capacity // k ids that the rest still fills, until the
rest is short. A piece of length n belongs to the class capacity // n, and every
bin of class k holds exactly k pieces. So a worker fills bins by counting and
never compares documents, and workers need nothing from each other.

What stays in a worker's unfilled bins (at most one per class) is gathered into
ever fewer tasks and filled the same way; the last of them packs the remaining
pieces, no more than one bin per class, by best fit.

Null and empty texts are the end id alone. Repeated document ids are packed once
per row. An empty table gives no pieces. Other columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmining.llm.tokens import encoded, worker_encoder
from sparkmining.session import new_run_dir

CAPACITY = 2048
# The rest of a document is one piece when it is at most this share of a sequence.
SHORT = 16
# Pieces of unfilled bins that one task takes; more are first reduced by several tasks.
# A task leaves 10,000 at most, so every step at least halves them.
GATHERED = 25_000

_PIECES = pa.schema(
    [
        ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
        ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
    ]
)
_COLUMNS = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"


def piece_lengths(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of the pieces that a document of ``tokens`` ids is cut into."""
    lengths, rest = [capacity] * (tokens // capacity), tokens % capacity
    while rest:
        length = rest if rest * SHORT <= capacity else capacity // -(-capacity // rest)
        lengths.append(length)
        rest -= length
    return lengths


class _Bins:
    """Fills bins by class and numbers them without regard to other tasks."""

    def __init__(self, step: int, capacity: int):
        self.open: dict[int, list[tuple]] = defaultdict(list)
        self.next = (step << 56) + (TaskContext.get().partitionId() << 32)
        self.capacity = capacity
        self.done: list[tuple] = []

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.done.append((*piece, self.next, offset))
            offset += piece[2]
        self.next += 1

    def add(self, piece: tuple) -> None:
        size = self.capacity // piece[2]
        pieces = self.open[size]
        pieces.append(piece)
        if len(pieces) == size:
            self.close(pieces)
            self.open[size] = []

    def rest(self) -> list[tuple]:
        return [p for pieces in self.open.values() for p in pieces]

    def best_fit(self) -> None:
        """Pack what is left, longest piece first, each into the fullest bin that takes it."""
        by_room: dict[int, list[list[tuple]]] = defaultdict(list)
        for piece in sorted(self.rest(), key=lambda p: -p[2]):
            room = next((r for r in range(piece[2], self.capacity) if by_room.get(r)), self.capacity)
            pieces = by_room[room].pop() if room < self.capacity else []
            by_room[room - piece[2]].append([*pieces, piece])
        self.open.clear()
        for bins in by_room.values():
            for pieces in bins:
                self.close(pieces)

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.done)) or [()] * len(_PIECES)
        self.done = []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PIECES)], schema=_PIECES)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Place every id of ``docs`` (``doc_id``, ``text``) in a sequence of ``capacity`` ids.

    Returns one row per piece: its document, the place and number of its ids there,
    the ids (unsigned 32-bit little-endian), the sequence, and the place in it.
    """
    folder = new_run_dir(docs.sparkSession, "packed_sequences")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = worker_encoder(tokenizer_file), int(end_id).to_bytes(4, "little")
        bins = _Bins(0, capacity)
        for batch in batches:
            for doc_id, ids in encoded(encoder, batch):
                ids += end
                start, tokens = 0, len(ids) // 4
                for length in piece_lengths(tokens, capacity):
                    bins.add((doc_id, start, length, tokens, ids[4 * start : 4 * (start + length)]))
                    start += length
                if len(bins.done) >= 500:
                    yield bins.batch()
        encoder.forget()
        yield from _finish(bins)

    steps = [docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(cut, _COLUMNS)]
    for step in range(1, 100):
        steps[-1].write.mode("error").parquet(f"{folder}/{step}")
        steps[-1] = docs.sparkSession.read.parquet(f"{folder}/{step}")
        left = steps[-1].filter("sequence_id IS NULL")
        tasks = -(-left.count() // GATHERED)
        if not tasks:
            break
        steps.append(left.repartition(tasks).mapInArrow(_refill(step, capacity, last=tasks == 1), _COLUMNS))
    packed = steps[0]
    for later in steps[1:]:
        packed = packed.unionByName(later)
    return packed.filter("sequence_id IS NOT NULL")


def _finish(bins: _Bins) -> Iterator[pa.RecordBatch]:
    bins.done += [(*p, None, None) for p in bins.rest()]
    yield bins.batch()


def _refill(step: int, capacity: int, last: bool):
    def refill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = _Bins(step, capacity)
        for batch in batches:
            for piece in zip(*(c.to_pylist() for c in batch.columns[:5])):
                bins.add(piece)
            yield bins.batch()
        if last:
            bins.best_fit()
        yield from _finish(bins)

    return refill
