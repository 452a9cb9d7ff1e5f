"""Token ids of documents in a compact binary file format that Spark can read back.

Documents are sorted by id over the whole table and cut into shards, one per
sorted partition. A shard's ids form one stream, stored as records of whole
documents. A record's ``payload`` holds its ids in blocks of 256 values in
patched frame-of-reference form:

- each block subtracts its smallest id and packs the differences at the width
  that 95% of them need, 32 rows of 8 values bit by bit into 32-bit words;
- differences that need more bits keep their low bits in the block, and the rest
  goes into an exception list of (position in the record, high bits);
- an index gives each block's first word, so any range of ids can be read alone.

Layout, little-endian: ``counts`` (3 x uint32: ids, words, exceptions), then per
block ``smallest`` (uint32), ``width`` (uint8) and ``start`` (uint32), then the
words (uint32), exception positions (uint32) and high bits (uint32). Records are
rows of a Parquet table, so lost tasks leave no half-written file.

Documents with null text are stored as empty ones: the end id alone. Repeated
document ids are stored once per row, ordered by text. An empty table gives an
empty store. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmining.llm.tokens import encoded, worker_encoder

BLOCK, ROWS, LANES = 256, 32, 8
PERCENTILE = 95
RECORD_IDS = 65_536  # ids after which a record is closed

_STORE = "shard int, first_doc long, shard_start long, n_ids long, doc_ids array<long>, lengths array<long>, payload binary"
_DOCUMENTS = "shard int, doc_id long, shard_start long, n_tokens long, ids_crc32 long"


def pack_ids(ids: np.ndarray) -> bytes:
    """One record's payload for ``ids`` (uint32)."""
    n = len(ids)
    blocks = -(-n // BLOCK)
    padded = np.full(blocks * BLOCK, ids[-1] if n else 0, np.uint32)
    padded[:n] = ids
    values = padded.reshape(blocks, BLOCK)
    smallest = values.min(axis=1, initial=0xFFFFFFFF)
    values = values - smallest[:, None]
    bits = np.frexp(values.astype(np.float64))[1].astype(np.uint8)  # bits that each difference needs
    rank = BLOCK * PERCENTILE // 100
    widths = np.partition(bits, rank, axis=1)[:, rank] if blocks else np.zeros(0, np.uint8)
    starts = np.cumsum(widths.astype(np.uint32) * LANES) - widths.astype(np.uint32) * LANES
    words = np.zeros(int(widths.sum(dtype=np.int64)) * LANES, np.uint32)
    outliers = np.nonzero(bits > widths[:, None])
    high = (values[outliers].astype(np.uint64) >> widths[outliers[0]].astype(np.uint64)).astype(np.uint32)
    for width in np.unique(widths[widths > 0]).astype(int):
        chosen = np.nonzero(widths == width)[0]
        rows = values[chosen].reshape(-1, ROWS, LANES) & np.uint32((1 << width) - 1)
        packed = np.zeros((len(chosen), width, LANES), np.uint32)
        for r in range(ROWS):
            word, shift = divmod(r * width, 32)
            packed[:, word] |= rows[:, r] << np.uint32(shift)
            if shift + width > 32:
                packed[:, word + 1] |= rows[:, r] >> np.uint32(32 - shift)
        at = starts[chosen][:, None] + np.arange(width * LANES, dtype=np.uint32)
        words[at] = packed.reshape(len(chosen), -1)
    positions = (outliers[0] * BLOCK + outliers[1]).astype(np.uint32)
    parts = (np.array([n, len(words), len(high)], np.uint32), smallest, widths, starts.astype(np.uint32), words, positions, high)
    return b"".join(p.tobytes() for p in parts)


def unpack_ids(payload: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids ``first`` to ``last`` (exclusive) of a record, reading only their blocks."""
    n, n_words, n_high = np.frombuffer(payload, np.uint32, 3).tolist()
    last = n if last is None else min(last, n)
    blocks, at, parts = -(-n // BLOCK), 12, []
    for kind, count in (("u4", blocks), ("u1", blocks), ("u4", blocks), ("u4", n_words), ("u4", n_high), ("u4", n_high)):
        parts.append(np.frombuffer(payload, "<" + kind, count, at))
        at += count * int(kind[1])
    smallest, widths, starts, words, positions, high = parts
    low, top = first // BLOCK, -(-last // BLOCK)
    if first >= last:
        return np.zeros(0, np.uint32)
    smallest, widths, starts = smallest[low:top], widths[low:top], starts[low:top]
    values = np.zeros((top - low, ROWS, LANES), np.uint32)
    for width in np.unique(widths[widths > 0]).astype(int):
        chosen = np.nonzero(widths == width)[0]
        packed = words[starts[chosen][:, None] + np.arange(width * LANES, dtype=np.uint32)].reshape(-1, width, LANES)
        mask, rows = np.uint32((1 << width) - 1), np.empty((len(chosen), ROWS, LANES), np.uint32)
        for r in range(ROWS):
            word, shift = divmod(r * width, 32)
            value = packed[:, word] >> np.uint32(shift)
            if shift + width > 32:
                value = value | packed[:, word + 1] << np.uint32(32 - shift)
            rows[:, r] = value & mask
        values[chosen] = rows
    values = values.reshape(-1, BLOCK)
    listed = slice(*np.searchsorted(positions, [low * BLOCK, top * BLOCK]))
    block, place = np.divmod(positions[listed] - low * BLOCK, BLOCK)
    values[block, place] |= high[listed] << widths[block].astype(np.uint32)
    return (values + smallest[:, None]).reshape(-1)[first - low * BLOCK : last - low * BLOCK]


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``docs`` (``doc_id``, ``text``), append ``end_id`` to each, and write the store."""
    ordered = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = worker_encoder(tokenizer_file), np.uint32(end_id).tobytes()
        shard, start, first = TaskContext.get().partitionId(), 0, None
        ids, lengths, streams, size = [], [], [], 0

        def record() -> pa.RecordBatch:
            payload = pack_ids(np.frombuffer(b"".join(streams), np.uint32))
            row = {
                "shard": shard, "first_doc": first, "shard_start": start, "n_ids": size,
                "doc_ids": ids, "lengths": lengths, "payload": payload,
            }
            return pa.RecordBatch.from_pylist([row], schema=_ARROW_STORE)

        for batch in batches:
            for doc_id, stream in encoded(encoder, batch):
                stream += end
                first = doc_id if first is None else first
                ids.append(doc_id)
                lengths.append(len(stream) // 4)
                streams.append(stream)
                size += lengths[-1]
                if size >= RECORD_IDS:
                    yield record()
                    start += size
                    ids, lengths, streams, size = [], [], [], 0
        encoder.forget()
        if ids:
            yield record()

    ordered.mapInArrow(records, _STORE).write.mode("error").parquet(path)


_ARROW_STORE = pa.schema(
    [
        ("shard", pa.int32()), ("first_doc", pa.int64()), ("shard_start", pa.int64()), ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("payload", pa.binary()),
    ]
)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a store: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before; the checksum covers the ids
    decoded from the store as unsigned 32-bit little-endian integers. Training code
    reads ids themselves with ``unpack_ids`` on a record's payload.
    """
    store = spark.read.parquet(path)
    order = Window.orderBy("first_doc", "shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per sorted partition, so one task adds them up.
    shards = store.groupBy("shard").agg(F.sum("n_ids").alias("n"), F.min("first_doc").alias("first_doc"))
    bases = shards.select("shard", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("base"))
    docs = store.select("shard", "shard_start", "doc_ids", "lengths", "payload").mapInArrow(_documents, _DOCUMENTS)
    return docs.join(F.broadcast(bases), "shard").select(
        "doc_id", (F.col("base") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32"
    )


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            shard, start, doc_ids, lengths, payload = (batch.column(c)[i].as_py() for c in range(5))
            stream = memoryview(unpack_ids(payload).tobytes())
            ends = np.cumsum(lengths)
            begins = ends - lengths
            sums = [zlib.crc32(stream[4 * a : 4 * b]) for a, b in zip(begins.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([shard] * len(doc_ids), pa.int32()), pa.array(doc_ids, pa.int64()),
                    pa.array(start + begins, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64()),
                ],
                names=["shard", "doc_id", "shard_start", "n_tokens", "ids_crc32"],
            )
