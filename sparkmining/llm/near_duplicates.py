"""Near-duplicate documents by fast similarity sketching, banding and exact checks.

A document is its set of word shingles. Documents with equal sets form one class,
and only the smallest id of a class goes on. Its sketch has ``BINS`` bins. In each
round every shingle is hashed to one bin and the smallest hash per bin counts; bins
that stay empty are filled by later rounds, and after ``BINS`` rounds by one round
per bin over all shingles, so every bin is filled and two sketches agree in a bin
with a probability equal to the sets' similarity, concentrated about its mean.

``BANDS`` bands of ``ROWS`` bins bring similar documents into common buckets. A
similarity of 0.75 misses all of them with a probability of 4 in a million. Pairs
are drawn from a bucket in two passes. First every member is paired with one
central member. Then only pairs whose documents are still in different components
remain. Both passes first compare 2 bits of each bin, and drop a pair only when that
estimate lies over 4.5 standard deviations below the threshold, or when the parities
of the shingles in 1024 cells prove that too many shingles are in one set only. Every
pair left is confirmed on the full shingle sets. Buckets of any size are worked through in blocks.

Null, empty and wordless texts have no shingles and stay alone. Repeated rows are
one class. Rows that repeat a ``doc_id`` with another text are judged by their own
text under that id. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmining.llm.components import components
from sparkmining.llm.shingles import mix, shingle_sets
from sparkmining.llm.tables import stored
from sparkmining.llm.wordcache import chunks

SIMILARITY = 75  # per cent
BANDS, ROWS = 64, 6
BINS = BANDS * ROWS
# Share of equal 2-bit bins that a pair must reach to be confirmed on its full sets:
# 0.8125 is expected at the threshold, with a standard deviation of 0.02.
LEAST_EQUAL = 0.722
CELLS = 1024  # a power of two
BLOCK = 4096  # members of a bucket compared with each other at a time
CENTRAL = 64  # members from which a bucket's central one is chosen

_FULL = np.uint64(0xFFFFFFFFFFFFFFFF)
_FEATURES = "doc_id long, n_shingles long, digest binary, sketch binary, buckets array<long>"


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``BINS`` 64-bit values for each non-empty set of 64-bit hashes."""
    bins = np.full((len(sets), BINS), _FULL)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    for turn in range(2 * BINS):
        if not len(items):
            break
        hashed = mix(items + np.uint64(turn * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        # Earlier rounds win: the round stands in the top bits.
        value = (hashed >> np.uint64(10)) | np.uint64(turn << 54)
        if turn < BINS:
            place = (((hashed & np.uint64(0xFFFFFFFF)) * np.uint64(BINS)) >> np.uint64(32)).astype(np.int64)
        else:
            place = np.full(len(items), turn - BINS)
        np.minimum.at(bins.reshape(-1), owner * BINS + place, value)
        if turn % 4 == 0 or turn < 4:
            open_ = (bins == _FULL).any(axis=1)
            stay = open_[owner]
            items, owner = items[stay], owner[stay]
    return bins


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    band = np.arange(BANDS, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    for batch in batches:
        ids, at = batch.column(0).to_pylist(), 0
        for texts in chunks(["" if t is None else t for t in batch.column(1).to_pylist()]):
            sets = shingle_sets(texts)
            bins = mix(sketches(sets))
            keys = np.zeros((len(sets), BANDS), np.uint64) + band
            for r in range(ROWS):
                keys = mix(keys ^ bins[:, r::ROWS])
            two = (bins & np.uint64(3)).astype(np.uint8).reshape(len(sets), -1, 4)
            small = two[:, :, 0] | two[:, :, 1] << 2 | two[:, :, 2] << 4 | two[:, :, 3] << 6
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids[at : at + len(sets)], pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([row.tobytes() + _parities(s) for row, s in zip(small, sets)], pa.binary()),
                    pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "digest", "sketch", "buckets"],
            )
            at += len(sets)


def _parities(shingles: np.ndarray) -> bytes:
    """A bit per cell: whether an odd number of the shingles falls into it."""
    cells = (shingles & np.uint64(CELLS - 1)).astype(np.int64)
    return np.packbits(np.bincount(cells, minlength=CELLS) & 1).tobytes()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs`` (``doc_id``, ``text``)."""
    docs = docs.select("doc_id", "text")
    features = stored(docs.mapInArrow(_features, _FEATURES), "near_duplicates")
    classes = stored(
        features.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min(F.struct("doc_id", "n_shingles", "sketch", "buckets")).alias("d"))
        .select("digest", "d.*"),
        "near_duplicates",
    )
    linked = components(_links(docs, classes))
    ids = classes.select("digest", F.col("doc_id").alias("node")).join(linked, "node", "left")
    ids = ids.select("digest", F.coalesce("component_id", "node").alias("component_id"))
    found = features.select("doc_id", "n_shingles", "digest").join(ids, "digest", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def _links(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Confirmed links between classes, enough of them to join all that belong together."""
    buckets = classes.select(F.explode("buckets").alias("bucket"), F.col("doc_id").alias("node"))
    crowded = buckets.withColumn("size", F.expr("count(1) OVER (PARTITION BY bucket)")).filter("size > 1")
    node = classes.select(F.col("doc_id").alias("node"), "n_shingles", "sketch")
    members = stored(crowded.join(node, "node"), "near_duplicates")
    texts = stored(
        docs.withColumnRenamed("doc_id", "node").join(members.select("node").distinct(), "node", "left_semi"),
        "near_duplicates",
    )
    central = stored(_confirmed(_pairs(members.withColumn("component_id", F.col("node")), _central_pairs), texts), "near_duplicates")
    joined = members.join(components(central), "node", "left").withColumn(
        "component_id", F.coalesce("component_id", "node")
    )
    apart = F.expr("min(component_id) OVER (PARTITION BY bucket) < max(component_id) OVER (PARTITION BY bucket)")
    rest = joined.filter("size > 2").withColumn("apart", apart).filter("apart").drop("apart")
    return central.union(_confirmed(_pairs(rest, _other_pairs), texts))


def _pairs(members: DataFrame, choose) -> DataFrame:
    """Distinct pairs that ``choose`` finds among the members of each block or pair of blocks."""
    blocks = F.ceil(F.col("size") / BLOCK)
    own = F.pmod(F.xxhash64("node"), blocks)
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    dealt = (
        members.withColumn("own", own)
        .withColumn("other", other)
        .select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "n_shingles", "component_id", "sketch")
    )
    grouped = dealt.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            table = pa.Table.from_batches(held)
            if table.num_rows < BLOCK:
                continue
            keys = np.column_stack([table.column(c).to_numpy() for c in range(3)])
            last = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1))
            if len(last):
                yield _choose(table.slice(0, int(last[-1]) + 1), choose)
                held = table.slice(int(last[-1]) + 1).to_batches()
        if held:
            yield _choose(pa.Table.from_batches(held), choose)

    return grouped.mapInArrow(pairs, "a long, b long").distinct()


def _choose(table: pa.Table, choose) -> pa.RecordBatch:
    keys = np.column_stack([table.column(c).to_numpy() for c in range(3)])
    own, node, size, component = (table.column(c).to_numpy() for c in range(3, 7))
    sketch = np.frombuffer(b"".join(table.column(7).to_pylist()), np.uint64).reshape(len(node), -1)
    edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(node)]
    found = [np.zeros((0, 2), np.int64)]
    for low, high in zip(edges, edges[1:]):
        if high - low > 1:
            s = slice(low, high)
            cross = own[s] if keys[low, 1] < keys[low, 2] else None
            found += [low + p for p in choose(size[s], component[s], sketch[s], cross)]
    pairs = np.sort(node[np.concatenate(found)], axis=1)
    pairs = np.unique(pairs, axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _alike(sketch: np.ndarray, size: np.ndarray, one: int, others: np.ndarray) -> np.ndarray:
    """Which of ``others`` may be similar enough to member ``one``."""
    fits = 100 * np.minimum(size[others], size[one]) >= SIMILARITY * np.maximum(size[others], size[one])
    others = others[fits]
    others = others[_equal(sketch[others], sketch[one]) >= LEAST_EQUAL * BINS]
    # Shingles in one set only change a cell's parity at most once each.
    single = np.bitwise_count(sketch[others, BINS // 32 :] ^ sketch[one, BINS // 32 :]).sum(axis=-1, dtype=np.int64)
    return others[(100 + SIMILARITY) * single <= (100 - SIMILARITY) * (size[others] + size[one])]


def _equal(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    apart = a[..., : BINS // 32] ^ b[..., : BINS // 32]
    apart = (apart | apart >> np.uint64(1)) & np.uint64(0x5555555555555555)
    return BINS - np.bitwise_count(apart).sum(axis=-1, dtype=np.int64)


def _central_pairs(size, component, sketch, cross) -> list[np.ndarray]:
    """The central member of a group with each other member."""
    hub = 0
    if len(size) > 2:
        some = np.linspace(0, len(size) - 1, min(CENTRAL, len(size))).astype(int)
        hub = int(some[np.argmax([_equal(sketch[some], sketch[i]).sum() for i in some])])
    others = _alike(sketch, size, hub, np.delete(np.arange(len(size)), hub))
    return [np.column_stack([np.full(len(others), hub), others])]


def _other_pairs(size, component, sketch, cross) -> list[np.ndarray]:
    """Pairs of members in different components; between blocks only, if there are two."""
    names, counts = np.unique(component, return_counts=True)
    largest = names[np.argmax(counts)]
    everyone, done, found = np.arange(len(size)), np.zeros(len(size), bool), []
    for one in np.flatnonzero(component != largest).tolist():
        done[one] = True
        open_ = ~done & (component != component[one])
        if cross is not None:
            open_ &= cross != cross[one]
        others = _alike(sketch, size, one, everyone[open_])
        found.append(np.column_stack([np.full(len(others), one), others]))
    return found


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(_confirm, "a long, b long")


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            batch = whole.slice(at, 500)
            a, b = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            sets: dict[str, np.ndarray] = {}
            for part in chunks(list({*a, *b})):
                sets.update(zip(part, shingle_sets(part)))
            keep = []
            for x, y in zip(a, b):
                both = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                keep.append(100 * both >= SIMILARITY * (len(sets[x]) + len(sets[y]) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without those documents that are near copies of a smaller id."""
    kept = near_duplicates(docs).filter("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)
