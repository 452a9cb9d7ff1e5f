"""Documents joined by the Jaccard similarity of their word shingles, without missing a link.

Documents with equal shingle sets are one class. Two similar sets must have one of
their rarest shingles in common: of a set of n, the n - ceil(n * threshold) + 1 that
come first in an order all sets share. The order puts shingles of rarely used cells
first; a table of fixed size counts the shingles of all documents per cell. So a
passage in a million documents brings none of them together.

A tile holds the sets that have such a shingle in common and whose sizes lie in one
band. Sizes of similar sets differ by less than a band is wide, so neighbouring bands
are all that must meet. Each set has a bitmap of the parities of its shingles in
``BITS`` cells. Every unequal bit stands for a shingle that only one of two sets has,
so a bit count bounds the overlap from above, and only pairs that may reach the
threshold are confirmed by intersecting the sorted arrays of their shingles.

First each tile's sets meet its smallest id alone, which joins large groups of copies
at once. Then all pairs that are still in different components meet. Large tiles are
worked through in blocks.

Null, empty and wordless texts have no shingles and stay alone. Repeated rows are one
class. Other columns are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmining.llm.components import components
from sparkmining.llm.shingles import shingle_sets
from sparkmining.llm.tables import stored
from sparkmining.llm.wordcache import chunks

SIMILARITY = 80  # per cent
BITS = 1024
CELLS, SLICES = 1 << 20, 64
BLOCK = 2048  # members of a tile compared with each other at a time

_FEATURES = "doc_id long, n_shingles long, digest binary, bitmap binary, rarest array<long>"


def _texts(batch: pa.RecordBatch, column: int) -> Iterator[list[str]]:
    return chunks(t.as_py() or "" for t in batch.column(column))


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CELLS, np.int64)
    for batch in batches:
        for texts in _texts(batch, 0):
            total += np.bincount(_cells(np.concatenate(shingle_sets(texts))), minlength=CELLS)
    yield _slices(dict(enumerate(total.reshape(SLICES, -1))))


def _add_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            total[number] = total.get(number, 0) + np.frombuffer(counts.as_py(), np.int64)
    yield _slices(total)


def _slices(total: dict[int, np.ndarray]) -> pa.RecordBatch:
    columns = [pa.array(total.keys(), pa.int64()), pa.array([t.tobytes() for t in total.values()], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["slice", "counts"])


def cell_counts(docs: DataFrame) -> np.ndarray:
    """How many shingles of all documents fall into each of ``CELLS`` cells."""
    shape = "slice long, counts binary"
    added = docs.select("text").mapInArrow(_count_cells, shape).repartition(SLICES, "slice").mapInArrow(_add_slices, shape)
    counts = np.zeros((SLICES, CELLS // SLICES), np.int64)
    for row in added.collect():
        counts[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    return counts.reshape(-1)


def rarest(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The first shingles of a set in the common order, of which a similar set has one as well."""
    needed = len(shingles) + (-SIMILARITY * len(shingles) // 100) + 1
    if needed >= len(shingles):
        return shingles
    order = (np.minimum(counts[_cells(shingles)], (1 << 30) - 1).astype(np.uint64) << np.uint64(34)) | (shingles & np.uint64((1 << 34) - 1))
    return shingles[order <= np.partition(order, needed - 1)[needed - 1]]


def bitmap(shingles: np.ndarray) -> bytes:
    """A bit per cell: whether an odd number of the shingles falls into it."""
    cells = (shingles & np.uint64(BITS - 1)).astype(np.int64)
    return np.packbits(np.bincount(cells, minlength=BITS) & 1).tobytes()


def may_link(size_a, size_b, bits_a: np.ndarray, bits_b: np.ndarray) -> np.ndarray:
    """Whether the overlap of two sets, as bounded by their bitmaps, can be large enough."""
    single = np.bitwise_count(bits_a ^ bits_b).sum(axis=-1, dtype=np.int64)
    single = np.maximum(single, np.abs(size_a - size_b))
    return (100 + SIMILARITY) * single <= (100 - SIMILARITY) * (size_a + size_b)


def _features(counts):
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = batch.column(0), 0
            for texts in _texts(batch, 1):
                sets = shingle_sets(texts)
                columns = [
                    ids.slice(at, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([bitmap(s) for s in sets], pa.binary()),
                    pa.array([rarest(s, counts.value).view(np.int64) for s in sets], pa.list_(pa.int64())),
                ]
                at += len(sets)
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "digest", "bitmap", "rarest"])

    return features


def jaccard_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (``doc_id``, ``text``)."""
    docs = docs.select("doc_id", "text")
    counts = docs.sparkSession.sparkContext.broadcast(cell_counts(docs))
    features = stored(docs.mapInArrow(_features(counts), _FEATURES), "jaccard_join")
    least = F.min(F.struct("doc_id", "n_shingles", "bitmap", "rarest")).alias("d")
    classes = features.filter("n_shingles > 0").groupBy("digest").agg(least)
    classes = stored(classes.select("digest", F.col("d.doc_id").alias("node"), "d.n_shingles", "d.bitmap", "d.rarest"), "jaccard_join")
    linked = components(_links(docs, classes))
    ids = classes.join(linked, "node", "left").select("digest", F.coalesce("component_id", "node").alias("component_id"))
    found = features.select("doc_id", "n_shingles", "digest").join(ids, "digest", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _links(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Confirmed links between classes, enough of them to join all that belong together."""
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / F.log(F.lit(100 / SIMILARITY)) + 1e-9)
    entries = classes.select(F.explode("rarest").alias("shingle"), band.alias("band"), "node")
    sizes = entries.groupBy("shingle", "band").agg(F.count(F.lit(1)).alias("size"), F.min("node").alias("least"))
    met = F.sum("size").over(Window.partitionBy("shingle")).alias("met")
    tiles = stored(sizes.select("*", met).filter("met > 1"), "jaccard_join")
    members = stored(entries.join(tiles, ["shingle", "band"]), "jaccard_join")
    sets = classes.select("node", "n_shingles", "bitmap")

    first = stored(members.filter("node > least").select(F.col("least").alias("a"), F.col("node").alias("b")).distinct(), "jaccard_join")
    central = stored(_confirmed(docs, _bounded(first, sets)), "jaccard_join")

    whole = sets.join(components(central), "node", "left").withColumn("component_id", F.coalesce("component_id", "node"))
    members = stored(members.select("shingle", "band", "node", "met").join(whole, "node"), "jaccard_join")
    ends = members.groupBy("shingle").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"))
    apart = members.join(ends.filter("low < high").select("shingle"), "shingle", "left_semi")
    others = stored(_pairs(apart), "jaccard_join")
    return central.union(_confirmed(docs, others))


def _bounded(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs whose bitmaps allow a link."""

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [batch.column(c).to_numpy() for c in (2, 3)]
            bits = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(-1, BITS // 64) for c in (4, 5)]
            yield batch.select([0, 1]).filter(pa.array(may_link(*sizes, *bits)))

    sides = [sets.select(F.col("node").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("bitmap").alias(f"bits_{c}")) for c in "ab"]
    both = pairs.join(sides[0], "a").join(sides[1], "b")
    return both.select("a", "b", "n_a", "n_b", "bits_a", "bits_b").mapInArrow(bounded, "a long, b long")


def _pairs(members: DataFrame) -> DataFrame:
    """Pairs of different components in the same tile or in tiles of neighbouring bands, if their bitmaps allow a link."""
    blocks = F.ceil(F.col("met") / BLOCK)
    dealt = members.withColumns({"own": F.pmod(F.xxhash64("node"), blocks), "other": F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))})
    # A set meets its own band there, and the band below it once more.
    dealt = dealt.withColumn("tile", F.explode(F.array("band", F.col("band") + 1)))
    place = ["shingle", "tile", "low", "high"]
    dealt = dealt.select("shingle", "tile", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "band", "node", "n_shingles", "component_id", "bitmap")
    grouped = dealt.repartition(*place).sortWithinPartitions(*place)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held else table
            keys = np.column_stack([table.column(c).to_numpy() for c in range(4)])
            last = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1))
            done = int(last[-1]) + 1 if len(last) else 0
            if done:
                yield _meet(table.slice(0, done), keys[:done])
            held = table.slice(done)
        if held:
            yield _meet(held, np.column_stack([held.column(c).to_numpy() for c in range(4)]))

    return grouped.mapInArrow(pairs, "a long, b long").distinct()


def _meet(table: pa.Table, keys: np.ndarray) -> pa.RecordBatch:
    own, band, node, size, component = (table.column(c).to_numpy() for c in range(4, 9))
    bits = np.frombuffer(b"".join(table.column(9).to_pylist()), np.uint64).reshape(len(node), -1)
    edges = np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, [len(node)]])
    found = [np.zeros((0, 2), np.int64)]
    many = np.flatnonzero(np.diff(edges) > 1)
    for low, high in zip(edges[many].tolist(), edges[many + 1].tolist()):
        tile, two_blocks = keys[low, 1], keys[low, 2] < keys[low, 3]
        for one in range(low, high - 1):
            rest = slice(one + 1, high)
            meets = (component[rest] != component[one]) & ((band[rest] == tile) | (band[one] == tile))
            if two_blocks:
                meets &= own[rest] != own[one]
            others = np.flatnonzero(meets) + one + 1
            others = others[may_link(size[others], size[one], bits[others], bits[one])] if len(others) else others
            found.append(np.column_stack([np.full(len(others), node[one]), node[others]]))
    pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _confirmed(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pairs whose whole shingle sets are similar enough."""
    pairs = stored(pairs, "jaccard_join")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = stored(docs.join(needed, "doc_id", "left_semi"), "jaccard_join")
    for side in "ab":
        pairs = pairs.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(_confirm, "a long, b long")


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            batch = whole.slice(at, 500)
            a, b = (batch.column(c).to_pylist() for c in (2, 3))
            sets: dict[str, np.ndarray] = {}
            for part in chunks({*a, *b}):
                sets.update(zip(part, shingle_sets(part)))
            keep = []
            for x, y in zip(a, b):
                both = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                keep.append(100 * both >= SIMILARITY * (len(sets[x]) + len(sets[y]) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
