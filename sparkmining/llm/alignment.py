"""Alignment of two tokenizers' tokens over the same bytes of each document.

Both tokenizers spell a document's text after one space. Each token covers a range of
those bytes. For every token of either side an as-of join on the start, keyed by
document, finds the token of the other side that covers it; both directions together
give all overlapping pairs. Pairs that end together close a group, the smallest run of
bytes that both sides cut alike, and link its two last tokens.

A linked token is the end of its partner or the other way round. So there are no more
different links than bytes in both vocabularies, however large the corpus, and their
counts fit one broadcast table.

Null and empty texts have no tokens, nor have texts that a tokenizer does not spell
back byte for byte. Repeated rows are aligned one by one and all count. Other columns
are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmining.llm.tables import stored
from sparkmining.llm.tokens import worker_encoder
from sparkmining.llm.wordcache import chunks

# Characters aligned at a time; their tokens take some 100 bytes a character.
CHUNK_CHARS = 400_000
# A link is one number: the first tokenizer's id times this, plus the second's.
SIDE = 1 << 32

_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"
_SCORED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class PieceEncoder:
    """Ids of a SentencePiece model, and the bytes that each id spells."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.spelled = []
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            self.spelled.append(bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.uint32) for ids in self.model.encode(texts, num_threads=1)]


class _Side:
    """One tokenizer's tokens of several documents, end to end."""

    def __init__(self, ids: list[np.ndarray], sizes: np.ndarray):
        self.counts = np.array([len(i) for i in ids], np.int64)
        self.ids = np.concatenate(ids)
        self.ends = np.cumsum(sizes[self.ids])
        self.starts = self.ends - sizes[self.ids]
        self.docs = np.repeat(np.arange(len(ids)), self.counts)

    def frame(self) -> pd.DataFrame:
        return pd.DataFrame({"doc": self.docs, "start": self.starts, "end": self.ends, "token": np.arange(len(self.ids))})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """All pairs of tokens that share bytes: ``a, b`` (places of the tokens) and whether they ``close`` a group.

    Both frames have ``doc, start, end, token``, in the order of ``start``, which
    goes on from document to document.
    """
    found = []
    for late, early, names in ((a, b, ["a", "b"]), (b, a, ["b", "a"])):
        pairs = pd.merge_asof(late, early, on="start", by="doc", suffixes=("", "_cover"))
        pairs = pd.DataFrame({names[0]: pairs["token"], names[1]: pairs["token_cover"], "close": pairs["end"] == pairs["end_cover"]})
        if names[0] == "b":  # tokens that start together were found from the other side
            pairs = pairs[early["start"].to_numpy()[pairs["a"]] < late["start"].to_numpy()]
        found.append(pairs[["a", "b", "close"]])
    return pd.concat(found, ignore_index=True)


def _group_texts(a: _Side, b: _Side, closed: tuple[np.ndarray, np.ndarray], names: np.ndarray) -> list[str]:
    """Each document's groups, as ``a1,a2|b1;a3|b2,b3``."""
    words = np.empty(len(a.ids) + len(b.ids), object)
    for row, side, other, own, others in ((1, a, b, *closed), (2, b, a, *closed[::-1])):
        last = np.zeros(len(side.ids), np.int64)
        last[own] = 1
        group = np.cumsum(last) - last
        # The first side's tokens come after the other's of all earlier groups, the second's after those of their own too.
        others_until = np.concatenate([[0], others + 1])
        words[np.arange(len(side.ids)) + others_until[group + row - 1]] = names[row * last, side.ids]
    bounds = np.cumsum(a.counts + b.counts).tolist()
    listed = words.tolist()
    return ["".join(listed[low:high])[:-1] for low, high in zip([0, *bounds], bounds)]


def _aligner(byte_file: str, piece_file: str):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = worker_encoder(byte_file), PieceEncoder(piece_file)
        spelled = [first.spelled(), second.spelled]
        sizes = [np.array([len(s) for s in table], np.int64) for table in spelled]
        numbers = [str(i) for i in range(max(map(len, spelled)))]
        names = np.array([[n + mark for n in numbers] for mark in ",|;"], object)
        for batch in batches:
            doc_ids, at = batch.column(0).to_pylist(), 0
            for texts in chunks((t.as_py() or "" for t in batch.column(1)), CHUNK_CHARS):
                ids = [[np.frombuffer(i, np.uint32) for i in first.encode([" " + t for t in texts])], second.encode(texts)]
                none = np.zeros(0, np.uint32)
                for i, text in enumerate(texts):
                    whole = b" " + text.encode("utf-8", "surrogatepass")
                    if not text or any(b"".join(map(s.__getitem__, side[i].tolist())) != whole for s, side in zip(spelled, ids)):
                        ids[0][i] = ids[1][i] = none
                a, b = (_Side(*parts) for parts in zip(ids, sizes))
                pairs = overlaps(a.frame(), b.frame())
                closing = pairs[pairs["close"]].sort_values("a")
                closed = closing["a"].to_numpy(np.int64), closing["b"].to_numpy(np.int64)
                links = a.ids[closed[0]].astype(np.int64) * SIDE + b.ids[closed[1]]
                groups = np.bincount(a.docs[closed[0]], minlength=len(texts))
                ends = np.cumsum(groups).tolist()
                digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in _group_texts(a, b, closed, names)]
                parts = [links[low:high].tobytes() for low, high in zip([0, *ends], ends)]
                columns = [doc_ids[at : at + len(texts)], a.counts, b.counts, groups, digests, parts]
                at += len(texts)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])
        first.forget()

    return align


def aligned(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Align each of ``docs`` (``doc_id``, ``text``): token and group counts, the groups' digest, and its links."""
    return docs.select("doc_id", "text").mapInArrow(_aligner(byte_file, piece_file), _ALIGNED)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = pd.Series(dtype=np.int64)
    for batch in batches:
        links, counts = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64), return_counts=True)
        total = total.add(pd.Series(counts, links), fill_value=0)
    yield pa.RecordBatch.from_arrays([pa.array(total.index.to_numpy(np.int64)), pa.array(total.to_numpy(np.int64))], names=["link", "n"])


def link_counts(documents: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in the whole corpus: ``link, n``."""
    counted = documents.select("links").mapInArrow(_count, "link long, n long")
    return counted.groupBy("link").agg(F.sum("n").alias("n"))


def score_links(documents: DataFrame) -> DataFrame:
    """Compare the links of each of ``documents`` with the whole corpus.

    ``n_best`` counts the links that are as frequent as any of their second id, and
    ``count_sum`` adds up how frequent all links are.
    """
    counts = link_counts(documents).toPandas().sort_values("link")  # bounded by the vocabularies
    best = counts["n"] == counts.groupby(counts["link"] % SIDE)["n"].transform("max")
    table = documents.sparkSession.sparkContext.broadcast(
        (counts["link"].to_numpy(np.int64), counts["n"].to_numpy(np.int64), best.to_numpy(np.int64))
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, n, best = table.value
        for batch in batches:
            rows = batch.to_pydict()
            places = [np.searchsorted(links, np.frombuffer(row, np.int64)) for row in rows.pop("links")]
            rows |= {"n_links": [len(p) for p in places], "n_best": [int(best[p].sum()) for p in places], "count_sum": [int(n[p].sum()) for p in places]}
            names = [part.split()[0] for part in _SCORED.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(rows[c], pa.string() if c == "groups_sha256" else pa.int64()) for c in names], names=names)

    return documents.mapInArrow(score, _SCORED)


def align_corpus(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Align ``docs`` with both tokenizers and judge each document's links by the whole corpus."""
    return score_links(stored(aligned(docs, byte_file, piece_file), "alignment"))
