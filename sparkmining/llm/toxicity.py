"""Toxicity scores from subword embeddings.

A word is the bag of its character n-grams; the mean of their vectors goes into a
linear softmax over clean and toxic. Vectors and softmax are trained together, so a
misspelt or inflected word that was never seen scores like those it shares n-grams
with. Words are learnt with the numbers of toxic and clean documents that they occur
in. A document is as toxic as its worst word, and a logistic curve fitted on the
training documents turns that into a score, so the length of a text does not dilute it.

Null, empty and wordless texts get the score of a harmless word. When the labels lack
either class every score is 0. Repeated rows are judged one by one; extra columns pass.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmining.llm.tables import training_sample
from sparkmining.llm.wordcache import WordTable, chunks, subwords

SIZES, BUCKETS, WIDTH = (3, 4, 5), 1 << 16, 8
# Labelled documents of each class that the model is fitted on, at most.
SAMPLE_ROWS = 4000
# Words learnt: those in most of these documents.
VOCABULARY = 40_000
STEPS, RATE, DECAY = 80, 0.05, 1e-4
TOXIC_FROM = 0.3

_EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def _bare(words: list[str]) -> list[str]:
    return [_EDGES.sub("", w) for w in words]


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts.update((w, toxic) for w in set(_bare(list(set((text.as_py() or "").lower().split())))))
    keys = list(counts)
    columns = [pa.array([w for w, _ in keys], pa.string()), pa.array([t for _, t in keys], pa.int32()), pa.array([counts[k] for k in keys], pa.int64())]
    yield pa.RecordBatch.from_arrays(columns, names=["word", "toxic", "n"])


class ToxicityModel:
    """N-gram vectors, the softmax over their mean, and the curve that makes a score."""

    def __init__(self, docs: DataFrame, labels: DataFrame, seed: int = 5):
        """Learn from a bounded sample of ``labels`` (``doc_id``, ``toxic``) and its ``docs``."""
        chosen = training_sample(labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")), "toxic", SAMPLE_ROWS)
        rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
        words = rows.mapInArrow(_occurrences, "word string, toxic int, n long").groupBy("word").agg(
            *[F.sum(F.when(F.col("toxic") == t, F.col("n")).otherwise(0)).alias(name) for t, name in ((0, "clean"), (1, "bad"))]
        )
        found = words.orderBy((F.col("clean") + F.col("bad")).desc(), "word").limit(VOCABULARY).toPandas()
        self.fitted = bool(found["clean"].sum() and found["bad"].sum())
        if not self.fitted:
            return
        self._train(found["word"].tolist(), found[["clean", "bad"]].to_numpy(np.float32), np.random.default_rng(seed))
        self.curve = (1.0, 0.0)
        worst = score(rows, self, "worst").select("toxic", "worst").toPandas()
        self.curve = _logistic(worst["worst"].to_numpy(), worst["toxic"].to_numpy())

    def _train(self, words: list[str], counts: np.ndarray, rng: np.random.Generator) -> None:
        """Weighted cross-entropy over all words at once, by Adam."""
        counts = counts / counts.sum(axis=0) * len(words)  # either class weighs the same
        total = counts.sum(axis=1, keepdims=True)
        ids, owners = subwords(words, SIZES, BUCKETS)
        used, places = np.unique(ids, return_inverse=True)
        size = np.maximum(np.bincount(owners, minlength=len(words)), 1).astype(np.float32)[:, None]
        by_word, by_gram = np.argsort(owners, kind="stable"), np.argsort(places, kind="stable")
        has_grams, word_starts = np.unique(owners[by_word], return_index=True)
        gram_starts = np.searchsorted(places[by_gram], np.arange(len(used)))
        vectors = rng.normal(0, 0.1, (len(used), WIDTH)).astype(np.float32)
        softmax = rng.normal(0, 0.5, (WIDTH + 1, 2)).astype(np.float32)
        state = [[np.zeros_like(p), np.zeros_like(p)] for p in (vectors, softmax)]
        for step in range(1, STEPS + 1):
            mean = np.zeros((len(words), WIDTH + 1), np.float32)
            mean[has_grams, :WIDTH] = np.add.reduceat(vectors[places[by_word]], word_starts)
            mean[:, :WIDTH] /= size
            mean[:, WIDTH] = 1
            logits = mean @ softmax
            logits -= logits.max(axis=1, keepdims=True)
            share = np.exp(logits)
            share /= share.sum(axis=1, keepdims=True)
            error = (share * total - counts) / len(words)
            back = (error @ softmax[:WIDTH].T) / size
            slopes = (np.add.reduceat(back[owners[by_gram]], gram_starts) + DECAY / len(words) * vectors, mean.T @ error)
            for value, slope, moments in zip((vectors, softmax), slopes, state):
                moments[0] += 0.1 * (slope - moments[0])
                moments[1] += 0.01 * (slope**2 - moments[1])
                value -= RATE * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-10)
        self.softmax = softmax
        self.vectors = np.zeros((BUCKETS, WIDTH), np.float32)
        self.vectors[used] = vectors

    def words(self, words: list[str]) -> np.ndarray:
        """How much likelier toxic than clean each word is, as log-odds."""
        ids, owners = subwords(_bare(words), SIZES, BUCKETS)
        odds = self.softmax[:, 1] - self.softmax[:, 0]
        sums = np.bincount(owners, (self.vectors @ odds[:WIDTH])[ids], len(words))
        return (sums / np.maximum(np.bincount(owners, minlength=len(words)), 1) + odds[WIDTH])[:, None]


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a slight pull to zero."""
    centre, spread = x.mean(), x.std() + 1e-6
    rows, w = np.column_stack([(x - centre) / spread, np.ones(len(x))]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        slope = rows.T @ (p - y) + 0.5 * w
        w -= np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.5 * np.eye(2), slope)
    return w[0] / spread, w[1] - w[0] * centre / spread


def score(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """Add ``name``, from 0 to 1, to ``docs``, judging ``text`` alone (``worst``: before the curve)."""
    if not model.fitted:
        return docs.withColumn(name, F.lit(0.0))
    shared, raw = docs.sparkSession.sparkContext.broadcast(model), name == "worst"

    @F.pandas_udf("double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        table, (slope, offset) = WordTable(model.words, 1), model.curve
        for texts in batches:
            worst = [table.reduce(np.maximum, [t.lower().split() or [""] for t in part])[:, 0] for part in chunks(texts.fillna("").tolist())]
            worst = np.concatenate([np.zeros(0), *worst])
            yield pd.Series(worst if raw else 1 / (1 + np.exp(-np.clip(slope * worst + offset, -30, 30))))

    return docs.withColumn(name, judge("text"))
