"""Language identification with error-correcting output codes.

Each language has a codeword, and one binary classifier per bit tells from
character n-grams on which side of that bit a text lies. A classifier's evidence
is the mean log-odds of a text's n-grams under the languages of either side. The
languages' codewords are then compared with all bits at once, each bit weighted by
the loss of its evidence, so single wrong bits are outvoted. The codeword with the
least loss wins; if the second one is nearly as good, the text is flagged ambiguous.

Null texts and texts without a letter are ``und`` with score 0, as is everything
when no row has a language. With one known language every other text gets it.
Extra columns are ignored; repeated rows are judged one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmining.llm.tables import training_sample
from sparkmining.llm.wordcache import WordTable, chunks, subwords

SIZES, BUCKETS = (2, 3, 4), 1 << 15
# Documents of each language that the n-gram counts are taken from, at most.
SAMPLE_ROWS = 3000
UNKNOWN = "und"
SHARPNESS = 12.0
# Share of all weight that the best language must have over the second one.
LEAST_LEAD = 0.1


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A row of +1 and -1 per language: all splits for a few languages, else well-spread random ones."""
    if languages <= 5:
        splits = [s for s in product((1, -1), repeat=languages) if s[:1] == (1,) and len(set(s)) == 2]
        return np.array(splits or [[1] * languages], np.int8).T
    rng, bits = np.random.default_rng(seed), 8 * int(np.ceil(np.log2(languages)))
    best, distance = None, -1
    for _ in range(200):
        code = rng.permuted(np.where(np.arange(languages)[:, None] % 2, 1, -1).repeat(bits, 1), axis=0)
        apart = (bits - code @ code.T) // 2 + bits * np.eye(languages, dtype=int)
        if apart.min() > distance:
            best, distance = code.astype(np.int8), apart.min()
    return best


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = (text.as_py() or "").lower().split()
            if words:
                counts = np.bincount(subwords(words, SIZES, BUCKETS)[0], minlength=BUCKETS)
                found[lang] = found.get(lang, 0) + counts
    for lang, counts in found.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(counts[used])], names=["lang", "bucket", "n"])


class LanguageModel:
    """Languages, their codewords, and each n-gram's log-odds per bit."""

    def __init__(self, labelled: DataFrame):
        """Learn from ``labelled`` (``doc_id``, ``lang``, ``text``), a bounded sample of it."""
        sample = training_sample(labelled, "lang", SAMPLE_ROWS).select("lang", "text")
        counts = sample.mapInArrow(_counts, "lang string, bucket long, n long")
        rows = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
        self.languages = sorted(rows["lang"].unique())
        self.code = codewords(len(self.languages))
        shares = np.full((len(self.languages), BUCKETS), 0.5)
        np.add.at(shares, (np.searchsorted(self.languages, rows["lang"]), rows["bucket"]), rows["n"])
        shares /= shares.sum(axis=1, keepdims=True)
        sides = [(self.code == side).astype(float) for side in (1, -1)]
        means = [(s / np.maximum(s.sum(axis=0), 1)).T @ shares + 1e-9 for s in sides]
        self.odds = np.log(means[0] / means[1]).T.astype(np.float32)

    def _words(self, words: list[str]) -> np.ndarray:
        """Each word's summed log-odds per bit, and its number of n-grams."""
        ids, owners = subwords(words, SIZES, BUCKETS)
        out = np.empty((len(words), self.odds.shape[1] + 1), np.float32)
        for bit in range(self.odds.shape[1]):
            out[:, bit] = np.bincount(owners, self.odds[ids, bit], len(words))
        out[:, -1] = np.bincount(owners, minlength=len(words))
        return out

    def predict(self, table: WordTable, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text the place of its language, a score from 0 to 1, and whether it is ambiguous."""
        sums = table.reduce(np.add, [t.lower().split() or [""] for t in texts])
        evidence = SHARPNESS * sums[:, :-1] / np.maximum(sums[:, -1:], 1)
        loss = np.logaddexp(0, -evidence[:, None, :] * self.code).mean(axis=2)
        weight = np.exp(loss.min(axis=1, keepdims=True) - loss)
        weight **= 4
        weight /= weight.sum(axis=1, keepdims=True)
        best = weight.argmax(axis=1)
        ranked = np.sort(weight, axis=1)
        lead = ranked[:, -1] - ranked[:, -2] if weight.shape[1] > 1 else ranked[:, -1]
        return best, ranked[:, -1], lead < LEAST_LEAD


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous`` to ``docs``, judging ``text`` alone."""
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "ambiguous": F.lit(True)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("place int, score double, ambiguous boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        table = WordTable(model._words, model.odds.shape[1] + 1)
        for texts in batches:
            parts = [model.predict(table, part) for part in chunks(texts.fillna("").tolist())]
            columns = [np.concatenate(c) for c in zip(*parts)] or [[], [], []]
            yield pd.DataFrame(dict(zip(("place", "score", "ambiguous"), columns)))

    names = F.array(*[F.lit(x) for x in model.languages])
    judged = docs.withColumn("_found", predict("text"))
    return judged.withColumns(
        {
            "lang_pred": F.when(has_letter, F.get(names, "_found.place")).otherwise(UNKNOWN),
            "score": F.when(has_letter, F.col("_found.score")).otherwise(0.0),
            "ambiguous": ~has_letter | F.col("_found.ambiguous"),
        }
    ).drop("_found")
