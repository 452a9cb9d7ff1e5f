"""Spelling variants: words of a corpus that are one edit apart, and the form each goes back to.

The vocabulary is a finite-state acceptor. Composed with a transducer that inserts,
deletes or replaces one code point, and with the acceptor again, it accepts exactly
the pairs of words that are one edit apart. A pair's edit lies in one half of the
longer word, so its other half is common to both. Words are therefore dealt out by
either half: a partition holds the words that have reached one state of the acceptor
(read forwards or backwards), builds the minimal acceptor of what can follow that
state, and enumerates the pairs that the composition accepts from there. Every pair
comes from one partition only, and no partition needs the whole vocabulary.

Null texts have no words. Repeated rows count again. Other columns are ignored. An
empty table gives an empty result.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmining.llm.tables import stored

LETTERS = re.compile(r"[A-Za-zÀ-ÿ]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
LEAST_LENGTH, LEAST_COUNT = 5, 3
# A form is at least this many times as frequent as its variant.
FORM_RATIO = 2
# Every so many-th word of a document (by checksum) loses a letter: known misspellings to find again.
TYPO_EVERY = 97
# Distinct words counted before a task passes its counts on.
HELD_WORDS = 300_000


def words_of(doc_id: int, text: str | None) -> Iterator[tuple[str, int]]:
    """Words of a document and their numbers, with a letter deleted from some."""
    text = text or ""
    seed = zlib.crc32(f"{doc_id}:".encode())
    for word, n in Counter(LETTERS.findall(text.lower() if text.isascii() else text.translate(_LOWER))).items():
        check = zlib.crc32(word.encode(), seed)
        if check % TYPO_EVERY == 0:
            at = check % len(word)
            word = word[:at] + word[at + 1 :]
        if len(word) >= LEAST_LENGTH:
            yield word, n


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: Counter[str] = Counter()
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for word, n in words_of(doc_id, text.as_py()):
                total[word] += n
            if len(total) > HELD_WORDS:
                yield _counted(total)
                total.clear()
    yield _counted(total)


def _counted(total: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], names=["word", "n"])


def vocabulary(docs: DataFrame) -> DataFrame:
    """Words of ``docs`` (``doc_id``, ``text``) that occur often enough, with their numbers: ``word, n``."""
    counted = docs.select("doc_id", "text").mapInArrow(_count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT)


class Acceptor:
    """The minimal deterministic acceptor of some words, built from them in order."""

    def __init__(self, words: Iterable[str]):
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self.known: dict[tuple, int] = {}
        path: list[tuple[dict[str, int], bool]] = [({}, False)]
        before = ""
        for word in words:
            same = 0
            while same < min(len(before), len(word)) and before[same] == word[same]:
                same += 1
            self._settle(path, before, same)
            path += [({}, False) for _ in word[same:]]
            path[-1] = (path[-1][0], True)
            before = word
        self._settle(path, before, 0)
        self.start = self._state(*path[0])

    def _settle(self, path: list, word: str, length: int) -> None:
        """Nothing more can follow the states of ``path`` beyond ``length``: merge each with an equal one."""
        while len(path) > length + 1:
            state = self._state(*path.pop())
            path[-1][0][word[len(path) - 1]] = state

    def _state(self, arcs: dict[str, int], final: bool) -> int:
        key = (final, *arcs.items())
        if key not in self.known:
            self.known[key] = len(self.arcs)
            self.arcs.append(arcs)
            self.final.append(final)
        return self.known[key]

    def pairs(self) -> Iterator[tuple[str, str]]:
        """Pairs of accepted words that are one edit apart; the second is the shorter one, or the greater."""
        found: dict[tuple[int, int], tuple[str, ...]] = {}

        def common(p: int, q: int) -> tuple[str, ...]:
            """What both states accept: the composition's paths after the edit."""
            key = (p, q) if p < q else (q, p)
            if key not in found:
                one, other = self.arcs[p], self.arcs[q]
                if len(other) < len(one):
                    one, other = other, one
                ends = [c + rest for c, to in one.items() if c in other for rest in common(to, other[c])]
                found[key] = ("", *ends) if self.final[p] and self.final[q] else tuple(ends)
            return found[key]

        open_ = [(self.start, "")]
        while open_:
            state, read = open_.pop()
            arcs = list(self.arcs[state].items())
            for i, (letter, to) in enumerate(arcs):
                open_.append((to, read + letter))
                for rest in common(to, state):  # the letter is deleted
                    if not rest.startswith(letter):  # of equal letters in a row, the last one
                        yield read + letter + rest, read + rest
                for other, apart in arcs[i + 1 :]:  # or replaced
                    for rest in common(to, apart):
                        yield read + letter + rest, read + other + rest


def _halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word once for every half that it may share with a word of its length, or one more or less."""
    for batch in batches:
        rows = []
        for word, n in zip(*(c.to_pylist() for c in batch.columns)):
            for longer in (len(word), len(word) + 1):
                half = longer // 2
                rows.append((longer, False, word[:half], word[half:], n))
                kept = longer - half
                rows.append((longer, True, word[-kept:], word[:-kept][::-1], n))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)] if rows else [pa.array([], t) for t in _DEALT_TYPES], names=_DEALT_NAMES)


_DEALT = "longer long, backward boolean, half string, rest string, n long"
_DEALT_NAMES = ["longer", "backward", "half", "rest", "n"]
_DEALT_TYPES = [pa.int64(), pa.bool_(), pa.string(), pa.string(), pa.int64()]


def _accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs of each partition; its rows come together, in order."""
    key, rests, out = None, {}, []
    for batch in batches:
        for *place, rest, n in zip(*(c.to_pylist() for c in batch.columns)):
            if place != key:
                out += _near(key, rests)
                key, rests = place, {}
            rests[rest] = n
            if len(out) > 50_000:
                yield _pairs(out)
                out = []
    yield _pairs(out + _near(key, rests))


def _near(key: list | None, rests: dict[str, int]) -> list[tuple[str, int, str, int]]:
    if len(rests) < 2:
        return []
    longer, backward, half = key
    out = []
    for a, b in Acceptor(rests).pairs():
        size = max(len(a), len(b)) + len(half)
        if size != longer:
            continue  # both are shorter: found with a half of their own
        if backward:
            one, other = a[::-1] + half, b[::-1] + half
            if one[: longer // 2] == other[: longer // 2]:
                continue  # found forwards
        else:
            one, other = half + a, half + b
        out += [(one, rests[a], other, rests[b]), (other, rests[b], one, rests[a])]
    return out


def _pairs(rows: list[tuple[str, int, str, int]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    types = [pa.string(), pa.int64()] * 2
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["word", "n", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """Each word of ``words`` (``word``, ``n``) with each word one edit away: ``word, n, near, near_n``."""
    dealt = words.select("word", "n").mapInArrow(_halves, _DEALT)
    grouped = dealt.repartition("longer", "backward", "half").sortWithinPartitions("longer", "backward", "half", "rest")
    return grouped.mapInArrow(_accepted, "word string, n long, near string, near_n long")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of ``docs``.

    A word's form is its most frequent near word (the first in code-point order of
    equal ones), if that is frequent enough; its root is the last form in a row.
    """
    words = stored(vocabulary(docs), "vocabulary")
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    chosen = words.join(near, "word", "left").withColumn("form_n", -F.col("best.less"))
    enough = F.col("form_n") >= FORM_RATIO * F.col("n")
    formed = stored(
        chosen.select(
            "word", F.when(enough, F.col("best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(enough, F.col("form_n")).alias("form_n"),
        ),
        "spelling",
    )
    roots = _roots(formed.filter("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(steps: DataFrame) -> DataFrame:
    """Follow each word's step to the last one. Every round doubles the steps taken.

    Forms at least double in frequency, so chains are short and never circular.
    """
    steps = stored(steps, "spelling")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = stored(moved, "spelling")
        steps = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return steps
