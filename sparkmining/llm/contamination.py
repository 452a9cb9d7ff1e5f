"""Finding and removing benchmark passages in documents with a suffix automaton.

The words of all benchmark items form one generalised suffix automaton: each
state stands for the word sequences that end at the same places in the items. A
document's words are streamed through it once. After each word the automaton
knows the longest run of words, ending there, that occurs in any item. A run of
``WINDOW`` words or more, or one that is a whole shorter item, marks its words
as hit; so overlapping passages and passages of several items need no extra work.

The benchmark is dealt into blocks of about ``BLOCK_WORDS`` words; an item too long
for a block is cut into parts that overlap, so no window is lost. One task builds a
block's automaton and leaves it as flat arrays. Documents pass the blocks one after
another, with their marks stored in between, so a task holds one automaton at a time
and its memory does not grow with the benchmark.

Null, empty and wordless texts have no words and are never contaminated; items
without words match nothing. Items without an id mark words but are not listed.
Repeated documents are judged one by one.
"""

from __future__ import annotations

import math
import pickle
import re
import string
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmining.llm.tables import ROW, beside, stored

WINDOW = 13
# A document is contaminated when at least one word in this many is hit.
COVERAGE = 20
BLOCK_WORDS = 200_000
# Words of a part of an item, besides those it shares with the next part.
PART_WORDS = 10_000

# ASCII letters and digits, and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = re.compile(WORD)
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


class _States:
    """The states of a suffix automaton while sequences of word numbers are added."""

    def __init__(self):
        self.steps: list[dict[int, int]] = [{}]
        self.link, self.length = array("i", [-1]), array("i", [0])

    def add(self, words: Sequence[int]) -> None:
        state = 0
        for word in words:
            state = self._extend(state, word)

    def read(self, words: Sequence[int]) -> Iterator[int]:
        """The state after each word of an added sequence."""
        state = 0
        for word in words:
            state = self.steps[state][word]
            yield state

    def _new(self, length: int, steps: dict[int, int], link: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        return len(self.steps) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of exactly the runs of ``state`` and ``word``, split off if need be."""
        target = self.steps[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, dict(self.steps[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.steps[last]:
            return self._split(last, word)
        state, new = last, self._new(self.length[last] + 1, {}, 0)
        while state >= 0 and word not in self.steps[state]:
            self.steps[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new


class ItemAutomaton:
    """Suffix automaton over the words of several items, in flat arrays.

    The steps of state ``s`` are ``step_words[steps_at[s]:steps_at[s + 1]]``, sorted, with
    their targets beside them. State 0 has a step for every word, so a word's number is
    also the place of that step. A finding is a window or a whole shorter item; ``found``
    gives the longest one that a state's runs end with, and ``shorter`` the next.
    """

    def __init__(self, items: Sequence[tuple[int | None, Sequence[str]]]):
        self.numbers: dict[str, int] = {}
        numbered = [(item, array("i", [self.numbers.setdefault(w, len(self.numbers)) for w in words])) for item, words in items]
        states = _States()
        for _, words in numbered:
            states.add(words)
        self.link, self.length = states.link, states.length
        self._find(states, numbered)
        self.steps_at, self.step_words, self.targets = array("i", [0]), array("i"), array("i")
        for steps in states.steps:
            for word in sorted(steps):
                self.step_words.append(word)
                self.targets.append(steps[word])
            self.steps_at.append(len(self.targets))

    def _find(self, states: _States, items: list[tuple[int | None, Sequence[int]]]) -> None:
        whole = {[*states.read(words)][-1] for _, words in items if 0 < len(words) < WINDOW}
        self.found, self.shorter, self.least = array("i", [0]) * len(self.link), array("i", [0]), array("i", [0])
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            above = self.link[state]
            self.found[state] = self.found[above]
            if state in whole or self.length[above] < WINDOW <= self.length[state]:
                self.found[state] = len(self.least)
                self.shorter.append(self.found[above])
                self.least.append(min(WINDOW, self.length[state]))
        holders: list[set[int]] = [set() for _ in self.least]
        for item, words in items:
            if item is not None:
                for state in [*states.read(words)][min(WINDOW, len(words)) - 1 :]:
                    holders[self.found[state]].add(item)
        self.items_at, self.items = array("i", [0]), array("q")
        for of in holders:
            self.items.extend(of)
            self.items_at.append(len(self.items))

    def search(self, words: list[str]) -> tuple[list[list[int]], set[int]]:
        """Hit spans of ``words`` (first, one past last) in order, and the items found."""
        numbers, link, length, found = self.numbers, self.link, self.length, self.found
        steps_at, step_words, targets = self.steps_at, self.step_words, self.targets
        spans: list[list[int]] = []
        findings: set[int] = set()
        state = matched = 0
        for place, word in enumerate(words, 1):
            number = numbers.get(word)
            if number is None:
                state = matched = 0
                continue
            while state:
                end = steps_at[state + 1]
                step = bisect_left(step_words, number, steps_at[state], end)
                if step < end and step_words[step] == number:
                    break
                state = link[state]
                matched = length[state]
            else:
                step = number
            state = targets[step]
            matched += 1
            finding = found[state]
            if finding and matched < self.least[finding]:
                finding = self.shorter[finding]
            if finding:
                first = place - self.least[finding]
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append([first, place])
                while finding and finding not in findings:
                    findings.add(finding)
                    finding = self.shorter[finding]
        return spans, {item for f in findings for item in self.items[self.items_at[f] : self.items_at[f + 1]]}


def words_of(text: str | None) -> list[str]:
    """Words of a text, A to Z in lower case."""
    if not text:
        return []
    return _WORD.findall(text.lower() if text.isascii() else text.translate(_LOWER))


def mark_benchmark_words(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add to ``docs`` the words hit by items of ``benchmark`` (``item_id``, ``text``).

    New columns, in place of any of the same names: ``hits`` (spans of word positions,
    first and one past last), ``items`` (ids of the items found) and ``n_words``.
    """
    keep = [c for c in docs.columns if c not in ("hits", "items", "n_words")]
    marked = docs.select(*keep).withColumns(
        {"hits": F.expr("CAST(array() AS array<array<bigint>>)"), "items": F.expr("CAST(array() AS array<bigint>)"), "n_words": F.lit(0).cast("long")}
    )
    context = docs.sparkSession.sparkContext
    for block, automaton in enumerate(_automata(benchmark)):
        if block:
            marked = stored(marked, "benchmark_marks")
        marked = marked.mapInArrow(_marker(context.broadcast(automaton), keep.index("text")), marked.schema)
    return marked


def _automata(benchmark: DataFrame) -> Iterator[bytes]:
    """The pickled automaton of each block of the benchmark, one at a time; at least one."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    items = benchmark.select(F.col("item_id").cast("long"), F.regexp_extract_all(lower, F.lit(f"({WORD})"), F.lit(1)).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - WINDOW, F.lit(0)), F.lit(PART_WORDS))
    parts = items.filter("size(words) > 0").select("*", F.explode(starts).alias("at"))
    parts = parts.select("item_id", F.slice("words", F.col("at") + 1, PART_WORDS + WINDOW - 1).alias("words"))
    n_words = parts.agg(F.sum(F.size("words"))).first()[0] or 0
    block = F.pmod(F.xxhash64("item_id", "words"), F.lit(math.ceil(n_words / BLOCK_WORDS) or 1))
    rows = parts.groupBy(block.alias("block")).applyInArrow(_build, "automaton binary").toLocalIterator()
    yield bytes(next(rows).automaton) if n_words else pickle.dumps(ItemAutomaton([]))
    for row in rows:
        yield bytes(row.automaton)


def _build(parts: pa.Table) -> pa.Table:
    items = zip(parts["item_id"].to_pylist(), parts["words"].to_pylist())
    return pa.table({"automaton": pa.array([pickle.dumps(ItemAutomaton([*items]))], pa.binary())})


def _marker(pickled, text_column: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton: ItemAutomaton = pickle.loads(pickled.value)
        for batch in batches:
            hits, found, counts = [], [], []
            before = batch.select(["hits", "items"])
            for i, text in enumerate(batch.column(text_column)):
                words = words_of(text.as_py())
                spans, ids = automaton.search(words)
                earlier = before.column(0)[i].as_py()
                hits.append(merged(earlier + spans) if earlier else spans)
                found.append(sorted(ids.union(before.column(1)[i].as_py())))
                counts.append(len(words))
            columns = dict(zip(batch.schema.names, batch.columns))
            columns |= {
                "hits": pa.array(hits, pa.list_(pa.list_(pa.int64()))),
                "items": pa.array(found, pa.list_(pa.int64())),
                "n_words": pa.array(counts, pa.int64()),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return mark


def merged(spans: list[list[int]]) -> list[list[int]]:
    """Spans in order, with those that touch or overlap joined."""
    out: list[list[int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return out


def n_hit() -> Column:
    return F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])


def contaminated() -> Column:
    """True when hit words reach the coverage limit."""
    return (n_hit() > 0) & (n_hit() * COVERAGE >= F.col("n_words"))


def remove_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop contaminated documents, and cut hit passages out of the others.

    A document under the coverage limit keeps everything but the hit words and
    what stands between them; texts without hits are returned as they came.
    """

    @F.pandas_udf("string")
    def without(texts, hits):
        return texts.combine(hits, lambda text, spans: _cut(text, spans))

    marked = mark_benchmark_words(beside(docs, "text"), benchmark).filter(~contaminated())
    text = F.when(F.size("hits") > 0, without("text", "hits")).otherwise(F.col("text")).alias("text")
    return marked.select(*[text if c == "text" else F.col(ROW)[c].alias(c) for c in docs.columns])


def _cut(text: str | None, spans) -> str | None:
    if text is None or not len(spans):
        return text
    places = [m.span() for m in _WORD.finditer(text.translate(_LOWER))]
    out, at = [], 0
    for first, last in spans:
        out.append(text[at : places[first][0]])
        at = places[last - 1][1]
    return "".join([*out, text[at:]])
