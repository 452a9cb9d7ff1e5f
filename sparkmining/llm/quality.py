"""Quality rules over whole texts, applied as a short-circuit cascade.

A rule is a condition on measures of a text that rejects it. Its parameters name the
measures it needs, and so do those of a measure, down to the text. On a sample each
rule is timed from the raw text, its measures included, and its rejections are counted.
The rules are then tried in the order of rejections per second: a measure is computed
when the first rule needs it, kept for later rules, and never computed for a text that
an earlier rule rejected. The order changes the cost and which of several rejecting
rules is named, never whether a text is kept.

Null, empty and wordless texts measure 0 everywhere and are too short. Repeated rows
are judged one by one; an empty table gives an empty result; other columns pass, but for
those named like a new one, which are replaced.
"""

from __future__ import annotations

import inspect
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 50
REPEATED_PER_CENT = 50
# Rows, at most about, on which the rules are timed.
SAMPLE_ROWS = 500

_SPACE = r"[\x20\x09-\x0D]+"

Condition = Callable[..., Column]

RULES: dict[str, Condition] = {
    "too_short": lambda n_words: n_words < LEAST_WORDS,
    "repetitive": lambda n_words, n_repeat_words: 100 * n_repeat_words > REPEATED_PER_CENT * n_words,
    "signs_for_words": lambda n_words, n_symbols: 10 * n_symbols > n_words,
    "repeated_lines": lambda text, n_dup_lines: 2 * n_dup_lines > F.size(F.split(text, "\n")),
    "words_too_long_or_short": lambda n_words, word_chars: (word_chars < 2 * n_words) | (word_chars > 15 * n_words),
    "shouting": lambda text, n_words: 2 * F.regexp_count(text, F.lit(r"\p{Lu}{2}")) > n_words,
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside a window of three that occurs at least twice, found by sorting hashes with their places."""

    def window(at: Column) -> Column:
        return F.xxhash64(F.get(words, at), F.get(words, at + 1), F.get(words, at + 2))

    def keyed(n: Column) -> Column:
        places = F.when(n > 2, F.sequence(F.lit(0), n - 3)).otherwise(F.array().cast("array<int>"))
        return F.sort_array(F.transform(places, lambda i: F.struct(window(i).alias("hash"), i.alias("place"))))

    def same(keys: Column, i: Column, j: Column) -> Column:
        a, b = F.get(keys, i), F.get(keys, j)
        at, other = a["place"], b["place"]
        equal = F.lit(True)
        for k in range(3):
            equal = equal & (F.get(words, at + k) == F.get(words, other + k))
        return F.coalesce((a["hash"] == b["hash"]) & equal, F.lit(False))

    def repeated(keys: Column) -> Column:
        found = F.filter(keys, lambda k, i: same(keys, i, i + 1) | ((i > 0) & same(keys, i, i - 1)))
        return F.sort_array(F.transform(found, lambda k: k["place"].cast("long")))

    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda p, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(places, i + 1) - p, F.lit(3).cast("long"))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda n, gap: n + gap)

    return _let(_let(keyed(F.size(words)), repeated), covered)


MEASURES: dict[str, Callable[..., Column]] = {
    "words": lambda text: F.filter(F.split(text, _SPACE), lambda w: w != ""),
    "n_words": lambda words: F.size(words).cast("long"),
    "word_chars": lambda words: F.length(F.array_join(words, "")).cast("long"),
    "n_symbols": lambda text: F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
    "lines": lambda text: F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
    "n_dup_lines": lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
    "n_repeat_words": _repeated_words,
}
REPORTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

Known = dict[str, Column]


def _needs(function: Callable[..., Column]) -> list[str]:
    return list(inspect.signature(function).parameters)


def _with(names: list[str], known: Known, use: Callable[[Known], Column]) -> Column:
    """``use`` of ``known`` and the measures ``names``; those not known yet are computed once."""
    missing = [name for name in names if name not in known]
    if not missing:
        return use(known)
    measure = MEASURES[missing[0]]

    def add(k: Known) -> Column:
        return _let(measure(*[k[n] for n in _needs(measure)]), lambda value: _with(missing[1:], {**k, missing[0]: value}, use))

    return _with(_needs(measure), known, add)


def _text() -> Known:
    return {"text": F.coalesce("text", F.lit(""))}


def rejected_by(rules: dict[str, Condition], known: Known | None = None) -> Column:
    """The first of ``rules``, in their order, that rejects the column ``text``; null if none does."""
    if not rules:
        return F.lit(None).cast("string")
    (name, rule), *later = rules.items()

    def tried(k: Known) -> Column:
        return F.when(rule(*[k[n] for n in _needs(rule)]), name).otherwise(rejected_by(dict(later), k))

    return _with(_needs(rule), known or _text(), tried)


def with_measures(docs: DataFrame) -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` to ``docs``."""
    measured = _with(list(REPORTED), _text(), lambda k: F.struct(*[k[n].alias(n) for n in REPORTED]))
    keep = [c for c in docs.columns if c not in REPORTED]
    return docs.select(*keep, measured.alias("_measured")).select(*keep, "_measured.*")


def cascade(docs: DataFrame, rules: dict[str, Condition] | None = None) -> dict[str, Condition]:
    """``rules`` in order: those first that reject most texts of a sample of ``docs`` per second."""
    rules = rules or RULES
    rows = docs.count()
    sample = docs.select("text").sample(min(1.0, SAMPLE_ROWS / max(rows, 1)), seed=11).persist()
    sample.count()
    gains = {}
    for name, rule in rules.items():
        seconds = []
        for _ in range(2):  # the first run also compiles
            began = time.perf_counter()
            rejected = sample.agg(F.count(rejected_by({name: rule}))).first()[0]
            seconds.append(time.perf_counter() - began)
        gains[name] = rejected / min(seconds)
    sample.unpersist()
    return {name: rules[name] for name in sorted(rules, key=lambda name: (-gains[name], name))}


def judge(docs: DataFrame, rules: dict[str, Condition] | None = None, measured: tuple[str, ...] = ()) -> DataFrame:
    """Add ``rejected_by`` (null if no rule rejects) and ``kept`` to ``docs``.

    ``measured`` names measures that ``docs`` has as columns, from ``with_measures``; they are not computed again.
    """
    verdict = rejected_by(cascade(docs, rules), _text() | {name: F.col(name) for name in measured})
    return docs.withColumn("rejected_by", verdict).withColumn("kept", F.col("rejected_by").isNull())
