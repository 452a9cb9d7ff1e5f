"""The similarity join against all pairs of shingle sets, on texts made up here."""

import random
import re

import numpy as np
import pytest

from sparkmining.llm import jaccard_join


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


@pytest.mark.parametrize("block", [8, 2048])
def test_groups_are_the_components_of_all_links(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    draw, texts = random.Random(block), [None, "", " \n", "a", "A", "a b c", "a b c d e f g h", "a b c d e f g h i"]
    passage = " ".join(f"p{i}" for i in range(60))
    for group in range(8):
        base = [f"w{draw.randrange(500)}" for _ in range(draw.choice([8, 14, 60, 200]))]
        for _ in range(25):
            copy = list(base)
            for _ in range(draw.randrange(5)):
                at = draw.randrange(len(copy))
                copy[at : at + draw.randrange(2)] = [f"new{draw.random()}"] * draw.randrange(3)
            texts.append(" ".join(copy) + (" " + passage if draw.random() < 0.4 else ""))
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    table = table.union(table.filter("doc_id in (0, 5, 20)"))
    sets = list(map(shingles, texts))
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a + 1, len(texts)):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    found = jaccard_join.jaccard_groups(table).collect()
    assert len(found) == len(texts) + 3 and len(set(component)) > 30
    for r in found:
        assert tuple(r) == (r.doc_id, len(sets[r.doc_id]), component[r.doc_id])
    assert jaccard_join.jaccard_groups(table.filter("false")).count() == 0


def test_similar_sets_share_one_of_their_rarest():
    rng = np.random.default_rng(1)
    counts = rng.integers(0, 5, jaccard_join.CELLS)
    for n in range(1, 200):
        both = rng.integers(0, 1 << 63, 2 * n, dtype=np.uint64)
        only = n // 9
        a, b = np.unique(both[: n + 0]), np.unique(both[only : n + only])
        if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)):
            assert len(np.intersect1d(jaccard_join.rarest(a, counts), jaccard_join.rarest(b, counts)))
