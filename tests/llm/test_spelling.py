"""Spelling variants against all pairs of words compared one by one, on words made up here."""

import random
import re
import zlib
from collections import Counter

from sparkmining.llm import spelling


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_pairs_forms_and_roots(spark):
    draw, texts = random.Random(9), [None, "", "12 ,", "Ärger ärger ärger ARGER×argers", "a" * 300]
    for size in (5, 6, 7, 12):
        texts += [" ".join("".join(draw.choices("abÀB", k=draw.choice([size, size, size + 1]))) for _ in range(600)) for _ in range(2)]
    texts += ["spelling " * 30 + "speling " * 12 + "spelin " * 5 + "spilin spilin"]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    table = table.union(table.filter("doc_id = 3"))
    counts = Counter()
    for row in table.collect():
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", row.text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{row.doc_id}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 97 == 0 else run] += 1
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    forms, nears = {}, {}
    for w, n in counts.items():
        close = [x for x in counts if near(w, x)]
        nears[w] = len(close)
        best = min(close, key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best and counts[best] >= 2 * n else None
    found = spelling.spelling_variants(table).collect()
    assert len(found) == len(counts) > 300
    for r in found:
        root = r.word
        while forms[root]:
            root = forms[root]
        assert tuple(r) == (r.word, forms[r.word], root, counts[r.word], nears[r.word], counts.get(forms[r.word]))
    assert any(r.root != r.form and r.form for r in found)
    assert spelling.spelling_variants(table.filter("false")).count() == 0


def test_acceptor_is_minimal():
    """Stems with the same endings share their states, and so do "walk" and "talk" after one letter."""
    acceptor = spelling.Acceptor(sorted(a + b for a in ("walk", "talk", "jump") for b in ("", "ed", "ing", "s")))
    stems, endings = 1 + len("alk") + len("ump"), len(["stem", "e", "i", "in", "end"])
    assert len(acceptor.arcs) == stems + endings
