"""Token alignment against a plain walk over byte ranges, on texts made up here."""

import hashlib
import random
from collections import Counter

from sparkmining.llm import alignment, jobs
from sparkmining.llm.tokens import TextEncoder, tokenizer_path

ODD = [None, "", " ", "  a  b ", "word", "Wörter, 汉字 \U0001f600!", "has ▁ mark", "</s> <|endoftext|> <s>", "tab\there\r\n\nline ", "x" * 3000, "\0 nul"]


def plain(texts):
    """Groups of each text, and links of all, straight from their definition."""
    first, second = TextEncoder(tokenizer_path(jobs.PACKING_TOKENIZER)), alignment.PieceEncoder(tokenizer_path(jobs.PIECE_TOKENIZER))
    out, vocabulary = [], first.spelled()
    for text in texts:
        a = first.tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.model.encode(text or "")
        whole = b" " + (text or "").encode()
        if not text or b"".join(vocabulary[i] for i in a) != whole or b"".join(second.spelled[i] for i in b) != whole:
            out.append(([], [], [], []))
            continue
        groups, links, left, right, x, y, i = [], [], [], [], 0, 0, 0
        for token in a:
            left.append(token)
            x += len(vocabulary[token])
            while y < x:
                right.append(b[i])
                y += len(second.spelled[b[i]])
                i += 1
            if x == y:
                groups.append((left, right))
                links.append((left[-1], right[-1]))
                left, right = [], []
        out.append((a, b, groups, links))
    return out


def test_groups_links_and_counts(spark):
    draw = random.Random(6)
    texts = ODD + ["".join(draw.choices(["ab", "the ", "ing", " ", "é", "\n", "汉", "12", "'s", "."], k=draw.randrange(80))) for _ in range(200)]
    table = spark.createDataFrame([(i, t, "n_a") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    files = tokenizer_path(jobs.PACKING_TOKENIZER), tokenizer_path(jobs.PIECE_TOKENIZER)
    expected = plain(texts)
    counts = Counter(link for *_, links in expected for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    found = {r.doc_id: r for r in alignment.align_corpus(table, *files).collect()}
    assert len(found) == len(texts)
    for i, (a, b, groups, links) in enumerate(expected):
        line = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        digest = hashlib.sha256(line.encode()).hexdigest() if line else ""
        best = sum(counts[link] == most[link[1]] for link in links)
        assert tuple(found[i]) == (i, len(a), len(b), len(groups), len(links), best, sum(counts[link] for link in links), digest)
    assert alignment.align_corpus(table.filter("false"), *files).count() == 0
