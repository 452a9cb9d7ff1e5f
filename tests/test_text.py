"""Golden cases for tokenizing, indexing, stopwords, the keyed table and text output."""

import gzip
import os
from pathlib import Path

from pyspark.sql import functions as F

from sparkmining.operators import text
from sparkmining.plans import text_jobs
from sparkmining.sources import corpus
from sparkmining.sources.tables import CORPUS_LINES

LINES = [
    ("a.txt.segmented", 1, "sword river sword"),
    ("a.txt.segmented", 2, "the river"),
    ("b.TXT.segmented", 1, "the\tsword 江湖"),
    ("c.txt.segmented", 1, "Sword c# 江湖 江湖"),
]


def lines_df(spark, rows):
    return spark.createDataFrame([(f, n, t, None) for f, n, t in rows], CORPUS_LINES)


def index_rows(spark, rows, stop=None):
    idx = text.inverted_index(corpus.corpus_lines(lines_df(spark, rows)), stop)
    return {r["term"]: r for r in idx.collect()}


def test_golden_index(spark):
    idx = index_rows(spark, LINES)
    assert set(idx) == {"Sword", "c#", "river", "sword", "the", "江湖"}
    assert [(p["doc"], p["tf"]) for p in idx["sword"]["postings"]] == [("a", 2), ("b", 1)]
    assert [(p["doc"], p["tf"]) for p in idx["江湖"]["postings"]] == [("b", 1), ("c", 2)]
    assert idx["sword"]["total_tf"] == 3 and idx["sword"]["doc_freq"] == 2 and idx["sword"]["avg_tf"] == 1.5
    assert idx["river"]["avg_tf"] == 2.0


def test_stopwords_are_exact(spark):
    stop = spark.createDataFrame([("the",), ("sword",)], "term string")
    idx = index_rows(spark, LINES, stop)
    assert "the" not in idx and "sword" not in idx and "Sword" in idx


def test_separators_and_odd_lines(spark):
    # Made-up lines exercising each separator rule.
    rows = [
        ("x y.txt.segmented", 1, "  a\u000bb  c　 d\r"),
        ("p+q%.txt.segmented", 1, None),
        ("p+q%.txt.segmented", 2, ""),
        ("p+q%.txt.segmented", 3, " \t\f "),
        ("keep.txt.segmented.bak", 1, "z z ​z"),
    ]
    toks = text.tokenize(corpus.corpus_lines(lines_df(spark, rows))).collect()
    got = [(t["doc"], t["pos"], t["term"]) for t in toks]
    assert sorted(got) == sorted(
        [
            ("x y", 1, "a\u000bb"),
            ("x y", 2, "c　"),
            ("x y", 3, "d"),
            ("keep.txt.segmented.bak", 1, "z z"),
            ("keep.txt.segmented.bak", 2, "​z"),
        ]
    )


def test_mean_text_rounds_half_up(spark):
    rows = [("a.txt.segmented", 1, " ".join(["w"] * 17))] + [(f"d{i}.txt.segmented", 1, "w") for i in range(15)]
    idx = text.inverted_index(corpus.corpus_lines(lines_df(spark, rows)))
    mean = text.index_text(idx).filter(F.col("term") == "w").first()["mean_text"]
    assert mean == "2.000"
    rows = [("a.txt.segmented", 1, " ".join(["w"] * 2))] + [(f"d{i}.txt.segmented", 1, "w") for i in range(15)]
    idx = text.inverted_index(corpus.corpus_lines(lines_df(spark, rows)))
    assert text.index_text(idx).first()["mean_text"] == "1.063"  # 17 / 16


def _read_files(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            path = os.path.join(folder, name)
            opener = gzip.open if name.endswith(".gz") else open
            with opener(path, "rt", encoding="utf-8") as fh:
                out.append(fh.read())
    return out


def test_frequent_terms_error_bound(spark):
    # Zipf-like made-up tokens: key k appears about 2000 / k times.
    rows = [(f"k{k}",) for k in range(1, 4000) for _ in range(max(1, 2000 // k))]
    df = spark.createDataFrame(rows, "term string").repartition(4)
    n = df.count()
    found = {r["term"]: r["estimate"] for r in text.frequent_terms(df, 20, tracked=1000).collect()}
    exact = {r["term"]: r["count"] for r in df.groupBy("term").count().collect()}
    assert len(found) == 20 and set(sorted(exact, key=lambda t: -exact[t])[:10]) <= set(found)
    assert all(abs(exact[term] - value) <= 3.5 * n / 1024 for term, value in found.items())
    assert text.frequent_terms(df.filter("false")).count() == 0


def test_conjunctive_search(spark):
    tf = text.term_frequencies(text.tokenize(corpus.corpus_lines(lines_df(spark, LINES))))
    queries = spark.createDataFrame(
        [(1, "sword"), (1, "the"), (1, "sword"), (2, "江湖"), (3, "sword"), (3, "missing"), (4, None)],
        "query_id long, term string",
    )
    got = sorted(tuple(r) for r in text.conjunctive_search(tf, queries).collect())
    assert got == [(1, "a", 3), (1, "b", 2), (2, "b", 1), (2, "c", 2)]


def test_text_files_are_documents_named_by_their_files(spark, scratch):
    for name, text in (("a b+c%20.txt.segmented", "x y\r\n\nz\n"), ("plain", "x\n")):
        Path(scratch, name).write_bytes(text.encode())
    rows = corpus.read_corpus_files(spark, scratch).collect()
    assert sorted((r.doc, r.text) for r in rows) == [("a b+c%20", ""), ("a b+c%20", "x y\r"), ("a b+c%20", "z"), ("plain", "x")]


def test_index_of_a_text_folder(spark, scratch):
    for name, text in (("a.txt.segmented", "x y x\n\n"), ("a", "x"), ("b 1%+", "y\n")):
        Path(scratch, name).write_text(text)
    index = {r.term: (r.postings, r.total_tf, r.doc_freq) for r in text_jobs.index_text_folder(spark, scratch).collect()}
    assert index == {"x": ([("a", 3)], 3, 1), "y": ([("a", 1), ("b 1%+", 1)], 2, 2)}
