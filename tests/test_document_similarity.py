"""Nearest documents against all cosines, on given tables and on made-up counts."""

import math
import random
from collections import defaultdict

import pytest

from sparkmining.operators import text
from sparkmining.plans import text_jobs
from tests.conftest import data_dir


def plain(tf, k=5):
    docs, frequency = defaultdict(dict), defaultdict(int)
    for r in tf.collect():
        docs[r.doc][r.term] = r.tf
        frequency[r.term] += 1
    weights = {d: {t: n * math.log(len(docs) / frequency[t]) for t, n in of.items() if frequency[t] < len(docs)} for d, of in docs.items()}
    norm = {d: math.sqrt(sum(w * w for w in of.values())) for d, of in weights.items()}
    return {
        d: {e: sum(w * weights[e][t] for t, w in of.items() if t in weights[e]) / norm[d] / norm[e] for e in weights if e != d and of.keys() & weights[e].keys()}
        for d, of in weights.items()
    }


def check(found, expected, k=5):
    lists = defaultdict(list)
    for r in sorted(found, key=lambda r: r.rank):
        assert abs(r.similarity - expected[r.doc][r.neighbor_doc]) < 2e-6
        lists[r.doc].append((-r.similarity, r.neighbor_doc))
    for doc, others in expected.items():
        assert lists[doc] == sorted(lists[doc]) and len(lists[doc]) == min(k, len(others))
        if others:
            missed = [s for e, s in others.items() if e not in {n for _, n in lists[doc]}]
            assert not missed or max(missed) <= -lists[doc][-1][0] + 2e-6


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_documents_of_the_corpus(spark, tables):
    tf = text.term_frequencies(text_jobs.tokens_without_stopwords(spark, data_dir(tables)))
    check(text_jobs.similar_documents(spark, data_dir(tables)).collect(), plain(tf))
