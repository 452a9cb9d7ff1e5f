"""Hot-key split joins return exactly the rows of a plain join."""

from collections import Counter

import pytest

from sparkmining.operators import joins


@pytest.mark.parametrize("slice_rows", [2, 10, 1000])
def test_split_join_equals_plain_join(spark, slice_rows):
    # Key 0 is hot on the left: 50 rows against 3 for the others.
    left = spark.createDataFrame([(k, i) for k in range(5) for i in range(3 if k else 50)], "k int, a int")
    right = spark.createDataFrame([(k, j) for k in range(6) for j in range(4 if k else 7)], "k int, b int")
    expected = Counter(tuple(r) for r in left.join(right, "k").collect())
    got = Counter(tuple(r) for r in joins.split_join(left, right, "k", slice_rows=slice_rows).collect())
    assert got == expected


def test_self_join_pairs(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "u int, i string")
    got = sorted(tuple(r) for r in joins.split_self_join(df, "u", ["i AS x"], ["i AS y"], slice_rows=1).collect())
    assert got == [(1, "a", "a"), (1, "a", "b"), (1, "b", "a"), (1, "b", "b"), (2, "c", "c")]
