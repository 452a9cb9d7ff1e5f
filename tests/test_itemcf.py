"""Golden cases for parsing rating lines and item-based recommendations."""

from pyspark.sql import functions as F

from sparkmining.operators import itemcf
from sparkmining.sources import ratings as rsrc
from sparkmining.sources.tables import RATING_LINES

GOLDEN = ["u1,a,5", "u1,b,3", "u2,a,4", "u2,b,1", "u2,c,2", "u3,b,2", "u3,d,5", "u4,d,0"]


def lines_df(spark, lines):
    return spark.createDataFrame([("f.csv", i + 1, line, None) for i, line in enumerate(lines)], RATING_LINES)


def ratings_of(spark, lines):
    return rsrc.valid_ratings(rsrc.parse_rating_lines(lines_df(spark, lines)))


def test_cooccurrence_golden(spark):
    cooc = {(r["item_a"], r["item_b"]): r["n"] for r in itemcf.cooccurrence(ratings_of(spark, GOLDEN)).collect()}
    assert len(cooc) == 12
    assert cooc[("a", "a")] == 2 and cooc[("b", "b")] == 3 and cooc[("c", "c")] == 1 and cooc[("d", "d")] == 2
    assert cooc[("a", "b")] == cooc[("b", "a")] == 2 and cooc[("b", "d")] == 1


def test_recommendations_golden(spark):
    recs = itemcf.recommend(ratings_of(spark, GOLDEN), k=10).orderBy("user_id", "rank").collect()
    got = [(r["user_id"], r["item_id"], r["score"], r["rank"]) for r in recs]
    assert got == [
        ("u1", "c", 8.0, 1), ("u1", "d", 3.0, 2),
        ("u2", "d", 1.0, 1),
        ("u3", "a", 4.0, 1), ("u3", "c", 2.0, 2),
    ]


def test_tie_at_cut_uses_item_id(spark):
    # u1 rates x; items p, q, r are each co-rated once with x by other users.
    lines = ["u1,x,1", "v,x,1", "v,r,1", "w,x,1", "w,q,1", "y,x,1", "y,p,1"]
    recs = itemcf.recommend(ratings_of(spark, lines), k=2).filter(F.col("user_id") == "u1").orderBy("rank").collect()
    assert [r["item_id"] for r in recs] == ["p", "q"]


def test_repeats_multiply_counts_and_max_rating_scores(spark):
    lines = ["u,a,1", "u,a,3", "u,b,2"]
    r = ratings_of(spark, lines)
    cooc = {(x["item_a"], x["item_b"]): x["n"] for x in itemcf.cooccurrence(r).collect()}
    assert cooc[("a", "a")] == 4 and cooc[("a", "b")] == 2
    partial = {(x["via_item"], x["item_id"]): x["partial"] for x in itemcf.partial_scores(itemcf.cooccurrence(r), r).collect()}
    assert partial[("a", "b")] == 2 * 3.0


def test_cooccurrence_sums_pairs_where_they_are_made(spark):
    r = ratings_of(spark, ["u,a,1", "u,a,3", "u,b,2", "a,b,1", "a,c,1", "v,c,0", "v,a,-2"])
    cooc = itemcf.cooccurrence(r)
    assert sorted(cooc.collect()) == sorted(itemcf.joined_cooccurrence(r).collect())
    # The counts leave their tasks finished: no pair of a single user is moved to be summed.
    above = cooc._jdf.queryExecution().optimizedPlan().toString().partition("MapInArrow")
    assert above[1] and "Aggregate" not in above[0] and "Join" not in above[0]


def test_dirty_lines_and_reasons(spark):
    # Made-up dirty lines, one per rule.
    lines = [
        "user_id,item_id,rating,ts", "", "1;2;3", "5,,3", ",5,3", "7,8, 4.5 ,99\r", "7,8,-1", "9,9,n/a",
        "9,9,", "9,9", "0012,3,1e1,x,yy", "guest,1,2", "1,2,NaN", "1,2,1e999", " 1,2 ,3",
    ]
    parsed = rsrc.parse_rating_lines(lines_df(spark, lines)).orderBy("line_no").collect()
    reasons = [p["reason"] for p in parsed]
    assert reasons == [
        "bad_score", "too_few_fields", "too_few_fields", "empty_id", "empty_id", None, None, "bad_score",
        "bad_score", "too_few_fields", None, None, "bad_score", "bad_score", None,
    ]
    valid = {p["line_no"]: (p["user_id"], p["item_id"], p["rating"]) for p in parsed if p["reason"] is None}
    assert valid[6] == ("7", "8", 4.5) and valid[11] == ("0012", "3", 10.0) and valid[15] == (" 1", "2 ", 3.0)
    als = rsrc.als_ratings(rsrc.valid_ratings(rsrc.parse_rating_lines(lines_df(spark, lines))))
    assert sorted(tuple(r) for r in als.collect()) == [(7, 8, 4.5), (12, 3, 10.0)]


def test_similar_items_by_cooccurrence(spark):
    sims = itemcf.similar_items(itemcf.cooccurrence(ratings_of(spark, GOLDEN)), k=5)
    got = {(r["item_id"], r["rank"]): (r["neighbor_id"], r["similarity"]) for r in sims.collect()}
    assert got[("b", 1)] == ("a", 2.0) and got[("b", 2)] == ("c", 1.0) and got[("b", 3)] == ("d", 1.0)
