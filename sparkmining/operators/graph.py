"""Graph operators: simple graphs, wedges and triangle counts.

Triangles are enumerated once per triangle by orienting every edge from the
lower to the higher (degree, id) end (Suri and Vassilvitskii, WWW 2011). Under
that order a node's out-degree is at most sqrt(2m), so the wedge self-join has
no hub hot spot; the closing edge of an oriented wedge (x; y, z) is y -> z.
Per-edge, per-node and per-subgraph counts all derive from that one listing.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmining.operators.joins import split_join, split_self_join
from sparkmining.operators.products import summed_products
from sparkmining.operators.ranking import top_k
from sparkmining.session import cut_lineage


def drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("src") != F.col("dst"))


def canonical_edges(edges: DataFrame) -> DataFrame:
    """Smaller id first, with ``reversed`` true when the follow ran the other way."""
    others = [c for c in edges.columns if c not in ("src", "dst")]
    return drop_self_loops(edges).select(
        *others,
        F.least("src", "dst").alias("src"),
        F.greatest("src", "dst").alias("dst"),
        (F.col("src") > F.col("dst")).alias("reversed"),
    )


def undirected_edges(edges: DataFrame) -> DataFrame:
    """The simple graph: one (src < dst) row where either direction exists."""
    return canonical_edges(edges.select("src", "dst")).select("src", "dst").distinct()


def mutual_edges(edges: DataFrame) -> DataFrame:
    """The simple graph of pairs followed in both directions."""
    canon = canonical_edges(edges.select("src", "dst"))
    both = canon.groupBy("src", "dst").agg(
        F.bool_or("reversed").alias("_back"), F.bool_or(~F.col("reversed")).alias("_fwd")
    )
    return both.filter(F.col("_back") & F.col("_fwd")).select("src", "dst")


def adjacency_lists(simple: DataFrame) -> DataFrame:
    """node and its greater neighbours, ascending."""
    return simple.groupBy(F.col("src").alias("node")).agg(
        F.sort_array(F.collect_list("dst")).alias("neighbors")
    )


def wedges(simple: DataFrame) -> DataFrame:
    """apex, v, w for every pair v < w of the apex's greater neighbours.

    A hub apex yields d(d-1)/2 rows; its neighbour list is split across tasks.
    """
    pairs = split_self_join(simple, "src", ["dst AS v"], ["dst AS w"])
    return pairs.filter(F.col("v") < F.col("w")).select(F.col("src").alias("apex"), "v", "w")


def degrees(simple: DataFrame) -> DataFrame:
    """node and its number of distinct neighbours in a simple graph."""
    mirrored = simple.select(F.col("src").alias("node")).unionAll(
        simple.select(F.col("dst").alias("node"))
    )
    return mirrored.groupBy("node").agg(F.count(F.lit(1)).alias("degree"))


def oriented_edges(simple: DataFrame) -> DataFrame:
    """Each edge once, from its lower to its higher (degree, id) end.

    Columns: src, dst and ``dst_rank`` (the struct ordering key of dst).
    """
    deg = degrees(simple)
    a = deg.select(F.col("node").alias("src"), F.col("degree").alias("_ds"))
    b = deg.select(F.col("node").alias("dst"), F.col("degree").alias("_dd"))
    joined = simple.join(a, "src").join(b, "dst")
    rs = F.struct(F.col("_ds").alias("degree"), F.col("src").alias("id"))
    rd = F.struct(F.col("_dd").alias("degree"), F.col("dst").alias("id"))
    forward = rs < rd
    return joined.select(
        F.when(forward, F.col("src")).otherwise(F.col("dst")).alias("src"),
        F.when(forward, F.col("dst")).otherwise(F.col("src")).alias("dst"),
        F.when(forward, rd).otherwise(rs).alias("dst_rank"),
    )


def triangles(simple: DataFrame) -> DataFrame:
    """Every triangle once, as sorted ids a < b < c.

    The oriented edge list feeds three sides of the listing and the hot-key
    check, so it is stored once instead of recomputing degrees and joins.
    """
    return _triangles_from(cut_lineage(oriented_edges(simple)))


def _triangles_from(oriented: DataFrame) -> DataFrame:
    """Triangles closing the oriented wedges (x; y, z), ry < rz, closed by y -> z."""
    legs = oriented.select(F.col("src").alias("x"), F.col("dst").alias("y"), F.col("dst_rank").alias("ry"))
    seconds = oriented.select(F.col("src").alias("x"), F.col("dst").alias("z"), F.col("dst_rank").alias("rz"))
    wedge = split_join(legs, seconds, "x").filter(F.col("ry") < F.col("rz"))
    closing = oriented.select(F.col("src").alias("y"), F.col("dst").alias("z"))
    ids = F.array_sort(F.array("x", "y", "z"))
    return wedge.join(closing, ["y", "z"]).select(ids[0].alias("a"), ids[1].alias("b"), ids[2].alias("c"))


def triangle_count(simple: DataFrame) -> DataFrame:
    """One row: triangles (0 for a graph without any)."""
    return triangles(simple).agg(F.count(F.lit(1)).cast("long").alias("triangles"))


def closed_wedges(simple: DataFrame) -> DataFrame:
    """For each edge (v, w), the wedges (apex < v < w) it closes: v, w, n.

    Every triangle a < b < c closes exactly one such wedge, on edge (b, c).
    """
    return triangles(simple).groupBy(F.col("b").alias("v"), F.col("c").alias("w")).agg(
        F.count(F.lit(1)).alias("n")
    )


def node_triangles(tri: DataFrame) -> DataFrame:
    return (
        tri.select(F.explode(F.array("a", "b", "c")).alias("node"))
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("triangles"))
    )


def local_clustering(simple: DataFrame) -> DataFrame:
    """node, degree, triangles through it and 2t / (d (d - 1)) (null below degree 2)."""
    per_node = node_triangles(triangles(simple))
    joined = degrees(simple).join(per_node, "node", "left").fillna(0, subset=["triangles"])
    d = F.col("degree")
    coeff = F.when(d >= 2, F.lit(2.0) * F.col("triangles") / (d * (d - 1)))
    return joined.select("node", "degree", F.col("triangles").cast("long"), coeff.alias("coefficient"))


def edge_support(simple: DataFrame) -> DataFrame:
    """src, dst and the number of triangles containing the edge (0 included)."""
    tri = triangles(simple)
    sides = tri.select(
        F.explode(
            F.array(
                F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
                F.struct(F.col("a").alias("src"), F.col("c").alias("dst")),
                F.struct(F.col("b").alias("src"), F.col("c").alias("dst")),
            )
        ).alias("e")
    ).select("e.src", "e.dst")
    counts = sides.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("support"))
    return (
        simple.select("src", "dst")
        .join(counts, ["src", "dst"], "left")
        .select("src", "dst", F.coalesce("support", F.lit(0)).cast("long").alias("support"))
    )


def _triangle_sides(tri: DataFrame) -> DataFrame:
    """The three edges of each triangle: src, dst (src < dst)."""
    return tri.select(
        F.explode(
            F.array(
                F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
                F.struct(F.col("a").alias("src"), F.col("c").alias("dst")),
                F.struct(F.col("b").alias("src"), F.col("c").alias("dst")),
            )
        ).alias("e")
    ).select("e.src", "e.dst")


def k_truss(simple: DataFrame, k: int = 4) -> DataFrame:
    """Edges of the k-truss with their support inside it.

    Triangles are listed once. Each round counts every edge's surviving
    triangles, and the triangles touching an edge below k - 2 are dropped;
    triangles only ever disappear, so no round lists triangles again. The
    surviving triangles are checkpointed each round to keep plans short.
    """
    if k <= 2:
        return edge_support(simple)
    alive = cut_lineage(triangles(simple))
    while True:
        support = _triangle_sides(alive).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("support"))
        weak = support.filter(F.col("support") < k - 2).select("src", "dst")
        if weak.limit(1).count() == 0:
            return support.select("src", "dst", F.col("support").cast("long"))
        for x, y in (("a", "b"), ("a", "c"), ("b", "c")):
            gone = weak.select(F.col("src").alias(x), F.col("dst").alias(y))
            alive = alive.join(gone, [x, y], "left_anti")
        alive = cut_lineage(alive)


def out_degrees(edges: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """node and its number of listed follows, repeats and self-follows included."""
    return edges.groupBy(*by, F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("degree"))


def distinct_follows(edges: DataFrame) -> DataFrame:
    """Each follow of another account once: src, dst."""
    return drop_self_loops(edges.select("src", "dst")).distinct()


def follow_suggestions(follows: DataFrame, k: int = 10) -> DataFrame:
    """The k accounts that most of an account's followees follow and it does not.

    Columns: account, suggestion, n_via (followees that follow it) and rank; ties go
    to the smaller suggestion.
    """
    out = follows.select(F.col("src").alias("row"), F.col("dst").alias("key"), F.lit(1.0).alias("value"))
    # A weight of zero counts nothing, but an account is then no suggestion for itself.
    itself = follows.select(F.col("src").alias("row"), F.col("src").alias("key"), F.lit(0.0).alias("value")).distinct()
    second = follows.select(F.col("src").alias("key"), F.col("dst").alias("col"), F.lit(1.0).alias("value"))
    counted = summed_products(out.union(itself), second, best=k).select(
        F.col("row").alias("account"), F.col("col").alias("suggestion"), F.col("value").cast("long").alias("n_via")
    )
    ranked = top_k(counted, "account", [F.desc("n_via"), F.col("suggestion")], k)
    return ranked.select("account", "suggestion", "n_via", F.col("rank").cast("int"))


def pagerank(follows: DataFrame, damping: float = 0.85, error: float = 1e-5, steps: int = 5) -> DataFrame:
    """Stationary share of a random walk over follows that restarts with 1 - damping.

    Accounts that follow nobody hand their share to all accounts. That part is the
    same for every account, so it is left out while iterating and restored by making
    the ranks sum to 1. Ranks are stored every ``steps`` steps, until none has changed
    by more than ``error`` of itself. Columns: node, pagerank.
    """
    out = follows.groupBy("src").agg((F.lit(damping) / F.count(F.lit(1))).alias("share"))
    links = cut_lineage(follows.join(out, "src").select(F.col("src").alias("node"), "dst", "share"))
    nodes = cut_lineage(links.select(F.explode(F.array("node", "dst")).alias("node")).distinct())
    ranks, change = nodes.withColumn("rank", F.lit(1.0)), 1.0
    while change > error:
        before = ranks.select("node", F.col("rank").alias("old"))
        for _ in range(steps):
            passed = ranks.join(links, "node").groupBy("dst").agg(F.sum(F.col("rank") * F.col("share")).alias("passed"))
            ranks = nodes.join(passed.withColumnRenamed("dst", "node"), "node", "left").select(
                "node", (1 + F.coalesce("passed", F.lit(0.0))).alias("rank")
            )
        ranks = cut_lineage(ranks)
        change = ranks.join(before, "node").agg(F.max(F.abs(1 - F.col("old") / F.col("rank")))).first()[0] or 0.0
    total = ranks.agg(F.sum("rank")).first()[0] or 1.0
    return ranks.select("node", (F.col("rank") / total).alias("pagerank"))


def bucket_triples(spark: SparkSession, buckets: int) -> DataFrame:
    """All triples p1 < p2 < p3 of bucket numbers: C(buckets, 3) rows."""
    rows = list(itertools.combinations(range(buckets), 3))
    return spark.createDataFrame(rows, "p1 int, p2 int, p3 int")


def _owner(bucket_set: tuple[int, ...], buckets: int) -> tuple[int, int, int]:
    """The triple owning a triangle: its buckets padded with the smallest unused ones."""
    owned = sorted(set(bucket_set))
    for b in range(buckets):
        if len(owned) == 3:
            break
        if b not in owned:
            owned.append(b)
            owned.sort()
    return tuple(owned)


def bucket_set_table(spark: SparkSession, buckets: int) -> DataFrame:
    """Every bucket set of size 1 to 3 with each triple containing it and its owner.

    Columns: s1, s2, s3 (the set, sorted, padded with the last member), p1, p2,
    p3, owned. Size is bounded by buckets^3 * buckets^3.
    """
    rows = []
    triples = list(itertools.combinations(range(buckets), 3))
    for size in (1, 2, 3):
        for s in itertools.combinations(range(buckets), size):
            key = tuple(list(s) + [s[-1]] * (3 - size))
            owner = _owner(s, buckets)
            for t in triples:
                if set(s) <= set(t):
                    rows.append((*key, *t, t == owner))
    return spark.createDataFrame(rows, "s1 int, s2 int, s3 int, p1 int, p2 int, p3 int, owned boolean")


def default_width(edges: DataFrame, buckets: int) -> int:
    """(largest id) div buckets + 1, from one aggregate value."""
    top = edges.agg(F.greatest(F.max("src"), F.max("dst")).alias("m")).first()["m"]
    return int(top or 0) // buckets + 1


def _bucket(node: str, width: int) -> Column:
    """The bucket of an id, by integer division: ids of 18 digits are beyond a double."""
    return F.expr(f"{node} div {width}L").cast("int")


def partition_subgraphs(simple: DataFrame, buckets: int, width: int) -> DataFrame:
    """Copy each edge to every bucket triple holding both its buckets.

    The edge's bucket pair is joined to a broadcast table listing, for each
    bucket set, the triples that contain it.
    """
    spark = simple.sparkSession
    table = bucket_set_table(spark, buckets)
    pairs = table.filter(F.col("s2") == F.col("s3"))
    keyed = simple.select(
        "src",
        "dst",
        F.least(_bucket("src", width), _bucket("dst", width)).alias("s1"),
        F.greatest(_bucket("src", width), _bucket("dst", width)).alias("s2"),
    )
    _check_buckets(keyed, buckets)
    return keyed.join(F.broadcast(pairs.drop("s3", "owned")), ["s1", "s2"]).select(
        "p1", "p2", "p3", "src", "dst"
    )


def _check_buckets(keyed: DataFrame, buckets: int) -> None:
    bad = keyed.filter((F.col("s1") < 0) | (F.col("s2") >= buckets)).limit(1).count()
    if bad:
        raise ValueError("an id falls outside the buckets; widen the buckets")


def partitioned_triangle_count(simple: DataFrame, buckets: int, width: int) -> DataFrame:
    """Per bucket triple: triangles inside its subgraph and triangles it owns.

    Triangles are listed once for the whole graph; each is reduced to its set
    of buckets, counted per set, and the (tiny) per-set counts are spread to
    the triples containing the set. The owned counts sum to the total.
    """
    if buckets < 3:
        raise ValueError("at least three buckets are needed")
    spark = simple.sparkSession
    tri = triangles(simple)
    bk = [_bucket(c, width) for c in ("a", "b", "c")]
    sets = F.array_sort(F.array(*bk))
    # At most buckets^3 rows: stored once, then checked and spread cheaply.
    per_set = cut_lineage(
        tri.select(sets.alias("s"))
        .groupBy("s")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("s")[0].alias("s1"), F.col("s")[1].alias("s2"), F.col("s")[2].alias("s3"), "n")
    )
    if per_set.filter((F.col("s1") < 0) | (F.col("s3") >= buckets)).limit(1).count():
        raise ValueError("an id falls outside the buckets; widen the buckets")
    # A set {x, y} appears as (x, x, y) or (x, y, y); normalise to (x, y, y).
    norm = per_set.select(
        F.col("s1"),
        F.when(F.col("s1") == F.col("s2"), F.col("s3")).otherwise(F.col("s2")).alias("s2"),
        F.col("s3"),
        "n",
    )
    attributed = norm.join(bucket_set_table(spark, buckets), ["s1", "s2", "s3"])
    counts = attributed.groupBy("p1", "p2", "p3").agg(
        F.sum("n").alias("n_local"), F.sum(F.when(F.col("owned"), F.col("n")).otherwise(0)).alias("n_owned")
    )
    return (
        bucket_triples(spark, buckets)
        .join(counts, ["p1", "p2", "p3"], "left")
        .select(
            "p1", "p2", "p3",
            F.coalesce("n_local", F.lit(0)).cast("long").alias("n_local"),
            F.coalesce("n_owned", F.lit(0)).cast("long").alias("n_owned"),
        )
    )


# Closed wedges that tell their share well enough to set the number of draws.
PILOT_CLOSED = 100
# So many draws are cheap even in a graph with fewer wedges.
FEW_DRAWS = 1_000_000


def approx_triangle_count(simple: DataFrame, seed: int = 17, pilot: int = 20_000, error: float = 0.05) -> DataFrame:
    """Estimate of the triangle count from randomly drawn wedges, within ``error`` in 99% of runs.

    A wedge is a pair of out-neighbours of one node in the degree-ordered graph, and
    each triangle closes exactly one. Wedges are drawn independently and evenly over
    all of them. First ``pilot`` wedges are drawn, then ten times as many and so on,
    until enough are closed to tell their share, which sets how many draws the error
    bound takes. Where triangles are so rare that this is more than there are wedges,
    they are counted instead.
    """
    oriented = cut_lineage(oriented_edges(simple))
    place = F.row_number().over(Window.partitionBy("src").orderBy("dst")).cast("long")
    legs = cut_lineage(oriented.withColumn("place", place))
    degrees = legs.groupBy("src").agg(F.count(F.lit(1)).alias("d")).filter("d > 1")
    total = degrees.agg(F.sum(F.expr("d * (d - 1) div 2"))).first()[0] or 0
    estimate = 0
    if total:
        closed = _closed_draws(legs, degrees, total, pilot, seed)
        while closed < PILOT_CLOSED and pilot < total:
            pilot *= 10
            closed = _closed_draws(legs, degrees, total, pilot, seed) if pilot < total else 0
        draws = int((2.6 / error) ** 2 * 1.3 * pilot / max(closed, 1)) + pilot
        if closed < PILOT_CLOSED or draws > max(total, FEW_DRAWS):
            estimate = triangles(simple).count()
        else:
            estimate = round(_closed_draws(legs, degrees, total, draws, seed + 1) / draws * total)
    return simple.sparkSession.createDataFrame([(estimate,)], "triangles_est long")


def _closed_draws(legs: DataFrame, degrees: DataFrame, total: int, draws: int, seed: int) -> int:
    """How many of about ``draws`` random wedges are closed by an edge."""

    def even(*parts) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), *parts), F.lit(1 << 40)) / float(1 << 40)

    # Each node gets its share of the draws, rounded up or down at random.
    wanted = F.floor(F.expr("d * (d - 1) div 2") * (draws / total) + even(F.lit("n"), F.col("src")))
    drawn = degrees.withColumn("k", wanted).filter("k > 0").select("src", "d", F.explode(F.sequence(F.lit(1), "k")).alias("draw"))
    first = F.floor(even(F.lit("i"), "src", "draw") * F.col("d")) + 1
    other = F.floor(even(F.lit("j"), "src", "draw") * (F.col("d") - 1)) + 1
    picked = drawn.withColumn("i", first).withColumn("j", other).withColumn("j", F.expr("j + CAST(j >= i AS bigint)"))
    b = legs.select("src", F.col("place").alias("i"), F.col("dst").alias("b"))
    c = legs.select("src", F.col("place").alias("j"), F.col("dst").alias("c"))
    ends = picked.join(b, ["src", "i"]).join(c, ["src", "j"]).select(F.least("b", "c").alias("b"), F.greatest("b", "c").alias("c"))
    edges = legs.select(F.least("src", "dst").alias("b"), F.greatest("src", "dst").alias("c"))
    return ends.join(edges, ["b", "c"]).count()
