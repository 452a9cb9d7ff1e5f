"""Inverted-index operators over document-tagged lines.

The flat (term, doc, tf) table is the index's storage and join form; posting
lists and statistics are one further aggregation by term. Tokens are split on
exactly five separators so vertical tabs, U+3000, U+00A0 and U+200B stay inside
tokens; case, punctuation and Unicode form are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmining.functions.formatting import half_up_thousandths
from sparkmining.operators.ranking import top_k

# The separators: space, tab, line feed, carriage return, form feed.
SEPARATORS = "[ \\t\\n\\r\\f]"

INDEX_COLUMNS = ["term", "postings", "total_tf", "doc_freq", "avg_tf"]


def tokenize(lines: DataFrame) -> DataFrame:
    """One row per token occurrence: doc, file_name, line_no, pos (1-based), term.

    Leading separators are removed before splitting so positions count real
    tokens; the one empty field a trailing separator leaves is filtered out.
    """
    text = F.regexp_replace("text", f"^{SEPARATORS}+", "")
    pieces = F.split(text, f"{SEPARATORS}+", -1)
    return (
        lines.select("doc", "file_name", "line_no", F.posexplode(pieces).alias("p", "term"))
        .filter(F.col("term") != "")
        .select("doc", "file_name", "line_no", (F.col("p") + 1).cast("int").alias("pos"), "term")
    )


def remove_stopwords(tokens: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Drop token occurrences whose term exactly equals a stopword.

    ``stopwords`` (column ``term``) is broadcast when Spark finds it small enough.
    """
    return tokens.join(stopwords.select("term"), "term", "left_anti").select(
        *tokens.columns
    )


def term_frequencies(tokens: DataFrame) -> DataFrame:
    """Occurrences of each term per document: term, doc, tf.

    Partial counts per (term, doc) are combined before the shuffle, and the
    shuffle key includes the document, so a very common term still spreads.
    """
    return tokens.groupBy("term", "doc").agg(F.count(F.lit(1)).alias("tf"))


def index_from_frequencies(tf: DataFrame) -> DataFrame:
    """Posting lists and statistics in one aggregation by term.

    postings: (doc, tf) sorted by doc in binary order; total_tf, doc_freq and
    avg_tf = total_tf / doc_freq.
    """
    agg = tf.groupBy("term").agg(
        F.sort_array(F.collect_list(F.struct("doc", "tf"))).alias("postings"),
        F.sum("tf").alias("total_tf"),
        F.count(F.lit(1)).alias("doc_freq"),
    )
    return agg.select(
        "term",
        "postings",
        "total_tf",
        "doc_freq",
        (F.col("total_tf") / F.col("doc_freq")).alias("avg_tf"),
    )


def posting_lists(tf: DataFrame) -> DataFrame:
    """term and its (doc, tf) postings, ascending by document name."""
    return tf.groupBy("term").agg(
        F.sort_array(F.collect_list(F.struct("doc", "tf"))).alias("postings")
    )


def term_stats(tf: DataFrame) -> DataFrame:
    """term, total_tf, doc_freq and the mean over containing documents."""
    agg = tf.groupBy("term").agg(
        F.sum("tf").alias("total_tf"), F.count(F.lit(1)).alias("doc_freq")
    )
    return agg.withColumn("avg_tf", F.col("total_tf") / F.col("doc_freq"))


def inverted_index(lines: DataFrame, stopwords: DataFrame | None = None) -> DataFrame:
    """The whole index over document-tagged lines, optionally without stopwords."""
    tokens = tokenize(lines)
    if stopwords is not None:
        tokens = remove_stopwords(tokens, stopwords)
    return index_from_frequencies(term_frequencies(tokens))


def postings_text(postings: str = "postings") -> F.Column:
    """``doc:tf`` for each posting, each followed by one space."""
    return F.concat(
        F.array_join(
            F.transform(F.col(postings), lambda p: F.concat(p["doc"], F.lit(":"), p["tf"].cast("string"))),
            " ",
        ),
        F.lit(" "),
    )


def index_text(index: DataFrame) -> DataFrame:
    """term, postings_text and mean_text (half-up, three decimals) of an index."""
    return index.select(
        "term",
        postings_text().alias("postings_text"),
        half_up_thousandths("total_tf", "doc_freq").alias("mean_text"),
    )


def document_keywords(index: DataFrame, k: int = 10) -> DataFrame:
    """Each document's k terms with the highest tf * ln(documents / doc_freq), to 6 decimals.

    Columns: doc, term, tf, score, rank; ties go to the smaller term.
    """
    found = index.select("term", "doc_freq", F.explode("postings").alias("p")).select("term", "doc_freq", "p.*")
    documents = found.select("doc").distinct().count()
    score = F.round(F.col("tf") * F.log(F.lit(documents) / F.col("doc_freq")), 6)
    ranked = top_k(found.withColumn("score", score), "doc", [F.desc("score"), F.col("term")], k)
    return ranked.select("doc", "term", "tf", "score", F.col("rank").cast("int"))


def frequent_terms(tokens: DataFrame, k: int = 100, tracked: int = 50_000) -> DataFrame:
    """The k most frequent terms and their counts, estimated in one pass: term, estimate.

    Spark's summary keeps about ``tracked`` terms however many there are; an estimate
    is off by 3.5 rows in ``tracked`` at most.
    """
    top = tokens.agg(F.expr(f"approx_top_k(term, {k}, {tracked})").alias("top"))
    return top.select(F.explode("top").alias("t")).select("t.item", "t.count").toDF("term", "estimate")


def merge_frequencies(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Add a batch's (term, doc, tf) counts to existing ones, per (term, doc)."""
    return (
        existing.select("term", "doc", "tf")
        .unionByName(batch.select("term", "doc", "tf"))
        .groupBy("term", "doc")
        .agg(F.sum("tf").alias("tf"))
    )


def frequencies_from_index(index: DataFrame) -> DataFrame:
    """Flatten posting lists back to (term, doc, tf)."""
    return index.select("term", F.explode("postings").alias("p")).select(
        "term", F.col("p.doc").alias("doc"), F.col("p.tf").alias("tf")
    )


def conjunctive_search(tf: DataFrame, queries: DataFrame) -> DataFrame:
    """Documents containing every distinct term of each query, scored by summed tf.

    ``queries`` has query_id and term (one row per query term; repeats allowed).
    A query's distinct term count is compared with the number of its terms a
    document matches. Columns: query_id, doc, score.
    """
    q = queries.select("query_id", "term").filter(F.col("term").isNotNull()).distinct()
    need = q.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_terms"))
    hits = q.join(tf, "term").groupBy("query_id", "doc").agg(
        F.count(F.lit(1)).alias("n_hit"), F.sum("tf").alias("score")
    )
    return (
        hits.join(need, "query_id")
        .filter(F.col("n_hit") == F.col("n_terms"))
        .select("query_id", "doc", F.col("score").cast("long").alias("score"))
    )
