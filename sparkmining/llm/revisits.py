"""Full responses for crawl records that only say "not modified".

A revisit record (status 304) has headers but no page. It stands for the latest full
response (status 200) captured earlier under the same canonical URL, if the validators
agree: an entity tag that both have decides (weak and strong tags compare alike), else
a modification date that both have; a revisit that shares no validator with the
response can't be told to mean it. The resolved record has the response's page and
headers, with those that a 304 may update taken from the revisit.

The as-of join works in two steps, so a URL with any share of all records is spread:
records are cut into hours per URL, the last response of each hour is found first, and
only those go through the search for the latest earlier hour.

Revisits without an earlier response, and those whose validators disagree or are
missing, keep their headers, have a null page, and say so in ``status``. Null URLs and
times match nothing. A response of the same instant counts as earlier; of several, the
one with the greatest id is taken. Repeated record ids are resolved once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Response headers that a 304 carries on behalf of the stored response.
UPDATED = ("age", "cache-control", "content-location", "date", "etag", "expires", "vary")
SLICE_SECONDS = 3600


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case without default port, query in key order, no fragment or tracking.

    A URL without scheme and host is its own text, without the fragment.
    """
    url = F.regexp_replace(F.trim(url), "#.*$", "")
    head = F.regexp_replace(F.lower(F.regexp_extract(url, r"^[^:/?]+://[^/?]*", 0)), r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    path = F.regexp_replace(F.regexp_extract(url, r"^[^:/?]+://[^/?]*([^?]*)", 1), "^$", "/")
    query = F.regexp_extract(url, r"\?(.*)$", 1)
    kept = F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(?:utm_[a-z]+|gclid|fbclid)="))
    query = F.array_join(F.array_sort(kept), "&")
    whole = F.concat(head, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    return F.when(head != "", whole).otherwise(url)


def _lower_names(headers: Column) -> Column:
    """Headers by lower-case name; of repeated ones the last value counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    named = F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = F.filter(named, lambda e, i: ~F.exists(F.slice(named, i + 2, F.size(named)), lambda later: later["key"] == e["key"]))
    return F.map_from_entries(last)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every revisit of ``records`` with what it stands for.

    ``records``: ``record_id, url, captured_at, http_status, headers, page``. Returns
    ``record_id, url, captured_at, status`` (``resolved``, ``no_earlier_response``,
    ``validator_mismatch`` or ``no_shared_validator``), ``response_id, headers, page``.
    """
    records = records.withColumns(
        {
            "headers": _lower_names(F.col("headers")),
            "key": canonical_url(F.col("url")),
            "slice": F.floor(F.col("captured_at").cast("double") / SLICE_SECONDS),
        }
    )
    revisits, responses = records.filter("http_status = 304"), records.filter("http_status = 200")
    # Of a response, the search carries only its time, id and validators.
    response = F.struct("captured_at", "record_id", F.col("headers")["etag"].alias("etag"), F.col("headers")["last-modified"].alias("modified"))
    events = records.filter("http_status IN (200, 304) AND key IS NOT NULL AND captured_at IS NOT NULL").select(
        "key", "slice", "captured_at", "record_id",
        (F.col("http_status") == 304).alias("asks"),
        F.when(F.col("http_status") == 200, response).alias("response"),
    )
    slices = events.groupBy("key", "slice").agg(F.max("response").alias("last"))
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("key", "slice", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    inside = Window.partitionBy("key", "slice").orderBy("captured_at", "asks", "record_id").rowsBetween(Window.unboundedPreceding, 0)
    found = (
        events.withColumn("own", F.last("response", ignorenulls=True).over(inside))
        .filter("asks")
        .join(slices, ["key", "slice"])
        .select("record_id", F.coalesce("own", "before").alias("found"))
        .groupBy("record_id")
        .agg(F.max("found").alias("found"))
    )
    tag, modified = F.col("headers")["etag"], F.col("headers")["last-modified"]
    plain = [F.regexp_replace(t, "^W/", "") for t in (tag, F.col("found.etag"))]
    agrees = F.coalesce(plain[0] == plain[1], modified == F.col("found.modified"))
    status = (
        F.when(F.col("found").isNull(), "no_earlier_response")
        .when(agrees.isNull(), "no_shared_validator")
        .when(agrees, "resolved")
        .otherwise("validator_mismatch")
    )
    judged = revisits.join(found, "record_id", "left").select(
        "record_id", "url", "captured_at", status.alias("status"), F.col("headers").alias("own_headers"),
        F.when(status == "resolved", F.col("found.record_id")).alias("response_id"),
    )
    stored = responses.groupBy(F.col("record_id").alias("response_id")).agg(F.max_by(F.struct("headers", "page"), "captured_at").alias("r"))
    updates = F.map_filter("own_headers", lambda name, _: name.isin(*UPDATED))
    kept = F.map_filter(F.col("r.headers"), lambda name, _: ~F.array_contains(F.map_keys(updates), name))
    headers = F.when(F.col("r").isNotNull(), F.map_concat(kept, updates)).otherwise(F.col("own_headers"))
    # A revisit without a response matches nothing: its key of two ids, where responses have one, spreads such rows over the tasks.
    unmatched = F.array("record_id", "record_id")
    judged = judged.withColumn("join_key", F.when(F.col("response_id").isNull(), unmatched).otherwise(F.array("response_id")))
    stored = stored.select(F.array("response_id").alias("join_key"), "r")
    return judged.join(stored, "join_key", "left").select(
        "record_id", "url", "captured_at", "status", "response_id", headers.alias("headers"), F.col("r.page").alias("page")
    )
