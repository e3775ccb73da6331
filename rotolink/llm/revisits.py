"""Give "not modified" captures of a web archive the response they refer to.

A revisit record says that a page had not changed since an earlier capture, and
holds headers only.  It is matched as of its date with the latest earlier full
response of the same canonical URL.  It is resolved if the validators agree: the
entity tag if both have one, else the modification date.  The resolved record has
that response's payload; its headers are those of the response, updated by the
revisit's own except for the ones that describe the payload.

The as-of match works in two steps, so that a URL with many captures spreads
over tasks: first within each day, then against the last response of each
earlier day, of which there is one row per URL and day.  Payloads take no part
in it and are fetched once per match.

Records with a NULL URL or date match nothing.  Of responses with equal dates the
one with the greatest record id counts as latest; a response of a revisit's own
date is not earlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Headers that describe the payload; a "not modified" answer may not change them.
PAYLOAD_HEADERS = ["content-encoding", "content-length", "content-range", "content-type", "transfer-encoding"]


def canonical_url(url: Column) -> Column:
    """The URL without scheme, leading www., default port, fragment, tracking parameters or final slash; parameters sorted."""
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), "(?s)#.*$", ""), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.translate(F.regexp_extract(rest, "(?s)^([^/?]*)", 1), UPPER, LOWER), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"(?s)^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(rest, r"(?s)\?(.*)$", 1), "&"),
                                  lambda part: (part != "") & ~part.rlike("^utm_")))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def lowered(headers: str) -> Column:
    """Headers with lower-case names; of names that then repeat the last stays, and NULL is none."""
    entries = F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key:string,value:string>>"))
    named = F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    return F.map_from_entries(F.filter(named, lambda e, i: ~F.exists(
        F.slice(named, i + 2, F.size(named)), lambda later: later["key"] == e["key"])))


def latest_earlier(records: DataFrame) -> DataFrame:
    """(record_id, response_id): each revisit's latest earlier response. ``records`` has record_id, kind, url_key, captured_at."""
    day = records.where("url_key IS NOT NULL AND captured_at IS NOT NULL").withColumn("day", F.to_date("captured_at"))
    one = F.struct("captured_at", "record_id")
    response = F.when(F.col("kind") == "response", one)
    before = Window.partitionBy("url_key", "day").orderBy(F.unix_micros(F.col("captured_at").cast("timestamp")))
    within = day.withColumn("same_day", F.max(response).over(before.rangeBetween(Window.unboundedPreceding, -1)))
    days = day.groupBy("url_key", "day").agg(F.max(response).alias("last"))
    earlier = days.select("url_key", "day", F.max("last").over(
        Window.partitionBy("url_key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier_day"))
    return (within.where("kind = 'revisit'").join(earlier, ["url_key", "day"])
            .select("record_id", F.coalesce("same_day", "earlier_day")["record_id"].alias("response_id")))


def resolved(records: DataFrame) -> DataFrame:
    """Every revisit with its outcome, and headers and payload where it is resolved.

    ``records`` has record_id, kind (response or revisit), url, captured_at,
    headers (map of strings) and payload; record ids are unique.
    """
    keyed = records.select("record_id", "kind", "captured_at", "payload", canonical_url(F.col("url")).alias("url_key"),
                           lowered("headers").alias("headers"))
    found = latest_earlier(keyed.select("record_id", "kind", "url_key", "captured_at"))
    revisits = keyed.where("kind = 'revisit'").drop("payload", "kind").join(found, "record_id", "left")
    responses = keyed.where("kind = 'response'").select(
        F.col("record_id").alias("response_id"), F.col("headers").alias("old"), F.col("payload").alias("old_payload"))
    both = revisits.join(responses, "response_id", "left")

    def tag(headers: str) -> Column:
        return F.regexp_replace(F.col(headers)["etag"], "^W/", "")

    same = F.coalesce(tag("headers") == tag("old"), F.col("headers")["last-modified"] == F.col("old")["last-modified"], F.lit(False))
    outcome = F.when(F.col("response_id").isNull(), "no_response").when(same, "resolved").otherwise("changed")
    updates = F.map_filter("headers", lambda name, _: ~name.isin(PAYLOAD_HEADERS))
    kept = F.map_filter("old", lambda name, _: ~F.map_contains_key(updates, name))
    is_resolved = F.col("outcome") == "resolved"
    return both.withColumn("outcome", outcome).select(
        "record_id", "url_key", "captured_at", "response_id", "outcome",
        F.when(is_resolved, F.map_concat(kept, updates)).alias("headers"),
        F.when(is_resolved, F.col("old_payload")).alias("payload"))
