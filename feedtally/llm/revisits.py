"""Web-archive revisits: what a "not modified" answer stood for when it was captured."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ..config import materialize

PARTS = 16

# Headers that describe the stored body or one connection, which a 304 answer may not change.
KEPT_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-authenticate", "te", "trailer", "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """Host without ``www`` and default port in lower case, path, and sorted query without tracking."""
    bare = F.regexp_replace(F.trim(url), r"#.*\z", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"\A(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?]*)", 1)), r"\Awww\.|:(80|443)\z", "")
    rest = F.regexp_replace(bare, r"\A(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?]*", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"\A[^?]*", 0), r"/+\z", "")
    query = F.filter(F.split(F.regexp_extract(rest, r"\?(.*)\z", 1), "&"), lambda x: (x != "") & ~x.rlike(r"(?i)\A(utm_[^=]*|fbclid|gclid)(=|\z)"))
    return F.concat(host, F.when(path == "", "/").otherwise(path), F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(F.sort_array(query), "&"))).otherwise(""))


def _lowered(headers: Column) -> Column:
    """Headers with names in lower case; the first of equal names stays. Null counts as empty."""
    entries = F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key:string,value:string>>"))
    return F.map_from_entries(F.transform(
        F.filter(entries, lambda x, k: ~F.exists(F.slice(entries, F.lit(1), k), lambda y: F.lower(y["key"]) == F.lower(x["key"]))),
        lambda x: F.struct(F.lower(x["key"]), x["value"])))


def resolve(captures: DataFrame) -> DataFrame:
    """``record_id, url, captured, outcome, response_id, headers`` of every revisit in ``captures``.

    ``captures`` has ``record_id, url, captured`` (timestamp), ``status`` and ``headers`` (map). A
    status of 304 is a revisit and 200 a full response; others are left out. A revisit belongs to
    the latest earlier response of its canonical URL. Its ``outcome`` is ``resolved`` if its entity
    tag, or else its modification date, is that response's, or if it has neither; ``changed`` if
    they differ, and ``missing`` without an earlier response. Resolved revisits get the response's
    headers, updated by their own but for those in ``KEPT_HEADERS``; others keep theirs. Of
    responses at the same moment the largest record_id counts. Rows without a URL or time are
    ``missing``. Repeated rows are resolved each time, and a record_id may be null or shared by other
    captures, as rows are told apart by a number of their own.

    Responses are first reduced to the last one of each URL and hour. A revisit then looks within
    its own hour and, failing that, at the last response of earlier hours, so a popular URL is
    never sorted as a whole. Revisits of one response fetch its headers in up to ``PARTS`` tasks.
    """
    rows = captures.where(F.col("status").isin(200, 304)).select(
        F.monotonically_increasing_id().alias("_row"), "record_id", "url", "captured", (F.col("status") == 304).alias("revisit"), _lowered(F.col("headers")).alias("headers"))
    rows = materialize(rows, "captures").withColumns({"_page": canonical_url(F.col("url")), "_at": F.unix_micros("captured"), "_hour": F.date_trunc("hour", "captured")})
    found = F.when(~F.col("revisit"), F.struct("_at", "record_id", "_row", F.col("headers")["etag"].alias("tag"), F.col("headers")["last-modified"].alias("day")))
    small = rows.select("_row", "record_id", "revisit", "_page", "_at", "_hour", found.alias("_found")).where("_page is not null and _at is not null")
    hours = small.groupBy("_page", "_hour").agg(F.max("_found").alias("_last"))
    hours = hours.withColumn("_earlier", F.last("_last", ignorenulls=True).over(W.partitionBy("_page").orderBy("_hour").rowsBetween(W.unboundedPreceding, -1)))
    within = F.max("_found").over(W.partitionBy("_page", "_hour").orderBy("_at").rangeBetween(W.unboundedPreceding, -1))
    matched = small.withColumn("_within", within).where("revisit").join(hours.select("_page", "_hour", "_earlier"), ["_page", "_hour"])
    matched = matched.select("_row", F.coalesce("_within", "_earlier").alias("_response"))
    matched = materialize(matched, "revisit-responses")
    revisits = rows.where("revisit").join(matched, "_row", "left")
    stored = rows.where("not revisit").select(F.col("_row").alias("_of"), F.col("headers").alias("_stored"))
    turn = F.xxhash64("_row")
    part = F.pmod(turn, F.lit(PARTS))
    wanted = matched.where("_response is not null").select(F.col("_response._row").alias("_of"), part.alias("_part")).distinct()
    stored = stored.join(wanted, "_of")
    tag, day = F.col("headers")["etag"], F.col("headers")["last-modified"]
    weak = r"\AW/"
    same = F.when(tag.isNotNull(), F.regexp_replace(tag, weak, "") == F.regexp_replace(F.col("_response.tag"), weak, "")).when(
        day.isNotNull(), day == F.col("_response.day")).otherwise(True)
    outcome = F.when(F.col("_response").isNull(), "missing").when(F.coalesce(same, F.lit(False)), "resolved").otherwise("changed")
    judged = revisits.withColumn("outcome", outcome).withColumn("response_id", F.when(F.col("outcome") != "missing", F.col("_response.record_id")))
    judged = judged.withColumn("_of", F.col("_response._row")).withColumn("_part", F.when(F.col("_of").isNull(), turn).otherwise(part))
    judged = judged.join(stored, ["_of", "_part"], "left")
    updates = F.map_filter("headers", lambda name, _: ~name.isin(*KEPT_HEADERS))
    merged = F.map_concat(F.map_filter("_stored", lambda name, _: ~F.coalesce(F.array_contains(F.map_keys(updates), name), F.lit(False))), updates)
    return judged.select("record_id", "url", "captured", "outcome", "response_id",
                         F.when(F.col("outcome") == "resolved", merged).otherwise(F.col("headers")).alias("headers"))
