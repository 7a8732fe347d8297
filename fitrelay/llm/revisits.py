"""Resolve "not modified" web captures to the response they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Headers that describe the stored body; a "not modified" answer may not change them.
BODY_HEADERS = ("content-length", "content-encoding", "content-type", "content-range", "transfer-encoding")


def canonical_url(url: Column) -> Column:
    """A URL without scheme, ``www.``, default port, fragment, tracking parameters and last slash.

    The host is lower-cased and parameters are sorted.
    """
    bare = F.regexp_replace(F.trim(url), r"#.*$|^[A-Za-z][\w+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.array_sort(F.filter(
        F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"),
        lambda part: (part != "") & ~part.rlike("^(?i)(utm_\\w+|gclid|fbclid)="))), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _tag(headers: str) -> Column:
    """An entity tag as compared for unchanged content: without the weak mark."""
    return F.regexp_replace(F.expr(f"{headers}['etag']"), "^W/", "")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Give each "not modified" capture the body and headers of its original.

    ``captures`` has ``record_id``, ``url``, ``fetched_at``, ``status``,
    ``headers`` (names in lower case) and ``payload``.  A capture with status 304
    refers to the latest full response (status 200) of the same canonical URL
    fetched strictly earlier; equal times are settled by the larger id.  If the
    304 names an entity tag it must equal the original's, else its last-modified
    date must, if it names one.  Its headers replace the original's, except those
    that describe the body.

    Returns all captures with ``canonical_url``, ``refers_to``, ``resolution``
    (``full``, ``resolved``, ``changed`` or ``no_original``), ``headers`` and
    ``payload``; the last two stay as captured unless resolved.  Captures without
    URL or time have no original.  Repeated rows stay as often as they came.

    The search works on ids and times alone, first within a day of a URL and then
    over its days, so a URL fetched very often does not fill one task.
    """
    captures = captures.select("record_id", "url", "fetched_at", "status", "headers", "payload")
    slim = captures.select(
        "record_id", "status", canonical_url(F.col("url")).alias("canonical_url"),
        F.unix_micros(F.col("fetched_at").cast("timestamp")).alias("at"),
        F.to_date("fetched_at").alias("day"))
    slim = slim.withColumn("full", F.when(F.col("status") == 200, F.struct("at", "record_id")))
    earlier = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    days = (slim.where("full IS NOT NULL OR status = 304").groupBy("canonical_url", "day").agg(F.max("full").alias("full"))
            .withColumn("before", F.expr(f"max(full) OVER (PARTITION BY canonical_url ORDER BY day {earlier})"))
            .select("canonical_url", "day", "before"))
    same_day = F.expr("max(full) OVER (PARTITION BY canonical_url, day ORDER BY at "
                      "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")
    found = (slim.withColumn("same_day", same_day).where("status = 304")
             .join(days, ["canonical_url", "day"], "left")
             .select("record_id", F.coalesce("same_day", "before")["record_id"].alias("refers_to")).distinct())

    originals = captures.where("status = 200").select(
        F.col("record_id").alias("refers_to"), F.col("headers").alias("old_headers"), F.col("payload").alias("old_payload")).dropDuplicates(["refers_to"])
    revisits = (captures.where("status = 304").join(found, "record_id", "left")
                .join(originals, "refers_to", "left"))
    same = F.coalesce(_tag("headers") == _tag("old_headers"),
                      F.when(_tag("headers").isNotNull(), False),
                      F.expr("headers['last-modified'] = old_headers['last-modified']"),
                      F.expr("headers['last-modified'] IS NULL"))
    resolution = F.when(F.col("refers_to").isNull(), "no_original").when(same, "resolved").otherwise("changed")
    new = F.map_filter(F.coalesce("headers", F.expr("cast(map() AS map<string,string>)")),
                       lambda name, _: ~name.isin(*BODY_HEADERS))
    old = F.map_filter(F.coalesce("old_headers", F.expr("cast(map() AS map<string,string>)")),
                       lambda name, _: ~F.array_contains(F.map_keys(new), name))
    resolved = F.col("resolution") == "resolved"
    columns = ["record_id", "url", "canonical_url", "fetched_at", "status", "refers_to", "resolution", "headers", "payload"]
    revisits = (revisits.withColumn("resolution", resolution)
                .withColumn("headers", F.when(resolved, F.map_concat(old, new)).otherwise(F.col("headers")))
                .withColumn("payload", F.when(resolved, F.col("old_payload")).otherwise(F.col("payload"))))
    others = (captures.where("status IS NULL OR status <> 304")
              .withColumn("refers_to", F.lit(None).cast(captures.schema["record_id"].dataType))
              .withColumn("resolution", F.lit("full")))
    return (revisits.select(*others.columns).unionByName(others)
            .withColumn("canonical_url", canonical_url(F.col("url"))).select(*columns))
