"""Resolve the "not modified" records of a web archive.

A crawler that is told that a page has not changed stores a revisit record
without a body. The page's content is that of the latest full response for the
same address before the revisit. The match is an as-of join: both kinds of
record are sorted by address and time over the whole cluster, and each
partition learns from small summaries what came before it, so an address with
very many captures is spread over tasks. A validator of the revisit (entity tag
or modification date) must agree with the response's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.session import cut_lineage

#: Header fields that a "304 Not Modified" answer may update (RFC 9110, section 15.4.5, and the fields of its caches).
UPDATED_BY_304 = ["age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]


def canonical_url(url: Column) -> Column:
    """Scheme, ``www.``, default port, fragment and a closing slash do not make another page; host names ignore case."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    bare = F.regexp_replace(bare, r"^(?i)[a-z][a-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*(.*)$", 1), r"/$", ""))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit with the response it stands for.

    ``records`` has ``record_id``, ``url``, ``captured_at``, ``kind`` ("response"
    or "revisit"), ``headers`` (map with lower-case names) and ``body``. The
    result has ``record_id``, ``url``, ``captured_at``, ``response_id``, ``status``,
    ``headers`` and ``body``. ``status`` is "resolved"; "changed" when the entity tags
    differ, or, where one of the records has none, the dates of modification; or "missing" when no earlier response
    exists or the revisit has no address or time. Only resolved rows have headers and a body:
    the response's, with the fields that such an answer may update taken from
    the revisit. Of responses captured at one time the one with the largest id
    counts, and a response at the revisit's own time is an earlier one. A response stored several times counts once;
    revisits stored several times are resolved each time.
    """
    known = F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    light = records.where(F.col("kind").isin("response", "revisit") & (known | (F.col("kind") == "revisit"))).select(
        "record_id", "captured_at", "headers", (F.col("kind") == "revisit").alias("revisit"), F.when(known, canonical_url(F.col("url"))).alias("page"))
    order = ["page", "captured_at", "revisit", "record_id"]
    own = F.when(~F.col("revisit"), F.struct("page", F.col("record_id").alias("id"), F.element_at("headers", "etag").alias("etag"),
                                             F.element_at("headers", "last-modified").alias("modified")))
    placed = cut_lineage(light.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).withColumn("own", own))
    # The last response of each partition, and from these what each partition starts with: one row for each.
    ends = placed.groupBy("part").agg(F.max_by("own", F.when(~F.col("revisit"), F.struct(*order))).alias("last"))
    carried = ends.select("part", F.last("last", ignorenulls=True).over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    so_far = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    seen = placed.withColumn("seen", F.last("own", ignorenulls=True).over(so_far)).where("revisit").join(F.broadcast(carried), "part")
    latest = F.coalesce("seen", "carried")
    found = seen.withColumn("latest", F.when(latest["page"] == F.col("page"), latest)).drop("seen", "carried", "own")

    def differs(field: str, name: str) -> Column:
        mine = F.element_at("headers", name)
        return F.coalesce(mine != F.col("latest")[field], F.lit(False))

    status = (
        F.when(F.col("latest").isNull(), "missing")
        .when(differs("etag", "etag"), "changed")
        .when((F.element_at("headers", "etag").isNull() | F.col("latest.etag").isNull()) & differs("modified", "last-modified"), "changed")
        .otherwise("resolved")
    )
    matched = found.select("record_id", "page", "captured_at", F.col("latest.id").alias("response_id"), status.alias("status"), F.col("headers").alias("new"))
    bodies = records.where(F.col("kind") == "response").select(
        F.col("record_id").alias("body_of"), F.col("headers").alias("old"), "body").dropDuplicates(["body_of"])
    joined = matched.join(bodies, (F.col("response_id") == F.col("body_of")) & (F.col("status") == "resolved"), "left")
    updates = F.map_filter(F.coalesce("new", F.create_map().cast("map<string,string>")), lambda k, _: k.isin(UPDATED_BY_304))
    kept = F.map_filter(F.coalesce("old", F.create_map().cast("map<string,string>")), lambda k, _: ~F.map_contains_key(updates, k))
    return joined.select(
        "record_id", F.col("page").alias("url"), "captured_at", "response_id", "status",
        F.when(F.col("status") == "resolved", F.map_concat(kept, updates)).alias("headers"), "body",
    )
