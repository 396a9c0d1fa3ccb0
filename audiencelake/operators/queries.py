"""Audience questions over stat rows.

Every function takes a stats provider (``ProfileStats`` over profiles or
``TableStats`` over published tables) and returns a lazy DataFrame, including
the ones that produce a single count.

Set logic on users ("has a country row AND a gender row AND a recent site row",
"recent AND NOT visited") is written as a union of tagged user ids followed by
one ``groupBy(dmpId)`` with ``bit_or``: a single shuffle of ids whose partial
aggregate collapses repeats map-side, instead of a chain of joins that would
each shuffle the id sets again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiencelake.functions.sizing import broadcast_if_small

ALL_SEGMENT_FACTS = 7


def _tagged(df: DataFrame, bit: int) -> DataFrame:
    return df.select("dmpId", F.lit(bit).alias("_bit"))


def _user_bits(*parts: DataFrame) -> DataFrame:
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("dmpId").agg(F.bit_or("_bit").alias("_bits"))


def segment_members(stats, country: str, gender: int, site_id: int, min_day: int) -> DataFrame:
    """Users seen in ``country``, seen with ``gender`` and last seen on ``site_id`` on or after ``min_day``."""
    site = stats.rows("site_stat", site_id).where(F.col("seenTime") >= F.lit(min_day))
    bits = _user_bits(
        _tagged(site, 1),
        _tagged(stats.rows("country_stat", country), 2),
        _tagged(stats.rows("gender_stat", gender), 4),
    )
    return bits.where(F.col("_bits") == ALL_SEGMENT_FACTS).select("dmpId")


def segment_size(stats, country: str, gender: int, site_id: int, min_day: int) -> DataFrame:
    return segment_members(stats, country, gender, site_id, min_day).agg(F.count(F.lit(1)).alias("users"))


def _top_by_sum(rows: DataFrame, key: str, n: int, min_day: int) -> DataFrame:
    sums = rows.where(F.col("seenTime") >= F.lit(min_day)).groupBy(key).agg(F.sum("seen").cast("long").alias("seen"))
    top = sums.orderBy(F.desc("seen"), F.asc(key)).limit(n)
    # ``top`` holds at most n rows, so the unpartitioned window ranks n rows.
    w = Window.orderBy(F.desc("seen"), F.asc(key))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, "seen")


def top_sites(stats, n: int, min_day: int) -> DataFrame:
    """Sites by summed stored visit counts of user-site rows last seen on or after ``min_day``."""
    return _top_by_sum(stats.table("site_stat"), "siteId", n, min_day)


def top_keywords(stats, n: int, min_day: int) -> DataFrame:
    return _top_by_sum(stats.table("keyword_stat"), "keyword", n, min_day)


def _any_recent_site(stats, min_day: int) -> DataFrame:
    if hasattr(stats, "profiles"):
        p = stats.profiles
        recent = F.exists(
            F.map_entries(F.col("siteSeenTime")),
            lambda e: (e["value"] >= F.lit(min_day)) & F.map_contains_key(F.col("siteIds"), e["key"]),
        )
        return p.where(F.coalesce(recent, F.lit(False))).select("dmpId")
    return stats.table("site_stat").where(F.col("seenTime") >= F.lit(min_day)).select("dmpId")


def non_visitor_members(stats, site_id: int, min_day: int) -> DataFrame:
    """Users with any site row seen on or after ``min_day`` and no row at all for ``site_id``."""
    bits = _user_bits(_tagged(_any_recent_site(stats, min_day), 1), _tagged(stats.rows("site_stat", site_id), 2))
    return bits.where(F.col("_bits") == 1).select("dmpId")


def non_visitors_never(stats, site_id: int, min_day: int) -> DataFrame:
    return non_visitor_members(stats, site_id, min_day).agg(F.count(F.lit(1)).alias("users"))


def non_visitors_window(stats, site_id: int, min_day: int) -> DataFrame:
    """All users less those seen on ``site_id`` on or after ``min_day``."""
    seen = stats.rows("site_stat", site_id).where(F.col("seenTime") >= F.lit(min_day))
    bits = _user_bits(_tagged(stats.users(), 1), _tagged(seen, 2))
    return bits.where(F.col("_bits") == 1).agg(F.count(F.lit(1)).alias("users"))


def segment_members_batch(stats, requests: DataFrame, broadcast_rows: int = 100_000) -> DataFrame:
    """(request_id, dmpId) for every request row (request_id, country, gender, siteId, as_of_day, lookback_days); pairs may repeat.

    Site rows meet the requests in a hash join on siteId (the request table is
    broadcast only after its size is checked), giving candidate (request, user)
    pairs. Country and gender facts are then checked with semi joins on
    (user, key).
    """
    req = requests.select(
        "request_id",
        F.col("country").alias("r_country"),
        F.col("gender").cast("int").alias("r_gender"),
        F.col("siteId").cast("int").alias("r_site"),
        (F.col("as_of_day") - F.col("lookback_days")).cast("int").alias("r_min_day"),
    )
    req_b = broadcast_if_small(req, broadcast_rows)
    site = stats.table("site_stat")
    cand = site.join(req_b, (site["siteId"] == req_b["r_site"]) & (site["seenTime"] >= req_b["r_min_day"])).select(
        "request_id", "dmpId", "r_country", "r_gender"
    )
    countries = stats.table("country_stat").select("dmpId", F.col("country").alias("r_country")).distinct()
    genders = stats.table("gender_stat").select("dmpId", F.col("gender").alias("r_gender")).distinct()
    members = cand.join(countries, ["dmpId", "r_country"], "left_semi").join(genders, ["dmpId", "r_gender"], "left_semi")
    return members.select("request_id", "dmpId")


def segment_size_batch(stats, requests: DataFrame, broadcast_rows: int = 100_000) -> DataFrame:
    """Users of every request's segment; requests nobody matches get 0."""
    counts = segment_members_batch(stats, requests, broadcast_rows).groupBy("request_id").agg(F.count_distinct("dmpId").alias("users"))
    return (
        requests.select("request_id")
        .join(counts, "request_id", "left")
        .select("request_id", F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users"))
    )


REPORT_DEFAULTS = dict(
    country="LT", gender=2, segment_site=37, top_n=10, top_days=30, segment_days=30, nonvisit_site=13, nonvisit_days=14
)


def audience_report(stats, as_of_day: int, **params) -> DataFrame:
    """The standard report as (metric, rank, key, value) rows.

    segment_size for the default segment, the top sites and top keywords of the
    last 30 days, and the number of recently active users who never visited the
    non-visit site.
    """
    p = {**REPORT_DEFAULTS, **params}
    seg = segment_size(stats, p["country"], p["gender"], p["segment_site"], as_of_day - p["segment_days"]).select(
        F.lit("segment_size").alias("metric"), F.lit(1).alias("rank"), F.lit(None).cast("string").alias("key"), F.col("users").alias("value")
    )
    sites = top_sites(stats, p["top_n"], as_of_day - p["top_days"]).select(
        F.lit("top_sites").alias("metric"), "rank", F.col("siteId").cast("string").alias("key"), F.col("seen").alias("value")
    )
    kws = top_keywords(stats, p["top_n"], as_of_day - p["top_days"]).select(
        F.lit("top_keywords").alias("metric"), "rank", F.col("keyword").cast("string").alias("key"), F.col("seen").alias("value")
    )
    nv = non_visitors_never(stats, p["nonvisit_site"], as_of_day - p["nonvisit_days"]).select(
        F.lit("non_visitors").alias("metric"), F.lit(1).alias("rank"), F.lit(None).cast("string").alias("key"), F.col("users").alias("value")
    )
    return seg.unionByName(sites).unionByName(kws).unionByName(nv).select(
        "metric", F.col("rank").cast("int"), "key", F.col("value").cast("long")
    )
