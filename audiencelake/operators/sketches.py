"""Bounded-memory estimates: distinct users, heavy hitters, quantiles, segment sizes.

* Reach per site uses HLL sketches, which keep small sets as lists, so a site
  with few users takes little memory.
* Heavy-hitter keywords use one frequent-items sketch, which counts each keyword
  to within 3.5/``TRACKED`` of all occurrences.
* Page-view quantiles use ``percentile_approx`` (rank error 1/accuracy).
* Segment sizes use one HLL sketch per requested segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelake.functions.sizing import broadcast_if_small
from audiencelake.operators.analytics import visit_keywords

#: Sketches of 2^12 counters, which err by about 2%.
SEGMENT_LG_K = 12
#: 2^14 counters err by about 1%.
REACH_LG_K = 14
#: Keywords that the frequent-items sketch counts at a time.
TRACKED = 10_000


def approx_site_reach(visits: DataFrame, lg_config_k: int = REACH_LG_K) -> DataFrame:
    return (
        visits.where(F.col("siteId").isNotNull())
        .groupBy("siteId")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("dmpId", lg_config_k)).cast("double").alias("users_estimate"))
    )


def approx_top_keywords(visits: DataFrame, max_rows: int = 100, support: float = 0.01, tracked: int = TRACKED) -> DataFrame:
    """Keywords with at least ``support`` of all (visit, distinct keyword) occurrences, estimated in one pass.

    A keyword is reported from nine tenths of the support on, so that none at or
    above it is missed through the error of the sketch.
    """
    occurrences = visits.select(F.explode(visit_keywords(visits)).alias("keyword"))
    found = occurrences.agg(F.expr(f"approx_top_k(keyword, {2 * max_rows}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    return (
        found.select(F.explode("top").alias("t"), "n")
        .select(F.col("t.item").cast("int").alias("keyword"), F.col("t.count").cast("double").alias("visits_estimate"), "n")
        .where(F.col("visits_estimate") >= 0.9 * support * F.col("n"))
        .drop("n")
        .orderBy(F.desc("visits_estimate"), "keyword")
        .limit(max_rows)
    )


QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_pageviews_quantiles(visits: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    per_user = visits.groupBy("dmpId").agg(F.count(F.lit(1)).alias("v"))
    q = per_user.agg(F.percentile_approx("v", list(quantiles), accuracy).alias("qs"))
    return q.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(x) for x in quantiles]).alias("quantile"), F.col("qs").alias("value"))).alias("z")
    ).select(F.col("z.quantile").cast("double").alias("quantile"), F.col("z.value").cast("double").alias("value"))


def approx_segment_size(profiles: DataFrame, requests: DataFrame, lg_config_k: int = SEGMENT_LG_K, broadcast_rows: int = 100_000) -> DataFrame:
    """Estimated segment size per request, from one HLL sketch for each segment.

    A user belongs to a segment when their rows together have the country, the
    gender and a recent visit of the site. Most users have one row, which decides
    at once; for users with several, the countries and genders of all their rows
    are looked up. Nothing is intersected between sketches, so the error stays a
    few percent however small the segment is.
    """
    wanted = broadcast_if_small(
        requests.select(
            "request_id", F.col("country").alias("r_country"), F.col("gender").cast("int").alias("r_gender"),
            F.col("siteId").cast("int").alias("r_site"), (F.col("as_of_day") - F.col("lookback_days")).cast("int").alias("r_min_day"),
        ),
        broadcast_rows,
    )
    countries = F.array_intersect(F.map_keys("countries"), F.map_keys("countrySeenTime"))
    rows = profiles.select("dmpId", F.coalesce(countries, F.array().cast("array<string>")).alias("own_countries"), F.coalesce(F.map_keys("genders"), F.array().cast("array<int>")).alias("own_genders"), "siteIds", "siteSeenTime")
    visits = rows.select("dmpId", "own_countries", "own_genders", "siteIds", F.explode("siteSeenTime").alias("site", "day"))
    visitors = visits.join(wanted, (F.col("site") == F.col("r_site")) & (F.col("day") >= F.col("r_min_day"))).where(F.map_contains_key("siteIds", F.col("site")))
    fits = F.array_contains("own_countries", F.col("r_country")) & F.array_contains("own_genders", F.col("r_gender"))
    several = rows.groupBy("dmpId").agg(
        F.count("*").alias("rows"), F.flatten(F.collect_set("own_countries")).alias("all_countries"), F.flatten(F.collect_set("own_genders")).alias("all_genders")
    ).where("rows > 1")
    joined = visitors.where(~fits).select("request_id", "dmpId", "r_country", "r_gender").join(several, "dmpId")
    members = visitors.where(fits).select("request_id", "dmpId").unionByName(
        joined.where(F.array_contains("all_countries", F.col("r_country")) & F.array_contains("all_genders", F.col("r_gender"))).select("request_id", "dmpId"))
    sizes = members.groupBy("request_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("dmpId", lg_config_k)).cast("double").alias("users_estimate"))
    return requests.select("request_id").join(sizes, "request_id", "left").select("request_id", F.coalesce("users_estimate", F.lit(0.0)).alias("users_estimate"))
