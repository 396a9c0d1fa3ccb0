"""Audience analytics over validated visits.

All functions take validated visits (see ``functions.validation.valid_visits``)
and return lazy DataFrames. Distinct-user counts use ``count_distinct``, whose
plan first aggregates by (group, user) map-side, so a user with a huge share of
the visits collapses to one row per group before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencelake.functions.sizing import dealt
from audiencelake.functions.validation import in_day_range
from audiencelake.operators.profiles import VISITS_PER_TASK
from audiencelake.session import checkpointed


def in_range(visits: DataFrame, from_day: int | None, to_day: int | None) -> DataFrame:
    return visits.where(in_day_range(from_day, to_day))


def visit_keywords(visits: DataFrame) -> Column:
    """The distinct non-null keyword ids of a visit (a keyword repeated in a visit counts once)."""
    return F.array_distinct(F.filter(F.coalesce(F.col("keywords"), F.array().cast("array<int>")), lambda k: k.isNotNull()))


def _users_and_visits(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count_distinct("dmpId").alias("users"), F.count(F.lit(1)).alias("visits"))


def keyword_reach(visits: DataFrame) -> DataFrame:
    """Per keyword: distinct users and visits whose list holds it.

    Visits are dealt by user before their keywords are listed, so a task holds the
    keywords of a bounded number of visits.
    """
    held = dealt(visits.select("dmpId", visit_keywords(visits).alias("ids")), ["dmpId"], VISITS_PER_TASK)
    per_user = held.select("dmpId", F.explode("ids").alias("keyword")).groupBy("dmpId", "keyword").agg(F.count("*").alias("n"))
    return per_user.groupBy("keyword").agg(F.count("dmpId").alias("users"), F.sum("n").alias("visits"))


def site_reach(visits: DataFrame) -> DataFrame:
    return _users_and_visits(visits.where(F.col("siteId").isNotNull()), "siteId")


def country_user_counts(visits: DataFrame) -> DataFrame:
    return _users_and_visits(visits, "country")


def daily_active_users(visits: DataFrame) -> DataFrame:
    """Per visit day (late records count on their own day): distinct users and visits."""
    return _users_and_visits(visits, "utcDays")


def site_audience_composition(visits: DataFrame) -> DataFrame:
    """Per (site, gender): distinct users and their share of the site's distinct users.

    A NULL gender is its own group; a user seen with two genders counts in both.
    Both counts come from one (site, gender, user) set, deduplicated map-side.
    """
    sgu = visits.where(F.col("siteId").isNotNull()).select("siteId", "gender", "dmpId").distinct()
    per_gender = sgu.groupBy("siteId", "gender").agg(F.count(F.lit(1)).alias("users"))
    per_site = sgu.groupBy("siteId").agg(F.count_distinct("dmpId").alias("site_users"))
    return per_gender.join(per_site, "siteId").select(
        "siteId", "gender", "users", (F.col("users") / F.col("site_users")).cast("double").alias("share")
    )


def gender_yob_cube(visits: DataFrame) -> DataFrame:
    """Distinct users per (gender, yob) pair, per gender, per yob and overall.

    One ``cube`` computes all four grouping levels in a single aggregation. A
    level only keeps groups whose grouped columns are non-null, so a NULL value
    never poses as a subtotal.
    """
    c = visits.cube("gender", "yob").agg(F.count_distinct("dmpId").alias("users"), F.grouping_id().alias("_g"))
    level = (
        F.when(F.col("_g") == 0, F.lit("pair"))
        .when(F.col("_g") == 1, F.lit("gender"))
        .when(F.col("_g") == 2, F.lit("yob"))
        .otherwise(F.lit("all"))
    )
    keep = (
        ((F.col("_g") == 0) & F.col("gender").isNotNull() & F.col("yob").isNotNull())
        | ((F.col("_g") == 1) & F.col("gender").isNotNull())
        | ((F.col("_g") == 2) & F.col("yob").isNotNull())
        | (F.col("_g") == 3)
    )
    return c.where(keep).select(level.alias("level"), "gender", "yob", "users")


def heavy_users(visits: DataFrame, n: int) -> DataFrame:
    """The n users with most visits (ties by dmpId, byte order) and their distinct sites."""
    per_user = visits.groupBy("dmpId").agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("siteId").alias("distinct_sites"))
    top = per_user.orderBy(F.desc("visits"), F.asc("dmpId")).limit(n)
    w = Window.orderBy(F.desc("visits"), F.asc("dmpId"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "dmpId", "visits", "distinct_sites")


def visits_per_user_histogram(visits: DataFrame) -> DataFrame:
    per = visits.groupBy("log_day", "dmpId").agg(F.count(F.lit(1)).alias("visits"))
    return per.groupBy("log_day", "visits").agg(F.count(F.lit(1)).alias("users"))


def retention_cohorts(visits: DataFrame, start_day: int) -> DataFrame:
    """Weekly retention from ``start_day``: users of each cohort active in each later week.

    (user, week) pairs are deduplicated map-side; a user's cohort is the least
    week, found with a window over the user's few weeks. Every cohort member is
    active in the cohort week, so the cohort size is that week's count.
    """
    uw = (
        visits.where(F.col("utcDays") >= F.lit(start_day))
        .select("dmpId", F.floor((F.col("utcDays") - F.lit(start_day)) / 7).cast("int").alias("week"))
        .distinct()
    )
    with_cohort = uw.withColumn("cohort_week", F.min("week").over(Window.partitionBy("dmpId")))
    counts = with_cohort.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("users"))
    size = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("users"))).over(Window.partitionBy("cohort_week"))
    return counts.select("cohort_week", "week", "users", size.alias("cohort_size"))


def top_sites_by_country(visits: DataFrame, n: int) -> DataFrame:
    """Per country, the n sites with most visits (ties by siteId)."""
    counts = visits.where(F.col("siteId").isNotNull()).groupBy("country", "siteId").agg(F.count(F.lit(1)).alias("visits"))
    w = Window.partitionBy("country").orderBy(F.desc("visits"), F.asc("siteId"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("country", "rank", "siteId", "visits")
    )


def city_country_conflicts(visits: DataFrame) -> DataFrame:
    """(city, country) visit counts for city names seen under two or more countries."""
    pairs = visits.where(F.col("city").isNotNull()).groupBy("city", "country").agg(F.count(F.lit(1)).alias("visits"))
    n = F.count(F.lit(1)).over(Window.partitionBy("city"))
    return pairs.withColumn("_n", n).where(F.col("_n") >= 2).select("city", "country", "visits")


def new_users_per_day(visits: DataFrame, lifetime: DataFrame, from_day: int, to_day: int) -> DataFrame:
    """Users whose first day (over lifetime firstSeen and valid visits) falls on each day of the range."""
    first_visit = visits.groupBy("dmpId").agg(F.min("utcDays").alias("fv"))
    first_life = lifetime.groupBy("dmpId").agg(F.min("firstSeen").alias("fl"))
    first = first_visit.join(first_life, "dmpId", "left").select(F.least("fv", "fl").alias("day"))
    return (
        first.where(F.col("day").between(from_day, to_day))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("new_users"))
        .select(F.col("day").cast("int"), "new_users")
    )


RECENCY_BANDS = (("0-6", 6), ("7-13", 13), ("14-29", 29), ("30-89", 89))


def user_recency_buckets(lifetime: DataFrame, as_of_day: int) -> DataFrame:
    """Users by days since last seen (greatest over their rows) in bands; negative ages count as 0-6."""
    age = F.lit(as_of_day) - F.col("lastSeen")
    band = F.lit("90+")
    for name, upper in reversed(RECENCY_BANDS):
        band = F.when(age <= upper, F.lit(name)).otherwise(band)
    last = lifetime.groupBy("dmpId").agg(F.max("lastSeen").alias("lastSeen"))
    return last.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("users"))


def _pairs_among(user_sites: DataFrame, frequent: DataFrame) -> DataFrame:
    """Shared users of every pair of frequent sites: (site_a, site_b, shared), site_a < site_b."""
    fs = user_sites.join(frequent, "siteId", "left_semi")
    a = fs.select("dmpId", F.col("siteId").alias("site_a"))
    b = fs.select("dmpId", F.col("siteId").alias("site_b"))
    return (
        a.join(b, "dmpId")
        .where(F.col("site_a") < F.col("site_b"))
        .groupBy("site_a", "site_b")
        .agg(F.count(F.lit(1)).alias("shared"))
    )


def site_overlap_pairs(visits: DataFrame, n: int, start_sites: int = 400) -> DataFrame:
    """The n site pairs with most shared users (ties by site_a, then site_b), computed exactly.

    A pair with s shared users needs both sites to have at least s users. So
    with a threshold t, pairs are counted only among sites having at least t
    users, which bounds what each user contributes by the number of such sites
    (never all pairs of a heavy user's sites). If the n-th best count found, T,
    is at least t, no pair outside can enter the top n. Otherwise the count is
    repeated once with t = T, which is then exact because the n-th best can
    only grow when more pairs are counted. The first threshold keeps the
    ``start_sites`` most visited sites; it is halved while fewer than n pairs
    are found.
    """
    user_sites = checkpointed(visits.where(F.col("siteId").isNotNull()).select("dmpId", "siteId").distinct())
    site_users = checkpointed(user_sites.groupBy("siteId").agg(F.count(F.lit(1)).alias("users")))
    nth = site_users.orderBy(F.desc("users")).limit(start_sites).agg(F.min("users")).first()[0]
    threshold = max(int(nth or 1), 1)
    while True:
        frequent = site_users.where(F.col("users") >= threshold).select("siteId")
        pairs = checkpointed(_pairs_among(user_sites, frequent))
        top = pairs.orderBy(F.desc("shared"), "site_a", "site_b").limit(n)
        found = top.agg(F.count(F.lit(1)).alias("k"), F.min("shared").alias("t")).first()
        if threshold == 1 or (found["k"] == n and found["t"] >= threshold):
            break
        threshold = threshold // 2 if found["k"] < n else max(int(found["t"]), 1)
    w = Window.orderBy(F.desc("shared"), "site_a", "site_b")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "site_a", "site_b", "shared")
