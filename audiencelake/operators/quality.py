"""Data-quality reports over raw visit records and stored profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencelake.functions.sizing import broadcast_if_small, dealt
from audiencelake.functions.validation import BAD_GENDER, BAD_SITE, visit_problems
from audiencelake.operators.merge import canonical_rows
from audiencelake.operators.profiles import VISITS_PER_TASK
from audiencelake.schema import PROFILE_COLUMNS

VISIT_LOG_COLUMNS = ["dmpId", "country", "city", "gender", "yob", "keywords", "siteId", "utcDays", "log_day", "log_file"]


def with_problems(visit_log: DataFrame) -> DataFrame:
    return visit_log.withColumn("problems", visit_problems())


def visit_quality_report(visit_log: DataFrame) -> DataFrame:
    """Rows per (log_day, problem); a record with several problems counts under each, one with none as 'ok'."""
    p = with_problems(visit_log)
    labels = F.when(F.size("problems") == 0, F.array(F.lit("ok"))).otherwise(F.col("problems"))
    return p.select("log_day", F.explode(labels).alias("problem")).groupBy("log_day", "problem").agg(F.count(F.lit(1)).alias("rows"))


def quarantine_rows(visit_log: DataFrame) -> DataFrame:
    """Records with a problem that blocks building (anything but odd gender or site), with their problems."""
    p = with_problems(visit_log)
    return p.where(F.exists("problems", lambda x: ~x.isin(BAD_GENDER, BAD_SITE)))


def late_visits_report(visit_log: DataFrame) -> DataFrame:
    """Rows per (log_day, lag) with lag = log_day - utcDays."""
    return (
        visit_log.where(F.col("utcDays").isNotNull())
        .groupBy("log_day", (F.col("log_day") - F.col("utcDays")).cast("long").alias("lag"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def duplicate_visit_report(visit_log: DataFrame) -> DataFrame:
    """Per log day: all rows, distinct rows (NULL equal to NULL) and the repeats."""
    rows = dealt(visit_log.select(*VISIT_LOG_COLUMNS), VISIT_LOG_COLUMNS, VISITS_PER_TASK)
    copies = rows.groupBy(*VISIT_LOG_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        copies.groupBy("log_day")
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .select("log_day", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"))
    )


def unknown_country_codes(visit_log: DataFrame, geo: DataFrame) -> DataFrame:
    """Country values missing from the geo lookup (exact match), with rows and distinct users."""
    known = broadcast_if_small(geo.select("country").distinct())
    rows = visit_log.where(F.col("country").isNotNull()).join(known, "country", "left_anti")
    return rows.groupBy("country").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("dmpId").alias("users"))


def city_in_country_check(visit_log: DataFrame, geo: DataFrame) -> DataFrame:
    """Rows per (country, status): city listed for its country, unlisted, or country unknown."""
    g = broadcast_if_small(geo.select("country", F.col("cities").alias("_cities"), F.lit(True).alias("_known")))
    rows = visit_log.where(F.col("country").isNotNull() & F.col("city").isNotNull()).select("country", "city")
    j = rows.join(g, "country", "left")
    listed = F.coalesce(F.array_contains("_cities", F.col("city")), F.lit(False))
    status = F.when(F.col("_known").isNull(), F.lit("no_country")).when(listed, F.lit("listed")).otherwise(F.lit("unlisted"))
    return j.groupBy("country", status.alias("status")).agg(F.count(F.lit(1)).alias("rows"))


PAIRED_MAPS = (("countries", "countrySeenTime"), ("cities", "citySeenTime"), ("keywords", "keywordSeenTime"), ("siteIds", "siteSeenTime"))
COUNT_MAPS = ("countries", "cities", "genders", "yobs", "keywords", "siteIds")
DAY_MAPS = ("countrySeenTime", "citySeenTime", "keywordSeenTime", "siteSeenTime")


STRING_KEYED = ("countries", "countrySeenTime", "cities", "citySeenTime")


def _keys(m: str) -> Column:
    """Sorted keys of a map column, NULL counting as empty."""
    key_type = "string" if m in STRING_KEYED else "int"
    return F.array_sort(F.coalesce(F.map_keys(F.col(m)), F.array().cast(f"array<{key_type}>")))


def profile_violations(profiles: DataFrame, source: str) -> DataFrame:
    """One row per violated rule of each profile row: key_mismatch, day_range, country_total, nonpositive."""
    key_mismatch = F.lit(False)
    for counts, days in PAIRED_MAPS:
        key_mismatch = key_mismatch | (_keys(counts) != _keys(days))

    def any_value(m: str, pred) -> Column:
        return F.coalesce(F.exists(F.map_values(F.col(m)), pred), F.lit(False))

    day_range = F.lit(False)
    for m in DAY_MAPS:
        day_range = day_range | any_value(m, lambda v: (v < F.col("firstSeen")) | (v > F.col("lastSeen")))
    total = F.aggregate(F.map_values(F.coalesce(F.col("countries"), F.create_map().cast("map<string,int>"))), F.lit(0).cast("long"), lambda a, v: a + v)
    country_total = total != F.col("pageViews")
    nonpositive = F.col("pageViews") < 1
    for m in COUNT_MAPS:
        nonpositive = nonpositive | any_value(m, lambda v: v < 1)
    rules = F.array(
        F.when(key_mismatch, F.lit("key_mismatch")),
        F.when(day_range, F.lit("day_range")),
        F.when(country_total, F.lit("country_total")),
        F.when(nonpositive, F.lit("nonpositive")),
    )
    snap = F.col("snapshotDay").cast("int") if "snapshotDay" in profiles.columns else F.lit(None).cast("int")
    return profiles.select(
        F.lit(source).alias("source"), "dmpId", snap.alias("snapshotDay"), F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule")
    )


def profile_consistency_check(daily: DataFrame, lifetime: DataFrame) -> DataFrame:
    return profile_violations(daily, "daily").unionByName(profile_violations(lifetime, "lifetime"))


def duplicate_profile_report(lifetime: DataFrame) -> DataFrame:
    """Users with more than one stored row: number of rows and of distinct rows."""
    copies = canonical_rows(lifetime.select(*PROFILE_COLUMNS)).groupBy(*PROFILE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        copies.groupBy("dmpId")
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_copies"))
        .where(F.col("copies") > 1)
    )


def daily_profile_counts(daily: DataFrame) -> DataFrame:
    """Per build day: stored rows, distinct users, repeated rows and summed page views."""
    cols = PROFILE_COLUMNS + ["snapshotDay"]
    copies = canonical_rows(daily.select(*cols)).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return copies.groupBy("snapshotDay").agg(
        F.sum("_n").alias("profile_rows"),
        F.count_distinct("dmpId").alias("distinct_users"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum(F.col("pageViews") * F.col("_n")).cast("long").alias("page_views"),
    )
