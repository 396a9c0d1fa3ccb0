"""Visit-log and profile reports of a data folder, as ``(spark, data_dir)`` jobs.

Visit-based reports read ``visit_log``, keep valid records (see
``functions.validation``) and, where a day range applies, visits with
``from_day <= utcDays <= to_day``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audiencelake.functions.validation import valid_visits
from audiencelake.operators import analytics as A
from audiencelake.operators import quality as Qy
from audiencelake.operators.profiles import attribute_long_form
from audiencelake.session import run_dir
from audiencelake.sources.tables import read_daily, read_lifetime, read_table, read_visit_log

FROM_DAY = 20440
TO_DAY = 20469


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_visits(read_visit_log(spark, data_dir))


def _ranged(spark: SparkSession, data_dir: str, from_day: int, to_day: int) -> DataFrame:
    return A.in_range(_valid(spark, data_dir), from_day, to_day)


def keyword_reach(spark: SparkSession, data_dir: str, from_day: int = FROM_DAY, to_day: int = TO_DAY) -> DataFrame:
    """Distinct users and visits per keyword within a day range."""
    return A.keyword_reach(_ranged(spark, data_dir, from_day, to_day))


def site_reach(spark: SparkSession, data_dir: str, from_day: int = FROM_DAY, to_day: int = TO_DAY) -> DataFrame:
    """Exact distinct users and visits per site within a day range."""
    return A.site_reach(_ranged(spark, data_dir, from_day, to_day))


def country_user_counts(spark: SparkSession, data_dir: str, from_day: int = FROM_DAY, to_day: int = TO_DAY) -> DataFrame:
    """Distinct users and visits per exact country value within a day range."""
    return A.country_user_counts(_ranged(spark, data_dir, from_day, to_day))


def site_audience_composition(spark: SparkSession, data_dir: str, from_day: int = FROM_DAY, to_day: int = TO_DAY) -> DataFrame:
    """Distinct users per site and gender, and their share of the site's users."""
    return A.site_audience_composition(_ranged(spark, data_dir, from_day, to_day))


def gender_yob_cube(spark: SparkSession, data_dir: str, from_day: int = FROM_DAY, to_day: int = TO_DAY) -> DataFrame:
    """Distinct users by gender and birth year with subtotals and a total."""
    return A.gender_yob_cube(_ranged(spark, data_dir, from_day, to_day))


def heavy_users(spark: SparkSession, data_dir: str, from_day: int = FROM_DAY, to_day: int = TO_DAY, n: int = 100) -> DataFrame:
    """The users with most page views in a day range, to spot bots and skew."""
    return A.heavy_users(_ranged(spark, data_dir, from_day, to_day), n)


def site_overlap_pairs(spark: SparkSession, data_dir: str, from_day: int = FROM_DAY, to_day: int = TO_DAY, n: int = 100) -> DataFrame:
    """Site pairs sharing the most users in a day range, for audience extension."""
    return A.site_overlap_pairs(_ranged(spark, data_dir, from_day, to_day), n)


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users and visits per visit day."""
    return A.daily_active_users(_valid(spark, data_dir))


def visits_per_user_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by number of visits, per log day."""
    return A.visits_per_user_histogram(_valid(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str, start_day: int = FROM_DAY) -> DataFrame:
    """Weekly retention of users by the week they were first seen."""
    return A.retention_cohorts(_valid(spark, data_dir), start_day)


def top_sites_by_country(spark: SparkSession, data_dir: str, n: int = 5, from_day: int = FROM_DAY, to_day: int = TO_DAY) -> DataFrame:
    """Per country, the most visited sites in a day range."""
    return A.top_sites_by_country(_ranged(spark, data_dir, from_day, to_day), n)


def city_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """City names seen under more than one country."""
    return A.city_country_conflicts(_valid(spark, data_dir))


def new_users_per_day(spark: SparkSession, data_dir: str, from_day: int = FROM_DAY, to_day: int = TO_DAY) -> DataFrame:
    """Users first seen on each day, over the lifetime base and the visit log."""
    return A.new_users_per_day(_valid(spark, data_dir), read_lifetime(spark, data_dir), from_day, to_day)


def user_recency_buckets(spark: SparkSession, data_dir: str, as_of_day: int = 20420) -> DataFrame:
    """Lifetime users by days since last seen."""
    return A.user_recency_buckets(read_lifetime(spark, data_dir), as_of_day)


def user_attribute_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user, attribute kind and value with visits and first and last day."""
    return attribute_long_form(_valid(spark, data_dir))


def visit_quality_report(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Records per log day and validation outcome; blocking records are written to a quarantine table."""
    log = read_visit_log(spark, data_dir)
    Qy.quarantine_rows(log).write.mode("overwrite").parquet(quarantine_path or run_dir(spark, "visit_quarantine"))
    return Qy.visit_quality_report(log)


def late_visits_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per log day by days between visit day and log day."""
    return Qy.late_visits_report(read_visit_log(spark, data_dir))


def duplicate_visit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All, distinct and repeated records per log day."""
    return Qy.duplicate_visit_report(read_visit_log(spark, data_dir))


def unknown_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country values of the logs missing from the geo lookup."""
    return Qy.unknown_country_codes(read_visit_log(spark, data_dir), read_table(spark, data_dir, "geo_cities"))


def city_in_country_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit cities checked against their country's listed cities."""
    return Qy.city_in_country_check(read_visit_log(spark, data_dir), read_table(spark, data_dir, "geo_cities"))


def profile_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invariant violation of the stored daily and lifetime profiles."""
    return Qy.profile_consistency_check(read_daily(spark, data_dir), read_lifetime(spark, data_dir))


def duplicate_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with more than one stored lifetime row, and how many differ."""
    return Qy.duplicate_profile_report(read_lifetime(spark, data_dir))


def daily_profile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily profile rows per build day, to spot reruns."""
    return Qy.daily_profile_counts(read_daily(spark, data_dir))


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what each report returns with its default parameters.

VALID_VISITS_SQL = """
WITH valid AS (
  SELECT * FROM visit_log
  WHERE dmpId IS NOT NULL AND country IS NOT NULL AND utcDays IS NOT NULL
    AND utcDays BETWEEN -2147483648 AND 2147483647
    AND (gender IS NULL OR gender BETWEEN -2147483648 AND 2147483647)
    AND (yob IS NULL OR yob BETWEEN -2147483648 AND 2147483647)
    AND (siteId IS NULL OR siteId BETWEEN -2147483648 AND 2147483647)
    AND (keywords IS NULL OR len(list_filter(keywords, lambda k: k < -2147483648 OR k > 2147483647)) = 0)),
ranged AS (SELECT * FROM valid WHERE utcDays BETWEEN 20440 AND 20469)
"""

KEYWORD_REACH_SQL = VALID_VISITS_SQL + """
SELECT CAST(keyword AS INTEGER) AS keyword, CAST(count(DISTINCT dmpId) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS visits
FROM (SELECT dmpId, unnest(list_distinct(list_filter(keywords, lambda k: k IS NOT NULL))) AS keyword FROM ranged)
GROUP BY keyword
"""

SITE_REACH_SQL = VALID_VISITS_SQL + """
SELECT CAST(siteId AS INTEGER) AS siteId, CAST(count(DISTINCT dmpId) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS visits
FROM ranged WHERE siteId IS NOT NULL GROUP BY siteId
"""

COUNTRY_USER_COUNTS_SQL = VALID_VISITS_SQL + """
SELECT country, CAST(count(DISTINCT dmpId) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS visits
FROM ranged GROUP BY country
"""

DAILY_ACTIVE_USERS_SQL = VALID_VISITS_SQL + """
SELECT CAST(utcDays AS INTEGER) AS utcDays, CAST(count(DISTINCT dmpId) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS visits
FROM valid GROUP BY utcDays
"""

SITE_AUDIENCE_COMPOSITION_SQL = VALID_VISITS_SQL + """
, g AS (SELECT siteId, gender, count(DISTINCT dmpId) AS users FROM ranged WHERE siteId IS NOT NULL GROUP BY siteId, gender),
s AS (SELECT siteId, count(DISTINCT dmpId) AS site_users FROM ranged WHERE siteId IS NOT NULL GROUP BY siteId)
SELECT CAST(g.siteId AS INTEGER) AS siteId, CAST(g.gender AS INTEGER) AS gender, CAST(g.users AS BIGINT) AS users,
       CAST(g.users AS DOUBLE) / s.site_users AS share
FROM g JOIN s USING (siteId)
"""

GENDER_YOB_CUBE_SQL = VALID_VISITS_SQL + """
SELECT 'pair' AS level, CAST(gender AS INTEGER) AS gender, CAST(yob AS INTEGER) AS yob, CAST(count(DISTINCT dmpId) AS BIGINT) AS users
FROM ranged WHERE gender IS NOT NULL AND yob IS NOT NULL GROUP BY gender, yob
UNION ALL
SELECT 'gender', CAST(gender AS INTEGER), NULL, count(DISTINCT dmpId) FROM ranged WHERE gender IS NOT NULL GROUP BY gender
UNION ALL
SELECT 'yob', NULL, CAST(yob AS INTEGER), count(DISTINCT dmpId) FROM ranged WHERE yob IS NOT NULL GROUP BY yob
UNION ALL
SELECT 'all', NULL, NULL, count(DISTINCT dmpId) FROM ranged
"""

HEAVY_USERS_SQL = VALID_VISITS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY visits DESC, dmpId) AS INTEGER) AS rank, dmpId, visits, distinct_sites FROM (
  SELECT dmpId, CAST(count(*) AS BIGINT) AS visits, CAST(count(DISTINCT siteId) AS BIGINT) AS distinct_sites
  FROM ranged GROUP BY dmpId ORDER BY visits DESC, dmpId LIMIT 100)
"""

VISITS_PER_USER_HISTOGRAM_SQL = VALID_VISITS_SQL + """
SELECT log_day, visits, CAST(count(*) AS BIGINT) AS users FROM (
  SELECT log_day, dmpId, CAST(count(*) AS BIGINT) AS visits FROM valid GROUP BY log_day, dmpId)
GROUP BY log_day, visits
"""

RETENTION_COHORTS_SQL = VALID_VISITS_SQL + """
, uw AS (SELECT DISTINCT dmpId, CAST(floor((utcDays - 20440) / 7) AS INTEGER) AS week FROM valid WHERE utcDays >= 20440),
c AS (SELECT dmpId, min(week) AS cohort_week FROM uw GROUP BY dmpId),
sz AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, uw.week, CAST(count(*) AS BIGINT) AS users, CAST(sz.cohort_size AS BIGINT) AS cohort_size
FROM uw JOIN c USING (dmpId) JOIN sz USING (cohort_week)
GROUP BY c.cohort_week, uw.week, sz.cohort_size
"""

TOP_SITES_BY_COUNTRY_SQL = VALID_VISITS_SQL + """
SELECT country, rank, siteId, visits FROM (
  SELECT country, CAST(siteId AS INTEGER) AS siteId, CAST(count(*) AS BIGINT) AS visits,
         CAST(row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, siteId) AS INTEGER) AS rank
  FROM ranged WHERE siteId IS NOT NULL GROUP BY country, siteId)
WHERE rank <= 5
"""

CITY_COUNTRY_CONFLICTS_SQL = VALID_VISITS_SQL + """
SELECT city, country, CAST(count(*) AS BIGINT) AS visits FROM valid
WHERE city IS NOT NULL AND city IN (
  SELECT city FROM valid WHERE city IS NOT NULL GROUP BY city HAVING count(DISTINCT country) >= 2)
GROUP BY city, country
"""

NEW_USERS_PER_DAY_SQL = VALID_VISITS_SQL + """
, fv AS (SELECT dmpId, min(utcDays) AS d FROM valid GROUP BY dmpId),
fl AS (SELECT dmpId, min(firstSeen) AS d FROM lifetime_profiles GROUP BY dmpId),
f AS (SELECT CASE WHEN fl.d IS NULL OR fv.d < fl.d THEN fv.d ELSE fl.d END AS day FROM fv LEFT JOIN fl USING (dmpId))
SELECT CAST(day AS INTEGER) AS day, CAST(count(*) AS BIGINT) AS new_users FROM f WHERE day BETWEEN 20440 AND 20469 GROUP BY day
"""

USER_RECENCY_BUCKETS_SQL = """
SELECT band, CAST(count(*) AS BIGINT) AS users FROM (
  SELECT CASE WHEN 20420 - max(lastSeen) <= 6 THEN '0-6' WHEN 20420 - max(lastSeen) <= 13 THEN '7-13'
              WHEN 20420 - max(lastSeen) <= 29 THEN '14-29' WHEN 20420 - max(lastSeen) <= 89 THEN '30-89'
              ELSE '90+' END AS band
  FROM lifetime_profiles GROUP BY dmpId)
GROUP BY band
"""

USER_ATTRIBUTE_LONG_FORM_SQL = VALID_VISITS_SQL + """
, a AS (
  SELECT dmpId, 'country' AS kind, country AS str_value, CAST(NULL AS INTEGER) AS int_value, utcDays FROM valid
  UNION ALL SELECT dmpId, 'city', city, NULL, utcDays FROM valid WHERE city IS NOT NULL
  UNION ALL SELECT dmpId, 'gender', NULL, CAST(gender AS INTEGER), utcDays FROM valid WHERE gender IS NOT NULL
  UNION ALL SELECT dmpId, 'yob', NULL, CAST(yob AS INTEGER), utcDays FROM valid WHERE yob IS NOT NULL
  UNION ALL SELECT dmpId, 'site', NULL, CAST(siteId AS INTEGER), utcDays FROM valid WHERE siteId IS NOT NULL
  UNION ALL SELECT dmpId, 'keyword', NULL, CAST(k AS INTEGER), utcDays
    FROM (SELECT dmpId, utcDays, unnest(list_distinct(list_filter(keywords, lambda x: x IS NOT NULL))) AS k FROM valid))
SELECT dmpId, kind, str_value, int_value, CAST(count(*) AS BIGINT) AS visits,
       CAST(min(utcDays) AS INTEGER) AS first_day, CAST(max(utcDays) AS INTEGER) AS last_day
FROM a GROUP BY dmpId, kind, str_value, int_value
"""

VISIT_QUALITY_REPORT_SQL = """
WITH p AS (
  SELECT log_day, list_filter([
    CASE WHEN dmpId IS NULL THEN 'null_dmpId' END,
    CASE WHEN country IS NULL THEN 'null_country' END,
    CASE WHEN utcDays IS NULL THEN 'null_utcDays' END,
    CASE WHEN (utcDays IS NOT NULL AND utcDays NOT BETWEEN -2147483648 AND 2147483647)
           OR (gender IS NOT NULL AND gender NOT BETWEEN -2147483648 AND 2147483647)
           OR (yob IS NOT NULL AND yob NOT BETWEEN -2147483648 AND 2147483647)
           OR (siteId IS NOT NULL AND siteId NOT BETWEEN -2147483648 AND 2147483647)
           OR (keywords IS NOT NULL AND len(list_filter(keywords, lambda k: k < -2147483648 OR k > 2147483647)) > 0)
         THEN 'int_overflow' END,
    CASE WHEN gender IS NOT NULL AND gender NOT IN (1, 2) THEN 'bad_gender' END,
    CASE WHEN siteId IS NOT NULL AND siteId BETWEEN -2147483648 AND 0 THEN 'bad_site' END
  ], lambda x: x IS NOT NULL) AS problems
  FROM visit_log)
SELECT log_day, problem, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT log_day, unnest(CASE WHEN len(problems) = 0 THEN ['ok'] ELSE problems END) AS problem FROM p)
GROUP BY log_day, problem
"""

LATE_VISITS_REPORT_SQL = """
SELECT log_day, CAST(log_day - utcDays AS BIGINT) AS lag, CAST(count(*) AS BIGINT) AS rows
FROM visit_log WHERE utcDays IS NOT NULL GROUP BY log_day, lag
"""

DUPLICATE_VISIT_REPORT_SQL = """
SELECT log_day, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows
FROM (SELECT log_day, count(*) AS n FROM visit_log
      GROUP BY dmpId, country, city, gender, yob, keywords, siteId, utcDays, log_day, log_file)
GROUP BY log_day
"""

UNKNOWN_COUNTRY_CODES_SQL = """
SELECT country, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT dmpId) AS BIGINT) AS users
FROM visit_log WHERE country IS NOT NULL AND country NOT IN (SELECT country FROM geo_cities)
GROUP BY country
"""

CITY_IN_COUNTRY_CHECK_SQL = """
SELECT v.country,
       CASE WHEN g.country IS NULL THEN 'no_country'
            WHEN coalesce(list_contains(g.cities, v.city), false) THEN 'listed' ELSE 'unlisted' END AS status,
       CAST(count(*) AS BIGINT) AS rows
FROM visit_log v LEFT JOIN geo_cities g ON g.country = v.country
WHERE v.country IS NOT NULL AND v.city IS NOT NULL
GROUP BY 1, 2
"""

DUPLICATE_PROFILE_REPORT_SQL = """
SELECT dmpId, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS distinct_copies FROM (
  SELECT dmpId, count(*) AS n FROM lifetime_profiles
  GROUP BY dmpId, countries, countrySeenTime, cities, citySeenTime, genders, yobs, keywords, keywordSeenTime,
           siteIds, siteSeenTime, pageViews, firstSeen, lastSeen)
GROUP BY dmpId HAVING sum(n) > 1
"""

DAILY_PROFILE_COUNTS_SQL = """
SELECT snapshotDay, CAST(sum(n) AS BIGINT) AS profile_rows, CAST(count(DISTINCT dmpId) AS BIGINT) AS distinct_users,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, CAST(sum(pageViews * n) AS BIGINT) AS page_views
FROM (SELECT snapshotDay, dmpId, pageViews, count(*) AS n FROM daily_profiles
      GROUP BY dmpId, countries, countrySeenTime, cities, citySeenTime, genders, yobs, keywords, keywordSeenTime,
               siteIds, siteSeenTime, pageViews, firstSeen, lastSeen, snapshotDay)
GROUP BY snapshotDay
"""

SITE_OVERLAP_PAIRS_SQL = VALID_VISITS_SQL + """
, us AS (SELECT DISTINCT dmpId, siteId FROM ranged WHERE siteId IS NOT NULL),
p AS (SELECT a.siteId AS site_a, b.siteId AS site_b, count(*) AS shared
      FROM us a JOIN us b ON a.dmpId = b.dmpId AND a.siteId < b.siteId GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY shared DESC, site_a, site_b) AS INTEGER) AS rank,
       CAST(site_a AS INTEGER) AS site_a, CAST(site_b AS INTEGER) AS site_b, CAST(shared AS BIGINT) AS shared
FROM p ORDER BY shared DESC, site_a, site_b LIMIT 100
"""

PROFILE_CONSISTENCY_CHECK_SQL = """
WITH p AS (
  SELECT 'daily' AS source, dmpId, CAST(snapshotDay AS INTEGER) AS snapshotDay, countries, countrySeenTime, cities,
         citySeenTime, genders, yobs, keywords, keywordSeenTime, siteIds, siteSeenTime, pageViews, firstSeen, lastSeen
  FROM daily_profiles
  UNION ALL
  SELECT 'lifetime', dmpId, CAST(NULL AS INTEGER), countries, countrySeenTime, cities, citySeenTime, genders, yobs,
         keywords, keywordSeenTime, siteIds, siteSeenTime, pageViews, firstSeen, lastSeen
  FROM lifetime_profiles),
v AS (
  SELECT source, dmpId, snapshotDay, pageViews, firstSeen, lastSeen,
    list_sort(coalesce(map_keys(countries), [])) <> list_sort(coalesce(map_keys(countrySeenTime), []))
      OR list_sort(coalesce(map_keys(cities), [])) <> list_sort(coalesce(map_keys(citySeenTime), []))
      OR list_sort(coalesce(map_keys(keywords), [])) <> list_sort(coalesce(map_keys(keywordSeenTime), []))
      OR list_sort(coalesce(map_keys(siteIds), [])) <> list_sort(coalesce(map_keys(siteSeenTime), [])) AS key_mismatch,
    coalesce(map_values(countrySeenTime), []) || coalesce(map_values(citySeenTime), [])
      || coalesce(map_values(keywordSeenTime), []) || coalesce(map_values(siteSeenTime), []) AS days,
    coalesce(map_values(countries), []) || coalesce(map_values(cities), []) || coalesce(map_values(genders), [])
      || coalesce(map_values(yobs), []) || coalesce(map_values(keywords), []) || coalesce(map_values(siteIds), []) AS counts,
    coalesce(list_sum(map_values(countries)), 0) AS country_total
  FROM p)
SELECT source, dmpId, snapshotDay, rule FROM (
  SELECT source, dmpId, snapshotDay, unnest(list_filter([
    CASE WHEN key_mismatch THEN 'key_mismatch' END,
    CASE WHEN list_min(days) < firstSeen OR list_max(days) > lastSeen THEN 'day_range' END,
    CASE WHEN country_total <> pageViews THEN 'country_total' END,
    CASE WHEN pageViews < 1 OR list_min(counts) < 1 THEN 'nonpositive' END
  ], lambda x: x IS NOT NULL)) AS rule
  FROM v)
"""
