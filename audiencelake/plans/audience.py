"""Audience questions over the lifetime profile table of a data folder.

Each function takes ``(spark, data_dir)`` plus keyword parameters and returns a
lazy DataFrame. Stat rows come from ``lifetime_profiles`` row by row, exactly as
the published stat tables would hold them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from audiencelake.operators import privacy
from audiencelake.operators import queries as Q
from audiencelake.operators.stats import ProfileStats, stat_table
from audiencelake.operators.user_index import Condition, build_index, count_users, has
from audiencelake.session import run_dir
from audiencelake.sources.tables import read_lifetime, read_table

DEFAULT_AS_OF_DAY = 20420


def _stats(spark: SparkSession, data_dir: str) -> ProfileStats:
    return ProfileStats(read_lifetime(spark, data_dir))


def segment_size(spark: SparkSession, data_dir: str, as_of_day: int = DEFAULT_AS_OF_DAY, country: str = "LT",
                 gender: int = 2, site_id: int = 37, days: int = 30) -> DataFrame:
    """Users seen in a country, seen with a gender and last seen on a site within the look-back."""
    return Q.segment_size(_stats(spark, data_dir), country, gender, site_id, as_of_day - days)


def segment_members(spark: SparkSession, data_dir: str, as_of_day: int = DEFAULT_AS_OF_DAY, country: str = "LT",
                    gender: int = 2, site_id: int = 37, days: int = 30, out_path: str | None = None) -> DataFrame:
    """Write the segment's user ids, one row each, as a table for activation; a rerun replaces it."""
    path = out_path or run_dir(spark, "segment_members")
    Q.segment_members(_stats(spark, data_dir), country, gender, site_id, as_of_day - days).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def top_sites(spark: SparkSession, data_dir: str, as_of_day: int = DEFAULT_AS_OF_DAY, n: int = 10, days: int = 30) -> DataFrame:
    """Top n sites by summed stored counts of user-site rows last seen within the look-back."""
    return Q.top_sites(_stats(spark, data_dir), n, as_of_day - days)


def top_keywords(spark: SparkSession, data_dir: str, as_of_day: int = DEFAULT_AS_OF_DAY, n: int = 10, days: int = 30) -> DataFrame:
    """Top n keywords by summed stored counts of user-keyword rows last seen within the look-back."""
    return Q.top_keywords(_stats(spark, data_dir), n, as_of_day - days)


def non_visitors_never(spark: SparkSession, data_dir: str, as_of_day: int = DEFAULT_AS_OF_DAY, site_id: int = 13,
                       days: int = 14) -> DataFrame:
    """Recently active users (any site within the look-back) who never visited the site."""
    return Q.non_visitors_never(_stats(spark, data_dir), site_id, as_of_day - days)


def non_visitor_members(spark: SparkSession, data_dir: str, as_of_day: int = DEFAULT_AS_OF_DAY, site_id: int = 13,
                        days: int = 14) -> DataFrame:
    """Ids of recently active users who never visited the site, for retargeting."""
    return Q.non_visitor_members(_stats(spark, data_dir), site_id, as_of_day - days)


def non_visitors_window(spark: SparkSession, data_dir: str, as_of_day: int = DEFAULT_AS_OF_DAY, site_id: int = 13,
                        days: int = 14) -> DataFrame:
    """All users less those who visited the site within the look-back."""
    return Q.non_visitors_window(_stats(spark, data_dir), site_id, as_of_day - days)


def segment_size_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment size for every stored audience request."""
    return Q.segment_size_batch(_stats(spark, data_dir), read_table(spark, data_dir, "segment_requests"))


def _stat(name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return stat_table(read_lifetime(spark, data_dir), name)

    run.__name__ = name
    run.__doc__ = f"The {name} table flattened from lifetime profiles, each profile row on its own."
    return run


country_stat = _stat("country_stat")
city_stat = _stat("city_stat")
keyword_stat = _stat("keyword_stat")
site_stat = _stat("site_stat")
snapshot_stat = _stat("snapshot_stat")
gender_stat = _stat("gender_stat")
yob_stat = _stat("yob_stat")


def planner_questions(requests: list[Row]) -> dict[str, Condition]:
    """Four combinations for each stored request, some of them with the attributes of the request after it."""
    out = {}
    for r, after in zip(requests, requests[1:] + requests[:1], strict=True):
        c, g, s = has("country", r["country"]), has("gender", r["gender"]), has("site", r["siteId"])
        c2, s2 = has("country", after["country"]), has("site", after["siteId"])
        combined = {"any": c | g | s, "without_site": c & g & ~s, "outside": ~(c | s), "nested": (c | s) & ~(c2 & (g | s2))}
        out |= {f"{r['request_id']} {name}": question for name, question in combined.items()}
    return out


def audience_combinations(spark: SparkSession, data_dir: str, index_path: str | None = None) -> DataFrame:
    """Exact sizes of free combinations of attributes: four for each stored request.

    The index of all users is written to ``index_path``. Later questions need only
    that: ``count_users(spark.read.parquet(index_path), {"name": has("city", "Vilnius") & ~has("site", 37)})``.
    """
    path = index_path or run_dir(spark, "user_index")
    build_index(read_lifetime(spark, data_dir)).write.parquet(path)
    requests = read_table(spark, data_dir, "segment_requests").orderBy("request_id").collect()
    sizes = count_users(spark.read.parquet(path), planner_questions(requests))
    name = F.split("question", " ")
    return sizes.select(name[0].cast("long").alias("request_id"), name[1].alias("question"), "users")


def private_audience_sizes(spark: SparkSession, data_dir: str, budget: float = 10.0, price: float = 0.1, record: str | None = None, out_path: str | None = None) -> DataFrame:
    """Noisy segment sizes for partners, as long as the privacy budget lasts.

    ``record`` is the folder with questions, answers and prices of earlier runs. The
    record with this run's answers is written to ``out_path``; pass that next time.
    """
    requests = read_table(spark, data_dir, "segment_requests")
    known = spark.read.schema(privacy.RECORD).parquet(record) if record else spark.createDataFrame([], privacy.RECORD)
    new = privacy.answer_new(_stats(spark, data_dir), requests, known, budget, price)
    path = out_path or run_dir(spark, "privacy_record")
    known.unionByName(spark.createDataFrame(new, privacy.RECORD)).write.parquet(path)
    return privacy.answers(requests, spark.read.schema(privacy.RECORD).parquet(path))


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what each query returns, written straight from the stat-row rules.

STAT_ROWS_SQL = """
WITH
country_stat AS (
  SELECT dmpId, e.key AS country, e.value AS seen, countrySeenTime[e.key] AS seenTime
  FROM (SELECT dmpId, unnest(map_entries(countries)) AS e, countrySeenTime FROM lifetime_profiles)
  WHERE map_contains(countrySeenTime, e.key)),
city_stat AS (
  SELECT dmpId, e.key AS city, e.value AS seen, citySeenTime[e.key] AS seenTime
  FROM (SELECT dmpId, unnest(map_entries(cities)) AS e, citySeenTime FROM lifetime_profiles)
  WHERE map_contains(citySeenTime, e.key)),
keyword_stat AS (
  SELECT dmpId, e.key AS keyword, e.value AS seen, keywordSeenTime[e.key] AS seenTime
  FROM (SELECT dmpId, unnest(map_entries(keywords)) AS e, keywordSeenTime FROM lifetime_profiles)
  WHERE map_contains(keywordSeenTime, e.key)),
site_stat AS (
  SELECT dmpId, e.key AS siteId, e.value AS seen, siteSeenTime[e.key] AS seenTime
  FROM (SELECT dmpId, unnest(map_entries(siteIds)) AS e, siteSeenTime FROM lifetime_profiles)
  WHERE map_contains(siteSeenTime, e.key)),
snapshot_stat AS (SELECT dmpId, pageViews, firstSeen, lastSeen FROM lifetime_profiles),
gender_stat AS (
  SELECT dmpId, e.key AS gender, e.value AS seen
  FROM (SELECT dmpId, unnest(map_entries(genders)) AS e FROM lifetime_profiles)),
yob_stat AS (
  SELECT dmpId, e.key AS yob, e.value AS seen
  FROM (SELECT dmpId, unnest(map_entries(yobs)) AS e FROM lifetime_profiles))
"""

COUNTRY_STAT_SQL = STAT_ROWS_SQL + "SELECT * FROM country_stat"
CITY_STAT_SQL = STAT_ROWS_SQL + "SELECT * FROM city_stat"
KEYWORD_STAT_SQL = STAT_ROWS_SQL + "SELECT * FROM keyword_stat"
SITE_STAT_SQL = STAT_ROWS_SQL + "SELECT * FROM site_stat"
SNAPSHOT_STAT_SQL = STAT_ROWS_SQL + "SELECT * FROM snapshot_stat"
GENDER_STAT_SQL = STAT_ROWS_SQL + "SELECT * FROM gender_stat"
YOB_STAT_SQL = STAT_ROWS_SQL + "SELECT * FROM yob_stat"

SEGMENT_MEMBERS_SQL = STAT_ROWS_SQL + """
SELECT DISTINCT s.dmpId FROM site_stat s
WHERE s.siteId = 37 AND s.seenTime >= 20420 - 30
  AND s.dmpId IN (SELECT dmpId FROM country_stat WHERE country = 'LT')
  AND s.dmpId IN (SELECT dmpId FROM gender_stat WHERE gender = 2)
"""

SEGMENT_SIZE_SQL = "SELECT CAST(count(*) AS BIGINT) AS users FROM (" + SEGMENT_MEMBERS_SQL + ")"

TOP_SITES_SQL = STAT_ROWS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY seen DESC, siteId) AS INTEGER) AS rank, siteId, seen FROM (
  SELECT siteId, CAST(sum(seen) AS BIGINT) AS seen FROM site_stat WHERE seenTime >= 20420 - 30 GROUP BY siteId
  ORDER BY seen DESC, siteId LIMIT 10)
"""

TOP_KEYWORDS_SQL = STAT_ROWS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY seen DESC, keyword) AS INTEGER) AS rank, keyword, seen FROM (
  SELECT keyword, CAST(sum(seen) AS BIGINT) AS seen FROM keyword_stat WHERE seenTime >= 20420 - 30 GROUP BY keyword
  ORDER BY seen DESC, keyword LIMIT 10)
"""

NON_VISITOR_MEMBERS_SQL = STAT_ROWS_SQL + """
SELECT DISTINCT dmpId FROM site_stat WHERE seenTime >= 20420 - 14
  AND dmpId NOT IN (SELECT dmpId FROM site_stat WHERE siteId = 13)
"""

NON_VISITORS_NEVER_SQL = "SELECT CAST(count(*) AS BIGINT) AS users FROM (" + NON_VISITOR_MEMBERS_SQL + ")"

NON_VISITORS_WINDOW_SQL = STAT_ROWS_SQL + """
SELECT CAST(count(DISTINCT dmpId) AS BIGINT) AS users FROM lifetime_profiles
WHERE dmpId NOT IN (SELECT dmpId FROM site_stat WHERE siteId = 13 AND seenTime >= 20420 - 14)
"""

SEGMENT_SIZE_BATCH_SQL = STAT_ROWS_SQL + """
SELECT r.request_id, CAST(count(DISTINCT s.dmpId) AS BIGINT) AS users
FROM segment_requests r
LEFT JOIN site_stat s ON s.siteId = r.siteId AND s.seenTime >= r.as_of_day - r.lookback_days
  AND EXISTS (SELECT 1 FROM country_stat c WHERE c.dmpId = s.dmpId AND c.country = r.country)
  AND EXISTS (SELECT 1 FROM gender_stat g WHERE g.dmpId = s.dmpId AND g.gender = r.gender)
GROUP BY r.request_id
"""

AUDIENCE_COMBINATIONS_SQL = STAT_ROWS_SQL + """
, asked AS (
  SELECT *, coalesce(lead(country) OVER w, first(country) OVER w) AS country2, coalesce(lead(siteId) OVER w, first(siteId) OVER w) AS site2
  FROM segment_requests WINDOW w AS (ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), known AS (
  SELECT u.dmpId,
    (SELECT coalesce(list(country), []) FROM country_stat c WHERE c.dmpId = u.dmpId) AS countries,
    (SELECT coalesce(list(gender), []) FROM gender_stat g WHERE g.dmpId = u.dmpId) AS genders,
    (SELECT coalesce(list(siteId), []) FROM site_stat s WHERE s.dmpId = u.dmpId) AS sites
  FROM (SELECT DISTINCT dmpId FROM lifetime_profiles) u
), held AS (
  SELECT request_id, list_contains(countries, country) AS c, list_contains(genders, gender) AS g, list_contains(sites, siteId) AS s,
    list_contains(countries, country2) AS c2, list_contains(sites, site2) AS s2
  FROM asked, known
)
SELECT request_id, question, CAST(count(*) FILTER (holds) AS BIGINT) AS users FROM (
  SELECT request_id, unnest(['any', 'without_site', 'outside', 'nested']) AS question,
    unnest([c OR g OR s, c AND g AND NOT s, NOT (c OR s), (c OR s) AND NOT (c2 AND (g OR s2))]) AS holds FROM held
) GROUP BY ALL
"""
