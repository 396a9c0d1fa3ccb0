"""Inference and audience-extension jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelake.operators import audiences as Au
from audiencelake.operators import models as M
from audiencelake.operators import queries as Q
from audiencelake.operators.stats import ProfileStats
from audiencelake.plans.reports import _valid
from audiencelake.session import run_dir
from audiencelake.sources.tables import read_daily, read_lifetime, read_table


def gender_inference(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Predicted gender for every user of the visit log, learned from sites and keywords."""
    return M.gender_inference(_valid(spark, data_dir), folds)


def yob_inference(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Predicted birth-year band for every user of the visit log, learned from sites and keywords."""
    return M.yob_inference(_valid(spark, data_dir), folds)


def interest_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Users grouped into k interest clusters from their lifetime site and keyword profiles."""
    return Au.interest_clusters(read_lifetime(spark, data_dir), k)


def lookalike_audience(spark: SparkSession, data_dir: str, request_id: int | None = None, n: int = 100) -> DataFrame:
    """For every stored segment request, or one of them, the n users most like its members. Requests without members have no rows."""
    requests = read_table(spark, data_dir, "segment_requests")
    if request_id is not None:
        requests = requests.where(F.col("request_id") == F.lit(request_id))
    profiles = read_lifetime(spark, data_dir)
    return Au.lookalikes(profiles, Q.segment_members_batch(ProfileStats(profiles), requests), n)


def segment_changes(spark: SparkSession, data_dir: str, day_before: int = 20410, day_now: int = 20440, out_path: str | None = None) -> DataFrame:
    """Users who entered or left each requested segment since the lifetime profiles were last handed over.

    The state before is that of the lifetime profiles; now, the daily profiles come
    on top. The changes are written to ``out_path``, where a rerun replaces them.
    """
    requests, lifetime = read_table(spark, data_dir, "segment_requests"), read_lifetime(spark, data_dir)
    both = lifetime.unionByName(read_daily(spark, data_dir).drop("snapshotDay"))
    before, now = (Q.segment_members_batch(ProfileStats(p), requests.withColumn("as_of_day", F.lit(day))) for p, day in ((lifetime, day_before), (both, day_now)))
    path = out_path or run_dir(spark, "segment_changes")
    Au.segment_changes(before, now).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def segment_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sites and keywords that set each requested segment apart, over the lifetime base and the daily history."""
    profiles = read_lifetime(spark, data_dir).unionByName(read_daily(spark, data_dir).drop("snapshotDay"))
    return Au.segment_insights(profiles, Q.segment_members_batch(ProfileStats(profiles), read_table(spark, data_dir, "segment_requests")))


# Reference SQL (DuckDB dialect).

# A user's facts may stand in several rows; days decide only for sites.
_MEMBERS_SQL = """
SELECT DISTINCT r.request_id, s.dmpId FROM segment_requests r
JOIN (SELECT dmpId, unnest(map_keys(siteIds)) AS siteId, siteSeenTime FROM {profiles}) s ON s.siteId = r.siteId AND map_extract(siteSeenTime, s.siteId)[1] >= {day} - r.lookback_days
WHERE s.dmpId IN (SELECT dmpId FROM {profiles} c WHERE len(map_extract(c.countries, r.country)) > 0 AND len(map_extract(c.countrySeenTime, r.country)) > 0)
  AND s.dmpId IN (SELECT dmpId FROM {profiles} g WHERE len(map_extract(g.genders, r.gender)) > 0)
"""

_BOTH_SQL = "both_tables AS (FROM lifetime_profiles UNION ALL BY NAME SELECT * EXCLUDE (snapshotDay) FROM daily_profiles)"

SEGMENT_CHANGES_SQL = f"""
WITH {_BOTH_SQL}, before AS ({_MEMBERS_SQL.format(profiles="lifetime_profiles", day=20410)}), now AS ({_MEMBERS_SQL.format(profiles="both_tables", day=20440)})
SELECT *, 'entered' AS change FROM (FROM now EXCEPT FROM before) UNION ALL SELECT *, 'left' FROM (FROM before EXCEPT FROM now)
"""

SEGMENT_INSIGHTS_SQL = f"""
WITH {_BOTH_SQL}, members AS ({_MEMBERS_SQL.format(profiles="both_tables", day="r.as_of_day")}), held AS (
  SELECT DISTINCT dmpId, 'keyword' AS kind, unnest(map_keys(keywords)) AS value FROM both_tables
  UNION ALL
  SELECT DISTINCT dmpId, 'site', unnest(map_keys(siteIds)) FROM both_tables
), users AS (SELECT kind, value, count(*) AS users FROM held GROUP BY ALL)
SELECT request_id, kind, value, count(*) AS members, any_value(users) AS users,
  (count(*) / any_value(size)) / (any_value(users) / (SELECT count(DISTINCT dmpId) FROM both_tables)) AS affinity
FROM members JOIN held USING (dmpId) JOIN users USING (kind, value) JOIN (SELECT request_id, count(*) AS size FROM members GROUP BY ALL) USING (request_id)
GROUP BY request_id, kind, value
"""
