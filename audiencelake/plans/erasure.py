"""Erase users from the logs and profiles."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from audiencelake.operators.erasure import erasure_list, lines_without_users, without_users
from audiencelake.session import run_dir
from audiencelake.sources.tables import read_table, table_path

#: How each table that holds user data is cleaned.
CLEANERS = {
    "visit_log": without_users,
    "visit_lines": partial(lines_without_users, column="line"),
    "daily_profiles": without_users,
    "lifetime_profiles": without_users,
}


def erase(spark: SparkSession, data_dir: str, users: DataFrame, out_path: str) -> DataFrame:
    """Write every table without the rows of ``users`` (dmpId) to ``out_path`` and count what went, a row per table.

    The given tables stay as they are. Each new table is read again and must hold
    none of the users; otherwise the job fails. Afterwards, publish the new
    lifetime profiles (``publish.publish``), so that the stat tables lose the users too.
    """
    # The list is stored first: it may come from a table that is cleaned here.
    listed = f"{out_path.rstrip('/')}/_erased"
    erasure_list(users).write.parquet(listed)
    erased, report = spark.read.parquet(listed), []
    for name, clean in CLEANERS.items():
        table = read_table(spark, data_dir, name)
        clean(table, erased).write.parquet(table_path(out_path, name))
        kept = read_table(spark, out_path, name)
        rows = kept.count()
        if clean(kept, erased).count() != rows:
            raise RuntimeError(f"{name} still holds users to be erased")
        report.append((name, table.count() - rows, rows))
    return spark.createDataFrame(report, "table_name string, removed_rows long, kept_rows long")


def erase_users(spark: SparkSession, data_dir: str, last_seen_before: int = 20340, out_path: str | None = None) -> DataFrame:
    """Erase the users of whom a lifetime profile was last seen before a given day."""
    users = read_table(spark, data_dir, "lifetime_profiles").where(f"lastSeen < {int(last_seen_before)}")
    return erase(spark, data_dir, users, out_path or run_dir(spark, "erase_users"))


# Reference SQL (DuckDB dialect).

ERASE_USERS_SQL = r"""
WITH erased AS (
  SELECT DISTINCT lower(trim(dmpId, E' \t\r\n')) AS id FROM lifetime_profiles WHERE lastSeen < 20340 AND trim(dmpId, E' \t\r\n') != ''
), checked AS (
  SELECT 'visit_log' AS table_name, coalesce(lower(trim(dmpId, E' \t\r\n')) IN (FROM erased), false) AS gone FROM visit_log
  UNION ALL
  SELECT 'daily_profiles', coalesce(lower(trim(dmpId, E' \t\r\n')) IN (FROM erased), false) FROM daily_profiles
  UNION ALL
  SELECT 'lifetime_profiles', coalesce(lower(trim(dmpId, E' \t\r\n')) IN (FROM erased), false) FROM lifetime_profiles
  UNION ALL
  SELECT 'visit_lines', coalesce(list_has_any(list_transform(string_split(line, '"')[2:-2], lambda x: lower(trim(x, E' \t\r\n'))), (SELECT list(id) FROM erased)), false) FROM visit_lines
)
SELECT table_name, count(*) FILTER (gone) AS removed_rows, count(*) FILTER (NOT gone) AS kept_rows FROM checked GROUP BY table_name
"""
