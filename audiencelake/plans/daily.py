"""Daily build jobs: visit logs -> validated visits -> daily profiles in the history.

A build reads one log day's directory with a fixed schema, splits the records
into valid visits and a quarantine (each rejected record with its problems),
aggregates one profile per user and writes the day's partition of the history,
replacing that partition on a rerun.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelake.functions.validation import BLOCKING_PROBLEMS, conform, is_valid_visit, visit_problems
from audiencelake.operators.profiles import build_daily_profiles, build_profiles_per_day
from audiencelake.schema import VISIT_FIELDS
from audiencelake.session import run_dir
from audiencelake.sources import json_logs
from audiencelake.sources.profile_store import clear_day, read_history, write_history
from audiencelake.sources.tables import read_table, read_visit_log


def split_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid visits narrowed to ints, quarantined records with a ``problems`` array).

    A record is quarantined when it is malformed, lacks dmpId, country or
    utcDays, or has an integer outside the 32-bit range. Other problems (odd
    gender or site values) are reported elsewhere but do not block a build.
    """
    has_corrupt = json_logs.CORRUPT in records.columns
    malformed = F.col(json_logs.CORRUPT).isNotNull() if has_corrupt else None
    ok = is_valid_visit() if malformed is None else (is_valid_visit() & ~malformed)
    valid = conform(records.where(ok).drop(json_logs.CORRUPT) if has_corrupt else records.where(ok))
    bad = records.where(~ok)
    quarantine = bad.withColumn("problems", F.filter(visit_problems(malformed), lambda p: p.isin(*BLOCKING_PROBLEMS)))
    return valid, quarantine


@dataclass
class BuildResult:
    profiles: DataFrame
    profile_count: int
    quarantine_path: str


def build_day_job(spark: SparkSession, log_root: str, day: int, history_path: str, quarantine_path: str) -> BuildResult:
    """Build log day ``day`` from its JSON directory into the history.

    The day's directory is scanned for the quarantine and for the profiles;
    the profile count is taken from the written partition.
    """
    records = json_logs.read_log_day(spark, log_root, day)
    valid, quarantine = split_records(records)
    quarantine.write.mode("overwrite").parquet(f"{quarantine_path.rstrip('/')}/log_day={day}")
    profiles = build_daily_profiles(valid.select(*VISIT_FIELDS), day)
    write_history(profiles, history_path)
    if valid.isEmpty():
        clear_day(spark, history_path, day)
    written = read_history(spark, history_path).where(F.col("snapshotDay") == F.lit(day))
    return BuildResult(written, written.count(), quarantine_path)


def rebuild_days_job(spark: SparkSession, records: DataFrame, history_path: str, days: list[int] | None = None) -> DataFrame:
    """Rebuild the profiles of every log day present in ``records`` in one job.

    Only the partitions of those days are replaced in the history. The days
    rebuilt (``days``, or the distinct log days of ``records``) select the
    partitions read back, so the read is pruned to them.
    """
    if days is None:
        days = [r[0] for r in records.select("log_day").distinct().collect()]
    valid, _ = split_records(records)
    profiles = build_profiles_per_day(valid.select(*VISIT_FIELDS, "log_day"))
    write_history(profiles, history_path, by_day=True)
    for day in {int(d) for d in days} - {r[0] for r in valid.select("log_day").distinct().collect()}:
        clear_day(spark, history_path, day)
    return read_history(spark, history_path).where(F.col("snapshotDay").isin([int(d) for d in days]))


def rebuild_log_days(spark: SparkSession, data_dir: str, history_path: str | None = None) -> DataFrame:
    """Daily profiles of every log day of the visit log, one row per user and day."""
    out = history_path or run_dir(spark, "rebuild_log_days")
    # The day list needs only the log_day column of the stored table.
    days = [r[0] for r in read_table(spark, data_dir, "visit_log").select("log_day").distinct().collect()]
    return rebuild_days_job(spark, read_visit_log(spark, data_dir), out, days)


def write_visit_logs(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the visit log as JSON-lines directories per log day and read it back."""
    out = root or run_dir(spark, "write_visit_logs")
    json_logs.write_visit_logs(read_visit_log(spark, data_dir), out)
    back = json_logs.read_visit_logs(spark, out)
    return back.select("log_day", *VISIT_FIELDS)


# Reference SQL (DuckDB dialect): what the JSON logs read back as.
WRITE_VISIT_LOGS_SQL = """
SELECT log_day, dmpId, country, city, gender, yob, keywords, siteId, utcDays FROM visit_log
"""
