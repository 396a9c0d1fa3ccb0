"""Lifetime profile jobs: full merges, incremental folds, repair.

Full merges reread every stored profile and rebuild the lifetime table. Folds
add daily profiles to an existing lifetime version without rereading history:
the new day's rows are merged among themselves (small), then combined with the
previous version by a single join on dmpId.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelake.operators.merge import (
    LATEST,
    SUM,
    combine_profiles,
    dedupe_latest_copy,
    join_profiles,
    merge_dealt,
    merge_history,
    tasks_to_merge,
    with_source,
)
from audiencelake.session import run_dir
from audiencelake.sources import profile_store as store
from audiencelake.sources.tables import read_daily, read_lifetime


def merge_job(spark: SparkSession, lifetime: DataFrame | None, daily: DataFrame | None, out_path: str, mode: str = SUM) -> DataFrame:
    """Merge all given profiles and write the lifetime table to ``out_path`` (replacing it)."""
    store.write_lifetime(merge_history(lifetime, daily, mode), out_path)
    return store.read_lifetime_at(spark, out_path)


def merge_profiles_sum(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Lifetime profiles from the stored lifetime base and daily history, adding counts."""
    out = out_path or run_dir(spark, "merge_profiles_sum")
    return merge_job(spark, read_lifetime(spark, data_dir), read_daily(spark, data_dir), out, SUM)


def merge_profiles_latest(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Lifetime profiles where a later profile's map values replace earlier ones."""
    out = out_path or run_dir(spark, "merge_profiles_latest")
    return merge_job(spark, read_lifetime(spark, data_dir), read_daily(spark, data_dir), out, LATEST)


def fold_day(spark: SparkSession, lifetime: DataFrame, daily: DataFrame, day: int, root: str, mode: str = SUM,
             lifetime_is_merged: bool = False) -> DataFrame:
    """Fold the daily profiles of ``day`` into ``lifetime`` and write version ``day`` under ``root``.

    Refuses a day already in the ledger. ``lifetime_is_merged`` says the input
    already holds one distinct row per user (a previous version), which allows
    the join-based combine; otherwise every input row is merged as a profile.
    """
    if store.is_folded(spark, root, day):
        raise ValueError(f"day {day} is already folded into {root}")
    day_rows = daily.where(F.col("snapshotDay") == F.lit(day))
    if lifetime_is_merged:
        new = combine_profiles(lifetime, merge_history(None, day_rows, mode), mode)
    else:
        new = merge_history(lifetime, day_rows, mode)
    path = store.version_path(root, day)
    store.write_lifetime(new, path)
    store.record_folded(spark, root, day)
    return store.read_lifetime_at(spark, path)


def fold_day_into_lifetime(spark: SparkSession, data_dir: str, day: int = 20439, root: str | None = None) -> DataFrame:
    """Add one day's daily profiles to the lifetime table, adding counts."""
    root = root or run_dir(spark, "fold_day_into_lifetime")
    return fold_day(spark, read_lifetime(spark, data_dir), read_daily(spark, data_dir), day, root, SUM)


def fold_days(spark: SparkSession, lifetime: DataFrame, daily: DataFrame, root: str, mode: str = SUM) -> DataFrame:
    """Fold every day of ``daily`` into ``lifetime`` in increasing order, one version per day.

    First, in one job each, the lifetime rows are merged into the start state
    (version ``-1``) and every user's rows of each day still to fold are merged
    among themselves. Each day is then one join of the previous version with
    that day's rows, written as a new version and marked in the ledger. Both lie in
    equal buckets of users, so that no day shuffles the state. A rerun
    folds only the days that are not marked. A day that arrives after a later one
    is added all the same in ``sum`` mode; in ``latest`` mode it would have to go
    below values that are already merged, so it raises an error.
    Every version is read back from storage, so the lineage stays short.
    """
    done = store.folded_days(spark, root)
    rows = with_source(None, daily)
    days = sorted({r[0] for r in daily.select("snapshotDay").distinct().collect()} - set(done))
    if mode == LATEST and done and days and days[0] < max(done):
        raise ValueError(f"day {days[0]} comes after day {max(done)} was folded into {root}; merge the history anew")
    if not done:
        store.write_lifetime(merge_history(lifetime, None, mode), store.version_path(root, -1))
        store.record_folded(spark, root, -1)
    state_path = store.last_folded(spark, root)[1]
    if not days:
        return store.read_lifetime_at(spark, state_path)
    rows = rows.where(F.col("snapshotDay").isin(days))
    buckets = tasks_to_merge(rows)
    merged = merge_dealt(rows.repartition(buckets, "dmpId"), mode, keys=("dmpId", "snapshotDay"))
    tables = [store.write_in_buckets(merged, run_dir(spark, "days-to-fold"), buckets, "snapshotDay")]
    state = store.read_lifetime_at(spark, state_path)
    for day in days:
        # A day is far smaller than the state, so each task keeps the day's users in memory.
        update = spark.table(tables[0]).where(F.col("snapshotDay") == F.lit(day)).hint("shuffle_hash")
        state_path = store.version_path(root, day)
        tables.append(store.write_in_buckets(join_profiles(state, update, mode), state_path, buckets))
        store.record_folded(spark, root, day)
        state = spark.table(tables[-1])
    for table in tables:
        spark.sql(f"DROP TABLE {table}")
    return store.read_lifetime_at(spark, state_path)


def fold_days_sum(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Fold the daily history into the lifetime base day by day, adding counts."""
    root = root or run_dir(spark, "fold_days_sum")
    return fold_days(spark, read_lifetime(spark, data_dir), read_daily(spark, data_dir), root, SUM)


def fold_days_latest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Fold the daily history day by day where each later day's map values replace earlier ones."""
    root = root or run_dir(spark, "fold_days_latest")
    return fold_days(spark, read_lifetime(spark, data_dir), read_daily(spark, data_dir), root, LATEST)


def dedupe_lifetime_profiles(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Repair the lifetime table: one row per user, the most recent copy."""
    out = out_path or run_dir(spark, "dedupe_lifetime_profiles")
    store.write_lifetime(dedupe_latest_copy(read_lifetime(spark, data_dir)), out)
    return store.read_lifetime_at(spark, out)
