"""Flatten profiles into the seven stat tables.

Paired tables (country, city, keyword, site) have one row per profile row and
key present in both the count map and the day map. The day is found with a map
lookup on the same row, so the flattening is a per-row ``explode`` with no join
and no shuffle. Gender and birth-year tables explode the count map alone;
``snapshot_stat`` copies the activity columns.

``ProfileStats`` serves stat rows straight from profiles. When a query needs the
rows of one key only (one site, one country), it looks the key up in each
row's map instead of exploding every map, so the scan reads two map columns and
emits at most one row per profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelake.schema import DIMENSION_BY_TABLE, STAT_TABLES


def paired_stat(profiles: DataFrame, table: str) -> DataFrame:
    d = DIMENSION_BY_TABLE[table]
    k = d.stat_key
    return (
        profiles.select("dmpId", F.explode(d.count_map).alias(k, "seen"), F.col(d.day_map).alias("_days"))
        .where(F.map_contains_key("_days", F.col(k)))
        .select("dmpId", k, F.col("seen").cast("int").alias("seen"), F.element_at("_days", F.col(k)).cast("int").alias("seenTime"))
    )


def count_stat(profiles: DataFrame, table: str) -> DataFrame:
    d = DIMENSION_BY_TABLE[table]
    return profiles.select("dmpId", F.explode(d.count_map).alias(d.stat_key, "seen")).select(
        "dmpId", d.stat_key, F.col("seen").cast("int").alias("seen")
    )


def snapshot_stat(profiles: DataFrame) -> DataFrame:
    return profiles.select("dmpId", F.col("pageViews").cast("long"), F.col("firstSeen").cast("int"), F.col("lastSeen").cast("int"))


def stat_table(profiles: DataFrame, table: str) -> DataFrame:
    """One of the seven flat tables derived from profile rows, each row on its own."""
    if table == "snapshot_stat":
        return snapshot_stat(profiles)
    d = DIMENSION_BY_TABLE[table]
    return paired_stat(profiles, table) if d.day_map else count_stat(profiles, table)


def stat_tables(profiles: DataFrame) -> dict[str, DataFrame]:
    return {t: stat_table(profiles, t) for t in STAT_TABLES}


class ProfileStats:
    """Stat rows computed from profile rows on demand."""

    def __init__(self, profiles: DataFrame):
        self.profiles = profiles

    def table(self, name: str) -> DataFrame:
        return stat_table(self.profiles, name)

    def rows(self, name: str, key) -> DataFrame:
        """Rows of ``name`` whose key equals ``key``, found by map lookup."""
        d = DIMENSION_BY_TABLE[name]
        k = F.lit(key).cast(d.key_type)
        counts = F.col(d.count_map)
        if d.day_map:
            days = F.col(d.day_map)
            return self.profiles.where(F.map_contains_key(counts, k) & F.map_contains_key(days, k)).select(
                "dmpId",
                k.alias(d.stat_key),
                F.element_at(counts, k).cast("int").alias("seen"),
                F.element_at(days, k).cast("int").alias("seenTime"),
            )
        return self.profiles.where(F.map_contains_key(counts, k)).select(
            "dmpId", k.alias(d.stat_key), F.element_at(counts, k).cast("int").alias("seen")
        )

    def users(self) -> DataFrame:
        return self.profiles.select("dmpId")


class TableStats:
    """Stat rows from already materialized tables (for example read over JDBC)."""

    def __init__(self, tables: dict[str, DataFrame]):
        self.tables = tables

    def table(self, name: str) -> DataFrame:
        return self.tables[name]

    def rows(self, name: str, key) -> DataFrame:
        d = DIMENSION_BY_TABLE[name]
        return self.tables[name].where(F.col(d.stat_key) == F.lit(key).cast(d.key_type))

    def users(self) -> DataFrame:
        return self.tables["snapshot_stat"].select("dmpId")
