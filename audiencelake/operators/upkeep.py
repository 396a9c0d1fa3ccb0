"""Keep lifetime profiles useful: forget what is long past, and settle on single values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencelake.schema import DIMENSIONS


def expire_interests(profiles: DataFrame, first_day: int) -> DataFrame:
    """Drop profiles last seen before ``first_day``, and map keys last seen before it.

    A key also goes when only one map of its pair holds it. Genders and birth
    years carry no days and stay. Repeated rows stay repeated.
    """
    columns = {}
    for d in DIMENSIONS:
        if not d.day_map:
            continue
        # Values are wrapped, so that a missing key differs from a NULL value.
        wrapped = [F.transform_values(c, lambda _, v: F.struct(v.alias("v"))) for c in (d.count_map, d.day_map)]
        both = F.map_entries(F.map_zip_with(*wrapped, lambda _, n, day: F.struct(n.alias("n"), day.alias("day"))))
        fresh = F.filter(both, lambda e: e["value"]["n"].isNotNull() & (e["value"]["day"]["v"] >= first_day))
        for name, part in ((d.count_map, "n"), (d.day_map, "day")):
            kept = F.map_from_arrays(fresh["key"], fresh["value"][part]["v"])
            columns[name] = F.when(F.size(fresh) > 0, kept) if d.optional else F.coalesce(kept, F.create_map().cast(profiles.schema[name].dataType))
    return profiles.where(F.col("lastSeen") >= first_day).withColumns(columns)


def _leader(counts: str) -> Column:
    """The key with the greatest count; NULL without keys, or when several share that count."""
    ranked = F.sort_array(F.transform(F.map_entries(counts), lambda e: F.struct(e["value"].alias("n"), e["key"].alias("key"))), asc=False)
    first, second = F.get(ranked, F.lit(0)), F.get(ranked, F.lit(1))
    return F.when(second.isNull() | (first["n"] > second["n"]), first["key"])


def main_attributes(profiles: DataFrame) -> DataFrame:
    """The country, city, gender and birth-year code that each profile has seen most often, each chosen on its own."""
    return profiles.select(
        "dmpId", _leader("countries").alias("country"), _leader("cities").alias("city"),
        _leader("genders").alias("gender"), _leader("yobs").alias("yob"),
    )
