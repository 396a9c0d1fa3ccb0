"""Column types of visits, profiles and stat tables, and the attribute table.

A visit carries six attribute kinds. Each kind becomes a count map on the
profile (key -> visits) and, for four of them, a day map (key -> last day seen).
The ``DIMENSIONS`` tuple drives building, merging and flattening so that the
six kinds are handled by one code path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

# Visit records as a JSON reader with inferred types yields them: integers are
# longs so that an out-of-range value survives the read and can be rejected.
VISIT_JSON_SCHEMA = T.StructType(
    [
        T.StructField("dmpId", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("gender", T.LongType()),
        T.StructField("yob", T.LongType()),
        T.StructField("keywords", T.ArrayType(T.LongType())),
        T.StructField("siteId", T.LongType()),
        T.StructField("utcDays", T.LongType()),
    ]
)

VISIT_FIELDS = [f.name for f in VISIT_JSON_SCHEMA.fields]

# Visits after validation: every integer narrowed to int.
VISIT_SCHEMA = T.StructType(
    [
        T.StructField("dmpId", T.StringType(), False),
        T.StructField("country", T.StringType(), False),
        T.StructField("city", T.StringType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("yob", T.IntegerType()),
        T.StructField("keywords", T.ArrayType(T.IntegerType())),
        T.StructField("siteId", T.IntegerType()),
        T.StructField("utcDays", T.IntegerType(), False),
    ]
)

_SMAP = T.MapType(T.StringType(), T.IntegerType())
_IMAP = T.MapType(T.IntegerType(), T.IntegerType())

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("dmpId", T.StringType()),
        T.StructField("countries", _SMAP),
        T.StructField("countrySeenTime", _SMAP),
        T.StructField("cities", _SMAP),
        T.StructField("citySeenTime", _SMAP),
        T.StructField("genders", _IMAP),
        T.StructField("yobs", _IMAP),
        T.StructField("keywords", _IMAP),
        T.StructField("keywordSeenTime", _IMAP),
        T.StructField("siteIds", _IMAP),
        T.StructField("siteSeenTime", _IMAP),
        T.StructField("pageViews", T.LongType()),
        T.StructField("firstSeen", T.IntegerType()),
        T.StructField("lastSeen", T.IntegerType()),
    ]
)

PROFILE_COLUMNS = [f.name for f in PROFILE_SCHEMA.fields]

DAILY_PROFILE_SCHEMA = T.StructType(
    PROFILE_SCHEMA.fields + [T.StructField("snapshotDay", T.IntegerType())]
)


@dataclass(frozen=True)
class Dimension:
    """One attribute kind of a visit and where it lives on a profile."""

    kind: str  # name used in long-form rows
    visit_column: str  # column of the visit record
    string_key: bool  # key is a string (else int)
    count_map: str  # profile column: key -> visits
    day_map: str | None  # profile column: key -> last day seen, if kept
    optional: bool  # NULL map when nothing seen (else empty map)
    stat_table: str  # published flat table
    stat_key: str  # key column name in the flat table

    @property
    def key_type(self) -> T.DataType:
        return T.StringType() if self.string_key else T.IntegerType()


DIMENSIONS: tuple[Dimension, ...] = (
    Dimension("country", "country", True, "countries", "countrySeenTime", False, "country_stat", "country"),
    Dimension("city", "city", True, "cities", "citySeenTime", True, "city_stat", "city"),
    Dimension("gender", "gender", False, "genders", None, True, "gender_stat", "gender"),
    Dimension("yob", "yob", False, "yobs", None, True, "yob_stat", "yob"),
    Dimension("keyword", "keywords", False, "keywords", "keywordSeenTime", False, "keyword_stat", "keyword"),
    Dimension("site", "siteId", False, "siteIds", "siteSeenTime", True, "site_stat", "siteId"),
)

DIMENSION_BY_KIND = {d.kind: d for d in DIMENSIONS}
DIMENSION_BY_TABLE = {d.stat_table: d for d in DIMENSIONS}

STAT_TABLES = ("country_stat", "city_stat", "keyword_stat", "site_stat", "snapshot_stat", "gender_stat", "yob_stat")


def map_columns() -> list[tuple[str, Dimension, bool]]:
    """Every profile map as (column, dimension, is_day_map), in schema order."""
    out: list[tuple[str, Dimension, bool]] = []
    for d in DIMENSIONS:
        out.append((d.count_map, d, False))
        if d.day_map:
            out.append((d.day_map, d, True))
    order = {name: i for i, name in enumerate(PROFILE_COLUMNS)}
    return sorted(out, key=lambda t: order[t[0]])
