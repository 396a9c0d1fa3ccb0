"""Validation of visit records.

A visit is valid when ``dmpId``, ``country`` and ``utcDays`` are present and
every integer (gender, yob, siteId, each keyword id, utcDays) fits a signed
32-bit int. Keys are kept exactly as stored: nothing is trimmed or folded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencelake.schema import INT_MAX, INT_MIN

# Problem labels, in the order they are reported.
NULL_DMPID = "null_dmpId"
NULL_COUNTRY = "null_country"
NULL_UTCDAYS = "null_utcDays"
INT_OVERFLOW = "int_overflow"
BAD_GENDER = "bad_gender"
BAD_SITE = "bad_site"
MALFORMED = "malformed"

# Problems that make a record unusable for building profiles.
BLOCKING_PROBLEMS = (MALFORMED, NULL_DMPID, NULL_COUNTRY, NULL_UTCDAYS, INT_OVERFLOW)


def fits_int(c: Column) -> Column:
    """True when a non-null long fits a signed 32-bit int."""
    return c.between(F.lit(INT_MIN), F.lit(INT_MAX))


def _optional_fits(c: Column) -> Column:
    return c.isNull() | fits_int(c)


def keywords_fit(c: Column) -> Column:
    """Every non-null keyword id fits an int; a NULL or empty list passes.

    Written with ``array_min``/``array_max`` (which skip NULL elements) rather
    than a lambda, so it stays inside generated code.
    """
    return F.coalesce(fits_int(F.array_min(c)) & fits_int(F.array_max(c)), F.lit(True))


def integers_fit() -> Column:
    return (
        _optional_fits(F.col("gender"))
        & _optional_fits(F.col("yob"))
        & _optional_fits(F.col("siteId"))
        & _optional_fits(F.col("utcDays"))
        & keywords_fit(F.col("keywords"))
    )


def is_valid_visit() -> Column:
    """Predicate over a visit record with long-typed integers."""
    return (
        F.col("dmpId").isNotNull()
        & F.col("country").isNotNull()
        & F.col("utcDays").isNotNull()
        & integers_fit()
    )


def visit_problems(malformed: Column | None = None) -> Column:
    """Array of every problem label that applies to a visit record (may be empty)."""

    def when(cond: Column, label: str) -> Column:
        return F.when(cond, F.lit(label))

    parts = []
    if malformed is not None:
        parts.append(when(malformed, MALFORMED))
    parts += [
        when(F.col("dmpId").isNull(), NULL_DMPID),
        when(F.col("country").isNull(), NULL_COUNTRY),
        when(F.col("utcDays").isNull(), NULL_UTCDAYS),
        when(~integers_fit(), INT_OVERFLOW),
        when(
            F.col("gender").isNotNull() & ~F.col("gender").isin(1, 2),
            BAD_GENDER,
        ),
        when(F.col("siteId").isNotNull() & fits_int(F.col("siteId")) & (F.col("siteId") < 1), BAD_SITE),
    ]
    return F.filter(F.array(*parts), lambda p: p.isNotNull())


def conform(visits: DataFrame) -> DataFrame:
    """Narrow a validated visit record to int columns (call after filtering valid rows)."""
    return visits.select(
        F.col("dmpId"),
        F.col("country"),
        F.col("city"),
        F.col("gender").cast("int").alias("gender"),
        F.col("yob").cast("int").alias("yob"),
        F.transform(F.col("keywords"), lambda k: k.cast("int")).alias("keywords"),
        F.col("siteId").cast("int").alias("siteId"),
        F.col("utcDays").cast("int").alias("utcDays"),
        *[c for c in visits.columns if c not in _RECORD_FIELDS],
    )


_RECORD_FIELDS = {"dmpId", "country", "city", "gender", "yob", "keywords", "siteId", "utcDays"}


def valid_visits(visit_log: DataFrame) -> DataFrame:
    """Keep valid visit records and narrow them to ints; extra columns ride along."""
    return conform(visit_log.where(is_valid_visit()))


def in_day_range(from_day: int | None, to_day: int | None) -> Column:
    cond = F.lit(True)
    if from_day is not None:
        cond = cond & (F.col("utcDays") >= F.lit(from_day))
    if to_day is not None:
        cond = cond & (F.col("utcDays") <= F.lit(to_day))
    return cond
