"""Approximate answers and synthetic load data, as ``(spark, data_dir)`` jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audiencelake.operators import sketches as S
from audiencelake.operators.synthetic import generate_visits as generate
from audiencelake.plans.reports import FROM_DAY, TO_DAY, _ranged, _valid
from audiencelake.sources.tables import read_lifetime, read_table


def approx_site_reach(spark: SparkSession, data_dir: str, from_day: int = FROM_DAY, to_day: int = TO_DAY) -> DataFrame:
    """Estimated distinct users per site within a day range."""
    return S.approx_site_reach(_ranged(spark, data_dir, from_day, to_day))


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter keywords (at least 1% of keyword occurrences) from one bounded-memory pass."""
    return S.approx_top_keywords(_valid(spark, data_dir))


def approx_pageviews_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of page views per user over the whole log."""
    return S.approx_pageviews_quantiles(_valid(spark, data_dir))


def approx_segment_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated segment size of every stored request from one sketch per segment."""
    return S.approx_segment_size(read_lifetime(spark, data_dir), read_table(spark, data_dir, "segment_requests"))


def generate_visits(spark: SparkSession, data_dir: str, users: int = 100_000, day: int = 20470, seed: int = 42) -> DataFrame:
    """A synthetic day of visits for load tests, with cities from the geo lookup."""
    return generate(spark, read_table(spark, data_dir, "geo_cities"), users, day, seed)
