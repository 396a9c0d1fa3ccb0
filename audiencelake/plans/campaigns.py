"""Campaign jobs over the visit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audiencelake.functions.validation import valid_visits
from audiencelake.operators import campaigns, forecasts, recommendations
from audiencelake.operators.analytics import in_range
from audiencelake.sources.tables import read_table


def campaign_site_plan(spark: SparkSession, data_dir: str, from_day: int = 20440, to_day: int = 20469, n: int = 20) -> DataFrame:
    """The sites to book, one after another, so that together they reach the most users."""
    return campaigns.site_plan(in_range(valid_visits(read_table(spark, data_dir, "visit_log")), from_day, to_day), n)


def return_prediction(spark: SparkSession, data_dir: str, last_day: int = 20462) -> DataFrame:
    """How likely each user is to return within a week, to reach those about to leave."""
    return campaigns.return_probability(valid_visits(read_table(spark, data_dir, "visit_log")), last_day)


def user_site_recommendations(spark: SparkSession, data_dir: str, last_day: int = 20462, n: int = 10) -> DataFrame:
    """Per user the ``n`` sites to show next, learned from all visits up to ``last_day``."""
    return recommendations.recommend_sites(in_range(valid_visits(read_table(spark, data_dir, "visit_log")), None, last_day), n)


def site_traffic_forecast(spark: SparkSession, data_dir: str, last_day: int = 20462) -> DataFrame:
    """The visits to expect on each site in the week after ``last_day``, to book campaigns against."""
    return forecasts.expected_site_visits(valid_visits(read_table(spark, data_dir, "visit_log")), last_day)
