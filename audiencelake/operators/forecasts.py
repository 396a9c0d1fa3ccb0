"""Forecast the traffic of sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelake.session import checkpointed

#: Days whose visits tell the share of each site.
HISTORY_DAYS = 28


def expected_site_visits(visits: DataFrame, last_day: int, days: int = 7, history_days: int = HISTORY_DAYS) -> DataFrame:
    """(siteId, expected_visits) over the ``days`` after ``last_day``, for every site visited until then.

    All sites together are expected to have as many visits as in the ``days`` up
    to ``last_day``. A site's share comes from a longer history, which varies less
    than its last week. Part of the coming visits will go to sites never seen so
    far: about as many as there are sites with a single visit (Good and Turing).
    Every site gives up an equal part of a visit for them, so that a site seen
    once hardly counts and a busy site loses next to nothing. Sites without a visit in the
    history have 0. Visits after ``last_day`` and those without a site are not used.
    """
    known = visits.where(F.col("siteId").isNotNull() & (F.col("utcDays") <= last_day))
    in_history, in_last = (F.col("utcDays").cast("long") > last_day - d for d in (history_days, days))
    sites = checkpointed(known.groupBy("siteId").agg(F.count_if(in_history).alias("n"), F.count_if(in_last).alias("recent")))
    total = sites.agg(F.sum("n").alias("visits"), F.sum("recent").alias("recent"), F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") > 0).alias("sites")).first()
    if not total["visits"]:
        return sites.select("siteId", F.lit(0.0).alias("expected_visits"))
    own = F.greatest(F.col("n") - F.lit(total["once"] / total["sites"]), F.lit(0.0))
    return sites.select("siteId", (own * F.lit(total["recent"] / total["visits"])).alias("expected_visits"))
