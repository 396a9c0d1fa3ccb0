"""Campaign planning: which sites reach the most users, and which users are likely to return."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelake.session import checkpointed

PLAN = "step int, siteId int, added_users long, reached_users long"


def site_plan(visits: DataFrame, n: int) -> DataFrame:
    """Choose up to ``n`` sites, each the one that reaches most users whom no earlier one reaches; ties go to the lowest id.

    Users with the same set of sites are counted together once. A step then
    reads these sets and shuffles one count per site, never the users.
    """
    sites = visits.where(F.col("siteId").isNotNull()).groupBy("dmpId").agg(F.sort_array(F.collect_set("siteId")).alias("sites"))
    left = checkpointed(sites.groupBy("sites").agg(F.count("*").alias("users")))
    steps, reached = [], 0
    while len(steps) < n:
        counts = left.select(F.explode("sites").alias("siteId"), "users").groupBy("siteId").agg(F.sum("users").alias("added"))
        best = counts.orderBy(F.desc("added"), "siteId").first()
        if best is None:
            break
        reached += best["added"]
        steps.append((len(steps) + 1, best["siteId"], best["added"], reached))
        left = left.where(~F.array_contains("sites", best["siteId"]))
    return visits.sparkSession.createDataFrame(steps, PLAN)


def return_probability(visits: DataFrame, last_day: int, window: int = 30, ahead: int = 7) -> DataFrame:
    """The chance that each user seen up to ``last_day`` visits again in the ``ahead`` days after it.

    Every user is taken to be active on any day with a chance of their own. These
    chances follow a beta distribution, which is fitted to the share of active
    days in the last ``window`` days, and each user's own days then sharpen it.
    """
    seen = visits.where(F.col("utcDays") <= last_day).select("dmpId", "utcDays").distinct()
    recent = F.col("utcDays") > last_day - window
    days = seen.where(recent).groupBy("utcDays").agg(F.count("*").alias("users"))
    # A day of which the log holds little, such as one before its start, counts as a part of a day.
    covered = days.agg(F.sum("users") / F.max("users")).first()[0] or 1.0
    users = checkpointed(seen.groupBy("dmpId").agg(F.least(F.count_if(recent), F.lit(covered)).alias("active")))
    mean, variance = users.agg(F.avg(F.col("active") / covered), F.var_pop(F.col("active") / covered)).first()
    active, idle = _beta(mean or 0.0, variance or 0.0, covered)
    quiet = [(idle + covered - F.col("active") + day) / (active + idle + covered + day) for day in range(ahead)]
    return users.select("dmpId", (1 - reduce(lambda a, b: a * b, quiet)).alias("return_probability"))


def _beta(mean: float, variance: float, days: float) -> tuple[float, float]:
    """Parameters of the beta distribution whose shares over ``days`` days have this mean and variance."""
    mean = min(max(mean, 0.001), 0.999)
    single = mean * (1 - mean)
    # How alike the days of one user are: 0 if all users are equally active, 1 if each is always or never active.
    alike = (variance * days / single - 1) / (days - 1) if days > 1 else 0.5
    total = 1 / min(max(alike, 0.001), 0.999) - 1
    return mean * total, (1 - mean) * total
