"""Audience sizes for outside partners that reveal no single user.

One user changes an exact size by one at most. Each answer is off by a random whole
number that hides such a change (the geometric mechanism): for a price ``e``, an
error of x is exp(-e |x|) times as likely as none. Prices add up, so a budget limits
how many questions are answered. Asking again costs nothing and gives the old answer,
as averaging fresh answers would bring the exact size back.
"""

from __future__ import annotations

import math
from random import SystemRandom

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelake.operators.queries import segment_size_batch

QUESTION = ["country", "gender", "siteId", "min_day"]
RECORD = "country string, gender int, siteId int, min_day int, users long, price double"


def noise(price: float, random: SystemRandom | None = None) -> int:
    """A whole number x with probability in proportion to exp(-price |x|), from the system's secure random source."""
    random = random or SystemRandom()
    # 1 - random() is never 0.
    one, other = (math.floor(math.log(1 - random.random()) / -price) for _ in range(2))
    return one - other


def questions(requests: DataFrame) -> DataFrame:
    """The question that each request asks; requests that differ only in how they state the first day ask the same."""
    return requests.select("request_id", "country", F.col("gender").cast("int").alias("gender"), F.col("siteId").cast("int").alias("siteId"), (F.col("as_of_day") - F.col("lookback_days")).cast("int").alias("min_day"))


def answer_new(stats, requests: DataFrame, record: DataFrame, budget: float, price: float) -> list[tuple]:
    """Rows for the record: answers to the new questions that the budget still covers, in order of request id.

    Their number is bounded by ``budget / price``, so they fit on the driver.
    """
    spent = record.agg(F.sum("price")).first()[0] or 0.0
    affordable = max(math.floor((budget - spent) / price + 1e-6), 0)
    new = questions(requests).join(record, QUESTION, "left_anti").groupBy(*QUESTION).agg(F.min("request_id").alias("request_id"))
    taken = {r["request_id"]: r for r in new.orderBy("request_id").limit(affordable).collect()}
    if not taken:
        return []
    ids = requests.sparkSession.createDataFrame([(k,) for k in taken], "request_id long")
    sizes = segment_size_batch(stats, requests.join(F.broadcast(ids), "request_id", "left_semi")).collect()
    return [(*[taken[r["request_id"]][c] for c in QUESTION], r["users"] + noise(price), price) for r in sizes]


def answers(requests: DataFrame, record: DataFrame) -> DataFrame:
    """(request_id, status, users) of every request: 'answered' if its question is on record, else 'refused'."""
    known = questions(requests).join(record, QUESTION, "left")
    return known.select("request_id", F.when(F.col("price").isNull(), "refused").otherwise("answered").alias("status"), "users")
