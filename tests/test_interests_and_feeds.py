"""Fading interests, feed volumes, private sizes and linked ids."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from audiencelake.operators import privacy
from audiencelake.operators.feeds import feed_volumes
from audiencelake.operators.linkage import link_ids
from audiencelake.plans.audience import private_audience_sizes, segment_size_batch
from audiencelake.plans.monitoring import FEED_ALARMS_SQL, feed_alarms
from audiencelake.sources.tables import read_table


def test_planted_gaps_and_surges(spark):
    log = spark.range(28).withColumn("day", (F.col("id") + 100).cast("int")).select(
        F.lit("a").alias("log_file"), F.col("day").alias("log_day"), F.explode(F.sequence(F.lit(1), F.when(F.col("day") == 105, 4).when(F.col("day") == 110, 21).otherwise(10))))
    found = {r["day"]: r["status"] for r in feed_volumes(log, 100, 127).collect() if r["status"] != "normal"}
    assert found == {105: "gap", 110: "surge"}


def test_private_sizes_keep_their_budget_and_answers(spark, sf0001, scratch):
    first, second, third = (os.path.join(scratch, n) for n in "abc")
    requests = read_table(spark, sf0001, "segment_requests")
    asked = {r["request_id"]: tuple(r)[1:] for r in privacy.questions(requests).orderBy("request_id").collect()}
    got = {r["request_id"]: r for r in private_audience_sizes(spark, sf0001, out_path=first).collect()}
    covered = set(list(dict.fromkeys(asked.values()))[:100])
    assert {k for k, r in got.items() if r["status"] == "answered"} == {k for k, q in asked.items() if q in covered}
    assert all((r["users"] is None) == (r["status"] == "refused") for r in got.values())
    assert all(len({got[k]["users"] for k, q in asked.items() if q == question}) == 1 for question in covered)
    exact = {r["request_id"]: r["users"] for r in segment_size_batch(spark, sf0001).collect()}
    off = {asked[k]: r["users"] - exact[k] for k, r in got.items() if r["users"] is not None}
    assert 5 < sum(map(abs, off.values())) / len(off) < 17 and max(map(abs, off.values())) <= 250
    assert {r["request_id"]: r for r in private_audience_sizes(spark, sf0001, record=first, out_path=second).collect()} == got
    more = private_audience_sizes(spark, sf0001, budget=11, record=second, out_path=third)
    assert spark.read.parquet(third).count() == 110 and all(got[r["request_id"]] == r for r in more.collect() if got[r["request_id"]]["users"] is not None)


def test_noise_has_the_stated_scale():
    drawn = Counter(privacy.noise(0.5) for _ in range(40_000))
    for x in range(1, 5):
        assert drawn[x] / drawn[0] == pytest.approx(2.718281828 ** (-0.5 * x), rel=0.15)
        assert drawn[-x] / drawn[x] == pytest.approx(1, rel=0.2)


def test_linked_ids(spark):
    # Made-up ids: each person's are garbled by one lost character or two swapped ones.
    people = [["dmp0123456789abcdef", "dmp012345678abcdef", "dmp0123546789abcdef", " DMP0123456789ABCDEF"], ["dmpffffeeee00001111", "dmpffffeee00001111"], ["short1", "Short1 "], ["short2"], [""]]
    rows = [(i,) for ids in people for k, i in enumerate(ids) for _ in range(9 if k == 0 else 1)] + [(None,)]
    found = {r["dmpId"]: r["person_id"] for r in link_ids(spark.createDataFrame(rows, "dmpId string")).collect()}
    assert found == {i: ids[0] for ids in people for i in ids}


def test_linked_ids_are_not_broadcast(spark):
    """However small a join's side is, it grows with the users; Spark's driver would have to hold it."""
    linked = link_ids(spark.createDataFrame([("user-0123456789",), ("user-012345678",)], "dmpId string"))
    assert linked.count() == 2
    plan = linked._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
