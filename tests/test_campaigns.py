"""Campaign plans against a plain greedy choice, and return predictions against the days held out."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from audiencelake.functions.validation import valid_visits
from audiencelake.operators import campaigns as operators
from audiencelake.plans import campaigns
from audiencelake.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_plan_equals_a_plain_greedy_choice(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    reach = defaultdict(set)
    for r in valid_visits(read_table(spark, data_dir, "visit_log")).where("siteId IS NOT NULL AND utcDays BETWEEN 20440 AND 20469").select("dmpId", "siteId").collect():
        reach[r["siteId"]].add(r["dmpId"])
    expected, reached = [], set()
    for step in range(1, 21):
        site = min(reach, key=lambda s: (-len(reach[s] - reached), s))
        added = len(reach[site] - reached)
        if not added:
            break
        reached |= reach[site]
        expected.append((step, site, added, len(reached)))
    assert expected and [tuple(r) for r in campaigns.campaign_site_plan(spark, data_dir).orderBy("step").collect()] == expected


def test_plan_ends_when_all_users_are_reached(spark):
    visits = spark.createDataFrame([("a", 2), ("b", 1), ("b", 1), ("c", None)], "dmpId string, siteId int")
    assert [tuple(r) for r in operators.site_plan(visits, 5).collect()] == [(1, 1, 1, 1), (2, 2, 1, 2)]
    assert operators.site_plan(visits.limit(0), 5).count() == 0


def test_returning_users_get_higher_probabilities(spark, sf001):
    visits = valid_visits(read_table(spark, sf001, "visit_log"))
    later = {r["dmpId"] for r in visits.where("utcDays BETWEEN 20463 AND 20469").select("dmpId").distinct().collect()}
    rows = campaigns.return_prediction(spark, sf001).collect()
    assert len(rows) == visits.where("utcDays <= 20462").agg(F.count_distinct("dmpId")).first()[0]
    back, gone = ([r["return_probability"] for r in rows if (r["dmpId"] in later) == came] for came in (True, False))
    right = sum((b > g) + (b == g) / 2 for b in back for g in gone)
    assert right / len(back) / len(gone) >= 0.78
    assert abs(sum(back + gone) / len(rows) - len(back) / len(rows)) <= 0.1
    assert all(0 <= p <= 1 for p in back + gone)


def test_later_visits_do_not_change_a_prediction(spark):
    known = [("a", 10), ("a", 11), ("b", 5), ("c", -90)]
    predict = lambda rows: sorted(map(tuple, operators.return_probability(spark.createDataFrame(rows, "dmpId string, utcDays int"), 11).collect()))
    first = predict(known)
    assert [u for u, _ in first] == ["a", "b", "c"] and first == predict([*known, ("b", 12), ("new", 13)])
    assert all(0 <= p <= 1 for _, p in first) and predict([("a", 12)]) == []
