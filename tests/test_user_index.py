"""Audience sizes for free combinations against sets of users."""

import random

import pytest
from pyspark.sql import functions as F

from audiencelake.operators import user_index
from audiencelake.operators.user_index import build_index, count_users, has
from audiencelake.plans.audience import AUDIENCE_COMBINATIONS_SQL, audience_combinations
from audiencelake.schema import DIMENSIONS
from audiencelake.sources.tables import read_lifetime
from oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_combinations_equal_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(audience_combinations(spark, data_dir), data_dir, AUDIENCE_COMBINATIONS_SQL)


def test_random_nestings_equal_sets(spark, sf0001, monkeypatch):
    """Over all six attribute kinds, with small groups of users and few questions at a time."""
    monkeypatch.setattr(user_index, "QUESTIONS", 30)
    profiles = read_lifetime(spark, sf0001)
    held = {}
    for r in profiles.collect():
        for d in DIMENSIONS:
            for key in r[d.count_map] or {}:
                if d.day_map is None or key in (r[d.day_map] or {}):
                    held.setdefault((d.kind, str(key)), set()).add(r["dmpId"])
    everyone = {r["dmpId"] for r in profiles.select("dmpId").collect()}
    rng = random.Random(6)
    attributes = [*rng.sample(sorted(held), 30), *sorted(held, key=lambda a: -len(held[a]))[:30], ("site", "-99")]

    def nested(depth):
        if depth == 0:
            a = rng.choice(attributes)
            return has(*a), held.get(a, set())
        (q, users), (r, others) = nested(depth - 1), nested(rng.randrange(depth))
        return rng.choice([(q & r, users & others), (q | r, users | others), (~q, everyone - users)])

    asked = {f"question {k}": nested(k % 5) for k in range(100)}
    index = build_index(profiles, group=7)
    got = {r["question"]: r["users"] for r in count_users(index, {k: q for k, (q, _) in asked.items()}).collect()}
    assert got == {k: len(users) for k, (_, users) in asked.items()}


def test_groups_larger_than_a_bitmap(spark):
    none = F.lit(None)
    profiles = spark.range(70_000).select(
        F.concat(F.lit("u"), "id").alias("dmpId"), *[none.cast("map<string,int>").alias(c) for c in ("countries", "countrySeenTime", "cities", "citySeenTime")],
        F.create_map((F.col("id") % 2 + 1).cast("int"), F.lit(1)).alias("genders"), *[none.cast("map<int,int>").alias(c) for c in ("yobs", "keywords", "keywordSeenTime", "siteIds", "siteSeenTime")])
    questions = {"women": has("gender", 1), "others": ~has("gender", 1), "nobody": has("gender", 1) & has("gender", 2)}
    assert {r["question"]: r["users"] for r in count_users(build_index(profiles, group=10**6), questions).collect()} == {"women": 35_000, "others": 35_000, "nobody": 0}


def test_unknown_kinds_are_refused():
    with pytest.raises(ValueError):
        has("planet", 1)
