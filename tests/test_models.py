"""Held-out quality of the inference jobs and properties of the audience-extension jobs."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from audiencelake.functions.validation import valid_visits
from audiencelake.operators import models as M
from audiencelake.operators import queries as Q
from audiencelake.operators.stats import ProfileStats
from audiencelake.plans import models as PM
from audiencelake.sources.tables import read_lifetime, read_table, read_visit_log
from oracle import assert_same


def test_gender_cross_fitted_accuracy(spark, sf001):
    v = valid_visits(read_visit_log(spark, sf001))
    g = M.gender_inference(v)
    per_user = v.groupBy("dmpId").count()
    r = (
        g.join(per_user, "dmpId")
        .where(F.col("known_gender").isNotNull() & (F.col("count") >= 20))
        .agg(F.avg((F.col("predicted_gender") == F.col("known_gender")).cast("double")).alias("acc"), F.count(F.lit(1)).alias("n"))
        .first()
    )
    assert r["n"] > 50 and r["acc"] >= 0.8
    assert g.count() == v.select("dmpId").distinct().count()
    assert g.where(~F.col("predicted_gender").isin(1, 2)).count() == 0


def test_majority_gender_ties_are_null(spark):
    rows = [("a", 1), ("a", 2), ("b", 2), ("b", 2), ("b", 1), ("c", None)]
    v = spark.createDataFrame(rows, "dmpId string, gender int")
    known = {r["dmpId"]: r["known_gender"] for r in M.majority_gender(v).collect()}
    assert known == {"a": None, "b": 2, "c": None}


def test_known_bands_are_counted_in_one_pass(spark):
    """Made-up birth-year codes: user b is tied, user c has none."""
    visits = spark.createDataFrame([("a", 5), ("a", 30), ("a", 25), ("b", 5), ("b", 30), ("c", 1990)], "dmpId string, yob int")
    known = M.majority(visits, M.yob_band(F.col("yob")), list(range(10)))
    plan = known._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert dict(known.collect()) == {"a": 1, "b": None, "c": None}


def test_features_lie_in_one_row_per_user(spark):
    """Made-up visits; user b has neither sites nor keywords."""
    visits = spark.createDataFrame([("a", 7, [1, 1, 2]), ("a", 7, None), ("b", None, None)], "dmpId string, siteId int, keywords array<int>")
    got = {r["dmpId"]: sorted(map(tuple, r["features"])) for r in M.user_features(visits).collect()}
    assert got == {"a": [(M.SITE, 7, 2), (M.KEYWORD, 1, 1), (M.KEYWORD, 2, 1)], "b": []}


def test_yob_bands(spark):
    df = spark.createDataFrame([(1,), (20,), (21,), (199,), (1990,), (None,)], "yob int")
    got = [r[0] for r in df.select(M.band_label(M.yob_band(F.col("yob")))).collect()]
    assert got == ["1-20", "1-20", "21-40", "181-199", None, None]


def test_clusters_cover_every_user_once(spark, odd):
    c = PM.interest_clusters(spark, odd, k=3)
    users = read_lifetime(spark, odd).select("dmpId").distinct().count()
    assert c.count() == users == c.select("dmpId").distinct().count()


def test_lookalike_excludes_seed_and_ranks(spark, sf001):
    """Every request with members has its own lookalikes; scores equal a plain computation."""
    profiles = read_lifetime(spark, sf001)
    seeds, held = defaultdict(set), defaultdict(set)
    for request, user in Q.segment_members_batch(ProfileStats(profiles), read_table(spark, sf001, "segment_requests")).collect():
        seeds[request].add(user)
    for r in profiles.select("dmpId", "siteIds", "keywords").collect():
        held[r["dmpId"]] |= {("s", k) for k in r["siteIds"] or {}} | {("k", k) for k in r["keywords"] or {}}
    rows = defaultdict(list)
    for r in PM.lookalike_audience(spark, sf001, n=20).orderBy("request_id", "rank").collect():
        rows[r["request_id"]].append(r)
    assert rows.keys() == seeds.keys()
    for request, users in list(seeds.items())[::20]:
        share = Counter(t for u in users for t in held[u])
        plain = sorted((sum(share[t] for t in tokens) / len(users) / len(tokens) ** 0.5 for u, tokens in held.items() if tokens and u not in users), reverse=True)[:20]
        assert [r["rank"] for r in rows[request]] == list(range(1, 21)) and not users & {r["dmpId"] for r in rows[request]}
        assert [r["score"] for r in rows[request]] == pytest.approx(plain, rel=1e-5)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_segment_changes_and_insights_equal_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(PM.segment_changes(spark, data_dir), data_dir, PM.SEGMENT_CHANGES_SQL)
    assert_same(PM.segment_insights(spark, data_dir), data_dir, PM.SEGMENT_INSIGHTS_SQL)


def test_yob_is_predicted_only_where_it_beats_the_majority_band(spark, sf001):
    y = M.yob_inference(valid_visits(read_visit_log(spark, sf001)))
    known = y.where(F.col("known_band").isNotNull())
    acc = known.agg(F.avg((F.col("predicted_band") == F.col("known_band")).cast("double"))).first()[0]
    majority = known.groupBy("known_band").count().agg(F.max("count")).first()[0] / known.count()
    assert acc > majority if acc is not None else y.where("predicted_band IS NOT NULL").count() == 0
    assert y.count() == valid_visits(read_visit_log(spark, sf001)).select("dmpId").distinct().count()


def test_yob_follows_sites_that_tell_it(spark):
    """Made-up users whose site gives their birth-year band away, every fifth without a stated one."""
    rows = [(f"u{i}", i % 3 + 1, [], None if i % 5 == 0 else 20 * (i % 3) + 5) for i in range(300)]
    visits = spark.createDataFrame(rows, "dmpId string, siteId int, keywords array<int>, yob int")
    got = {r["dmpId"]: r["predicted_band"] for r in M.yob_inference(visits).collect()}
    assert got == {f"u{i}": ("1-20", "21-40", "41-60")[i % 3] for i in range(300)}


def test_lookalike_never_returns_seed_users(spark, sf001):
    from audiencelake.operators import audiences as Au

    profiles = read_lifetime(spark, sf001)
    seed = profiles.select("dmpId").distinct().orderBy("dmpId").limit(30)
    got = {r["dmpId"] for r in Au.lookalike(profiles, seed, n=50).collect()}
    assert got and not got & {r["dmpId"] for r in seed.collect()}


def test_a_token_of_a_single_user_still_counts_for_clusters(spark):
    """Made-up users who share no site: each must still have features of its own."""
    from audiencelake.operators.audiences import interest_clusters

    users = spark.createDataFrame([(f"u{i}", {i: 1}, {}) for i in range(4)], "dmpId string, siteIds map<int,int>, keywords map<int,int>")
    assert len({r["cluster"] for r in interest_clusters(users, k=4).collect()}) == 4
