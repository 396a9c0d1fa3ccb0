"""Generator laws and sketch accuracy against exact answers."""

from pyspark.sql import functions as F

from audiencelake.functions.validation import valid_visits
from audiencelake.operators import analytics as A
from audiencelake.operators import queries as Q
from audiencelake.operators import sketches as S
from audiencelake.operators.stats import ProfileStats
from audiencelake.operators.synthetic import generate_visits
from audiencelake.sources.tables import read_lifetime, read_table, read_visit_log


def test_generator_is_partitioning_independent(spark, sf0001):
    geo = read_table(spark, sf0001, "geo_cities")
    a = generate_visits(spark, geo, 300, 20470, 7, partitions=1)
    b = generate_visits(spark, geo, 300, 20470, 7, partitions=5)
    key = ["dmpId", "country", "city", "gender", "yob", "keywords", "siteId", "utcDays"]
    assert sorted(map(tuple, a.select(*key).collect()), key=repr) == sorted(map(tuple, b.select(*key).collect()), key=repr)
    per_user = a.groupBy("dmpId").count().collect()
    assert len(per_user) == 300
    for r in per_user:
        n = int(r["dmpId"][3:])
        extra = 10 if (n + 20470) % 2 else 0
        assert 1 + extra <= r["count"] <= 5 + extra
    bad = a.where(
        ~F.coalesce(F.col("gender").isin(1, 2), F.lit(True))
        | ~F.coalesce(F.col("yob").between(1, 199), F.lit(True))
        | ~F.coalesce(F.col("siteId").between(1, 24999), F.lit(True))
        | ~F.coalesce(F.forall("keywords", lambda k: k.between(1, 1000)), F.lit(True))
        | (F.size("keywords") == 0)
    )
    assert bad.count() == 0


def test_site_reach_estimates_within_bounds(spark, sf001):
    v = valid_visits(read_visit_log(spark, sf001))
    exact = {r["siteId"]: r["users"] for r in A.site_reach(v).collect()}
    est = {r["siteId"]: r["users_estimate"] for r in S.approx_site_reach(v).collect()}
    assert exact.keys() == est.keys()
    for s, n in exact.items():
        assert abs(est[s] - n) <= max(0.05 * n, 5 if n < 100 else 0)


def test_top_keywords_heavy_hitters(spark, sf001):
    v = valid_visits(read_visit_log(spark, sf001))
    exact = {r["keyword"]: r["visits"] for r in A.keyword_reach(v).collect()}
    n = sum(exact.values())
    got = {r["keyword"]: r["visits_estimate"] for r in S.approx_top_keywords(v).collect()}
    assert len(got) <= 100
    for k, c in exact.items():
        if c >= n / 100:
            assert k in got
        if c < n / 200:
            assert k not in got
    for k, e in got.items():
        assert abs(e - exact[k]) <= n / 1000
    assert S.approx_top_keywords(v.limit(0)).count() == 0


def test_top_keywords_beyond_what_the_sketch_holds(spark):
    """Far more keywords than the sketch counts at a time, of which three are frequent."""
    ids = spark.range(300_000).select(F.array(F.col("id").cast("int") + 10, F.when(F.col("id") % 20 < 3, (F.col("id") % 20).cast("int"))).alias("keywords"), F.col("id").cast("string").alias("dmpId"))
    visits = ids.withColumn("keywords", F.array_compact("keywords"))
    got = {r["keyword"]: r["visits_estimate"] for r in S.approx_top_keywords(visits).collect()}
    assert set(got) == {0, 1, 2} and all(abs(e - 15_000) <= 345 for e in got.values())


def test_quantiles_rank_error(spark, sf001):
    v = valid_visits(read_visit_log(spark, sf001))
    counts = sorted(r["count"] for r in v.groupBy("dmpId").count().collect())
    users = len(counts)
    for r in S.approx_pageviews_quantiles(v).collect():
        target = -(-r["quantile"] * users // 1)
        ranks = [i + 1 for i, c in enumerate(counts) if c == r["value"]]
        assert ranks and min(abs(x - target) for x in ranks) <= 0.01 * users


def test_segment_estimates(spark, sf001):
    stats = ProfileStats(read_lifetime(spark, sf001))
    req = read_table(spark, sf001, "segment_requests")
    exact = {r["request_id"]: r["users"] for r in Q.segment_size_batch(stats, req).collect()}
    est = {r["request_id"]: r["users_estimate"] for r in S.approx_segment_size(stats.profiles, req).collect()}
    assert exact.keys() == est.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= (20 if n < 200 else 0.1 * n)


def test_segment_estimates_stay_close_for_small_segments_of_a_large_population(spark):
    """A million made-up users, of whom 200, 1,000 and 5,000 belong to a segment."""
    sizes = {1: 200, 2: 1_000, 3: 5_000}
    site = F.when(F.col("id") < 200, 1).when(F.col("id") < 1_200, 2).when(F.col("id") < 6_200, 3).otherwise(4)
    users = spark.range(1_000_000).select(
        F.concat(F.lit("u"), "id").alias("dmpId"),
        F.create_map(F.lit("LT"), F.lit(1)).alias("countries"), F.create_map(F.lit("LT"), F.lit(20410)).alias("countrySeenTime"),
        F.create_map(F.lit(2), F.lit(1)).alias("genders"), F.create_map(site, F.lit(1)).alias("siteIds"), F.create_map(site, F.lit(20410)).alias("siteSeenTime"),
    )
    requests = spark.createDataFrame([(k, "LT", 2, k, 20420, 30) for k in (*sizes, 9)], "request_id long, country string, gender int, siteId int, as_of_day int, lookback_days int")
    got = {r["request_id"]: r["users_estimate"] for r in S.approx_segment_size(users, requests).collect()}
    assert got.pop(9) == 0
    for k, n in sizes.items():
        assert abs(got[k] - n) <= 0.1 * n


def test_segment_estimates_count_users_whose_facts_stand_in_several_rows(spark):
    """500 made-up users with the country in one stored row, the gender in another and the site in a third; 300 lack the gender."""
    def part(rows, country, gender, site):
        return rows.select(
            F.concat(F.lit("u"), "id").alias("dmpId"), F.expr(f"map('{country}', 1)").alias("countries"), F.expr(f"map('{country}', 20410)").alias("countrySeenTime"),
            F.expr(f"map({gender}, 1)").alias("genders"), F.expr(f"map({site}, 1)").alias("siteIds"), F.expr(f"map({site}, 20410)").alias("siteSeenTime"))

    users = spark.range(500)
    profiles = part(users, "LT", 1, 8).unionByName(part(users, "PL", 2, 8)).unionByName(part(users, "PL", 1, 7)).unionByName(part(spark.range(500, 800), "LT", 1, 7))
    requests = spark.createDataFrame([(1, "LT", 2, 7, 20420, 30)], "request_id long, country string, gender int, siteId int, as_of_day int, lookback_days int")
    assert abs(S.approx_segment_size(profiles, requests).first()["users_estimate"] - 500) <= 50
