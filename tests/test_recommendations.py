"""Site recommendations: exact candidates, and quality on days held out."""

from collections import Counter, defaultdict

import pytest

from audiencelake.functions.validation import valid_visits
from audiencelake.operators.recommendations import recommend_sites
from audiencelake.plans.campaigns import user_site_recommendations
from audiencelake.sources.tables import read_table

# Two groups of users without a site in common, a user with a site of their own, one without any.
SITES = {"a": [1, 2, 3], "b": [3, 4], "c": [4, 5, -6], "d": [10, 11], "e": [11, 12], "f": [20], "g": [None], "h": list(range(30, 60)), "A": [30]}


@pytest.mark.parametrize("guides,site_block", [(63, 50_000), (1, 7)])
@pytest.mark.parametrize("n", [2, 100])
def test_candidates_are_exact(spark, guides, site_block, n):
    """Whoever guides the search, each user gets the sites that share a visitor with theirs, all if there are few."""
    visits = spark.createDataFrame([(u, s) for u, sites in SITES.items() for s in sites * 2], "dmpId string, siteId int")
    got = defaultdict(list)
    for r in recommend_sites(visits, n, guides, site_block).orderBy("dmpId", "rank").collect():
        got[r["dmpId"]].append(r)
    for user, sites in SITES.items():
        fellows = [set(other) for other in SITES.values() if set(other) & set(sites) - {None}]
        wanted = set().union(*fellows) - set(sites) - {None}
        rows = got[user]
        assert {r["siteId"] for r in rows} <= wanted and len({r["siteId"] for r in rows}) == len(rows) == min(n, len(wanted))
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert [r["score"] for r in rows] == sorted((r["score"] for r in rows), reverse=True)


def test_better_than_popular_sites_on_held_out_days(spark, sf001):
    """Users visit the recommended sites later at least 1.3 times as often as the most popular ones they had not seen."""
    visits = valid_visits(read_table(spark, sf001, "visit_log")).where("siteId IS NOT NULL").select("dmpId", "siteId", "utcDays").distinct().collect()
    seen, later = defaultdict(set), defaultdict(set)
    for user, site, day in visits:
        (seen if day <= 20462 else later)[user].add(site)
    given = defaultdict(list)
    for r in user_site_recommendations(spark, sf001).collect():
        assert r["siteId"] not in seen[r["dmpId"]]
        given[r["dmpId"]].append(r["siteId"])
    heaviest = max(seen, key=lambda u: len(seen[u]))
    assert len(given[heaviest]) == 10
    judged = [u for u in given if later[u] - seen[u]]
    popular = [s for s, _ in sorted(Counter(s for sites in seen.values() for s in sites).items(), key=lambda x: (-x[1], x[0]))]
    hits = sum(len(later[u].intersection(given[u])) for u in judged) / sum(len(given[u]) for u in judged)
    plain = sum(len(later[u].intersection([s for s in popular if s not in seen[u]][:10])) for u in judged) / (10 * len(judged))
    assert len(judged) >= 300 and hits >= 1.3 * plain
