"""Build and merge semantics on nine hand-written visits and on the odd-rows tables."""

import pytest

from audiencelake.functions.validation import valid_visits
from audiencelake.operators import analytics, quality
from audiencelake.schema import VISIT_JSON_SCHEMA
from audiencelake.sources.tables import read_daily, read_lifetime, read_table

import brute

# Made-up visits that pin down the semantics: a keyword repeated in one visit,
# two genders for one user, a visit with no optional field, an empty keyword
# list, and visits exactly on and one day off the look-back cut-offs.
NINE = [
    ("a", "LT", "Vilnius", 2, 90, [5, 5, 7], 37, 60),
    ("a", "LT", "Vilnius", 2, None, [5], 37, 60),
    ("a", "LT", None, 1, None, [5], 37, 100),
    ("b", "LV", "Riga", 2, None, None, 13, 60),
    ("b", "LV", None, None, None, [7], 37, 100),
    ("c", "EE", None, None, None, None, None, 100),
    ("d", "LT", None, 2, None, [], 37, 70),
    ("e", "LT", None, 2, None, None, 37, 69),
    ("e", "EE", None, None, None, [9], 13, 86),
]


@pytest.fixture(scope="module")
def nine(spark):
    return spark.createDataFrame(NINE, VISIT_JSON_SCHEMA)


def _profiles(df):
    return {r["dmpId"]: brute.profile_of_row(r) for r in df.collect()}


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_consistency_rules_match_python(spark, odd):
    from audiencelake.operators.quality import profile_consistency_check

    def rules(r):
        out = []
        pairs = [("countries", "countrySeenTime"), ("cities", "citySeenTime"), ("keywords", "keywordSeenTime"), ("siteIds", "siteSeenTime")]
        if any(set(r[a] or {}) != set(r[b] or {}) for a, b in pairs):
            out.append("key_mismatch")
        days = [v for m in ("countrySeenTime", "citySeenTime", "keywordSeenTime", "siteSeenTime") for v in (r[m] or {}).values()]
        if any(v < r["firstSeen"] or v > r["lastSeen"] for v in days):
            out.append("day_range")
        if sum((r["countries"] or {}).values()) != r["pageViews"]:
            out.append("country_total")
        counts = [v for m in ("countries", "cities", "genders", "yobs", "keywords", "siteIds") for v in (r[m] or {}).values()]
        if r["pageViews"] < 1 or any(v < 1 for v in counts):
            out.append("nonpositive")
        return out

    want = []
    for source, df in (("daily", read_daily(spark, odd)), ("lifetime", read_lifetime(spark, odd))):
        for row in df.collect():
            r = brute.profile_of_row(row)
            want += [(source, r["dmpId"], r.get("snapshotDay"), rule) for rule in rules(r)]
    got = [tuple(x) for x in profile_consistency_check(read_daily(spark, odd), read_lifetime(spark, odd)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_reports_count_bounded_parts_of_the_visits(spark, odd, monkeypatch):
    log = read_table(spark, odd, "visit_log")
    for module, report, rows in ((analytics, analytics.keyword_reach, valid_visits(log)), (quality, quality.duplicate_visit_report, log)):
        monkeypatch.setattr(module, "VISITS_PER_TASK", 20)
        assert f", {-(-rows.count() // 20)}), REPARTITION_BY_NUM" in report(rows)._jdf.queryExecution().executedPlan().toString()
