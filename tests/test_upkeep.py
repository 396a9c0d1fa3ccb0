"""Trimming profiles, and the main attributes of a user."""

from audiencelake.operators.upkeep import expire_interests, main_attributes
from audiencelake.schema import PROFILE_SCHEMA


def profile(**values):
    return tuple({"countries": {}, "countrySeenTime": {}, "keywords": {}, "keywordSeenTime": {}, "pageViews": 1, "firstSeen": 1, "lastSeen": 50, **values}.get(f.name) for f in PROFILE_SCHEMA)


def test_keys_go_with_their_last_day(spark):
    rows = [
        profile(dmpId="a", countries={"LT": 3, "LV": 1, "EE": 2}, countrySeenTime={"LT": 50, "LV": 9, "PL": 50}, cities={"x": 1}, citySeenTime={"x": 9}, siteIds={1: 2}, siteSeenTime={1: 10}, genders={1: 1}),
        profile(dmpId="b", lastSeen=9),
    ]
    once = expire_interests(spark.createDataFrame(rows, PROFILE_SCHEMA), 10)
    (r,) = once.collect()
    assert (r["countries"], r["countrySeenTime"], r["cities"], r["citySeenTime"]) == ({"LT": 3}, {"LT": 50}, None, None)
    assert (r["siteIds"], r["siteSeenTime"], r["genders"], r["keywords"]) == ({1: 2}, {1: 10}, {1: 1}, {})
    assert expire_interests(once, 10).collect() == [r]


def test_a_shared_lead_gives_no_main_value(spark):
    rows = [profile(dmpId="a", countries={"LT": 3, "LV": 1}, cities={"x": 2, "y": 2}, genders={2: 1})]
    assert [tuple(r) for r in main_attributes(spark.createDataFrame(rows, PROFILE_SCHEMA)).collect()] == [("a", "LT", None, 2, None)]
