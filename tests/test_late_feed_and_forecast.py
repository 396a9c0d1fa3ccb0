"""A late log feed corrects days and lifetime profiles; sites have a traffic forecast."""

import json
from collections import Counter, defaultdict

import brute
from audiencelake.functions.validation import valid_visits
from audiencelake.operators.forecasts import expected_site_visits
from audiencelake.plans.campaigns import site_traffic_forecast
from audiencelake.sources.tables import  read_table

LOG_SCHEMA = "dmpId string, country string, city string, gender long, yob long, keywords array<long>, siteId long, utcDays long, log_day int, log_file string"


def _expected(visits, daily, lifetime):
    """Lifetime profiles by plain Python, from visits of all feeds and the stored profiles."""
    by_day = defaultdict(list)
    for v in visits:
        if brute.valid(v):
            by_day[v["log_day"]].append(v)
    rows = [brute.profile_of_row(r) for r in lifetime]
    rows += [brute.profile_of_row(r) | {"_src": 1} for r in daily if r["snapshotDay"] not in by_day]
    rows += [p | {"dmpId": u, "snapshotDay": day, "_src": 1} for day, vs in by_day.items() for u, p in brute.build(vs).items()]
    return brute.merge(rows, "sum")


def _by_user(df):
    rows = df.collect()
    out = {r["dmpId"]: brute.profile_of_row(r) for r in rows}
    assert len(out) == len(rows)
    return out


def _visit(user, site, day):
    return {"dmpId": user, "country": "FR", "city": None, "gender": None, "yob": None, "keywords": [7, 7], "siteId": site, "utcDays": day, "log_day": day}


def test_forecast_is_better_than_repeating_the_last_week(spark, sf001):
    seen, last, coming = Counter(), Counter(), Counter()
    for site, day in valid_visits(read_table(spark, sf001, "visit_log")).where("siteId IS NOT NULL").select("siteId", "utcDays").collect():
        if day <= 20462:
            seen[site] += 1
            last[site] += day > 20455
        elif day <= 20469:
            coming[site] += 1
    rows = site_traffic_forecast(spark, sf001).collect()
    got = dict(rows)
    assert len(rows) == len(got) and got.keys() == seen.keys() and min(got.values()) >= 0
    busy = [s for s in seen if seen[s] >= 50]
    assert sum(abs(got[s] - coming[s]) for s in busy) <= 0.95 * sum(abs(last[s] - coming[s]) for s in busy)
    assert abs(sum(got.values()) / sum(coming[s] for s in got) - 1) <= 0.1


def test_forecast_of_few_visits(spark):
    def forecast(rows):
        return dict(expected_site_visits(spark.createDataFrame(rows, "siteId int, utcDays int"), 100).collect())

    assert forecast([]) == {}
    assert forecast([(1, 10), (None, 100), (2, 101)]) == {1: 0.0}
    # Two of three sites were seen once, so each site gives up two thirds of a visit.
    got = forecast([(1, 100)] * 4 + [(2, 100), (3, 90), (4, 10)])
    assert {s: round(x, 6) for s, x in got.items()} == {s: round(x * 5 / 6, 6) for s, x in {1: 10 / 3, 2: 1 / 3, 3: 1 / 3, 4: 0}.items()}
