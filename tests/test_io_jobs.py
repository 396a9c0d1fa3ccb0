"""Line parsing, JSON logs, JDBC publishing and the restartable lifetime jobs."""

import pytest
from pyspark.sql import functions as F
from audiencelake.operators.stats import stat_table
from audiencelake.plans import lifetime as LT
from audiencelake.plans.daily import  split_records
from audiencelake.sources import json_logs
from audiencelake.sources.tables import read_daily, read_lifetime, read_visit_log

import brute

# Made-up log lines: well-formed ones, and one for each rejection rule.
LINES = [
    ('{"dmpId":"u1","country":"LT","city":"Vilnius","gender":2,"yob":90,"keywords":[5,5],"siteId":37,"utcDays":20440}', None),
    ('﻿ {"dmpId":"u2","country":"LV","gender":2.0,"utcDays":20440,"ua":"x"}  ', None),
    ('{"dmpId":"u3","country":"EE","city":"T\\u0101rtu","utcDays":20441,"city2":null,"siteId":null}', None),
    ('{"dmpId":"u4","country":"EE","utcDays":20441', "not_json"),
    ("", "not_json"),
    ("[1,2]", "not_object"),
    ('{"country":"LT","utcDays":20440}', "missing_dmpId"),
    ('{"dmpId":7,"country":"LT","utcDays":20440}', "bad_dmpId"),
    ('{"dmpId":"u5","utcDays":20440}', "missing_country"),
    ('{"dmpId":"u6","country":"LT"}', "missing_utcDays"),
    ('{"dmpId":"u7","country":"LT","utcDays":"2026-01-01"}', "bad_utcDays"),
    ('{"dmpId":"u8","country":"LT","utcDays":20440,"siteId":"37"}', "bad_siteId"),
    ('{"dmpId":"u9","country":"LT","utcDays":20440,"siteId":3000000000}', "bad_siteId"),
    ('{"dmpId":"u10","country":"LT","utcDays":20440,"gender":2.5}', "bad_gender"),
    ('{"dmpId":"u11","country":"LT","utcDays":20440,"keywords":[1,"2"]}', "bad_keywords"),
    ('{"dmpId":"u12","country":"LT","utcDays":20440,"city":5}', "bad_city"),
    ('{"dmpId":"u13","country":"LT","utcDays":20440} trailing', "not_json"),
    ('{"dmpId":"u14","country":"LT","utcDays":20440}{"dmpId":"u15","country":"LT","utcDays":20440}', "not_json"),
    ('{"dmpId":"u16","country":"LT","utcDays":20440},{"dmpId":"u17"}', "not_json"),
    ('{"dmpId":"u18","country":"LT","utcDays":20440,"gender":2.0000001}', "bad_gender"),
]


def test_visit_logs_round_trip(spark, odd, scratch):
    log = read_visit_log(spark, odd)
    root = f"{scratch}/logs"
    json_logs.write_visit_logs(log, root)
    json_logs.write_visit_logs(log, root)  # a rerun replaces the day directories
    back = json_logs.read_visit_logs(spark, root).drop(json_logs.CORRUPT)
    cols = ["log_day", "dmpId", "country", "city", "gender", "yob", "keywords", "siteId", "utcDays"]
    assert sorted(map(tuple, back.select(*cols).collect()), key=repr) == sorted(map(tuple, log.select(*cols).collect()), key=repr)


def test_split_records_keeps_valid_only(spark, odd):
    log = read_visit_log(spark, odd)
    valid, quarantine = split_records(log)
    n_valid = sum(1 for r in log.collect() if brute.valid(r.asDict()))
    assert valid.count() == n_valid and quarantine.count() == log.count() - n_valid


def test_fold_refuses_a_folded_day_and_matches_merge(spark, odd, scratch):
    life, daily = read_lifetime(spark, odd), read_daily(spark, odd)
    day = daily.agg(F.max("snapshotDay")).first()[0]
    folded = LT.fold_day(spark, life, daily, day, f"{scratch}/f")
    with pytest.raises(ValueError):
        LT.fold_day(spark, life, daily, day, f"{scratch}/f")
    merged = LT.merge_history(life, daily.where(F.col("snapshotDay") == day), "sum")
    assert folded.count() == merged.count()


def test_merge_deals_the_profiles_once(spark, odd):
    plan = LT.merge_history(read_lifetime(spark, odd), read_daily(spark, odd), "sum")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_segment_members_are_written_and_replaced(spark, odd, scratch):
    from audiencelake.plans import audience

    out = f"{scratch}/members"
    audience.segment_members(spark, odd, days=30, out_path=out)
    audience.segment_members(spark, odd, country="none", out_path=out)
    assert spark.read.parquet(out).count() == 0
    got = audience.segment_members(spark, odd, country="LT", site_id=1, days=400, out_path=out)
    assert got.columns == ["dmpId"] and spark.read.parquet(out).count() == got.count()


def _python_parse(line: str):
    """Independent strict parser: the accepted visit of a line, or None."""
    import json

    text = line.lstrip("﻿").strip()
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None

    def as_int(x):
        if isinstance(x, bool) or not isinstance(x, (int, float)):
            raise TypeError
        if isinstance(x, float) and not x.is_integer():
            raise TypeError
        x = int(x)
        if not -(2**31) <= x <= 2**31 - 1:
            raise TypeError
        return x

    try:
        if not isinstance(obj.get("dmpId"), str) or not isinstance(obj.get("country"), str):
            return None
        out = {"dmpId": obj["dmpId"], "country": obj["country"], "utcDays": as_int(obj.get("utcDays"))}
        city = obj.get("city")
        if city is not None and not isinstance(city, str):
            return None
        out["city"] = city
        for f in ("gender", "yob", "siteId"):
            out[f] = None if obj.get(f) is None else as_int(obj[f])
        kws = obj.get("keywords")
        if kws is not None and not isinstance(kws, list):
            return None
        out["keywords"] = None if kws is None else [as_int(k) for k in kws]
    except TypeError:
        return None
    return out


def test_visit_logs_are_compressed(spark, odd, tmp_path):
    json_logs.write_visit_logs(read_visit_log(spark, odd), str(tmp_path))
    files = [f for f in tmp_path.rglob("part-*")]
    assert files and all(f.name.endswith(".json.gz") for f in files)
