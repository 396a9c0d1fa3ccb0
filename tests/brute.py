"""Plain-Python versions of build and merge, used as the expected values in tests."""

from __future__ import annotations

from collections import defaultdict

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

MAPS = ["countries", "countrySeenTime", "cities", "citySeenTime", "genders", "yobs", "keywords", "keywordSeenTime", "siteIds", "siteSeenTime"]
DAY_MAPS = {"countrySeenTime", "citySeenTime", "keywordSeenTime", "siteSeenTime"}
OPTIONAL = {"cities", "citySeenTime", "genders", "yobs", "siteIds", "siteSeenTime"}


def fits(x) -> bool:
    return x is None or INT_MIN <= x <= INT_MAX


def valid(v: dict) -> bool:
    return (
        v["dmpId"] is not None and v["country"] is not None and v["utcDays"] is not None
        and all(fits(v[c]) for c in ("gender", "yob", "siteId", "utcDays"))
        and all(fits(k) for k in (v["keywords"] or []) if k is not None)
    )


def build(visits: list[dict]) -> dict[str, dict]:
    """One profile per dmpId of valid visits."""
    out: dict[str, dict] = {}
    for v in visits:
        if not valid(v):
            continue
        p = out.setdefault(v["dmpId"], {m: {} for m in MAPS} | {"pageViews": 0, "firstSeen": None, "lastSeen": None})
        d = v["utcDays"]

        def add(cm, dm, k):
            p[cm][k] = p[cm].get(k, 0) + 1
            if dm:
                p[dm][k] = max(p[dm].get(k, d), d)

        add("countries", "countrySeenTime", v["country"])
        if v["city"] is not None:
            add("cities", "citySeenTime", v["city"])
        if v["gender"] is not None:
            add("genders", None, v["gender"])
        if v["yob"] is not None:
            add("yobs", None, v["yob"])
        if v["siteId"] is not None:
            add("siteIds", "siteSeenTime", v["siteId"])
        for k in {k for k in (v["keywords"] or []) if k is not None}:
            add("keywords", "keywordSeenTime", k)
        p["pageViews"] += 1
        p["firstSeen"] = d if p["firstSeen"] is None else min(p["firstSeen"], d)
        p["lastSeen"] = d if p["lastSeen"] is None else max(p["lastSeen"], d)
    for p in out.values():
        for m in OPTIONAL:
            if not p[m]:
                p[m] = None
    return out


def _row_key(r: dict):
    def m(x):
        return None if x is None else tuple(sorted(x.items()))

    return tuple(m(r[c]) if c in MAPS else r[c] for c in ["dmpId"] + MAPS + ["pageViews", "firstSeen", "lastSeen"])


def merge(rows: list[dict], mode: str) -> dict[str, dict]:
    """Merge profile rows (dicts with maps, plus optional '_src' and 'snapshotDay')."""
    distinct = {}
    for r in rows:
        distinct[(r.get("_src", 0), r.get("snapshotDay"), _row_key(r))] = r
    by_user = defaultdict(list)
    for (src, day, key), r in distinct.items():
        by_user[r["dmpId"]].append((src, -(2**31) if day is None else day, r["lastSeen"], r["pageViews"], key, r))
    out = {}
    for user, items in by_user.items():
        items.sort(key=lambda t: (t[0], t[1], t[2], t[3], _sortable(t[4])))
        p = {"dmpId": user, "pageViews": 0, "firstSeen": None, "lastSeen": None}
        for m in MAPS:
            vals = [t[5][m] for t in items]
            if all(x is None for x in vals):
                p[m] = None
                continue
            acc: dict = {}
            for x in vals:
                for k, val in (x or {}).items():
                    if mode == "latest":
                        acc[k] = val
                    elif m in DAY_MAPS:
                        acc[k] = max(acc.get(k, val), val)
                    else:
                        acc[k] = acc.get(k, 0) + val
            p[m] = acc
        for t in items:
            r = t[5]
            p["pageViews"] += r["pageViews"]
            p["firstSeen"] = r["firstSeen"] if p["firstSeen"] is None else min(p["firstSeen"], r["firstSeen"])
            p["lastSeen"] = r["lastSeen"] if p["lastSeen"] is None else max(p["lastSeen"], r["lastSeen"])
        out[user] = p
    return out


def _sortable(key):
    # NULL maps sort first, as in ascending order with nulls first.
    return tuple((0, ()) if x is None else (1, x) for x in key[1:])


def profile_of_row(r) -> dict:
    d = r.asDict()
    return {k: (dict(v) if isinstance(v, dict) else v) for k, v in d.items()}
