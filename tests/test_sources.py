"""Source jobs against row-by-row versions of their rules."""

import datetime as dt
import hashlib

import brute

from listing_lake.plans import ( feeds, parttime, yyg,
                                )


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def _sorted(rows):
    return sorted(rows, key=repr)


def test_parttime_loads(spark, base):
    got = _rows(parttime.jobdiy_parttime_load(spark, base))
    rows = []
    for r, doc in brute.json_pages(base, "jobdiy", "list"):
        if isinstance(doc, dict) and str(doc.get("status")) == "1":
            for i, e in enumerate(doc.get("data") or []):
                if e.get("activity_id") is not None:
                    rows.append((r["seq"], i, e))
    first = brute.first_by(rows, lambda x: x[2]["activity_id"], lambda x: (x[0], x[1]))
    exp = [(k, e.get("title"), e.get("city"), e.get("pay"), brute.as_int(e.get("head_count")), e.get("company_id"),
            -1 if e.get("group_id") is None else int(e["group_id"]), brute.as_int(e.get("status")))
           for k, (_s, _i, e) in first.items()]
    assert got == _sorted(exp)

    got = _rows(parttime.stuin_parttime_load(spark, base))
    rows = []
    for r, doc in brute.json_pages(base, "stuin", "list"):
        if isinstance(doc, dict) and str(doc.get("jsonStatus")) == "1":
            for i, e in enumerate(doc.get("list") or []):
                rows.append((r["seq"], i, e, r["seed_id"]))
    first = brute.first_by(rows, lambda x: x[2].get("JobId"), lambda x: (x[0], x[1]))
    exp = []
    for k, (_s, _i, e, seed) in first.items():
        try:
            created = dt.datetime.strptime(e.get("DateCreated") or "", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            created = None
        desc = e.get("Description")
        if desc is not None:
            desc = desc.replace("\t", "").replace("\r", "").replace("\n", "").strip()
        exp.append((k, e.get("Title"), e.get("CityName"), brute.as_int(e.get("Wage")), e.get("WageUnit"), created,
                    desc, seed))
    assert got == _sorted(exp)


def test_feed_loads(spark, base):
    got = _rows(feeds.feed_user_upsert(spark, base))
    last = {}
    for r, doc in brute.json_pages(base, "budejie", "feed"):
        if isinstance(doc, dict) and isinstance(doc.get("list"), list):
            for i, e in enumerate(doc["list"]):
                last[e.get("user_id")] = (e.get("user_id"), e.get("name"), e.get("screen_name"), r["seq"])
    assert got == _sorted(last.values())

    got = _rows(feeds.gsx_tutor_review_load(spark, base))
    rows = []
    for r, doc in brute.json_pages(base, "gsx", "review_list"):
        if isinstance(doc, dict) and str(doc.get("code")) == "1":
            meta = dict(r["meta"] or [])
            for i, c in enumerate((doc.get("data") or {}).get("comment_list") or []):
                rows.append((r["seq"], i, c, meta, r["entity_key"]))
    first = brute.first_by(rows, lambda x: x[2].get("c_id"), lambda x: (x[0], x[1]))
    exp = [(k, c.get("info"), dt.datetime.strptime(c["c_time"], "%Y-%m-%d %H:%M:%S"), c.get("user_name"),
            m.get("city_name"), c.get("course_name"), m.get("teacher_name"), ek)
           for k, (_s, _i, c, m, ek) in first.items()]
    assert got == _sorted(exp)


def test_yyg_purchases_have_rounds(spark, base):
    rows = yyg.yyg_raffle_load(spark, base).collect()
    keys = [(r["period_id"], r["user_name"], r["invoke_time"]) for r in rows]
    assert len(keys) == len(set(keys))
    assert all(r["good_name"] is not None for r in rows)
