"""Employers, ads over time, reviews, books and school loads against row-by-row versions.

Pages built here are made up for the tests; names, texts and numbers are invented.
"""

import datetime as dt
import hashlib
import re

import brute
from synth import capture, frame

from listing_lake.plans import duox


def _sightings(base):
    for p in brute.ganji_posts(base):
        price = p["p"].get("price") or {}
        yield ("ganji", p["p"].get("puid"), p["seq"], p["position"], p["fetched_at"], p["p"].get("title"), price.get("v"),
               p["p"].get("CompanyNameText"), p["p"].get("city"), price.get("t") == "元/月")
    for r, doc in brute.json_pages(base, "baix", "list"):
        for i, p in enumerate(isinstance(doc, dict) and doc.get("result") or []):
            own = {k: (v or {}).get("value") for k, v in (p.get("metaData") or {}).items()}
            yield ("baix", p.get("id"), r["seq"], i, r["fetched_at"], p.get("title"), own.get("薪资"), own.get("公司名称"),
                   next(iter(p.get("areaNames") or []), None), True)
    for r, doc in brute.json_pages(base, "zhaopin", "detail"):
        if isinstance(doc, dict) and str(doc.get("StatusCode")).strip() == "200":
            p = doc.get("PositionDetail") or {}
            yield ("zhaopin", p.get("Number"), r["seq"], 0, r["fetched_at"], p.get("Name"), p.get("Salary"), p.get("CompanyName"),
                   p.get("WorkCity"), True)


def test_school_loads(spark):
    course = {"id": 1, "schoolFullName": "s", "courseName": "c", "propAgeStart": 4, "perPrice": 10}
    rows = frame(spark, [
        capture(1, "duox", "teachers", {"school": {"schoolFullName": "s", "teachers": [{"id": 1, "name": "a"}, {"id": 1, "name": "b"}]}}, entity_key="7"),
        capture(2, "duox", "teachers", {"school": None}, entity_key="8"),
        capture(3, "duox", "courses", {"list": [course, course | {"id": 2}]}, entity_key="7"),
        capture(4, "duox", "course", {"course": None}, entity_key="1"), capture(5, "duox", "course", {"course": {"business": "b"}}, entity_key="1"),
        capture(6, "duox", "comments", {"comments": [{"id": 3, "contactName": None, "createTime": "2015-04-15 17:42:19"}]}, entity_key="7")])
    teachers, courses, comments = duox.school_teachers(rows), duox.school_courses(rows), duox.school_comments(rows)
    assert [tuple(r) for r in teachers["teachers"].collect()] == [(7, 1, "s", "a", None)]
    assert [r["seq"] for r in teachers["rejects"].collect()] == [2]
    assert [(r["id"], r["school_id"], r["age_start"], r["per_price"], r["address"], r["business"]) for r in courses["courses"].collect()] == [
        (1, 7, 4, 10, "", "b")]
    assert [r["id"] for r in courses["pageless"].collect()] == [2]
    assert [(r["id"], r["contact_name"], r["create_time"]) for r in comments["comments"].collect()] == [(3, "", dt.datetime(2015, 4, 15, 17, 42, 19))]
