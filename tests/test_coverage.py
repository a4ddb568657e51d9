"""Ingest, coverage and crawl-state jobs against row-by-row versions."""

import json
import re

import brute
import pytest
from pyspark.sql import functions as F

from listing_lake.plans import  ganji, ingest
from listing_lake.sources.captures import json_is_wellformed


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def _reason(r):
    import xml.etree.ElementTree as ET
    if r["status"] != 200:
        return "status"
    text = brute.decode(r)
    if r["body"] is None or len(r["body"]) == 0 or (text is not None and text.strip() in ("", "[]")):
        return "empty"
    if text is None:
        return "charset"
    src, kind = r["source"], r["kind"]
    if src == "wuyao":
        try:
            ET.fromstring(text.encode("utf-8") if not text.lstrip().startswith("<?xml") else text.encode("utf-8"))
        except ET.ParseError:
            return "malformed"
        return None
    if (src, kind) in (("chinahr", "list"), ("ganji", "category"), ("yyg", "round")) or src == "kanzhun":
        return None
    if src in ("amazon", "efinancial", "jobstreet", "monster", "mytechlogy", "recruit") or (src, kind) in (
            ("baic", "company"), ("baic", "detail"), ("baic", "map"), ("bgz", "salary"), ("ganji", "review_list"),
            ("jingdong", "book"), ("wuba", "comment_list"), ("wuba", "phone"), ("wuba", "shop")):
        return None
    if src == "wuba":
        text = re.sub(r",\s*\]", "]", re.sub(r"(?s)<root>.*?</root>", "", text))
    try:
        json.loads(brute.unwrap(text))
    except ValueError:
        return "malformed"
    return None


def test_capture_ingest_reasons(spark, base):
    got = _rows(ingest.capture_ingest(spark, base), ["seq", "text", "accepted", "reason"])
    exp = []
    for r in brute.captures(base):
        reason = _reason(r)
        exp.append((r["seq"], brute.decode(r), reason is None, reason))
    assert got == sorted(exp, key=repr)


@pytest.mark.parametrize(("text", "good"), [
    ('{"a":1,"a":2}', True), ('{"a":1,"a":"it\'s \\" fine"}', True), ("{'a':1,'a':2}", False), ('{"a":1,"a":"\n"}', False),
    ('{"a":1,"a":2} x', False), ('{"a":1},{"b":2}', False), ('{"a":1,"a":', False), ('{"a":1}', True)])
def test_objects_may_name_a_key_twice(spark, text, good):
    row = spark.createDataFrame([(text,)], "t string").select(json_is_wellformed(F.col("t"))).first()
    assert row[0] is good


def test_reject_rates_add_up(spark, base):
    for r in ingest.reject_rates(spark, base).collect():
        assert r["accepted"] + r["bad_status"] + r["empty"] + r["bad_charset"] + r["malformed"] == r["captures"]


def test_missing_details(spark, base):
    got = _rows(ganji.missing_details(spark, base))
    held = {r["entity_key"] for r in brute.captures(base) if r["source"] == "ganji" and r["kind"] == "detail"}
    first = {}
    for p in sorted(brute.ganji_posts(base), key=lambda p: (p["seq"], p["position"])):
        puid = p["p"].get("puid")
        if puid and puid not in held:
            first.setdefault(puid, (puid, p["p"].get("detail_url")))
    assert got == sorted(first.values(), key=repr)


def test_resolve_post_areas(spark, base):
    got = _rows(ganji.resolve_post_areas(spark, base))
    labels = [r for r in brute.load(base, "area_labels") if r["source"] == "ganji"]
    exp = []
    for p in brute.ganji_posts(base):
        city, dist = p["p"].get("city"), p["p"].get("district_name")
        codes = [r["code"] for r in labels if r["city"] == city and r["district"] == dist]
        if not codes:
            codes = [r["code"] for r in labels if r["city"] == city and r["district"] == ""]
        if not codes:
            continue
        code = min(codes)
        if len(code) == 4 and code.isdigit():
            exp.append((p["seq"], p["position"], code, ""))
        elif len(code) == 6 and code.isdigit():
            exp.append((p["seq"], p["position"], code[:4], code))
    assert got == sorted(exp, key=repr)


def test_company_coordinates(spark, base):
    got = _rows(ganji.company_coordinates(spark, base))

    def pair(text, strip_b):
        t = (text or "").strip()
        if strip_b and t.startswith("b"):
            t = t[1:]
        if "," not in t:
            return None, None
        a, b = t.split(",", 1)
        try:
            return float(a), float(b)
        except ValueError:
            return None, None
    exp = []
    for p in brute.ganji_posts(base):
        jl, jn = pair(p["p"].get("latlng"), False)
        a, b = pair(p["p"].get("CompanyLatLng"), True)
        if a is not None and a > b:
            a, b = b, a
        exp.append((p["seq"], p["position"], jl, jn, a, b))
    assert got == sorted(exp, key=repr)
