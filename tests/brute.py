"""Plain-Python versions of the jobs, written row by row for small test tables.

They follow the rules as stated, one capture at a time, and serve as the
expected answers for the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq

AS_OF = dt.datetime(2015, 7, 15, 12, 0, 0)


def load(base: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def captures(base: str, table: str = "captures") -> list[dict]:
    """One row per seq (copies collapsed), in seq order."""
    seen = {}
    for r in load(base, table):
        seen.setdefault(r["seq"], r)
    return [seen[k] for k in sorted(seen)]


def decode(r: dict):
    body = r["body"]
    if body is None:
        return None
    cs = (r["charset"] or "utf-8").strip().lower()
    try:
        if cs in ("utf-8", "utf8"):
            return body.decode("utf-8")
        if cs in ("gbk", "gb2312", "cp936"):
            return body.decode("gbk")
    except UnicodeDecodeError:
        return None
    return None


def unwrap(text: str) -> str:
    t = text.strip()
    if t.startswith("{") or t.startswith("["):
        return t
    a, b = t.find("("), t.rfind(")")
    if a >= 0 and b > a:
        return t[a + 1:b]
    return t


def load_json(r: dict):
    text = decode(r)
    if text is None:
        return None
    try:
        return json.loads(unwrap(text))
    except ValueError:
        return None


def wall(epoch) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(epoch) + 8 * 3600)


def as_int(v):
    try:
        return int(str(v).strip())
    except (TypeError, ValueError):
        try:
            return int(float(str(v).strip()))
        except (TypeError, ValueError):
            return None


def ganji_posts(base: str):
    out = []
    for r in captures(base):
        if r["source"] != "ganji" or r["kind"] != "list" or r["status"] != 200:
            continue
        doc = load_json(r)
        if not isinstance(doc, dict):
            continue
        for i, p in enumerate(doc.get("posts") or []):
            icons = p.get("icons") or {}
            promoted = (icons.get("hot") not in (None, "0")) or (icons.get("ding") not in (None, "0"))
            out.append(dict(seq=r["seq"], position=i, run_id=r["run_id"], seed_id=r["seed_id"], page=r["page"],
                            fetched_at=r["fetched_at"], p=p, post_time=as_int(p.get("postunixtime")),
                            promoted=promoted))
    return out


def fold(sightings, prior, gap, strict=True):
    """sightings: list of (key, order, time); returns kept list and final state."""
    state = dict(prior)
    kept = []
    for key, order, t in sorted(sightings, key=lambda x: x[1]):
        if t is None:
            continue
        last = state.get(key)
        ok = last is None or ((t - last > gap) if strict else (t - last >= gap))
        if ok:
            state[key] = t
            kept.append((key, order, t))
    return kept, state


def nulls_first(*vals):
    """Sort key that puts nulls before values, as Spark orders them."""
    return tuple((v is not None, v if v is not None else 0) for v in vals)


def cut(posts, marks, order_key):
    runs = {}
    for p in posts:
        runs.setdefault((p["seed_id"], p["run_id"]), []).append(p)
    kept = []
    for (seed, _run), rows in runs.items():
        mark = marks.get(seed) or 0
        for p in sorted(rows, key=order_key):
            if not p["promoted"] and p["post_time"] is not None and p["post_time"] <= mark:
                break
            kept.append(p)
    return kept


def pages(base: str, source: str, kind: str | None = None, status_ok: bool = True):
    for r in captures(base):
        if r["source"] != source or (kind is not None and r["kind"] != kind):
            continue
        if status_ok and r["status"] != 200:
            continue
        yield r


def json_pages(base: str, source: str, kind: str | None = None):
    """(capture, document) for pages with HTTP 200 whose body parses as JSON."""
    for r in pages(base, source, kind):
        doc = load_json(r)
        if doc is not None or (decode(r) or "").strip() == "null":
            yield r, doc


def latest(rows, key):
    out = {}
    for r in sorted(rows, key=lambda x: x["seq"]):
        out[key(r)] = r
    return out


def first_by(rows, key, order):
    out = {}
    for r in sorted(rows, key=order):
        out.setdefault(key(r), r)
    return out


def prior_state(base: str, site_id: int):
    prior = {}
    for r in load(base, "repost_state"):
        if r["site_id"] == site_id:
            prior[r["link_id"]] = max(prior.get(r["link_id"], r["post_unix_time"]), r["post_unix_time"])
    return prior


def city_codes(base: str):
    return {r["city_name"]: r["area_code"] for r in load(base, "city_codes")}


def categories(base: str, source: str):
    out = {}
    for r in load(base, "job_categories"):
        if r["source"] == source:
            out.setdefault(r["source_code"], r["job_code"])
    return out


def clean_name(s):
    if s is None:
        return None
    for ch in (" ", "\u00a0", "?", "\u3b0c", "\u200d"):
        s = s.replace(ch, "")
    return s.replace("（", "(").replace("）", ")")


def iso_wall(text):
    if not text:
        return None
    m = re.match(r"^\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[T ](\d{1,2}):(\d{1,2})(?::(\d{1,2}))?)?", text)
    if not m:
        return None
    y, mo, d, h, mi, s = m.groups()
    return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0))


def epoch_of_wall(ts: dt.datetime) -> int:
    return int((ts - dt.datetime(1970, 1, 1)).total_seconds()) - 8 * 3600
