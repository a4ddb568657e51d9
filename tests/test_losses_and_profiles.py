"""Reasons why posts are dropped, and employer profiles, against row-by-row versions."""

import re
from collections import Counter

import brute

from listing_lake.plans import  losses


def _reasons(base, source, posts, rules, site_id, later=()):
    """Counts per seed of each post's first failed rule; reposts are told from posts that pass ``rules``."""
    marks = {r["seed_id"]: r["publish_time"] for r in brute.load(base, "city_seeds")}

    def place(p):
        return p["seq"], p["position"]

    uncut = {place(p) for p in brute.cut(posts, marks, place)}
    reason = {place(p): next((name for name, ok in rules if not ok(p)), None) if place(p) in uncut else "mark" for p in posts}
    passed = [(p["link_id"], place(p), p["post_time"]) for p in posts if reason[place(p)] is None]
    fresh = {order for _, order, _ in brute.fold(passed, brute.prior_state(base, site_id), 36000)[0]}
    out = Counter()
    for p in posts:
        why = reason[place(p)] or ("repost" if place(p) not in fresh else next((n for n, ok in later if not ok(p)), "kept"))
        out[source, p["seed_id"], why] += 1
    return out


def test_harvest_losses(spark, base):
    ganji = [dict(p, link_id=p["p"].get("puid")) for p in brute.ganji_posts(base)]
    detailed = {r["entity_key"] for r, doc in brute.json_pages(base, "ganji", "detail")
                if isinstance(doc, dict) and str(doc.get("status")).strip() == "0"}
    codes = brute.categories(base, "ganji")
    coded = {r["entity_key"] for r in brute.pages(base, "ganji", "category")
             if any(c in codes for c in re.findall(r"""href=["']?/zp([^/"'>]+)/""", (r["body"] or b"").decode("utf-8", "replace"))[:1])}
    want = _reasons(base, "ganji", ganji, [("company", lambda p: p["p"].get("CompanyNameText")),
                                           ("category", lambda p: str(p["p"].get("CategoryId")).strip() in ("2", "3"))], 4,
                    [("detail", lambda p: p["link_id"] in detailed), ("job_code", lambda p: p["link_id"] in coded)])
    listed = []
    for r, doc in brute.json_pages(base, "baix", "list"):
        for i, p in enumerate(isinstance(doc, dict) and doc.get("result") or []):
            own = {k: (v or {}).get("value") for k, v in (p.get("metaData") or {}).items()}
            listed.append(dict(seq=r["seq"], position=i, run_id=r["run_id"], seed_id=r["seed_id"], link_id=p.get("id"), own=own,
                               post_time=brute.as_int(p.get("createdTime")), promoted=p.get("hot") not in (None, "0")))
    known = brute.categories(base, "baix")
    want += _reasons(base, "baix", listed, [("company", lambda p: p["own"].get("公司名称")),
                                            ("job_code", lambda p: p["own"].get("职位类别") in known)], 10)
    assert {tuple(r)[:3]: r["posts"] for r in losses.harvest_losses(spark, base).collect()} == dict(want)
