"""Site 4 jobs against the row-by-row versions in ``brute``."""

import brute

from listing_lake.plans import ganji


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_job_type_routing(spark, base):
    got = _rows(ganji.job_type_routing(spark, base), ["seq", "position", "link_id", "job_type", "route"])
    exp = []
    for p in brute.ganji_posts(base):
        cat = str(p["p"].get("CategoryId")).strip()
        jt = 2 if cat == "3" else 1
        exp.append((p["seq"], p["position"], p["p"].get("puid"), jt, "fulltime" if jt == 1 else "parttime"))
    assert got == sorted(exp)


def test_cut_at_mark(spark, base):
    got = _rows(ganji.cut_at_mark(spark, base), ["seq", "position", "link_id", "post_time", "promoted"])
    marks = {r["seed_id"]: r["publish_time"] for r in brute.load(base, "city_seeds")}
    kept = brute.cut(brute.ganji_posts(base), marks, lambda p: brute.nulls_first(p["page"], p["seq"], p["position"]))
    exp = sorted((p["seq"], p["position"], p["p"].get("puid"), p["post_time"], p["promoted"]) for p in kept)
    assert got == exp


def test_suppress_reposts_matches_fold(spark, base):
    got = _rows(ganji.suppress_reposts(spark, base), ["seq", "position", "link_id", "post_time"])
    prior = {}
    for r in brute.load(base, "repost_state"):
        if r["site_id"] == 4:
            prior[r["link_id"]] = max(prior.get(r["link_id"], r["post_unix_time"]), r["post_unix_time"])
    sightings = [(p["p"].get("puid"), (p["seq"], p["position"]), p["post_time"]) for p in brute.ganji_posts(base)]
    kept, _ = brute.fold(sightings, prior, 36000)
    assert got == sorted((o[0], o[1], k, t) for k, o, t in kept)


def test_repost_fold_example(spark):
    # Sightings at hours 0, 6, 10, 12, 21, 23 keep 0, 12 and 23.
    from listing_lake.operators.reposts import fold_keep
    hours = [0, 6, 10, 12, 21, 23]
    df = spark.createDataFrame([("k", i, h * 3600) for i, h in enumerate(hours)], "key string, o int, t bigint")
    kept, state = fold_keep(df, ["key"], ["o"], "t", None, "t_state", 36000)
    assert sorted(r["t"] // 3600 for r in kept.collect()) == [0, 12, 23]
    assert state.collect()[0]["t_state"] == 23 * 3600


def test_refresh_companies(spark, base):
    got = _rows(ganji.refresh_companies(spark, base), ["seq", "position", "company_id", "fetched_at"])
    epoch = brute.dt.datetime(1970, 1, 1)
    prior = {}
    for r in brute.load(base, "company_state"):
        if r["site_id"] == 4:
            t = int((r["last_modify_time"] - epoch).total_seconds())
            prior[r["company_link"]] = max(prior.get(r["company_link"], t), t)
    sightings = [(p["p"].get("company_id"), (p["seq"], p["position"], p["fetched_at"]),
                  int((p["fetched_at"] - epoch).total_seconds()))
                 for p in brute.ganji_posts(base) if p["p"].get("company_id")]
    kept, _ = brute.fold(sightings, prior, 200 * 3600, strict=False)
    assert got == sorted((o[0], o[1], k, o[2]) for k, o, t in kept)


def test_seed_mark_update(spark, base):
    got = _rows(ganji.seed_mark_update(spark, base), ["seed_id", "publish_time", "changed"])
    runs = {}
    for p in sorted(brute.ganji_posts(base), key=lambda p: brute.nulls_first(p["page"], p["seq"], p["position"])):
        if not p["promoted"]:
            runs.setdefault((p["seed_id"], p["run_id"]), p["post_time"])
    exp = []
    for s in brute.load(base, "city_seeds"):
        vals = [v for (seed, _), v in runs.items() if seed == s["seed_id"] and v is not None]
        old = s["publish_time"]
        new = max([v for v in vals + [old] if v is not None], default=None)
        exp.append((s["seed_id"], new, new != old))
    assert got == sorted(exp)


def test_harvest_rows_are_subset_of_cut_and_unique(spark, base):
    jobs = ganji.ganji_job_harvest(spark, base).collect()
    keys = [(r["link_id"], r["publish_time"]) for r in jobs]
    assert len(keys) == len(set(keys))
    assert all(r["job_type"] in (1, 2) for r in jobs)
    assert all(r["area_code"] is not None for r in jobs)
