"""Streams split into micro-batches, stopped and restarted, end equal to the batch jobs."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from listing_lake.operators.sinks import read_snapshot
from listing_lake.plans import  ganji
from listing_lake.plans.common import Tables
from listing_lake.sources.captures import capture_ingest
from listing_lake.streaming import assemble, stateful
from listing_lake.streaming import ingest as stream_ingest
from listing_lake.streaming.common import batch_writer, not_stored_before, read_sink


@pytest.fixture(scope="module")
def split_captures(tmp_path_factory, data_dir):
    """The sf0.01 captures cut into four files in seq order (copies stay where they fall)."""
    src = os.path.join(data_dir, "sf0.01", "captures.parquet")
    table = pq.read_table(src).sort_by("seq")
    out = tmp_path_factory.mktemp("captures")
    n = table.num_rows
    for i in range(4):
        part = table.slice(i * n // 4, (i + 1) * n // 4 - i * n // 4)
        pq.write_table(part, os.path.join(out, f"part-{i}.parquet"))
    return str(out)


def _run_in_two_legs(tmp_path, split_captures, start):
    """Feed the first two files, stop, add the rest, restart from the checkpoint; run once more idle."""
    landing = tmp_path / "landing"
    landing.mkdir()
    files = sorted(os.listdir(split_captures))
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    def land(names):
        # Files arrive in seq order; explicit modification times keep that order for the file source.
        for f in names:
            shutil.copy(os.path.join(split_captures, f), landing / f)
            stamp = 1_600_000_000 + files.index(f) * 60
            os.utime(landing / f, (stamp, stamp))
    land(files[:2])
    start(str(landing), sink, ckpt)
    land(files[2:])
    start(str(landing), sink, ckpt)
    start(str(landing), sink, ckpt)
    return sink


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_replayed_batch_changes_no_table(spark, tmp_path):
    def parts(batch, batch_id):
        return {"new": not_stored_before(batch, str(tmp_path / "new"), batch_id, ["k"]), "all": batch}

    write, batches = batch_writer(str(tmp_path), parts), [spark.createDataFrame([(k,) for k in ks], "k int") for ks in ((1, 2), (2, 3))]
    for batch_id in (0, 1, 1):
        write(batches[batch_id], batch_id)
    assert _rows(spark.read.parquet(str(tmp_path / "new"))) == [(1, 0), (2, 0), (3, 1)]
    assert _rows(spark.read.parquet(str(tmp_path / "all"))) == [(1, 0), (2, 0), (2, 1), (3, 1)]


def test_stream_suppress_reposts_equals_batch(spark, data_dir, tmp_path, split_captures):
    base = os.path.join(data_dir, "sf0.01")
    t = Tables(spark, base)
    sink = _run_in_two_legs(tmp_path, split_captures, lambda p, s, c: stateful.start_suppress(
        spark, p, t.repost_state, s, c, max_files_per_trigger=1))
    got = read_sink(spark, sink, stateful.KEPT_SCHEMA)
    assert _rows(got) == _rows(ganji.suppress_reposts(spark, base))


def test_stream_incremental_matches_first_run_marks(spark, data_dir, tmp_path, split_captures):
    base = os.path.join(data_dir, "sf0.01")
    sink = _run_in_two_legs(tmp_path, split_captures, lambda p, s, c: stateful.start_incremental(
        spark, p, Tables(spark, base).city_seeds, s, c, max_files_per_trigger=1))
    got = read_sink(spark, os.path.join(sink, "posts"), stateful.INCREMENTAL_SCHEMA).collect()
    keys = [(r["seq"], r["position"]) for r in got]
    assert len(keys) == len(set(keys))
    assert all(r["run_mark"] is not None for r in got)
    batch_cut = {(r["seq"], r["position"]) for r in ganji.cut_at_mark(spark, base).collect()}
    # Marks only move forward, so the streaming cut never keeps more than the cut at the stored marks.
    assert set(keys) <= batch_cut


def test_stream_assemble_equals_batch(spark, data_dir, tmp_path, split_captures):
    base = os.path.join(data_dir, "sf0.01")
    sink = _run_in_two_legs(tmp_path, split_captures, lambda p, s, c: assemble.start(
        spark, p, s, c, max_files_per_trigger=1))
    got = assemble.least_match(read_sink(spark, sink, assemble.MATCH_SCHEMA))
    exp = assemble.assemble_batch(Tables(spark, base).captures(["ganji"]))
    assert _rows(got) == _rows(exp)


def test_stream_incremental_follows_run_marks(spark, data_dir, tmp_path, split_captures):
    import brute
    base = os.path.join(data_dir, "sf0.01")
    sink = _run_in_two_legs(tmp_path, split_captures, lambda p, s, c: stateful.start_incremental(
        spark, p, Tables(spark, base).city_seeds, s, c, max_files_per_trigger=1))
    got = _rows(read_sink(spark, os.path.join(sink, "posts"), stateful.INCREMENTAL_SCHEMA))
    base_marks = {r["seed_id"]: r["publish_time"] or 0 for r in brute.load(base, "city_seeds")}
    runs, marks, newest = {}, set(), {}
    for p in brute.ganji_posts(base):
        runs.setdefault(p["seed_id"], {}).setdefault(p["run_id"], []).append(p)
    exp = []
    for seed, seed_runs in runs.items():
        candidates = []
        for run_id, rows in sorted(seed_runs.items(), key=lambda kv: min(p["seq"] for p in kv[1])):
            mark = max([base_marks.get(seed, 0)] + candidates)
            ordered = sorted(rows, key=lambda p: brute.nulls_first(p["page"], p["seq"], p["position"]))
            first = next((p["post_time"] for p in ordered if not p["promoted"] and p["post_time"] is not None), None)
            for p in ordered:
                if not p["promoted"] and p["post_time"] is not None and p["post_time"] <= mark:
                    break
                exp.append((p["seq"], p["position"], seed, run_id, p["p"].get("puid"), p["post_time"], mark))
            marks.add((seed, run_id, mark, first))
            if first is not None:
                candidates.append(first)
        newest[seed] = max([base_marks.get(seed, 0)] + candidates)
    assert got == sorted(exp, key=repr)
    stored = stateful.run_marks(spark, sink).collect()
    assert {(r["seed_id"], r["run_id"], r["run_mark"], r["candidate"]) for r in stored} == marks
    seeds = {r["seed_id"]: r["publish_time"] or 0 for r in read_snapshot(spark, os.path.join(sink, "seeds")).collect()}
    assert seeds == base_marks | {seed: mark for seed, mark in newest.items() if seed in base_marks}
