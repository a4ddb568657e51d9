"""Stateful streaming rules: repost suppression, first-seen URLs and the mark cut.

Each rule keeps one small state per key in the checkpointed state store
(``applyInPandasWithState``) and sorts only the rows of one key within one
micro-batch, so state and work stay bounded by key, not by stream length.
"""

from __future__ import annotations

import json
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from listing_lake.operators.keyed import first_per_key
from listing_lake.operators.sinks import write_snapshot
from listing_lake.plans import ganji
from listing_lake.plans.common import REPOST_GAP_SECONDS, Tables, prior_post_state
from listing_lake.streaming.common import capture_stream, captures_glob, read_sink, run_stream, scratch

KEPT_SCHEMA = "seq BIGINT, position INT, link_id STRING, post_time BIGINT"
FIRST_SEEN_SCHEMA = "url STRING, seq BIGINT, kind STRING"
INCREMENTAL_SCHEMA = ("seq BIGINT, position INT, seed_id STRING, run_id BIGINT, link_id STRING, "
                      "post_time BIGINT, run_mark BIGINT")


# What the fold of a seed's runs hands on: kept posts, and a row for each run that the batch touched (``is_run``).
RUN_ROWS_SCHEMA = INCREMENTAL_SCHEMA + ", candidate BIGINT, is_run BOOLEAN"
RUN_MARKS_SCHEMA = "seed_id STRING, run_id BIGINT, first_seq BIGINT, run_mark BIGINT, candidate BIGINT"

#: A run whose last page is so many seconds older than a seed's newest one is over.  Its state is dropped; its first post
#: time stays in the seed's mark.
RUN_OVER_SECONDS = 7 * 86400


def _repost_fold(gap: int):
    def fold(key, batches, state):
        rows = pd.concat(list(batches), ignore_index=True).sort_values(["seq", "position"])
        if state.exists:
            last = state.get[0]
        else:
            prior = rows["prior"].dropna()
            last = int(prior.max()) if len(prior) else None
        kept = []
        for seq, position, t in zip(rows["seq"], rows["position"], rows["post_time"]):
            if pd.isna(t):
                continue
            t = int(t)
            if last is None or t - last > gap:
                kept.append((int(seq), int(position), key[0], t))
                last = t
        if last is not None:
            state.update((last,))
        yield pd.DataFrame(kept, columns=["seq", "position", "link_id", "post_time"])
    return fold


def suppress_stream(posts: DataFrame, prior_state: DataFrame, gap: int = REPOST_GAP_SECONDS) -> DataFrame:
    """Kept sightings of a stream of posts; the state per key is its last kept time."""
    prior = prior_state.groupBy("link_id").agg(F.max("post_unix_time").alias("prior"))
    rows = posts.select("seq", "position", F.col("puid").alias("link_id"), "post_time").join(
        prior, on="link_id", how="left")
    return rows.groupBy("link_id").applyInPandasWithState(
        _repost_fold(gap), KEPT_SCHEMA, "last LONG", "append", GroupStateTimeout.NoTimeout)


def _first_seen(key, batches, state):
    if state.exists:
        return
    rows = pd.concat(list(batches), ignore_index=True).sort_values("seq")
    if len(rows):
        first = rows.iloc[0]
        state.update((True,))
        yield pd.DataFrame([(key[0], int(first["seq"]), first["kind"])], columns=["url", "seq", "kind"])


def first_seen_stream(captures: DataFrame, seen: DataFrame) -> DataFrame:
    """Each URL once: its least-``seq`` capture, unless the seen table holds it."""
    rows = (captures.filter(F.col("url").isNotNull()).select("url", "seq", "kind")
            .join(seen.select("url"), on="url", how="left_anti"))
    return rows.groupBy("url").applyInPandasWithState(
        _first_seen, FIRST_SEEN_SCHEMA, "emitted BOOLEAN", "append", GroupStateTimeout.NoTimeout)


def _incremental(key, batches, state):
    """Fold one seed's posts: each run keeps the mark that it started with, and its first post time moves later ones.

    The state holds the seed's mark from runs that are over, and the open runs.
    """
    rows = pd.concat(list(batches), ignore_index=True)
    held = json.loads(state.get[0]) if state.exists else {"mark": 0, "runs": {}}
    runs = held["runs"]
    base = rows["base_mark"].dropna()
    base = max(held["mark"], int(base.iloc[0]) if len(base) else 0)
    rows["page_key"] = rows["page"].fillna(-1)
    first_seq = rows.groupby("run_id")["seq"].min().sort_values()
    out = []
    for run_id, first in first_seq.items():
        part = rows[rows["run_id"] == run_id].sort_values(["page_key", "seq", "position"])
        known = [r["candidate"] for r in runs.values() if r["candidate"] is not None]
        run = runs.setdefault(str(int(run_id)), {"mark": max([base, *known]), "stopped": False, "candidate": None,
                                                 "first": int(first), "last": 0})
        run["last"] = max(run["last"], int(part["fetched"].max()))
        for r in part.itertuples(index=False):
            t = None if pd.isna(r.post_time) else int(r.post_time)
            if run["candidate"] is None and not r.promoted and t is not None:
                run["candidate"] = t
            if run["stopped"]:
                continue
            if not r.promoted and t is not None and t <= run["mark"]:
                run["stopped"] = True
                continue
            out.append((int(r.seq), int(r.position), key[0], int(r.run_id), r.puid, t, run["mark"], None, False))
        out.append((run["first"], -1, key[0], int(run_id), None, None, run["mark"], run["candidate"], True))
    newest = max(r["last"] for r in runs.values())
    over = [i for i, r in runs.items() if newest - r["last"] > RUN_OVER_SECONDS]
    held["mark"] = max([held["mark"], *(runs[i]["candidate"] or 0 for i in over)])
    held["runs"] = {i: r for i, r in runs.items() if i not in over}
    state.update((json.dumps(held),))
    # Whole numbers with gaps: floats would lose the last digits of large ones.
    yield pd.DataFrame(out, columns=["seq", "position", "seed_id", "run_id", "link_id", "post_time", "run_mark", "candidate",
                                     "is_run"]).astype({"post_time": "Int64", "candidate": "Int64"})


def incremental_stream(posts: DataFrame, city_seeds: DataFrame) -> DataFrame:
    """Mark cut across micro-batches: each run keeps the mark it started with."""
    marks = city_seeds.select("seed_id", F.coalesce("publish_time", F.lit(0)).cast("bigint").alias("base_mark"))
    rows = posts.select("seq", "position", "seed_id", "run_id", "page", "puid", "post_time", "promoted",
                        F.unix_seconds(F.col("fetched_at").cast("timestamp")).alias("fetched")).join(
        marks, on="seed_id", how="left")
    return rows.groupBy("seed_id").applyInPandasWithState(
        _incremental, RUN_ROWS_SCHEMA, "runs STRING", "append", GroupStateTimeout.NoTimeout)


def _posts_and_marks(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
    return {"posts": batch.filter("not is_run").drop("candidate", "is_run"),
            "marks": batch.filter("is_run").select("seed_id", "run_id", F.col("seq").alias("first_seq"), "run_mark", "candidate")}


def run_marks(spark: SparkSession, sink: str) -> DataFrame:
    """Mark of each seed's runs (``run_mark``) and the time that each run moves later ones to (``candidate``)."""
    written = spark.read.schema(RUN_MARKS_SCHEMA + ", batch_id INT").parquet(os.path.join(sink, "marks"))
    return first_per_key(written, ["seed_id", "run_id"], ["batch_id"], last=True).drop("batch_id")


def moved_seeds(city_seeds: DataFrame, marks: DataFrame) -> DataFrame:
    """The seeds with their marks moved to the newest first post of their runs; marks never go back."""
    newest = marks.groupBy("seed_id").agg(F.max("candidate").alias("_newest"))
    return city_seeds.join(newest, "seed_id", "left").withColumn(
        "publish_time", F.greatest("publish_time", "_newest")).select(*city_seeds.columns)


def _ganji_posts(spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
    stream = capture_stream(spark, path, max_files).filter(
        (F.col("source") == ganji.SOURCE) & (F.col("kind") == "list"))
    return ganji.list_posts(stream)


def start_suppress(spark, captures_path, repost_state, sink, checkpoint, max_files_per_trigger=None):
    posts = _ganji_posts(spark, captures_path, max_files_per_trigger)
    return run_stream(suppress_stream(posts, prior_post_state(repost_state, ganji.SITE_ID)), sink, checkpoint)


def start_first_seen(spark, captures_path, seen_urls, sink, checkpoint, max_files_per_trigger=None):
    stream = capture_stream(spark, captures_path, max_files_per_trigger).filter(F.col("source") == "kanzhun")
    return run_stream(first_seen_stream(stream, seen_urls), sink, checkpoint)


def start_incremental(spark, captures_path, city_seeds, sink, checkpoint, max_files_per_trigger=None):
    """Write kept posts, the marks of all runs and, once the stream has drained, a new version of the seeds."""
    posts = _ganji_posts(spark, captures_path, max_files_per_trigger)
    query = run_stream(incremental_stream(posts, city_seeds), sink, checkpoint, parts=_posts_and_marks)
    write_snapshot(moved_seeds(city_seeds, run_marks(spark, sink)), os.path.join(sink, "seeds"))
    return query


def stream_suppress_reposts(spark: SparkSession, base: str) -> DataFrame:
    sink, ckpt = scratch(spark, "stream-reposts")
    start_suppress(spark, captures_glob(base), Tables(spark, base).repost_state, sink, ckpt)
    return read_sink(spark, sink, KEPT_SCHEMA)


def stream_first_seen(spark: SparkSession, base: str) -> DataFrame:
    sink, ckpt = scratch(spark, "stream-first-seen")
    start_first_seen(spark, captures_glob(base), Tables(spark, base).seen_urls, sink, ckpt)
    return read_sink(spark, sink, FIRST_SEEN_SCHEMA)


def stream_incremental(spark: SparkSession, base: str) -> DataFrame:
    sink, ckpt = scratch(spark, "stream-incremental")
    start_incremental(spark, captures_glob(base), Tables(spark, base).city_seeds, sink, ckpt)
    return read_sink(spark, os.path.join(sink, "posts"), INCREMENTAL_SCHEMA)
