"""Joining list posts to detail pages that arrive later on the stream.

A stream-stream inner join with an event-time range condition: a post
matches a successful detail page of the same job fetched between the list
page's fetch time and ``within`` later.  Watermarks on both sides bound the
join state by event time.  The sink keeps every match; a post's result is its
match with the least ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.plans import ganji
from listing_lake.sources.payloads import json_pages
from listing_lake.streaming.common import capture_stream, captures_glob, read_sink, run_stream, scratch

MATCH_SCHEMA = "seq BIGINT, position INT, link_id STRING, detail_seq BIGINT"
DEFAULT_WITHIN_HOURS = 24
DEFAULT_DELAY = "3 days"


def _sides(list_captures: DataFrame, detail_captures: DataFrame, dedupe: bool):
    posts = (ganji.list_posts(list_captures, dedupe)
             .filter(F.col("puid").isNotNull())
             .select("seq", "position", F.col("puid").alias("link_id"), F.col("fetched_at").cast("timestamp").alias("list_time")))
    details = json_pages(detail_captures, ganji.SOURCE, "detail", ganji.DETAIL_SCHEMA,
                         context=["seq", "entity_key", "fetched_at"], dedupe=dedupe)
    details = (details.filter(F.col("ok") & (F.trim(F.col("doc.status")) == "0"))
               .select(F.col("seq").alias("detail_seq"), F.col("entity_key").alias("detail_key"),
                       F.col("fetched_at").cast("timestamp").alias("detail_time")))
    return posts, details


def _join(posts: DataFrame, details: DataFrame, within_hours: int) -> DataFrame:
    cond = ((F.col("link_id") == F.col("detail_key"))
            & (F.col("detail_time") >= F.col("list_time"))
            & (F.col("detail_time") <= F.col("list_time") + F.expr(f"INTERVAL {int(within_hours)} HOURS")))
    return posts.join(details, cond, "inner").select("seq", "position", "link_id", "detail_seq")


def least_match(matches: DataFrame) -> DataFrame:
    """Each post's match with the least detail ``seq``."""
    return matches.groupBy("seq", "position", "link_id").agg(F.min("detail_seq").alias("detail_seq"))


def assemble_batch(captures: DataFrame, within_hours: int = DEFAULT_WITHIN_HOURS) -> DataFrame:
    posts, details = _sides(captures, captures, dedupe=True)
    return least_match(_join(posts, details, within_hours))


def start(spark: SparkSession, captures_path: str, sink: str, checkpoint: str,
          within_hours: int = DEFAULT_WITHIN_HOURS, delay: str = DEFAULT_DELAY, max_files_per_trigger=None):
    lists = capture_stream(spark, captures_path, max_files_per_trigger).filter(
        (F.col("source") == ganji.SOURCE) & (F.col("kind") == "list"))
    details = capture_stream(spark, captures_path, max_files_per_trigger).filter(
        (F.col("source") == ganji.SOURCE) & (F.col("kind") == "detail"))
    posts, dets = _sides(lists, details, dedupe=False)
    matches = _join(posts.withWatermark("list_time", delay), dets.withWatermark("detail_time", delay), within_hours)
    return run_stream(matches, sink, checkpoint)


def stream_assemble(spark: SparkSession, base: str) -> DataFrame:
    sink, ckpt = scratch(spark, "stream-assemble")
    start(spark, captures_glob(base), sink, ckpt)
    return least_match(read_sink(spark, sink, MATCH_SCHEMA))
