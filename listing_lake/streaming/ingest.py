"""Capture validation and source loads on a stream, in any split into batches.

Each micro-batch feeds several tables: accepted captures, quarantined ones with their reason, and one table per source
load.  A batch that is written again after a failure replaces its own rows and changes nothing else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from listing_lake.plans import books, jobsdb
from listing_lake.sources.captures import INGEST_COLUMNS, ingest_captures
from listing_lake.streaming.common import (capture_stream, captures_glob, not_stored_before, read_sink, run_stream,
                                           scratch)

INGEST_SCHEMA = ("seq BIGINT, source STRING, kind STRING, run_id BIGINT, seed_id STRING, page INT, "
                 "entity_key STRING, fetched_at TIMESTAMP_NTZ, text STRING, accepted BOOLEAN, reason STRING")

#: Loads that need one page at a time: table, rows of a batch of captures, and the key that is stored once.
LOADS = {
    "jobsdb_jobs": (lambda captures: jobsdb.load(captures)["jobs"], ["link_id"]),
    "jingdong_reviews": (lambda captures: books.jingdong(captures)["reviews"], ["sitename", "review_id"]),
    "dangdang_reviews": (lambda captures: books.dangdang(captures)["reviews"], ["sitename", "review_id"]),
}


def start(spark: SparkSession, captures_path: str, sink: str, checkpoint: str,
          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream; copies of a capture are dropped by the ``seq`` state."""
    def parts(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        ingested = ingest_captures(batch)
        loaded = {name: not_stored_before(load(batch), os.path.join(sink, name), batch_id, keys)
                  for name, (load, keys) in LOADS.items()}
        return {"accepted": ingested.filter("accepted"), "quarantine": ingested.filter("not accepted")} | loaded

    stream = capture_stream(spark, captures_path, max_files_per_trigger).dropDuplicates(["seq"])
    return run_stream(stream, sink, checkpoint, available_now, parts)


def read_ingested(spark: SparkSession, sink: str) -> DataFrame:
    """Accepted and quarantined captures together."""
    accepted, rejects = (read_sink(spark, os.path.join(sink, name), INGEST_SCHEMA) for name in ("accepted", "quarantine"))
    return accepted.union(rejects).select(*INGEST_COLUMNS)


def stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Run the ingest stream over a tables folder's capture files and return the captures that it wrote."""
    sink, ckpt = scratch(spark, "stream-ingest")
    start(spark, captures_glob(base), sink, ckpt)
    return read_ingested(spark, sink)
