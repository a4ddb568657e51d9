"""Capture ingest: validate every captured response and split accepted from rejected.

The ingest reads the captures table with its explicit schema, decodes each
body by its charset, checks it against its page format and tags the first
failing check as the reason.  ``reject_rates`` reports the outcome per
source and page kind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.sources.captures import capture_ingest as _capture_ingest

REASONS = [("bad_status", "status"), ("empty", "empty"), ("bad_charset", "charset"), ("malformed", "malformed")]


def rates(ingested: DataFrame) -> DataFrame:
    """Per source and kind: captures, accepted and one count per reject reason."""
    aggs = [F.count(F.lit(1)).alias("captures"),
            F.count_if(F.col("accepted")).alias("accepted")]
    aggs += [F.count_if(F.col("reason") == reason).alias(name) for name, reason in REASONS]
    return ingested.groupBy("source", "kind").agg(*aggs)


def capture_ingest(spark: SparkSession, base: str) -> DataFrame:
    """One validated row per distinct capture with ``accepted`` and ``reason``."""
    return _capture_ingest(spark, base)


def reject_rates(spark: SparkSession, base: str) -> DataFrame:
    return rates(_capture_ingest(spark, base))
