"""Keyword suggestions (jobkey): one row per suggested term of each seed term.

A suggestion response is a JSON list of ``{text, count}``; the seed term is
carried in the capture's context (``meta.term``, else the entity key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.functions.timefmt import as_long
from listing_lake.plans.common import Tables
from listing_lake.sources.captures import decoded_text, json_is_wellformed, one_per_seq, unwrap_call

SOURCE = "jobkey"


def suggestions(captures: DataFrame) -> DataFrame:
    pages = one_per_seq(captures.filter((F.col("source") == SOURCE) & (F.col("status") == 200))
                        .select("seq", "entity_key", "meta", unwrap_call(decoded_text()).alias("_t")))
    items = F.from_json(F.col("_t"), "ARRAY<STRUCT<text: STRING, count: STRING>>")
    good = pages.filter(json_is_wellformed(F.col("_t")))
    rows = good.select("seq", F.coalesce(F.try_element_at("meta", F.lit("term")), F.col("entity_key")).alias("seed_term"),
                       F.posexplode(items).alias("position", "s"))
    return rows.select("seed_term", F.col("s.text").alias("suggestion"),
                       as_long(F.col("s.count")).alias("suggestion_count"), "seq", "position")


def jobkey_suggestions(spark: SparkSession, base: str) -> DataFrame:
    return suggestions(Tables(spark, base).captures([SOURCE]))
