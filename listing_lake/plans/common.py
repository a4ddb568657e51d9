"""Pieces shared by the source jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.sources.captures import read_captures
from listing_lake.tables import read_table

AS_OF = "2015-07-15 12:00:00"
REPOST_GAP_SECONDS = 36000
COMPANY_REFRESH_SECONDS = 200 * 3600

# Sources whose responses are kept in more_captures.
LATER_SOURCES = {"baic", "mr138", "stjobs", "jobstreet", "efinancial", "monster", "recruit", "mytechlogy", "bgz",
                 "xiaolianbang", "jobkey", "amazon", "duox", "wuba"}


class Tables:
    """Lazy access to the tables of one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def captures(self, sources=None, kinds=None) -> DataFrame:
        """Captured responses; those of later sources lie in a table of their own."""
        later = bool(sources) and set(sources) <= LATER_SOURCES
        return read_captures(self.spark, self.base, sources, kinds, "more_captures" if later else "captures")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)


def area_code_of(df: DataFrame, city_col: str, city_codes: DataFrame, out: str = "area_code") -> DataFrame:
    """Add the area code of a city name ('' when empty or unknown).

    ``city_codes`` has one row per city name, so the left join never
    multiplies rows.
    """
    dim = city_codes.select(F.col("city_name").alias("_cc_name"), F.col("area_code").alias("_cc_code"))
    return (df.join(dim, F.col(city_col) == F.col("_cc_name"), "left")
              .withColumn(out, F.coalesce(F.col("_cc_code"), F.lit("")))
              .drop("_cc_name", "_cc_code"))


def category_map(job_categories: DataFrame, source: str) -> DataFrame:
    """``source_code -> (job_code, job_name)`` for one site; one row per code."""
    return (job_categories.filter(F.col("source") == source)
            .groupBy("source_code")
            .agg(F.min("job_code").alias("job_code"), F.min("job_name").alias("job_name")))


def prior_post_state(repost_state: DataFrame, site_id: int) -> DataFrame:
    return (repost_state.filter(F.col("site_id") == site_id)
            .select("link_id", "post_unix_time"))


def latest_by_seq(df: DataFrame, key: str) -> DataFrame:
    """One row per key: the capture with the greatest ``seq``."""
    others = [c for c in df.columns if c != key]
    return (df.groupBy(key).agg(F.max_by(F.struct(*others), F.col("seq")).alias("_r"))
              .select(key, "_r.*"))


def rejects_of(pages: DataFrame, reason) -> DataFrame:
    """Quarantine rows: capture context plus a reason, for pages that failed."""
    return pages.select("seq", "source", "kind", "run_id", "seed_id", "entity_key", "url",
                        F.lit(reason).alias("reason") if isinstance(reason, str) else reason.alias("reason"))
