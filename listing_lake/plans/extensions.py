"""Jobs built on the extension points: generic page fields, per-entity writes,
user-supplied sources and ordered record stages."""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.functions.text import clean_company_name, strip_ends
from listing_lake.operators.sinks import TableSpec, write_entities
from listing_lake.operators.stages import apply_stages, run_extractor
from listing_lake.plans import ganji, parttime
from listing_lake.plans.common import Tables
from listing_lake.session import checkpoint_dir
from listing_lake.sources.pages import Selector, html_fields

PAGE_SELECTORS = {
    "title": Selector("title"),
    "heading": Selector("h1"),
    "lang": Selector("html", attr="lang", take="attr"),
    "nav_links": Selector("a", attr="href", take="all_attr"),
    "ad_text": Selector("div", cls="ad"),
    "paragraphs": Selector("p", take="all_text"),
}


def page_field_extract(spark: SparkSession, base: str) -> DataFrame:
    """Title, heading, language, links, ad text and paragraphs of every raw page."""
    return html_fields(Tables(spark, base).pages, PAGE_SELECTORS)


def entity_targets(root: str) -> dict:
    """Where each site 4 entity goes; the routing table stays without a target on purpose."""
    return {
        "jobs": TableSpec(os.path.join(root, "jobs"), "insert_if_absent", ["link_id", "publish_time"],
                          ["link_id", "publish_time"]),
        "companies": TableSpec(os.path.join(root, "companies"), "replace", ["site_id", "company_id"],
                               ["company_id"]),
        "repost_state": TableSpec(os.path.join(root, "repost_state"), "replace", ["site_id", "link_id"],
                                  ["post_unix_time"]),
        "seed_marks": TableSpec(os.path.join(root, "seed_marks"), "replace", ["seed_id"], ["seed_id"]),
        "rejects": TableSpec(os.path.join(root, "rejects"), "append"),
    }


def entity_table_write(spark: SparkSession, base: str) -> DataFrame:
    """Write every entity of a site 4 harvest to its table and report rows per entity and target."""
    t = Tables(spark, base)
    frames = ganji.harvest(t.captures([ganji.SOURCE]), t.city_seeds, t.repost_state, t.job_categories, t.city_codes,
                           reuse=True)
    cached = frames.pop("cached")
    root = os.path.join(checkpoint_dir(spark), f"entity-write-{uuid.uuid4().hex}")
    try:
        report = write_entities(frames, entity_targets(root))
    finally:
        for df in cached:
            df.unpersist()
    parts = []
    for name, target in sorted(report.items()):
        if target is None:
            parts.append(frames[name].groupBy().count().select(
                F.lit(name).alias("entity"), F.lit(None).cast("string").alias("target"), F.col("count").alias("rows")))
        else:
            parts.append(spark.read.parquet(target).groupBy().count().select(
                F.lit(name).alias("entity"), F.lit(target).alias("target"), F.col("count").alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tutor_comments(text: str) -> list:
    """A user extractor: one tutor review page in, one record per comment out."""
    try:
        doc = json.loads(text)
    except ValueError:
        return []
    if not isinstance(doc, dict) or str(doc.get("code")) != "1":
        return []
    data = doc.get("data") or {}
    return [{"c_id": c.get("c_id"), "user_name": c.get("user_name"), "course_name": c.get("course_name")}
            for c in data.get("comment_list") or [] if isinstance(c, dict)]


def user_extractor_source(spark: SparkSession, base: str) -> DataFrame:
    """Tutor review pages read by a user-supplied Python extractor."""
    return run_extractor(Tables(spark, base).captures(["gsx"], ["review_list"]), "gsx", "review_list",
                         tutor_comments, "c_id STRING, user_name STRING, course_name STRING")


def _trim_text(df: DataFrame) -> DataFrame:
    return df.select(*[strip_ends(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])


def _mask_phone(df: DataFrame) -> DataFrame:
    return df.withColumn("phone", F.regexp_replace("phone", r"^(\d{3})\d{4}(\d{4})$", "$1****$2"))


def _city_from_address(df: DataFrame) -> DataFrame:
    return df.withColumn("city", F.substring("address", 1, 2))


def _clean_title(df: DataFrame) -> DataFrame:
    return df.withColumn("title", clean_company_name(F.col("title")))


RECORD_STAGES = [(30, _city_from_address), (10, _trim_text), (20, _mask_phone), (40, _clean_title)]


def ordered_record_stages(spark: SparkSession, base: str) -> DataFrame:
    """Part-time jobs passed through record stages in priority order (trim, mask phone, city, title)."""
    jobs = parttime.jzdd(Tables(spark, base).captures(["jzdd"], ["list"]))["jobs"]
    return apply_stages(jobs, RECORD_STAGES)
