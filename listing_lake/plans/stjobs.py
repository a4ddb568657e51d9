"""Singapore site 13 (stjobs): JSON job details whose overview is an HTML fragment.

Ten fields are read from labelled parts of the overview with native regular
expressions; companies are deduplicated by lower-cased name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.functions.clean import pattern_fields
from listing_lake.functions.timefmt import parse_date
from listing_lake.operators.keyed import first_per_key
from listing_lake.plans.common import Tables
from listing_lake.sources.payloads import json_pages

SITE_ID = 13
SOURCE = "stjobs"
DETAIL_SCHEMA = ("jobid STRING, jobttl STRING, coym STRING, dsc STRING, applyurl STRING, ovw STRING, "
                 "pstdttme STRING")

# Overview labels: headed paragraphs and "Label : value" list items.
HEADED = {"industry": "Industry", "job_function": "Job Function", "work_region": "Work Region",
          "job_type_text": "Job Type"}
LISTED = {"education": "Min. Education Level", "experience": "Year of Exp Required", "skills": "Skills",
          "language": "Language"}


def _patterns() -> dict:
    pats = {k: r"<h3[^>]*>\s*" + label + r"\s*</h3>\s*<p>(.*?)</p>" for k, label in HEADED.items()}
    pats.update({k: label.replace(".", r"\.") + r"\s*:\s*(.*?)</li>" for k, label in LISTED.items()})
    pats["salary"] = r"Salary\s*:\s*(.*?)</span>"
    pats["website"] = r"Website:</strong>\s*(.*?)<br\s*/?>"
    return pats


def load(captures: DataFrame) -> dict:
    pages = json_pages(captures, SOURCE, "detail", DETAIL_SCHEMA,
                       context=["seq", "source", "kind", "run_id", "seed_id", "entity_key", "url"])
    good = pages.filter("ok")
    ovw = F.regexp_replace(F.col("doc.ovw"), r" {2,}", "")
    fields = pattern_fields(ovw, _patterns())
    jobs = good.select(
        "seq", F.col("doc.jobid").alias("link_id"), F.col("doc.jobttl").alias("job_title"),
        F.col("doc.coym").alias("company"), F.col("doc.applyurl").alias("src_url"),
        parse_date(F.trim("doc.pstdttme"), "d-MMM-yyyy").alias("post_date"),
        *[v.alias(k) for k, v in fields.items() if k not in ("work_region", "job_type_text", "website")],
        F.regexp_replace(fields["work_region"], "^Singapore - ", "").alias("work_area"),
        F.when(F.contains(fields["job_type_text"], F.lit("Full Time")), 1).otherwise(0).alias("job_type"),
        fields["website"].alias("company_url"))
    first = first_per_key(jobs, ["link_id"], ["seq"])
    companies = first_per_key(
        jobs.filter(F.coalesce(F.col("company"), F.lit("")) != "")
            .select("seq", F.lower("company").alias("name_key"), F.col("company").alias("company_name"),
                    "industry", "company_url"),
        ["name_key"], ["seq"])
    return {"jobs": first.drop("seq"), "companies": companies.drop("seq")}


def stjobs_job_load(spark: SparkSession, base: str) -> DataFrame:
    return load(Tables(spark, base).captures([SOURCE], ["detail"]))["jobs"]
