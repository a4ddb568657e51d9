"""Part-time jobs (xiaolianbang): list rows joined to their contact responses.

A list page (``error_code`` 0) carries the jobs; each job is kept only when
its contact response (a detail capture with the job id as entity key) also
reports ``error_code`` 0.  The nested ``zjz_type`` object is flattened into
``zjz_``-prefixed columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.functions.shape import flatten
from listing_lake.operators.keyed import first_per_key
from listing_lake.plans.common import Tables, latest_by_seq, rejects_of
from listing_lake.sources.payloads import explode_records, json_pages

SOURCE = "xiaolianbang"
JOB_FIELDS = ["id", "title", "pay", "address", "content", "time", "status", "recommend", "poster_name", "sex", "workplace", "salary",
              "payment", "population", "worktime", "dis", "area_name", "salary_num", "salary_text"]
LIST_SCHEMA = ("error_code STRING, error_message STRING, data STRUCT<list: ARRAY<STRUCT<"
               + ", ".join(f"{f}: STRING" for f in JOB_FIELDS)
               + ", zjz_type: STRUCT<id: STRING, name: STRING, list_icon: STRING, detail_icon: STRING>>>>")
CONTACT_SCHEMA = "error_code STRING, data STRUCT<tel: STRUCT<tell: STRING, contact: STRING>>"
PAGE_LIMIT = 50
PAGE_SIZE = 20


def load(captures: DataFrame) -> dict:
    """Jobs with contacts, and rejected pages."""
    ctx = ["seq", "source", "kind", "run_id", "seed_id", "page", "entity_key", "url", "meta"]
    pages = json_pages(captures, SOURCE, "list", LIST_SCHEMA, context=ctx)
    ok = F.col("ok") & F.coalesce(F.trim("doc.error_code") == "0", F.lit(False))
    rows = explode_records(pages.filter(ok), "doc.data.list", keep=["seq", "meta"], alias="j")
    jobs = rows.select("seq", "position", *[F.col("j")[f].alias(f) for f in JOB_FIELDS],
                       F.try_element_at("meta", F.lit("city")).alias("city_name"), F.col("j.zjz_type").alias("zjz"))
    jobs = flatten(jobs, "zjz", "zjz_")
    contacts = json_pages(captures, SOURCE, "contact", CONTACT_SCHEMA, context=["seq", "entity_key"])
    contacts = contacts.filter(F.col("ok") & F.coalesce(F.trim("doc.error_code") == "0", F.lit(False)))
    latest = latest_by_seq(contacts.select(F.col("entity_key").alias("id"), "seq",
                                           F.col("doc.data.tel.tell").alias("tel"),
                                           F.col("doc.data.tel.contact").alias("contact")), "id")
    first = first_per_key(jobs, ["id"], ["seq", "position"])
    out = first.join(latest.drop("seq"), on="id", how="inner").drop("seq", "position")
    bad = pages.filter(~ok)
    return {"jobs": out, "rejects": rejects_of(bad, F.when(~F.col("ok"), "malformed").otherwise("error_code"))}


def xiaolianbang_parttime_load(spark: SparkSession, base: str) -> DataFrame:
    return load(Tables(spark, base).captures([SOURCE]))["jobs"]
