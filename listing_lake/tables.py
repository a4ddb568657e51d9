"""Schemas and readers for the input, dimension and state tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listing_lake.session import table_path

CAPTURES_SCHEMA = (
    "seq BIGINT, source STRING, kind STRING, run_id BIGINT, seed_id STRING, page INT, "
    "entity_key STRING, url STRING, status INT, fetched_at TIMESTAMP_NTZ, charset STRING, "
    "body BINARY, meta MAP<STRING, STRING>"
)

SCHEMAS = {
    "captures": CAPTURES_SCHEMA,
    "city_seeds": (
        "seed_id STRING, site_id INT, group_index INT, city_id STRING, city_name STRING, "
        "priority INT, last_time TIMESTAMP_NTZ, publish_time BIGINT, jz_publish_time BIGINT"
    ),
    "position_seeds": ("seed_id STRING, site_id INT, position STRING, position_name STRING, publish_time BIGINT, "
                       "last_time TIMESTAMP_NTZ"),
    "area_labels": "source STRING, label STRING, code STRING, city STRING, district STRING",
    "job_categories": "source STRING, source_code STRING, job_code STRING, job_name STRING",
    "city_codes": "city_name STRING, area_code STRING",
    "repost_state": "site_id INT, link_id STRING, post_unix_time BIGINT",
    "company_state": "site_id INT, company_link STRING, last_modify_time TIMESTAMP_NTZ",
    "company_master": "company_name STRING, area_code STRING, md5_company_link STRING",
    "seen_urls": "url STRING",
    "isbn_queue": "pkid BIGINT, isbn STRING, status INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a tables folder with its declared schema.

    An explicit schema avoids a footer scan per file for inference and pins
    the types the jobs expect (for example ``timestamp_ntz`` wall clocks).
    """
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))
