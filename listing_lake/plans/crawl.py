"""Crawl planning jobs over the seed and queue tables, and the SQL export.

These read the seed tables, not the responses: which seeds are due, which are
oldest, which ISBNs to look up next, the request grid of a site, and an
export of the company master as SQL INSERT statements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.functions.text import sql_quote
from listing_lake.operators.keyed import update_by_key
from listing_lake.operators.seeds import fill_template, oldest, stale, take_pending
from listing_lake.plans.common import AS_OF, Tables

SEED_GRID_TEMPLATE = "http://ganji.example.com/<?city?>/zp<?code?>/"

# Site ids of the sources whose seeds are expanded by job category.
SITE_SOURCES = [(4, "ganji")]

# Expected-result SQL (DuckDB dialect) for the seed picks, over tables registered as views.
OLDEST_SEEDS_SQL = """
SELECT site_id, seed_id, last_time, rank FROM (
  SELECT site_id, seed_id, last_time,
         CAST(row_number() OVER (PARTITION BY site_id ORDER BY last_time ASC NULLS FIRST, seed_id) AS INTEGER) AS rank
  FROM city_seeds) WHERE rank <= 10
"""

STALE_SEEDS_SQL = """
SELECT seed_id, site_id, group_index, priority, last_time FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id, group_index ORDER BY last_time, seed_id) AS rn
  FROM city_seeds
  WHERE last_time IS NOT NULL AND priority IS NOT NULL
    AND last_time <= TIMESTAMP '2015-07-15 12:00:00' - to_minutes(CASE
        WHEN priority <= 13 THEN 2 WHEN priority <= 26 THEN 6 WHEN priority <= 39 THEN 10
        WHEN priority <= 63 THEN 20 ELSE 30 END)) WHERE rn <= 10
"""

TAKE_PENDING_ISBNS_SQL = "SELECT pkid, isbn FROM isbn_queue WHERE status = 0 ORDER BY pkid LIMIT 5"

SEED_GRID_SQL = """
SELECT s.seed_id, c.source_code,
       replace(replace('http://ganji.example.com/<?city?>/zp<?code?>/', '<?city?>', coalesce(s.city_id, '')),
               '<?code?>', coalesce(c.source_code, '')) AS url
FROM city_seeds s JOIN job_categories c ON s.site_id = 4 AND c.source = 'ganji'
"""

SQL_INSERT_EXPORT_SQL = """
SELECT 'INSERT INTO company_master (company_name, area_code, md5_company_link) VALUES ('
  || CASE WHEN company_name IS NULL THEN 'NULL'
          ELSE '''' || replace(replace(company_name, '\\', '\\\\'), '''', '''''') || '''' END || ', '
  || CASE WHEN area_code IS NULL THEN 'NULL'
          ELSE '''' || replace(replace(area_code, '\\', '\\\\'), '''', '''''') || '''' END || ', '
  || CASE WHEN md5_company_link IS NULL THEN 'NULL'
          ELSE '''' || replace(replace(md5_company_link, '\\', '\\\\'), '''', '''''') || '''' END || ')'
  AS statement
FROM company_master
"""


def stale_seed_pick(seeds: DataFrame, as_of: str = AS_OF):
    """Due seeds and the seed table with their ``last_time`` stamped to ``as_of``."""
    picked = stale(seeds, as_of).select("seed_id", "site_id", "group_index", "priority", "last_time")
    stamped = update_by_key(seeds, picked.select("seed_id", F.lit(as_of).cast("timestamp_ntz").alias("last_time")),
                            ["seed_id"], ["last_time"])
    return picked, stamped


def grid(seeds: DataFrame, job_categories: DataFrame, template: str = SEED_GRID_TEMPLATE) -> DataFrame:
    """Request URLs for every seed of a site and every category of the same site.

    The pairing is an equi-join on the site, so each seed meets only its own
    site's categories.
    """
    sites = seeds.sparkSession.createDataFrame(SITE_SOURCES, "site_id INT, source STRING")
    s = seeds.join(F.broadcast(sites), on="site_id", how="inner")
    pairs = s.join(job_categories.select("source", "source_code"), on="source", how="inner")
    return pairs.select("seed_id", "source_code",
                        fill_template(template, {"city": F.col("city_id"), "code": F.col("source_code")}).alias("url"))


def insert_statements(df: DataFrame, table: str, columns) -> DataFrame:
    """One SQL INSERT statement per row; values are quoted literals or NULL."""
    values = F.concat_ws(", ", *[sql_quote(F.col(c).cast("string")) for c in columns])
    return df.select(F.concat(F.lit(f"INSERT INTO {table} ({', '.join(columns)}) VALUES ("), values, F.lit(")"))
                     .alias("statement"))


def write_statements(statements: DataFrame, path: str, max_records_per_file: int = 10000) -> None:
    """Write statements as text files of bounded size."""
    (statements.write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file).text(path))


def stale_seeds(spark: SparkSession, base: str) -> DataFrame:
    return stale_seed_pick(Tables(spark, base).city_seeds)[0]


def oldest_seeds(spark: SparkSession, base: str) -> DataFrame:
    return oldest(Tables(spark, base).city_seeds).select("site_id", "seed_id", "last_time",
                                                          F.col("rank").cast("int"))


def take_pending_isbns(spark: SparkSession, base: str) -> DataFrame:
    return take_pending(Tables(spark, base).isbn_queue)[0].select("pkid", "isbn")


def seed_grid(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return grid(t.city_seeds, t.job_categories)


def sql_insert_export(spark: SparkSession, base: str) -> DataFrame:
    return insert_statements(Tables(spark, base).company_master, "company_master",
                             ["company_name", "area_code", "md5_company_link"])
