"""Part-time job boards (jobdiy, jzdd, stuin): JSON list pages with status envelopes.

Each site reports success in its own envelope field; failed envelopes go to
the quarantine.  Jobs are inserted once per id, the first capture winning,
with the sites' defaults for missing values and secret keys never copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.functions.text import delete_tabs_and_breaks
from listing_lake.functions.timefmt import as_long, epoch_to_wall, parse_wall
from listing_lake.operators.keyed import insert_if_absent
from listing_lake.plans.common import Tables, rejects_of
from listing_lake.sources.payloads import explode_records, json_pages

CONTEXT = ["seq", "source", "kind", "run_id", "seed_id", "page", "entity_key", "url"]

JOBDIY_SCHEMA = ("status STRING, data ARRAY<STRUCT<activity_id: STRING, title: STRING, city: STRING, pay: STRING, "
                 "head_count: STRING, company_id: STRING, group_id: STRING, status: STRING>>")
JZDD_SCHEMA = ("code STRING, data ARRAY<ARRAY<STRUCT<jid: STRING, jtitle: STRING, jsalary: STRING, "
               "jaddress: STRING, jaddtime: STRING, jtel: STRING>>>")
STUIN_SCHEMA = ("jsonStatus STRING, list ARRAY<STRUCT<JobId: STRING, Title: STRING, CityName: STRING, Wage: STRING, "
                "WageUnit: STRING, DateCreated: STRING, Description: STRING>>")

# Expected-result SQL (DuckDB dialect) over the tables registered as views.
_PAGES_SQL = """
WITH pages AS (
  SELECT seq, seed_id, doc FROM (
    SELECT seq, seed_id, try(decode(body)) AS doc, row_number() OVER (PARTITION BY seq) AS copy
    FROM captures WHERE source = '{source}' AND kind = 'list' AND status = 200)
  WHERE copy = 1 AND doc IS NOT NULL AND json_valid(doc) AND trim(json_extract_string(doc, '$.{field}')) = '1'),
elements AS (
  SELECT seq, seed_id, i AS position, json_extract(doc, '{array}[' || i || ']') AS r
  FROM pages, range(0, CAST(coalesce(json_array_length(doc, '{array}'), 0) AS BIGINT)) AS n(i)
  WHERE json_type(doc, '{array}') = 'ARRAY')
"""

JOBDIY_PARTTIME_LOAD_SQL = _PAGES_SQL.format(source="jobdiy", field="status", array="$.data") + """,
fields AS (
  SELECT json_extract_string(r, '$.activity_id') AS activity_id, json_extract_string(r, '$.title') AS title,
         json_extract_string(r, '$.city') AS city, json_extract_string(r, '$.pay') AS pay,
         TRY_CAST(json_extract_string(r, '$.head_count') AS INTEGER) AS head_count,
         json_extract_string(r, '$.company_id') AS company_id,
         coalesce(TRY_CAST(json_extract_string(r, '$.group_id') AS BIGINT), -1) AS group_id,
         TRY_CAST(json_extract_string(r, '$.status') AS INTEGER) AS job_status,
         row_number() OVER (PARTITION BY json_extract_string(r, '$.activity_id') ORDER BY seq, position) AS rn
  FROM elements WHERE json_extract_string(r, '$.activity_id') IS NOT NULL)
SELECT activity_id, title, city, pay, head_count, company_id, group_id, job_status FROM fields WHERE rn = 1
"""

JZDD_PARTTIME_LOAD_SQL = _PAGES_SQL.format(source="jzdd", field="code", array="$.data[0]") + """,
fields AS (
  SELECT json_extract_string(r, '$.jid') AS jid, json_extract_string(r, '$.jtitle') AS title,
         json_extract_string(r, '$.jsalary') AS salary, json_extract_string(r, '$.jaddress') AS address,
         coalesce(TRY_CAST(json_extract_string(r, '$.jaddtime') AS BIGINT),
                  TRY_CAST(trunc(TRY_CAST(json_extract_string(r, '$.jaddtime') AS DECIMAL(38,6))) AS BIGINT))
           AS epoch_seconds,
         json_extract_string(r, '$.jtel') AS phone,
         row_number() OVER (PARTITION BY json_extract_string(r, '$.jid') ORDER BY seq, position) AS rn
  FROM elements)
SELECT jid, title, salary, address, make_timestamp((epoch_seconds + 28800) * 1000000) AS add_time, phone
FROM fields WHERE rn = 1
"""

# White space trimmed from description ends: Unicode white space plus the ASCII separator controls.
_ENDS = "[\\t\\n\\x0b\\f\\r \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x1c-\\x1f]"

STUIN_PARTTIME_LOAD_SQL = _PAGES_SQL.format(source="stuin", field="jsonStatus", array="$.list") + """,
fields AS (
  SELECT json_extract_string(r, '$.JobId') AS job_id, json_extract_string(r, '$.Title') AS title,
         json_extract_string(r, '$.CityName') AS city_name,
         CAST(coalesce(TRY_CAST(json_extract_string(r, '$.Wage') AS BIGINT),
                       TRY_CAST(trunc(TRY_CAST(json_extract_string(r, '$.Wage') AS DECIMAL(38,6))) AS BIGINT))
              AS INTEGER) AS wage,
         json_extract_string(r, '$.WageUnit') AS wage_unit,
         try_strptime(json_extract_string(r, '$.DateCreated'), '%Y-%m-%d %H:%M:%S') AS date_created,
         regexp_replace(regexp_replace(json_extract_string(r, '$.Description'), '[\\t\\r\\n]', '', 'g'),
                        '^' || '{ends}' || '+|' || '{ends}' || '+$', '', 'g') AS description,
         seed_id,
         row_number() OVER (PARTITION BY json_extract_string(r, '$.JobId') ORDER BY seq, position) AS rn
  FROM elements)
SELECT job_id, title, city_name, wage, wage_unit, date_created, description, seed_id FROM fields WHERE rn = 1
""".replace("{ends}", _ENDS)


def _envelope(pages: DataFrame, field: str, value: str):
    success = F.col("ok") & F.coalesce(F.trim(F.col(f"doc.{field}")) == value, F.lit(False))
    reason = F.when(~F.col("ok"), F.lit("malformed")).otherwise(F.lit(f"{field} not {value}"))
    return pages.filter(success), rejects_of(pages.filter(~success), reason)


def jobdiy(captures: DataFrame, stored: DataFrame | None = None) -> dict:
    pages = json_pages(captures, "jobdiy", "list", JOBDIY_SCHEMA, context=CONTEXT)
    good, rejects = _envelope(pages, "status", "1")
    rows = explode_records(good, "doc.data", keep=["seq", "source", "kind", "run_id", "seed_id", "entity_key", "url"],
                           alias="r")
    r = F.col("r")
    jobs = rows.select("seq", "position", r["activity_id"].alias("activity_id"), r["title"].alias("title"),
                       r["city"].alias("city"), r["pay"].alias("pay"),
                       r["head_count"].try_cast("int").alias("head_count"), r["company_id"].alias("company_id"),
                       F.coalesce(r["group_id"].try_cast("bigint"), F.lit(-1).cast("bigint")).alias("group_id"),
                       r["status"].try_cast("int").alias("job_status"))
    missing = rows.filter(r["activity_id"].isNull())
    new = insert_if_absent(stored, jobs.filter(F.col("activity_id").isNotNull()), ["activity_id"], ["seq", "position"])
    return {"jobs": new.drop("seq", "position"),
            "rejects": rejects.unionByName(rejects_of(missing, "no activity_id"))}


def jzdd(captures: DataFrame, stored: DataFrame | None = None) -> dict:
    pages = json_pages(captures, "jzdd", "list", JZDD_SCHEMA, context=CONTEXT)
    good, rejects = _envelope(pages, "code", "1")
    rows = explode_records(good, F.try_element_at(F.col("doc.data"), F.lit(1)), keep=["seq"], alias="r")
    r = F.col("r")
    jobs = rows.select("seq", "position", r["jid"].alias("jid"), r["jtitle"].alias("title"),
                       r["jsalary"].alias("salary"), r["jaddress"].alias("address"),
                       epoch_to_wall(as_long(r["jaddtime"])).alias("add_time"), r["jtel"].alias("phone"))
    new = insert_if_absent(stored, jobs, ["jid"], ["seq", "position"])
    return {"jobs": new.drop("seq", "position"), "rejects": rejects}


def stuin(captures: DataFrame, stored: DataFrame | None = None) -> dict:
    pages = json_pages(captures, "stuin", "list", STUIN_SCHEMA, context=CONTEXT)
    good, rejects = _envelope(pages, "jsonStatus", "1")
    rows = explode_records(good, "doc.list", keep=["seq", "seed_id"], alias="r")
    r = F.col("r")
    jobs = rows.select("seq", "position", r["JobId"].alias("job_id"), r["Title"].alias("title"),
                       r["CityName"].alias("city_name"), as_long(r["Wage"]).cast("int").alias("wage"),
                       r["WageUnit"].alias("wage_unit"),
                       parse_wall(r["DateCreated"], "yyyy-MM-dd HH:mm:ss").alias("date_created"),
                       delete_tabs_and_breaks(r["Description"]).alias("description"), "seed_id")
    new = insert_if_absent(stored, jobs, ["job_id"], ["seq", "position"])
    return {"jobs": new.drop("seq", "position"), "rejects": rejects}


def jobdiy_parttime_load(spark: SparkSession, base: str) -> DataFrame:
    return jobdiy(Tables(spark, base).captures(["jobdiy"], ["list"]))["jobs"]


def jzdd_parttime_load(spark: SparkSession, base: str) -> DataFrame:
    return jzdd(Tables(spark, base).captures(["jzdd"], ["list"]))["jobs"]


def stuin_parttime_load(spark: SparkSession, base: str) -> DataFrame:
    return stuin(Tables(spark, base).captures(["stuin"], ["list"]))["jobs"]
