"""Tutor reviews (gsx) and feed posts (budejie): JSON pages with nested records.

Tutor reviews are tagged with the searched city and teacher carried in the
capture's context and inserted once per review.  Feed rows split into topic,
user and theme records; for each the latest capture replaces the stored row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.functions.timefmt import as_long, parse_wall
from listing_lake.operators.keyed import insert_if_absent, upsert_replace
from listing_lake.plans.common import Tables, rejects_of
from listing_lake.sources.payloads import explode_records, json_pages

CONTEXT = ["seq", "source", "kind", "run_id", "seed_id", "page", "entity_key", "url", "meta"]

GSX_SCHEMA = ("code STRING, data STRUCT<has_more: STRING, comment_list: ARRAY<STRUCT<c_id: STRING, info: STRING, "
              "c_time: STRING, user_name: STRING, course_name: STRING>>>")
BUDEJIE_SCHEMA = ("info STRUCT<count: STRING, maxtime: STRING>, list ARRAY<STRUCT<id: STRING, type: STRING, "
                  "text: STRING, user_id: STRING, name: STRING, screen_name: STRING, create_time: STRING, "
                  "passtime: STRING, love: STRING, hate: STRING, comment: STRING, repost: STRING, "
                  "themes: ARRAY<STRUCT<theme_id: STRING, theme_name: STRING, theme_type: STRING>>>>")

WALL = "yyyy-MM-dd HH:mm:ss"

# Expected-result SQL (DuckDB dialect) over the tables registered as views.
GSX_TUTOR_REVIEW_LOAD_SQL = """
WITH pages AS (
  SELECT seq, entity_key, meta, doc FROM (
    SELECT seq, entity_key, meta, try(decode(body)) AS doc, row_number() OVER (PARTITION BY seq) AS copy
    FROM captures WHERE source = 'gsx' AND kind = 'review_list' AND status = 200)
  WHERE copy = 1 AND doc IS NOT NULL AND json_valid(doc) AND trim(json_extract_string(doc, '$.code')) = '1'
    AND json_type(doc, '$.data.comment_list') = 'ARRAY'),
elements AS (
  SELECT seq, entity_key, meta, i AS position, json_extract(doc, '$.data.comment_list[' || i || ']') AS r
  FROM pages, range(0, CAST(json_array_length(doc, '$.data.comment_list') AS BIGINT)) AS n(i)),
fields AS (
  SELECT json_extract_string(r, '$.c_id') AS c_id, json_extract_string(r, '$.info') AS info,
         try_strptime(json_extract_string(r, '$.c_time'), '%Y-%m-%d %H:%M:%S') AS c_time,
         json_extract_string(r, '$.user_name') AS user_name, map_extract_value(meta, 'city_name') AS city_name,
         json_extract_string(r, '$.course_name') AS course_name,
         map_extract_value(meta, 'teacher_name') AS teacher_name, entity_key AS teacher_id,
         row_number() OVER (PARTITION BY json_extract_string(r, '$.c_id') ORDER BY seq, position) AS rn
  FROM elements)
SELECT c_id, info, c_time, user_name, city_name, course_name, teacher_name, teacher_id FROM fields WHERE rn = 1
"""

_FEED_ELEMENTS_SQL = """
WITH pages AS (
  SELECT seq, doc FROM (
    SELECT seq, try(decode(body)) AS doc, row_number() OVER (PARTITION BY seq) AS copy
    FROM captures WHERE source = 'budejie' AND kind = 'feed' AND status = 200)
  WHERE copy = 1 AND doc IS NOT NULL AND json_valid(doc) AND json_type(doc, '$.list') = 'ARRAY'),
elements AS (
  SELECT seq, i AS position, json_extract(doc, '$.list[' || i || ']') AS t
  FROM pages, range(0, CAST(json_array_length(doc, '$.list') AS BIGINT)) AS n(i))
"""

_COUNT_SQL = ("coalesce(TRY_CAST(json_extract_string(t, '$.{f}') AS BIGINT), "
              "TRY_CAST(trunc(TRY_CAST(json_extract_string(t, '$.{f}') AS DECIMAL(38,6))) AS BIGINT), 0) AS {f}")

BUDEJIE_FEED_LOAD_SQL = _FEED_ELEMENTS_SQL + """,
latest AS (
  SELECT json_extract_string(t, '$.id') AS id, json_extract_string(t, '$.type') AS type,
         json_extract_string(t, '$.text') AS text, json_extract_string(t, '$.user_id') AS user_id,
         try_strptime(json_extract_string(t, '$.create_time'), '%Y-%m-%d %H:%M:%S') AS create_time,
         try_strptime(json_extract_string(t, '$.passtime'), '%Y-%m-%d %H:%M:%S') AS passtime,
         """ + ", ".join(_COUNT_SQL.format(f=f) for f in ("love", "hate", "comment", "repost")) + """,
         coalesce(json_extract_string(t, '$.themes[0].theme_id'), '') AS theme_id,
         coalesce(json_extract_string(t, '$.themes[0].theme_name'), '') AS theme_name,
         row_number() OVER (PARTITION BY json_extract_string(t, '$.id') ORDER BY seq DESC, position DESC) AS rn
  FROM elements)
SELECT id, type, text, user_id, create_time, passtime, love, hate, comment, repost, theme_id, theme_name
FROM latest WHERE rn = 1
"""

FEED_USER_UPSERT_SQL = _FEED_ELEMENTS_SQL + """,
latest AS (
  SELECT json_extract_string(t, '$.user_id') AS user_id, json_extract_string(t, '$.name') AS name,
         json_extract_string(t, '$.screen_name') AS screen_name, seq AS last_seq,
         row_number() OVER (PARTITION BY json_extract_string(t, '$.user_id') ORDER BY seq DESC, position DESC) AS rn
  FROM elements)
SELECT user_id, name, screen_name, last_seq FROM latest WHERE rn = 1
"""


def gsx(captures: DataFrame, stored: DataFrame | None = None) -> dict:
    """Tutor reviews of successful pages, and per teacher whether more pages remain."""
    pages = json_pages(captures, "gsx", "review_list", GSX_SCHEMA, context=CONTEXT)
    success = F.col("ok") & F.coalesce(F.trim(F.col("doc.code")) == "1", F.lit(False))
    good = pages.filter(success)
    rows = explode_records(good, "doc.data.comment_list", keep=["seq", "entity_key", "meta"], alias="r")
    r = F.col("r")
    reviews = rows.select("seq", "position", r["c_id"].alias("c_id"), r["info"].alias("info"),
                          parse_wall(r["c_time"], WALL).alias("c_time"), r["user_name"].alias("user_name"),
                          F.try_element_at("meta", F.lit("city_name")).alias("city_name"),
                          r["course_name"].alias("course_name"),
                          F.try_element_at("meta", F.lit("teacher_name")).alias("teacher_name"),
                          F.col("entity_key").alias("teacher_id"))
    new = insert_if_absent(stored, reviews, ["c_id"], ["seq", "position"])
    more = (good.groupBy(F.col("entity_key").alias("teacher_id"))
            .agg(F.max_by(F.col("doc.data.has_more"), F.struct("page", "seq")).alias("_more"))
            .select("teacher_id", F.coalesce(F.trim("_more") == "1", F.lit(False)).alias("has_more")))
    reason = F.when(~F.col("ok"), F.lit("malformed")).otherwise(F.lit("code not 1"))
    return {"reviews": new.drop("seq", "position"), "has_more": more,
            "rejects": rejects_of(pages.filter(~success), reason)}


def _count(c: F.Column) -> F.Column:
    return F.coalesce(as_long(c), F.lit(0).cast("bigint"))


def feed_elements(captures: DataFrame):
    pages = json_pages(captures, "budejie", "feed", BUDEJIE_SCHEMA, context=CONTEXT)
    good = pages.filter(F.col("ok") & F.col("doc.list").isNotNull())
    return explode_records(good, "doc.list", keep=["seq"], alias="t"), pages


def budejie(captures: DataFrame, topics: DataFrame | None = None, users: DataFrame | None = None,
            themes: DataFrame | None = None) -> dict:
    """New snapshots of the topic, user and theme tables; the last capture of a key wins whole."""
    rows, pages = feed_elements(captures)
    t = F.col("t")
    first_theme = F.try_element_at(t["themes"], F.lit(1))
    topic_rows = rows.select(
        "seq", "position", t["id"].alias("id"), t["type"].alias("type"), t["text"].alias("text"),
        t["user_id"].alias("user_id"), parse_wall(t["create_time"], WALL).alias("create_time"),
        parse_wall(t["passtime"], WALL).alias("passtime"),
        _count(t["love"]).alias("love"), _count(t["hate"]).alias("hate"), _count(t["comment"]).alias("comment"),
        _count(t["repost"]).alias("repost"),
        F.coalesce(first_theme["theme_id"], F.lit("")).alias("theme_id"),
        F.coalesce(first_theme["theme_name"], F.lit("")).alias("theme_name"))
    user_rows = rows.select("seq", "position", t["user_id"].alias("user_id"), t["name"].alias("name"),
                            t["screen_name"].alias("screen_name"), F.col("seq").alias("last_seq"))
    theme_rows = rows.select("seq", "position", F.posexplode(t["themes"]).alias("_p", "th")).select(
        "seq", "position", "_p", F.col("th.theme_id").alias("theme_id"), F.col("th.theme_name").alias("theme_name"),
        F.col("th.theme_type").alias("theme_type"))
    order = ["seq", "position"]
    return {
        "topics": upsert_replace(topics, topic_rows, ["id"], order).drop("seq", "position"),
        "users": upsert_replace(users, user_rows, ["user_id"], order).drop("seq", "position"),
        "themes": upsert_replace(themes, theme_rows, ["theme_id"], order + ["_p"]).drop("seq", "position", "_p"),
        "rejects": rejects_of(pages.filter(~F.col("ok") | F.col("doc.list").isNull()), "malformed"),
    }


def gsx_tutor_review_load(spark: SparkSession, base: str) -> DataFrame:
    return gsx(Tables(spark, base).captures(["gsx"], ["review_list"]))["reviews"]


def budejie_feed_load(spark: SparkSession, base: str) -> DataFrame:
    return budejie(Tables(spark, base).captures(["budejie"], ["feed"]))["topics"]


def feed_user_upsert(spark: SparkSession, base: str) -> DataFrame:
    return budejie(Tables(spark, base).captures(["budejie"], ["feed"]))["users"].select(
        "user_id", "name", "screen_name", "last_seq")
