"""Site 4 (ganji): JSON list pages, JSON detail pages and HTML category pages.

The incremental harvest reads each seed's list pages, cuts them at the seed's
high-water mark, drops reposts, and joins every kept post to its latest
detail page and its category page.  The smaller jobs here expose single steps
of that harvest (mark cut, mark advance, repost fold, company refresh, routing,
area and coordinate cleaning, missing detail pages) over all list posts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.functions.codes import flag_is_one, flag_not_zero
from listing_lake.functions.shape import first_failed
from listing_lake.functions.text import clean_company_name
from listing_lake.functions.timefmt import as_long, epoch_to_wall, wall_seconds
from listing_lake.operators.keyed import first_per_key
from listing_lake.operators.marks import advance_marks, cut_before_stop, run_candidates
from listing_lake.operators.reposts import fold_keep
from listing_lake.plans.common import (COMPANY_REFRESH_SECONDS, REPOST_GAP_SECONDS, Tables, area_code_of,
                                       category_map, latest_by_seq, prior_post_state, rejects_of)
from listing_lake.sources.payloads import explode_records, json_pages

SITE_ID = 4
SOURCE = "ganji"

# Expected-result SQL (DuckDB dialect) over the tables registered as views: every list post, position by position.
LIST_POSTS_SQL = """
WITH pages AS (
  SELECT seq, seed_id, run_id, page, body FROM (
    SELECT seq, seed_id, run_id, page, body, row_number() OVER (PARTITION BY seq) AS copy
    FROM captures WHERE source = 'ganji' AND kind = 'list' AND status = 200)
  WHERE copy = 1),
docs AS (
  SELECT seq, seed_id, run_id, page, try(decode(body)) AS doc FROM pages),
valid AS (
  SELECT * FROM docs WHERE doc IS NOT NULL AND json_valid(doc) AND json_type(doc, '$.posts') = 'ARRAY'),
posts AS (
  SELECT seq, seed_id, run_id, page, i AS position, json_extract(doc, '$.posts[' || i || ']') AS p
  FROM valid, range(0, CAST(json_array_length(doc, '$.posts') AS BIGINT)) AS r(i))
"""

MISSING_DETAILS_SQL = LIST_POSTS_SQL + """,
named AS (
  SELECT seq, position, json_extract_string(p, '$.puid') AS link_id, json_extract_string(p, '$.detail_url') AS url
  FROM posts WHERE coalesce(json_extract_string(p, '$.puid'), '') <> ''),
firsts AS (
  SELECT link_id, url, row_number() OVER (PARTITION BY link_id ORDER BY seq, position) AS rn FROM named)
SELECT link_id, url AS detail_url FROM firsts
WHERE rn = 1 AND link_id NOT IN (
  SELECT entity_key FROM captures WHERE source = 'ganji' AND kind = 'detail' AND entity_key IS NOT NULL)
"""

RESOLVE_POST_AREAS_SQL = LIST_POSTS_SQL + """,
labels AS (SELECT city, district, min(code) AS code FROM area_labels WHERE source = 'ganji' GROUP BY city, district),
coded AS (
  SELECT seq, position,
         coalesce(e.code, c.code) AS code
  FROM posts
  LEFT JOIN labels e ON e.city = json_extract_string(p, '$.city')
                    AND e.district = json_extract_string(p, '$.district_name')
  LEFT JOIN labels c ON c.city = json_extract_string(p, '$.city') AND c.district = '')
SELECT seq, CAST(position AS INTEGER) AS position,
       CASE WHEN regexp_full_match(code, '[0-9]{4}') THEN code ELSE substr(code, 1, 4) END AS city_code,
       CASE WHEN regexp_full_match(code, '[0-9]{6}') THEN code ELSE '' END AS district_code
FROM coded WHERE regexp_full_match(code, '[0-9]{4}') OR regexp_full_match(code, '[0-9]{6}')
"""

COMPANY_COORDINATES_SQL = LIST_POSTS_SQL + """,
texts AS (
  SELECT seq, position, trim(json_extract_string(p, '$.latlng')) AS j,
         regexp_replace(trim(json_extract_string(p, '$.CompanyLatLng')), '^b', '') AS c
  FROM posts),
parts AS (
  SELECT seq, position,
         CASE WHEN strpos(j, ',') > 0 THEN TRY_CAST(trim(split_part(j, ',', 1)) AS DOUBLE) END AS ja,
         CASE WHEN strpos(j, ',') > 0 THEN TRY_CAST(trim(substr(j, strpos(j, ',') + 1)) AS DOUBLE) END AS jb,
         CASE WHEN strpos(c, ',') > 0 THEN TRY_CAST(trim(split_part(c, ',', 1)) AS DOUBLE) END AS ca,
         CASE WHEN strpos(c, ',') > 0 THEN TRY_CAST(trim(substr(c, strpos(c, ',') + 1)) AS DOUBLE) END AS cb
  FROM texts),
pairs AS (
  SELECT seq, position,
         CASE WHEN ja IS NOT NULL AND jb IS NOT NULL THEN ja END AS job_lat,
         CASE WHEN ja IS NOT NULL AND jb IS NOT NULL THEN jb END AS job_lng,
         CASE WHEN ca IS NOT NULL AND cb IS NOT NULL THEN ca END AS a,
         CASE WHEN ca IS NOT NULL AND cb IS NOT NULL THEN cb END AS b
  FROM parts)
SELECT seq, CAST(position AS INTEGER) AS position, job_lat, job_lng,
       CASE WHEN a > b THEN b ELSE a END AS company_lat, CASE WHEN a > b THEN a ELSE b END AS company_lng
FROM pairs
"""

SUPPRESS_REPOSTS_SQL = "WITH RECURSIVE" + LIST_POSTS_SQL.replace("WITH", "", 1) + """,
sightings AS (
  SELECT seq, position, json_extract_string(p, '$.puid') AS link_id,
         TRY_CAST(json_extract_string(p, '$.postunixtime') AS BIGINT) AS post_time
  FROM posts),
timed AS (
  SELECT sightings.*, row_number() OVER (PARTITION BY link_id ORDER BY seq, position) AS rn,
         (SELECT max(post_unix_time) FROM repost_state r WHERE r.site_id = 4 AND r.link_id = sightings.link_id) AS prior
  FROM sightings WHERE post_time IS NOT NULL),
walk AS (
  SELECT link_id, rn, seq, position, post_time,
         (prior IS NULL OR post_time - prior > 36000) AS kept,
         CASE WHEN prior IS NULL OR post_time - prior > 36000 THEN post_time ELSE prior END AS state
  FROM timed WHERE rn = 1
  UNION ALL
  SELECT t.link_id, t.rn, t.seq, t.position, t.post_time,
         (w.state IS NULL OR t.post_time - w.state > 36000),
         CASE WHEN w.state IS NULL OR t.post_time - w.state > 36000 THEN t.post_time ELSE w.state END
  FROM walk w JOIN timed t ON t.link_id = w.link_id AND t.rn = w.rn + 1)
SELECT seq, CAST(position AS INTEGER) AS position, link_id, post_time FROM walk WHERE kept
"""

REFRESH_COMPANIES_SQL = "WITH RECURSIVE" + LIST_POSTS_SQL.replace("WITH", "", 1) + """,
fetched AS (
  SELECT seq, min(fetched_at) AS fetched_at FROM captures WHERE source = 'ganji' AND kind = 'list' GROUP BY seq),
sightings AS (
  SELECT posts.seq, position, json_extract_string(p, '$.company_id') AS company_id, f.fetched_at
  FROM posts JOIN fetched f USING (seq)
  WHERE coalesce(json_extract_string(p, '$.company_id'), '') <> ''),
timed AS (
  SELECT sightings.*, row_number() OVER (PARTITION BY company_id ORDER BY seq, position) AS rn,
         (SELECT max(last_modify_time) FROM company_state c
          WHERE c.site_id = 4 AND c.company_link = sightings.company_id) AS prior
  FROM sightings),
walk AS (
  SELECT company_id, rn, seq, position, fetched_at,
         (prior IS NULL OR date_diff('second', prior, fetched_at) >= 720000) AS kept,
         CASE WHEN prior IS NULL OR date_diff('second', prior, fetched_at) >= 720000 THEN fetched_at ELSE prior END
           AS state
  FROM timed WHERE rn = 1
  UNION ALL
  SELECT t.company_id, t.rn, t.seq, t.position, t.fetched_at,
         (w.state IS NULL OR date_diff('second', w.state, t.fetched_at) >= 720000),
         CASE WHEN w.state IS NULL OR date_diff('second', w.state, t.fetched_at) >= 720000 THEN t.fetched_at
              ELSE w.state END
  FROM walk w JOIN timed t ON t.company_id = w.company_id AND t.rn = w.rn + 1)
SELECT seq, CAST(position AS INTEGER) AS position, company_id, fetched_at FROM walk WHERE kept
"""

CUT_AT_MARK_SQL = LIST_POSTS_SQL + """,
marked AS (
  SELECT posts.*, TRY_CAST(json_extract_string(p, '$.postunixtime') AS BIGINT) AS post_time,
         coalesce(json_extract_string(p, '$.icons.hot') <> '0', false)
           OR coalesce(json_extract_string(p, '$.icons.ding') <> '0', false) AS promoted,
         coalesce(s.publish_time, 0) AS mark
  FROM posts LEFT JOIN city_seeds s USING (seed_id)),
flagged AS (
  SELECT *, sum(CASE WHEN NOT promoted AND post_time <= mark THEN 1 ELSE 0 END)
              OVER (PARTITION BY seed_id, run_id ORDER BY page NULLS FIRST, seq, position
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stops
  FROM marked)
SELECT seq, CAST(position AS INTEGER) AS position, seed_id, run_id, json_extract_string(p, '$.puid') AS link_id,
       post_time, promoted
FROM flagged WHERE stops = 0
"""

SEED_MARK_UPDATE_SQL = LIST_POSTS_SQL + """,
timed AS (
  SELECT seed_id, run_id, page, seq, position,
         coalesce(TRY_CAST(json_extract_string(p, '$.postunixtime') AS BIGINT),
                  TRY_CAST(trunc(TRY_CAST(json_extract_string(p, '$.postunixtime') AS DECIMAL(38,6))) AS BIGINT))
           AS post_time,
         coalesce(json_extract_string(p, '$.icons.hot') <> '0', false)
           OR coalesce(json_extract_string(p, '$.icons.ding') <> '0', false) AS promoted
  FROM posts),
firsts AS (
  SELECT seed_id, post_time,
         row_number() OVER (PARTITION BY seed_id, run_id ORDER BY page NULLS FIRST, seq, position) AS rn
  FROM timed WHERE NOT promoted),
best AS (SELECT seed_id, max(post_time) AS best FROM firsts WHERE rn = 1 GROUP BY seed_id)
SELECT s.seed_id, CAST(greatest(s.publish_time, b.best) AS BIGINT) AS publish_time,
       greatest(s.publish_time, b.best) IS DISTINCT FROM s.publish_time AS changed
FROM city_seeds s LEFT JOIN best b USING (seed_id)
"""

JOB_TYPE_ROUTING_SQL = LIST_POSTS_SQL + """
SELECT seq, CAST(position AS INTEGER) AS position, json_extract_string(p, '$.puid') AS link_id,
       CASE WHEN trim(json_extract_string(p, '$.CategoryId')) = '3' THEN 2 ELSE 1 END AS job_type,
       CASE WHEN trim(json_extract_string(p, '$.CategoryId')) = '3' THEN 'parttime' ELSE 'fulltime' END AS route
FROM posts
"""

COMPANY_VERIFICATION_FLAGS_SQL = LIST_POSTS_SQL + """
SELECT seq, CAST(position AS INTEGER) AS position, json_extract_string(p, '$.company_id') AS company_id,
       coalesce(json_extract_string(p, '$.icons.yan') = '1', false) AS yan,
       coalesce(json_extract_string(p, '$.icons.tianlv') = '1', false) AS fangxin
FROM posts
"""

LIST_SCHEMA = (
    "total STRING, posts ARRAY<STRUCT<puid: STRING, CategoryId: STRING, postunixtime: STRING, title: STRING, "
    "CompanyNameText: STRING, company_id: STRING, icons: MAP<STRING, STRING>, "
    "price: STRUCT<t: STRING, v: STRING>, welfare: STRING, city: STRING, district_name: STRING, "
    "street_name: STRING, latlng: STRING, CompanyLatLng: STRING, detail_url: STRING>>"
)

DETAIL_SCHEMA = (
    "status STRING, errMessage STRING, job STRUCT<puid: STRING, Relation: STRING, Mobile: STRING, "
    "Email: STRING, JobDesc: STRING, Eduacation: STRING, Exercise: STRING, Number: STRING, "
    "CompanyName: STRING, CompanyAddress: STRING, CompanyScale: STRING, Industry: STRING>"
)

# What a post needs to be harvested, in order.
POST_RULES = [("company", "company_name <> ''"), ("category", "trim(category_id) IN ('2', '3')")]

LIST_CONTEXT = ["seq", "source", "kind", "run_id", "seed_id", "page", "entity_key", "url", "fetched_at", "meta"]


def list_pages(captures: DataFrame, dedupe: bool = True) -> DataFrame:
    """Site 4 list captures with HTTP 200, parsed; ``ok`` tells whether the JSON parsed."""
    return json_pages(captures, SOURCE, "list", LIST_SCHEMA, context=LIST_CONTEXT, dedupe=dedupe)


def list_posts(captures: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per post of every parsed list page, with its 0-based position.

    Adds ``post_time`` (epoch seconds) and ``promoted`` (icons ``hot`` or
    ``ding`` present and not '0').
    """
    pages = list_pages(captures, dedupe).filter("ok")
    posts = explode_records(pages, "doc.posts", keep=["seq", "run_id", "seed_id", "page", "fetched_at", "meta"],
                            alias="p")
    p = F.col("p")
    return posts.select(
        "seq", "position", "run_id", "seed_id", "page", "fetched_at", "meta",
        p["puid"].alias("puid"),
        p["CategoryId"].alias("category_id"),
        as_long(p["postunixtime"]).alias("post_time"),
        p["title"].alias("title"),
        p["CompanyNameText"].alias("company_name"),
        p["company_id"].alias("company_id"),
        p["icons"].alias("icons"),
        p["price"].alias("price"),
        p["welfare"].alias("welfare"),
        p["city"].alias("city"),
        p["district_name"].alias("district_name"),
        p["street_name"].alias("street_name"),
        p["latlng"].alias("latlng"),
        p["CompanyLatLng"].alias("company_latlng"),
        p["detail_url"].alias("detail_url"),
        (flag_not_zero(F.try_element_at(p["icons"], F.lit("hot")))
         | flag_not_zero(F.try_element_at(p["icons"], F.lit("ding")))).alias("promoted"),
    )


def job_type_of(category_id) -> F.Column:
    """Category 2 is full-time (1), category 3 part-time (2); anything else defaults to 1."""
    cat = F.trim(category_id.cast("string"))
    return F.when(cat == "3", F.lit(2)).otherwise(F.lit(1))


def seed_marks(city_seeds: DataFrame) -> DataFrame:
    return city_seeds.select("seed_id", F.coalesce("publish_time", F.lit(0)).cast("bigint").alias("mark"))


def cut_posts(posts: DataFrame, city_seeds: DataFrame, order_cols, flag: str | None = None) -> DataFrame:
    """Posts before each run's first unpromoted post at or before the seed's mark."""
    marked = (posts.join(seed_marks(city_seeds), on="seed_id", how="left")
                   .withColumn("mark", F.coalesce("mark", F.lit(0)).cast("bigint")))
    stop = (~F.col("promoted")) & (F.col("post_time") <= F.col("mark"))
    return cut_before_stop(marked, ["seed_id", "run_id"], order_cols, stop, flag)


# ---------------------------------------------------------------- single steps

def route_jobs(captures: DataFrame) -> DataFrame:
    """Every list post with its job type and the table it is routed to."""
    posts = list_posts(captures)
    jt = job_type_of(F.col("category_id"))
    return posts.select("seq", "position", F.col("puid").alias("link_id"), jt.alias("job_type"),
                        F.when(jt == 1, F.lit("fulltime")).otherwise(F.lit("parttime")).alias("route"))


def cut_at_mark_rows(captures: DataFrame, city_seeds: DataFrame) -> DataFrame:
    posts = list_posts(captures)
    kept = cut_posts(posts, city_seeds, ["page", "seq", "position"])
    return kept.select("seq", "position", "seed_id", "run_id", F.col("puid").alias("link_id"),
                       F.col("post_time"), F.col("promoted"))


def suppress_post_reposts(captures: DataFrame, repost_state: DataFrame):
    """Kept sightings of list posts and the new repost state (site 4)."""
    posts = list_posts(captures).select("seq", "position", F.col("puid").alias("link_id"), "post_time")
    kept, state = fold_keep(posts, ["link_id"], ["seq", "position"], "post_time",
                            prior_post_state(repost_state, SITE_ID), "post_unix_time", REPOST_GAP_SECONDS)
    state = state.select(F.lit(SITE_ID).alias("site_id"), "link_id", "post_unix_time")
    return kept.select("seq", "position", "link_id", "post_time"), state


def refresh_company_rows(captures: DataFrame, company_state: DataFrame):
    """Company sightings to emit (new, or at least 200 hours after the last emission)."""
    posts = (list_posts(captures)
             .filter(F.col("company_id").isNotNull() & (F.col("company_id") != ""))
             .select("seq", "position", "company_id", "fetched_at",
                     wall_seconds(F.col("fetched_at")).alias("_t")))
    prior = (company_state.filter(F.col("site_id") == SITE_ID)
             .select(F.col("company_link").alias("company_id"),
                     wall_seconds(F.col("last_modify_time")).alias("_t_state")))
    kept, state = fold_keep(posts, ["company_id"], ["seq", "position"], "_t", prior, "_t_state",
                            COMPANY_REFRESH_SECONDS, strict=False, payload=["fetched_at"])
    state = state.select(F.lit(SITE_ID).alias("site_id"), F.col("company_id").alias("company_link"),
                         F.timestamp_add("SECOND", F.col("_t_state"),
                                         F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
                         .alias("last_modify_time"))
    return kept.select("seq", "position", "company_id", "fetched_at"), state


def new_seed_marks(captures: DataFrame, city_seeds: DataFrame) -> DataFrame:
    """Every seed with its new mark: the greatest of the old one and its runs' first unpromoted post."""
    posts = list_posts(captures)
    cands = run_candidates(posts, ["seed_id", "run_id"], ["page", "seq", "position"], "post_time", "promoted")
    out = advance_marks(city_seeds.select("seed_id", "publish_time"), "seed_id", "publish_time", cands)
    return out.select("seed_id", F.col("publish_time").cast("bigint"), "changed")


def missing_detail_posts(captures: DataFrame) -> DataFrame:
    """Posts whose detail page no capture holds, with the detail URL of the first post."""
    posts = (list_posts(captures).filter(F.col("puid").isNotNull() & (F.col("puid") != ""))
             .select("seq", "position", "puid", "detail_url"))
    held = (captures.filter((F.col("source") == SOURCE) & (F.col("kind") == "detail"))
            .select(F.col("entity_key").alias("puid")).distinct())
    first = first_per_key(posts, ["puid"], ["seq", "position"])
    return (first.join(held, on="puid", how="left_anti")
                 .select(F.col("puid").alias("link_id"), "detail_url"))


def resolve_areas(captures: DataFrame, area_labels: DataFrame) -> DataFrame:
    """City and district codes of each post; posts without a usable code drop.

    A post takes the least code among labels with its city and district, else
    among labels with its city and an empty district.  Four digits name a
    city; six digits a district whose first four digits are its city.
    """
    posts = list_posts(captures).select("seq", "position", "city", "district_name")
    labels = area_labels.filter(F.col("source") == SOURCE).select("city", "district", "code")
    by_district = (labels.groupBy("city", "district").agg(F.min("code").alias("code")))
    exact = by_district.select(F.col("city").alias("_c1"), F.col("district").alias("_d1"),
                               F.col("code").alias("_code1"))
    city_only = by_district.filter(F.col("district") == "").select(F.col("city").alias("_c2"),
                                                                   F.col("code").alias("_code2"))
    joined = (posts.join(exact, (F.col("city") == F.col("_c1")) & (F.col("district_name") == F.col("_d1")), "left")
                   .join(city_only, F.col("city") == F.col("_c2"), "left"))
    code = F.coalesce(F.col("_code1"), F.col("_code2"))
    is_city = code.rlike(r"^[0-9]{4}$")
    is_district = code.rlike(r"^[0-9]{6}$")
    return (joined.withColumn("_code", code)
            .filter(F.coalesce(is_city | is_district, F.lit(False)))
            .select("seq", "position",
                    F.when(is_city, F.col("_code")).otherwise(F.substring(F.col("_code"), 1, 4)).alias("city_code"),
                    F.when(is_district, F.col("_code")).otherwise(F.lit("")).alias("district_code")))


def _split_pair(text, strip_b: bool):
    t = F.trim(text)
    if strip_b:
        t = F.regexp_replace(t, r"^b", "")
    pos = F.instr(t, ",")
    a = (F.trim(F.substring_index(t, ",", 1))).try_cast("double")
    b = (F.trim(F.substring(t, pos + 1, 1 << 30))).try_cast("double")
    ok = (pos > 0) & a.isNotNull() & b.isNotNull()
    return F.when(ok, a), F.when(ok, b)


def coordinates(captures: DataFrame) -> DataFrame:
    """Job and company coordinates as latitude/longitude doubles.

    Jobs carry ``lat,lng``.  Company values lose one leading ``b``, split on
    the first comma and swap when the first number is the larger one (the
    longitude comes first for China).
    """
    posts = list_posts(captures)
    jlat, jlng = _split_pair(F.col("latlng"), strip_b=False)
    ca, cb = _split_pair(F.col("company_latlng"), strip_b=True)
    swap = ca > cb
    return posts.select("seq", "position", jlat.alias("job_lat"), jlng.alias("job_lng"),
                        F.when(swap, cb).otherwise(ca).alias("company_lat"),
                        F.when(swap, ca).otherwise(cb).alias("company_lng"))


def verification_flags(captures: DataFrame) -> DataFrame:
    """Company verification flags from post icons: ``yan`` and ``tianlv`` equal to '1'."""
    posts = list_posts(captures)
    return posts.select("seq", "position", "company_id",
                        flag_is_one(F.try_element_at("icons", F.lit("yan"))).alias("yan"),
                        flag_is_one(F.try_element_at("icons", F.lit("tianlv"))).alias("fangxin"))


# ---------------------------------------------------------------- the harvest

def detail_pages(captures: DataFrame) -> DataFrame:
    """Latest detail page per post among those whose envelope reports success (status 0)."""
    pages = json_pages(captures, SOURCE, "detail", DETAIL_SCHEMA,
                       context=["seq", "entity_key", "fetched_at"])
    good = pages.filter(F.col("ok") & (F.trim(F.col("doc.status")) == "0"))
    return latest_by_seq(good.select(F.col("entity_key").alias("puid"), "seq", F.col("doc.job").alias("job")),
                         "puid")


def category_pages(captures: DataFrame, job_categories: DataFrame) -> DataFrame:
    """Job category of each post from its category page's ``/zpCODE/`` link (latest mapped page)."""
    pages = (captures.filter((F.col("source") == SOURCE) & (F.col("kind") == "category")
                             & (F.col("status") == 200))
             .select("seq", F.col("entity_key").alias("puid"),
                     F.regexp_extract(F.col("body").cast("string"), r"""href=["']?/zp([^/"'>]+)/""", 1)
                     .alias("source_code")))
    mapped = pages.join(category_map(job_categories, SOURCE), on="source_code", how="inner")
    return latest_by_seq(mapped.select("puid", "seq", "job_code", "job_name").dropDuplicates(["seq"]), "puid") \
        .select("puid", "job_code", "job_name")


def harvest(captures: DataFrame, city_seeds: DataFrame, repost_state: DataFrame,
            job_categories: DataFrame, city_codes: DataFrame, reuse: bool = False) -> dict:
    """The site 4 incremental harvest.

    Returns ``jobs`` (one row per kept post), ``companies`` (company rows of the
    kept posts' details), ``routed`` (jobs with their target table),
    ``repost_state`` and ``seed_marks`` (the new state) and ``rejects``
    (list pages whose body did not parse).  With ``reuse`` the parsed posts
    and the kept sightings are persisted (memory, spilling to disk) so that
    writing every entity parses the pages once; ``cached`` lists the frames
    to unpersist afterwards.
    """
    pages = list_pages(captures)
    posts = list_posts(captures)
    cached = []
    if reuse:
        posts = posts.persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(posts)
    cut = cut_posts(posts, city_seeds, ["seq", "position"])
    required = cut.filter(first_failed(POST_RULES).isNull())
    payload = ["seed_id", "title", "company_name", "category_id", "city", "company_id"]
    kept, state = fold_keep(required.select("puid", "seq", "position", "post_time", *payload),
                            ["puid"], ["seq", "position"], "post_time",
                            prior_post_state(repost_state, SITE_ID).withColumnRenamed("link_id", "puid"),
                            "post_unix_time", REPOST_GAP_SECONDS, payload=payload)
    if reuse:
        kept = kept.persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(kept)
    details = detail_pages(captures)
    cats = category_pages(captures, job_categories)
    joined = kept.join(details.select("puid", "job"), on="puid", how="inner").join(cats, on="puid", how="inner")
    joined = area_code_of(joined, "city", city_codes)
    jobs = joined.select(
        F.col("puid").alias("link_id"), "seed_id",
        epoch_to_wall(F.col("post_time")).alias("publish_time"),
        F.col("title").alias("job_title"), "company_name", "job_code",
        job_type_of(F.col("category_id")).cast("int").alias("job_type"),
        "area_code")
    companies = joined.select(
        F.lit(SITE_ID).alias("site_id"), "company_id",
        clean_company_name(F.coalesce(F.col("job.CompanyName"), F.col("company_name"))).alias("company_name"),
        F.col("job.CompanyAddress").alias("address"), F.col("job.CompanyScale").alias("scale"),
        F.col("job.Industry").alias("industry"), "area_code")
    routed = jobs.withColumn("route", F.when(F.col("job_type") == 1, F.lit("fulltime")).otherwise(F.lit("parttime")))
    cands = run_candidates(posts, ["seed_id", "run_id"], ["page", "seq", "position"], "post_time", "promoted")
    marks = advance_marks(city_seeds.select("seed_id", "publish_time"), "seed_id", "publish_time", cands).select(
        "seed_id", F.col("publish_time").cast("bigint"), "changed")
    return {
        "jobs": jobs,
        "companies": companies,
        "routed": routed,
        "repost_state": state.select(F.lit(SITE_ID).alias("site_id"), F.col("puid").alias("link_id"),
                                     "post_unix_time"),
        "seed_marks": marks,
        "rejects": rejects_of(pages.filter(~F.col("ok")), "malformed"),
        "cached": cached,
    }


# ---------------------------------------------------------------- entry points

def _tables(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


def ganji_job_harvest(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return harvest(t.captures([SOURCE]), t.city_seeds, t.repost_state, t.job_categories, t.city_codes)["jobs"]


def job_type_routing(spark: SparkSession, base: str) -> DataFrame:
    return route_jobs(_tables(spark, base).captures([SOURCE], ["list"]))


def cut_at_mark(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return cut_at_mark_rows(t.captures([SOURCE], ["list"]), t.city_seeds)


def suppress_reposts(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return suppress_post_reposts(t.captures([SOURCE], ["list"]), t.repost_state)[0]


def refresh_companies(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return refresh_company_rows(t.captures([SOURCE], ["list"]), t.company_state)[0]


def seed_mark_update(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return new_seed_marks(t.captures([SOURCE], ["list"]), t.city_seeds)


def missing_details(spark: SparkSession, base: str) -> DataFrame:
    return missing_detail_posts(_tables(spark, base).captures([SOURCE], ["list", "detail"]))


def resolve_post_areas(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return resolve_areas(t.captures([SOURCE], ["list"]), t.area_labels)


def company_coordinates(spark: SparkSession, base: str) -> DataFrame:
    return coordinates(_tables(spark, base).captures([SOURCE], ["list"]))


def company_verification_flags(spark: SparkSession, base: str) -> DataFrame:
    return verification_flags(_tables(spark, base).captures([SOURCE], ["list"]))
