"""Singapore job boards whose fields sit in labelled HTML: efinancial (site 14) and monster (site 16).

efinancial marks fields with ``itemprop`` attributes and lists contact
details as ``<label>Name:</label> value`` items; the job id comes from the
URL.  monster pages hold a script variable with the job id (required),
labelled summary blocks and two description blocks: the first is the job's,
the second the company's.  An empty post date means ``as_of``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.functions.clean import any_timestamp
from listing_lake.functions.codes import employment_type
from listing_lake.functions.text import strip_ends
from listing_lake.operators.keyed import first_per_key
from listing_lake.plans.common import AS_OF, Tables
from listing_lake.sources.captures import decoded_text, one_per_seq
from listing_lake.sources.html import elements, inner_of, strip_tags, unescape_basic

EFINANCIAL_SITE_ID = 14
MONSTER_SITE_ID = 16

# Labelled contact items on efinancial pages.
CONTACT_LABELS = {"contact": "Contact", "address": "Address", "phone": "Phone", "email": "Email"}
# Labelled summary blocks on monster pages.
SUMMARY_LABELS = {"location": "Locations", "experience": "Experience", "skills": "Keywords / Skills",
                  "education": "Education", "function": "Function", "role": "Role", "industry": "Industry",
                  "summary": "Summary", "posted_on": "Posted On"}


def _pages(captures: DataFrame, source: str) -> DataFrame:
    pages = (captures.filter((F.col("source") == source) & (F.col("kind") == "detail") & (F.col("status") == 200))
             .select("seq", "url", "meta", decoded_text().alias("_html")))
    return one_per_seq(pages).filter(F.col("_html").isNotNull())


def _text(c: Column) -> Column:
    return strip_ends(unescape_basic(strip_tags(c)))


def itemprop(html: Column, tag: str, name: str) -> Column:
    pattern = r"""(?is)<""" + tag + r"""\b[^>]*\bitemprop\s*=\s*["']""" + name + r"""["'][^>]*>(.*?)</""" + tag + ">"
    return F.coalesce(_text(F.regexp_extract(html, pattern, 1)), F.lit(""))


def labelled_item(html: Column, label: str) -> Column:
    return strip_ends(F.regexp_extract(html, r"(?i)<label>\s*" + label + r":\s*</label>\s*(.+?)</li>", 1))


def _published(text: Column, as_of: str) -> Column:
    return F.when(F.trim(F.coalesce(text, F.lit(""))) == "", F.lit(as_of).cast("timestamp_ntz")).otherwise(
        any_timestamp(text))


def efinancial(captures: DataFrame, as_of: str = AS_OF) -> dict:
    pages = _pages(captures, "efinancial")
    h = F.col("_html")
    job_type_text = itemprop(h, "span", "employmentType")
    rows = pages.select(
        "seq",
        F.regexp_replace(F.regexp_extract("url", r"(?i)\.id(\d+)\?", 1), "^0+(?=\\d)", "").alias("link_id"),
        F.col("url").alias("src_url"), F.try_element_at("meta", F.lit("sector")).alias("job_name"),
        itemprop(h, "h1", "title").alias("job_title"), itemprop(h, "span", "baseSalary").alias("salary"),
        itemprop(h, "span", "address").alias("city_name"), itemprop(h, "span", "name").alias("company_name"),
        F.when(F.contains(job_type_text, F.lit("Full time")), 1).otherwise(0).alias("job_type"),
        employment_type(job_type_text).alias("employment_type"),
        _published(itemprop(h, "span", "datePosted"), as_of).alias("publish_time"),
        F.coalesce(F.try_element_at(elements(inner_of(h, "section", "description"), "div", "well"), F.lit(1)), F.lit(""))
        .alias("job_desc"),
        F.regexp_extract(h, r"""(?is)<section\b[^>]*class\s*=\s*["']brandInfo["'].*?<img\b[^>]*\bsrc\s*=\s*["']([^"']*)["']""",
                         1).alias("logo_url"),
        *[labelled_item(h, label).alias(name) for name, label in CONTACT_LABELS.items()],
        F.regexp_extract(h, r"""(?i)<label>\s*Website:\s*</label>\s*<a href=["']([^"']+)["']""", 1).alias("website"))
    rows = rows.filter(F.col("link_id") != "")
    jobs = first_per_key(rows, ["link_id"], ["seq"]).drop("seq")
    companies = first_per_key(rows.filter(F.col("company_name") != "").select(
        "seq", F.lower("company_name").alias("name_key"), "company_name", "address", "website", "logo_url", "phone",
        F.col("city_name").alias("area_name")), ["name_key"], ["seq"]).drop("seq")
    return {"jobs": jobs, "companies": companies}


def summary_block(html: Column, label: str) -> Column:
    pattern = (r"""(?is)<strong>\s*""" + label.replace("/", r"\/") + r"""\s*</strong>\s*</h2>\s*</div>\s*"""
               r"""<div\b[^>]*class\s*=\s*["']ns_jobsum_txt["'][^>]*>(.*?)</div>""")
    return strip_ends(F.regexp_extract(html, pattern, 1))


def monster(captures: DataFrame, as_of: str = AS_OF) -> dict:
    pages = _pages(captures, "monster")
    h = F.col("_html")
    descs = elements(h, "div", "ns_jobdesc")
    rows = pages.select(
        "seq", F.regexp_extract(h, r"(?m)^\s*var foldr = '(.+)';", 1).alias("link_id"), F.col("url").alias("src_url"),
        _text(F.coalesce(inner_of(inner_of(h, "div", "ns_jd_headingbig"), "strong"), F.lit(""))).alias("job_title"),
        F.regexp_extract(h, r"""(?is)class\s*=\s*["']ns_jd_comp_logo["'][^>]*>\s*<img\b[^>]*\bsrc\s*=\s*["']([^"']*)["']""",
                         1).alias("logo_url"),
        _text(F.coalesce(inner_of(h, "span", "ns_comp_name"), F.lit(""))).alias("company_name"),
        *[summary_block(h, label).alias(name) for name, label in SUMMARY_LABELS.items()],
        F.coalesce(F.try_element_at(descs, F.lit(1)), F.lit("")).alias("job_desc"),
        F.coalesce(F.try_element_at(descs, F.lit(2)), F.lit("")).alias("company_desc"))
    rows = rows.filter(F.col("link_id") != "").withColumn("publish_time", _published(F.col("posted_on"), as_of))
    jobs = first_per_key(rows.withColumn("job_desc", F.concat("summary", F.lit("<p>"), "job_desc")),
                         ["link_id"], ["seq"]).drop("seq")
    companies = first_per_key(rows.filter(F.col("company_name") != "").select(
        "seq", F.lower("company_name").alias("name_key"), "company_name", "industry", "logo_url", "company_desc"),
        ["name_key"], ["seq"]).drop("seq")
    return {"jobs": jobs, "companies": companies}


def table_row_value(html: Column, label: str) -> Column:
    """Text of the cell after a ``<td>label</td>`` cell ('' when absent)."""
    pattern = r"(?is)<td\b[^>]*>\s*" + label + r"\s*</td>\s*<td\b[^>]*>(.*?)</td>"
    return strip_ends(unescape_basic(strip_tags(F.regexp_extract(html, pattern, 1))))


def mytechlogy(captures: DataFrame, as_of: str = AS_OF) -> dict:
    """Jobs and companies from mytechlogy pages (site 15).

    Fields the pages do not carry (salary, address, phone, website, logo)
    take their '' defaults.
    """
    pages = _pages(captures, "mytechlogy")
    h = F.col("_html")
    location = table_row_value(h, "Location")
    rows = pages.select(
        "seq", F.coalesce(F.regexp_extract(h, r"""(?is)<input\b[^>]*\bid\s*=\s*["']uid["'][^>]*\bvalue\s*=\s*["']([^"']*)["']""",
                                           1), F.lit("")).alias("link_id"),
        F.col("url").alias("src_url"), F.try_element_at("meta", F.lit("sector")).alias("job_name"),
        _text(F.coalesce(inner_of(h, "h1", "entry-title"), F.lit(""))).alias("job_title"),
        _text(F.coalesce(inner_of(h, "span", "entry-author"), F.lit(""))).alias("company_name"),
        F.when(F.instr(location, ", ") > 0, F.substring_index(location, ", ", 1)).otherwise(location).alias("city_name"),
        _published(table_row_value(h, "Posted"), as_of).alias("publish_time"),
        F.coalesce(F.try_element_at(elements(inner_of(h, "div", "mt_content1"), "div", "mt_content1"), F.lit(1)),
                   F.try_element_at(elements(h, "div", "mt_content1"), F.lit(1)), F.lit("")).alias("job_desc"),
        *[F.lit("").alias(c) for c in ("salary", "address", "phone", "website", "logo_url")])
    rows = rows.filter(F.col("link_id") != "")
    jobs = first_per_key(rows, ["link_id"], ["seq"]).drop("seq")
    companies = first_per_key(rows.filter(F.col("company_name") != "").select(
        "seq", F.lower("company_name").alias("name_key"), "company_name", "address", "website", "logo_url", "phone",
        F.col("city_name").alias("area_name")), ["name_key"], ["seq"]).drop("seq")
    return {"jobs": jobs, "companies": companies}


def mytechlogy_job_load(spark: SparkSession, base: str) -> DataFrame:
    return mytechlogy(Tables(spark, base).captures(["mytechlogy"], ["detail"]))["jobs"]


def efinancial_job_load(spark: SparkSession, base: str) -> DataFrame:
    return efinancial(Tables(spark, base).captures(["efinancial"], ["detail"]))["jobs"]


def monster_job_load(spark: SparkSession, base: str) -> DataFrame:
    return monster(Tables(spark, base).captures(["monster"], ["detail"]))["jobs"]
