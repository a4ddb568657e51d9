"""Books found by ISBN (amazon): product pages with labelled detail bullets, and category paths.

The pending ISBNs of the queue are the lookups to make; a product page is a
capture whose entity key is the ISBN.  Detail bullets are ``<b>Label</b>
value`` items; the publisher bullet splits into publisher, edition and date.
Category rows pair each product id on a list page with the path the list
was requested for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.functions.text import strip_ends
from listing_lake.operators.keyed import first_per_key
from listing_lake.operators.seeds import take_pending
from listing_lake.plans.common import Tables, latest_by_seq
from listing_lake.sources.captures import decoded_text, one_per_seq
from listing_lake.sources.html import attribute, elements, strip_tags, text_by_id, unescape_basic

SOURCE = "amazon"
# Detail bullet labels and the column each fills.
BULLETS = {"series": "Series", "age": "Age Range", "language": "Language", "product_size": "开本",
           "standard_id": "ISBN-13", "product_size2": "Product Dimensions", "product_weight": "Shipping Weight"}
# Bindings that also carry the page count.
BINDINGS = ["Paperback", "Hardcover", "纸板书"]

def _bullet_value(bullets: Column, label: str) -> Column:
    hit = F.try_element_at(F.filter(bullets, lambda b: F.contains(b["label"], F.lit(label))), F.lit(1))
    return hit["value"]


def _pages(captures: DataFrame, kind: str) -> DataFrame:
    pages = (captures.filter((F.col("source") == SOURCE) & (F.col("kind") == kind) & (F.col("status") == 200))
             .select("seq", "entity_key", "meta", decoded_text().alias("_html")))
    return one_per_seq(pages).filter(F.col("_html").isNotNull())


def search_results(captures: DataFrame) -> DataFrame:
    """Products that the latest search for each ISBN lists."""
    pages = latest_by_seq(_pages(captures, "search").withColumnRenamed("entity_key", "isbn"), "isbn")
    return pages.select("isbn", F.explode(F.array_distinct(F.regexp_extract_all(
        F.col("_html"), F.lit(r"""(?i)<li\b[^>]*\bdata-asin\s*=\s*["']([^"']+)["']"""), 1))).alias("product_id"))


def books(captures: DataFrame) -> DataFrame:
    """Latest product page of each product that a search for an ISBN lists."""
    pages = _pages(captures, "detail")
    h = F.col("_html")
    bullets = F.transform(elements(h, "li"), lambda li: F.struct(
        strip_ends(unescape_basic(strip_tags(F.regexp_extract(li, r"(?is)<b>(.*?)</b>", 1)))).alias("label"),
        strip_ends(unescape_basic(strip_tags(F.regexp_replace(li, r"(?is)^<li\b[^>]*>\s*<b>.*?</b>", ""))))
        .alias("value")))
    staged = pages.select("seq", "entity_key", "_html", bullets.alias("b"))
    publisher = F.coalesce(_bullet_value(F.col("b"), "Publisher"), F.lit(""))
    before_date = F.substring_index(publisher, "(", 1)  # the line reads "NAME; 第N版 (DATE)"
    binding = F.try_element_at(F.filter("b", lambda x: x["label"].rlike("|".join(BINDINGS))), F.lit(1))
    price = F.regexp_replace(F.coalesce(text_by_id(h, "span", "price"), F.lit("")), "[￥¥,]", "")
    out = staged.select(
        "seq", F.col("entity_key").alias("product_id"),
        strip_ends(F.coalesce(text_by_id(h, "span", "productTitle"), F.lit(""))).alias("product_name"),
        F.regexp_replace(F.coalesce(text_by_id(h, "div", "byline"), F.lit("")), r"[\n\t ]", "").alias("author_name"),
        F.trim(F.substring_index(before_date, ";", 1)).alias("publisher"),
        F.when(publisher.contains(";"), F.translate(F.trim(F.substring_index(before_date, ";", -1)), "第版", ""))
        .otherwise("").alias("version_num"),
        F.when(publisher.contains("("), F.rtrim(F.substring_index(publisher, "(", -1), F.lit(") "))).otherwise("")
        .alias("publish_date"),
        F.coalesce(F.regexp_extract(binding["label"], "(" + "|".join(BINDINGS) + ")", 1), F.lit("")).alias("binding"),
        F.coalesce(binding["value"], F.lit("")).alias("number_of_pages"),
        *[F.coalesce(_bullet_value(F.col("b"), label), F.lit("")).alias(c) for c, label in BULLETS.items()],
        price.alias("sale_price"))
    return search_results(captures).join(latest_by_seq(out, "product_id").drop("seq"), "product_id")


def categories(captures: DataFrame) -> DataFrame:
    pages = _pages(captures, "list")
    items = pages.select("seq", "meta", F.posexplode(F.regexp_extract_all(
        F.col("_html"), F.lit(r"""(?is)<li\b[^>]*\bdata-asin\s*=\s*["'][^"']*["'][^>]*>"""), 0)).alias("position", "li"))
    rows = items.select("seq", "position", attribute(F.col("li"), "data-asin").alias("product_id"),
                        F.try_element_at("meta", F.lit("category_path")).alias("category_path"),
                        F.try_element_at("meta", F.lit("path_name")).alias("path_name"))
    return (first_per_key(rows.filter(F.col("product_id") != ""), ["product_id", "category_path"], ["seq", "position"])
            .select(F.lit(SOURCE).alias("sitename"), "product_id", "category_path", "path_name"))


def load(captures: DataFrame, isbn_queue: DataFrame, k: int = 5) -> dict:
    """Books of the ISBNs taken from the queue, category rows, and the updated queue."""
    taken, updated = take_pending(isbn_queue, k)
    found = books(captures).join(taken.groupBy("isbn").agg(F.min("pkid").alias("pkid")), on="isbn")
    return {"books": found, "categories": categories(captures), "queue": updated,
            "pending_books": books(captures).join(
                isbn_queue.filter("status = 0").groupBy("isbn").agg(F.min("pkid").alias("pkid")), on="isbn")}


def amazon_book_load(spark: SparkSession, base: str) -> DataFrame:
    """Books found by the ISBNs that wait in the queue, one row for each ISBN and product."""
    t = Tables(spark, base)
    return load(t.captures([SOURCE]), t.isbn_queue)["pending_books"]
