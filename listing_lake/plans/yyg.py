"""Raffle rounds (yyg): HTML round pages joined to wrapped, loosely quoted purchase lists.

A purchase list is repaired into JSON (call wrapper removed, single quotes
swapped) and counts only when its envelope code is 0.  Each purchase needs
the round of its period, taken from the latest round page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.functions.timefmt import parse_wall
from listing_lake.operators.keyed import insert_if_absent
from listing_lake.plans.common import Tables, latest_by_seq, rejects_of
from listing_lake.sources.captures import decoded_text, one_per_seq
from listing_lake.sources.html import text_of
from listing_lake.sources.payloads import is_json_object, parse_json, repair_near_json

SOURCE = "yyg"
PURCHASES_SCHEMA = ("Rows ARRAY<STRUCT<userName: STRING, buyNum: STRING, buyTime: STRING, "
                    "buyIP: STRING, buyDevice: STRING>>")


def rounds(captures: DataFrame) -> DataFrame:
    """Latest round page per period: period id, goods name, lucky code and winner."""
    pages = one_per_seq(captures.filter((F.col("source") == SOURCE) & (F.col("kind") == "round")
                                        & (F.col("status") == 200))
                        .select("seq", "entity_key", decoded_text().alias("_html")))
    h2 = text_of(F.col("_html"), "h2")
    period = F.regexp_extract(h2, r"\(第(\d+)云\)", 1)
    rows = pages.select("seq", F.when(period != "", period).alias("period_id"),
                        F.trim(F.when(F.instr(h2, ") ") > 0, F.substring(h2, F.instr(h2, ") ") + 2, 1 << 30))
                               .otherwise(F.lit(""))).alias("good_name"),
                        F.trim(text_of(F.col("_html"), "span", "code")).alias("lucky_code"),
                        F.trim(text_of(F.col("_html"), "span", "user")).alias("winner"))
    return latest_by_seq(rows.filter(F.col("period_id").isNotNull()), "period_id")


def load(captures: DataFrame, stored: DataFrame | None = None) -> dict:
    """Purchases joined to their rounds, round rows and unrepairable payloads."""
    pages = one_per_seq(captures.filter((F.col("source") == SOURCE) & (F.col("kind") == "purchases")
                                        & (F.col("status") == 200))
                        .select("seq", "source", "kind", "run_id", "seed_id", "entity_key", "url", "meta",
                                repair_near_json(decoded_text()).alias("_t")))
    ok = F.coalesce(is_json_object(F.col("_t")), F.lit(False))
    doc = parse_json(F.col("_t"), PURCHASES_SCHEMA)
    parsed = pages.select("*", ok.alias("ok"), F.when(ok, doc).alias("doc"))
    code = F.trim(F.coalesce(F.get_json_object(F.col("_t"), "$.Code"), F.get_json_object(F.col("_t"), "$.code")))
    success = F.col("ok") & F.coalesce(code == "0", F.lit(False))
    good = parsed.filter(success)
    rows = good.select("seq", F.col("entity_key").alias("period_id"),
                       F.try_element_at("meta", F.lit("good_id")).alias("good_id"),
                       F.posexplode("doc.Rows").alias("position", "r"))
    r = F.col("r")
    purchases = rows.select("seq", "position", "period_id", "good_id", r["userName"].alias("user_name"),
                            r["buyNum"].try_cast("int").alias("invoke_times"),
                            parse_wall(r["buyTime"], "yyyy-MM-dd HH:mm:ss").alias("invoke_time"),
                            r["buyIP"].alias("invoke_ip"), r["buyDevice"].alias("invoke_device"))
    rnd = rounds(captures)
    joined = purchases.join(rnd.drop("seq"), on="period_id", how="inner")
    new = insert_if_absent(stored, joined, ["period_id", "user_name", "invoke_time"], ["seq", "position"])
    reason = F.when(~F.col("ok"), F.lit("unrepairable")).otherwise(F.lit("code not 0"))
    return {
        "purchases": new.select("period_id", "good_id", "good_name", "lucky_code", "winner", "user_name",
                                "invoke_times", "invoke_time", "invoke_ip", "invoke_device"),
        "rounds": rnd.drop("seq"),
        "rejects": rejects_of(parsed.filter(~success), reason),
    }


def yyg_raffle_load(spark: SparkSession, base: str) -> DataFrame:
    return load(Tables(spark, base).captures([SOURCE]))["purchases"]
