"""Why listed posts do not become job ads: each post's first failed rule, counted per site and seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.functions.shape import first_failed
from listing_lake.operators.reposts import fold_keep
from listing_lake.plans import baix, ganji
from listing_lake.plans.common import REPOST_GAP_SECONDS, Tables, category_map, prior_post_state

PLACE = ["seq", "position"]
MARK, REPOST = ("mark", "before_mark"), ("repost", "fresh")


def _with_freshness(posts: DataFrame, rules: list, repost_state: DataFrame, site_id: int) -> DataFrame:
    """Add ``fresh``: the post passes ``rules`` and is no repost of an earlier one that does."""
    passed = posts.filter(first_failed(rules).isNull()).select("link_id", *PLACE, "post_time")
    kept, _ = fold_keep(passed, ["link_id"], PLACE, "post_time", prior_post_state(repost_state, site_id),
                        "post_unix_time", REPOST_GAP_SECONDS)
    return posts.join(kept.select(*PLACE, F.lit(True).alias("fresh")), PLACE, "left")


def ganji_outcomes(captures: DataFrame, city_seeds: DataFrame, repost_state: DataFrame, job_categories: DataFrame) -> DataFrame:
    """Every listed post of site 4 with the first rule that drops it, or 'kept'."""
    listed = ganji.list_posts(captures).select("run_id", "seed_id", *PLACE, F.col("puid").alias("link_id"), "post_time",
                                               "promoted", "company_name", "category_id")
    early = [MARK, *ganji.POST_RULES]
    posts = _with_freshness(ganji.cut_posts(listed, city_seeds, PLACE, MARK[1]), early, repost_state, ganji.SITE_ID)
    for flag, pages in (("detailed", ganji.detail_pages(captures)), ("coded", ganji.category_pages(captures, job_categories))):
        posts = posts.join(pages.select(F.col("puid").alias("link_id"), F.lit(True).alias(flag)), "link_id", "left")
    return _outcomes(ganji.SOURCE, posts, [*early, REPOST, ("detail", "detailed"), ("job_code", "coded")])


def baix_outcomes(captures: DataFrame, city_seeds: DataFrame, repost_state: DataFrame, job_categories: DataFrame) -> DataFrame:
    """Every listed post of site 10 with the first rule that drops it, or 'kept'."""
    listed = baix.posts(captures)[0].select("run_id", "seed_id", *PLACE, "link_id", "post_time", "promoted", "company_name", "category")
    codes = category_map(job_categories, baix.SOURCE).select(F.col("source_code").alias("category"), F.lit(True).alias("coded"))
    early = [MARK, ("company", "company_name IS NOT NULL"), ("job_code", "coded")]
    posts = baix.cut_posts(listed, city_seeds, MARK[1]).join(codes, "category", "left")
    return _outcomes(baix.SOURCE, _with_freshness(posts, early, repost_state, baix.SITE_ID), [*early, REPOST])


def _outcomes(source: str, posts: DataFrame, rules: list) -> DataFrame:
    return posts.select(F.lit(source).alias("source"), "seed_id", F.coalesce(first_failed(rules), F.lit("kept")).alias("reason"))


def harvest_losses(spark: SparkSession, base: str) -> DataFrame:
    """Listed posts of sites 4 and 10 per seed and first failed rule; 'kept' counts those that the harvests return."""
    t = Tables(spark, base)
    state = t.city_seeds, t.repost_state, t.job_categories
    posts = ganji_outcomes(t.captures([ganji.SOURCE]), *state).unionByName(baix_outcomes(t.captures([baix.SOURCE], ["list"]), *state))
    return posts.groupBy("source", "seed_id", "reason").agg(F.count(F.lit(1)).alias("posts"))
