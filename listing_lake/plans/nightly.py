"""The nightly harvest: every site's load over all captures, published together with the new marks and states."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.operators.publish import Publication
from listing_lake.plans import (amazon, baic, baix, books, chinahr, duox, feeds, ganji, jobsdb, kanzhun, mr138, parttime, reviews,
                                singapore_html, singapore_labelled, stjobs, wuba, wuyao, xiaolianbang, yyg, zhaopin)
from listing_lake.plans.common import Tables
from listing_lake.session import checkpoint_dir, table_path
from listing_lake.sources.captures import ingest_captures, read_captures
from listing_lake.tables import read_table

# Each load with the source and the page kinds that it reads.
LOADS = [
    (ganji.ganji_job_harvest, "ganji", ["list", "detail", "category"]),
    (zhaopin.zhaopin_job_harvest, "zhaopin", ["detail"]),
    (baix.baix_job_harvest, "baix", ["list"]),
    (chinahr.chinahr_job_harvest, "chinahr", ["detail"]),
    (wuyao.wuyao_job_harvest, "wuyao", ["list", "detail"]),
    (mr138.mr138_job_harvest, "mr138", ["list", "detail", "company", "map"]),
    (baic.baic_job_harvest, "baic", ["list", "detail", "company", "map"]),
    (jobsdb.jobsdb_job_load, "jobsdb", ["detail"]),
    (stjobs.stjobs_job_load, "stjobs", ["detail"]),
    (singapore_html.recruit_job_load, "recruit", ["list", "detail"]),
    (singapore_html.jobstreet_job_load, "jobstreet", ["detail"]),
    (singapore_labelled.efinancial_job_load, "efinancial", ["detail"]),
    (singapore_labelled.monster_job_load, "monster", ["detail"]),
    (singapore_labelled.mytechlogy_job_load, "mytechlogy", ["detail"]),
    (kanzhun.kanzhun_salary_load, "kanzhun", ["salary"]),
    (kanzhun.kanzhun_review_load, "kanzhun", ["review_list"]),
    (kanzhun.bgz_salary_load, "bgz", ["salary"]),
    (reviews.ganji_review_load, "ganji", ["review_list"]),
    (books.jingdong_review_load, "jingdong", ["review_list"]),
    (books.jingdong_book_load, "jingdong", ["book", "description", "price"]),
    (books.dangdang_review_load, "dangdang", ["review_list"]),
    (amazon.amazon_book_load, "amazon", ["search", "detail"]),
    (parttime.jobdiy_parttime_load, "jobdiy", ["list"]),
    (parttime.jzdd_parttime_load, "jzdd", ["list"]),
    (parttime.stuin_parttime_load, "stuin", ["list"]),
    (xiaolianbang.xiaolianbang_parttime_load, "xiaolianbang", ["list", "contact"]),
    (feeds.gsx_tutor_review_load, "gsx", ["review_list"]),
    (feeds.budejie_feed_load, "budejie", ["feed"]),
    (yyg.yyg_raffle_load, "yyg", ["round", "purchases"]),
    (duox.duox_school_load, "duox", ["school_list", "school"]),
    (duox.duox_teacher_load, "duox", ["teachers"]),
    (duox.duox_course_load, "duox", ["courses", "course"]),
    (duox.duox_comment_load, "duox", ["comments"]),
    (wuba.wuba_tutoring_load, "wuba", ["list", "detail", "phone"]),
    (wuba.wuba_shop_load, "wuba", ["list", "detail", "shop"]),
    (wuba.wuba_comment_load, "wuba", ["comment_list"]),
]

CAPTURES = ["captures", "more_captures"]
#: What the loads read besides captures.
LOOKUPS = ["city_seeds", "position_seeds", "area_labels", "job_categories", "city_codes", "repost_state", "company_master",
           "seen_urls", "isbn_queue"]


def snapshot(spark: SparkSession, base: str, folder: str) -> None:
    """Copy the tables that the loads read into a new tables folder, with a part for each source and page kind.

    Every load filters the captures by source and kind, so it reads its own pages there and not those of all others.
    """
    for name in CAPTURES:
        read_captures(spark, base, table=name).write.partitionBy("source", "kind").parquet(table_path(folder, name))
    for name in LOOKUPS:
        read_table(spark, base, name).write.parquet(table_path(folder, name))


def quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Captures that cannot be read, once for each load that wanted them, with the first failed check."""
    readers = spark.createDataFrame([(load.__name__, source, kind) for load, source, kinds in LOADS for kind in kinds],
                                    "load string, source string, kind string")
    t = Tables(spark, base)
    captures = t.captures().unionByName(t.more_captures)
    rejected = ingest_captures(captures).filter("NOT accepted").drop("accepted", "text")
    return rejected.dropDuplicates(["source", "seq"]).join(readers, ["source", "kind"])


def new_states(spark: SparkSession, base: str) -> dict[str, Callable[[], DataFrame]]:
    """Marks and states after the night, each computed from those before it."""
    t = Tables(spark, base)
    union = partial(reduce, DataFrame.unionByName)

    harvests = {
        "ganji": ganji.harvest(t.captures(["ganji"]), t.city_seeds, t.repost_state, t.job_categories, t.city_codes),
        "baix": baix.harvest(t.captures(["baix"], ["list"]), t.city_seeds, t.repost_state, t.job_categories),
        "wuyao": wuyao.harvest(t.captures(["wuyao"]), t.city_seeds),
        "chinahr": chinahr.harvest(t.captures(["chinahr"], ["detail"]), t.repost_state, t.job_categories),
        "zhaopin": zhaopin.harvest(t.captures(["zhaopin"], ["detail"]), t.repost_state, t.job_categories, t.city_codes),
        "mr138": mr138.harvest(t.captures(["mr138"]), t.position_seeds, t.area_labels, t.repost_state, t.job_categories),
        "baic": baic.harvest(t.captures(["baic"]), t.position_seeds, t.area_labels, t.repost_state, t.job_categories),
    }

    def repost_state() -> DataFrame:
        """Last kept time per site and post; sites without a harvest keep theirs."""
        moved = [frames["repost_state"] for frames in harvests.values() if "repost_state" in frames]
        return union([t.repost_state, *moved]).groupBy("site_id", "link_id").agg(F.max("post_unix_time").alias("post_unix_time"))

    def seed_marks() -> DataFrame:
        """Each seed's mark; a seed's runs move it on one site only, so the greatest counts."""
        return union([harvests[site]["seed_marks"].select("seed_id", "publish_time") for site in ("ganji", "baix")]).groupBy(
            "seed_id").agg(F.max("publish_time").alias("publish_time"))

    def seen_urls() -> DataFrame:
        return union([kanzhun.salary_rows(t.captures(["kanzhun"], ["salary"]), t.seen_urls)[1],
                      kanzhun.bgz_salary_rows(t.captures(["bgz"], ["salary"]), t.seen_urls)[1]]).distinct()

    return {"repost_state": repost_state, "seed_marks": seed_marks, "date_marks": lambda: harvests["wuyao"]["date_marks"],
            "seen_urls": seen_urls, "isbn_queue": lambda: amazon.load(t.captures(["amazon"]), t.isbn_queue)["queue"]}


def run_night(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Run all loads on the tables in ``base`` and publish their rows, rejects, marks and states below ``root``.

    No load sees what another one writes.  Everything appears together or, after a failure anywhere, not at all, and a
    second run over the same captures adds no row.  Returns the row count of each load.
    """
    tables = os.path.join(checkpoint_dir(spark), f"night-tables-{uuid.uuid4().hex}")
    try:
        snapshot(spark, base, tables)
        loads = {load.__name__: partial(load, spark, tables) for load, _, _ in LOADS}
        # The rejects come first: they take longest, and the loads fill the cores beside them.
        counts = Publication(spark, root).publish({"quarantine": partial(quarantine, spark, base)} | loads,
                                                  new_states(spark, tables))
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(tables)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)  # made by this run
    return spark.createDataFrame([(name, counts[name]) for name in loads], "load string, rows bigint")


def nightly_harvest(spark: SparkSession, base: str) -> DataFrame:
    """A night's harvest into a new folder of the shared checkpoint folder, and the rows of each load."""
    return run_night(spark, base, os.path.join(checkpoint_dir(spark), f"night-{uuid.uuid4().hex}"))
