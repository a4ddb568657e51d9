"""Seed-table picks: which seeds to poll next and which queue rows to take.

The seed tables are small and fixed in size; per-group top-k picks use a
window with ``row_number`` (Spark plans it as a group-limited window), and the
global pick uses ``orderBy().limit()``, which runs as a distributed top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Refresh interval in minutes by seed priority: (highest priority of the tier, minutes).
PRIORITY_TIERS = [(13, 2), (26, 6), (39, 10), (63, 20)]
LOWEST_TIER_MINUTES = 30


def refresh_minutes(priority) -> F.Column:
    expr = None
    for upper, minutes in PRIORITY_TIERS:
        cond = priority <= upper
        expr = F.when(cond, F.lit(minutes)) if expr is None else expr.when(cond, F.lit(minutes))
    return F.when(priority.isNull(), F.lit(None)).otherwise(expr.otherwise(F.lit(LOWEST_TIER_MINUTES)))


def stale(seeds: DataFrame, as_of: str, k: int = 10, group_cols=("site_id", "group_index")) -> DataFrame:
    """Up to ``k`` seeds per group whose last visit is older than their tier's interval.

    A seed is stale when ``last_time <= as_of - interval``; a null last visit
    or priority never matches.  The oldest visits are taken first, ties by
    ``seed_id``.
    """
    cutoff = F.timestamp_add("MINUTE", -refresh_minutes(F.col("priority")), F.lit(as_of).cast("timestamp_ntz"))
    due = seeds.filter(F.col("last_time").isNotNull() & (F.col("last_time") <= cutoff))
    w = Window.partitionBy(*group_cols).orderBy(F.col("last_time").asc(), F.col("seed_id").asc())
    return due.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k).drop("_rn")


def oldest(seeds: DataFrame, k: int = 10, group_cols=("site_id",)) -> DataFrame:
    """The ``k`` seeds per group with the oldest last visit, never-visited first, with their rank."""
    w = Window.partitionBy(*group_cols).orderBy(F.col("last_time").asc_nulls_first(), F.col("seed_id").asc())
    return seeds.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def take_pending(queue: DataFrame, k: int = 5, id_col: str = "pkid", status_col: str = "status"):
    """The first ``k`` pending rows (status 0) by id, and the queue with them marked taken (1)."""
    taken = queue.filter(F.col(status_col) == 0).orderBy(F.col(id_col).asc()).limit(k)
    marks = taken.select(id_col, F.lit(True).alias("_taken"))
    updated = (queue.join(marks, on=id_col, how="left")
               .withColumn(status_col, F.when(F.col("_taken"), F.lit(1)).otherwise(F.col(status_col)))
               .select(*queue.columns))
    return taken, updated


def fill_template(template: str, values: dict) -> F.Column:
    """Replace each ``<?name?>`` placeholder with a column's value (null gives '')."""
    out = F.lit(template)
    for name, col in values.items():
        out = F.replace(out, F.lit(f"<?{name}?>"), F.coalesce(col.cast("string"), F.lit("")))
    return out
