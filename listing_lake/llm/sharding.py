"""Shards that each hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_lake.session import table_path

#: Rows are ranked inside this many slices of the shuffled order, so no window holds a whole source.
SLICES = 4096


def _ranked(rows: DataFrame, group: list[str], slice_of: Column, order: list) -> DataFrame:
    """Number the rows of each group from 0 (``rank``) and count them (``total``).

    Counts per slice give each slice its offset; only rows of one slice are sorted together.
    """
    rows = rows.withColumn("slice", slice_of)
    counts = rows.groupBy(*group, "slice").agg(F.count(F.lit(1)).alias("inside"))
    before = Window.partitionBy(*group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    offsets = counts.select(*group, "slice", F.coalesce(F.sum("inside").over(before), F.lit(0)).alias("offset"),
                            F.sum("inside").over(whole).alias("total"))
    within = Window.partitionBy(*group, "slice").orderBy(*order)
    return (rows.withColumn("place", F.row_number().over(within) - 1)
            .join(offsets, [*group, "slice"])
            .withColumn("rank", F.col("offset") + F.col("place")).drop("slice", "offset", "place"))


def interleave_shards(rows: DataFrame, key: str, stratum: str, shard_count: int, seed: int = 17) -> DataFrame:
    """Deal all rows into shards of equal row counts that each hold every stratum in proportion.

    Each stratum's rows are ranked in a seeded random order.  Sorted by rank / size of the stratum, the strata
    interleave evenly, so each of ``shard_count`` equal cuts of that order has the mixture of the whole.
    Adds ``shard`` (from 0; counts differ by one at most) and ``slot`` (place in the shard, from 0).

    A null stratum is a stratum of its own and a null key is dealt like any other; repeated rows get slots of their
    own.  An empty table gives an empty result.  Columns of any name pass through.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
    dealt = rows.select(whole, F.to_json(F.struct(F.col(f"`{stratum}`").alias("s"))).alias("stratum"),
                        F.xxhash64(F.lit(seed), F.col(f"`{key}`")).alias("draw"), F.col(f"`{key}`").alias("key"))
    dealt = _ranked(dealt, ["stratum"], F.shiftrightunsigned("draw", 52), ["draw", "key"])
    dealt = (dealt.withColumn("fraction", (F.col("rank") + 0.5) / F.col("total"))
             .withColumn("all", F.lit(0)).drop("rank", "total"))
    dealt = _ranked(dealt, ["all"], F.floor(F.col("fraction") * SLICES), ["fraction", "draw", "stratum", "key"])
    shard = F.expr(f"rank * {shard_count} div total")
    return (dealt.withColumn("shard", shard.cast("int"))
            .withColumn("slot", F.expr(f"rank - (shard * total + {shard_count - 1}) div {shard_count}"))
            .select("row.*", "shard", "slot"))


def document_shards(spark: SparkSession, tables_dir: str, shard_count: int = 24) -> DataFrame:
    """Shard and slot of every document, with its stored size and a checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return interleave_shards(documents, "doc_id", "source", shard_count).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
