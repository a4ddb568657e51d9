"""Documents linked by near-equal sets of five-word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.llm.components import components_within_groups, reached
from listing_lake.llm.shingle_sets import alike, distinct_shingles, shingle_sets
from listing_lake.llm.tables import having_ids, id_masks, saved
from listing_lake.session import table_path

WORDS = 5

#: Shingles that are gathered before a task sends them off.
PACK = 2_000_000

#: Sets of up to this size may be joined by their subsets; larger ones would have too many.
MOST_LIGHT = 64


def shared_counts(rows: DataFrame) -> DataFrame:
    """Size of each row's shingle set and how many of its shingles stand in other rows too.

    ``rows`` has ``doc_id`` and ``text``.  A task sends each shard of the hash range one array of fingerprints for all
    its rows; the shard answers with counts, which are summed for each of these packs.  A fingerprint has 32 bits, so
    now and then a shingle counts as shared that is not, never the other way round.
    """
    shards = 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, hashes, number = [], [], [], TaskContext.get().partitionId() << 32

        def packed() -> pa.RecordBatch:
            nonlocal number
            all_sizes, all_hashes = np.concatenate(sizes), np.concatenate(hashes)
            shard = (all_hashes % np.uint64(shards)).astype(np.int32)
            row = np.repeat(np.arange(len(all_sizes)), all_sizes)
            counts = np.bincount(shard * len(all_sizes) + row, minlength=shards * len(all_sizes)).astype(np.uint32)
            order = np.argsort(shard, kind="stable")
            prints = (all_hashes >> np.uint64(32)).astype(np.uint32)[order]
            cuts = np.searchsorted(shard[order], np.arange(shards + 1))
            out = pa.RecordBatch.from_arrays([
                pa.array(np.arange(shards)), pa.array(np.full(shards, number)),
                pa.array([np.concatenate(ids).tobytes()] + [None] * (shards - 1), pa.binary()),
                pa.array([c.tobytes() for c in counts.reshape(shards, -1)], pa.binary()),
                pa.array([prints[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())],
                ["shard", "pack", "ids", "sizes", "prints"])
            number += 1
            for held in (ids, sizes, hashes):
                held.clear()
            return out

        for batch in batches:
            own = batch.column(0).to_numpy()
            for first, last, found, starts in distinct_shingles(batch.column(1), WORDS):
                ids.append(own[first:last])
                sizes.append(np.diff(starts))
                hashes.append(found)
                if sum(map(len, hashes)) >= PACK:
                    yield packed()
        if ids:
            yield packed()

    def answer(table: pa.Table) -> pa.Table:
        prints = [np.frombuffer(p, np.uint32) for p in table["prints"].to_pylist()]
        distinct, place, count = np.unique(np.concatenate(prints), return_inverse=True, return_counts=True)
        repeated = np.concatenate(([0], np.cumsum(count[place] > 1)))
        shared, done = [], 0
        for sizes in table["sizes"].to_pylist():
            ends = done + np.cumsum(np.frombuffer(sizes, np.uint32), dtype=np.int64)
            shared.append(np.diff(repeated[np.concatenate(([done], ends))]).astype(np.uint32).tobytes())
            done = int(ends[-1])
        return pa.table({"pack": table["pack"], "ids": table["ids"], "sizes": table["sizes"],
                         "shared": pa.array(shared, pa.binary())})

    def total(table: pa.Table) -> pa.Table:
        ids = next(i for i in table["ids"].to_pylist() if i is not None)
        sums = {name: sum(np.frombuffer(x, np.uint32).astype(np.int64) for x in table[name].to_pylist())
                for name in ("sizes", "shared")}
        return pa.table({"doc_id": np.frombuffer(ids, np.int64), "n_shingles": sums["sizes"], "shared": sums["shared"]})

    return (rows.mapInArrow(pack, "shard long, pack long, ids binary, sizes binary, prints binary")
            .groupBy("shard").applyInArrow(answer, "pack long, ids binary, sizes binary, shared binary")
            .groupBy("pack").applyInArrow(total, "doc_id long, n_shingles long, shared long"))


def _least_overlap(size: Column) -> Column:
    """Shingles that a set of this size must share with any set it links to."""
    return F.ceil(size * 3 / 4).cast("int")


def signatures(sets: DataFrame) -> DataFrame:
    """Keys of which any two linked sets share one: ``key``, ``worth``, ``n``, ``id`` and ``most``.

    ``sets`` has ``id`` and ``shingles``.  Shingles are taken from the rarest on.  Two linked sets share so many that
    the first one they share stands near the start of both: large (heavy) sets enter the inverted lists of these first
    shingles.  For small (light) sets pairs of shingles are enumerated instead, as two linked ones share two near the
    start; pairs meet far fewer other sets.  Up to which size pairs cost less than list entries is reckoned from the
    data.  Light sets within reach of heavy ones enter the lists too.

    ``most`` is the size up to which a partner can still link through this key, ``worth`` the share of a set's
    shingles that others hold as well.
    """
    each = sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    held = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    ordered = (each.join(held, "shingle").groupBy("id", "n")
               .agg(F.array_sort(F.collect_list(F.struct("sets", "shingle"))).alias("rare"))
               .withColumn("spare", F.size("rare") - _least_overlap(F.col("n"))).where("spare >= 0"))
    ordered = saved(ordered.select("id", "n", "spare", F.size("rare").alias("held"),
                                   F.slice("rare", 1, F.col("spare") + 2).alias("start")))
    scan = F.aggregate(F.slice("start", 1, F.col("spare") + 1), F.lit(0).cast("long"), lambda s, r: s + r["sets"])
    costs = (ordered.where(F.col("n") <= MOST_LIGHT).groupBy("n")
             .agg(F.sum(scan).alias("lists"), F.sum((F.col("spare") + 2) * (F.col("spare") + 1) / 2).alias("pairs"))
             .orderBy("n").collect())
    light, gain, best = 0, 0.0, 0.0
    for row in costs:
        gain += float(row["lists"] - row["pairs"])
        if gain > best:
            light, best = row["n"], gain

    # A set whose first shared shingle stands at ``place`` shares at most the rest, which bounds its partner's size.
    most = F.floor(F.lit(7) * (F.col("held") - F.col("place")) / 3) - F.col("n")
    worth = F.col("held") / F.col("n")
    lists = (ordered.where(F.col("n") > F.floor(F.lit(light) * 3 / 4))
             .select("id", "n", "held", F.posexplode(F.slice("start", 1, F.col("spare") + 1)).alias("place", "r"))
             .select(F.col("r.shingle").alias("key"), worth.alias("worth"), "n", "id", most.alias("most")))
    pairs = (ordered.where(F.col("n").between(2, light))
             .select("id", "n", "held", "start", F.posexplode("start").alias("place", "r"))
             .select("id", "n", "held", "place", "r", F.explode(F.slice("start", F.col("place") + 2, MOST_LIGHT)).alias("q"))
             .select(F.xxhash64("r.shingle", "q.shingle").alias("key"), worth.alias("worth"), "n", "id",
                     most.alias("most")))
    return lists.unionByName(pairs)


def link_near_copies(rows: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Size of each row's shingle set and the smallest key that it reaches by links: Jaccard similarity >= 0.75.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` for every row.  Only rows of which three quarters of the
    shingles stand in other rows can have a link, so first all shingles are counted, and the sets of just these rows
    are joined, equal sets as one.

    A null or empty text has an empty set and no link.  Rows with fewer than five words have one shingle.  Rows with a
    null key are left out; an empty table gives an empty result.
    """
    rows = rows.select(F.col(f"`{key}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text")
                       ).where("doc_id is not null")
    sizes = saved(shared_counts(rows))
    able = saved(id_masks(sizes.where("n_shingles > 0 and 4 * shared >= 3 * n_shingles")))
    sets = saved(shingle_sets(having_ids(rows, able), WORDS), able)
    classes = saved(sets.groupBy("digest").agg(F.min("doc_id").alias("id")))
    firsts = saved(id_masks(classes.select(F.col("id").alias("doc_id"))))
    apart = having_ids(sets, firsts)
    # Among edited copies the set of whose shingles the most are common is mostly the original, so it is the first hub.
    components = components_within_groups(
        signatures(apart.withColumnRenamed("doc_id", "id")), lambda other: (F.col("n") <= other["most"]) & (other["n"] <= F.col("most")),
        lambda pairs: alike(pairs, lambda masks: having_ids(apart, masks), 75))
    return sizes.join(reached(sets, classes, components), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle set size and component of near copies of every document."""
    return link_near_copies(spark.read.parquet(table_path(tables_dir, "documents")))
