"""Near copies of documents, found by a forest of sorted MinHash signatures.

Each document has a signature of 64 minimal hashes of its two-word shingles: two documents agree in each of them with a
chance equal to their similarity.  The forest reads the signature in 16 orders.  Documents that share the first hashes
of an order form a region of it, and only members of one region are compared.  Where a region is crowded, it is split
by the order's next hashes, so each document meets those with which it has the longest prefixes in common.

Links are confirmed on the full sets, so none is wrong.  Two documents with a similarity of 0.8 miss each other in all
orders with a chance of about one in ten million where regions are split by two hashes, and of under one in a hundred
where they are so crowded that all six count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.llm.components import components_within_groups, reached
from listing_lake.llm.shingle_sets import alike, digests, distinct_shingles, shingle_sets
from listing_lake.llm.tables import drop, having_ids, id_masks, saved
from listing_lake.llm.text_arrays import mix
from listing_lake.session import table_path

WORDS = 2
PERCENT = 80

ORDERS = 16
HASHES = 64
#: Hashes of an order by which a crowded region can be split, after the two that all regions share.
DEEPER = 4
#: Members from which on a region is crowded.
CROWD = 1000

#: 64-bit words of a set's parity map: each shingle flips one bit, so two sets differ in no fewer shingles than bits.
MAP_WORDS = 8

#: Of 64 bits, one from each hash, so many agree at least between similar documents; the chance of fewer is one in
#: two million at a similarity of 0.8.  Half of them agree by chance.
SAME_BITS = 44

_FACTORS = np.random.Generator(np.random.PCG64(61)).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_MAP = [f"b{k}" for k in range(MAP_WORDS)]


def signatures(rows: DataFrame) -> DataFrame:
    """Set size, digest, sketch, parity map and places in the forest of each row with ``doc_id`` and ``text``.

    ``sketch`` has one bit of each hash.  ``regions`` holds, for each order, a hash of the order and its first two
    hashes, ``deeper`` 16 bits of each hash that follows.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, found, starts in distinct_shingles(batch.column(1), WORDS):
                sizes = np.diff(starts)
                least = np.zeros((HASHES, last - first), np.uint64)
                parity = np.zeros((MAP_WORDS, last - first), np.uint64)
                if len(found):
                    begin, held = starts[:-1][sizes > 0], sizes > 0
                    for k in range(HASHES):
                        least[k, held] = np.minimum.reduceat(found * _FACTORS[k], begin)
                    bits, word = np.uint64(1) << (found & np.uint64(63)), found >> np.uint64(6) & np.uint64(MAP_WORDS - 1)
                    for k in range(MAP_WORDS):
                        parity[k, held] = np.bitwise_xor.reduceat(bits * (word == k), begin)
                least = mix(least)
                sketch = np.packbits((least & np.uint64(1)).astype(np.uint8).T, axis=1).reshape(-1).view(np.int64)
                regions = np.empty((last - first, ORDERS), np.uint64)
                deeper = np.zeros((last - first, ORDERS), np.uint64)
                for order in range(ORDERS):
                    own = np.roll(least, -order * (HASHES // ORDERS), axis=0)
                    regions[:, order] = mix(mix(own[0] + np.uint64(order)) ^ own[1])
                    for hashes in own[2:2 + DEEPER]:
                        deeper[:, order] = deeper[:, order] << np.uint64(16) | hashes >> np.uint64(48)
                at = pa.array(np.arange(last - first + 1) * ORDERS, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(sizes), digests(found, starts), pa.array(sketch),
                     pa.StructArray.from_arrays([pa.array(p.view(np.int64)) for p in parity], list(_MAP)),
                     *(pa.ListArray.from_arrays(at, pa.array(x.reshape(-1).view(np.int64))) for x in (regions, deeper))],
                    ["doc_id", "n_shingles", "digest", "sketch", "parity", "regions", "deeper"])

    return rows.select("doc_id", "text").mapInArrow(
        sign, f"doc_id long, n_shingles long, digest binary, sketch long, parity struct<{', '.join(f'{b}: long' for b in _MAP)}>, "
              "regions array<long>, deeper array<long>")


def forest_regions(signed: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Regions of the forest with two members or more, as a saved table: ``key``, ``met``, ``n``, ``id``, ``sketch``, ``parity``.

    A region with more than ``crowd`` members is split by one more hash of its order, and again up to the last one.
    ``met`` counts the members of all regions of a document; among edited copies it is largest for the original.
    """
    entries = signed.select(F.col("doc_id").alias("id"), F.explode(F.arrays_zip("regions", "deeper")).alias("at")).select(
        F.col("at.regions").alias("key"), "id", F.col("at.deeper").alias("deeper"))
    settled, levels = None, []
    for level in range(DEEPER + 1):
        members = entries.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
        shared = saved(entries.join(members, "key"))
        levels.append(shared)
        fits = shared.where((F.col("members") <= crowd) | F.lit(level == DEEPER)).select("key", "id", "members")
        settled = fits if settled is None else settled.union(fits)
        entries = shared.where(F.col("members") > crowd).drop("members")
        if entries.isEmpty():
            break
        entries = entries.withColumn("key", F.xxhash64("key", F.shiftright("deeper", 16 * (DEEPER - 1 - level))
                                                       .bitwiseAND(0xFFFF), F.lit(level)))
    met = settled.groupBy("id").agg(F.sum("members").alias("met")).join(
        signed.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "sketch", "parity"), "id")
    return saved(settled.join(met, "id").select("key", "met", "n", "id", "sketch", "parity"), *levels)


def link_similar(rows: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Size of each row's set of two-word shingles and the smallest key that it reaches by links: similarity >= 0.8.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` (whether it is the first of its component) for
    every row.  Equal sets are compared as one.  The rows are read again in each round of comparisons, so they should come
    from a written table.

    A null or empty text has an empty set and no link.  A row with one word has one shingle.  Rows with a null key are
    left out, rows with the same key count as one document with several texts; an empty table gives an empty result.
    """
    rows = rows.select(F.col(f"`{key}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text")
                       ).where("doc_id is not null")
    signed = saved(signatures(rows))
    full = signed.where("n_shingles > 0")
    classes = saved(full.groupBy("digest").agg(F.min("doc_id").alias("id")))
    firsts = saved(id_masks(classes.select(F.col("id").alias("doc_id"))))
    entries = forest_regions(having_ids(full, firsts))
    drop(firsts)

    def possible(other: Column) -> Column:
        differ = sum((F.bit_count(F.col(f"parity.{b}").bitwiseXOR(other["parity"][b])) for b in _MAP), F.lit(0))
        return ((100 * F.least("n", other["n"]) >= PERCENT * F.greatest("n", other["n"]))
                & (F.bit_count(F.col("sketch").bitwiseXOR(other["sketch"])) <= 64 - SAME_BITS)
                & ((100 + PERCENT) * differ <= (100 - PERCENT) * (F.col("n") + other["n"])))

    # Most members of a region have no similar partner, so sets are made only of those that stand in a possible pair.
    components = components_within_groups(
        entries, possible, lambda pairs: alike(pairs, lambda masks: shingle_sets(having_ids(rows, masks), WORDS), PERCENT))
    drop(entries)
    return (signed.select("doc_id", "n_shingles").join(reached(full, classes, components), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col("doc_id")))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle set size and component of similar documents of every document."""
    return link_similar(spark.read.parquet(table_path(tables_dir, "documents")))
