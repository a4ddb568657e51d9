"""Conversations that begin alike, as a tree of shared beginnings with totals for each branch.

Every distinct sequence of first turns is a node, so turns that many conversations share stand in the tree once.  A
node is named by the smallest conversation that begins with it and its depth.  The nodes that one conversation names
lie below each other, so the node above any other at a given depth is known from one lookup (``Trie.above``).

Totals over all nodes below each node come from a centroid decomposition of the tree.  In every round each component is
cut at its centroid, the deepest node that still has about half of the component below it.  What lies below the
centroid is summed and added to the nodes on the way from it to the component's top, then the parts go on as components
of their own.  Their weight halves each time, so a chain of a million turns takes some ten rounds, not a million.  Parts
of a few thousand turns are summed from the bottom up, each within one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_lake.llm.tables import drop, saved
from listing_lake.session import table_path

#: Power of two of the weight from which on a component is cut.
SMALL = 12


def numbered_turns(rows: DataFrame) -> DataFrame:
    """Each conversation's turns in order: ``conv_id``, ``place`` (from 1), ``turns``, ``content`` (a hash), ``chars``."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    own = Window.partitionBy("conv_id")
    return (rows.where("conv_id is not null")
            .select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn"), role.alias("role"), text.alias("text"))
            .withColumn("place", F.row_number().over(own.orderBy(F.col("turn").asc_nulls_first(), "role", "text")))
            .select("conv_id", "place", F.count(F.lit(1)).over(own).alias("turns"), F.length("text").alias("chars"),
                    F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))).alias("content")))


def regrown(turns: DataFrame, shared: Column, base: Column, most: int) -> DataFrame:
    """Conversations that begin with the first turns of another: ``conv_id``, ``depth``, ``content``, ``chars``, ``turns``.

    From ``turns`` of ``numbered_turns``, conversation ``base`` gives its first ``shared`` (at most ``most``) turns, all
    if it has fewer; they take the place of the conversation's own first ``shared`` turns.  There is a row of depth 0
    for each conversation, even if no turn is left.
    """
    lengths = saved(turns.where("place = 1").select("conv_id", "turns"))
    given = lengths.select(F.col("conv_id").alias("base"), F.col("turns").alias("base_turns"))
    plans = saved(lengths.withColumn("base", base).withColumn("shared", shared).join(given, "base", "left")
                  .withColumn("head", F.least("shared", F.coalesce("base_turns", F.lit(0))))
                  .select("conv_id", "base", "shared", "head",
                          (F.col("head") + F.greatest(F.col("turns") - F.col("shared"), F.lit(0))).alias("turns")), lengths)
    roots = plans.select("conv_id", F.lit(0).alias("depth"), F.lit(None).cast("binary").alias("content"),
                         F.lit(0).alias("chars"), "turns")
    heads = (plans.where("head > 0").join(turns.where(F.col("place") <= most).select(
        F.col("conv_id").alias("base"), "place", "content", "chars"), "base").where("place <= head")
             .select("conv_id", F.col("place").alias("depth"), "content", "chars", "turns"))
    tails = (turns.drop("turns").join(plans, "conv_id").where("place > shared")
             .select("conv_id", (F.col("place") - F.col("shared") + F.col("head")).alias("depth"), "content", "chars",
                     "turns"))
    return roots.union(heads).union(tails)


@dataclass
class Trie:
    """``nodes`` has one row per node, ``above`` the nodes over those that a conversation names itself.

    ``above`` tells for ``conv`` and a depth whose node it begins with there (``named``), and one turn later (``next``);
    without a row the node is named by the conversation itself.  ``ends`` has the conversations that end at a node.
    """

    nodes: DataFrame
    above: DataFrame
    ends: DataFrame


def build_trie(turns: DataFrame) -> Trie:
    """Nodes of conversations with ``conv_id``, ``depth`` (from 0, without gaps), ``content``, ``chars`` and ``turns``.

    A beginning is known by two 64-bit hashes, each combined from hashes of its turns and their depths.
    """
    one = Window.partitionBy("conv_id").orderBy("depth")
    begun = turns.select("conv_id", "depth", "chars", "turns", *(
        F.bit_xor(F.xxhash64("depth", "content", F.lit(seed))).over(one).alias(name) for name, seed in (("a", 1), ("b", 2))))
    begun = saved(begun)
    # Written first, so that Spark can split the rows of a beginning that very many conversations share.
    shared = saved(begun.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("named"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"),
        F.sum(F.col("turns") - F.col("depth") + 1).alias("weight")))
    path = saved(begun.drop("chars").join(shared, ["depth", "a", "b"]).select(
        F.col("conv_id").alias("conv"), "depth", "named", "turns", "n_convs", "chars", "weight",
        F.lag("named").over(one).alias("parent"), F.lead("named").over(one).alias("next"),
        F.max("named").over(Window.partitionBy("conv_id")).alias("last")), begun, shared)
    nodes = path.where("named = conv").select("conv", "depth", "parent", "n_convs", "chars", "weight")
    return Trie(nodes, path.where("named < conv and last = conv").select("conv", "depth", "named", "next"),
                path.where("depth = turns").select(F.col("named").alias("conv"), "depth", F.col("conv").alias("ended")))


def branch_totals(nodes: DataFrame, above: DataFrame, values: list[str], small: int = SMALL) -> DataFrame:
    """Sums of each value over a node and all below it: ``conv``, ``depth`` and the sums under the values' names.

    ``nodes`` has ``conv``, ``depth``, ``parent``, the values, and ``weight``, which counts what lies below a node
    (itself included) so that it is the sum of positive weights.  Components that weigh under 2 to the power of
    ``small`` are not cut any further but summed by ``small_totals``.
    """
    top = ["top_conv", "top_depth"]
    whole = F.least("depth", F.lit(0))  # zero for all nodes; Spark would turn a join on a constant into a nested loop
    state = nodes.select("conv", "depth", "parent", "weight", whole.cast("long").alias(top[0]), whole.alias(top[1]),
                         *values, *(F.lit(0).cast("long").alias(f"{v}_below") for v in values))
    light, finished, tables = [], [], []
    while True:
        # Nodes with more than half of the largest power of two in their component lie on one path; the last is cut.
        # Components do not overlap, so few are heavy enough to be cut.
        cuts = saved(state.groupBy(*top).agg(F.max(F.struct(
            F.floor(F.log2("weight")).alias("size"), (-F.col("weight")).alias("less"), "conv", "depth")).alias("cut"))
            .where(F.col("cut.size") >= small))
        tables.append(cuts)
        light.append(state.join(cuts, top, "left_anti").drop("weight"))
        if cuts.isEmpty():
            break
        deeper = F.col("depth") >= F.col("cut.depth")
        lookup = state.join(cuts, top).withColumn("of", F.when(deeper, F.col("conv")).otherwise(F.col("cut.conv"))).withColumn(
            "at", F.least("depth", "cut.depth")).join(
            above.select(F.col("conv").alias("of"), F.col("depth").alias("at"), "named", "next"), ["of", "at"], "left")
        placed = saved(lookup.withColumn("named", F.coalesce("named", "of"))
                       .withColumn("below", deeper & (F.col("named") == F.col("cut.conv")))
                       .withColumn("over", ~deeper & (F.col("named") == F.col("conv")))
                       .withColumn("final", F.col("below") & (F.col("depth") == F.col("cut.depth"))))
        sums = saved(placed.where("below").groupBy(*top).agg(*(F.sum(v).alias(f"{v}_sum") for v in values)))
        moved = F.col("below") & ~F.col("final")
        state = saved(placed.join(sums, top).select(
            "conv", "depth", "parent",
            (F.col("weight") + F.when(F.col("over"), F.col("cut.less")).otherwise(0)).alias("weight"),
            F.when(moved, F.coalesce("next", "conv")).otherwise(F.col(top[0])).alias(top[0]),
            F.when(moved, F.col("cut.depth") + 1).otherwise(F.col(top[1])).alias(top[1]), *values,
            *((F.col(f"{v}_below") + F.when(F.col("over") | F.col("final"), F.col(f"{v}_sum")).otherwise(0)).alias(f"{v}_below")
              for v in values), "final"), placed, sums)
        tables.append(state)
        finished.append(state.where("final").select("conv", "depth", *(F.col(f"{v}_below").alias(v) for v in values)))
        state = state.where("not final").drop("final")
    return saved(reduce(DataFrame.union, [small_totals(reduce(DataFrame.union, light), values), *finished]), *tables)


def small_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Sums over each node's part of its component, plus what was cut off below it (``<value>_below``).

    Nodes of a component stand together from the deepest up, so each hands its sum to its parent and is done.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        component, waiting = None, {}
        for batch in batches:
            out = []
            for conv, depth, parent, top_conv, top_depth, *own in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if component != (top_conv, top_depth):
                    component, waiting = (top_conv, top_depth), {}
                total = [x + y for x, y in zip(own, waiting.pop((conv, depth), [0] * len(values)), strict=False)]
                over = waiting.setdefault((parent, depth - 1), [0] * len(values))
                for k, x in enumerate(total):
                    over[k] += x
                out.append((conv, depth, *(x + y for x, y in zip(total, own[len(values):], strict=True))))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(
                    zip(*out, strict=True), [pa.int64(), pa.int32(), *[pa.int64()] * len(values)], strict=True)],
                    ["conv", "depth", *values])

    ordered = (nodes.select("conv", "depth", "parent", "top_conv", "top_depth", *values, *(f"{v}_below" for v in values))
               .repartition("top_conv", "top_depth").sortWithinPartitions("top_conv", "top_depth", F.col("depth").desc()))
    return ordered.mapInArrow(add_up, f"conv long, depth int, {', '.join(f'{v} long' for v in values)}")


def ends_digests(ends: DataFrame) -> DataFrame:
    """Hash of the comma-joined ids that end at each node, in ascending order: ``conv``, ``depth``, ``ends_sha256``.

    Sorted ids run through the hash one after the other, so a node where very many conversations end needs no memory.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([node[0]], pa.int64()), pa.array([node[1]], pa.int32()),
                                               pa.array([running.hexdigest()])], ["conv", "depth", "ends_sha256"])

        for batch in batches:
            convs, depths, ids = (column.to_numpy() for column in batch.columns)
            cuts = np.flatnonzero((np.diff(convs, prepend=-1) != 0) | (np.diff(depths, prepend=-1) != 0)).tolist()
            cuts = sorted({0, *cuts}) if len(convs) else []
            for start, end in zip(cuts, [*cuts[1:], len(convs)], strict=True):
                part = ",".join(map(str, ids[start:end].tolist())).encode()
                if node == (convs[start], depths[start]):
                    running.update(b"," + part)
                else:
                    if node:
                        yield row()
                    node, running = (convs[start], depths[start]), hashlib.sha256(part)
        if node:
            yield row()

    dealt = ends.select("conv", "depth", "ended").repartition("conv", "depth").sortWithinPartitions("conv", "depth", "ended")
    return dealt.mapInArrow(digest, "conv long, depth int, ends_sha256 string")


def summarise_trie(trie: Trie) -> DataFrame:
    """Members, children, leaves below, and characters that sharing saves below each node, one row per node.

    An empty table has no nodes.
    """
    parents = trie.nodes.where("depth > 0").groupBy(F.col("parent").alias("conv"), (F.col("depth") - 1).alias("depth")
                                                    ).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = saved(trie.nodes.join(parents, ["conv", "depth"], "left").fillna(0, "n_children"))
    totals = branch_totals(
        nodes.select("conv", "depth", "parent", "weight", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                     ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")),
        trie.above, ["n_leaves", "saved_tokens"])
    return (nodes.join(totals, ["conv", "depth"]).join(ends_digests(trie.ends), ["conv", "depth"], "left")
            .select(F.col("conv").alias("conv_id"), F.col("depth").cast("long").alias("depth"),
                    F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def conversation_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tree of all conversations, where each begins with up to five turns of the first conversation of its hundred.

    Turns go by their number, a missing one first, then by role and text; a null role or text counts as empty, and
    repeated turns all stay.  Rows without a conversation are left out.
    """
    turns = saved(numbered_turns(spark.read.parquet(table_path(tables_dir, "conversations"))))
    trie = build_trie(regrown(turns, shared=F.crc32(F.col("conv_id").cast("string")) % 6,
                              base=F.col("conv_id") - F.col("conv_id") % 100, most=5))
    drop(turns)
    return summarise_trie(trie)
