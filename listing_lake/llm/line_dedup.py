"""Lines that many documents share, removed by probing a sharded minimal perfect hash."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from listing_lake.llm.tables import saved
from listing_lake.llm.text_arrays import LOWER, SPACE, hash_spans, mix, text_slices
from listing_lake.session import table_path

#: A line counts from this many code points on, without white space at its ends.
LEAST_CHARS = 10

INDEX = "shard long, levels binary, sizes array<long>, fingerprints binary, counts binary, owners binary"


def line_keys(text: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key of every line of all rows (0 for lines too short to count), each row's first line, and the line starts.

    A key ignores white space at both ends and the case of A-Z.  Lines end at a line feed; every row has one at least.
    """
    feeds = np.flatnonzero(text == 10)
    starts = np.sort(np.concatenate((rows[:-1], feeds + 1)), kind="stable")
    first = np.concatenate((np.searchsorted(feeds, rows[:-1]) + np.arange(len(rows) - 1), [len(starts)]))
    ends = np.append(starts[1:], len(text)) - 1
    ends[first[1:] - 1] = rows[1:]  # no line feed ends a row's last line
    solid = np.flatnonzero(~SPACE[text])
    low, high = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    held = np.flatnonzero(high > low)
    begin, end = solid[low[held]], solid[high[held] - 1] + 1
    chars = np.concatenate(([0], np.cumsum((text & 0xC0) != 0x80)))
    long = chars[end] - chars[begin] >= LEAST_CHARS
    keys = np.zeros(len(starts), np.uint64)
    keys[held[long]] = hash_spans(LOWER[text], begin[long], end[long]) | np.uint64(1)
    return keys, first, starts


class PerfectHash:
    """Places distinct keys in a table without gaps or collisions, at about three bits a key.

    A key falls on a bit of the first level; keys that share a bit go on to the next level.  A key's place is the
    number of set bits before its own.
    """

    def __init__(self, levels: bytes, sizes: list[int]):
        self.sizes = sizes
        self.bits = np.unpackbits(np.frombuffer(levels, np.uint8)).astype(bool)
        self.before = np.concatenate(([0], np.cumsum(self.bits)))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, sizes = [], []
        while len(keys):
            size = 8 * max(1, len(keys) * 3 // 16)
            at = cls._slot(keys, len(sizes), size)
            bits = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(bits))
            sizes.append(size)
            keys = keys[~bits[at]]
        return cls(b"".join(level.tobytes() for level in levels), sizes)

    @staticmethod
    def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)

    def levels(self) -> bytes:
        return np.packbits(self.bits).tobytes()

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place; any place for keys that the table was not built from."""
        out, open_, offset = np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = offset + self._slot(keys[open_], level, size)
            hit = self.bits[at]
            out[open_[hit]] = self.before[at[hit]]
            open_, offset = open_[~hit], offset + size
        return out


def _shard_count(rows: DataFrame) -> int:
    return 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def distinct_lines(rows: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and distinct line that counts: ``line`` (its key) and ``doc_id``."""
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, last, data, offsets in text_slices(batch.column(1)):
                keys, starts, _ = line_keys(data, offsets)
                row = np.repeat(np.arange(last - first), np.diff(starts))
                order = np.lexsort((keys, row))
                keys, row = keys[order], row[order]
                new = (keys != 0) & ((np.diff(keys, prepend=np.uint64(0)) != 0) | (np.diff(row, prepend=-1) != 0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[new].view(np.int64)), pa.array(ids[first:last][row[new]])], ["line", "doc_id"])

    named = rows.select(F.col(f"`{key}`").cast("long").alias("doc_id"), F.col(f"`{text}`")).where("doc_id is not null")
    return named.mapInArrow(lines, "line long, doc_id long")


def build_line_index(lines: DataFrame, shards: int) -> DataFrame:
    """Perfect hash of each shard's distinct lines, with arrays of fingerprints, document counts and smallest ids.

    Lines are counted before they are shuffled, so a line that most documents hold costs one row per task.
    """
    counted = lines.groupBy("line").agg(F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("owner"))

    def build(table: pa.Table) -> pa.Table:
        keys = table["line"].to_numpy().view(np.uint64)
        perfect = PerfectHash.build(keys)
        place = perfect.places(keys)
        arrays = [np.zeros(len(keys), t) for t in (np.uint32, np.uint32, np.int64)]
        arrays[0][place] = keys >> np.uint64(32)
        arrays[1][place] = np.minimum(table["documents"].to_numpy(), 2**32 - 1)
        arrays[2][place] = table["owner"].to_numpy()
        return pa.table({"shard": table["shard"][:1], "levels": pa.array([perfect.levels()], pa.binary()),
                         "sizes": pa.array([perfect.sizes], pa.list_(pa.int64())),
                         **{n: pa.array([a.tobytes()], pa.binary())
                            for n, a in zip(("fingerprints", "counts", "owners"), arrays, strict=True)}})

    return (counted.withColumn("shard", F.pmod(F.shiftrightunsigned("line", 8), F.lit(shards)))
            .groupBy("shard").applyInArrow(build, INDEX))


def probe_line_index(lines: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """Lines that a document loses: those of more than one document, but for the one with the smallest id.

    Each shard of the index meets the lines that fall to it in one pass over sorted rows, so a task holds one shard.
    A shard with many times the usual number of lines is copied, and its lines are dealt over the copies.
    """
    load = lines.groupBy(F.pmod(F.shiftrightunsigned("line", 8), F.lit(shards)).alias("shard")).count()
    usual = F.lit(load.agg(F.sum("count")).first()[0] or 1) / shards
    # One row per shard, so small enough for every task.
    copies = load.select("shard", F.ceil(F.col("count") / usual).alias("copies"))
    entries = index.join(F.broadcast(copies), "shard").select(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy"), F.lit(None).cast("long")
        .alias("line"), F.lit(None).cast("long").alias("doc_id"), F.struct(*index.columns[1:]).alias("entry"))
    probes = (lines.withColumn("shard", F.pmod(F.shiftrightunsigned("line", 8), F.lit(shards)))
              .join(F.broadcast(copies), "shard")
              .select("shard", F.pmod(F.xxhash64("doc_id"), "copies").alias("copy"), "line", "doc_id",
                      F.lit(None).cast(entries.schema["entry"].dataType).alias("entry")))
    sorted_rows = (entries.unionByName(probes).repartition(shards, "shard", "copy")
                   .sortWithinPartitions("shard", "copy", F.col("entry").isNull()))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            entry = batch.column(4)
            cuts = np.append(np.flatnonzero(entry.is_valid().to_numpy(zero_copy_only=False)), len(batch))
            for start, end in zip(np.concatenate(([-1], cuts[:-1])), cuts, strict=True):
                if start >= 0:
                    arrays = entry[int(start)].as_py()
                    held = (PerfectHash(arrays["levels"], arrays["sizes"]), np.frombuffer(arrays["fingerprints"], np.uint32),
                            np.frombuffer(arrays["counts"], np.uint32), np.frombuffer(arrays["owners"], np.int64))
                if end <= start + 1:
                    continue
                perfect, fingerprints, counts, owners = held
                keys = batch.column(2).slice(start + 1, end - start - 1).to_numpy()
                ids = batch.column(3).slice(start + 1, end - start - 1).to_numpy()
                place = perfect.places(keys.view(np.uint64))
                lost = ((fingerprints[place] == keys.view(np.uint64) >> np.uint64(32)) & (counts[place] > 1)
                        & (owners[place] != ids))
                yield pa.RecordBatch.from_arrays([pa.array(keys[lost]), pa.array(ids[lost])], ["line", "doc_id"])

    return sorted_rows.mapInArrow(probe, "line long, doc_id long")


def drop_shared_lines(rows: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep each line that counts only in the document with the smallest id of those that hold it.

    Returns all columns with the new text, and ``n_lines`` (before) and ``n_dropped``.  Lines that repeat within one
    document stay.  A null text has one empty line and stays null; so do all texts that lose no line.  Rows with a null
    key stay as they are; rows with the same key count as one document.  An empty table gives an empty result.
    """
    lines, shards = saved(distinct_lines(rows, key, text)), _shard_count(rows)
    index = saved(build_line_index(lines, shards))
    lost = probe_line_index(lines, index, shards).groupBy("doc_id").agg(F.collect_list("line").alias("lost"))
    others = [F.col(f"`{c}`") for c in rows.columns if c != text]  # a text goes through the join once
    whole = rows.select((F.struct(*others) if others else F.lit(None)).alias("row"),
                        F.col(f"`{key}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    joined = whole.join(lost.hint("shuffle_hash"), "doc_id", "left").select("row", "text", "lost")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lost_lines = batch.column(2)
            for first, last, data, offsets in text_slices(batch.column(1)):
                keys, starts, places = line_keys(data, offsets)
                counts = np.diff(starts)
                own = lost_lines.slice(first, last - first)
                texts = batch.column(1).slice(first, last - first).to_pylist()
                dropped = np.zeros(last - first, np.int64)
                for row in np.flatnonzero(own.is_valid().to_numpy(zero_copy_only=False)).tolist():
                    gone = np.isin(keys[starts[row]:starts[row + 1]], np.array(own[row].as_py(), np.int64).view(np.uint64))
                    dropped[row] = gone.sum()
                    texts[row] = "\n".join(t for t, g in zip(texts[row].split("\n"), gone.tolist(), strict=True) if not g)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(texts, pa.string()), pa.array(counts),
                     pa.array(dropped)], ["row", "text", "n_lines", "n_dropped"])

    schema = StructType([joined.schema["row"], joined.schema["text"], StructField("n_lines", LongType()),
                         StructField("n_dropped", LongType())])
    out = joined.mapInArrow(strip, schema)
    return out.select(*[F.col("text").alias(c) if c == text else F.col(f"row.`{c}`") for c in rows.columns],
                      "n_lines", "n_dropped")


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document has and loses, and the checksum of the text that stays."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return drop_shared_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
