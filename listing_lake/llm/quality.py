"""Documents like a trusted sample, by importance resampling of hashed n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from listing_lake.llm.tables import saved
from listing_lake.llm.text_arrays import NOT_ALPHANUMERIC, hash_spans, mix, spans, text_slices
from listing_lake.session import table_path

BUCKETS = 1 << 16

#: Number of n-grams to which every text's log ratio is scaled.
STANDARD = 300

#: Bytes that are neither signs nor anything that stands between signs.
NOT_SIGN = ~NOT_ALPHANUMERIC
NOT_SIGN[[32, *range(9, 14)]] = True


def ngram_buckets(text: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all words, pairs of neighbouring words and runs of signs, with the row of each."""
    starts, ends, first = spans(text, rows, NOT_ALPHANUMERIC)
    words = hash_spans(text, starts, ends)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(first))
    pairs = mix(words[:-1] * np.uint64(3) ^ words[1:])[row[:-1] == row[1:]]
    signs, sign_ends, first_sign = spans(text, rows, NOT_SIGN)
    sign_row = np.repeat(np.arange(len(rows) - 1), np.diff(first_sign))
    hashes = np.concatenate((words, pairs, hash_spans(text, signs, sign_ends)))
    return ((hashes >> np.uint64(48)).astype(np.int64) % BUCKETS,
            np.concatenate((row, row[:-1][row[:-1] == row[1:]], sign_row)))


def ngram_counts(rows: DataFrame, text: str = "text") -> np.ndarray:
    """How often each bucket occurs in all rows; one sum per bucket reaches the driver, whatever the table's size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                total += np.bincount(ngram_buckets(data, offsets)[0], minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    out = np.zeros(BUCKETS)
    for bucket, n in rows.select(f"`{text}`").mapInArrow(count, "bucket long, n long").groupBy("bucket").sum("n").collect():
        out[bucket] = n
    return out


def log_ratios(rows: DataFrame, target: np.ndarray, raw: np.ndarray, least: float | None = None,
               text: str = "text", noise: str = "noise") -> DataFrame:
    """Add ``ratio``: log likelihood of each row under the target's n-gram model less that under the raw text's.

    The ratio is that of STANDARD n-grams like the row's own, so long and short texts compete on equal terms.
    With ``least``, only rows whose ratio plus ``noise`` reaches it are returned.
    """
    gain = np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))
    at, noise_at = rows.columns.index(text), rows.columns.index(noise)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(at)):
                buckets, row = ngram_buckets(data, offsets)
                size = np.maximum(np.bincount(row, minlength=last - first), 1)
                ratio = STANDARD * np.bincount(row, gain[buckets], minlength=last - first) / size
                part = batch.slice(first, last - first)
                out = pa.RecordBatch.from_arrays([*part.columns, pa.array(ratio)], names)
                if least is not None:
                    out = out.filter(pa.array(part.column(noise_at).to_numpy() + ratio >= least))
                yield out

    schema = StructType([*rows.schema.fields, StructField("ratio", DoubleType())])
    names = [f"c{i}" for i in range(len(schema))]
    return rows.toDF(*names[:-1]).mapInArrow(score, StructType([
        StructField(n, f.dataType) for n, f in zip(names, schema, strict=True)])).toDF(*schema.names)


def largest(scores: DataFrame, value: str, count: int) -> float:
    """The ``count``-th largest value, found by counting values in ever narrower ranges."""
    low, high = scores.agg(F.min(value), F.max(value)).first()
    if not count or low is None:
        return float("inf")
    parts = 4096
    for _ in range(5):
        width = (high - low) / parts
        if width <= 0 or low + width == low:
            break
        inside = scores.where(F.col(value).between(low, high))
        above = scores.where(F.col(value) > high).count()
        bins = dict(inside.groupBy(F.least(F.floor((F.col(value) - low) / width), F.lit(parts - 1)).alias("b"))
                    .count().collect())
        for b in sorted(bins, reverse=True):
            above += bins[b]
            if above >= count:
                low, high = low + b * width, low + (b + 1) * width
                break
    return low


class Resampler:
    """Chooses the rows that look like good text.

    Two generative models of hashed n-grams are counted, one over all rows and one over rows labelled good
    (``labels``: ``key`` and ``quality``, 1 or 0).  A row's log ratio plus Gumbel noise is its draw, and the largest
    draws are taken, which samples without replacement in proportion to importance.  As many are taken as rows have a
    ratio above the limit that tells good from bad labelled rows.

    At most ``sample_rows`` labelled rows are used to fit; everything else covers all rows.  A null or empty text has
    ratio 0, which good text reaches as well.  Repeated rows get equal draws.  Without labels of both kinds no limit
    can be fitted and all rows are chosen.  An empty table gives an empty result.
    """

    def __init__(self, rows: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 sample_rows: int = 20_000, seed: int = 11):
        self.text = text
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(f"`{key}`")), 11) + 0.5) / float(2**53)
        self.noise = -F.log(-F.log(uniform))
        narrow = rows.select(F.col(f"`{key}`").alias(key), F.col(f"`{text}`").alias(text), self.noise.alias("noise"))
        labelled = (labels.where(F.col("quality").isin(0, 1) & F.col(key).isNotNull())
                    .groupBy(key).agg(F.min("quality").alias("quality"))
                    .orderBy(F.xxhash64(F.lit(seed), key), key).limit(sample_rows))
        sample = saved(narrow.join(F.broadcast(labelled), key))  # its size is bounded by sample_rows
        self.target, self.raw = ngram_counts(sample.where("quality = 1"), text), ngram_counts(narrow, text)
        judged = np.array([tuple(r) for r in log_ratios(sample, self.target, self.raw, text=text)
                          .select("ratio", "quality").collect()]).reshape(-1, 2)
        limit = self._limit(judged[judged[:, 1] == 0, 0], judged[judged[:, 1] == 1, 0])
        self.least = -np.inf
        if limit > -np.inf:
            scores = saved(log_ratios(narrow, self.target, self.raw, text=text).select(
                "ratio", (F.col("ratio") + F.col("noise")).alias("draw")))
            self.least = largest(scores, "draw", scores.where(F.col("ratio") >= float(limit)).count())

    @staticmethod
    def _limit(bad: np.ndarray, good: np.ndarray) -> float:
        """Half way between the worst good and the best bad rows, a thousandth of each set aside."""
        if not len(bad) or not len(good):
            return -np.inf
        return float((np.quantile(bad, 0.99) + np.quantile(good, 0.001)) / 2)

    def scored(self, rows: DataFrame) -> DataFrame:
        """All rows with ``ratio`` and ``chosen``."""
        out = log_ratios(rows.withColumn("noise", self.noise), self.target, self.raw, text=self.text)
        return out.withColumn("chosen", F.col("ratio") + F.col("noise") >= float(self.least)).drop("noise")

    def chosen(self, rows: DataFrame) -> DataFrame:
        """The chosen rows with their own columns; no text is moved between tasks."""
        named = rows.select(F.struct("*").alias("row"), F.col(f"`{self.text}`").alias(self.text),
                            self.noise.alias("noise"))
        return log_ratios(named, self.target, self.raw, float(self.least), self.text).select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are chosen as good text, and how good they look."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    resampler = Resampler(documents, spark.read.parquet(table_path(tables_dir, "labels")))
    return resampler.scored(documents).drop("text")
