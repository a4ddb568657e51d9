"""Sets of word runs (shingles) of whole texts, and the exact test of whether two of them are alike."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.llm.tables import id_masks, saved
from listing_lake.llm.text_arrays import shingles, text_slices, word_hashes


def distinct_shingles(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows from, to, their sorted distinct shingles of ``size`` words, and where each row's begin."""
    for first, last, data, offsets in text_slices(column):
        hashes, starts = shingles(*word_hashes(data, offsets), size)
        for low, high in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            hashes[low:high].sort()
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        new[starts[:-1][np.diff(starts) > 0]] = True
        yield first, last, hashes[new], np.concatenate(([0], np.cumsum(new)))[starts]


def digests(found: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A 16-byte digest of each row's set; equal sets have equal ones."""
    cuts = starts.tolist()
    return pa.array([hashlib.blake2b(found[a:b].tobytes(), digest_size=16).digest()
                     for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())


def shingle_sets(rows: DataFrame, size: int) -> DataFrame:
    """Sorted distinct shingles of each row (``shingles``) and a digest of them (``digest``).

    ``rows`` has the columns ``doc_id`` and ``text``.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, found, starts in distinct_shingles(batch.column(1), size):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), digests(found, starts),
                     pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(found.view(np.int64)))],
                    ["doc_id", "digest", "shingles"])

    return rows.select("doc_id", "text").mapInArrow(sets, "doc_id long, digest binary, shingles array<long>")


def alike(pairs: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Those of the pairs (``a``, ``b``) whose sets share at least so many percent of all their shingles, as a saved table.

    ``sets_of`` gives ``doc_id`` and ``shingles`` of the rows whose ids are in the masks that it gets.  These are the rows
    that stand in a pair, so no other sets need to be made or shuffled.
    """
    masks = saved(id_masks(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b"))))
    paired = sets_of(masks)
    left = paired.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = paired.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    return saved(pairs.join(left, "a").join(right, "b")
                 .where(100 * both >= percent * (F.size("left") + F.size("right") - both)).select("a", "b"), masks)
