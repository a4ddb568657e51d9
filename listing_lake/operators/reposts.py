"""Repost suppression and refresh emission as an exact per-key fold.

The rule is a recurrence: a sighting is kept when its key has no state or its
time is far enough after the *last kept* time; a kept sighting moves the
state, a dropped one does not.  Neither ``lag`` nor session windows express
that (hours 0, 6, 10, 12, 21, 23 keep 0, 12 and 23), so each key's sightings
are read in order and one time per key is carried along.

Sightings are dealt by key and sorted, which spills to disk where it must, and
then stream through the fold, so a key with any number of sightings takes no
memory.  Before that, a partially aggregated shuffle on (key, time) keeps only
the first sighting of each distinct time: a later sighting with the same time
can never be kept (the state never goes down).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold_keep(rows: DataFrame, key_cols, order_cols, time_col: str, prior: DataFrame | None,
              prior_time_col: str, gap: int, strict: bool = True, payload=None):
    """Fold each key's sightings in order and return ``(kept, state)``.

    ``rows`` hold the sightings; ``time_col`` is a whole number (seconds).
    ``prior`` holds earlier state per key (several rows per key are reduced to
    their greatest time).  A sighting is kept when there is no state or
    ``time - state > gap`` (``>=`` when ``strict`` is false).  ``kept`` has the
    key, order, time and payload columns of the kept sightings; ``state`` has
    one row per key seen in ``prior`` or ``rows`` with its last kept time.
    """
    key_cols, order_cols = list(key_cols), list(order_cols)
    payload = [c for c in (payload or []) if c not in key_cols + order_cols + [time_col]]
    sightings = (rows.filter(F.col(time_col).isNotNull())
                 .groupBy(*key_cols, time_col)
                 .agg(F.min_by(F.struct(*order_cols, *payload), F.struct(*order_cols)).alias("_first"))
                 .select(*key_cols, *[F.col("_first")[c].alias(c) for c in order_cols], F.col(time_col).cast("bigint").alias(time_col),
                         *[F.col("_first")[c].alias(c) for c in payload], F.lit(False).alias("_state")))
    if prior is not None:  # a key's earlier state stands before its sightings
        held = prior.groupBy(*key_cols).agg(F.max(prior_time_col).cast("bigint").alias(time_col))
        sightings = sightings.unionByName(held.filter(F.col(time_col).isNotNull()).withColumn("_state", F.lit(True)),
                                          allowMissingColumns=True)
    least = gap + 1 if strict else gap
    width, time_at = len(key_cols), sightings.columns.index(time_col)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, last = None, None
        for batch in batches:
            keep = []
            for *own, time, state in zip(*(c.to_pylist() for c in (*batch.columns[:width], batch.column(time_at),
                                                                  batch.columns[-1])), strict=True):
                if own != key:
                    key, last = own, None
                kept = state or last is None or time - last >= least
                if kept:
                    last = time
                keep.append(kept and not state)
            yield batch.filter(pa.array(keep, pa.bool_()))

    ordered = sightings.repartition(*key_cols).sortWithinPartitions(*key_cols, F.col("_state").desc(), *order_cols)
    kept = ordered.mapInArrow(fold, sightings.schema).drop("_state")
    state = kept.select(*key_cols, F.col(time_col).alias(prior_time_col))
    if prior is not None:
        state = state.unionByName(prior.select(*key_cols, F.col(prior_time_col).cast("bigint").alias(prior_time_col)))
    return kept, state.groupBy(*key_cols).agg(F.max(prior_time_col).alias(prior_time_col))
