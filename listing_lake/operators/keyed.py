"""Keyed writes expressed as DataFrame plans: first or last row per key,
insert-if-absent, replace-by-key and update-by-key.

All of them are one aggregation (partial aggregation map-side, then a shuffle
on the key) plus an anti or left join against the stored table.  None needs a
whole group in one task: ``min_by``/``max_by`` over a struct keeps one
candidate per key per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _struct_of(cols) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def first_per_key(df: DataFrame, keys, order, last: bool = False) -> DataFrame:
    """One row per key: the first (or last) by ``order``; all columns kept."""
    keys = list(keys)
    order = [order] if isinstance(order, str) else list(order)
    others = [c for c in df.columns if c not in keys]
    pick = F.max_by if last else F.min_by
    return (df.groupBy(*keys)
              .agg(pick(_struct_of(others), _struct_of(order)).alias("_row"))
              .select(*keys, *[F.col("_row")[c].alias(c) for c in others]))


def insert_if_absent(stored: DataFrame | None, batch: DataFrame, keys, order) -> DataFrame:
    """Rows of ``batch`` to insert: the first per key, for keys not already stored.

    Stored rows win over batch rows; within the batch the first row by
    ``order`` wins.  The result holds only the rows to append.
    """
    first = first_per_key(batch, keys, order)
    if stored is None:
        return first
    return first.join(stored.select(*keys).distinct(), on=list(keys), how="left_anti")


def upsert_replace(stored: DataFrame | None, batch: DataFrame, keys, order) -> DataFrame:
    """New snapshot after replace-by-key: the last batch row per key replaces the
    whole stored row; stored keys absent from the batch stay as they are."""
    latest = first_per_key(batch, keys, order, last=True)
    if stored is None:
        return latest
    cols = latest.columns
    kept = stored.join(latest.select(*keys), on=list(keys), how="left_anti")
    return latest.unionByName(kept.select(*[c for c in cols if c in kept.columns]), allowMissingColumns=True)


def update_by_key(target: DataFrame, changes: DataFrame, keys, columns) -> DataFrame:
    """Set ``columns`` on target rows whose key appears in ``changes``; never insert.

    ``changes`` must hold at most one row per key.
    """
    keys = list(keys)
    renamed = changes.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns],
                             F.lit(True).alias("_matched"))
    joined = target.join(renamed, on=keys, how="left")
    out = joined
    for c in columns:
        out = out.withColumn(c, F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)))
    return out.select(*target.columns)
