"""Results that are read more than once, kept in the shared folder."""

from __future__ import annotations

import os
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.session import checkpoint_dir

_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(rows: DataFrame, *done: DataFrame | None) -> DataFrame:
    """Write the rows as a table in the shared checkpoint folder and read them from there.

    Later steps neither repeat the work nor depend on the executors that did it, and read only the columns they use.
    ``done`` are earlier saved tables that nothing reads any more once these rows are written; they are deleted.
    """
    path = os.path.join(checkpoint_dir(rows.sparkSession), f"table-{uuid.uuid4().hex}")
    rows.write.parquet(path)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _FOLDERS[table] = path
    drop(*done)
    return table


def drop(*tables: DataFrame | None) -> None:
    """Delete the folders of saved tables.  Other frames are left alone: only what ``saved`` made goes."""
    for table in tables:
        path = _FOLDERS.pop(table, None) if table is not None else None
        if path:
            context = table.sparkSession.sparkContext
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def id_masks(ids: DataFrame) -> DataFrame:
    """The whole numbers in column ``doc_id``, 64 to a row as the bits of one number: ``block`` and ``mask``."""
    return ids.groupBy(F.shiftright("doc_id", 6).alias("block")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(doc_id & 63 AS int))")).alias("mask"))


def having_ids(rows: DataFrame, masks: DataFrame) -> DataFrame:
    """Rows whose ``doc_id`` is in the masks.

    Masks take a few bits for each id, so a written table of them is small enough for Spark to send it to the rows
    long after a list of ids no longer is; rows with long texts then need no shuffle.
    """
    masks = masks.select(F.col("block").alias("_block"), F.col("mask").alias("_mask"))
    return (rows.join(masks, F.shiftright("doc_id", 6) == F.col("_block"))
            .where("shiftright(_mask, cast(doc_id & 63 AS int)) & 1 = 1").drop("_block", "_mask"))
