"""Stream plumbing shared by the streaming jobs."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.operators.sinks import read_if_exists
from listing_lake.session import checkpoint_dir
from listing_lake.tables import CAPTURES_SCHEMA


def capture_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Captures as a stream of files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(CAPTURES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def captures_glob(base: str) -> str:
    """Glob of the capture files of a tables folder."""
    return os.path.join(base, "captures*.parquet")


def batch_writer(sink: str, parts: Callable[[DataFrame, int], dict[str, DataFrame]] | None = None):
    """``foreachBatch`` function writing each batch to its own folder, replacing it on replay.

    With ``parts`` a batch feeds several tables, each in a folder of its own under ``sink``.  The stream moves on only
    after all of them are written; if it stops between two, the whole batch is written again in place.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if parts is None:
            batch.write.mode("overwrite").parquet(os.path.join(sink, f"batch_id={batch_id}"))
            return
        batch = batch.persist()
        try:
            for name, rows in parts(batch, batch_id).items():
                rows.write.mode("overwrite").parquet(os.path.join(sink, name, f"batch_id={batch_id}"))
        finally:
            batch.unpersist()
    return write


def not_stored_before(rows: DataFrame, table: str, batch_id: int, keys: list[str]) -> DataFrame:
    """Rows whose key no earlier batch has written to the table; what a replayed batch wrote itself does not count."""
    stored = read_if_exists(rows.sparkSession, table)
    if stored is None:
        return rows
    return rows.join(stored.filter(F.col("batch_id") < batch_id).select(*keys), keys, "left_anti")


def run_stream(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
               parts: Callable[[DataFrame, int], dict[str, DataFrame]] | None = None):
    """Start the stream into an idempotent parquet sink; with ``available_now`` wait for it to drain."""
    writer = df.writeStream.foreachBatch(batch_writer(sink, parts)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_sink(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """All rows written by a stream's batches."""
    cols = [f.name for f in spark.createDataFrame([], schema).schema.fields]
    return spark.read.schema(schema).parquet(sink).select(*cols)


def scratch(spark: SparkSession, name: str) -> tuple[str, str]:
    """A new sink folder and checkpoint folder for one run, under the shared checkpoint folder."""
    root = os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")
