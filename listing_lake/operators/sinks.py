"""Sinks: routed appends, per-entity table writes and versioned snapshots.

Keyed writes are computed as plans (see ``operators.keyed``) and land here as
appends or as new snapshot versions; a snapshot never overwrites the folder a
job is reading, so a failed job leaves the previous version intact.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.operators.keyed import insert_if_absent, upsert_replace


def write_routed(jobs: DataFrame, path: str, type_col: str = "job_type") -> None:
    """Append full-time jobs (type 1) and the rest to two tables under ``path``."""
    routed = jobs.withColumn("route", F.when(F.col(type_col) == 1, F.lit("fulltime")).otherwise(F.lit("parttime")))
    routed.write.mode("append").partitionBy("route").parquet(path)


@dataclass
class TableSpec:
    """Where an entity goes and how: ``append``, ``insert_if_absent`` or ``replace`` by ``keys``."""

    path: str
    mode: str = "append"
    keys: list = field(default_factory=list)
    order: list = field(default_factory=list)


def _latest_version(spark, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    versions = [int(s.getPath().getName().split("=", 1)[1]) for s in fs.listStatus(hpath)
                if s.isDirectory() and s.getPath().getName().startswith("version=")]
    return max(versions) if versions else None


def read_snapshot(spark, path: str):
    """The latest snapshot version of a table, or ``None`` when there is none."""
    v = _latest_version(spark, path)
    return None if v is None else spark.read.parquet(os.path.join(path, f"version={v}"))


def write_snapshot(df: DataFrame, path: str) -> str:
    """Write ``df`` as the next snapshot version and return its folder."""
    v = _latest_version(df.sparkSession, path)
    target = os.path.join(path, f"version={0 if v is None else v + 1}")
    df.write.mode("errorifexists").parquet(target)
    return target


def read_if_exists(spark, path: str):
    """The table in a folder, or ``None`` when there is no such folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return spark.read.parquet(path) if fs.exists(hpath) else None


def write_entities(frames: dict, specs: dict) -> dict:
    """Write each entity frame to its table with its mode.

    ``append`` and ``insert_if_absent`` append to a parquet folder (the latter
    only rows whose key the folder does not hold yet, first row per key by
    ``order``); ``replace`` writes a new snapshot version where the last row
    per key replaces the stored one.  Returns ``{entity: folder}`` for written
    entities and ``{entity: None}`` for entities without a target.
    """
    report = {}
    for name, df in frames.items():
        spec = specs.get(name)
        if spec is None:
            report[name] = None
            continue
        spark = df.sparkSession
        if spec.mode == "append":
            df.write.mode("append").parquet(spec.path)
            report[name] = spec.path
        elif spec.mode == "insert_if_absent":
            stored = read_if_exists(spark, spec.path)
            insert_if_absent(stored, df, spec.keys, spec.order).write.mode("append").parquet(spec.path)
            report[name] = spec.path
        elif spec.mode == "replace":
            report[name] = write_snapshot(upsert_replace(read_snapshot(spark, spec.path), df, spec.keys, spec.order),
                                          spec.path)
        else:
            raise ValueError(f"unknown write mode {spec.mode!r} for {name}")
    return report
