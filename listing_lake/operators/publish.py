"""Tables that change together: readers see all tables of a run or none of them.

Each run writes into a folder of its own.  One small record then names the folders that make up every table; moving it
into place is the only step that readers notice.  A run that fails before that step leaves all tables as they were.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


class Publication:
    """Tables below ``root``, a folder that the driver and all executors share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.records = os.path.join(root, "records")

    def _hadoop(self, path: str):
        """A path and its file system."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _latest(self) -> tuple[int, dict[str, list[str]]]:
        """Number of the last record, and the folders that it names for each table."""
        folder, files = self._hadoop(self.records)
        names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
        last = max((int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()), default=0)
        if not last:
            return 0, {}
        text = self.spark.read.text(os.path.join(self.records, f"{last}.json"), wholetext=True).first()[0]
        return last, json.loads(text)

    def read(self, table: str) -> DataFrame | None:
        """A table as last published, or None if it never was."""
        folders = self._latest()[1].get(table)
        return self.spark.read.parquet(*[os.path.join(self.root, f) for f in folders]) if folders else None

    def publish(self, added: dict[str, Callable[[], DataFrame]], replaced: dict[str, Callable[[], DataFrame]],
                at_once: int = 4) -> dict[str, int]:
        """Write all tables and make them visible together; returns the rows that each function gave.

        Tables in ``added`` gain the rows that they don't hold yet; of rows that occur several times, those beyond the
        number held.  Tables in ``replaced`` take the new rows instead of the old ones.  Up to ``at_once`` tables are
        written at a time.  If two runs end together, the later one fails and publishes nothing.
        """
        last, tables = self._latest()
        run = f"run-{uuid.uuid4().hex}"

        def write(rows: DataFrame, *place: str) -> tuple[str, DataFrame]:
            folder = os.path.join(run, *place)
            rows.write.parquet(os.path.join(self.root, folder))
            return folder, self.spark.read.parquet(os.path.join(self.root, folder))

        def stage(table: str) -> tuple[str, int, list[str]]:
            folder, rows = write((added.get(table) or replaced[table])(), "rows", table)
            count, held = rows.count(), tables.get(table)
            if table in replaced or not held:
                return table, count, [folder]
            stored = self.spark.read.parquet(*[os.path.join(self.root, f) for f in held])
            folder, new = write(rows.exceptAll(stored.select(*rows.columns)), "new", table)
            return table, count, held if new.isEmpty() else [*held, folder]

        try:
            with ThreadPoolExecutor(at_once) as pool:
                staged = list(pool.map(inheritable_thread_target(self.spark)(stage), [*added, *replaced]))
            self._record(last + 1, tables | {table: folders for table, _, folders in staged}, run)
        except BaseException:
            path, files = self._hadoop(os.path.join(self.root, run))
            files.delete(path, True)  # made by this run, and named by no record
            raise
        return {table: count for table, count, _ in staged}

    def _record(self, number: int, tables: dict[str, list[str]], run: str) -> None:
        """Write the record aside and move it into place, which fails if that number is taken."""
        jvm = self.spark.sparkContext._jvm
        aside, files = self._hadoop(os.path.join(self.root, run, "record.json"))
        out = files.create(aside, False)
        out.write(json.dumps(tables, sort_keys=True).encode())
        out.close()
        target, _ = self._hadoop(os.path.join(self.records, f"{number}.json"))
        files.mkdirs(target.getParent())
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            files.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        options = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        context.rename(aside, target, options)
