"""SQL databases over JDBC: partitioned parallel reads and batched appends.

Seed tables and entity tables often live in a relational database.  Reads
split on a numeric column so every executor pulls one range; writes append
in batches.  The JDBC driver jar must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_sql_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                   lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int = 8,
                   properties: dict | None = None) -> DataFrame:
    """Read a table; with ``partition_column`` the read is split into ``num_partitions`` ranges."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
                           numPartitions=num_partitions, properties=props)


def write_sql_table(df: DataFrame, url: str, table: str, batch_size: int = 1000, num_partitions: int | None = None,
                    properties: dict | None = None) -> None:
    """Append typed rows in batches of ``batch_size`` statements per round trip."""
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    if num_partitions:
        df = df.coalesce(num_partitions)
    df.write.jdbc(url, table, mode="append", properties=props)
