"""Relational database tables in and out, as the dashboards read gold tables.

The URL, credentials and driver come from the caller; nothing here starts a database.
Reads push the query into the database as a subquery, so only matching rows travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, query: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """A table or query as a DataFrame; give a numeric ``partition_column`` to read in parallel."""
    r = spark.read.format("jdbc").option("url", url)
    r = r.option("query", query) if partition_column is None else r.option("dbtable", f"({query}) q")
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    if partition_column is not None:
        r = (r.option("partitionColumn", partition_column).option("lowerBound", lower).option("upperBound", upper)
             .option("numPartitions", num_partitions or 8))
    return r.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", properties: dict | None = None,
               batch_size: int = 10000) -> None:
    """Write ``df`` to ``table``; ``overwrite`` replaces the table, so writing twice leaves one copy."""
    w = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.mode(mode).save()
