"""Raw table access: every raw table is one Parquet dataset named ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_TABLES = (
    "market_snapshots",
    "global_payloads",
    "rate_payloads",
    "station_readings",
    "bike_networks",
    "city_zones",
    "places",
    "weather_payloads",
    "buyers",
    "retail_txns",
    "sales_files",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written there yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def stream_table(spark: SparkSession, root: str, name: str, schema: T.StructType, bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """One raw table as a stream of its files, whether it is a single file or a folder of part files.

    A micro-batch takes files up to ``bytes_per_trigger``, at least one. So a table in many small files
    needs no more batches than one in a few large ones.

    A stream can't start from a plain file path; a pattern that matches only this name works for both.
    """
    path = table_path(root, name)
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_trigger).option("latestFirst", "false")
            .parquet(f"{path[:-1]}[{path[-1]}]"))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))
