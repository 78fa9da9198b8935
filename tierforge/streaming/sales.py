"""Continuous ingestion of landed sales files into silver and quarantine.

Each micro-batch writes its silver rows, quarantined rows and file manifest into folders of
its own ``batch_id`` with overwrite, so replaying a batch after a failure replaces exactly
what it wrote. Contents already taken by an earlier batch (same file hash) are skipped, so a
file seen again after a restart, or a copy under another name, adds no rows. Progress is in
the stream checkpoint; the manifest marks every taken file (the landing data is never moved).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierforge.sources.tables import missing_path, stream_table
from tierforge.plans.sales import SILVER_COLUMNS, bronze_rows, validate_sales
from tierforge.session import scratch_dir
from tierforge.sources import landing

FILES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType()),
])


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    try:
        return spark.read.parquet(path).where(F.col("batch_id") < batch_id)
    except AnalysisException as e:
        if missing_path(e):
            return None
        raise


def ingest_batch(spark: SparkSession, out: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        inspected = files = landing.inspect_files(batch).persist()
        taken = _earlier(spark, f"{out}/manifest", batch_id)
        if taken is not None:
            inspected = inspected.join(taken.where(F.col("status") == "processed").select("file_hash").distinct(),
                                       "file_hash", "left_anti")
        rows = validate_sales(bronze_rows(inspected)).persist()
        rows.where("is_valid").write.mode("overwrite").parquet(f"{out}/silver/batch_id={batch_id}")
        rows.where(~F.col("is_valid")).withColumn("reason", F.substring(F.array_join("violations", "; "), 1, 300)) \
            .write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        landing.manifest(inspected).write.mode("overwrite").parquet(f"{out}/manifest/batch_id={batch_id}")
        rows.unpersist()
        files.unpersist()

    return run


def run_sales_ingest(spark: SparkSession, source: DataFrame, out: str, checkpoint: str, trigger=None) -> None:
    q = source.writeStream.foreachBatch(ingest_batch(spark, out)).option("checkpointLocation", checkpoint)
    q.trigger(**(trigger or {"availableNow": True})).start().awaitTermination()


def ingested_rows(spark: SparkSession, out: str) -> DataFrame:
    parts = []
    for side in ("silver", "quarantine"):
        try:
            parts.append(spark.read.parquet(f"{out}/{side}").select(*SILVER_COLUMNS))
        except AnalysisException as e:
            if not missing_path(e):
                raise
    if not parts:
        return spark.createDataFrame([], validate_sales(spark.createDataFrame([], bronze_schema(spark))).select(*SILVER_COLUMNS).schema)
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def bronze_schema(spark: SparkSession) -> T.StructType:
    return bronze_rows(landing.inspect_files(spark.createDataFrame([], FILES_SCHEMA))).schema


def stream_sales_ingest(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_dir(spark, "stream-sales")
    run_sales_ingest(spark, stream_table(spark, root, "sales_files", FILES_SCHEMA), f"{work}/out", f"{work}/ckpt")
    return ingested_rows(spark, f"{work}/out")
