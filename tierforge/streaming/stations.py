"""Streaming station status: dedupe → hourly windows and current state.

* Dedupe keeps the sink as its state: each micro-batch is deduplicated (smallest raw_id per
  (station, poll)) and anti-joined against the sink rows in the batch's own snapshot range,
  which partition pruning keeps small. Unlike ``dropDuplicatesWithinWatermark`` this never
  drops a late first arrival, and a replayed batch adds nothing.
* Hourly windows use a 3-hour event-time watermark with tumbling one-hour windows in update
  mode; each update is upserted into the sink by (station, hour).
* Current state merges each batch into a small versioned table, keeping the newest poll.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierforge.sources.tables import missing_path, stream_table
from tierforge.functions.dates import ntz_lit, utc_instant
from tierforge.functions.mathx import mean_rounded
from tierforge.operators.relational import latest_per_key
from tierforge.plans import bikes
from tierforge.session import checkpoint_root, scratch_dir
from tierforge.sources import sinks

DEDUPE_COLUMNS = ["station_id", "snapshot_at", "network_id", "free_bikes", "empty_slots", "total_slots", "occupancy_rate",
                  "is_empty", "is_full"]
CURRENT_COLUMNS = ["station_id", "snapshot_at", "network_id", "station_name", "latitude", "longitude", "free_bikes",
                   "empty_slots", "total_slots", "occupancy_rate"]
#: Files that a batch adds to a day at most.
FILES_PER_DAY = 4
SILVER_STREAM_COLUMNS = ["raw_id", *bikes.STATUS_COLUMNS]


def status_rows(raw: DataFrame) -> DataFrame:
    """Status silver of some raw readings: the first operational one per (station, poll), with its day."""
    return bikes.status_frame(raw).select(*SILVER_STREAM_COLUMNS).withColumn("ds", F.to_date("snapshot_at"))


def _read_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if missing_path(e):
            return spark.createDataFrame([], schema)
        raise


def dedupe_batch(spark: SparkSession, sink_path: str):
    """foreachBatch body for raw readings: append those whose (station, poll) the sink does not hold yet.

    The batch is parsed here and not in the stream, where the filter on parsed fields would parse each
    payload once per field.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        first = status_rows(batch).persist()
        bounds = first.agg(F.min("snapshot_at").alias("lo"), F.max("snapshot_at").alias("hi")).first()
        if bounds["lo"] is None:
            first.unpersist()
            return
        stored = _read_sink(spark, sink_path, first.schema)
        lo, hi = ntz_lit(bounds["lo"]), ntz_lit(bounds["hi"])
        seen = stored.where(F.col("ds").between(F.to_date(lo), F.to_date(hi)) & F.col("snapshot_at").between(lo, hi))
        fresh = first.join(seen.select("station_id", "snapshot_at"), ["station_id", "snapshot_at"], "left_anti")
        # A day goes to a few tasks, not to all: each task writes a file of its own for every day it holds.
        sinks.append(fresh.repartition("ds", F.pmod(F.xxhash64("station_id"), F.lit(FILES_PER_DAY))), sink_path, ["ds"])
        first.unpersist()

    return run


def run_station_dedupe(spark: SparkSession, source: DataFrame, sink_path: str, checkpoint: str, trigger=None) -> None:
    q = source.writeStream.foreachBatch(dedupe_batch(spark, sink_path)).option("checkpointLocation", checkpoint)
    q = q.trigger(**(trigger or {"availableNow": True})).start()
    q.awaitTermination()


def silver_schema(spark: SparkSession) -> T.StructType:
    return status_rows(spark.createDataFrame([], RAW_SCHEMA)).schema


RAW_SCHEMA = T.StructType([
    T.StructField("raw_id", T.LongType()), T.StructField("network_id", T.StringType()),
    T.StructField("network_name", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()), T.StructField("station_id", T.StringType()),
    T.StructField("station_payload", T.StringType()), T.StructField("ingested_at", T.TimestampNTZType()),
])


def hourly_stream(silver: DataFrame, late: str = "3 hours") -> DataFrame:
    """Tumbling one-hour windows per station that accept rows up to ``late`` behind the newest seen."""
    timed = silver.withColumn("_event", utc_instant("snapshot_at"))
    w = timed.withWatermark("_event", late).groupBy("station_id", F.window("_event", "1 hour")).agg(
        F.min(F.date_trunc("hour", "snapshot_at").cast("timestamp_ntz")).alias("hour_bucket"),
        F.max("network_id").alias("network_id"), F.count(F.lit(1)).alias("snapshots"),
        mean_rounded("free_bikes", 2, 0).alias("avg_free_bikes"), F.min("free_bikes").alias("min_free_bikes"),
        F.max("free_bikes").alias("max_free_bikes"), mean_rounded("empty_slots", 2, 0).alias("avg_empty_slots"),
        mean_rounded("occupancy_rate", 4, 4).alias("avg_occupancy"),
        mean_rounded(F.col("is_empty").cast("int"), 4, 0).alias("pct_time_empty"),
        mean_rounded(F.col("is_full").cast("int"), 4, 0).alias("pct_time_full"))
    return w.select(
        "station_id", "hour_bucket", "network_id", "snapshots", "avg_free_bikes", "min_free_bikes", "max_free_bikes",
        "avg_empty_slots", "avg_occupancy", "pct_time_empty", "pct_time_full")


def upsert_batch(spark: SparkSession, table_path: str, keys):
    """foreachBatch body: merge updated rows into a table bucketed by station, last value per key."""
    made: list[str] = []

    def run(batch: DataFrame, batch_id: int) -> None:
        sinks.merge_buckets(batch, table_path, "station_id", batch.schema, lambda stored, rows: sinks.upsert(stored, rows, keys), made)

    return run


def run_station_hourly(spark: SparkSession, silver_path: str, sink_path: str, checkpoint: str, trigger=None) -> None:
    src = spark.readStream.schema(silver_schema(spark)).parquet(silver_path)
    q = (hourly_stream(src).writeStream.outputMode("update").foreachBatch(upsert_batch(spark, sink_path, ["station_id", "hour_bucket"]))
         .option("checkpointLocation", checkpoint))
    q.trigger(**(trigger or {"availableNow": True})).start().awaitTermination()


def current_batch(spark: SparkSession, table_path: str):
    """foreachBatch body: a stored station is replaced when the incoming poll is not older."""
    made: list[str] = []

    def run(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(batch.select(*CURRENT_COLUMNS), ["station_id"], [F.col("snapshot_at")])
        sinks.merge_buckets(latest, table_path, "station_id", latest.schema,
                            lambda stored, rows: sinks.upsert_if_newer(stored, rows, ["station_id"], "snapshot_at"), made)

    return run


def run_station_current(spark: SparkSession, silver_path: str, table_path: str, checkpoint: str, trigger=None) -> None:
    src = spark.readStream.schema(silver_schema(spark)).parquet(silver_path)
    q = src.writeStream.foreachBatch(current_batch(spark, table_path)).option("checkpointLocation", checkpoint)
    q.trigger(**(trigger or {"availableNow": True})).start().awaitTermination()


def _dedupe_into(spark: SparkSession, root: str, work: str) -> str:
    silver = f"{work}/silver"
    run_station_dedupe(spark, stream_table(spark, root, "station_readings", RAW_SCHEMA), silver, f"{work}/ckpt-dedupe")
    return silver


def stream_station_dedupe(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    work = scratch_dir(spark, "stream-stations")
    silver = _dedupe_into(spark, root, work)
    return _read_sink(spark, silver, silver_schema(spark)).select(*DEDUPE_COLUMNS)


def stream_station_hourly(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_dir(spark, "stream-hourly")
    silver = _dedupe_into(spark, root, work)
    run_station_hourly(spark, silver, f"{work}/hourly", f"{work}/ckpt-hourly")
    return sinks.read_buckets(spark, f"{work}/hourly", hourly_stream(spark.createDataFrame([], silver_schema(spark))).schema)


def stream_station_current(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_dir(spark, "stream-current")
    silver = _dedupe_into(spark, root, work)
    run_station_current(spark, silver, f"{work}/current", f"{work}/ckpt-current")
    return sinks.read_buckets(spark, f"{work}/current", silver_schema(spark)).select(*CURRENT_COLUMNS)
