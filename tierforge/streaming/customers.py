"""Customer history kept current from a continuous change feed.

Each micro-batch merges its changes into the stored versions of the customers it names, wherever in
their history the changes belong. The merge gives the same result however often a change comes, so a
batch that is repeated after a failure does no harm. Progress is in the stream checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tierforge.operators.dimensions import merge_scd2, scd2_history
from tierforge.plans.customers import ORDER, TRACKED, compare_rules, normalise_buyers
from tierforge.session import scratch_dir
from tierforge.sources import sinks
from tierforge.sources.tables import stream_table

FEED_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("full_name", T.StringType()), T.StructField("email", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("signup_date", T.DateType()), T.StructField("updated_at", T.TimestampNTZType()),
])
HISTORY = ("customer_id", TRACKED, "updated_at", ORDER)


def history_schema(spark: SparkSession) -> T.StructType:
    return scd2_history(normalise_buyers(spark.createDataFrame([], FEED_SCHEMA)), *HISTORY, compare_rules()).schema


def history_batch(spark: SparkSession, table: str):
    schema, made = history_schema(spark), []

    def run(batch: DataFrame, batch_id: int) -> None:
        sinks.merge_buckets(normalise_buyers(batch), table, "customer_id", schema,
                            lambda stored, rows: merge_scd2(stored, rows, *HISTORY, compare_rules()), made)

    return run


def run_customer_history(spark: SparkSession, feed: DataFrame, table: str, checkpoint: str, trigger=None) -> None:
    q = feed.writeStream.foreachBatch(history_batch(spark, table)).option("checkpointLocation", checkpoint)
    q.trigger(**(trigger or {"availableNow": True})).start().awaitTermination()


def stored_history(spark: SparkSession, table: str) -> DataFrame:
    """The committed history: one row per customer version."""
    stored = sinks.read_buckets(spark, table, history_schema(spark))
    return stored.select("customer_id", "version", *TRACKED, "valid_from", "valid_to", "is_current")


def stream_customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Take the whole change feed as a stream and return the history it leaves."""
    work = scratch_dir(spark, "stream-customers")
    run_customer_history(spark, stream_table(spark, root, "buyers", FEED_SCHEMA), f"{work}/history", f"{work}/ckpt")
    return stored_history(spark, f"{work}/history")
