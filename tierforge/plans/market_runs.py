"""The market pipeline as daily runs, from raw polls to the star, and price alerts over its history.

Each delivery is one day of polls. It replaces its own folder in bronze and the days of silver and
quarantine that it has snapshots of, so late polls reach their day and a run can be repeated. The star
is always built from all of silver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierforge.functions.dates import utc_instant
from tierforge.plans import markets
from tierforge.plans.retail import date_dim
from tierforge.session import scratch_dir
from tierforge.sources import sinks
from tierforge.sources.tables import read_table

#: Tables that every rebuild writes anew, as numbered versions.
GOLD = ("dim_asset", "dim_date", "fact_market", "fact_global", "abt_market")


def _delivered(df: DataFrame, day: dt.date) -> DataFrame:
    start = F.lit(day).cast("timestamp_ntz")
    return df.where((F.col("ingested_at") >= start) & (F.col("ingested_at") < start + F.make_dt_interval(F.lit(1))))


def _replace_days(rows: DataFrame, path: str, days: Collection[dt.date]) -> None:
    """Replace ``days`` of the table at ``path``. Of the days without ``rows`` only those that hold some are written."""
    held = rows.sparkSession.read.parquet(path).where(F.col("ds").isin(days)).select("ds").distinct().collect()
    sinks.write_partitioned(rows, path, "ds", [r[0] for r in held])


def load_delivery(polls: DataFrame, payloads: DataFrame, day: dt.date, out: str) -> None:
    """Take the ``polls`` and global ``payloads`` that came in on ``day`` into bronze, then rebuild the
    days of silver and quarantine that they touch from all deliveries so far."""
    spark = polls.sparkSession
    typed = markets.type_market_batch(_delivered(polls, day))
    sinks.overwrite(typed, f"{out}/bronze_market/delivery={day}", ["ds"])
    sinks.overwrite(_delivered(payloads, day), f"{out}/bronze_global/delivery={day}")
    bronze = spark.read.parquet(f"{out}/bronze_market")
    touched = [r[0] for r in bronze.where(F.col("delivery") == F.lit(day)).select("ds").distinct().collect()]
    if touched:
        rows = markets.market_silver_frame(bronze.where(F.col("ds").isin(touched)).drop("delivery")).persist()
        _replace_days(rows.where("is_valid").drop("is_valid", "violations"), f"{out}/silver_market", touched)
        _replace_days(rows.where("not is_valid").drop("is_valid"), f"{out}/quarantine_market", touched)
        rows.unpersist()


def build_star(spark: SparkSession, out: str) -> None:
    """Write dimensions, facts and the feature table from all of silver and all global payloads."""
    silver = spark.read.parquet(f"{out}/silver_market")
    parsed = markets.parse_global(spark.read.parquet(f"{out}/bronze_global"))
    fact = markets.fact_frame(silver)
    tables = {"dim_asset": markets.asset_dim_frame(silver), "dim_date": date_dim(silver.select(F.to_date("snapshot_ts").alias("date"))),
              "fact_market": fact.select(*markets.FACT_COLUMNS), "fact_global": markets.global_fact_frame(parsed),
              "abt_market": markets.abt_frame(fact, parsed).select(*markets.ABT_COLUMNS)}
    for name in GOLD:
        sinks.commit_table(tables[name], f"{out}/{name}")


def run_market_days(polls: DataFrame, payloads: DataFrame, days: Iterable[dt.date], out: str) -> None:
    """Load the deliveries of ``days`` in order, then build the star once from what they left.

    Without any day, as with empty input, the tables are created empty.
    """
    spark = polls.sparkSession
    # One empty file gives each table its schema, so that it can be read before it has rows.
    typed = markets.type_market_batch(polls.limit(0)).drop("ds")
    rows = markets.market_silver_frame(typed).drop("is_valid")
    for folder, empty in {"bronze_market/delivery=1970-01-01/ds=1970-01-01": typed, "bronze_global/delivery=1970-01-01": payloads.limit(0),
                          "silver_market/ds=1970-01-01": rows.drop("violations"), "quarantine_market/ds=1970-01-01": rows}.items():
        empty.write.mode("ignore").parquet(f"{out}/{folder}")
    for day in sorted(days):
        load_delivery(polls, payloads, day, out)
    build_star(spark, out)


def fact_orphans(fact: DataFrame, assets: DataFrame, dates: DataFrame) -> DataFrame:
    """Number of fact rows without their asset or date. Rows are counted per key before the lookups."""
    keys = fact.groupBy("id", "date_key").agg(F.count(F.lit(1)).alias("n"))
    found = keys.join(assets.select("id", F.lit(True).alias("_a")), "id", "left").join(dates.select("date_key", F.lit(True).alias("_d")), "date_key", "left")
    return found.agg(F.coalesce(F.sum(F.when(F.col("_a").isNull() | F.col("_d").isNull(), F.col("n"))), F.lit(0)).alias("n_orphans"))


def tables_report(spark: SparkSession, out: str) -> DataFrame:
    """Rows of each table, and of the fact those without a dimension row."""
    tables = {name: spark.read.parquet(f"{out}/{name}") for name in ("bronze_market", "bronze_global", "silver_market", "quarantine_market")}
    tables.update({name: spark.read.parquet(sinks.current_version(f"{out}/{name}")) for name in GOLD})
    orphans = fact_orphans(tables["fact_market"], tables["dim_asset"], tables["dim_date"])
    report = None
    for name, table in tables.items():
        n = table.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", (orphans.scalar() if name == "fact_market" else F.lit(None)).cast("bigint").alias("n_orphans"))
        report = n if report is None else report.unionByName(n)
    return report


def market_daily_run(spark: SparkSession, root: str) -> DataFrame:
    """Run every delivery in order and report what the tables hold afterwards."""
    polls, payloads = read_table(spark, root, "market_snapshots"), read_table(spark, root, "global_payloads")
    days = polls.select(F.to_date("ingested_at").alias("d")).union(payloads.select(F.to_date("ingested_at"))).distinct()
    out = scratch_dir(spark, "market-runs")
    run_market_days(polls, payloads, [r[0] for r in days.collect()], out)
    return tables_report(spark, out)


def price_anomalies(prices: DataFrame, days: int = 7, limit: float = 3.0) -> DataFrame:
    """Each price of ``prices`` (id, snapshot_ts, current_price; one row per asset and time) against those
    of the same asset in the ``days`` before it, by time and without the row itself.

    Time is cut into stretches of ``days``, and each row also serves the stretch after its own. So a window
    never needs more than one stretch and the one before, and an asset with very many rows is spread over
    as many tasks as it has stretches.
    """
    span = days * 86_400_000_000
    rows = prices.select("id", "snapshot_ts", "current_price").withColumn("_t", F.unix_micros(utc_instant("snapshot_ts"))).withColumn("_own", F.floor(F.col("_t") / span))
    rows = rows.withColumn("_part", F.explode(F.array("_own", F.col("_own") + 1)))
    w = Window.partitionBy("id", "_part").orderBy("_t").rangeBetween(-span, -1)
    out = rows.withColumns({"n_window": F.count(F.lit(1)).over(w), "avg_7d": F.avg("current_price").over(w),
                            "std_7d": F.stddev_samp("current_price").over(w)}).where(F.col("_part") == F.col("_own"))
    score = F.when(F.col("std_7d") != 0, (F.col("current_price") - F.col("avg_7d")) / F.col("std_7d"))
    return out.withColumn("z_score", score).select(
        "id", "snapshot_ts", "current_price", "n_window", "avg_7d", "std_7d", "z_score",
        F.coalesce(F.abs("z_score") > limit, F.lit(False)).alias("is_anomaly"))


def market_price_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Prices far outside the range of the week before them."""
    return price_anomalies(markets.valid_market(spark, root))
