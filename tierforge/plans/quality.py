"""Profiling, quality and health reports over the raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.functions.dates import hours_between, ntz_lit
from tierforge.operators import profile as prof
from tierforge.plans.retail import clean_retail
from tierforge.sources.tables import RAW_TABLES, read_table, table_path


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return prof.profile_columns(read_table(spark, root, "retail_txns"))


NUMERIC_COLUMNS = ["txn_id", "quantity", "unit_price", "customer_id"]


def numeric_profile(spark: SparkSession, root: str) -> DataFrame:
    return prof.profile_numeric(read_table(spark, root, "retail_txns"), NUMERIC_COLUMNS)


def approx_numeric_profile(spark: SparkSession, root: str) -> DataFrame:
    return prof.profile_numeric_approx(read_table(spark, root, "retail_txns"), ["quantity", "unit_price"])


def approx_distinct_profile(spark: SparkSession, root: str) -> DataFrame:
    txns = read_table(spark, root, "retail_txns")
    readings = read_table(spark, root, "station_readings")
    cols = [c for c in readings.columns if c != "station_payload"]
    return prof.approx_distinct(txns, "retail_txns").unionByName(prof.approx_distinct(readings, "station_readings", cols))


def column_roles(spark: SparkSession, root: str) -> DataFrame:
    return prof.infer_column_roles(read_table(spark, root, "retail_txns")).drop("_pos")


def business_key_frame(spark: SparkSession, root: str) -> DataFrame:
    t = read_table(spark, root, "retail_txns")
    return prof.pick_business_key(prof.infer_column_roles(t), prof.profile_columns(t))


def business_key_pick(spark: SparkSession, root: str) -> DataFrame:
    return business_key_frame(spark, root)


def trust_score(spark: SparkSession, root: str) -> DataFrame:
    key = business_key_frame(spark, root).first()["key_columns"] or []
    return prof.trust_score(read_table(spark, root, "retail_txns"), list(key))


def table_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    return prof.fingerprint(read_table(spark, root, "retail_txns"))


def quality_scorecard(spark: SparkSession, root: str, as_of=dt.datetime(2026, 10, 9)) -> DataFrame:
    """Six quality dimensions against fixed targets, each from one aggregate over the raw rows."""
    raw = prof.blank_text_as_null(read_table(spark, root, "retail_txns"))
    cells = ["product", "branch", "quantity", "unit_price", "sold_at", "customer_id"]
    a = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.try_divide(sum(F.count(c) for c in cells), F.count(F.lit(1)) * len(cells)) * 100).alias("completeness"),
        (F.try_divide(F.count_distinct("txn_id"), F.count(F.lit(1))) * 100).alias("uniqueness"),
        (F.try_divide(F.count_if(F.col("sold_at") <= F.col("loaded_at")), F.count("sold_at")) * 100).alias("consistency"),
        hours_between(F.max("loaded_at"), ntz_lit(as_of)).alias("freshness"))
    # Accuracy joins one row per customer (with its row count) to the master, not every sale.
    per = raw.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    known = read_table(spark, root, "buyers").select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    acc = per.join(known.withColumn("_known", F.lit(True)), "customer_id", "left").select(
        (F.try_divide(F.sum(F.when(F.col("_known"), F.col("_n"))), F.sum("_n")) * 100).alias("accuracy"))
    a = a.join(acc, how="left")
    validity = clean_retail(read_table(spark, root, "retail_txns")).select(
        (F.try_divide(F.count_if("is_valid"), F.count(F.lit(1))) * 100).alias("validity"))
    j = a.join(validity, how="left")
    dims = [("completeness", 95.0, ">="), ("uniqueness", 100.0, "=="), ("validity", 100.0, "=="),
            ("consistency", 98.0, ">="), ("accuracy", 99.0, ">="), ("freshness", 24.0, "<")]
    parts = []
    for name, target, op in dims:
        v = F.col(name).cast("double")
        passed = {">=": v >= target, "==": v == target, "<": v < target}[op]
        parts.append(j.select(F.lit(name).alias("dimension"), v.alias("value"), F.lit(target).alias("target"),
                              F.coalesce(passed, F.lit(False)).alias("passed")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LOAD_COLUMNS = {
    "market_snapshots": "ingested_at", "global_payloads": "ingested_at", "station_readings": "ingested_at",
    "weather_payloads": "ingested_at", "rate_payloads": "fetched_at", "buyers": "updated_at", "retail_txns": "loaded_at",
    "sales_files": "landed_at", "bike_networks": None, "city_zones": None, "places": None,
}


def layer_health(spark: SparkSession, root: str, tables=RAW_TABLES) -> DataFrame:
    """Rows, latest load and days covered per table; missing, empty and unstamped tables flagged."""
    schema = "table_name string, status string, n_rows bigint, latest_load timestamp_ntz, days_covered bigint"
    parts = []
    for name in tables:
        df = prof.read_or_none(spark, table_path(root, name))
        col = LOAD_COLUMNS.get(name)
        if df is None:
            parts.append(spark.createDataFrame([(name, "missing", None, None, None)], schema))
            continue
        if col is None or col not in df.columns:
            agg = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), F.when(F.col("n_rows") == 0, "empty").otherwise("unstamped").alias("status"),
                "n_rows", F.lit(None).cast("timestamp_ntz").alias("latest_load"), F.lit(None).cast("bigint").alias("days_covered"))
        else:
            agg = df.agg(F.count(F.lit(1)).alias("n_rows"), F.max(col).cast("timestamp_ntz").alias("latest_load"),
                         F.count_distinct(F.to_date(col)).alias("days_covered")).select(
                F.lit(name).alias("table_name"), F.when(F.col("n_rows") == 0, "empty").otherwise("ok").alias("status"),
                "n_rows", "latest_load", "days_covered")
        parts.append(agg)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
