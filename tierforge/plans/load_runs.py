"""Landed sales files loaded day by day, as runs that count only once they are complete.

A run takes every file of one day and writes manifest, rejected files, bronze, silver and quarantine
below folders of its own. Its record comes last, and readers follow the newest record of each day, so
they never see half a run, and a run that stopped is simply repeated.

Content that lands again on a later day belongs to the later file. Nothing is rewritten for that: readers
take each content's rows from the file that landed last.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.functions.dates import ntz_lit
from tierforge.operators.contracts import split_quarantine
from tierforge.operators.relational import latest_per_key
from tierforge.plans.sales import bronze_rows, validate_sales
from tierforge.session import scratch_dir
from tierforge.sources import landing
from tierforge.sources.sinks import append
from tierforge.sources.tables import read_table

#: Tables whose rows belong to one file's content.
ROW_TABLES = ("bronze", "silver", "quarantine")


def load_days(files: DataFrame, out: str, days: Collection[dt.date]) -> None:
    """Load all landed ``files`` (file_path, landed_at, content) of ``days`` into the tables below ``out``."""
    spark, run = files.sparkSession, uuid.uuid4().hex
    inspected = landing.inspect_files(files).where(F.col("ds").isin(list(days)))

    def write(df: DataFrame, name: str) -> DataFrame:
        # The folder belongs to this run alone, so a run that is repeated never mixes with it.
        path = f"{out}/{name}/run={run}"
        df.write.partitionBy("ds").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    manifest = write(landing.manifest(inspected).join(inspected.select("file_path", "landed_at"), "file_path"), "manifest")
    write(landing.quarantined_files(inspected), "rejected_files")
    valid, rejected = split_quarantine(validate_sales(write(bronze_rows(inspected), "bronze")))
    write(valid.drop("violations"), "silver")
    write(rejected, "quarantine")
    record = manifest.groupBy("ds").agg(F.count(F.lit(1)).alias("n_files")).select(
        "ds", F.lit(run).alias("run"), ntz_lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).alias("finished_at"), "n_files")
    append(record.coalesce(1), f"{out}/runs")


def finished_runs(spark: SparkSession, out: str) -> DataFrame:
    """The run that counts for each day: ds, run."""
    return latest_per_key(spark.read.parquet(f"{out}/runs"), ["ds"], [F.col("finished_at"), F.col("run")]).select("ds", "run")


def loaded(spark: SparkSession, out: str, table: str) -> DataFrame:
    """The rows of ``table`` that count: those of finished runs and, for tables with a file's rows, of
    the file with this content that landed last."""
    runs = finished_runs(spark, out)
    rows = spark.read.parquet(f"{out}/{table}").join(runs, ["ds", "run"], "left_semi")
    if table in ROW_TABLES:
        rows = rows.join(content_owners(spark, out), ["file_hash", "source_file"], "left_semi")
    return rows.drop("run")


def content_owners(spark: SparkSession, out: str) -> DataFrame:
    """For each content the accepted file that landed last: file_hash, source_file."""
    files = loaded(spark, out, "manifest").where("status = 'processed'").select("file_hash", "landed_at", "file_path")
    return latest_per_key(files, ["file_hash"], [F.col("landed_at"), F.col("file_path")]).select("file_hash", F.col("file_path").alias("source_file"))


def run_report(spark: SparkSession, out: str) -> DataFrame:
    """Files and rows of each loaded day."""
    owners = content_owners(spark, out).select("file_hash", F.col("source_file").alias("file_path"), F.lit(True).alias("_owns"))
    ok = F.col("status") == "processed"
    files = loaded(spark, out, "manifest").join(owners, ["file_hash", "file_path"], "left").groupBy("ds").agg(
        F.count(F.lit(1)).alias("n_files"), F.count_if(ok).alias("n_processed"), F.count_if(~ok).alias("n_quarantined"),
        F.count_if(ok & F.col("_owns").isNull()).alias("n_repeats"))
    names = {"bronze": "n_bronze", "silver": "n_silver", "quarantine": "n_rejected"}
    for table, name in names.items():
        files = files.join(loaded(spark, out, table).groupBy("ds").agg(F.count(F.lit(1)).alias(name)), "ds", "left")
    return files.select("ds", "n_files", "n_processed", "n_quarantined", "n_repeats", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in names.values()])


def sales_load_runs(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed file and report each day's run."""
    files, out = read_table(spark, root, "sales_files"), scratch_dir(spark, "sales-runs")
    days = [r[0] for r in files.select(F.to_date("landed_at")).distinct().collect()]
    load_days(files, out, days)
    return run_report(spark, out)
