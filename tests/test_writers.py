"""Writers of whole marts: a second run leaves the same tables, and an empty side clears its partition."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tierforge.plans import sales


def test_sales_silver_clears_a_side_without_rows(spark, sf001, tmp_path):
    silver, quarantine = str(tmp_path / "silver"), str(tmp_path / "quarantine")
    rows = sales.validate_sales(sales.sales_bronze_load(spark, sf001)).persist()
    day = rows.where("not is_valid").first()["ds"]
    rows = rows.where(F.col("ds") == F.lit(day))
    at = dt.datetime(2026, 9, 30)
    sales.write_sales_silver(rows, silver, quarantine, at)
    assert spark.read.parquet(quarantine).count() == rows.where("not is_valid").count() > 0
    sales.write_sales_silver(rows.where("is_valid"), silver, quarantine, at)
    assert spark.read.parquet(quarantine).count() == 0
    assert spark.read.parquet(silver).count() == rows.where("is_valid").count()
    sales.write_sales_silver(rows.limit(0), silver, quarantine, at, days=[day])
    assert spark.read.parquet(silver).count() == 0
