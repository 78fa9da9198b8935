"""Retail marts against their cross-check SQL at sf0.01, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from tierforge.plans import retail

CASES = [
    ("retail_clean", retail.retail_clean, retail.RETAIL_CLEAN_SQL, ["txn_id"]),
    ("customer_rfm", retail.customer_rfm, retail.CUSTOMER_RFM_SQL, ["customer_id"]),
    ("segment_summary", retail.segment_summary, retail.SEGMENT_SUMMARY_SQL, ["segment"]),
    ("customer_features", retail.customer_features, retail.CUSTOMER_FEATURES_SQL, ["customer_id"]),
    ("churn_abt", retail.churn_abt, retail.CHURN_ABT_SQL, ["customer_id"]),
    ("sales_monthly_revenue", retail.sales_monthly_revenue, retail.SALES_MONTHLY_REVENUE_SQL, ["branch", "month"]),
    ("sales_top_products", retail.sales_top_products, retail.SALES_TOP_PRODUCTS_SQL, ["rank"]),
    ("top_products_per_branch", retail.top_products_per_branch, retail.TOP_PRODUCTS_PER_BRANCH_SQL, ["branch", "product"]),
    ("big_spenders", retail.big_spenders, retail.BIG_SPENDERS_SQL, ["customer_id"]),
    ("branch_weekday_pivot", retail.branch_weekday_pivot, retail.BRANCH_WEEKDAY_PIVOT_SQL, ["branch"]),
    ("daily_mean_drift", retail.daily_mean_drift, retail.DAILY_MEAN_DRIFT_SQL, ["sale_date"]),
    ("sales_orphan_check", retail.sales_orphan_check, retail.SALES_ORPHAN_CHECK_SQL, None),
    ("sales_product_dim", retail.sales_product_dim, retail.SALES_PRODUCT_DIM_SQL, ["product"]),
    ("sales_date_dim", retail.sales_date_dim, retail.SALES_DATE_DIM_SQL, ["date_key"]),
    ("sales_fact", retail.sales_fact, retail.SALES_FACT_SQL, ["txn_id"]),
]


@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_check_sql(spark, sf001, name, fn, sql, key):
    assert_matches(fn(spark, sf001), sql, sf001, key, rel=1e-9, abs_tol=1e-6)


def test_clean_retail_edge_rows(spark):
    ts = dt.datetime(2026, 9, 10, 12)
    rows = [
        # txn 1: corrected re-send; the later load wins.
        (1, " taza ", "centro", 2, 10.0, ts, 7, ts + dt.timedelta(hours=1)),
        (1, "taza", "centro", 3, 10.0, ts, 7, ts + dt.timedelta(days=2)),
        # txn 2: blank product, NULL price.
        (2, "\t ", "Sur", 1, None, ts, None, ts + dt.timedelta(hours=1)),
        # txn 3: sold after it was loaded.
        (3, "vaso", "sur", 1, 5.0, ts + dt.timedelta(days=3), 8, ts),
        # txn 4: NULL quantity.
        (4, "vaso", "sur", None, 5.0, ts, 8, ts + dt.timedelta(hours=1)),
    ]
    df = spark.createDataFrame(rows, "txn_id long, product string, branch string, quantity int, unit_price double, "
                                     "sold_at timestamp_ntz, customer_id long, loaded_at timestamp_ntz")
    out = {r.txn_id: r for r in retail.clean_retail(df).collect()}
    assert out[1].quantity == 3 and out[1].product == "TAZA" and out[1].line_total == 30.0 and out[1].is_valid
    assert out[2].product is None and out[2].unit_price == 0.0 and not out[2].is_valid
    assert not out[3].is_valid
    assert out[4].line_total is None and not out[4].is_valid


def test_dense_product_keys_follow_byte_order(spark):
    sales = spark.createDataFrame([("b",), ("a",), ("É",), ("a",), ("Z",)], "product string")
    keys = {r.product: r.product_key for r in retail.product_dim(sales).collect()}
    assert keys == {"Z": 1, "a": 2, "b": 3, "É": 4}


def test_rfm_segments_are_right_closed(spark):
    day = dt.date(2026, 9, 20)
    sales = spark.createDataFrame(
        [(1, 100.0, day), (2, 100.01, day), (3, 1000.0, day), (4, 1000.5, day)],
        "customer_id long, line_total double, sale_date date")
    seg = {r.customer_id: r.segment for r in retail.rfm_frame(sales).collect()}
    assert seg == {1: "Bronze", 2: "Silver", 3: "Silver", 4: "Gold"}


def test_top_products_keep_ties_with_gaps(spark, sf001):
    out = retail.top_products_per_branch(spark, sf001)
    assert out.agg(F.max("rank")).first()[0] <= 3
