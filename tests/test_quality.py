"""Profiles and quality checks against brute force over the collected columns."""

from __future__ import annotations

import numpy as np

from pyspark.sql import functions as F

from tests.oracle import assert_matches
from tierforge.operators import profile
from tierforge.plans import quality
from tierforge.plans.check_sql import exact_mean


def _column(spark, root, col):
    return [r[0] for r in quality.read_table(spark, root, "retail_txns").select(col).collect() if r[0] is not None]


def test_numeric_profile_matches_numpy(spark, sf001):
    got = {r.column: r for r in quality.numeric_profile(spark, sf001).collect()}
    for col in quality.NUMERIC_COLUMNS:
        v = np.array(_column(spark, sf001, col), dtype=float)
        r = got[col]
        assert r.n == len(v) and abs(r.mean - v.mean()) < 1e-6 and abs(r.std - v.std(ddof=1)) < 1e-6
        qs = np.quantile(v, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99])
        assert np.allclose([r.p01, r.p05, r.p25, r.p50, r.p75, r.p95, r.p99], qs)
        iqr = qs[4] - qs[2]
        out = 0 if iqr == 0 else int(((v < qs[2] - 1.5 * iqr) | (v > qs[4] + 1.5 * iqr)).sum())
        assert r.outliers == out


def test_approx_percentiles_within_rank_error(spark, sf001):
    for r in quality.approx_numeric_profile(spark, sf001).collect():
        v = np.sort(np.array(_column(spark, sf001, r.column), dtype=float))
        n = len(v)
        for q, got in zip([0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99], [r.p01, r.p05, r.p25, r.p50, r.p75, r.p95, r.p99]):
            lo, hi = np.searchsorted(v, got, "left"), np.searchsorted(v, got, "right")
            assert hi > lo, "value not in column"
            assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n


def test_approx_distinct_within_five_percent(spark, sf001):
    for r in quality.approx_distinct_profile(spark, sf001).collect():
        exact = quality.read_table(spark, sf001, r.table_name).select(r.column).where(f"`{r.column}` IS NOT NULL").distinct().count()
        assert abs(r.approx_distinct - exact) <= 0.05 * exact


COLUMN_PROFILE_SQL = """
WITH t AS (SELECT CAST(txn_id AS VARCHAR) AS txn_id, nullif(trim(product), '') AS product, nullif(trim(branch), '') AS branch,
                  CAST(quantity AS VARCHAR) AS quantity, CAST(unit_price AS VARCHAR) AS unit_price,
                  CAST(sold_at AS VARCHAR) AS sold_at, CAST(customer_id AS VARCHAR) AS customer_id,
                  CAST(loaded_at AS VARCHAR) AS loaded_at FROM retail_txns),
l AS (UNPIVOT t ON COLUMNS(*) INTO NAME "column" VALUE value),
n AS (SELECT count(*) AS n FROM retail_txns),
c AS (SELECT "column", value, count(*) AS k FROM l GROUP BY 1, 2)
SELECT "column", (SELECT n FROM n) AS n_rows, (SELECT n FROM n) - sum(k) AS nulls, ((SELECT n FROM n) - sum(k)) / (SELECT n FROM n) AS null_rate,
       count(*) AS n_distinct, count(*) / (SELECT n FROM n) AS distinct_ratio, max(k) / sum(k) AS top_share
FROM c GROUP BY 1
"""


def test_column_profile_matches_sql(spark, sf001):
    assert_matches(quality.column_profile(spark, sf001), COLUMN_PROFILE_SQL, sf001, ["column"], rel=1e-9)


def test_fingerprint_ignores_order_and_sees_changes(spark, sf001):
    t = quality.read_table(spark, sf001, "retail_txns")
    a = quality.prof.fingerprint(t).first().digest
    b = quality.prof.fingerprint(t.orderBy("loaded_at", "txn_id").repartition(3)).first().digest
    c = quality.prof.fingerprint(t.limit(t.count() - 1)).first().digest
    d = quality.prof.fingerprint(t.withColumnRenamed("branch", "store")).first().digest
    assert a == b and len({a, c, d}) == 3


def test_roles_and_key(spark, sf001):
    roles = {r.column: r.role for r in quality.column_roles(spark, sf001).collect()}
    assert roles["sold_at"] == "date_like" and roles["quantity"] == "numeric" and roles["product"] == "categorical"
    key = quality.business_key_pick(spark, sf001).first().key_columns
    assert len(key) == 2 and key[1] == "sold_at"


def test_exact_mean_sql_rounds_ties_away_from_zero():
    import duckdb

    assert duckdb.sql(f"SELECT {exact_mean('x', 4)} FROM (VALUES (0.8611), (0.9444)) t(x)").fetchall() == [(0.9028,)]


def test_value_counts_deal_a_large_table_over_more_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(profile, "ROWS_PER_TASK", 100)
    # Made-up rows: one column of unique values, one with a single frequent value and NULLs.
    df = spark.range(2000).select("id", F.when(F.col("id") % 4 > 0, "x").alias("kind"))
    counts = profile.value_counts(df)
    counts.explain()
    assert capsys.readouterr().out.count("Exchange ") == 2
    assert counts.rdd.getNumPartitions() == 20
    got = {(r.column, r.value): r.n for r in counts.collect()}
    assert got == {**{("id", str(i)): 1 for i in range(2000)}, ("kind", "x"): 1500, ("kind", None): 500}


def test_column_roles_weigh_values_by_their_rows(spark):
    # Made-up rows: nine of ten cells hold the same date, the others are all different words.
    df = spark.range(100).select(F.when(F.col("id") % 10 > 0, "2026-09-01").otherwise(F.concat(F.lit("w"), "id")).alias("day"), "id")
    assert {r.column: (r.role, r.is_id_like) for r in profile.infer_column_roles(df).collect()} == {"day": ("date_like", False), "id": ("numeric", True)}
