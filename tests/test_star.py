"""Customer versions at the time of a sale, late changes, baskets and churn, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from tierforge.operators.baskets import affinity
from tierforge.operators.dimensions import merge_scd2, scd2_history, scd2_versions
from tierforge.operators.relational import as_of_join
from tierforge.plans import churn, customers, retail

DAY = dt.datetime(2026, 9, 1)


def test_each_sale_meets_the_version_of_its_time(spark, sf001):
    history = {}
    for r in customers.customer_scd2(spark, sf001).collect():
        history.setdefault(r.customer_id, []).append(r)
    sold = {r.txn_id: r.sold_at for r in retail.valid_sales(spark, sf001).select("txn_id", "sold_at").collect()}
    fact = {r.txn_id: r for r in retail.sales_fact(spark, sf001).collect()}
    got = retail.sales_star_asof(spark, sf001).collect()
    assert len(got) == len(fact) and any(r.customer_version is None for r in got) and any((r.customer_version or 0) > 1 for r in got)
    for r in got:
        at = sold[r.txn_id]
        held = [(v.version, v.city) for v in history.get(r.customer_id, []) if v.valid_from <= at and (v.valid_to is None or at < v.valid_to)]
        assert [(r.customer_version, r.customer_city)] == (held or [(None, None)])
        assert all(r[c] == fact[r.txn_id][c] for c in fact[r.txn_id].asDict())


def test_as_of_join_at_the_edges(spark):
    versions = spark.createDataFrame([(1, DAY, DAY, "never"), (1, DAY, DAY + dt.timedelta(2), "a"), (1, DAY + dt.timedelta(2), None, "b")],
                                     "k long, valid_from timestamp_ntz, valid_to timestamp_ntz, v string")
    rows = [(1, DAY - dt.timedelta(1), None), (1, DAY, "a"), (1, DAY + dt.timedelta(2), "b"), (1, None, None), (2, DAY, None), (None, DAY, None)]
    df = spark.createDataFrame(rows, "k long, at timestamp_ntz, want string")
    got = as_of_join(df, versions, "k", "at", {"got": "v"}).collect()
    assert len(got) == len(rows) and all(r.want == r.got for r in got)


@pytest.mark.parametrize("order", list(permutations(range(4)))[::5])
def test_any_order_of_arrival_gives_one_history(spark, order):
    """Made-up feed: city a is confirmed twice, and b and c come in between."""
    feed = [(1, "a", 1), (1, "a", 5), (1, "b", 3), (1, "a", 10), (1, "c", 7), (2, "x", 1), (2, "x", 1), (1, "A", 12), (3, None, 2)]
    rows = spark.createDataFrame([(k, c, DAY + dt.timedelta(d)) for k, c, d in feed], "id long, city string, at timestamp_ntz")
    how = ("id", ["city"], "at", ["at", "city"], {"city": F.lower("city")})
    parts = [rows.where(F.pmod(F.dayofmonth("at"), F.lit(4)) == k) for k in order]
    history = scd2_history(parts[0], *how)
    for part in parts[1:]:
        history = merge_scd2(history, part, *how)
    full = scd2_versions(rows, *how[:3], ["at", "city"], how[4])
    assert sorted(map(str, history.drop("deliveries").collect())) == sorted(map(str, full.collect()))
    assert history.drop("deliveries").columns == full.columns


def test_affinity(spark):
    r = random.Random(4)
    rows = [(r.choice([None, *range(30)]), r.choice([None, "é", *"abcdefg"])) for _ in range(300)] + [(99, "rare"), (99, "a")]
    got = {(x.p_a, x.p_b): tuple(x)[2:] for x in affinity(spark.createDataFrame(rows, "c long, p string"), "c", "p").collect()}
    baskets = {}
    for c, p in rows:
        if c is not None and p is not None:
            baskets.setdefault(c, set()).add(p)
    one = Counter(p for b in baskets.values() for p in b)
    two = Counter(pair for b in baskets.values() for pair in combinations(sorted(b, key=str.encode), 2))
    assert got == {(a, b): (n, one[a], one[b], pytest.approx(n * len(baskets) / (one[a] * one[b]))) for (a, b), n in two.items()}
    assert ("a", "rare") in got


def test_product_affinity_leaves_out_the_walk_in_customer(spark, sf001):
    rows = retail.product_affinity(spark, sf001).collect()
    buyers = retail.valid_sales(spark, sf001).where("customer_id > 1").select("customer_id").distinct().count()
    assert rows and all(r.product_a.encode() < r.product_b.encode() and 0 < r.n_both <= min(r.n_a, r.n_b) <= buyers for r in rows)


def test_churn_features_know_nothing_after_the_cutoff(spark, sf001):
    args = retail.read_table(spark, sf001, "buyers"), retail.valid_sales(spark, sf001), customers.customer_scd2(spark, sf001)
    known = ["customer_id", "is_test", *churn.NUMBERS, "city"]
    features = churn.churn_features(*args)
    cut = churn.churn_features(args[0], args[1].where(F.col("sale_date") <= F.lit(churn.CUTOFF)), args[2])
    assert features.select(*known).exceptAll(cut.select(*known)).isEmpty()
    assert features.where("churned").count() < features.count() == args[0].select("customer_id").distinct().count()


def test_churn_labels_of_test_rows_change_no_prediction(spark, sf001):
    features = churn.churn_features(retail.read_table(spark, sf001, "buyers"), retail.valid_sales(spark, sf001), customers.customer_scd2(spark, sf001)).persist()
    first = churn.predict_churn(features)
    other = churn.predict_churn(features.withColumn("churned", F.when(F.col("is_test"), ~F.col("churned")).otherwise(F.col("churned"))))
    values = ["customer_id", "churn_probability", "predicted"]
    assert sorted(map(tuple, first.select(*values).collect())) == sorted(map(tuple, other.select(*values).collect()))
    row = churn.churn_accuracy(first).first()
    assert row.n_test > 0 and row.accuracy >= row.baseline_accuracy - 0.02
