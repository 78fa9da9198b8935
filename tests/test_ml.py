"""Splits, baselines, metrics, clusters and projections checked by brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tierforge.operators import ml
from tierforge.plans import market_ml as mm


def test_stratified_split_exact_and_order_free(spark):
    df = spark.range(0, 101).select(F.col("id").cast("string").alias("id"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    a = ml.stratified_split(df, "label", "id")
    b = ml.stratified_split(df.orderBy(F.rand(7)).repartition(5), "label", "id")
    assert sorted(a.select("id", "split").collect()) == sorted(b.select("id", "split").collect())
    for label, n in [(1, 34), (0, 67)]:
        n_test = a.where((F.col("label") == label) & (F.col("split") == "test")).count()
        assert n_test == int(np.floor(0.3 * n + 0.5))


def test_confusion_metrics_consistent(spark):
    pred = spark.createDataFrame([(1, 1.0), (1, 0.0), (0, 0.0), (0, 1.0), (0, 0.0)], "label int, prediction double")
    m = ml.confusion_metrics(pred).first()
    assert (m.tp, m.fp, m.fn, m.tn) == (1, 1, 1, 2) and abs(m.accuracy - 0.6) < 1e-12
    assert abs(m.f1_class_1 - 0.5) < 1e-12 and abs(m.f1_class_0 - 2 / 3) < 1e-12


def test_baseline_and_eval_agree_with_counts(spark, sf001):
    base = mm.market_majority_baseline(spark, sf001).first()
    ev = mm.market_classifier_eval(spark, sf001).collect()
    for r in ev:
        assert r.tp + r.fp + r.fn + r.tn == base.n_test
        assert abs(r.gain - (r.accuracy - base.baseline_accuracy)) < 1e-12


def test_pca_matches_numpy(spark, sf001):
    data = mm.standardised_features(spark, sf001)
    x = np.array([[r[c] for c in mm.FEATURES] for r in data.orderBy("id").collect()])
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    top = vecs[:, np.argsort(vals)[::-1][0]]
    top = top if top[np.argmax(np.abs(top))] > 0 else -top
    got = mm.market_pca_projection(spark, sf001).orderBy("id").collect()
    assert np.allclose([r.pc1 for r in got], x @ top, atol=1e-8)


def test_clusters_are_fixed_points(spark, sf001):
    cl = mm.market_clusters(spark, sf001, ks=[2])
    data = {r.id: np.array([r[c] for c in mm.FEATURES]) for r in mm.standardised_features(spark, sf001).collect()}
    rows = cl.collect()
    centres = {}
    for k in {r.cluster for r in rows}:
        centres[k] = np.mean([data[r.id] for r in rows if r.cluster == k], axis=0)
    for r in rows:
        d = {k: np.linalg.norm(data[r.id] - c) for k, c in centres.items()}
        assert abs(d[r.cluster] - min(d.values())) < 1e-9 and abs(r.distance - d[r.cluster]) < 1e-6


def test_a_small_table_is_fitted_in_one_part(spark):
    rows = spark.range(1000).repartition(8)
    assert ml.compact(rows).rdd.getNumPartitions() == 1 and ml.compact(rows, 300).rdd.getNumPartitions() == 4
