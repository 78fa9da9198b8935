"""Machine learning on gold tables with MLlib.

Training tables are one row per entity. Splits are seeded hashes ranked within each class,
so the same seed gives the same split however the rows are ordered or partitioned. Metrics
come from one ``groupBy(label, prediction)``; macro F1 averages the per-class F1 (MLlib's
``f1`` metric is weighted, so it is not used).
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.operators.ranking import row_number_in_groups

SEED = 42
MODEL_PARAMS = {
    "logistic": {"maxIter": 1000},
    "tree": {"maxDepth": 4},
    "forest": {"numTrees": 100},
    "boosted": {},
}


def stratified_split(df: DataFrame, label: str, key: str, test_share: float = 0.3, seed: int = SEED) -> DataFrame:
    """Exactly round(test_share · n) rows of each class (halves up) go to 'test'; the choice depends
    only on ``seed`` and ``key``."""
    h = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    ranked = row_number_in_groups(h, [label], ["_h", key], "_rn")
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    j = ranked.join(F.broadcast(counts), label)
    n_test = F.floor(F.col("_n") * test_share + 0.5)
    return j.withColumn("split", F.when(F.col("_rn") <= n_test, "test").otherwise("train")).drop("_h", "_rn", "_n")


def majority_baseline(split: DataFrame, label: str = "label") -> DataFrame:
    train = split.where(F.col("split") == "train")
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    majority = counts.select(F.coalesce(F.max_by(label, F.struct(F.col("_n"), -F.col(label))), F.lit(0))).scalar()
    return split.agg(
        majority.cast("int").alias("majority_class"),
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
        F.try_divide(F.count_if((F.col("split") == "test") & (F.col(label) == majority)),
                     F.count_if(F.col("split") == "test")).cast("double").alias("baseline_accuracy"))


def classifier(kind: str, features: str = "features", label: str = "label", seed: int = SEED, **params):
    p = {**MODEL_PARAMS[kind], **params}
    if kind == "logistic":
        return LogisticRegression(featuresCol=features, labelCol=label, **p)
    if kind == "tree":
        return DecisionTreeClassifier(featuresCol=features, labelCol=label, seed=seed, **p)
    if kind == "forest":
        return RandomForestClassifier(featuresCol=features, labelCol=label, seed=seed, **p)
    if kind == "boosted":
        return GBTClassifier(featuresCol=features, labelCol=label, seed=seed, **p)
    raise ValueError(f"unknown model kind {kind!r}")


def fit_pipeline(train: DataFrame, feature_cols: Sequence[str], kind: str, label: str = "label", seed: int = SEED) -> PipelineModel:
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features", handleInvalid="skip")
    est = classifier(kind, label=label, seed=seed)
    return Pipeline(stages=[assembler, est]).fit(train.withColumn(label, F.col(label).cast("double")))


def confusion_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """tp, fp, fn, tn with class 1 positive, accuracy, per-class F1 (0/0 → 0) and macro F1."""
    y, p = F.col(label).cast("int"), F.col(prediction).cast("int")
    c = pred.agg(F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
                 F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"))

    def f1(tp, fp, fn):
        prec = F.coalesce(F.try_divide(tp, tp + fp), F.lit(0.0))
        rec = F.coalesce(F.try_divide(tp, tp + fn), F.lit(0.0))
        return F.coalesce(F.try_divide(2 * prec * rec, prec + rec), F.lit(0.0)).cast("double")

    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    f1_1 = f1(F.col("tp"), F.col("fp"), F.col("fn"))
    f1_0 = f1(F.col("tn"), F.col("fn"), F.col("fp"))
    return c.select("tp", "fp", "fn", "tn", F.coalesce(F.try_divide(F.col("tp") + F.col("tn"), n), F.lit(0.0)).cast("double").alias("accuracy"),
                    f1_0.alias("f1_class_0"), f1_1.alias("f1_class_1"), ((f1_0 + f1_1) / 2).alias("macro_f1"))


def feature_importances(model: PipelineModel, feature_cols: Sequence[str]) -> list[tuple[str, float]]:
    imp = model.stages[-1].featureImportances.toArray()
    return [(f, float(v)) for f, v in zip(feature_cols, imp)]


def record_run(runs: list, kind: str, params: dict, metrics: dict, model_path: str | None) -> dict:
    run = {"run_id": uuid.uuid4().hex, "model": kind, "params": json.dumps(params, sort_keys=True),
           "accuracy": float(metrics["accuracy"]), "macro_f1": float(metrics["macro_f1"]), "model_path": model_path}
    runs.append(run)
    return run


def standardise(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each column to mean 0 and sample standard deviation 1; a constant column becomes 0."""
    stats = df.agg(*[e for c in cols for e in (F.avg(c).alias(f"{c}__m"), F.stddev_samp(c).alias(f"{c}__s"))]).first()
    out = []
    for c in cols:
        m, s = stats[f"{c}__m"], stats[f"{c}__s"]
        if s is None or s == 0 or m is None:
            out.append(F.lit(0.0).alias(c))
        else:
            out.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(c))
    return df.select(*[x for x in df.columns if x not in cols], *out)


def covariance_matrix(df: DataFrame, cols: Sequence[str]) -> np.ndarray:
    """Sample covariance from one aggregate of pairwise products (a d×d result, any row count)."""
    n = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(F.col(c)).alias(f"s{i}") for i, c in enumerate(cols)]
    aggs += [F.sum(F.col(a) * F.col(b)).alias(f"p{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    r = df.agg(*aggs).first()
    m = r["n"]
    cov = np.zeros((n, n))
    for i in range(n):
        for j in range(i, n):
            v = (r[f"p{i}_{j}"] - r[f"s{i}"] * r[f"s{j}"] / m) / (m - 1) if m > 1 else 0.0
            cov[i, j] = cov[j, i] = v
    return cov


def principal_components(cov: np.ndarray, k: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors in descending eigenvalue order, each signed so its largest loading is positive."""
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        big = np.argmax(np.abs(vecs[:, j]))
        if vecs[big, j] < 0:
            vecs[:, j] = -vecs[:, j]
    total = vals.sum()
    explained = vals / total if total > 0 else np.zeros_like(vals)
    return vecs[:, :k], explained[:k]


def dot(cols: Sequence[str], weights) -> Column:
    return sum(F.col(c) * float(w) for c, w in zip(cols, weights))


def compact(df: DataFrame, rows_per_task: int = 100_000) -> DataFrame:
    """``df``, which should be cached, in as few partitions as its rows need.

    An iterative fit runs several stages per step, and every task of them reports to the driver.
    """
    return df.coalesce(max(1, -(-df.count() // rows_per_task)))


def kmeans_fixed_point(df: DataFrame, cols: Sequence[str], k: int, seed: int = SEED, max_iter: int = 300) -> DataFrame:
    """KMeans run to convergence; rows get their cluster and Euclidean distance to its centroid."""
    va = VectorAssembler(inputCols=list(cols), outputCol="features")
    data = va.transform(df)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features", predictionCol="cluster").fit(data)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    pred = model.transform(data).withColumn("_x", vector_to_array("features"))
    centre = F.array(*[F.array(*[F.lit(v) for v in c]) for c in centers])
    diff = F.transform(F.col("_x"), lambda x, i: (x - F.element_at(F.element_at(centre, F.col("cluster") + 1), i + 1)) ** 2)
    dist = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda a, b: a + b))
    return pred.select(*df.columns, F.col("cluster").cast("int").alias("cluster"), dist.alias("distance"))
