"""Classifiers, clustering and projection over the per-asset market ABT.

Every table here is one row per asset (or per asset and day for the lag panel), so fits run
on MLlib over the whole table; only model metadata (importances, centres, a 6×6 covariance)
comes back to the driver.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.operators import ml
from tierforge.plans.markets import market_abt_frame, market_lag_panel
from tierforge.session import scratch_dir

FEATURES = ["market_cap", "total_volume", "market_cap_rank", "supply_ratio", "ath_distance_pct", "market_dominance"]
MODELS = ["logistic", "tree", "forest", "boosted"]


def training_frame(abt: DataFrame) -> DataFrame:
    needed = FEATURES + ["price_change_percentage_24h"]
    cond = None
    for c in needed:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    rows = abt.where(cond)
    return rows.select("id", "market_cap", "total_volume", F.col("market_cap_rank").cast("double").alias("market_cap_rank"),
                       "supply_ratio", "ath_distance_pct", "market_dominance",
                       (F.col("price_change_percentage_24h") > 0).cast("int").alias("label"))


def market_training_set(spark: SparkSession, root: str) -> DataFrame:
    return training_frame(market_abt_frame(spark, root))


def split_frame(spark: SparkSession, root: str, seed: int = ml.SEED) -> DataFrame:
    return ml.stratified_split(market_training_set(spark, root), "label", "id", 0.3, seed)


def market_stratified_split(spark: SparkSession, root: str, seed: int = ml.SEED) -> DataFrame:
    return split_frame(spark, root, seed).select("id", "label", "split")


def market_majority_baseline(spark: SparkSession, root: str) -> DataFrame:
    return ml.majority_baseline(split_frame(spark, root))


def evaluate_models(spark: SparkSession, root: str, models=MODELS, model_dir: str | None = None):
    """Fit each model kind on the train side; returns (metrics frame, fitted models, runs)."""
    split = split_frame(spark, root).persist()
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    baseline = ml.majority_baseline(split).select("baseline_accuracy").first()[0] or 0.0
    fitted, frames, runs = {}, [], []
    for kind in models:
        model = ml.fit_pipeline(train, FEATURES, kind)
        fitted[kind] = model
        metrics = ml.confusion_metrics(model.transform(test.withColumn("label", F.col("label").cast("double"))))
        m = metrics.first().asDict()
        path = None
        if model_dir:
            path = f"{model_dir}/{kind}"
            model.write().overwrite().save(path)
        params = {**ml.MODEL_PARAMS[kind], "seed": ml.SEED, "features": FEATURES}
        ml.record_run(runs, kind, params, m, path)
        frames.append(metrics.select(F.lit(kind).alias("model"), "*", (F.col("accuracy") - F.lit(baseline)).alias("gain")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out, fitted, runs


def market_classifier_eval(spark: SparkSession, root: str) -> DataFrame:
    out, _, _ = evaluate_models(spark, root)
    return out.select("model", "tp", "fp", "fn", "tn", "accuracy", "f1_class_0", "f1_class_1", "macro_f1", "gain")


def market_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    _, fitted, _ = evaluate_models(spark, root, ["tree", "forest", "boosted"])
    rows = [(kind, f, v) for kind, model in fitted.items() for f, v in ml.feature_importances(model, FEATURES)]
    df = spark.createDataFrame(rows, "model string, feature string, importance double")
    from pyspark.sql import Window

    # Six rows per model: the ranking window is bounded by the feature count.
    w = Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("feature"))
    return df.select("model", "feature", "importance", F.row_number().over(w).cast("int").alias("rank"),
                     (F.col("importance") >= 0.9).alias("leakage_flag"))


RUNS_SCHEMA = "run_id string, model string, params string, accuracy double, macro_f1 double, model_path string"


def append_runs(spark: SparkSession, runs_path: str, runs: list) -> DataFrame:
    """Append runs to the stored runs table and return every stored run."""
    spark.createDataFrame([tuple(r[k] for k in ("run_id", "model", "params", "accuracy", "macro_f1", "model_path"))
                           for r in runs], RUNS_SCHEMA).write.mode("append").parquet(runs_path)
    return spark.read.parquet(runs_path)


def leaderboard(runs: DataFrame) -> DataFrame:
    from pyspark.sql import Window

    # One row per training run: the ranking window is bounded by the number of runs.
    w = Window.orderBy(F.col("accuracy").desc(), F.col("macro_f1").desc(), F.col("model"))
    return runs.select("run_id", "model", "params", "accuracy", "macro_f1", F.row_number().over(w).cast("int").alias("rank"))


def train_and_record(spark: SparkSession, root: str, store: str) -> DataFrame:
    _, _, runs = evaluate_models(spark, root, model_dir=f"{store}/models/{os.urandom(4).hex()}")
    return append_runs(spark, f"{store}/runs", runs)


def market_model_leaderboard(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    store = store or scratch_dir(spark, "model-store")
    return leaderboard(train_and_record(spark, root, store))


def champion(runs: DataFrame):
    return runs.orderBy(F.col("macro_f1").desc(), F.col("accuracy").desc(), F.col("run_id")).first()


def market_champion_scores(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    store = store or scratch_dir(spark, "model-store")
    runs = train_and_record(spark, root, store)
    best = champion(runs)
    model = PipelineModel.load(best["model_path"])
    scored = model.transform(market_training_set(spark, root))
    from pyspark.ml.functions import vector_to_array

    return scored.select("id", F.lit(best["run_id"]).alias("champion_run_id"), F.col("prediction").cast("int").alias("prediction"),
                         vector_to_array("probability")[1].alias("probability"))


def market_time_series_cv(spark: SparkSession, root: str, max_folds: int = 3, seed: int = ml.SEED) -> DataFrame:
    """Expanding-window folds cut between dates; each fold's test block never overlaps its training dates."""
    schema = ("fold int, train_end date, test_start date, test_end date, n_train bigint, n_test bigint, "
              "baseline_accuracy double, model_accuracy double")
    panel = market_lag_panel(spark, root)
    cols = ["ret_1d", "ret_3d", "vol_chg", "mcap_rank", "target_next"]
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    rows = panel.where(cond).withColumn("label", F.col("target_next").cast("double")).persist()
    dates = [r["date"] for r in rows.select("date").distinct().orderBy("date").collect()]
    n_rows = rows.count()
    d = len(dates)
    folds = min(max_folds, d - 1)
    if folds < 2 or n_rows < 10:
        return spark.createDataFrame([], schema)
    block = d // (folds + 1)
    first_test = d - folds * block
    out = []
    features = ["ret_1d", "ret_3d", "vol_chg", "mcap_rank"]
    for k in range(1, folds + 1):
        lo = first_test + (k - 1) * block
        test_dates = dates[lo:lo + block]
        train = rows.where(F.col("date") < F.lit(test_dates[0]))
        test = rows.where(F.col("date").between(F.lit(test_dates[0]), F.lit(test_dates[-1])))
        counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
        majority = 1.0 if counts.get(1.0, 0) > counts.get(0.0, 0) else 0.0
        n_train, n_test = train.count(), test.count()
        base = test.select(F.avg((F.col("label") == majority).cast("double"))).first()[0]
        acc = None
        if n_train > 0 and n_test > 0 and len(counts) > 0:
            model = ml.fit_pipeline(train, features, "forest", seed=seed)
            acc = model.transform(test).select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
        out.append((k, dates[lo - 1], test_dates[0], test_dates[-1], n_train, n_test, base, acc))
    return spark.createDataFrame(out, schema)


def standardised_features(spark: SparkSession, root: str) -> DataFrame:
    return ml.standardise(market_training_set(spark, root).select("id", *FEATURES), FEATURES)


def market_clusters(spark: SparkSession, root: str, ks=range(2, 9), seed: int = ml.SEED) -> DataFrame:
    data = ml.compact(standardised_features(spark, root).persist())
    n_points = data.select(*FEATURES).distinct().count()
    parts = []
    for k in ks:
        if k > n_points:
            continue
        r = ml.kmeans_fixed_point(data, FEATURES, k, seed)
        parts.append(r.select(F.lit(k).cast("int").alias("k"), "id", "cluster", "distance"))
    if not parts:
        return spark.createDataFrame([], "k int, id string, cluster int, distance double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def market_pca_projection(spark: SparkSession, root: str) -> DataFrame:
    data = standardised_features(spark, root)
    comps, explained = ml.principal_components(ml.covariance_matrix(data, FEATURES), 2)
    e = [float(x) for x in explained] + [0.0] * (2 - len(explained))
    return data.select("id", ml.dot(FEATURES, comps[:, 0]).alias("pc1"), ml.dot(FEATURES, comps[:, 1]).alias("pc2"),
                       F.lit(e[0]).alias("explained_1"), F.lit(e[1]).alias("explained_2"))
