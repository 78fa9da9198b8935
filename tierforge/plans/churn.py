"""Which customers will stop buying: a classifier on what was known at a cut-off date."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.functions.dates import ntz_lit
from tierforge.operators.ml import SEED, classifier
from tierforge.operators.relational import as_of_join
from tierforge.plans.customers import customer_scd2
from tierforge.plans.retail import valid_sales
from tierforge.sources.tables import read_table

CUTOFF = dt.date(2026, 9, 22)
HORIZON_DAYS = 7
TEST_SHARE = 0.2
NUMBERS = ["purchases", "total_amount", "mean_amount", "days_since"]
#: Days since the last purchase of a customer who never bought.
NEVER = 999
#: City of customers without one.
UNKNOWN = "(unknown)"


def churn_features(customers: DataFrame, sales: DataFrame, history: DataFrame, cutoff: dt.date = CUTOFF, horizon: int = HORIZON_DAYS) -> DataFrame:
    """One row per customer: churned (no sale in the ``horizon`` days after ``cutoff``), is_test, and
    features from sales up to the cut-off and the city in force at the end of that day."""
    day = F.lit(cutoff).cast("date")
    before, after = F.col("sale_date") <= day, F.col("sale_date").between(F.date_add(day, 1), F.date_add(day, horizon))
    per = sales.groupBy("customer_id").agg(
        F.count_if(before).alias("purchases"), F.sum(F.when(before, F.col("line_total"))).alias("total_amount"),
        F.max(F.when(before, F.col("sale_date"))).alias("_last"), F.count_if(after).alias("_later"))
    end = ntz_lit(dt.datetime.combine(cutoff, dt.time()) + dt.timedelta(days=1) - dt.timedelta(microseconds=1))
    cities = as_of_join(customers.select("customer_id").distinct().withColumn("_end", end), history, "customer_id", "_end", {"city": "city"}, spread=1)
    purchases, total = F.coalesce("purchases", F.lit(0)), F.coalesce("total_amount", F.lit(0.0))
    return cities.join(per, "customer_id", "left").select(
        "customer_id", (F.coalesce("_later", F.lit(0)) == 0).alias("churned"),
        (F.pmod(F.xxhash64(F.lit(SEED), "customer_id"), F.lit(10_000)) < int(10_000 * TEST_SHARE)).alias("is_test"),
        purchases.cast("double").alias("purchases"), total.alias("total_amount"), F.coalesce(F.try_divide(total, purchases), F.lit(0.0)).alias("mean_amount"),
        F.coalesce(F.date_diff(day, "_last"), F.lit(NEVER)).cast("double").alias("days_since"), F.coalesce("city", F.lit(UNKNOWN)).alias("city"))


def predict_churn(features: DataFrame) -> DataFrame:
    """customer_id, churned, is_test, churn_probability and predicted for every row of ``features``.

    Only rows outside the test part are learnt from. The city is one-hot encoded; one that only test
    rows have counts as a category of its own.
    """
    train = features.where("not is_test").withColumn("label", F.col("churned").cast("double"))
    classes = [r[0] for r in train.select("label").distinct().collect()]
    result = ["customer_id", "churned", "is_test"]
    if len(classes) < 2:
        # Nothing to tell apart: every customer gets the only outcome there is.
        only = F.lit(classes[0] if classes else 1.0)
        return features.select(*result, only.alias("churn_probability"), (only > 0.5).alias("predicted"))
    model = Pipeline(stages=[
        StringIndexer(inputCol="city", outputCol="city_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="city_index", outputCol="city_vector", dropLast=False, handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMBERS, "city_vector"], outputCol="features"),
        classifier("forest")]).fit(train)
    scored = model.transform(features).withColumn("churn_probability", F.get(vector_to_array("probability"), F.lit(1)))
    return scored.select(*result, "churn_probability", (F.col("churn_probability") > 0.5).alias("predicted"))


def churn_accuracy(predictions: DataFrame) -> DataFrame:
    """One row: test customers, accuracy on them, and that of always guessing the commonest class of the rest."""
    test, churned = F.col("is_test"), F.col("churned")
    counts = predictions.agg(
        F.count_if(~test & churned).alias("_gone"), F.count_if(~test & ~churned).alias("_stayed"), F.count_if(test).alias("n_test"),
        F.count_if(test & churned).alias("_test_gone"), F.count_if(test & (F.col("predicted") == churned)).alias("_right"))
    guessed = F.when(F.col("_gone") >= F.col("_stayed"), F.col("_test_gone")).otherwise(F.col("n_test") - F.col("_test_gone"))
    return counts.select("n_test", F.try_divide("_right", "n_test").alias("accuracy"), F.try_divide(guessed, F.col("n_test")).alias("baseline_accuracy"))


def churn_model(spark: SparkSession, root: str) -> DataFrame:
    """Churn probability of every customer, from history up to the cut-off."""
    return predict_churn(churn_features(read_table(spark, root, "buyers"), valid_sales(spark, root), customer_scd2(spark, root)).persist())
