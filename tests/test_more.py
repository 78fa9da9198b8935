"""Invariants of the remaining marts, checked against their definitions in plain Python."""

from __future__ import annotations

import datetime as dt
import json
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tierforge.plans import bikes, customers, market_ml, markets, metrics, quality, rules, sales, weather


def test_quality_gate_counts(spark, sf001):
    gate = {r.ds: r for r in markets.market_quality_gate(spark, sf001).collect()}
    raw = markets.read_table(spark, sf001, "market_snapshots").withColumn("ds", F.to_date("snapshot_ts")).collect()
    for ds, r in gate.items():
        day = [x for x in raw if x.ds == ds]
        assert r.n_rows == len(day) and r.duplicate_keys == len(day) - len({(x.id, x.snapshot_ts) for x in day})
        assert r.decision == ("process" if r.score >= 95 else "warn" if r.score >= 85 else "halt")


def test_customer_changes_compare_states(spark, sf001):
    got = {r.customer_id: r.change for r in customers.customer_changes(spark, sf001).collect()}
    buyers = customers.read_table(spark, sf001, "buyers")
    old = {r.customer_id: r for r in customers.current_frame(buyers.where(F.col("updated_at") < dt.datetime(2026, 9, 1))).collect()}
    new = {r.customer_id: r for r in customers.current_frame(buyers).collect()}
    want = {}
    for k, n in new.items():
        o = old.get(k)
        if o is None:
            want[k] = "new"
        elif ((o.full_name or "").lower(), o.email, o.city) != ((n.full_name or "").lower(), n.email, n.city):
            want[k] = "changed"
    assert got == want


def test_landing_reports(spark, sf001):
    manifest = sales.sales_landing_ingest(spark, sf001)
    bronze = sales.sales_bronze_load(spark, sf001)
    taken = manifest.where("status = 'processed'").dropDuplicates(["file_hash"])
    assert bronze.count() == taken.agg(F.sum("n_rows")).first()[0]
    audit = sales.ingest_audit(spark, sf001).agg(F.sum("n_rows")).first()[0]
    assert audit == bronze.count()
    cols = {r.column: r for r in sales.schema_evolution_append(spark, sf001).collect()}
    assert sorted(r.position for r in cols.values()) == list(range(1, len(cols) + 1))
    assert {"sale_id", "product", "price", "quantity", "sale_date", "customer_email"} <= set(cols)
    import re

    for r in sales.normalize_column_names(spark, sf001).collect():
        assert r.name == re.sub(" +", "_", re.sub(r"^\s+|\s+$", "", r.raw_name))
    prof = {(r.table_name, r.column): r for r in sales.date_profile(spark, sf001).collect()}
    assert prof[("sales_bronze_load", "sale_date")].non_null == bronze.where(F.trim("sale_date") != "").count()


def test_layer_health_flags_missing_and_unstamped(spark, sf001):
    h = {r.table_name: r for r in quality.layer_health(spark, sf001, ("retail_txns", "places", "no_such_table")).collect()}
    assert h["retail_txns"].status == "ok" and h["retail_txns"].days_covered > 0
    assert h["places"].status == "unstamped" and h["places"].latest_load is None
    assert h["no_such_table"].status == "missing" and h["no_such_table"].n_rows is None


def test_outdoor_score_rules(spark, sf001):
    for r in weather.outdoor_score(spark, sf001).collect():
        raw = (100 - 35 * (r.total_precip > 5) - 20 * (r.rainy_hours >= 4) - 20 * (r.max_wind is not None and r.max_wind >= 30)
               - 15 * (r.avg_temp is not None and r.avg_temp < 10) - 15 * (r.avg_temp is not None and r.avg_temp > 28))
        assert r.score == max(0, min(100, raw))
        if r.total_precip > 5 or r.rainy_hours >= 4:
            assert r.category == "lluvioso" and r.advice.startswith("Dia con lluvia")


def test_hourly_silver_local_time(spark, sf001):
    tz = {r.place_id: r.timezone for r in weather.read_table(spark, sf001, "places").collect()}
    from zoneinfo import ZoneInfo

    for r in weather.weather_hourly_silver(spark, sf001).limit(200).collect():
        local = r.hour_time.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(tz[r.place_id]))
        assert (r.local_date, r.local_hour) == (local.date(), local.hour)


def test_bands_shares_sum_to_one(spark, sf001):
    for r in bikes.station_bands_hourly(spark, sf001).limit(500).collect():
        assert abs(r.share_return + r.share_balanced + r.share_rental - 1) <= 2e-4
    zones = bikes.zone_dim(spark, sf001)
    assert zones.agg(F.sum("n_stations")).first()[0] == bikes.station_dim(spark, sf001).count()


def test_network_documents_parse(spark, sf001):
    for r in bikes.network_json_export(spark, sf001).collect():
        doc = json.loads(r.document)
        ids = [s["station_id"] for s in doc["stations"]]
        assert doc["network_id"] == r.network_id and ids == sorted(ids) and len(ids) == r.n_stations


def test_trust_score_formula(spark, sf001):
    t = quality.trust_score(spark, sf001).first()
    cols = len(quality.read_table(spark, sf001, "retail_txns").columns)
    want = max(0.0, 100 * (1 - 0.6 * t.null_cells / (t.n_rows * cols) - 0.25 * t.duplicate_rows / t.n_rows
                           - 0.15 * t.duplicate_key_rows / t.n_rows))
    assert abs(t.trust_score - want) < 1e-9


def test_rule_actions_dispositions(spark, sf001):
    out = rules.rule_actions(spark, sf001)
    bad = out.where((F.col("quantity") < 1) | F.col("quantity").isNull())
    assert bad.where("disposition <> 'quarantine'").count() == 0
    assert out.where(F.col("product").isNull()).count() == 0


def test_rule_failure_stops_the_batch(spark):
    df = spark.createDataFrame([(None,), (1,)], "txn_id long")
    with pytest.raises(rules.RuleFailure):
        rules.apply_rule_actions(df, [rules.ActionRule("txn_id_required", F.col("txn_id").isNull(), "critical", "fail")])


def test_metrics_layer_additive_totals(spark, sf001):
    by_month = metrics.metrics_layer_query(spark, sf001, metrics=("revenue", "n_txns"), dims=("month",)).collect()
    by_city = metrics.metrics_layer_query(spark, sf001, metrics=("n_txns",), dims=("customer_city",)).collect()
    assert sum(r.n_txns for r in by_month) == sum(r.n_txns for r in by_city)


def test_time_series_folds_do_not_overlap(spark, sf001):
    for r in market_ml.market_time_series_cv(spark, sf001).collect():
        assert r.train_end < r.test_start <= r.test_end


def test_importances_and_leaderboard(spark, sf001):
    imp = market_ml.market_feature_importance(spark, sf001)
    for r in imp.groupBy("model").agg(F.sum("importance").alias("s")).collect():
        assert r.s == 0 or abs(r.s - 1) < 1e-9
    store = tempfile.mkdtemp(prefix="runs-")
    try:
        market_ml.train_and_record(spark, sf001, store)
        board = market_ml.leaderboard(market_ml.train_and_record(spark, sf001, store))
        assert board.count() == 8 and sorted(r.rank for r in board.collect()) == list(range(1, 9))
    finally:
        shutil.rmtree(store)
