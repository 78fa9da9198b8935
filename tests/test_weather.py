"""Weather jobs against cross-check SQL at sf0.01, plus hand-built payloads."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tests.oracle import assert_matches
from tierforge.plans import weather as w

CASES = [
    ("weather_payload_split", w.weather_payload_split, w.WEATHER_PAYLOAD_SPLIT_SQL, ["raw_id"]),
    ("weather_current_silver", w.weather_current_silver, w.WEATHER_CURRENT_SILVER_SQL, ["place_id", "obs_time"]),
    ("weather_forecast_silver", w.weather_forecast_silver, w.WEATHER_FORECAST_SILVER_SQL, ["place_id", "forecast_date"]),
    ("daily_weather", w.daily_weather, w.DAILY_WEATHER_SQL, ["place_id", "date"]),
    ("weather_alerts", w.weather_alerts, w.WEATHER_ALERTS_SQL, ["place_id", "forecast_date"]),
    ("forecast_error", w.forecast_error, w.FORECAST_ERROR_SQL, ["place_id", "forecast_date"]),
    ("forecast_accuracy", w.forecast_accuracy, w.FORECAST_ACCURACY_SQL, ["place_id"]),
    ("weather_code_enrich", w.weather_code_enrich, w.WEATHER_CODE_ENRICH_SQL, ["place_id", "obs_time"]),
]


@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_check_sql(spark, sf001, name, fn, sql, key):
    assert_matches(fn(spark, sf001), sql, sf001, key, rel=1e-9, abs_tol=1e-9)


def _payloads(spark, docs):
    rows = [(i, pid, doc if isinstance(doc, str) else json.dumps(doc), dt.datetime(2026, 9, 1, i), "api")
            for i, (pid, doc) in enumerate(docs)]
    return spark.createDataFrame(rows, "raw_id long, place_id string, payload string, ingested_at timestamp_ntz, source string")


def test_payload_classes(spark):
    places = spark.createDataFrame([("p1", "P", "R", 0.0, 0.0, "UTC")],
                                   "place_id string, place_name string, region string, latitude double, longitude double, timezone string")
    docs = [("p1", {"current": {"time": "2026-09-01T00:00"}}), ("p1", '{"current": {"time": "2026-09'),
            (" P1 ", {"error": True, "reason": "made-up failure for the test"}), ("p1", {"current": {}}),
            ("zz", {"current": {"time": "2026-09-01T00:00"}})]
    got = {r.raw_id: (r.status, r.known_place) for r in w.classify_payloads(_payloads(spark, docs), places).collect()}
    assert got == {0: ("ok", True), 1: ("malformed", True), 2: ("error", True), 3: ("no_time", True), 4: ("ok", False)}


def test_ragged_forecast_arrays_pad_with_null(spark):
    doc = {"current": {"time": "2026-09-01T00:00"},
           "daily": {"time": ["2026-09-01", "2026-09-02"], "temperature_2m_max": [20.0], "temperature_2m_min": [None, 5.0],
                     "precipitation_sum": [-1.0, 0.0]}}
    usable = _payloads(spark, [("p1", doc)]).withColumn("_v", w.F.try_parse_json("payload"))
    rows = {r.forecast_date: r for r in w.forecast_rows(usable).collect()}
    first, second = rows[dt.date(2026, 9, 1)], rows[dt.date(2026, 9, 2)]
    assert first.temp_max_c == 20.0 and first.violations == ["precipitation_non_negative"]
    assert second.temp_max_c is None and second.temp_min_c == 5.0 and second.violations == []


def test_every_issued_forecast_counts_by_days_ahead(spark):
    """Made-up forecasts: one comes twice with the same text, one is revised, one breaks a rule."""
    def doc(days, temps, rain):
        return {"current": {"time": "2026-09-01T00:00"}, "daily": {"time": days, "temperature_2m_max": temps, "precipitation_sum": rain}}

    same = doc(["2026-09-01", "2026-09-02"], [20.0, 24.0], [0.0, 1.0])
    docs = [("p1", same), ("p1", same), ("p1", doc(["2026-08-31", "2026-09-02", "2026-09-03"], [9.0, 30.0, 1.0], [0.0, 0.0, 0.0])),
            ("p1", doc(["2026-09-02", "2026-09-01"], [None, 99.0], [2.0, 0.0]))]
    usable = _payloads(spark, docs).withColumn("_v", w.F.try_parse_json("payload"))
    current = spark.createDataFrame([("p1", dt.datetime(2026, 8, 31, 9), 1.0, 0.0), ("p1", dt.datetime(2026, 9, 1, 9), 21.0, 0.0), ("p1", dt.datetime(2026, 9, 1, 8), 11.0, None),
                                     ("p1", dt.datetime(2026, 9, 2, 9), 25.0, 0.5)], "place_id string, obs_time timestamp_ntz, temperature_c double, precipitation_mm double")
    got = {x.lead_days: (x.n_forecasts, x.mae_c, x.bias_c, x.rain_hit_rate) for x in w.lead_time_errors(usable, current).collect()}
    assert got == {0: (1, 1.0, -1.0, 1.0), 1: (3, 3.0, 2.0, pytest.approx(2 / 3))}
