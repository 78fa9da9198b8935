"""Bike-share jobs against cross-check SQL at sf0.01; the zone join against a brute-force check."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from tierforge.plans import bikes as b

CASES = [
    ("station_status_silver", b.station_status_silver, b.STATION_STATUS_SILVER_SQL, ["station_id", "snapshot_at"]),
    ("station_contract_silver", b.station_contract_silver, b.STATION_CONTRACT_SILVER_SQL, ["station_id", "ts"]),
    ("station_constraint_check", b.station_constraint_check, b.STATION_CONSTRAINT_CHECK_SQL, ["constraint"]),
    ("station_hourly", b.station_hourly, b.STATION_HOURLY_SQL, ["station_id", "hour_bucket"]),
    ("station_hourly_refresh", b.station_hourly_refresh, b.STATION_HOURLY_SQL, ["station_id", "hour_bucket"]),
    ("station_dim", b.station_dim, b.STATION_DIM_SQL, ["station_id"]),
    ("station_time_dim", b.station_time_dim, b.STATION_TIME_DIM_SQL, ["time_id"]),
    ("station_current", b.station_current, b.STATION_CURRENT_SQL, ["station_id"]),
    ("network_kpis", b.network_kpis, b.NETWORK_KPIS_SQL, ["network_id"]),
    ("hourly_pattern", b.hourly_pattern, b.HOURLY_PATTERN_SQL, ["network_id", "day_type", "local_hour"]),
    ("station_ranking", b.station_ranking, b.STATION_RANKING_SQL, ["list", "position"]),
    ("city_comparison", b.city_comparison, b.CITY_COMPARISON_SQL, ["city", "country"]),
]


@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_check_sql(spark, sf001, name, fn, sql, key):
    assert_matches(fn(spark, sf001), sql, sf001, key, rel=1e-9, abs_tol=1e-9)


def test_quarantine_rules_match_sql_and_hold_the_record(spark, sf001):
    q = b.station_quarantine_rules(spark, sf001)
    assert_matches(q.drop("record"), b.STATION_QUARANTINE_RULES_SQL, sf001, ["raw_id", "rule"])
    for r in q.limit(20).collect():
        rec = json.loads(r.record)
        assert rec["station_id"] == r.station_id and "free_bikes" in rec and "empty_slots" in rec


def _ring_python(ring, x, y):
    inside, on = False, False
    n = len(ring)
    for i in range(n):
        (xi, yi), (xj, yj) = ring[i], ring[(i + 1) % n]
        if (yi > y) != (yj > y) and x < (xj - xi) * (y - yi) / (yj - yi) + xi:
            inside = not inside
        cross = (xj - xi) * (y - yi) - (yj - yi) * (x - xi)
        seg = ((xj - xi) ** 2 + (yj - yi) ** 2) ** 0.5
        if (min(xi, xj) - 1e-9 <= x <= max(xi, xj) + 1e-9 and min(yi, yj) - 1e-9 <= y <= max(yi, yj) + 1e-9
                and abs(cross) <= 1e-9 * max(seg, 1e-300)):
            on = True
    return inside, on


def test_zone_join_matches_brute_force(spark, sf001):
    zones = b.read_table(spark, sf001, "city_zones").collect()
    got = {r.station_id: (r.zone_name, r.district) for r in b.station_zone_join(spark, sf001).collect()}
    for s in b.station_dim(spark, sf001).collect():
        hits = []
        for z in zones:
            if z.network_id != s.network_id:
                continue
            ins, on = _ring_python(z.rings[0], s.longitude, s.latitude)
            holes = [_ring_python(h, s.longitude, s.latitude) for h in z.rings[1:]]
            if ins and not on and not any(a or c for a, c in holes):
                hits.append((z.zone_name, z.district))
        want = min(hits) if hits else (None, None)
        assert got[s.station_id] == want


def test_operational_filter_flags(spark):
    base = {"id": "s", "name": "n", "timestamp": "t", "latitude": 1.0, "longitude": 1.0, "free_bikes": 3, "empty_slots": 2}
    extras = [{"renting": 0}, {"renting": "0"}, {"renting": False}, {"online": "False"}, {"online": False}, {}, {"renting": 1}]
    rows = [(i, "net", "N", "c", "AR", "s", json.dumps({**base, "extra": e}), dt.datetime(2026, 9, 1, 0, i))
            for i, e in enumerate(extras)]
    raw = spark.createDataFrame(rows, "raw_id long, network_id string, network_name string, city string, country string, "
                                      "station_id string, station_payload string, ingested_at timestamp_ntz")
    kept = sorted(r.raw_id for r in b.operational(b.parse_readings(raw)).collect())
    assert kept == [5, 6]


def test_refresh_equals_full_rebuild_and_is_idempotent(spark, sf001):
    status = b.station_status_silver(spark, sf001).persist()
    full = b.hourly_frame(status)
    hi = status.agg(F.max("snapshot_at")).first()[0]
    mid = hi - dt.timedelta(days=7)
    stored = b.hourly_frame(status.where(F.col("snapshot_at") < mid - dt.timedelta(hours=3)))
    once = b.refresh_hourly(stored, status, mid)
    once = b.refresh_hourly(once, status, hi)
    twice = b.refresh_hourly(once, status, hi)
    assert once.exceptAll(full).count() == 0 and full.exceptAll(once).count() == 0
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0


def test_daily_network_availability_brute_force(spark, sf001):
    hourly = b.station_hourly(spark, sf001).collect()
    groups = {}
    for r in hourly:
        groups.setdefault((r.network_id, r.hour_bucket.date()), []).append(r)
    got = {(r.network_id, r.date): r for r in b.daily_network_availability(spark, sf001).collect()}
    assert set(got) == set(groups)
    for k, rows in groups.items():
        g = got[k]
        snaps = sum(r.snapshots for r in rows)
        assert g.n_station_hours == len(rows) and g.n_stations == len({r.station_id for r in rows})
        assert abs(g.share_time_empty - sum(r.pct_time_empty * r.snapshots for r in rows) / snaps) < 1e-9
