"""Station master data from a contract file, outages, profiles and zone averages, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tierforge.operators.contracts import TableContract
from tierforge.plans import bikes, stations
from tierforge.sources.tables import read_table


def test_master_takes_the_last_possible_position_of_each_day(spark, sf001):
    zones = {r.station_id: (r.zone_name, r.district) for r in bikes.station_zone_join(spark, sf001).collect()}
    want = {}
    for r in bikes.parse_readings(read_table(spark, sf001, "station_readings")).collect():
        if abs(r.latitude or 0) <= 90 and abs(r.longitude or 0) <= 180:
            key, rank = (r.station_id, r.ingested_at.date()), (r.ingested_at, -r.raw_id)
            if key not in want or rank > want[key][0]:
                want[key] = rank, (r.network_id, r.station_name, r.latitude, r.longitude, *zones.get(r.station_id, (None, None)))
    got = stations.station_master_daily(spark, sf001).collect()
    assert {(r.station_id, r.ds): tuple(r)[2:] for r in got} == {k: v for k, (_, v) in want.items()} and len(got) == len(want)


def test_a_changed_rule_in_the_contract_file_changes_table_and_quarantine(spark, sf001, tmp_path):
    spec = json.loads(open(stations.MASTER_CONTRACT, encoding="utf-8").read())
    days = [r[0] for r in read_table(spark, sf001, "station_readings").select(F.to_date("ingested_at")).distinct().orderBy(F.desc(F.to_date("ingested_at"))).limit(2).collect()]
    table, quarantine, path = str(tmp_path / "table"), str(tmp_path / "quarantine"), str(tmp_path / "contract.json")
    for ds in days:
        stations.load_station_master_day(spark, sf001, ds, table, quarantine)
    before, other = spark.read.parquet(table).where(F.col("ds") == F.lit(days[0])).count(), spark.read.parquet(table).where(F.col("ds") == F.lit(days[1])).collect()
    assert before == stations.station_master_daily(spark, sf001).where(F.col("ds") == F.lit(days[0])).count() > 0
    spec["rules"].append({"name": "none_allowed", "quarantine_if": "TRUE", "description": "no reading is good enough"})
    with open(path, "w", encoding="utf-8") as f:
        json.dump(spec, f)
    stations.load_station_master_day(spark, sf001, days[0], table, quarantine, path)
    after = spark.read.parquet(table)
    assert after.where(F.col("ds") == F.lit(days[0])).count() == 0 and sorted(after.collect()) == sorted(other)
    broken = spark.read.parquet(quarantine).where((F.col("ds") == F.lit(days[0])) & (F.col("rule") == "none_allowed"))
    assert broken.count() == read_table(spark, sf001, "station_readings").where(F.to_date("ingested_at") == F.lit(days[0])).count()
    assert json.loads(broken.first().record).keys() == spec["columns"].keys()


def test_contracts_are_checked_when_read():
    with pytest.raises(ValueError, match="colour"):
        TableContract.from_json('{"name": "t", "colour": 1}')
    with pytest.raises(ValueError, match="nowhere"):
        TableContract.from_json('{"name": "t", "columns": {"a": "a"}, "keys": ["nowhere"]}')


def test_lookups_neither_add_nor_drop_rows(spark):
    spec = TableContract.from_json('{"name": "t", "columns": {"k": "k", "v": "v"}, "keys": ["k"], "lookups": [{"table": "x", "on": ["k"], "columns": ["w"]}]}')
    rows, table = spark.createDataFrame([(1, 1), (1, 2), (2, 5)], "k int, v int"), spark.createDataFrame([(1, "b"), (1, "a")], "k int, w string")
    assert sorted(map(tuple, spec.build(rows, {"x": table}).collect())) == [(1, 2, "a"), (2, 5, None)]


def test_unknown_networks(spark):
    found = spark.createDataFrame([("s1", "n1"), ("s2", "n2"), ("s2", "n2")], "station_id string, network_id string")
    assert [tuple(r) for r in stations.unknown_networks(found, spark.createDataFrame([("n1",)], "network_id string")).collect()] == [("n2", 1)]


def scan(readings):
    """Runs of each state by one pass over a station's readings."""
    by_station, out = defaultdict(list), {}
    for r in readings:
        by_station[r.station_id].append(r)
    for station, rows in by_station.items():
        rows.sort(key=lambda r: r.snapshot_at)
        for state, flag in (("empty", "is_empty"), ("full", "is_full")):
            run = None
            for r in rows:
                if r[flag]:
                    run = run or [r.snapshot_at, None, r.network_id, 0, None]
                    run[3], run[4] = run[3] + 1, r.snapshot_at
                elif run:
                    run[1] = r.snapshot_at
                if run and (run[1] or r is rows[-1]):
                    out[station, state, run[0]] = (run[1], run[2], run[3], ((run[1] or run[4]) - run[0]).total_seconds() / 60)
                    run = None
    return out


def test_outages_equal_a_plain_scan(spark, sf001):
    status = bikes.station_status_silver(spark, sf001)
    got = {(r.station_id, r.state, r.started_at): tuple(r)[3:] for r in stations.station_outages(spark, sf001).collect()}
    assert got == {k: (a, b, c, pytest.approx(d)) for k, (a, b, c, d) in scan(status.collect()).items()}
    assert {s: sum(v[2] for k, v in got.items() if k[1] == s) for s in ("empty", "full")} == {
        "empty": status.where("is_empty").count(), "full": status.where("is_full").count()}


def test_outages_across_month_ends_with_both_states_at_once(spark):
    r = random.Random(1)
    start = dt.datetime(2026, 9, 30, 23, 30)
    rows = [(s, f"n{i // 20}", start + dt.timedelta(minutes=7 * i, microseconds=i), r.random() < 0.5, r.choice([True, False, None])) for s in "ab" for i in range(40)]
    df = spark.createDataFrame(rows, "station_id string, network_id string, snapshot_at timestamp_ntz, is_empty boolean, is_full boolean")
    got = {(x.station_id, x.state, x.started_at): tuple(x)[3:] for x in stations.outage_runs(df).collect()}
    assert got == {k: (a, b, c, pytest.approx(d)) for k, (a, b, c, d) in scan(df.collect()).items()}


def test_profiles_and_zones(spark, sf001):
    rows = stations.station_profile(spark, sf001).collect()
    for kind in ("return", "balanced", "rental"):
        ranked = sorted(rows, key=lambda r: (-r[f"{kind}_pct"], r.station_id))
        assert [r[f"{kind}_rank"] for r in ranked] == list(range(1, len(rows) + 1))
    assert all(abs(r.return_pct + r.balanced_pct + r.rental_pct - 100) < 0.02 for r in rows)
    where = {r.station_id: (r.zone_name, r.district) for r in bikes.station_zone_join(spark, sf001).collect()}
    want = defaultdict(list)
    for r in bikes.station_current(spark, sf001).collect():
        zone, district = where.get(r.station_id, (None, None))
        for level, name in (("barrio", zone), ("comuna", district)):
            if name is not None:
                want[r.network_id, level, str(name)].append(r)

    def mean(values):
        values = [v for v in values if v is not None]
        return pytest.approx(sum(values) / len(values)) if values else None

    got = {tuple(r)[:3]: tuple(r)[3:] for r in stations.zone_availability(spark, sf001).collect()}
    assert got and got == {k: (len(v), mean(r.free_bikes for r in v), mean(r.empty_slots for r in v)) for k, v in want.items()}
