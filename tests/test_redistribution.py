"""Redistribution plans: complete, within every station's number, and not to be shortened by any single change."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tierforge.plans import redistribution as r


def check_plan(stations: pd.DataFrame, plan: pd.DataFrame) -> None:
    """``stations`` of one network and date against the moves planned for it."""
    by = stations.set_index("station_id")
    give = {s: n for s, n in by.surplus.items() if n > 0}
    need = {s: -n for s, n in by.surplus.items() if n < 0}
    all_km = r.distances(stations, stations)
    place = {s: k for k, s in enumerate(stations.station_id)}

    def km(a, b):
        return all_km[place[a], place[b]]

    sent, got = Counter(), Counter()
    for p in plan.itertuples():
        assert p.n_bikes >= 1 and abs(p.distance_km - km(p.from_station_id, p.to_station_id)) < 1e-9
        sent[p.from_station_id] += p.n_bikes
        got[p.to_station_id] += p.n_bikes
    assert not plan.duplicated(["from_station_id", "to_station_id"]).any()
    assert sum(sent.values()) == min(sum(give.values()), sum(need.values()))
    assert all(n <= give[s] for s, n in sent.items()) and all(n <= need[s] for s, n in got.items())
    moves = list(zip(plan.from_station_id, plan.to_station_id))
    for a, b in moves:
        assert all(km(a, b) - km(g, b) <= 0.001 for g in give if sent[g] < give[g])
        assert all(km(a, b) - km(a, t) <= 0.001 for t in need if got[t] < need[t])
        assert all(km(a, b) + km(c, d) - km(a, d) - km(c, b) <= 0.001 for c, d in moves)


@pytest.mark.parametrize("seed", range(12))
def test_no_single_change_shortens_a_plan(seed):
    rng = random.Random(seed)
    lean = rng.choice([-6, 0, 6])
    stations = pd.DataFrame([(dt.date(2026, 9, 1), "n", f"s{i:02}", 41 + rng.random() / 10, 2 + rng.random() / 10, rng.randint(-9, 9) + lean or 1)
                             for i in range(rng.choice([2, 9, 40]))], columns=["date", "network_id", "station_id", "latitude", "longitude", "surplus"])
    check_plan(stations, r.plan_moves(stations))


def test_distance_of_a_quarter_of_the_globe():
    a, b = (pd.DataFrame({"latitude": [x], "longitude": [10.0]}) for x in (0.0, 90.0))
    assert abs(r.distances(a, b)[0, 0] - 6371 * np.pi / 2) < 1e-6


def test_last_reading_of_the_day_decides(spark):
    at = dt.datetime(2026, 9, 1, 8)
    rows = [("full", at, "n", 20, 0), ("full", at + dt.timedelta(hours=1), "n", 15, 4), ("short", at, "n", 1, 10), ("far", at, "n", 0, 30),
            ("other", at, "m", 0, 30), ("even", at, "n", 5, 5), ("unplaced", at, "n", 0, 30), ("full", at + dt.timedelta(days=1), "n", 20, 0)]
    readings = spark.createDataFrame(rows, "station_id string, ts timestamp_ntz, network_id string, free_bikes int, empty_slots int").selectExpr(
        "*", "free_bikes * 100D / (free_bikes + empty_slots) as free_bikes_pct")
    places = spark.createDataFrame([("full", 0.0, 0.0), ("short", 0.0, 0.01), ("far", 0.0, 1.0), ("other", 0.0, 0.0), ("even", 0.0, 0.0)],
                                   "station_id string, latitude double, longitude double")
    got = sorted((x.date, x.from_station_id, x.to_station_id, x.network_id, x.n_bikes) for x in r.redistribution_plan(readings, places).collect())
    assert got == [(at.date(), "full", "far", "n", 1), (at.date(), "full", "short", "n", 4)]
