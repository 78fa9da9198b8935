"""Nightly plan for moving bikes from overfull stations to short ones of the same network."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.operators.relational import latest_per_key
from tierforge.plans.bikes import station_contract_silver, station_dim

EARTH_KM = 6371.0
#: Changes that save less than this are not made.
LEAST_SAVING_KM = 1e-6

PLAN_SCHEMA = "date date, from_station_id string, to_station_id string, network_id string, n_bikes bigint, distance_km double"


def distances(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    """Great-circle distance in km from every row of ``a`` to every row of ``b`` (latitude, longitude)."""
    lat1, lon1 = np.radians(a[["latitude", "longitude"]].to_numpy(float).T)[:, :, None]
    lat2, lon2 = np.radians(b[["latitude", "longitude"]].to_numpy(float).T)[:, None, :]
    h = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_KM * np.arcsin(np.sqrt(np.clip(h, 0, 1)))


def nearest_first(cost: np.ndarray, give: np.ndarray, need: np.ndarray) -> dict[tuple[int, int], int]:
    """Moves (giver, receiver) → bikes, taking the cheapest pair that is still open each time."""
    give, need, moves = give.copy(), need.copy(), {}
    open_bikes = int(min(give.sum(), need.sum()))
    for pair in np.argsort(cost, axis=None, kind="stable"):
        i, j = divmod(int(pair), cost.shape[1])
        n = int(min(give[i], need[j]))
        if n:
            moves[i, j] = n
            give[i] -= n
            need[j] -= n
            open_bikes -= n
            if not open_bikes:
                break
    return moves


def shorten(cost: np.ndarray, moves: dict[tuple[int, int], int]) -> dict[tuple[int, int], int]:
    """Exchange the receivers of two moves as long as that makes the plan shorter."""
    todo = sorted(moves)
    while todo:
        i, j = todo.pop()
        while moves.get((i, j)):
            others = np.array(list(moves))
            k, m = others[:, 0], others[:, 1]
            saving = cost[i, j] + cost[k, m] - cost[i, m] - cost[k, j]
            best = int(np.argmax(saving))
            if saving[best] <= LEAST_SAVING_KM:
                break
            k, m = int(k[best]), int(m[best])
            n = min(moves[i, j], moves[k, m])
            for pair, change in (((i, j), -n), ((k, m), -n), ((i, m), n), ((k, j), n)):
                moves[pair] = moves.get(pair, 0) + change
                if not moves[pair]:
                    del moves[pair]
            # New moves may allow exchanges that were not possible before.
            todo += [(i, m), (k, j)]
    return moves


def plan_moves(stations: pd.DataFrame) -> pd.DataFrame:
    """The moves of one network on one date, for ``stations`` (date, network_id, station_id, latitude,
    longitude, surplus: bikes to give, or bikes needed as a negative number).

    The side with fewer bikes is served in full. What the other side keeps is moved to or from a
    station that costs nothing, so one kind of exchange also settles which stations take part.
    """
    stations = stations.sort_values("station_id")
    givers, takers = stations[stations.surplus > 0], stations[stations.surplus < 0]
    give, need = givers.surplus.to_numpy(), -takers.surplus.to_numpy()
    if not len(give) or not len(need):
        return pd.DataFrame(columns=["date", "from_station_id", "to_station_id", "network_id", "n_bikes", "distance_km"])
    cost = distances(givers, takers)
    moves = nearest_first(cost, give, need)
    spare = int(give.sum() - need.sum())
    left = (give if spare > 0 else need).copy()
    for (i, j), n in moves.items():
        left[i if spare > 0 else j] -= n
    free = np.pad(cost, ((0, 1), (0, 1)))
    for s in np.flatnonzero(left):
        moves[(int(s), len(need)) if spare > 0 else (len(give), int(s))] = int(left[s])
    rows = sorted((i, j, n) for (i, j), n in shorten(free, moves).items() if i < len(give) and j < len(need))
    i, j, n = (np.array(c) for c in zip(*rows))
    return pd.DataFrame({"date": stations.date.iloc[0], "from_station_id": givers.station_id.to_numpy()[i], "to_station_id": takers.station_id.to_numpy()[j],
                         "network_id": stations.network_id.iloc[0], "n_bikes": n, "distance_km": cost[i, j]})


def redistribution_plan(readings: DataFrame, positions: DataFrame) -> DataFrame:
    """Moves per date and network from the last of each station's ``readings`` (station_id, ts, network_id,
    free_bikes, empty_slots, free_bikes_pct) of a day. Stations without one of ``positions`` take no part.

    Stations above 60% bikes give and those under 40% take, each up to half of its places. One group is
    a network's stations on one date: its size is bounded by the stations that stand in a city, not by
    the number of readings.
    """
    last = latest_per_key(readings.select("station_id", F.to_date("ts").alias("date"), "ts", "network_id", "free_bikes", "empty_slots", "free_bikes_pct"),
                          ["station_id", "date"], [F.col("ts")])
    half = (F.col("free_bikes") + F.col("empty_slots")) / 2
    n = F.floor(F.abs(F.col("free_bikes") - half))
    surplus = F.when(F.col("free_bikes_pct") > 60, n).when(F.col("free_bikes_pct") < 40, -n)
    part = last.withColumn("surplus", surplus.cast("bigint")).where("surplus != 0").join(positions.select("station_id", "latitude", "longitude"), "station_id")
    return part.select("date", "network_id", "station_id", "latitude", "longitude", "surplus").groupBy("date", "network_id").applyInPandas(plan_moves, PLAN_SCHEMA)


def bike_redistribution_plan(spark: SparkSession, root: str) -> DataFrame:
    """How many bikes to move from which station to which, for every night."""
    return redistribution_plan(station_contract_silver(spark, root), station_dim(spark, root))
