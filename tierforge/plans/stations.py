"""Bike-share stations over time: daily master data, outages, functional profiles and zone averages."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierforge.operators.contracts import TableContract
from tierforge.operators.ranking import row_number_in_groups
from tierforge.plans.bikes import parse_readings, station_bands_hourly, station_current, station_dim, station_status_silver, station_zone_join
from tierforge.sources import sinks
from tierforge.sources.tables import read_table

#: Shape, casts, rules, lookups and partition column of the daily station master.
MASTER_CONTRACT = str(Path(__file__).with_name("station_master.json"))


def station_master_daily(spark: SparkSession, root: str, contract: str = MASTER_CONTRACT) -> DataFrame:
    """One row per station and day from the day's last reading with a possible position, as the
    contract file says."""
    raw = parse_readings(read_table(spark, root, "station_readings"))
    return TableContract.from_file(contract).build(raw, {"station_zones": station_zone_join(spark, root)})


def load_station_master_day(spark: SparkSession, root: str, ds: dt.date, table: str, quarantine: str, contract: str = MASTER_CONTRACT) -> None:
    """Build one day of the station master and replace that partition of ``table`` and ``quarantine``,
    also when one of them gets no rows. Other days stay as they are."""
    spec = TableContract.from_file(contract)
    start = F.lit(ds).cast("timestamp_ntz")
    day = read_table(spark, root, "station_readings").where((F.col("ingested_at") >= start) & (F.col("ingested_at") < start + F.make_dt_interval(F.lit(1))))
    raw = parse_readings(day)
    sinks.replace_partition(spec.build(raw, {"station_zones": station_zone_join(spark, root)}), table, spec.partition_by, ds)
    sinks.replace_partition(spec.quarantine(raw, ["raw_id", "station_id", spec.partition_by]), quarantine, spec.partition_by, ds)


def unknown_networks(stations: DataFrame, networks: DataFrame) -> DataFrame:
    """Stations whose network is not in ``networks``: network_id and their number."""
    per = stations.groupBy("network_id").agg(F.count_distinct("station_id").alias("n_stations"))
    return per.join(networks.select("network_id"), "network_id", "left_anti")


def outage_runs(status: DataFrame) -> DataFrame:
    """Unbroken runs of readings in which a station was empty or full, for ``status`` (station_id,
    network_id, snapshot_at, is_empty, is_full), one row per station and reading.

    A run ends at the station's next reading after it, whenever that comes; the last one may still be
    open. Its number is how often the state had begun by then, so a run's readings share it.
    """
    w = Window.partitionBy("station_id").orderBy("snapshot_at")
    rows = status.select("station_id", "network_id", "snapshot_at", F.coalesce("is_empty", F.lit(False)).alias("empty"), F.coalesce("is_full", F.lit(False)).alias("full"))
    rows = rows.withColumns({"_next": F.lead("snapshot_at").over(w),
                             **{f"_{s}": (F.col(s) & ~F.lag(s, 1, False).over(w)).cast("int") for s in ("empty", "full")}})
    rows = rows.withColumns({f"_{s}": F.sum(f"_{s}").over(w) for s in ("empty", "full")})
    states = F.array(*[F.when(F.col(s), F.struct(F.lit(s).alias("state"), F.col(f"_{s}").alias("run"))) for s in ("empty", "full")])
    runs = rows.withColumn("_s", F.explode(F.filter(states, lambda x: x.isNotNull()))).groupBy("station_id", "_s.state", "_s.run").agg(
        F.min("snapshot_at").alias("started_at"), F.max("snapshot_at").alias("_last"), F.max_by("_next", "snapshot_at").alias("ended_at"),
        F.min_by("network_id", "snapshot_at").alias("network_id"), F.count(F.lit(1)).alias("n_readings"))
    length = F.coalesce("ended_at", "_last") - F.col("started_at")
    seconds = F.extract(F.lit("DAY"), length) * 86400 + F.extract(F.lit("HOUR"), length) * 3600 + F.extract(F.lit("MINUTE"), length) * 60 + F.extract(F.lit("SECOND"), length)
    return runs.select("station_id", "state", "started_at", "ended_at", "network_id", "n_readings", (seconds.cast("double") / 60).alias("minutes"))


def station_outages(spark: SparkSession, root: str) -> DataFrame:
    """Every stretch in which a station had no bikes or no free slots."""
    return outage_runs(station_status_silver(spark, root))


def station_profile(spark: SparkSession, root: str) -> DataFrame:
    """Share of time each station served as return, balanced or rental station, with its rank in each."""
    kinds = ("return", "balanced", "rental")
    out = station_bands_hourly(spark, root).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_hours"), *[(F.avg(f"share_{k}") * 100).alias(f"{k}_pct") for k in kinds],
        F.avg("avg_free_bikes").alias("avg_free_bikes"), F.avg("avg_pct").alias("avg_free_pct"))
    for k in kinds:
        out = row_number_in_groups(out.withColumn("_down", -F.col(f"{k}_pct")), [], ["_down", "station_id"], f"{k}_rank").drop("_down")
    names = station_dim(spark, root).select("station_id", "station_name")
    zones = station_zone_join(spark, root).select("station_id", "zone_name", "district")
    return out.join(names, "station_id", "left").join(zones, "station_id", "left").select(
        "station_id", "station_name", "zone_name", "district", "n_hours", *[f"{k}_pct" for k in kinds], "avg_free_bikes", "avg_free_pct",
        *[F.col(f"{k}_rank").cast("int") for k in kinds])


def zone_availability(spark: SparkSession, root: str) -> DataFrame:
    """Mean free bikes and free slots per station now, by neighbourhood ('barrio') and district ('comuna')."""
    zones = station_zone_join(spark, root).select("station_id", "zone_name", "district")
    levels = F.array(F.struct(F.lit("barrio").alias("level"), F.col("zone_name").alias("zone")),
                     F.struct(F.lit("comuna").alias("level"), F.col("district").cast("string").alias("zone")))
    rows = station_current(spark, root).join(zones, "station_id").select("network_id", "free_bikes", "empty_slots", F.inline(levels))
    return rows.where("zone is not null").groupBy("network_id", "level", "zone").agg(
        F.count(F.lit(1)).alias("n_stations"), F.avg("free_bikes").alias("avg_free_bikes"), F.avg("empty_slots").alias("avg_empty_slots"))
