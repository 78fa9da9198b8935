"""Bike-share station pipeline: raw polls → status silver → hourly facts, current state, KPIs.

Station payloads are parsed once into a variant and typed with ``try_variant_get``, so mixed
JSON types (``renting`` as 0, "0" or false) and malformed values never raise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierforge.functions.dates import hour_key, iso_weekday, is_weekend, ntz_lit
from tierforge.functions.mathx import mean_rounded
from tierforge.functions.text import snake_label
from tierforge.operators.contracts import Rule, TableContract, quarantine_by_rules
from tierforge.operators.relational import earliest_passing_per_key, latest_per_key, ranked_list
from tierforge.operators.spatial import spatial_join
from tierforge.plans.check_sql import exact_mean
from tierforge.sources.tables import read_table


def parse_readings(raw: DataFrame) -> DataFrame:
    """Typed fields of each station payload; a missing or mistyped member gives NULL."""
    v = F.try_parse_json("station_payload")

    def get(path, t):
        return F.try_variant_get(F.col("_v"), path, t)

    return raw.withColumn("_v", v).select(
        "raw_id", "station_id", "network_id", "network_name", "city", "country", "ingested_at",
        get("$.name", "string").alias("station_name"),
        get("$.timestamp", "string").alias("timestamp_api"),
        get("$.latitude", "double").alias("latitude"),
        get("$.longitude", "double").alias("longitude"),
        get("$.free_bikes", "int").alias("free_bikes"),
        get("$.empty_slots", "int").alias("empty_slots"),
        get("$.extra.ebikes", "int").alias("ebikes"),
        get("$.extra.has_ebikes", "boolean").alias("has_ebikes"),
        F.lower(F.trim(get("$.extra.renting", "string"))).alias("_renting"),
        F.lower(F.trim(get("$.extra.online", "string"))).alias("_online"),
    )


STATUS_COLUMNS = [
    "station_id", "snapshot_at", "network_id", "network_name", "city", "country", "station_name", "latitude",
    "longitude", "free_bikes", "empty_slots", "total_slots", "ebikes", "has_ebikes", "occupancy_rate", "is_empty",
    "is_full",
]


def operational_condition():
    """True for readings of operational stations with sane counts and coordinates."""
    return F.coalesce((
        F.col("free_bikes").isNotNull() & (F.col("free_bikes") >= 0)
        & (F.col("empty_slots").isNull() | (F.col("empty_slots") >= 0))
        & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
        & ~F.coalesce(F.col("_renting").isin("0", "false"), F.lit(False))
        & ~F.coalesce(F.col("_online") == "false", F.lit(False))
    ), F.lit(False))


def operational(parsed: DataFrame) -> DataFrame:
    """Readings of operational stations with sane counts and coordinates."""
    return parsed.where(operational_condition())


def derive_status(rows: DataFrame) -> DataFrame:
    total = F.coalesce(F.col("free_bikes"), F.lit(0)) + F.coalesce(F.col("empty_slots"), F.lit(0))
    return rows.withColumn("snapshot_at", F.col("ingested_at")).withColumn("total_slots", total.cast("int")).withColumns({
        "occupancy_rate": F.when(F.col("total_slots") != 0, F.round(F.col("free_bikes") / F.col("total_slots"), 4)),
        "is_empty": F.col("free_bikes") == 0,
        "is_full": F.coalesce(F.col("empty_slots"), F.lit(0)) == 0,
    })


def status_frame(raw: DataFrame) -> DataFrame:
    """Status silver with ``raw_id`` kept: operational readings, first raw row per (station, poll)."""
    rows = derive_status(parse_readings(raw).withColumn("_ok", operational_condition()))
    first = earliest_passing_per_key(rows.select("raw_id", *STATUS_COLUMNS, "_ok"), ["station_id", "snapshot_at"],
                                     F.col("raw_id"), F.col("_ok"))
    return first.drop("_ok")


def station_status_silver(spark: SparkSession, root: str) -> DataFrame:
    return status_frame(read_table(spark, root, "station_readings")).select(*STATUS_COLUMNS)


def status_since(spark: SparkSession, root: str, stored: DataFrame) -> DataFrame:
    """Incremental status: only raw rows ingested after the stored maximum snapshot (1970 when empty),
    and only keys not stored yet."""
    high = stored.select(F.coalesce(F.max("snapshot_at"), ntz_lit("1970-01-01 00:00:00"))).scalar()
    raw = read_table(spark, root, "station_readings").where(F.col("ingested_at") > high)
    fresh = status_frame(raw).select(*STATUS_COLUMNS)
    return fresh.join(stored.select("station_id", "snapshot_at"), ["station_id", "snapshot_at"], "left_anti")


STATION_CONTRACT = TableContract(
    name="station_availability",
    columns={
        "raw_id": "raw_id",
        "station_id": "station_id",
        "ts": "ingested_at",
        "network_id": "network_id",
        "free_bikes": "CAST(free_bikes AS INT)",
        "empty_slots": "CAST(empty_slots AS INT)",
        "latitude": "CAST(latitude AS DOUBLE)",
        "longitude": "CAST(longitude AS DOUBLE)",
        "timestamp_api": "timestamp_api",
    },
    keys=("station_id", "ts"),
    rules=(
        Rule("free_bikes_non_negative", "free_bikes IS NOT NULL AND free_bikes < 0", "free_bikes no puede ser negativo"),
        Rule("empty_slots_non_negative", "empty_slots IS NOT NULL AND empty_slots < 0", "empty_slots no puede ser negativo"),
    ),
    partition_by="ds",
)

CONTRACT_COLUMNS = ["station_id", "ts", "network_id", "free_bikes", "empty_slots", "free_bikes_pct", "latitude",
                    "longitude", "timestamp_api"]


def contract_frame(raw: DataFrame, contract: TableContract = STATION_CONTRACT) -> DataFrame:
    typed = contract.project(parse_readings(raw))
    total = F.col("free_bikes") + F.col("empty_slots")
    typed = typed.withColumn("free_bikes_pct", F.when(total > 0, F.col("free_bikes") / total * 100))
    typed = typed.withColumn("_ok", contract.passes())
    first = earliest_passing_per_key(typed, list(contract.keys), F.col("raw_id"), F.col("_ok"))
    return first.drop("_ok")


def station_contract_silver(spark: SparkSession, root: str) -> DataFrame:
    return contract_frame(read_table(spark, root, "station_readings")).select(*CONTRACT_COLUMNS)


def station_quarantine_rules(spark: SparkSession, root: str) -> DataFrame:
    typed = STATION_CONTRACT.project(parse_readings(read_table(spark, root, "station_readings")))
    q = quarantine_by_rules(typed, STATION_CONTRACT.rules, ["raw_id", "station_id", "ts"],
                            ["raw_id", "station_id", "ts", "network_id", "free_bikes", "empty_slots", "latitude",
                             "longitude", "timestamp_api"])
    return q.select("raw_id", "rule", "station_id", "ts", "description", "record")


def station_constraint_check(spark: SparkSession, root: str) -> DataFrame:
    """Primary key, NOT NULL and CHECK violations of parsed readings, in one aggregate."""
    p = STATION_CONTRACT.project(parse_readings(read_table(spark, root, "station_readings")))
    counts = p.agg(
        (F.count(F.lit(1)) - F.count_distinct("station_id", "ts")).alias("pk_station_ts"),
        F.count_if(F.col("free_bikes").isNull()).alias("not_null_free_bikes"),
        F.count_if(F.col("latitude").isNull()).alias("not_null_latitude"),
        F.count_if(F.col("longitude").isNull()).alias("not_null_longitude"),
        F.count_if(F.col("free_bikes") < 0).alias("check_free_bikes_ge_0"),
        F.count_if(F.col("empty_slots") < 0).alias("check_empty_slots_ge_0"),
        F.count_if(~F.col("latitude").between(-90, 90)).alias("check_latitude_range"),
        F.count_if(~F.col("longitude").between(-180, 180)).alias("check_longitude_range"),
    )
    names = counts.columns
    long = counts.unpivot([], names, "constraint", "violations")
    return long.select("constraint", F.col("violations").cast("bigint").alias("violations"),
                       (F.col("violations") == 0).alias("passed"))


HOURLY_COLUMNS = ["station_id", "hour_bucket", "network_id", "snapshots", "avg_free_bikes", "min_free_bikes",
                  "max_free_bikes", "avg_empty_slots", "avg_occupancy", "pct_time_empty", "pct_time_full"]


def hourly_frame(status: DataFrame) -> DataFrame:
    s = status.withColumn("hour_bucket", F.date_trunc("hour", "snapshot_at").cast("timestamp_ntz"))
    return s.groupBy("station_id", "hour_bucket").agg(
        F.max("network_id").alias("network_id"),
        F.count(F.lit(1)).alias("snapshots"),
        mean_rounded("free_bikes", 2, 0).alias("avg_free_bikes"),
        F.min("free_bikes").alias("min_free_bikes"),
        F.max("free_bikes").alias("max_free_bikes"),
        mean_rounded("empty_slots", 2, 0).alias("avg_empty_slots"),
        mean_rounded("occupancy_rate", 4, 4).alias("avg_occupancy"),
        mean_rounded(F.col("is_empty").cast("int"), 4, 0).alias("pct_time_empty"),
        mean_rounded(F.col("is_full").cast("int"), 4, 0).alias("pct_time_full"),
    ).select(*HOURLY_COLUMNS)


def station_hourly(spark: SparkSession, root: str) -> DataFrame:
    return hourly_frame(station_status_silver(spark, root))


def refresh_hourly(stored: DataFrame, status: DataFrame, as_of, lookback_hours: int = 3) -> DataFrame:
    """Rebuild buckets from ``lookback_hours`` before the hour of ``as_of``; older buckets stay frozen."""
    as_of_c = ntz_lit(as_of)
    bound = F.date_trunc("hour", as_of_c).cast("timestamp_ntz") - F.make_dt_interval(F.lit(0), F.lit(lookback_hours))
    frozen = stored.where(F.col("hour_bucket") < bound)
    fresh = hourly_frame(status.where(F.col("snapshot_at") >= bound))
    return frozen.unionByName(fresh)


def station_hourly_refresh(spark: SparkSession, root: str, lookback_hours: int = 3) -> DataFrame:
    """Refresh at the latest poll: the stored fact is what a run saw before the lookback bound."""
    status = station_status_silver(spark, root).persist()
    as_of = status.select(F.max("snapshot_at")).scalar()
    bound = F.date_trunc("hour", as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(0), F.lit(lookback_hours))
    stored = hourly_frame(status.where(F.col("snapshot_at") < bound))
    return refresh_hourly(stored, status, as_of, lookback_hours)


def station_dim_frame(status: DataFrame) -> DataFrame:
    return status.groupBy("station_id").agg(
        F.max(F.struct("snapshot_at", "station_name", "network_id", "latitude", "longitude")).alias("_l"),
        F.min("snapshot_at").alias("first_seen"), F.max("snapshot_at").alias("last_seen"),
    ).select("station_id", *[F.col(f"_l.{c}").alias(c) for c in ("station_name", "network_id", "latitude", "longitude")],
             "first_seen", "last_seen")


def station_dim(spark: SparkSession, root: str) -> DataFrame:
    return station_dim_frame(station_status_silver(spark, root))


def zone_join_frame(stations: DataFrame, zones: DataFrame) -> DataFrame:
    pts = stations.select("station_id", "network_id", "longitude", "latitude")
    hits = spatial_join(pts, zones.select("network_id", "rings", "zone_name", "district"), "network_id", "longitude",
                        "latitude", "rings")
    best = hits.groupBy("station_id").agg(F.min(F.struct("zone_name", "district")).alias("_z"))
    return pts.join(best, "station_id", "left").select(
        "station_id", "network_id", "longitude", "latitude", F.col("_z.zone_name").alias("zone_name"),
        F.col("_z.district").alias("district"))


def station_zone_join(spark: SparkSession, root: str) -> DataFrame:
    return zone_join_frame(station_dim(spark, root), read_table(spark, root, "city_zones"))


def zone_id(district, zone_name):
    d = F.coalesce(F.col(district).cast("string"), F.lit("sin_comuna"))
    z = F.coalesce(snake_label(F.col(zone_name)), F.lit("sin_barrio"))
    return F.concat(d, F.lit("_"), z)


def zone_dim(spark: SparkSession, root: str) -> DataFrame:
    j = station_zone_join(spark, root)
    return j.groupBy(zone_id("district", "zone_name").alias("zone_id")).agg(
        F.first("district", ignorenulls=True).alias("district"), F.first("zone_name", ignorenulls=True).alias("zone_name"),
        F.count(F.lit(1)).alias("n_stations"))


def station_time_dim(spark: SparkSession, root: str) -> DataFrame:
    s = station_status_silver(spark, root).select(F.date_trunc("hour", "snapshot_at").cast("timestamp_ntz").alias("hour_start")).distinct()
    return s.select(
        hour_key("hour_start").alias("time_id"), "hour_start", F.to_date("hour_start").alias("date"),
        F.year("hour_start").alias("year"), F.month("hour_start").alias("month"), F.dayofmonth("hour_start").alias("day"),
        F.hour("hour_start").alias("hour"), iso_weekday("hour_start").alias("iso_weekday"),
        is_weekend("hour_start").alias("is_weekend"))


def station_bands_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Availability bands per station and hour; the station's zone comes from a one-row-per-station table."""
    c = station_contract_silver(spark, root).where(F.col("free_bikes_pct").isNotNull())
    zones = station_zone_join(spark, root).select("station_id", zone_id("district", "zone_name").alias("_zone"))
    pct = F.col("free_bikes_pct")
    g = c.join(zones, "station_id", "left").groupBy(hour_key("ts").alias("time_id"), "station_id").agg(
        F.max("network_id").alias("network_id"),
        F.coalesce(F.max("_zone"), F.lit("sin_comuna_sin_barrio")).alias("zone_id"),
        mean_rounded("free_bikes", 2, 0).alias("avg_free_bikes"),
        mean_rounded("empty_slots", 2, 0).alias("avg_empty_slots"),
        F.round(F.avg(pct), 2).alias("avg_pct"), F.round(F.max(pct), 2).alias("max_pct"), F.round(F.min(pct), 2).alias("min_pct"),
        F.count(F.lit(1)).cast("int").alias("n_obs"),
        mean_rounded((pct < 40).cast("int"), 4, 0).alias("share_return"),
        mean_rounded(((pct >= 40) & (pct <= 60)).cast("int"), 4, 0).alias("share_balanced"),
        mean_rounded((pct > 60).cast("int"), 4, 0).alias("share_rental"),
    )
    return g


CURRENT_COLUMNS = ["station_id", "network_id", "time_id", "ts", "timestamp_api", "free_bikes", "empty_slots",
                   "free_bikes_pct", "station_type", "is_critical"]


def classify_current(latest: DataFrame) -> DataFrame:
    pct = F.col("free_bikes_pct")
    kind = F.when(pct < 40, "Estación de devolución").when(pct <= 60, "Estación equilibrada").otherwise("Estación de alquiler")
    return latest.withColumns({
        "time_id": hour_key("ts"),
        "station_type": kind,
        "is_critical": F.coalesce((pct < 40) | (pct > 60), F.lit(False)),
    }).select(*CURRENT_COLUMNS)


def station_current_frame(raw: DataFrame) -> DataFrame:
    c = contract_frame(raw)
    latest = latest_per_key(c, ["station_id"], [F.col("ts"), -F.col("raw_id")])
    return classify_current(latest)


def station_current(spark: SparkSession, root: str) -> DataFrame:
    return station_current_frame(read_table(spark, root, "station_readings"))


def latest_status(spark: SparkSession, root: str) -> DataFrame:
    return latest_per_key(station_status_silver(spark, root), ["station_id"], [F.col("snapshot_at")])


def network_kpis(spark: SparkSession, root: str) -> DataFrame:
    cur = latest_status(spark, root)
    per = cur.groupBy("network_id").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.sum("free_bikes").cast("bigint").alias("bikes"),
        F.sum("total_slots").cast("bigint").alias("slots"),
        (F.avg(F.col("is_empty").cast("int")) * 100).alias("pct_empty"),
        (F.avg(F.col("is_full").cast("int")) * 100).alias("pct_full"),
        F.avg("occupancy_rate").alias("mean_occupancy"),
    )
    crit = station_current(spark, root).groupBy("network_id").agg(F.count_if("is_critical").alias("n_unbalanced"))
    out = per.join(crit, "network_id", "left")
    dom = F.when(F.col("pct_empty") > F.col("pct_full"), "empty").when(F.col("pct_empty") < F.col("pct_full"), "full").otherwise("none")
    level = F.when(F.col("mean_occupancy") < 0.34, "low").when(F.col("mean_occupancy") < 0.67, "medium").otherwise("high")
    return out.select("network_id", "n_stations", "bikes", "slots", "pct_empty", "pct_full", dom.alias("dominant_problem"),
                      F.coalesce("n_unbalanced", F.lit(0)).cast("bigint").alias("n_unbalanced"), "mean_occupancy",
                      level.alias("occupancy_level"))


def hourly_pattern(spark: SparkSession, root: str, utc_offset_hours: int = -3) -> DataFrame:
    h = station_hourly(spark, root)
    local = F.col("hour_bucket") + F.make_dt_interval(F.lit(0), F.lit(utc_offset_hours))
    h = h.withColumn("_local", local)
    day_type = F.when(F.weekday(F.to_date("_local")) >= 5, "weekend").otherwise("weekday")
    g = h.groupBy("network_id", day_type.alias("day_type"), F.hour("_local").alias("local_hour")).agg(
        F.avg("avg_occupancy").alias("avg_occupancy"), F.avg("pct_time_empty").alias("avg_pct_empty"))
    part = F.when(F.col("local_hour").between(6, 11), "morning").when(F.col("local_hour").between(12, 17), "afternoon").otherwise("night")
    w = Window.partitionBy("network_id", "day_type").orderBy(F.col("avg_pct_empty").desc_nulls_last(), F.col("local_hour"))
    rn = F.row_number().over(w)
    return g.select("network_id", "day_type", F.col("local_hour").cast("int"), part.alias("day_part"), "avg_occupancy",
                    "avg_pct_empty", (rn == 1).alias("is_worst"),
                    F.when(rn <= 3, rn).cast("int").alias("worst_rank"))


def station_ranking(spark: SparkSession, root: str, min_hours: int = 3, k: int = 10) -> DataFrame:
    h = station_hourly(spark, root)
    names = latest_status(spark, root).select("station_id", "station_name")
    per = h.groupBy("station_id").agg(
        F.max("network_id").alias("network_id"), F.count(F.lit(1)).alias("n_hours"),
        F.avg("pct_time_empty").alias("_empty"), F.avg("pct_time_full").alias("_full"),
    ).where(F.col("n_hours") >= min_hours).join(names, "station_id", "left").persist()
    extra = ["station_name", "network_id", "n_hours"]
    out = ranked_list(per, "empty", "_empty", k, True, "station_id", extra=extra).unionByName(
        ranked_list(per, "full", "_full", k, True, "station_id", extra=extra))
    return out.select("list", "position", "station_id", "station_name", "network_id", "n_hours", "value")


def city_comparison(spark: SparkSession, root: str) -> DataFrame:
    h = station_hourly(spark, root)
    nets = read_table(spark, root, "bike_networks").select("network_id", "city", "country")
    return h.join(nets, "network_id").groupBy("city", "country").agg(
        F.avg("avg_occupancy").alias("avg_occupancy"), F.count_distinct("station_id").alias("n_stations"),
        F.count_distinct("network_id").alias("n_networks"))


def network_documents(current: DataFrame) -> DataFrame:
    """One JSON document per network with its stations ordered by id; NULLs kept as JSON null.

    A network's station list is bounded by its physical stations, not by the poll history.
    """
    st = F.struct(
        "station_id", "free_bikes", "empty_slots", "occupancy_rate",
        F.date_format("snapshot_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("snapshot_at"))
    g = current.groupBy("network_id").agg(F.array_sort(F.collect_list(st)).alias("stations"))
    doc = F.to_json(F.struct(F.col("network_id"), F.col("stations")), {"ignoreNullFields": "false"})
    return g.select("network_id", F.size("stations").cast("bigint").alias("n_stations"), doc.alias("document"))


def network_json_export(spark: SparkSession, root: str) -> DataFrame:
    return network_documents(latest_status(spark, root))


# Cross-check SQL (DuckDB) for the bike-share jobs, used by the tests to cross-check them.
_PARSED_SQL = """
SELECT raw_id, station_id, network_id, network_name, city, country, ingested_at,
       json_extract_string(j, '$.name') AS station_name, json_extract_string(j, '$.timestamp') AS timestamp_api,
       try_cast(json_extract(j, '$.latitude') AS DOUBLE) AS latitude,
       try_cast(json_extract(j, '$.longitude') AS DOUBLE) AS longitude,
       try_cast(json_extract(j, '$.free_bikes') AS INTEGER) AS free_bikes,
       try_cast(json_extract(j, '$.empty_slots') AS INTEGER) AS empty_slots,
       try_cast(json_extract(j, '$.extra.ebikes') AS INTEGER) AS ebikes,
       try_cast(json_extract(j, '$.extra.has_ebikes') AS BOOLEAN) AS has_ebikes,
       lower(trim(json_extract_string(j, '$.extra.renting'))) AS renting,
       lower(trim(json_extract_string(j, '$.extra.online'))) AS online
FROM (SELECT *, try_cast(station_payload AS JSON) AS j FROM station_readings)
"""

STATUS_SQL = f"""
WITH p AS ({_PARSED_SQL}),
o AS (SELECT * FROM p WHERE free_bikes >= 0 AND (empty_slots IS NULL OR empty_slots >= 0)
        AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
        AND coalesce(renting NOT IN ('0', 'false'), true) AND coalesce(online <> 'false', true)),
d AS (SELECT *, CAST(coalesce(free_bikes, 0) + coalesce(empty_slots, 0) AS INTEGER) AS total_slots FROM o)
SELECT station_id, ingested_at AS snapshot_at, network_id, network_name, city, country, station_name, latitude, longitude,
       free_bikes, empty_slots, total_slots, ebikes, has_ebikes,
       CASE WHEN total_slots <> 0 THEN round(free_bikes / total_slots, 4) END AS occupancy_rate,
       free_bikes = 0 AS is_empty, coalesce(empty_slots, 0) = 0 AS is_full, raw_id
FROM d QUALIFY row_number() OVER (PARTITION BY station_id, ingested_at ORDER BY raw_id) = 1
"""

STATION_STATUS_SILVER_SQL = f"SELECT * EXCLUDE (raw_id) FROM ({STATUS_SQL})"

CONTRACT_SQL = f"""
SELECT raw_id, station_id, ingested_at AS ts, network_id, free_bikes, empty_slots,
       CASE WHEN free_bikes + empty_slots > 0 THEN free_bikes / (free_bikes + empty_slots) * 100 END AS free_bikes_pct,
       latitude, longitude, timestamp_api
FROM ({_PARSED_SQL})
WHERE NOT coalesce(free_bikes < 0, false) AND NOT coalesce(empty_slots < 0, false)
QUALIFY row_number() OVER (PARTITION BY station_id, ingested_at ORDER BY raw_id) = 1
"""

STATION_CONTRACT_SILVER_SQL = f"SELECT * EXCLUDE (raw_id) FROM ({CONTRACT_SQL})"

STATION_QUARANTINE_RULES_SQL = f"""
SELECT raw_id, 'free_bikes_non_negative' AS rule, station_id, ingested_at AS ts, 'free_bikes no puede ser negativo' AS description
FROM ({_PARSED_SQL}) WHERE free_bikes < 0
UNION ALL
SELECT raw_id, 'empty_slots_non_negative', station_id, ingested_at, 'empty_slots no puede ser negativo'
FROM ({_PARSED_SQL}) WHERE empty_slots < 0
"""

STATION_CONSTRAINT_CHECK_SQL = f"""
WITH p AS ({_PARSED_SQL}),
c AS (SELECT count(*) - count(DISTINCT (station_id, ingested_at)) AS pk_station_ts,
             count(*) FILTER (WHERE free_bikes IS NULL) AS not_null_free_bikes,
             count(*) FILTER (WHERE latitude IS NULL) AS not_null_latitude,
             count(*) FILTER (WHERE longitude IS NULL) AS not_null_longitude,
             count(*) FILTER (WHERE free_bikes < 0) AS check_free_bikes_ge_0,
             count(*) FILTER (WHERE empty_slots < 0) AS check_empty_slots_ge_0,
             count(*) FILTER (WHERE NOT latitude BETWEEN -90 AND 90) AS check_latitude_range,
             count(*) FILTER (WHERE NOT longitude BETWEEN -180 AND 180) AS check_longitude_range FROM p)
SELECT "constraint", violations, violations = 0 AS passed FROM (UNPIVOT c ON COLUMNS(*) INTO NAME "constraint" VALUE violations)
"""

STATION_HOURLY_SQL = f"""
SELECT station_id, date_trunc('hour', snapshot_at) AS hour_bucket, max(network_id) AS network_id, count(*) AS snapshots,
       {exact_mean("free_bikes", 2)} AS avg_free_bikes, min(free_bikes) AS min_free_bikes, max(free_bikes) AS max_free_bikes,
       {exact_mean("empty_slots", 2)} AS avg_empty_slots, {exact_mean("occupancy_rate", 4)} AS avg_occupancy,
       {exact_mean("CAST(is_empty AS INT)", 4)} AS pct_time_empty, {exact_mean("CAST(is_full AS INT)", 4)} AS pct_time_full
FROM ({STATUS_SQL}) GROUP BY 1, 2
"""

STATION_DIM_SQL = f"""
SELECT station_id, arg_max(station_name, snapshot_at) AS station_name, arg_max(network_id, snapshot_at) AS network_id,
       arg_max(latitude, snapshot_at) AS latitude, arg_max(longitude, snapshot_at) AS longitude,
       min(snapshot_at) AS first_seen, max(snapshot_at) AS last_seen
FROM ({STATUS_SQL}) GROUP BY 1
"""

STATION_TIME_DIM_SQL = f"""
SELECT DISTINCT CAST(strftime(h, '%Y%m%d%H') AS BIGINT) AS time_id, h AS hour_start, CAST(h AS DATE) AS date, year(h) AS year,
       month(h) AS month, day(h) AS day, hour(h) AS hour, CAST(isodow(h) AS INT) AS iso_weekday, isodow(h) >= 6 AS is_weekend
FROM (SELECT date_trunc('hour', snapshot_at) AS h FROM ({STATUS_SQL}))
"""

STATION_CURRENT_SQL = f"""
SELECT station_id, network_id, CAST(strftime(ts, '%Y%m%d%H') AS BIGINT) AS time_id, ts, timestamp_api, free_bikes, empty_slots,
       free_bikes_pct,
       CASE WHEN free_bikes_pct < 40 THEN 'Estación de devolución' WHEN free_bikes_pct <= 60 THEN 'Estación equilibrada'
            ELSE 'Estación de alquiler' END AS station_type,
       coalesce(free_bikes_pct < 40 OR free_bikes_pct > 60, false) AS is_critical
FROM ({CONTRACT_SQL}) QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY ts DESC, raw_id) = 1
"""

NETWORK_KPIS_SQL = f"""
WITH cur AS (SELECT * FROM ({STATUS_SQL}) QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY snapshot_at DESC) = 1),
per AS (SELECT network_id, count(*) AS n_stations, sum(free_bikes) AS bikes, sum(total_slots) AS slots,
               avg(CAST(is_empty AS INT)) * 100 AS pct_empty, avg(CAST(is_full AS INT)) * 100 AS pct_full,
               avg(occupancy_rate) AS mean_occupancy FROM cur GROUP BY 1),
crit AS (SELECT network_id, count(*) FILTER (WHERE is_critical) AS n_unbalanced FROM ({STATION_CURRENT_SQL}) GROUP BY 1)
SELECT network_id, n_stations, bikes, slots, pct_empty, pct_full,
       CASE WHEN pct_empty > pct_full THEN 'empty' WHEN pct_empty < pct_full THEN 'full' ELSE 'none' END AS dominant_problem,
       coalesce(n_unbalanced, 0) AS n_unbalanced, mean_occupancy,
       CASE WHEN mean_occupancy < 0.34 THEN 'low' WHEN mean_occupancy < 0.67 THEN 'medium' ELSE 'high' END AS occupancy_level
FROM per LEFT JOIN crit USING (network_id)
"""

HOURLY_PATTERN_SQL = f"""
WITH h AS (SELECT *, hour_bucket - INTERVAL 3 HOUR AS lt FROM ({STATION_HOURLY_SQL})),
g AS (SELECT network_id, CASE WHEN isodow(lt) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
             CAST(hour(lt) AS INT) AS local_hour, avg(avg_occupancy) AS avg_occupancy, avg(pct_time_empty) AS avg_pct_empty
      FROM h GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY network_id, day_type ORDER BY avg_pct_empty DESC NULLS LAST, local_hour) AS rn FROM g)
SELECT network_id, day_type, local_hour,
       CASE WHEN local_hour BETWEEN 6 AND 11 THEN 'morning' WHEN local_hour BETWEEN 12 AND 17 THEN 'afternoon' ELSE 'night' END AS day_part,
       avg_occupancy, avg_pct_empty, rn = 1 AS is_worst, CAST(CASE WHEN rn <= 3 THEN rn END AS INT) AS worst_rank
FROM r
"""

STATION_RANKING_SQL = f"""
WITH h AS ({STATION_HOURLY_SQL}),
names AS (SELECT station_id, arg_max(station_name, snapshot_at) AS station_name FROM ({STATUS_SQL}) GROUP BY 1),
per AS (SELECT station_id, max(network_id) AS network_id, count(*) AS n_hours, avg(pct_time_empty) AS e, avg(pct_time_full) AS f
        FROM h GROUP BY 1 HAVING count(*) >= 3),
j AS (SELECT per.*, names.station_name FROM per LEFT JOIN names USING (station_id))
SELECT * FROM (SELECT 'empty' AS list, CAST(row_number() OVER (ORDER BY e DESC, station_id) AS INT) AS position, station_id,
                      station_name, network_id, n_hours, e AS value FROM j) WHERE position <= 10
UNION ALL
SELECT * FROM (SELECT 'full' AS list, CAST(row_number() OVER (ORDER BY f DESC, station_id) AS INT) AS position, station_id,
                      station_name, network_id, n_hours, f AS value FROM j) WHERE position <= 10
"""

CITY_COMPARISON_SQL = f"""
SELECT n.city, n.country, avg(h.avg_occupancy) AS avg_occupancy, count(DISTINCT h.station_id) AS n_stations,
       count(DISTINCT h.network_id) AS n_networks
FROM ({STATION_HOURLY_SQL}) h JOIN bike_networks n USING (network_id) GROUP BY 1, 2
"""


def daily_network_availability(spark: SparkSession, root: str) -> DataFrame:
    """Service level per network and UTC day from the hourly fact: station-hours observed, stations
    seen, mean occupancy and the share of observed time stations spent empty or full."""
    h = station_hourly(spark, root)
    return h.groupBy("network_id", F.to_date("hour_bucket").alias("date")).agg(
        F.count(F.lit(1)).alias("n_station_hours"), F.count_distinct("station_id").alias("n_stations"),
        F.avg("avg_occupancy").alias("mean_occupancy"),
        (F.sum(F.col("pct_time_empty") * F.col("snapshots")) / F.sum("snapshots")).alias("share_time_empty"),
        (F.sum(F.col("pct_time_full") * F.col("snapshots")) / F.sum("snapshots")).alias("share_time_full"))
