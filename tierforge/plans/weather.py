"""Weather pipeline: landed forecast payloads → checked silver (current, daily, hourly) → marts.

Payloads are parsed once into a variant; column-wise forecast arrays become rows with
``posexplode`` over the time array and positional ``get`` into the others, so a short array
or a NULL item gives NULL instead of failing the payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierforge.functions.dates import date_key, hours_between, parse_iso_date, parse_minute_ts
from tierforge.functions.ladders import first_match, ladder_lt
from tierforge.functions.mathx import clamp, mean_rounded
from tierforge.plans.check_sql import exact_mean
from tierforge.operators.contracts import sorted_violations, split_quarantine
from tierforge.operators.relational import latest_per_key
from tierforge.sources import sinks
from tierforge.sources.tables import read_table


def classify_payloads(payloads: DataFrame, places: DataFrame) -> DataFrame:
    """Status per landed payload ('malformed', 'error', 'no_time', 'ok') and whether its place is known."""
    v = F.try_parse_json("payload")
    p = payloads.withColumn("_v", v).withColumn("place_id", F.lower(F.trim("place_id")))
    is_obj = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    err = F.coalesce(F.try_variant_get("_v", "$.error", "variant").cast("string") == "true", F.lit(False))
    t = F.try_variant_get("_v", "$.current.time", "variant")
    has_time = F.coalesce(F.schema_of_variant(t) == "STRING", F.lit(False))
    status = F.when(~is_obj, "malformed").when(err, "error").when(~has_time, "no_time").otherwise("ok")
    known = places.select(F.col("place_id").alias("_pid")).distinct().withColumn("known_place", F.lit(True))
    out = p.withColumn("status", status).join(known, F.col("place_id") == F.col("_pid"), "left").drop("_pid")
    return out.withColumn("known_place", F.coalesce("known_place", F.lit(False)))


def usable_payloads(spark: SparkSession, root: str) -> DataFrame:
    split = classify_payloads(read_table(spark, root, "weather_payloads"), read_table(spark, root, "places"))
    return split.where((F.col("status") == "ok") & F.col("known_place"))


def weather_payload_split(spark: SparkSession, root: str) -> DataFrame:
    split = classify_payloads(read_table(spark, root, "weather_payloads"), read_table(spark, root, "places"))
    return split.select("raw_id", "place_id", "status", "known_place")


def status_counts(split: DataFrame) -> DataFrame:
    """Payload count per status, for the run log."""
    return split.groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def _g(path: str, t: str) -> Column:
    return F.try_variant_get("_v", path, t)


def _in_range(c: Column, lo, hi) -> Column:
    return c.isNotNull() & ~c.between(lo, hi)


CURRENT_COLUMNS = ["place_id", "obs_time", "temperature_c", "apparent_c", "humidity_pct", "precipitation_mm",
                   "wind_kmh", "weather_code", "ingested_at", "raw_id"]


def current_rows(usable: DataFrame) -> DataFrame:
    rows = usable.select(
        "place_id", parse_minute_ts(_g("$.current.time", "string")).alias("obs_time"),
        _g("$.current.temperature_2m", "double").alias("temperature_c"),
        _g("$.current.apparent_temperature", "double").alias("apparent_c"),
        _g("$.current.relative_humidity_2m", "int").alias("humidity_pct"),
        _g("$.current.precipitation", "double").alias("precipitation_mm"),
        _g("$.current.wind_speed_10m", "double").alias("wind_kmh"),
        _g("$.current.weather_code", "int").alias("weather_code"),
        "ingested_at", "raw_id",
    )
    checks = [
        ("temperature_range", _in_range(F.col("temperature_c"), -80, 60)),
        ("precipitation_non_negative", F.col("precipitation_mm") < 0),
        ("wind_non_negative", F.col("wind_kmh") < 0),
        ("obs_time_required", F.col("obs_time").isNull()),
    ]
    return rows.withColumn("violations", sorted_violations(checks))


def current_split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return split_quarantine(current_rows(usable_payloads(spark, root)))


def weather_current_silver(spark: SparkSession, root: str) -> DataFrame:
    valid, _ = current_split(spark, root)
    last = latest_per_key(valid.select(*CURRENT_COLUMNS), ["place_id", "obs_time"], [F.col("ingested_at"), F.col("raw_id")])
    return last


DAILY_ARRAYS = {
    "temp_max_c": ("temperature_2m_max", "double"),
    "temp_min_c": ("temperature_2m_min", "double"),
    "apparent_max_c": ("apparent_temperature_max", "double"),
    "apparent_min_c": ("apparent_temperature_min", "double"),
    "precipitation_mm": ("precipitation_sum", "double"),
    "precipitation_prob_pct": ("precipitation_probability_max", "int"),
    "wind_max_kmh": ("wind_speed_10m_max", "double"),
    "weather_code": ("weather_code", "int"),
}
FORECAST_COLUMNS = ["place_id", "forecast_date", *DAILY_ARRAYS.keys(), "issued_at", "raw_id"]


def forecast_rows(usable: DataFrame) -> DataFrame:
    arrays = {k: _g(f"$.daily.{src}", f"array<{t}>").alias(k) for k, (src, t) in DAILY_ARRAYS.items()}
    base = usable.select("place_id", "raw_id", F.col("ingested_at").alias("issued_at"),
                         _g("$.daily.time", "array<string>").alias("_times"), *arrays.values())
    ex = base.select("*", F.posexplode("_times").alias("_i", "_t"))
    rows = ex.select("place_id", parse_iso_date("_t").alias("forecast_date"),
                     *[F.get(F.col(k), F.col("_i")).alias(k) for k in DAILY_ARRAYS], "issued_at", "raw_id", F.col("_i").alias("item"))
    checks = [
        *[(f"{c}_range", _in_range(F.col(c), -80, 60)) for c in ("temp_max_c", "temp_min_c", "apparent_max_c", "apparent_min_c")],
        ("precipitation_non_negative", F.col("precipitation_mm") < 0),
        ("wind_non_negative", F.col("wind_max_kmh") < 0),
        ("forecast_date_required", F.col("forecast_date").isNull()),
    ]
    return rows.withColumn("violations", sorted_violations(checks))


def weather_forecast_silver(spark: SparkSession, root: str) -> DataFrame:
    valid, _ = split_quarantine(forecast_rows(usable_payloads(spark, root)))
    return latest_per_key(valid.select(*FORECAST_COLUMNS), ["place_id", "forecast_date"], [F.col("issued_at"), F.col("raw_id")])


def store_weather(spark: SparkSession, root: str, folder: str) -> None:
    """Merge the usable payloads into ``folder``'s versioned tables ``current`` and ``forecast``.

    A stored row gives way only to one that is as new or newer. Rows that break a rule go to
    ``current_rejected`` and ``forecast_rejected``, where a payload read again replaces its own rows.
    """
    usable = usable_payloads(spark, root)
    for name, rows, columns, keys, version in [
            ("current", current_rows(usable), CURRENT_COLUMNS, ["place_id", "obs_time"], "ingested_at"),
            ("forecast", forecast_rows(usable), FORECAST_COLUMNS, ["place_id", "forecast_date"], "issued_at")]:
        valid, rejected = split_quarantine(rows)
        last = latest_per_key(valid.select(*columns), keys, [F.col(version), F.col("raw_id")])
        stored = sinks.read_or_empty(spark, f"{folder}/{name}", last.schema)
        sinks.commit_table(sinks.upsert_if_newer(stored, last, keys, version), f"{folder}/{name}")
        known = sinks.read_or_empty(spark, f"{folder}/{name}_rejected", rejected.schema)
        sinks.commit_table(sinks.replace_by_hash(known, rejected, "raw_id"), f"{folder}/{name}_rejected")


HOURLY_COLUMNS = ["place_id", "hour_time", "temperature_c", "precipitation_mm", "wind_kmh", "issued_at", "lead_hours",
                  "local_date", "local_hour"]


def hourly_records(usable: DataFrame) -> DataFrame:
    """Every hour of every forecast, checked or not, with its place in the payload as item."""
    base = usable.select(
        "place_id", "raw_id", F.col("ingested_at").alias("issued_at"),
        parse_minute_ts(_g("$.current.time", "string")).alias("_obs"),
        _g("$.hourly.time", "array<string>").alias("_times"),
        _g("$.hourly.temperature_2m", "array<double>").alias("_temp"),
        _g("$.hourly.precipitation", "array<double>").alias("_rain"),
        _g("$.hourly.wind_speed_10m", "array<double>").alias("_wind"),
    )
    ex = base.select("*", F.posexplode("_times").alias("_i", "_t"))
    rows = ex.select(
        "place_id", "raw_id", "issued_at", "_obs", parse_minute_ts("_t").alias("hour_time"),
        F.get("_temp", F.col("_i")).alias("temperature_c"), F.get("_rain", F.col("_i")).alias("precipitation_mm"),
        F.get("_wind", F.col("_i")).alias("wind_kmh"), F.col("_i").alias("item"))
    lead = F.floor(hours_between(F.date_trunc("hour", F.col("_obs")).cast("timestamp_ntz"), F.col("hour_time"))).cast("int")
    return rows.withColumn("lead_hours", lead)


def hourly_rows(usable: DataFrame) -> DataFrame:
    rows = hourly_records(usable).drop("item")
    ok = ~(_in_range(F.col("temperature_c"), -80, 60) | F.coalesce(F.col("precipitation_mm") < 0, F.lit(False))
           | F.coalesce(F.col("wind_kmh") < 0, F.lit(False))) & F.col("hour_time").isNotNull()
    return rows.where(F.coalesce(ok, F.lit(False)))


def weather_hourly_silver(spark: SparkSession, root: str) -> DataFrame:
    rows = hourly_rows(usable_payloads(spark, root))
    last = latest_per_key(rows.drop("_obs"), ["place_id", "hour_time"], [F.col("issued_at"), F.col("raw_id")])
    tz = read_table(spark, root, "places").select(F.lower(F.trim("place_id")).alias("place_id"), "timezone")
    local = F.convert_timezone(F.lit("UTC"), F.col("timezone"), F.col("hour_time"))
    return last.join(tz, "place_id", "left").select(
        "place_id", "hour_time", "temperature_c", "precipitation_mm", "wind_kmh", "issued_at", "lead_hours",
        F.to_date(local).alias("local_date"), F.hour(local).cast("int").alias("local_hour"))


#: Fields that the silver tables check: temperatures lie between -80 and 60, rain and wind are not negative.
TEMPERATURES = ["temperature_c", "temp_max_c", "temp_min_c", "apparent_max_c", "apparent_min_c"]
AMOUNTS = ["precipitation_mm", "wind_kmh", "wind_max_kmh"]


def failing_values(records: DataFrame, source: str, valid_time: Column) -> DataFrame:
    """One row per record and checked field whose value is out of range."""
    fails = [(c, _in_range(F.col(c), -80, 60)) for c in TEMPERATURES if c in records.columns]
    fails += [(c, F.col(c) < 0) for c in AMOUNTS if c in records.columns]
    found = F.filter(F.array(*[F.when(bad, F.struct(F.lit(c).alias("field"), F.col(c).cast("double").alias("value"))) for c, bad in fails]), lambda x: x.isNotNull())
    return records.select(F.lit(source).alias("source"), "raw_id", F.col("item").cast("int").alias("item"), "place_id",
                          valid_time.cast("timestamp_ntz").alias("valid_time"), F.explode(found).alias("_f")).select(
        "source", "raw_id", "item", "_f.field", "place_id", "valid_time", "_f.value")


def quarantined_values(usable: DataFrame) -> DataFrame:
    return (failing_values(current_rows(usable).withColumn("item", F.lit(0)), "current", F.col("obs_time"))
            .unionByName(failing_values(forecast_rows(usable), "daily", F.col("forecast_date")))
            .unionByName(failing_values(hourly_records(usable), "hourly", F.col("hour_time"))))


def weather_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every weather value that the range checks hold back, with its place in the payload."""
    return quarantined_values(usable_payloads(spark, root))


def store_weather_quarantine(spark: SparkSession, root: str, path: str) -> None:
    """Merge the held-back values into the versioned table at ``path``. A payload read again replaces its own rows."""
    rows = weather_quarantine(spark, root)
    sinks.commit_table(sinks.replace_by_hash(sinks.read_or_empty(spark, path, rows.schema), rows, "raw_id"), path)


MONTHS = ["Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre"]
DAYS = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]


def calendar(dates: DataFrame) -> DataFrame:
    """Every day from the first to the last of ``dates`` (date), with Spanish names whatever the machine's language."""
    span = dates.agg(F.min("date").alias("a"), F.max("date").alias("b")).where("a is not null")
    day = F.weekday("date")
    return span.select(F.explode(F.sequence("a", "b")).alias("date")).select(
        date_key("date").alias("date_key"), "date", F.year("date").alias("year"), F.quarter("date").alias("quarter"), F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"), F.get(F.array(*map(F.lit, MONTHS)), F.month("date") - 1).alias("month_name"),
        F.get(F.array(*map(F.lit, DAYS)), day).alias("day_name"), (day >= 5).alias("is_weekend"))


def weather_date_dim(spark: SparkSession, root: str) -> DataFrame:
    """Calendar of the weather star, from the first to the last observed or forecast day."""
    seen = weather_current_silver(spark, root).select(F.to_date("obs_time").alias("date"))
    return calendar(seen.union(weather_forecast_silver(spark, root).select("forecast_date")))


def store_weather_dates(dates: DataFrame, path: str) -> None:
    """Add the dates that the versioned table at ``path`` does not have; stored rows stay as they are."""
    stored = sinks.read_or_empty(dates.sparkSession, path, dates.schema)
    sinks.commit_table(sinks.insert_if_absent(stored, dates, ["date_key"]), path)


COMFORT = ["Frío extremo", "Frío", "Fresco", "Confortable", "Cálido", "Calor extremo"]


def daily_weather_frame(current: DataFrame) -> DataFrame:
    g = current.groupBy("place_id", F.to_date("obs_time").alias("date")).agg(
        F.avg("temperature_c").alias("_mean"), mean_rounded("temperature_c", 2).alias("temp_mean_c"),
        F.max("temperature_c").alias("_max"), F.min("temperature_c").alias("_min"),
        F.sum(F.col("precipitation_mm").cast("decimal(28,6)")).alias("_rain"), F.count(F.lit(1)).alias("n_readings"))
    return g.select(
        "place_id", "date", "temp_mean_c", F.round("_max", 2).alias("temp_max_c"),
        F.round("_min", 2).alias("temp_min_c"), F.round("_rain", 2).cast("double").alias("rain_total_mm"), "n_readings",
        ladder_lt(F.col("_mean"), [0, 10, 18, 24, 30], COMFORT).alias("comfort"))


def daily_weather(spark: SparkSession, root: str) -> DataFrame:
    return daily_weather_frame(weather_current_silver(spark, root))


def observed_days(current: DataFrame) -> DataFrame:
    """What was measured on each day at each place: highest temperature and total rain."""
    return current.groupBy("place_id", F.to_date("obs_time").alias("forecast_date")).agg(
        F.max("temperature_c").alias("temp_max_observed"), F.sum("precipitation_mm").alias("_rain"))


def rain_forecast() -> Column:
    return F.coalesce(F.col("precipitation_mm") > 0, F.lit(False)) | F.coalesce(F.col("precipitation_prob_pct") >= 50, F.lit(False))


def rain_observed() -> Column:
    return F.coalesce(F.col("_rain") > 0, F.lit(False))


def forecast_error(spark: SparkSession, root: str) -> DataFrame:
    j = weather_forecast_silver(spark, root).join(observed_days(weather_current_silver(spark, root)), ["place_id", "forecast_date"])
    return j.select(
        "place_id", "forecast_date", "issued_at", F.col("temp_max_c").alias("temp_max_forecast"), "temp_max_observed",
        F.round(F.abs(F.col("temp_max_c").cast("decimal(28,6)") - F.col("temp_max_observed").cast("decimal(28,6)")), 2)
        .cast("double").alias("error_max_c"),
        rain_forecast().alias("rain_forecast"), rain_observed().alias("rain_observed"), (rain_forecast() == rain_observed()).alias("rain_hit"))


def issued_once(usable: DataFrame) -> DataFrame:
    """Payloads without repeats: a text that came again for the same place was issued when it first came."""
    first = usable.groupBy("place_id", "payload").agg(F.min("ingested_at").alias("ingested_at"), F.min("raw_id").alias("raw_id"))
    return first.withColumn("_v", F.try_parse_json("payload"))


def lead_time_errors(usable: DataFrame, current: DataFrame) -> DataFrame:
    """Forecast errors by place and days ahead, over every forecast issued in ``usable`` payloads for a
    day that ``current`` observed. Records that fail a check are left out, as are days before the issue."""
    valid, _ = split_quarantine(forecast_rows(issued_once(usable)))
    lead = F.date_diff("forecast_date", F.to_date("issued_at"))
    rows = valid.withColumn("lead_days", lead).where("lead_days >= 0").join(observed_days(current), ["place_id", "forecast_date"])
    error = F.col("temp_max_c") - F.col("temp_max_observed")
    return rows.groupBy("place_id", "lead_days").agg(
        F.count(F.lit(1)).alias("n_forecasts"), F.avg(F.abs(error)).alias("mae_c"), F.avg(error).alias("bias_c"),
        F.avg((rain_forecast() == rain_observed()).cast("int")).alias("rain_hit_rate"))


def forecast_by_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """How far ahead the forecasts for each place can be trusted."""
    return lead_time_errors(usable_payloads(spark, root), weather_current_silver(spark, root))


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per place plus one overall row (place_id NULL) from a single ``rollup``."""
    e = forecast_error(spark, root)
    return e.rollup("place_id").agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("error_max_c").alias("mae_c"),
        F.avg(F.col("rain_hit").cast("int")).alias("rain_hit_rate"),
        F.count_if(F.col("error_max_c") == 0).alias("n_exact"))


def current_conditions(spark: SparkSession, root: str) -> DataFrame:
    cur = weather_current_silver(spark, root).withColumn("date", F.to_date("obs_time"))
    daily = daily_weather_frame(cur.drop("date"))
    last_day = latest_per_key(daily, ["place_id"], [F.col("date")])
    last_obs = latest_per_key(cur.select("place_id", "date", "obs_time", "temperature_c", "weather_code"),
                              ["place_id", "date"], [F.col("obs_time")])
    names = read_table(spark, root, "places").select(F.lower(F.trim("place_id")).alias("place_id"), "place_name")
    j = last_day.join(last_obs, ["place_id", "date"], "left").join(names, "place_id", "left")
    return j.select("place_id", "place_name", "date", F.col("obs_time").alias("last_obs_time"), "temperature_c",
                    "weather_code", "n_readings", "temp_min_c", "temp_max_c", "rain_total_mm")


ADVICE_RAIN = "Dia con lluvia: revisar horarios antes de salir"
ADVICE = [(80, "Buen dia para actividades al aire libre"), (60, "Dia aceptable, revisar condiciones"),
          (40, "Precaucion por clima")]
ADVICE_LOW = "No recomendado para actividades al aire libre"


def outdoor_score_frame(hourly: DataFrame) -> DataFrame:
    g = hourly.groupBy("place_id", "local_date").agg(
        mean_rounded("temperature_c", 2).alias("avg_temp"), F.max("temperature_c").alias("max_temp"),
        F.min("temperature_c").alias("min_temp"),
        F.round(F.max(F.col("temperature_c").cast("decimal(28,6)")) - F.min(F.col("temperature_c").cast("decimal(28,6)")), 2)
        .cast("double").alias("temp_range"),
        F.round(F.coalesce(F.sum(F.col("precipitation_mm").cast("decimal(28,6)")), F.lit(0)), 2).cast("double").alias("total_precip"),
        F.count_if(F.col("precipitation_mm") > 0).alias("rainy_hours"),
        mean_rounded("wind_kmh", 2).alias("avg_wind"), F.max("wind_kmh").alias("max_wind"),
        F.count(F.lit(1)).alias("n_hours"))

    def flag(c):
        return F.coalesce(c, F.lit(False)).cast("int")

    rainy = (F.col("total_precip") > 5) | (F.col("rainy_hours") >= 4)
    category = first_match([(rainy, "lluvioso"), (F.col("max_wind") >= 30, "ventoso"), (F.col("avg_temp") < 10, "frio"),
                            (F.col("avg_temp") > 28, "caluroso")], "agradable")
    raw = (100 - 35 * flag(F.col("total_precip") > 5) - 20 * flag(F.col("rainy_hours") >= 4)
           - 20 * flag(F.col("max_wind") >= 30) - 15 * flag(F.col("avg_temp") < 10) - 15 * flag(F.col("avg_temp") > 28))
    g = g.withColumn("category", category).withColumn("score", clamp(raw, 0, 100).cast("int"))
    advice = F.when(F.col("category") == "lluvioso", ADVICE_RAIN)
    for lo, text in ADVICE:
        advice = advice.when(F.col("score") >= lo, text)
    return g.withColumn("advice", advice.otherwise(ADVICE_LOW)).select(
        "place_id", "local_date", "avg_temp", "max_temp", "min_temp", "temp_range", "total_precip", "rainy_hours",
        "avg_wind", "max_wind", "n_hours", "category", "score", "advice")


def outdoor_score(spark: SparkSession, root: str) -> DataFrame:
    return outdoor_score_frame(weather_hourly_silver(spark, root))


def weather_alerts(spark: SparkSession, root: str) -> DataFrame:
    f = weather_forecast_silver(spark, root)
    alert = first_match([(F.col("temp_max_c") > 30, "Alerta Calor"), (F.col("temp_min_c") < 5, "Alerta Frío"),
                         (F.col("precipitation_mm") > 10, "Alerta Lluvia")], "Normal")
    return f.select("place_id", "forecast_date", "temp_max_c", "temp_min_c", "precipitation_mm",
                    (F.col("temp_max_c") - F.col("temp_min_c")).alias("temp_range_c"), alert.alias("alert"))


# WMO weather codes: (code, category, is_alert) — the fixed 24-code lookup.
WEATHER_CODES = [
    (0, "despejado", False), (1, "despejado", False), (2, "nublado", False), (3, "nublado", False),
    (45, "niebla", False), (48, "niebla", False), (51, "llovizna", False), (53, "llovizna", False),
    (55, "llovizna", False), (61, "lluvia", False), (63, "lluvia", False), (65, "lluvia", True),
    (80, "lluvia", False), (81, "lluvia", False), (82, "lluvia", True), (71, "nieve", False),
    (73, "nieve", False), (75, "nieve", True), (77, "nieve", False), (85, "nieve", False),
    (86, "nieve", True), (95, "tormenta", True), (96, "tormenta", True), (99, "tormenta", True),
]


def weather_code_dim(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(WEATHER_CODES, "weather_code int, category string, is_alert boolean")


def seed_weather_codes(stored: DataFrame, seed: DataFrame) -> DataFrame:
    """Insert lookup rows only where their code is absent."""
    return stored.unionByName(seed.join(stored.select("weather_code"), "weather_code", "left_anti"))


def weather_code_enrich(spark: SparkSession, root: str) -> DataFrame:
    cur = weather_current_silver(spark, root)
    codes = F.broadcast(weather_code_dim(spark))
    j = cur.join(codes, "weather_code", "left")
    return j.select("place_id", "obs_time", "weather_code",
                    F.coalesce(F.col("category"), F.col("weather_code").cast("string")).alias("category"), "is_alert")


def city_weather_summary(spark: SparkSession, root: str) -> DataFrame:
    daily = daily_weather(spark, root)
    score = outdoor_score(spark, root).groupBy("place_id").agg(
        F.avg("avg_wind").alias("mean_wind"), F.avg("score").alias("mean_score"))
    d = daily.groupBy("place_id").agg(
        F.avg("temp_mean_c").alias("mean_temp"), F.max("temp_max_c").alias("max_temp"), F.min("temp_min_c").alias("min_temp"),
        F.coalesce(F.sum("rain_total_mm"), F.lit(0.0)).alias("total_rain"), F.count_if(F.col("rain_total_mm") > 0).alias("rainy_days"),
        F.count(F.lit(1)).alias("n_days"))
    j = d.join(score, "place_id", "left")
    # One row per place: the ranking window is over the place list, not over readings.
    w = Window.orderBy(F.col("mean_score").desc_nulls_last(), F.col("place_id"))
    return j.withColumn("score_rank", F.row_number().over(w).cast("int"))


def weather_pivot(spark: SparkSession, root: str, measure: str = "temp_mean_c") -> DataFrame:
    """Date × place matrix of a daily measure (``temp_mean_c`` or ``rain_total_mm``), one column per place."""
    daily = daily_weather(spark, root)
    places = [r["place_id"] for r in read_table(spark, root, "places").select(F.lower(F.trim("place_id")).alias("place_id"))
              .distinct().orderBy("place_id").collect()]
    return daily.groupBy("date").pivot("place_id", places).agg(F.first(measure)).orderBy("date")


# Cross-check SQL (DuckDB) for the weather jobs, used by the tests to cross-check them.
_SPLIT_SQL = """
SELECT w.raw_id, lower(trim(w.place_id)) AS place_id, w.payload, w.ingested_at, j,
       CASE WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_extract_string(j, '$.error') = 'true' THEN 'error'
            WHEN json_type(j, '$.current.time') IS DISTINCT FROM 'VARCHAR' THEN 'no_time' ELSE 'ok' END AS status,
       lower(trim(w.place_id)) IN (SELECT place_id FROM places) AS known_place
FROM (SELECT *, try_cast(payload AS JSON) AS j FROM weather_payloads) w
"""

WEATHER_PAYLOAD_SPLIT_SQL = f"SELECT raw_id, place_id, status, known_place FROM ({_SPLIT_SQL})"

_OK = f"(SELECT * FROM ({_SPLIT_SQL}) WHERE status = 'ok' AND known_place)"

CURRENT_SQL = f"""
WITH c AS (
  SELECT place_id, CASE WHEN regexp_matches(json_extract_string(j, '$.current.time'), '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}$')
                        THEN try_strptime(json_extract_string(j, '$.current.time'), '%Y-%m-%dT%H:%M') END AS obs_time,
         try_cast(json_extract(j, '$.current.temperature_2m') AS DOUBLE) AS temperature_c,
         try_cast(json_extract(j, '$.current.apparent_temperature') AS DOUBLE) AS apparent_c,
         try_cast(json_extract(j, '$.current.relative_humidity_2m') AS INTEGER) AS humidity_pct,
         try_cast(json_extract(j, '$.current.precipitation') AS DOUBLE) AS precipitation_mm,
         try_cast(json_extract(j, '$.current.wind_speed_10m') AS DOUBLE) AS wind_kmh,
         try_cast(json_extract(j, '$.current.weather_code') AS INTEGER) AS weather_code, ingested_at, raw_id
  FROM {_OK})
SELECT * FROM c
WHERE obs_time IS NOT NULL AND coalesce(temperature_c BETWEEN -80 AND 60, true)
  AND coalesce(precipitation_mm >= 0, true) AND coalesce(wind_kmh >= 0, true)
QUALIFY row_number() OVER (PARTITION BY place_id, obs_time ORDER BY ingested_at DESC, raw_id DESC) = 1
"""

WEATHER_CURRENT_SILVER_SQL = CURRENT_SQL

DAILY_WEATHER_SQL = f"""
SELECT place_id, CAST(obs_time AS DATE) AS date, {exact_mean("temperature_c", 2)} AS temp_mean_c,
       round(max(temperature_c), 2) AS temp_max_c, round(min(temperature_c), 2) AS temp_min_c,
       CAST(round(sum(CAST(precipitation_mm AS DECIMAL(28,6))), 2) AS DOUBLE) AS rain_total_mm, count(*) AS n_readings,
       CASE WHEN avg(temperature_c) < 0 THEN 'Frío extremo' WHEN avg(temperature_c) < 10 THEN 'Frío'
            WHEN avg(temperature_c) < 18 THEN 'Fresco' WHEN avg(temperature_c) < 24 THEN 'Confortable'
            WHEN avg(temperature_c) < 30 THEN 'Cálido' ELSE 'Calor extremo' END AS comfort
FROM ({CURRENT_SQL}) GROUP BY 1, 2
"""

FORECAST_SQL = f"""
WITH p AS (SELECT place_id, raw_id, ingested_at AS issued_at, j,
                  CAST(json_extract(j, '$.daily.time') AS VARCHAR[]) AS t FROM {_OK}),
e AS (SELECT place_id, raw_id, issued_at, j, i, t[i] AS d FROM p, range(1, len(t) + 1) r(i)),
rows AS (
  SELECT place_id, try_strptime(d, '%Y-%m-%d')::DATE AS forecast_date,
         try_cast(json_extract(j, '$.daily.temperature_2m_max[' || (i - 1) || ']') AS DOUBLE) AS temp_max_c,
         try_cast(json_extract(j, '$.daily.temperature_2m_min[' || (i - 1) || ']') AS DOUBLE) AS temp_min_c,
         try_cast(json_extract(j, '$.daily.apparent_temperature_max[' || (i - 1) || ']') AS DOUBLE) AS apparent_max_c,
         try_cast(json_extract(j, '$.daily.apparent_temperature_min[' || (i - 1) || ']') AS DOUBLE) AS apparent_min_c,
         try_cast(json_extract(j, '$.daily.precipitation_sum[' || (i - 1) || ']') AS DOUBLE) AS precipitation_mm,
         try_cast(json_extract(j, '$.daily.precipitation_probability_max[' || (i - 1) || ']') AS INTEGER) AS precipitation_prob_pct,
         try_cast(json_extract(j, '$.daily.wind_speed_10m_max[' || (i - 1) || ']') AS DOUBLE) AS wind_max_kmh,
         try_cast(json_extract(j, '$.daily.weather_code[' || (i - 1) || ']') AS INTEGER) AS weather_code, issued_at, raw_id
  FROM e)
SELECT * FROM rows
WHERE forecast_date IS NOT NULL AND coalesce(temp_max_c BETWEEN -80 AND 60, true) AND coalesce(temp_min_c BETWEEN -80 AND 60, true)
  AND coalesce(apparent_max_c BETWEEN -80 AND 60, true) AND coalesce(apparent_min_c BETWEEN -80 AND 60, true)
  AND coalesce(precipitation_mm >= 0, true) AND coalesce(wind_max_kmh >= 0, true)
QUALIFY row_number() OVER (PARTITION BY place_id, forecast_date ORDER BY issued_at DESC, raw_id DESC) = 1
"""

WEATHER_FORECAST_SILVER_SQL = FORECAST_SQL

WEATHER_ALERTS_SQL = f"""
SELECT place_id, forecast_date, temp_max_c, temp_min_c, precipitation_mm, temp_max_c - temp_min_c AS temp_range_c,
       CASE WHEN temp_max_c > 30 THEN 'Alerta Calor' WHEN temp_min_c < 5 THEN 'Alerta Frío'
            WHEN precipitation_mm > 10 THEN 'Alerta Lluvia' ELSE 'Normal' END AS alert
FROM ({FORECAST_SQL})
"""

FORECAST_ERROR_SQL = f"""
WITH o AS (SELECT place_id, CAST(obs_time AS DATE) AS forecast_date, max(temperature_c) AS temp_max_observed,
                  sum(precipitation_mm) AS rain FROM ({CURRENT_SQL}) GROUP BY 1, 2),
j AS (SELECT f.*, o.temp_max_observed, o.rain FROM ({FORECAST_SQL}) f JOIN o USING (place_id, forecast_date))
SELECT place_id, forecast_date, issued_at, temp_max_c AS temp_max_forecast, temp_max_observed,
       CAST(round(abs(CAST(temp_max_c AS DECIMAL(28,6)) - CAST(temp_max_observed AS DECIMAL(28,6))), 2) AS DOUBLE) AS error_max_c,
       coalesce(precipitation_mm > 0, false) OR coalesce(precipitation_prob_pct >= 50, false) AS rain_forecast,
       coalesce(rain > 0, false) AS rain_observed,
       (coalesce(precipitation_mm > 0, false) OR coalesce(precipitation_prob_pct >= 50, false)) = coalesce(rain > 0, false) AS rain_hit
FROM j
"""

FORECAST_ACCURACY_SQL = f"""
SELECT place_id, count(*) AS n_days, avg(error_max_c) AS mae_c, avg(CAST(rain_hit AS INT)) AS rain_hit_rate,
       count(*) FILTER (WHERE error_max_c = 0) AS n_exact
FROM ({FORECAST_ERROR_SQL}) GROUP BY ROLLUP (place_id)
"""

WEATHER_CODE_ENRICH_SQL = f"""
WITH codes(code, category, is_alert) AS (VALUES {", ".join(f"({c}, '{k}', {str(a).lower()})" for c, k, a in WEATHER_CODES)})
SELECT place_id, obs_time, weather_code, coalesce(category, CAST(weather_code AS VARCHAR)) AS category, is_alert
FROM ({CURRENT_SQL}) c LEFT JOIN codes ON c.weather_code = codes.code
"""
