"""Crypto market pipeline: typed bronze → daily silver with quarantine → star and ABT → reports.

Data crosses the network only at the (id, snapshot_ts) dedupe and the per-asset aggregate.
Every report reads ``market_abt`` (one row per asset), so none of them sums over snapshots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierforge.functions.dates import date_key, ntz_lit, parse_iso_ts_strict
from tierforge.functions.ladders import ladder_lt
from tierforge.functions.mathx import safe_ratio
from tierforge.functions.text import blank_as_null, title_case
from tierforge.operators.contracts import sorted_violations
from tierforge.operators.relational import latest_per_key, ranked_list, snapshot_as_of
from tierforge.sources import sinks
from tierforge.sources.tables import read_table

REQUIRED = ("id", "symbol", "name", "current_price", "last_updated")
TIME_TEXT = ("last_updated", "ath_date", "atl_date")
CONTRACT_VERSION = "1.0"

BRONZE_COLUMNS = [
    "id", "symbol", "name", "current_price", "market_cap", "market_cap_rank", "total_volume", "high_24h", "low_24h",
    "price_change_percentage_24h", "total_supply", "last_updated", "ath_date", "ingested_at", "snapshot_ts", "ds",
]
SILVER_COLUMNS = [
    "id", "snapshot_ts", "ingested_at", "symbol", "name", "current_price", "market_cap", "market_cap_rank",
    "last_updated", "ds", "is_valid", "violations",
]


class MissingColumns(ValueError):
    """A batch lacks a required column; nothing is written."""


def require_columns(df: DataFrame, required=REQUIRED) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumns(f"batch lacks required columns: {', '.join(missing)}")


def type_market_batch(raw: DataFrame) -> DataFrame:
    """Typed bronze rows: NaN and ±infinity → NULL, ISO times parsed as UTC, ``ds`` added.

    Raises ``MissingColumns`` before anything is computed when a required column is absent.
    """
    require_columns(raw)
    cols = []
    for f in raw.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c).cast("double")
        elif f.name in TIME_TEXT:
            c = parse_iso_ts_strict(c)
        cols.append(c.alias(f.name))
    return raw.select(*cols).withColumn("ds", F.to_date("snapshot_ts"))


def market_bronze(spark: SparkSession, root: str) -> DataFrame:
    return type_market_batch(read_table(spark, root, "market_snapshots"))


def market_bronze_load(spark: SparkSession, root: str) -> DataFrame:
    return market_bronze(spark, root).select(*BRONZE_COLUMNS)


def load_market_bronze(batch: DataFrame, bronze_path: str) -> None:
    """Append one typed batch to bronze, partitioned by ``ds``."""
    sinks.append(type_market_batch(batch), bronze_path, ["ds"])


def normalise_market(bronze: DataFrame) -> DataFrame:
    """Latest ingest per (id, snapshot_ts); symbol upper-trimmed, name title-cased, blank → NULL."""
    latest = latest_per_key(bronze, ["id", "snapshot_ts"], [F.col("ingested_at")])
    out = []
    for f in latest.schema.fields:
        c = F.col(f.name)
        if f.name == "symbol":
            c = F.upper(blank_as_null(c))
        elif f.name == "name":
            c = title_case(blank_as_null(c))
        elif f.name != "id" and isinstance(f.dataType, T.StringType):
            c = blank_as_null(c)
        out.append(c.alias(f.name))
    return latest.select(*out)


def validate_market(rows: DataFrame) -> DataFrame:
    checks: list[tuple[str, Column]] = [(f"{c}_required", F.col(c).isNull()) for c in REQUIRED]
    checks.append(("current_price_positive", F.col("current_price").isNotNull() & (F.col("current_price") <= 0)))
    v = sorted_violations(checks)
    return rows.withColumn("violations", v).withColumn("is_valid", F.size("violations") == 0)


def market_silver_frame(bronze: DataFrame) -> DataFrame:
    """Normalised, validated rows with every source column, for all days at once.

    Each (id, snapshot_ts) key lies in exactly one ``ds``, so one pass over all days equals
    the union of the per-day runs.
    """
    return validate_market(normalise_market(bronze))


def market_silver_daily(spark: SparkSession, root: str) -> DataFrame:
    return market_silver_frame(market_bronze(spark, root)).select(*SILVER_COLUMNS)


def valid_market(spark: SparkSession, root: str) -> DataFrame:
    return market_silver_frame(market_bronze(spark, root)).where("is_valid")


def run_market_silver_day(spark: SparkSession, bronze_path: str, silver_path: str, quarantine_path: str, ds,
                          source_table: str = "bronze.market_snapshots", processed_at=None) -> dict:
    """Incremental silver for one logical day: reads only that ``ds`` partition of bronze and
    replaces the day in silver and in quarantine. Rerunning gives the same rows; an empty
    day clears both partitions; other days are never touched."""
    ds = dt.date.fromisoformat(str(ds))
    day = spark.read.parquet(bronze_path).where(F.col("ds") == F.lit(ds))
    rows = market_silver_frame(day).persist()
    at = ntz_lit(processed_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    audit = {"_processed_at": at, "_source_table": F.lit(source_table), "_contract_version": F.lit(CONTRACT_VERSION)}
    valid = rows.where("is_valid").drop("is_valid", "violations").withColumns(audit)
    reason = F.substring(F.array_join("violations", "; "), 1, 300)
    rejected = rows.where(~F.col("is_valid")).withColumn("reason", reason).drop("is_valid", "violations").withColumns(audit)
    sinks.replace_partition(valid, silver_path, "ds", ds.isoformat())
    sinks.replace_partition(rejected, quarantine_path, "ds", ds.isoformat())
    counts = rows.groupBy("is_valid").count().collect()
    rows.unpersist()
    return {str(r["is_valid"]): r["count"] for r in counts}


def market_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per-day completeness score over all source columns, duplicate keys and a decision."""
    bronze = market_bronze(spark, root)
    source_cols = [c for c in bronze.columns if c != "ds"]
    dupes = bronze.groupBy("ds").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("id", "snapshot_ts").alias("_keys"),
    )
    norm = normalise_market(bronze)
    filled = norm.groupBy("ds").agg(
        F.count(F.lit(1)).alias("_n"), *[F.count(F.col(c)).alias(f"_f_{c}") for c in source_cols]
    )
    score = sum(F.col(f"_f_{c}") / F.col("_n") * 100 for c in source_cols) / len(source_cols)
    out = dupes.join(filled.select("ds", score.alias("score")), "ds", "left")
    decision = F.when(F.col("score") >= 95, "process").when(F.col("score") >= 85, "warn").otherwise("halt")
    return out.select("ds", "n_rows", (F.col("n_rows") - F.col("_keys")).alias("duplicate_keys"), "score",
                      decision.alias("decision"))


FACT_COLUMNS = [
    "id", "snapshot_ts", "date_key", "current_price", "market_cap", "total_volume", "market_cap_rank",
    "price_change_percentage_24h", "spread_24h", "spread_pct", "supply_ratio", "fdv_ratio", "ath_distance_pct",
    "atl_distance_pct",
]


def fact_frame(valid: DataFrame) -> DataFrame:
    spread = F.col("high_24h") - F.col("low_24h")
    return valid.select(
        "id", "snapshot_ts", "ingested_at", date_key("snapshot_ts").alias("date_key"), "current_price", "market_cap",
        "total_volume", "market_cap_rank", "price_change_percentage_24h",
        spread.alias("spread_24h"),
        (safe_ratio(spread, "current_price") * 100).alias("spread_pct"),
        safe_ratio("circulating_supply", "total_supply").alias("supply_ratio"),
        safe_ratio("market_cap", "fully_diluted_valuation").alias("fdv_ratio"),
        F.col("ath_change_percentage").alias("ath_distance_pct"),
        F.col("atl_change_percentage").alias("atl_distance_pct"),
    )


def market_fact(spark: SparkSession, root: str) -> DataFrame:
    return fact_frame(valid_market(spark, root)).select(*FACT_COLUMNS)


def asset_dim_frame(valid: DataFrame) -> DataFrame:
    return valid.groupBy("id").agg(
        F.max(F.struct("snapshot_ts", "ingested_at", "symbol", "name")).alias("_l"),
        F.min("snapshot_ts").alias("first_seen"),
        F.max("snapshot_ts").alias("last_seen"),
        F.count(F.lit(1)).alias("n_snapshots"),
    ).select("id", F.col("_l.symbol").alias("symbol"), F.col("_l.name").alias("name"), "first_seen", "last_seen",
             "n_snapshots")


def asset_dim(spark: SparkSession, root: str) -> DataFrame:
    return asset_dim_frame(valid_market(spark, root))


def merge_asset_dim(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Refresh: attributes and counts overwritten, first_seen only moves back, last_seen only forward."""
    return sinks.upsert_span(stored, fresh, ["id"])


GLOBAL_SCHEMA_PATHS = {
    "total_market_cap_usd": ("$.data.total_market_cap.usd", "double"),
    "total_volume_usd": ("$.data.total_volume.usd", "double"),
    "lead_dominance": ("$.data.market_cap_percentage.kov", "double"),
    "second_dominance": ("$.data.market_cap_percentage.lum", "double"),
    "market_cap_change_pct_24h": ("$.data.market_cap_change_percentage_24h_usd", "double"),
    "active_cryptocurrencies": ("$.data.active_cryptocurrencies", "bigint"),
    "markets": ("$.data.markets", "bigint"),
}


def parse_global(payloads: DataFrame) -> DataFrame:
    """Global payloads that are JSON objects with an object member ``data``, fields extracted."""
    g = payloads.withColumn("_v", F.try_parse_json("payload"))
    data = F.try_variant_get("_v", "$.data", "variant")
    is_obj = F.coalesce(F.schema_of_variant(data).startswith("OBJECT"), F.lit(False))
    g = g.where(F.schema_of_variant("_v").startswith("OBJECT") & is_obj)
    return g.select("payload_id", "ingested_at", "snapshot_ts",
                    *[F.try_variant_get("_v", p, t).alias(n) for n, (p, t) in GLOBAL_SCHEMA_PATHS.items()])


def parsed_global(spark: SparkSession, root: str) -> DataFrame:
    return parse_global(read_table(spark, root, "global_payloads"))


def global_fact_frame(parsed: DataFrame) -> DataFrame:
    g = parsed.withColumn("date_key", date_key("snapshot_ts"))
    last = latest_per_key(g, ["date_key"], [F.col("ingested_at"), F.col("payload_id")])
    return last.select("date_key", "snapshot_ts", *GLOBAL_SCHEMA_PATHS.keys())


def global_market_fact(spark: SparkSession, root: str) -> DataFrame:
    return global_fact_frame(parsed_global(spark, root))


ABT_COLUMNS = [
    "id", "current_price", "market_cap", "total_volume", "price_change_percentage_24h", "market_cap_rank", "spread_pct",
    "supply_ratio", "ath_distance_pct", "avg_price", "price_std", "avg_spread_pct", "n_snapshots",
    "price_to_volume_ratio", "market_dominance", "real_market_share", "volatility_category", "market_cap_tier",
    "price_tier",
]


def abt_frame(fact: DataFrame, glob: DataFrame) -> DataFrame:
    """One row per asset: its latest fact row plus history statistics and market shares.

    The latest row and the statistics come from one ``groupBy``; the two totals (sum of latest
    caps, latest global cap) are scalar subqueries, so nothing is cross-joined.
    """
    keep = [c for c in fact.columns if c not in ("id",)]
    per = fact.groupBy("id").agg(
        F.max(F.struct(F.col("snapshot_ts").alias("_t"), F.col("ingested_at").alias("_i"),
                       F.struct(*[F.col(c) for c in keep]).alias("_r"))).alias("_l"),
        F.avg("current_price").alias("avg_price"),
        F.coalesce(F.stddev_samp("current_price"), F.lit(0.0)).alias("price_std"),
        F.avg("spread_pct").alias("avg_spread_pct"),
        F.count(F.lit(1)).alias("n_snapshots"),
    )
    # One row per asset, read by the main plan and by the total's subquery: computed once.
    per = per.select("id", *[F.col(f"_l._r.{c}").alias(c) for c in keep], "avg_price", "price_std", "avg_spread_pct",
                     "n_snapshots").persist()
    cap_total = per.select(F.sum("market_cap")).scalar()
    global_cap = glob.orderBy(F.col("snapshot_ts").desc(), F.col("ingested_at").desc()).limit(1).select(
        "total_market_cap_usd").scalar()
    price = F.col("current_price")
    return per.select(
        *[c for c in per.columns],
        safe_ratio("current_price", "total_volume").alias("price_to_volume_ratio"),
        F.round(safe_ratio(F.col("market_cap"), cap_total) * 100, 4).alias("market_dominance"),
        F.round(safe_ratio(F.col("market_cap"), global_cap) * 100, 6).alias("real_market_share"),
        ladder_lt(F.abs("price_change_percentage_24h"), [2, 5], ["baja", "media", "alta"]).alias("volatility_category"),
        F.when(F.col("market_cap_rank") <= 10, "top_10").when(F.col("market_cap_rank") <= 25, "top_25").otherwise("rest")
        .alias("market_cap_tier"),
        ladder_lt(price, [1, 100, 10000], ["micro", "small", "medium", "large"]).alias("price_tier"),
    )


def market_abt_frame(spark: SparkSession, root: str) -> DataFrame:
    return abt_frame(fact_frame(valid_market(spark, root)), parsed_global(spark, root))


def market_abt(spark: SparkSession, root: str) -> DataFrame:
    return market_abt_frame(spark, root).select(*ABT_COLUMNS)


def market_overview(spark: SparkSession, root: str) -> DataFrame:
    abt = market_abt(spark, root)
    ch = F.col("price_change_percentage_24h")
    return abt.agg(
        F.count(F.lit(1)).alias("n_assets"), F.sum("market_cap").alias("total_market_cap"),
        F.sum("total_volume").alias("total_volume"), F.avg(ch).alias("mean_change_24h"),
        F.count_if(ch > 0).alias("n_up"), F.count_if(ch < 0).alias("n_down"),
    )


def market_top_movers(spark: SparkSession, root: str) -> DataFrame:
    abt = market_abt(spark, root).persist()
    ch = "price_change_percentage_24h"
    return (ranked_list(abt, "winners", ch, 5, True, "id")
            .unionByName(ranked_list(abt, "losers", ch, 5, False, "id"))
            .unionByName(ranked_list(abt, "top_cap", "market_cap", 10, True, "id")))


VOLATILITY = ["baja", "media", "alta"]
CAP_TIERS = ["top_10", "top_25", "rest"]


def market_risk_counts(spark: SparkSession, root: str) -> DataFrame:
    abt = market_abt(spark, root)
    levels = spark.createDataFrame([(v, t) for v in VOLATILITY for t in CAP_TIERS], "volatility_category string, market_cap_tier string")
    counts = abt.groupBy("volatility_category", "market_cap_tier").agg(F.count(F.lit(1)).alias("n_assets"))
    return levels.join(counts, ["volatility_category", "market_cap_tier"], "left").select(
        "volatility_category", "market_cap_tier", F.coalesce("n_assets", F.lit(0)).cast("bigint").alias("n_assets"))


def market_risk_lists(spark: SparkSession, root: str) -> DataFrame:
    abt = market_abt(spark, root).persist()
    return (ranked_list(abt, "widest_spread", "spread_pct", 15, True, "id")
            .unionByName(ranked_list(abt, "below_ath", "ath_distance_pct", 20, False, "id")))


def market_dominance_split(spark: SparkSession, root: str, lead: str = "KOV", second: str = "LUM") -> DataFrame:
    abt = market_abt(spark, root).join(asset_dim(spark, root).select("id", "symbol"), "id", "left")
    total = abt.select(F.sum("market_cap")).scalar()
    grp = F.when(F.col("symbol") == lead, "lead").when(F.col("symbol") == second, "second").otherwise("rest")
    groups = abt.groupBy(grp.alias("label")).agg(F.count(F.lit(1)).alias("n_assets"), F.sum("market_cap").alias("market_cap"))
    levels = spark.createDataFrame([("lead",), ("second",), ("rest",)], "label string")
    groups = levels.join(groups, "label", "left").select(
        F.lit("group").alias("group"), "label", F.coalesce("n_assets", F.lit(0)).cast("bigint").alias("n_assets"),
        F.coalesce("market_cap", F.lit(0.0)).alias("market_cap"))
    tiers = abt.groupBy(F.col("price_tier").alias("label")).agg(
        F.count(F.lit(1)).alias("n_assets"), F.coalesce(F.sum("market_cap"), F.lit(0.0)).alias("market_cap")
    ).select(F.lit("price_tier").alias("group"), "label", "n_assets", "market_cap")
    both = groups.unionByName(tiers)
    return both.withColumn("share_pct", F.when(total != 0, F.try_divide(F.col("market_cap"), total) * 100))


def market_top10_with_rest(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    abt = market_abt(spark, root).where(F.col("market_cap").isNotNull()).persist()
    total = abt.select(F.sum("market_cap")).scalar()
    top = ranked_list(abt, "top", "market_cap", k, True, "id").select(
        "position", F.col("id").alias("label"), F.col("value").alias("market_cap"))
    rest = abt.join(top.select(F.col("label").alias("id")), "id", "left_anti").agg(
        F.count(F.lit(1)).alias("n"), F.sum("market_cap").alias("market_cap"))
    rest = rest.where(F.col("n") > 0).select(
        F.lit(k + 1).cast("int").alias("position"),
        F.concat(F.lit("Otros ("), F.col("n").cast("string"), F.lit(")")).alias("label"), "market_cap")
    out = top.unionByName(rest)
    return out.withColumn("share_pct", F.when(total != 0, F.try_divide(F.col("market_cap"), total) * 100))


def market_as_of(spark: SparkSession, root: str, at="2026-09-15 12:00:00") -> DataFrame:
    v = valid_market(spark, root)
    return snapshot_as_of(v, "snapshot_ts", dt.datetime.fromisoformat(str(at))).select(
        "id", "snapshot_ts", "symbol", "current_price", "market_cap", "market_cap_rank")


def market_lag_panel(spark: SparkSession, root: str) -> DataFrame:
    """Daily panel per asset; the window is partitioned by asset over at most one row per day."""
    from pyspark.sql import Window

    v = valid_market(spark, root).withColumn("date", F.to_date("snapshot_ts"))
    daily = latest_per_key(v.select("id", "date", "snapshot_ts", "ingested_at", "current_price", "total_volume",
                                    "market_cap_rank"), ["id", "date"], [F.col("snapshot_ts"), F.col("ingested_at")])
    w = Window.partitionBy("id").orderBy("date")
    p = F.col("current_price")
    nxt = F.lead("current_price").over(w)
    return daily.select(
        "id", "date", "current_price",
        (safe_ratio(p, F.lag("current_price").over(w)) - 1).alias("ret_1d"),
        (safe_ratio(p, F.lag("current_price", 3).over(w)) - 1).alias("ret_3d"),
        (safe_ratio(F.col("total_volume"), F.lag("total_volume").over(w)) - 1).alias("vol_chg"),
        F.col("market_cap_rank").alias("mcap_rank"),
        F.when(nxt.isNull(), F.lit(None).cast("int")).when(nxt > p, 1).otherwise(0).cast("int").alias("target_next"),
    )


# Cross-check SQL (DuckDB) for the market jobs, used by the tests to cross-check them.
_WS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"
_DOUBLES = ["current_price", "market_cap", "fully_diluted_valuation", "total_volume", "high_24h", "low_24h",
            "price_change_24h", "price_change_percentage_24h", "market_cap_change_24h", "market_cap_change_percentage_24h",
            "circulating_supply", "total_supply", "max_supply", "ath", "ath_change_percentage", "atl",
            "atl_change_percentage"]


def _iso_sql(c: str) -> str:
    return (rf"CASE WHEN regexp_matches({c}, '^\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?Z?$') "
            rf"THEN CAST(try_strptime(regexp_replace({c}, 'Z$', ''), ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS TIMESTAMP) END")


MARKET_BRONZE_SQL = ("SELECT id, symbol, name, "
                     + ", ".join(f"CASE WHEN isnan({c}) OR isinf({c}) THEN NULL ELSE {c} END AS {c}" for c in _DOUBLES)
                     + ", market_cap_rank, " + ", ".join(f"{_iso_sql(c)} AS {c}" for c in TIME_TEXT)
                     + ", ingested_at, snapshot_ts, CAST(snapshot_ts AS DATE) AS ds FROM market_snapshots")

MARKET_BRONZE_LOAD_SQL = f"SELECT {', '.join(BRONZE_COLUMNS)} FROM ({MARKET_BRONZE_SQL})"

_TITLE = (r"CASE WHEN name IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(name) + 1), "
          r"lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substring(name, i - 1, 1), '^[\p{L}\p{N}]$') "
          r"THEN upper(substring(name, i, 1)) ELSE lower(substring(name, i, 1)) END), '') END")

MARKET_SILVER_SQL = f"""
WITH b AS ({MARKET_BRONZE_SQL}),
l AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY id, snapshot_ts ORDER BY ingested_at DESC) = 1),
nm AS (SELECT l.* REPLACE (
        upper(nullif(regexp_replace(symbol, '^{_WS}+|{_WS}+$', '', 'g'), '')) AS symbol,
        nullif(regexp_replace(name, '^{_WS}+|{_WS}+$', '', 'g'), '') AS name) FROM l),
t AS (SELECT nm.* REPLACE ({_TITLE} AS name) FROM nm),
v AS (SELECT *, list_sort(list_filter([
        CASE WHEN id IS NULL THEN 'id_required' END, CASE WHEN symbol IS NULL THEN 'symbol_required' END,
        CASE WHEN name IS NULL THEN 'name_required' END, CASE WHEN current_price IS NULL THEN 'current_price_required' END,
        CASE WHEN last_updated IS NULL THEN 'last_updated_required' END,
        CASE WHEN current_price <= 0 THEN 'current_price_positive' END], lambda x: x IS NOT NULL)) AS violations FROM t)
SELECT *, len(violations) = 0 AS is_valid FROM v
"""

MARKET_SILVER_DAILY_SQL = f"SELECT {', '.join(SILVER_COLUMNS)} FROM ({MARKET_SILVER_SQL})"

_FACT_SQL = f"""
SELECT id, snapshot_ts, ingested_at, CAST(strftime(snapshot_ts, '%Y%m%d') AS INT) AS date_key, current_price, market_cap,
       total_volume, market_cap_rank, price_change_percentage_24h, high_24h - low_24h AS spread_24h,
       CASE WHEN current_price <> 0 THEN (high_24h - low_24h) / current_price * 100 END AS spread_pct,
       CASE WHEN total_supply <> 0 THEN circulating_supply / total_supply END AS supply_ratio,
       CASE WHEN fully_diluted_valuation <> 0 THEN market_cap / fully_diluted_valuation END AS fdv_ratio,
       ath_change_percentage AS ath_distance_pct, atl_change_percentage AS atl_distance_pct
FROM ({MARKET_SILVER_SQL}) WHERE is_valid
"""

MARKET_FACT_SQL = f"SELECT {', '.join(FACT_COLUMNS)} FROM ({_FACT_SQL})"

ASSET_DIM_SQL = f"""
SELECT id, arg_max(symbol, (snapshot_ts, ingested_at)) AS symbol, arg_max(name, (snapshot_ts, ingested_at)) AS name,
       min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen, count(*) AS n_snapshots
FROM ({MARKET_SILVER_SQL}) WHERE is_valid GROUP BY id
"""

_GLOBAL_SQL = """
SELECT payload_id, ingested_at, snapshot_ts,
       CAST(json_extract(j, '$.data.total_market_cap.usd') AS DOUBLE) AS total_market_cap_usd,
       CAST(json_extract(j, '$.data.total_volume.usd') AS DOUBLE) AS total_volume_usd,
       CAST(json_extract(j, '$.data.market_cap_percentage.kov') AS DOUBLE) AS lead_dominance,
       CAST(json_extract(j, '$.data.market_cap_percentage.lum') AS DOUBLE) AS second_dominance,
       CAST(json_extract(j, '$.data.market_cap_change_percentage_24h_usd') AS DOUBLE) AS market_cap_change_pct_24h,
       CAST(json_extract(j, '$.data.active_cryptocurrencies') AS BIGINT) AS active_cryptocurrencies,
       CAST(json_extract(j, '$.data.markets') AS BIGINT) AS markets
FROM (SELECT *, try_cast(payload AS JSON) AS j FROM global_payloads)
WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'OBJECT'
"""

GLOBAL_MARKET_FACT_SQL = f"""
SELECT CAST(strftime(snapshot_ts, '%Y%m%d') AS INT) AS date_key, snapshot_ts, total_market_cap_usd, total_volume_usd,
       lead_dominance, second_dominance, market_cap_change_pct_24h, active_cryptocurrencies, markets
FROM ({_GLOBAL_SQL})
QUALIFY row_number() OVER (PARTITION BY CAST(snapshot_ts AS DATE) ORDER BY ingested_at DESC, payload_id DESC) = 1
"""

MARKET_ABT_SQL = f"""
WITH f AS ({_FACT_SQL}),
g AS (SELECT total_market_cap_usd FROM ({_GLOBAL_SQL}) ORDER BY snapshot_ts DESC, ingested_at DESC LIMIT 1),
s AS (SELECT id, avg(current_price) AS avg_price, coalesce(stddev_samp(current_price), 0) AS price_std,
             avg(spread_pct) AS avg_spread_pct, count(*) AS n_snapshots FROM f GROUP BY id),
l AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_ts DESC, ingested_at DESC) = 1),
j AS (SELECT l.*, avg_price, price_std, avg_spread_pct, n_snapshots, sum(market_cap) OVER () AS cap_total
      FROM l JOIN s USING (id))
SELECT id, current_price, market_cap, total_volume, price_change_percentage_24h, market_cap_rank, spread_pct, supply_ratio,
       ath_distance_pct, avg_price, price_std, avg_spread_pct, n_snapshots,
       CASE WHEN total_volume <> 0 THEN current_price / total_volume END AS price_to_volume_ratio,
       CASE WHEN cap_total <> 0 THEN round(market_cap / cap_total * 100, 4) END AS market_dominance,
       CASE WHEN (SELECT total_market_cap_usd FROM g) <> 0
            THEN round(market_cap / (SELECT total_market_cap_usd FROM g) * 100, 6) END AS real_market_share,
       CASE WHEN abs(price_change_percentage_24h) < 2 THEN 'baja' WHEN abs(price_change_percentage_24h) < 5 THEN 'media'
            ELSE 'alta' END AS volatility_category,
       CASE WHEN market_cap_rank <= 10 THEN 'top_10' WHEN market_cap_rank <= 25 THEN 'top_25' ELSE 'rest' END AS market_cap_tier,
       CASE WHEN current_price < 1 THEN 'micro' WHEN current_price < 100 THEN 'small' WHEN current_price < 10000 THEN 'medium'
            ELSE 'large' END AS price_tier
FROM j
"""

MARKET_OVERVIEW_SQL = f"""
SELECT count(*) AS n_assets, sum(market_cap) AS total_market_cap, sum(total_volume) AS total_volume,
       avg(price_change_percentage_24h) AS mean_change_24h, count(*) FILTER (WHERE price_change_percentage_24h > 0) AS n_up,
       count(*) FILTER (WHERE price_change_percentage_24h < 0) AS n_down
FROM ({MARKET_ABT_SQL})
"""


def _list_sql(name: str, measure: str, k: int, desc: bool) -> str:
    d = "DESC" if desc else "ASC"
    return (f"SELECT * FROM (SELECT '{name}' AS list, CAST(row_number() OVER (ORDER BY {measure} {d}, id) AS INT) AS position, "
            f"id, {measure} AS value FROM abt WHERE {measure} IS NOT NULL) WHERE position <= {k}")


MARKET_TOP_MOVERS_SQL = (f"WITH abt AS ({MARKET_ABT_SQL}) " + " UNION ALL ".join([
    _list_sql("winners", "price_change_percentage_24h", 5, True), _list_sql("losers", "price_change_percentage_24h", 5, False),
    _list_sql("top_cap", "market_cap", 10, True)]))

MARKET_RISK_LISTS_SQL = (f"WITH abt AS ({MARKET_ABT_SQL}) " + " UNION ALL ".join([
    _list_sql("widest_spread", "spread_pct", 15, True), _list_sql("below_ath", "ath_distance_pct", 20, False)]))

MARKET_RISK_COUNTS_SQL = f"""
WITH abt AS ({MARKET_ABT_SQL}),
lv AS (SELECT * FROM (VALUES ('baja'), ('media'), ('alta')) v(volatility_category),
                     (VALUES ('top_10'), ('top_25'), ('rest')) t(market_cap_tier))
SELECT lv.volatility_category, lv.market_cap_tier, count(abt.id) AS n_assets
FROM lv LEFT JOIN abt USING (volatility_category, market_cap_tier) GROUP BY 1, 2
"""

MARKET_DOMINANCE_SPLIT_SQL = f"""
WITH abt AS (SELECT a.*, d.symbol FROM ({MARKET_ABT_SQL}) a LEFT JOIN ({ASSET_DIM_SQL}) d USING (id)),
tot AS (SELECT sum(market_cap) AS t FROM abt),
g AS (SELECT CASE WHEN symbol = 'KOV' THEN 'lead' WHEN symbol = 'LUM' THEN 'second' ELSE 'rest' END AS label,
             count(*) AS n, sum(market_cap) AS cap FROM abt GROUP BY 1),
lv AS (SELECT * FROM (VALUES ('lead'), ('second'), ('rest')) v(label)),
rows AS (SELECT 'group' AS "group", lv.label, coalesce(n, 0) AS n_assets, coalesce(cap, 0.0) AS market_cap
         FROM lv LEFT JOIN g USING (label)
         UNION ALL
         SELECT 'price_tier', price_tier, count(*), coalesce(sum(market_cap), 0.0) FROM abt GROUP BY price_tier)
SELECT "group", label, n_assets, market_cap, market_cap / (SELECT t FROM tot) * 100 AS share_pct FROM rows
"""

MARKET_TOP10_WITH_REST_SQL = f"""
WITH abt AS (SELECT * FROM ({MARKET_ABT_SQL}) WHERE market_cap IS NOT NULL),
r AS (SELECT id, market_cap, row_number() OVER (ORDER BY market_cap DESC, id) AS position FROM abt),
rows AS (SELECT CAST(position AS INT) AS position, id AS label, market_cap FROM r WHERE position <= 10
         UNION ALL
         SELECT 11, 'Otros (' || count(*) || ')', sum(market_cap) FROM r WHERE position > 10 HAVING count(*) > 0)
SELECT position, label, market_cap, market_cap / (SELECT sum(market_cap) FROM abt) * 100 AS share_pct FROM rows
"""

MARKET_AS_OF_SQL = f"""
WITH v AS (SELECT * FROM ({MARKET_SILVER_SQL}) WHERE is_valid),
s AS (SELECT coalesce((SELECT max(snapshot_ts) FROM v WHERE snapshot_ts <= TIMESTAMP '2026-09-15 12:00:00'),
                      (SELECT max(snapshot_ts) FROM v)) AS s)
SELECT id, snapshot_ts, symbol, current_price, market_cap, market_cap_rank FROM v WHERE snapshot_ts = (SELECT s FROM s)
"""

MARKET_LAG_PANEL_SQL = f"""
WITH v AS (SELECT *, CAST(snapshot_ts AS DATE) AS date FROM ({MARKET_SILVER_SQL}) WHERE is_valid),
d AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY snapshot_ts DESC, ingested_at DESC) = 1),
w AS (SELECT id, date, current_price, total_volume, market_cap_rank,
             lag(current_price) OVER (PARTITION BY id ORDER BY date) AS p1,
             lag(current_price, 3) OVER (PARTITION BY id ORDER BY date) AS p3,
             lag(total_volume) OVER (PARTITION BY id ORDER BY date) AS v1,
             lead(current_price) OVER (PARTITION BY id ORDER BY date) AS nx FROM d)
SELECT id, date, current_price, CASE WHEN p1 <> 0 THEN current_price / p1 - 1 END AS ret_1d,
       CASE WHEN p3 <> 0 THEN current_price / p3 - 1 END AS ret_3d, CASE WHEN v1 <> 0 THEN total_volume / v1 - 1 END AS vol_chg,
       market_cap_rank AS mcap_rank, CAST(CASE WHEN nx IS NULL THEN NULL WHEN nx > current_price THEN 1 ELSE 0 END AS INT) AS target_next
FROM w
"""
