"""Market jobs against their cross-check SQL at sf0.01, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_matches
from tierforge.plans import markets as m

CASES = [
    ("market_bronze_load", m.market_bronze_load, m.MARKET_BRONZE_LOAD_SQL, ["id", "ingested_at"]),
    ("market_silver_daily", m.market_silver_daily, m.MARKET_SILVER_DAILY_SQL, ["id", "snapshot_ts"]),
    ("market_fact", m.market_fact, m.MARKET_FACT_SQL, ["id", "snapshot_ts"]),
    ("asset_dim", m.asset_dim, m.ASSET_DIM_SQL, ["id"]),
    ("global_market_fact", m.global_market_fact, m.GLOBAL_MARKET_FACT_SQL, ["date_key"]),
    ("market_abt", m.market_abt, m.MARKET_ABT_SQL, ["id"]),
    ("market_overview", m.market_overview, m.MARKET_OVERVIEW_SQL, None),
    ("market_top_movers", m.market_top_movers, m.MARKET_TOP_MOVERS_SQL, ["list", "position"]),
    ("market_risk_counts", m.market_risk_counts, m.MARKET_RISK_COUNTS_SQL, ["volatility_category", "market_cap_tier"]),
    ("market_risk_lists", m.market_risk_lists, m.MARKET_RISK_LISTS_SQL, ["list", "position"]),
    ("market_dominance_split", m.market_dominance_split, m.MARKET_DOMINANCE_SPLIT_SQL, ["group", "label"]),
    ("market_top10_with_rest", m.market_top10_with_rest, m.MARKET_TOP10_WITH_REST_SQL, ["position"]),
    ("market_as_of", m.market_as_of, m.MARKET_AS_OF_SQL, ["id"]),
    ("market_lag_panel", m.market_lag_panel, m.MARKET_LAG_PANEL_SQL, ["id", "date"]),
]


@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_check_sql(spark, sf001, name, fn, sql, key):
    assert_matches(fn(spark, sf001), sql, sf001, key, rel=1e-9, abs_tol=1e-9)


def test_missing_required_column_fails_batch(spark):
    df = spark.createDataFrame([("a", "A", 1.0)], "id string, symbol string, current_price double")
    with pytest.raises(m.MissingColumns):
        m.type_market_batch(df)


def test_name_title_case_and_nan(spark):
    rows = [("usd-coin", "  usd ", "usd-coin\t", float("nan"), "2026-09-01T00:00:00Z", dt.datetime(2026, 9, 1),
             dt.datetime(2026, 9, 1))]
    df = spark.createDataFrame(rows, "id string, symbol string, name string, current_price double, last_updated string, "
                                     "ingested_at timestamp_ntz, snapshot_ts timestamp_ntz")
    r = m.validate_market(m.normalise_market(m.type_market_batch(df))).first()
    assert r.name == "Usd-Coin" and r.symbol == "USD" and r.current_price is None
    assert r.violations == ["current_price_required"]


def test_day_partition_replace_is_idempotent_and_clears(spark, sf001, tmp_path):
    bronze = str(tmp_path / "bronze")
    m.load_market_bronze(m.read_table(spark, sf001, "market_snapshots"), bronze)
    silver, quarantine = str(tmp_path / "silver"), str(tmp_path / "quarantine")
    day = "2026-09-03"
    first = m.run_market_silver_day(spark, bronze, silver, quarantine, day, processed_at=dt.datetime(2026, 9, 4))
    again = m.run_market_silver_day(spark, bronze, silver, quarantine, day, processed_at=dt.datetime(2026, 9, 4))
    assert first == again
    n = spark.read.parquet(silver).count()
    assert n == first.get("True", 0)
    m.run_market_silver_day(spark, bronze, silver, quarantine, "2030-01-01")
    assert spark.read.parquet(silver).where("ds = '2026-09-03'").count() == n
