"""Daily market runs against one build over everything, and price alerts against plain Python."""

from __future__ import annotations

import datetime as dt
import statistics

from pyspark.sql import functions as F

from tierforge.plans import market_runs as r
from tierforge.plans import markets as m

DAY = dt.date(2026, 9, 10)


def _late_polls(spark, root):
    """A few days of polls, of which some arrive three days late; made up from the given ones."""
    polls = m.read_table(spark, root, "market_snapshots").where("snapshot_ts >= '2026-09-08' and snapshot_ts < '2026-09-11' and ingested_at < '2026-09-11'")
    late = F.crc32(F.concat("id", F.col("snapshot_ts").cast("string"))) % 5 == 0
    return polls.withColumn("ingested_at", F.when(late, F.col("ingested_at") + F.make_dt_interval(F.lit(3))).otherwise(F.col("ingested_at"))).cache()


def _rows(df):
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


def test_no_deliveries_give_empty_tables(spark, sf001, tmp_path):
    none = m.read_table(spark, sf001, "market_snapshots").limit(0)
    r.run_market_days(none, m.read_table(spark, sf001, "global_payloads").limit(0), [], str(tmp_path / "runs"))
    report = r.tables_report(spark, str(tmp_path / "runs")).collect()
    assert len(report) == 9 and all(x.n_rows == 0 for x in report)
    assert {x.table_name: x.n_orphans for x in report}["fact_market"] == 0


def test_orphans_are_counted_per_fact_row(spark):
    fact = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), ("a", 2)], "id string, date_key int")
    assets, dates = spark.createDataFrame([("a",)], "id string"), spark.createDataFrame([(1,)], "date_key int")
    assert r.fact_orphans(fact, assets, dates).first()[0] == 2


def test_price_alerts_equal_a_plain_scan(spark):
    start, week = dt.datetime(2026, 8, 30, 5), dt.timedelta(days=7)
    # Made-up prices: one asset with gaps and a jump, one that never moves, one seen exactly a week apart.
    prices = [("a", start + dt.timedelta(hours=7 * i + i % 3), 100.0 + i * 13 % 7 + (400 if i == 40 else 0)) for i in range(90) if i % 11 != 5]
    prices += [("flat", start + dt.timedelta(hours=i), 0.1) for i in range(30)]
    prices += [("edge", start, 5.0), ("edge", start + week, 6.0), ("edge", start + 2 * week + dt.timedelta(microseconds=1), 7.0)]
    got = {(x.id, x.snapshot_ts): x for x in r.price_anomalies(spark.createDataFrame(prices, "id string, snapshot_ts timestamp_ntz, current_price double")).collect()}
    assert len(got) == len(prices)
    for key, at, price in prices:
        seen = [p for k, t, p in prices if k == key and at - week <= t < at]
        x = got[key, at]
        assert x.n_window == len(seen)
        assert (x.avg_7d is None) == (not seen) and (not seen or abs(x.avg_7d - statistics.fmean(seen)) < 1e-9)
        std = statistics.stdev(seen) if len(seen) > 1 else None
        assert (x.std_7d is None) == (std is None) and (std is None or abs(x.std_7d - std) < 1e-9)
        score = (price - statistics.fmean(seen)) / std if std else None
        assert (x.z_score is None) == (score is None) and (score is None or abs(x.z_score - score) < 1e-6)
        assert x.is_anomaly == (score is not None and abs(score) > 3)
    assert got["flat", start + dt.timedelta(hours=20)].std_7d == 0.0
    assert sum(x.is_anomaly for x in got.values()) >= 1
