"""Odd inputs that once gave wrong results: late rows, rare names, odd separators, part files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tierforge.functions.json import json_records
from tierforge.operators.contracts import quarantine_by_rules, Rule
from tierforge.operators.dimensions import merge_scd2, scd2_versions
from tierforge.plans import bikes, rules
from tierforge.streaming import stations


def test_json_lines_end_at_line_feeds_only():
    assert len(json_records('{"a": "x\u2028y"}\n{"a": "z\u0085"}\n', "jsonl")) == 2


def test_quarantined_record_shows_null_members(spark):
    df = spark.createDataFrame([(1, None)], "id int, slots int")
    rule = Rule("slots", "slots IS NULL", "slots are required")
    assert quarantine_by_rules(df, [rule], ["id"], ["id", "slots"]).first()["record"] == '{"id":1,"slots":null}'


def test_late_row_splits_the_version_that_covers_it(spark):
    day = [dt.datetime(2026, 9, d) for d in range(1, 20)]
    rows = spark.createDataFrame([(1, "a", day[0]), (1, "c", day[9]), (1, "b", day[4])], "id int, city string, at timestamp_ntz")
    order = ["at", "city"]
    full = scd2_versions(rows, "id", ["city"], "at", [F.col(c) for c in order])
    merged = scd2_versions(rows.where("city <> 'b'"), "id", ["city"], "at", [F.col(c) for c in order])
    merged = merge_scd2(merged, rows.where("city = 'b'"), "id", ["city"], "at", order)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, full.collect()))


def test_rare_branch_next_to_a_common_one_stays(spark):
    rows = spark.createDataFrame([("NORTE 1",)] * 50 + [("NORTE 2",), ("NORTTE 1",)], "branch string")
    catalogue = spark.createDataFrame([("NORTE 1",), ("NORTE 2",)], "entry string")
    out = {r["branch"]: r["count"] for r in rules.correct_labels(rows, "branch", catalogue).groupBy("branch").count().collect()}
    assert out == {"NORTE 1": 51, "NORTE 2": 1}


def test_stream_reads_a_table_of_part_files(spark, data_dir, tmp_path):
    spark.read.parquet(f"{data_dir}/sf0.001/station_readings.parquet").repartition(3).write.parquet(f"{tmp_path}/station_readings.parquet")
    for root in (str(tmp_path), f"{data_dir}/sf0.001"):
        streamed = stations.stream_station_dedupe(spark, root)
        assert streamed.count() == bikes.station_status_silver(spark, root).count() > 0
