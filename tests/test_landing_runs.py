"""Load runs, the response log, held-back weather values and the calendar, against plain Python."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tierforge.plans import load_runs, sales, weather
from tierforge.sources.tables import read_table


def test_load_runs_count_what_the_single_tables_hold(spark, sf001):
    files, want = sales.sales_landing_ingest(spark, sf001).collect(), defaultdict(Counter)
    landed = {r.file_path: r.landed_at for r in read_table(spark, sf001, "sales_files").select("file_path", "landed_at").collect()}
    last = {}
    for r in files:
        if r.status == "processed":
            last[r.file_hash] = max(last.get(r.file_hash, (dt.datetime.min, "")), (landed[r.file_path], r.file_path))
    for r in files:
        want[r.ds].update(["n_files", f"n_{r.status}"] + ["n_repeats"] * (r.status == "processed" and last[r.file_hash][1] != r.file_path))
    bronze = {(r.file_hash, r.line): r.ds for r in sales.sales_bronze_load(spark, sf001).select("file_hash", "line", "ds").collect()}
    for r in sales.sales_silver_contract(spark, sf001).select("file_hash", "line", "is_valid").collect():
        want[bronze[r.file_hash, r.line]].update(["n_bronze", "n_silver" if r.is_valid else "n_rejected"])
    got = {r.ds: r.asDict() for r in load_runs.sales_load_runs(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for ds, row in got.items():
        assert {k: v for k, v in row.items() if k != "ds" and v} == dict(want[ds])


def test_a_run_that_stopped_is_not_read_and_can_be_repeated(spark, sf001, tmp_path, monkeypatch):
    files, out = read_table(spark, sf001, "sales_files"), str(tmp_path)
    days = sorted(r[0] for r in files.select(F.to_date("landed_at")).distinct().collect())
    first, rest = days[:-2], days[-2:]
    load_runs.load_days(files, out, first)
    before = sorted(load_runs.run_report(spark, out).collect())

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(load_runs, "append", stop)
        with pytest.raises(RuntimeError):
            load_runs.load_days(files, out, rest)
    assert sorted(load_runs.run_report(spark, out).collect()) == before
    for _ in range(2):
        load_runs.load_days(files, out, rest)
        assert sorted(load_runs.run_report(spark, out).collect()) == sorted(load_runs.sales_load_runs(spark, sf001).collect())
    assert load_runs.loaded(spark, out, "manifest").count() == files.count()
