"""Station streams fed in several micro-batches (late rows included) equal the batch jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tierforge.plans import bikes, customers, sales
from tierforge.sources.tables import stream_table
from tierforge.streaming import customers as customer_stream
from tierforge.streaming import sales as sales_stream
from tierforge.streaming import stations as st


@pytest.mark.parametrize("latest_first", [False, True])
def test_customer_history_from_a_stream_equals_one_build(spark, sf001, tmp_path, latest_first):
    raw = customers.read_table(spark, sf001, "buyers")
    source, table, ckpt = tmp_path / "feed", str(tmp_path / "history"), str(tmp_path / "ckpt")
    days = F.abs(F.date_diff("updated_at", F.lit("2026-09-01"))) % 3

    def run():
        feed = spark.readStream.schema(raw.schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(str(source))
        customer_stream.run_customer_history(spark, feed, table, ckpt)

    # Changes of each customer are spread over all parts, some of them come twice, and the stream stops in between.
    for part in ([2, 0] if latest_first else [0, 2]):
        raw.where(days == part).coalesce(1).write.parquet(str(source / f"part{part}"))
        run()
    raw.where(days <= 1).coalesce(1).write.parquet(str(source / "rest"))
    run()
    run()
    got, want = customer_stream.stored_history(spark, table), customers.customer_scd2(spark, sf001)
    assert got.columns == want.columns and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def _in_files(df, path, n):
    """The rows of ``df`` as a table of ``n`` small files."""
    for i in range(n):
        df.where(F.abs(F.xxhash64(df.columns[0])) % n == i).coalesce(1).write.mode("append").parquet(path)


def test_small_files_are_taken_together(spark, tmp_path):
    _in_files(spark.range(50), str(tmp_path / "ids.parquet"), 4)
    seen = []
    source = stream_table(spark, str(tmp_path), "ids", spark.range(0).schema)
    q = source.writeStream.foreachBatch(lambda batch, _: seen.append(batch.count())).option("checkpointLocation", str(tmp_path / "ckpt"))
    q.trigger(availableNow=True).start().awaitTermination()
    assert seen == [50]


def test_station_payloads_are_parsed_once(spark, sf001, capsys):
    st.status_rows(bikes.read_table(spark, sf001, "station_readings")).explain()
    assert capsys.readouterr().out.count("parseJson(") == 1


def test_a_batch_adds_few_files_to_a_day(spark, sf001, tmp_path):
    raw = bikes.read_table(spark, sf001, "station_readings")
    st.dedupe_batch(spark, str(tmp_path / "silver"))(raw.repartition(8), 0)
    per_day = [len([f for f in os.listdir(tmp_path / "silver" / d) if f.endswith(".parquet")])
               for d in os.listdir(tmp_path / "silver") if d.startswith("ds=")]
    assert len(per_day) > 1 and max(per_day) <= st.FILES_PER_DAY


def test_small_sales_files_are_ingested_together(spark, sf001, tmp_path):
    files = sales.read_table(spark, sf001, "sales_files")
    _in_files(files, str(tmp_path / "sales_files.parquet"), 3)
    out = str(tmp_path / "out")
    for _ in range(2):
        sales_stream.run_sales_ingest(spark, stream_table(spark, str(tmp_path), "sales_files", files.schema), out, str(tmp_path / "ckpt"))
    assert [d for d in os.listdir(f"{out}/manifest") if d.startswith("batch_id=")] == ["batch_id=0"]
    got, want = sales_stream.ingested_rows(spark, out), sales.sales_silver_contract(spark, sf001)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_small_change_files_are_merged_together(spark, sf001, tmp_path):
    raw = customers.read_table(spark, sf001, "buyers")
    _in_files(raw, str(tmp_path / "buyers.parquet"), 3)
    table = str(tmp_path / "history")
    customer_stream.run_customer_history(spark, stream_table(spark, str(tmp_path), "buyers", raw.schema), table, str(tmp_path / "ckpt"))
    assert len([n for n in os.listdir(table) if n.startswith("v-")]) == 1
