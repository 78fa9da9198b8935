"""Sales landing and contract on hand-built files, and the stream equals the batch across restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tierforge.plans import sales
from tierforge.sources import landing
from tierforge.streaming import sales as sales_stream

T0 = dt.datetime(2026, 9, 1, 8)
HEADER = "sale_id,product,price,quantity,sale_date,customer_email\n"

# Every file below is made up for the test, including the deliberately broken ones.
FILES = [
    ("landing/a.csv", HEADER + '1,Laptop,1500.50,1,2024-01-15,ana@mail.test\n2,"Mouse, wireless",25.00,,01/16/2024,\n\n'),
    ("landing/b.json", '{"data": [{"sale_id": 3, "product": "Teclado", "price": 75.0, "quantity": 1, "sale_date": "2024-01-17",'
                       ' "customer_email": "no-es-email", "channel": "web"}]}'),
    ("landing/c.jsonl", '{"sale_id": 4, "product": "x", "price": -50, "quantity": 0, "sale_date": "invalid-date",'
                        ' "customer_email": null}\n'),
    ("landing/copy.csv", HEADER + '1,Laptop,1500.50,1,2024-01-15,ana@mail.test\n2,"Mouse, wireless",25.00,,01/16/2024,\n\n'),
    ("landing/junk.txt", "ERROR 500"),
    ("landing/empty.csv", ""),
    ("landing/semi.csv", HEADER.replace(",", ";") + "5;Silla;4,96;1;2024-01-20;\n"),
    ("landing/latin.csv", None),
    ("landing/noproduct.csv", "sale_id,price,quantity,sale_date,customer_email\n7,1.0,1,2024-01-21,\n"),
    ("landing/bad.json", '[{"sale_id": 8}, 3]'),
]


def _files(spark, files=FILES):
    rows = []
    for i, (path, text) in enumerate(files):
        content = (HEADER + "9,Café,3.0,1,2024-01-22,\n").encode("latin-1") if text is None else text.encode("utf-8")
        rows.append((path, T0 + dt.timedelta(hours=i), bytearray(content)))
    return spark.createDataFrame(rows, "file_path string, landed_at timestamp_ntz, content binary")


def test_manifest_checks_in_order(spark):
    m = {r.file_path: r for r in landing.manifest(landing.inspect_files(_files(spark))).collect()}
    assert m["landing/a.csv"].status == "processed" and m["landing/a.csv"].n_rows == 2
    assert m["landing/b.json"].n_rows == 1 and m["landing/c.jsonl"].n_rows == 1
    errors = {p: r.error_type for p, r in m.items() if r.status == "quarantined"}
    assert errors == {"landing/junk.txt": "extension", "landing/empty.csv": "parse", "landing/semi.csv": "delimiter",
                      "landing/latin.csv": "encoding", "landing/noproduct.csv": "missing_column", "landing/bad.json": "parse"}
    assert m["landing/a.csv"].file_hash == m["landing/copy.csv"].file_hash


def test_bronze_keeps_text_and_one_copy_per_content(spark):
    b = sales.bronze_rows(landing.inspect_files(_files(spark)))
    rows = {(r.source_file, r.line): r for r in b.collect()}
    assert ("landing/a.csv", 1) not in rows and ("landing/copy.csv", 1) in rows
    r2 = rows[("landing/copy.csv", 2)]
    assert r2.product == "Mouse, wireless" and r2.quantity is None and r2.price == "25.00"
    assert rows[("landing/b.json", 1)].channel == "web" and rows[("landing/b.json", 1)].price == "75.0"


def test_contract_golden_rows(spark):
    rows = sales.validate_sales(sales.bronze_rows(landing.inspect_files(_files(spark)))).collect()
    by_id = {r.sale_id: r for r in rows if r.sale_id is not None}
    assert by_id[1].is_valid and by_id[1].price == 1500.5
    assert by_id[2].is_valid and by_id[2].quantity == 1 and by_id[2].sale_date == dt.date(2024, 1, 16)
    assert by_id[3].violations == ["email"]
    assert by_id[4].violations == ["price_positive", "product_length", "quantity_min", "sale_date"]


def test_valid_plus_rejected_equals_input(spark, sf001):
    v = sales.sales_silver_contract(spark, sf001)
    assert v.count() == sales.sales_bronze_load(spark, sf001).count()
    assert v.where("is_valid").count() + v.where("not is_valid").count() == v.count()


def test_stream_equals_batch_across_restart(spark, tmp_path):
    files = _files(spark)
    folder = tmp_path / "landing"
    parts = [files.where(F.col("file_path") < "landing/c"), files.where(F.col("file_path") >= "landing/c")]
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(str(folder / f"batch{i}"))
        src = (spark.readStream.schema(sales_stream.FILES_SCHEMA).option("recursiveFileLookup", "true")
               .option("maxFilesPerTrigger", 1).parquet(str(folder)))
        sales_stream.run_sales_ingest(spark, src, out, ckpt)
    # A restart over the same files takes nothing new.
    src = spark.readStream.schema(sales_stream.FILES_SCHEMA).option("recursiveFileLookup", "true").parquet(str(folder))
    sales_stream.run_sales_ingest(spark, src, out, ckpt)
    got = sales_stream.ingested_rows(spark, out)
    want = sales.validate_sales(sales.bronze_rows(landing.inspect_files(files))).select(*sales.SILVER_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
