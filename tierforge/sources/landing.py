"""Landed sales files: shape checks, manifest, and records as text.

Files arrive as rows of (file_path, landed_at, content bytes) — the shape a ``binaryFile``
scan gives. Each file's fate is decided first (extension → encoding → empty → delimiter →
JSON shape → required columns, first failure wins), then only accepted files are read.
CSV lines are split and parsed with Spark expressions; JSON documents go through a small
Arrow-batched scanner that keeps number text exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.functions.json import json_records_col
from tierforge.functions.text import trim_ws

REQUIRED = ["sale_id", "product", "price", "quantity", "sale_date", "customer_email"]
FORMATS = ["csv", "json", "jsonl"]
# Comma outside double quotes (a quoted field may hold commas).
CSV_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Files of a landing folder as (file_path, landed_at, content)."""
    b = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return b.select(F.col("path").alias("file_path"), F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
                    "content")


def file_hashes(files: DataFrame) -> DataFrame:
    return files.withColumn("file_hash", F.sha2(F.col("content"), 256))


def _unquote(c: Column) -> Column:
    quoted = c.rlike(r'^".*"$')
    inner = F.regexp_replace(F.regexp_extract(c, r'^"(.*)"$', 1), '""', '"')
    return F.when(quoted, inner).otherwise(c)


def _csv_cells(line: Column) -> Column:
    return F.transform(F.split(line, CSV_SPLIT), _unquote)


def inspect_files(files: DataFrame) -> DataFrame:
    """One row per file with format, hash, text, header or records, and the first failed check."""
    ext = F.lower(F.regexp_extract("file_path", r"\.([^./\\]+)$", 1))
    f = files.withColumn("file_format", ext).withColumn("file_hash", F.sha2(F.col("content"), 256))
    f = f.withColumn("ds", F.to_date("landed_at"))
    utf8 = F.is_valid_utf8(F.col("content"))
    text = F.when(utf8, F.col("content").cast("string"))
    f = f.withColumn("_text", text)
    lines = F.split(F.col("_text"), r"\r?\n")
    header_line = F.regexp_replace(F.get(lines, 0), r"\r$", "")
    is_csv = F.col("file_format") == "csv"
    is_json = F.col("file_format").isin("json", "jsonl")
    f = f.withColumn("_lines", F.when(is_csv, lines)).withColumn("_header_line", F.when(is_csv, header_line))
    f = f.withColumn("_records", F.when(is_json & utf8, json_records_col(F.col("_text"), F.col("file_format"))))
    csv_cols = F.transform(_csv_cells(F.col("_header_line")), lambda c: trim_ws(c))
    json_cols = F.array_distinct(F.flatten(F.transform(F.col("_records"), lambda r: F.transform(r, lambda e: trim_ws(e["k"])))))
    f = f.withColumn("columns", F.when(is_csv, csv_cols).otherwise(json_cols))
    data_lines = F.filter(F.slice(F.col("_lines"), 2, F.greatest(F.size("_lines") - 1, F.lit(0))),
                          lambda line: F.length(trim_ws(line)) > 0)
    f = f.withColumn("_data_lines", F.when(is_csv, data_lines))
    missing = F.size(F.array_except(F.array(*[F.lit(c) for c in REQUIRED]), F.col("columns"))) > 0
    error = (
        F.when(~ext.isin(*FORMATS), "extension")
        .when(~utf8, "encoding")
        .when(F.length("content") == 0, "parse")
        .when(is_csv & ~F.coalesce(F.col("_header_line"), F.lit("")).contains(","), "delimiter")
        .when(is_json & F.col("_records").isNull(), "parse")
        .when(missing, "missing_column")
    )
    f = f.withColumn("error_type", error)
    n_rows = F.when(F.col("error_type").isNull(), F.when(is_csv, F.size("_data_lines")).otherwise(F.size("_records")))
    return f.withColumn("status", F.when(F.col("error_type").isNull(), "processed").otherwise("quarantined")).withColumn(
        "n_rows", n_rows.cast("bigint"))


def manifest(inspected: DataFrame) -> DataFrame:
    return inspected.select("file_path", "ds", "file_hash", "file_format", "status", "error_type", "n_rows")


def quarantined_files(inspected: DataFrame) -> DataFrame:
    return inspected.where(F.col("status") == "quarantined").select("file_path", "file_hash", F.col("error_type").alias("reason"), "ds")


def records_as_text(inspected: DataFrame, columns=(*REQUIRED, "channel")) -> DataFrame:
    """One row per data record of accepted files; every value text as written, empty → NULL."""
    ok = inspected.where(F.col("status") == "processed")
    base = ["file_path", "file_hash", "file_format", "ds", "landed_at"]
    csv = ok.where(F.col("file_format") == "csv").select(
        *base, F.transform(_csv_cells(F.col("_header_line")), lambda c: trim_ws(c)).alias("_hdr"),
        F.posexplode("_data_lines").alias("_pos", "_line"))
    csv = csv.withColumn("_cells", _csv_cells(F.regexp_replace("_line", r"\r$", "")))

    def csv_value(name):
        idx = F.array_position(F.col("_hdr"), F.lit(name))
        v = F.when(idx > 0, F.get(F.col("_cells"), (idx - 1).cast("int")))
        return F.when(F.length(v) > 0, v)

    csv = csv.select(*base, (F.col("_pos") + 1).cast("int").alias("line"), *[csv_value(c).alias(c) for c in columns])
    js = ok.where(F.col("file_format").isin("json", "jsonl")).select(*base, F.posexplode("_records").alias("_pos", "_rec"))

    def json_value(name):
        hit = F.filter(F.col("_rec"), lambda e: trim_ws(e["k"]) == name)
        return F.get(hit, 0)["v"]

    js = js.select(*base, (F.col("_pos") + 1).cast("int").alias("line"), *[json_value(c).alias(c) for c in columns])
    return csv.unionByName(js)
