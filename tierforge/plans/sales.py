"""Sales landing: files → manifest and bronze text rows → contract-validated silver.

Bronze keeps one copy of the rows per distinct file content; silver validates every row
against the sales contract and reports every violated rule, so valid + rejected = input.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.functions.dates import ntz_lit, parse_flexible_date
from tierforge.functions.text import blank_as_null
from tierforge.operators.contracts import sorted_violations, split_quarantine
from tierforge.operators.relational import latest_per_key
from tierforge.sources import landing, sinks
from tierforge.sources.tables import read_table

BRONZE_COLUMNS = ["sale_id", "product", "price", "quantity", "sale_date", "customer_email", "channel", "source_file",
                  "file_hash", "line", "file_format", "ds"]
CONTRACT_VERSION = "1.0"


def inspected_files(spark: SparkSession, root: str) -> DataFrame:
    return landing.inspect_files(read_table(spark, root, "sales_files"))


def sales_landing_ingest(spark: SparkSession, root: str) -> DataFrame:
    return landing.manifest(inspected_files(spark, root))


def bronze_rows(inspected: DataFrame) -> DataFrame:
    """Records of accepted files, one copy per distinct content, tagged with the latest-landed copy."""
    files = inspected.where(F.col("status") == "processed").select("file_path", "file_hash", "landed_at")
    keep = latest_per_key(files, ["file_hash"], [F.col("landed_at"), F.col("file_path")]).select("file_path")
    recs = landing.records_as_text(inspected.join(keep, "file_path", "left_semi"))
    return recs.withColumn("source_file", F.col("file_path")).select(*BRONZE_COLUMNS)


def sales_bronze_load(spark: SparkSession, root: str) -> DataFrame:
    return bronze_rows(inspected_files(spark, root))


def load_bronze(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Bronze after a batch: rows of a re-landed hash replace the stored ones; new columns added as text."""
    return sinks.replace_by_hash(stored, batch)


def _int_text(c: Column) -> Column:
    return F.when(c.rlike(r"^[+-]?\d+$"), c.try_cast("bigint"))


def _num_text(c: Column) -> Column:
    s = F.regexp_replace(c, ",", ".")
    return F.when(s.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), s.try_cast("double"))


EMAIL = r"^[^@\s]+@[^@\s]*\.[^@\s]*$"
SILVER_COLUMNS = ["sale_id", "file_hash", "line", "product", "price", "quantity", "sale_date", "customer_email",
                  "is_valid", "violations"]


def validate_sales(bronze: DataFrame) -> DataFrame:
    """Typed columns plus the sorted list of violated contract rules for every bronze row."""
    t = bronze.select("file_hash", "line", "ds", "source_file",
                      *[blank_as_null(c).alias(f"_{c}") for c in ("sale_id", "product", "price", "quantity", "sale_date",
                                                                  "customer_email")])
    sale_id = _int_text(F.col("_sale_id"))
    price = _num_text(F.col("_price"))
    qty = _int_text(F.col("_quantity"))
    date = parse_flexible_date(F.col("_sale_date"))
    email = F.col("_customer_email")
    checks = [
        ("sale_id", sale_id.isNull() | (sale_id <= 0)),
        ("product_length", F.col("_product").isNull() | (F.length("_product") < 2)),
        ("price_required", F.col("_price").isNull()),
        ("price_positive", F.col("_price").isNotNull() & (price.isNull() | (price <= 0))),
        ("quantity_min", F.col("_quantity").isNotNull() & (qty.isNull() | (qty < 1))),
        ("sale_date", date.isNull()),
        ("email", email.isNotNull() & ~email.rlike(EMAIL)),
    ]
    out = t.select(
        sale_id.alias("sale_id"), "file_hash", "line", F.col("_product").alias("product"), price.alias("price"),
        F.when(F.col("_quantity").isNull(), F.lit(1)).otherwise(F.when((qty >= -2147483648) & (qty <= 2147483647), qty))
        .cast("int").alias("quantity"),
        date.alias("sale_date"), F.lower(email).alias("customer_email"), sorted_violations(checks).alias("violations"),
        "ds", "source_file")
    return out.withColumn("is_valid", F.size("violations") == 0)


def sales_silver_contract(spark: SparkSession, root: str) -> DataFrame:
    return validate_sales(sales_bronze_load(spark, root)).select(*SILVER_COLUMNS)


def write_sales_silver(validated: DataFrame, silver_path: str, quarantine_path: str, processed_at=None,
                       source_table: str = "bronze.sales", days: Sequence[dt.date] = ()) -> None:
    """Valid rows to silver and rejected rows (reason ≤ 300 characters) to quarantine.

    Both tables replace the ``ds`` partitions of the batch, also where one side has no rows. ``days``
    names further ones that the run covers, so that a day whose batch is empty is cleared."""
    at = ntz_lit(processed_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    audit = {"_processed_at": at, "_source_table": F.lit(source_table), "_contract_version": F.lit(CONTRACT_VERSION)}
    valid, rejected = split_quarantine(validated)
    touched = {*days, *[r["ds"] for r in validated.select("ds").distinct().collect()]} - {None}
    sinks.write_partitioned(valid.drop("violations").withColumns(audit), silver_path, "ds", touched)
    sinks.write_partitioned(rejected.withColumns(audit), quarantine_path, "ds", touched)


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    v = sales_silver_contract(spark, root)
    totals = v.agg(F.count(F.lit(1)).alias("n_total"), F.count_if("is_valid").alias("_ok"))
    per_rule = v.select(F.explode("violations").alias("rule")).groupBy("rule").agg(F.count(F.lit(1)).alias("n_rejected"))
    n_total = totals.select("n_total").scalar()
    ok = totals.select("_ok").scalar()
    return per_rule.select("rule", "n_rejected", n_total.alias("n_total"),
                           F.when(n_total > 0, ok / n_total * 100).alias("success_rate"))


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    b = sales_bronze_load(spark, root)
    return b.groupBy("ds", "file_format").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("source_file").alias("n_files"),
        F.count_distinct("file_hash").alias("n_hashes"))


def normalize_names(c: Column) -> Column:
    """Outer white space stripped, each inner run of spaces replaced by one '_'."""
    return F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), " +", "_")


def normalize_column_names(spark: SparkSession, root: str) -> DataFrame:
    files = read_table(spark, root, "sales_files")
    csv = files.where(F.lower(F.col("file_path")).endswith(".csv") & F.is_valid_utf8("content") & (F.length("content") > 0))
    header = F.regexp_replace(F.get(F.split(F.col("content").cast("string"), r"\r?\n"), 0), r"\r$", "")
    cols = F.when(header.contains(","), F.split(header, ",")).otherwise(F.split(header, ";"))
    ex = csv.select("file_path", F.posexplode(cols).alias("_p", "raw_name"))
    return ex.select("file_path", (F.col("_p") + 1).cast("int").alias("position"), "raw_name",
                     normalize_names(F.col("raw_name")).alias("name"))


AUDIT_COLUMNS = ["source_file", "file_hash", "line", "file_format", "ds"]


def schema_evolution_append(spark: SparkSession, root: str) -> DataFrame:
    """Columns of bronze as files are appended in landing order: where each column first appeared.

    Appends never rewrite earlier rows; a new column is added as text and older rows read NULL.
    The column order is derived with one ``groupBy`` over (file order, column position) pairs.
    """
    insp = inspected_files(spark, root).where(F.col("status") == "processed")
    cols = insp.select("file_path", "landed_at", F.posexplode("columns").alias("_p", "column"))
    first = cols.groupBy("column").agg(F.min(F.struct("landed_at", "file_path", "_p")).alias("_f"))
    from pyspark.sql import Window

    # One row per distinct column name: the ordering window is bounded by the schema width.
    w = Window.orderBy(F.col("_f.landed_at"), F.col("_f.file_path"), F.col("_f._p"))
    return first.select("column", F.col("_f.file_path").alias("first_file"),
                        F.row_number().over(w).cast("int").alias("position"), F.lit("string").alias("data_type"))


def append_with_evolution(stored: DataFrame, batch: DataFrame) -> DataFrame:
    return sinks.evolve_schema(stored, batch, as_text=True)


def date_profile(spark: SparkSession, root: str) -> DataFrame:
    b = sales_bronze_load(spark, root).select(blank_as_null("sale_date").alias("v"))
    parsed = parse_flexible_date(F.col("v"))
    bronze = b.agg(
        F.count("v").alias("non_null"), F.count_if(F.col("v").isNotNull() & parsed.isNull()).alias("non_parseable"),
        F.min(parsed).cast("timestamp_ntz").alias("min_value"), F.max(parsed).cast("timestamp_ntz").alias("max_value"),
    ).select(F.lit("sales_bronze_load").alias("table_name"), F.lit("sale_date").alias("column"), "*")
    t = read_table(spark, root, "retail_txns")
    typed = [t.agg(F.count(c).alias("non_null"), F.lit(0).cast("bigint").alias("non_parseable"),
                   F.min(c).alias("min_value"), F.max(c).alias("max_value"))
             .select(F.lit("retail_txns").alias("table_name"), F.lit(c).alias("column"), "*") for c in ("sold_at", "loaded_at")]
    return bronze.unionByName(typed[0]).unionByName(typed[1])
