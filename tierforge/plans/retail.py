"""Retail point-of-sale marts.

``clean_retail`` is the silver layer every mart reads: one current row per transaction,
normalised labels and a validity flag. The marts are single ``groupBy`` passes over the
valid rows; the walk-in customer (a tenth of all rows) is absorbed by partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.functions.dates import date_key, iso_weekday, is_weekend
from tierforge.functions.ladders import bucketize
from tierforge.functions.text import upper_key
from tierforge.operators.baskets import affinity
from tierforge.operators.ranking import dense_keys, extend_keys
from tierforge.operators.relational import as_of_join, latest_per_key, top_n_per_group
from tierforge.plans.customers import customer_scd2
from tierforge.session import checkpoint_root
from tierforge.sources import sinks
from tierforge.sources.tables import read_table

AS_OF = dt.date(2026, 9, 29)

RETAIL_CLEAN_COLUMNS = [
    "txn_id", "product", "branch", "quantity", "unit_price", "line_total", "sold_at", "sale_date",
    "customer_id", "loaded_at", "is_valid",
]


def clean_retail(txns: DataFrame) -> DataFrame:
    """Silver sales lines from raw point-of-sale rows.

    The latest load of each ``txn_id`` wins (corrected re-sends replace earlier ones).
    Labels are trimmed and upper-cased, a missing price becomes 0, ``line_total`` is the
    rounded price × quantity, and ``is_valid`` marks rows fit for revenue marts.
    """
    latest = latest_per_key(txns, ["txn_id"], [F.col("loaded_at")])
    price = F.coalesce(F.col("unit_price"), F.lit(0.0))
    out = latest.select(
        "txn_id",
        upper_key("product").alias("product"),
        upper_key("branch").alias("branch"),
        "quantity",
        price.alias("unit_price"),
        F.round(price * F.col("quantity"), 2).alias("line_total"),
        "sold_at",
        F.to_date("sold_at").alias("sale_date"),
        "customer_id",
        "loaded_at",
    )
    valid = (
        F.col("product").isNotNull() & F.col("branch").isNotNull() & (F.col("quantity") >= 1)
        & (F.col("unit_price") > 0) & F.col("sold_at").isNotNull() & (F.col("sold_at") <= F.col("loaded_at"))
    )
    return out.withColumn("is_valid", F.coalesce(valid, F.lit(False))).select(*RETAIL_CLEAN_COLUMNS)


def retail_clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_retail(read_table(spark, root, "retail_txns"))


def valid_sales(spark: SparkSession, root: str) -> DataFrame:
    return retail_clean(spark, root).where("is_valid")


def rfm_frame(sales: DataFrame, as_of=AS_OF) -> DataFrame:
    """Per-customer recency, frequency and monetary value, plus the unrounded total."""
    as_of_c = F.lit(as_of).cast("date")
    agg = sales.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("line_total").alias("raw_total"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    )
    total = F.round(F.col("raw_total"), 2)
    return agg.select(
        "customer_id",
        "purchases",
        total.alias("total"),
        F.bround(total / F.col("purchases"), 2).alias("mean_ticket"),
        "first_date",
        "last_date",
        F.datediff(as_of_c, F.col("last_date")).cast("int").alias("recency_days"),
        bucketize(total, [0.0, 100.0, 1000.0, float("inf")], ["Bronze", "Silver", "Gold"], closed="right").alias("segment"),
        "raw_total",
    )


def customer_rfm(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return rfm_frame(valid_sales(spark, root), as_of).drop("raw_total")


def segment_summary(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    rfm = rfm_frame(valid_sales(spark, root), as_of)
    return rfm.where(F.col("segment").isNotNull()).groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.sum("total").alias("revenue"),
        F.avg(F.col("raw_total") / F.col("purchases")).alias("mean_ticket"),
    )


def customer_features(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Customer feature table in one aggregation; favourites by ``mode`` (ties to the smallest)."""
    sales = valid_sales(spark, root).where(F.col("customer_id").isNotNull())
    as_of_c = F.lit(as_of).cast("date")
    feats = sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_txns"),
        F.sum("line_total").alias("lifetime_value"),
        F.avg("line_total").alias("ticket_mean"),
        F.min("line_total").alias("ticket_min"),
        F.max("line_total").alias("ticket_max"),
        F.sum("quantity").cast("bigint").alias("items_total"),
        F.avg("quantity").alias("items_mean"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.count_distinct("product").alias("n_products"),
        F.mode("product", deterministic=True).alias("favourite_product"),
        F.count_distinct("branch").alias("n_branches"),
        F.mode("branch", deterministic=True).alias("favourite_branch"),
    ).persist()
    mean_ltv = feats.select(F.avg("lifetime_value")).scalar()
    return feats.select(
        "customer_id", "n_txns", "lifetime_value", "ticket_mean", "ticket_min", "ticket_max", "items_total",
        "items_mean", "first_date", "last_date",
        F.datediff("last_date", "first_date").cast("int").alias("tenure_days"),
        F.datediff(as_of_c, "last_date").cast("int").alias("recency_days"),
        "n_products", "favourite_product", "n_branches", "favourite_branch",
        (F.datediff(as_of_c, "last_date") <= 60).alias("is_active"),
        F.coalesce(F.col("lifetime_value") > mean_ltv, F.lit(False)).alias("is_high_value"),
    )


def churn_abt(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Every known customer, buyers or not, with windowed purchase counts and a churn label."""
    as_of_c = F.lit(as_of).cast("date")
    customers = read_table(spark, root, "buyers").select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    sales = valid_sales(spark, root).where(F.col("customer_id").isNotNull())
    age = F.datediff(as_of_c, F.col("sale_date"))

    def within(n):
        return F.count_if((age >= 1) & (age <= n))

    per = sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("line_total").alias("total"),
        F.max("sale_date").alias("last_date"),
        within(30).alias("purchases_30d"),
        within(60).alias("purchases_60d"),
        within(90).alias("purchases_90d"),
    )
    j = customers.join(per, "customer_id", "left")
    recency = F.coalesce(F.datediff(as_of_c, F.col("last_date")), F.lit(999)).cast("int")
    purchases = F.coalesce(F.col("purchases"), F.lit(0)).cast("bigint")
    return j.select(
        "customer_id",
        purchases.alias("purchases"),
        F.coalesce(F.col("total"), F.lit(0.0)).alias("total"),
        recency.alias("recency_days"),
        *[F.coalesce(F.col(f"purchases_{n}d"), F.lit(0)).cast("bigint").alias(f"purchases_{n}d") for n in (30, 60, 90)],
        ((purchases == 0) | (recency > 60)).alias("churned"),
    )


def sales_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    s = valid_sales(spark, root)
    return s.groupBy("branch", F.date_format("sale_date", "yyyy-MM").alias("month")).agg(
        F.round(F.sum("line_total"), 2).alias("revenue"),
        F.count(F.lit(1)).alias("n_txns"),
        F.count_distinct("customer_id").alias("n_customers"),
    )


def product_revenue(sales: DataFrame, keys=("product",)) -> DataFrame:
    return sales.groupBy(*keys).agg(F.sum("line_total").alias("revenue"), F.sum("quantity").cast("bigint").alias("units"))


def sales_top_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    from pyspark.sql import Window

    rev = product_revenue(valid_sales(spark, root)).where(F.col("product").isNotNull())
    order = [F.col("revenue").desc(), F.col("product").asc()]
    top = rev.orderBy(*order).limit(k)
    # The window sees at most k rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "product", "revenue", "units")


def top_products_per_branch(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    rev = product_revenue(valid_sales(spark, root), ("branch", "product"))
    ranked = top_n_per_group(rev, ["branch"], [F.col("revenue").desc()], n, ties="rank")
    return ranked.select("branch", "product", "rank", "revenue", "units")


def big_spenders(spark: SparkSession, root: str, min_purchases: int = 5, min_total: float = 1000.0) -> DataFrame:
    s = valid_sales(spark, root).where(F.col("customer_id").isNotNull())
    g = s.groupBy("customer_id").agg(F.count(F.lit(1)).alias("purchases"), F.sum("line_total").alias("total"))
    return g.where((F.col("purchases") >= min_purchases) & (F.col("total") > min_total))


WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def branch_weekday_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Branch × weekday revenue; the weekday list is fixed so the pivot needs no distinct pass."""
    s = valid_sales(spark, root).withColumn("wd", F.weekday("sale_date"))
    p = s.groupBy("branch").pivot("wd", list(range(7))).agg(F.sum("line_total"))
    cols = [F.round(F.coalesce(F.col(str(i)), F.lit(0.0)), 2).alias(WEEKDAYS[i]) for i in range(7)]
    total = F.round(sum(F.coalesce(F.col(str(i)), F.lit(0.0)) for i in range(7)), 2)
    return p.select("branch", *cols, total.alias("total"))


def daily_mean_drift(spark: SparkSession, root: str, threshold: float = 20.0) -> DataFrame:
    """Daily mean sale amount against the previous sale day.

    The per-day table has one row per calendar day, so the ordered window over it is small
    whatever the size of the sales table.
    """
    from pyspark.sql import Window

    daily = valid_sales(spark, root).groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("n_sales"), F.avg("line_total").alias("mean_amount")
    )
    prev = F.lag("mean_amount").over(Window.orderBy("sale_date"))
    out = daily.withColumn("prev_mean", prev)
    change = F.when(F.col("prev_mean") != 0, (F.col("mean_amount") - F.col("prev_mean")) / F.col("prev_mean") * 100)
    out = out.withColumn("change_pct", change)
    return out.withColumn("drift", F.coalesce(F.abs("change_pct") > threshold, F.lit(False)))


def sales_orphan_check(spark: SparkSession, root: str) -> DataFrame:
    """Foreign-key check of sales against the customer master (NULL keys count as orphans)."""
    # Sales are reduced to one row per customer before the join, so the walk-in customer's
    # tenth of all rows is a single row by the time it meets the customer master.
    per = valid_sales(spark, root).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    known = read_table(spark, root, "buyers").select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    tagged = per.join(known.withColumn("_known", F.lit(True)), "customer_id", "left")
    orphan = F.col("_known").isNull()
    return tagged.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.coalesce(F.sum(F.when(F.col("customer_id").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.count_if(orphan & F.col("customer_id").isNotNull()).alias("orphan_keys"),
    )


def line_counts(sales: DataFrame, *labels: str) -> DataFrame:
    """Lines per combination of labels: the few rows from which the label dimensions are built."""
    checkpoint_root(sales.sparkSession)
    return sales.groupBy(*labels).agg(F.count(F.lit(1)).alias("n_lines")).checkpoint()


def numbered_products(counts: DataFrame) -> DataFrame:
    lines = counts.groupBy("product").agg(F.sum("n_lines").alias("n_lines"))
    return dense_keys(counts, "product", "product_key").join(lines, "product").select("product_key", "product", "n_lines")


def product_dim(sales: DataFrame) -> DataFrame:
    return numbered_products(line_counts(sales, "product"))


def sales_product_dim(spark: SparkSession, root: str) -> DataFrame:
    return product_dim(valid_sales(spark, root))


def date_dim(dates: DataFrame, col: str = "date") -> DataFrame:
    d = dates.select(F.col(col).alias("date")).where(F.col("date").isNotNull()).distinct()
    return d.select(
        date_key("date").alias("date_key"), "date",
        F.year("date").alias("year"), F.quarter("date").alias("quarter"), F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"), F.date_format("date", "MMMM").alias("month_name"),
        F.date_format("date", "EEEE").alias("day_name"), iso_weekday("date").alias("iso_weekday"),
        is_weekend("date").alias("is_weekend"),
    )


def sales_date_dim(spark: SparkSession, root: str) -> DataFrame:
    return date_dim(valid_sales(spark, root), "sale_date")


def fact_rows(sales: DataFrame, products: DataFrame, branches: DataFrame, *more: str) -> DataFrame:
    return sales.join(products.select("product_key", "product"), "product").join(branches.select("branch_key", "branch"), "branch").select(
        "txn_id", "product_key", "branch_key", date_key("sale_date").alias("date_key"), "customer_id", *more,
        "quantity", "unit_price", F.col("line_total").alias("amount"),
    )


def sales_fact(spark: SparkSession, root: str) -> DataFrame:
    """Line-grain fact with product, branch and date keys.

    The dimensions are bounded by distinct labels, not by rows, so the planner can broadcast them.
    """
    sales = valid_sales(spark, root)
    labels = line_counts(sales, "product", "branch")
    return fact_rows(sales, dense_keys(labels, "product", "product_key"), dense_keys(labels, "branch", "branch_key"))


def with_customer_version(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Sales with the version and city of their customer at the time of the sale."""
    return as_of_join(sales, history, "customer_id", "sold_at", {"customer_version": "version", "customer_city": "city"})


def sales_star_asof(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact with the customer version in force at each sale. A customer who moves later keeps
    the old city on earlier sales; sales without a known customer stay, with NULLs."""
    sales = valid_sales(spark, root)
    labels = line_counts(sales, "product", "branch")
    sales = with_customer_version(sales, customer_scd2(spark, root))
    return fact_rows(sales, dense_keys(labels, "product", "product_key"), dense_keys(labels, "branch", "branch_key"),
                     "customer_version", "customer_city")


def _kept_keys(labels: DataFrame, name: str, folder: str) -> DataFrame:
    """Keys for the values of column ``name``; those of the stored dimension stay as they are."""
    spark, key = labels.sparkSession, f"{name}_key"
    stored = sinks.current_version(f"{folder}/dim_{name}")
    lines = labels.groupBy(name).agg(F.sum("n_lines").alias("n_lines"))
    keys = dense_keys(labels, name, key) if stored is None else extend_keys(spark.read.parquet(stored), labels, name, key)
    return keys.join(lines, name, "left").select(key, name, F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"))


def write_sales_star(spark: SparkSession, root: str, folder: str) -> None:
    """Write the sales star as versioned tables below ``folder``: dim_product, dim_branch, dim_date,
    dim_customer (one row per customer version) and then fact_sales, which refers to them.

    Products and branches that an earlier run numbered keep their keys, new ones get the next.
    """
    sales = valid_sales(spark, root)
    labels = line_counts(sales, "product", "branch")
    tables = {"dim_product": _kept_keys(labels, "product", folder), "dim_branch": _kept_keys(labels, "branch", folder),
              "dim_date": date_dim(sales, "sale_date"), "dim_customer": customer_scd2(spark, root)}
    # The fact reads the dimensions as they were written, so their keys agree whatever is recomputed.
    written = {name: spark.read.parquet(sinks.commit_table(table, f"{folder}/{name}")) for name, table in tables.items()}
    fact = fact_rows(with_customer_version(sales, written["dim_customer"]), written["dim_product"], written["dim_branch"], "customer_version", "customer_city")
    sinks.commit_table(fact, f"{folder}/fact_sales")


WALK_IN = 1


def product_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that the same customers bought, with lift. The walk-in customer is many people
    and left out."""
    return affinity(valid_sales(spark, root).where(F.col("customer_id") != WALK_IN), "customer_id", "product")


# Cross-check SQL (DuckDB) for the retail marts, used by the tests to cross-check the jobs above.
_WS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"
RETAIL_CLEAN_SQL = rf"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC) AS rn FROM retail_txns
), cur AS (
  SELECT txn_id,
         upper(nullif(regexp_replace(product, '^{_WS}+|{_WS}+$', '', 'g'), '')) AS product,
         upper(nullif(regexp_replace(branch, '^{_WS}+|{_WS}+$', '', 'g'), '')) AS branch,
         quantity, coalesce(unit_price, 0.0) AS unit_price, sold_at, customer_id, loaded_at
  FROM ranked WHERE rn = 1
)
SELECT txn_id, product, branch, quantity, unit_price, round(unit_price * quantity, 2) AS line_total, sold_at,
       CAST(sold_at AS DATE) AS sale_date, customer_id, loaded_at,
       coalesce(product IS NOT NULL AND branch IS NOT NULL AND quantity >= 1 AND unit_price > 0
                AND sold_at IS NOT NULL AND sold_at <= loaded_at, false) AS is_valid
FROM cur
"""

_VALID = f"WITH rc AS ({RETAIL_CLEAN_SQL}), v AS (SELECT * FROM rc WHERE is_valid)"

CUSTOMER_RFM_SQL = _VALID + """
, a AS (SELECT customer_id, count(*) AS purchases, round(sum(line_total), 2) AS total, min(sale_date) AS first_date,
               max(sale_date) AS last_date FROM v WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT customer_id, purchases, total, round_even(total / purchases, 2) AS mean_ticket, first_date, last_date,
       CAST(DATE '2026-09-29' - last_date AS INT) AS recency_days,
       CASE WHEN total > 0 AND total <= 100 THEN 'Bronze' WHEN total > 100 AND total <= 1000 THEN 'Silver'
            WHEN total > 1000 THEN 'Gold' END AS segment
FROM a
"""

SEGMENT_SUMMARY_SQL = _VALID + """
, a AS (SELECT customer_id, count(*) AS purchases, sum(line_total) AS raw_total FROM v WHERE customer_id IS NOT NULL GROUP BY 1),
s AS (SELECT *, round(raw_total, 2) AS total,
             CASE WHEN round(raw_total, 2) > 0 AND round(raw_total, 2) <= 100 THEN 'Bronze'
                  WHEN round(raw_total, 2) > 100 AND round(raw_total, 2) <= 1000 THEN 'Silver'
                  WHEN round(raw_total, 2) > 1000 THEN 'Gold' END AS segment FROM a)
SELECT segment, count(*) AS n_customers, sum(purchases) AS purchases, sum(total) AS revenue,
       avg(raw_total / purchases) AS mean_ticket
FROM s WHERE segment IS NOT NULL GROUP BY 1
"""

CUSTOMER_FEATURES_SQL = _VALID + """
, c AS (SELECT * FROM v WHERE customer_id IS NOT NULL),
fp AS (SELECT customer_id, product, row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product) AS r
       FROM c GROUP BY 1, 2),
fb AS (SELECT customer_id, branch, row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, branch) AS r
       FROM c GROUP BY 1, 2),
a AS (SELECT customer_id, count(*) AS n_txns, sum(line_total) AS lifetime_value, avg(line_total) AS ticket_mean,
             min(line_total) AS ticket_min, max(line_total) AS ticket_max, sum(quantity) AS items_total,
             avg(quantity) AS items_mean, min(sale_date) AS first_date, max(sale_date) AS last_date,
             count(DISTINCT product) AS n_products, count(DISTINCT branch) AS n_branches FROM c GROUP BY 1)
SELECT a.customer_id, n_txns, lifetime_value, ticket_mean, ticket_min, ticket_max, items_total, items_mean, first_date,
       last_date, CAST(last_date - first_date AS INT) AS tenure_days, CAST(DATE '2026-09-29' - last_date AS INT) AS recency_days,
       n_products, fp.product AS favourite_product, n_branches, fb.branch AS favourite_branch,
       (DATE '2026-09-29' - last_date) <= 60 AS is_active,
       lifetime_value > avg(lifetime_value) OVER () AS is_high_value
FROM a LEFT JOIN fp ON fp.customer_id = a.customer_id AND fp.r = 1
       LEFT JOIN fb ON fb.customer_id = a.customer_id AND fb.r = 1
"""

CHURN_ABT_SQL = _VALID + """
, b AS (SELECT DISTINCT customer_id FROM buyers WHERE customer_id IS NOT NULL),
s AS (SELECT customer_id, count(*) AS purchases, sum(line_total) AS total, max(sale_date) AS last_date,
             count(*) FILTER (WHERE DATE '2026-09-29' - sale_date BETWEEN 1 AND 30) AS p30,
             count(*) FILTER (WHERE DATE '2026-09-29' - sale_date BETWEEN 1 AND 60) AS p60,
             count(*) FILTER (WHERE DATE '2026-09-29' - sale_date BETWEEN 1 AND 90) AS p90
      FROM v WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT b.customer_id, coalesce(purchases, 0) AS purchases, coalesce(total, 0.0) AS total,
       CAST(coalesce(DATE '2026-09-29' - last_date, 999) AS INT) AS recency_days,
       coalesce(p30, 0) AS purchases_30d, coalesce(p60, 0) AS purchases_60d, coalesce(p90, 0) AS purchases_90d,
       coalesce(purchases, 0) = 0 OR coalesce(DATE '2026-09-29' - last_date, 999) > 60 AS churned
FROM b LEFT JOIN s USING (customer_id)
"""

SALES_MONTHLY_REVENUE_SQL = _VALID + """
SELECT branch, strftime(sale_date, '%Y-%m') AS month, round(sum(line_total), 2) AS revenue, count(*) AS n_txns,
       count(DISTINCT customer_id) AS n_customers
FROM v GROUP BY 1, 2
"""

SALES_TOP_PRODUCTS_SQL = _VALID + """
, p AS (SELECT product, sum(line_total) AS revenue, sum(quantity) AS units FROM v GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product) AS INT) AS rank, product, revenue, units
FROM p ORDER BY revenue DESC, product LIMIT 10
"""

TOP_PRODUCTS_PER_BRANCH_SQL = _VALID + """
, p AS (SELECT branch, product, sum(line_total) AS revenue, sum(quantity) AS units FROM v GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY branch ORDER BY revenue DESC) AS INT) AS rank FROM p)
SELECT branch, product, rank, revenue, units FROM r WHERE rank <= 3
"""

BIG_SPENDERS_SQL = _VALID + """
SELECT customer_id, count(*) AS purchases, sum(line_total) AS total FROM v WHERE customer_id IS NOT NULL
GROUP BY 1 HAVING count(*) >= 5 AND sum(line_total) > 1000
"""

BRANCH_WEEKDAY_PIVOT_SQL = _VALID + """
SELECT branch,
  round(coalesce(sum(line_total) FILTER (WHERE isodow(sale_date) = 1), 0), 2) AS mon,
  round(coalesce(sum(line_total) FILTER (WHERE isodow(sale_date) = 2), 0), 2) AS tue,
  round(coalesce(sum(line_total) FILTER (WHERE isodow(sale_date) = 3), 0), 2) AS wed,
  round(coalesce(sum(line_total) FILTER (WHERE isodow(sale_date) = 4), 0), 2) AS thu,
  round(coalesce(sum(line_total) FILTER (WHERE isodow(sale_date) = 5), 0), 2) AS fri,
  round(coalesce(sum(line_total) FILTER (WHERE isodow(sale_date) = 6), 0), 2) AS sat,
  round(coalesce(sum(line_total) FILTER (WHERE isodow(sale_date) = 7), 0), 2) AS sun,
  round(sum(line_total), 2) AS total
FROM v GROUP BY 1
"""

DAILY_MEAN_DRIFT_SQL = _VALID + """
, d AS (SELECT sale_date, count(*) AS n_sales, avg(line_total) AS mean_amount FROM v GROUP BY 1),
l AS (SELECT *, lag(mean_amount) OVER (ORDER BY sale_date) AS prev_mean FROM d)
SELECT sale_date, n_sales, mean_amount, prev_mean,
       CASE WHEN prev_mean <> 0 THEN (mean_amount - prev_mean) / prev_mean * 100 END AS change_pct,
       coalesce(abs(CASE WHEN prev_mean <> 0 THEN (mean_amount - prev_mean) / prev_mean * 100 END) > 20, false) AS drift
FROM l
"""

SALES_ORPHAN_CHECK_SQL = _VALID + """
, k AS (SELECT DISTINCT customer_id FROM buyers WHERE customer_id IS NOT NULL)
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE k.customer_id IS NULL) AS orphan_rows,
       count(*) FILTER (WHERE v.customer_id IS NULL) AS null_key_rows,
       count(DISTINCT v.customer_id) FILTER (WHERE k.customer_id IS NULL) AS orphan_keys
FROM v LEFT JOIN k ON v.customer_id = k.customer_id
"""

SALES_PRODUCT_DIM_SQL = _VALID + """
SELECT row_number() OVER (ORDER BY product) AS product_key, product, count(*) AS n_lines FROM v
WHERE product IS NOT NULL GROUP BY product
"""

SALES_DATE_DIM_SQL = _VALID + """
SELECT DISTINCT CAST(strftime(sale_date, '%Y%m%d') AS INT) AS date_key, sale_date AS date, year(sale_date) AS year,
       quarter(sale_date) AS quarter, month(sale_date) AS month, day(sale_date) AS day,
       strftime(sale_date, '%B') AS month_name, strftime(sale_date, '%A') AS day_name,
       CAST(isodow(sale_date) AS INT) AS iso_weekday, isodow(sale_date) >= 6 AS is_weekend
FROM v
"""

SALES_FACT_SQL = _VALID + """
, p AS (SELECT product, row_number() OVER (ORDER BY product) AS product_key FROM (SELECT DISTINCT product FROM v)),
b AS (SELECT branch, row_number() OVER (ORDER BY branch) AS branch_key FROM (SELECT DISTINCT branch FROM v))
SELECT txn_id, product_key, branch_key, CAST(strftime(sale_date, '%Y%m%d') AS INT) AS date_key, customer_id, quantity,
       unit_price, line_total AS amount
FROM v JOIN p USING (product) JOIN b USING (branch)
"""
