"""Column profiling in a few passes over all rows (no sampling).

Per-column statistics come from the cells as (column, value) and counts per value,
instead of one job per column. Exact quantiles use the range-partitioned
offsets of ``operators.ranking``; approximate ones use Spark's Greenwald-Khanna sketch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierforge.functions.dates import parse_flexible_date, parse_iso_ts
from tierforge.functions.mathx import numeric_text
from tierforge.functions.text import blank_as_null
from tierforge.operators.ranking import exact_quantiles_by_column

#: Rows whose distinct values one task holds at a time.
ROWS_PER_TASK = 250_000
QUANTILES = (0.01, 0.05, 0.25, 0.50, 0.75, 0.95, 0.99)
QUANTILE_NAMES = ("p01", "p05", "p25", "p50", "p75", "p95", "p99")


def blank_text_as_null(df: DataFrame) -> DataFrame:
    """Every text column trimmed, blank → NULL; other columns unchanged."""
    return df.select(*[blank_as_null(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
                       for f in df.schema.fields])


def value_counts(df: DataFrame) -> DataFrame:
    """(column, value, n): how often each text form stands in each column, NULL included.

    Columns of nearly unique values leave little to combine, so a task holds about as many counts as it
    has cells. Rows are therefore dealt over tasks of at most about ``ROWS_PER_TASK``, counted there, and only these counts
    are brought together by value. The number of tasks grows with the table, what one of them holds does not,
    and a very frequent value arrives as one count from each task.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))
    dealt = df.withColumn("_task", F.pmod(F.xxhash64(*df.columns), F.lit(tasks)).cast("int")).repartitionById(tasks, F.col("_task"))
    # Unlike unpivot, inline leaves the rows where they are known to be, so that counting needs no shuffle.
    cells = dealt.select("_task", F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in df.columns])))
    own = cells.groupBy("_task", "column", "value").agg(F.count(F.lit(1)).alias("n"))
    return own.repartition(tasks, "column", "value").groupBy("column", "value").agg(F.sum("n").alias("n"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: rows, NULL cells, null rate, distinct values, distinct ratio, top value share."""
    clean = blank_text_as_null(df)
    n_rows = clean.select(F.count(F.lit(1))).scalar()
    counts = value_counts(clean).where(F.col("value").isNotNull())
    per = counts.groupBy("column").agg(F.sum("n").alias("_filled"), F.count(F.lit(1)).alias("n_distinct"),
                                       F.max("n").alias("_top"))
    cols = clean.sparkSession.createDataFrame([(c,) for c in clean.columns], "column string")
    j = cols.join(per, "column", "left")
    filled = F.coalesce("_filled", F.lit(0))
    nulls = (n_rows - filled).cast("bigint")
    return j.select(
        "column", n_rows.cast("bigint").alias("n_rows"), nulls.alias("nulls"), F.try_divide(nulls, n_rows).alias("null_rate"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        F.try_divide(F.coalesce("n_distinct", F.lit(0)), n_rows).alias("distinct_ratio"),
        F.when(filled > 0, F.col("_top") / filled).alias("top_share"))


def profile_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact numeric profile: moments, extremes, interpolated percentiles and 1.5·IQR outliers."""
    spark = df.sparkSession
    moments = df.agg(*[e for c in columns for e in (
        F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__std"),
        F.min(F.col(c).cast("double")).alias(f"{c}__min"), F.max(F.col(c).cast("double")).alias(f"{c}__max"))]).first()
    rows = []
    fences = {}
    quantiles = exact_quantiles_by_column(df, columns, QUANTILES)
    for c in columns:
        q = quantiles[c]
        qv = [q[x] for x in QUANTILES]
        p25, p75 = q[0.25], q[0.75]
        iqr = None if p25 is None else p75 - p25
        fences[c] = (iqr, p25, p75)
        rows.append([c, moments[f"{c}__n"], moments[f"{c}__mean"], moments[f"{c}__std"], moments[f"{c}__min"], *qv,
                     moments[f"{c}__max"]])
    outlier_aggs = []
    for c in columns:
        iqr, p25, p75 = fences[c]
        if iqr is None or iqr == 0:
            outlier_aggs.append(F.lit(0).cast("bigint").alias(c))
        else:
            v = F.col(c).cast("double")
            outlier_aggs.append(F.count_if((v < p25 - 1.5 * iqr) | (v > p75 + 1.5 * iqr)).alias(c))
    outliers = df.agg(*outlier_aggs).first()
    schema = ("column string, n bigint, mean double, std double, min double, p01 double, p05 double, p25 double, "
              "p50 double, p75 double, p95 double, p99 double, max double, outliers bigint")

    def num(x):
        return None if x is None else float(x)

    data = [(r[0], int(r[1]), *[num(x) for x in r[2:]], int(outliers[r[0]])) for r in rows]
    return spark.createDataFrame(data, schema)


def profile_numeric_approx(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (rank error ≤ n / accuracy); n, min and max exact."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot([], list(columns), "column", "v")
    long = long.where(F.col("v").isNotNull())
    g = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("min"), F.max("v").alias("max"),
        F.percentile_approx("v", list(QUANTILES), accuracy).alias("_q"))
    return g.select("column", "n", "min", "max", *[F.col("_q")[i].alias(n) for i, n in enumerate(QUANTILE_NAMES)])


def approx_distinct(df: DataFrame, table_name: str, columns: Sequence[str] | None = None, lg_k: int = 15) -> DataFrame:
    """Distinct counts per column from HyperLogLog sketches (DataSketches, 2^lg_k buckets, about
    0.6 % standard error at the default) and the exact row count. Values are hashed in their
    text form, so text is compared exactly; sketches merge across partitions without a shuffle
    of values."""
    cols = list(columns or df.columns)
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"),
                 *[F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c).cast("string"), lg_k)).alias(c) for c in cols])
    long = agg.unpivot(["n_rows"], cols, "column", "approx_distinct")
    return long.select(F.lit(table_name).alias("table_name"), "column", "n_rows",
                       F.col("approx_distinct").cast("bigint").alias("approx_distinct"))


DATE_START = r"^(\d{4}-\d{1,2}-\d{1,2}|\d{1,2}/\d{1,2}/\d{2,4}|\d{1,2}-\d{1,2}-\d{2,4}|\d{4}/\d{1,2}/\d{1,2})"


def reads_as_date(s: Column) -> Column:
    ymd_slash = r"^(\d{4})/(\d{1,2})/(\d{1,2})$"
    alt = F.regexp_replace(s, r"^(\d{4})/(\d{1,2})/(\d{1,2})$", "$1-$2-$3")
    return (parse_flexible_date(s).isNotNull() | parse_iso_ts(s).isNotNull()
            | (s.rlike(ymd_slash) & parse_flexible_date(alt).isNotNull()))


def infer_column_roles(df: DataFrame) -> DataFrame:
    """date_like / numeric / categorical per column, from all values, plus an id-like flag."""
    numeric_types = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    typed = {f.name: isinstance(f.dataType, numeric_types) for f in df.schema.fields}
    v, n = F.col("value"), F.col("n")

    def rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, n).otherwise(0))

    # Each distinct value is looked at once and counts for all its rows.
    per = value_counts(blank_text_as_null(df)).groupBy("column").agg(
        F.sum(n).alias("_rows"), rows_where(v.isNotNull()).alias("_filled"),
        rows_where(v.rlike(DATE_START)).alias("_match"), rows_where(numeric_text(v).isNotNull()).alias("_num"),
        rows_where(reads_as_date(v)).alias("_date"), F.count(v).alias("_distinct"))
    match = F.when(F.col("_filled") > 0, F.col("_match") / F.col("_filled")).otherwise(F.lit(0.0))
    num = F.col("_num") / F.col("_rows")
    date = F.when(match >= 0.6, F.col("_date") / F.col("_rows")).otherwise(F.lit(0.0))
    spark = df.sparkSession
    types = spark.createDataFrame([(c, typed[c], i) for i, c in enumerate(df.columns)], "column string, _typed boolean, _pos int")
    j = per.join(types, "column")
    role = F.when((date >= 0.8) & (num < 0.9), "date_like").when(F.col("_typed") | (num >= 0.8), "numeric").otherwise("categorical")
    return j.select("column", role.alias("role"),
                    ((role != "date_like") & (F.col("_distinct") / F.col("_rows") >= 0.95)).alias("is_id_like"), "_pos")


def pick_business_key(roles: DataFrame, profile: DataFrame, target: float = 0.15) -> DataFrame:
    """First date-like column + the categorical nearest ``target`` distinct ratio; else the two
    nearest categoricals; else an empty array. Ties go to the smaller column name."""
    j = roles.join(profile.select("column", "distinct_ratio"), "column")
    near = F.struct(F.abs(F.col("distinct_ratio") - target).alias("d"), F.col("column").alias("c"))
    agg = j.agg(
        F.array_sort(F.collect_list(F.when(F.col("role") == "categorical", near))).alias("_cats"),
        F.min(F.when(F.col("role") == "date_like", F.struct("_pos", "column"))).alias("_date"))
    cats = F.transform(F.col("_cats"), lambda s: s["c"])
    key = (F.when(F.col("_date").isNotNull() & (F.size(cats) >= 1), F.array(cats[0], F.col("_date.column")))
           .when(F.size(cats) >= 2, F.slice(cats, 1, 2))
           .otherwise(F.array().cast("array<string>")))
    return agg.select(key.alias("key_columns"))


def trust_score(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    clean = blank_text_as_null(df)
    n_cols = len(clean.columns)
    null_cells = sum(F.count_if(F.col(c).isNull()) for c in clean.columns)
    base = clean.agg(F.count(F.lit(1)).alias("n_rows"), null_cells.alias("null_cells"))
    distinct_rows = clean.distinct().select(F.count(F.lit(1))).scalar()
    if key_columns:
        distinct_keys = clean.select(*key_columns).distinct().select(F.count(F.lit(1))).scalar()
        dup_keys = F.col("n_rows") - distinct_keys
    else:
        dup_keys = F.lit(0)
    out = base.select("n_rows", F.col("null_cells").cast("bigint").alias("null_cells"),
                      (F.col("n_rows") - distinct_rows).cast("bigint").alias("duplicate_rows"),
                      dup_keys.cast("bigint").alias("duplicate_key_rows"))
    rows = F.col("n_rows")
    score = 100 * (1 - 0.6 * F.col("null_cells") / (rows * n_cols) - 0.25 * F.col("duplicate_rows") / rows
                   - 0.15 * F.col("duplicate_key_rows") / rows)
    return out.withColumn("trust_score", F.when(rows > 0, F.greatest(F.lit(0.0), score)))


def fingerprint(df: DataFrame) -> DataFrame:
    """Order-insensitive digest: per-row SHA-256 of the row's JSON, summed in four 60-bit lanes."""
    names = ",".join(df.columns)
    h = F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}), 256)
    lanes = [F.conv(F.substring(h, 1 + 15 * i, 15), 16, 10).cast("decimal(38,0)") for i in range(4)]
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"), *[F.sum(lanes[i]).alias(f"_s{i}") for i in range(4)])
    digest = F.sha2(F.concat_ws("|", F.lit(names), F.col("n_rows").cast("string"),
                                *[F.coalesce(F.col(f"_s{i}").cast("string"), F.lit("0")) for i in range(4)]), 256)
    return agg.select("n_rows", F.lit(len(df.columns)).alias("n_cols"), F.lit(names).alias("column_names"),
                      digest.alias("digest"))


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        df = spark.read.parquet(path)
        return df if df.schema is not None else None
    except Exception:
        return None
