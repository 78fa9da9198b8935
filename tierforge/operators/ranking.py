"""Global positions without a single-partition window.

``dense_keys`` numbers distinct values 1..n in sort order and ``exact_quantiles`` reads
interpolated order statistics. Both range-partition the (already reduced) values, count
rows per partition, turn the counts into offsets on the driver (one number per partition,
so bounded by the partition count, not the data), and add the offset back to each
partition's local position. The intermediate frame is checkpointed so both passes see the
same partitioning even if an executor is lost in between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierforge.session import checkpoint_root

_LOCAL_BITS = 33


def _partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))


def _ranged(df: DataFrame, order: Sequence[str]) -> DataFrame:
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(_partitions(df), *order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    ranged = ranged.withColumn("_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    return ranged.checkpoint(eager=True)


def _offsets(ranged: DataFrame, weight: str | None) -> DataFrame:
    w = F.sum(weight) if weight else F.count(F.lit(1))
    sizes = ranged.groupBy("_pid").agg(w.alias("_n")).collect()
    run, rows = 0, []
    for r in sorted(sizes, key=lambda r: r["_pid"]):
        rows.append((int(r["_pid"]), run))
        run += int(r["_n"] or 0)
    spark = ranged.sparkSession
    return spark.createDataFrame(rows or [(0, 0)], "_pid long, _offset long")


def dense_keys(values: DataFrame, col: str, key_name: str) -> DataFrame:
    """Distinct non-NULL values of ``col`` numbered 1..n in ascending (UTF-8 byte) order."""
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    ranged = _ranged(distinct, [col])
    offsets = _offsets(ranged, None)
    out = ranged.join(F.broadcast(offsets), "_pid").select(
        (F.col("_offset") + F.col("_local") + 1).cast("bigint").alias(key_name), F.col(col)
    )
    return out


def extend_keys(existing: DataFrame, values: DataFrame, col: str, key_name: str) -> DataFrame:
    """Incremental surrogate keys: stored values keep their keys, new values get max+1.. in sort order."""
    new = values.select(col).where(F.col(col).isNotNull()).distinct().join(existing.select(col), col, "left_anti")
    base = existing.select(F.coalesce(F.max(key_name), F.lit(0)).alias("m")).scalar()
    fresh = dense_keys(new, col, "_k").select((F.col("_k") + base).cast("bigint").alias(key_name), F.col(col))
    return existing.select(key_name, col).unionByName(fresh)


def exact_quantiles(df: DataFrame, col: str, qs: Sequence[float]) -> dict:
    """Linear-interpolated quantiles at position (n − 1)·q of the sorted non-NULL values.

    Values are first reduced to (value, multiplicity), so repeated values cost nothing.
    Returns ``{"n": n, q: value, …}``; quantiles are None when n is 0.
    """
    counts = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull()).groupBy("v").agg(
        F.count(F.lit(1)).alias("w")
    )
    ranged = _ranged(counts, ["v"])
    offsets = _offsets(ranged, "w")
    w = Window.partitionBy("_pid").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = ranged.join(F.broadcast(offsets), "_pid").withColumn("_end", F.col("_offset") + F.sum("w").over(w))
    cum = cum.withColumn("_start", F.col("_end") - F.col("w"))
    n = ranged.agg(F.sum("w")).first()[0] or 0
    out = {"n": int(n)}
    if n == 0:
        return {**out, **{q: None for q in qs}}
    positions = {}
    for q in qs:
        pos = (n - 1) * q
        lo = int(pos // 1)
        positions[q] = (lo, min(lo + 1, n - 1), pos - lo)
    wanted = sorted({p for lo, hi, _ in positions.values() for p in (lo, hi)})
    cond = None
    for p in wanted:
        c = (F.col("_start") <= p) & (F.col("_end") > p)
        cond = c if cond is None else cond | c
    rows = cum.where(cond).select("v", "_start", "_end").collect()

    def at(p):
        for r in rows:
            if r["_start"] <= p < r["_end"]:
                return r["v"]
        return None

    for q, (lo, hi, frac) in positions.items():
        a, b = at(lo), at(hi)
        out[q] = a + (b - a) * frac
    return out


def row_number_in_groups(df: DataFrame, groups: Sequence[str], order: Sequence[str], name: str = "rn") -> DataFrame:
    """1-based position of each row within its group in ``order``, without one task per group.

    Rows are range-partitioned on (groups…, order…), so a large group spans many tasks;
    per-(partition, group) counts become running offsets on the driver (one number per
    partition and group it touches).
    """
    keys = [*groups, *order]
    ranged = _ranged(df, keys)
    sizes = ranged.groupBy("_pid", *groups).agg(F.count(F.lit(1)).alias("_n"),
                                                F.min("_local").alias("_first")).collect()
    running: dict = {}
    rows = []
    for r in sorted(sizes, key=lambda r: r["_pid"]):
        g = tuple(r[c] for c in groups)
        start = running.get(g, 0)
        rows.append((int(r["_pid"]), *g, start - int(r["_first"])))
        running[g] = start + int(r["_n"])
    schema = ranged.select("_pid", *groups).schema.add("_offset", "long")
    offsets = ranged.sparkSession.createDataFrame(rows, schema)
    cond = [ranged["_pid"] == offsets["_pid"]] + [ranged[c].eqNullSafe(offsets[c]) for c in groups]
    j = ranged.join(F.broadcast(offsets), cond).select(ranged["*"], offsets["_offset"])
    return j.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint")).drop("_mid", "_pid", "_local", "_offset")


def exact_quantiles_by_column(df: DataFrame, columns: Sequence[str], qs: Sequence[float]) -> dict:
    """``exact_quantiles`` for several columns in one pass: values are unpivoted into
    (column, value, multiplicity), range-partitioned on (column, value) and offset per column.
    Returns ``{column: {"n": n, q: value, …}}``."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot([], list(columns), "_c", "v")
    counts = long.where(F.col("v").isNotNull()).groupBy("_c", "v").agg(F.count(F.lit(1)).alias("w"))
    ranged = _ranged(counts, ["_c", "v"])
    sizes = ranged.groupBy("_pid", "_c").agg(F.sum("w").alias("_n")).collect()
    running: dict = {}
    rows = []
    for r in sorted(sizes, key=lambda r: r["_pid"]):
        rows.append((int(r["_pid"]), r["_c"], running.get(r["_c"], 0)))
        running[r["_c"]] = running.get(r["_c"], 0) + int(r["_n"])
    spark = ranged.sparkSession
    offsets = spark.createDataFrame(rows or [(0, "", 0)], "_pid long, _c string, _offset long")
    w = Window.partitionBy("_pid", "_c").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = ranged.join(F.broadcast(offsets), ["_pid", "_c"]).withColumn("_end", F.col("_offset") + F.sum("w").over(w))
    cum = cum.withColumn("_start", F.col("_end") - F.col("w"))
    plan = {}
    cond = None
    for c in columns:
        n = running.get(c, 0)
        plan[c] = {}
        for q in qs:
            if n == 0:
                continue
            pos = (n - 1) * q
            lo = int(pos // 1)
            plan[c][q] = (lo, min(lo + 1, n - 1), pos - lo)
            for p in {lo, min(lo + 1, n - 1)}:
                cc = (F.col("_c") == c) & (F.col("_start") <= p) & (F.col("_end") > p)
                cond = cc if cond is None else cond | cc
    hits = cum.where(cond).select("_c", "v", "_start", "_end").collect() if cond is not None else []
    out = {}
    for c in columns:
        res = {"n": running.get(c, 0)}

        def at(p, col=c):
            for r in hits:
                if r["_c"] == col and r["_start"] <= p < r["_end"]:
                    return r["v"]
            return None

        for q in qs:
            if q not in plan[c]:
                res[q] = None
                continue
            lo, hi, frac = plan[c][q]
            a, b = at(lo), at(hi)
            res[q] = a + (b - a) * frac
        out[c] = res
    return out
