"""Slowly changing dimensions and change detection.

Version detection is a window over one entity's rows (partitioned by the business key), so
the work splits by entity; the history merge only re-reads each entity's open version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_hash(cols: Sequence[Column | str]) -> Column:
    """SHA-256 of the JSON form of the tracked values; NULL-safe and order-sensitive by column."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols])), 256)


def row_hash_changes(old: DataFrame, new: DataFrame, keys: Sequence[str], tracked: Sequence[Column]) -> DataFrame:
    """Keys new in ``new`` ('new') or whose tracked hash differs from ``old`` ('changed')."""
    o = old.select(*keys, row_hash(tracked).alias("_old"))
    n = new.select(*keys, row_hash(tracked).alias("_new"))
    j = n.join(o, list(keys), "left")
    change = F.when(F.col("_old").isNull(), "new").when(F.col("_old") != F.col("_new"), "changed")
    return j.select(*keys, change.alias("change")).where(F.col("change").isNotNull())


def scd2_versions(rows: DataFrame, key: str, tracked: Sequence[str], at: str, order: Sequence[Column],
                  compare: dict | None = None) -> DataFrame:
    """One row per version: a row starts a version when its tracked values differ from the
    previous row's (NULL equals NULL). ``compare`` maps a tracked column to the expression it is
    compared by (e.g. case-insensitive names). Returns key, version, tracked…, valid_from,
    valid_to, is_current."""
    compare = compare or {}
    w = Window.partitionBy(key).orderBy(*order)
    same = None
    for c in tracked:
        expr = compare.get(c, F.col(c))
        eq = F.lag(expr).over(w).eqNullSafe(expr)
        same = eq if same is None else same & eq
    first = F.lag(F.lit(1)).over(w).isNull()
    starts = rows.withColumn("_start", first | ~same).where("_start")
    wv = Window.partitionBy(key).orderBy(*order)
    nxt = F.lead(at).over(wv)
    return starts.select(
        key, F.row_number().over(wv).cast("int").alias("version"), *tracked, F.col(at).alias("valid_from"),
        nxt.alias("valid_to"), nxt.isNull().alias("is_current"))


def scd2_history(rows: DataFrame, key: str, tracked: Sequence[str], at: str, order_cols: Sequence[str],
                 compare: dict | None = None) -> DataFrame:
    """``scd2_versions`` for a stored history: each version also keeps the ``deliveries`` behind it.

    A change that arrives late can split a version in two, and the second half then begins with the
    delivery that next confirmed the old values. Only the deliveries tell when that was.
    """
    order = [F.col(c) for c in order_cols]
    versions = scd2_versions(rows, key, tracked, at, order, compare)
    starts = versions.select(key, "version", F.struct(*[F.col("valid_from").alias(c) if c == at else F.col(c) for c in order_cols]).alias("_from"))
    # Each delivery belongs to the last version that does not start after it.
    per_key = starts.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("_from", "version"))).alias("_starts"))
    delivery = F.struct(*dict.fromkeys([at, *tracked, *order_cols]))
    place = F.struct(*order_cols)
    owned = rows.join(per_key, key).select(
        key, delivery.alias("_d"), F.element_at(F.filter("_starts", lambda s: s["_from"] <= place), -1)["version"].alias("version"))
    return versions.join(owned.groupBy(key, "version").agg(F.sort_array(F.collect_set("_d")).alias("deliveries")), [key, "version"])


def merge_scd2(history: DataFrame, batch: DataFrame, key: str, tracked: Sequence[str], at: str,
               order_cols: Sequence[str], compare: dict | None = None) -> DataFrame:
    """Merge new change rows into a stored history, in whatever order they arrive.

    The versions of each touched key are derived anew from its stored deliveries and the new rows, so
    any order of arrival gives the history that one build over all rows gives. A history without
    ``deliveries`` (see ``scd2_history``) knows only when its versions began: late rows then split
    versions, but a later confirmation of the old values is lost.
    """
    touched = batch.select(key).distinct()
    untouched = history.join(touched, key, "left_anti")
    stored = history.join(touched, key, "left_semi")
    columns = [key, *dict.fromkeys([at, *tracked, *order_cols])]
    if "deliveries" in history.columns:
        rows = stored.select(key, F.inline("deliveries")).select(*columns).unionByName(batch.select(*columns))
        fresh = scd2_history(rows, key, tracked, at, order_cols, compare)
    else:
        known = [F.col("valid_from").alias(c) if c == at else F.col(c) if c in history.columns else F.lit(None).cast(batch.schema[c].dataType).alias(c)
                 for c in columns]
        rows = stored.select(*known).unionByName(batch.select(*columns))
        fresh = scd2_versions(rows, key, tracked, at, [F.col(c) for c in order_cols], compare)
    return untouched.unionByName(fresh.select(*history.columns))


def scd3_previous(versions: DataFrame, key: str, col: str, at: str = "valid_from") -> DataFrame:
    """Current value of ``col`` and the one before it, with the time the current value took over."""
    cur = versions.where("is_current").select(key, F.col(col).alias(f"current_{col}"))
    j = versions.join(cur, key)
    differs = ~F.col(col).eqNullSafe(F.col(f"current_{col}"))
    last_diff = j.where(differs).groupBy(key).agg(F.max_by(F.struct(F.col("version"), F.col(col)), "version").alias("_d"))
    j2 = j.join(last_diff, key, "left")
    changed_at = j2.where(F.col("_d").isNotNull() & (F.col("version") > F.col("_d.version"))).groupBy(key).agg(
        F.min(at).alias(f"{col}_changed_at"))
    out = cur.join(last_diff, key, "left").join(changed_at, key, "left")
    return out.select(key, f"current_{col}", F.col(f"_d.{col}").alias(f"previous_{col}"), f"{col}_changed_at")
