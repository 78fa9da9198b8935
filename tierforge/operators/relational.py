"""Relational building blocks: latest row per key, top-k lists, shares, counts with levels.

Design notes for scale:

* ``latest_per_key`` is a ``groupBy`` with ``max_by(struct(row…), struct(order…))``. Unlike
  ``row_number()`` over a window it aggregates partially before the shuffle, so a key that
  holds a third of all rows is reduced map-side instead of landing whole in one task.
* Shares of a total use an uncorrelated scalar subquery (computed once, broadcast as a
  literal) instead of an unpartitioned ``SUM() OVER ()`` window or a cross join.
* Top-k uses ``orderBy().limit()`` which plans as ``TakeOrderedAndProject``: every task keeps
  its own k best rows and only those reach the final merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierforge.functions.dates import ntz_lit


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest (NULLs lose).

    To prefer the smallest value of a tie-breaker, pass its negation (numeric columns).
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    order_key = F.struct(*[_c(o).alias(f"_o{i}") for i, o in enumerate(order)])
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), order_key)
    out = df.groupBy(*keys).agg(best.alias("_best"))
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload]).select(*df.columns)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is smallest (NULLs win only if all are NULL)."""
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    order_key = F.struct(*[_c(o).alias(f"_o{i}") for i, o in enumerate(order)])
    best = F.min_by(F.struct(*[F.col(c) for c in payload]), order_key)
    out = df.groupBy(*keys).agg(best.alias("_best"))
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload]).select(*df.columns)


def earliest_passing_per_key(df: DataFrame, keys: Sequence[str], order: Column | str, passing: Column) -> DataFrame:
    """One row per ``keys`` among the rows where ``passing`` holds: the one with the smallest ``order``.

    Failing rows get a NULL ordering key, which ``min_by`` skips, and groups without a passing
    row are dropped after the aggregate. Keeping the predicate out of a pre-aggregate filter
    stops Catalyst from pushing it below the projection that parses the rows, where every
    reference would parse the payload again.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    ok = F.coalesce(passing, F.lit(False))
    best = F.min_by(F.struct(*[F.col(c) for c in payload]), F.when(ok, _c(order)))
    out = df.groupBy(*keys).agg(best.alias("_best"), F.count_if(ok).alias("_n_ok")).where(F.col("_n_ok") > 0)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload]).select(*df.columns)


def ranked_list(df: DataFrame, list_name: str, measure: Column | str, k: int | None, descending: bool,
                id_col: str, value_name: str = "value", extra: Sequence[str] = ()) -> DataFrame:
    """Top (or bottom) ``k`` rows by ``measure``; NULL measures never qualify; ties by ``id_col``.

    Returns ``list, position, <id_col>, <extra…>, value``. ``k=None`` keeps every qualifying row
    (positions still follow the order).
    """
    m = _c(measure)
    base = df.select(F.col(id_col), *[F.col(e) for e in extra], m.alias(value_name)).where(F.col(value_name).isNotNull())
    o = F.col(value_name).desc() if descending else F.col(value_name).asc()
    if k is not None:
        base = base.orderBy(o, F.col(id_col).asc()).limit(k)
    # The window runs over at most k rows when k is given.
    w = Window.orderBy(o, F.col(id_col).asc())
    return base.select(
        F.lit(list_name).alias("list"),
        F.row_number().over(w).cast("int").alias("position"),
        F.col(id_col),
        *[F.col(e) for e in extra],
        F.col(value_name),
    )


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, ties: str = "rank",
                    rank_name: str = "rank") -> DataFrame:
    """Rows ranked ≤ n within each group; ``ties='rank'`` keeps ties (competition ranking),
    ``'row_number'`` cuts them. Spark plans the filter as a ``WindowGroupLimit`` before the sort."""
    w = Window.partitionBy(*keys).orderBy(*order)
    fn = F.rank() if ties == "rank" else F.row_number()
    return df.withColumn(rank_name, fn.over(w).cast("int")).where(F.col(rank_name) <= n)


def as_of_join(rows: DataFrame, versions: DataFrame, key: str, at: str, values: dict[str, str], start: str = "valid_from",
               end: str = "valid_to", spread: int = 16) -> DataFrame:
    """``rows`` with ``values`` (new name → column of ``versions``) of the version of the same ``key`` that
    held at the time ``at``: ``start <= at`` and ``at < end``, or no ``end``. NULL where none did.

    The few versions of a key become one array that is searched for each row, so rows never multiply.
    Rows of one key are dealt over ``spread`` tasks, each with its own copy of the array, so a key with
    a large share of all rows is no burden for one of them.
    """
    packed = versions.groupBy(key).agg(F.collect_list(F.struct(
        F.col(start).alias("start"), F.col(end).alias("end"), *[F.col(c).alias(name) for name, c in values.items()])).alias("_versions"))
    packed = packed.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(at), F.lit(spread)).cast("int")).join(packed, [key, "_part"], "left")
    held = F.get(F.filter("_versions", lambda v: (v["start"] <= F.col(at)) & (v["end"].isNull() | (F.col(at) < v["end"]))), F.lit(0))
    return dealt.withColumn("_held", held).select(*rows.columns, *[F.col(f"_held.{name}") for name in values])


def snapshot_as_of(df: DataFrame, ts_col: str, at) -> DataFrame:
    """Rows of the newest snapshot at or before ``at``; the newest overall when none is."""
    at_c = ntz_lit(at)
    s_before = df.where(F.col(ts_col) <= at_c).select(F.max(ts_col)).scalar()
    s_all = df.select(F.max(ts_col)).scalar()
    return df.where(F.col(ts_col) == F.coalesce(s_before, s_all))
