"""Items that the same buyers took: pair counts and lift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def affinity(rows: DataFrame, buyer: str, item: str) -> DataFrame:
    """One row per pair of different items that at least one buyer took both of: ``<item>_a`` before
    ``<item>_b`` in byte order, n_both, n_a, n_b (buyers) and lift, ``n_both * N / (n_a * n_b)`` with N
    buyers in all. NULL buyers and items are left out; taking an item again changes nothing.

    Buyers with the same basket are counted before its pairs are listed, and pairs are added up before
    they are shuffled, so the work grows with the variety of baskets and not with the rows.
    """
    a, b = f"{item}_a", f"{item}_b"
    taken = rows.select(buyer, item).where(F.col(buyer).isNotNull() & F.col(item).isNotNull()).distinct()
    baskets = taken.groupBy(buyer).agg(F.array_sort(F.collect_list(item)).alias("_items"))
    baskets = baskets.groupBy("_items").agg(F.count(F.lit(1)).alias("_n")).persist()
    single = baskets.select(F.explode("_items").alias(item), "_n").groupBy(item).agg(F.sum("_n").alias("n"))
    # An item with those after it, one row each, keeps the list of pairs out of memory.
    first = baskets.select("_n", "_items", F.posexplode("_items").alias("_i", a))
    pairs = first.select("_n", a, F.explode(F.slice("_items", F.col("_i") + 2, F.size("_items"))).alias(b))
    pairs = pairs.groupBy(a, b).agg(F.sum("_n").alias("n_both"))
    total = baskets.select(F.sum("_n")).scalar()
    out = pairs.join(single.toDF(a, "n_a"), a).join(single.toDF(b, "n_b"), b)
    return out.select(a, b, "n_both", "n_a", "n_b", (F.col("n_both") * total / (F.col("n_a") * F.col("n_b"))).cast("double").alias("lift"))
