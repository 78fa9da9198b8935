"""What each text filter removes, for every order in which the filters could run.

Every document becomes one bit for each filter that it fails, and documents with the same bits are
counted together: a mask cell. A recursive query then builds all orders of the filters one letter
at a time. Each level meets the cells, knows from the bits applied so far which of them are gone,
and says what its own filter does to the rest. The texts are read once, whatever the number of orders.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierforge.llm.common import stored
from tierforge.llm.slices import word_slices
from tierforge.sources.tables import read_table

#: A: too few words. B: too few different words. C: too many capitals. D: holds a symbol. E: a copy.
FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT, MAX_CAPITALS = 200, 50, 2
_CAPITALS, _SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"

#: Orders of the filters, built by one unused letter per level. Each level takes the mask cells along and
#: tells for each whether its filter removes it or another one has before.
STEPS_SQL = """
WITH RECURSIVE steps (prefix, step, bit, before, applied, mask) AS (
    SELECT '', 0, 0, 0, 0, mask FROM {cells}
    UNION ALL
    SELECT concat(prefix, substring(:filters, k, 1)), step + 1, shiftleft(1, k - 1), applied, applied | shiftleft(1, k - 1), mask
    FROM steps LATERAL VIEW explode(filter(sequence(1, length(:filters)), k -> applied & shiftleft(1, k - 1) = 0)) AS k
)
SELECT prefix, step, substring(prefix, step, 1) AS letter, mask,
       mask & applied = 0 AS kept,
       mask & bit <> 0 AND mask & before = 0 AS removed,
       mask & bit <> 0 AND mask & before <> 0 AS redundant,
       mask = bit AS unique_fails
FROM steps WHERE step > 0
"""


def text_failures(text: str) -> int:
    """The bits of filters A to D that a text fails."""
    data, n, distinct = text.encode("utf-8", "surrogatepass"), 0, set()
    for part in word_slices(data):
        words = part.split()
        n += len(words)
        distinct.update(words)
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    return ((n < MIN_WORDS) | (100 * len(distinct) < MIN_DISTINCT * n) << 1 | (100 * capitals > MAX_CAPITALS * len(text)) << 2
            | (len(data.translate(None, _SYMBOLS)) < len(data)) << 3)


def failure_masks(docs: DataFrame) -> DataFrame:
    """doc_id, part (its source, empty for NULL) and mask (a bit per filter it fails) of each row of
    ``docs`` (doc_id, source, text)."""
    @F.pandas_udf("int")
    def fails(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(text_failures).astype("i4")

    text = F.coalesce("text", F.lit(""))
    own = stored(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), fails(text).alias("mask"),
                             F.unhex(F.sha2(text, 256)).alias("key")), "text-failures")
    # The first document of each text, found by its id: copies of one text never meet in one task.
    first = own.groupBy("key").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null").select("doc_id", F.col("key").alias("first"))
    joined = own.join(first, "doc_id", "left")
    copy = F.col("doc_id").isNotNull() & ~F.coalesce(F.col("first") == F.col("key"), F.lit(False))
    return joined.select("doc_id", "part", F.col("mask").bitwiseOR(F.when(copy, 16).otherwise(0)).alias("mask"))


def audit_orders(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """The work of each filter at each step of each order, for ``cells`` (part, mask, n, good, toxic).

    Bit k of a mask stands for the k-th letter of ``filters``. See ``audit_filters`` for the columns.
    """
    spark = cells.sparkSession
    # All masks there can be, so that the query behind the orders does not grow with the parts.
    masks = spark.range(1 << len(filters)).select(F.col("id").cast("int").alias("mask"))
    steps = stored(spark.sql(STEPS_SQL, {"filters": filters}, cells=masks), "filter-steps")

    def total(values: str, flag: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col(flag), F.col(values))), F.lit(0)).alias({"n": flag, "good": "good_lost", "toxic": "toxic_lost"}[values])

    found = cells.join(F.broadcast(steps), "mask").groupBy("part", "prefix", "step", "letter").agg(
        *[total("n", c) for c in ("kept", "removed", "redundant", "unique_fails")], total("good", "removed"), total("toxic", "removed"))
    # A prefix of k letters begins the orders of all letters that it lacks.
    orders = F.lit(1)
    for k in range(1, len(filters) + 1):
        orders = F.when(F.col("step") == k, math.factorial(len(filters) - k)).otherwise(orders)
    found = found.withColumn("shapley", F.sum(F.col("removed") * orders).over(Window.partitionBy("part", "letter")))
    whole = steps.where(F.col("step") == len(filters)).select(F.col("prefix").alias("filter_order")).distinct()
    whole = whole.select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("k"))
    whole = whole.select("filter_order", F.expr("left(filter_order, k)").alias("prefix"))
    return found.join(F.broadcast(whole), "prefix").select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part (source) of ``docs`` (doc_id, source, text), order of the filters and step.

    Counts of documents: kept after the step, removed by it, redundant (failing its filter but removed
    before), unique_fails (failing no other filter), good_lost and toxic_lost (removed here though
    labelled good, or labelled toxic, in ``labels`` (doc_id, quality, toxic)), and shapley: what the
    step's filter removes, summed over all orders.

    NULL and empty texts have no words. A text is a copy if a smaller doc_id has the same one; rows
    without an id are never copies, and repeated rows count each but are no copies of one another.
    Repeated labels count once, with their largest values. An empty table gives no rows.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    marked = failure_masks(docs).join(marks, "doc_id", "left")
    cells = marked.groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("quality") == 1, 1)).alias("good"), F.count(F.when(F.col("toxic") == 1, 1)).alias("toxic"))
    # Each part needs a row for every step, so it also gets each mask that none of its documents has.
    parts = stored(cells, "mask-cells")
    every = parts.select("part").distinct().select("part", F.lit(0).alias("mask"), *[F.lit(0).cast("bigint").alias(c) for c in ("n", "good", "toxic")])
    return audit_orders(parts.union(every))


def filter_report(spark: SparkSession, root: str) -> DataFrame:
    """How five filters of ``documents`` work together, in all of their orders."""
    return audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
