"""Document fingerprints: threshold-scaled sketches of word shingles.

A fingerprint keeps every shingle hash below a fixed fraction of the hash range. Two fingerprints
are comparable whatever the lengths of their texts, the sketch of a union is the union of the
sketches, and the share of one sketch found in the other estimates how much of one text the other
contains. The smallest hash always stays, so no text with words has an empty fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierforge.llm.common import shingles, shuffle_partitions, whole_text, words
from tierforge.sources.tables import read_table

SHINGLE_WORDS = 5
#: One shingle in so many is kept.
SCALE = 4


def sketch(hashes: str, scale: int = SCALE) -> Column:
    """Sorted hashes of column ``hashes`` in the lowest 1/``scale`` of the range, and the smallest one."""
    limit = -(1 << 63) + (1 << 64) // scale
    h = F.col(hashes)
    kept = F.sort_array(F.filter(h, lambda x: x < F.lit(limit)))
    return F.when(F.size(kept) > 0, kept).when(F.size(h) > 0, F.array(F.array_min(h))).otherwise(kept)


def with_sketch(df: DataFrame, text: str, name: str, scale: int = SCALE) -> DataFrame:
    """``df`` with the sketch of column ``text`` as ``name``."""
    return (df.withColumn("_w", words(F.col(text))).withColumn("_h", shingles("_w", SHINGLE_WORDS))
            .withColumn(name, sketch("_h", scale)).drop("_w", "_h"))


def likeness(a: str, b: str) -> Column:
    """Share of the smaller sketch that the larger one contains; 1 for two empty ones, 0 for one."""
    least = F.least(F.size(a), F.size(b))
    return F.when(F.greatest(F.size(a), F.size(b)) == 0, F.lit(1.0)).when(least == 0, F.lit(0.0)).otherwise(
        F.size(F.array_intersect(a, b)) / least).cast("double")


def as_text(sketch_column: str) -> Column:
    """A sketch as hexadecimal text."""
    return F.array_join(F.transform(sketch_column, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def _range_number(id_column: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at or below the id, in two short steps instead of one long."""
    if not bounds:
        return F.lit(0)
    width = max(1, int(len(bounds) ** 0.5))
    groups = [bounds[i:i + width] for i in range(0, len(bounds), width)]
    heads = F.array(*[F.lit(g[0]).cast("bigint") for g in groups])
    tails = F.array(*[F.array(*[F.lit(v).cast("bigint") for v in g[1:]]).cast("array<bigint>") for g in groups])
    group = F.size(F.filter(heads, lambda v: v <= id_column))
    within = F.size(F.filter(F.get(tails, group - 1), lambda v: v <= id_column))
    return F.when(group == 0, F.lit(0)).otherwise((group - 1) * width + 1 + within)


def with_next(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (doc_id, text, sketch) with next_text and next_sketch of the row after
    it in descending doc_id, the last followed by the first.

    Rows are dealt by ranges of ids, so a text moves once; the first row of each range is looked up
    for the range before it. Repeated ids follow each other in the order of their text's hash, and
    a NULL id comes last.
    """
    parts = shuffle_partitions(docs)
    key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63)))
    bounds = docs.select(F.percentile_approx(key, [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()[0] or []
    ranged = docs.withColumn("_id", key).withColumn("_x", F.xxhash64("text")).withColumn(
        "_range", _range_number(F.col("_id"), sorted(set(bounds))))
    order = [F.col("_id").desc(), F.col("_x").desc()]

    # One row per range: the first of the next range, whose text the last row of this one needs.
    tops = ranged.groupBy("_range").agg(F.max(F.struct("_id", "_x")).alias("top"))
    around = Window.orderBy(F.col("_range").desc())
    whole = around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tops = tops.select(F.col("_range").alias("_for"), F.coalesce(F.lead("top").over(around), F.first("top").over(whole)).alias("n"))
    tops = tops.select("_for", F.col("n._id").alias("_id"), F.col("n._x").alias("_x"))
    after = (ranged.join(F.broadcast(tops), ["_id", "_x"]).dropDuplicates(["_for"])
             .select(F.col("_for").alias("_range"), F.struct("text", "sketch").alias("_after")))

    w = Window.partitionBy("_range").orderBy(*order)
    led = ranged.withColumn("_next", F.lead(F.struct("text", "sketch")).over(w))
    last = led.join(F.broadcast(after), "_range", "left")
    following = F.coalesce("_next", "_after")
    return last.withColumn("next_text", following["text"]).withColumn("next_sketch", following["sketch"]).drop(
        "_id", "_x", "_range", "_next", "_after")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of edited ones, to see how they follow an edit.

    The edited text has its last third replaced by the start of the next document. ``docs`` has
    doc_id and text; NULL counts as an empty text, whose fingerprint is empty. Repeated rows have
    equal fingerprints. near_edited and near_next compare a document with its edited text and with
    the next document.
    """
    base = with_sketch(docs.select("doc_id", whole_text("text").alias("text")), "text", "sketch")
    df = with_next(base).withColumn("n_chars", F.length("text").cast("bigint"))
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - cut), F.substring("next_text", F.lit(1), cut))
    df = with_sketch(df.withColumn("edited", edited).drop("text", "next_text"), "edited", "edited_sketch")
    return df.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text("sketch").alias("fingerprint"),
                     as_text("edited_sketch").alias("edited_fingerprint"), likeness("sketch", "edited_sketch").alias("near_edited"),
                     likeness("sketch", "next_sketch").alias("near_next"))


def fingerprint_report(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document, of its edited text, and their likeness."""
    return fingerprint_documents(read_table(spark, root, "documents").select("doc_id", "text"))
