"""Mix sources to target weights.

Every document gets a random key from a hash of its content. Within a source the documents are
range-sorted by that key, a distributed prefix sum of their word counts finds the document at
which the source's budget ends, and everything before that cut is taken. A budget above the
source's own size repeats whole epochs first.

Only one row per (source, key) is sorted, with its word count; texts never move for it. The
result is a small table with one cut per source, and each document compares its own key with it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierforge.llm.common import shuffle_partitions, stored, where_computed, whole_text
from tierforge.sources.tables import read_table

_MINE = ("_size", "_key")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """``target`` words for each row of ``sizes`` (source, source_size).

    Sources in code-point order, NULL last, get ``weights`` in turn and share the sum of all sizes
    by weight. None gets more than ``max_epochs`` times its size; what it can't take goes to the
    others by weight. With the sources ordered by the share at which they are full, the level
    that the open ones reach is the highest of (words left / weight left), so no loop is needed.
    There is one row per source, and the two ordered sums run over those rows only.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    full = F.col("source_size") * F.lit(float(max_epochs))
    s = sizes.withColumn("weight", weight).withColumn("full", full)
    by_fill = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    s = s.withColumn("level", left / weight_left)
    level = F.max("level").over(everything)
    return s.withColumn("target", F.least("full", F.col("weight") * level)).select("source", "source_size", "target")


def mixing_plan(sized: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """One row per source: its size, target, whole epochs and the key at which the last epoch ends.

    ``sized`` has source, _size and _key. ``_cut_words`` is what each document with the cut's key
    still gives; repeated rows share one key and split it evenly.
    """
    by_key = sized.groupBy("source", "_key").agg(F.sum("_size").alias("words"), F.count(F.lit(1)).alias("tied"))
    ranged = (by_key.repartitionByRange(shuffle_partitions(sized), F.col("source").asc_nulls_last(), "_key")
              .withColumn("part", F.spark_partition_id()))
    ranged = stored(ranged, "mixing-keys")
    parts = ranged.groupBy("source", "part").agg(F.sum("words").alias("part_words"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_words").alias("source_size")), weights, max_epochs)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("offset", F.coalesce(F.sum("part_words").over(earlier), F.lit(0)))
    targets = stored(
        targets.withColumn("_epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("_rest", F.round(F.col("target") - F.col("_epochs") * F.col("source_size")).cast("bigint")),
        "mixing-targets")

    # Only the partition in which a source's budget ends has to be summed row by row.
    t = targets.select(F.col("source").alias("_s"), "_rest")
    ending = (parts.join(t, parts["source"].eqNullSafe(t["_s"]))
              .where((F.col("offset") < F.col("_rest")) & (F.col("_rest") <= F.col("offset") + F.col("part_words")))
              .select("_s", F.col("part").alias("_p"), "offset", "_rest"))
    running = Window.partitionBy("source", "part").orderBy("_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut = (ranged.join(ending, ranged["source"].eqNullSafe(ending["_s"]) & (ranged["part"] == ending["_p"]))
           .withColumn("end", F.col("offset") + F.sum("words").over(running))
           .where((F.col("end") - F.col("words") < F.col("_rest")) & (F.col("_rest") <= F.col("end")))
           .select(F.col("source").alias("_s"), F.col("_key").alias("_cut"),
                   F.floor((F.col("_rest") - F.col("end") + F.col("words")) / F.col("tied")).alias("_cut_words")))
    return stored(targets.join(cut, targets["source"].eqNullSafe(cut["_s"]), "left").drop("_s", "_rest"), "mixing-plan")


def mix_to_weights(docs: DataFrame, weights: Sequence[float] = (5.0, 2.0, 1.0), max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """Every document with ``size`` (its words), its source's ``source_size`` and ``target``, and
    ``taken``: the words that the mix takes from it, repeats counted.

    ``docs`` needs doc_id, text and source; other columns stay, and columns of these four names
    are replaced. A NULL or blank text has size 0 and gives nothing; NULL is a source of its own.
    Repeated rows are taken alike. An empty table gives an empty result. The same rows and seed
    always give the same mix.
    """
    made = ("size", "source_size", "target", "taken", *_MINE)
    sized = (docs.drop(*made)
             .withColumn("_size", F.regexp_count(whole_text("text"), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint"))
             .withColumn("_key", F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))))
    plan = mixing_plan(sized.select("source", "_size", "_key"), weights, max_epochs).withColumnRenamed("source", "_source")
    last = (F.when(F.col("_key") < F.col("_cut"), F.col("_size"))
            .when(F.col("_key") == F.col("_cut"), F.least("_size", "_cut_words")).otherwise(F.lit(0)))
    mixed = sized.join(plan, sized["source"].eqNullSafe(plan["_source"]), "left")
    return (mixed.withColumn("taken", (F.col("_epochs") * F.col("_size") + last).cast("bigint"))
            .withColumnRenamed("_size", "size").drop("_source", "_key", "_epochs", "_cut", "_cut_words"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5.0, 2.0, 1.0), max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """The documents of the mix itself, with the columns of ``docs``: one row per epoch in which a
    document is taken, and the document at a source's cut shortened to the words it still gives."""
    mixed = where_computed(mix_to_weights(docs, weights, max_epochs, seed), F.col("taken") > 0)
    epochs = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    mixed = mixed.withColumn("_epoch", F.explode(epochs))
    words_left = (F.col("taken") - (F.col("_epoch") - 1) * F.col("size")).cast("int")
    # Cutting before each gap keeps the white space between the words that stay.
    pieces = F.split(F.ltrim("text"), r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(words_left < F.col("size"), F.array_join(F.slice(pieces, F.lit(1), words_left), "")).otherwise(F.col("text"))
    mixed = mixed.withColumn("text", text)
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a 5:2:1 mix over all sources takes from each document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return mix_to_weights(docs).select("doc_id", "size", "source_size", "target", "taken", "source")
