"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, root): the documents that the step
before it kept, and the folder with the tables they came from. All but the last return documents
with the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.llm import mixing, packing, quality, set_join, spans
from tierforge.llm.common import carried, restored, stored, where_computed
from tierforge.llm.tokens import tokenizer_file
from tierforge.sources.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    """n_chars as it is after a text was cut."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    rules = quality.learn_rules(quality.labelled_statistics(docs, read_table(spark, root, "labels")))
    return where_computed(quality.judge_documents(carried(docs, "text"), rules), F.col("kept")).select(*restored(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; rows without an id stay.

    Near copies share 80% of their five-word shingles, as paragraphs do in the stage after this one.
    """
    groups = set_join.link_documents(docs, width=5, percent=80)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").union(docs.where("doc_id is null")).dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def drop_repeated_paragraphs(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove passages that an earlier document has, and documents that hold nothing else."""
    cut = spans.dedup_paragraphs(carried(docs, "doc_id", "text"))
    return _measured(where_computed(cut, (F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*restored(docs, "text")))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Bring the sources to their target weights by dropping or repeating documents."""
    return _measured(mixing.mixed_documents(carried(docs, "doc_id", "text", "source")).select(*restored(docs, "text")))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences of up to 2048 tokens: the place and ids of each piece."""
    return packing.pack_sequences(packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), with_ids=True))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated paragraphs", drop_repeated_paragraphs),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below ``root``; each result is written and read again."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
