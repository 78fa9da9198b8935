"""Licence scans: an exact set-similarity join between blocks of documents and licence notices.

A notice matches a block if the block holds at least ``threshold`` of the notice's distinct words.
Tokens are ordered by how many documents hold them, rarest first. A block that reaches the
threshold must then share one of the notice's first ``size - need + 1`` tokens (prefix filter), hold
at least ``need`` of the notices' tokens (length filter) and still have enough tokens after the
shared one (positional filter). Only what passes is compared in full.

Phrases and short notices need all their words, in sequence: a handful of words says little as a set.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.llm.common import lower_ascii, whole_text
from tierforge.sources.tables import read_table

#: What separates words, after lower-casing: ASCII other than digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a licence, with its label.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

#: Usual wordings of licence notices, with their labels.
NOTICES = (
    ("released under the mit license", "mit"),
    ("licensed under the apache license version 2 0", "apache"),
    ("this work is licensed under the gnu general public license version 3", "gpl"),
    ("licensed under the gnu lesser general public license version 2 1", "lgpl"),
    ("licensed under the mozilla public license version 2 0", "mpl"),
    ("licensed under the bsd 3 clause license", "bsd"),
    ("licensed under cc by 4 0", "cc-by"),
    ("licensed under cc by sa 4 0", "cc-by-sa"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("licensed under a creative commons attribution 4 0 international license", "cc-by"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files to deal in the software without restriction", "mit"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the "
     "following conditions are met", "bsd"),
    ("unless required by applicable law or agreed to in writing software distributed under the license is distributed "
     "on an as is basis without warranties or conditions of any kind", "apache"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
     "license as published by the free software foundation", "gpl"),
)


#: Notices of fewer words must stand in the text word for word.
SHORT_NOTICE = 8


def notice_words(text: Column) -> Column:
    """Lower-case words of a whole text; NULL has none."""
    return F.array_remove(F.split(lower_ascii(whole_text(text)), SEPARATORS), "")


def _strings(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def token_order(texts: DataFrame, vocabulary: Sequence[str]) -> list[str]:
    """``vocabulary`` ordered by the number of texts that hold each token, rarest first.

    ``texts`` has a column of words, ``_w``. At most one count per token reaches the driver.
    """
    held = texts.select(F.explode(F.array_intersect(_strings(sorted(vocabulary)), "_w")).alias("t")).groupBy("t").count()
    counts = {r["t"]: r["count"] for r in held.collect()}
    return sorted(vocabulary, key=lambda t: (counts.get(t, 0), t))


def scan_licenses(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, phrases: Sequence[tuple[str, str]] = PHRASES,
                  threshold: float = 0.9) -> DataFrame:
    """All places in ``docs`` (text) that match a notice or phrase.

    Returns text_id (the MD5 of the text, so that copies are reported once), start (the first word
    of the place; of a long notice, of its block), label, phrase (found by a phrase, not a notice)
    and containment. Blocks are as long as two of the longest notices and overlap by half, so none
    is cut. NULL, empty and unmatched texts give no row.
    """
    entries = [(p.split(), label, True) for p, label in phrases] + [(n.split(), label, False) for n, label in notices]
    step = max(len(e[0]) for e in entries)
    texts = docs.select(F.md5(whole_text("text")).alias("text_id"), notice_words(F.col("text")).alias("_w"))
    order = token_order(texts, sorted({t for e in entries for t in e[0]}))
    rank = {t: i for i, t in enumerate(order)}

    postings = []
    for words, label, phrase in entries:
        exact = phrase or len(words) < SHORT_NOTICE
        tokens = sorted(set(words), key=rank.__getitem__)
        need = math.ceil((1.0 if exact else threshold) * len(tokens) - 1e-9)
        for at in range(len(tokens) - need + 1):
            postings.append((tokens[at], tokens, words, label, phrase, exact, at, need))
    index = docs.sparkSession.createDataFrame(
        postings, "token string, tokens array<string>, words array<string>, label string, phrase boolean, exact boolean, at int, need int")
    first = sorted({p[0] for p in postings})

    blocks = F.sequence(F.lit(0), F.greatest(F.ceil(F.size("_w") / step).cast("int") - 2, F.lit(0)))
    b = (texts.where(F.arrays_overlap("_w", _strings(first)))
         .select("text_id", "_w", F.explode(blocks).alias("k"))
         .select("text_id", (F.col("k") * step).alias("from"), (F.size("_w") <= (F.col("k") + 2) * step).alias("last"),
                 F.slice("_w", F.col("k") * step + 1, F.lit(2 * step)).alias("block"))
         # Intersecting from the ordered side keeps the global order.
         .withColumn("ordered", F.array_intersect(_strings(order), "block"))
         .select("*", F.posexplode("ordered").alias("place", "token")).where(F.col("token").isin(first)))
    hits = b.join(index, "token").where(
        (F.size("ordered") >= F.col("need"))
        & (F.least(F.size("tokens") - F.col("at"), F.size("ordered") - F.col("place")) >= F.col("need") - F.col("at")))
    hits = hits.withColumn("containment", F.size(F.array_intersect("tokens", "block")) / F.size("tokens"))
    hits = hits.where(F.size(F.array_intersect("tokens", "block")) >= F.col("need"))

    n = F.size("words")
    starts = F.filter(F.sequence(F.lit(0), F.size("block") - 1),
                      lambda i: (F.get("block", i) == F.get("words", F.lit(0))) & (F.slice("block", i + 1, n) == F.col("words"))
                      & (F.col("last") | (i < step)))
    places = F.when(F.col("exact"), starts).otherwise(F.array(F.lit(0)))
    return (hits.select("text_id", "label", "phrase", "containment", "from", F.explode(places).alias("i"))
            .groupBy("text_id", (F.col("from") + F.col("i")).cast("bigint").alias("start"), "label", "phrase")
            .agg(F.max("containment").alias("containment")))


def license_report(docs: DataFrame, threshold: float = 0.9) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its licences.

    n_words; n_base, first_word, last_word: number, smallest and largest start of exact phrases
    (NULL if none); base_labels: their labels; labels: with those of the notices; score: the
    highest containment, 0 without a match. A NULL text counts as empty.
    """
    found = scan_licenses(docs, threshold=threshold)
    phrase = F.when(F.col("phrase"), F.col("start"))
    per_text = found.groupBy("text_id").agg(
        F.count(phrase).alias("n_base"), F.min(phrase).alias("first_word"), F.max(phrase).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("phrase"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"), F.max("containment").alias("score"))
    # Two separator runs at the ends at most; counting words needs no array of them.
    n_words = F.regexp_count(whole_text("text"), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    base = docs.select("doc_id", n_words.cast("bigint").alias("n_words"), F.md5(whole_text("text")).alias("text_id"))
    return base.join(per_text, "text_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("bigint").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return license_report(read_table(spark, root, "documents").select("doc_id", "text"))
