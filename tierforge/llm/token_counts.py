"""Token counts of whole texts, with very long ones counted in pieces by many tasks.

A long text is cut into overlapping chunks that are encoded apart. Near a cut the tokens may be
wrong, so neighbouring chunks are joined at a place in their overlap where both begin a new word
of the tokenizer. Its split pattern never looks back, so from such a place on the left chunk's text
and the right chunk's text are split alike, and words are encoded one by one. If an overlap has no
such place, the text is cut again with wider overlaps.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierforge.llm.common import stored
from tierforge.llm.tokens import encoder, load_tokenizer, share_tokenizer, tokenizer_file
from tierforge.sources.tables import read_table

LIMIT = 512
#: Characters that neighbouring chunks share, and chunk length as a multiple of that.
OVERLAP, CHUNK = 512, 32
_WIDEN = 8
#: Characters of text that are encoded together.
_TOGETHER = 400_000


def _lots(texts: pd.Series) -> Iterator[list[str]]:
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text)
        if size > _TOGETHER:
            yield some
            some, size = [], 0
    yield some


def word_starts(encoding) -> list[tuple[int, int]]:
    """(place in the text, tokens before it) for each word that the tokenizer splits off."""
    out, last = [], None
    for i, (word, (start, _)) in enumerate(zip(encoding.word_ids, encoding.offsets, strict=True)):
        if word != last:
            out.append((start, i))
            last = word
    return out


def chunks(text: str, overlap: int) -> Iterator[tuple[int, int, str, bool]]:
    """(number, start, chunk, whether it is the last) of a text."""
    size = overlap * CHUNK
    for k, start in enumerate(range(0, max(1, len(text) - overlap), size - overlap)):
        yield k, start, text[start:start + size], start + size >= len(text)


def spliced_counts(docs: DataFrame, definition, overlap: int) -> DataFrame:
    """key and n_tokens for each distinct text of ``docs`` (key, text), NULL where some neighbouring
    chunks have no word start in common."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for key, text in zip(pdf["key"], pdf["text"], strict=True):
                some = []
                for k, start, chunk, last in chunks(text, overlap):
                    some.append((key, k, start, chunk, last))
                    if len(some) * overlap * CHUNK > _TOGETHER or last:
                        yield pd.DataFrame(some, columns=["key", "k", "start", "chunk", "last"])
                        some = []

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(definition.value)
        # Nearer to the end of a chunk, a special string or a contraction may be cut.
        margin = max([3, *[len(t.content) for t in tokenizer.get_added_tokens_decoder().values()]])
        for pdf in batches:
            rows, at = [], 0
            for lot in _lots(pdf["chunk"]):
                for chunk, e in zip(lot, tokenizer.encode_batch(lot, add_special_tokens=False), strict=True):
                    start, starts = int(pdf["start"].iloc[at]), word_starts(e)
                    rows.append((len(e), {start + p: n for p, n in starts if p < overlap},
                                 {start + p: n for p, n in starts if len(chunk) - overlap <= p <= len(chunk) - margin}))
                    at += 1
            yield pd.concat([pdf[["key", "k", "last"]].reset_index(drop=True), pd.DataFrame(rows, columns=["n", "head", "tail"])], axis=1)

    # Copies of a text are encoded once, and the chunks of one text by many tasks.
    pieces = docs.mapInPandas(cut, "key string, k int, start bigint, chunk string, last boolean").dropDuplicates(["key", "k"])
    marks = stored(pieces.mapInPandas(encode, "key string, k int, last boolean, n bigint, head map<bigint, bigint>, tail map<bigint, bigint>"), "chunk-counts")
    following = marks.withColumn("next", F.lead("head").over(Window.partitionBy("key").orderBy("k")))
    following = following.withColumn("place", F.array_min(F.array_intersect(F.map_keys("tail"), F.map_keys("next"))))
    own = F.when(F.col("last"), F.col("n")).otherwise(F.try_element_at("tail", "place") - F.try_element_at("next", "place"))
    return following.groupBy("key").agg(F.when(F.count(own) == F.count(F.lit(1)), F.sum(own)).alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LIMIT, overlap: int = OVERLAP) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (``n_tokens > limit``) for each row of ``docs``
    (doc_id, text).

    ``tokenizer`` is the path of a file of the tokenizers library whose split pattern does not look
    back. Special strings within a text count as the library reads them by default; none are added.
    A NULL or empty text has no tokens. Repeated rows are counted each; an empty table gives no rows.
    Other columns are ignored.
    """
    definition = share_tokenizer(docs.sparkSession, tokenizer)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.length("text") > overlap * CHUNK

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer, encode = load_tokenizer(definition.value), encoder(definition.value, drops_spaces=False)
        special = re.compile("|".join(re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()) or r"\Z.")
        for texts in batches:
            # Words are encoded once per worker, but special strings need the library's own reading.
            odd = texts.map(lambda t: special.search(t) is not None).to_numpy(bool)
            out = np.fromiter((len(ids) // 4 for ids in encode(texts.where(~odd, ""))), "i8", len(texts))
            out[odd] = [len(e) for lot in _lots(texts[odd]) for e in tokenizer.encode_batch_fast(lot, add_special_tokens=False)]
            yield pd.Series(out)

    counted = docs.where(~is_long).select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), count("text").alias("n_tokens"))

    long = docs.where(is_long).select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), F.sha2("text", 256).alias("key"), "text")
    todo, known = long.select("key", "text"), None
    while True:
        found = stored(spliced_counts(todo, definition, overlap), "long-texts")
        known = found.where("n_tokens is not null") if known is None else known.union(found.where("n_tokens is not null"))
        open_texts = found.where("n_tokens is null").select("key")
        if open_texts.isEmpty():
            break
        todo = long.select("key", "text").join(open_texts, "key", "left_semi")
        overlap *= _WIDEN
    counted = counted.union(long.drop("text").join(known, "key").select("doc_id", "n_bytes", "n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and which ones pass the limit."""
    return count_tokens(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
