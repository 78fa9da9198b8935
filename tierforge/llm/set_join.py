"""Exact Jaccard join of documents on word shingles, down to connected components.

The inverted index holds only the rarest shingles of each set, few enough that two sets that reach
the threshold must share one (prefix filter). Its lists are cut into blocks by set size, and a block
is matched only with those whose sizes can reach the threshold; the place of a shared shingle then
bounds how many more can follow.

Highly similar sets share their answers. In each list, members are first compared with one leader.
Those that are linked form a component, and no pair within it is looked at again; only pairs between
different components remain for the full comparison. So a large group of near copies costs about
one comparison for each copy, and no link between different groups is lost.

Rarity comes from a table of counts of fixed size, indexed by shingle hash and summed over all
documents. It only sets the order of shingles; any order gives the same links.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.llm.common import map_texts, stored
from tierforge.llm.filters import filter_of, passes
from tierforge.llm.hashing import text_key, windows, word_hashes
from tierforge.llm.linking import exact_links, link_groups
from tierforge.sources.tables import read_table

WIDTH = 4
PERCENT = 85
_COUNT_BITS, _CHUNK = 21, 1 << 16


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes."""
    return np.unique(windows(words, width))


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """For each slot whether an odd number of shingles falls into it, as packed bits.

    Two such tables differ in no more slots than the sets differ in shingles, so a pair with too many
    differing slots is ruled out for certain, at a thirtieth of the size of the sets.
    """
    bits = max(6, math.ceil(math.log2(2 * len(shingles) + 1)))
    counts = np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.packbits(counts & 1)


def _fold(bits: np.ndarray, size: int) -> np.ndarray:
    """A parity table at a smaller size: neighbouring slots merge."""
    flat = np.unpackbits(bits)
    return np.bitwise_xor.reduce(flat.reshape(size, -1), axis=1)


def may_link(a: bytes, b: bytes, n_a: int, n_b: int, percent: int) -> bool:
    """False only if the sets behind two parity tables can't reach the threshold."""
    x, y = np.frombuffer(a, "u1"), np.frombuffer(b, "u1")
    most = (n_a + n_b) * (100 - percent) // (100 + percent)
    if len(x) == len(y):
        return int(np.bitwise_count(x ^ y).sum()) <= most
    size = 8 * min(len(x), len(y))
    return int((_fold(x, size) ^ _fold(y, size)).sum()) <= most


def shingle_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How many documents hold the shingles of each slot, a table of fixed size.

    Tasks send their tables in chunks, and chunks are summed as they arrive.
    """
    slots = 1 << _COUNT_BITS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = np.zeros(slots, "u4")
        for pdf in batches:
            for i in range(0, len(pdf), 500):
                some = np.concatenate([shingle_set(word_hashes(t), width) for t in pdf["text"][i:i + 500]])
                own += np.bincount((some >> np.uint64(64 - _COUNT_BITS)).astype("i8"), minlength=slots).astype("u4")
        for k in range(0, slots, _CHUNK):
            if own[k:k + _CHUNK].any():
                yield pd.DataFrame({"k": [k], "v": [own[k:k + _CHUNK].tobytes()]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for pdf in batches:
            for k, v in zip(pdf["k"], pdf["v"], strict=True):
                sums[k] = sums.get(k, 0) + np.frombuffer(v, "u4").astype("u8")
        for k, v in sums.items():
            yield pd.DataFrame({"k": [k], "v": [v.tobytes()]})

    schema, most = "k long, v binary", np.iinfo("u4").max
    out = np.zeros(slots, "u4")
    for r in map_texts(docs.select("text"), count, schema).repartition(slots // _CHUNK, "k").mapInPandas(add, schema).collect():
        out[r["k"]:r["k"] + _CHUNK] = np.minimum(np.frombuffer(r["v"], "u8"), most)
    return out


def describe_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """For each row of ``docs`` (doc_id, source, text): source, node (equal for texts of the same words), n (size of
    its set), parity table and prefix, the rarest shingles first."""
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, width))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for doc, source, text in zip(pdf["doc_id"].astype("Int64"), pdf["source"], pdf["text"], strict=True):
                words = word_hashes(text)
                s = shingle_set(words, width)
                n = len(s)
                rare = np.argsort(counts.value[(s >> np.uint64(64 - _COUNT_BITS)).astype("i8")], kind="stable")
                prefix = s[rare[:n - -(-percent * n // 100) + 1]] if n else s
                rows.append((doc, source, text_key(words), n, parity_bits(s).tobytes(), prefix.view("i8")))
            out = pd.DataFrame(rows, columns=["doc_id", "source", "node", "n", "parity", "prefix"])
            yield out.astype({"doc_id": "Int64"})

    return map_texts(docs, describe, "doc_id bigint, source bigint, node bigint, n int, parity binary, prefix array<bigint>")


def shared_lists(sets: DataFrame) -> DataFrame:
    """Lists of the inverted index with two different texts or more: token, node, n, place."""
    tokens = sets.select("node", F.explode("prefix").alias("token")).groupBy("token").agg(F.min("node").alias("lo"), F.max("node").alias("hi"))
    shared = stored(tokens.where("lo <> hi").select("token"), "shared-shingles")
    # Most shingles stand in one text only. A filter of fixed size drops nearly all of them before the join.
    table = sets.sparkSession.sparkContext.broadcast(filter_of(shared, "token"))

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for i in range(0, len(pdf), 2000):
                some = pdf[i:i + 2000]
                lengths = some["prefix"].map(len).to_numpy("i8")
                if not lengths.sum():
                    continue
                token = np.concatenate(some["prefix"].to_list())
                place = np.arange(len(token)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                keep = passes(table.value, token)
                yield pd.DataFrame({"token": token, "node": np.repeat(some["node"].to_numpy(), lengths),
                                    "n": np.repeat(some["n"].to_numpy(), lengths), "place": place})[keep]

    lists = sets.select("node", "n", "prefix").mapInPandas(listed, "token bigint, node bigint, n int, place int")
    return stored(lists.join(shared, "token").distinct(), "index-lists")


def possible_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that parity tables don't rule out."""
    @F.pandas_udf("boolean")
    def possible(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        return pd.Series([may_link(*x, percent) for x in zip(a, b, n_a.tolist(), n_b.tolist(), strict=True)], dtype=bool)

    one = sets.groupBy("node").agg(F.min("source").alias("source"))
    parity = sets.select("node", "source", "n", "parity").join(one, ["node", "source"]).dropDuplicates(["node"]).drop("source")
    return pairs.join(parity.toDF("a", "n_a", "p_a"), "a").join(parity.toDF("b", "n_b", "p_b"), "b").where(
        possible("p_a", "p_b", "n_a", "n_b")).select("a", "b")


def link_documents(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id for each row of ``docs`` (doc_id, text).

    Two documents are linked if ``100 * |A ∩ B| >= percent * |A ∪ B|`` for their sets of
    ``width``-word shingles; fewer words count as one shingle. component_id is the smallest doc_id
    reachable by links. NULL, empty and blank texts have no shingles and stand alone. Repeated rows
    are linked with each other. Rows without a doc_id get the component of their text, NULL if no
    linked row has an id.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("source"))
    sets = stored(describe_sets(docs, width, percent), "shingle-prefixes")
    full = sets.where("n > 0")

    def sets_of(texts: pd.Series, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
        for i, text in enumerate(texts):
            words = word_hashes(text)
            node = text_key(words)
            if wanted(np.array([i]), np.array([node]))[0]:
                yield node, shingle_set(words, width)

    def links(pairs: DataFrame) -> DataFrame:
        return exact_links(possible_links(pairs, full, percent), full, docs, sets_of, percent)

    groups = link_groups(shared_lists(full), links, percent)

    per_text = full.groupBy("node").agg(F.min("doc_id").alias("first")).join(groups, "node", "left")
    per_text = stored(per_text.withColumn("component", F.coalesce("component", "node")), "text-groups")
    smallest = per_text.groupBy("component").agg(F.min("first").alias("component_id"))
    per_text = per_text.join(smallest, "component").select("node", "component_id")
    out = full.select("doc_id", "n", "node").join(per_text, "node").select("doc_id", F.col("n").cast("bigint").alias("n_shingles"), "component_id")
    return out.union(sets.where("n = 0").select("doc_id", F.lit(0).cast("bigint"), "doc_id"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return link_documents(read_table(spark, root, "documents").select("doc_id", "text"))
