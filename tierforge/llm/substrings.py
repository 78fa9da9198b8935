"""Removal of byte strings that occur more than once in a corpus.

A full suffix array of a corpus has one entry per byte. This one is sparse: among the places in any
string of ``length`` bytes, the one whose next ``GRAM`` bytes have the smallest hash is its anchor.
Equal strings have the same anchor, so only anchors need sorting, one in about seventy bytes.

1. Anchors that occur once are dropped, with all strings that they stand for.
2. Where all occurrences have equal surroundings, everything around them is repeated.
3. For the rest, the suffixes at an anchor are sorted and a stack scan of their common prefixes
   yields the interval tree: each interval is a group of occurrences that agree up to a length to
   the right. How far its members agree to the left tells which strings repeat, for all of them.

An anchor with very many different surroundings is not gathered in one task: its strings are
counted by hash instead, which adds up before rows move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.llm.common import shuffle_partitions, stored
from tierforge.llm.filters import filter_of, passes
from tierforge.llm.hashing import BYTES, DOWN, SLICE, UP, mix
from tierforge.sources.tables import read_table

LENGTH = 200
GRAM = 64
#: Different surroundings up to which an anchor's occurrences are sorted in one task.
MAX_SORTED = 2000
_PLACE = (1 << 20) - 1


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each run of ``width`` values, from running minima over blocks of that width."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo("u8").max, "u8")
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def anchors(data: bytes, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """The anchors of all strings of ``length`` bytes: hash of the anchor, hash of its surroundings,
    first and last start of the strings that it stands for, and its place."""
    found = []
    step = SLICE - length
    for at in range(0, max(0, len(data) - length + 1), step):
        b = np.frombuffer(data, "u1", min(len(data) - at, step + length - 1), at)
        total = np.zeros(len(b) + 1, "u8")
        np.cumsum(BYTES[b] * UP[:len(b)], out=total[1:])
        grams = mix((total[gram:] - total[:-gram]) * DOWN[:len(b) - gram + 1])
        ranked = (grams & ~np.uint64(_PLACE)) | np.arange(len(grams), dtype="u8")
        place = (_least(ranked, length - gram + 1) & np.uint64(_PLACE)).astype("i8")
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:], len(place)) - 1
        p = place[first]
        around = mix((total[last + length] - total[first]) * DOWN[first] + ((p - first) * SLICE + last - first).astype("u8"))
        found.append((grams[p].view("i8"), around.view("i8"), first + at, last + at, p + at))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, "i8"),) * 5


def _agree(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while low < high:
        mid = (low + high + 1) // 2
        if a[low:mid] == b[low:mid]:
            low = mid
        else:
            high = mid - 1
    return low


def intervals(suffixes: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """The common-prefix interval tree of sorted suffixes, children first: (length, first, last)."""
    stack = [(0, 0)]
    for i in range(1, len(suffixes) + 1):
        common = _agree(suffixes[i - 1], suffixes[i]) if i < len(suffixes) else -1
        first = i - 1
        while stack and stack[-1][0] > common:
            length, first = stack.pop()
            if i - 1 > first:
                yield length, first, i - 1
        if common >= 0 and (not stack or stack[-1][0] < common):
            stack.append((common, first))


def repeats(around: list[bytes], before: list[int], length: int) -> list[list[tuple[int, int]]]:
    """For texts that meet at an anchor, ``before`` bytes into each: the stretches of each that lie in
    a string of ``length`` bytes shared with another."""
    left = [a[:b][::-1] for a, b in zip(around, before, strict=True)]
    order = sorted(range(len(around)), key=lambda i: around[i][before[i]:])
    out: list[list[tuple[int, int]]] = [[] for _ in around]
    for right, first, last in intervals([around[i][before[i]:] for i in order]):
        members = sorted(order[first:last + 1], key=left.__getitem__)
        agree = [0, *[_agree(left[a], left[b]) for a, b in zip(members, members[1:], strict=False)], 0]
        for k, i in enumerate(members):
            reach = max(agree[k], agree[k + 1])
            if reach + right >= length:
                out[i].append((before[i] - reach, before[i] + right))
    return out


def repeated_stretches(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(text_id, spans) for each text of ``docs`` (text_id, data) with a string of ``length`` bytes
    that starts elsewhere too, in the same text or another. Spans are byte ranges; they may overlap."""
    def list_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for text_id, data in zip(pdf["text_id"], pdf["data"], strict=True):
                gram, around, first, last, _ = anchors(data, length)
                if len(gram):
                    yield pd.DataFrame({"text_id": text_id, "gram": gram, "around": around, "start": first, "stop": last + length})

    found = docs.mapInPandas(_joined(list_anchors), "text_id bigint, gram bigint, around bigint, start bigint, stop bigint")
    found = stored(found, "anchors")
    grams = found.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.min("around").alias("lo"), F.max("around").alias("hi"))
    grams = stored(grams.where("n > 1").select("gram", (F.col("lo") != F.col("hi")).alias("mixed")), "shared-anchors")
    context = docs.sparkSession.sparkContext
    shared, mixed = context.broadcast(filter_of(grams, "gram")), context.broadcast(filter_of(grams.where("mixed"), "gram"))

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf[passes(shared.value, pdf["gram"].to_numpy())]

    found = stored(found.mapInPandas(keep, found.schema).join(grams, "gram"), "shared-places")
    alike = found.where("mixed").groupBy("gram", "around").agg(F.count(F.lit(1)).alias("n"))
    alike = stored(alike, "mixed-places")
    alone = alike.where("n = 1").select("gram", "around")
    whole = found.join(alone, ["gram", "around"], "left_anti").select("text_id", "start", "stop")

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for data in pdf["data"]:
                gram, around, first, last, place = anchors(data, length)
                at = np.flatnonzero(passes(mixed.value, gram))
                if len(at):
                    yield pd.DataFrame({"gram": gram[at], "around": around[at], "before": (place - first)[at],
                                        "bytes": [data[first[i]:last[i] + length] for i in at]})

    schema = "gram bigint, around bigint, before int, bytes binary"
    # Copies go before rows move, and both keys deal them out: one common anchor may have most places.
    variants = docs.mapInPandas(_joined(surroundings), schema).dropDuplicates(["gram", "around"])
    variants = stored(variants.join(alike.select("gram", "around"), ["gram", "around"]), "surroundings")
    many = variants.groupBy("gram").count().where(F.col("count") > MAX_SORTED).select("gram")
    many = stored(many, "frequent-anchors")
    parts = _sorted_repeats(variants.join(many, "gram", "left_anti"), length).union(_counted_repeats(variants.join(many, "gram"), length))
    partly = found.join(alone, ["gram", "around"]).join(parts, ["gram", "around"]).select(
        "text_id", (F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("stop"))
    return whole.union(partly).groupBy("text_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))


def _joined(f, rows: int = 50_000):
    """``f`` with its many small frames joined into fewer."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        some, n = [], 0
        for x in f(batches):
            some.append(x)
            n += len(x)
            if n > rows:
                yield pd.concat(some)
                some, n = [], 0
        if some:
            yield pd.concat(some)

    return run


_PARTS = "gram bigint, around bigint, from int, to int"


def _sorted_repeats(variants: DataFrame, length: int) -> DataFrame:
    """Repeated stretches from the interval tree at each anchor."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def one(rows: list) -> list:
            spans = repeats([r[3] for r in rows], [r[2] for r in rows], length)
            return [(r[0], r[1], a, b) for r, s in zip(rows, spans, strict=True) for a, b in s]

        group, out = [], []
        for pdf in batches:
            for row in pdf.itertuples(index=False, name=None):
                if group and group[0][0] != row[0]:
                    out += one(group)
                    group = []
                group.append(row)
            yield pd.DataFrame(out, columns=["gram", "around", "from", "to"])
            out = []
        if group:
            yield pd.DataFrame(one(group), columns=["gram", "around", "from", "to"])

    dealt = variants.select("gram", "around", "before", "bytes").repartition(shuffle_partitions(variants), "gram").sortWithinPartitions("gram")
    return dealt.mapInPandas(scan, _PARTS)


def _counted_repeats(variants: DataFrame, length: int) -> DataFrame:
    """The same stretches by counting the hash of each string, for anchors with many surroundings."""
    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for gram, around, data in zip(pdf["gram"], pdf["around"], pdf["bytes"], strict=True):
                b = np.frombuffer(data, "u1")
                total = np.zeros(len(b) + 1, "u8")
                np.cumsum(BYTES[b] * UP[:len(b)], out=total[1:])
                n = len(b) - length + 1
                h = mix((total[length:] - total[:-length]) * DOWN[:n]).view("i8")
                yield pd.DataFrame({"gram": gram, "around": around, "from": np.arange(n), "string": h})

    all_strings = variants.mapInPandas(_joined(strings), "gram bigint, around bigint, from int, string bigint")
    twice = all_strings.groupBy("gram", "string").count().where("count > 1").select("gram", "string")
    return all_strings.join(twice, ["gram", "string"]).select("gram", "around", "from", (F.col("from") + length).alias("to"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, with_text: bool = False) -> DataFrame:
    """``docs`` (doc_id, text) without the bytes that a repeated string of ``length`` bytes covers.

    Returns doc_id, n_bytes, n_removed, n_spans (runs removed), kept_sha256 and, if asked for, the
    kept bytes as ``kept``; a cut may fall within a character. All occurrences go, so repeated rows
    lose every byte if they are long enough. NULL and empty texts stay empty; strings never reach
    from one document into the next.
    """
    texts = docs.select("doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("data")).withColumn("text_id", F.xxhash64("data"))
    spans = stored(repeated_stretches(texts.select("text_id", "data"), length), "repeated-stretches")
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string" + ", kept binary" * with_text

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for doc, data, found in zip(pdf["doc_id"].astype("Int64"), pdf["data"], pdf["spans"], strict=True):
                kept, end, removed, runs = [], 0, 0, 0
                for s in sorted((s["start"], s["stop"]) for s in found) if found is not None else ():
                    if s[0] > end or not runs:
                        kept.append(data[end:s[0]])
                        runs, removed, end = runs + 1, removed + s[1] - s[0], s[1]
                    elif s[1] > end:
                        removed, end = removed + s[1] - end, s[1]
                kept = b"".join([*kept, data[end:]])
                rows.append((doc, len(data), removed, runs, hashlib.sha256(kept).hexdigest(), *[kept] * with_text))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")]).astype({"doc_id": "Int64"})

    return texts.join(spans, "text_id", "left").select("doc_id", "data", "spans").mapInPandas(cut, schema)


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses if repeated strings of 200 bytes are removed."""
    return remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
