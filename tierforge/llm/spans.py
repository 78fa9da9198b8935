"""Removal of passages that other documents have too, word for word or nearly.

A repeated passage seldom begins and ends with a line, so texts are compared by paragraphs whose
borders depend on their words alone: of every few neighbouring places, a paragraph begins where the
hash of the next words is smallest. Any run of ``min_words`` words holds a whole one, and every copy
of the run is cut at the same places. Lines of at least ``min_words`` words are paragraphs as well.

Each paragraph gets a MinHash signature of its five-word shingles. Paragraphs that agree in a band of
the signature are candidates, and their exact Jaccard similarity decides. Linked paragraphs form
components, whose first occurrence stays. All others are extended by the words around them that equal
those around the first one; where that makes a run of at least ``min_words`` words, it is removed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierforge.llm.common import carried, map_texts, restored, stored
from tierforge.llm.filters import Chosen, filter_of, passes
from tierforge.llm.hashing import UP, mix, text_key, windows, words_of_all
from tierforge.llm.linking import link_groups, sets_for, similar_pairs, sketch
from tierforge.sources.tables import read_table

WIDTH = 5
PERCENT = 80
#: Shorter passages stay, however often they occur.
MIN_WORDS = 50
#: Paragraphs with a similarity of 0.8 agree in one of eight bands of four with probability 0.985, equal ones always.
BANDS, ROWS = 8, 4
#: Words that decide where a paragraph begins.
OPENING = 8
_SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype="u8") << np.uint64(20))
#: Characters of short texts that are worked on at once.
_LOT = 1 << 20
#: Start and size of a paragraph share one number, the size in the lower bits.
_SIZE_BITS = 12
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _opening(size: int, percent: int) -> int:
    """How many words two paragraphs of ``size`` words have in common at least, if they begin alike and are similar enough.

    A changed word costs as many shingles as it lies in: ``WIDTH``, but for the last words of a paragraph.
    """
    spare = (size - WIDTH + 1) * (100 - percent) // (100 + percent)
    return size - spare if spare < WIDTH else min(OPENING, size)


def smallest_nearby(values: np.ndarray, gap: int) -> np.ndarray:
    """For each run of ``gap`` neighbouring values the place of the smallest, the first of equal ones."""
    at, reach = np.arange(len(values)), 1
    while reach < gap:
        step = min(reach, gap - reach)
        later = values[step:] < values[:-step]
        values, at = np.where(later, values[step:], values[:-step]), np.where(later, at[step:], at[:-step])
        reach += step
    return at


def borders(words: np.ndarray, line: np.ndarray, first: np.ndarray, min_words: int, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of words and a hash of the opening of each paragraph in the texts that begin at ``first``; the opening
    is 0 for a line.

    Of each ``gap`` neighbouring places one begins a paragraph, so a run of ``min_words`` words, which
    is ``gap - 1`` more than a paragraph has, holds a whole one wherever it stands.
    """
    if len(words) < min_words:
        return np.empty(0, "i8"), np.empty(0, "i8"), np.empty(0, "u8")
    gap = 3 * min_words // 10
    size = min_words - gap + 1
    next_words = windows(words, min(OPENING, size))[:len(words) - size + 1]
    places = np.arange(len(next_words) - gap + 1)
    within = places + min_words <= np.repeat(first[1:], np.diff(first))[:len(places)]
    start = smallest_nearby(next_words, gap)[within]
    start = start[np.diff(start, prepend=-1) > 0]
    alike = np.arange(_opening(size, percent))
    opening = mix((words[start[:, None] + alike] * UP[alike + 1]).sum(axis=1, dtype="u8"))
    begin = np.flatnonzero(np.diff(line, prepend=-1))
    length = np.diff(begin, append=len(line))
    begin, length = begin[length >= min_words], length[length >= min_words]
    return (np.concatenate([start, begin]), np.concatenate([np.full(len(start), size), length]),
            np.concatenate([opening, np.zeros(len(begin), "u8")]))


def paragraphs(words: np.ndarray, start: np.ndarray, size: np.ndarray, opening: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each paragraph its node (equal for equal words) and number of shingles; and the shingles of all, one after the other."""
    w = windows(words, WIDTH)
    inner = int((opening != 0).sum())
    lines = [w[a:a + n - WIDTH + 1] for a, n in zip(start[inner:].tolist(), size[inner:].tolist(), strict=True)]
    rows = w[start[:inner, None] + np.arange(size[0] - WIDTH + 1 if inner else 0)]
    node = mix((rows * UP[1:rows.shape[1] + 1]).sum(axis=1, dtype="u8") + opening[:inner]).view("i8")
    return np.append(node, np.array([text_key(x) for x in lines], "i8")), size - WIDTH + 1, np.concatenate([rows.ravel(), *lines])


def one_after_the_other(text: np.ndarray, node: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Where a text repeats the same few words on and on, equal paragraphs overlap; only those that follow each other are chosen."""
    keep = np.ones(len(node), bool)
    _, at, n = np.unique(node ^ mix(text.astype("u8") + np.uint64(1)).view("i8"), return_inverse=True, return_counts=True)
    free: dict[int, int] = {}
    for i in np.flatnonzero(n[at] > 1).tolist():
        keep[i] = start[i] >= free.get(at[i], 0)
        if keep[i]:
            free[at[i]] = start[i] + size[i]
    return keep


def bands(shingles: np.ndarray, counts: np.ndarray, opening: np.ndarray) -> np.ndarray:
    """A hash for each band of each paragraph's MinHash signature, together with its opening."""
    at = np.cumsum(counts) - counts
    out = np.repeat(opening[:, None], BANDS, axis=1)
    for k in range(BANDS * ROWS):
        least = np.minimum.reduceat((shingles ^ _SEEDS[2 * k]) * (_SEEDS[2 * k + 1] | np.uint64(1)), at)
        out[:, k // ROWS] = mix(out[:, k // ROWS] + least + np.uint64(k))
    return out.view("i8")


class _Lot(NamedTuple):
    """Paragraphs of some texts: the words of all texts, and for each paragraph the number of its text and of the words
    in that, its first word counted within the text and within all, its number of words, and its opening."""

    words: np.ndarray
    text: np.ndarray
    length: np.ndarray
    place: np.ndarray
    start: np.ndarray
    size: np.ndarray
    opening: np.ndarray

    def only(self, keep: np.ndarray) -> _Lot:
        return _Lot(self.words, *[x[keep] for x in self[1:]])

    def paragraphs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return paragraphs(self.words, self.start, self.size, self.opening)


def _lots(texts: pd.Series, min_words: int, percent: int) -> Iterator[_Lot]:
    """The paragraphs of ``texts``, those of many short texts at once."""
    lot = np.cumsum([len(t or "") for t in texts]) // _LOT
    for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(lot)) + 1):
        words, line, first = words_of_all(texts.iloc[rows])
        start, size, opening = borders(words, line, first, min_words, percent)
        if len(start):
            text = np.searchsorted(first, start, "right") - 1
            yield _Lot(words, text + rows[0], np.diff(first)[text], start - first[text], start, size, opening)


def repeated_openings(docs: DataFrame, min_words: int, percent: int) -> np.ndarray:
    """A filter for the openings of paragraphs that stand at two places or more."""
    def opened(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            source = pdf["source"].to_numpy().view("u8")
            for lot in _lots(pdf["text"], min_words, percent):
                place = mix(source[lot.text] + lot.place.astype("u8"))
                yield pd.DataFrame({"opening": lot.opening.view("i8"), "place": place.view("i8")})[lot.opening != 0]

    places = map_texts(docs.select("source", "text"), opened, "opening bigint, place bigint")
    return filter_of(places.groupBy("opening").agg(F.min("place").alias("lo"), F.max("place").alias("hi")).where("lo <> hi"), "opening")


def paragraph_table(docs: DataFrame, min_words: int, percent: int) -> DataFrame:
    """The paragraphs of ``docs`` (doc_id, source, text) that may have a copy: doc_id, source, start, size, node, opening."""
    table = docs.sparkSession.sparkContext.broadcast(repeated_openings(docs, min_words, percent))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            names = pdf[["doc_id", "source"]].astype({"doc_id": "Int64"})
            for lot in _lots(pdf["text"], min_words, percent):
                lot = lot.only((lot.opening == 0) | passes(table.value, lot.opening.view("i8")))
                if len(lot.start):
                    node = lot.paragraphs()[0]
                    rows = names.iloc[lot.text].assign(start=lot.place, size=lot.size, node=node, opening=lot.opening.view("i8"))
                    yield rows[one_after_the_other(lot.text, node, lot.start, lot.size)]

    return map_texts(docs, split, "doc_id bigint, source bigint, start int, size int, node bigint, opening bigint")


def signatures(docs: DataFrame, nodes: DataFrame, min_words: int, percent: int) -> DataFrame:
    """node and bands of ``nodes`` (node, source), each found in its text of ``docs`` (source, text)."""
    chosen = Chosen(nodes)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf = chosen.texts(pdf)
            for lot in _lots(pdf["text"], min_words, percent):
                node, counts, shingles = lot.paragraphs()
                keep = chosen.nodes(pdf["source"].to_numpy()[lot.text], node)
                if keep.any():
                    found = bands(shingles[np.repeat(keep, counts)], counts[keep], lot.opening[keep])
                    yield pd.DataFrame({"node": node[keep], "bands": list(found)})

    return map_texts(docs.select("source", "text"), sign, "node bigint, bands array<bigint>")


def words_around(docs: DataFrame, wanted: DataFrame, min_words: int, percent: int) -> DataFrame:
    """The paragraphs ``wanted`` (source, start, size) of ``docs`` (source, text) with hashes of the words before (nearest
    first) and after them."""
    chosen = Chosen(wanted.select("source", (F.shiftleft(F.col("start").cast("bigint"), _SIZE_BITS) + F.col("size")).alias("node")))
    around = np.arange(3 * min_words // 10)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf = chosen.texts(pdf)
            sources = pdf["source"].to_numpy()
            for lot in _lots(pdf["text"], min_words, percent):
                lot = lot.only(chosen.nodes(sources[lot.text], (lot.place << _SIZE_BITS) + lot.size))
                if not len(lot.start):
                    continue
                source, sides = sources[lot.text], []
                # Beyond the ends of a text stand values of its own, which equal no word.
                left = lot.place[:, None] - 1 - around
                right = (lot.place + lot.size)[:, None] + around
                length = lot.length[:, None]
                for at in (left, right):
                    own = mix(source.view("u8")[:, None] + np.where(at < 0, len(around) + at, len(around) + at - length).astype("u8"))
                    inside = (at >= 0) & (at < length)
                    word = lot.words[np.where(inside, at + (lot.start - lot.place)[:, None], 0)]
                    sides.append((np.where(inside, word, own) >> np.uint64(32)).astype("u4").view("i4"))
                yield pd.DataFrame({"source": source, "start": lot.place, "size": lot.size, "before": list(sides[0]), "after": list(sides[1])})

    return map_texts(docs.select("source", "text"), describe, "source bigint, start int, size int, before array<int>, after array<int>")


def _in_common(a: str, b: str) -> Column:
    """How many leading elements of two arrays are equal."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    unequal = F.array_position(same, F.lit(False))
    return F.when(unequal > 0, unequal - 1).otherwise(F.size(same)).cast("int")


def repeated_spans(docs: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """(source, spans, n_removed, kept_in): for each text of ``docs`` (doc_id, source, text) with repeated passages, their
    first and last words + 1, the number of words in them, and the documents that keep a copy."""
    table = stored(paragraph_table(docs, min_words, percent), "paragraphs")
    # Only paragraphs that begin alike can be near copies, and most of those are equal: one node.
    begun = table.where("opening <> 0").groupBy("opening").agg(F.min("node").alias("lo"), F.max("node").alias("hi")).where("lo <> hi").select("opening")
    similar = table.join(begun, "opening", "left_semi").select("node", "source").union(table.where("opening = 0").select("node", "source"))
    nodes = stored(similar.groupBy("node").agg(F.min("source").alias("source")), "similar-paragraphs")
    signed = stored(signatures(docs, nodes, min_words, percent), "bands")
    buckets = signed.select(F.explode("bands").alias("token"), "node")
    shared = buckets.groupBy("token").agg(F.min("node").alias("lo"), F.max("node").alias("hi")).where("lo <> hi").select("token")
    lists = stored(buckets.join(shared, "token").distinct(), "band-lists")

    def sets_of(texts: pd.Series, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
        for lot in _lots(texts, min_words, percent):
            node, counts, shingles = lot.paragraphs()
            end = np.cumsum(counts)
            for i in np.flatnonzero(wanted(lot.text, node)).tolist():
                yield node[i], np.unique(shingles[end[i] - counts[i]:end[i]])

    listed = stored(nodes.join(lists, "node", "left_semi"), "listed-paragraphs")
    sets = sets_for(listed, docs, sets_of)
    sketches = stored(sets.select("node", F.size("s").alias("n"), sketch("s").alias("sketch")), "paragraph-sketches")
    lists = lists.join(sketches.select("node", "n", F.lit(0).alias("place")), "node")

    def links(pairs: DataFrame) -> DataFrame:
        return similar_pairs(stored(pairs, "pairs"), sets, percent)

    placed = table.select("doc_id", "source", "start", "size", "node").join(link_groups(lists, links, percent, sketches.drop("n")), "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    # A NULL id sorts after all others, so a document with an id keeps the passage.
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "source", "start", "size")
    first = placed.groupBy("component").agg(F.min(place).alias("f"), F.max(place).alias("last")).where("f <> last").select("component", "f")
    found = placed.join(first, "component").where("source <> f.source or start >= f.start + f.size")

    in_text = Window.partitionBy("source").orderBy("start", "size")
    reached = F.max(F.col("start") + F.col("size")).over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    runs = found.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    runs = runs.withColumn("run", F.sum("new").over(in_text.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    edge = F.struct("source", "start", "size", "f")
    runs = stored(runs.groupBy("source", "run").agg(
        F.min_by(edge, "start").alias("l"), F.max_by(edge, F.col("start") + F.col("size")).alias("r"), F.collect_set("f.doc_id").alias("kept")), "repeated-runs")
    return extended(runs, docs, min_words, percent)


def extended(runs: DataFrame, docs: DataFrame, min_words: int, percent: int) -> DataFrame:
    """``repeated_spans`` from ``runs`` of neighbouring copies (source, first and last paragraph l and r, kept), each made longer
    by the words around it that equal those around the paragraph that stays."""
    edges = [F.struct(F.col(c)["source"], F.col(c)["start"], F.col(c)["size"]) for c in ("l", "l.f", "r", "r.f")]
    wanted = stored(runs.select(F.explode(F.array(*edges)).alias("e")).select("e.*").toDF("source", "start", "size").distinct(), "edges")
    around = words_around(docs, wanted, min_words, percent).join(wanted, ["source", "start", "size"], "left_semi")
    around = stored(around.select(F.xxhash64("source", "start", "size").alias("key"), "before", "after").dropDuplicates(["key"]), "words-around")
    for name, c, side in (("a", "l", "before"), ("b", "l.f", "before"), ("c", "r", "after"), ("d", "r.f", "after")):
        at = F.xxhash64(f"{c}.source", f"{c}.start", f"{c}.size")
        runs = runs.withColumn("key", at).join(around.select("key", F.col(side).alias(name)), "key").drop("key")
    # Within one text, the words that stay are not part of the copy after them.
    lo = F.greatest(F.col("l.start") - _in_common("a", "b"), F.when(F.col("source") == F.col("l.f.source"), F.col("l.f.start") + F.col("l.f.size")))
    runs = runs.select("source", lo.alias("lo"), (F.col("r.start") + F.col("r.size") + _in_common("c", "d")).alias("hi"), "kept")
    # Two runs side by side may reach into each other now.
    before = F.max("hi").over(Window.partitionBy("source").orderBy("lo", "hi").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.where(F.col("hi") - F.col("lo") >= min_words).withColumn("lo", F.greatest("lo", before)).where("lo < hi")
    return runs.groupBy("source").agg(
        F.array_sort(F.collect_list(F.array("lo", "hi"))).alias("spans"), F.sum(F.col("hi") - F.col("lo")).cast("int").alias("n_removed"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("kept")))).alias("kept_in"))


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of ascending ``spans``. Of the white space on both sides of a gap the part with more line
    ends stays; at either end of the text none does."""
    merged: list[tuple[int, int]] = []
    for a, b in spans:
        merged.append((merged.pop()[0], b) if merged and merged[-1][1] == a else (a, b))
    out, spans, kept_to, cut_from, last = [], iter(merged), 0, None, 0
    lo, hi = next(spans)
    for i, m in enumerate(_WORD.finditer(text)):
        if i == hi:
            if cut_from:
                out.append(max(text[cut_from[0]:cut_from[1]], text[last:m.start()], key=lambda s: (s.count("\n"), len(s))))
            kept_to, cut_from = m.start(), None
            lo, hi = next(spans, (-1, -1))
        if i == lo:
            out.append(text[kept_to:last])
            cut_from = (last, m.start()) if last else None
            kept_to = len(text)
        last = m.end()
    return "".join([*out, text[kept_to:]])


def dedup_paragraphs(docs: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without repeated passages.

    text loses every passage of at least ``min_words`` words (10 or more) that stands elsewhere too: word for word, or
    in paragraphs whose shingles have a Jaccard similarity of ``percent`` with one that stays, directly or
    through others. Up to 14 words at an end of a passage can stay if the first text with its nearest paragraph goes
    on differently. New columns: n_removed, the number of words removed, and kept_in, the documents that
    keep them. Rows that repeat as a whole count as one document and are cut alike. NULL and empty texts,
    and texts of fewer words, stay as they are; texts of any length are compared whole. An empty table gives an
    empty one. Columns named n_removed or kept_in are replaced, all others keep their values.
    """
    if min_words < 10:
        raise ValueError("min_words must be at least 10")
    docs = docs.drop("n_removed", "kept_in")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("doc_id", "text").alias("source"), "text")
    gone = stored(repeated_spans(texts, percent, min_words), "repeated-passages")

    @F.pandas_udf("string")
    def without(text: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else without_words(t, [tuple(x) for x in s]) for t, s in zip(text, spans, strict=True)], dtype=object)

    df = carried(docs, "text", F.xxhash64("doc_id", "text").alias("source")).join(gone, "source", "left")
    df = df.withColumn("text", without("text", "spans"))
    return df.select(*restored(docs, "text"), F.coalesce("n_removed", F.lit(0)).alias("n_removed"), "kept_in")


def paragraph_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return dedup_paragraphs(read_table(spark, root, "documents").select("doc_id", "text"))
