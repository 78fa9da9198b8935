"""Phrases whose words stand together more often than chance, for each language of a corpus.

Each phrase is the key of a stripe: a counter of the words that follow it. Tasks fill stripes from
their own texts, and Spark adds them up entry by entry. One such structure holds everything that is
needed: its entries are the counts of the phrases one word longer, the total of a phrase is an
entry of its own prefix's stripe, and the largest entry tells whether the phrase ever stands
without a longer one around it.

Before that, the texts are read once for each length to find out which phrases are frequent at all,
as sums of 64-bit keys. A phrase can only be frequent if the phrases without its first and without
its last word are, so each pass leaves out most longer ones. Keys that fall together let a phrase
through too many, never one too few, and the exact threshold on the stripes drops those.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierforge.llm import slices
from tierforge.llm.common import stored
from tierforge.llm.filters import either, filter_of, passes
from tierforge.llm.hashing import windows
from tierforge.llm.slices import word_slices
from tierforge.sources.tables import read_table

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
#: A phrase goes if a longer one around it has this share of its count, in percent.
SUBSUMED = 100

#: Every character that ends a piece becomes a full stop, a tab becomes a space, A to Z lower case.
_BREAK = b"."
_FOLD = bytes.maketrans(b"\t,;:!?\n\x0b\x0c\rABCDEFGHIJKLMNOPQRSTUVWXYZ", b" .........abcdefghijklmnopqrstuvwxyz")
_GAP = re.compile(rb"[ .]")
#: Entries and keys that a task adds up before it sends them on.
_ENTRIES, _KEYS = 100_000, 1_000_000
#: The phrases that share a very common part travel in so many lots.
_LOTS = 64


class _Hashes(dict):
    """A 64-bit hash for each word, 0 for the end of a piece."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        value = 0 if word == _BREAK else int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little") or 1
        self[word] = value
        return value


def word_lists(texts: list[bytes], longest: int) -> Iterator[tuple[int, list[bytes]]]:
    """The words of all texts in order, with a full stop between pieces, in lists of bounded size. Each
    begins with the last words of the one before, as many as a phrase of ``longest`` words can have
    there; their number comes first."""
    before: list[bytes] = []
    for part in word_slices(_BREAK.join(texts).translate(_FOLD), _GAP):
        words = before + part.replace(_BREAK, b" . ").split()
        yield len(before), words
        before = words[max(0, len(words) - longest + 1):]


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Texts of one language together, a few megabytes at a time."""
    waiting, size = defaultdict(list), 0
    for rows in batches:
        for at in range(0, rows.num_rows, 256):
            some = rows.slice(at, 256)
            for lang, text in zip(some.column(0).to_pylist(), some.column(1).cast(pa.binary()).to_pylist(), strict=True):
                waiting[lang].append(text)
                size += len(text)
            if size > slices.SLICE:
                yield from waiting.items()
                waiting, size = defaultdict(list), 0
    yield from waiting.items()


def phrase_keys(hashes: np.ndarray, seed: int, width: int) -> np.ndarray:
    """A key for the phrase of ``width`` words at each place, different for each language."""
    return windows(hashes, width) ^ np.uint64(seed) if len(hashes) >= width else hashes[:0]


def _countable(hashes: np.ndarray, width: int, before: int) -> np.ndarray:
    """Whether the phrase of ``width`` words at each place lies in one piece, and not in the ``before``
    words that the list before this one had too."""
    ends = np.cumsum(np.append(False, hashes == 0))
    out = ends[width:] == ends[:-width]
    out[:max(0, before - width + 1)] = False
    return out


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(at, np.concatenate(counts), len(found)).astype("i8")


def frequent_keys(docs: DataFrame, widths: tuple[int, ...], known: np.ndarray | None, min_count: int) -> DataFrame:
    """The keys of phrases of these widths that occur ``min_count`` times or more in ``docs`` (lang, text).
    With the filter ``known``, only phrases whose parts of one word less pass it are counted."""
    table = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, keys, counts = _Hashes(), [], []

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(keys[0].view("i8")), pa.array(counts[0])], ["key", "n"])

        for lang, texts in _by_language(batches):
            seed = hashes[lang.encode()]
            for before, words in word_lists(texts, max(widths)):
                h = np.fromiter(map(hashes.__getitem__, words), "u8", len(words))
                for width in widths:
                    if len(h) < width:
                        continue
                    wanted = _countable(h, width, before)
                    if table.value is not None:
                        part = passes(table.value, phrase_keys(h, seed, width - 1))
                        wanted &= part[1:] & part[:-1]
                    found, n = np.unique(phrase_keys(h, seed, width)[wanted], return_counts=True)
                    keys.append(found)
                    counts.append(n)
            if sum(map(len, keys)) > _KEYS:
                keys, counts = map(lambda x: [x], _summed(keys, counts))
                if len(keys[0]) > _KEYS // 2:
                    yield batch()
                    keys, counts = [], []
        if keys:
            keys, counts = map(lambda x: [x], _summed(keys, counts))
            yield batch()

    return docs.mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).select("key")


def stripes(docs: DataFrame, longest: int, known: np.ndarray) -> DataFrame:
    """The words that follow each phrase of fewer than ``longest`` words in ``docs`` (lang, text), as far
    as the longer phrase passes the filter ``known``: lang, prefix, word, n.

    The empty prefix counts single words; its entry for the empty word is the number of all words.
    """
    table = docs.sparkSession.sparkContext.broadcast(known)

    def batch(counters: dict[tuple[str, bytes], dict[bytes, int]]) -> pa.RecordBatch:
        sizes = np.cumsum([0, *map(len, counters.values())])
        entries = pa.MapArray.from_arrays(pa.array(sizes, pa.int32()), pa.array([w for c in counters.values() for w in c], pa.string()),
                                          pa.array([n for c in counters.values() for n in c.values()], pa.int64()))
        return pa.RecordBatch.from_arrays([pa.array([lang for lang, _ in counters], pa.string()), pa.array([p for _, p in counters], pa.string()), entries],
                                          ["lang", "prefix", "words"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counters, size = _Hashes(), defaultdict(dict), 0
        for lang, texts in _by_language(batches):
            seed = hashes[lang.encode()]
            for before, words in word_lists(texts, longest):
                h = np.fromiter(map(hashes.__getitem__, words), "u8", len(words))
                total = counters[lang, b""]
                total[b""] = total.get(b"", 0) + int(_countable(h, 1, before).sum())
                for width in range(1, min(longest, len(h)) + 1):
                    keys = phrase_keys(h, seed, width)
                    places = np.flatnonzero(_countable(h, width, before) & passes(table.value, keys))
                    _, first, counts = np.unique(keys[places], return_index=True, return_counts=True)
                    for at, n in zip(places[first].tolist(), counts.tolist(), strict=True):
                        counter, word = counters[lang, b" ".join(words[at:at + width - 1])], words[at + width - 1]
                        counter[word] = counter.get(word, 0) + n
                    size += len(first)
                if size > _ENTRIES:
                    yield batch(counters)
                    counters.clear()
                    size = 0
        if counters:
            yield batch(counters)

    partial = docs.mapInArrow(fill, "lang string, prefix string, words map<string, bigint>")
    return partial.select("lang", "prefix", F.explode("words").alias("word", "n")).groupBy("lang", "prefix", "word").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT) -> DataFrame:
    """Phrases of up to ``longest`` words with at least ``min_count`` occurrences in ``docs`` (lang, text):
    lang, phrase, n_words, a (its count). The empty phrase counts all words."""
    docs, known = docs.select("lang", "text"), None
    for widths in ((1, 2), *[(k,) for k in range(3, longest + 1)]):
        more = filter_of(stored(frequent_keys(docs, widths, known, min_count), "frequent-keys"), "key")
        known = more if known is None else either(known, more)
        if not more.any():
            break
    found = stripes(docs, longest, known).where((F.col("n") >= min_count) | (F.col("word") == ""))
    phrase = F.when(F.col("prefix") == "", F.col("word")).otherwise(F.concat_ws(" ", "prefix", "word"))
    n_words = F.when(F.col("word") == "", 0).otherwise(F.size(F.split(phrase, " ")))
    return stored(found.select("lang", phrase.alias("phrase"), n_words.alias("n_words"), F.col("n").alias("a")), "frequent-phrases")


def _with_count(phrases: DataFrame, known: DataFrame, part: str, name: str) -> DataFrame:
    """``phrases`` with the count of their ``part`` as ``name``.

    Phrases that share a part travel together, so a very common one meets its count a few times only.
    """
    rest = [c for c in phrases.columns if c not in ("lang", part)]
    together = phrases.groupBy("lang", part, F.pmod(F.hash(*rest), F.lit(_LOTS)).alias("lot")).agg(F.collect_list(F.struct(*rest)).alias("rows"))
    counts = known.select("lang", F.col("phrase").alias(part), F.col("a").alias(name))
    return together.join(counts, ["lang", part]).select("lang", name, F.inline("rows"))


def cut_score() -> Column:
    """``floor(1000 * a * n / (l * r))``. The products pass 64 bits; decimals keep them exact."""
    return F.expr("1000BD * cast(a as decimal(19, 0)) * cast(n as decimal(19, 0)) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")


def collocations(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, top: int = TOP, subsumed: int = SUBSUMED) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (lang, text) by how much more often their words
    stand together than apart: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A to Z), cut into pieces at punctuation and line ends, and into words at
    spaces and tabs. A phrase has 2 to ``longest`` words and ``a >= min_count`` occurrences. Cut after
    its first words, its parts occur l and r times among n words; the cut with the lowest
    ``floor(1000 * a * n / (l * r))`` counts. Phrases inside a longer one with ``subsumed`` percent of
    their count are left out. Ties go to the larger count, then to the phrase first in byte order.

    A NULL language is ``und``; NULL and empty texts have no words; repeated rows count each time; an
    empty table gives no rows. Texts of any length are read whole.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = frequent_phrases(docs, longest, min_count)
    known, totals = counts.where("n_words > 0"), counts.where("n_words = 0").select("lang", F.col("a").alias("n"))
    # If any longer phrase subsumes this one, one that is a single word longer does.
    found = known.where("n_words > 1").withColumn("w", F.split("phrase", " "))
    inner = F.array(*[F.concat_ws(" ", F.slice("w", F.lit(k), F.col("n_words") - 1)) for k in (1, 2)])
    longer = found.select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    alone = found.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("most") < subsumed * F.col("a"), F.lit(True)))
    cuts = alone.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))).select(
        "lang", "phrase", "a", "k", F.concat_ws(" ", F.slice("w", F.lit(1), F.col("k"))).alias("left"),
        F.concat_ws(" ", F.slice("w", F.col("k") + 1, F.col("n_words"))).alias("right"))
    cuts = _with_count(_with_count(cuts, known, "left", "l"), known, "right", "r").join(totals, "lang")
    lowest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(cut_score().alias("score"), "k", "a", "l", "r", "n")).alias("cut"))
    scored = lowest.select("lang", "phrase", "cut.*")
    # Two steps, so that no task sorts all phrases of one language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.hash("phrase"), F.lit(_LOTS))
    scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).where(F.col("rank") <= top)
    return scored.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_report(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of each language in ``documents``."""
    return collocations(read_table(spark, root, "documents").select("lang", "text"))
