"""Quality rules learned from labelled documents.

Sequential covering: a rule is a conjunction of thresholds on text statistics. It grows one
threshold at a time by information gain on two thirds of the labelled documents, is pruned on the
rest, and leaves the documents it covers out of the search for the next rule. The finished list is
an ordered Spark ``CASE WHEN`` expression that anyone can read.

Spark computes the statistics and counts the labelled documents per combination of bins. The search
reads only those counts: at most one for each of the ``max_labels`` documents that rules are fitted on.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.llm.common import stored, whole_text, word_windows, words
from tierforge.sources.tables import read_table

#: Statistics that rules may test, each relative to the length of the text.
FEATURES = ("word_length", "symbols_per_word", "marks_per_word", "capitals_per_char", "repeated_lines", "repeated_words")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_WINDOW = 5


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that describe a text; a NULL text counts as an empty one.

    n_words; word_chars, the code points in words; n_symbols, characters of ``#*$%&|<>``;
    n_dup_lines, lines with a word that equal an earlier line; n_repeat_words, words inside a
    five-word window that occurs at least twice in the text.
    """
    text = whole_text("text")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    df = docs.withColumn("_w", words(F.col("text"))).withColumn("_lines", lines)
    df = df.withColumn("_h", word_windows("_w", _WINDOW))
    # Windows sorted by hash bring equal ones together; most texts have none and skip the sort.
    some = F.size(F.array_distinct("_h")) < F.size("_h")
    df = df.withColumn("_s", F.when(some, F.sort_array(F.transform("_h", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    s = F.col("_s")
    twice = F.filter(s, lambda x, i: (F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))
                                      | ((i > 0) & F.coalesce(F.get(s, F.greatest(i - 1, F.lit(0)))["h"] == x["h"], F.lit(False)))))
    df = df.withColumn("_p", F.sort_array(F.transform(twice, lambda x: x["i"])))
    p = F.col("_p")
    reach = F.transform(p, lambda x, i: F.least(F.lit(_WINDOW), F.coalesce(F.get(p, i + 1), x + _WINDOW) - x))
    covered = F.coalesce(F.aggregate(reach, F.lit(0).cast("bigint"), lambda a, x: a + x), F.lit(0))
    return df.select(
        *docs.columns,
        F.size("_w").cast("bigint").alias("n_words"),
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        covered.cast("bigint").alias("n_repeat_words"),
        F.regexp_count(text, F.lit(r"[!?.,;:]")).cast("bigint").alias("_marks"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("bigint").alias("_capitals"),
        F.size("_lines").cast("bigint").alias("_n_lines"),
    )


def features() -> dict[str, Column]:
    """The statistics as ratios of ``text_counts`` columns; 0 for a text without words."""
    def ratio(a: str, b: str) -> Column:
        return F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b)), F.lit(0.0))

    return {"word_length": ratio("word_chars", "n_words"), "symbols_per_word": ratio("n_symbols", "n_words"),
            "marks_per_word": ratio("_marks", "n_words"), "capitals_per_char": ratio("_capitals", "word_chars"),
            "repeated_lines": ratio("n_dup_lines", "_n_lines"), "repeated_words": ratio("n_repeat_words", "n_words")}


@dataclass(frozen=True)
class Condition:
    """One threshold on one statistic."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        c = F.col(self.feature)
        return c > F.lit(self.threshold) if self.above else c <= F.lit(self.threshold)

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _holds(rule: Rule) -> Column:
    out = F.lit(True)
    for c in rule:
        out = out & c.column()
    return out


#: A threshold while rules are searched for: number of the statistic, whether values above it are
#: covered, number of the threshold.
Step = tuple[int, bool, int]
#: Labelled documents with the same statistics: bad, held back for pruning, bin of each statistic, how many.
Cell = tuple[int, bool, tuple[int, ...], int]


def _covered(steps: list[Step], cells: list[Cell]) -> list[Cell]:
    return [c for c in cells if all((c[2][f] > t) == above for f, above, t in steps)]


def _classes(cells: list[Cell]) -> tuple[int, int]:
    """How many bad and other documents the cells hold."""
    bad = sum(c[3] for c in cells if c[0])
    return bad, sum(c[3] for c in cells) - bad


def _gain(p: float, n: float, p0: float, n0: float) -> float:
    """Information gained for the covered positives when a rule narrows from (p0, n0) to (p, n)."""
    if p <= 0:
        return 0.0
    return p * (math.log2(p / (p + n)) - math.log2(p0 / (p0 + n0)))


def _best_step(cells: list[Cell], n_cuts: list[int]) -> Step | None:
    """The threshold with the highest gain: running sums over the bins of a statistic give the
    counts on either side of each of its thresholds."""
    p0, n0 = _classes(cells)
    best, top = None, 0.0
    for f, cuts in enumerate(n_cuts):
        good, bad = [0] * (cuts + 1), [0] * (cuts + 1)
        for c in cells:
            (bad if c[0] else good)[c[2][f]] += c[3]
        p = n = 0
        for t in range(cuts):
            p, n = p + bad[t], n + good[t]
            for above, (pp, nn) in ((False, (p, n)), (True, (p0 - p, n0 - n))):
                if (g := _gain(pp, nn, p0, n0)) > top + 1e-9:
                    best, top = (f, above, t), g
    return best


def _below(feature: str, cuts: list[float]) -> Column:
    """How many of the thresholds lie below the value."""
    thresholds = F.array(*[F.lit(float(t)) for t in cuts]).cast("array<double>")
    return F.size(F.filter(thresholds, lambda t: t < F.col(feature)))


def _between(values: list[float]) -> list[float]:
    """Thresholds halfway between neighbouring values, so a rule keeps its distance from both classes."""
    return [(a + b) / 2 for a, b in zip(values, values[1:], strict=False)]


def learn_rules(labelled: DataFrame, bins: int = 24, max_rules: int = 8, max_conditions: int = 4, min_precision: float = 0.9,
                min_covered: int = 5) -> list[Rule]:
    """Ordered rules that pick the documents with ``bad`` = 1 from a table of ``FEATURES``, which
    ``labelled_statistics`` keeps to a bounded number of rows.

    A rule is kept if at least ``min_precision`` of the documents it covers in the pruning part
    are bad and it covers ``min_covered`` there. No labelled row, or one class only, gives no rule.
    """
    rows = labelled.select(*FEATURES, F.col("bad").cast("int").alias("bad"), (F.pmod(F.xxhash64(*FEATURES), F.lit(3)) == 0).alias("prune"))
    points = {1: [i / bins for i in range(bins)], 0: [i / bins for i in range(1, bins)] + [0.995, 1.0]}
    marks = rows.agg(*[F.percentile_approx(F.when(F.col("bad") == b, F.col(f)), points[b], 10000).alias(f"{f}_{b}") for f in FEATURES for b in (0, 1)]).first()
    if any(m is None for m in marks):
        return []
    cuts = {f: _between(sorted({*marks[f"{f}_0"], *marks[f"{f}_1"]})) for f in FEATURES}
    counted = rows.groupBy("bad", "prune", *[_below(f, cuts[f]).alias(f"{f}_bin") for f in FEATURES]).count()
    cells: list[Cell] = [(r[0], r[1], tuple(r[2:-1]), r[-1]) for r in counted.collect()]

    n_cuts = [len(cuts[f]) for f in FEATURES]
    rules: list[Rule] = []
    while len(rules) < max_rules:
        steps: list[Step] = []
        grow, held = [c for c in cells if not c[1]], [c for c in cells if c[1]]
        while len(steps) < max_conditions and (step := _best_step(_covered(steps, grow), n_cuts)):
            steps.append(step)
        if not steps:
            break
        kept = {k: _classes(_covered(steps[:k], held)) for k in range(1, len(steps) + 1)}
        k = max(kept, key=lambda j: (round((kept[j][0] - kept[j][1]) / max(1, sum(kept[j])), 3), -j))
        p, n = kept[k]
        if p < min_covered or p < min_precision * (p + n):
            break
        rules.append(tuple(Condition(FEATURES[f], above, cuts[FEATURES[f]][t]) for f, above, t in steps[:k]))
        gone = set(_covered(steps[:k], cells))
        cells = [c for c in cells if c not in gone]
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The rules as one ordered conditional: false for the first that holds, else true."""
    out = None
    for rule in rules:
        out = F.when(_holds(rule), F.lit(False)) if out is None else out.when(_holds(rule), F.lit(False))
    return F.lit(True) if out is None else out.otherwise(F.lit(True))


def labelled_statistics(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000) -> DataFrame:
    """``FEATURES`` and ``bad`` for labelled documents. The rules are fitted on at most about
    ``max_labels`` of them, picked by a hash of the id, so fitting costs the same for any corpus."""
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", (1 - F.col("quality")).alias("bad"))
    share = min(1.0, max_labels / max(1, known.count()))
    known = stored(known.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 20)) < F.lit(int(share * (1 << 20)))), "labels")
    texts = docs.select("doc_id", "text").join(known, "doc_id")
    return stored(text_counts(texts).select("bad", *[c.alias(f) for f, c in features().items()]), "label-statistics")


def judge_documents(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``docs`` with its ``COUNTS``, base_failed and kept.

    base_failed: fewer than ten words, or over a fifth of them in repeated windows. kept is false
    for those and for what the rules reject. Columns of ``docs`` with these names are replaced; a
    NULL or empty text has no words and fails; repeated rows are judged alike.
    """
    made = (*COUNTS, "base_failed", "kept")
    own = [c for c in docs.columns if c not in made and c not in FEATURES]
    judged = text_counts(docs.select(*own)).withColumns(features())
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & verdict(rules)).select(*own, *made)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether the learned rules keep it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    rules = learn_rules(labelled_statistics(docs, read_table(spark, root, "labels")))
    return judge_documents(docs, rules).drop("text")
