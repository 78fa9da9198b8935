"""From lists of candidates to groups of linked sets, without comparing all members of a list.

Highly similar sets share their answers. In each list, members are first compared with one leader.
Those that are linked form a group, and no pair within it is looked at again; only pairs between
different groups remain. So a large group of near copies costs about one comparison for each copy,
and no link between different groups is lost.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierforge.llm.common import map_texts, stored
from tierforge.llm.filters import Chosen
from tierforge.llm.graph import components

#: Gives the sets of texts with their nodes, as far as a function of text numbers and nodes tells that they are wanted.
SetsOf = Callable[[pd.Series, Callable[[np.ndarray, np.ndarray], np.ndarray]], Iterator[tuple[int, np.ndarray]]]

#: Rounds in which list members are compared with a leader, each with other leaders.
LEADER_ROUNDS = 2
_SKETCH_BITS = 256


@F.pandas_udf(T.ArrayType(T.LongType()))
def sketch(sets: pd.Series) -> pd.Series:
    """For each of 256 slots whether an odd number of elements falls into it. Two sets differ in at least as many elements as slots."""
    return pd.Series([np.packbits(np.bincount(s & (_SKETCH_BITS - 1), minlength=_SKETCH_BITS) & 1).view("i8") for s in sets], dtype=object)


def sets_for(wanted: DataFrame, docs: DataFrame, sets_of: SetsOf) -> DataFrame:
    """The sets (node, s) of the nodes ``wanted`` (node, source), each made anew from one text of ``docs`` (source, text)."""
    chosen = Chosen(wanted)

    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf = chosen.texts(pdf)
            source = pdf["source"].to_numpy()
            sets = sets_of(pdf["text"], lambda text, node, source=source: chosen.nodes(source[text], node))
            while some := list(itertools.islice(sets, 2000)):
                yield pd.DataFrame({"node": pd.Series([n for n, _ in some], dtype="i8"), "s": pd.Series([s.view("i8") for _, s in some], dtype=object)})

    found = map_texts(docs.select("source", "text"), make, "node bigint, s array<bigint>")
    return stored(found.join(wanted, "node", "left_semi").dropDuplicates(["node"]), "sets")


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of ``sets`` (node, s) with ``100 * |A ∩ B| >= percent * |A ∪ B|``."""
    @F.pandas_udf("boolean")
    def linked(x: pd.Series, y: pd.Series) -> pd.Series:
        out = []
        for s, t in zip(x, y, strict=True):
            both = len(np.intersect1d(s, t, assume_unique=True))
            out.append(100 * both >= percent * (len(s) + len(t) - both))
        return pd.Series(out, dtype=bool)

    joined = pairs.join(sets.toDF("a", "s_a"), "a").join(sets.toDF("b", "s_b"), "b")
    return stored(joined.where(linked("s_a", "s_b")).select("a", "b"), "links")


def exact_links(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, sets_of: SetsOf, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) with ``100 * |A ∩ B| >= percent * |A ∪ B|``.

    ``nodes`` (node, source) names texts of ``docs`` (source, text) that hold a set. The sets are made
    anew for the pairs at hand, each from one text: keeping all of them would need more room than the texts.
    """
    pairs = stored(pairs, "pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = stored(nodes.join(ends, "node").groupBy("node").agg(F.min("source").alias("source")), "pair-nodes")
    return similar_pairs(pairs, sets_for(wanted, docs, sets_of), percent)


def with_reach(lists: DataFrame) -> DataFrame:
    """``lists`` (token, node and others) with reach: how many members a node meets in all its lists.

    A text with few tokens of its own meets more of its near copies than they meet each other, and is more
    often linked with them.
    """
    sizes = lists.groupBy("token").agg(F.count(F.lit(1)).alias("size"))
    return stored(lists.join(lists.join(sizes, "token").groupBy("node").agg(F.sum("size").alias("reach")), "node"), "index-lists")


def link_groups(lists: DataFrame, links: Callable[[DataFrame], DataFrame], percent: int, sketches: DataFrame | None = None) -> DataFrame:
    """Groups (node, component) of the nodes in ``lists`` (token, node, n, place); nodes without a link
    are absent.

    Linked nodes share a token; n is the size of a node's set and place a number of its elements that no
    node linked with it by this token can have, as those before the token in an order common to all. ``links`` returns those of the given pairs that are linked.
    With ``sketches`` (node, sketch), most pairs that are not linked are never given to it.
    """
    def near(x: Column, y: Column) -> Column:
        return 100 * F.least(x, y) >= percent * F.greatest(x, y)

    lists = with_reach(lists)
    groups, grouped = None, lists.withColumn("group", F.col("node"))
    for turn in range(LEADER_ROUNDS):
        # The text with the least of its own leads a list, later that of a random part of the members.
        rank = F.struct(F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(4 if turn else 1)) > 0, -F.col("reach"), F.xxhash64("node"))
        leaders = grouped.groupBy("token").agg(
            F.min_by(F.struct("node", "n", "group", "reach"), rank).alias("l"), F.min("group").alias("lo"), F.max("group").alias("hi"))
        met = grouped.join(leaders.where("lo <> hi"), "token").where((F.col("group") != F.col("l.group")) & near(F.col("n"), F.col("l.n")))
        met = met.groupBy(F.col("node").alias("a"), F.col("l.node").alias("b")).agg(F.count(F.lit(1)).alias("shared"), F.first("l.reach").alias("reach"))
        new = links(met.groupBy("a").agg(F.max_by("b", F.struct("shared", "reach", "b")).alias("b")))
        # Groups found so far stand for the links behind them: one short link each to their smallest node.
        groups = components(new if groups is None else new.union(groups))
        grouped = stored(lists.join(groups, "node", "left").select(*lists.columns, F.coalesce("component", "node").alias("group")), "index-lists")

    # Whatever may still be linked lies in different groups. Lists are cut into blocks by set size, and
    # a block meets only those whose sizes can reach the threshold.
    mixed = grouped.groupBy("token").agg(F.min("group").alias("lo"), F.max("group").alias("hi")).where("lo <> hi").select("token")
    rest = grouped.join(mixed, "token").withColumn("block", F.floor(F.log("n") / -math.log(percent / 100) + 1e-9).cast("int"))
    columns = ["node", "n", "place", "group"]
    if sketches is not None:
        rest, columns = rest.join(sketches, "node"), [*columns, "sketch"]
    x = rest.select("token", "block", *[F.col(c).alias(f"{c}_a") for c in columns])
    y = rest.select("token", F.explode(F.array(F.col("block") - 1, F.col("block"), F.col("block") + 1)).alias("block"), *[F.col(c).alias(f"{c}_b") for c in columns])
    follow = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    possible = ((F.col("node_a") < F.col("node_b")) & (F.col("group_a") != F.col("group_b")) & near(F.col("n_a"), F.col("n_b"))
                & ((100 + percent) * follow >= percent * (F.col("n_a") + F.col("n_b"))))
    if sketches is not None:
        unequal = sum(F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(_SKETCH_BITS // 64))
        possible &= (100 + percent) * unequal <= (100 - percent) * (F.col("n_a") + F.col("n_b"))
    pairs = x.join(y, ["token", "block"]).where(possible)
    return components(links(pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()).union(groups))
