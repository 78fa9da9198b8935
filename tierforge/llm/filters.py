"""Filters of bounded size for long lists of 64-bit values.

A filter is a table of bits, at most 8 MB whatever the length of the list, and less for a short one:
each worker keeps its own copy on disk. Every value of the list passes; a few others may too, so an
exact join follows. It keeps rows that a join would drop from being shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26
#: The table travels in this many parts, each a 32nd of it.
_PARTS = 32
#: A table is halved as long as at most one bit in so many is set.
_SPARSE = 128


def folded(table: np.ndarray) -> np.ndarray:
    """A smaller table that lets the same values through, and few others."""
    while len(table) > 1 and _SPARSE * int(np.bitwise_count(table).sum()) <= 32 * len(table):
        table = table[:len(table) // 2] | table[len(table) // 2:]
    return table


def either(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The filter for the values of both lists."""
    size = max(len(a), len(b))
    return np.tile(a, size // len(a)) | np.tile(b, size // len(b))


def filter_of(df: DataFrame, column: str) -> np.ndarray:
    """The filter for all values of a bigint column. NULL is left out.

    Tasks set the bits, so the driver receives a few binary parts and never a row for each value.
    """
    size = (1 << (BITS - 5)) // _PARTS

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: dict[int, np.ndarray] = {}
        for pdf in batches:
            for part, rows in pdf.groupby("part"):
                parts.setdefault(part, np.zeros(size, "u4"))[rows["k"].to_numpy("i8") % size] = rows["v"].to_numpy("i8")
        for part, bits in parts.items():
            yield pd.DataFrame({"part": [part], "bits": [bits.tobytes()]})

    slots = df.select(F.pmod(column, F.lit(1 << BITS)).alias("s")).where("s is not null")
    words = slots.groupBy(F.shiftright("s", 5).alias("k")).agg(F.expr("bit_or(shiftleft(1L, int(s & 31)))").alias("v"))
    words = words.withColumn("part", F.expr(f"k div {size}")).repartition(_PARTS, "part")
    table = np.zeros(1 << (BITS - 5), "u4")
    for r in words.mapInPandas(pack, "part bigint, bits binary").collect():
        table[r["part"] * size:(r["part"] + 1) * size] = np.frombuffer(r["bits"], "u4")
    return folded(table)


def passes(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values pass."""
    slot = values.astype("i8") & (32 * len(table) - 1)
    return (table[slot >> 5] >> (slot & 31).astype("u4")) & np.uint32(1) == 1


class Chosen:
    """Nodes that are wanted from one known text each, as two filters that tasks look them up in."""

    def __init__(self, nodes: DataFrame) -> None:
        context = nodes.sparkSession.sparkContext
        self._sources = context.broadcast(filter_of(nodes, "source"))
        self._pairs = context.broadcast(filter_of(nodes.select(F.col("source").bitwiseXOR(F.col("node")).alias("pair")), "pair"))

    def texts(self, pdf: pd.DataFrame) -> pd.DataFrame:
        """The rows of ``pdf`` whose source has a wanted node."""
        return pdf[passes(self._sources.value, pdf["source"].to_numpy())]

    def nodes(self, source: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Which nodes are wanted from these sources."""
        return passes(self._pairs.value, source ^ node)
