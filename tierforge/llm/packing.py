"""Best-fit packing of tokenized documents into sequences of fixed length.

Lengths are whole numbers up to the sequence length, so the whole corpus is described by a short
table: how many pieces have each length. The plan is made on that table by a linear grouping
scheme and costs the same for any corpus:

1. Large lengths are sorted and cut into groups of equal cardinality; each is rounded up to the
   largest of its group.
2. With so few sizes, the fullest combination that holds the largest size left is found by trying
   them all, and used as often as the groups allow.
3. Actual lengths take the places of the rounded ones, which frees some room.
4. Small pieces go, longest first, to the fullest sequence in which they fit.

Spark then numbers the pieces of each length and looks their places up in the plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierforge.llm.common import map_texts, stored
from tierforge.llm.tokens import encoder, share_tokenizer, tokenizer_file
from tierforge.sources.tables import read_table

CAPACITY = 2048
GROUPS = 32
#: Pieces of up to one part in so many of a sequence are small; each split is tried.
SPLITS = (2, 3, 4)

#: (lengths in order, how many sequences are packed so)
Pattern = tuple[tuple[int, ...], int]


def _groups(counts: Mapping[int, int], n: int) -> list[list[list[int]]]:
    """The large lengths, longest first, in ``n`` groups of equal cardinality: runs of [length, count]."""
    total, out, room = sum(counts.values()), [], 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                out.append([])
                room = max(1, -(-total // n))
            take = min(left, room)
            out[-1].append([length, take])
            left, room = left - take, room - take
    return out


def _fullest(sizes: list[int], left: list[int], first: int, capacity: int) -> list[int]:
    """Group numbers of the fullest combination that holds ``first``, with no group overdrawn."""
    best, best_room = [first], capacity - sizes[first]
    todo = [([first], capacity - sizes[first], first)]
    while todo and best_room:
        chosen, room, start = todo.pop()
        if room < best_room:
            best, best_room = chosen, room
        for g in range(start, len(sizes)):
            if sizes[g] <= room and chosen.count(g) < left[g]:
                todo.append(([*chosen, g], room - sizes[g], g))
    return best


def _draw(group: list[list[int]], n: int) -> list[list[int]]:
    """Take ``n`` pieces out of a group, as runs of [length, count]."""
    out = []
    while n:
        take = min(n, group[-1][1])
        out.append([group[-1][0], take])
        group[-1][1] -= take
        n -= take
        if not group[-1][1]:
            group.pop()
    return out


def plan_sequences(counts: Mapping[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> list[Pattern]:
    """As few sequences as the scheme finds for ``counts`` (pieces per length, each from 1 to ``capacity``)."""
    plans = [_plan(counts, capacity, groups, capacity // split) for split in SPLITS]
    return min(plans, key=lambda plan: sum(n for _, n in plan))


def _plan(counts: Mapping[int, int], capacity: int, groups: int, small: int) -> list[Pattern]:
    counts = {k: v for k, v in counts.items() if v}
    out: list[Pattern] = [((capacity,), counts.pop(capacity))] if counts.get(capacity) else []
    large = _groups({k: v for k, v in counts.items() if k > small}, groups)
    sizes, left = [g[0][0] for g in large], [sum(c for _, c in g) for g in large]

    by_room: dict[int, list[Pattern]] = defaultdict(list)
    for first in range(len(sizes)):
        while left[first]:
            chosen = _fullest(sizes, left, first, capacity)
            times = min(left[g] // chosen.count(g) for g in set(chosen))
            runs = [_draw(large[g], times) for g in chosen]
            for g in chosen:
                left[g] -= times
            while times:
                n = min(r[-1][1] for r in runs)
                lengths = tuple(r[-1][0] for r in runs)
                by_room[capacity - sum(lengths)].append((lengths, n))
                for r in runs:
                    r[-1][1] -= n
                    if not r[-1][1]:
                        r.pop()
                times -= n

    for length in sorted((k for k in counts if k <= small), reverse=True):
        todo = counts[length]
        rooms = sorted(r for r in by_room if r >= length and by_room[r])
        at = 0
        while todo:
            if at == len(rooms):
                each = min(todo, capacity // length)
                by_room[capacity - each * length].append(((length,) * each, todo // each))
                todo %= each
                # What is left over opens one more sequence.
                if todo:
                    by_room[capacity - todo * length].append(((length,) * todo, 1))
                break
            room = rooms[at]
            if not by_room[room]:
                at += 1
                continue
            lengths, n = by_room[room].pop()
            each = min(todo, room // length)
            used = min(n, todo // each)
            by_room[room - each * length].append((lengths + (length,) * each, used))
            if used < n:
                by_room[room].append((lengths, n - used))
            todo -= each * used
    return out + [p for room in sorted(by_room) for p in by_room[room]]


def places(plan: list[Pattern]) -> dict[int, tuple[list[int], list[int], list[int]]]:
    """For each length: the numbers at which a run of places begins, and the run's first sequence and offset."""
    out: dict[int, tuple[list[int], list[int], list[int]]] = defaultdict(lambda: ([], [], []))
    used: dict[int, int] = defaultdict(int)
    sequence = 0
    for lengths, n in plan:
        offset = 0
        for length in lengths:
            for column, value in zip(out[length], (used[length], sequence, offset), strict=True):
                column.append(value)
            used[length] += n
            offset += length
        sequence += n
    return dict(out)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """The pieces of every document in ``docs`` (doc_id, text): piece, start, length, ids_crc32 and,
    if asked for, ids. Each document ends with ``end_id``; one longer than ``capacity`` is cut. A NULL
    text is empty and gives one piece with the end id alone; repeated rows give repeated pieces."""
    definition = share_tokenizer(docs.sparkSession, tokenizer)
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * with_ids

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = None, np.array([end_id], "<u4").tobytes()
        for pdf in batches:
            encode, rows = encode or encoder(definition.value, drops_spaces=True), []
            for doc, data in zip(pdf["doc_id"].astype("Int64"), encode(pdf["text"]), strict=True):
                data += end
                for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                    ids = data[at:at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(ids) // 4, zlib.crc32(ids), *[ids] * with_ids))
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])
            yield out.astype({"doc_id": "Int64"})

    return map_texts(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), cut, schema)


def pack_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (length from 1 to ``capacity``, and any other columns) with sequence_id and offset.

    Places within a sequence follow each other without a gap. An empty table stays empty.
    """
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = stored(pieces.select(*own).withColumn("_part", F.spark_partition_id()), "pieces")
    per_part = pieces.groupBy("_part", "length").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    per_part = stored(per_part.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))), "piece-counts")
    # At most one row per length.
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    where = places(plan_sequences(counts, capacity))

    in_part = Window.partitionBy("_part", "length").orderBy(*[F.col(c) for c in own if c in ("doc_id", "piece")] or [F.lit(0)])
    numbered = pieces.withColumn("_i", F.row_number().over(in_part) - 1).join(per_part.drop("_n"), ["_part", "length"])
    numbered = numbered.withColumn("_i", F.col("_i") + F.col("_before"))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        rows = []
        for n, i in zip(length, number, strict=True):
            begins, sequences, offsets = where[n]
            k = bisect_right(begins, i) - 1
            rows.append((sequences[k] + i - begins[k], offsets[k]))
        return pd.DataFrame(rows, columns=["sequence_id", "offset"])

    return numbered.withColumn("_at", place("length", "_i")).select(*own, "_at.sequence_id", "_at.offset")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return pack_sequences(token_pieces(docs, tokenizer_file("word_bpe_49k.json")))
