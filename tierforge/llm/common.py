"""Column helpers and table plumbing shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tierforge.session import scratch_dir

#: White space that separates words: space and the controls tab to carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"
_GAPS = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs a re-read instead of a recomputation, and it
    gives the planner the table's true size, so it broadcasts only what is small.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def carried(docs: DataFrame, *needed: Column | str) -> DataFrame:
    """The ``needed`` columns, and all columns of ``docs`` within one, where no computed column can clash with them."""
    return docs.select(*needed, F.struct("*").alias("_own"))


def restored(docs: DataFrame, *changed: str) -> list[Column]:
    """The columns of ``docs`` out of a table that carries them; those ``changed`` come from the table itself."""
    return [F.col(c) if c in changed else F.col("_own").getField(c).alias(c) for c in docs.columns]


def map_texts(docs: DataFrame, run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str, rows: int = 1000) -> DataFrame:
    """``mapInPandas`` with frames of at most ``rows`` rows.

    Spark hands over thousands of texts at once. Only those of one frame exist as Python strings too.
    """
    kinds = to_arrow_schema(T.StructType.fromDDL(schema))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, batch.num_rows, rows):
                yield batch.slice(i, rows).to_pandas(integer_object_nulls=True)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in run(frames(batches)):
            yield pa.RecordBatch.from_pandas(out, schema=kinds, preserve_index=False)

    return docs.mapInArrow(convert, schema)


def shuffle_partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def where_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter by computed columns as they are.

    A plain filter is pushed below the projections that compute them, which copies their expressions
    into it once per use. The row number is not deterministic to the optimizer, so it stays above.
    """
    return df.withColumn("_row", F.monotonically_increasing_id()).where(condition & (F.col("_row") >= 0)).drop("_row")


def whole_text(text: Column | str) -> Column:
    """The text, with NULL read as an empty one."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column) -> Column:
    """White-space separated words of a text; an empty array for a text without words."""
    trimmed = F.btrim(whole_text(text), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _GAPS))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only, so no other letter changes its length or identity."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_windows(word_column: str, width: int) -> Column:
    """A 64-bit hash for each run of ``width`` words, in text order; empty below ``width`` words.

    ``word_column`` must be the name of an existing column, not an expression: each window reads
    it ``width`` times.
    """
    w = F.col(word_column)
    starts = F.slice(w, F.lit(1), F.greatest(F.size(w) - (width - 1), F.lit(0)))
    return F.transform(starts, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, width)]))


def shingles(word_column: str, width: int) -> Column:
    """The distinct ``width``-word shingles as hashes. A shorter text counts as one shingle of all
    its words; a text without words has none."""
    w = F.col(word_column)
    return (F.when(F.size(w) >= width, F.array_distinct(word_windows(word_column, width)))
            .when(F.size(w) > 0, F.array(F.xxhash64(w)))
            .otherwise(F.array().cast("array<bigint>")))
