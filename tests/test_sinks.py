"""Table sinks: merges are pure functions, writes are idempotent and replace only what they name."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tierforge.operators.ranking import dense_keys, extend_keys

D1, D2 = dt.datetime(2026, 9, 1), dt.datetime(2026, 9, 2)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_incremental_keys_keep_existing(spark):
    first = dense_keys(spark.createDataFrame([("b",), ("d",)], "p string"), "p", "key")
    more = extend_keys(first, spark.createDataFrame([("a",), ("b",), ("c",)], "p string"), "p", "key")
    assert _rows(more, "p", "key") == [("a", 3), ("b", 1), ("c", 4), ("d", 2)]
