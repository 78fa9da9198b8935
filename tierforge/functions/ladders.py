"""Threshold ladders and first-match rules as ``CASE WHEN`` chains."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ladder_lt(c, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """``< edges[0]`` → labels[0], ``< edges[1]`` → labels[1] …, else (NULL included) labels[-1]."""
    x = _col(c)
    expr = None
    for e, lab in zip(edges, labels):
        expr = F.when(x < e, F.lit(lab)) if expr is None else expr.when(x < e, F.lit(lab))
    return expr.otherwise(F.lit(labels[-1]))


def bucketize(c, edges: Sequence[float], labels: Sequence[str], closed: str = "right") -> Column:
    """Interval labels over ``edges`` (len(labels) == len(edges) - 1); out of range → NULL.

    ``closed='right'`` gives (e0, e1], (e1, e2] …; ``'left'`` gives [e0, e1), [e1, e2) ….
    """
    x = _col(c)
    expr = None
    for lo, hi, lab in zip(edges[:-1], edges[1:], labels):
        cond = (x > lo) & (x <= hi) if closed == "right" else (x >= lo) & (x < hi)
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    return expr


def first_match(rules: Sequence[tuple[Column, str]], default: str | None) -> Column:
    """Label of the first true predicate; a NULL predicate counts as false."""
    expr = None
    for cond, lab in rules:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(lab)) if expr is None else expr.when(c, F.lit(lab))
    return expr.otherwise(F.lit(default))
