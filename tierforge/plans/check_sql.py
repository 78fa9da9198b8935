"""Pieces of the DuckDB cross-check SQL shared by several marts."""

from __future__ import annotations


def exact_mean(expr: str, digits: int) -> str:
    """Mean of ``expr`` rounded half away from zero to ``digits``, in exact integer arithmetic
    (DuckDB divides decimals in floating point, which moves exact ties)."""
    a = f"CAST(sum(CAST({expr} AS DECIMAL(38,6))) * 1000000 AS HUGEINT)"
    b = f"CAST(count({expr}) AS HUGEINT)"
    num = f"(abs({a}) * {10 ** digits} * 2 + {b} * 1000000) // (2 * {b} * 1000000)"
    return f"CAST(sign({a}) * {num} AS DOUBLE) / {10 ** digits}"
