"""Row contracts: violations as arrays, quarantine splits and SQL-rule quarantine.

A contract is a list of ``(rule_name, violated_predicate)``. Every row gets the sorted list
of violated rule names, so one pass reports every violation of a row, and the valid and
rejected sides are two filters over the same frame (each row lands on exactly one side).
A NULL predicate counts as "not violated".
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def violations(checks: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names of violated rules, in the given order."""
    return F.filter(
        F.array(*[F.when(F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in checks]),
        lambda x: x.isNotNull(),
    )


def sorted_violations(checks: Sequence[tuple[str, Column]]) -> Column:
    return F.array_sort(violations(checks))


def split_quarantine(df: DataFrame, reason_len: int = 300) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) from a frame carrying ``violations``; the reason is cut to ``reason_len``."""
    valid = df.where(F.size("violations") == 0)
    rejected = df.where(F.size("violations") > 0).withColumn(
        "reason", F.substring(F.array_join("violations", "; "), 1, reason_len))
    return valid, rejected


@dataclass(frozen=True)
class Rule:
    """A declarative quality rule: ``quarantine_if`` is a SQL predicate over the row."""

    name: str
    quarantine_if: str
    description: str = ""


@dataclass(frozen=True)
class Lookup:
    """Columns taken from another table by equal keys; rows without a match keep NULLs."""

    table: str
    on: tuple
    columns: tuple


@dataclass(frozen=True)
class TableContract:
    """Declarative silver table: typed columns from SQL cast expressions, keys, rules and lookups.

    ``latest_by`` lists the SQL expressions by which the last row of each key wins; ``output`` names
    the columns of the finished table.
    """

    name: str
    columns: dict = field(default_factory=dict)
    keys: tuple = ()
    rules: tuple = ()
    partition_by: str | None = None
    latest_by: tuple = ()
    lookups: tuple = ()
    output: tuple = ()

    @classmethod
    def from_json(cls, text: str) -> TableContract:
        """The contract written in a JSON document with this class's fields as members."""
        spec = json.loads(text)
        unknown = set(spec) - {f.name for f in fields(cls)}
        if unknown:
            raise ValueError(f"unknown members in the contract: {', '.join(sorted(unknown))}")
        spec["rules"] = [Rule(**r) for r in spec.get("rules", [])]
        spec["lookups"] = [Lookup(x["table"], tuple(x["on"]), tuple(x["columns"])) for x in spec.get("lookups", [])]
        out = cls(**{k: tuple(v) if isinstance(v, list) else v for k, v in spec.items()})
        known = {*out.columns, *[c for x in out.lookups for c in x.columns]}
        missing = {*out.keys, *out.output, *([out.partition_by] if out.partition_by else [])} - known
        if missing:
            raise ValueError(f"contract {out.name} names columns that it does not define: {', '.join(sorted(missing))}")
        return out

    @classmethod
    def from_file(cls, path: str) -> TableContract:
        with open(path, encoding="utf-8") as f:
            return cls.from_json(f.read())

    def build(self, df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
        """The finished table from raw rows and the tables that the lookups name.

        Rows that break a rule are never used. A lookup table with several rows for a key counts once,
        so lookups neither add nor drop rows.
        """
        rows = self.project(df)
        keys, payload = list(self.keys), [c for c in rows.columns if c not in self.keys]
        # Failing rows get a NULL order, which max_by skips; see earliest_passing_per_key.
        order = F.when(self.passes(), F.struct(*[F.expr(e).alias(f"_o{i}") for i, e in enumerate(self.latest_by or payload)]))
        best = rows.groupBy(*keys).agg(F.max_by(F.struct(*payload), order).alias("_best"), F.max(order).alias("_order"))
        out = best.where(F.col("_order").isNotNull()).select(*keys, "_best.*")
        for x in self.lookups:
            one = tables[x.table].groupBy(*x.on).agg(F.min(F.struct(*x.columns)).alias("_found"))
            out = out.join(one, list(x.on), "left").select(*out.columns, *[F.col(f"_found.{c}") for c in x.columns])
        return out.select(*(self.output or out.columns))

    def quarantine(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """One row per raw row and rule that it breaks: ``key_cols``, rule, description and the record."""
        return quarantine_by_rules(self.project(df), self.rules, key_cols, list(self.columns))

    def project(self, df: DataFrame) -> DataFrame:
        return df.select(*[F.expr(expr).alias(col) for col, expr in self.columns.items()])

    def broken(self, rule: Rule) -> Column:
        return F.coalesce(F.expr(rule.quarantine_if), F.lit(False))

    def passes(self) -> Column:
        """True when the row breaks none of the rules."""
        cond = F.lit(True)
        for r in self.rules:
            cond = cond & ~self.broken(r)
        return cond

    def passing(self, df: DataFrame) -> DataFrame:
        return df.where(self.passes())


def quarantine_by_rules(df: DataFrame, rules: Sequence[Rule], key_cols: Sequence[str], record_cols: Sequence[str]) -> DataFrame:
    """One row per (row, broken rule) with the rule's description and the record as JSON text."""
    tagged = df.select(
        *key_cols,
        F.to_json(F.struct(*[F.col(c) for c in record_cols]), {"ignoreNullFields": "false"}).alias("record"),
        F.explode(F.filter(
            F.array(*[F.when(F.coalesce(F.expr(r.quarantine_if), F.lit(False)),
                             F.struct(F.lit(r.name).alias("rule"), F.lit(r.description).alias("description")))
                      for r in rules]),
            lambda x: x.isNotNull())).alias("_r"),
    )
    return tagged.select(*key_cols, F.col("_r.rule").alias("rule"), F.col("_r.description").alias("description"), "record")
