"""Per-rule severities and actions on point-of-sale rows.

Each rule is a predicate plus a severity and an action:

* ``quarantine`` – the row leaves the valid set and carries the rule name;
* ``fail``       – any violation stops the batch before anything is written;
* ``fix``        – a replacement expression is applied to the column;
* ``log``        – the row is kept and the violation only recorded;
* ``correct``    – a misspelt label is replaced by its catalogue entry;
* ``unknown``    – a missing or unmatched reference is mapped to an "unknown" member.

Typo correction joins unknown labels to the catalogue on a phonetic block (soundex), then
keeps the nearest catalogue entry by edit distance — an equi-join, never a cross product.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.functions.text import upper_key
from tierforge.operators.relational import latest_per_key
from tierforge.sources.tables import read_table

UNKNOWN_PRODUCT = "DESCONOCIDO"
UNKNOWN_CUSTOMER = -1

#: Branches of the chain. A label that isn't one of them may be a typo, however many sales carry it.
BRANCHES = ("ALAMEDA", "CENTRO", "ESTACIÓN", "LA LOMA", "LOS TILOS", "MERCADO", "MIRADOR", "NORTE", "PARQUE SOL", "PUERTO VIEJO", "RIBERA", "SUR")


class RuleFailure(RuntimeError):
    """A rule with action 'fail' was violated; nothing is written."""


@dataclass(frozen=True)
class ActionRule:
    name: str
    violated: Column
    severity: str
    action: str
    column: str | None = None
    fix: Column | None = None


def correct_labels(rows: DataFrame, col: str, catalogue: DataFrame, max_distance: int = 2) -> DataFrame:
    """Replace labels missing from the catalogue by the nearest entry of the same soundex block."""
    labels = rows.select(col).where(F.col(col).isNotNull()).distinct().join(
        catalogue.select(F.col("entry").alias(col)), col, "left_anti")
    cand = labels.withColumn("_sx", F.soundex(col)).join(catalogue.withColumn("_sx", F.soundex("entry")), "_sx")
    cand = cand.withColumn("_d", F.levenshtein(F.col(col), F.col("entry"))).where(F.col("_d") <= max_distance)
    best = cand.groupBy(col).agg(F.min(F.struct("_d", "entry")).alias("_b")).select(col, F.col("_b.entry").alias("_fixed"))
    return rows.join(best, col, "left").withColumn("_corrected", F.col("_fixed").isNotNull()).withColumn(
        col, F.coalesce("_fixed", F.col(col))).drop("_fixed")


def apply_rule_actions(rows: DataFrame, rules: list[ActionRule]) -> DataFrame:
    """Rows with fixes applied, the list of (rule, severity, action) hits and a final disposition."""
    fail = [r for r in rules if r.action == "fail"]
    if fail:
        cond = None
        for r in fail:
            c = F.coalesce(r.violated, F.lit(False))
            cond = c if cond is None else cond | c
        hits = rows.where(cond).limit(1).count()
        if hits:
            raise RuleFailure("rows violate: " + ", ".join(r.name for r in fail))
    hits = F.filter(F.array(*[
        F.when(F.coalesce(r.violated, F.lit(False)),
               F.struct(F.lit(r.name).alias("rule"), F.lit(r.severity).alias("severity"), F.lit(r.action).alias("action")))
        for r in rules]), lambda x: x.isNotNull())
    out = rows.withColumn("rule_hits", hits)
    for r in rules:
        if r.action in ("fix", "unknown") and r.column is not None:
            out = out.withColumn(r.column, F.when(F.coalesce(r.violated, F.lit(False)), r.fix).otherwise(F.col(r.column)))
    quarantined = F.exists("rule_hits", lambda h: h["action"] == "quarantine")
    return out.withColumn("disposition", F.when(quarantined, "quarantine").otherwise("keep"))


def rule_actions(spark: SparkSession, root: str, branches: Sequence[str] = BRANCHES) -> DataFrame:
    """Sales with the actions of their broken rules applied; branch typos are corrected from ``branches``."""
    catalogue = spark.createDataFrame([(b,) for b in branches], "entry string")
    txns = read_table(spark, root, "retail_txns")
    rows = latest_per_key(txns, ["txn_id"], [F.col("loaded_at")]).select(
        "txn_id", upper_key("product").alias("product"), upper_key("branch").alias("branch"), "quantity", "unit_price",
        "sold_at", "customer_id", "loaded_at")
    rows = correct_labels(rows, "branch", catalogue)
    known = read_table(spark, root, "buyers").select("customer_id").distinct().withColumn("_known", F.lit(True))
    rows = rows.join(known, "customer_id", "left")
    rules = [
        ActionRule("txn_id_required", F.col("txn_id").isNull(), "critical", "fail"),
        ActionRule("quantity_positive", F.col("quantity").isNull() | (F.col("quantity") < 1), "error", "quarantine"),
        ActionRule("price_positive", F.col("unit_price").isNull() | (F.col("unit_price") <= 0), "error", "quarantine"),
        ActionRule("sold_after_load", F.col("sold_at") > F.col("loaded_at"), "warning", "log"),
        ActionRule("branch_typo", F.col("_corrected"), "info", "correct", "branch"),
        ActionRule("branch_required", F.col("branch").isNull(), "error", "quarantine"),
        ActionRule("product_required", F.col("product").isNull(), "warning", "unknown", "product", F.lit(UNKNOWN_PRODUCT)),
        ActionRule("customer_known", F.col("customer_id").isNotNull() & F.col("_known").isNull(), "warning", "unknown",
                   "customer_id", F.lit(UNKNOWN_CUSTOMER).cast("bigint")),
        ActionRule("sold_at_required", F.col("sold_at").isNull(), "error", "fix", "sold_at", F.col("loaded_at")),
    ]
    out = apply_rule_actions(rows, rules)
    return out.select("txn_id", "product", "branch", "quantity", "unit_price", "sold_at", "customer_id", "disposition",
                      "rule_hits")
