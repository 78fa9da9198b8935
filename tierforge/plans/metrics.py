"""A small metrics layer over the retail star.

Metrics are defined once as aggregate expressions over the fact; a request names metrics and
dimensions, and only the dimension tables those need are joined. Semi-additive metrics are
first computed per day and then reduced over time by their rule (last value or mean), so they
are never summed across days.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.plans.customers import current_frame
from tierforge.plans.retail import valid_sales
from tierforge.sources.tables import read_table


@dataclass(frozen=True)
class Metric:
    name: str
    expr: Column
    over_time: str | None = None  # None: additive; "last" or "mean": semi-additive over days


@dataclass(frozen=True)
class Dimension:
    name: str
    column: Column
    needs: str | None = None  # name of the dimension table to join, None for fact columns


@dataclass
class MetricsModel:
    fact: DataFrame
    tables: dict = field(default_factory=dict)  # name -> (DataFrame, join key)
    metrics: dict = field(default_factory=dict)
    dimensions: dict = field(default_factory=dict)

    def query(self, metrics, dims, filters: Column | None = None) -> DataFrame:
        f = self.fact
        for name in sorted({self.dimensions[d].needs for d in dims if self.dimensions[d].needs}):
            table, key = self.tables[name]
            f = f.join(table, key, "left")
        if filters is not None:
            f = f.where(filters)
        dim_cols = [self.dimensions[d].column.alias(f"_dim_{d}") for d in dims]
        f = f.select("*", *dim_cols).drop(*[d for d in dims if d in f.columns])
        f = f.withColumnsRenamed({f"_dim_{d}": d for d in dims})
        additive = [self.metrics[m] for m in metrics if self.metrics[m].over_time is None]
        semi = [self.metrics[m] for m in metrics if self.metrics[m].over_time is not None]
        out = f.groupBy(*dims).agg(*[m.expr.alias(m.name) for m in additive]) if additive else None
        if semi:
            daily = f.groupBy(*dims, "sale_date").agg(*[m.expr.alias(m.name) for m in semi])
            reduce = [F.max_by(m.name, "sale_date").alias(m.name) if m.over_time == "last" else F.avg(m.name).alias(m.name)
                      for m in semi]
            s = daily.groupBy(*dims).agg(*reduce)
            if out is None:
                out = s
            else:
                s = s.withColumnsRenamed({d: f"_s_{d}" for d in dims})
                cond = [out[d].eqNullSafe(s[f"_s_{d}"]) for d in dims]
                out = out.join(s, cond, "full_outer")
                out = out.select(*[F.coalesce(out[d], s[f"_s_{d}"]).alias(d) for d in dims],
                                 *[c for c in out.columns if c not in dims and not c.startswith("_s_")])
        return out.select(*dims, *metrics)


def retail_model(spark: SparkSession, root: str) -> MetricsModel:
    sales = valid_sales(spark, root)
    customers = current_frame(read_table(spark, root, "buyers")).select("customer_id", F.col("city").alias("customer_city"))
    model = MetricsModel(fact=sales, tables={"customer": (customers, "customer_id")})
    for m in [
        Metric("revenue", F.round(F.sum("line_total"), 2)),
        Metric("n_txns", F.count(F.lit(1))),
        Metric("units", F.sum("quantity").cast("bigint")),
        Metric("mean_ticket", F.avg("line_total")),
        Metric("n_customers", F.count_distinct("customer_id")),
        Metric("daily_customers", F.count_distinct("customer_id"), over_time="mean"),
        Metric("closing_daily_revenue", F.round(F.sum("line_total"), 2), over_time="last"),
    ]:
        model.metrics[m.name] = m
    for d in [
        Dimension("branch", F.col("branch")),
        Dimension("product", F.col("product")),
        Dimension("month", F.date_format("sale_date", "yyyy-MM")),
        Dimension("weekday", F.date_format("sale_date", "EEEE")),
        Dimension("customer_city", F.col("customer_city"), needs="customer"),
    ]:
        model.dimensions[d.name] = d
    return model


def metrics_layer_query(spark: SparkSession, root: str,
                        metrics=("revenue", "n_txns", "mean_ticket", "daily_customers", "closing_daily_revenue"),
                        dims=("customer_city", "month")) -> DataFrame:
    return retail_model(spark, root).query(list(metrics), list(dims))
