"""Per-(key, period) aggregates and the first-period guard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD_AGGS = ("ratio_max_mean", "std", "mean", "max")


def period_aggregate(df: DataFrame, key: str, period: Column, value: str,
                     aggs: tuple[str, ...] = PERIOD_AGGS, first_period_null: bool = True,
                     period_name: str = "period") -> DataFrame:
    """Aggregates of ``value`` per (key, period); null in each key's first period.

    The guard's per-key minimum is a window over the aggregated table, one row
    per (key, period), so it never sees raw rows.
    """
    v = F.col(value)
    g = df.groupBy(F.col(key), period.alias(period_name)).agg(
        F.max(v).alias("_max"), F.avg(v).alias("_mean"), F.stddev_samp(v).alias("_std"))
    exprs = {"ratio_max_mean": F.try_divide(F.col("_max"), F.col("_mean")),
             "std": F.col("_std"), "mean": F.col("_mean"), "max": F.col("_max")}
    unknown = [a for a in aggs if a not in exprs]
    if unknown:
        raise ValueError(f"unknown period aggregates {unknown}")
    first = F.min(period_name).over(Window.partitionBy(key))
    out = []
    for a in aggs:
        e = exprs[a]
        out.append((F.when(F.col(period_name) > first, e) if first_period_null else e).alias(a))
    return g.select(key, period_name, *out)
