"""Dense 0-based positions and running totals in a global order, without a
single-partition window.

The rows are range-partitioned and sorted by the order (a distributed sort),
each row is tagged with its partition and in-partition id, and the tagged rows
are checkpointed so the order is fixed.  Per-partition counts - one row per
partition - give each partition's offset.  They are broadcast, so the rows stay where
they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_index(df: DataFrame, order: list, name: str = "seq") -> DataFrame:
    """``df`` with ``name`` = position of the row in ``order`` (0-based)."""
    tagged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint())
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    # One row per partition: a global window over it is tiny.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = tagged.join(F.broadcast(offsets.select("_pid", "_off", "_first")), "_pid")
    return out.withColumn(name, F.col("_off") + F.col("_mid") - F.col("_first")).drop(
        "_pid", "_mid", "_off", "_first")


def running_total(df: DataFrame, order: list, amount: str, name: str) -> DataFrame:
    """``df`` with ``name`` = sum of ``amount`` up to and including the row in ``order``."""
    tagged = df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    sums = tagged.groupBy("_pid").agg(F.sum(amount).alias("_sum"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_pid", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (tagged.withColumn(name, F.sum(amount).over(inside)).join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col(name) + F.col("_off")).drop("_pid", "_off"))
