"""Time coverage per key, computed on bounded time blocks.

A per-key window over all of a key's readings puts a busy key in one task.
Here readings are partitioned by (key, block of ``block_seconds``); gaps inside a
block come from a window over that block, and gaps across blocks from a second
window over the per-block summary, which is ``block_seconds`` times smaller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def coverage(df: DataFrame, key: str, t: str, block_seconds: int = 3600) -> DataFrame:
    """Per key: first and last time, distinct times, rows, largest gap (seconds).

    Null times are ignored.  ``max_gap_s`` is null for a key with one distinct time.
    """
    us = F.unix_micros(F.col(t))
    blocked = (df.select(key, t).where(F.col(t).isNotNull())
               .withColumn("_blk", F.floor(us / F.lit(block_seconds * 1_000_000)))
               .repartition(key, "_blk"))
    per_time = blocked.groupBy(key, "_blk", t).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(key, "_blk").orderBy(t)
    gaps = per_time.withColumn("_gap", (us - F.unix_micros(F.lag(t).over(w))) / F.lit(1e6))
    blocks = gaps.groupBy(key, "_blk").agg(
        F.min(t).alias("_lo"), F.max(t).alias("_hi"), F.max("_gap").alias("_inner"),
        F.count(F.lit(1)).alias("_readings"), F.sum("_n").alias("_rows"))
    wb = Window.partitionBy(key).orderBy("_blk")
    blocks = blocks.withColumn(
        "_cross", (F.unix_micros("_lo") - F.unix_micros(F.lag("_hi").over(wb))) / F.lit(1e6))
    return blocks.groupBy(key).agg(
        F.min("_lo").alias("first_ts"), F.max("_hi").alias("last_ts"),
        F.sum("_readings").alias("readings"), F.sum("_rows").alias("rows"),
        F.greatest(F.max("_inner"), F.max("_cross")).alias("max_gap_s"))


def with_previous(df: DataFrame, key: str, t: str, cols: list[str], block_seconds: int = 3600,
                  prefix: str = "prev_") -> DataFrame:
    """Each row with the time and ``cols`` of the previous row of its key (by ``t``).

    Rows are windowed per (key, hour block); the first row of a block takes the
    last row of the key's previous non-empty block from a per-block summary
    (one row per key and block), so no window ever spans a key's whole history.
    Rows with equal ``t`` are ordered by ``cols`` for a stable answer.
    """
    us = F.unix_micros(F.col(t))
    x = df.withColumn("_blk", F.floor(us / F.lit(block_seconds * 1_000_000))).repartition(key, "_blk")
    w = Window.partitionBy(key, "_blk").orderBy(t, *cols)
    x = x.withColumn("_p", F.lag(F.struct(F.col(t).alias("t"), *[F.col(c) for c in cols])).over(w))
    last = x.groupBy(key, "_blk").agg(
        F.max(F.struct(F.col(t).alias("t"), *[F.col(c) for c in cols])).alias("_last"))
    wb = Window.partitionBy(key).orderBy("_blk")
    carry = last.select(key, "_blk", F.lag("_last").over(wb).alias("_carry"))
    out = x.join(carry, [key, "_blk"]).withColumn("_prev", F.coalesce(F.col("_p"), F.col("_carry")))
    return out.select(*[F.col(c) for c in df.columns], F.col("_prev.t").alias(f"{prefix}{t}"),
                      *[F.col(f"_prev.{c}").alias(f"{prefix}{c}") for c in cols])
