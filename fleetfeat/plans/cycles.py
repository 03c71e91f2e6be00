"""Washing cycles: sessions of a machine's readings split at gaps.

A machine's cycle starts at its first reading and at every reading that comes
more than ``gap_s`` seconds after the machine's previous reading.  Session
numbers come from hour blocks: a window over each (machine, block) marks the
starts inside it, a window over the per-block summary (one row per machine and
hour) gives each block its offset and tells whether its first reading starts a
cycle.  No task ever holds a machine's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetfeat.functions.telemetry import imbalance_ratio, nan_to_null
from fleetfeat.plans import sqltext as S
from fleetfeat.plans.telemetry_reports import deduped_readings, parsed_telemetry

GAP_S = 60


def sessions(readings: DataFrame, key: str, t: str, gap_s: float = GAP_S,
             block_seconds: int = 3600) -> DataFrame:
    """``readings`` with ``session_no`` (1-based per key, in time order)."""
    us = F.unix_micros(t)
    gap_us = int(gap_s * 1_000_000)
    x = readings.withColumn("_blk", F.floor(us / F.lit(block_seconds * 1_000_000))).repartition(key, "_blk")
    w = Window.partitionBy(key, "_blk").orderBy(t)
    prev = F.lag(us).over(w)
    x = x.withColumn("_first", prev.isNull()).withColumn(
        "_start", F.coalesce((us - prev) > gap_us, F.lit(False)))
    x = x.withColumn("_inner", F.sum(F.col("_start").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    blocks = x.groupBy(key, "_blk").agg(
        F.min(t).alias("_lo"), F.max(t).alias("_hi"),
        F.max("_inner").alias("_n_inner"))
    wb = Window.partitionBy(key).orderBy("_blk")
    prev_hi = F.lag("_hi").over(wb)
    blocks = blocks.withColumn(
        "_first_starts", prev_hi.isNull() | ((F.unix_micros("_lo") - F.unix_micros(prev_hi)) > gap_us))
    blocks = blocks.withColumn("_count", F.col("_n_inner") + F.col("_first_starts").cast("int"))
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_count").over(
        wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = x.join(blocks.select(key, "_blk", "_first_starts", "_offset"), [key, "_blk"])
    session = F.col("_offset") + F.col("_first_starts").cast("int") + F.col("_inner")
    return out.withColumn("session_no", session.cast("long")).drop(
        "_blk", "_first", "_start", "_inner", "_first_starts", "_offset")


def cycle_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Per machine and washing cycle: start, end, duration, readings, anomalies,
    distinct phases, peak vibration and mean current imbalance."""
    readings = deduped_readings(parsed_telemetry(spark, tables))
    s = sessions(readings, "Machine_ID", "event_time")
    return s.groupBy("Machine_ID", "session_no").agg(
        F.min("event_time").alias("start_ts"), F.max("event_time").alias("end_ts"),
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("is_anomaly") == 1).alias("anomalies"),
        F.count_distinct("Cycle_Phase_ID").alias("phases"),
        F.max(nan_to_null("Vibration_mm_s")).alias("max_vibration"),
        F.avg(imbalance_ratio()).alias("mean_imbalance"),
    ).select("Machine_ID", "session_no", "start_ts", "end_ts",
             ((F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(1e6)).alias("duration_s"),
             "readings", "anomalies", "phases", "max_vibration", "mean_imbalance")


CYCLE_SESSIONS_SQL = f"""
WITH r AS ({S.DEDUPED_READINGS}),
g AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR epoch_us(t) - epoch_us(lag(t) OVER w) > {GAP_S * 1_000_000}
                THEN 1 ELSE 0 END AS st FROM r WINDOW w AS (PARTITION BY Machine_ID ORDER BY t)),
s AS (SELECT *, sum(st) OVER (PARTITION BY Machine_ID ORDER BY t ROWS UNBOUNDED PRECEDING) AS session_no FROM g)
SELECT Machine_ID, CAST(session_no AS BIGINT) AS session_no, timezone('UTC', min(t)) AS start_ts,
  timezone('UTC', max(t)) AS end_ts, (epoch_us(max(t)) - epoch_us(min(t))) / 1e6 AS duration_s,
  count(*) AS readings, count_if(is_anomaly = 1) AS anomalies, count(DISTINCT Cycle_Phase_ID) AS phases,
  max({S.nan_null('Vibration_mm_s')}) AS max_vibration, avg({S.imbalance()}) AS mean_imbalance
FROM s GROUP BY Machine_ID, session_no
"""


def phase_transition_counts(spark: SparkSession, tables: str, gap_s: float = GAP_S) -> DataFrame:
    """Per machine and UTC day: how often each phase follows each other phase
    between consecutive readings of one cycle (at most ``gap_s`` apart)."""
    from fleetfeat.functions.time import utc_day
    from fleetfeat.operators.gaps import with_previous
    readings = deduped_readings(parsed_telemetry(spark, tables)).select(
        "Machine_ID", "event_time", "Cycle_Phase_ID")
    r = with_previous(readings, "Machine_ID", "event_time", ["Cycle_Phase_ID"])
    within = (F.unix_micros("event_time") - F.unix_micros("prev_event_time")) <= F.lit(int(gap_s * 1_000_000))
    changed = ~F.col("Cycle_Phase_ID").eqNullSafe(F.col("prev_Cycle_Phase_ID"))
    moves = r.where(F.col("prev_event_time").isNotNull() & within & changed)
    return moves.groupBy("Machine_ID", utc_day("event_time").alias("day"),
                         F.col("prev_Cycle_Phase_ID").alias("from_phase"),
                         F.col("Cycle_Phase_ID").alias("to_phase")).agg(
        F.count(F.lit(1)).alias("transitions"))


PHASE_TRANSITION_COUNTS_SQL = f"""
WITH r AS ({S.DEDUPED_READINGS}),
p AS (SELECT Machine_ID, t, Cycle_Phase_ID,
        lag(t) OVER w AS pt, lag(Cycle_Phase_ID) OVER w AS pp
      FROM r WINDOW w AS (PARTITION BY Machine_ID ORDER BY t, Cycle_Phase_ID NULLS FIRST))
SELECT Machine_ID, CAST(timezone('UTC', t) AS DATE) AS day, pp AS from_phase, Cycle_Phase_ID AS to_phase,
  count(*) AS transitions
FROM p WHERE pt IS NOT NULL AND epoch_us(t) - epoch_us(pt) <= {GAP_S * 1_000_000}
  AND Cycle_Phase_ID IS DISTINCT FROM pp
GROUP BY ALL
"""
