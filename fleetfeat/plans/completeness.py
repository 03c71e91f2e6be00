"""Is the telemetry complete, and has all of it been scored?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeat.functions.time import SECONDS_PER_DAY, epoch_seconds, parse_event_time
from fleetfeat.plans import sqltext as S
from fleetfeat.plans.monitoring import predictions
from fleetfeat.sources.tables import telemetry


def telemetry_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Per machine and day: read seconds against the cadence of one a second and against
    scored seconds.

    Both tables are reduced to (machine, second) before they meet, so repeated readings
    and scores count once and no join is needed.
    """
    read = telemetry(spark, tables).select("Machine_ID", epoch_seconds(parse_event_time("timestamp")).alias("s"), F.lit(1).alias("r"), F.lit(0).alias("p"))
    scored = predictions(spark, tables).where("error is null").select(
        F.col("numeric_id").alias("Machine_ID"), epoch_seconds(parse_event_time("source_timestamp")).alias("s"), F.lit(0).alias("r"), F.lit(1).alias("p"))
    seconds = read.union(scored).where("Machine_ID is not null and s is not null").groupBy("Machine_ID", "s").agg(F.max("r").alias("r"), F.max("p").alias("p"))
    was_read, was_scored, at = F.col("r") == 1, F.col("p") == 1, F.when(F.col("r") == 1, F.col("s"))
    day = F.date_from_unix_date(F.floor(F.col("s") / SECONDS_PER_DAY).cast("int"))
    days = seconds.groupBy("Machine_ID", day.alias("day")).agg(
        F.coalesce(F.max(at) - F.min(at) + 1, F.lit(0)).alias("expected_s"), F.count_if(was_read).alias("read_s"), F.count_if(was_scored).alias("scored_s"),
        F.count_if(was_read & ~was_scored).alias("unscored_s"), F.count_if(was_scored & ~was_read).alias("unknown_s"))
    return days.withColumns({"cadence_ok": F.col("read_s") == F.col("expected_s"), "counts_match": F.col("read_s") == F.col("scored_s")})


TELEMETRY_COMPLETENESS_SQL = f"""
WITH r AS (SELECT DISTINCT Machine_ID, epoch_us({S.event_time()}) // 1000000 AS s FROM telemetry_raw WHERE {S.event_time()} IS NOT NULL),
p AS (SELECT DISTINCT numeric_id AS Machine_ID, epoch_us({S.event_time('source_timestamp')}) // 1000000 AS s FROM predictions
  WHERE numeric_id IS NOT NULL AND error IS NULL AND {S.event_time('source_timestamp')} IS NOT NULL),
b AS (SELECT coalesce(r.Machine_ID, p.Machine_ID) AS Machine_ID, coalesce(r.s, p.s) // 86400 AS d, r.s AS r, p.s AS p
  FROM r FULL JOIN p ON r.Machine_ID = p.Machine_ID AND r.s = p.s)
SELECT Machine_ID, DATE '1970-01-01' + CAST(d AS INTEGER) AS day, coalesce(max(r) - min(r) + 1, 0) AS expected_s, count(r) AS read_s, count(p) AS scored_s,
  count(*) FILTER (p IS NULL) AS unscored_s, count(*) FILTER (r IS NULL) AS unknown_s,
  count(r) = coalesce(max(r) - min(r) + 1, 0) AS cadence_ok, count(r) = count(p) AS counts_match
FROM b GROUP BY Machine_ID, d
"""
