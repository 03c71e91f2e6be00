"""Exploration and monitoring reports over raw telemetry.

All reports are single aggregations (map-side combined, so a busy machine is
reduced before the shuffle) followed, where needed, by a join to the small
cycle-phase dimension; the join side is left for AQE to broadcast after it has
measured it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetfeat.functions.telemetry import SENSORS, imbalance_ratio, nan_to_null
from fleetfeat.functions.time import parse_event_time, seconds_between, utc_day
from fleetfeat.operators.dedupe import latest_by
from fleetfeat.operators.gaps import coverage
from fleetfeat.operators.stats import column_profile, exact_quantiles, join_on_groups
from fleetfeat.plans import sqltext as S
from fleetfeat.sources.tables import load, telemetry

_ET = S.event_time()


def with_event_time(df: DataFrame, name: str = "event_time") -> DataFrame:
    return df.withColumn(name, parse_event_time("timestamp"))


def parsed_telemetry(spark: SparkSession, tables: str, name: str = "event_time") -> DataFrame:
    """Telemetry rows whose timestamp text parses, with the instant in ``name``."""
    return with_event_time(telemetry(spark, tables), name).where(F.col(name).isNotNull())


def deduped_readings(df: DataFrame) -> DataFrame:
    """One reading per (Machine_ID, event_time): the latest ``_timestamp`` wins."""
    return latest_by(df, ["Machine_ID", "event_time"], ["_timestamp"])


def _with_phase_name(spark: SparkSession, tables: str, df: DataFrame) -> DataFrame:
    phases = load(spark, tables, "cycle_phases").select("Cycle_Phase_ID", "phase_name")
    return df.join(phases, "Cycle_Phase_ID", "left")


# ---------------------------------------------------------------- range_summary
def range_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per machine: first and last reading, distinct readings, rows, largest gap."""
    return coverage(parsed_telemetry(spark, tables), "Machine_ID", "event_time").select(
        "Machine_ID", "first_ts", "last_ts", "readings", "rows", "max_gap_s")


RANGE_SUMMARY_SQL = f"""
WITH q AS (SELECT Machine_ID, {_ET} AS t FROM telemetry_raw WHERE {_ET} IS NOT NULL),
d AS (SELECT Machine_ID, t, count(*) AS n FROM q GROUP BY ALL),
g AS (SELECT *, lag(t) OVER (PARTITION BY Machine_ID ORDER BY t) AS pt FROM d)
SELECT Machine_ID, {S.utc('min(t)')} AS first_ts, {S.utc('max(t)')} AS last_ts,
  count(*) AS readings, sum(n)::BIGINT AS rows,
  max((epoch_us(t) - epoch_us(pt)) / 1e6) AS max_gap_s
FROM g GROUP BY Machine_ID
"""


# --------------------------------------------------------------- stats_by_label
def stats_by_label(spark: SparkSession, tables: str) -> DataFrame:
    """Per label group (1, 0, null) and sensor: n, mean, min, max, sample std."""
    df = telemetry(spark, tables)
    aggs = []
    for s in SENSORS:
        v = nan_to_null(s)
        aggs.append(F.struct(F.lit(s).alias("sensor"), F.count(v).alias("n"),
                             F.avg(v).alias("mean"), F.min(v).alias("min"),
                             F.max(v).alias("max"), F.stddev_samp(v).alias("std")).alias(s))
    wide = df.groupBy("is_anomaly").agg(*aggs)
    return (wide.select("is_anomaly", F.explode(F.array(*[F.col(s) for s in SENSORS])).alias("x"))
            .select("is_anomaly", "x.*"))


STATS_BY_LABEL_SQL = " UNION ALL ".join(
    f"SELECT is_anomaly, '{s}' AS sensor, count({S.nan_null(s)}) AS n, "
    f"avg({S.nan_null(s)}) AS mean, min({S.nan_null(s)}) AS min, max({S.nan_null(s)}) AS max, "
    f"stddev_samp({S.nan_null(s)}) AS std FROM telemetry_raw GROUP BY is_anomaly"
    for s in SENSORS)


# -------------------------------------------------------- counts_by_phase_label
def counts_by_phase_label(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per (phase, label) with phase name and share of all rows."""
    raw = telemetry(spark, tables)
    counts = raw.groupBy("Cycle_Phase_ID", "is_anomaly").agg(F.count(F.lit(1)).alias("rows"))
    total = raw.agg(F.count(F.lit(1))).scalar()
    counts = counts.withColumn("share", F.col("rows") / total)
    return _with_phase_name(spark, tables, counts).select(
        "Cycle_Phase_ID", "phase_name", "is_anomaly", "rows", "share")


COUNTS_BY_PHASE_LABEL_SQL = """
SELECT c.Cycle_Phase_ID, p.phase_name, c.is_anomaly, c.rows,
  c.rows / sum(c.rows) OVER () AS share
FROM (SELECT Cycle_Phase_ID, is_anomaly, count(*) AS rows FROM telemetry_raw GROUP BY ALL) c
LEFT JOIN cycle_phases p ON p.Cycle_Phase_ID = c.Cycle_Phase_ID
"""


# ----------------------------------------------------------------- avg_by_phase
def avg_by_phase(spark: SparkSession, tables: str) -> DataFrame:
    """Per phase: rows and mean current, temperature, drum speed and vibration."""
    g = telemetry(spark, tables).groupBy("Cycle_Phase_ID").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(nan_to_null("Current_L1")).alias("avg_current"),
        F.avg(nan_to_null("Water_Temp_C")).alias("avg_temp"),
        F.avg(nan_to_null("Motor_RPM")).alias("avg_rpm"),
        F.avg(nan_to_null("Vibration_mm_s")).alias("avg_vibration"))
    return _with_phase_name(spark, tables, g).select(
        "Cycle_Phase_ID", "phase_name", "rows", "avg_current", "avg_temp", "avg_rpm",
        "avg_vibration")


AVG_BY_PHASE_SQL = f"""
SELECT g.Cycle_Phase_ID, p.phase_name, g.rows, g.avg_current, g.avg_temp, g.avg_rpm, g.avg_vibration
FROM (SELECT Cycle_Phase_ID, count(*) AS rows, avg({S.nan_null('Current_L1')}) AS avg_current,
        avg({S.nan_null('Water_Temp_C')}) AS avg_temp, avg({S.nan_null('Motor_RPM')}) AS avg_rpm,
        avg({S.nan_null('Vibration_mm_s')}) AS avg_vibration
      FROM telemetry_raw GROUP BY Cycle_Phase_ID) g
LEFT JOIN cycle_phases p ON p.Cycle_Phase_ID = g.Cycle_Phase_ID
"""


# ------------------------------------------------------------ telemetry_profile
PROFILE_COLUMNS = ["Machine_ID", "Cycle_Phase_ID", *SENSORS, "is_anomaly"]


def telemetry_profile(spark: SparkSession, tables: str) -> DataFrame:
    """count, mean, sample stddev, min and max of every numeric telemetry column."""
    return column_profile(telemetry(spark, tables), PROFILE_COLUMNS)


TELEMETRY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, "
    f"min(v) AS min, max(v) AS max FROM (SELECT {S.nan_null(f'CAST({c} AS DOUBLE)')} AS v "
    f"FROM telemetry_raw)" for c in PROFILE_COLUMNS)


# ----------------------------------------------------------------- anomaly_rate
def anomaly_rate(spark: SparkSession, tables: str) -> DataFrame:
    """rows, labelled rows, anomalies, normals and anomalies / labelled."""
    a = F.col("is_anomaly")
    return telemetry(spark, tables).agg(
        F.count(F.lit(1)).alias("rows"), F.count(a).alias("labelled"),
        F.count_if(a == 1).alias("anomalies"), F.count_if(a == 0).alias("normals"),
    ).withColumn("rate", F.try_divide(F.col("anomalies").cast("double"), F.col("labelled")))


ANOMALY_RATE_SQL = """
SELECT count(*) AS rows, count(is_anomaly) AS labelled, count_if(is_anomaly = 1) AS anomalies,
  count_if(is_anomaly = 0) AS normals,
  count_if(is_anomaly = 1) / nullif(count(is_anomaly), 0) AS rate
FROM telemetry_raw
"""


# ------------------------------------------------------- top_anomalous_machines
def top_anomalous_machines(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The k machines with most anomalous rows, ranked; ties by Machine_ID."""
    counts = (telemetry(spark, tables).where(F.col("is_anomaly") == 1)
              .groupBy("Machine_ID").agg(F.count(F.lit(1)).alias("anomalies")))
    top = counts.orderBy(F.desc("anomalies"), F.asc("Machine_ID")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("anomalies"), F.asc("Machine_ID")))
    return top.select(rank.cast("int").alias("rank"), "Machine_ID", "anomalies")


TOP_ANOMALOUS_MACHINES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY anomalies DESC, Machine_ID) AS INTEGER) AS rank,
  Machine_ID, anomalies
FROM (SELECT Machine_ID, count(*) AS anomalies FROM telemetry_raw WHERE is_anomaly = 1 GROUP BY 1)
ORDER BY anomalies DESC, Machine_ID LIMIT 10
"""


# --------------------------------------------------- latest_reading_per_machine
def latest_reading_per_machine(spark: SparkSession, tables: str) -> DataFrame:
    """Each machine's reading with the greatest event time (then latest arrival)."""
    df = parsed_telemetry(spark, tables).drop("timestamp", "_key")
    latest = latest_by(df, ["Machine_ID"], ["event_time", "_timestamp"])
    return latest.select("Machine_ID", "event_time", "Cycle_Phase_ID", *SENSORS, "is_anomaly")


LATEST_READING_PER_MACHINE_SQL = f"""
SELECT Machine_ID, {S.utc('t')} AS event_time, Cycle_Phase_ID, {', '.join(SENSORS)}, is_anomaly
FROM (SELECT *, {_ET} AS t FROM telemetry_raw) WHERE t IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY Machine_ID ORDER BY t DESC, _timestamp DESC) = 1
"""


# -------------------------------------------------------------- high_water_mark
def high_water_mark(spark: SparkSession, tables: str) -> DataFrame:
    """Greatest parsed event time, and the next second to continue from."""
    hw = telemetry(spark, tables).agg(F.max(parse_event_time("timestamp")).alias("high_water"))
    return hw.withColumn("next_start", F.col("high_water") + F.expr("INTERVAL 1 SECOND"))


HIGH_WATER_MARK_SQL = f"""
SELECT {S.utc('max(t)')} AS high_water, {S.utc('max(t) + INTERVAL 1 SECOND')} AS next_start
FROM (SELECT {_ET} AS t FROM telemetry_raw)
"""


# ----------------------------------------------------------- fault_class_counts
def fault_class(df: DataFrame) -> DataFrame:
    """First matching fault class of each row by simple sensor predicates."""
    l1, volt, temp = (nan_to_null(c) for c in ("Current_L1", "Voltage_L_L", "Water_Temp_C"))
    cls = (F.when(l1 > 50, "overcurrent").when((volt < 360) | (volt > 440), "voltage")
           .when(temp > 80, "temperature").otherwise("other"))
    return df.withColumn("fault", cls)


def fault_class_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Anomalous readings per machine and fault class."""
    anomalous = telemetry(spark, tables).where(F.col("is_anomaly") == 1)
    return fault_class(anomalous).groupBy("Machine_ID", "fault").agg(
        F.count(F.lit(1)).alias("readings"))


FAULT_CLASS_COUNTS_SQL = f"""
SELECT Machine_ID, CASE WHEN {S.nan_null('Current_L1')} > 50 THEN 'overcurrent'
  WHEN {S.nan_null('Voltage_L_L')} < 360 OR {S.nan_null('Voltage_L_L')} > 440 THEN 'voltage'
  WHEN {S.nan_null('Water_Temp_C')} > 80 THEN 'temperature' ELSE 'other' END AS fault,
  count(*) AS readings
FROM telemetry_raw WHERE is_anomaly = 1 GROUP BY ALL
"""


# ------------------------------------------------------ phase_imbalance_profile
def phase_imbalance_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per phase: rows, rows with a ratio, mean and p95 ratio, share above 5 %."""
    df = telemetry(spark, tables).withColumn("ratio", imbalance_ratio())
    r = F.col("ratio")
    g = df.groupBy("Cycle_Phase_ID").agg(
        F.count(F.lit(1)).alias("rows"), F.count(r).alias("valued"),
        F.avg(r).alias("ratio_mean"), F.count_if(r > 0.05).alias("_high"))
    g = join_on_groups(g, exact_quantiles(df, ["Cycle_Phase_ID"], "ratio", [("ratio_p95", 0.95)]),
                       ["Cycle_Phase_ID"])
    g = g.withColumn("high_share", F.try_divide(F.col("_high").cast("double"), F.col("valued")))
    return _with_phase_name(spark, tables, g).select(
        "Cycle_Phase_ID", "phase_name", "rows", "valued", "ratio_mean", "ratio_p95", "high_share")


PHASE_IMBALANCE_PROFILE_SQL = f"""
SELECT g.Cycle_Phase_ID, p.phase_name, g.rows, g.valued, g.ratio_mean, g.ratio_p95,
  g.high / nullif(g.valued, 0) AS high_share
FROM (SELECT Cycle_Phase_ID, count(*) AS rows, count(r) AS valued, avg(r) AS ratio_mean,
        quantile_cont(r, 0.95) AS ratio_p95, count_if(r > 0.05) AS high
      FROM (SELECT Cycle_Phase_ID, {S.imbalance()} AS r FROM telemetry_raw) GROUP BY 1) g
LEFT JOIN cycle_phases p ON p.Cycle_Phase_ID = g.Cycle_Phase_ID
"""


# ----------------------------------------------- approx_distinct_readings_daily
def approx_distinct_readings_daily(spark: SparkSession, tables: str, lg_entries: int = 14) -> DataFrame:
    """Per UTC day: rows, estimated machines and machine-seconds.

    Theta sketches with 2^lg_entries nominal entries: exact while a day has
    fewer distinct values than that, relative standard error about
    1 / sqrt(2^lg_entries) beyond, and mergeable across days for dashboards.
    """
    df = parsed_telemetry(spark, tables, "t")
    sec = F.floor(F.unix_micros("t") / F.lit(1_000_000))
    pair = F.concat(F.col("Machine_ID").cast("string"), F.lit("|"), sec.cast("string"))
    g = df.groupBy(utc_day("t").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.theta_sketch_agg("Machine_ID", lg_entries).alias("_m"),
        F.theta_sketch_agg(pair, lg_entries).alias("_ms"))
    return g.select("day", "rows", F.theta_sketch_estimate("_m").cast("bigint").alias("machines"),
                    F.theta_sketch_estimate("_ms").cast("bigint").alias("machine_seconds"))


APPROX_DISTINCT_READINGS_DAILY_SQL = f"""
SELECT CAST(timezone('UTC', t) AS DATE) AS day, count(*) AS rows,
  count(DISTINCT Machine_ID) AS machines,
  count(DISTINCT (Machine_ID, floor(epoch_us(t) / 1000000))) AS machine_seconds
FROM (SELECT Machine_ID, {_ET} AS t FROM telemetry_raw) WHERE t IS NOT NULL GROUP BY 1
"""


# ---------------------------------------------------------- late_arrival_report
def late_arrival_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per machine: arrival delay (broker time - event time) statistics."""
    df = parsed_telemetry(spark, tables, "t").withColumn(
        "delay", seconds_between("_timestamp", "t"))
    d = F.col("delay")
    g = df.groupBy("Machine_ID").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(d > 120).alias("late_2min"),
        F.max(d).alias("max_delay_s"))
    g = join_on_groups(g, exact_quantiles(df, ["Machine_ID"], "delay", [("p99_delay_s", 0.99)]), ["Machine_ID"])
    return g.select("Machine_ID", "rows", "late_2min",
             (F.col("late_2min") / F.col("rows")).alias("late_share"),
             "max_delay_s", "p99_delay_s")


LATE_ARRIVAL_REPORT_SQL = f"""
SELECT Machine_ID, count(*) AS rows, count_if(d > 120) AS late_2min,
  count_if(d > 120) / count(*) AS late_share, max(d) AS max_delay_s,
  quantile_cont(d, 0.99) AS p99_delay_s
FROM (SELECT Machine_ID, (epoch_us(_timestamp) - epoch_us(t)) / 1e6 AS d
      FROM (SELECT *, {_ET} AS t FROM telemetry_raw) WHERE t IS NOT NULL)
GROUP BY 1
"""


# -------------------------------------------------------- machine_daily_health
def machine_daily_health(spark: SparkSession, tables: str) -> DataFrame:
    """Per machine and UTC day: readings, anomalies, vibration, imbalance, alerts."""
    readings = deduped_readings(parsed_telemetry(spark, tables))
    vib = nan_to_null("Vibration_mm_s")
    daily = readings.groupBy("Machine_ID", utc_day("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("is_anomaly") == 1).alias("anomalies"),
        F.max(vib).alias("vib_max"), F.avg(vib).alias("_vib_mean"),
        F.avg(imbalance_ratio()).alias("imbalance_mean"))
    preds = load(spark, tables, "predictions").where(F.col("is_anomaly") == 1)
    alert_t = parse_event_time("source_timestamp")
    alerts = (preds.where(alert_t.isNotNull())
              .groupBy(F.col("numeric_id").alias("Machine_ID"), utc_day(alert_t).alias("day"))
              .agg(F.count(F.lit(1)).alias("alerts")))
    return daily.join(alerts, ["Machine_ID", "day"], "left").select(
        "Machine_ID", "day", "readings", "anomalies", "vib_max",
        F.try_divide(F.col("vib_max"), F.col("_vib_mean")).alias("vib_ratio"),
        "imbalance_mean", F.coalesce(F.col("alerts"), F.lit(0)).cast("bigint").alias("alerts"))


MACHINE_DAILY_HEALTH_SQL = f"""
WITH r AS ({S.DEDUPED_READINGS}),
d AS (SELECT Machine_ID, CAST(timezone('UTC', t) AS DATE) AS day, count(*) AS readings,
        count_if(is_anomaly = 1) AS anomalies, max({S.nan_null('Vibration_mm_s')}) AS vib_max,
        avg({S.nan_null('Vibration_mm_s')}) AS vm, avg({S.imbalance()}) AS imbalance_mean
      FROM r GROUP BY 1, 2),
a AS (SELECT numeric_id AS Machine_ID, CAST(timezone('UTC', {S.event_time('source_timestamp')}) AS DATE) AS day,
        count(*) AS alerts
      FROM predictions WHERE is_anomaly = 1 AND {S.event_time('source_timestamp')} IS NOT NULL GROUP BY 1, 2)
SELECT d.Machine_ID, d.day, d.readings, d.anomalies, d.vib_max, d.vib_max / nullif(d.vm, 0) AS vib_ratio,
  d.imbalance_mean, coalesce(a.alerts, 0) AS alerts
FROM d LEFT JOIN a ON a.Machine_ID = d.Machine_ID AND a.day = d.day
"""
