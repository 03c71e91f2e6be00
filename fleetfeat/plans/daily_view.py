"""The daily feature view kept up to date run by run.

Each run takes in the telemetry that arrived since the last one.  Its readings are stored
by the day they were measured, so late ones land beside their neighbours; the machine-days
they touch are computed anew from the stored readings of those days alone, and only the
days' partitions of the view are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeat.functions.telemetry import nan_to_null
from fleetfeat.functions.time import parse_event_time, utc_day
from fleetfeat.operators import online as store
from fleetfeat.operators.dedupe import latest_by
from fleetfeat.plans.features import DAILY_FEATURE, KEY
from fleetfeat.session import path_exists
from fleetfeat.sources.sinks import write_partitioned

READINGS = f"{KEY} long, event_time timestamp, _timestamp timestamp, Vibration_mm_s double, day date, run string"
VIEW = f"{KEY} long, timestamp timestamp, {DAILY_FEATURE} float, day date"


class DailyView:
    """A daily view under ``root``: ``readings``, the ``view`` itself, each run's
    ``changes`` and the ``online`` table with every machine's latest day."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.root}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def table(self) -> DataFrame:
        """One row per machine and day."""
        return self._read("view", VIEW)

    def online(self) -> DataFrame | None:
        """One row per machine: its latest day."""
        return store.read_current(self.spark, f"{self.root}/online")

    def take_in(self, arrivals: DataFrame, run: str) -> DataFrame:
        """Correct the view by the telemetry that arrived for ``run``; returns the touched
        machine-days with their new and their previous values.

        Readings without event time touch nothing.  Of readings with equal machine and
        time the latest arrival counts, then the greatest vibration.  Repeating a run
        with the same arrivals leaves the view as it is.
        """
        new = arrivals.select(KEY, parse_event_time("timestamp").alias("event_time"), "_timestamp",
                              nan_to_null("Vibration_mm_s").alias("Vibration_mm_s")).where("event_time is not null")
        (new.withColumns({"day": utc_day("event_time"), "run": F.lit(run)}).repartition("day")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "run").parquet(f"{self.root}/readings"))
        readings = self._read("readings", READINGS)
        touched = readings.where(F.col("run") == run).select(KEY, "day").distinct()
        days = [r["day"] for r in touched.select("day").distinct().collect()]
        before = self.table().where(F.col("day").isin(days))

        kept = latest_by(readings.where(F.col("day").isin(days)).drop("run").join(touched, [KEY, "day"], "left_semi"),
                         [KEY, "day", "event_time"], ["_timestamp"])
        fresh = kept.groupBy(KEY, "day").agg(
            F.max("event_time").alias("timestamp"),
            F.try_divide(F.max("Vibration_mm_s"), F.avg("Vibration_mm_s")).cast("float").alias(DAILY_FEATURE))
        old = before.select(KEY, "day", F.col("timestamp").alias("old_timestamp"), F.col(DAILY_FEATURE).alias("old_ratio"))
        # Rows of a touched day that stay as they are have no new timestamp.
        changes = f"{self.root}/changes/{run}"
        fresh.join(old, [KEY, "day"], "full").write.mode("overwrite").parquet(changes)
        days_now = self.spark.read.parquet(changes)
        stays = F.col("timestamp").isNull()
        write_partitioned(days_now.select(KEY, F.coalesce("timestamp", "old_timestamp").alias("timestamp"),
                                          F.when(stays, F.col("old_ratio")).otherwise(F.col(DAILY_FEATURE)).alias(DAILY_FEATURE), "day"),
                          f"{self.root}/view", "day")
        changed = days_now.where(~stays)
        self._serve(changed)
        return changed.select(KEY, "day", "timestamp", DAILY_FEATURE, "old_timestamp", "old_ratio")

    def _serve(self, changed: DataFrame) -> None:
        """Put corrected values online, also where they are lower than what was served."""
        rows, current = changed.select(KEY, "timestamp", DAILY_FEATURE), self.online()
        if current is not None:
            outdated = changed.select(KEY, F.col("old_timestamp").alias("timestamp"))
            rows = current.join(outdated, [KEY, "timestamp"], "left_anti").unionByName(rows)
        version = (store.latest_version(self.spark, f"{self.root}/online") or 0) + 1
        store.publish(latest_by(rows, [KEY], ["timestamp"]), f"{self.root}/online", version)
