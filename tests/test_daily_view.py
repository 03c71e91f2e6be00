"""The daily view after several runs, with readings made up for the tests."""

import os

from pyspark.sql import functions as F

from fleetfeat.plans.daily_view import DailyView

SCHEMA = "Machine_ID long, timestamp string, _timestamp timestamp, Vibration_mm_s double"


def _rows(spark, rows):
    df = spark.createDataFrame([(m, t, a, v) for m, t, a, v in rows], "Machine_ID long, timestamp string, a string, Vibration_mm_s double")
    return df.withColumn("_timestamp", F.to_timestamp("a")).select("Machine_ID", "timestamp", "_timestamp", "Vibration_mm_s")


def _files(root):
    return {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns for at, _, names in os.walk(root) for f in names if f.startswith("part-")}


def test_no_arrivals_change_nothing(spark, tmp_path):
    view = DailyView(spark, str(tmp_path))
    assert view.take_in(spark.createDataFrame([], SCHEMA), "a").count() == 0
    assert view.table().count() == 0
