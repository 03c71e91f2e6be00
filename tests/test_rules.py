"""Small rules the jobs rely on: greatest-values ties and imbalance symmetry."""

import itertools
import math

from pyspark.sql import functions as F

from fleetfeat.functions.telemetry import imbalance_ratio
from fleetfeat.operators.dedupe import greatest_values, latest_by


def test_greatest_values_nan_above_numbers_null_lowest(spark):
    nan = float("nan")
    rows = [(1, 1.0, 5.0), (1, nan, 1.0), (1, None, 9.0),   # NaN wins on the first column
            (2, 3.0, None), (2, 3.0, 2.0),                    # tie, then null loses
            (3, None, None), (3, None, 1.0)]
    df = spark.createDataFrame(rows, "k long, a double, b double")
    got = {r.k: (r.a, r.b, r.copies) for r in greatest_values(df, ["k"], count_col="copies").collect()}
    assert math.isnan(got[1][0]) and got[1][1:] == (1.0, 3)
    assert got[2] == (3.0, 2.0, 2)
    assert got[3] == (None, 1.0, 2)


def test_latest_by_orders_before_other_columns(spark):
    df = spark.createDataFrame([(1, 10, 9.0), (1, 20, 1.0), (1, 20, 2.0)], "k long, t long, v double")
    assert [tuple(r) for r in latest_by(df, ["k"], ["t"]).collect()] == [(1, 20, 2.0)]


def test_imbalance_does_not_depend_on_current_order(spark):
    triples = [(9.0, 10.0, 11.0), (0.5, 7.25, 3.0), (12.0, 12.0, 0.0)]
    rows = [p for t in triples for p in itertools.permutations(t)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = df.select(F.array_sort(F.array("a", "b", "c")).alias("k"),
                    imbalance_ratio("a", "b", "c").alias("r")).groupBy("k").agg(
        F.countDistinct("r").alias("n"))
    assert all(r.n == 1 for r in got.collect())
