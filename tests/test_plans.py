"""Physical-plan properties the jobs rely on at scale."""

import re

from pyspark.sql import functions as F
from fleetfeat.operators.table_diff import compare_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_differing_ranges_are_found_without_shuffling_the_rows(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        a = spark.range(1000).select("id", (F.col("id") % 7).alias("v"))
        found = compare_tables(a, a.where("id <> 5"), [F.floor(F.col("id") / 100), F.col("id")])
        plan = _plan(found.rows)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan
    assert [tuple(r) for r in found.rows.collect()] == [(5, 5, 1, 0)]
