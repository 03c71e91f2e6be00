"""Streaming jobs against batch expected-result SQL, plus restart and push properties."""

import os

import pytest
from pyspark.sql import functions as F
from tests.conftest import tables_dir



def _write_parts(spark, tmp_path, parts=4):
    """The sf0.001 telemetry cut by arrival time into ``parts`` single-file tables."""
    raw = spark.read.parquet(tables_dir("sf0.001") + "/telemetry_raw.parquet")
    us = raw.withColumn("_us", F.unix_micros("_timestamp"))
    qs = us.approxQuantile("_us", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *qs, None]
    files = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("_us") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("_us") <= edges[i + 1])
        out = tmp_path / f"part{i}"
        us.where(cond).drop("_us").coalesce(1).write.parquet(str(out))
        files.append(out / [n for n in os.listdir(out) if n.endswith(".parquet")][0])
    return files


def _publish(files, src, start, stop):
    for i in range(start, stop):
        dst = os.path.join(src, f"telemetry_raw_{i}.parquet")
        os.link(files[i], dst)
        os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))


def test_merge_rewrites_only_touched_buckets(spark, tmp_path):
    from fleetfeat.operators.online import Versions, complete_versions, read_current
    root = str(tmp_path / "table")
    table = Versions(root)
    rows = spark.range(500).select(F.col("id").alias("k"), F.lit(1).alias("t"), F.lit(0.5).alias("v"))
    table.merge(rows, 1, ["k"], ["t"])
    change = spark.createDataFrame([(7, 2, 0.1), (8, 0, 9.0), (500, 1, 1.0)], "k long, t int, v double")
    for version in (2, 2, 3):
        table.merge(change, version, ["k"], ["t"])
    assert len([d for d in os.listdir(f"{root}/version=2") if d.startswith("_bucket=")]) <= 3
    got = {r["k"]: (r["t"], r["v"]) for r in read_current(spark, root).collect()}
    assert got == {k: (1, 0.5) for k in range(500)} | {7: (2, 0.1), 500: (1, 1.0)}
    for version in (4, 5):
        table.merge(rows, version, ["k"], ["t"])
    assert complete_versions(spark, root) == [4, 5]
