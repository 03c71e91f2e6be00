"""Copies of a small table, made up for the tests, with single rows changed."""

import pytest
from pyspark.sql import functions as F

from fleetfeat.operators.table_diff import compare_tables

SCHEMA = "id long, at long, value double, note string"


def _ranges():
    return [F.floor(F.col("at") / 100), F.col("at")]


def _diff(spark, a, b):
    found = compare_tables(spark.createDataFrame(a, SCHEMA), spark.createDataFrame(b, SCHEMA), _ranges())
    return sorted(map(tuple, found.rows.collect()), key=repr), found


def test_only_differing_rows_are_listed(spark):
    rows = [(k, k // 3, k / 7, "x") for k in range(900)] + [(1, None, None, None)] * 2
    assert _diff(spark, rows, rows[::-1])[0] == []
    changed = [r if r[0] != 500 else (500, 166, 0.5, "x") for r in rows[:-1]] + [rows[3]]
    got, found = _diff(spark, rows, changed)
    assert got == sorted([(*rows[500], 1, 0), (500, 166, 0.5, "x", 0, 1), (*rows[3], 1, 2), (1, None, None, None, 2, 1)], key=repr)
    assert (found.original_rows, found.copy_rows) == (902, 902)


def test_equal_values_in_other_forms_and_moved_values(spark):
    nan = float("nan")
    a = [(1, 1, 0.0, None), (2, 1, nan, ""), (None, 1, 3.0, "a"), (3, 1, None, "a")]
    b = [(1, 1, -0.0, None), (2, 1, nan, None), (3, 1, 3.0, "a"), (None, 1, None, "a")]
    got = _diff(spark, a, b)[0]
    assert {(r[0], r[3], r[4], r[5]) for r in got} == {(2, "", 1, 0), (2, None, 0, 1), (None, "a", 1, 0), (None, "a", 0, 1), (3, "a", 1, 0), (3, "a", 0, 1)}
    assert _diff(spark, [], [])[0] == []
    with pytest.raises(ValueError):
        compare_tables(spark.createDataFrame(a, SCHEMA), spark.createDataFrame(b, SCHEMA).drop("note"), _ranges())
