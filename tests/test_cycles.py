"""Washing-cycle sessions against expected-result SQL and a hand-built case."""

import datetime as dt

import pytest

from fleetfeat.plans import cycles as C
from tests.conftest import assert_same, tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cycle_sessions_match_sql(spark, folder):
    path = tables_dir(folder)
    assert_same(C.cycle_sessions(spark, path), C.CYCLE_SESSIONS_SQL, path)


def test_sessions_cross_block_boundaries(spark):
    base = dt.datetime(2025, 3, 3, 0, 58)
    secs = [0, 30, 90, 200, 230, 250, 400]  # gaps of 30, 60, 110, 30, 20, 150 s
    rows = [(1, base + dt.timedelta(seconds=s)) for s in secs] + [(2, base)]
    df = spark.createDataFrame(rows, "k long, t timestamp")
    got = sorted((r.k, r.t, r.session_no) for r in C.sessions(df, "k", "t", 60, block_seconds=120).collect())
    assert [g[2] for g in got if g[0] == 1] == [1, 1, 1, 2, 2, 2, 3]
    assert [g[2] for g in got if g[0] == 2] == [1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_phase_transitions_match_sql(spark, folder):
    path = tables_dir(folder)
    assert_same(C.phase_transition_counts(spark, path), C.PHASE_TRANSITION_COUNTS_SQL, path)


def test_previous_row_across_empty_blocks(spark):
    from fleetfeat.operators.gaps import with_previous
    base = dt.datetime(2025, 3, 3, 0, 0)
    secs = [0, 10, 500, 5000, 5001]
    df = spark.createDataFrame([(1, base + dt.timedelta(seconds=s), s) for s in secs], "k long, t timestamp, v long")
    got = sorted((r.v, r.prev_v) for r in with_previous(df, "k", "t", ["v"], block_seconds=100).collect())
    assert got == [(0, None), (10, 0), (500, 10), (5000, 500), (5001, 5000)]
