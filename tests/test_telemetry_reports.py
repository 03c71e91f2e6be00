"""Telemetry reports against their expected-result SQL, on a scale folder and on the
folder of odd rows (nulls, repeats, junk times)."""

import pytest

from fleetfeat.plans import telemetry_reports as R
from tests.conftest import assert_same, tables_dir

CASES = [
    (R.range_summary, R.RANGE_SUMMARY_SQL),
    (R.stats_by_label, R.STATS_BY_LABEL_SQL),
    (R.counts_by_phase_label, R.COUNTS_BY_PHASE_LABEL_SQL),
    (R.avg_by_phase, R.AVG_BY_PHASE_SQL),
    (R.telemetry_profile, R.TELEMETRY_PROFILE_SQL),
    (R.anomaly_rate, R.ANOMALY_RATE_SQL),
    (R.top_anomalous_machines, R.TOP_ANOMALOUS_MACHINES_SQL),
    (R.latest_reading_per_machine, R.LATEST_READING_PER_MACHINE_SQL),
    (R.high_water_mark, R.HIGH_WATER_MARK_SQL),
    (R.fault_class_counts, R.FAULT_CLASS_COUNTS_SQL),
    (R.phase_imbalance_profile, R.PHASE_IMBALANCE_PROFILE_SQL),
    (R.late_arrival_report, R.LATE_ARRIVAL_REPORT_SQL),
    (R.machine_daily_health, R.MACHINE_DAILY_HEALTH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, job, sql, folder):
    path = tables_dir(folder)
    assert_same(job(spark, path), sql, path)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_approx_distinct_within_bound(spark, folder):
    path = tables_dir(folder)
    got = {r["day"]: r for r in R.approx_distinct_readings_daily(spark, path).collect()}
    from tests.conftest import duck
    want = duck(path).sql(R.APPROX_DISTINCT_READINGS_DAILY_SQL).fetchall()
    assert len(got) == len(want)
    for day, rows, machines, secs in want:
        g = got[day]
        assert g["rows"] == rows
        for est, exact in ((g["machines"], machines), (g["machine_seconds"], secs)):
            if exact < 100:
                assert est == exact
            else:
                assert abs(est - exact) <= 0.05 * exact
