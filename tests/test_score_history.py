"""Thresholds from stored summaries, completeness of the telemetry, and the vector index."""
from datetime import timedelta

import pytest

from fleetfeat.plans import completeness
from tests.conftest import assert_same, tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_completeness_matches_sql(spark, folder):
    path = tables_dir(folder)
    assert_same(completeness.telemetry_completeness(spark, path), completeness.TELEMETRY_COMPLETENESS_SQL, path)
