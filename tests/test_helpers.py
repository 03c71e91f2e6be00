"""Configuration helpers, corpus reading and small column utilities."""

import numpy as np
import pytest

from fleetfeat.functions.time import duration_seconds
from fleetfeat.sources.corpus import read_corpus


def test_durations():
    assert duration_seconds("10 minutes") == 600
    assert duration_seconds("1 hour") == 3600
    assert duration_seconds("30 seconds") == 30
    for bad in ("10m", "2 weeks", "ten minutes", ""):
        with pytest.raises(ValueError):
            duration_seconds(bad)


def test_read_corpus(spark, tmp_path):
    # made-up maintenance notes for the test
    (tmp_path / "machine_1.txt").write_text("Bearing replaced.\r\nVibration normal.\n", encoding="utf-8")
    (tmp_path / "empty.txt").write_text("", encoding="utf-8")
    (tmp_path / "skip.md").write_text("not a note", encoding="utf-8")
    (tmp_path / "broken.TXT").write_bytes(b"Filter cleaned \xff")
    rows = {r.source: r for r in read_corpus(spark, str(tmp_path)).collect()}
    assert set(rows) == {"machine_1.txt", "broken.TXT"}
    assert (rows["broken.TXT"].status, rows["broken.TXT"].text) == ("failed", None)
    assert rows["machine_1.txt"].status == "loaded"
    assert rows["machine_1.txt"].text.startswith("Bearing replaced.\r\n")
    assert rows["machine_1.txt"].doc_type == "maintenance_log"


def test_flag_from_forest_label(spark):
    from fleetfeat.functions.telemetry import flag_from_label
    rows = spark.createDataFrame([(-1,), (1,), (None,), (0,)], "label int").select(flag_from_label("label")).collect()
    assert [r[0] for r in rows] == [1, 0, None, None]


def test_event_time_rejects_a_trailing_newline(spark):
    from fleetfeat.functions.time import parse_event_time
    df = spark.createDataFrame([("2025-03-03 00:00:00\n",), ("2025-03-03 00:00:00",)], "t string")
    assert df.where(parse_event_time("t").isNotNull()).count() == 1
