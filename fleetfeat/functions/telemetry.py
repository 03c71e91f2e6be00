"""Telemetry expressions: sensor lists, NaN handling, imbalance, machine ids,
served-feature bookkeeping and alert text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Washer sensors in table order.
SENSORS = [
    "Current_L1", "Current_L2", "Current_L3", "Voltage_L_L", "Water_Temp_C",
    "Motor_RPM", "Water_Flow_L_min", "Vibration_mm_s", "Water_Pressure_Bar",
]
CURRENTS = ["Current_L1", "Current_L2", "Current_L3"]
# Telemetry payload columns (what a producer sends), in table order.
PAYLOAD = ["timestamp", "Machine_ID", "Cycle_Phase_ID", *SENSORS, "is_anomaly"]
# The four served features, in serving order.
SERVED_FEATURES = [
    "Vibration_RollingMax_10min", "Current_Imbalance_Ratio",
    "Current_Imbalance_RollingMean_5min", "Daily_Vibration_PeakMean_Ratio",
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null; other values pass through."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def imbalance_ratio(a="Current_L1", b="Current_L2", c="Current_L3",
                    invalid: str = "null") -> Column:
    """(greatest - least) / mean of three phase currents.

    ``invalid="null"`` (batch) gives null when a current is null or NaN or the
    mean is zero; ``invalid="nan"`` (stream) gives NaN in those cases.
    """
    x, y, z = (nan_to_null(v) for v in (a, b, c))
    mean = (x + y + z) / F.lit(3.0)
    ratio = F.try_divide(F.greatest(x, y, z) - F.least(x, y, z), mean)
    if invalid == "nan":
        return F.coalesce(ratio, F.lit(float("nan")))
    if invalid != "null":
        raise ValueError(f"invalid must be 'null' or 'nan', not {invalid!r}")
    return ratio


def parse_machine_id(key) -> Column:
    """' 42 ', '42', 'M_0042' or 42 -> 42; anything else -> null."""
    s = F.regexp_replace(_col(key).cast("string"), r"^\s+|\s+$", "")
    s = F.when(s.startswith("M_"), F.substring(s, 3, 1 << 30)).otherwise(s)
    return F.when(s.rlike(r"^[0-9]+$"), s.try_cast("bigint"))


def format_machine_id(numeric) -> Column:
    """42 -> 'M_0042' (at least four digits); null stays null."""
    n = _col(numeric)
    return F.when(n.isNotNull(), F.format_string("M_%04d", n))


def missing_features(names: list[str]) -> Column:
    """Array of the names whose column is null or NaN, in the given order."""
    flags = [F.when(F.col(n).isNull() | F.isnan(F.col(n)), F.lit(n)) for n in names]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def alert_headline(machine_id, score) -> Column:
    """'Investigate anomaly for machine M_0042. Score: -0.612.'; null if either part is."""
    m, s = _col(machine_id), _col(score)
    return F.when(m.isNotNull() & s.isNotNull(),
                  F.format_string("Investigate anomaly for machine %s. Score: %.3f.", m, s))


def alert_query(machine_id) -> Column:
    """Retrieval query text for an alerted machine."""
    return F.concat(F.lit("Investigate anomaly for machine "), _col(machine_id))


def flag_from_label(raw) -> Column:
    """Forest label convention -1 (outlier) / +1 (inlier) to flag 1 / 0."""
    r = _col(raw)
    return F.when(r == -1, 1).when(r == 1, 0)
