"""Fragments for the DuckDB expected-result SQL that states what some jobs return."""

from fleetfeat.functions.telemetry import SENSORS

_SHAPE = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?"
_OFFSET = r"(Z|[+-]\d{2}:\d{2})$"


def event_time(c: str = "timestamp") -> str:
    """Parsed event time (TIMESTAMPTZ) of timestamp text, null when not accepted."""
    return (f"(CASE WHEN regexp_full_match({c}, '{_SHAPE}') THEN try_cast("
            f"CASE WHEN regexp_matches({c}, '{_OFFSET}') THEN {c} ELSE {c} || 'Z' END "
            f"AS TIMESTAMPTZ) END)")


def utc(c: str) -> str:
    """A TIMESTAMPTZ as naive UTC TIMESTAMP."""
    return f"timezone('UTC', {c})"


def nan_null(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


def imbalance(a="Current_L1", b="Current_L2", c="Current_L3") -> str:
    x, y, z = nan_null(a), nan_null(b), nan_null(c)
    return (f"((greatest({x}, {y}, {z}) - least({x}, {y}, {z})) / "
            f"nullif(({x} + {y} + {z}) / 3.0, 0))")


# Telemetry rows with parsed event time ``t``, one per (Machine_ID, t), the
# latest _timestamp winning (then the greatest other values).
DEDUPED_READINGS = f"""
SELECT * FROM (
  SELECT *, {event_time()} AS t FROM telemetry_raw
) WHERE t IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY Machine_ID, t ORDER BY _timestamp DESC,
  timestamp DESC, Cycle_Phase_ID DESC NULLS LAST,
  {', '.join(f'{s} DESC NULLS LAST' for s in SENSORS)}, is_anomaly DESC NULLS LAST, _key DESC NULLS LAST) = 1
"""
