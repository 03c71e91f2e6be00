"""Structured Streaming jobs: raw landing, per-record sliding-window features,
hopping windows, dedupe, feature pushes, scoring, alerts, replay and topics."""
