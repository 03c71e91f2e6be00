"""fleetfeat: machine-telemetry features, feature store, anomaly models and alert
retrieval, written as Spark DataFrame, SQL and Structured Streaming jobs."""

__version__ = "0.1.0"
