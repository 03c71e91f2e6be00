"""Relational building blocks on DataFrames: dedupe, latest-per-key, rolling
windows, as-of joins, percentiles, sampling, models and retrieval."""
