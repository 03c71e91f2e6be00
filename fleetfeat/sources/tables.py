"""Parquet table reads.

A *tables folder* holds one ``<name>.parquet`` per table.  Reads are lazy, so
Catalyst prunes columns and pushes filters into the Parquet scan of whatever the
calling job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetfeat.session import path_exists


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Typed read of a Parquet dataset; any other input format is an error."""
    if fmt != "parquet":
        raise ValueError(f"unsupported input format {fmt!r}: only parquet is read")
    return spark.read.parquet(path)


def load(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """One table of a tables folder."""
    return read_table(spark, table_path(tables, name))


def telemetry(spark: SparkSession, tables: str) -> DataFrame:
    """Raw telemetry landing table."""
    return load(spark, tables, "telemetry_raw")


def read_inputs(spark: SparkSession, path: str, key: str, ts: str, cols: list[str]) -> DataFrame:
    """Pruned read: only key, event time and the named measures."""
    return read_table(spark, path).select(key, ts, *cols)


def read_recursive(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Every Parquet part under ``path``, at any depth, as one table.

    A missing path or one without any rows is an error.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no data at {path}")
    reader = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if df.isEmpty():
        raise ValueError(f"no rows under {path}")
    return df


__all__ = ["table_path", "read_table", "load", "telemetry", "read_inputs",
           "read_recursive"]
