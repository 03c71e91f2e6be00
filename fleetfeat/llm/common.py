"""Helpers shared by the corpus operators: lineage cuts, size-checked
broadcasts and column handling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeat.session import run_dir

BROADCAST_ROWS = 100_000


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and read it back.

    What follows no longer depends on how ``df`` was computed: values that could
    differ between evaluations are fixed, and a lost executor costs a re-read.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint only when it has at most ``max_rows`` rows.

    ``df`` should be materialised: it is counted first (up to the bound).  Beyond
    the bound the join is left to Spark, which shuffles and splits skewed keys.
    """
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def text_of(df: DataFrame, column: str = "text"):
    """The text column with null read as the empty text."""
    return F.coalesce(df[column].cast("string"), F.lit(""))


def documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ``documents`` table of a tables folder."""
    return spark.read.parquet(f"{tables.rstrip('/')}/documents.parquet")
