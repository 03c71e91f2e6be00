"""Deduplication and latest-row-per-key as hash aggregations.

``max(struct(order..., rest...))`` picks, per key, the row with the greatest
ordering columns and breaks remaining ties on the other columns in order.  The
ordering of structs puts nulls lowest and NaN above every number, which is the
tie rule feature views use.  As an aggregate it combines map-side, so a key that
holds a large share of the rows never lands whole in one task before reduction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _packed(df: DataFrame, keys: list[str], order: list[str]) -> tuple[Column, list[str]]:
    rest = [c for c in df.columns if c not in keys and c not in order]
    fields = [F.col(c) for c in order] + [F.col(c) for c in rest]
    return F.max(F.struct(*fields)), [c for c in df.columns if c not in keys]


def latest_by(df: DataFrame, keys: list[str], order: list[str], count_col: str | None = None) -> DataFrame:
    """One row per ``keys``: greatest ``order`` columns, then greatest other columns.

    With ``count_col`` the number of rows folded into each key is added.
    """
    packed, value_cols = _packed(df, keys, order)
    aggs = [packed.alias("_row")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns]
    if count_col:
        cols.append(F.col(count_col))
    return out.select(*cols)


def greatest_values(df: DataFrame, keys: list[str], count_col: str | None = None) -> DataFrame:
    """One row per ``keys`` holding the greatest values in column order."""
    return latest_by(df, keys, [], count_col)
