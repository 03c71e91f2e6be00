"""Which rows differ between two copies of a table.

Both copies are summed up by key range: the number of rows and sums of row hashes,
which do not depend on row order.  Ranges that agree are settled.  Those that differ
are cut finer and summed up again, and only the rows of the last, small ranges are
compared one by one, so a few changed rows cost a few scans and no join of the tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The hash is summed in parts of so many bits, which keeps sums of 2^41 rows exact.
PART_BITS = 22
#: Differing ranges that are broadcast, so that no rows are shuffled to find those inside.
BROADCAST_RANGES = 1_000_000


@dataclass(frozen=True)
class TableDiff:
    """``rows``: every row whose number of occurrences differs, with ``in_original`` and
    ``in_copy``.  ``original_rows`` and ``copy_rows``: how many rows each table has."""

    rows: DataFrame
    original_rows: int
    copy_rows: int


def _plain(df: DataFrame) -> list[Column]:
    """The columns, with -0.0 as 0.0."""
    return [(F.when(F.col(c) == 0, F.lit(0).cast(t)).otherwise(F.col(c)) if t in ("double", "float") else F.col(c)).alias(c) for c, t in df.dtypes]


def _summed(df: DataFrame, ranges: list[str]) -> DataFrame:
    """(ranges..., rows, sums): the fingerprint of every range."""
    names = [c for c in df.columns if c not in ranges]
    code = F.xxhash64(*names, *[F.col(c).isNull() for c in names])
    parts = [F.sum(F.shiftrightunsigned(code, k).bitwiseAND(F.lit((1 << PART_BITS) - 1))) for k in range(0, 64, PART_BITS)]
    return df.groupBy(*ranges).agg(F.count("*").alias("rows"), F.array(*parts).alias("sums"))


def compare_tables(original: DataFrame, copy: DataFrame, ranges: list[Column]) -> TableDiff:
    """Compare two tables as bags of rows.

    ``ranges`` cut the rows from coarse to fine, such as the day and then the minute of a
    time column; filters on the coarse ones reach the scan.  Null equals null, NaN equals
    NaN and 0.0 equals -0.0; text is compared exactly.  Tables with other column names,
    order or types are an error.  Equal tables, empty ones too, give no rows.
    """
    if original.dtypes != copy.dtypes:
        raise ValueError(f"the tables have different columns: {original.dtypes} and {copy.dtypes}")
    columns, keys = original.columns, [f"_range{k}" for k in range(len(ranges))]
    sides = [df.select(*_plain(df), *[r.alias(k) for r, k in zip(ranges, keys)]) for df in (original, copy)]
    totals = [0, 0]
    for depth in range(1, len(keys) + 1):
        own = keys[:depth]
        a, b = (_summed(df.select(*columns, *own), own) for df in sides)
        joined = a.alias("a").join(b.alias("b"), [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in own], "full")
        compared = joined.select(*[F.coalesce(f"a.{k}", f"b.{k}").alias(k) for k in own],
                                 F.coalesce("a.rows", F.lit(0)).alias("in_a"), F.coalesce("b.rows", F.lit(0)).alias("in_b"),
                                 (~F.col("a.sums").eqNullSafe(F.col("b.sums"))).alias("differ")).checkpoint()
        if depth == 1:
            totals = compared.agg(F.coalesce(F.sum("in_a"), F.lit(0)), F.coalesce(F.sum("in_b"), F.lit(0))).first()
        differ = compared.where("differ").select(*[F.col(k).alias(f"{k}_") for k in own])
        if differ.limit(BROADCAST_RANGES + 1).count() <= BROADCAST_RANGES:
            differ = F.broadcast(differ)
        same_range = [F.col(k).eqNullSafe(F.col(f"{k}_")) for k in own]
        sides = [df.join(differ, same_range, "left_semi") for df in sides]
    both = sides[0].select(*columns, F.lit(1).alias("_a"), F.lit(0).alias("_b")).union(
        sides[1].select(*columns, F.lit(0).alias("_a"), F.lit(1).alias("_b")))
    rows = both.groupBy(*columns).agg(F.sum("_a").alias("in_original"), F.sum("_b").alias("in_copy")).where("in_original <> in_copy")
    return TableDiff(rows, *totals)
