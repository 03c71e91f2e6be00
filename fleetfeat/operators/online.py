"""Versioned tables: an online store that readers see switch atomically.

Each publish writes a new ``version=<n>`` folder; Spark's ``_SUCCESS`` marker is written
last, and readers only take versions that have it.  A writer that dies mid-way leaves an
incomplete folder nobody reads.  Replaying a publish with the same version number rewrites
the same folder, so retried micro-batches are idempotent.

A version holds either the whole table or, after ``merge``, the key buckets that changed;
a reader takes each bucket from the newest version that has it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeat.operators.dedupe import latest_by

#: Key buckets of a table that is updated by ``merge``.
BUCKETS = 64


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write finished."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("version="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    vs = [v for v in complete_versions(spark, root) if before is None or v < before]
    return vs[-1] if vs else None


def read_version(spark: SparkSession, root: str, version: int, schema=None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/version={version}")


def _sources(spark: SparkSession, root: str, before: int | None = None) -> dict[int | None, str]:
    """The folder that holds each bucket now; the whole table counts as bucket None and
    holds all buckets that no later version has."""
    found: dict[int | None, str] = {}
    for version in reversed([v for v in complete_versions(spark, root) if before is None or v < before]):
        path = f"{root.rstrip('/')}/version={version}"
        fs, p, _ = _fs(spark, path)
        buckets = [s.getPath().getName().split("=")[1] for s in fs.listStatus(p) if s.getPath().getName().startswith("_bucket=")]
        if not buckets:
            found[None] = path
            return found
        for bucket in map(int, buckets):
            found.setdefault(bucket, f"{path}/_bucket={bucket}")
        if len(found) == BUCKETS:
            return found
    return found


def _read_buckets(spark: SparkSession, sources: dict[int | None, str], keys: list[str], buckets: list[int] | None = None) -> DataFrame | None:
    own = [path for bucket, path in sources.items() if bucket is not None and (buckets is None or bucket in buckets)]
    out = spark.read.parquet(*own) if own else None
    if None in sources:
        whole = spark.read.parquet(sources[None])
        newer = [b for b in sources if b is not None]
        if newer:
            whole = whole.where(~_bucket(keys).isin(newer))
        if buckets is not None:
            whole = whole.where(_bucket(keys).isin(buckets))
        out = whole if out is None else out.unionByName(whole)
    return out


def _bucket(keys: list[str]):
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")


def read_current(spark: SparkSession, root: str, schema=None, keys: list[str] | None = None) -> DataFrame | None:
    """The table as last published, or an empty frame of ``schema`` (None without one).
    ``keys`` are only needed for a table once written whole and merged into since."""
    sources = _sources(spark, root)
    if not sources:
        return spark.createDataFrame([], schema) if schema is not None else None
    return _read_buckets(spark, sources, keys or [])


def publish(df: DataFrame, root: str, version: int, partition_by: str | None = None) -> str:
    """Write ``df`` as version ``version``; visible to readers once complete."""
    path = f"{root.rstrip('/')}/version={version}"
    writer = df.write.mode("overwrite")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return path


class Versions:
    """A versioned table with a single writer, which removes its own outdated versions.

    The version before the newest stays, for a micro-batch that is repeated; folders
    that another run wrote are left alone.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.written: list[int] = []

    def latest(self, spark: SparkSession, before: int | None = None) -> int | None:
        return latest_version(spark, self.root, before)

    def read(self, spark: SparkSession, version: int, schema=None) -> DataFrame:
        return read_version(spark, self.root, version, schema)

    def publish(self, df: DataFrame, version: int, partition_by: str | None = None) -> None:
        """Write a whole version and drop those that no reader needs."""
        publish(df, self.root, version, partition_by)
        self._outdated(df.sparkSession, version, [v for v in self.written if v < version - 1])

    def _outdated(self, spark: SparkSession, version: int, gone: list[int]) -> None:
        for old in gone:
            fs, path, _ = _fs(spark, f"{self.root}/version={old}")
            fs.delete(path, True)
        self.written = [v for v in self.written if v not in gone and v != version] + [version]

    def merge(self, rows: DataFrame, version: int, keys: list[str], order: list[str]) -> None:
        """Keep, per ``keys``, the row with the greatest ``order``; only the key buckets
        that ``rows`` touch are read and written."""
        spark = rows.sparkSession
        newest = latest_by(rows, keys, order).persist()
        touched = [r["b"] for r in newest.select(_bucket(keys).alias("b")).distinct().collect()]
        sources = _sources(spark, self.root, version)
        current = _read_buckets(spark, sources, keys, touched) if sources else None
        merged = newest if current is None else latest_by(current.unionByName(newest), keys, order)
        publish(merged.withColumn("_bucket", _bucket(keys)).repartition("_bucket"), self.root, version, "_bucket")
        newest.unpersist()
        # The version before this one must stay readable as a whole.
        needed = {int(path.split("version=")[1].split("/")[0]) for path in sources.values()}
        self._outdated(spark, version, [v for v in self.written if v < version and v not in needed])
