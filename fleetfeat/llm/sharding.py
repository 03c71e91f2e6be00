"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring; a row belongs to the shard of the next
point clockwise from its hash.  A shard takes no more rows than its quota: rows
beyond it go on clockwise to the next point whose shard has room.  The quotas add
up to the number of rows and differ by at most one, so the shards end equally
full, while a row moves only if its own arc or one that overflows into it changes.

Rows are only counted by arc and ranked inside small slices of arcs.  Where an arc
overflows is settled on the counts, whose number depends on shards and virtual
nodes alone.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetfeat.llm.common import documents

SHARDS = 40
VIRTUAL_NODES = 64
RING = 1 << 16
"""Equal slices of the ring; arcs are whole slices."""


def ring_points(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """(slice, shard) of every virtual node, clockwise.  A node's place depends on
    its shard and number only, so another shard leaves the other nodes in place."""
    def place(shard, node):
        return int.from_bytes(hashlib.sha256(f"{shard}/{node}".encode()).digest()[:4], "big") % RING
    return sorted((place(s, v), s) for s in range(shards) for v in range(virtual_nodes))


def assign_slices(counts: dict[int, int], shards: int, virtual_nodes: int) -> list[tuple[int, int, int, int, int]]:
    """Split the ring's slices, given their row counts, among the shards.

    Returns (slice, from_rank, to_rank, shard, first_slot) segments.  First every
    row goes to the next point clockwise if that shard has room; the overflow of
    each arc then goes on clockwise, point by point.
    """
    points = ring_points(shards, virtual_nodes)
    places = [p for p, _ in points]
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, segments = [0] * shards, []
    waiting = [(s, 0, n, bisect_left(places, s) % len(points)) for s, n in sorted(counts.items())]
    while waiting:
        later = []
        for piece, low, high, at in waiting:
            shard = points[at][1]
            taken = min(high - low, room[shard])
            if taken:
                segments.append((piece, low, low + taken, shard, used[shard]))
                room[shard] -= taken
                used[shard] += taken
            if low + taken < high:
                later.append((piece, low + taken, high, (at + 1) % len(points)))
        waiting = later
    return segments


def shard_rows(docs: DataFrame, key: list[Column], shards: int = SHARDS, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``docs`` with ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard).

    ``key`` places a row on the ring.  Shards' row counts differ by at most one.
    Nulls in the key are a value like any other; rows with equal keys are
    interchangeable and may stand in any order.  Columns named shard or slot are
    replaced; an empty table stays empty.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"), F.xxhash64(*key).alias("place"))
    rows = rows.withColumn("piece", F.shiftrightunsigned("place", 48).cast("int"))
    counts = {r["piece"]: r["count"] for r in rows.groupBy("piece").count().collect()}
    segments = spark.createDataFrame(assign_slices(counts, shards, virtual_nodes),
                                     "piece int, low long, high long, shard int, first long")
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("piece").orderBy("place")) - 1)
    placed = ranked.join(F.broadcast(segments), "piece").where("rank >= low and rank < high")
    flat = placed.select(*[F.col("doc").getField(c).alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")],
                         F.col("shard"), (F.col("first") + F.col("rank") - F.col("low")).alias("slot"))
    return flat


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every row of the ``documents`` table, with its size (UTF-8
    bytes of the text and 16 for the row) and the text's CRC-32."""
    docs = documents(spark, tables)
    text = F.coalesce("text", F.lit(""))
    narrow = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = shard_rows(narrow, [narrow["doc_id"], narrow["text_crc32"], narrow["size"]])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
