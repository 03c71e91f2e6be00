"""Exact duplicates by distributed radix partitioning on the texts' bytes.

Texts are split into groups by their first bytes, each group by the bytes that
follow, and so on, until a group has one text or its texts have ended: texts that
end in the same group are equal, byte for byte, without any digest.  Each level
takes eight times as many bytes as the one before, so the number of levels grows
with the logarithm of the longest duplicated text, and only texts that still share
a prefix are read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeat.llm.common import documents, materialise, text_of

FIRST_BYTES = 64
WIDEN = 8


def radix_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(row, id, digest, group, size) for every row of ``docs``: rows with equal
    texts have one ``group``, of ``size`` rows.  ``digest`` is the text's SHA-256,
    carried along for the result only.
    """
    text = text_of(docs, text_column)
    level = docs.select(F.monotonically_increasing_id().alias("row"), docs[f"`{id_column}`"].alias("id"),
                        F.sha2(text, 256).alias("digest"), F.lit(0).cast("long").alias("group"),
                        text.cast("binary").alias("rest"))
    width, depth, ended = FIRST_BYTES, 0, []
    while True:
        split = level.withColumns({"piece": F.substring("rest", 1, width),
                                   "over": F.octet_length("rest") <= width})
        key = ["group", "piece", "over"]
        counted = split.groupBy(key).agg(F.count("*").alias("size"), F.min("row").alias("next"))
        placed = (split.join(counted, key)
                  .select("row", "id", "digest", F.col("next").alias("group"), "size",
                          (F.col("over") | (F.col("size") == 1)).alias("done"),
                          F.when(~F.col("over") & (F.col("size") > 1), F.expr(f"substring(rest, {width + 1})")).alias("rest")))
        placed = materialise(placed, f"radix-{depth}")
        ended.append(placed.where("done").select("row", "id", "digest", F.lit(depth).alias("level"), "group", "size"))
        level = placed.where("not done").select("row", "id", "digest", "group", "rest")
        if level.isEmpty():
            break
        width, depth = width * WIDEN, depth + 1
    out = ended[0]
    for more in ended[1:]:
        out = out.union(more)
    return out


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256), one row for every row of ``docs``.

    Texts are equal when all their bytes are; null is the empty text.  Of equal
    texts the row with the largest id is kept; of rows that also repeat the id, one.
    A null id is smaller than any other.  Other columns are ignored; an empty table
    gives an empty result.
    """
    rows = radix_groups(docs, id_column, text_column)
    last = (rows.where("size > 1").groupBy("level", "group")
            .agg(F.max(F.struct("id", "row")).alias("last")))
    single = rows.where("size = 1").select("id", F.col("id").alias("keep_id"), "size", F.lit(True).alias("kept"), "digest")
    shared = (rows.where("size > 1").join(last, ["level", "group"])
              .select("id", F.col("last.id").alias("keep_id"), "size", (F.col("row") == F.col("last.row")).alias("kept"), "digest"))
    return single.union(shared).select(F.col("id").alias(id_column), "keep_id", F.col("size").alias("group_size"), "kept",
                                       F.col("digest").alias("text_sha256"))


def exact_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Exact duplicates in the whole ``documents`` table."""
    return exact_duplicates(documents(spark, tables))
