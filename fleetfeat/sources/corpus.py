"""Text corpus sources: a folder of ``*.txt`` files or a notes table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus(spark: SparkSession, folder: str, doc_type: str = "maintenance_log") -> DataFrame:
    """One row per ``*.txt`` file: note_id, path, source (file name), doc_type, text, status.

    Files are read whole (``binaryFile``); ids are a hash of the path.  A file that is
    not valid UTF-8 has the status 'failed' and no text, the others are 'loaded'.
    Zero-length files are skipped by Spark's file listing - they hold nothing to retrieve.
    """
    df = (spark.read.format("binaryFile").option("pathGlobFilter", "*.[tT][xX][tT]")
          .option("recursiveFileLookup", True).load(folder)
          .select("path", F.element_at(F.split("path", "/"), -1).alias("source"),
                  F.try_validate_utf8(F.col("content").cast("string")).alias("text")))
    return df.select(F.xxhash64("path").alias("note_id"), "path", "source", F.lit(doc_type).alias("doc_type"), "text",
                     F.when(F.col("text").isNull(), "failed").otherwise("loaded").alias("status"))
