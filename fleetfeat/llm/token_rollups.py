"""Token totals that are kept up to date by changes instead of recounts.

A batch of changes has a signed row for each text that came (+1) or went (-1); a
revised text is both.  Its token counts are summed by source, language and
tokenizer version, and the sums are appended to the store.  Totals are the sum of
all batches.  A batch counts once, however often it is committed: every attempt has a
folder of its own, which counts only once it is complete, and the first complete
attempt stands.
"""

from __future__ import annotations

import base64
import hashlib
import os
import secrets
import time
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeat.llm.common import text_of
from fleetfeat.operators.online import complete_versions, publish
from fleetfeat.session import ship_package

#: How the byte-level vocabularies split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = ["source", "lang", "tokenizer"]
SUMS = ["documents", "tokens", "bytes"]


@dataclass(frozen=True)
class Tokenizer:
    """A byte-pair vocabulary; ``version`` names the file and its content."""

    version: str
    ranks: bytes

    @classmethod
    def load(cls, path: str) -> Tokenizer:
        with open(path, "rb") as f:
            ranks = f.read()
        return cls(f"{os.path.basename(path)}@{hashlib.sha256(ranks).hexdigest()[:8]}", ranks)


@cache
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def count_changes(changes: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """(source, lang, tokenizer, documents, tokens, bytes) of the signed ``changes``.

    ``changes`` has sign (1 or -1), source, lang and text; other columns are
    ignored.  Null and empty texts have no tokens but count as documents; a null
    source or language is a group of its own, a null sign counts nothing.
    """
    ship_package(changes.sparkSession)
    ranks = changes.sparkSession.sparkContext.broadcast(tokenizer.ranks)

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks.value)
        return pa.array([len(encoding.encode_ordinary(t.as_py())) for t in texts], pa.int64())

    text = text_of(changes)
    signed = changes.select("source", "lang", F.col("sign").cast("long").alias("sign"), tokens(text).alias("tokens"),
                            F.octet_length(text).alias("bytes"))
    return (signed.where("sign is not null").groupBy("source", "lang")
            .agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"),
                 F.sum(F.col("sign") * F.col("bytes")).alias("bytes"))
            .select("source", "lang", F.lit(tokenizer.version).alias("tokenizer"), *SUMS))


def _attempts(spark: SparkSession, store: str) -> DataFrame | None:
    """The rows of all complete attempts."""
    complete = complete_versions(spark, store)
    return spark.read.parquet(*[f"{store.rstrip('/')}/version={v}" for v in complete]) if complete else None


def commit_batch(spark: SparkSession, store: str, batch: str, changes: DataFrame, tokenizer: Tokenizer) -> bool:
    """Add a batch of changes to the totals in ``store``; False if it was in already.

    The same batch may be committed for several tokenizers.  What an attempt that
    failed has left is never read, so it can be repeated.
    """
    before = _attempts(spark, store)
    if before is not None and not before.where((F.col("batch") == batch) & (F.col("tokenizer") == tokenizer.version)).isEmpty():
        return False
    # Attempts are numbered by time; the last digits keep writers at the same moment apart.
    attempt = time.time_ns() // 1_000_000 * 1_000_000 + secrets.randbelow(1_000_000)
    publish(count_changes(changes, tokenizer).withColumns({"batch": F.lit(batch), "attempt": F.lit(attempt)}), store, attempt)
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """(source, lang, tokenizer, documents, tokens, bytes) over all batches; groups
    whose documents have all gone are left out."""
    rows = _attempts(spark, store)
    if rows is None:
        raise FileNotFoundError(f"no batch has been committed to {store}")
    first = rows.groupBy("batch", "tokenizer").agg(F.min("attempt").alias("attempt"))
    return (rows.join(first, ["batch", "tokenizer", "attempt"]).groupBy(*GROUP)
            .agg(*[F.sum(c).alias(c) for c in SUMS]).where("documents <> 0 or tokens <> 0"))
