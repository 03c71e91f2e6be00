"""Mix sources to target weights by Poisson replication.

Each source gets a repetition rate: its target share of the output's bytes over
its own bytes.  A document appears k times, where k is drawn from the Poisson
distribution with that rate by inverting it at a number hashed from the document
and a seed.  So a document's count needs no other document, runs repeat exactly,
and a source's expected size is its target.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeat.llm.common import broadcast_if_small, documents, materialise, text_of

SEED = 17
#: Targets follow each source's size to this power: below 1, large sources shrink.
EVENNESS = 0.5


def power_targets(docs: DataFrame, power: float = EVENNESS, source_column: str = "source",
                  text_column: str = "text") -> DataFrame:
    """(source, weight): each source's bytes to ``power``."""
    sized = docs.select(docs[f"`{source_column}`"].alias("source"), F.octet_length(text_of(docs, text_column)).alias("bytes"))
    return sized.groupBy("source").agg(F.pow(F.sum("bytes") + F.lit(1.0), F.lit(power)).alias("weight"))


def poisson_steps(rate: Column) -> Column:
    """(first, steps): the values of the distribution function at first, first + 1, ... as
    far as they differ from 0 and 1 in double precision.

    Terms are built in logarithms, so that large rates do not underflow.  A large rate
    has steps within about ten deviations only; the term they start from has its
    factorial by Stirling's series.
    """
    reach = 10 * F.sqrt(rate) + 20
    low, most = F.floor(rate - reach), F.ceil(rate + reach).cast("int")
    first = F.when(low >= 20, low).otherwise(0).cast("int")
    factorial = first * F.log(first) - first + F.log(2 * math.pi * first) / 2 + 1 / (12 * first) - 1 / (360 * F.pow(first, F.lit(3)))
    log = F.when(first > 0, first * F.log(rate) - rate - factorial).otherwise(-rate)
    start = F.struct(log.alias("log"), F.exp(log).alias("sum"), F.array(F.exp(log)).alias("steps"))

    def add(state, k):
        log = state["log"] + F.log(rate / k)
        total = state["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(state["steps"], F.array(total)).alias("steps"))

    steps = F.when(rate > 0, F.aggregate(F.sequence(first + 1, most), start, add)["steps"]).otherwise(F.array(F.lit(1.0)))
    return F.struct(F.when(rate > 0, first).otherwise(0).alias("first"), steps.alias("steps"))


def mix_sources(docs: DataFrame, targets: DataFrame, total_bytes: int | None = None, seed: int = SEED,
                id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """``docs`` with each row repeated 0, 1, 2, ... times, in an order shuffled
    across the whole output.

    ``targets`` has (source, weight); weights are relative and need not add up to
    1.  A source that it lacks, or with a null or negative weight, gets weight 0.
    The expected output has ``total_bytes`` of text (default: as much as the
    input).  A null source is a source of its own.  Rows with equal id
    and text are drawn alike.
    All columns are kept; an empty table stays empty.
    """
    text = text_of(docs, text_column)
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"),
                       docs[f"`{source_column}`"].alias("from_source"), F.octet_length(text).alias("bytes"),
                       F.xxhash64(F.lit(seed), docs[f"`{id_column}`"], text).alias("draw"))
    size = rows.groupBy("from_source").agg(F.sum("bytes").alias("bytes"))
    weight = targets.select(F.col("source").alias("target_source"), F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    joined = materialise(size.join(weight, size.from_source.eqNullSafe(weight.target_source), "left")
                         .select("from_source", "bytes", F.coalesce("weight", F.lit(0.0)).alias("weight")), "weights")
    sums = joined.agg(F.sum("weight").alias("w"), F.sum("bytes").alias("b")).first()
    total = total_bytes if total_bytes is not None else (sums["b"] or 0)
    rate = F.col("weight") / F.lit(sums["w"] or 1.0) * F.lit(float(total)) / F.greatest("bytes", F.lit(1))
    rates = broadcast_if_small(materialise(joined.select(F.col("from_source").alias("rate_source"),
                                                         poisson_steps(rate).alias("poisson")), "rates"))
    uniform = F.shiftrightunsigned("draw", 11) / F.lit(float(1 << 53))
    times = F.col("poisson.first") + F.size(F.filter("poisson.steps", lambda step: step <= uniform))
    copies = (rows.join(rates, rows.from_source.eqNullSafe(rates.rate_source)).withColumn("times", times).where("times > 0")
              .select("doc", "draw", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
              .select("doc", F.xxhash64("draw", "copy").alias("order")))
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    return (copies.repartition(parts, "order").sortWithinPartitions("order")
            .select(*[F.col("doc").getField(c).alias(c) for c in docs.columns]))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The whole ``documents`` table, mixed so that sources even out."""
    docs = documents(spark, tables)
    return mix_sources(docs, power_targets(docs))
