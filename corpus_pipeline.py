"""A training corpus from raw documents, in five stages.

Toxic documents go, near duplicates are reduced to one, documents that hold
benchmark questions go, sources are mixed to target weights, and the result is
dealt into equal shards.  Every stage works on all that the one before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetfeat.llm.common import documents, materialise
from fleetfeat.llm.decontamination import benchmark_matches
from fleetfeat.llm.jaccard_join import drop_near_duplicates
from fleetfeat.llm.mixing import mix_sources, power_targets
from fleetfeat.llm.sharding import shard_rows
from fleetfeat.llm.toxicity import TOXIC_FROM, fit_toxicity, held_out, toxicity_score


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labels, does not call toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_toxicity(docs, labels.where(~held_out(labels["doc_id"])))
    return docs.where(toxicity_score(docs, model) < TOXIC_FROM)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark questions, verbatim or with other slots."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return benchmark_matches(docs, benchmark).where("size(leaks) = 0").select(*[docs[f"`{c}`"] for c in docs.columns])


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources even out, in random order."""
    return mix_sources(docs, power_targets(docs))


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and their slot in it."""
    return shard_rows(docs, [docs["doc_id"], docs["text"]])


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table; each result is written as Parquet
    and read again by the next."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
