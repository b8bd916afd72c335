"""From raw documents to the shards of a training corpus.

Each stage takes the Spark session, the documents that the stage before it kept
and the folder of the corpus tables, and returns a DataFrame.  ``run`` writes
every stage's result to the shared work folder and hands it on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.llm import decontaminate, mixing, quality_model, sharding, simhash
from docketflow.llm.jobs import table
from docketflow.sources.work import store


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents that the quality model rejects."""
    return quality_model.good_documents(docs, table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents that hold benchmark passages."""
    return decontaminate.clean_documents(docs, table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the source mix takes them; it prefers those that the
    quality model, learned from all labelled documents, scores high."""
    model = quality_model.train(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return mixing.mixed_documents(docs, quality=quality_model.quality_score(F.col("text"), model))


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the shard that each belongs to."""
    return sharding.assign_shards(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the sharded corpus."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
