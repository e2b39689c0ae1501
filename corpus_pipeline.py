"""From raw documents to training shards, in stages that are written and read again.

``run(spark, folder)`` takes the table ``documents`` through all stages and returns the documents with
the shard of each. ``benchmark`` in the same folder holds the texts that must not be trained on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm import decontaminate, jaccard, mixing, quality, sharding
from ledgerlake.llm.jobs import MIX_SHARE, SHARDS, repeating_weights
from ledgerlake.session import fresh_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return jaccard.keep_one(docs, width=5, percent=80)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as their source's weight asks for."""
    return mixing.mixed_documents(docs, repeating_weights, MIX_SHARE)


def sharded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with a shard each, of near equal bytes."""
    return sharding.sharded_documents(docs, shards=SHARDS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mixing", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
