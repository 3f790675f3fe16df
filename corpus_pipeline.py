"""Prepares a training corpus: from raw documents to shards of a clean, mixed corpus.

Each stage takes the documents that the stage before it kept. ``run`` writes what a stage returns as Parquet to the
shared folder and hands it to the next one, so a lost executor costs no more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safeplate.llm import decontamination, mixing, near_duplicates, quality, sharding
from safeplate.llm.tables import read_corpus, stored

SOURCE_WEIGHTS = [5, 2, 1]
N_SHARDS = 24


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that meet the limits and are no outliers in their language and source."""
    return quality.keep_good(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.remove_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of the sources needs it."""
    return mixing.mix_documents(docs, SOURCE_WEIGHTS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of each document; copies of a document share it. Those without an id go by their text."""
    key = F.coalesce(F.col("doc_id").cast("string"), F.xxhash64("text").cast("string"))
    return sharding.assign_shards(docs, N_SHARDS, key)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("mix_sources", mix_sources),
    ("shard", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sharded corpus made from all documents in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace("_", "-"))
    return docs
