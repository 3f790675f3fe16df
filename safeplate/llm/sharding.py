"""Sharding with jump consistent hashing.

A stable key goes to a shard by a short chain of pseudo-random jumps. No table of shards is kept, and when
shards are appended a row either stays where it is or moves to a new shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from safeplate.llm.tables import read_corpus, running_total


def jump_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """The bucket, 0 to ``n_buckets`` - 1, of each 64-bit key."""
    state = keys.astype(np.uint64)
    bucket = np.zeros(len(state), dtype=np.int64)
    jump = np.zeros(len(state), dtype=np.int64)
    moving = np.arange(len(state))
    while len(moving):
        bucket[moving] = jump[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        jump[moving] = ((bucket[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[jump[moving] < n_buckets]
    return bucket


def shard_of(key: Column, n_shards: int) -> Column:
    """The shard of a key column of any type; null keys share one shard."""
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")

    @F.pandas_udf("int")
    def bucket(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_buckets(hashed.to_numpy(), n_shards).astype(np.int32))

    return bucket(F.xxhash64(key))


def assign_shards(docs: DataFrame, n_shards: int, key: Column | str = "doc_id", name: str = "shard") -> DataFrame:
    """``docs`` with the shard of each row in column ``name``, which replaces a column of that name.

    Every row is kept, repeated rows included; rows with equal keys share a shard. No rows are shuffled.
    """
    return docs.withColumn(name, shard_of(F.col(key) if isinstance(key, str) else key, n_shards))


def sharded_documents(spark: SparkSession, root: str, n_shards: int = 24) -> DataFrame:
    """Shard, slot within the shard, size and checksum of every document.

    ``slot`` numbers the documents of a shard from 0 by ``doc_id``. ``grown_shard`` is the shard after one
    more shard is appended. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    docs = (read_corpus(spark, root, "documents")
            .select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                    F.crc32(text.cast("binary")).alias("text_crc32")))
    sharded = assign_shards(assign_shards(docs, n_shards), n_shards + 1, name="grown_shard")
    slots = running_total(sharded, ["shard"], [F.col("doc_id")], F.lit(1), "slot")
    return slots.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
