"""Connected groups of records that links tie together, however long the chains are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safeplate.sources.scratch import work_dir


def linked_groups(members: DataFrame, shared: str, item: str) -> DataFrame:
    """``item`` and ``root`` for items that share a value of ``shared`` with another, directly or through others.

    ``root`` is the smallest item of the group; items without a partner are left out. Links are rewired to ever smaller
    neighbours, in turn from the larger and the smaller ones (Kiveris et al., 2014), until all point to their root. The
    number of passes grows with the logarithm of the longest chain. Each pass is written to the shared folder, and only
    a count and a checksum of the links leave the cluster.
    """
    spark = members.sparkSession
    known = members.select(F.col(shared).alias("hub"), F.col(item).alias("high"))
    links = (known.join(known.groupBy("hub").agg(F.min("high").alias("low")), "hub")
             .where("high > low").select("high", "low").distinct())
    before = None
    while True:
        path = work_dir(spark, "links")
        links.write.parquet(path)
        links = spark.read.parquet(path)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("high").alias(item), F.col("low").alias("root")).union(
                links.select("low", "low").distinct())
        before = now
        links = _smaller_neighbours(_larger_neighbours(links)).distinct()


def _larger_neighbours(links: DataFrame) -> DataFrame:
    """Tie the larger neighbours of each item to its smallest neighbour, or to itself if that is smaller."""
    both = links.select(F.col("high").alias("item"), F.col("low").alias("other")).union(links.select("low", "high"))
    least = both.groupBy("item").agg(F.least("item", F.min("other")).alias("low"))
    return both.where("other > item").join(least, "item").select(F.col("other").alias("high"), "low").distinct()


def _smaller_neighbours(links: DataFrame) -> DataFrame:
    """Tie each item and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least)
