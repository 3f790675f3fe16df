"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from safeplate.operators.keys import with_likely
from safeplate.sources.scratch import work_dir


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``pages``, ``benchmark`` ...) under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    The copy fixes the rows, cuts the lineage, and lets later steps read only the columns they need.
    It outlives a lost executor because the folder is shared.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(rows: DataFrame) -> DataFrame:
    """A stored copy of ``rows`` with ``__number``, a number of each row's own, whatever ids the rows repeat or lack."""
    return stored(rows.withColumn("__number", F.monotonically_increasing_id()), "numbered")


#: Columns that tell the rows of a table apart.
PLACE = ["__file", "__row"]


def with_places(rows: DataFrame) -> DataFrame:
    """``rows`` with ``PLACE``, which tells them apart whatever ids they repeat or lack.

    For tables read from Parquet it is the place in the files, which costs no copy; others are numbered in one.
    """
    try:
        return rows.select("*", F.xxhash64("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    except AnalysisException:
        return numbered(rows).withColumn("__file", F.lit(0)).withColumnRenamed("__number", "__row")


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """All of ``rows``, or about ``max_rows`` of them chosen by the hash of ``key`` when there are more.

    Only for fitting models; the same rows give the same sample in every run.
    """
    share = min(1.0, max_rows / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < round(share * (1 << 20)))


def likely_in(rows: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> DataFrame:
    """The ``rows`` whose key is in ``wanted``, and some others: what a join with ``wanted`` needs to move."""
    return with_likely(rows, [key], wanted.select(F.xxhash64(wanted_key).alias("__hash")), "__hash").where("__likely").drop("__likely")


def without(rows: DataFrame, key: str, unwanted: DataFrame, unwanted_key: str) -> DataFrame:
    """The ``rows`` whose key is not in ``unwanted``, unchanged. Most of those that stay are not moved."""
    marked = with_likely(rows, [key], unwanted.select(F.xxhash64(unwanted_key).alias("__hash")), "__hash")
    unsure = marked.where("__likely").join(unwanted, F.col(key) == F.col(unwanted_key), "left_anti")
    return marked.where("not __likely").unionByName(unsure).drop("__likely")


def running_total(rows: DataFrame, group: list[str], order: list[Column], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of the whole number ``value`` over all earlier rows of the same group.

    A group may hold any share of the rows. The rows are cut into ranges of (group, order), each range is
    summed by itself, and the sums of the ranges before it are added. Sums are whole numbers, so the result
    does not depend on where the ranges were cut. ``order`` should tell all rows of a group apart; rows that
    it does not tell apart take their places in any order.
    """
    keys = [F.col(c) for c in group]
    ranged = stored(rows.withColumn("__value", value.cast("long"))
                    .repartitionByRange(*keys, *order)
                    .withColumn("__range", F.spark_partition_id()), "ranges")
    before = Window.partitionBy(*group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("__range", *group).agg(F.sum("__value").alias("__sum"))
              .select(F.col("__range").alias("__r"), *[F.col(c).alias(f"__g{i}") for i, c in enumerate(group)],
                      F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__start")))
    same = F.col("__range") == F.col("__r")
    for i, c in enumerate(group):
        same = same & F.col(c).eqNullSafe(F.col(f"__g{i}"))
    inside = Window.partitionBy("__range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(starts, same)
            .withColumn(name, F.col("__start") + F.coalesce(F.sum("__value").over(inside), F.lit(0)))
            .drop("__value", "__range", "__r", "__start", *[f"__g{i}" for i in range(len(group))]))
