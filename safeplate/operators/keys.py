"""Surrogate keys and first-occurrence selection without a global single-task sort.

``number_rows`` gives dense keys 1..n in a total order: the rows are range
partitioned and sorted, and written once with their partition and place in it.
Only the counts of the partitions are added up outside the cluster; reading
the keys back takes neither a shuffle nor a sort.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_rows(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """Keep the first row of each key by ``order``.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so a key that holds a large share of the rows sends only one row
    per map task across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def with_likely(rows: DataFrame, keys: list[str], wanted: DataFrame, wanted_hash: str) -> DataFrame:
    """``rows`` with ``__likely``: true for every row whose keys are in ``wanted``, and for some others.

    ``wanted`` has the ``xxhash64`` of keys.  They are marked in a table of 2**24 bits, 64 to a row: 4 MB whatever
    the number of keys, so it can go to every executor.
    """
    def place(hashed: Column) -> tuple[Column, Column]:
        return F.shiftright(hashed, 6).bitwiseAND(F.lit((1 << 18) - 1)), hashed.bitwiseAND(F.lit(63)).cast("int")

    row, bit = place(F.col(wanted_hash))
    marks = (wanted.groupBy(row.alias("__mark_row"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("__marks")))
    row, bit = place(F.xxhash64(*keys))
    return (rows.join(F.broadcast(marks), row == F.col("__mark_row"), "left")
            .withColumn("__likely", F.coalesce(F.getbit("__marks", bit) == 1, F.lit(False))).drop("__mark_row", "__marks"))


def first_of_mostly_single(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """The result of :func:`first_rows`, for keys that mostly occur once.

    Only hashes of the keys are counted across the cluster.  A row whose key has no second one stays where it is, so
    wide rows are neither sorted nor moved but for the repeated ones.
    """
    repeated = df.groupBy(F.xxhash64(*keys).alias("__hash")).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
    marked = with_likely(df, keys, repeated, "__hash")
    again = first_rows(marked.where("__likely"), keys, order)
    return marked.where("not __likely").unionByName(again).drop("__likely")


def number_rows(df: DataFrame, key: str, order: list[Column | str], partitions: int | None = None,
                finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Add ``key`` = 1..n following ``order`` (ties broken arbitrarily).

    The rows are range-partitioned on the full order, so every partition
    holds a balanced slice of consecutive rows, and they are written once to
    the shared folder with their place, so each key is fixed even if an
    executor is lost and work is redone.  A key is the place in its partition
    plus the number of rows in the partitions before it.  ``finish`` may add costly columns: it is applied once, to
    the rows as they are written.
    """
    from safeplate.sources.scratch import work_dir

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = work_dir(spark, "numbered")
    # the id holds the partition above bit 33 and the row's place in the partition below it
    placed = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("__place", F.monotonically_increasing_id())
    finish(placed).write.parquet(path, compression="zstd")
    placed = spark.read.parquet(path)
    part = F.shiftright("__place", 33).cast("int")
    counts = dict(placed.groupBy(part).count().collect())  # one row per partition
    before = [0, *accumulate(counts.get(i, 0) for i in range(max(counts, default=0)))]
    place = F.col("__place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.withColumn(key, F.get(F.lit(before).cast("array<bigint>"), part) + place + 1).drop("__place")
