"""Mixing sources to target weights by systematic sampling.

Each document expects as many copies as its source's target holds the source's words. The expected copies are
summed along the source, one random offset is added, and a document is taken once for each whole number that
its share of the sum crosses. Documents are lined up by size, so the words taken from a source miss its target
by no more than about the size of its largest document. Of a few random offsets, evenly apart, each source uses
the one that comes nearest to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from safeplate.llm.tables import PLACE, read_corpus, running_total, stored, with_places

#: Expected copies are whole multiples of 2**-UNIT_BITS, so their sums are exact in any order.
UNIT_BITS = 24
#: Random offsets that each source may choose from.
OFFSETS = 16
WORD = r"[^\x20\x09-\x0D]+"


def cycle_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Add ``weight``: the sources in code-point order, null last, take the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.element_at(cycle, (place % len(weights) + 1).cast("int")))


def share_out(sources: DataFrame, max_repeats: float) -> DataFrame:
    """Add ``target``: the words each source gives to a mix as large as the corpus.

    ``sources`` has one row per source with ``source_size`` and ``weight``. No target exceeds ``max_repeats``
    times the source's size; what a source can't give is shared by weight among the others. The windows here
    run over one row per source, never over documents.
    """
    limit = F.col("source_size") * max_repeats
    full = Window.orderBy("__limit_per_weight", F.col("source").asc_nulls_last())
    earlier = full.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    # words per unit of weight, were all sources with a lower limit per weight at their limit
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0)))
             / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    return (sources.withColumn("__limit_per_weight", limit / F.col("weight"))
            .withColumn("__level", level)
            .withColumn("__full", F.col("__limit_per_weight") <= F.col("__level"))
            .withColumn("__common", F.max(F.when(~F.col("__full"), F.col("__level"))).over(whole))
            .withColumn("target", F.when(F.col("__full"), limit).otherwise(F.col("__common") * F.col("weight")))
            .drop("__limit_per_weight", "__level", "__full", "__common"))


def mix_copies(docs: DataFrame, weights: list[float], max_repeats: float = 3.0, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs ``doc_id``, ``source`` and ``text``. The result has one row per input row with ``doc_id``,
    ``source``, ``size`` (words), ``source_size``, ``target`` and ``copies``. A null text has no words; null
    sources form a source of their own; a source without words has target 0 and copies 0. The same rows give
    the same result in every run.
    """
    return _copies(docs, weights, max_repeats, seed, [])


def _copies(docs: DataFrame, weights: list[float], max_repeats: float, seed: int, keys: list[str]) -> DataFrame:
    """The result of ``mix_copies`` with the columns ``keys`` of ``docs``."""
    sized = stored(docs.select(*keys, "doc_id", "source",
                               F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
                   "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(share_out(cycle_weights(sources, weights), max_repeats)
                     .withColumnRenamed("source", "__source"), "targets")
    unit = float(1 << UNIT_BITS)
    rate = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * unit)).otherwise(0)
    expected = (sized.join(targets, F.col("source").eqNullSafe(F.col("__source"))).drop("__source", "weight")
                .withColumn("__expected", rate.cast("long")))
    order = [F.col("size"), F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id"), *map(F.col, keys)]
    summed = stored(running_total(expected, ["source"], order, F.col("__expected"), "__before"), "expected")
    first = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << UNIT_BITS))

    def crossed(draw: Column) -> Column:
        """Whole numbers in a document's share of the sum, moved on by the source's offset number ``draw``."""
        offset = F.pmod(first + draw * F.lit((1 << UNIT_BITS) // OFFSETS), F.lit(1 << UNIT_BITS))
        reached = F.col("__before") + offset
        return F.shiftright(reached + F.col("__expected"), UNIT_BITS) - F.shiftright(reached, UNIT_BITS)

    misses = [F.struct(F.abs(F.sum(crossed(F.lit(i)) * F.col("size")) - F.first("target")).alias("miss"),
                       F.lit(i).alias("draw")) for i in range(OFFSETS)]
    nearest = stored(summed.groupBy(F.col("source").alias("__source"))
                     .agg(F.least(*misses)["draw"].alias("__draw")), "offsets")
    return (summed.join(nearest, F.col("source").eqNullSafe(F.col("__source")))
            .withColumn("copies", crossed(F.col("__draw")).cast("int"))
            .drop("__source", "__before", "__expected", "__draw"))


def mix_documents(docs: DataFrame, weights: list[float], max_repeats: float = 3.0, seed: int = 17) -> DataFrame:
    """The mixed corpus itself: each row of ``docs`` as often as the mix takes it, with the same columns.

    Every row is a document of its own, also if rows repeat a ``doc_id`` or have none.
    """
    rows = with_places(docs)
    copies = (_copies(rows, weights, max_repeats, seed, PLACE).groupBy(*[F.col(c).alias(f"{c}_of") for c in PLACE])
              .agg(F.max("copies").alias("__copies")).where("__copies > 0"))
    return (rows.join(copies, [F.col(c) == F.col(f"{c}_of") for c in PLACE])
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
            .select(*[rows[c] for c in docs.columns]))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all documents takes from each, with source weights 5, 2, 1 in turn."""
    mixed = mix_copies(read_corpus(spark, root, "documents"), [5, 2, 1])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
