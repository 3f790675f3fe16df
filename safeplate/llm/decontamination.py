"""Benchmark decontamination with SimHash, in DataFrame operations only.

Windows as long as a benchmark item are laid over the documents and given a SimHash of 64 bits. Fingerprints within
the radius of each other agree on one of ``radius`` + 1 blocks of bits at least, so a join on blocks finds all of them.
An edit near the edge of a short item can push a window out of the radius though it is still similar. Such a window has
one of the item's heaviest shingles, since without all of them it would lack too much weight, so a second join finds
the rest. The weighted shingles of window and item then decide.

A window can only match an item that it shares a shingle with. So windows are laid only where a document has a
shingle of some item, at the place that the shingle has in the item. Items too short for a shingle are looked up as
phrases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from safeplate.llm.shingles import SHINGLE, shingle_hashes, word_hashes
from safeplate.llm.tables import numbered, read_corpus, stored, without


BITS = 64
#: Up to so many items, their keys go to every task: a few numbers for each block and heavy shingle.
FEW_ITEMS = 50_000


def simhash(hashes: str) -> Column:
    """The SimHash of an array column of word hashes: each bit is the majority of that bit in the words."""

    def majority(bit: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int"))
        return F.when(2 * ones > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(0)

    return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), majority), F.lit(0).cast("long"),
                       lambda bits, bit: bits.bitwiseOR(bit))


def fingerprint_blocks(fingerprint: str, radius: int) -> Column:
    """The fingerprint cut into ``radius`` + 1 blocks, each with its number."""
    edges = [BITS * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*[F.struct(F.lit(i).alias("number"),
                              F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("bits"))
                     for i, (low, high) in enumerate(zip(edges, edges[1:], strict=False))])


def find_phrases(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where documents hold items of fewer words than a shingle, word by word. Columns as in ``find_contamination``."""
    size = SHINGLE - 1
    items = (benchmark.select("item_id", word_hashes("text").alias("words")).where(F.size("words").between(1, size))
             .select("item_id", *[F.get("words", F.lit(i)).alias(f"w{i}") for i in range(size)]))
    words = F.transform("__words", lambda _, i: F.struct(i.alias("start"), *[F.get("__words", i + k).alias(f"d{k}") for k in range(size)]))
    same = F.col("d0") == F.col("w0")
    for i in range(1, size):
        same = same & (F.col(f"w{i}").isNull() | (F.col(f"d{i}") == F.col(f"w{i}")))
    return (docs.withColumn("__words", word_hashes("text")).select("doc_id", F.inline(words)).join(items, same)
            .groupBy("doc_id", "item_id").agg(F.min("start").alias("start")).withColumn("similarity", F.lit(1.0)))


def benchmark_items(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """Words and weighted shingles of every item with five words or more.

    A shingle that many items share, such as a common way to put a question, weighs less. ``item`` numbers the items,
    as their ids may repeat.
    """
    hashed = (benchmark.select(F.col(item).alias("item_id"), word_hashes(text).alias("item_words"))
              .where(F.size("item_words") >= 5))
    listed = stored(hashed.withColumn("shingles", F.array_distinct(shingle_hashes("item_words"))), "benchmark-items")
    total = F.lit(float(listed.count()))
    weights = (listed.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count()
               .select("shingle", F.log(1 + total / F.col("count")).alias("weight")))
    weighted = (listed.select("item_id", "item_words", F.explode("shingles").alias("shingle")).join(weights, "shingle")
                .groupBy("item_id", "item_words").agg(F.collect_list(F.struct("shingle", "weight")).alias("weighted")))
    return stored(weighted.withColumn("item_print", simhash("item_words")).withColumn("item", F.monotonically_increasing_id()),
                  "benchmark-items")


def heaviest_shingles(items: DataFrame, min_similarity: float) -> DataFrame:
    """The items' ``item`` and ``length``, once for each ``shingle`` of the heaviest ones.

    Together these weigh more than a matching window can lack.
    """
    heavier = (Window.partitionBy("item").orderBy(F.desc("one.weight"), "one.shingle")
               .rowsBetween(Window.unboundedPreceding, -1))
    total = F.aggregate("weighted", F.lit(0.0), lambda total, s: total + s["weight"])
    return (items.withColumn("one", F.explode("weighted"))
            .withColumn("before", F.coalesce(F.sum("one.weight").over(heavier), F.lit(0.0)))
            .where(F.col("before") <= (1 - min_similarity + 1e-6) * total)
            .select("item", F.size("item_words").alias("length"), F.col("one.shingle").alias("shingle")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8, radius: int = 7) -> DataFrame:
    """The benchmark items that each document holds.

    One row per ``doc_id`` and ``item_id`` with ``start`` (the passage's first word, from 0) and ``similarity``: the
    share of the item's weighted shingles in the best window. Items of fewer than five words must stand in the text as
    they are. Null texts hold nothing, and items without words match nothing. Documents with the same ``doc_id`` count
    as one.
    """
    items = benchmark_items(benchmark)
    places = stored(items.select(F.size("item_words").alias("length"), F.posexplode(shingle_hashes("item_words"))
                                 .alias("offset", "shingle")).distinct(), "benchmark-shingles")
    found = (docs.withColumn("__words", word_hashes("text"))
             .select("doc_id", F.posexplode(shingle_hashes("__words")).alias("at", "shingle"))
             .join(places, "shingle"))
    laid = stored(found.groupBy(F.col("doc_id").alias("__id"))
                  .agg(F.collect_set(F.struct((F.col("at") - F.col("offset")).alias("start"), "length")).alias("laid")),
                  "windows")
    start = F.greatest(F.col("window.start"), F.lit(0))
    end = F.col("window.start") + F.col("window.length")
    windows = (docs.select("doc_id", "text").join(laid, F.col("doc_id") == F.col("__id"))
               .withColumn("__words", word_hashes("text"))
               .select("doc_id", "__words", F.explode("laid").alias("window"))
               .select("doc_id", start.alias("start"), F.col("window.length").alias("length"),
                       F.slice("__words", start + 1, end - start).alias("words"))
               .select("doc_id", "start", "length", simhash("words").alias("print"), shingle_hashes("words").alias("shingles")))
    windows = stored(windows, "prints")
    by_block = items.select("item", F.size("item_words").alias("length"), "item_print",
                            F.explode(fingerprint_blocks("item_print", radius)).alias("block"))
    # the files of the windows are far smaller than their rows, so Spark would send all windows to every task
    few = items.count() <= FEW_ITEMS
    looked_up = lambda keys: F.broadcast(keys) if few else keys.hint("merge")
    close = (windows.withColumn("block", F.explode(fingerprint_blocks("print", radius)))
             .join(looked_up(by_block), ["length", "block"])
             .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius))
    rest = (windows.withColumn("shingle", F.explode(F.array_distinct("shingles")))
            .join(looked_up(heaviest_shingles(items, min_similarity)), ["length", "shingle"]))
    pair = ["doc_id", "item", "start", "shingles"]
    shared = F.filter("weighted", lambda s: F.array_contains("shingles", s["shingle"]))
    weight = lambda found: F.aggregate(found, F.lit(0.0), lambda total, s: total + s["weight"])
    # an item's weights are looked up by its number: copies of them for each block and shingle would fill the memory
    long_items = (close.select(*pair).unionByName(rest.select(*pair)).join(items.select("item", "item_id", "weighted"), "item")
                  .withColumn("similarity", F.round(weight(shared) / weight(F.col("weighted")), 6))
                  .where(F.col("similarity") >= min_similarity)
                  .groupBy("doc_id", "item_id")
                  .agg(F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best"))
                  .select("doc_id", "item_id", (-F.col("best.before")).alias("start"), F.col("best.similarity").alias("similarity")))
    return long_items.unionByName(find_phrases(docs, benchmark))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item, whatever their ``doc_id``; all others stay as they are."""
    rows = numbered(docs)
    found = find_contamination(rows.select(F.col("__number").alias("doc_id"), "text"), benchmark, min_similarity)
    held = stored(found.select(F.col("doc_id").alias("__id")).distinct(), "contaminated")
    return without(rows, "__number", held, "__id").drop("__number")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the place."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    return find_contamination(docs, read_corpus(spark, root, "benchmark"))
