"""Near-duplicate documents by weighted MinHash.

A document is the set of its runs of five words, weighted by how often it has them and how rare their words are in
the corpus (TF-IDF). Improved consistent weighted sampling draws a sample that two documents share with a
probability equal to their weighted Jaccard similarity. Documents that share a band of samples are compared in
full, and links of 0.8 or more join them into groups.

Equal texts are compared once. In a bucket, each text is first compared with the few members that are nearest to most
others, which links most copies. Texts of larger buckets that are still in different groups are then compared wherever
they share one of the rare runs that two texts as similar as asked must share. This second step loses no pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from safeplate.llm.shingles import SHINGLE, WORD
from safeplate.llm.tables import likely_in, numbered, read_corpus, stored, without

#: A band is shared if all its samples are. At similarity 0.8, 0.3 % of pairs share no band; at 0.85, 0.05 %.
BANDS, SAMPLES = 8, 3
#: Members of a bucket that all others are compared with first.
HUBS = 5
#: Document frequencies are kept for so many hash values of words, whatever the size of the vocabulary.
WORD_CLASSES = 1 << 16
#: Shingles that are sampled at once.
BLOCK = 1 << 17
#: Counts of runs are kept for so many hash values. They only order the runs, so runs that share a count lose nothing.
RUN_CLASSES = 1 << 20


def words_as_numbers(text: str) -> Column:
    """A 32-bit hash for each word of the whole lower-cased text; none for a null text."""
    words = F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(WORD), F.lit(0))
    return F.transform(words, lambda word: F.hash(word))


def _lists(column: pa.Array) -> Iterator[np.ndarray]:
    """The rows of an Arrow column of integer lists as views of its memory."""
    values, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return (values[a:b] for a, b in zip(ends, ends[1:], strict=False))


def word_rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each class of words over all of ``docs`` (a column ``words`` of numbers)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(WORD_CLASSES + 1, dtype=np.int64)  # the last counts documents
        for batch in batches:
            for words in _lists(batch.column("words")):
                counts[np.unique(words & (WORD_CLASSES - 1))] += 1
            counts[-1] += batch.num_rows
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["class", "n"])

    counts = np.zeros(WORD_CLASSES + 1)
    for row in docs.select("words").mapInArrow(count, "class long, n long").groupBy("class").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return np.log(1 + counts[-1] / np.maximum(counts[:-1], 1)).astype(np.float32)


def weighted_shingles(words: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of five words, as sorted 64-bit numbers, and their weights.

    A text of one to four words is one run. The weight is the number of times the text has the run, times the mean
    rarity of its words.
    """
    size = min(SHINGLE, len(words))
    if not size:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.float32)
    n, rare = len(words) - size + 1, rarity[words & (WORD_CLASSES - 1)]
    numbers = words.astype(np.uint64)
    runs, weight = np.full(n, size, dtype=np.uint64), np.zeros(n, dtype=np.float32)
    for i in range(size):
        runs = (runs ^ numbers[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
        weight += rare[i : i + n]
    found, first, times = np.unique(runs, return_index=True, return_counts=True)
    return found, weight[first] * times.astype(np.float32) / size


def _mixed(numbers: np.ndarray, seed: int) -> np.ndarray:
    mixed = (numbers ^ np.uint64(seed * 0xD6E8FEB86659FD93 % 2**64)) * np.uint64(0xFF51AFD7ED558CCD)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xC4CEB9FE1A85EC53)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def _uniform(numbers: np.ndarray, place: int) -> np.ndarray:
    """Numbers above 0 and below 1 from 21 bits of each hash."""
    bits = (numbers >> np.uint64(21 * place)) & np.uint64(0x1FFFFF)
    return (bits.astype(np.float32) + np.float32(0.5)) * np.float32(2**-21)


def consistent_samples(runs: np.ndarray, weights: np.ndarray, starts: np.ndarray, seed: int) -> np.ndarray:
    """One consistent weighted sample, as a 64-bit number, from each set of runs that begins at ``starts``.

    For each run, r and c follow the gamma distribution with shape 2 and b is uniform, all drawn by the run's hash.
    With t = floor(ln(weight) / r + b), the run with the least ln(c) - r (t - b + 1) is sampled together with t.
    """
    draw = _mixed(runs, 2 * seed + 1)
    r = -np.log(_uniform(draw, 0) * _uniform(draw, 1))
    b = _uniform(draw, 2)
    draw = _mixed(runs, 2 * seed + 2)
    c = -np.log(_uniform(draw, 0) * _uniform(draw, 1))
    t = np.floor(np.log(weights) / r + b)
    key = np.log(c) - r * (t - b + 1)
    sizes = np.diff(np.append(starts, len(runs)))
    least = np.flatnonzero(key == np.repeat(np.minimum.reduceat(key, starts), sizes))
    owner = np.searchsorted(starts, least, side="right")
    chosen = least[np.append(True, owner[1:] != owner[:-1])]  # the first of runs that tie
    return _mixed(runs[chosen] + t[chosen].astype(np.int64).astype(np.uint64), 0)


def band_keys(sets: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """A row of ``BANDS`` keys for each set of weighted runs; no set may be empty."""
    runs, weights = (np.concatenate(x) for x in zip(*sets, strict=True))
    starts = np.cumsum([0, *[len(s[0]) for s in sets[:-1]]])
    keys = np.empty((len(sets), BANDS), dtype=np.uint64)
    for band in range(BANDS):
        key = np.full(len(sets), band, dtype=np.uint64)
        for i in range(SAMPLES):
            key = _mixed(key ^ consistent_samples(runs, weights, starts, band * SAMPLES + i), i + 1)
        keys[:, band] = key
    return keys.view(np.int64)


def sign_documents(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """``doc_id``, a digest of the words and the band keys of each document (``doc_id`` and ``words``).

    Documents without words get neither digest nor keys.
    """

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, bands, sets, rows, held = [], [None] * batch.num_rows, [], [], 0
            for row, words in enumerate(_lists(batch.column("words"))):
                digests.append(hashlib.blake2b(words.tobytes(), digest_size=16).digest() if len(words) else None)
                if len(words):
                    sets.append(weighted_shingles(words, rarity))
                    rows.append(row)
                    held += len(words)
                if sets and (held >= BLOCK or row == batch.num_rows - 1):
                    for signed, keys in zip(rows, band_keys(sets), strict=True):
                        bands[signed] = keys
                    sets, rows, held = [], [], 0
            if sets:
                for signed, keys in zip(rows, band_keys(sets), strict=True):
                    bands[signed] = keys
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "digest", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "words").mapInArrow(
        sign, "doc_id long, digest binary, bands array<long>")


def shared_buckets(texts: DataFrame) -> DataFrame:
    """``text_id``, ``band`` and ``size`` of every bucket that a text (``text_id`` and ``bands``) shares with others."""
    members = texts.select("text_id", F.explode("bands").alias("band"))
    sizes = members.groupBy(F.col("band").alias("bucket")).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return stored(members.join(sizes, F.col("band") == F.col("bucket")).drop("bucket"), "shared-buckets")


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of texts in ``shared`` buckets to compare first.

    In each bucket, every member is paired with the ``HUBS`` members that share buckets with most other texts.
    Buckets of up to ``HUBS`` + 1 texts are so compared in full. In larger ones the text that the others were
    copied from is such a hub, as it is nearer to each copy than the copies are to each other. A bucket may hold any
    share of the texts: sizes are partial sums, and hubs are picked before the members are moved.
    """
    mates = shared.groupBy("text_id").agg(F.sum("size").alias("mates"))
    order = Window.partitionBy("band").orderBy(F.desc("mates"), F.xxhash64("text_id"), "text_id")
    hubs = (shared.join(mates, "text_id").withColumn("place", F.row_number().over(order)).where(F.col("place") <= HUBS)
            .select("band", F.col("text_id").alias("hub")))
    return (shared.join(hubs, "band").where("text_id != hub")
            .select(F.least("text_id", "hub").alias("a"), F.greatest("text_id", "hub").alias("b")).distinct())


def run_counts(texts: DataFrame, rarity: np.ndarray) -> np.ndarray:
    """How many of ``texts`` (a column ``words``) hold a run of each class."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(RUN_CLASSES, dtype=np.int64)
        for batch in batches:
            for words in _lists(batch.column("words")):
                runs = weighted_shingles(words, rarity)[0]
                np.add.at(counts, (runs & np.uint64(RUN_CLASSES - 1)).astype(np.int64), 1)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["class", "n"])

    found = (texts.select("words").mapInArrow(count, "class long, n long").groupBy("class").agg(F.sum("n").alias("n"))
             .toArrow())
    counts = np.zeros(RUN_CLASSES, dtype=np.int64)
    counts[found["class"].to_numpy()] = found["n"].to_numpy()
    return counts


def rare_runs(texts: DataFrame, rarity: np.ndarray, min_similarity: float) -> DataFrame:
    """The rarest runs of each text (``text_id``, ``root`` and ``words``), one of which any similar text must share.

    All texts order their runs alike, rare ones first. The first run that two similar texts share has enough weight from
    it on, ``rest``, in both: ``min_similarity`` of the text's ``total``, and more in the lighter text (``lighter``).
    """
    counts = run_counts(texts, rarity)
    in_lighter = 2 * min_similarity / (1 + min_similarity)

    def pick(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, owners, sums = [], [], []
            for row, words in enumerate(_lists(batch.column("words"))):
                runs, weights = weighted_shingles(words, rarity)
                order = np.lexsort((runs, counts[(runs & np.uint64(RUN_CLASSES - 1)).astype(np.int64)]))
                rest = np.cumsum(weights[order][::-1], dtype=np.float64)[::-1]
                n = int((rest >= (min_similarity - 1e-5) * rest[0]).sum())
                found.append((runs[order[:n]].view(np.int64), rest[:n]))
                owners.append(np.full(n, row))
                sums.append(np.full(n, rest[0]))
            if found:
                runs, rest = (np.concatenate(x) for x in zip(*found, strict=True))
                owner, total = pa.array(np.concatenate(owners)), np.concatenate(sums)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_id").take(owner), batch.column("root").take(owner), pa.array(runs),
                     pa.array(total), pa.array(rest), pa.array(rest >= (in_lighter - 1e-5) * total)],
                    names=["text_id", "root", "run", "total", "rest", "lighter"])

    return texts.select("text_id", "root", "words").mapInArrow(
        pick, "text_id long, root long, run long, total double, rest double, lighter boolean")


def unlinked_pairs(texts: DataFrame, rarity: np.ndarray, min_similarity: float) -> DataFrame:
    """All pairs ``a`` < ``b`` of ``texts`` with different ``root`` that can be as similar as asked."""
    runs = stored(rare_runs(texts, rarity, min_similarity), "rare-runs")
    across = stored(runs.groupBy(F.col("run").alias("held")).agg(F.min("root").alias("low"), F.max("root").alias("high"))
                    .where("low != high").select("held"), "runs-across")
    runs = stored(likely_in(runs, "run", across, "held").join(across, F.col("run") == F.col("held")).drop("held"),
                  "runs-to-pair")
    x, y = runs.where("lighter").alias("x"), runs.alias("y")
    least = min_similarity / (1 + min_similarity) - 1e-5
    can_match = ((F.col("x.run") == F.col("y.run")) & (F.col("x.root") != F.col("y.root"))
                 & (F.struct("x.total", "x.text_id") < F.struct("y.total", "y.text_id"))
                 & (F.least("x.rest", "y.rest") >= least * (F.col("x.total") + F.col("y.total"))))
    return (x.join(y, can_match).select(F.least("x.text_id", "y.text_id").alias("a"),
                                        F.greatest("x.text_id", "y.text_id").alias("b")).distinct())


def weighted_jaccard(a: np.ndarray, b: np.ndarray, rarity: np.ndarray) -> float:
    """Sum of the smaller weights over the sum of the larger weights of the runs of two texts."""
    (runs_a, weights_a), (runs_b, weights_b) = weighted_shingles(a, rarity), weighted_shingles(b, rarity)
    _, in_a, in_b = np.intersect1d(runs_a, runs_b, assume_unique=True, return_indices=True)
    shared = float(np.minimum(weights_a[in_a], weights_b[in_b]).sum())
    return shared / max(float(weights_a.sum()) + float(weights_b.sum()) - shared, 1e-9)


def compared_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """``text_id`` and ``words`` of the texts in ``pairs``. Only these are moved out of ``docs``."""
    named = stored(pairs.select(F.explode(F.array("a", "b")).alias("text_id")).distinct(), "compared")
    return stored(likely_in(docs, "doc_id", named, "text_id").select("doc_id", words_as_numbers("text").alias("words"))
                  .join(named, F.col("doc_id") == F.col("text_id")).select("text_id", "words")
                  .dropDuplicates(["text_id"]), "compared-texts")


def similar_pairs(pairs: DataFrame, texts: DataFrame, rarity: np.ndarray, min_similarity: float) -> DataFrame:
    """The pairs of ``texts`` (``text_id`` and ``words``) whose weighted Jaccard similarity is high enough, with it."""
    both = pairs.join(texts.toDF("a", "words_a"), "a").join(texts.toDF("b", "words_b"), "b")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [weighted_jaccard(a, b, rarity)
                     for a, b in zip(_lists(batch.column("words_a")), _lists(batch.column("words_b")), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(found, pa.float64())],
                                             names=["a", "b", "similarity"])

    return (both.select("a", "b", "words_a", "words_b").mapInArrow(compare, "a long, b long, similarity double")
            .where(F.col("similarity") >= min_similarity))


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest number in the group of each ``node`` of the links ``a``, ``b``, as ``root``.

    Every node takes the smallest root among its neighbours and then that root's own root, until none changes.
    """
    edges = stored(links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("near")),
                                                  F.struct(F.col("b").alias("node"), F.col("a").alias("near"))))
                                .alias("edge")).select("edge.*"), "edges")
    roots = stored(edges.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root")), "roots")
    while True:
        seen = edges.join(roots.toDF("near", "near_root"), "near").groupBy("node").agg(F.min("near_root").alias("seen"))
        hooked = roots.join(seen, "node").select("node", "root", F.least("root", "seen").alias("next"))
        jumped = hooked.join(roots.toDF("next", "next_root"), "next")
        moved = stored(jumped.select("node", F.least("next", "next_root").alias("root"),
                                     (F.least("next", "next_root") < F.col("root")).alias("changed")), "roots")
        roots = moved.select("node", "root")
        if moved.where("changed").isEmpty():
            return roots


def group_near_duplicates(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """The group of each document, named by the smallest ``doc_id`` in it.

    One row per row of ``docs`` (``doc_id`` and ``text``) with ``doc_id`` and ``group_id``. Texts with the same
    words are in one group; a document like no other, or without words, is a group of its own.
    """
    read = docs.select("doc_id", words_as_numbers("text").alias("words"))
    rarity = word_rarity(read)
    signed = stored(sign_documents(read, rarity), "signatures")
    texts = stored(signed.where(F.col("digest").isNotNull()).groupBy("digest")
                   .agg(F.min("doc_id").alias("text_id"), F.first("bands").alias("bands")), "texts")
    shared = shared_buckets(texts)
    pairs = stored(candidate_pairs(shared), "pairs")
    compared = compared_texts(pairs, docs)
    links = stored(similar_pairs(pairs, compared, rarity, min_similarity).select("a", "b"), "links")
    groups = connected_groups(links)
    crowded = shared.where(F.col("size") > HUBS + 1).select("text_id").distinct()
    apart = stored(compared.join(crowded, "text_id").join(groups, F.col("text_id") == F.col("node"), "left")
                   .select("text_id", F.coalesce("root", "text_id").alias("root"), "words"), "crowded-texts")
    pairs = stored(unlinked_pairs(apart, rarity, min_similarity), "pairs")
    more = stored(similar_pairs(pairs, compared, rarity, min_similarity).select("a", "b"), "links")
    if not more.isEmpty():
        groups = connected_groups(links.union(more))
    named = texts.select(F.col("digest").alias("same"), "text_id").join(groups, F.col("text_id") == F.col("node"), "left")
    return (signed.join(named, F.col("digest") == F.col("same"), "left")
            .select("doc_id", F.coalesce("root", "text_id", "doc_id").alias("group_id")))


def drop_near_duplicates(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """``docs`` with one row of each group, one with the smallest ``doc_id``; its columns stay as they are.

    Rows are judged by their texts, so a ``doc_id`` may be null or stand on several rows.
    """
    rows = numbered(docs)
    groups = stored(group_near_duplicates(rows.select(F.col("__number").alias("doc_id"), "text"), min_similarity)
                    .toDF("__id", "group_id"), "row-groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__number"))["__number"]
    kept = (rows.select("__number", "doc_id").join(groups, F.col("__number") == F.col("__id"))
            .groupBy("group_id").agg(first.alias("kept")))
    others = stored(groups.join(kept, F.col("__id") == F.col("kept"), "left_anti").select("__id"), "near-duplicates")
    return without(rows, "__number", others, "__id").drop("__number")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_duplicates(read_corpus(spark, root, "documents"))
