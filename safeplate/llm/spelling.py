"""Grouping spelling variants of words that differ by one letter.

Letters are hashed to a few symbols, so that words shrink to a small vocabulary of reduced words. Every reduced word
that one edit can make of a word's own is looked up in that vocabulary, and the words found are compared letter by
letter. One edit of a word is at most one edit of its reduced form, so no pair is missed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safeplate.llm.tables import likely_in, stored

#: Symbols that letters are hashed to. More symbols mean more edits to look up, but fewer words to compare.
SYMBOLS = 8
MIN_LENGTH = 6
MIN_COUNT = 5
#: A form is at least so many times as frequent as its variant.
FORM_RATIO = 5
#: Distinct words that a task counts before it hands them on, and edits that it generates at a time.
WORDS_HELD = 500_000
EDITS_HELD = 4_000_000

#: Latin-1 letters, A-Z lower-cased; every other byte parts words.
LETTERS = bytes(b if b >= 0xC0 or b < 0x80 and chr(b).isalpha() else 0x20 for b in range(256)).lower()
#: Reduced words are numbers: the sum of symbol times BASE to the power of its place, modulo 2**64.
BASE = 0x9E3779B97F4A7C15


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, text: str = "text") -> DataFrame:
    """``word`` and ``n``: words of ``min_length`` Latin letters or more that stand in all texts ``min_count`` times.

    Only A-Z are lower-cased. A null text has no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = [w.decode("latin-1") for w in counts]
            batch = pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())],
                                               names=["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                # one byte for each code point, and a question mark beyond Latin-1
                words = text.as_py().encode("latin-1", "replace").translate(LETTERS).split()
                counts.update(w for w in words if len(w) >= min_length)
                if len(counts) >= WORDS_HELD:
                    yield counted()
        yield counted()

    return (docs.select(F.coalesce(F.col(text), F.lit(""))).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def reduced_edits(words: list[str], symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the reduced words, and of all that one edit can make of each, for ``words`` of equal length.

    The second array has a row per word, which begins with the word's own number and may repeat numbers.
    """
    n, length = len(words), len(words[0])
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(n, length).astype(np.uint64)
    code = (letters * np.uint64(2654435761) >> np.uint64(7)) % np.uint64(symbols) + np.uint64(1)
    power = np.cumprod(np.append(np.uint64(1), np.full(length, BASE, np.uint64)), dtype=np.uint64)
    worth = code * power[:length]
    before = np.concatenate([np.zeros((n, 1), np.uint64), np.cumsum(worth, axis=1, dtype=np.uint64)], axis=1)
    whole = before[:, -1:]
    after = whole - before  # what letters from a place on are worth
    back = np.uint64(pow(BASE, -1, 1 << 64))
    drawn = np.arange(1, symbols + 1, dtype=np.uint64)
    placed = drawn * power[:, None]
    deleted = before[:, :-1] + after[:, 1:] * back
    replaced = (whole - worth)[:, :, None] + placed[:length]
    inserted = (before + after * np.uint64(BASE))[:, :, None] + placed
    return whole[:, 0], np.concatenate([whole, deleted, replaced.reshape(n, -1), inserted.reshape(n, -1)], axis=1)


def _reduced(words: DataFrame, symbols: int, edits: bool) -> DataFrame:
    """``word``, ``n`` and ``key``: the word's reduced form or, with ``edits``, each distinct one within an edit of it."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(w) for w in batch.column("word").to_pylist()])
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                step = max(1, EDITS_HELD // (2 * (int(length) + 1) * (symbols + 1)))
                for at in range(0, len(rows), step):
                    part = batch.take(pa.array(rows[at : at + step]))
                    own, near = reduced_edits(part.column("word").to_pylist(), symbols)
                    if edits:
                        near.sort(axis=1)
                        new = np.insert(near[:, 1:] != near[:, :-1], 0, True, axis=1)
                        part, own = part.take(pa.array(np.nonzero(new)[0])), near[new]
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(own.view(np.int64))], names=["word", "n", "key"])

    return words.mapInArrow(reduce, "word string, n long, key long")


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """Each two of ``words`` (``word``, ``n``, no word twice) that are one edit apart, both ways round.

    The result has ``word``, ``n``, ``near`` and ``near_n``. An edit inserts, deletes or replaces one code point.
    """
    vocabulary = stored(_reduced(words, symbols, edits=False), "reduced-words").select(
        F.col("key").alias("near_key"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    edits = likely_in(_reduced(words, symbols, edits=True), "key", vocabulary, "near_key")
    return (edits.join(vocabulary, F.col("key") == F.col("near_key"))
            .where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n"))


def _with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` with ``root``: where following ``form`` from a word ends.

    Each step doubles the way that all words have gone. A form is several times as frequent as its variant, so ways
    are short and never lead back.
    """
    ways = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ways = stored(ways, "ways")
        further = ways.select(F.col("word").alias("__word"), F.col("root").alias("__root"))
        longer = ways.join(further, F.col("root") == F.col("__word"), "left")
        if longer.where("__word is not null").isEmpty():
            return (forms.join(ways.withColumnRenamed("word", "__word"), F.col("word") == F.col("__word"), "left")
                    .withColumn("root", F.coalesce("root", "word")).drop("__word"))
        ways = longer.select("word", F.coalesce("__root", "root").alias("root"))


def group_variants(words: DataFrame, ratio: int = FORM_RATIO, symbols: int = SYMBOLS) -> DataFrame:
    """Every word with its ``form``, ``root``, ``n``, the number of words near it and the form's own number.

    ``words`` has ``word`` and its number ``n``. The form is the most frequent near word, the first in code-point order
    among equals, if it is ``ratio`` times as frequent; else null. The root is the last of the forms that follow from a
    word, or the word itself.
    """
    words = stored(words, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words, symbols).groupBy(F.col("word").alias("__word")).agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    forms = (words.join(near, F.col("word") == F.col("__word"), "left")
             .select("word", F.when(is_form, F.col("best.near")).alias("form"), "n",
                     F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, -F.col("best.less")).alias("form_n")))
    return _with_roots(stored(forms, "forms")).select("word", "form", "root", "n", "n_near", "form_n")
