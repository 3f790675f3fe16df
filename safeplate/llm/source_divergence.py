"""How far the sources of a language differ in the words they use, by chunk factorization.

Texts repeat the same chunks between white space over and over. So chunks are counted per document, each globally
distinct chunk is split into terms once, and its terms are joined back to the counts. Terms in few documents are left
out. A term that one chunk alone brings into enough documents stays, and one whose chunks together reach too few does
not; only for terms between these bounds are distinct documents counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from safeplate.llm.tables import likely_in, read_corpus, stored

#: ASCII white space, digits, punctuation and control characters part terms; of letters only A-Z are lower-cased.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()
MIN_DOCS = 30
SCALE = 1_000_000_000
#: Added to each count, so that a source without a term still has a share.
SMOOTHING = 5
#: Bytes of text that a task counts at a time.
TEXT_BLOCK = 1 << 25

COUNTS = "lang string, chunk binary, docs long, ids array<long>, sources array<string>, counts array<long>"


def _corpus(docs: DataFrame) -> DataFrame:
    """Language, source and text with nulls as empty strings; texts as bytes."""
    return docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")],
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def _blocks(batches: Iterator[pa.RecordBatch], n_bytes: int) -> Iterator[pa.Table]:
    """The rows of all batches in tables of about ``n_bytes``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        step = max(1, int(batch.num_rows * n_bytes / max(1, batch.nbytes)))
        for at in range(0, batch.num_rows, step):
            held.append(batch.slice(at, step))
            if sum(b.nbytes for b in held) >= n_bytes:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def _chunks(texts: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct chunks of a block of texts, then the text and the chunk number of every place where one stands."""
    whole = texts.cast(pa.large_binary()).combine_chunks()
    split = pc.ascii_split_whitespace(pa.Array.from_buffers(pa.large_string(), len(whole), whole.buffers()))
    chunks = pc.dictionary_encode(split.flatten())
    owner = np.repeat(np.arange(len(split)), np.diff(split.offsets.to_numpy()))
    names = chunks.dictionary.cast(pa.large_binary()).cast(pa.binary())
    return names, owner, chunks.indices.to_numpy().astype(np.int64)


def count_chunks(docs: DataFrame, min_docs: int) -> DataFrame:
    """Per block of documents, ``lang`` and ``chunk``: documents that hold it, and its occurrences in each source.

    ``ids`` numbers these documents if there are fewer than ``min_docs``, and is empty otherwise.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, TEXT_BLOCK):
            names, owner, chunk = _chunks(block["text"])
            langs = block["lang"].combine_chunks().dictionary_encode()
            sources = block["source"].combine_chunks().dictionary_encode()
            lang, source = (np.asarray(x.indices, dtype=np.int64) for x in (langs, sources))
            # one number for each pair of text and chunk, then in the order of chunk, language and source
            pairs, times = np.unique(chunk * len(block) + owner, return_counts=True)
            chunk, owner = np.divmod(pairs, max(1, len(block)))
            group = (chunk * len(langs.dictionary) + lang[owner]) * len(sources.dictionary) + source[owner]
            order = np.argsort(group, kind="stable")
            group, owner = group[order], owner[order]
            first = np.flatnonzero(np.diff(group, prepend=-1))
            counts = np.diff(np.append(0, np.cumsum(times[order]))[np.append(first, len(group))])
            key, source_no = np.divmod(group[first], max(1, len(sources.dictionary)))
            row = np.flatnonzero(np.diff(key, prepend=-1))
            chunk_no, lang_no = np.divmod(key[row], max(1, len(langs.dictionary)))
            docs_in = np.diff(first[row], append=len(group))
            rare = docs_in < min_docs
            ids = block["id"].to_numpy()[owner[np.repeat(rare, docs_in)]]
            offsets = pa.array(np.append(row, len(key)), pa.int32())
            yield pa.RecordBatch.from_arrays([
                langs.dictionary.take(pa.array(lang_no)),
                names.take(pa.array(chunk_no)),
                pa.array(docs_in, pa.int64()),
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(docs_in * rare)), pa.int32()), pa.array(ids)),
                pa.ListArray.from_arrays(offsets, sources.dictionary.take(pa.array(source_no))),
                pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64())),
            ], names=["lang", "chunk", "docs", "ids", "sources", "counts"])

    return _corpus(docs).withColumn("id", F.monotonically_increasing_id()).mapInArrow(count, COUNTS)


def split_terms(chunks: pa.Array) -> pa.ListArray:
    """The terms of each chunk, only A-Z lower-cased."""
    chunks = pa.concat_arrays([chunks.cast(pa.large_binary())])
    _, offsets, data = chunks.buffers()
    letters = pa.py_buffer((data.to_pybytes() if data else b"").translate(TERM_BYTES))
    texts = pa.Array.from_buffers(pa.large_string(), len(chunks), [None, offsets, letters], offset=chunks.offset)
    split = pc.ascii_split_whitespace(texts)
    terms = split.flatten()
    full = np.asarray(pc.binary_length(terms)) > 0
    ends = np.append(0, np.cumsum(full))[split.offsets.to_numpy() - split.offsets[0].as_py()]
    return pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), terms.filter(pa.array(full)))


def chunk_terms(totals: DataFrame) -> DataFrame:
    """``lang``, ``chunk``, ``docs`` and ``term`` for every term in each chunk of ``totals``.

    Equal chunks meet in one task, side by side, so each is split once whatever the number of its languages.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = batch.column("chunk").dictionary_encode()
            terms = split_terms(chunks.dictionary).take(chunks.indices)
            owner = pc.list_parent_indices(terms)
            yield pa.RecordBatch.from_arrays([*[batch.column(c).take(owner) for c in ("lang", "chunk", "docs")],
                                              terms.flatten().cast(pa.string())], names=["lang", "chunk", "docs", "term"])

    return totals.sortWithinPartitions("chunk").mapInArrow(split, "lang string, chunk binary, docs long, term string")


def common_terms(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``lang``, ``source``, ``term`` and ``count``: occurrences of terms found in ``min_docs`` documents of their language.

    ``docs`` needs ``lang``, ``source`` and ``text``; nulls count as empty strings, and repeated rows are documents of
    their own. Only sources that use a term get a row.
    """
    counts = stored(count_chunks(docs, min_docs), "chunk-counts")
    totals = counts.repartition("chunk").groupBy("chunk", "lang").agg(F.sum("docs").alias("docs"))
    terms = stored(chunk_terms(totals), "chunk-terms")
    bounds = stored(terms.groupBy("lang", "term").agg(F.max("docs").alias("least"), F.sum("docs").alias("most"))
                    .where(F.col("most") >= min_docs), "term-bounds")
    unsure = terms.join(bounds.where(F.col("least") < min_docs), ["lang", "term"]).select("lang", "chunk", "term")
    counted = (_with(counts, unsure).select("lang", "term", F.explode("ids").alias("id")).distinct()
               .groupBy("lang", "term").agg(F.count("*").alias("docs")).where(F.col("docs") >= min_docs))
    kept = bounds.where(F.col("least") >= min_docs).select("lang", "term").unionByName(counted.select("lang", "term"))
    return (_with(counts, terms.join(kept, ["lang", "term"]).select("lang", "chunk", "term"))
            .select("lang", "term", F.inline(F.arrays_zip("sources", "counts")))
            .groupBy("lang", F.col("sources").alias("source"), "term").agg(F.sum("counts").alias("count")))


def _with(counts: DataFrame, chunks: DataFrame) -> DataFrame:
    """The rows of ``counts`` for ``chunks``, a table of lang, chunk and term. The other rows are mostly not moved."""
    chunks = stored(chunks, "wanted-chunks")
    wanted = chunks.select(F.col("chunk").alias("__wanted"))
    return likely_in(counts, "chunk", wanted, "__wanted").join(chunks, ["lang", "chunk"])


def _share(count: Column, total: Column, n_terms: Column) -> Column:
    """A smoothed share in units of one part in ``SCALE``, in whole numbers throughout."""
    def whole(value: Column) -> Column:
        return value.cast("decimal(19,0)")

    part = whole(count + SMOOTHING) * F.lit(SCALE).cast("decimal(10,0)")
    return 1 + F.call_function("div", part, whole(total + SMOOTHING * n_terms))


def _pair_sums(shares: DataFrame) -> DataFrame:
    """Sums over all terms of the absolute differences between the shares of each two sources of a language.

    ``shares`` has a row per language and term with ``shares``, an array in the order of the language's sources.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            lang = np.asarray(langs.indices)
            lists = batch.column("shares")
            for number, name in enumerate(langs.dictionary):
                rows = lists.take(pa.array(np.flatnonzero(lang == number)))
                table = np.asarray(rows.flatten()).reshape(len(rows), -1)
                for i in range(table.shape[1]):
                    sums = np.abs(table - table[:, i : i + 1]).sum(axis=0)
                    n = len(sums)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name.as_py()] * n), pa.array([i] * n, pa.int32()), pa.array(range(n), pa.int32()),
                         pa.array(sums, pa.int64())], names=["lang", "one", "other", "value"])

    return (shares.mapInArrow(add_up, "lang string, one int, other int, value long")
            .groupBy("lang", "one", "other").agg(F.sum("value").alias("value")))


def compare_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = 50) -> DataFrame:
    """Which sources of a language differ most, and which terms each source favours.

    One row per ``lang``, ``source``, ``part`` and ``item``, ranked by ``value``. In part ``pair`` the item is each
    other source of the language, and the value is the sum of differences in the share of every common term. In part
    ``term`` the items are the ``top`` terms whose share in the source exceeds that in the language most. A language
    without common terms has pairs of value 0; an empty table gives no rows.
    """
    terms = stored(common_terms(docs, min_docs), "source-terms")
    groups = _corpus(docs).select("lang", "source").distinct()
    in_lang = terms.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"),
                                                F.map_from_entries(F.collect_list(F.struct("source", "count"))).alias("counts"))
    langs = in_lang.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_count").alias("lang_total"))
    totals = stored(groups.join(terms.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
                    .join(langs, "lang", "left").na.fill(0, ["total", "n_terms", "lang_total"]), "source-totals")

    listed = totals.groupBy("lang").agg(F.first("n_terms").alias("n_terms"),
                                        F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"))
    shares = in_lang.join(listed, "lang").select("lang", F.transform("sources", lambda s: _share(
        F.coalesce(F.try_element_at("counts", s["source"]), F.lit(0)), s["total"], F.col("n_terms"))).alias("shares"))
    one = listed.select("lang", F.posexplode("sources").alias("one", "s"), "sources").select("lang", "one", F.col("s.source"), "sources")
    both = (one.select("lang", "one", "source", F.posexplode("sources").alias("other", "o"))
            .select("lang", "one", "source", "other", F.col("o.source").alias("item")).where("one <> other"))
    pairs = (both.join(_pair_sums(shares), ["lang", "one", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    excess = (terms.join(in_lang.select("lang", "term", "lang_count"), ["lang", "term"]).join(totals, ["lang", "source"])
              .withColumn("value", _share(F.col("count"), F.col("total"), F.col("n_terms"))
                          - _share(F.col("lang_count"), F.col("lang_total"), F.col("n_terms"))))
    favoured = excess.where("value > 0").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    best = favoured.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(best)


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """Differences between the sources of all documents, over terms in at least 30 documents of a language."""
    return compare_sources(read_corpus(spark, root, "documents"))
