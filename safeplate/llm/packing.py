"""Packing documents into sequences of one length by hierarchical best fit.

Documents are tokenized and cut into pieces no longer than a sequence. Each block of pieces is packed by itself, best
fit with the longest first. Sequences that come out nearly full are done. The others become items of the next round:
they are dealt anew to fewer blocks and packed again, until one block holds them all or a round no longer helps. Only
ids, lengths and places move between machines, never tokens.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import string
import zlib
from array import array
from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safeplate.llm.tables import read_corpus, stored

if TYPE_CHECKING:
    from tokenizers import Tokenizer

SEQUENCE = 4096
#: Items that one task packs at a time.
BLOCK = 1 << 16
#: Free places up to which a sequence is done.
SLACK = 8
#: Bytes of text that a task tokenizes at a time, and about those that it uses to remember chunks.
TEXT_BLOCK = 1 << 22
MEMORY = 100 << 20
#: Letters of words that go to the tokenizer's model directly, and the characters that may follow such a word.
LETTERS = "".join(map(chr, range(0xC0, 0x100))).replace("×", "").replace("÷", "") + string.ascii_letters
MARKS = (string.digits + string.punctuation).replace("'", "")

PIECES = "piece int, start long, length long, ids_crc32 long"


def letter_forms(tokenizer: Tokenizer) -> dict[int, str]:
    """What the tokenizer makes of each of ``LETTERS`` before its model sees it.

    Empty if it does more to words than replace their letters one by one, or if it joins letters with ``MARKS``.
    """
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return {}

    def parts(text: str) -> list[str]:
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text))]

    forms = {ord(letter): "".join(parts(letter)) for letter in LETTERS}
    by_letter = parts(LETTERS) == [LETTERS.translate(forms)]
    apart = all(parts("a" + mark) == parts("a") + parts(mark) for mark in MARKS)
    word = re.compile(f"[{LETTERS}]*[{re.escape(MARKS)}]*")
    added = any(word.fullmatch(token.content) for token in tokenizer.get_added_tokens_decoder().values())
    return forms if by_letter and apart and not added else {}


class ChunkTokens:
    """The token ids of texts, as bytes. Each chunk between ASCII white space is tokenized once and remembered.

    This holds for tokenizers that drop white space and never join what it separates. Most chunks are a word of
    ``LETTERS``, with ``MARKS`` after it or not. Such a word is tokenized once whatever follows it, and by the
    tokenizer's model alone if :func:`letter_forms` finds that the steps before the model only replace letters.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = self._tokenizer.model
        self._forms = letter_forms(self._tokenizer)
        self._known: dict[bytes, bytes] = {}
        self._held = 0

    def _keep(self, chunk: bytes, ids: bytes) -> None:
        self._known[chunk] = ids
        self._held += len(chunk) + len(ids) + 150

    def _tokenize(self, chunks: list[bytes]) -> None:
        """Tokenize new chunks as one text, and give each its ids by the places that the tokens come from."""
        strings = [c.decode(errors="replace") for c in chunks]
        ends = np.cumsum([len(s) + 1 for s in strings])
        encoded = self._tokenizer.encode(" ".join(strings), add_special_tokens=False)
        ids = np.array(encoded.ids, dtype="<u4")
        owner = np.searchsorted(ends, np.array([start for start, _ in encoded.offsets], dtype=np.int64), side="right")
        bounds = np.searchsorted(owner, np.arange(len(chunks) + 1))
        for i, chunk in enumerate(chunks):
            self._keep(chunk, ids[bounds[i] : bounds[i + 1]].tobytes())

    def _learn(self, chunks: list[bytes]) -> None:
        """Remember the ids of new chunks, each given once."""
        is_word, marks = re.compile(f"[{LETTERS}]+").fullmatch, MARKS.encode()
        others, marked = set(), []
        for chunk in chunks:
            word = chunk.rstrip(marks)
            letters = word.decode(errors="replace")
            if not self._forms or not is_word(letters):
                others.add(chunk)
                continue
            if word not in self._known:
                tokens = self._model.tokenize(letters.translate(self._forms))
                self._keep(word, array("I", [token.id for token in tokens]).tobytes())
            if len(word) < len(chunk):
                marked.append((chunk, word, chunk[len(word) :]))
        new = [chunk for chunk in others.union(after for _, _, after in marked) if chunk not in self._known]
        for i in range(0, len(new), 5000):
            self._tokenize(new[i : i + 5000])
        for chunk, word, after in marked:
            self._keep(chunk, self._known[word] + self._known[after])

    def of(self, texts: list[bytes]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        if self._held > MEMORY:
            self._known.clear()
            self._held = 0
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_binary()).view(pa.large_string()))
        coded = split.values.dictionary_encode()
        chunks, used = coded.dictionary.view(pa.large_binary()).to_pylist(), coded.indices.to_numpy()
        self._learn([chunk for chunk in chunks if chunk not in self._known])
        found = [self._known[chunk] for chunk in chunks]
        ids, sizes = np.frombuffer(b"".join(found), "<u4"), np.array([len(f) // 4 for f in found], np.int64)
        # the ids of all texts in one array: each chunk's are copied from where they start in ids
        starts, lengths = (np.cumsum(sizes) - sizes)[used], sizes[used]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        joined = ids[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        bounds = ends[split.offsets.to_numpy()]
        return [joined[start:end].tobytes() for start, end in itertools.pairwise(bounds)]


@functools.lru_cache(maxsize=1)
def chunk_tokens(tokenizer_json: str) -> ChunkTokens:
    """The tokenizer of this process, which remembers chunks from one task to the next."""
    return ChunkTokens(tokenizer_json)


def _text_blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
    """First row and texts of the blocks of a batch; a block ends once it holds ``TEXT_BLOCK`` bytes."""
    first, texts, held = 0, [], 0
    for i, text in enumerate(batch.column("__text")):
        texts.append(text.as_py())
        held += len(texts[-1])
        if held >= TEXT_BLOCK:
            yield first, texts
            first, texts, held = i + 1, [], 0
    if texts:
        yield first, texts


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text",
                     capacity: int = SEQUENCE) -> DataFrame:
    """``key`` and the pieces of each document: ``piece`` from 0, ``start``, ``length`` and ``ids_crc32``.

    A document is the ids of its whole text followed by ``end_id``. Only a document longer than ``capacity`` is cut,
    and only its last piece may be shorter than that. A null or empty text is ``end_id`` alone. Repeated rows are
    documents of their own. ``tokenizer_file`` is read by the session's own process and sent along.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    end = array("I", [end_id]).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = chunk_tokens(tokenizer_json)
        for batch in batches:
            for first, texts in _text_blocks(batch):
                rows, found = [], []
                for i, ids in enumerate(tokens.of(texts)):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        rows.append(first + i)
                        found.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
                columns = zip(*found, strict=True)
                types = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key).take(pa.array(rows)), *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]],
                    names=[key, "piece", "start", "length", "ids_crc32"])

    texts = docs.select(key, F.coalesce(F.col(text), F.lit("")).cast("binary").alias("__text"))
    key_type = texts.schema[key].dataType.simpleString()
    return texts.mapInArrow(cut, f"`{key}` {key_type}, {PIECES}")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each item, and how full each bin is; longest items first, each to the fullest bin it fits."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    filled: list[int] = []
    with_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    free_sizes = 0  # bit n is set while some bin has n free places
    for item in np.argsort(-lengths, kind="stable"):
        length = int(lengths[item])
        enough = free_sizes >> length
        if enough:
            free = length + (enough & -enough).bit_length() - 1
            target = with_free[free].pop()
            if not with_free[free]:
                free_sizes ^= 1 << free
        else:
            free, target = capacity, len(filled)
            filled.append(0)
        bins[item], offsets[item] = target, filled[target]
        filled[target] += length
        with_free[free - length].append(target)
        free_sizes |= 1 << (free - length)
    return bins, offsets, np.array(filled, np.int64)


def _packed(items: DataFrame, capacity: int, level: int) -> DataFrame:
    """``items`` with ``bin``, ``offset`` and ``filled``, packed in blocks of at most ``BLOCK`` items.

    A bin's number is made of the level, its task and its place there, so it is the same when a task runs again.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_bin = (level << 58) + (TaskContext.get().partitionId() << 34)
        held: list[pa.RecordBatch] = []
        for batch in itertools.chain(batches, [None]):
            while held and (batch is None or sum(b.num_rows for b in held) >= BLOCK):
                table = pa.Table.from_batches(held)
                rows, rest = table.slice(0, BLOCK), table.slice(BLOCK)
                bins, offsets, filled = best_fit(rows["length"].to_numpy(), capacity)
                for name, values in (("bin", next_bin + bins), ("offset", offsets), ("filled", filled[bins])):
                    rows = rows.append_column(name, pa.array(values))
                next_bin, held = next_bin + len(filled), [b for b in rest.to_batches() if b.num_rows]
                yield from rows.to_batches()
            if batch is not None and batch.num_rows:
                held.append(batch)

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema)
    return items.mapInArrow(pack, f"{columns}, bin long, offset long, filled long")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, its place there. ``length`` is 1 to ``capacity`` in every row.

    No sequence is longer than ``capacity``, and its pieces leave no gap. Rounds end when their items fit in one block,
    or when packing saved less than one in a hundred of them: then hardly any two of them go together. All tasks of a
    round hold a random share of its items, so no task sees more than a block at a time whatever the lengths are.
    """
    level, n_before, rounds = stored(_packed(pieces, capacity, 0), "packed"), None, 0
    placed = level.withColumnRenamed("bin", "sequence_id")
    while True:
        open_bins = stored(level.where((F.col("filled") < capacity - SLACK) & (F.col("offset") == 0))
                           .select(F.col("bin").alias("item"), F.col("filled").alias("length")), "open")
        n_open = open_bins.count()
        if n_open < 2 or (n_before is not None and (n_before <= BLOCK or n_open > 0.99 * n_before)):
            return placed.drop("filled")
        rounds += 1
        dealt = open_bins.repartition(-(-n_open // BLOCK), F.xxhash64("item", F.lit(rounds)))
        level = stored(_packed(dealt, capacity, rounds), "repacked")
        moved = level.select("item", F.col("bin").alias("__bin"), F.col("offset").alias("__by"))
        placed = (placed.join(moved, F.col("sequence_id") == F.col("item"), "left")
                  .withColumn("sequence_id", F.coalesce("__bin", "sequence_id"))
                  .withColumn("offset", F.col("offset") + F.coalesce("__by", F.lit(0)))
                  .drop("item", "__bin", "__by"))
        n_before = n_open


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 4,096 tokens; id 1 ends a document.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; the environment variable ``TOKENIZER_DIR`` names it by default.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_corpus(spark, root, "documents")
    return pack_pieces(tokenized_pieces(docs, file, end_id=1)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
