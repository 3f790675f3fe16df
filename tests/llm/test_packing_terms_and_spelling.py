"""Packing, source divergence and spelling variants against plain Python versions on small made-up rows."""

import os
import random
import re
import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from safeplate.llm import packing, source_divergence, spelling

DOCS = "doc_id long, text string, lang string, source string, bin string, term int"
ODD = [None, "", " \n\t ", "a", "Don't STOP, now <|endoftext|> \x1f é 中文字 x_1", "Ab" * 3000, "straße ÀÉ×÷ Èa",
       "same words again, same Words again", "same words again, same Words again"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    stems = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    texts = ODD + [" ".join(rng.choice(stems).title() + rng.choice(["", "", ",", ".", "-x"]) for _ in range(rng.choice([3, 40, 700])))
                   for _ in range(300)]
    rows = [(i if i != 3 else None, t, rng.choice(["en", "fr", None]), rng.choice(["a", "b", "ü", None]), "clash", 1)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_are_the_ids_of_whole_texts_and_sequences_have_no_gaps(docs):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    want = Counter()
    for row in docs.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), 500)):
            part = ids[start : start + 500]
            want[row.doc_id, piece, start, len(part), zlib.crc32(array("I", part).tobytes())] += 1
    packed = packing.pack_pieces(packing.tokenized_pieces(docs, tokenizer_file(), 1, capacity=500), 500).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packed) == want
    sequences = defaultdict(list)
    for row in packed:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]]
        assert sum(n for _, n in places) <= 500
    assert len(sequences) <= 1.02 * len(packing.best_fit(np.array([r.length for r in packed]), 500)[2])


def test_words_are_tokenized_once_whatever_follows_them(monkeypatch):
    with open(tokenizer_file(), encoding="utf-8") as file:
        tokens = packing.ChunkTokens(file.read())
    whole = []
    monkeypatch.setattr(tokens, "_tokenize", lambda chunks, go=tokens._tokenize: (whole.extend(chunks), go(chunks)))
    texts = ["Straße, straße. Straße; ÉTÉ!", "it's 'quoted', ab12 12ab a's. x'.y", "e\u0301te\u0301, J\u030c. a\u2260b <=\u0338",
             "<|endoftext|> a<|endoftext|>, endoftext|> \u00a0nbsp\u00a0x. “so”. ИЗ, 中文."]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    want = [array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes() for text in texts]
    assert tokens.of([text.encode() for text in texts]) == want
    assert not any("Straße".encode() in chunk or "straße".encode() in chunk for chunk in whole)


def test_words_take_every_step_of_a_tokenizer_that_joins_letters_and_marks():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert len(packing.letter_forms(tokenizer)) == len(packing.LETTERS)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    assert packing.letter_forms(tokenizer) == {}
    tokens = packing.ChunkTokens(tokenizer.to_str())
    assert tokens.of([b"word."]) == [array("I", tokenizer.encode("word.").ids).tobytes()]


def test_best_fit_chooses_the_fullest_bin_that_fits():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 101, 500)
    bins, offsets, filled = packing.best_fit(lengths, 100)
    want = []
    for item in np.argsort(-lengths, kind="stable"):
        fits = [b for b in want if b + lengths[item] <= 100]
        if fits:
            want.remove(max(fits))
        want.append((max(fits) if fits else 0) + lengths[item])
    assert sorted(want) == sorted(filled) == sorted(np.bincount(bins, weights=lengths).astype(int))
    assert all(offsets + lengths <= filled[bins])


def test_items_that_never_go_together_end_the_rounds(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK", 64)
    rows = spark.range(500).select(F.col("id").alias("doc_id"), F.lit(60).cast("long").alias("length"))
    assert packing.pack_pieces(rows, 100).select("sequence_id").distinct().count() == 500
    small = spark.range(2000).select("id", (F.col("id") % 7 + 1).alias("length")).repartition(40)
    assert packing.pack_pieces(small, 1000).select("sequence_id").distinct().count() <= 9


def plain_differences(rows, min_docs: int, top: int) -> set:
    within, counts, out = defaultdict(Counter), defaultdict(Counter), set()
    for row in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (row.text or "").encode().lower().decode())
        within[row.lang or ""].update(set(terms))
        counts[row.lang or "", row.source or ""].update(terms)
    for lang, found in within.items():
        kept = [t for t, n in found.items() if n >= min_docs]
        groups = {s: c for (x, s), c in counts.items() if x == lang}
        groups[None] = sum(groups.values(), Counter())  # the whole language
        share = {}
        for source, count in groups.items():
            total = sum(count[t] for t in kept) + 5 * len(kept)
            share[source] = {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}
        for source in groups.keys() - {None}:
            pairs = [(-sum(abs(share[source][t] - share[o][t]) for t in kept), o) for o in groups if o not in (source, None)]
            terms = [(share[None][t] - share[source][t], t) for t in kept if groups[source][t] and share[source][t] > share[None][t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item, -value, i) for i, (value, item) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize("min_docs", [1, 20, 60, 10_000])
def test_source_differences_match_a_plain_count(docs, min_docs):
    found = source_divergence.compare_sources(docs, min_docs, top=7).collect()
    assert {tuple(r) for r in found} == plain_differences(docs.collect(), min_docs, 7)
    assert len(found) == len(set(found))


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


@pytest.mark.parametrize("symbols", [2, 8])
def test_variants_match_a_comparison_of_all_words(spark, docs, symbols):
    counts = Counter(w for r in docs.collect()
                     for w in re.findall("[A-Za-zÀ-ÿ]+", (r.text or "").encode().lower().decode()))
    counts = {w: n for w, n in counts.items() if len(w) >= 4 and n >= 3}
    words = spelling.count_words(docs, min_length=4, min_count=3)
    assert {r.word: r.n for r in words.collect()} == counts
    rng = random.Random(1)
    counts |= {w[:-1] + "é": rng.choice([1, n // 2 + 1, 40 * n]) for w, n in counts.items()} | {"y" * 9000: 1, "y" * 9001: 6}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(x, key=lambda o: (-counts[o], o)) for w, x in near.items() if x}
    form = {w: b for w, b in best.items() if counts[b] >= 2 * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    found = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"), ratio=2, symbols=symbols)
    assert {tuple(r) for r in found.collect()} == {
        (w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_empty_tables_give_no_rows(docs):
    empty = docs.limit(0)
    assert packing.pack_pieces(packing.tokenized_pieces(empty, tokenizer_file(), 1)).count() == 0
    assert source_divergence.compare_sources(empty).count() == 0
    assert spelling.group_variants(spelling.count_words(empty)).count() == 0
