"""Benchmark items found in documents against a comparison of every window, for items of any length."""

import math
import random
from collections import Counter, defaultdict

import pytest

from safeplate.llm import decontamination


def plain_matches(texts: dict[int, str], items: dict[int, str], least: float) -> dict[tuple[int, int], float]:
    """The best similarity of every document and item that reach ``least``, from all windows."""
    def shingles(words: list[str]) -> set[tuple[str, ...]]:
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    split = {i: t.split() for i, t in items.items()}
    count = Counter(s for words in split.values() for s in shingles(words))
    n_long = sum(len(words) >= 5 for words in split.values())
    found: dict[tuple[int, int], float] = defaultdict(float)
    for doc, text in texts.items():
        words = text.split()
        for item, wanted in split.items():
            for start in range(1 - len(wanted), len(words)):
                window = words[max(0, start) : start + len(wanted)]
                if len(wanted) < 5:
                    share = float(window == wanted)
                else:
                    weight = {s: math.log(1 + n_long / count[s]) for s in shingles(wanted)}
                    share = sum(weight[s] for s in shingles(window) & weight.keys()) / sum(weight.values())
                found[doc, item] = max(found[doc, item], round(share, 6))
    return {pair: share for pair, share in found.items() if share >= least}


@pytest.mark.parametrize("least", [0.8, 0.5])
def test_matches_are_those_of_all_windows(spark, least):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)]
    items = {i: " ".join(rng.choices(vocabulary, k=n)) for i, n in enumerate([1, 2, 3, 4, 4, 5, 6, 9, 14, 14, 20, 30, 45, 60])}
    items[99] = items[10][:30].rsplit(" ", 1)[0] + " " + items[11]
    texts = {}
    for i in range(60):
        leak = rng.choice(list(items.values())).split()
        for _ in range(rng.randrange(3)):
            leak[rng.randrange(len(leak))] = "edited"
        if rng.random() < 0.2:
            leak = leak[: len(leak) * 9 // 10 + 1]
        texts[i] = " ".join([*rng.choices(["x", "y", "z"], k=rng.randrange(9)), *leak, *rng.choices(["p", "q"], k=rng.randrange(9))])
    docs = spark.createDataFrame([*texts.items(), (100, None), (101, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([*items.items(), (200, None), (201, " ")], "item_id long, text string")
    found = decontamination.find_contamination(docs, benchmark, least).collect()
    assert {(r.doc_id, r.item_id): r.similarity for r in found} == pytest.approx(plain_matches(texts, items, least))
    for row in found:
        if row.similarity == 1:
            assert texts[row.doc_id].split()[row.start] == items[row.item_id].split()[0]


@pytest.mark.parametrize("few", [0, 1000])
def test_windows_are_not_sent_to_every_task(spark, monkeypatch, capsys, few):
    monkeypatch.setattr(decontamination, "FEW_ITEMS", few)
    item = " ".join(f"w{i}" for i in range(40))
    docs = spark.range(300).selectExpr("id AS doc_id", f"concat('x ', '{item}', ' y') AS text")
    # two items share an id
    benchmark = spark.createDataFrame([(1, item), (1, item + " more"), (2, "a b c d e f g")], "item_id long, text string")
    found = decontamination.find_contamination(docs, benchmark)
    assert {(r.item_id, r.similarity, r["count"]) for r in found.groupBy("item_id", "similarity").count().collect()} == {(1, 1.0, 300)}
    found.explain("formatted")
    sent = [part for part in capsys.readouterr().out.split("\n\n") if "BroadcastExchange" in part.split("\n")[0] and "Input" in part]
    assert not [part for part in sent if "doc_id" in part and "length" in part]
