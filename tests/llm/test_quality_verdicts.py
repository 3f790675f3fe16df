"""Which texts the quality rules reject, on texts made up for the tests."""

import random

import numpy as np

from safeplate.llm import quality


def prose(rng: random.Random, words: int) -> str:
    return " ".join(f"w{rng.randrange(5000)}x" for _ in range(words))


def kept(spark, rows) -> dict[int, bool]:
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string, source string")
    return {r.doc_id: r.kept for r in quality.judge_quality(docs, keep_text=False).collect()}


def test_texts_unlike_the_rest_go_and_ordinary_ones_stay(spark):
    rng = random.Random(1)
    rows = [(prose(rng, rng.randrange(60, 500)), "en", "web") for _ in range(600)]
    title = prose(rng, 9)
    fine = ["\n".join([title, prose(rng, 60), title]), prose(rng, 20_000), prose(rng, 55)]
    spam = prose(rng, 69)
    bad = [" ".join([prose(rng, 162), spam, spam]), "| # " * 60 + prose(rng, 60), " ".join(["w" * 40] * 3 + [f"{'long' * 5}{i}" for i in range(80)])]
    found = kept(spark, rows + [(t, "en", "web") for t in fine + bad])
    assert [found[600 + i] for i in range(6)] == [True] * 3 + [False] * 3
    assert all(found[i] for i in range(600))


def test_many_bad_texts_do_not_hide_each_other(spark):
    rng = random.Random(2)
    rows = [(prose(rng, 200), "en", "web") for _ in range(300)] + [("$ % & " * 30 + prose(rng, 100), "en", "web") for _ in range(60)]
    rows += [(prose(rng, 200), None, None), (prose(rng, 200), None, "web"), ("$ % & " * 30 + prose(rng, 100), "fr", None)]
    found = kept(spark, rows)
    assert {i for i, good in found.items() if not good} == {*range(300, 360), 362}


def test_cores_have_determinants_as_small_as_a_search_from_many_starts(spark):
    rng = np.random.default_rng(3)
    data = np.vstack([rng.normal(0, 1, (150, 4)) @ np.diag([1, 2, 0.5, 1]), rng.normal(6, 0.3, (40, 4))])
    rows = spark.createDataFrame([("g", *map(float, x)) for x in data], ["__pool", *quality.X])
    found = quality._least_determinants(rows, 8).first()["__e"]

    def volume(cov):
        return np.linalg.slogdet(cov * quality.CORE_FACTOR + np.diag(np.square(quality.LEAST_SPREAD)))[1]

    best = np.inf
    for _ in range(50):
        core = data[rng.choice(len(data), 10, replace=False)]
        for _ in range(30):
            away = data - core.mean(0)
            spread = np.cov(core.T, bias=True) * quality.CORE_FACTOR + np.diag(np.square(quality.LEAST_SPREAD))
            core = data[np.argsort((away @ np.linalg.inv(spread) * away).sum(1))[:round(quality.CORE * len(data))]]
        best = min(best, volume(np.cov(core.T, bias=True)))
    cov = np.zeros((4, 4))
    for (i, j), c in zip(quality.PAIRS, found[4:], strict=True):
        cov[i, j] = cov[j, i] = c
    assert volume(cov) <= best + 0.1
