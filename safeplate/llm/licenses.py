"""Licence scan with a positional index of rare words, in DataFrame operations only.

A licence is known by a notice and by the phrases in it that must stand whole. The index holds the rarest words of
these phrases, by document frequency in the scanned corpus, with their places in the notice. Each such word in a file
tells where the notice would begin. Where all of a notice's indexed words agree on the beginning, the notice is laid
over the file and compared word by word: the phrases must stand, and the words that match, weighted by rarity, must
reach a least score.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from safeplate.llm.shingles import WORD
from safeplate.llm.tables import read_corpus

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class License(NamedTuple):
    """A label, the words of a notice that grants it, the phrases that must stand in their places, and the least score."""

    label: str
    notice: str
    phrases: tuple[str, ...]
    least_score: float = 0.5


#: Licences whose labels come from their key phrase alone.
BASE = [
    License("mit", "released under the mit license", ("under the mit license",), 0.0),
    License("apache-2", "licensed under the apache license version 2 0", ("apache license version 2",), 0.0),
    License("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",), 0.0),
]
#: Further licences, by the notices that their authors recommend.
MORE = [
    License("agpl-3", "the gnu affero general public license", ("gnu affero general public license",)),
    License("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
            ("redistribution and use", "source and binary forms")),
    License("cc-by", "licensed under cc by 4 0", ("under cc by 4 0",)),
    License("cc-by-nc-nd", "licensed under cc by nc nd 4 0", ("cc by nc nd",)),
    License("cc-by-nc-sa", "licensed under cc by nc sa 4 0", ("cc by nc sa",)),
    License("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    *[License(f"gpl-{n}", notice.format(n), ("gnu general public license", f"version {n}")) for n in (2, 3) for notice in (
        "the gnu general public license version {}",
        "gnu general public license as published by the free software foundation version {}",
        "gnu general public license as published by the free software foundation either version {} of the license",
    )],
    License("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee",
            ("permission to use copy modify", "distribute this software", "with or without fee")),
    License("lgpl", "the gnu lesser general public license", ("gnu lesser general public license",)),
    License("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
            ("permission is hereby granted", "free of charge", "any person")),
    License("mpl-2", "the mozilla public license v 2 0", ("mozilla public license v 2 0",)),
    License("unlicense", "this is free and unencumbered software released into the public domain",
            ("free and unencumbered software", "public domain")),
]
#: Indexed words of a notice; a phrase of three words has two.
INDEXED = 3
PLACES = "array<struct<label:string,phrase:string,start:long,score:double>>"


def words_of(text: str) -> Column:
    """The words of a text column, A-Z in lower case; none for a null text."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def word_rarity(docs: DataFrame, words: Iterable[str], text: str = "text") -> dict[str, float]:
    """Inverse document frequency of the given words over all of ``docs``."""
    wanted = sorted(set(words))
    counts = (docs.select(F.explode(F.array_intersect(words_of(text), F.lit(wanted))).alias("word"))
              .groupBy("word").count())
    found = {r["word"]: r["count"] for r in counts.collect()}  # one row per word asked for at most
    total = docs.count()
    return {w: math.log(1 + (total + 1) / (found.get(w, 0) + 1)) for w in wanted}


def _phrase_places(license: License) -> list[int]:
    """Places in the notice of all words that must stand, those of the first phrase first."""
    notice, places = license.notice.split(), []
    for words in (phrase.split() for phrase in license.phrases):
        at = next(i for i in range(len(notice)) if notice[i : i + len(words)] == words)
        places += range(at, at + len(words))
    return places


def scan_licenses(docs: DataFrame, licenses: list[License], text: str = "text", name: str = "licenses") -> DataFrame:
    """``docs`` with ``n_words`` and the places of all licences in column ``name``.

    A place has the label, the first key phrase, ``start`` (that phrase's first word, from 0) and ``score``: the share
    of the notice's words, weighted by rarity, that stand where the notice has them. Places are ordered by start.
    Null and empty texts have none. All occurrences in the whole text are found.
    """
    rarity = word_rarity(docs, " ".join(x.notice for x in licenses).split(), text)
    postings: dict[str, list[tuple[int, int]]] = {}
    notices = []
    for number, x in enumerate(licenses):
        notice, must = x.notice.split(), _phrase_places(x)
        indexed = sorted(must, key=lambda i, notice=notice: -rarity[notice[i]])[: min(INDEXED, len(must) - 1)]
        for i in indexed:
            postings.setdefault(notice[i], []).append((number, i))
        total = sum(rarity[w] for w in notice)
        notices.append(F.struct(
            F.lit(x.label).alias("label"), F.lit(x.phrases[0]).alias("phrase"), F.lit(must[0]).alias("phrase_at"),
            F.lit(len(indexed)).alias("n_indexed"), F.lit(x.least_score).alias("least_score"), F.lit(notice).alias("words"),
            F.lit([rarity[w] / total for w in notice]).alias("weights"),
            # a word that must stand costs more than all others can make up for
            F.lit([-2.0 if i in must else 0.0 for i in range(len(notice))]).alias("missing")))
    # A beginning is one number: the word where the notice begins, and the notice. It may lie before the text.
    count, longest = len(licenses), max(len(x.notice.split()) for x in licenses)
    index = F.create_map(*[x for word, found in postings.items() for x in (
        F.lit(word), F.lit([(longest - place) * count + number for number, place in found]))])
    notice_of = lambda beginning: F.get(F.array(*notices), F.pmod(beginning, F.lit(count)))

    rare = F.filter(F.transform("__words", lambda word, i: F.when(word.isin(list(postings)), i)), lambda i: i.isNotNull())
    beginnings = F.sort_array(F.flatten(F.transform("__rare", lambda at: F.transform(
        F.element_at(index, F.get("__words", at)), lambda posting: at * count + posting))))
    # Sorted, the beginnings that several words name are neighbours.
    agreed = F.filter("__beginnings", lambda b, i: (F.get("__beginnings", i + notice_of(b)["n_indexed"] - 1) == b)
                      & ~F.coalesce(F.get("__beginnings", i - 1) == b, F.lit(False)))

    def laid_over(beginning: Column) -> Column:
        notice, first = notice_of(beginning), F.floor(beginning / count).cast("int") - longest
        matched = F.transform(notice["words"], lambda word, i: F.when(
            F.get("__words", first + i) == word, F.get(notice["weights"], i)).otherwise(F.get(notice["missing"], i)))
        return F.struct(notice["label"].alias("label"), notice["phrase"].alias("phrase"),
                        (first + notice["phrase_at"]).cast("long").alias("start"),
                        F.least(F.aggregate(matched, F.lit(0.0), lambda total, w: total + w), F.lit(1.0)).alias("score"),
                        notice["least_score"].alias("least_score"))

    by_start = lambda a, b: F.when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise(0)
    places = F.transform(F.filter("__laid", lambda p: p["score"] >= p["least_score"]), lambda p: p.dropFields("least_score"))
    return (docs.withColumn("__words", words_of(text))
            .withColumns({"n_words": F.size("__words").cast("long"), "__rare": rare})
            .withColumn("__beginnings", F.when(F.size("__rare") > 1, beginnings).otherwise(F.array().cast("array<int>")))
            .withColumn("__agreed", agreed)
            .withColumn("__laid", F.transform("__agreed", laid_over))
            .withColumn(name, F.array_sort(places, by_start).cast(PLACES))
            .drop("__words", "__rare", "__beginnings", "__agreed", "__laid"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of every document, with the places of the base phrases."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    found = scan_licenses(docs, BASE + MORE).withColumn(
        "base", F.filter("licenses", lambda p: p["phrase"].isin([x.phrases[0] for x in BASE])))

    def labels(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(places)["label"])), ",")

    starts = F.col("base")["start"]
    return found.select("doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels("base").alias("base_labels"), labels("licenses").alias("labels"),
                        F.coalesce(F.array_max(F.col("licenses")["score"]), F.lit(0.0)).alias("score"))
