"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A run of three letters is the product of their vectors,
each rotated by its place in the run; a text is the sum of its runs. The profile of a language is the sum of the
texts known to be in it, and a new text goes to the profile with the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from safeplate.llm.tables import bounded_sample, read_corpus

DIMENSIONS = 1024
RUN = 3
UNKNOWN = "und"


class LetterVectors:
    """Vectors of the letters seen so far; a letter's vector depends on the letter alone.

    ``rows[place]`` holds the vectors rotated by ``place``. Row 0 stands for everything that is not a letter.
    """

    def __init__(self) -> None:
        self.row_of = np.full(0x110000, -1, dtype=np.int32)
        self.rows = [np.empty((0, DIMENSIONS), dtype=np.float32) for _ in range(RUN)]
        self.add(np.array([0x20]))

    def add(self, letters: np.ndarray) -> None:
        drawn = np.stack([np.random.Generator(np.random.PCG64(int(c))).integers(0, 2, DIMENSIONS) * 2 - 1
                          for c in letters]).astype(np.float32)
        self.row_of[letters] = np.arange(len(letters)) + len(self.rows[0])
        self.rows = [np.concatenate([old, np.roll(drawn, place, axis=1)]) for place, old in enumerate(self.rows)]

    def profile(self, text: str | None) -> np.ndarray | None:
        """The sum of the vectors of all runs in the lower-cased text; None if it has no letter."""
        codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        rows = self.row_of[codes]
        if (rows < 0).any():
            new = np.unique(codes[rows < 0])
            letters = np.array([chr(c).isalpha() for c in new])
            self.row_of[new[~letters]] = 0
            if letters.any():
                self.add(new[letters])
            rows = self.row_of[codes]
        if not rows.any():
            return None
        # one blank for each stretch without letters, and one at either end
        rows = np.concatenate([[0], rows, [0]])
        rows = rows[(rows != 0) | (np.append(rows[1:], -1) != 0)].astype(np.int64)
        n = len(self.rows[0])
        runs, counts = np.unique((rows[:-2] * n + rows[1:-1]) * n + rows[2:], return_counts=True)
        bound = self.rows[0][runs // (n * n)]
        bound *= self.rows[1][runs // n % n]
        bound *= self.rows[2][runs % n]
        return counts.astype(np.float32) @ bound


def learn_profiles(labelled: DataFrame, max_rows: int = 20_000) -> dict[str, np.ndarray]:
    """One profile for each non-null ``lang`` of ``labelled`` (columns ``lang`` and ``text``).

    At most about ``max_rows`` rows are used: when there are more, a share of them chosen by the hash of the
    text. The texts are summed where they lie; only one vector per language comes back.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors, totals = LetterVectors(), {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                profile = vectors.profile(text)
                if profile is not None:
                    totals[lang] = totals.get(lang, 0.0) + profile.astype(np.float64) / np.linalg.norm(profile)
        for lang, total in totals.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(DIMENSIONS), "part": np.round(total * 2**20)})

    parts = bounded_sample(known, "text", max_rows).mapInPandas(sums, "lang string, place int, part double")
    summed = parts.groupBy("lang", "place").agg(F.sum("part").alias("part"))
    rows = summed.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "part"))).alias("parts"))
    return {r["lang"]: np.array([p["part"] for p in r["parts"]]) / 2**20 for r in rows.orderBy("lang").collect()}


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine with that language's profile (0 to 1).

    A text that is null or has no letter gets ``und`` and 0; so does every text if there is no profile. Of
    languages that tie, the first by name wins.
    """
    names = sorted(profiles)
    table = np.array([profiles[n] / max(np.linalg.norm(profiles[n]), 1e-9) for n in names], dtype=np.float32)

    def best(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vectors = LetterVectors()
        for texts in batches:
            found = []
            for value in texts:
                profile = vectors.profile(value) if names else None
                if profile is None:
                    found.append((UNKNOWN, 0.0))
                    continue
                cosines = table @ profile / max(np.linalg.norm(profile), 1e-9)
                top = int(cosines.argmax())
                found.append((names[top], float(np.clip(cosines[top], 0.0, 1.0))))
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    # the type hints choose the kind of UDF, so they are set as classes, not as text
    best.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    guess = F.pandas_udf(best, "lang_pred string, score double")
    return (docs.withColumn("__guess", guess(F.col(text)))
            .withColumns({"lang_pred": F.col("__guess.lang_pred"), "score": F.col("__guess.score")}).drop("__guess"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: one in four, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of those with a known one."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text", "lang")
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out")),
                              profiles).drop("text")
