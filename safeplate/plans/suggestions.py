"""Suggesting a hazard group for recall reasons that the keyword rules leave unclassified.

A naive Bayes classifier learns the words of each group from the reasons that the rules do classify. A reason with a
known group is judged as if it had not been among them: its own words are taken out of the counts first. So known and
suggested groups can be compared to see how far suggestions can be trusted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safeplate.functions.text import strip_ws
from safeplate.plans.star import open_star

#: Words and pairs of neighbours are hashed to so many features, which bounds what is learned.
FEATURES = 1 << 16
SMOOTHING = 0.05


def features(reasons: pd.Series) -> pd.Series:
    """The distinct features of each reason: its words and pairs of neighbouring words, as numbers."""
    def of(words: list[str]) -> list[int]:
        return sorted({zlib.crc32(w.encode()) % FEATURES for w in [*words, *map(" ".join, zip(words, words[1:], strict=False))]})

    return reasons.str.lower().str.findall(r"[^\W\d_]+").map(of)


def suggest_groups(reasons: DataFrame) -> DataFrame:
    """``reasons`` (``reason``, ``known_group``) with ``suggested_group`` and ``confidence``, 0 to 1.

    Both are null if no reason has a known group. One number for each feature and group passes through the session's
    own process; groups are the few that the keyword rules know.
    """
    @F.pandas_udf("array<int>")
    def features_of(texts: pd.Series) -> pd.Series:
        return features(texts)

    known = reasons.where("known_group is not null")
    pairs = known.select(F.col("known_group").alias("g"), F.explode(features_of("reason")).alias("f"))
    counts = pairs.groupBy("g", "f").agg(F.count("*").alias("n")).toPandas()
    sizes = known.groupBy("known_group").agg(F.count("*").alias("n")).toPandas().sort_values("known_group")
    groups = sizes["known_group"].tolist()
    if not groups:
        return reasons.select("*", F.lit(None).cast("string").alias("suggested_group"), F.lit(None).cast("double").alias("confidence"))
    seen = np.zeros((FEATURES, len(groups)))
    seen[counts["f"], [groups.index(g) for g in counts["g"]]] = counts["n"]
    totals, n_reasons = seen.sum(axis=0), sizes["n"].to_numpy(float)

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            guesses = []
            for found, group in zip(features(frame["reason"]), frame["known_group"], strict=True):
                own = np.array([g == group for g in groups], float)  # what this reason itself has added
                words = (seen[found] - own + SMOOTHING) / (totals - own * len(found) + SMOOTHING * FEATURES)
                score = np.log(words).sum(axis=0) + np.log(n_reasons - own + SMOOTHING)
                chance = np.exp(score - score.max())
                guesses.append((groups[int(chance.argmax())], float(chance.max() / chance.sum())))
            yield frame.assign(suggested_group=[g for g, _ in guesses], confidence=[c for _, c in guesses])

    return reasons.select("reason", "known_group").mapInPandas(
        judge, "reason string, known_group string, suggested_group string, confidence double")


def suggest_recall_groups(spark: SparkSession, root: str) -> DataFrame:
    """A suggested hazard group for every distinct recall reason, next to the one that the keyword rules give."""
    classified = open_star(spark, root).classified.where(strip_ws("reason") != "")
    group = F.when(F.col("recall_category") != "Other", F.col("recall_group"))
    return suggest_groups(classified.groupBy("reason").agg(F.first(group).alias("known_group")))
