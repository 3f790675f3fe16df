"""Mixing and sharding of rows that repeat or lack their ids."""

from collections import Counter

import pytest

from safeplate.llm import mixing, sharding


@pytest.mark.parametrize("from_files", [True, False])
def test_targets_are_met_without_ids(spark, tmp_path, from_files):
    rows = [(None if i % 3 else i % 7, "word " * (5 + i % 40), "abc"[i % 3]) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    if from_files:
        docs.write.parquet(str(tmp_path / "docs"))
        docs = spark.read.parquet(str(tmp_path / "docs"))
    mixed = mixing.mix_documents(docs, [5, 2, 1])
    assert mixed.columns == docs.columns
    taken = Counter()
    for row in mixed.collect():
        taken[row.source] += len(row.text.split())
    total = sum(len(t.split()) for _, t, _ in rows)
    for source, share in zip("abc", (5 / 8, 2 / 8, 1 / 8), strict=True):
        assert abs(taken[source] - share * total) < 50


def test_a_column_can_be_computed_as_key(spark):
    docs = spark.createDataFrame([(None, f"text {i}") for i in range(200)], "doc_id long, text string")
    assert sharding.assign_shards(docs, 8, docs.text).select("shard").distinct().count() == 8
