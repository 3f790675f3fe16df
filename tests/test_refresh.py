"""A refreshed warehouse keeps its keys, and otherwise equals a full build over the same feeds."""

from __future__ import annotations

import pytest
from helpers import rows_of_spark
from pyspark.sql import functions as F

from safeplate.plans.refresh import MEMBERS, RefreshedWarehouse
from safeplate.plans.star import RecallStar, WrittenStar
from safeplate.sources.tables import read_feed, table_path, write_table

KEYS = {"dim_geography": ["geography_key", "origin_geography_key"], "dim_classification": ["classification_key"],
        "dim_product": ["product_key"], "dim_company": ["company_key"]}


def _without_numbers(star) -> dict[str, list[tuple]]:
    """The tables with each key replaced by what it stands for."""
    fact, tables = star.fact_recalls.drop("recall_key"), {}
    for name, keys in KEYS.items():
        dim = getattr(star, name)
        tables[name] = rows_of_spark(dim.drop(keys[0]))
        named = dim.select(F.col(keys[0]).alias("k"), F.to_json(F.struct(*[F.expr(c) for c in MEMBERS[name]])).alias("m"))
        for key in keys:
            fact = fact.join(named, fact[key] == named["k"], "left").drop("k", key).withColumnRenamed("m", key)
    return {**tables, "fact_recalls": rows_of_spark(fact)}


@pytest.fixture(scope="module")
def refreshed(spark, odd, tmp_path_factory):
    """The second half of the FDA pages lands before the first, so first listings change."""
    folder = str(tmp_path_factory.mktemp("refreshed"))
    for name in ["fsis_recalls", "rasff_legacy", "rasff_current", "uk_alerts"]:
        write_table(read_feed(spark, odd, name), table_path(f"{folder}/feeds", name))
    fda = read_feed(spark, odd, "fda_enforcement")
    middle = fda.agg(F.percentile_approx("page_id", 0.5)).first()[0]
    warehouse = RefreshedWarehouse(spark, f"{folder}/star")
    summaries = []
    for load in [fda.where(F.col("page_id") > middle), fda.where(F.col("page_id") <= middle), None]:
        if load is not None:
            write_table(load, table_path(f"{folder}/feeds", "fda_enforcement"), mode="append")
        summaries.append({r.table_name: r for r in warehouse.refresh(f"{folder}/feeds").collect()})
    return warehouse, summaries, f"{folder}/feeds"


def test_tables_equal_a_full_build_but_for_the_keys(spark, refreshed, tmp_path_factory):
    warehouse, _, feeds = refreshed
    full = str(tmp_path_factory.mktemp("full"))
    star = RecallStar(spark, feeds)
    from safeplate.sources.landing import null_sentinels
    for name in [*KEYS, "fact_recalls"]:
        write_table(null_sentinels(getattr(star, name)), f"{full}/{name}")
    assert _without_numbers(WrittenStar(spark, warehouse.refreshes()[-1])) == _without_numbers(WrittenStar(spark, full))


def test_members_and_records_keep_their_keys(spark, refreshed):
    warehouse, summaries, _ = refreshed
    assert len(warehouse.refreshes()) == 3
    for name in [*KEYS, "fact_recalls"]:
        held = [dict(spark.read.parquet(f"{path}/keys/{name}").select("__member", "__key").collect())
                for path in warehouse.refreshes()]
        assert held[0].items() <= held[1].items() and held[1] == held[2]
        assert len(set(held[1].values())) == len(held[1])
        rows = [s[name] for s in summaries]
        assert rows[0].added_rows == rows[0].row_count > 0
        assert rows[1].row_count == rows[2].row_count and rows[2].added_rows == 0
    numbers = [{r.recall_id: r.recall_key for r in spark.read.parquet(f"{path}/fact_recalls")
                .where("source = 'FDA' AND recall_id IS NOT NULL").collect()} for path in warehouse.refreshes()]
    assert numbers[0] and all(numbers[1].get(number, key) == key for number, key in numbers[0].items())
    assert summaries[1]["fact_recalls"].added_rows > 0


def test_a_refresh_that_failed_is_ignored(spark, refreshed):
    warehouse, _, _ = refreshed
    before = warehouse.refreshes()
    write_table(spark.range(3), f"{warehouse.folder}/refresh-00000009-broken/dim_company")
    assert warehouse.refreshes() == before
    assert warehouse.table("dim_company").count() > 0


def test_stored_keys_hold_no_texts(spark, refreshed):
    warehouse, _, _ = refreshed
    for name in [*KEYS, "fact_recalls"]:
        keys = warehouse.table(f"keys/{name}")
        assert keys.count() == keys.where("octet_length(__member) = 16").count() > 0


def test_keys_stored_as_texts_by_earlier_releases_stay_valid(spark, tmp_path):
    folder, held = str(tmp_path), "__member string, __key long, __seen int"
    write_table(spark.createDataFrame([('{"company_name":"A"}', 7, 4), ('{"company_name":"Gone"}', 9, 2)], held),
                f"{folder}/last/keys/dim_company")
    firms = (spark.createDataFrame([("A", 1), ("B", 2), ("C", 3)], "company_name string, place int")
             .withColumn("__member", F.unhex(F.md5(F.to_json(F.struct("company_name"))))))
    keys, added = RefreshedWarehouse(spark, folder)._held_keys(firms, "dim_company", ["place"], 5, f"{folder}/last",
                                                               f"{folder}/next")
    assert dict(firms.join(keys, "__member").select("company_name", "__key").collect()) == {"A": 7, "B": 10, "C": 11}
    assert added == 2
    assert spark.read.parquet(f"{folder}/next/keys/dim_company").where("__key = 9 AND __seen = 2").count() == 1
