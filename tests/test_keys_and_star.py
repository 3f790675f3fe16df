"""Properties of the warehouse: dense keys, row preservation, views and quality reports."""

import re

from pyspark.sql import functions as F

from safeplate.operators.feeds import fda_first_food
from safeplate.operators.keys import first_rows, number_rows
from safeplate.plans import analytics, conformed, reports
from safeplate.plans.star import RecallStar
from safeplate.sources.tables import FEED_SCHEMAS


def test_number_rows_dense_and_independent_of_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("page"), F.lit("x").alias("v"))
    a = number_rows(df.repartition(7), "k", ["page"], partitions=5)
    b = number_rows(df.repartition(2), "k", ["page"], partitions=3)
    ra = {r["page"]: r["k"] for r in a.collect()}
    rb = {r["page"]: r["k"] for r in b.collect()}
    assert ra == rb
    assert sorted(ra.values()) == list(range(1, 5001))
    assert all(ra[p] == p + 1 for p in ra)


def test_first_rows_keeps_earliest(spark):
    df = spark.createDataFrame([("a", 2, 1), ("a", 1, 5), ("b", 3, 0), ("a", 1, 2)], "k string, p int, q int")
    got = {r["k"]: (r["p"], r["q"]) for r in first_rows(df, ["k"], ["p", "q"]).collect()}
    assert got == {"a": (1, 2), "b": (3, 0)}


def test_fact_rows_equal_staged_rows_and_keys_dense(spark, odd):
    star = RecallStar(spark, odd)
    fact = star.fact_recalls
    assert fact.count() == star.staged.count()
    keys = sorted(r[0] for r in fact.select("recall_key").collect())
    assert keys == list(range(1, len(keys) + 1))
    for dim, key in [(star.dim_product, "product_key"), (star.dim_company, "company_key"),
                     (star.dim_classification, "classification_key"), (star.dim_geography, "geography_key")]:
        ks = sorted(r[0] for r in dim.select(key).collect())
        assert ks == list(range(1, len(ks) + 1)), key
    assert fact.where(F.col("classification_key").isNull() | F.col("product_key").isNull()
                      | F.col("company_key").isNull()).count() == 0


def test_dim_company_first_seen_order(spark, sf001):
    dim = conformed.dim_company(spark, sf001).orderBy("company_key").collect()
    fda = RecallStar(spark, sf001).fda
    firsts = (fda.select(F.substring("recalling_firm", 1, 200).alias("n"), "page_id", "page_pos")
              .where(F.col("n").isNotNull() & ~F.col("n").isin("", "nan"))
              .groupBy("n").agg(F.min(F.struct("page_id", "page_pos")).alias("o")).orderBy("o").collect())
    assert [r["company_name"] for r in dim] == [r["n"] for r in firsts]


def test_views_keep_row_counts(spark, odd):
    star = RecallStar(spark, odd)
    assert analytics.vw_recalls_analysis(spark, odd).count() == star.fact_recalls.count()
    assert analytics.vw_health_impact_analysis(spark, odd).count() == star.outbreaks.count()
    assert spark.sql("SELECT count(*) FROM vw_health_impact_analysis").first()[0] == star.outbreaks.count()


def test_quality_reports_shape(spark, odd):
    assert {r[0] for r in reports.orphan_keys(spark, odd).collect()} == {"Orphan DateKey", "Missing RecallDate"}
    mv = {r["column_name"]: r for r in reports.missing_values(spark, odd).collect()}
    assert set(mv) == set(reports.MISSING_COLUMNS)
    assert all(r["status"] in ("OK", "WARNING") for r in mv.values())
    assert reports.warehouse_summary(spark, odd).count() == 1


def test_species_fact_has_91_rows(spark, odd):
    assert conformed.build_fact_fsis_species(spark, odd).count() == 91


def test_orphan_links_and_breakdowns(spark, odd):
    from safeplate.plans import measures
    rows = {r[0]: r[1] for r in reports.orphan_keys(spark, odd, links=list(reports.DIMENSION_LINKS)).collect()}
    assert rows["Orphan ProductKey"] == 0 and rows["Orphan CompanyKey"] == 0 and rows["Orphan GeographyKey"] == 0
    total = RecallStar(spark, odd).staged.count()
    by_source = measures.recalls_by(spark, odd, ["source"]).collect()
    assert sum(r["recall_count"] for r in by_source) == total
    wide = measures.recalls_by(spark, odd, ["year"], "source", ["FDA", "FSIS", "RASFF", "UK_FSA"]).collect()
    assert sum(r["FDA"] + r["FSIS"] + r["RASFF"] + r["UK_FSA"] for r in wide) == total


def test_dim_geography_properties(spark, odd):
    from safeplate.functions import vocab
    star = RecallStar(spark, odd)
    rows = conformed.dim_geography(spark, odd).orderBy("geography_key").collect()
    assert [r["geography_key"] for r in rows] == list(range(1, len(rows) + 1))
    states = [r for r in rows if r["state"] is not None]
    assert all(r["country"] == "United States" and r["country_code"] == "USA" and r["region"] == "USA"
               for r in states)
    stateless_us = [r for r in rows if r["state"] is None and r["country_code"] == "USA"]
    assert len(stateless_us) == 1 and stateless_us[0]["geography_key"] == len(states) + 1
    names = [r["country"] for r in rows if r["state"] is None and r["country_code"] != "USA"]
    assert len(names) == len(set(names))
    assert not any("," in n or n in ("", "None") for n in names)
    if star.uk.count() > 0:
        assert "United Kingdom" in names
    for r in rows:
        if r["state"] is None and r["country_code"] != "USA":
            assert r["is_eu_member"] == (r["country"] in vocab.EU_COUNTRIES)
            assert r["is_efta"] == (r["country"] in vocab.EFTA_COUNTRIES)
    fact = star.fact_recalls
    assert fact.where("geography_key IS NULL AND source <> 'UK_FSA'").count() == 0


def test_records_listed_once_stay_where_they_are(spark):
    rows = [(f"n{i}", i, 0) for i in range(300)] + [(f"n{i}", 1000 + i, 0) for i in range(0, 300, 50)] + [(None, 2, 1), (None, 1, 1)]
    raw = spark.createDataFrame(rows, "recall_number string, page_id long, page_pos int").repartition(5)
    for c in FEED_SCHEMAS["fda_enforcement"].fieldNames():
        if c not in raw.columns:
            raw = raw.withColumn(c, F.lit("Food" if c == "product_type" else None).cast("string"))
    found = fda_first_food(raw.withColumn("before", F.spark_partition_id())).withColumn("after", F.spark_partition_id()).collect()
    assert sorted((r.recall_number or "", r.page_id) for r in found) == sorted([("", 1), *[(f"n{i}", i) for i in range(300)]])
    assert sum(r.before != r.after for r in found) < 10


def test_columns_added_while_numbering_go_with_their_rows(spark):
    rows = spark.range(1000).select((F.col("id") * 7 % 1000).alias("v"))
    found = number_rows(rows, "key", ["v"], 5, finish=lambda df: df.withColumn("double", F.col("v") * 2)).collect()
    assert sorted((r.key, r.v, r.double) for r in found) == [(i + 1, i, 2 * i) for i in range(1000)]


def test_joins_of_the_recall_fact_move_no_product_texts(spark, sf001):
    plan = RecallStar(spark, sf001).fact_recalls._jdf.queryExecution().optimizedPlan().toString()
    digests = set(re.findall(r"md5\([^#]*product_text#\d+[^#]*AS product_text#(\d+)", plan))
    joined = {n for line in plan.splitlines() if "Join " in line for n in re.findall(r" ?\(product_text#(\d+) =", line)}
    assert joined and joined <= digests
