"""Keys of the recall fact against plain Python lookups, reports from a written warehouse, and sliced measures."""

from __future__ import annotations

import contextlib
import io
import re
from collections import Counter, defaultdict

import pytest
from helpers import rows_of_spark
from pyspark.sql import functions as F

from safeplate.functions.lookups import harmonize_country
from safeplate.plans import conformed, measures, reports
from safeplate.plans.star import RecallStar


@pytest.fixture(scope="module")
def star(spark, odd):
    return RecallStar(spark, odd)


@pytest.fixture(scope="module")
def warehouse(star, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warehouse") / "star")
    star.write(folder)
    return folder


def _usable(place):
    return bool(place) and place != "None" and "," not in place


def test_fact_keys_match_plain_lookups_for_every_source(star):
    facts = {r.recall_key: r for r in star.fact_recalls.collect()}
    records = star.keyed.withColumn("fda_country", harmonize_country("country_text")).collect()
    geography = star.dim_geography.collect()
    states = {g.state: g.geography_key for g in geography if g.state is not None}
    stateless = next(g.geography_key for g in geography if g.state is None and g.country_code == "USA")
    countries = {g.country: g.geography_key for g in geography if g.state is None and g.country_code != "USA"}
    products = {(p.source, p.product_text): p.product_key for p in star.dim_product.collect()}
    companies = {c.company_name: c.company_key for c in star.dim_company.collect()}
    assert len(facts) == len(records) and {r.source for r in records} == {"FDA", "FSIS", "RASFF", "UK_FSA"}
    for r in records:
        fact, origin = facts[r.recall_key], None
        if r.source == "FDA":
            place = states[r.state_text] if _usable(r.state_text) else stateless
            origin = place if r.fda_country == "United States" else countries.get(r.fda_country)
        elif r.source == "FSIS":
            place = stateless
        elif r.source == "RASFF":
            place = countries.get(r.notifying_text, 1)
            origin = countries.get(r.origin_text)
        else:
            place = countries["United Kingdom"]
        company = companies.get(r.firm_text, 1) if r.source == "FDA" else 1
        assert (fact.recall_id, fact.geography_key, fact.origin_geography_key, fact.product_key, fact.company_key) == (
            r.recall_id, place, origin, products.get((r.source, r.product_text), 1), company)


def test_top_product_categories_and_top_category_match_a_count(spark, odd, star):
    category = {p.product_key: p.product_category for p in star.dim_product.collect()}
    rows = star.fact_recalls.select("product_key", "date_key").collect()
    counts = Counter(category[r.product_key] for r in rows)
    named = sorted(((n, c) for c, n in counts.items() if c not in (None, "None")), key=lambda x: (-x[0], x[1]))[:15]
    found = reports.top_product_categories(spark, odd).collect()
    assert [(r.recall_count, r.product_category) for r in found] == named
    assert all(abs(float(r.percentage) - 100 * r.recall_count / len(rows)) < 0.0051 for r in found)
    years = defaultdict(Counter)
    for r in rows:
        if category[r.product_key] is not None:
            years[r.date_key and r.date_key // 10000][category[r.product_key]] += 1
    best = {year: min(c.items(), key=lambda x: (-x[1], x[0])) for year, c in years.items()}
    assert {r.year: (r.product_category, r.recall_count) for r in measures.top_category(spark, odd).collect()} == best


def test_coverage_counts_distinct_members(spark, odd, star):
    used = star.fact_recalls.select("source", "geography_key", "product_key").collect()
    state = {g.geography_key: g.state for g in star.dim_geography.collect()}
    category = {p.product_key: p.product_category for p in star.dim_product.collect()}
    forms = {r.form: (r.states_with_recalls, r.product_categories_affected)
             for r in measures.coverage_counts(spark, odd).collect()}
    assert forms == {"dimension": (len(set(state.values())), len(set(category.values()))),
                     "with_facts": (len({state[r.geography_key] for r in used}), len({category[r.product_key] for r in used}))}
    by_source = measures.coverage_counts(spark, odd, by=["source"]).collect()
    assert {r.source: r.states_with_recalls for r in by_source} == {
        s: len({state[r.geography_key] for r in used if r.source == s}) for s in {r.source for r in used}}


@pytest.mark.parametrize("report", [
    reports.counts_by_source, reports.date_ranges, reports.recalls_by_year_source, reports.class_distribution,
    reports.top_product_categories, reports.top_companies, reports.recent_months, reports.health_by_year,
    reports.taxonomy_distribution, measures.recall_counts, measures.severity_counts, measures.coverage_counts,
    reports.top_states, reports.table_row_counts, measures.recalls_by_state_year, measures.recalls_by_top_state,
    measures.top_recall_countries, measures.top_state_recalls, measures.dashboard_cube,
    lambda spark, root: measures.recalls_by(spark, root, ["source", "state"])])
def test_reports_from_a_written_warehouse_equal_those_from_feeds(spark, odd, warehouse, report):
    assert rows_of_spark(report(spark, warehouse)) == rows_of_spark(report(spark, odd))


@pytest.mark.parametrize(("job", "table"), [
    (conformed.load_fda_enforcement, "fda_enforcement"), (conformed.load_rasff_notifications, "rasff_notifications"),
    (conformed.load_cdc_outbreaks, "fact_health_impact"), (conformed.dim_company, "dim_company"),
    (conformed.dim_product, "dim_product"), (conformed.dim_classification, "dim_classification")])
def test_jobs_write_the_table_that_they_return(spark, odd, tmp_path, job, table):
    returned = rows_of_spark(job(spark, odd, out=str(tmp_path)))
    assert returned and rows_of_spark(spark.read.parquet(str(tmp_path / table))) == returned


def test_report_scans_only_the_columns_it_needs(spark, sf001):
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        reports.top_states(spark, sf001).explain("formatted")
    read = re.findall(r"ReadSchema: struct<(.*)>", shown.getvalue())
    assert read and not any("product_description" in columns or "reason_for_recall" in columns for columns in read)


def test_measures_follow_their_slicer_and_grouping(spark, odd, star):
    fda = {"source": "FDA"}
    whole = {r.date: r.recalls_ytd for r in measures.recalls_ytd(spark, odd).collect()}
    by_source = Counter()
    for r in measures.recalls_ytd(spark, odd, by=["source"]).collect():
        by_source[r.date] += r.recalls_ytd
    assert {d: n for d, n in whole.items() if n} == {d: n for d, n in by_source.items() if n}
    rolling = measures.recalls_rolling_12m(spark, odd, by=["source"]).where("source = 'FDA'").drop("source")
    assert rows_of_spark(rolling) == rows_of_spark(measures.recalls_rolling_12m(spark, odd, where=fda))
    averages = {r.source: r.avg_monthly_recalls for r in measures.average_monthly_recalls(spark, odd, where=fda).collect()}
    assert averages["FDA"] == pytest.approx(averages["ALL"]) and len(averages) == 2
    companies = star.fact_recalls.where("source = 'FDA'").groupBy((F.col("date_key") / 10000).cast("int").alias("year"))
    expected = companies.agg(F.count_distinct("company_key").alias("companies"))
    assert rows_of_spark(measures.company_measures(spark, odd, fda_only=True).select("year", "companies")) == rows_of_spark(expected)
    assert measures.top_state_recalls(spark, odd, where=fda).count() <= measures.top_state_recalls(spark, odd).count()
    pathogen = star.outbreaks.where("pathogen is not null").first().pathogen
    sliced = measures.health_measures(spark, odd, by="pathogen", where={"pathogen": pathogen}).collect()
    assert [r.pathogen for r in sliced] == [pathogen]
    assert sliced[0].total_outbreaks == star.outbreaks.where(F.col("pathogen") == pathogen).count()


def test_review_is_written_with_a_header_in_order(spark, odd, tmp_path):
    review = reports.export_classification_review(spark, odd, unclassified_only=True, out=f"{tmp_path}/review")
    read = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{tmp_path}/review")
    assert read.columns == review.columns and read.count() == review.count() > 0


def test_json_feed_keeps_english_recalls_only(spark, odd):
    raw = spark.read.parquet(f"{odd}/fsis_api_records.parquet").collect()
    wanted = [(r.field_recall_number, r.field_recall_date, r.field_product_items, r.field_establishment,
               r.field_recall_reason, r.field_recall_classification, r.field_states, r.field_year)
              for r in raw if r.langcode == "English" and r.field_recall_type != "Public Health Alert"]
    assert wanted and Counter(map(tuple, conformed.conform_fsis_api(spark, odd).collect())) == Counter(wanted)
