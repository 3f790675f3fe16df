"""A published warehouse is whole and sound, and a broken build leaves the last one in place."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from helpers import rows_of_spark
from pyspark.sql import functions as F

from safeplate.plans import analytics, measures, reports
from safeplate.plans.publish import check_star, publish_star
from safeplate.plans.star import RecallStar, WrittenStar, open_star, published_versions
from safeplate.sources.tables import FEED_SCHEMAS, read_feed, table_path, write_table


@pytest.fixture(scope="module")
def published(spark, odd, tmp_path_factory):
    warehouse = str(tmp_path_factory.mktemp("published"))
    return warehouse, publish_star(spark, odd, warehouse).collect()


def test_checks_match_plain_counts(spark, odd, published):
    warehouse, checks = published
    star = open_star(spark, warehouse)
    recalls, seen = star.fact_recalls.collect(), {(c.check, c.subject): c for c in checks}
    assert len(seen) == len(checks) == 16 and len(recalls) == RecallStar(spark, odd).staged.count()
    for source in ("FDA", "FSIS", "RASFF", "UK_FSA"):
        assert seen["row_count", source].observed == sum(r.source == source for r in recalls) > 0
    days = {r.date_key for r in star.dim_date.collect()}
    assert seen["orphan_keys", "date_key"].observed == sum(r.date_key not in days for r in recalls)
    assert seen["missing_values", "recall_date"].observed == sum(r.recall_date is None for r in recalls)
    assert seen["date_window", "recall_date"].observed == sum(
        r.recall_date is not None and not 2012 <= r.recall_date.year <= 2026 for r in recalls)
    assert all(c.published == all(x.passed for x in checks if x.required) for c in checks)


def test_reports_read_the_published_version_and_skip_other_years(spark, odd, published):
    warehouse, _ = published
    for report in (measures.recall_counts, reports.counts_by_source, reports.top_states, analytics.vw_recalls_analysis):
        written, fresh = report(spark, warehouse), report(spark, odd)
        assert written.count() == fresh.count() and set(fresh.columns) <= set(written.columns)
    assert rows_of_spark(measures.recall_counts(spark, warehouse)) == rows_of_spark(measures.recall_counts(spark, odd))
    one_year, plan = open_star(spark, warehouse).fact_recalls.where("source = 'FDA' AND recall_year = 2020"), io.StringIO()
    with contextlib.redirect_stdout(plan):
        one_year.explain("formatted")
    filters = re.search(r"PartitionFilters: (.*)", plan.getvalue())[1]
    assert re.search(r"source#\d+ = FDA", filters) and re.search(r"recall_year#\d+ = 2020", filters)
    assert one_year.where("year(recall_date) != 2020").isEmpty()


def test_a_broken_build_leaves_the_last_version_in_place(spark, odd, published, tmp_path_factory):
    warehouse, _ = published
    before, feeds = published_versions(spark, warehouse), str(tmp_path_factory.mktemp("feeds"))
    for name in FEED_SCHEMAS:
        if name != "uk_alerts":  # this feed didn't arrive
            write_table(read_feed(spark, odd, name), table_path(feeds, name))
    checks = publish_star(spark, feeds, warehouse)
    assert [r.subject for r in checks.where("required AND NOT passed").collect()] == ["UK_FSA"]
    assert not checks.where("published").count()
    assert len(before) == 1 and published_versions(spark, warehouse) == before
    assert open_star(spark, warehouse).fact_recalls.where("source = 'UK_FSA'").count() > 0


def test_orphans_are_found(spark, published, tmp_path_factory):
    warehouse, _ = published
    star = open_star(spark, warehouse)
    folder = str(tmp_path_factory.mktemp("orphans"))
    for name in WrittenStar.TABLES[:6]:
        table = getattr(star, name)
        write_table(table.where("company_key != 1") if name == "dim_company" else table, f"{folder}/{name}")
    found = {(check, subject): observed for check, subject, observed, _, _ in check_star(WrittenStar(spark, folder))}
    assert found["orphan_keys", "company_key"] == star.fact_recalls.where(F.col("company_key") == 1).count() > 0
