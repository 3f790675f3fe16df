"""Faults that single values, changed feeds and broken writes must not cause. All rows are made up for the tests."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from safeplate.functions import dates, text
from safeplate.operators import facts, feeds
from safeplate.plans import analytics, measures
from safeplate.plans.star import RecallStar, WrittenStar
from safeplate.sources.landing import scan_json_feed
from safeplate.sources.tables import FEED_SCHEMAS


def test_changed_feed_is_loaded_again(spark, sf001, tmp_path):
    feed = spark.read.parquet(f"{sf001}/fda_enforcement.parquet")
    feed.write.parquet(f"{tmp_path}/fda_enforcement.parquet")
    before = RecallStar(spark, str(tmp_path)).fda.count()
    feed.where("page_id % 2 = 0").write.mode("overwrite").parquet(f"{tmp_path}/fda_enforcement.parquet")
    assert RecallStar(spark, str(tmp_path)).fda.count() < before


def test_absurd_numbers_become_null(spark):
    ages = spark.createDataFrame([("99999999999", "year"), ("24", "months")], "a string, u string")
    assert [r[0] for r in ages.select(feeds.age_in_years(F.col("a"), F.col("u"))).collect()] == [None, 2]
    outbreak = {f.name: None for f in FEED_SCHEMAS["cdc_outbreaks"]} | {
        "snapshot": "cdc_nors_2024", "cdcid": "1", "primary_mode": "Food", "year": "999999"}
    row = feeds.load_cdc_outbreaks(spark.createDataFrame([outbreak], FEED_SCHEMAS["cdc_outbreaks"])).first()
    assert row.year == 999999 and row.date_key is None


def test_half_a_pound_counts_as_zero(spark):
    cells = spark.createDataFrame([("fsis_species_2012_2024.xlsx", 13, 1, "0.5", True)],
                                  "file string, row int, col int, text string, is_number boolean")
    assert facts.fact_fsis_species(cells).where("year = 2012 and pounds_recalled = 0").count() == 1


def test_times_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame([("14-03-2021 02:30:00", "2021-03-14T02:30:00Z", "31-02-2021 00:00:00")], "a string, b string, c string")
        found = row.select(dates.parse_current_notification_date("a"), dates.parse_alert_created("b"),
                           dates.parse_current_notification_date("c")).first()
        assert tuple(found) == (dt.datetime(2021, 3, 14, 2, 30), dt.datetime(2021, 3, 14, 2, 30), None)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_only_json_arrays_are_unpacked_from_labels(spark):
    labels = spark.createDataFrame([("[Wales",), ('["England", "Wales"]',), ("Scotland",)], "l string")
    assert [r[0] for r in labels.select(text.first_json_label("l")).collect()] == ["[Wales", "England", "Scotland"]


def test_broken_page_fails_the_load(spark, tmp_path):
    (tmp_path / "page.json").write_text('{"results": [{"recall_number": "F-1"}')
    with pytest.raises(Exception, match="not a JSON document"):
        scan_json_feed(spark, str(tmp_path), FEED_SCHEMAS["alert_ledger"]).collect()


def test_written_warehouse_opens_without_the_feeds(spark, sf001, tmp_path):
    shutil.copytree(sf001, tmp_path / "feeds")
    built = {r.name: r.row_count for r in analytics.register_star(spark, f"{tmp_path}/feeds", f"{tmp_path}/star").collect()}
    (tmp_path / "feeds").rename(tmp_path / "gone")
    names = analytics.open_warehouse(spark, f"{tmp_path}/star")
    assert {n: spark.table(n).count() for n in names} == built and len(names) == 12
    assert built["fact_recalls"] == built["vw_recalls_analysis"] > 0
    assert WrittenStar(spark, f"{tmp_path}/none").outbreaks.count() == 0


def test_year_over_year_by_source_adds_up(spark, sf001):
    apart = measures.recalls_yoy(spark, sf001, "year", by=["source"]).groupBy("year").agg(F.sum("recalls").alias("recalls"))
    whole = measures.recalls_yoy(spark, sf001, "year").select("year", "recalls")
    assert sorted(map(tuple, apart.collect())) == sorted(map(tuple, whole.collect()))
