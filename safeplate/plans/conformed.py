"""Jobs that expose the conformed feeds, lookups and warehouse tables.

Each job takes the Spark session and the folder of landed feeds and returns
a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safeplate.functions.lookups import (category_product_type, country_region, harmonize_country,
                                         industry_product_type, is_efta, is_eu_member, product_category,
                                         rasff_severity, rename_notification_type, uk_severity, us_severity)
from safeplate.operators import feeds
from safeplate.operators.facts import FACT_RECALL_COLUMNS
from safeplate.plans.star import RecallStar
from safeplate.sources.scratch import work_dir
from safeplate.sources.tables import read_feed, write_table


def load_fda_enforcement(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write cleaned FDA food recalls as ``fda_enforcement``: first landing of each recall number, dates parsed."""
    return _written(spark, RecallStar(spark, root).fda.select(*feeds.FDA_COLUMNS), "fda_enforcement", out)


def load_fsis_recalls(spark: SparkSession, root: str) -> DataFrame:
    return RecallStar(spark, root).fsis


def conform_fsis_api(spark: SparkSession, root: str) -> DataFrame:
    """US meat and poultry recalls from the feed's JSON layout, without translations and public health alerts."""
    return feeds.conform_fsis_api(read_feed(spark, root, "fsis_api_records"))


def merge_fsis_feeds(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the US meat and poultry recalls of both feed layouts, one row each, as ``fsis_recalls_merged``."""
    merged = feeds.merge_fsis_feeds(read_feed(spark, root, "fsis_recalls"), read_feed(spark, root, "fsis_api_records"))
    return _written(spark, merged, "fsis_recalls_merged", out)


def load_rasff_notifications(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the notifications of both EU layouts as ``rasff_notifications``."""
    return _written(spark, RecallStar(spark, root).rasff, "rasff_notifications", out)


def load_uk_alerts(spark: SparkSession, root: str) -> DataFrame:
    return RecallStar(spark, root).uk


def load_cdc_outbreaks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the outbreaks of the latest snapshot as ``fact_health_impact``, unless there are none."""
    outbreaks = RecallStar(spark, root).outbreaks
    return outbreaks if outbreaks.isEmpty() else _written(spark, outbreaks, "fact_health_impact", out)


def stage_recalls(spark: SparkSession, root: str) -> DataFrame:
    return RecallStar(spark, root).staged


def classify_recall_reasons(spark: SparkSession, root: str) -> DataFrame:
    return RecallStar(spark, root).classified.select(
        "source", "recall_id", "reason", "recall_category", "recall_group", "recall_subgroup")


def harmonize_countries(spark: SparkSession, root: str) -> DataFrame:
    """Every raw country spelling of the FDA and EU feeds with its harmonized name, region and flags."""
    raw = (read_feed(spark, root, "fda_enforcement").select(F.col("country").alias("raw_country"))
           .unionByName(read_feed(spark, root, "rasff_legacy", required=False)
                        .select(F.col("notifying").alias("raw_country")))
           .unionByName(read_feed(spark, root, "rasff_legacy", required=False)
                        .select(F.col("origin").alias("raw_country")))
           .unionByName(read_feed(spark, root, "rasff_current", required=False)
                        .select(F.col("notifying_country").alias("raw_country")))
           .unionByName(read_feed(spark, root, "rasff_current", required=False)
                        .select(F.col("origin").alias("raw_country"))))
    distinct = raw.where(F.col("raw_country").isNotNull()).distinct()
    country = harmonize_country("raw_country")
    return distinct.select("raw_country", country.alias("country"), country_region(country).alias("region"),
                           is_eu_member(country).alias("is_eu_member"), is_efta(country).alias("is_efta"))


def severity_us(spark: SparkSession, root: str) -> DataFrame:
    """US class level and severity of every FDA and FSIS recall record."""
    star = RecallStar(spark, root)
    sev = us_severity("classification")
    fda = star.fda.select(F.lit("FDA").alias("source"), F.col("recall_number").alias("recall_id"),
                          F.col("classification").alias("usa_class_level"), sev["level"].alias("severity_level"),
                          sev["score"].alias("severity_score"))
    fsis = star.fsis.select(F.lit("FSIS").alias("source"), F.col("recall_number").alias("recall_id"),
                            "usa_class_level", "severity_level", "severity_score")
    return fda.unionByName(fsis)


def severity_rasff(spark: SparkSession, root: str) -> DataFrame:
    """Severity of every EU notification, by risk decision and then notification type."""
    sev = rasff_severity("risk_decision", "classification")
    return RecallStar(spark, root).rasff.select(
        "reference", rename_notification_type("classification").alias("notification_type"),
        sev["level"].alias("severity_level"), sev["score"].alias("severity_score"))


def uk_alert_types(spark: SparkSession, root: str) -> DataFrame:
    """Alert type and severity of every UK alert."""
    uk = RecallStar(spark, root).uk
    sev = uk_severity("alert_type")
    return uk.select("reference", "alert_type", sev["level"].alias("severity_level"),
                     sev["score"].alias("severity_score"))


def categorize_products(spark: SparkSession, root: str) -> DataFrame:
    """Keyword product category of every distinct FDA description and UK product name."""
    star = RecallStar(spark, root)
    texts = (star.fda.select(F.col("product_description").alias("text"))
             .unionByName(star.uk.select(F.col("product_name").alias("text")))
             .where(F.col("text").isNotNull()).distinct())
    return texts.select("text", product_category("text").alias("product_category"))


def product_types(spark: SparkSession, root: str) -> DataFrame:
    """Product type of every product category of the product dimension."""
    cats = RecallStar(spark, root).dim_product.select("product_category").distinct()
    return cats.select("product_category", category_product_type("product_category").alias("product_type"))


def industry_types(spark: SparkSession, root: str) -> DataFrame:
    """Product type of every adverse-event industry name (first product of each report)."""
    reports = read_feed(spark, root, "caers_reports")
    names = reports.select(F.get(F.col("products"), 0)["industry_name"].alias("industry_name")).distinct()
    return names.select("industry_name", industry_product_type("industry_name").alias("product_type"))


def caers_age_years(spark: SparkSession, root: str) -> DataFrame:
    reports = read_feed(spark, root, "caers_reports")
    return reports.select("report_number", feeds.age_in_years(F.col("consumer.age"), F.col("consumer.age_unit"))
                          .alias("consumer_age"))


def split_rasff_hazards(spark: SparkSession, root: str) -> DataFrame:
    """First substance and hazard category of each current-layout EU hazards text."""
    current = read_feed(spark, root, "rasff_current", required=False).where(F.col("hazards").isNotNull())
    substance, category = feeds.split_hazards("hazards")
    return current.select("reference", substance.alias("substance"), category.alias("hazard_category"))


def dim_company(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _written(spark, RecallStar(spark, root).dim_company, "dim_company", out)


def dim_product(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _written(spark, RecallStar(spark, root).dim_product, "dim_product", out)


def dim_classification(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _written(spark, RecallStar(spark, root).dim_classification, "dim_classification", out)


def dim_geography(spark: SparkSession, root: str) -> DataFrame:
    return RecallStar(spark, root).dim_geography


def fact_recalls(spark: SparkSession, root: str) -> DataFrame:
    return RecallStar(spark, root).fact_recalls.select(*FACT_RECALL_COLUMNS)


def _written(spark: SparkSession, df: DataFrame, name: str, out: str | None) -> DataFrame:
    """``df`` written as the table ``name`` under ``out``, or under a new shared folder, and read back."""
    path = f"{(out or work_dir(spark, 'facts')).rstrip('/')}/{name}"
    write_table(df, path)
    return spark.read.parquet(path)


def build_fact_adverse_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Number the food adverse-event reports, write them as ``fact_adverse_events`` and return their columns."""
    fact = _written(spark, RecallStar(spark, root).fact_adverse_events, "fact_adverse_events", out)
    return fact.select(*feeds.ADVERSE_COLUMNS)


def build_fact_fsis_species(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write FSIS recalls and pounds per year and species as ``fact_fsis_species``."""
    return _written(spark, RecallStar(spark, root).fact_fsis_species, "fact_fsis_species", out)


def fsis_year_totals(spark: SparkSession, root: str) -> DataFrame:
    return RecallStar(spark, root).fsis_year_totals


def build_fact_yearly_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write recall counts per year, source and hazard as ``fact_yearly_summary``."""
    return _written(spark, RecallStar(spark, root).fact_yearly_summary, "fact_yearly_summary", out)
