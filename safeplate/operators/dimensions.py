"""Dimension builders: distinct members with dense surrogate keys.

Members are numbered with :func:`safeplate.operators.keys.number_rows`: FDA
members in landing order, the other feeds' members in sorted order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from safeplate.functions.lookups import (category_product_type, country_region, fsis_class_level, is_efta,
                                         is_eu_member, product_category, rasff_severity,
                                         rename_notification_type, uk_severity, us_severity)
from safeplate.functions.text import blank_to_null
from safeplate.operators.keys import first_of_mostly_single, first_rows, number_rows
from safeplate.sources.tables import literal_table

def dim_date(spark: SparkSession, first_year: int = 2012, last_year: int = 2026) -> DataFrame:
    """One row per day; fiscal years start in October and are named for the year they end."""
    start = f"{first_year}-01-01"
    days = spark.sql(f"SELECT explode(sequence(DATE'{start}', DATE'{last_year}-12-31', INTERVAL 1 DAY)) AS date")
    d = F.col("date")
    return days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_key"),
        d.alias("date"),
        F.year(d).alias("year"),
        (F.year(d) + F.when(F.month(d) >= 10, 1).otherwise(0)).alias("fiscal_year"),
        F.quarter(d).alias("quarter"),
        (F.floor(F.pmod(F.month(d) - 10, F.lit(12)) / 3) + 1).cast("int").alias("fiscal_quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day"),
        (F.weekday(d) + 1).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.weekofyear(d).alias("week_of_year"),
    )


def dim_company(fda: DataFrame) -> DataFrame:
    """FDA recalling firms keyed in first-seen order; the first record's city, state and country win."""
    name = F.substring("recalling_firm", 1, 200)
    rows = (fda.withColumn("company_name", name)
            .where(F.col("company_name").isNotNull() & (F.col("company_name") != "")
                   & (F.col("company_name") != "nan")))
    first = first_rows(rows, ["company_name"], ["page_id", "page_pos"])
    keyed = number_rows(first, "company_key", ["page_id", "page_pos"])
    return keyed.select(
        "company_key", "company_name", "city", "state",
        F.coalesce(blank_to_null(F.col("country")), F.lit("United States")).alias("country"),
        F.lit(None).cast("int").alias("establishment_number"))


def dim_classification(fda: DataFrame, fsis_raw: DataFrame, rasff: DataFrame, uk: DataFrame) -> DataFrame:
    """Every distinct source class (EU: type and risk pair) with US class level and severity."""
    fda_members = first_rows(fda.where(F.col("classification").isNotNull()), ["classification"],
                             ["page_id", "page_pos"])
    sev = us_severity("classification")
    fda_rows = fda_members.select(
        F.lit(1).alias("rank"), F.col("page_id").alias("page"), F.col("page_pos").alias("pos"),
        F.lit("FDA").alias("source"), F.col("classification").alias("original_classification"),
        F.col("classification").alias("usa_class_level"), F.lit(None).cast("string").alias("notification_type"),
        F.lit(None).cast("string").alias("risk_decision"), sev["level"].alias("severity_level"),
        sev["score"].alias("severity_score"))

    fsis_cls = fsis_raw.where(F.col("class").isNotNull()).select("class").distinct()
    level = fsis_class_level("class")
    sev = us_severity(level)
    fsis_rows = fsis_cls.select(
        F.lit(2).alias("rank"), F.lit(0).cast("long").alias("page"), F.lit(0).alias("pos"),
        F.lit("FSIS").alias("source"), F.col("class").alias("original_classification"),
        level.alias("usa_class_level"), F.lit(None).cast("string").alias("notification_type"),
        F.lit(None).cast("string").alias("risk_decision"), sev["level"].alias("severity_level"),
        sev["score"].alias("severity_score"))

    pairs = rasff.select(F.coalesce("classification", F.lit("unknown")).alias("t"),
                         F.coalesce("risk_decision", F.lit("unknown")).alias("r")).distinct()
    risk = F.when(F.col("r") != "unknown", F.col("r"))
    sev = rasff_severity(risk, F.col("t"))
    rasff_rows = pairs.select(
        F.lit(3).alias("rank"), F.lit(0).cast("long").alias("page"), F.lit(0).alias("pos"),
        F.lit("RASFF").alias("source"), F.col("t").alias("original_classification"),
        F.lit(None).cast("string").alias("usa_class_level"), rename_notification_type("t").alias("notification_type"),
        risk.alias("risk_decision"), sev["level"].alias("severity_level"), sev["score"].alias("severity_score"),
        F.col("r").alias("__r"))

    uk_types = uk.select("alert_type").where(F.col("alert_type").isNotNull()).distinct()
    sev = uk_severity("alert_type")
    uk_rows = uk_types.select(
        F.lit(4).alias("rank"), F.lit(0).cast("long").alias("page"), F.lit(0).alias("pos"),
        F.lit("UK_FSA").alias("source"), F.col("alert_type").alias("original_classification"),
        F.lit(None).cast("string").alias("usa_class_level"), F.col("alert_type").alias("notification_type"),
        F.lit(None).cast("string").alias("risk_decision"), sev["level"].alias("severity_level"),
        sev["score"].alias("severity_score"))

    members = (fda_rows.withColumn("__r", F.lit(""))
               .unionByName(fsis_rows.withColumn("__r", F.lit("")))
               .unionByName(rasff_rows)
               .unionByName(uk_rows.withColumn("__r", F.lit(""))))
    keyed = number_rows(members, "classification_key", ["rank", "page", "pos", "original_classification", "__r"])
    return keyed.select("classification_key", "source", "original_classification", "usa_class_level",
                        "notification_type", "risk_decision", "severity_level", "severity_score")


#: What orders the members of the product dimension.
PRODUCT_ORDER = ["rank", "page", "pos", "product_text"]


def product_members(fda: DataFrame, fsis: DataFrame, rasff: DataFrame, uk: DataFrame) -> DataFrame:
    """One member per source and 200-character product text, with name, keyword category and ``PRODUCT_ORDER``."""
    fda_first = first_of_mostly_single(
        fda.where(F.col("product_description").isNotNull() & (F.col("product_description") != ""))
        .withColumn("product_text", F.substring("product_description", 1, 200)),
        ["product_text"], ["page_id", "page_pos"])
    fda_m = fda_first.select(
        F.lit(1).alias("rank"), F.col("page_id").alias("page"), F.col("page_pos").alias("pos"),
        F.lit("FDA").alias("source"), "product_text",
        F.substring("product_description", 1, 500).alias("product_name"),
        product_category("product_description").alias("product_category"))

    fsis_text = F.substring(blank_to_null(F.col("product")), 1, 200)
    fsis_first = first_rows(fsis.withColumn("product_text", fsis_text), ["product_text"],
                            ["species", "recall_number"])
    fsis_m = fsis_first.select(
        F.lit(2).alias("rank"), F.lit(0).cast("long").alias("page"), F.lit(0).alias("pos"),
        F.lit("FSIS").alias("source"), "product_text", F.substring("product", 1, 200).alias("product_name"),
        F.coalesce(blank_to_null(F.col("species")), F.lit("Meat/Poultry")).alias("product_category"))

    rasff_text = F.substring(blank_to_null(F.col("subject")), 1, 200)
    rasff_first = first_of_mostly_single(rasff.withColumn("product_text", rasff_text).where(F.col("product_text").isNotNull()),
                             ["product_text"], ["reference"])
    nonblank_product = F.when(F.trim(F.col("product")) != "", F.substring("product", 1, 500))
    rasff_m = rasff_first.select(
        F.lit(3).alias("rank"), F.lit(0).cast("long").alias("page"), F.lit(0).alias("pos"),
        F.lit("RASFF").alias("source"), "product_text",
        F.coalesce(nonblank_product, blank_to_null(F.col("category")), F.lit("Unknown Product")).alias("product_name"),
        F.col("category").alias("product_category"))

    uk_text = F.substring(blank_to_null(F.col("product_name")), 1, 200)
    uk_first = first_rows(uk.withColumn("product_text", uk_text).where(F.col("product_text").isNotNull()),
                          ["product_text"], ["reference"])
    uk_m = uk_first.select(
        F.lit(4).alias("rank"), F.lit(0).cast("long").alias("page"), F.lit(0).alias("pos"),
        F.lit("UK_FSA").alias("source"), "product_text", F.col("product_text").alias("product_name"),
        product_category("product_text").alias("product_category"))

    return fda_m.unionByName(fsis_m).unionByName(rasff_m).unionByName(uk_m)


def dim_product(fda: DataFrame, fsis: DataFrame, rasff: DataFrame, uk: DataFrame) -> DataFrame:
    """The product members, numbered, with their product type."""
    return product_table(number_rows(product_members(fda, fsis, rasff, uk), "product_key", PRODUCT_ORDER))


def product_table(keyed: DataFrame) -> DataFrame:
    """The columns of the product dimension, from its members with ``product_key``."""
    return keyed.select("product_key", "source", "product_text", "product_name", "product_category",
                        category_product_type("product_category").alias("product_type"))


def dim_geography(fda: DataFrame, rasff: DataFrame, uk: DataFrame) -> DataFrame:
    """US states (filed under the United States), one stateless US row, then harmonized countries.

    Key order: FDA states in first-seen order; the stateless US row; EU
    notifying and origin countries (sorted); the United Kingdom when there are
    UK alerts and it is not yet present; other FDA countries (sorted).
    Names that are empty, contain a comma or are ``None`` are skipped.
    """
    from safeplate.functions.lookups import harmonize_country

    def usable(c: Column) -> Column:
        return c.isNotNull() & (c != "") & ~c.contains(",") & (c != "None")

    states = first_rows(fda.where(usable(F.col("state"))), ["state"], ["page_id", "page_pos"])
    state_rows = states.select(
        F.lit(1).alias("rank"), F.col("page_id").alias("page"), F.col("page_pos").alias("pos"),
        F.lit("United States").alias("country"), F.lit("USA").alias("country_code"), "state",
        F.lit("USA").alias("region"))
    spark = fda.sparkSession
    us_row = literal_table(
        spark, [(2, 0, 0, "United States", "USA", None, "USA")],
        "rank int, page long, pos int, country string, country_code string, state string, region string")
    eu_names = (rasff.select(F.col("notifying_country").alias("country"))
                .unionByName(rasff.select(F.col("origin").alias("country")))
                .where(usable(F.col("country"))).distinct())
    eu_rows = eu_names.select(F.lit(3).alias("rank"), F.lit(0).cast("long").alias("page"), F.lit(0).alias("pos"),
                              "country", F.lit(None).cast("string").alias("country_code"),
                              F.lit(None).cast("string").alias("state"), country_region("country").alias("region"))
    uk_row = (uk.limit(1).select(F.lit(4).alias("rank"), F.lit(0).cast("long").alias("page"), F.lit(0).alias("pos"),
                                 F.lit("United Kingdom").alias("country"), F.lit("GBR").alias("country_code"),
                                 F.lit(None).cast("string").alias("state"), F.lit("UK").alias("region"))
              .join(eu_names.where(F.col("country") == "United Kingdom"), "country", "left_anti"))
    fda_c = (fda.select(harmonize_country("country").alias("country")).where(usable(F.col("country")))
             .where(F.col("country") != "United States").distinct()
             .join(eu_names, "country", "left_anti")
             .join(uk_row.select("country"), "country", "left_anti"))
    fda_rows = fda_c.select(F.lit(5).alias("rank"), F.lit(0).cast("long").alias("page"), F.lit(0).alias("pos"),
                            "country", F.lit(None).cast("string").alias("country_code"),
                            F.lit(None).cast("string").alias("state"), country_region("country").alias("region"))
    members = (state_rows.unionByName(us_row).unionByName(eu_rows).unionByName(uk_row.select(*us_row.columns))
               .unionByName(fda_rows))
    keyed = number_rows(members, "geography_key", ["rank", "page", "pos", "country"])
    return keyed.select("geography_key", "country", "country_code", "state", "region",
                        is_eu_member("country").alias("is_eu_member"), is_efta("country").alias("is_efta"))
