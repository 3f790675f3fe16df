"""Conforming each landed feed into a clean table.

Every function takes the raw DataFrame of a feed and returns a DataFrame;
none of them collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safeplate.functions import vocab
from safeplate.functions.dates import (date_key, parse_alert_created, parse_current_notification_date,
                                       parse_legacy_notification_date, parse_recall_date)
from safeplate.functions.lookups import (fsis_class_level, harmonize_country, industry_product_type,
                                         uk_alert_type, us_severity)
from safeplate.functions.text import blank_to_null, first_json_label, strip_ws
from safeplate.operators.keys import first_of_mostly_single

FDA_COLUMNS = ["recall_number", "event_id", "classification", "recall_date", "date_key", "product_description",
               "reason_for_recall", "recalling_firm", "city", "state", "country", "distribution_pattern",
               "page_id", "page_pos"]


def fda_first_food(raw: DataFrame) -> DataFrame:
    """First landed row of each recall number (by page, then position), food products only, dates parsed.

    Keeps every raw column except ``openfda``.  Repeated pages and recall
    numbers that come again on later pages change nothing.
    """
    first = first_of_mostly_single(raw.drop("openfda"), ["recall_number"], ["page_id", "page_pos"])
    recall_date = F.coalesce(parse_recall_date("recall_initiation_date"), parse_recall_date("report_date"))
    return (first.where(F.col("product_type") == "Food")
            .withColumn("recall_date", recall_date)
            .withColumn("date_key", date_key("recall_date")))


def load_fda_enforcement(raw: DataFrame) -> DataFrame:
    """The cleaned FDA food-recall table."""
    return fda_first_food(raw).select(*FDA_COLUMNS)


def load_fsis_recalls(raw: DataFrame) -> DataFrame:
    """FSIS worksheet rows with parsed dates, normalized class levels and severity; repeats stay."""
    level = fsis_class_level("class")
    sev = us_severity(level)
    return raw.select(
        "recall_number",
        parse_recall_date("open_date").alias("recall_date"),
        date_key(parse_recall_date("open_date")).alias("date_key"),
        F.col("class").alias("original_class"),
        level.alias("usa_class_level"),
        sev["level"].alias("severity_level"),
        sev["score"].alias("severity_score"),
        F.substring("product", 1, 200).alias("product"),
        "species",
        "problem_type",
    )


HAZARD_PATTERN = r"^(.+?)\s*-\s*\{(.+?)\}"


def split_hazards(col: str = "hazards"):
    """Columns (substance, hazard_category) of a ``substance - {category}`` text; first hazard only."""
    h = F.col(col)
    matched = h.rlike(HAZARD_PATTERN)
    substance = F.when(matched, strip_ws(F.regexp_extract(h, HAZARD_PATTERN, 1))).otherwise(h)
    category = F.when(matched, strip_ws(F.regexp_extract(h, HAZARD_PATTERN, 2)))
    return substance, category


#: The older EU layout counts from the first of these days up to the second, the current one from there on.
LEGACY_FROM = "2012-01-01"
CURRENT_FROM = "2021-01-01"
RASFF_COLUMNS = ["reference", "layout", "date", "notifying_country", "origin", "classification", "risk_decision",
                 "subject", "product", "category", "distribution", "action_taken", "substance", "hazard_category"]


def conform_rasff_legacy(legacy: DataFrame) -> DataFrame:
    d = parse_legacy_notification_date("date")
    return (legacy.withColumn("date", d)
            .where((F.col("date") >= LEGACY_FROM) & (F.col("date") < CURRENT_FROM))
            .select("reference", F.lit("legacy").alias("layout"), "date",
                    F.col("notifying").alias("notifying_country"), "origin", "type",
                    F.col("type2").alias("classification"), F.lit(None).cast("string").alias("risk_decision"),
                    "subject", "product", F.col("product_category").alias("category"),
                    F.col("distribution_status").alias("distribution"), "action_taken",
                    F.col("substance_finding").alias("substance"), "hazard_category"))


def conform_rasff_current(current: DataFrame) -> DataFrame:
    substance, category = split_hazards("hazards")
    return (current.withColumn("date", parse_current_notification_date("date"))
            .where(F.col("date") >= CURRENT_FROM)
            .select("reference", F.lit("current").alias("layout"), "date", "notifying_country", "origin", "type",
                    "classification", "risk_decision", "subject", F.lit(None).cast("string").alias("product"),
                    "category", "distribution", F.lit(None).cast("string").alias("action_taken"),
                    substance.alias("substance"), category.alias("hazard_category")))


def load_rasff_notifications(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Both EU worksheet layouts as one food-notification table, split at 1 January 2021."""
    merged = conform_rasff_legacy(legacy).unionByName(conform_rasff_current(current))
    return (merged.where(F.lower("type") == "food")
            .withColumn("notifying_country", harmonize_country("notifying_country"))
            .withColumn("origin", harmonize_country("origin"))
            .select(*RASFF_COLUMNS))


def load_uk_alerts(items: DataFrame) -> DataFrame:
    """One row per UK alert with product, risk, allergens, countries and alert type."""
    first_product = F.try_element_at(F.col("product_details"), F.lit(1))["product_name"]
    risks = F.filter(F.transform(F.coalesce("problem", F.array()), lambda p: p["risk_statement"]),
                     lambda r: r.isNotNull() & (r != ""))
    allergens = F.filter(
        F.flatten(F.transform(F.coalesce("problem", F.array()),
                              lambda p: F.transform(F.coalesce(p["allergen"], F.array()), lambda a: a["label"]))),
        lambda x: x.isNotNull())
    countries = F.filter(F.transform(F.coalesce("country", F.array()), lambda c: first_json_label(c["label"])),
                         lambda x: x.isNotNull() & (x != ""))
    return items.select(
        F.col("notation").alias("reference"),
        parse_alert_created("created").alias("date"),
        "title",
        "alert_url",
        uk_alert_type("type").alias("alert_type"),
        F.coalesce(blank_to_null(first_product), F.col("short_title")).alias("product_name"),
        F.when(F.size(risks) > 0, F.element_at(risks, -1)).alias("risk_statement"),
        F.when(F.size(allergens) > 0, F.array_join(allergens, ", ")).alias("allergens"),
        F.when(F.size(countries) > 0, F.array_join(countries, ", ")).otherwise("United Kingdom").alias("countries"),
        first_json_label(F.col("status")["label"]).alias("status"),
    )


def latest_snapshot_name(raw: DataFrame) -> DataFrame:
    """One row with the name of the newest landed outbreak snapshot; null if there is none."""
    eligible = F.col("snapshot").startswith("cdc_nors_") & ~F.col("snapshot").contains("validation")
    return raw.where(eligible).agg(F.max("snapshot").alias("snapshot"))


def latest_snapshot_rows(raw: DataFrame) -> DataFrame:
    """Rows of the newest landed outbreak snapshot (validation files ignored).

    The snapshot name is found by a one-row aggregate that is broadcast back,
    so the choice is made on the cluster without collecting anything.
    """
    return raw.join(F.broadcast(latest_snapshot_name(raw)), "snapshot", "left_semi")


def _count(col: str):
    return F.coalesce(strip_ws(F.col(col)).try_cast("bigint"), F.lit(0)).cast("bigint")


def load_cdc_outbreaks(raw: DataFrame) -> DataFrame:
    """Outbreak fact rows of the latest snapshot: food outbreaks, typed counts, month defaults, date keys."""
    year = strip_ws(F.col("year")).try_cast("int")
    month = F.coalesce(strip_ws(F.col("month")).try_cast("int"), F.lit(1))
    return (latest_snapshot_rows(raw).where(F.col("primary_mode") == "Food")
            .select(
                F.col("cdcid").alias("outbreak_id"),
                year.alias("year"),
                month.alias("month"),
                F.when(year.isNotNull() & (year != 0), year.cast("long") * 10000 + month.cast("long") * 100 + 1).try_cast("int").alias("date_key"),
                "state",
                _count("illnesses").alias("illnesses"),
                _count("hospitalizations").alias("hospitalizations"),
                _count("deaths").alias("deaths"),
                F.col("etiology").alias("pathogen"),
                F.substring("serotype_or_genotype", 1, 200).alias("serotype"),
                F.substring("food_vehicle", 1, 200).alias("food_vehicle"),
                F.substring("ifsac_category", 1, 200).alias("ifsac_category"),
                F.substring("setting", 1, 200).alias("setting"),
                F.substring("primary_mode", 1, 100).alias("primary_mode"),
            ))


def caers_food_reports(reports: DataFrame) -> DataFrame:
    """Adverse-event reports about food: some product, and a first product that is not a cosmetic."""
    first = F.get(F.col("products"), 0)
    return (reports.where(F.coalesce(F.array_size("products"), F.lit(0)) > 0)
            .where(~F.coalesce(first["industry_name"], F.lit("")).contains("Cosmetic")))


def age_in_years(age_col, unit_col):
    """Whole years from an age and its unit; months /12, days /365, any other unit is years."""
    age = strip_ws(age_col).try_cast("double")
    valid = age.isNotNull() & ~F.isnan(age) & (age > 0) & (age < float("inf"))
    unit = F.lower(unit_col)
    years = (F.when(unit.contains("month"), age / 12)
             .when(unit.contains("day"), age / 365)
             .otherwise(age))
    return F.when(valid, F.when(years >= 0, F.floor(years)).otherwise(F.ceil(years))).try_cast("int")


def report_date(created: Column) -> Column:
    """Day of an adverse-event report: a real date written as ``yyyyMMdd``, else null."""
    return F.when(created.rlike(r"^\d{8}$"), parse_recall_date(created))


def severe_outcome(outcomes: Column) -> Column:
    """Whether a report's outcomes name a hospital stay, a danger to life or a death."""
    severe = F.lit(["Hospitalization", "Life Threatening", "Death"])
    return F.coalesce(F.arrays_overlap(outcomes, severe), F.lit(False))


ADVERSE_COLUMNS = ["report_number", "date_key", "year", "month", "industry_code", "industry_category",
                   "product_type", "product_name", "consumer_age", "consumer_gender",
                   *[name for name, _ in vocab.OUTCOME_FLAGS], "reaction_count", "outcome_count"]


def adverse_events(reports: DataFrame) -> DataFrame:
    """One adverse-event fact row per food report row."""
    first = F.get(F.col("products"), 0)
    d = F.col("date_created")
    dk = date_key(report_date(d))
    flags = [F.coalesce(F.array_contains("outcomes", text), F.lit(False)).alias(name)
             for name, text in vocab.OUTCOME_FLAGS]
    return caers_food_reports(reports).select(
        "report_number",
        F.when((dk >= 20120101) & (dk <= 20261231), dk).alias("date_key"),
        F.when(F.length(d) >= 8, F.substring(d, 1, 4).try_cast("int")).alias("year"),
        F.when(F.length(d) >= 6, F.substring(d, 5, 2).try_cast("int")).alias("month"),
        first["industry_code"].alias("industry_code"),
        first["industry_name"].alias("industry_category"),
        industry_product_type(first["industry_name"]).alias("product_type"),
        first["name_brand"].alias("product_name"),
        age_in_years(F.col("consumer.age"), F.col("consumer.age_unit")).alias("consumer_age"),
        F.col("consumer.gender").alias("consumer_gender"),
        *flags,
        F.coalesce(F.array_size("reactions"), F.lit(0)).cast("int").alias("reaction_count"),
        F.coalesce(F.array_size("outcomes"), F.lit(0)).cast("int").alias("outcome_count"),
    )


FSIS_API_FIELDS = {
    "field_recall_number": "recall_id",
    "field_recall_date": "recall_date",
    "field_product_items": "product_name",
    "field_establishment": "company_name",
    "field_recall_reason": "reason_for_recall",
    "field_recall_classification": "class_level",
    "field_states": "distribution_scope",
    "field_year": "year",
}


def fsis_api_recalls(records: DataFrame) -> DataFrame:
    """English records of the JSON layout that are recalls, not public health alerts."""
    return (records.where(F.col("langcode").eqNullSafe("English"))
            .where(~F.col("field_recall_type").eqNullSafe("Public Health Alert")))


def conform_fsis_api(records: DataFrame) -> DataFrame:
    """The JSON form of the FSIS recall feed: English records only, public health alerts dropped, fields renamed."""
    return fsis_api_recalls(records).select(*[F.col(src).alias(dst) for src, dst in FSIS_API_FIELDS.items()])


def merge_fsis_feeds(worksheet: DataFrame, records: DataFrame) -> DataFrame:
    """One row per meat or poultry recall number of the worksheet or the JSON layout.

    Each value comes from the worksheet if it has one, else from the JSON layout, the only one with companies and
    states. Null, blank text and ``nan`` are no value. If rows of one layout disagree, the lowest value counts: the
    earliest date, the most severe class, the first text. Each number is reduced before rows move, so one that is
    listed very often costs no more than others.
    """
    def side(rows: DataFrame, name: str, number: str, day: str, level: str, texts: dict[str, str]) -> DataFrame:
        known = {c: F.when(~strip_ws(c).isin("", "nan"), F.col(c)) for c in [day, level, *texts.values()]}
        level_name = fsis_class_level(strip_ws(known[level]))
        values = [parse_recall_date(known[day]).alias("recall_date"),
                  F.when(level_name.isin("Class I", "Class II", "Class III"), level_name).alias("usa_class_level"),
                  *[known[c].alias(alias) for alias, c in texts.items()]]
        return rows.select(F.col(number).alias("recall_number"), F.struct(*values).alias(name))

    listed = side(worksheet, "sheet", "recall_number", "open_date", "class", {"product": "product", "reason": "problem_type"})
    kept = fsis_api_recalls(records)
    fed = side(kept, "feed", "field_recall_number", "field_recall_date", "field_recall_classification",
               {"product": "field_product_items", "reason": "field_recall_reason", "company": "field_establishment",
                "states": "field_states"})
    shared = ["recall_date", "usa_class_level", "product", "reason"]
    return (listed.unionByName(fed, allowMissingColumns=True).groupBy("recall_number").agg(
        (F.count("sheet") > 0).alias("in_worksheet"), (F.count("feed") > 0).alias("in_feed"),
        *[F.coalesce(F.min(f"sheet.{c}"), F.min(f"feed.{c}")).alias(c) for c in shared],
        *[F.min(f"feed.{c}").alias(c) for c in ["company", "states"]]))
