"""Analyses across feeds: hazards, outbreaks, adverse events, firms and the denormalized views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from safeplate.functions.classify import classify_reasons
from safeplate.functions.dates import parse_alert_created, parse_recall_date
from safeplate.functions.lookups import industry_product_type, rasff_severity
from safeplate.functions.text import strip_ws
from safeplate.operators import feeds
from safeplate.plans.reports import _year
from safeplate.plans.star import RecallStar, WrittenStar, open_star
from safeplate.sources.scratch import work_dir
from safeplate.sources.tables import read_feed


def fda_hazards_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Which hazards cause FDA food recalls each year, and how many of them are Class I."""
    c = RecallStar(spark, root).classified.where((F.col("source") == "FDA") & F.col("date_key").isNotNull())
    return c.groupBy(_year().alias("year"), "recall_group").agg(
        F.count(F.lit(1)).alias("recall_count"),
        F.count_if(F.col("class_text") == "Class I").alias("class1_count"))


def pathogen_recalls_vs_outbreaks(spark: SparkSession, root: str) -> DataFrame:
    """Per year and pathogen: biological-contamination recalls next to food outbreaks and their illnesses."""
    star = RecallStar(spark, root)
    bio = "Biological Contamination"
    recalls = (star.classified.where((F.col("recall_group") == bio) & F.col("date_key").isNotNull())
               .groupBy(_year().alias("year"), F.col("recall_subgroup").alias("pathogen"))
               .agg(F.count(F.lit(1)).alias("recalls")))
    o = classify_reasons(star.outbreaks.select("year", "pathogen", "illnesses").withColumnRenamed("pathogen", "etiology"),
                         "etiology", prefix="p_")
    outbreaks = (o.where((F.col("p_group") == bio) & F.col("year").isNotNull())
                 .groupBy("year", F.col("p_subgroup").alias("pathogen"))
                 .agg(F.count(F.lit(1)).alias("outbreaks"), F.sum("illnesses").alias("illnesses")))
    return (recalls.join(outbreaks, ["year", "pathogen"], "full")
            .select("year", "pathogen", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                          for c in ["recalls", "outbreaks", "illnesses"]]))


def rasff_origin_hazard_matrix(spark: SparkSession, root: str) -> DataFrame:
    """EU notifications by origin and hazard category, with the number judged high severity."""
    r = RecallStar(spark, root).rasff
    sev = rasff_severity("risk_decision", "classification")["level"]
    return (r.groupBy("origin", "hazard_category")
            .agg(F.count(F.lit(1)).alias("notifications"), F.count_if(sev == "High").alias("high_severity"))
            .withColumn("share_high", F.col("high_severity") / F.col("notifications")))


def adverse_outcome_totals(spark: SparkSession, root: str) -> DataFrame:
    """Food adverse-event reports and the number with each serious outcome."""
    a = RecallStar(spark, root).adverse_events
    return a.agg(F.count(F.lit(1)).alias("report_count"),
                 F.count_if("has_hospitalization").alias("hospitalizations"),
                 F.count_if("has_emergency_room").alias("emergency_room_visits"),
                 F.count_if("has_death").alias("deaths"),
                 F.count_if("has_life_threatening").alias("life_threatening"),
                 F.count_if("has_disability").alias("disabilities"),
                 F.count_if("has_allergic_reaction").alias("allergic_reactions"))


def adverse_distributions(spark: SparkSession, root: str, top_industries: int = 10,
                          from_year: int = 2015) -> DataFrame:
    """Adverse-event report counts by industry (top ten), product type, year and gender."""
    a = RecallStar(spark, root).adverse_events
    long = a.select(
        F.col("industry_category").alias("industry"), "product_type",
        F.when(F.col("year") >= from_year, F.col("year").cast("string")).alias("year"),
        F.col("consumer_gender").alias("gender"),
    ).unpivot([], ["industry", "product_type", "year", "gender"], "dimension", "value")
    counts = long.where(F.col("value").isNotNull()).groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("report_count"))
    rn = F.row_number().over(Window.partitionBy("dimension").orderBy(F.desc("report_count"), "value"))
    return (counts.withColumn("__rn", rn)
            .where((F.col("dimension") != "industry") | (F.col("__rn") <= top_industries)).drop("__rn"))


def adverse_events_by_product_type_year(spark: SparkSession, root: str) -> DataFrame:
    """Adverse-event reports by product type and year with serious outcomes and mean reactions."""
    a = RecallStar(spark, root).adverse_events
    return a.groupBy("product_type", "year").agg(
        F.count(F.lit(1)).alias("reports"), F.count_if("has_hospitalization").alias("hospitalizations"),
        F.count_if("has_death").alias("deaths"), F.count_if("has_emergency_room").alias("emergency_room_visits"),
        F.avg("reaction_count").alias("mean_reactions"))


def caers_top_reactions(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most reported reactions per product type (each reaction once per report row)."""
    reports = feeds.caers_food_reports(read_feed(spark, root, "caers_reports"))
    typed = reports.select(industry_product_type(F.get(F.col("products"), 0)["industry_name"]).alias("product_type"),
                           F.explode(F.array_distinct(F.col("reactions"))).alias("reaction"))
    counts = typed.where(F.col("reaction").isNotNull()).groupBy("product_type", "reaction").agg(
        F.count(F.lit(1)).alias("reports"))
    rank = F.row_number().over(Window.partitionBy("product_type").orderBy(F.desc("reports"), "reaction"))
    return (counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
            .select("product_type", "rank", "reaction", "reports"))


def reaction_signals(reports: DataFrame) -> DataFrame:
    """Reactions that ``reports`` name unusually often for a product type, by the proportional reporting ratio.

    ``reports`` has ``report_number``, ``product_type`` and ``reactions``. Rows with the same number are copies, and a
    reaction counts once per report. The ratio is null if no report of another type names the reaction.
    """
    named = F.array_except("reactions", F.array(F.lit(None).cast("string")))  # without nulls and repeats
    # one more entry, null, stands for the report itself
    entries = F.concat(F.coalesce(named, F.array().cast("array<string>")), F.array(F.lit(None).cast("string")))
    counts = (reports.dropDuplicates(["report_number"]).select("product_type", F.explode(entries).alias("reaction"))
              .groupBy("product_type", "reaction").agg(F.count("*").alias("reports")))
    types = counts.where("reaction is null").select(F.col("product_type").alias("__type"), F.col("reports").alias("type_reports"))
    everywhere = types.agg(F.sum("type_reports").alias("all_reports"))
    named_by = F.sum("reports").over(Window.partitionBy("reaction"))
    out = (counts.where("reaction is not null").withColumn("reaction_reports", named_by)
           .join(types, F.col("product_type").eqNullSafe(F.col("__type"))).crossJoin(F.broadcast(everywhere)))  # one row
    elsewhere = F.try_divide(F.col("reaction_reports") - F.col("reports"), F.col("all_reports") - F.col("type_reports"))
    return out.select("product_type", "reaction", "reports", "type_reports", "reaction_reports", "all_reports",
                      F.try_divide(F.col("reports") / F.col("type_reports"), elsewhere).alias("prr"))


def adverse_reaction_signals(spark: SparkSession, root: str) -> DataFrame:
    """Reactions reported unusually often for each product type, over all food adverse-event reports."""
    reports = feeds.caers_food_reports(read_feed(spark, root, "caers_reports"))
    product_type = industry_product_type(F.get(F.col("products"), 0)["industry_name"])
    return reaction_signals(reports.select("report_number", product_type.alias("product_type"), "reactions"))


def firm_recall_history(spark: SparkSession, root: str) -> DataFrame:
    """Recall history of every FDA recalling firm."""
    fda = RecallStar(spark, root).fda
    name = F.substring("recalling_firm", 1, 200)
    df = fda.withColumn("company_name", name).where(
        F.col("company_name").isNotNull() & (F.col("company_name") != "") & (F.col("company_name") != "nan"))
    return df.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("recalls"), F.count_distinct("event_id").alias("events"),
        F.count_if(F.col("classification") == "Class I").alias("class1_recalls"),
        F.min("recall_date").alias("first_recall_date"), F.max("recall_date").alias("last_recall_date"))


def recall_report_lag(spark: SparkSession, root: str) -> DataFrame:
    """Days from recall initiation to enforcement report, per initiation year and class."""
    fda = RecallStar(spark, root).fda
    init = parse_recall_date("recall_initiation_date")
    rep = parse_recall_date("report_date")
    df = fda.select(init.alias("init"), rep.alias("rep"), "classification").where(
        F.col("init").isNotNull() & F.col("rep").isNotNull())
    lag = F.datediff("rep", "init")
    return df.groupBy(F.year("init").alias("year"), "classification").agg(
        F.count(F.lit(1)).alias("records"), F.avg(lag).alias("mean_lag_days"), F.max(lag).cast("int").alias("max_lag_days"))


def uk_allergen_trends(spark: SparkSession, root: str) -> DataFrame:
    """UK alerts per year naming each allergen."""
    uk = read_feed(spark, root, "uk_alerts", required=False)
    labels = F.flatten(F.transform(F.coalesce("problem", F.array()),
                                   lambda p: F.transform(F.coalesce(p["allergen"], F.array()),
                                                         lambda a: strip_ws(a["label"]))))
    df = uk.select("notation", F.year(parse_alert_created("created")).alias("year"),
                   F.explode(labels).alias("allergen"))
    df = df.where(F.col("year").isNotNull() & F.col("allergen").isNotNull() & (F.col("allergen") != ""))
    return df.groupBy("year", "allergen").agg(F.count_distinct("notation").alias("alerts"))


def approx_distinct_firms_by_year(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct FDA recalling firms per year (HyperLogLog++), with exact record counts."""
    fda = RecallStar(spark, root).fda.where(F.col("date_key").isNotNull())
    return fda.groupBy(_year().alias("year")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("recalling_firm", rsd).cast("double").alias("firms_estimate"))


def outbreak_size_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of illnesses per outbreak for each pathogen."""
    o = RecallStar(spark, root).outbreaks.where(F.col("pathogen").isNotNull())
    return o.groupBy("pathogen").agg(
        F.count(F.lit(1)).alias("outbreaks"),
        F.percentile_approx("illnesses", 0.5, accuracy).cast("bigint").alias("median_illnesses"),
        F.percentile_approx("illnesses", 0.9, accuracy).cast("bigint").alias("p90_illnesses"))


def severity_mix_by_source_year(spark: SparkSession, root: str) -> DataFrame:
    """Share of each severity level among the recalls of a source and year."""
    s = RecallStar(spark, root).staged_classes
    counts = s.groupBy("source", _year().alias("year"), "severity_level").agg(F.count(F.lit(1)).alias("records"))
    total = F.sum("records").over(Window.partitionBy("source", "year"))
    return counts.withColumn("share", F.col("records") / total)


# ---- views ---------------------------------------------------------------

def vw_recalls_analysis(spark: SparkSession, root: str, register: bool = True) -> DataFrame:
    """The recall fact joined to geography in two roles, classification, product, company and calendar."""
    return recalls_view(open_star(spark, root), register)


def recalls_view(star: RecallStar | WrittenStar, register: bool = True) -> DataFrame:
    """The denormalized recall view over a warehouse that is built or opened."""
    geo = star.dim_geography
    place = geo.select(F.col("geography_key"), F.col("country"), F.col("country_code"), F.col("state"),
                       F.col("region"), F.col("is_eu_member"), F.col("is_efta"))
    origin = geo.select(F.col("geography_key").alias("origin_geography_key"),
                        F.col("country").alias("origin_country"), F.col("region").alias("origin_region"))
    cls = star.dim_classification.select(
        "classification_key", "original_classification", "usa_class_level",
        F.lit(None).cast("boolean").alias("is_public_health_alert"), "notification_type", "risk_decision",
        "severity_level", "severity_score")
    prod = star.dim_product.select("product_key", "product_name", "product_category", "product_type")
    comp = star.dim_company.select("company_key", "company_name", F.col("city").alias("company_city"),
                                   F.col("state").alias("company_state"))
    cal = star.dim_date.select("date_key", "year", "quarter", "month", "month_name", "week_of_year")
    f = star.fact_recalls
    # only the calendar is bounded; the other dimensions come from free text and grow with the feeds
    v = (f.join(place, "geography_key", "left")
         .join(origin, "origin_geography_key", "left")
         .join(cls, "classification_key", "left"))
    # company key 1 carries every non-FDA recall: join it to its single member by broadcast
    fallback = v.where(F.col("company_key") == 1).join(F.broadcast(comp.where(F.col("company_key") == 1)),
                                                         "company_key", "left")
    v = v.where(F.col("company_key") != 1).join(comp, "company_key", "left").unionByName(fallback)
    # products come last, as no further join then moves their long names
    v = v.join(F.broadcast(cal), "date_key", "left").join(prod, "product_key", "left")
    out = v.select(
        "recall_key", "recall_id", "recall_date", "source", "country", "country_code", "state", "region",
        "is_eu_member", "is_efta", "origin_country", "origin_region", "original_classification", "usa_class_level",
        "is_public_health_alert", "notification_type", "risk_decision", "severity_level", "severity_score",
        "recall_category", "recall_group", "recall_subgroup", "product_name", "product_category", "product_type",
        "company_name", "company_city", "company_state", F.col("reason").alias("reason_for_recall"),
        "distribution_scope", "action_taken", F.lit(None).cast("int").alias("illnesses"),
        F.lit(None).cast("int").alias("hospitalizations"), F.lit(None).cast("int").alias("deaths"),
        "year", "quarter", "month", "month_name", "week_of_year")
    if register:
        out.createOrReplaceTempView("vw_recalls_analysis")
    return out


def vw_health_impact_analysis(spark: SparkSession, root: str, register: bool = True) -> DataFrame:
    """Every outbreak column except the date key, plus quarter, month name and ISO week from the calendar."""
    return health_view(open_star(spark, root), register)


def health_view(star: RecallStar | WrittenStar, register: bool = True) -> DataFrame:
    """The outbreak view over a warehouse that is built or opened."""
    cal = star.dim_date.select("date_key", "quarter", "month_name", "week_of_year")
    o = star.outbreaks
    out = o.join(F.broadcast(cal), "date_key", "left").select(
        *[c for c in o.columns if c != "date_key"], "quarter", "month_name", "week_of_year")
    if register:
        out.createOrReplaceTempView("vw_health_impact_analysis")
    return out


def open_warehouse(spark: SparkSession, folder: str) -> list[str]:
    """Expose the tables written to ``folder`` and both views to SQL, without the feeds; returns their names."""
    star = WrittenStar(spark, folder)
    for name, df in star.tables().items():
        df.createOrReplaceTempView(name)
    recalls_view(star)
    health_view(star)
    return [*star.tables(), "vw_recalls_analysis", "vw_health_impact_analysis"]


def register_star(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the warehouse, open it from its files and list what SQL users can query, with row counts."""
    folder = folder or work_dir(spark, "warehouse")
    RecallStar(spark, root).write(folder)
    counts = [spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("name"), F.lit("view" if name.startswith("vw_") else "table").alias("kind"), "row_count")
              for name in open_warehouse(spark, folder)]
    return reduce(DataFrame.unionByName, counts)
