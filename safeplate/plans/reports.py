"""Validation reports and dashboard breakdowns over the recall warehouse.

Every job is ``job(spark, root, **params) -> DataFrame``.  ``root`` is a
folder of landed feeds or a written warehouse; a warehouse serves the reports
on tables and columns that it holds.  Top-k reports
break ties on the group key so that every limit is deterministic; Spark
plans them as ``TakeOrderedAndProject`` (a per-partition top-k, then a merge)
rather than a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from safeplate.functions.text import strip_control_chars, strip_ws
from safeplate.operators.feeds import latest_snapshot_rows
from safeplate.operators.keys import number_rows
from safeplate.plans.star import RecallStar, WrittenStar, open_star
from safeplate.sources.scratch import work_dir
from safeplate.sources.tables import literal_table, read_feed, write_csv_extract


def _year(col: str = "date_key") -> Column:
    return (F.col(col) / 10000).cast("int")


def _usable_state(c: Column) -> Column:
    return c.isNotNull() & (c != "") & (c != "None") & ~c.contains(",")


def _pct(n: Column, d: Column) -> Column:
    return F.round(F.try_divide(n * 100.0, d), 2).cast("decimal(5,2)")


def in_calendar(star: RecallStar | WrittenStar, df: DataFrame) -> DataFrame:
    """Records whose date key is a day of the calendar dimension (a bounded table, broadcast)."""
    days = star.dim_date.select("date_key")
    return df.join(F.broadcast(days), "date_key", "left_semi")


# ---- validation reports --------------------------------------------------

def counts_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Recall records per source, largest first."""
    return (open_star(spark, root).staged.groupBy("source").agg(F.count(F.lit(1)).alias("record_count"))
            .orderBy(F.desc("record_count"), "source"))


def date_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest recall date per source and overall, with valid and total counts."""
    staged = open_star(spark, root).staged

    def agg(df: DataFrame) -> list[Column]:
        return [F.min("recall_date").alias("earliest"), F.max("recall_date").alias("latest"),
                F.count("recall_date").alias("valid_count"), F.count(F.lit(1)).alias("total_count")]

    per_source = staged.groupBy("source").agg(*agg(staged)).where(F.col("valid_count") > 0)
    overall = staged.agg(*agg(staged)).select(F.lit("ALL").alias("source"), "*")
    return (per_source.unionByName(overall)
            .withColumn("year_span", (F.year("latest") - F.year("earliest")).cast("int"))
            .withColumn("valid_share", F.try_divide(F.col("valid_count").cast("double"), F.col("total_count")))
            .select("source", "earliest", "latest", "valid_count", "total_count", "year_span", "valid_share"))


def recalls_by_year_source(spark: SparkSession, root: str) -> DataFrame:
    """Recall counts by calendar year and source for dated records inside the calendar."""
    star = open_star(spark, root)
    return (in_calendar(star, star.staged).groupBy(_year().alias("year"), "source")
            .agg(F.count(F.lit(1)).alias("recall_count")))


def recalls_by_year_source_wide(spark: SparkSession, root: str) -> DataFrame:
    """The same counts as a year by source matrix with zeros."""
    long = recalls_by_year_source(spark, root)
    return (long.groupBy("year").pivot("source", ["FDA", "FSIS", "RASFF", "UK_FSA"]).agg(F.sum("recall_count"))
            .fillna(0))


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count and percent within source by US class level and severity level."""
    df = open_star(spark, root).staged_classes
    counts = df.groupBy("source", "usa_class_level", "severity_level").agg(F.count(F.lit(1)).alias("record_count"))
    total = F.sum("record_count").over(Window.partitionBy("source"))
    return counts.withColumn("percentage", _pct(F.col("record_count"), total))


def top_states(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k US states with the most FDA recalls, with their Class I counts."""
    fda = open_star(spark, root).fda.where(_usable_state(F.col("state")))
    return (fda.groupBy("state").agg(F.count(F.lit(1)).alias("recall_count"),
                                     F.count_if(F.col("classification") == "Class I").alias("class1_count"))
            .select("state", F.lit("United States").alias("country"), "recall_count", "class1_count")
            .orderBy(F.desc("recall_count"), "state").limit(k))


def product_records(star: RecallStar | WrittenStar) -> DataFrame:
    """Recall records with the category and type of their product."""
    prod = star.dim_product.select("product_key", "product_category", "product_type", "product_name")
    return star.staged_products.join(prod, "product_key", "left")


def top_product_categories(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """The k product categories with the most recalls and their share of all recalls."""
    star = open_star(spark, root)
    fp = product_records(star)
    total = star.staged.agg(F.count(F.lit(1)).alias("__total"))
    counts = (fp.where(F.col("product_category").isNotNull() & (F.col("product_category") != "None"))
              .groupBy("product_category").agg(F.count(F.lit(1)).alias("recall_count")))
    return (counts.crossJoin(F.broadcast(total))
            .select("product_category", "recall_count", _pct(F.col("recall_count"), F.col("__total")).alias("percentage"))
            .orderBy(F.desc("recall_count"), "product_category").limit(k))


def top_companies(spark: SparkSession, root: str, k: int = 15, fda_only: bool = False) -> DataFrame:
    """The k companies with the most recalls and Class I recalls.

    Only FDA records name a firm; all others count for company 1 unless ``fda_only`` leaves them out.
    """
    star = open_star(spark, root)
    comp = star.dim_company.select("company_key", "company_name", "state")
    # count per company key first: company key 1 holds every non-FDA record
    records = star.staged_companies.where(F.lit(not fda_only) | (F.col("source") == "FDA"))
    per_key = records.groupBy("company_key").agg(
        F.count(F.lit(1)).alias("recall_count"),
        F.count_if(F.col("usa_class_level") == "Class I").alias("class1_count"))
    df = per_key.join(comp, "company_key", "inner")
    return (df.where(F.col("company_name").isNotNull() & (F.col("company_name") != "None"))
            .groupBy("company_name", "state")
            .agg(F.sum("recall_count").alias("recall_count"), F.sum("class1_count").alias("class1_count"))
            .orderBy(F.desc("recall_count"), "company_name", F.asc_nulls_first("state")).limit(k))


def top_pathogens(spark: SparkSession, root: str, k: int = 15, by: str = "pathogen") -> DataFrame:
    """The k outbreak pathogens (or food vehicles) with the most illnesses."""
    o = open_star(spark, root).outbreaks
    v = F.col(by)
    return (o.where(v.isNotNull() & (v != "None")).groupBy(v.alias("value"))
            .agg(F.count(F.lit(1)).alias("outbreak_count"), F.sum("illnesses").alias("total_illnesses"),
                 F.sum("hospitalizations").alias("total_hospitalizations"), F.sum("deaths").alias("total_deaths"))
            .orderBy(F.desc("total_illnesses"), "value").limit(k))


def recent_months(spark: SparkSession, root: str, k: int = 24) -> DataFrame:
    """Recall counts for the latest k calendar months that have recalls."""
    star = open_star(spark, root)
    days = star.dim_date.select("date_key", "year", "month", "month_name")
    df = star.staged.join(F.broadcast(days), "date_key", "inner")
    return (df.groupBy("year", "month", "month_name").agg(F.count(F.lit(1)).alias("recall_count"))
            .orderBy(F.desc("year"), F.desc("month")).limit(k))


def health_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Outbreak totals per year plus a grand total row that also covers undated outbreaks."""
    o = open_star(spark, root).outbreaks
    aggs = [F.count(F.lit(1)).alias("outbreak_count"), F.sum("illnesses").alias("total_illnesses"),
            F.sum("hospitalizations").alias("total_hospitalizations"), F.sum("deaths").alias("total_deaths")]
    rolled = o.rollup("year").agg(F.grouping("year").alias("__g"), *aggs)
    return (rolled.where((F.col("__g") == 1) | F.col("year").isNotNull())
            .select("year", (F.col("__g") == 1).alias("is_total"), "outbreak_count", "total_illnesses",
                    "total_hospitalizations", "total_deaths"))


MISSING_COLUMNS = ["recall_id", "recall_date", "source", "date_key", "class_text"]


def missing_values(spark: SparkSession, root: str, threshold: float = 5.0,
                   columns: list[str] | None = None) -> DataFrame:
    """Share of missing values (null or the text ``None``) in key recall columns."""
    staged = open_star(spark, root).staged
    cols = columns or MISSING_COLUMNS
    types = dict(staged.dtypes)

    def missing(c: str) -> Column:
        cond = F.col(c).isNull()
        if types[c] == "string":
            cond = cond | (F.col(c) == "None")
        return F.count_if(cond)

    one = staged.agg(F.count(F.lit(1)).alias("__n"), *[missing(c).alias(c) for c in cols])
    long = one.unpivot(["__n"], cols, "column_name", "missing_count")
    pct = _pct(F.col("missing_count"), F.col("__n"))
    return long.select("column_name", F.col("missing_count").cast("bigint"), pct.alias("missing_pct"),
                       F.when(F.coalesce(pct, F.lit(0)) < threshold, "OK").otherwise("WARNING").alias("status"))


def warehouse_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row overview: recalls, outbreaks, states, companies, products and US class levels."""
    star = open_star(spark, root)
    levels = (star.fda.select(F.col("classification").alias("lvl"))
              .unionByName(star.fsis.select(F.col("usa_class_level").alias("lvl"))))
    parts = [
        star.staged.agg(F.count(F.lit(1)).alias("total_recalls")),
        star.outbreaks.agg(F.count(F.lit(1)).alias("total_outbreaks")),
        star.fda.where((F.col("state") != "") & ~F.col("state").contains(","))
        .agg(F.count_distinct("state").alias("unique_states")),
        star.dim_company.agg(F.count(F.lit(1)).alias("unique_companies")),
        star.dim_product.agg(F.count(F.lit(1)).alias("unique_products")),
        levels.agg(F.count_distinct("lvl").alias("classification_levels")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(p)  # every part is a one-row global aggregate
    return out


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each warehouse table."""
    star = open_star(spark, root)
    tables = {
        "dim_date": star.dim_date, "dim_classification": star.dim_classification,
        "dim_product": star.dim_product, "dim_company": star.dim_company, "fact_recalls": star.staged,
        "fact_health_impact": star.outbreaks, "fact_adverse_events": star.adverse_events,
        "fact_fsis_species": star.fact_fsis_species, "fact_yearly_summary": star.fact_yearly_summary,
    }
    out = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


DIMENSION_LINKS = {"GeographyKey": ("geography_key", "dim_geography"),
                   "ClassificationKey": ("classification_key", "dim_classification"),
                   "ProductKey": ("product_key", "dim_product"),
                   "CompanyKey": ("company_key", "dim_company")}


def orphan_keys(spark: SparkSession, root: str, links: list[str] | None = None) -> DataFrame:
    """Recall records whose date key has no calendar row, and records without a recall date.

    ``links`` adds one ``Orphan <link>`` row per named fact-to-dimension link
    (see ``DIMENSION_LINKS``): fact rows whose key is null or has no member.
    """
    star = open_star(spark, root)
    days = star.dim_date.select(F.col("date_key").alias("__dk"), F.lit(True).alias("__in"))
    df = star.staged.join(F.broadcast(days), F.col("date_key") == F.col("__dk"), "left")
    one = df.agg(F.count_if(F.col("__in").isNull()).alias("Orphan DateKey"),
                 F.count_if(F.col("recall_date").isNull()).alias("Missing RecallDate"))
    out = one.unpivot([], ["Orphan DateKey", "Missing RecallDate"], "check_type", "orphan_count")
    for link in links or []:
        key, dim_name = DIMENSION_LINKS[link]
        dim = getattr(star, dim_name).select(key)
        missing = star.fact_recalls.select(key).join(dim, key, "left_anti")  # null keys never match
        out = out.unionByName(missing.agg(F.count(F.lit(1)).alias("orphan_count"))
                              .select(F.lit(f"Orphan {link}").alias("check_type"), "orphan_count"))
    return out


def taxonomy_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count, share and rank of each value at each of the three hazard taxonomy levels."""
    c = open_star(spark, root).classified
    total = c.agg(F.count(F.lit(1)).alias("__total"))
    long = c.select(F.col("recall_category").alias("category"), F.col("recall_group").alias("group"),
                    F.col("recall_subgroup").alias("subgroup")) \
        .unpivot([], ["category", "group", "subgroup"], "level", "value")
    counts = long.where(F.col("value").isNotNull()).groupBy("level", "value").agg(
        F.count(F.lit(1)).alias("recall_count"))
    rank = F.row_number().over(Window.partitionBy("level").orderBy(F.desc("recall_count"), "value"))
    return (counts.crossJoin(F.broadcast(total))
            .select("level", "value", "recall_count", _pct(F.col("recall_count"), F.col("__total")).alias("share_pct"),
                    rank.cast("int").alias("rank_in_level")))


def source_category_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Recall counts by source and hazard category, zeros included."""
    c = open_star(spark, root).classified
    counts = c.groupBy("source", "recall_category").agg(F.count(F.lit(1)).alias("recall_count"))
    sources = counts.select("source").distinct()
    cats = counts.select("recall_category").distinct()
    grid = sources.crossJoin(F.broadcast(cats))  # both sides are tiny vocabularies
    return (grid.join(counts, ["source", "recall_category"], "left")
            .select("source", "recall_category", F.coalesce("recall_count", F.lit(0)).cast("bigint")
                    .alias("recall_count")))


def check_expectations(spark: SparkSession, root: str, expected: dict[str, tuple[int, int | None]] | None = None,
                       window: tuple[str, str] = ("2012-01-01", "2026-12-31")) -> DataFrame:
    """Pass or fail for per-source record counts and for every recall date inside the window."""
    staged = open_star(spark, root).staged
    expected = expected or {s: (1, None) for s in ["FDA", "FSIS", "RASFF", "UK_FSA"]}
    ranges = literal_table(spark, [(s, lo, hi) for s, (lo, hi) in expected.items()],
                           "source string, lo bigint, hi bigint")
    counts = staged.groupBy("source").agg(F.count(F.lit(1)).alias("observed"))
    rows = (ranges.join(counts, "source", "left")
            .select(F.lit("row_count").alias("check"), "source",
                    F.coalesce("observed", F.lit(0)).cast("bigint").alias("observed"), "lo", "hi")
            .select("check", "source", "observed",
                    ((F.col("observed") >= F.col("lo")) & (F.col("hi").isNull() | (F.col("observed") <= F.col("hi"))))
                    .alias("passed")))
    start = F.lit(window[0]).cast("timestamp_ntz")
    end = F.date_add(F.lit(window[1]).cast("date"), 1).cast("timestamp_ntz")
    outside = staged.agg(F.count_if((F.col("recall_date") < start) | (F.col("recall_date") >= end)).alias("observed"))
    dates = outside.select(F.lit("date_window").alias("check"), F.lit("ALL").alias("source"),
                           F.col("observed").cast("bigint"), (F.col("observed") == 0).alias("passed"))
    return rows.unionByName(dates)


def classification_review(spark: SparkSession, root: str, unclassified_only: bool = False) -> DataFrame:
    """Recall classifications for human review, sorted by taxonomy then source, control characters removed."""
    c = open_star(spark, root).classified
    if unclassified_only:
        c = c.where(F.col("recall_category") == "Other")
    rows = c.select(strip_control_chars("recall_id").alias("recall_id"), "source", "recall_category",
                    "recall_group", "recall_subgroup", strip_control_chars("reason").alias("reason"))
    order = [F.asc_nulls_last(x) for x in ["recall_category", "recall_group", "recall_subgroup", "source"]] + [
        F.asc_nulls_last("recall_id")]
    keyed = number_rows(rows, "position", order)
    return keyed.select("position", "recall_id", "source", "recall_category", "recall_group", "recall_subgroup",
                        "reason")


def export_classification_review(spark: SparkSession, root: str, unclassified_only: bool = False,
                                 out: str | None = None) -> DataFrame:
    """Write the review as a CSV extract with a header row to ``out`` and return its rows.

    Without ``out`` the extract goes to a new folder under the shared checkpoint folder.
    """
    review = classification_review(spark, root, unclassified_only)
    write_csv_extract(review.orderBy("position"), out or work_dir(spark, "classification-review"))
    return review


def profile_outbreak_feed(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the latest landed outbreak snapshot (all modes): rows, years, states and count totals."""
    rows = latest_snapshot_rows(read_feed(spark, root, "cdc_outbreaks"))
    year = strip_ws(F.col("year")).try_cast("int")

    def num(c: str) -> Column:
        return F.sum(strip_ws(F.col(c)).try_cast("double"))

    one = rows.agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.min(year).cast("bigint").alias("min_year"),
                   F.max(year).cast("bigint").alias("max_year"),
                   F.count_distinct("state").cast("bigint").alias("distinct_states"),
                   num("illnesses").cast("bigint").alias("total_illnesses"),
                   num("hospitalizations").cast("bigint").alias("total_hospitalizations"),
                   num("deaths").cast("bigint").alias("total_deaths"))
    metrics = one.unpivot([], ["rows", "min_year", "max_year", "distinct_states", "total_illnesses",
                               "total_hospitalizations", "total_deaths"], "metric", "value")
    per_year = (rows.where(year.isNotNull()).groupBy(year.alias("y")).agg(F.count(F.lit(1)).alias("value"))
                .select(F.concat(F.lit("rows_year_"), F.col("y").cast("string")).alias("metric"),
                        F.col("value").cast("bigint")))
    return metrics.unionByName(per_year)

