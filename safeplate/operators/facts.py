"""Fact builders: recalls, outbreaks, adverse events, FSIS workbook facts and the yearly summary."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safeplate.functions import vocab
from safeplate.functions.lookups import harmonize_country
from safeplate.operators.keys import number_rows
from safeplate.sources.tables import literal_table

FACT_RECALL_COLUMNS = ["recall_key", "recall_id", "event_id", "recall_date", "source", "geography_key",
                       "origin_geography_key", "classification_key", "product_key", "company_key", "date_key",
                       "reason", "recall_category", "recall_group", "recall_subgroup", "distribution_scope",
                       "action_taken"]


def _usable_place(c: Column) -> Column:
    return c.isNotNull() & (c != "") & ~c.contains(",") & (c != "None")


def classification_join_keys(staged: DataFrame) -> DataFrame:
    """Natural key of the classification member: the class text, and for EU records the risk too."""
    rasff = F.col("source") == "RASFF"
    return (staged.withColumn("__cls_a", F.col("class_text"))
            .withColumn("__cls_b", F.when(rasff, F.coalesce(F.col("risk_text"), F.lit("unknown"))).otherwise("")))


def resolve_classification(staged: DataFrame, dim_cls: DataFrame, default_key: int | None = 1) -> DataFrame:
    """Add ``classification_key``; a record without a member gets ``default_key``.

    The classification dimension is bounded by the feeds' class vocabularies,
    so it is broadcast.
    """
    dim = dim_cls.select(
        F.col("source").alias("__src"), F.col("original_classification").alias("__cls_a"),
        F.when(F.col("source") == "RASFF", F.coalesce(F.col("risk_decision"), F.lit("unknown")))
        .otherwise("").alias("__cls_b"),
        F.col("classification_key").alias("__ck"))
    keyed = classification_join_keys(staged)
    joined = keyed.join(dim, (keyed["source"] == dim["__src"]) & (keyed["__cls_a"] == dim["__cls_a"])
                        & (keyed["__cls_b"] == dim["__cls_b"]), "left")
    key = F.coalesce(F.col("__ck"), F.lit(default_key).cast("long")) if default_key is not None else F.col("__ck")
    return (joined.withColumn("classification_key", key)
            .drop("__src", "__ck", "__cls_a", "__cls_b"))


def resolve_geography(staged: DataFrame, dim_geo: DataFrame, default_key: int = 1) -> DataFrame:
    """Add ``geography_key`` (place of recall) and ``origin_geography_key``.

    FDA: the state row, else the stateless US row; origin is the harmonized
    country, or the recall place when that is the United States.  FSIS: the
    stateless US row.  EU: the notifying country, else ``default_key``; origin when it
    is a single country.  UK: the United Kingdom.  The dimension holds states
    and countries only, so it is broadcast.
    """
    states = dim_geo.where(F.col("state").isNotNull()).select(
        F.col("state").alias("__st"), F.col("geography_key").alias("__state_key"))
    countries = dim_geo.where(F.col("state").isNull() & (F.coalesce(F.col("country_code"), F.lit("")) != "USA"))
    us = dim_geo.where(F.col("state").isNull() & (F.col("country_code") == "USA")).select(
        F.col("geography_key").alias("__us_key"))
    place_c = countries.select(F.col("country").alias("__pc"), F.col("geography_key").alias("__pc_key"))
    origin_c = countries.select(F.col("country").alias("__oc"), F.col("geography_key").alias("__oc_key"))

    src = F.col("source")
    fda_country = harmonize_country(F.col("country_text"))
    df = (staged
          .withColumn("__st", F.when((src == "FDA") & _usable_place(F.col("state_text")), F.col("state_text")))
          .withColumn("__pc", F.when(src == "RASFF", F.col("notifying_text"))
                      .when(src == "UK_FSA", F.lit("United Kingdom")))
          .withColumn("__fda_c", F.when(src == "FDA", fda_country))
          .withColumn("__oc", F.when(src == "FDA", F.col("__fda_c"))
                      .when((src == "RASFF") & ~F.coalesce(F.col("origin_text").contains(","), F.lit(False)),
                            F.col("origin_text"))))
    df = (df.join(states, "__st", "left")
          .join(place_c, "__pc", "left")
          .join(origin_c, "__oc", "left")
          .join(F.broadcast(us), how="cross"))
    place = (F.when(src == "FDA", F.coalesce(F.col("__state_key"), F.col("__us_key")))
             .when(src == "FSIS", F.col("__us_key"))
             .when(src == "RASFF", F.coalesce(F.col("__pc_key"), F.lit(default_key).cast("long")))
             .otherwise(F.col("__pc_key")))
    origin = (F.when((src == "FDA") & (F.col("__fda_c") == "United States"), place)
              .when(src.isin("FDA", "RASFF"), F.col("__oc_key")))
    return (df.withColumn("geography_key", place).withColumn("origin_geography_key", origin)
            .drop("__st", "__pc", "__oc", "__fda_c", "__state_key", "__pc_key", "__oc_key", "__us_key"))


def resolve_product(staged: DataFrame, dim_prod: DataFrame, default_key: int | None = 1) -> DataFrame:
    """Add ``product_key`` by source and product text (null-safe).

    The product dimension grows with the data, so this is a regular join that
    adaptive execution may turn into a broadcast at run time; hot product
    texts are split by the adaptive skew-join handling.  Records without a
    text would all meet in one shuffle partition, so they take their source's
    member, or ``default_key``, from a table of one row per source.
    """
    dim = dim_prod.select(F.col("source").alias("__ps"), F.col("product_text").alias("__pt"),
                          F.col("product_key").alias("__pk"))
    named, nameless = staged.where(F.col("product_text").isNotNull()), staged.where(F.col("product_text").isNull())
    joined = (named.join(dim, (F.col("source") == F.col("__ps")) & (F.col("product_text") == F.col("__pt")), "left")
              .unionByName(nameless.join(F.broadcast(dim.where(F.col("__pt").isNull())),
                                         F.col("source") == F.col("__ps"), "left")))
    key = F.coalesce(F.col("__pk"), F.lit(default_key).cast("long")) if default_key is not None else F.col("__pk")
    return joined.withColumn("product_key", key).drop("__ps", "__pt", "__pk")


def resolve_company(staged: DataFrame, dim_comp: DataFrame, default_key: int | None = 1) -> DataFrame:
    """Add ``company_key``: FDA records by firm name; every other record gets ``default_key``.

    Only FDA records with a firm take part in the join.  The rest would all
    carry a null join key and land in one shuffle partition, so they get the
    default key without a join.
    """
    default = F.lit(default_key).cast("long")
    dim = dim_comp.select(F.col("company_name").alias("firm_text"), F.col("company_key").alias("__ck"))
    has_firm = (F.col("source") == "FDA") & F.col("firm_text").isNotNull()
    joined = (staged.where(has_firm).join(dim, "firm_text", "left")
              .withColumn("company_key", F.coalesce(F.col("__ck"), default)).drop("__ck"))
    rest = staged.where(~has_firm).withColumn("company_key", default)
    return joined.unionByName(rest)


def number_recalls(staged: DataFrame, finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """``recall_key`` 1..n: FDA in landing order, then FSIS, EU and UK records by id; ``finish`` may add columns."""
    return number_rows(staged, "recall_key", ["ord"], finish=finish)


def fact_recalls(classified: DataFrame, dim_geo: DataFrame, dim_cls: DataFrame, dim_prod: DataFrame,
                 dim_comp: DataFrame, defaults: tuple[int, int, int, int] = (1, 1, 1, 1)) -> DataFrame:
    """One recall fact row per staged record with five dimension keys and the hazard taxonomy.

    ``classified`` is the staged table with ``recall_key`` and the hazard levels already added
    (see :func:`number_recalls` and :func:`safeplate.functions.classify.classify_reasons`).  Records without a
    member take the key in ``defaults``, which follow the order of the dimensions.
    """
    # digests stand for the product texts, which the fact doesn't have, so no join moves these
    classified, dim_prod = (t.withColumn("product_text", F.unhex(F.md5("product_text"))) for t in (classified, dim_prod))
    df = resolve_geography(classified, dim_geo, defaults[0])
    df = resolve_classification(df, dim_cls, defaults[1])
    df = resolve_company(df, dim_comp, defaults[3])
    df = resolve_product(df, dim_prod, defaults[2])
    return df.select(*FACT_RECALL_COLUMNS)


def fact_fsis_species(cells: DataFrame) -> DataFrame:
    """Unpivot the species workbook grid: 13 years x 7 species, always 91 rows."""
    spark = cells.sparkSession
    spine = literal_table(
        spark, [(2012 + c - 1, c, 3 + i, i, name) for c in range(1, 14) for i, name in enumerate(vocab.FSIS_SPECIES)],
        "year int, col int, row int, species_pos int, species string")
    grid = cells.where(F.col("file") == "fsis_species_2012_2024.xlsx")

    def whole(c: Column) -> Column:
        return c.try_cast("double").try_cast("bigint")

    counts = grid.select("row", "col", F.when(F.col("is_number"), whole(F.col("text"))).alias("__count"))
    counts = counts.groupBy("row", "col").agg(F.max("__count").alias("__count"))
    pounds = grid.select((F.col("row") - 10).alias("row"), "col",
                         F.when(F.col("is_number") & (F.col("text").try_cast("double") > 0),
                                whole(F.col("text"))).alias("__lb"))
    pounds = pounds.groupBy("row", "col").agg(F.max("__lb").alias("__lb"))
    out = (spine.join(counts, ["row", "col"], "left").join(pounds, ["row", "col"], "left")
           .select("year", "species_pos", "species",
                   F.coalesce(F.col("__count"), F.lit(0)).cast("bigint").alias("recall_count"),
                   F.col("__lb").cast("bigint").alias("pounds_recalled")))
    return (out.withColumn("fsis_species_key", ((F.col("year") - 2012) * 7 + F.col("species_pos") + 1).cast("long"))
            .select("fsis_species_key", "year", "species", "recall_count", "pounds_recalled"))


def fsis_year_totals(cells: DataFrame, years: tuple[int, ...] = (2022, 2023, 2024)) -> DataFrame:
    """One total per summary workbook: the lowest row whose column 1 is a positive number."""
    summary = cells.withColumn("year", F.regexp_extract("file", r"^fsis_summary_(\d{4})\.xlsx$", 1).try_cast("int"))
    summary = summary.where(F.col("year").isin(list(years)))
    num = F.col("text").try_cast("double").try_cast("bigint")
    c1 = (summary.where((F.col("col") == 1) & F.col("is_number") & (F.col("text").try_cast("double") > 0))
          .groupBy("year").agg(F.min("row").alias("row")))
    first = summary.join(c1, ["year", "row"], "inner")
    return (first.groupBy("year").agg(
        F.max(F.when(F.col("col") == 1, num)).alias("recall_count"),
        F.max(F.when((F.col("col") == 2) & F.col("is_number"), num)).alias("pounds_recalled"))
        .select("year", F.lit("FSIS").alias("source"), F.lit("Summary Only").alias("recall_category"),
                F.lit("Summary Only").alias("recall_group"), F.lit("Summary Only").alias("recall_subgroup"),
                F.col("recall_count").cast("bigint"), F.col("pounds_recalled").cast("bigint")))


def fact_yearly_summary(fact: DataFrame, totals: DataFrame, splice_from: int = 2022,
                        first_year: int = 2012, last_year: int = 2025) -> DataFrame:
    """Distinct recalls per year, source and taxonomy leaf; FSIS detail from ``splice_from`` on is replaced
    by workbook totals.  Keys are given before the year filter, so they may have gaps."""
    detail = (fact.where(F.col("date_key").isNotNull() & F.col("recall_category").isNotNull()
                         & F.col("recall_group").isNotNull() & F.col("recall_subgroup").isNotNull())
              .groupBy((F.col("date_key") / 10000).cast("int").alias("year"), "source", "recall_category",
                       "recall_group", "recall_subgroup")
              .agg(F.count_distinct("recall_id").alias("recall_count"))
              .withColumn("pounds_recalled", F.lit(None).cast("bigint")))
    detail = detail.where(~((F.col("source") == "FSIS") & (F.col("year") >= splice_from)))
    rows = detail.unionByName(totals.select(*detail.columns))
    order = ["year", "source", "recall_category", "recall_group", "recall_subgroup"]
    keyed = number_rows(rows, "yearly_summary_key", order)
    return (keyed.where(F.col("year").between(first_year, last_year))
            .select("yearly_summary_key", *order, "recall_count", "pounds_recalled"))


def fact_adverse_events(events: DataFrame) -> DataFrame:
    """Adverse-event fact with ``adverse_event_key`` 1..n after filtering (ordered by report number)."""
    return number_rows(events, "adverse_event_key", ["report_number"])
