"""One company behind its spellings in the US recall feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from safeplate.functions.text import strip_ws
from safeplate.operators.components import linked_groups
from safeplate.operators.feeds import fsis_api_recalls
from safeplate.plans.star import RecallStar
from safeplate.sources.tables import read_feed

LEGAL_FORMS = ["inc", "incorporated", "llc", "ltd", "limited", "co", "company", "corp", "corporation"]


def company_core(name: Column) -> Column:
    """The words of a company name in small letters, without punctuation and legal form; empty if none is left."""
    words = F.regexp_extract_all(F.regexp_replace(F.lower(name), "[.'’]", ""), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.array_join(F.filter(words, lambda w: ~w.isin(LEGAL_FORMS)), " ")


def merge_companies(listings: DataFrame) -> DataFrame:
    """One row per name in ``listings`` (``name``, ``recall_number``, ``listed_with``), with its company.

    Names are one company if they have the same core or share a value of ``listed_with``, also by way of other names.
    A company goes by its name with the most recalls, on a tie the first by code point.
    """
    listings = listings.where(~F.lower(strip_ws("name")).isin("", "nan"))
    names = listings.groupBy("name").agg(F.count_distinct("recall_number").alias("name_recalls"))
    core = F.struct(F.lit("core").alias("kind"), company_core(F.col("name")).alias("value"))
    shared = (names.select(core.alias("shared"), "name").where("shared.value <> ''")
              .union(listings.where("listed_with.value is not null").select("listed_with", "name").distinct()))
    # a name without partners is a company of its own
    owner = F.coalesce("root", "name").alias("root")
    roots = names.join(linked_groups(shared, "shared", "name"), "name", "left").select("name", "name_recalls", owner)
    best = F.min(F.struct((-F.col("name_recalls")).alias("rank"), "name"))["name"]
    companies = roots.groupBy("root").agg(best.alias("company"), F.count("*").alias("company_names"))
    recalls = (listings.select("name", "recall_number").join(roots.select("name", "root"), "name")
               .groupBy("root").agg(F.count_distinct("recall_number").alias("company_recalls")))
    return (roots.join(companies.join(recalls, "root"), "root")
            .select("name", "company", "name_recalls", "company_recalls", "company_names"))


def company_master(spark: SparkSession, root: str) -> DataFrame:
    """Every company name of the FDA and of the meat and poultry feed, with the company it belongs to."""
    def listed(rows: DataFrame, kind: str, name: str, number: str, together: str) -> DataFrame:
        return rows.select(F.col(name).alias("name"), F.col(number).alias("recall_number"),
                           F.struct(F.lit(kind).alias("kind"), F.col(together).alias("value")).alias("listed_with"))

    fsis = fsis_api_recalls(read_feed(spark, root, "fsis_api_records"))
    return merge_companies(
        listed(RecallStar(spark, root).fda, "event", "recalling_firm", "recall_number", "event_id")
        .union(listed(fsis, "recall", "field_establishment", "field_recall_number", "field_recall_number")))
