"""What happened to recalls over time and place: revisions, repeat offenders and where the food was sold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from safeplate.functions import vocab
from safeplate.functions.classify import classify_reasons
from safeplate.functions.text import blank_to_null, strip_ws
from safeplate.plans.star import RecallStar
from safeplate.sources.tables import read_feed


def revisions(listings: DataFrame) -> DataFrame:
    """One row per version of each recall in ``listings``, the landed rows of the FDA feed.

    Recalls whose first listing is not food are left out. In landing order, a listing whose class or report date
    differs from that of the listing before it starts a new version, also if an old value comes back. A listing that
    landed twice equals its neighbour, so it changes nothing.
    """
    landed = Window.partitionBy("recall_number").orderBy("page_id", "page_pos")
    so_far = landed.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    listed = F.struct("classification", "report_date")
    starts = (listings.select("recall_number", "classification", "report_date", "page_id", "page_pos", "product_type")
              .withColumn("__before", F.lag(listed).over(landed))
              .withColumn("__food", F.first(F.col("product_type").eqNullSafe("Food")).over(so_far))
              .where(F.col("__food") & ~F.col("__before").eqNullSafe(listed)))
    return starts.select(
        "recall_number", F.row_number().over(landed).alias("version"), "classification",
        F.lag("classification").over(landed).alias("previous_classification"), "report_date", "page_id", "page_pos",
        F.lead("page_id").over(landed).isNull().alias("is_current"))


def recall_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How the class and report date of each FDA food recall changed from listing to listing."""
    return revisions(read_feed(spark, root, "fda_enforcement"))


def repeat_hazard_firms(spark: SparkSession, root: str, within_days: int = 365) -> DataFrame:
    """Firms that recalled food for the same hazard again within ``within_days`` of their last such event.

    Spellings that differ in case or surrounding white space are one firm. Events are first counted by day, so a
    firm's history is never longer than the calendar, however many recalls it has.
    """
    star = RecallStar(spark, root)
    company = F.upper(strip_ws("recalling_firm"))
    recalls = star.fda.select(company.alias("company"), "event_id", F.to_date("recall_date").alias("date"),
                              F.substring(blank_to_null(F.col("reason_for_recall")), 1, 500).alias("reason"))
    recalls = recalls.where(F.col("date").isNotNull() & ~F.col("company").isin("", "NAN"))
    firm = ["company", "recall_group"]
    days = (classify_reasons(recalls, "reason", star.rules).where("recall_group <> 'Other'")
            .groupBy(*firm, "event_id").agg(F.min("date").alias("date"))
            .groupBy(*firm, "date").agg(F.count("*").alias("n")))
    gap = F.datediff("date", F.lag("date").over(Window.partitionBy(*firm).orderBy("date")))
    # all but the first event of a day follow another on that day
    return (days.withColumn("gap", gap).groupBy(*firm)
            .agg(F.sum("n").alias("events"),
                 F.sum(F.col("n") - 1 + F.coalesce(F.col("gap") <= within_days, F.lit(False)).cast("int")).alias("repeats"),
                 F.min(F.when(F.col("n") > 1, 0).otherwise(F.col("gap"))).alias("shortest_gap_days"),
                 F.min("date").alias("first_event_date"), F.max("date").alias("last_event_date"))
            .where("repeats > 0"))


def places_named(text: Column) -> Column:
    """Postal codes of the US states, DC and Puerto Rico that a text names, each once; none for a null text.

    A place is named by its code in capitals or by its full name in any case, as a word of its own. West Virginia
    doesn't name Virginia, nor Washington DC the state. ``nationwide`` names the 50 states and DC.
    """
    names = {name.lower(): code for code, name in vocab.US_PLACES.items()} | {"washington dc": "DC", "washington, dc": "DC"}
    longest_first = sorted(vocab.US_PLACES.values(), key=len, reverse=True)
    pattern = (r"(?<!\p{L})(?:(?i:washington),? DC|(?i:" + "|".join(longest_first) + ")|"
               + "|".join(vocab.US_PLACES) + r")(?!\p{L})")
    codes = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    found = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0)),
                        lambda place: F.coalesce(F.try_element_at(codes, F.lower(place)), place))
    everywhere = F.lit([code for code in vocab.US_PLACES if code != "PR"])
    return F.array_distinct(F.when(is_nationwide(text), F.concat(found, everywhere)).otherwise(found))


def is_nationwide(text: Column) -> Column:
    return F.coalesce(F.lower(text).contains("nationwide"), F.lit(False))


def recalls_by_distribution_state(spark: SparkSession, root: str) -> DataFrame:
    """FDA food recalls per year and US state where the product was sold; a null state if the text names none."""
    fda = RecallStar(spark, root).fda
    text = F.col("distribution_pattern")
    sold = fda.select(F.explode_outer(places_named(text)).alias("state"),
                      F.floor(F.col("date_key") / 10000).cast("int").alias("year"),
                      (F.col("classification") == "Class I").alias("class1"), is_nationwide(text).alias("nationwide"))
    return sold.groupBy("state", "year").agg(
        F.count("*").alias("recalls"), F.count_if("class1").alias("class1_recalls"),
        F.count_if("nationwide").alias("nationwide_recalls"))
