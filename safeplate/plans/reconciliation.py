"""Accounting for every landed row: what reaches the warehouse, and what is set aside and why."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from safeplate.functions.dates import parse_current_notification_date, parse_legacy_notification_date
from safeplate.operators.feeds import CURRENT_FROM, LEGACY_FROM, latest_snapshot_name
from safeplate.sources.scratch import work_dir
from safeplate.sources.tables import literal_table, read_feed

KEPT = "kept"
#: The outcomes of each feed in the order in which they are tried.
OUTCOMES = {
    "fda_enforcement": ("repeat", "not food", KEPT),
    "fsis_recalls": (KEPT,),
    "rasff_legacy": ("no date", "outside period", "not food", KEPT),
    "rasff_current": ("no date", "outside period", "not food", KEPT),
    "uk_alerts": (KEPT,),
    "cdc_outbreaks": ("other snapshot", "not food", KEPT),
    "caers_reports": ("no product", "cosmetics", KEPT),
}


def _first_true(feed: str, *tests: Column) -> Column:
    """The first outcome of the feed whose test holds; a test that is null doesn't."""
    names = OUTCOMES[feed]
    return F.coalesce(*[F.when(test, name) for test, name in zip(tests, names, strict=False)], F.lit(KEPT))


def _notification(feed: str, date: Column, inside: Column) -> Column:
    return _first_true(feed, date.isNull(), ~inside, ~F.lower("type").eqNullSafe("food"))


def with_outcome(rows: DataFrame, feed: str) -> DataFrame:
    """The landed ``rows`` of a feed with ``outcome``: ``kept``, or why the feed's loader leaves the row out."""
    if feed == "fda_enforcement":
        landed = Window.partitionBy("recall_number").orderBy("page_id", "page_pos")
        ranked = rows.withColumn("__place", F.row_number().over(landed))
        outcome = _first_true(feed, F.col("__place") > 1, ~F.col("product_type").eqNullSafe("Food"))
        return ranked.withColumn("outcome", outcome).drop("__place")
    if feed == "rasff_legacy":
        date = parse_legacy_notification_date("date")
        return rows.withColumn("outcome", _notification(feed, date, (date >= LEGACY_FROM) & (date < CURRENT_FROM)))
    if feed == "rasff_current":
        date = parse_current_notification_date("date")
        return rows.withColumn("outcome", _notification(feed, date, date >= CURRENT_FROM))
    if feed == "cdc_outbreaks":
        latest = latest_snapshot_name(rows).withColumnRenamed("snapshot", "__latest")  # one row
        other = ~F.col("snapshot").eqNullSafe(F.col("__latest"))
        return (rows.crossJoin(F.broadcast(latest))
                .withColumn("outcome", _first_true(feed, other, ~F.col("primary_mode").eqNullSafe("Food"))).drop("__latest"))
    if feed == "caers_reports":
        industry = F.get(F.col("products"), 0)["industry_name"]
        none = F.coalesce(F.array_size("products"), F.lit(0)) == 0
        return rows.withColumn("outcome", _first_true(feed, none, industry.contains("Cosmetic")))
    return rows.withColumn("outcome", F.lit(KEPT))


def write_outcomes(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Write the outcome of every landed row to ``folder``, by feed and outcome, and read it back.

    Rows that were set aside keep all their fields, as JSON in ``record``; kept rows have none, as the warehouse holds
    them.
    """
    def labelled(feed: str) -> DataFrame:
        rows = read_feed(spark, root, feed, required=False)
        record = F.when(F.col("outcome") != KEPT, F.to_json(F.struct(*rows.columns)))
        return with_outcome(rows, feed).select(F.lit(feed).alias("feed"), "outcome", record.alias("record"))

    rows = reduce(DataFrame.unionByName, [labelled(feed) for feed in OUTCOMES])
    rows.write.partitionBy("feed", "outcome").parquet(folder)
    return spark.read.schema("record string, feed string, outcome string").parquet(folder)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The rows set aside by ``write_outcomes``: ``feed``, ``outcome`` and the landed ``record`` as JSON."""
    rows = spark.read.schema("record string, feed string, outcome string").parquet(folder)
    return rows.where(F.col("outcome") != KEPT).select("feed", "outcome", "record")


def reconcile_feeds(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Rows of every feed by outcome, zeros included, with their share of the feed.

    The rows themselves go to ``folder``, or to a new one under the shared checkpoint folder.
    """
    counts = (write_outcomes(spark, root, folder or work_dir(spark, "quarantine"))
              .groupBy("feed", "outcome").agg(F.count("*").alias("n")))
    grid = literal_table(spark, [(feed, o) for feed, names in OUTCOMES.items() for o in names], "feed string, outcome string")
    n = F.coalesce("n", F.lit(0))
    return (grid.join(counts, ["feed", "outcome"], "left")
            .select("feed", "outcome", n.alias("row_count"),
                    F.try_divide(n, F.sum(n).over(Window.partitionBy("feed"))).alias("share")))
