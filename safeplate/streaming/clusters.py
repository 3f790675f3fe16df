"""Products that harm several people within a short time, from adverse-event reports as they arrive.

The stream keeps what a cluster needs of each severe report in a table, exactly once for each landed row. Clusters are
read off that table: a report may come late, join two clusters or be sent again, so none is ever final.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from safeplate.functions.text import strip_ws
from safeplate.operators import feeds
from safeplate.sources.scratch import work_dir
from safeplate.sources.tables import FEED_SCHEMAS, read_table, table_path

HARM_SCHEMA = T.StructType([T.StructField("report_number", T.StringType()), T.StructField("brand", T.StringType()),
                            T.StructField("report_date", T.DateType()), T.StructField("death", T.BooleanType())])


def harmful_products(reports: DataFrame) -> DataFrame:
    """One row per severe, dated food report and product brand it names."""
    brands = F.array_distinct(F.transform("products.name_brand", lambda b: F.upper(strip_ws(b))))
    severe = feeds.caers_food_reports(reports).where(feeds.severe_outcome(F.col("outcomes")))
    named = severe.select("report_number", F.explode(brands).alias("brand"),
                          feeds.report_date(F.col("date_created")).alias("report_date"),
                          F.array_contains("outcomes", "Death").alias("death"))
    return named.where(~F.col("brand").isin("", "REDACTED") & F.col("report_date").isNotNull())


def watch_reports(spark: SparkSession, landing: str, store: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start a stream that adds the reports landed in ``landing`` since its last run to the table ``store``.

    The checkpoint and the log of the table's files make each landed row count once, also after a stop in mid-batch.
    """
    reader = spark.readStream.schema(FEED_SCHEMAS["caers_reports"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (harmful_products(reader.parquet(landing)).writeStream.format("parquet").option("path", store)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def event_clusters(harm: DataFrame, within_days: int = 30) -> DataFrame:
    """Runs of two or more reports of one brand in which neighbours are at most ``within_days`` apart.

    Reports are counted by day first, so a brand's history is never longer than the calendar.
    """
    days = (harm.dropDuplicates(["report_number", "brand"]).groupBy("brand", "report_date")
            .agg(F.count("*").alias("reports"), F.count_if("death").alias("deaths")))
    history = Window.partitionBy("brand").orderBy("report_date")
    apart = F.datediff("report_date", F.lag("report_date").over(history)) > within_days
    runs = days.withColumn("starts", apart.cast("int")).withColumn("run", F.coalesce(F.sum("starts").over(history), F.lit(0)))
    return (runs.groupBy("brand", "run")
            .agg(F.min("report_date").alias("first_date"), F.max("report_date").alias("last_date"),
                 F.sum("reports").alias("reports"), F.sum("deaths").alias("deaths"))
            .where("reports > 1").drop("run"))


def adverse_event_clusters(spark: SparkSession, root: str, within_days: int = 30) -> DataFrame:
    """Clusters of severe reports about one product, after streaming all landed adverse-event reports."""
    state = work_dir(spark, "event-clusters")
    landed = table_path(root, "caers_{reports}")  # a pattern, since streams take a single file only that way
    watch_reports(spark, landed, f"{state}/store", f"{state}/checkpoint").awaitTermination()
    return event_clusters(read_table(spark, f"{state}/store", HARM_SCHEMA), within_days)
