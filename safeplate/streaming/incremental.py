"""Insert-only merge of newly landed FDA pages into the cleaned FDA table.

The target keeps the first landed row of every recall number it has seen
(food or not), appended batch by batch; the cleaned table is its food rows.
Keeping non-food first rows is what makes the merged result equal a full
rebuild: a number whose first row is not food stays excluded even if a later
page lists it as food.  Processed page ids are appended to a second table, so
a batch applied twice, or re-run after a failure, changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safeplate.functions.dates import date_key, parse_recall_date
from safeplate.operators.keys import first_rows
from safeplate.sources.tables import FEED_SCHEMAS, path_exists

CLEAN_COLUMNS = ["recall_number", "event_id", "classification", "recall_date", "date_key", "reason_for_recall",
                 "recalling_firm", "page_id", "page_pos"]


class FdaIncrementalTable:
    """First-seen FDA rows under ``path/rows`` and processed pages under ``path/pages``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.rows_path = f"{path.rstrip('/')}/rows"
        self.pages_path = f"{path.rstrip('/')}/pages"

    def _rows(self) -> DataFrame | None:
        if not path_exists(self.spark, self.rows_path):
            return None
        schema = FEED_SCHEMAS["fda_enforcement"]
        cols = [f for f in schema.fields if f.name != "openfda"]
        from pyspark.sql import types as T
        return self.spark.read.schema(T.StructType(cols + [T.StructField("batch", T.StringType())])) \
            .parquet(self.rows_path).drop("batch")

    def _pages(self) -> DataFrame | None:
        if not path_exists(self.spark, self.pages_path):
            return None
        return self.spark.read.schema("page_id bigint, batch string").parquet(self.pages_path).select("page_id")

    def merge(self, batch: DataFrame) -> None:
        """Insert the recall numbers of ``batch`` that the table has not seen; skip processed pages."""
        rows = batch.drop("openfda")
        pages = self._pages()
        if pages is not None:
            rows = rows.join(pages.distinct(), "page_id", "left_anti")
        first = first_rows(rows, ["recall_number"], ["page_id", "page_pos"])
        existing = self._rows()
        if existing is not None:
            first = first.join(existing.select("recall_number").distinct(), "recall_number", "left_anti")
        tag = uuid.uuid4().hex
        first.withColumn("batch", F.lit(tag)).write.mode("append").partitionBy("batch").parquet(self.rows_path)
        (rows.select("page_id").distinct().withColumn("batch", F.lit(tag))
         .write.mode("append").partitionBy("batch").parquet(self.pages_path))

    def cleaned(self) -> DataFrame:
        """The cleaned FDA food-recall table as of the batches merged so far."""
        existing = self._rows()
        if existing is None:
            schema = ", ".join(["recall_number string", "event_id string", "classification string",
                                "recall_date date", "date_key int", "reason_for_recall string",
                                "recalling_firm string", "page_id bigint", "page_pos int"])
            return self.spark.createDataFrame([], schema)
        recall_date = F.coalesce(parse_recall_date("recall_initiation_date"), parse_recall_date("report_date"))
        return (existing.where(F.col("product_type") == "Food")
                .withColumn("recall_date", recall_date).withColumn("date_key", date_key("recall_date"))
                .select(*CLEAN_COLUMNS))
