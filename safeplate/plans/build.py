"""The whole warehouse build: load every feed, build the star, write every table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safeplate.plans.star import RecallStar
from safeplate.sources.scratch import work_dir


def build_recall_star(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the ten warehouse tables under ``out`` and return each table's name, rows and path.

    Without ``out`` the tables go to a new folder under the shared checkpoint
    folder.  The returned counts are read back from the written files.
    """
    out = out or work_dir(spark, "recall-star")
    written = RecallStar(spark, root).write(out)
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count", F.lit(path).alias("path"))
             for name, path in written.items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
