"""Reading landed feeds and writing warehouse tables.

Feeds are Parquet tables named after the feed under one root folder
(``<root>/<name>.parquet``).  Every read declares its schema, so a missing
optional feed yields a typed empty DataFrame instead of an error and Spark
never has to infer types from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()

FEED_SCHEMAS: dict[str, T.StructType] = {
    "fda_enforcement": T.StructType([
        *[T.StructField(n, S) for n in [
            "recall_number", "event_id", "product_type", "classification", "recall_initiation_date",
            "report_date", "product_description", "reason_for_recall", "recalling_firm", "city", "state",
            "country", "distribution_pattern"]],
        T.StructField("openfda", T.StructType([
            T.StructField("brand_name", T.ArrayType(S)), T.StructField("manufacturer_name", T.ArrayType(S))])),
        T.StructField("page_id", T.LongType()),
        T.StructField("page_pos", T.IntegerType()),
    ]),
    "fsis_recalls": T.StructType([T.StructField(n, S) for n in [
        "recall_number", "open_date", "class", "product", "species", "problem_type"]]),
    "fsis_api_records": T.StructType([T.StructField(n, S) for n in [
        "field_recall_number", "langcode", "field_recall_date", "field_recall_type", "field_recall_classification",
        "field_product_items", "field_establishment", "field_recall_reason", "field_states", "field_year"]]),
    "rasff_legacy": T.StructType([T.StructField(n, S) for n in [
        "reference", "date", "notifying", "origin", "type", "type2", "subject", "product", "product_category",
        "action_taken", "distribution_status", "hazard_category", "substance_finding"]]),
    "rasff_current": T.StructType([T.StructField(n, S) for n in [
        "reference", "date", "notifying_country", "origin", "type", "classification", "subject", "category",
        "distribution", "hazards", "risk_decision"]]),
    "uk_alerts": T.StructType([
        *[T.StructField(n, S) for n in ["notation", "created", "title", "short_title", "alert_url"]],
        T.StructField("type", T.ArrayType(S)),
        T.StructField("product_details", T.ArrayType(T.StructType([T.StructField("product_name", S)]))),
        T.StructField("problem", T.ArrayType(T.StructType([
            T.StructField("risk_statement", S),
            T.StructField("allergen", T.ArrayType(T.StructType([T.StructField("label", S)])))]))),
        T.StructField("country", T.ArrayType(T.StructType([T.StructField("label", S)]))),
        T.StructField("status", T.StructType([T.StructField("label", S)])),
    ]),
    "cdc_outbreaks": T.StructType([T.StructField(n, S) for n in [
        "snapshot", "cdcid", "year", "month", "state", "primary_mode", "illnesses", "hospitalizations", "deaths",
        "etiology", "serotype_or_genotype", "food_vehicle", "ifsac_category", "setting"]]),
    "caers_reports": T.StructType([
        T.StructField("report_number", S),
        T.StructField("date_created", S),
        T.StructField("products", T.ArrayType(T.StructType([
            T.StructField("industry_code", S), T.StructField("industry_name", S), T.StructField("name_brand", S)]))),
        T.StructField("consumer", T.StructType([
            T.StructField("age", S), T.StructField("age_unit", S), T.StructField("gender", S)])),
        T.StructField("outcomes", T.ArrayType(S)),
        T.StructField("reactions", T.ArrayType(S)),
    ]),
    "fsis_grid_cells": T.StructType([
        T.StructField("file", S), T.StructField("row", T.IntegerType()), T.StructField("col", T.IntegerType()),
        T.StructField("text", S), T.StructField("is_number", T.BooleanType())]),
    "alert_ledger": T.StructType([T.StructField("recall_number", S)]),
    "alert_recipients": T.StructType([T.StructField("address", S)]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the cluster file system."""
    return _exists(spark, path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a pattern with wildcards, sorted."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(x.getPath()) for x in fs.globStatus(jpath) or [])


def landed_files(spark: SparkSession, root: str) -> str:
    """Names, sizes and modification times of the files of all feeds under ``root``."""
    jvm, listed = spark.sparkContext._jvm, []
    for name in FEED_SCHEMAS:
        if path_exists(spark, table_path(root, name)):
            path = jvm.org.apache.hadoop.fs.Path(table_path(root, name))
            fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
            listed += [f"{x.getPath()} {x.getLen()} {x.getModificationTime()}" for x in fs.listStatus(path)]
    return "\n".join(listed)


def read_feed(spark: SparkSession, root: str, name: str, required: bool = True) -> DataFrame:
    """A landed feed with its declared schema.  An absent optional feed is empty."""
    schema = FEED_SCHEMAS[name]
    path = table_path(root, name)
    if not required and not path_exists(spark, path):
        return literal_table(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A warehouse table; a missing one is empty when its schema is known."""
    if schema is not None and not path_exists(spark, path):
        return literal_table(spark, [], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write one warehouse table as Parquet; a table that is already there is an error unless ``mode`` says more."""
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv_extract(df: DataFrame, path: str) -> None:
    """CSV copy of a table for spreadsheet users, with a header row; the folder must be new."""
    df.write.option("header", True).option("escape", '"').csv(path)


def literal_table(spark: SparkSession, rows: list[tuple], schema: str | T.StructType) -> DataFrame:
    """A small constant table expressed as Spark literals.

    Unlike ``createDataFrame`` on local rows, the plan is made of literals
    only, so two equal tables have equal plans and cached results built on
    them are shared between jobs.
    """
    from pyspark.sql import functions as F
    struct = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in struct.fields])
    # one array literal per column, zipped into rows and exploded
    columns = [F.lit([row[i] for row in rows]).cast(T.ArrayType(f.dataType)).alias(f.name)
               for i, f in enumerate(struct.fields)]
    return spark.range(1).select(F.inline(F.arrays_zip(*columns)))
