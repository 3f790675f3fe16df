"""Landed raw files: JSON envelopes, paged feeds and dated snapshots.

Feeds arrive as JSON documents: an envelope object whose records sit under a
key (``results`` for FDA and CAERS, ``items`` for UK alerts), a bare JSON
array, or JSON Lines.  An envelope or array is one document that cannot be
split, so each file is read whole by one task and exploded into records that
keep their file and position; the records are then spread over the cluster.
JSON Lines files are read splittably.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from safeplate.operators.keys import first_rows


def scan_json_feed(spark: SparkSession, paths: str | list[str], schema: T.StructType,
                   envelope: str | None = "results", partitions: int | None = None) -> DataFrame:
    """One row per record of JSON envelope (or bare array) files, with ``source_file`` and ``position``.

    ``envelope=None`` reads bare arrays only; otherwise a document may be an
    envelope object or a bare array.  ``position`` is the 0-based place of the
    record in its document.  A file that is not JSON fails the job, so no page is lost unseen.
    """
    docs = spark.read.text(paths, wholetext=True).select(
        F.input_file_name().alias("source_file"), F.col("value").alias("doc"))
    array_type = T.ArrayType(schema)
    bare = F.from_json(F.col("doc"), array_type)
    records = bare
    if envelope:
        wrapped = F.from_json(F.col("doc"), T.StructType([T.StructField(envelope, array_type)]))[envelope]
        records = F.when(F.ltrim(F.col("doc")).startswith("["), bare).otherwise(wrapped)
    broken = (F.trim("doc") != "") & F.get_json_object("doc", "$").isNull()
    records = F.when(broken, F.raise_error(F.concat(F.lit("not a JSON document: "), "source_file"))).otherwise(records)
    exploded = docs.select("source_file", F.posexplode_outer(records).alias("position", "record"))
    out = exploded.where(F.col("record").isNotNull()).select("source_file", "position", "record.*")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return out.repartition(n)


def scan_json_lines(spark: SparkSession, paths: str | list[str], schema: T.StructType) -> DataFrame:
    """Records of JSON Lines files (one record per line), read splittably with a declared schema."""
    return spark.read.schema(schema).json(paths)


def scan_paged_feed(spark: SparkSession, paths: str | list[str], schema: T.StructType,
                    key: str = "recall_number", envelope: str | None = "results") -> DataFrame:
    """Landed pages joined up: the first record of each key in (file, position) order, ``openfda`` dropped."""
    rows = scan_json_feed(spark, paths, schema, envelope)
    if "openfda" in rows.columns:
        rows = rows.drop("openfda")
    return first_rows(rows, [key], ["source_file", "position"])


def write_json_snapshot(df: DataFrame, folder: str, day: str, prefix: str = "cdc_nors_") -> str:
    """Write a dated raw snapshot (JSON Lines) as ``<folder>/<prefix><day>`` and return its path."""
    path = f"{folder.rstrip('/')}/{prefix}{day}"
    df.write.mode("overwrite").json(path)
    return path


def scan_latest_snapshot(spark: SparkSession, folder: str, schema: T.StructType,
                         prefix: str = "cdc_nors_") -> DataFrame:
    """Records of the snapshot whose name sorts last among ``<prefix>*`` names without ``validation``.

    Snapshot names are found from the file listing alone (only paths are
    read); no snapshot gives an empty table.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
               .select("path"))
    named = listing.select("path", F.regexp_extract("path", rf"/({prefix}[^/]*)(/|$)", 1).alias("snapshot"))
    named = named.where((F.col("snapshot") != "") & ~F.col("snapshot").contains("validation"))
    latest = named.agg(F.max("snapshot").alias("snapshot")).first()["snapshot"]
    if latest is None:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.schema(schema).json(f"{folder.rstrip('/')}/{latest}").withColumn("snapshot", F.lit(latest))


def null_sentinels(df: DataFrame, sentinels: tuple[str, ...] = ("None", "nan")) -> DataFrame:
    """Turn the exact texts ``None`` and ``nan`` into null in every string column."""
    return df.select(*[
        F.when(~F.col(f.name).isin(*sentinels), F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields])


def outbreaks_since(df: DataFrame, min_year: int = 2012, year_col: str = "year") -> DataFrame:
    """Outbreak records from ``min_year`` on, newest first."""
    year = F.trim(F.col(year_col)).try_cast("int")
    return df.where(year >= min_year).orderBy(year.desc())
