"""Workbook sources: the first worksheet of XLSX files as cells, and header rows as records.

Files are listed and read with Spark's ``binaryFile`` source; each workbook is
decoded inside a task with ``zipfile`` and ``xml.etree`` (an XLSX file is a
zip of XML parts), so many workbooks decode in parallel and no file passes
through the driver.  A file that is not a readable workbook yields no cells.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CELL_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("row", T.IntegerType()),
    T.StructField("col", T.IntegerType()), T.StructField("text", T.StringType()),
    T.StructField("is_number", T.BooleanType())])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_REF = re.compile(r"^([A-Z]+)(\d+)$")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _texts(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _first_sheet(z: zipfile.ZipFile) -> str:
    try:
        wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
        rid = wb.find("m:sheets/m:sheet", _NS).get(_REL)
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        for rel in rels:
            if rel.get("Id") == rid:
                target = rel.get("Target").lstrip("/")
                return target if target.startswith("xl/") else posixpath.normpath(f"xl/{target}")
    except (KeyError, AttributeError, ElementTree.ParseError):
        pass
    return "xl/worksheets/sheet1.xml"


def workbook_cells(name: str, content: bytes) -> list[tuple]:
    """(file, row, col, text, is_number) of the first worksheet; zero-based; [] when unreadable."""
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_texts(si) for si in sst.findall("m:si", _NS)]
        sheet = ElementTree.fromstring(z.read(_first_sheet(z)))
    except (zipfile.BadZipFile, KeyError, ElementTree.ParseError, ValueError):
        return []
    out = []
    for c in sheet.iter(f"{{{_NS['m']}}}c"):
        m = _REF.match(c.get("r", ""))
        if not m:
            continue
        kind = c.get("t", "n")
        v = c.find("m:v", _NS)
        if kind == "s" and v is not None:
            idx = int(v.text)
            text, number = (shared[idx] if idx < len(shared) else None), False
        elif kind == "inlineStr":
            is_ = c.find("m:is", _NS)
            text, number = (_texts(is_) if is_ is not None else None), False
        elif v is not None:
            text, number = v.text, kind == "n"
        else:
            continue
        if text is None:
            continue
        out.append((name, int(m.group(2)) - 1, _col_index(m.group(1)), text, number))
    return out


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            rows.extend(workbook_cells(posixpath.basename(path), bytes(content)))
        yield pd.DataFrame(rows, columns=[f.name for f in CELL_SCHEMA.fields])


def scan_sheet_cells(spark: SparkSession, paths: str | list[str], glob: str = "*.xlsx") -> DataFrame:
    """Cells of the first worksheet of every workbook under ``paths``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(paths).select("path", "content")
    # spread the workbooks over tasks by path before decoding
    return files.repartition(F.col("path")).mapInPandas(_decode, CELL_SCHEMA)


def _snake(c):
    return F.trim(F.regexp_replace(F.lower(c), r"[^a-z0-9]+", "_"), F.lit("_"))


def scan_sheet_table(cells: DataFrame, columns: list[str]) -> DataFrame:
    """Records of worksheets whose first row is a header; headers are matched in lower snake case.

    ``columns`` names the wanted fields; a field missing from a file's header
    is null.  Each record keeps its ``file`` and zero-based ``row``.
    """
    header = (cells.where(F.col("row") == 0).select("file", "col", _snake(F.col("text")).alias("field"))
              .groupBy("file", "field").agg(F.min("col").alias("col")))  # a repeated header keeps its first column
    body = cells.where(F.col("row") > 0).join(header, ["file", "col"], "inner")
    records = body.groupBy("file", "row").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "text"))).alias("__m"))
    return records.select("file", "row", *[F.col("__m")[c].alias(c) for c in columns])
