"""Round trips through landed-file readers and writers in fresh temporary folders."""

import json
import tempfile

from pyspark.sql import types as T

from safeplate.sources.landing import (null_sentinels, outbreaks_since, scan_json_feed, scan_latest_snapshot,
                                       scan_paged_feed, write_json_snapshot)
from safeplate.sources.tables import FEED_SCHEMAS, write_csv_extract

RECORD = T.StructType([T.StructField("recall_number", T.StringType()), T.StructField("state", T.StringType()),
                       T.StructField("openfda", T.StructType([T.StructField("brand_name", T.ArrayType(T.StringType()))]))])


def test_json_envelope_and_bare_array(spark):
    d = tempfile.mkdtemp(prefix="json-")
    # made-up records for the test
    with open(f"{d}/page1.json", "w") as f:
        json.dump({"meta": {}, "results": [{"recall_number": "A", "state": "CA"}, {"recall_number": "B"}]}, f)
    with open(f"{d}/page2.json", "w") as f:
        json.dump([{"recall_number": "A", "state": "NY", "openfda": {"brand_name": ["x"]}}], f)
    rows = scan_json_feed(spark, d, RECORD).collect()
    assert sorted((r["recall_number"], r["state"], r["position"]) for r in rows) == [
        ("A", "CA", 0), ("A", "NY", 0), ("B", None, 1)]
    paged = {r["recall_number"]: r["state"] for r in scan_paged_feed(spark, d, RECORD).collect()}
    assert paged == {"A": "CA", "B": None}
    assert "openfda" not in scan_paged_feed(spark, d, RECORD).columns


def test_latest_snapshot_skips_validation_files(spark):
    d = tempfile.mkdtemp(prefix="snap-")
    schema = T.StructType([f for f in FEED_SCHEMAS["cdc_outbreaks"].fields if f.name != "snapshot"])
    base = spark.createDataFrame([("1", "2015")], "cdcid string, year string")
    write_json_snapshot(base, d, "20240101")
    write_json_snapshot(base.union(spark.createDataFrame([("2", "2016")], base.schema)), d, "20250101")
    write_json_snapshot(base, d, "zz_validation")
    got = scan_latest_snapshot(spark, d, schema)
    assert sorted(r["cdcid"] for r in got.collect()) == ["1", "2"]
    assert {r["snapshot"] for r in got.collect()} == {"cdc_nors_20250101"}
    assert scan_latest_snapshot(spark, tempfile.mkdtemp(prefix="empty-"), schema).count() == 0


def test_null_sentinels_and_year_cutoff(spark):
    df = spark.createDataFrame([("None", "nan", 1), ("x", None, 2), ("NONE", "Nan", 3)], "a string, b string, n int")
    assert [tuple(r) for r in null_sentinels(df).collect()] == [(None, None, 1), ("x", None, 2), ("NONE", "Nan", 3)]
    o = spark.createDataFrame([("2011",), (" 2013 ",), ("x",), ("2012",)], "year string")
    assert [r[0] for r in outbreaks_since(o).collect()] == [" 2013 ", "2012"]


def test_csv_extract_round_trip(spark):
    d = tempfile.mkdtemp(prefix="csv-") + "/out"
    df = spark.createDataFrame([(1, 'say "hi", ok'), (2, None)], "position long, reason string")
    write_csv_extract(df, d)
    back = spark.read.option("header", True).option("escape", '"').csv(d)
    assert sorted((int(r[0]), r[1]) for r in back.collect()) == [(1, 'say "hi", ok'), (2, None)]


def _workbook(path, rows):
    """Write a minimal made-up workbook: shared strings for text, numbers as values."""
    import zipfile
    strings = []
    cells_xml = []
    for r, row in enumerate(rows, start=1):
        cs = []
        for c, v in enumerate(row):
            ref = f"{chr(65 + c)}{r}"
            if v is None:
                continue
            if isinstance(v, (int, float)):
                cs.append(f'<c r="{ref}"><v>{v}</v></c>')
            else:
                strings.append(v)
                cs.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
        cells_xml.append(f'<row r="{r}">{"".join(cs)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="S" sheetId="1" r:id="rId1"/>'
                                      f'</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(cells_xml)}</sheetData></worksheet>')


def test_workbook_cells_and_header_records(spark):
    from safeplate.sources.sheets import scan_sheet_cells, scan_sheet_table
    d = tempfile.mkdtemp(prefix="xlsx-")
    _workbook(f"{d}/fsis_summary_2023.xlsx", [["Recall Number", "Open Date", "Class"], ["001-2023", "2023-01-05", 1],
                                             ["002-2023", None, "Class II"]])
    with open(f"{d}/broken.xlsx", "wb") as f:
        f.write(b"not a zip")  # made up for the test: an unreadable workbook
    cells = scan_sheet_cells(spark, d)
    got = sorted(tuple(r) for r in cells.collect())
    assert ("fsis_summary_2023.xlsx", 1, 2, "1", True) in got
    assert ("fsis_summary_2023.xlsx", 0, 0, "Recall Number", False) in got
    assert all(r[0] == "fsis_summary_2023.xlsx" for r in got) and len(got) == 8
    recs = scan_sheet_table(cells, ["recall_number", "open_date", "class"]).orderBy("row").collect()
    assert [(r["recall_number"], r["open_date"], r["class"]) for r in recs] == [
        ("001-2023", "2023-01-05", "1"), ("002-2023", None, "Class II")]
