"""Column rules checked on small made-up rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from safeplate.functions.classify import classify_reasons
from safeplate.functions.dates import parse_recall_date
from safeplate.functions.lookups import (category_product_type, harmonize_country, industry_product_type,
                                         product_category, rasff_severity, uk_alert_type)
from safeplate.operators.feeds import age_in_years, split_hazards


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_classifier_examples(spark):
    rows = [("Salmonella and Listeria",), ("Undeclared peanut butter",), ("Milk with glass",),
            ("Misleading claims",), ("Wrong size",), ("",), (None,), ("SALMONELLA",),
            ("Product contains undeclared FD&C Yellow",), ("Temperature abuse during transport",),
            ("may contain",), ("bacteria found",)]
    df = classify_reasons(spark.createDataFrame(rows, "reason string"), "reason")
    got = {r["reason"]: (r["recall_category"], r["recall_group"], r["recall_subgroup"]) for r in df.collect()}
    pc = "Product Contaminant"
    assert got["Salmonella and Listeria"] == (pc, "Biological Contamination", "Listeria monocytogenes")
    assert got["Undeclared peanut butter"] == (pc, "Allergens", "Milk")
    assert got["Milk with glass"] == (pc, "Foreign Objects", "Glass Fragments")
    assert got["Misleading claims"] == (pc, "Chemical Contamination", "Lead")
    assert got["Wrong size"] == ("Other", "Other", "Other")
    assert got[""] == ("Other", "Other", None)
    assert got[None] == ("Other", "Other", None)
    assert got["SALMONELLA"] == (pc, "Biological Contamination", "Salmonella")
    assert got["Product contains undeclared FD&C Yellow"] == (pc, "Undeclared Food Colors",
                                                               "Undeclared Food Colors - Other")
    assert got["Temperature abuse during transport"] == ("Process Issue", "Refrigeration Issues",
                                                          "Refrigeration Issues - Other")
    assert got["may contain"] == (pc, "Allergens", "Allergens - Other")
    assert got["bacteria found"] == (pc, "Biological Contamination", "Biological Contamination - Other")


def test_classifier_equal_reasons_get_equal_levels(spark):
    df = spark.createDataFrame([("Undeclared soy",)] * 5 + [("undeclared SOY",)], "reason string")
    out = classify_reasons(df.repartition(3), "reason").select("recall_subgroup").distinct().collect()
    assert [r[0] for r in out] == ["Soy"]


def test_harmonize_country_examples(spark):
    values = ["the netherlands", "TURKEY", "GUINEA-BISSAU", "ISLE OF MAN", "Isle of Man", "  france ", "",
              "   ", None, "USA", "côte d'ivoire", "Czechia"]
    got = one_col(spark, values, harmonize_country)
    assert got == ["Netherlands", "Türkiye", "Guinea-Bissau", "Isle Of Man", "Isle of Man", "France", None, None,
                   None, "United States", "Côte D'Ivoire", "Czech Republic"]


def test_recall_date_rule(spark):
    values = ["20240115", "2024-1-5", "2024-01-05 10:11:12", "12/31/2023", "25/12/2023", "2024-02-30", "unknown",
              "", None, "2024011", "1/5/2024 10:00"]
    got = one_col(spark, values, parse_recall_date)
    assert got == [dt.date(2024, 1, 15), dt.date(2024, 1, 5), dt.date(2024, 1, 5), dt.date(2023, 12, 31),
                   dt.date(2023, 12, 25), None, None, None, None, None, None]


def test_age_in_years(spark):
    df = spark.createDataFrame(
        [("6", "month"), ("730", "Days"), ("3", "weeks"), ("0", "years"), ("-4", None), ("abc", "years"),
         (" 40 ", None), ("2", "Decade(s)")], "age string, unit string")
    got = [r[0] for r in df.select(age_in_years(F.col("age"), F.col("unit"))).collect()]
    assert got == [0, 2, 3, None, None, None, 40, 2]


def test_split_hazards(spark):
    df = spark.createDataFrame([("3-MCPD - {industrial contaminants}",), ("mould",),
                                ("a -{b}, c - {d}",), (" x  -  { y } ",)], "hazards string")
    s, c = split_hazards("hazards")
    got = [tuple(r) for r in df.select(s, c).collect()]
    assert got == [("3-MCPD", "industrial contaminants"), ("mould", None), ("a", "b"), ("x", "y")]


def test_uk_alert_type_last_match_wins(spark):
    df = spark.createDataFrame([(["x/AA", "y/PRIN"],), (["y/PRIN", "x/AA"],), ([],), (None,), (["z/other"],),
                                (["x/FAFA", "q/none"],)], "t array<string>")
    got = [r[0] for r in df.select(uk_alert_type("t")).collect()]
    assert got == ["Product Recall", "Allergy Alert", "Alert", "Alert", "Alert", "Food Alert For Action"]


def test_rasff_severity_fallbacks(spark):
    df = spark.createDataFrame([("serious", "border rejection"), ("undecided", "alert"),
                                (None, " Information for Attention "), (None, "information for follow-up x"),
                                (None, "nonsense"), ("Serious", None)], "r string, t string")
    sev = rasff_severity("r", "t")
    got = [(x[0], x[1]) for x in df.select(sev["level"], sev["score"]).collect()]
    assert got == [("High", 10), ("High", 9), ("Medium", 5), ("Medium", 4), ("Unknown", 0), ("High", 10)]


def test_product_rules(spark):
    assert one_col(spark, ["peanut butter", "nutrition bar", "rice", None], product_category) == [
        "Dairy", "Nuts/Seeds", "Other", "Other"]
    assert one_col(spark, ["DAIRY", "Beef", "goat meat", "", None], category_product_type) == [
        "Dairy", "Other", "Fresh Protein", "Unknown", "Unknown"]
    assert one_col(spark, ["Soup", "soup", None], industry_product_type) == ["Ready-to-Eat", "Other", "Other"]


def test_hazard_filters_do_not_repeat_the_keyword_search(spark):
    texts = spark.range(4).selectExpr("array('Undeclared milk', 'listeria', '', null)[int(id)] AS reason")
    before = spark.conf.get("spark.sql.constraintPropagation.enabled")
    spark.conf.set("spark.sql.constraintPropagation.enabled", "true")
    try:
        found = classify_reasons(texts.selectExpr("upper(reason) AS reason"), "reason").where("recall_category <> 'Other'")
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert found.count() == 2
    finally:
        spark.conf.set("spark.sql.constraintPropagation.enabled", before)
    assert not [line for line in plan.splitlines() if "Filter" in line and "undeclared" in line]
