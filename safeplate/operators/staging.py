"""One staged row per source record, in a schema shared by the four recall feeds.

Besides the public staged columns, each row carries the lookup text that the
dimension joins need (state, country, firm, EU risk and countries) and an
ordering struct ``ord`` = (source rank, page, position, id) that fixes the
fact numbering: FDA first in landing order, then FSIS, EU and UK records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safeplate.functions.dates import date_key
from safeplate.functions.text import blank_to_null

STAGED_COLUMNS = ["source", "recall_id", "event_id", "recall_date", "date_key", "class_text", "product_text",
                  "reason", "distribution_scope", "action_taken"]
LOOKUP_COLUMNS = ["risk_text", "state_text", "country_text", "firm_text", "notifying_text", "origin_text"]
SOURCE_RANK = {"FDA": 1, "FSIS": 2, "RASFF": 3, "UK_FSA": 4}


def _null() -> Column:
    return F.lit(None).cast("string")


def _cut(col: Column, n: int) -> Column:
    return F.substring(blank_to_null(col), 1, n)


def _row(source: str, recall_id: Column, event_id: Column, recall_date: Column, class_text: Column,
         product_text: Column, reason: Column, distribution: Column, action: Column, page_id: Column,
         page_pos: Column, lookups: dict[str, Column]) -> list[Column]:
    rid = blank_to_null(recall_id)
    ts = recall_date.cast("timestamp_ntz")
    cols = [
        F.lit(source).alias("source"),
        rid.alias("recall_id"),
        F.coalesce(blank_to_null(event_id), rid).alias("event_id"),
        ts.alias("recall_date"),
        date_key(ts).alias("date_key"),
        blank_to_null(class_text).alias("class_text"),
        _cut(product_text, 200).alias("product_text"),
        _cut(reason, 500).alias("reason"),
        _cut(distribution, 200).alias("distribution_scope"),
        _cut(action, 200).alias("action_taken"),
    ]
    cols += [lookups.get(name, _null()).alias(name) for name in LOOKUP_COLUMNS]
    cols.append(F.struct(F.lit(SOURCE_RANK[source]).alias("rank"), page_id.cast("long").alias("page"),
                         page_pos.cast("int").alias("pos"), rid.alias("id")).alias("ord"))
    return cols


def stage_fda(fda: DataFrame) -> DataFrame:
    """From the cleaned FDA table (with ``page_id``/``page_pos``)."""
    return fda.select(*_row(
        "FDA", F.col("recall_number"), F.col("event_id"), F.col("recall_date"), F.col("classification"),
        F.col("product_description"), F.col("reason_for_recall"), F.col("distribution_pattern"), _null(),
        F.col("page_id"), F.col("page_pos"),
        {"state_text": F.col("state"), "country_text": F.col("country"),
         "firm_text": F.substring("recalling_firm", 1, 200)}))


def stage_fsis(fsis: DataFrame) -> DataFrame:
    """From the loaded FSIS table."""
    return fsis.select(*_row(
        "FSIS", F.col("recall_number"), _null(), F.col("recall_date"), F.col("original_class"), F.col("product"),
        F.col("problem_type"), _null(), _null(), F.lit(0), F.lit(0), {}))


def rasff_reason(substance: Column, category: Column) -> Column:
    """``substance (category)``, ``substance ()`` without category, the category alone, else null."""
    s = blank_to_null(substance)
    c = blank_to_null(category)
    return (F.when(s.isNotNull() & c.isNotNull(), F.concat(s, F.lit(" ("), c, F.lit(")")))
            .when(s.isNotNull(), F.concat(s, F.lit(" ()")))
            .when(c.isNotNull(), c))


def stage_rasff(rasff: DataFrame) -> DataFrame:
    """From the merged EU notification table."""
    return rasff.select(*_row(
        "RASFF", F.col("reference"), _null(), F.col("date"), F.col("classification"), F.col("subject"),
        rasff_reason(F.col("substance"), F.col("hazard_category")), F.col("distribution"), F.col("action_taken"),
        F.lit(0), F.lit(0),
        {"risk_text": F.col("risk_decision"), "notifying_text": F.col("notifying_country"),
         "origin_text": F.col("origin")}))


def stage_uk(uk: DataFrame) -> DataFrame:
    """From the flattened UK alert table."""
    reason = F.coalesce(blank_to_null(F.col("risk_statement")),
                        F.when(blank_to_null(F.col("allergens")).isNotNull(),
                               F.concat(F.lit("Allergens: "), F.col("allergens"))))
    return uk.select(*_row(
        "UK_FSA", F.col("reference"), _null(), F.col("date"), F.col("alert_type"), F.col("product_name"), reason,
        F.col("countries"), _null(), F.lit(0), F.lit(0), {}))


def union_recalls(*staged: DataFrame) -> DataFrame:
    """Append the staged sources; the ``ord`` column keeps their relative order."""
    out = staged[0]
    for df in staged[1:]:
        out = out.unionByName(df)
    return out
