"""Publishing the warehouse: build it aside, check the written tables, and show them only if they are sound.

Users open the warehouse folder with :func:`safeplate.plans.star.open_star`, or name it as the folder of a report.  They
get the last published version, so they see all tables of one build and never a half-written or broken one.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safeplate.operators.staging import SOURCE_RANK
from safeplate.plans.star import RecallStar, WrittenStar
from safeplate.sources.scratch import work_dir
from safeplate.sources.tables import literal_table, write_table

#: Key columns of the recall fact and where their members are.
REFERENCES = {
    "geography_key": ("dim_geography", "geography_key"), "origin_geography_key": ("dim_geography", "geography_key"),
    "classification_key": ("dim_classification", "classification_key"), "product_key": ("dim_product", "product_key"),
    "company_key": ("dim_company", "company_key"), "date_key": ("dim_date", "date_key"),
}
NEEDED = ["recall_id", "recall_date", "source", "geography_key", "classification_key"]
#: Percent of rows that may lack a needed value.
MAX_MISSING = 5
CHECKS = "check string, subject string, observed long, passed boolean, required boolean, published boolean"


def _orphans(star: WrittenStar, key: str) -> DataFrame:
    """The number of recalls whose ``key`` has no member; they are counted for each key before the join."""
    table, member = REFERENCES[key]
    used = star.fact_recalls.groupBy(F.col(key).alias("__key")).agg(F.count(F.lit(1)).alias("__rows"))
    if key == "origin_geography_key":  # not every record names an origin
        used = used.where(F.col("__key").isNotNull())
    lost = used.join(getattr(star, table), F.col("__key") == F.col(member), "left_anti")
    return lost.agg(F.lit(key).alias("key"), F.coalesce(F.sum("__rows"), F.lit(0)).alias("rows"))


def check_star(star: WrittenStar, first_year: int = 2012, last_year: int = 2026) -> list[tuple[str, str, int, bool, bool]]:
    """Check the recall fact of a written warehouse: check, subject, observed rows, passed, required."""
    count = lambda condition, name: F.count(F.when(condition, 1)).alias(name)
    seen = star.fact_recalls.agg(
        F.count(F.lit(1)).alias("all"), *[count(F.col("source") == source, source) for source in SOURCE_RANK],
        *[count(F.col(c).isNull() | (F.col(c).cast("string") == "None"), f"no_{c}") for c in NEEDED],
        count(~F.year("recall_date").between(first_year, last_year), "outside")).first()
    orphans = dict(reduce(DataFrame.unionAll, [_orphans(star, key) for key in REFERENCES]).collect())  # a row for each key
    return [
        *[("row_count", source, seen[source], seen[source] > 0, True) for source in SOURCE_RANK],
        *[("orphan_keys", key, orphans[key], orphans[key] == 0, key != "date_key") for key in REFERENCES],
        *[("missing_values", c, seen[f"no_{c}"], seen[f"no_{c}"] == 0 or 100 * seen[f"no_{c}"] < MAX_MISSING * seen["all"],
           False) for c in NEEDED],
        ("date_window", "recall_date", seen["outside"], seen["outside"] == 0, False),
    ]


def publish_star(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Build all tables from the feeds under ``root`` as a new version in ``warehouse``, and publish it if it is sound.

    Returns the checks, which are also kept beside the tables.  After a failed required check users keep the version
    before.  Without ``warehouse`` a new folder under the shared checkpoint folder is taken.
    """
    warehouse = (warehouse or work_dir(spark, "published-star")).rstrip("/")
    version = f"{warehouse}/version-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    RecallStar(spark, root).write(version, by_year=True)
    checks = check_star(WrittenStar(spark, version))
    sound = all(passed for *_, passed, required in checks if required)
    write_table(literal_table(spark, [(*check, sound) for check in checks], CHECKS), f"{version}/checks")
    if sound:  # the last file of this small table makes the whole version visible
        write_table(literal_table(spark, [(version,)], "version string"), f"{version}/published")
    return spark.read.parquet(f"{version}/checks")
