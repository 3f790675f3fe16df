"""Watching recalls as they come in: surges, pending classes, answers to outbreaks and the US next to the EU.

Records are first counted by day or month and kind. What is compared over time is therefore bounded by the calendar,
however many recalls the feeds hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from safeplate.functions.classify import classify_reasons
from safeplate.functions.dates import parse_recall_date
from safeplate.functions.lookups import product_category
from safeplate.functions.text import blank_to_null
from safeplate.plans.history import revisions
from safeplate.plans.star import RecallStar
from safeplate.sources.tables import read_feed

HAZARD = ["recall_category", "recall_group", "recall_subgroup"]


def _in_calendar(star: RecallStar) -> Column:
    """Whether a record's day lies in the calendar; names its date once, as the filter then parses it only once."""
    return F.year("recall_date").isin(list(range(star.first_year, star.last_year + 1)))


def surges(recalls: DataFrame, first_month: int, least: int = 3) -> DataFrame:
    """Months in which a hazard caused far more recalls than a twelfth of those in the twelve months before.

    ``recalls`` has ``recall_group``, ``recall_subgroup`` and ``month_number``, the months since year 0. A month
    counts as a surge with at least ``least`` recalls and three standard deviations of a Poisson count above what was
    expected. Only months before it are looked at, so later recalls never change an earlier result.
    """
    hazard = ["recall_group", "recall_subgroup"]
    year_before = Window.partitionBy(*hazard).orderBy("month_number").rangeBetween(-12, -1)
    months = recalls.groupBy(*hazard, "month_number").agg(F.count("*").alias("recalls"))
    months = months.withColumn("before", F.coalesce(F.sum("recalls").over(year_before), F.lit(0)))
    excess = 12 * F.col("recalls") - F.col("before")  # twelve times the excess, in whole numbers
    found = months.where((F.col("month_number") >= first_month) & (F.col("recalls") >= least) & (excess > 0)
                         & (excess * excess > 108 * F.col("before")))
    return found.select(*hazard, F.floor(F.col("month_number") / 12).cast("int").alias("year"),
                        (F.col("month_number") % 12 + 1).cast("int").alias("month"), "recalls",
                        (F.col("before") / 12).alias("expected"))


def hazard_surges(spark: SparkSession, root: str) -> DataFrame:
    """Months with a surge of recalls for one hazard, over all four feeds."""
    star = RecallStar(spark, root)
    month = F.year("recall_date") * 12 + F.month("recall_date") - 1
    dated = star.classified.where(_in_calendar(star) & (F.col("recall_category") != "Other"))
    return surges(dated.select("recall_group", "recall_subgroup", month.alias("month_number")),
                  first_month=(star.first_year + 1) * 12)


def usa_vs_eu_hazards(spark: SparkSession, root: str) -> DataFrame:
    """US and EU recalls by year and hazard group: number, share of the side's year, and how many are of high severity."""
    star = RecallStar(spark, root)
    recalls = classify_reasons(star.staged_classes.where(_in_calendar(star) & (F.col("source") != "UK_FSA")), "reason", star.rules)
    sides = {"usa": F.col("source") != "RASFF", "eu": F.col("source") == "RASFF"}
    high = F.col("severity_level") == "High"
    counts = recalls.groupBy(F.year("recall_date").alias("year"), "recall_group").agg(
        *[F.count_if(side).alias(f"{name}_recalls") for name, side in sides.items()],
        *[F.count_if(side & high).alias(f"{name}_high_severity") for name, side in sides.items()])
    year = Window.partitionBy("year")

    def share(side: str) -> Column:
        total = F.sum(f"{side}_recalls").over(year)
        return F.when(total > 0, F.col(f"{side}_recalls") / total).otherwise(F.lit(0.0)).alias(f"{side}_share")

    return counts.select("year", "recall_group", "usa_recalls", "eu_recalls", share("usa"), share("eu"),
                         "usa_high_severity", "eu_high_severity")


def triage(recalls: DataFrame) -> DataFrame:
    """What class pending recalls will probably get, by earlier recalls of their kind.

    ``recalls`` has ``recall_number``, ``recall_date``, ``classification`` and the columns of the kind: three hazard
    levels and ``product_category``; missing values are equal. Only classified recalls of an earlier day are precedents.
    """
    kind = [*HAZARD, "product_category"]
    classes = ["Class I", "Class II", "Class III"]
    before = Window.partitionBy(*kind).orderBy("recall_date").rowsBetween(Window.unboundedPreceding, -1)
    days = recalls.groupBy(*kind, "recall_date").agg(
        *[F.count_if(F.col("classification") == c).alias(c) for c in classes])
    so_far = days.select(*[F.col(c).alias(f"__{c}") for c in [*kind, "recall_date"]],
                         *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in classes])
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in [*kind, "recall_date"]]
    pending = recalls.where("classification = 'Not Yet Classified'").join(so_far, same)
    one, two, three = (F.col(c) for c in classes)
    total = one + two + three
    likely = F.when((one >= two) & (one >= three), classes[0]).when(two >= three, classes[1]).otherwise(classes[2])
    return pending.select("recall_number", "recall_date", "recall_group", "recall_subgroup", "product_category",
                          total.alias("precedents"), F.when(total > 0, one / total).alias("class1_share"),
                          F.when(total > 0, likely).alias("likely_class"))


def triage_pending_recalls(spark: SparkSession, root: str) -> DataFrame:
    """How severe the FDA recalls that await their class will probably be."""
    star = RecallStar(spark, root)
    text = F.col("product_description")
    recalls = star.fda.where("recall_date is not null").select(
        "recall_number", F.to_date("recall_date").alias("recall_date"),
        F.substring(blank_to_null("reason_for_recall"), 1, 500).alias("reason"),
        F.when(text.isNotNull(), product_category(text)).alias("product_category"))
    current = (revisions(read_feed(spark, root, "fda_enforcement")).where("is_current")
               .select("recall_number", "classification"))
    return triage(classify_reasons(recalls.join(current, "recall_number"), "reason", star.rules))


def first_answers(outbreaks: DataFrame, recalls: DataFrame, within_days: int = 180) -> DataFrame:
    """Each outbreak with the recalls of such food for the same pathogen that followed within ``within_days``.

    ``outbreaks`` has ``outbreak_month``, ``pathogen`` and ``product_category``, among others; ``recalls`` has the last
    two, ``source``, ``recall_id`` and ``recall_date``. A recall listed on several days counts once: a day is matched
    only if no earlier listing falls into the same period. Both sides meet as months and days, not as single records.
    """
    food = ["pathogen", "product_category"]
    listing = Window.partitionBy(*food, "source", "recall_id").orderBy("recall_date")
    days = (recalls.select(*food, "source", "recall_id", "recall_date").distinct()
            .withColumn("listed_before", F.lag("recall_date").over(listing))
            .groupBy(*food, "recall_date", "listed_before")
            .agg(F.count("*").alias("n"), F.min(F.struct("source", "recall_id")).alias("first")))
    months = outbreaks.select(*food, "outbreak_month").distinct()
    follows = F.col("recall_date").between(F.col("outbreak_month"), F.date_add("outbreak_month", within_days))
    unseen = F.col("listed_before").isNull() | (F.col("listed_before") < F.col("outbreak_month"))
    answers = (months.join(days, food).where(follows & unseen).groupBy(*food, "outbreak_month")
               .agg(F.sum("n").alias("recalls"), F.min(F.struct("recall_date", "first")).alias("answer")))
    return outbreaks.join(answers, [*food, "outbreak_month"], "left").select(
        *outbreaks.columns, F.coalesce("recalls", F.lit(0)).alias("recalls"),
        F.col("answer.first.source").alias("first_source"), F.col("answer.first.recall_id").alias("first_recall_id"),
        F.col("answer.recall_date").alias("first_recall_date"),
        F.datediff("answer.recall_date", "outbreak_month").alias("days_to_recall"))


def outbreak_recall_response(spark: SparkSession, root: str, within_days: int = 180) -> DataFrame:
    """How long it took until food like that of an outbreak was recalled for the same pathogen."""
    star = RecallStar(spark, root)

    def contaminated(records: DataFrame, text: str) -> DataFrame:
        found = classify_reasons(records, text, star.rules).where("recall_group = 'Biological Contamination'")
        return found.drop(text).withColumnRenamed("recall_subgroup", "pathogen").where("product_category <> 'Other'")

    month = parse_recall_date(F.col("date_key").cast("string"))
    outbreaks = contaminated(star.outbreaks.dropDuplicates(["outbreak_id"]).select(
        "outbreak_id", month.alias("outbreak_month"), F.col("pathogen").alias("etiology"),
        product_category("food_vehicle").alias("product_category"), "illnesses"), "etiology")
    outbreaks = outbreaks.where("outbreak_month is not null").select(
        "outbreak_id", "outbreak_month", "pathogen", "product_category", "illnesses")

    def recalls(source: str, records: DataFrame, day: Column, product: str, reason: str) -> DataFrame:
        return records.select(F.lit(source).alias("source"), blank_to_null("recall_number").alias("recall_id"),
                              F.to_date(day).alias("recall_date"), product_category(product).alias("product_category"),
                              F.substring(blank_to_null(reason), 1, 500).alias("reason"))

    fda = recalls("FDA", star.fda, F.col("recall_date"), "product_description", "reason_for_recall")
    fsis = recalls("FSIS", star.raw("fsis_recalls"), parse_recall_date("open_date"), "product", "problem_type")
    return first_answers(outbreaks, contaminated(fda.unionByName(fsis), "reason"), within_days)
