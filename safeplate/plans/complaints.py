"""Consumer complaints about a product in the weeks before its recall."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from safeplate.operators import feeds
from safeplate.plans.star import RecallStar
from safeplate.sources.scratch import work_dir
from safeplate.sources.tables import read_feed, write_table


def distinct_words(text: Column) -> Column:
    """The different words of a text, runs of letters and digits in small letters, sorted; none for a null text."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.array_sort(F.array_distinct(words))


def match_complaints(recalls: DataFrame, reports: DataFrame, within_days: int = 90) -> DataFrame:
    """Recalls (``recall_number``, ``recall_date``, ``product``) whose product was complained about shortly before.

    ``recalls`` has one row per ``recall_number`` and ``reports`` one per report: ``report_date``, ``serious`` and
    ``brands``, a list of product names. A report is about a recall if all words of one of its names, at least two,
    stand in the recall's product text.

    Recalls are told apart only by the names that their products match, and reports only by their names and day. So
    reports are added up by day once for each such list of names, and a window over the days gives the sums before
    each recall. No recall meets single reports.
    """
    worded = F.filter(F.transform("brands", distinct_words), lambda words: F.size(words) > 1)
    named = F.array_sort(F.array_distinct(F.transform(worded, lambda words: F.array_join(words, " "))))
    daily = _kept(reports.select(named.alias("names"), "report_date", F.col("serious").cast("int").alias("serious"))
                  .where(F.size("names") > 0).groupBy("names", "report_date")
                  .agg(F.count("*").alias("reports"), F.sum("serious").alias("serious")), "complaints")
    names = _kept(daily.select(F.explode("names").alias("name")).distinct(), "complaint-names")
    name_words = names.select("name", F.explode(F.split("name", " ")).alias("word"))
    vocabulary = _kept(name_words.select("word").distinct(), "complaint-words")

    # words that no name has, such as lot codes, tell no products apart
    products = (recalls.select("recall_number", "recall_date", F.explode(distinct_words(F.col("product"))).alias("word"))
                .join(vocabulary, "word").groupBy("recall_number", "recall_date")
                .agg(F.array_sort(F.collect_set("word")).alias("words")).where(F.size("words") > 1))
    products = _kept(products, "recalled-products")
    matched = products.join(_matched_names(products.select("words").distinct(), name_words), "words")
    about = _kept(matched.select("recall_number", "recall_date", "about"), "recalls-by-name")

    day = F.unix_date("recall_date")
    periods = F.sequence(F.floor((day - within_days) / within_days), F.floor((day - 1) / within_days))
    asked = about.select("about", "recall_date").distinct()
    wanted = (asked.select("about", F.explode(periods).alias("period")).distinct()
              .select("about", "period", F.explode("about").alias("name")))
    dated = daily.select("*", F.floor(F.unix_date("report_date") / within_days).alias("period"),
                         F.explode("names").alias("name"))
    # a report with several of the names counts by the first of them
    once = F.array_min(F.array_intersect("about", "names")) == F.col("name")
    counted = (wanted.join(dated, ["name", "period"]).where(once).groupBy("about", "report_date")
               .agg(F.sum("reports").alias("reports"), F.sum("serious").alias("serious")))

    before = Window.partitionBy("about").orderBy("day").rangeBetween(-within_days, -1)
    days = (counted.withColumn("day", F.unix_date("report_date"))
            .unionByName(asked.withColumn("day", day), allowMissingColumns=True))
    sums = (days.select("about", "recall_date", F.sum("reports").over(before).alias("reports"),
                        F.sum("serious").over(before).alias("serious_reports"),
                        F.min("report_date").over(before).alias("first_report_date"))
            .where(F.col("recall_date").isNotNull() & (F.col("reports") > 0)))
    # lists that repeat are small in files but not in memory, so this table isn't sent around
    return (about.hint("merge").join(sums, ["about", "recall_date"])
            .select("recall_number", "recall_date", "reports", "serious_reports", "first_report_date",
                    F.datediff("recall_date", "first_report_date").alias("lead_days")))


def _matched_names(products: DataFrame, name_words: DataFrame) -> DataFrame:
    """``products`` (``words``) with ``about``: all names whose words are among theirs; those without any drop out.

    A name is looked up by its word that is rarest in the products, so common words bring no candidates together.
    """
    spelled = products.select("words", F.explode("words").alias("word"))
    frequency = spelled.groupBy("word").agg(F.count("*").alias("n"))
    # a name with a word that no product has can't match
    rarest = (name_words.join(frequency, "word", "left").groupBy("name")
              .agg(F.min(F.struct("n", "word"))["word"].alias("word"), F.count("n").alias("found"),
                   F.array_sort(F.collect_list("word")).alias("spelling"))
              .where(F.col("found") == F.size("spelling")))
    return (spelled.join(rarest, "word").where(F.size(F.array_except("spelling", "words")) == 0)
            .groupBy("words").agg(F.array_sort(F.collect_set("name")).alias("about")))


def _kept(table: DataFrame, name: str) -> DataFrame:
    """``table`` written once to the shared folder, as several steps read it; small ones then go to every executor."""
    path = work_dir(table.sparkSession, name)
    write_table(table, path)
    return table.sparkSession.read.parquet(path)


def complaints_before_recall(spark: SparkSession, root: str, within_days: int = 90) -> DataFrame:
    """FDA recalls whose product consumers had reported as harmful in the ``within_days`` before."""
    recalls = RecallStar(spark, root).fda.where("recall_date is not null").select(
        "recall_number", F.to_date("recall_date").alias("recall_date"), F.col("product_description").alias("product"))
    reports = (feeds.caers_food_reports(read_feed(spark, root, "caers_reports"))
               .select("report_number", feeds.report_date(F.col("date_created")).alias("report_date"),
                       feeds.severe_outcome(F.col("outcomes")).alias("serious"),
                       F.col("products.name_brand").alias("brands"))
               .where("report_date is not null").dropDuplicates(["report_number"]))
    return match_complaints(recalls, reports, within_days)
