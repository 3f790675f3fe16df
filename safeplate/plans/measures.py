"""Dashboard measures and time intelligence over the recall warehouse.

A measure takes a grouping (``by``) and a slicer (``where``, a mapping from
column to allowed values).  A measure with its own filter on a column
replaces any slicer on that column.  An empty count is 0.

Time measures run over a dense calendar spine so that months or days without
records still appear; the spine is bounded by the calendar, so windows over
it are cheap, and record-level work is always grouped before it reaches them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from safeplate.functions import vocab
from safeplate.plans.reports import _usable_state, _year, in_calendar, product_records
from safeplate.plans.star import RecallStar, WrittenStar, open_star
from safeplate.sources.tables import literal_table


def _slice(where: Mapping[str, object] | None, skip: Sequence[str] = ()) -> Column:
    cond = F.lit(True)
    for col, values in (where or {}).items():
        if col in skip:
            continue
        vals = list(values) if isinstance(values, (list, tuple, set)) else [values]
        cond = cond & F.col(col).isin(vals)
    return cond


def _with_year(df: DataFrame, by: str) -> DataFrame:
    return df.withColumn("year", _year()) if by == "year" else df


def recall_counts(spark: SparkSession, root: str, by: str = "year",
                  where: Mapping[str, object] | None = None) -> DataFrame:
    """Total, US (FDA or FSIS), FDA, FSIS and EU recalls per group."""
    df = _with_year(open_star(spark, root).staged, by)
    s_all = _slice(where)
    s_free = _slice(where, skip=["source"])
    src = F.col("source")
    return df.groupBy(by).agg(
        F.count_if(s_all).alias("total_recalls"),
        F.count_if(s_free & src.isin("FDA", "FSIS")).alias("usa_recalls"),
        F.count_if(s_free & (src == "FDA")).alias("fda_recalls"),
        F.count_if(s_free & (src == "FSIS")).alias("fsis_recalls"),
        F.count_if(s_free & (src == "RASFF")).alias("eu_recalls"))


def severity_counts(spark: SparkSession, root: str, by: str = "year",
                    where: Mapping[str, object] | None = None) -> DataFrame:
    """Class I, II and III counts, the Class I share of all recalls and the high-severity count."""
    df = _with_year(open_star(spark, root).staged_classes, by).where(_slice(where))
    lvl = F.col("usa_class_level")
    out = df.groupBy(by).agg(
        F.count_if(lvl == "Class I").alias("class1_count"), F.count_if(lvl == "Class II").alias("class2_count"),
        F.count_if(lvl == "Class III").alias("class3_count"), F.count(F.lit(1)).alias("__n"),
        F.count_if(F.col("severity_level") == "High").alias("high_severity_count"))
    return out.select(by, "class1_count", "class2_count", "class3_count",
                      F.coalesce(F.try_divide(F.col("class1_count").cast("double"), F.col("__n")), F.lit(0.0))
                      .alias("high_severity_pct"), "high_severity_count")


def average_monthly_recalls(spark: SparkSession, root: str, by: str = "source",
                            where: Mapping[str, object] | None = None) -> DataFrame:
    """Mean over years with records of the year's record count / 12, per group and overall (``ALL``)."""
    star = open_star(spark, root)
    df = in_calendar(star, star.staged).where(_slice(where)).withColumn("year", _year())
    per = df.groupBy(by, "year").agg(F.count(F.lit(1)).alias("n"))
    by_group = per.groupBy(by).agg(F.avg(F.col("n") / 12.0).alias("avg_monthly_recalls"))
    overall = (per.groupBy("year").agg(F.sum("n").alias("n"))
               .agg(F.avg(F.col("n") / 12.0).alias("avg_monthly_recalls"))
               .where(F.col("avg_monthly_recalls").isNotNull())
               .select(F.lit("ALL").alias(by), "avg_monthly_recalls"))
    return by_group.unionByName(overall)


def health_measures(spark: SparkSession, root: str, by: str = "year",
                    where: Mapping[str, object] | None = None) -> DataFrame:
    """Outbreak totals with hospitalization and mortality rates and illnesses per outbreak."""
    o = open_star(spark, root).outbreaks.where(_slice(where))
    g = o.groupBy(by).agg(F.count(F.lit(1)).alias("total_outbreaks"), F.sum("illnesses").alias("total_illnesses"),
                          F.sum("hospitalizations").alias("total_hospitalizations"),
                          F.sum("deaths").alias("total_deaths"))

    def rate(n: str, d: str) -> Column:
        return F.coalesce(F.try_divide(F.col(n).cast("double"), F.col(d)), F.lit(0.0))

    return g.select(by, "total_outbreaks", "total_illnesses", "total_hospitalizations", "total_deaths",
                    rate("total_hospitalizations", "total_illnesses").alias("hospitalization_rate"),
                    rate("total_deaths", "total_illnesses").alias("mortality_rate"),
                    rate("total_illnesses", "total_outbreaks").alias("illnesses_per_outbreak"))


def coverage_counts(spark: SparkSession, root: str, include_null: bool = True, by: Sequence[str] = (),
                    where: Mapping[str, object] | None = None) -> DataFrame:
    """States with recalls and product categories affected, over the dimension or over members with facts.

    ``form`` 'dimension' counts the distinct values of the dimension columns; 'with_facts' counts only members that a
    recall refers to.  ``by`` and ``where`` group and slice the recalls, so they leave the second form alone.  A blank
    (null) state or category counts as one value unless ``include_null`` is false.
    """
    star = open_star(spark, root)
    geo = star.dim_geography.select("geography_key", F.lit("state").alias("kind"), F.col("state").alias("value"))
    prod = star.dim_product.select("product_key", F.lit("category").alias("kind"),
                                   F.col("product_category").alias("value"))
    forms = ["with_facts"] if by or where else ["dimension", "with_facts"]

    def used(records: DataFrame, key: str, members: DataFrame) -> DataFrame:
        keys = records.where(_slice(where)).select(*by, key).distinct()
        return keys.join(members, key).select(F.lit("with_facts").alias("form"), *by, "kind", "value")

    values = used(star.staged_places, "geography_key", geo).unionByName(used(star.staged_products, "product_key", prod))
    if "dimension" in forms:
        values = values.unionByName(geo.drop("geography_key").unionByName(prod.drop("product_key"))
                                    .withColumn("form", F.lit("dimension")))
    if not include_null:
        values = values.where(F.col("value").isNotNull())
    counts = values.distinct().groupBy("form", *by).agg(
        F.count_if(F.col("kind") == "state").alias("states_with_recalls"),
        F.count_if(F.col("kind") == "category").alias("product_categories_affected"))
    if by:
        return counts
    return literal_table(spark, [(f,) for f in forms], "form string").join(counts, "form", "left").na.fill(0)


def company_measures(spark: SparkSession, root: str, by: str = "year", where: Mapping[str, object] | None = None,
                     fda_only: bool = False) -> DataFrame:
    """Distinct companies and repeat offenders (more than one record) per group.

    Only FDA records name a firm; all others count for company 1 unless ``fda_only`` leaves them out.
    """
    df = _with_year(open_star(spark, root).staged_companies, by).where(_slice(where))
    if fda_only:
        df = df.where(F.col("source") == "FDA")
    per = df.groupBy(by, "company_key").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy(by).agg(F.count(F.lit(1)).alias("companies"),
                               F.count_if(F.col("n") > 1).alias("repeat_offenders"))


def severity_color(spark: SparkSession, root: str, by: str = "source",
                   where: Mapping[str, object] | None = None) -> DataFrame:
    """Colour per group of classifications: that of its single severity level, or grey when several levels occur."""
    dim = open_star(spark, root).dim_classification.where(_slice(where))
    colors = F.create_map(*[x for k, v in vocab.SEVERITY_COLORS.items() for x in (F.lit(k), F.lit(v))])
    g = dim.groupBy(by).agg(F.count_distinct("severity_level").alias("severity_levels"),
                            F.max("severity_level").alias("__lvl"))
    return g.select(by, "severity_levels",
                    F.when(F.col("severity_levels") == 1,
                           F.coalesce(F.try_element_at(colors, F.col("__lvl")), F.lit(vocab.MIXED_SEVERITY_COLOR)))
                    .otherwise(F.lit(vocab.MIXED_SEVERITY_COLOR)).alias("color"))


def recalls_by_state_year(spark: SparkSession, root: str) -> DataFrame:
    """FDA recall counts by US state and year inside the calendar."""
    fda = open_star(spark, root).fda
    df = fda.where(_usable_state(F.col("state")) & F.col("date_key").between(20120101, 20261231))
    return df.groupBy("state", _year().alias("year")).agg(
        F.count(F.lit(1)).alias("recall_count"), F.count_if(F.col("classification") == "Class I").alias("class1_count"))


def top_recall_countries(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k countries with the most recalls by place of recall."""
    s = open_star(spark, root).staged_lookup
    n = F.col("notifying_text")
    country = (F.when(F.col("source").isin("FDA", "FSIS"), F.lit("United States"))
               .when(F.col("source") == "UK_FSA", F.lit("United Kingdom"))
               .when(n.isNull() | (n == "") | (n == "None") | n.contains(","), F.lit("United States"))
               .otherwise(n))
    return (s.groupBy(country.alias("country")).agg(F.count(F.lit(1)).alias("recall_count"))
            .orderBy(F.desc("recall_count"), "country").limit(k))


def reason_word_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each lower-cased word (a run of letters) over all recall reasons."""
    s = open_star(spark, root).staged.where(F.col("reason").isNotNull())
    words = s.select(F.explode(F.split(F.lower("reason"), r"[^\p{L}]+")).alias("word")).where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def species_totals(spark: SparkSession, root: str) -> DataFrame:
    """FSIS recalls and pounds by species and by year from the species fact."""
    f = open_star(spark, root).fact_fsis_species
    aggs = [F.sum("recall_count").cast("bigint").alias("recall_count"),
            F.coalesce(F.sum("pounds_recalled"), F.lit(0)).cast("bigint").alias("pounds_recalled")]
    by_species = f.groupBy(F.col("species").alias("value")).agg(*aggs).select(
        F.lit("species").alias("grouping"), "value", "recall_count", "pounds_recalled")
    by_year = f.groupBy(F.col("year").cast("string").alias("value")).agg(*aggs).select(
        F.lit("year").alias("grouping"), "value", "recall_count", "pounds_recalled")
    return by_species.unionByName(by_year)


def yearly_summary_report(spark: SparkSession, root: str) -> DataFrame:
    """Year by source matrix of summed recall counts from the yearly summary, zeros for empty cells."""
    f = open_star(spark, root).fact_yearly_summary
    cells = f.groupBy("year", "source").agg(F.sum("recall_count").alias("recall_count"),
                                            F.count(F.lit(1)).alias("category_rows"))
    grid = f.select("year").distinct().crossJoin(f.select("source").distinct())
    return (grid.join(cells, ["year", "source"], "left")
            .select("year", "source", F.coalesce("recall_count", F.lit(0)).cast("bigint").alias("recall_count"),
                    F.coalesce("category_rows", F.lit(0)).cast("bigint").alias("category_rows")))


SLICERS = ("year", "source", "usa_class_level")


def cube(recalls: DataFrame) -> DataFrame:
    """Every measure of the recalls for every setting of the year, source and class slicers.

    ``recalls`` has the slicers and ``severity_level``, ``company_key``, ``state`` and ``product_category``. A setting
    uses some of the slicers, named in ``sliced_by``; null is a value like any other. Each recall is counted under its
    year, company, state and category, and these counts are added up by setting. So distinct counts are exact, and
    what is shuffled grows with the values that occur, not with the recalls.
    """
    def member(kind: str, value: str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(value).cast("string").alias("value"))

    members = F.array(member("year", "year"), member("company", "company_key"), member("state", "state"),
                      member("category", "product_category"))
    counted = (recalls.select(*SLICERS, "severity_level", F.inline(members)).groupBy(*SLICERS, "kind", "value")
               .agg(F.count("*").alias("n"), F.count_if(F.col("severity_level") == "High").alias("high")))
    settings = [[s for i, s in enumerate(SLICERS) if bits >> i & 1] for bits in range(2 ** len(SLICERS))]
    slices = F.array(*[F.struct(F.lit(",".join(used)).alias("sliced_by"),
                                *[(F.col(s) if s in used else F.lit(None).cast("int" if s == "year" else "string")).alias(f"by_{s}")
                                  for s in SLICERS]) for used in settings])
    keys = ["sliced_by", *[f"by_{s}" for s in SLICERS]]
    class1 = F.sum(F.when(F.col("usa_class_level") == "Class I", F.col("n")).otherwise(0)).alias("class1")
    per_member = (counted.select("usa_class_level", "kind", "value", "n", "high", F.inline(slices))
                  .groupBy(*keys, "kind", "value").agg(F.sum("n").alias("n"), F.sum("high").alias("high"), class1))

    def of(kind: str, value: Column) -> Column:
        return F.when(F.col("kind") == kind, value)

    total = F.sum(of("year", F.col("n")))
    return per_member.groupBy(*keys).agg(
        total.alias("total_recalls"), F.sum(of("year", F.col("high"))).alias("high_severity_recalls"),
        (F.sum(of("year", F.col("class1"))) / total).alias("class1_share"),
        F.count(of("company", F.lit(1))).alias("companies"),
        F.count_if((F.col("kind") == "company") & (F.col("n") > 1)).alias("repeat_offenders"),
        F.count(of("state", F.lit(1))).alias("states_with_recalls"),
        F.count(of("category", F.lit(1))).alias("product_categories_affected"),
        F.avg(of("year", F.when(F.col("value").isNotNull(), F.col("n") / 12))).alias("average_monthly_recalls"),
    ).withColumnsRenamed({f"by_{s}": s for s in SLICERS})


def dashboard_cube(spark: SparkSession, root: str) -> DataFrame:
    """The measures of all recalls for every setting of the dashboard's slicers, ready to look up."""
    star = open_star(spark, root)
    levels = star.dim_classification.select("classification_key", "usa_class_level", "severity_level")
    return cube(star.fact_recalls.select("source", "date_key", "geography_key", "classification_key", "product_key", "company_key")
                .join(levels, "classification_key", "left")
                .join(star.dim_geography.select("geography_key", "state"), "geography_key", "left")
                .join(star.dim_product.select("product_key", "product_category"), "product_key", "left")
                .join(F.broadcast(star.dim_date.select("date_key", "year")), "date_key", "left"))


# ---- time intelligence ---------------------------------------------------

def _daily(star: RecallStar | WrittenStar, where: Mapping[str, object] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Records per calendar day, and per value of the staged columns ``by`` (grouped before any window)."""
    df = in_calendar(star, star.staged).where(_slice(where)).na.fill("(none)", list(by))
    return df.groupBy("date_key", *by).agg(F.count(F.lit(1)).alias("n"))


def _for_each(calendar: DataFrame, counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """The calendar, once for each value of ``by`` that has records."""
    return counts.select(*by).distinct().crossJoin(F.broadcast(calendar)) if by else calendar


def recalls_yoy(spark: SparkSession, root: str, grain: str = "month",
                where: Mapping[str, object] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Counts per period with the same period a year earlier, year-over-year growth and a trend arrow.

    ``by`` names staged columns, such as ``source``, to count apart; each value gets every period.
    """
    star = open_star(spark, root)
    periods = {"month": ["year", "month"], "quarter": ["year", "quarter"], "year": ["year"]}[grain]
    days = star.dim_date.select("date_key", "year", "month", "quarter")
    keys = [*by, *periods]
    counts = (_daily(star, where, by).join(F.broadcast(days), "date_key").groupBy(*keys)
              .agg(F.sum("n").alias("recalls")))
    spine = _for_each(star.dim_date.select(*periods).distinct(), counts, by)
    cur = spine.join(counts, keys, "left").withColumn("recalls", F.coalesce("recalls", F.lit(0)).cast("bigint"))
    prior = counts.select(*[(F.col("year") + 1).alias("year") if k == "year" else F.col(k) for k in keys],
                          F.col("recalls").alias("prior_recalls"))
    out = cur.join(prior, keys, "left").withColumn(
        "prior_recalls", F.coalesce("prior_recalls", F.lit(0)).cast("bigint"))
    growth = F.coalesce(F.try_divide((F.col("recalls") - F.col("prior_recalls")).cast("double"),
                                     F.col("prior_recalls")), F.lit(0.0))
    return out.select(*keys, "recalls", "prior_recalls", growth.alias("yoy_growth"),
                      F.when(growth > 0, "▲ Increasing").when(growth < 0, "▼ Decreasing").otherwise("◆ Stable")
                      .alias("indicator"))


def _running(spark: SparkSession, root: str, partition: list[str], name: str,
             where: Mapping[str, object] | None = None, by: Sequence[str] = ()) -> DataFrame:
    star = open_star(spark, root)
    counts = _daily(star, where, by)
    days = _for_each(star.dim_date.select("date_key", "date", "year", "month"), counts, by)
    df = days.join(counts, ["date_key", *by], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    w = Window.partitionBy(*by, *partition).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select(*by, "date", F.sum("n").over(w).cast("bigint").alias(name))


def recalls_mtd(spark: SparkSession, root: str, where: Mapping[str, object] | None = None,
                by: Sequence[str] = ()) -> DataFrame:
    """Running recall count within each month, for every calendar day and value of ``by``."""
    return _running(spark, root, ["year", "month"], "recalls_mtd", where, by)


def recalls_ytd(spark: SparkSession, root: str, where: Mapping[str, object] | None = None,
                by: Sequence[str] = ()) -> DataFrame:
    """Running recall count within each calendar year, for every calendar day and value of ``by``."""
    return _running(spark, root, ["year"], "recalls_ytd", where, by)


def recalls_rolling_12m(spark: SparkSession, root: str, where: Mapping[str, object] | None = None,
                        by: Sequence[str] = ()) -> DataFrame:
    """Recall count over the twelve months ending with each calendar month, for every value of ``by``."""
    star = open_star(spark, root)
    days = star.dim_date.select("date_key", "year", "month")
    counts = (_daily(star, where, by).join(F.broadcast(days), "date_key").groupBy(*by, "year", "month")
              .agg(F.sum("n").alias("n")))
    spine = _for_each(star.dim_date.select("year", "month").distinct(), counts, by)
    df = spine.join(counts, [*by, "year", "month"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    # one row per calendar month and value, so even an unpartitioned range frame is small
    w = Window.partitionBy(*by).orderBy(F.col("year") * 12 + F.col("month")).rangeBetween(-11, 0)
    return df.select(*by, "year", "month", F.sum("n").over(w).cast("bigint").alias("recalls_12m"))


def top_category(spark: SparkSession, root: str, by: str = "year",
                 where: Mapping[str, object] | None = None) -> DataFrame:
    """Product category with the most recalls per group; ties go to the first name in sort order."""
    fp = _with_year(product_records(open_star(spark, root)), by).where(
        F.col("product_category").isNotNull() & _slice(where))
    counts = fp.groupBy(by, "product_category").agg(F.count(F.lit(1)).alias("recall_count"))
    rn = F.row_number().over(Window.partitionBy(by).orderBy(F.desc("recall_count"), "product_category"))
    return counts.withColumn("__rn", rn).where(F.col("__rn") == 1).drop("__rn")


def latest_records(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k newest recalls by date and the k newest outbreaks by year and month."""
    star = open_star(spark, root)

    def ranked(df: DataFrame, order: list[Column]) -> DataFrame:
        # top-k first (a bounded per-partition top-k), then rank the k survivors
        top = df.orderBy(*order).limit(k)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))

    recalls = ranked(star.staged, [F.desc_nulls_last("recall_date"), F.asc("source"), F.asc("recall_id")]).select(
        F.lit("recall").alias("kind"), "rank", F.col("recall_id").alias("id"), "source",
        F.col("recall_date").alias("at"))
    o = star.outbreaks
    outbreaks = ranked(o, [F.desc_nulls_last("year"), F.desc_nulls_last("month"), F.asc("outbreak_id")]).select(
        F.lit("outbreak").alias("kind"), "rank", F.col("outbreak_id").alias("id"),
        F.lit(None).cast("string").alias("source"),
        F.when(F.col("year").isNotNull(), F.try_make_timestamp_ntz(
            F.col("year"), F.col("month"), F.lit(1), F.lit(0), F.lit(0), F.lit(0))).alias("at"))
    return recalls.unionByName(outbreaks)


def top_state_recalls(spark: SparkSession, root: str, by: str = "year",
                      where: Mapping[str, object] | None = None) -> DataFrame:
    """Largest per-state recall count per group; all stateless records form one blank state."""
    s = _with_year(open_star(spark, root).staged_lookup, by).where(_slice(where))
    st = F.col("state_text")
    state = F.when((F.col("source") == "FDA") & st.isNotNull() & (st != "") & ~st.contains(","), st)
    per = s.groupBy(by, state.alias("state")).agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy(by).agg(F.max("n").alias("max_state_recalls"))


def recalls_by_top_state(spark: SparkSession, root: str, where: Mapping[str, object] | None = None,
                         by: str = "year") -> DataFrame:
    """Recalls in each group's top state or states (ties summed); a state slicer is ignored."""
    fda = _with_year(open_star(spark, root).fda, by)
    st = F.col("state")
    df = fda.where(st.isNotNull() & (st != "") & ~st.contains(",") & F.col("date_key").isNotNull()
                   & _slice(where, skip=["state"]))
    per = df.groupBy(by, "state").agg(F.count(F.lit(1)).alias("n"))
    # states by their number of recalls, then the largest number of each group
    tied = per.groupBy(by, F.col("n").alias("top_count")).agg(F.count(F.lit(1)).alias("top_states"))
    top = tied.groupBy(by).agg(F.max_by(F.struct("top_count", "top_states"), "top_count").alias("top"))
    return top.select(by, "top.*", (F.col("top.top_count") * F.col("top.top_states")).alias("top_state_recalls"))


def recalls_by(spark: SparkSession, root: str, rows: Sequence[str], columns: str | None = None,
               values: Sequence[str] | None = None, where: Mapping[str, object] | None = None) -> DataFrame:
    """Recall counts broken down by any columns of the denormalized recall view.

    ``rows`` are the grouping columns; ``columns`` optionally pivots one more
    column into a matrix (``values`` fixes its members, zeros for empty cells).
    """
    from safeplate.plans.analytics import vw_recalls_analysis
    view = vw_recalls_analysis(spark, root, register=False).where(_slice(where))
    grouped = view.groupBy(*rows)
    if columns is None:
        return grouped.agg(F.count(F.lit(1)).alias("recall_count"))
    pivoted = grouped.pivot(columns, list(values) if values is not None else None)
    return pivoted.agg(F.count(F.lit(1))).fillna(0)
