"""The recall warehouse, as plans over the landed feeds or as the tables written from them.

:class:`RecallStar` conforms each feed and exposes the staged recalls, the
five dimensions and the facts; :class:`WrittenStar` reads the same tables from
a written warehouse.  Every report is a further transformation of these
DataFrames, so Catalyst sees the whole plan and prunes columns and pushes
filters down to the Parquet scans.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safeplate.functions.classify import DEFAULT_RULES, HazardRules, classify_reasons
from safeplate.operators import dimensions, facts, feeds, staging
from safeplate.sources.scratch import work_dir
from safeplate.sources.tables import (FEED_SCHEMAS, landed_files, literal_table, matching_paths, path_exists, read_feed,
                                      write_table)


# Tables already materialized, per Spark application, feed folder and its files, rule set and table name.
_MATERIALIZED: dict[tuple, DataFrame] = {}


class RecallStar:
    """Feeds, staged recalls, dimensions and facts of one landed data set under ``root``.

    The conformed feeds and the staged recalls are plans over the landed files, so a report on a few columns reads
    only those columns.  The recall fact is built from tables that several steps need: these are written once as
    Parquet into the cluster's shared checkpoint folder, which cuts their lineage, so a lost executor does not force
    a recomputation from the raw feeds.  Within one Spark application each such copy is made once for the files in
    the feed folder, and later jobs read it.
    """

    def __init__(self, spark: SparkSession, root: str, rules: HazardRules = DEFAULT_RULES,
                 first_year: int = 2012, last_year: int = 2026):
        self.spark = spark
        self.root = root
        self.rules = rules
        self.first_year = first_year
        self.last_year = last_year

    def _key(self, name: str) -> tuple:
        return self.spark.sparkContext.applicationId, self.root, self._landed, self._rules, name

    def _known(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The copy of a table if this application has one, else the table as a plan over the feeds."""
        kept = _MATERIALIZED.get(self._key(name))
        return build() if kept is None else kept

    def _once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A table whose rows ``build`` writes itself, such as numbered ones; built once per application."""
        key = self._key(name)
        if key not in _MATERIALIZED:
            _MATERIALIZED[key] = build()
        return _MATERIALIZED[key]

    def keep(self, *names: str) -> None:
        """Write the named tables, each needed by several steps, and read them from there from now on."""
        for name in names:
            key, table = self._key(name), getattr(self, name)
            if key not in _MATERIALIZED:  # numbered tables are stored already
                path = work_dir(self.spark, f"star-{name}")
                table.write.parquet(path, compression="zstd")
                _MATERIALIZED[key] = self.spark.read.parquet(path)
            self.__dict__[name] = _MATERIALIZED[key]

    @cached_property
    def _landed(self) -> str:
        """What the feed folder holds; a changed feed is loaded again."""
        return landed_files(self.spark, self.root)

    @cached_property
    def _rules(self) -> str:
        return repr(self.rules)

    # ---- raw feeds -------------------------------------------------------
    def raw(self, name: str, required: bool = True) -> DataFrame:
        return read_feed(self.spark, self.root, name, required=required)

    # ---- conformed feeds -------------------------------------------------
    @cached_property
    def fda(self) -> DataFrame:
        """First occurrence of each FDA recall number, food only, all raw columns plus parsed dates."""
        return self._known("fda", lambda: feeds.fda_first_food(self.raw("fda_enforcement")))

    @cached_property
    def fsis(self) -> DataFrame:
        return self._known("fsis", lambda: feeds.load_fsis_recalls(self.raw("fsis_recalls")))

    @cached_property
    def rasff(self) -> DataFrame:
        return self._known("rasff", lambda: feeds.load_rasff_notifications(self.raw("rasff_legacy", required=False),
                                                                           self.raw("rasff_current", required=False)))

    @cached_property
    def uk(self) -> DataFrame:
        return self._known("uk", lambda: feeds.load_uk_alerts(self.raw("uk_alerts", required=False)))

    @cached_property
    def outbreaks(self) -> DataFrame:
        return self._known("outbreaks", lambda: feeds.load_cdc_outbreaks(self.raw("cdc_outbreaks")))

    @cached_property
    def adverse_events(self) -> DataFrame:
        return feeds.adverse_events(self.raw("caers_reports"))

    # ---- staged recalls --------------------------------------------------
    @cached_property
    def staged_lookup(self) -> DataFrame:
        """Staged recalls with the lookup columns needed by the dimension joins."""
        staged = self._known("keyed", lambda: staging.union_recalls(
            staging.stage_fda(self.fda), staging.stage_fsis(self.fsis),
            staging.stage_rasff(self.rasff), staging.stage_uk(self.uk)))
        # a kept copy has keys and hazards too, which callers add themselves
        return staged.select(*staging.STAGED_COLUMNS, *staging.LOOKUP_COLUMNS, "ord")

    @cached_property
    def staged(self) -> DataFrame:
        return self.staged_lookup.select(*staging.STAGED_COLUMNS)

    @cached_property
    def classified(self) -> DataFrame:
        """Every staged record with its three hazard levels."""
        return self._known("keyed", lambda: classify_reasons(self.staged_lookup, "reason", self.rules))

    @cached_property
    def keyed(self) -> DataFrame:
        """The classified records with their ``recall_key``."""
        return self._once("keyed", lambda: facts.number_recalls(
            self.staged_lookup, finish=lambda rows: classify_reasons(rows, "reason", self.rules)))

    # ---- dimensions ------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.spark, self.first_year, self.last_year)

    @cached_property
    def dim_company(self) -> DataFrame:
        return self._once("dim_company", lambda: dimensions.dim_company(self.fda))

    @cached_property
    def dim_classification(self) -> DataFrame:
        return self._once("dim_classification", lambda: dimensions.dim_classification(self.fda, self.raw("fsis_recalls"), self.rasff, self.uk))

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._once("dim_product", lambda: dimensions.dim_product(self.fda, self.fsis, self.rasff, self.uk))

    @cached_property
    def dim_geography(self) -> DataFrame:
        return self._once("dim_geography", lambda: dimensions.dim_geography(self.fda, self.rasff, self.uk))

    # ---- facts -----------------------------------------------------------
    @cached_property
    def fact_recalls(self) -> DataFrame:
        self.keep("fda", "fsis", "rasff", "uk", "keyed")
        return facts.fact_recalls(self.keyed, self.dim_geography, self.dim_classification, self.dim_product,
                                  self.dim_company)

    @cached_property
    def fact_health_impact(self) -> DataFrame:
        """Outbreak fact with ``health_impact_key`` 1..n ordered by outbreak id."""
        return facts.number_rows(self.outbreaks, "health_impact_key", ["outbreak_id", "year", "month"])

    @cached_property
    def fact_adverse_events(self) -> DataFrame:
        return facts.fact_adverse_events(self.adverse_events)

    @cached_property
    def fact_fsis_species(self) -> DataFrame:
        return facts.fact_fsis_species(self.raw("fsis_grid_cells"))

    @cached_property
    def fsis_year_totals(self) -> DataFrame:
        return facts.fsis_year_totals(self.raw("fsis_grid_cells"))

    @cached_property
    def fact_yearly_summary(self) -> DataFrame:
        return facts.fact_yearly_summary(self.classified_facts, self.fsis_year_totals,
                                         first_year=self.first_year, last_year=self.last_year - 1)

    @cached_property
    def classified_facts(self) -> DataFrame:
        """The columns of the recall fact that the yearly summary needs, without the key joins."""
        return self.classified.select("source", "recall_id", "date_key", "recall_category", "recall_group",
                                      "recall_subgroup")

    # ---- record-level helpers used by reports ----------------------------
    @cached_property
    def staged_classes(self) -> DataFrame:
        """Staged records with their classification member's US class level and severity.

        Records without a member take member key 1, the first FDA class in landing order.
        """
        keyed = facts.resolve_classification(self.staged_lookup, self.dim_classification)
        dim = self.dim_classification.select(
            F.col("classification_key"), "usa_class_level", "severity_level", "severity_score")
        return keyed.join(dim, "classification_key", "left")

    @cached_property
    def staged_companies(self) -> DataFrame:
        """``staged_classes`` with the company key; records of other sources and unmatched firms get key 1."""
        return facts.resolve_company(self.staged_classes, self.dim_company)

    @cached_property
    def staged_products(self) -> DataFrame:
        """Staged records with their product key."""
        return facts.resolve_product(self.staged_lookup, self.dim_product)

    @cached_property
    def staged_places(self) -> DataFrame:
        """Staged records with the keys of their place of recall and origin."""
        return facts.resolve_geography(self.staged_lookup, self.dim_geography)

    def tables(self) -> dict[str, DataFrame]:
        """Every warehouse table by name."""
        fact = self.fact_recalls  # first, as it keeps what the others read too
        return {
            "dim_date": self.dim_date,
            "dim_geography": self.dim_geography,
            "dim_classification": self.dim_classification,
            "dim_product": self.dim_product,
            "dim_company": self.dim_company,
            "fact_recalls": fact,
            "fact_health_impact": self.fact_health_impact,
            "fact_adverse_events": self.fact_adverse_events,
            "fact_fsis_species": self.fact_fsis_species,
            "fact_yearly_summary": self.fact_yearly_summary,
        }

    CORE_TABLES = ("dim_date", "dim_geography", "dim_classification", "dim_product", "dim_company",
                   "fact_recalls", "fact_health_impact")

    def write(self, out_root: str, parallel_jobs: int = 4, by_year: bool = False) -> dict[str, str]:
        """Write every table as Parquet under ``out_root``; an empty outbreak fact is skipped.

        With ``by_year`` the files of the recall fact are laid out by source and a further column ``recall_year``, so
        a report on some of them skips the other files.

        In the seven core tables the texts ``None`` and ``nan`` are written as
        null.  Tables are written by up to ``parallel_jobs`` concurrent Spark
        jobs, so small tables do not leave the cluster idle.
        """
        from concurrent.futures import ThreadPoolExecutor

        from safeplate.sources.landing import null_sentinels

        def write_one(item):
            name, df = item
            if name == "fact_health_impact" and df.isEmpty():
                return None
            if name in self.CORE_TABLES:
                df = null_sentinels(df)
            path, layout = f"{out_root.rstrip('/')}/{name}", None
            if by_year and name == "fact_recalls":
                layout = ["source", "recall_year"]
                # few files for each year, and several tasks for a large one
                df = df.withColumn("recall_year", (F.col("date_key") / 10000).cast("int")).hint("rebalance", *layout)
            write_table(df, path, partition_by=layout)
            return name, path

        tables = self.tables()
        with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
            results = list(pool.map(write_one, tables.items()))
        return {name: path for name, path in (r for r in results if r is not None)}


class WrittenStar:
    """The tables of a warehouse that ``RecallStar.write`` wrote to ``folder``, read from its files alone."""

    TABLES = ("dim_date", "dim_geography", "dim_classification", "dim_product", "dim_company", "fact_recalls",
              "fact_health_impact", "fact_adverse_events", "fact_fsis_species", "fact_yearly_summary")

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name not in self.TABLES:
            raise AttributeError(name)
        path = f"{self.folder}/{name}"
        if name == "fact_health_impact" and not path_exists(self.spark, path):  # not written when empty
            none = literal_table(self.spark, [], FEED_SCHEMAS["cdc_outbreaks"])
            return feeds.load_cdc_outbreaks(none).withColumn("health_impact_key", F.lit(0).cast("long"))
        table = self.spark.read.parquet(path)
        if name == "fact_recalls":  # columns that name folders are read last
            first = facts.FACT_RECALL_COLUMNS
            return table.select(*first, *[c for c in table.columns if c not in first])
        return table

    @property
    def outbreaks(self) -> DataFrame:
        return self.fact_health_impact.drop("health_impact_key")

    @property
    def staged(self) -> DataFrame:
        """The recall fact, which has every column of the staged records but the source's class and product texts."""
        return self.fact_recalls

    classified = staged_products = staged_places = staged

    @property
    def staged_lookup(self) -> DataFrame:
        """The recall fact with the state and country of the place of recall, from the geography dimension."""
        place = self.dim_geography.select("geography_key", F.col("state").alias("state_text"), F.col("country").alias("notifying_text"))
        return self.fact_recalls.join(place, "geography_key", "left")

    @property
    def fda(self) -> DataFrame:
        """FDA recalls with ``state`` and ``classification``, from the dimensions."""
        return self._with_class("FDA", "original_classification", "classification").withColumnRenamed("state_text", "state")

    @property
    def fsis(self) -> DataFrame:
        return self._with_class("FSIS", "usa_class_level", "usa_class_level")

    def _with_class(self, source: str, column: str, name: str) -> DataFrame:
        level = self.dim_classification.select("classification_key", F.col(column).alias(name))
        return self.staged_lookup.where(F.col("source") == source).join(level, "classification_key", "left")

    @property
    def adverse_events(self) -> DataFrame:
        return self.fact_adverse_events

    @property
    def staged_classes(self) -> DataFrame:
        dim = self.dim_classification.select("classification_key", "usa_class_level", "severity_level", "severity_score")
        return self.fact_recalls.join(dim, "classification_key", "left")

    staged_companies = staged_classes

    def tables(self) -> dict[str, DataFrame]:
        """Every warehouse table by name."""
        return {name: getattr(self, name) for name in self.TABLES}


def published_versions(spark: SparkSession, root: str) -> list[str]:
    """The folders of all published versions of the warehouse under ``root``, oldest first."""
    marks = matching_paths(spark, f"{root.rstrip('/')}/version-*/published/_SUCCESS")
    return [path.removesuffix("/published/_SUCCESS") for path in marks]


def open_star(spark: SparkSession, root: str) -> RecallStar | WrittenStar:
    """The warehouse written or last published to ``root`` if that folder holds one, else the one its feeds make up."""
    if path_exists(spark, f"{root.rstrip('/')}/fact_recalls/_SUCCESS"):
        return WrittenStar(spark, root)
    versions = published_versions(spark, root)
    return WrittenStar(spark, versions[-1]) if versions else RecallStar(spark, root)
