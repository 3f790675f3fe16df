"""Refreshing the recall warehouse while feeds grow, without changing any key that was handed out.

A full build numbers members and records from 1, so a page that lands later can shift every key after it.  Saved
reports and tables outside the warehouse refer to these keys.  Here each refresh stores which member holds which key,
and the next one gives the same keys again and unused ones to newcomers.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from safeplate.functions.classify import classify_reasons
from safeplate.operators import dimensions, facts
from safeplate.operators.keys import number_rows
from safeplate.operators.staging import LOOKUP_COLUMNS, SOURCE_RANK, STAGED_COLUMNS
from safeplate.plans.star import RecallStar
from safeplate.sources.landing import null_sentinels
from safeplate.sources.tables import literal_table, matching_paths, write_table

#: What tells the members of each dimension apart, whatever their keys are.
MEMBERS = {
    "dim_geography": ["country", "state", "coalesce(country_code = 'USA', false) AS usa"],
    "dim_classification": ["source", "original_classification", "risk_decision"],
    "dim_product": ["source", "product_text"],
    "dim_company": ["company_name"],
}
HELD = "__member binary, __key long, __seen int, __since int"


def _key_of(dimension: str) -> str:
    return dimension.removeprefix("dim_") + "_key"


def _digest(*identity: Column | str) -> Column:
    """16 bytes that stand for what tells a member apart, so that its texts needn't move to find its key."""
    return F.unhex(F.md5(F.to_json(F.struct(*identity))))


def _member(dimension: str) -> Column:
    return _digest(*[F.expr(c) for c in MEMBERS[dimension]])


def _record_identity(staged: DataFrame) -> DataFrame:
    """``staged`` with ``__member``, which tells its records apart.

    An FDA recall number names one record, even if an earlier listing of it lands later.  Other feeds may repeat an
    id, so their records are told apart by content too, and equal ones are counted.
    """
    single = (F.col("source") == "FDA") & F.col("recall_id").isNotNull()
    name = ["source", "recall_id"]
    content = F.xxhash64(*STAGED_COLUMNS, *LOOKUP_COLUMNS)
    rest = (staged.where(~single).withColumn("__content", content)
            .withColumn("__copy", F.row_number().over(Window.partitionBy(*name, "__content").orderBy("ord"))))
    return (staged.where(single).withColumn("__member", _digest(*name))
            .unionByName(rest.withColumn("__member", _digest(*name, "__content", "__copy"))
                         .drop("__content", "__copy")))


def _product_keys(records: DataFrame, keys: DataFrame, default: int) -> DataFrame:
    """``records`` with ``product_key`` by ``__product``, the digest of source and product text.

    Records without a text would all meet in one task, so they take their source's key from a table of a few rows.
    """
    keys = keys.select(F.col("__member").alias("__product"), F.col("__key").alias("product_key"))
    sources = literal_table(records.sparkSession, [(s, None) for s in SOURCE_RANK], "source string, product_text string")
    nameless = keys.join(F.broadcast(sources.select(_member("dim_product").alias("__product"))), "__product", "left_semi")
    found = (records.where("__named").join(keys, "__product", "left")
             .unionByName(records.where("not __named").join(F.broadcast(nameless), "__product", "left")))
    return found.withColumn("product_key", F.coalesce("product_key", F.lit(default))).drop("__product")


class RefreshedWarehouse:
    """The four growing dimensions and the recall fact under ``folder``, one subfolder for each refresh.

    A refresh counts once its summary is written, as its last step.  One that fails leaves a folder that nobody reads,
    and its keys were never seen, so it can simply be run again.  One refresh may run at a time.  Older refreshes stay
    readable until their owner removes them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def refreshes(self) -> list[str]:
        """The folders of all complete refreshes, oldest first."""
        done = matching_paths(self.spark, f"{self.folder}/refresh-*/summary/_SUCCESS")
        return [path.removesuffix("/summary/_SUCCESS") for path in done]

    def table(self, name: str) -> DataFrame:
        """A table as of the last complete refresh."""
        return self.spark.read.parquet(f"{self.refreshes()[-1]}/{name}")

    def refresh(self, feeds: str) -> DataFrame:
        """Bring the tables up to date with the feeds under ``feeds``.

        Returns for each table its rows and how many of them the refresh before didn't have.  But for the numbers used
        as keys, the tables equal those of a full build over the same feeds, in whatever order pages landed.
        """
        done = self.refreshes()
        number, last = len(done) + 1, done[-1] if done else None
        target = f"{self.folder}/refresh-{number:08d}-{uuid.uuid4().hex[:8]}"
        star = RecallStar(self.spark, feeds)
        star.keep("fda", "fsis", "rasff", "uk")

        def keyed_members(name: str) -> tuple[DataFrame, DataFrame, int, int]:
            """The dimension with its keys, the keys by member, the added members, and the key of the first member."""
            key = _key_of(name)
            if name == "dim_product":  # a long table of texts: it isn't numbered before, which would move and store it
                rows, order = dimensions.product_members(star.fda, star.fsis, star.rasff, star.uk), dimensions.PRODUCT_ORDER
            else:
                rows, order = getattr(star, name).withColumnRenamed(key, "__place"), ["__place"]
            rows = rows.withColumn("__member", _member(name))
            keys, added = self._held_keys(rows, name, [c for c in order if c != "product_text"], number, last, target)
            first = rows.agg(F.min(F.struct(*order, "__member"))["__member"].alias("__member")).join(keys, "__member").first()
            table = rows.join(keys, "__member").withColumnRenamed("__key", key)
            table = dimensions.product_table(table) if name == "dim_product" else table.select(*getattr(star, name).columns)
            return table, keys, added, first["__key"] if first else 1

        records = _record_identity(star.staged_lookup)
        with ThreadPoolExecutor(max_workers=len(MEMBERS) + 1) as pool:  # small tables don't leave the cluster idle
            numbering = pool.submit(self._held_keys, records, "fact_recalls", ["ord.rank", "ord.page", "ord.pos"], number, last, target)
            found = dict(zip(MEMBERS, pool.map(keyed_members, MEMBERS), strict=True))
            keys, added_records = numbering.result()
            tables = {name: table for name, (table, _, _, _) in found.items()}
            first = {name: key for name, (_, _, _, key) in found.items()}
            # firms and products are looked up apart from the records, whose long texts so move only once
            links = records.select("__member", "source", "firm_text", _member("dim_product").alias("__product"),
                                   F.col("product_text").isNotNull().alias("__named"))
            links = facts.resolve_company(links, tables["dim_company"], first["dim_company"])
            links = _product_keys(links, found["dim_product"][1], first["dim_product"])
            fact = (records.join(keys.withColumnRenamed("__key", "recall_key"), "__member")
                    .join(links.select("__member", "company_key", "product_key"), "__member"))
            fact = facts.resolve_geography(fact, tables["dim_geography"], first["dim_geography"])
            fact = facts.resolve_classification(fact, tables["dim_classification"], first["dim_classification"])
            tables["fact_recalls"] = classify_reasons(fact, "reason", star.rules).select(*facts.FACT_RECALL_COLUMNS)
            list(pool.map(lambda name: write_table(null_sentinels(tables[name]), f"{target}/{name}"), tables))
        added = {name: count for name, (_, _, count, _) in found.items()} | {"fact_recalls": added_records}
        summary = [(number, name, self.spark.read.parquet(f"{target}/{name}").count(), added[name]) for name in tables]
        write_table(literal_table(self.spark, summary, "refresh int, table_name string, row_count long, added_rows long"),
                    f"{target}/summary")
        return self.spark.read.parquet(f"{target}/summary")

    def _last_keys(self, last: str | None, name: str) -> DataFrame:
        """The keys that the last refresh stored; earlier releases stored what the digests are made of."""
        if last is None:
            return literal_table(self.spark, [], HELD)
        stored = self.spark.read.parquet(f"{last}/keys/{name}")
        if "__since" in stored.columns:
            return stored
        return stored.withColumn("__member", F.unhex(F.md5("__member"))).withColumn("__since", F.col("__seen"))

    def _held_keys(self, rows: DataFrame, name: str, order: list[str], number: int, last: str | None,
                   target: str) -> tuple[DataFrame, int]:
        """``__member`` and ``__key`` of all ``rows``, stored, and how many of them the last refresh didn't have.

        Members that left the table stay in the stored keys: they get theirs back if they return, and nobody else does.
        """
        held = self._last_keys(last, name)
        n_held, top = held.agg(F.count("__key"), F.coalesce(F.max("__key"), F.lit(0))).first()
        both = (rows.select("__member", F.struct(*order).alias("__order"), F.lit(True).alias("__here"))
                .join(held, "__member", "full").withColumn("__new", F.col("__key").isNull())
                .withColumn("__order", F.when(F.col("__new"), F.col("__order"))))
        # those with a key come first, so the others' places follow on the number of keys held
        placed = number_rows(both, "__at", ["__new", "__order", "__member"])
        stayed = F.coalesce(F.col("__seen") == number - 1, F.lit(False))
        path = f"{target}/keys/{name}"
        write_table(placed.select(
            "__member", F.coalesce("__key", F.col("__at") - n_held + top).alias("__key"),
            F.when(F.col("__here"), number).otherwise(F.col("__seen")).alias("__seen"),
            F.when(F.col("__here") & ~stayed, number).otherwise(F.col("__since")).alias("__since")), path)
        keys = self.spark.read.parquet(path).where(F.col("__seen") == number)
        return keys.select("__member", "__key"), keys.where(F.col("__since") == number).count()
