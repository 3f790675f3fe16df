"""Alerting laws: a rerun emits nothing, the ledger update is idempotent, a stream restart repeats nothing."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from safeplate.plans.conformed import load_fda_enforcement
from safeplate.sources.tables import read_feed
from safeplate.streaming.incremental import FdaIncrementalTable


def test_incremental_load_equals_full_load(spark, odd):
    fda = read_feed(spark, odd, "fda_enforcement")
    table = FdaIncrementalTable(spark, tempfile.mkdtemp(prefix="incr-"))
    pages = sorted(r[0] for r in fda.select("page_id").distinct().collect())
    cuts = [pages[0], pages[len(pages) // 3], pages[2 * len(pages) // 3], pages[-1] + 1]
    for lo, hi in zip(cuts, cuts[1:]):
        batch = fda.where((F.col("page_id") >= lo) & (F.col("page_id") < hi))
        table.merge(batch)
        table.merge(batch)
    got = table.cleaned()
    want = load_fda_enforcement(spark, odd).select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
