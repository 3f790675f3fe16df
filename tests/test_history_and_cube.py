"""Recall history, reconciliation, the dashboard cube and suggested groups against plain Python versions."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from safeplate.plans import analytics, conformed, history, measures, reconciliation, suggestions
from safeplate.plans.star import RecallStar
from safeplate.sources.tables import read_feed


def test_a_value_that_comes_back_is_a_new_version_and_copies_are_none(spark):
    rows = [("A", "Food", "II", "1", 1, 0), ("A", "Food", "II", "1", 1, 0), ("A", "Drugs", "I", "1", 2, 5),
            ("A", "Food", "II", "1", 3, 0), ("A", "Food", "II", None, 3, 1), ("A", "Food", "II", None, 4, 0),
            ("B", "Drugs", "I", "1", 1, 1), ("B", "Food", "II", "1", 2, 1), ("C", "Food", None, None, 1, 2)]
    listings = spark.createDataFrame(rows, "recall_number string, product_type string, classification string, "
                                           "report_date string, page_id long, page_pos int")
    found = sorted(tuple(r) for r in history.revisions(listings).collect())
    assert found == [("A", 1, "II", None, "1", 1, 0, False), ("A", 2, "I", "II", "1", 2, 5, False),
                     ("A", 3, "II", "I", "1", 3, 0, False), ("A", 4, "II", "II", None, 3, 1, True),
                     ("C", 1, None, None, None, 1, 2, True)]


def test_first_versions_are_the_loaded_recalls(spark, odd):
    keys = ["recall_number", "classification", "page_id", "page_pos"]
    first = history.recall_revisions(spark, odd).where("version = 1").select(*keys)
    assert sorted(first.collect(), key=str) == sorted(conformed.load_fda_enforcement(spark, odd).select(*keys).collect(), key=str)


@pytest.mark.parametrize(("text", "places"), [
    ("West Virginia", {"WV"}), ("virginia and WEST VIRGINIA", {"VA", "WV"}), ("Washington, DC", {"DC"}),
    ("Washington DC; WA", {"DC", "WA"}), ("Arkansas", {"AR"}), ("KANSAS/IN,OR", {"KS", "IN", "OR"}),
    ("in or me", set()), ("CAL, NYC, éCA", set()), ("CA1 (TX)", {"CA", "TX"}), ("District of columbia", {"DC"}), (None, set()), ("", set()),
])
def test_places_named_in_a_text(spark, text, places):
    found = spark.createDataFrame([(text,)], "t string").select(history.places_named(F.col("t"))).first()[0]
    assert set(found) == places and len(found) == len(places)


def test_nationwide_names_all_states_and_the_district(spark):
    found = spark.createDataFrame([("Sold NATIONWIDE, TX",), ("nationwide and PR",)], "t string").select(history.places_named(F.col("t"))).collect()
    assert [len(r[0]) for r in found] == [51, 52]


@pytest.mark.parametrize("within", [0, 365])
def test_repeat_hazard_firms_match_a_walk_through_events(spark, odd, within):
    star = RecallStar(spark, odd)
    group = {r.recall_id: r.recall_group for r in star.classified.where("source = 'FDA'").select("recall_id", "recall_group").collect()}
    events = defaultdict(dict)
    for r in star.fda.select("recall_number", "event_id", "recalling_firm", "recall_date").collect():
        firm = (r.recalling_firm or "").strip().upper()
        if r.recall_date and firm not in ("", "NAN") and group[r.recall_number] != "Other":
            day = r.recall_date.date() if hasattr(r.recall_date, "date") else r.recall_date
            known = events[firm, group[r.recall_number]]
            known[r.event_id] = min(day, known.get(r.event_id, day))
    want = set()
    for key, dated in events.items():
        days = sorted(dated.values())
        gaps = [(b - a).days for a, b in zip(days, days[1:], strict=False)]
        if repeats := sum(g <= within for g in gaps):
            want.add((*key, len(days), repeats, min(gaps), days[0], days[-1]))
    assert {tuple(r) for r in history.repeat_hazard_firms(spark, odd, within).collect()} == want
    assert want


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_every_landed_row_has_one_outcome(spark, dataset, request, tmp_path):
    root = request.getfixturevalue(dataset)
    folder = str(tmp_path / "rows")
    found = {(r.feed, r.outcome): r.row_count for r in reconciliation.reconcile_feeds(spark, root, folder).collect()}
    assert list(found) and set(found) == {(f, o) for f, names in reconciliation.OUTCOMES.items() for o in names}
    star = RecallStar(spark, root)
    for feed in reconciliation.OUTCOMES:
        assert sum(n for (f, _), n in found.items() if f == feed) == read_feed(spark, root, feed).count()
    layouts = dict(star.rasff.groupBy("layout").count().collect())
    kept = {"fda_enforcement": star.fda.count(), "fsis_recalls": star.fsis.count(), "uk_alerts": star.uk.count(),
            "rasff_legacy": layouts["legacy"], "rasff_current": layouts["current"], "cdc_outbreaks": star.outbreaks.count(),
            "caers_reports": star.adverse_events.count()}
    assert {f: found[f, "kept"] for f in kept} == kept
    aside = reconciliation.read_quarantine(spark, folder).collect()
    assert Counter((r.feed, r.outcome) for r in aside) == {k: n for k, n in found.items() if k[1] != "kept" and n}
    assert all(json.loads(r.record)["recall_number"] for r in aside if r.feed == "fda_enforcement")


def test_cube_matches_a_plain_count(spark, odd):
    star = RecallStar(spark, odd)
    rows = (star.fact_recalls.join(star.dim_classification.select("classification_key", "usa_class_level", "severity_level"), "classification_key", "left")
            .join(star.dim_geography.select("geography_key", "state"), "geography_key", "left")
            .join(star.dim_product.select("product_key", "product_category"), "product_key", "left")
            .join(star.dim_date.select("date_key", "year"), "date_key", "left").collect())
    want = {}
    for used in ([], ["year"], ["source"], ["usa_class_level"], ["year", "source"], ["year", "usa_class_level"],
                 ["source", "usa_class_level"], ["year", "source", "usa_class_level"]):
        slices = defaultdict(list)
        for r in rows:
            slices[tuple(r[s] if s in used else None for s in ("year", "source", "usa_class_level"))].append(r)
        for key, part in slices.items():
            firms, years = Counter(r.company_key for r in part), Counter(r.year for r in part if r.year)
            want[(",".join(used), *key)] = (
                len(part), sum(r.severity_level == "High" for r in part), pytest.approx(sum(r.usa_class_level == "Class I" for r in part) / len(part)),
                len(firms), sum(n > 1 for n in firms.values()), len({r.state for r in part}), len({r.product_category for r in part}),
                pytest.approx(sum(years.values()) / 12 / len(years)) if years else None)
    assert {tuple(r)[:4]: tuple(r)[4:] for r in measures.dashboard_cube(spark, odd).collect()} == want


def test_repeated_reports_change_no_signal(spark):
    rows = [("1", "Dairy", ["A", "A", None, "B"]), ("2", "Dairy", None), ("3", "Nuts", ["A"]), ("4", "Nuts", []), ("5", "Nuts", ["C"])]
    schema = "report_number string, product_type string, reactions array<string>"
    found = [sorted(tuple(r) for r in analytics.reaction_signals(spark.createDataFrame(x, schema)).collect()) for x in (rows, rows + rows[:3])]
    assert found[0] == found[1] == [("Dairy", "A", 1, 2, 2, 5, pytest.approx(1.5)), ("Dairy", "B", 1, 2, 1, 5, None),
                                    ("Nuts", "A", 1, 3, 2, 5, pytest.approx(2 / 3)), ("Nuts", "C", 1, 3, 1, 5, None)]


def test_suggestions_agree_with_known_groups_without_having_seen_them(spark, sf001):
    rows = suggestions.suggest_recall_groups(spark, sf001).collect()
    known = [r for r in rows if r.known_group]
    assert len({r.reason for r in rows}) == len(rows) and all(0 <= r.confidence <= 1 for r in rows)
    assert sum(r.known_group == r.suggested_group for r in known) >= 0.8 * len(known)
    alone = spark.createDataFrame([("metal pieces", "X"), ("glass shards", "Y"), ("glass splinters", "Y"), ("?", None)], "reason string, known_group string")
    assert {r.reason: r.suggested_group for r in suggestions.suggest_groups(alone).collect()}["metal pieces"] == "Y"
    assert suggestions.suggest_groups(alone.where("known_group is null")).first().suggested_group is None
