"""Jobs that watch recalls and reports over time, against plain Python versions on rows made up for the tests."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from safeplate.operators.components import linked_groups
from safeplate.operators.feeds import merge_fsis_feeds
from safeplate.plans import companies, complaints, surveillance
from safeplate.plans.star import RecallStar
from safeplate.sources.tables import FEED_SCHEMAS
from safeplate.streaming import clusters

DAY = dt.date(2020, 1, 1)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_surges_match_a_count_of_each_month(spark):
    rng = random.Random(1)
    recalls = [(g, s, rng.choice([24150, 24151, 24152, rng.randrange(24144, 24190)]))
               for g, s in [("a", "x"), ("a", None), ("b", "x")] for _ in range(rng.randrange(40, 120))]
    recalls += [("new", "y", 24180)] * 3 + [("few", "y", 24180)] * 2 + [("early", "y", 24155)] * 9
    counts = Counter(recalls)
    want = []
    for (group, sub, month), n in counts.items():
        expected = sum(counts[group, sub, month - i] for i in range(1, 13)) / 12
        if month >= 24156 and n >= 3 and n > expected and (n - expected) ** 2 > 9 * expected:
            want.append((group, sub, month // 12, month % 12 + 1, n, expected))
    found = surveillance.surges(spark.createDataFrame(recalls, "recall_group string, recall_subgroup string, month_number int"), 24156)
    assert len(want) > 1 and rows(found) == sorted(want, key=repr)


def test_us_and_eu_recalls_by_hazard_add_up(spark, odd):
    found = surveillance.usa_vs_eu_hazards(spark, odd).collect()
    want = Counter()
    for r in RecallStar(spark, odd).classified.select("source", "date_key", "recall_group").collect():
        if r.source != "UK_FSA" and r.date_key and 2012 <= r.date_key // 10000 <= 2026:
            want[r.date_key // 10000, r.recall_group, r.source == "RASFF"] += 1
    assert {(r.year, r.recall_group): (r.usa_recalls, r.eu_recalls) for r in found} == {
        (y, g): (want[y, g, False], want[y, g, True]) for y, g, _ in want}
    shares = defaultdict(float)
    for r in found:
        assert r.usa_high_severity <= r.usa_recalls and r.eu_high_severity <= r.eu_recalls
        shares[r.year, "usa"] += r.usa_share
        shares[r.year, "eu"] += r.eu_share
    assert all(abs(total - 1) < 1e-9 or total == 0 for total in shares.values())


def test_pending_recalls_are_judged_by_earlier_ones_of_their_kind(spark):
    rng = random.Random(2)
    classes = ["Class I", "Class II", "Class III", "Not Yet Classified", None]
    recalls = [(str(i), DAY + dt.timedelta(rng.randrange(30)), rng.choice(classes), "c", rng.choice("gh"),
                rng.choice(["s", None]), rng.choice(["Dairy", None])) for i in range(200)]
    recalls.append(("alone", DAY, "Not Yet Classified", "c", "unseen", "s", "Dairy"))
    want = []
    for number, day, level, *kind in recalls:
        if level == "Not Yet Classified":
            seen = Counter(r[2] for r in recalls if list(r[3:]) == kind and r[1] < day and r[2] in classes[:3])
            n = sum(seen.values())
            likely = max(classes[:3], key=lambda c: seen[c]) if n else None  # the first of equals is the most severe
            want.append((number, day, *kind[1:], n, seen["Class I"] / n if n else None, likely))
    schema = ("recall_number string, recall_date date, classification string, recall_category string, recall_group string, "
              "recall_subgroup string, product_category string")
    assert rows(surveillance.triage(spark.createDataFrame(recalls, schema))) == sorted(want, key=repr)


def test_answers_to_outbreaks_match_a_search_through_all_recalls(spark):
    rng = random.Random(3)
    outbreaks = [(str(i), dt.date(2020, rng.randrange(1, 13), 1), rng.choice("pq"), rng.choice(["Dairy", "Bakery"])) for i in range(30)]
    recalls = [(rng.choice("pq"), rng.choice(["Dairy", "Bakery"]), rng.choice(["FDA", "FSIS"]), str(rng.randrange(12)),
                rng.choice([None, *[DAY + dt.timedelta(rng.randrange(600)) for _ in range(9)]])) for _ in range(40)]
    recalls.append(("p", "Dairy", "FDA", "edge", dt.date(2020, 3, 1) + dt.timedelta(20)))
    want = []
    for key, month, pathogen, category in outbreaks:
        hits = [(r[4], r[2], r[3]) for r in recalls if r[:2] == (pathogen, category) and r[4] and 0 <= (r[4] - month).days <= 20]
        day, source, number = min(hits, default=(None, None, None))
        want.append((key, month, pathogen, category, len({h[1:] for h in hits}), source, number, day, (day - month).days if day else None))
    found = surveillance.first_answers(
        spark.createDataFrame(outbreaks, "outbreak_id string, outbreak_month date, pathogen string, product_category string"),
        spark.createDataFrame(recalls, "pathogen string, product_category string, source string, recall_id string, recall_date date"), 20)
    assert rows(found) == sorted(want, key=repr)


def test_long_chains_are_one_group(spark):
    chain = [(hub, item) for i in range(40) for hub, item in [(i, f"n{i:02}"), (i, f"n{i + 1:02}")]]
    random.Random(4).shuffle(chain)
    links = spark.createDataFrame([*chain, (100, "alone"), (101, "y"), (101, "z"), (101, "z")], "hub int, item string")
    found = dict(rows(linked_groups(links, "hub", "item")))
    assert found == {**{f"n{i:02}": "n00" for i in range(41)}, "y": "y", "z": "y"}
    assert rows(linked_groups(links.where("hub = 100"), "hub", "item")) == []


def test_spellings_and_shared_events_make_one_company(spark):
    listings = [("Acme Foods, Inc.", "1", "e1"), ("ACME FOODS L.L.C.", "2", "e2"), ("ACME FOODS L.L.C.", "3", "e3"),
                ("Bolt's", "4", "e3"), ("BOLTS Co", "5", "e4"), ("Inc.", "6", "e5"), ("Co.", "7", "e6"), (" ", "8", "e1"),
                ("NaN", "9", "e1"), (None, "10", "e1"), ("Other & Sons", "11", None), ("Lone", "12", None)]
    found = companies.merge_companies(spark.createDataFrame(
        [(name, number, ("event", event)) for name, number, event in listings],
        "name string, recall_number string, listed_with struct<kind: string, value: string>"))
    acme = "ACME FOODS L.L.C."
    assert rows(found) == sorted([
        ("Acme Foods, Inc.", acme, 1, 5, 4), (acme, acme, 2, 5, 4), ("Bolt's", acme, 1, 5, 4), ("BOLTS Co", acme, 1, 5, 4),
        ("Inc.", "Inc.", 1, 1, 1), ("Co.", "Co.", 1, 1, 1), ("Other & Sons", "Other & Sons", 1, 1, 1), ("Lone", "Lone", 1, 1, 1)], key=repr)


@pytest.mark.parametrize("within", [1, 7, 90])
def test_complaints_match_a_comparison_of_all_pairs(spark, within):
    rng = random.Random(within)
    vocabulary = ["Oat", "milk", "BAR", "ham", "é7", "rye"]

    def text(n):
        return rng.choice([", ", " "]).join(rng.choices(vocabulary, k=n))

    recalls = [(str(i), DAY + dt.timedelta(rng.randrange(100)), rng.choice([None, text(4), text(6)])) for i in range(40)]
    reports = [(DAY + dt.timedelta(rng.randrange(-60, 100)), rng.random() < 0.5, [rng.choice([None, "", text(1), text(2), text(3), "unseen rye"]) for _ in range(rng.randrange(4))])
               for _ in range(60)]

    def words(t):
        return set((t or "").lower().replace(",", " ").split())

    want = []
    for number, day, product in recalls:
        hits = [(d, serious) for d, serious, brands in reports if 1 <= (day - d).days <= within
                and any(len(words(b)) > 1 and words(b) <= words(product) for b in brands)]
        if hits:
            first = min(hits)[0]
            want.append((number, day, len(hits), sum(s for _, s in hits), first, (day - first).days))
    found = complaints.match_complaints(
        spark.createDataFrame(recalls, "recall_number string, recall_date date, product string"),
        spark.createDataFrame(reports, "report_date date, serious boolean, brands array<string>"), within)
    assert rows(found) == sorted(want, key=repr)


def test_clusters_do_not_depend_on_how_reports_arrive(spark, tmp_path):
    rng = random.Random(5)
    reports = [(str(i), (DAY + dt.timedelta(rng.randrange(700))).strftime("%Y%m%d"),
                [("1", "Bakery", rng.choice(["Oat", " oat ", "rye", "REDACTED", "", None])), ("1", "Bakery", rng.choice(["ham", "OAT"]))],
                None, rng.choice([["Death"], ["Hospitalization"], ["Life Threatening", "Death"], ["Other"], None]), None) for i in range(60)]
    reports += [("edge1", "20300101", [("1", None, "edge")], None, ["Death"], None), ("edge2", "20300131", [("1", None, "edge")], None, ["Death"], None),
                ("edge3", "20300302", [("1", None, "edge")], None, ["Hospitalization"], None), ("apart", "20300402", [("1", None, "edge")], None, ["Death"], None),
                ("none", "20301301", [("1", None, "edge")], None, ["Death"], None), ("paint", "20300102", [("1", "Cosmetics", "edge")], None, ["Death"], None)]
    dated = defaultdict(list)
    for _, day, products, _, outcomes, _ in reports:
        if set(outcomes or []) & {"Death", "Hospitalization", "Life Threatening"} and day != "20301301" and products[0][1] != "Cosmetics":
            for brand in {(p[2] or "").strip().upper() for p in products} - {"", "REDACTED"}:
                dated[brand].append((dt.datetime.strptime(day, "%Y%m%d").date(), "Death" in outcomes))
    want = []
    for brand, events in dated.items():
        run = []
        for event in [*sorted(events), (dt.date.max, False)]:
            if run and (event[0] - run[-1][0]).days > 30:
                if len(run) > 1:
                    want.append((brand, run[0][0], run[-1][0], len(run), sum(d for _, d in run)))
                run = []
            run.append(event)
    rng.shuffle(reports)
    landing, store, checkpoint = (str(tmp_path / name) for name in ("landing", "store", "checkpoint"))
    for batch in (reports[:20], reports[10:45], reports[40:]):  # some are sent twice, and the stream stops in between
        spark.createDataFrame(batch, FEED_SCHEMAS["caers_reports"]).write.mode("append").parquet(landing)
        clusters.watch_reports(spark, landing, store, checkpoint, max_files_per_trigger=3).awaitTermination()
    found = rows(clusters.event_clusters(spark.read.parquet(store)))
    assert ("EDGE", dt.date(2030, 1, 1), dt.date(2030, 3, 2), 3, 2) in found
    assert found == sorted(want, key=repr)


def test_both_fsis_layouts_complete_each_other(spark):
    sheet = [("A", "2020-01-02", "2", "ham", None, "nan"), ("A", "01/01/2020", "Class I", "bacon", None, None), ("B", None, "nan", " ", None, "Listeria")]
    feed = [("A", "English", "20190101", None, "Class III", "other ham", "Firm", "Milk", "TX", None),
            ("B", "English", "20210101", "Closed Recall", "3", "pie", None, "x", "nan", None),
            ("B", "Spanish", "20200101", None, "Class I", "a", "a", "a", "a", None),
            ("C", "English", "20250101", "Public Health Alert", "Class I", "a", "a", "a", "a", None),
            ("D", "English", "bad", None, "Public Health Alert", None, "", None, "OH, TX", None)]
    found = merge_fsis_feeds(spark.createDataFrame(sheet, FEED_SCHEMAS["fsis_recalls"]), spark.createDataFrame(feed, FEED_SCHEMAS["fsis_api_records"]))
    assert rows(found) == [
        ("A", True, True, dt.date(2020, 1, 1), "Class I", "bacon", "Milk", "Firm", "TX"),
        ("B", True, True, dt.date(2021, 1, 1), "Class III", "pie", "Listeria", None, None),
        ("D", False, True, None, None, None, None, None, "OH, TX")]


def test_many_recalls_and_complaints_of_one_product_stay_apart(spark):
    n = 30000  # each recall paired with each report would make 900 million rows
    recalls = spark.range(n).selectExpr("string(id) AS recall_number", "date'2020-03-01' AS recall_date",
                                        "concat('Oat bar, lot ', id) AS product")
    reports = spark.range(n).selectExpr("date'2020-02-01' AS report_date", "id % 2 = 0 AS serious",
                                        "array('OAT BAR', concat('other ', id)) AS brands")
    found = complaints.match_complaints(recalls, reports)
    assert found.groupBy("reports", "serious_reports", "lead_days").count().collect() == [(n, n // 2, 29, n)]


def test_staged_records_are_the_same_once_the_warehouse_is_built(spark, sf001):
    before = RecallStar(spark, sf001).staged_lookup.columns
    star = RecallStar(spark, sf001)
    star.keep("keyed")
    assert RecallStar(spark, sf001).staged_lookup.columns == before
    assert not {"recall_key", "recall_group"} & set(before)
    assert surveillance.usa_vs_eu_hazards(spark, sf001).where("usa_recalls > 0").count() > 0
