"""Log audits, area repair, the rating backtest and frequent paths, worked by hand or against plain Python."""

import collections
import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from apptrail.operators import log_quality, member_areas, navigation, page_paths, slope_one
from apptrail.plans import jobs, reports
from apptrail.sources.tables import read_table

from conftest import data_dir
from helpers import LOGINS, MEMBERS, PAGE_HITS, ts

SESSION_VIEWS = "user_id string, session_start timestamp_ntz, step_no bigint, page_name string"


def test_log_quality_counts_by_hand(spark):
    first, second, third = dt.date(2024, 2, 1), dt.date(2024, 2, 2), dt.date(2024, 2, 3)
    view = ("u", "A", None, "2024-02-01 10:00:00", "2024-02-01 10:00:05", "ios", first)
    hits = spark.createDataFrame([
        view, view, view[:2] + ("",) + view[3:],  # an empty text differs from a missing one
        ("", *view[1:]), ("v", "A", None, "null", None, "ios", first),
        ("v", "A", None, "2024-02-01 10:00:05", "2024-02-01 10:00:00", "ios", third)], PAGE_HITS)
    lines = spark.createDataFrame([(first, "u,x"), (second, "u,2024-02-02 10:00:00,2024-02-02 10:01:00,d,n,v")], "log_date date, line string")
    got = {(r.source, r.report_date): tuple(r)[2:] for r in log_quality.log_quality(hits, lines, first, second).collect()}
    assert got == {
        ("page_hits", first): (5, 1, 2, 1, 1, 0, 1), ("page_hits", second): (0,) * 7,
        ("session_lines", first): (1, 1, 0, 0, 0, 0, 0), ("session_lines", second): (1, 0, 1, 0, 0, 0, 0)}


def test_log_quality_of_odd_rows(spark):
    first, second = dt.date(2024, 2, 1), dt.date(2024, 2, 2)
    view = ("A", None, "2024-02-01 10:00:00", None, None)
    # The ids with broken characters are made up for this test.
    users = spark.createDataFrame([(bytearray(u), *view, d) for u, d in (
        (b"u\xff", first), (b"u\xfe", first), (b"u\xfe", first), (b"u", None), (b"u", second), (b"u", second))],
        PAGE_HITS.replace("user_id string", "user_id binary"))
    hits = users.withColumn("user_id", F.col("user_id").cast("string"))
    lines = spark.createDataFrame([(first, None), (first, None), (first, ""), (None, "")], "log_date date, line string")
    got = {(r.source, r.report_date): tuple(r)[2:] for r in log_quality.log_quality(hits, lines, first, second).collect()}
    assert got == {
        ("page_hits", first): (3, 0, 2, 1, 3, 0, 2), ("page_hits", second): (2, 0, 1, 1, 2, 0, 0),
        ("session_lines", first): (3, 1, 0, 2, 2, 0, 0), ("session_lines", second): (0,) * 7}


def test_log_quality_counts_before_the_shuffle(spark):
    hits, lines = (read_table(spark, data_dir("sf0.001"), name) for name in ("page_hits", "session_lines"))
    plan = log_quality.log_quality(hits, lines, "2024-02-01", "2024-02-05")._jdf.queryExecution().executedPlan().toString()
    steps = re.findall(r"Aggregate\(keys?=\[(.*?)\], functions=\[(.*?)\], output", plan)
    # Rows and users that are told apart by their values, one by one, carry no counts.
    assert {counts for keys, counts in steps if keys.count("#") > 2} == {""}


def test_log_quality_rerun_replaces_its_days(spark, store):
    def run(*days):
        return sorted(map(tuple, jobs.log_quality_job(spark, data_dir("sf0.001"), store, *days).collect()))

    assert len(run("2024-02-01", "2024-02-05")) == 10
    assert run("2024-02-04", "2024-02-06") == run("2024-02-04", "2024-02-06")
    assert len(run("2024-02-01", "2024-02-06")) == 12


def test_areas_come_from_the_place_with_most_login_days(spark):
    def member(user, city, area, province="P"):
        return (user, " n ", 1, None, "acc", None, None, province, city, area)

    def login(user, day, city, area, province="P"):
        return (user, ts(f"2024-02-{day:02} 10:00:00"), None, "s", None, province, city, area, "st", None, None)

    members = spark.createDataFrame([
        member("often", None, None), member("tie", "", ""), member("city", "C2", None), member("has", None, "own"),
        member("moved", None, None), member("bad", None, None), member("never", None, None)], MEMBERS)
    logins = spark.createDataFrame([
        login("often", 1, "C1", "a"), login("often", 2, "C1", "a"), *[login("often", 9, "C2", "b")] * 5,
        login("tie", 3, "C1", "z"), login("tie", 3, "C1", "b"), login("tie", 2, "C0", "a"),
        login("city", 1, "C1", "a"), login("city", 2, "C1", "a"), login("city", 1, "C2", "b"),
        login("has", 1, "C1", "a"), login("moved", 1, "C1", "a", "Q"),
        login("bad", 1, "null", "a"), login("bad", 1, "\ufffd\ufffde", "a"), login("bad", 1, "C1", "")], LOGINS)
    # The members, places and the garbled city name are made up for this test.
    found = member_areas.found_areas(members, logins)
    want = {"often": ("C1", "a", 2), "tie": ("C1", "b", 1), "city": ("C2", "b", 1)}
    assert {r.user_id: (r.city, r.area, r.login_days) for r in found.collect()} == want
    filled = {r.user_id: r for r in member_areas.with_found_areas(members, found).collect()}
    for old in members.collect():
        place = dict(zip(("city", "area"), want.get(old.user_id, (old.city, old.area))))
        assert filled[old.user_id].asDict() == old.asDict() | place


def test_backtest_by_hand(spark):
    early, late = ts("2024-01-31 23:59:59"), ts("2024-02-01 00:00:00")
    reads = [("u", 1, early)] * 2 + [("u", 2, early), ("v", 1, early), ("v", 2, late), ("v", 2, late), ("v", 1, late), ("v", 3, late), ("w", 2, late)]
    table = spark.createDataFrame([("article", u, i, t) for u, i, t in reads], "kind string, user_id string, item_id long, read_at timestamp_ntz")
    # Of the tested ratings v-2 (2), v-3 and w-2, only v-2 has a prediction by Slope One: 1 + (1 - 2) = 0. Article 2 has a mean of 1.
    got = {r.method: tuple(r)[1:] for r in slope_one.slope_one_backtest(table, "2024-02-01").collect()}
    assert got == {"weighted": (3, 1, 1, 2.0, 2.0), "unweighted": (3, 1, 1, 2.0, 2.0), "item_mean": (3, 2, 1, 1.0, 1.0)}
    none = {r.method: tuple(r)[1:] for r in slope_one.slope_one_backtest(table.filter("false"), "2024-02-01").collect()}
    assert none == {m: (0, 0, 0, None, None) for m in got}


def plain_paths(views, percent):
    """Frequent paths by counting all stretches of one length after another."""
    trails = collections.defaultdict(dict)
    for user, start, step, page in views:
        trails[user, start][step] = page
    trails = {k: [steps[n] for n in sorted(steps)] for k, steps in trails.items()}
    everybody, found, length = len({u for u, _ in trails}), {}, 2
    while True:
        users, times = collections.defaultdict(set), collections.Counter()
        for (user, _), pages in trails.items():
            for i in range(len(pages) - length + 1):
                users[tuple(pages[i : i + length])].add(user)
                times[tuple(pages[i : i + length])] += 1
        longer = {p: (len(u), times[p]) for p, u in users.items() if 100 * len(u) >= percent * everybody}
        if not longer:
            return found
        found |= longer
        length += 1


@pytest.mark.parametrize("percent", [34, 67, 100])
def test_frequent_paths_of_small_trails(spark, percent):
    start, trails = ts("2024-02-01 10:00:00"), {"u": "ABABAB", "v": "ABAC", "w": "CCCB"}
    views = [(u, start, i + 1, p) for u, pages in trails.items() for i, p in enumerate(pages)]
    got = page_paths.frequent_page_paths(spark.createDataFrame(views, SESSION_VIEWS), percent).collect()
    assert len(got) == len({tuple(r.path) for r in got})
    assert {tuple(r.path): (r.users, r.times) for r in got} == plain_paths(views, percent)


def test_frequent_paths_match_plain_counts(spark):
    sessions = reports.page_session_paths(spark, data_dir("sf0.01")).select("user_id", "session_start", "step_no", "page_name")
    got = {tuple(r.path): (r.users, r.times) for r in reports.frequent_page_paths(spark, data_dir("sf0.01")).collect()}
    assert got and got == plain_paths([tuple(r) for r in sessions.collect()], 5)


@pytest.mark.parametrize("stretch", [1, 2, 3, 100])
def test_next_places_across_stretches(spark, stretch):
    start, numbers = ts("2024-02-01 10:00:00"), {"u": {1: 5, 2: 6, 3: 7, 4: 5, 6: 9, 7: 8}, "v": {2: 1, 4: 2}}
    places = [(user, start, step, number) for user, steps in numbers.items() for step, number in steps.items()]
    table = spark.createDataFrame(places, "user_id string, session_start timestamp_ntz, step_no long, number long")
    got = [(r.user_id, r.step_no, r.first, r.then) for r in page_paths.next_places(table, stretch).collect()]
    assert sorted(got) == [("u", 1, 5, 6), ("u", 2, 6, 7), ("u", 3, 7, 5), ("u", 6, 9, 8)]


def test_sessions_shuffle_the_page_log_once(spark):
    sessions = reports.page_session_paths(spark, data_dir("sf0.001"))
    assert sessions.collect()
    assert "ReusedExchange" in sessions._jdf.queryExecution().executedPlan().toString()


def test_only_busy_accounts_are_split_by_minute(spark, monkeypatch):
    start, times = dt.date(2024, 2, 1), {"busy": range(0, 400, 7), "calm": [0, 45, 90, 90, 200], "": [5], None: [6]}
    # The log is made up for this test; each view comes twice, and one has no readable time.
    at = lambda second: f"2024-02-01 10:{second // 60:02}:{second % 60:02}"
    views = [(u, f"P{s % 3}", None, at(s), None, "ios", start) for u, seconds in times.items() for s in seconds] * 2
    hits = spark.createDataFrame([*views, ("calm", "P", None, "2024-02-01 ten", None, "ios", start)], PAGE_HITS)

    def paths(few, gap):
        monkeypatch.setattr(navigation, "FEW_VIEWS", few)
        split = [r.user_id for r in navigation.busy_accounts(hits, start, dt.date(2024, 2, 2)).collect()]
        return split, sorted(map(tuple, navigation.page_session_paths(hits, start, dt.date(2024, 2, 2), gap).collect()))

    for gap in (5, 50, 1800):
        (none, whole), (one, mixed), (both, minutes) = (paths(few, gap) for few in (10_000, 20, 1))
        assert (none, one, both) == ([], ["busy"], ["busy", "calm"])
        assert whole == mixed == minutes and len(whole) == 2 * (len(times["busy"]) + len(times["calm"]))
    assert [r[2] for r in whole if r[0] == "calm"] == list(range(1, 11))


def test_sessions_summarise_ordinary_users_once(spark):
    sessions = reports.page_session_paths(spark, data_dir("sf0.01"))
    users = sessions.select("user_id").distinct().count()
    sessions.collect()
    plan = sessions._jdf.queryExecution().executedPlan()
    summaries = []

    def visit(node):
        if node.nodeName() in ("SortAggregate", "HashAggregate") and "minute" in node.simpleString(1000):
            summaries.append(node.metrics().apply("numOutputRows").value())
        for below in (node.finalPhysicalPlan() if node.nodeName() == "AdaptiveSparkPlan" else None, node.plan() if "QueryStage" in node.nodeName() else None):
            if below is not None:
                visit(below)
        for i in range(node.children().size()):
            visit(node.children().apply(i))

    visit(plan)
    assert summaries and max(summaries) == users
