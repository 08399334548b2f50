"""Usage, time and trail reports on one small page log, made up for the tests, with results worked out by hand."""

import datetime as dt

import pytest

from apptrail.operators import lifecycle, navigation, retention, slope_one, time_spent, usage

from helpers import LOGINS, MEMBERS, PAGE_HITS, POSTS, ts

D, DAY = "2024-03-01", dt.date(2024, 2, 29)


def found(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


@pytest.fixture(scope="module")
def members(spark):
    rows = [("ann", "Ann", 1, "m1", "a1", "p1", None, "north", "n1", "x"), ("ben", "Ben", 2, "m2", "a2", "p2", None, "south", "s1", "y"),
            ("cat", "Cat", 2, "m3", "a3", "p3", None, "south", "s1", "y")]
    return spark.createDataFrame(rows, MEMBERS)


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame([("home", "main"), ("list", "main"), ("work", "homework")], "page_name string, module_name string")


@pytest.fixture(scope="module")
def hits(spark):
    views = [
        ("ann", "home", "2024-02-29 10:00:00", "2024-02-29 10:00:30"),
        ("ann", "home", "2024-02-29 10:10:00", "2024-02-29 10:10:10"),
        ("ann", "list", "2024-02-29 10:20:00", "2024-02-29 10:50:00"),  # as long as the cap
        ("ann", "other", "2024-02-29 14:00:00", "null"),  # no exit, and not in the catalogue
        ("ann", "work", "2024-02-28 23:59:00", "2024-02-29 00:01:00"),  # over midnight
        ("ben", "home", "2024-02-29 11:00:00", "2024-02-29 11:00:20"),
        ("ben", "work", "2024-02-29 12:00:00", "2024-02-29 12:01:40"),
        ("ben", "work", "2024-02-29 13:00:00", "2024-02-29 12:59:50"),  # ends before it begins
        ("ben", "home", "2024-02-23 10:00:00", "2024-02-23 10:00:07"),  # the first day of the week
        ("ben", "home", "2024-02-22 10:00:00", "2024-02-24 10:00:00"),  # two days long, and before the week
        ("cat", "work", "2024-02-29 15:00:00", "2024-02-29 15:00:10"),
        ("cat", "work", "2024-02-28 16:00:00", "2024-02-28 15:59:00"),
        ("zoe", "work", "2024-02-29 09:00:00", "2024-02-29 09:00:05"),  # not a member
        (None, "home", "2024-02-29 08:00:00", "2024-02-29 08:00:01"),
    ]
    return spark.createDataFrame([(u, p, "f", a, b, "android", dt.date.fromisoformat(a[:10])) for u, p, a, b in views], PAGE_HITS)


def test_page_traffic(hits):
    want = [("home", 2, 4), ("list", 1, 1), ("other", 1, 1), ("work", 3, 4)]
    assert found(usage.page_traffic(hits, D), "page_name", "uv", "pv") == want
    by_day = usage.page_traffic_by_day(hits, "2024-02-28", "2024-02-29")
    assert found(by_day, "report_date", "page_name", "uv", "pv") == [(dt.date(2024, 2, 28), "work", 2, 2)] + [(DAY, *w) for w in want]


def test_weekly_modules_of_a_member(hits, catalog, members):
    week = usage.user_module_weekly(hits, catalog, members, D)
    assert found(week, "user_id", "module_name", "pv", "seconds") == [
        ("ann", "homework", 1, 120), ("ann", "main", 3, 1840), ("ben", "homework", 1, 100), ("ben", "main", 2, 27), ("cat", "homework", 1, 10)]
    assert {(r.week_start, r.week_end) for r in week.collect()} == {(dt.date(2024, 2, 23), DAY)}


def test_area_reports(hits, catalog, members):
    columns = ["province", "user_type", "module_name", "user_count", "seconds"]
    assert found(usage.area_module_usage(hits, catalog, members, D), *columns) == [
        ("north", 1, "main", 1, 40), ("south", 2, "homework", 2, 100), ("south", 2, "main", 1, 20)]
    # The repair run keeps totals below zero.
    repaired = usage.area_module_backfill(hits, catalog, members, "2024-02-28", "2024-02-29")
    assert found(repaired, "report_date", *columns) == [
        (dt.date(2024, 2, 28), "south", 2, "homework", 1, -60), (DAY, "south", 2, "homework", 2, 100)]


def test_top_module_time(hits, catalog, members):
    top = time_spent.top_module_time(hits, catalog, members, D, n=3)
    assert found(top, "rank_no", "user_id", "module_name", "pv", "views", "seconds") == [
        (1, "ben", "homework", 1, 2, 90), (2, "ann", "main", 2, 3, 40), (3, "ben", "main", 1, 1, 20)]


def test_dwell_times(hits):
    dwell = found(time_spent.page_dwell(hits, D).filter("user_id in ('ann', 'ben')"), "user_id", "page_name", "dwell_seconds")
    assert dwell == sorted([("ann", "home", 30), ("ann", "home", 10), ("ann", "list", 1800), ("ann", "other", None),
                            ("ben", "home", 20), ("ben", "work", 100), ("ben", "work", -10)], key=str)
    assert found(time_spent.dwell_outliers(hits), "user_id", "enter_ts", "dwell_seconds") == [("ben", ts("2024-02-22 10:00:00"), 172800)]


def test_active_span(hits, members):
    span = time_spent.user_active_span(hits, members, D)
    assert found(span, "user_id", "user_name", "pv", "first_enter", "last_exit", "span_seconds") == [
        ("ann", "Ann", 4, ts("2024-02-28 23:59:00"), ts("2024-02-29 10:50:00"), 86400),
        ("ben", "Ben", 4, ts("2024-02-23 10:00:00"), ts("2024-02-29 12:59:50"), 6 * 86400),
        ("cat", "Cat", 2, ts("2024-02-28 16:00:00"), ts("2024-02-29 15:00:10"), 86400),
        ("zoe", None, 1, ts("2024-02-29 09:00:00"), ts("2024-02-29 09:00:05"), 0)]


def test_login_days_of_the_week(spark, members):
    times = {"ann": ["2024-02-23 00:00:00", "2024-02-29 08:00:00", "2024-02-29 23:59:59", "2024-03-01 00:00:00"],
             "ben": ["2024-02-22 23:59:59"], "zoe": ["2024-02-25 08:00:00"], None: ["2024-02-25 08:00:00"]}
    logins = spark.createDataFrame([(u, ts(t), *[None] * 9) for u, all_ in times.items() for t in all_], LOGINS)
    assert found(usage.weekly_login_days(logins, members, D), "user_id", "login_days", "week_start", "week_end") == [
        ("ann", 2, dt.date(2024, 2, 23), DAY)]


def test_questions_and_answers_of_a_day(spark, members):
    post = lambda i, kind, user, content, time: (i, kind, None, user, None, content, None, ts(time), None)
    posts = [post(1, "question", "ann", "why", "2024-02-29 00:00:00"), post(2, "question", "ann", None, "2024-02-29 23:59:59"),
             post(3, "question", "zoe", "how", "2024-02-29 10:00:00"), post(4, "answer", "ben", "so", "2024-02-29 11:00:00"),
             post(5, "answer", "ben", None, "2024-02-29 12:00:00"), post(6, "article", "ben", "text", "2024-02-29 12:00:00"),
             post(7, "question", "ben", "when", "2024-03-01 00:00:00")]
    table = spark.createDataFrame(posts, POSTS)
    assert found(usage.qa_daily_volume(table, D), "report_date", "question_count", "answer_count") == [(DAY, 3, 1)]
    assert found(usage.user_question_counts(table, members, D), "user_id", "question_count") == [("ann", 2)]
    assert usage.qa_daily_volume(table, "2024-03-02").isEmpty()  # a question, but no answer


def _trail(spark, views):
    return spark.createDataFrame([(u, p, "f", f"2024-02-29 {t}", f"2024-02-29 {t}", "android", DAY) for u, p, t in views], PAGE_HITS)


def test_trails_against_a_target(spark):
    views = [("ann", p, f"10:00:0{i}") for i, p in enumerate("ACCAD")] + [("ben", p, f"10:00:0{i}") for i, p in enumerate("BA")]
    got = {r.user_id: tuple("".join(x) for x in r[1:]) for r in navigation.page_trail_compare(_trail(spark, views), D, target="ABCA").collect()}
    # In order: missing, extra, common, in either only, aligned, common but not aligned.
    assert got == {"ann": ("B", "D", "AC", "BD", "AC", ""), "ben": ("C", "", "AB", "C", "", "AB")}


def test_sessions_end_at_a_pause(spark):
    times = ["10:00:00", "10:00:10", "10:40:00", "11:10:00", "11:40:01"]  # the third pause is just as long as allowed
    paths = navigation.page_session_paths(_trail(spark, [("ann", p, t) for p, t in zip("ABCDE", times)]), DAY, D)
    at = lambda i: ts(f"2024-02-29 {times[i]}")
    assert sorted((r.page_name, r.session_start, r.step_no) for r in paths.collect()) == [
        ("A", at(0), 1), ("B", at(0), 2), ("C", at(2), 1), ("D", at(2), 2), ("E", at(4), 1)]


def test_unweighted_prediction(spark):
    schema = "user_id string, item_id long, rating double"
    ratings = [("ann", 10, 1.0), ("ann", 20, 3.0), ("ben", 10, 2.0), ("ben", 20, 6.0), ("ben", 30, 5.0)]
    deviations = slope_one.slope_one_deviations(spark.createDataFrame(ratings, schema))
    me = spark.createDataFrame([("new", 10, 4.0), ("new", 30, 2.0)], schema)
    # Item 20 is rated 3 above item 10 and 1 above item 30: the plain mean of 4 + 3 and 2 + 1.
    assert found(slope_one.slope_one_unweighted(me, deviations), "item_id", "prediction", "known") == [(10, 4.0, True), (20, 5.0, False), (30, 2.0, True)]


def test_segments_of_every_week(spark, members):
    logins = spark.createDataFrame([("ann", ts("2024-02-05 08:00:00"), *[None] * 9), ("ben", ts("2024-02-12 08:00:00"), *[None] * 9)], LOGINS)
    trend = lifecycle.lifecycle_trend(logins, members, "2024-02-16", D)
    assert found(trend, "week_start", "report_date", "province", "lost_count", "returning_count") == [
        (dt.date(2024, 2, 16), dt.date(2024, 2, 22), "north", 1, 0), (dt.date(2024, 2, 23), DAY, "south", 1, 0)]


def test_modules_of_new_members(spark, hits, catalog):
    registered = {"ann": "2024-02-29 00:00:00", "ben": "2024-02-28 23:59:59", "cat": "2024-02-26 12:00:00", "dan": "2024-02-29 12:00:00"}
    members = spark.createDataFrame([(u, "n", 1, None, u, None, ts(t), "p", "c", "a") for u, t in registered.items()], MEMBERS)
    # Two pages of a module count a member once; ann's view of the homework page began the day before.
    assert found(retention.new_user_modules(hits, members, catalog, D), "cohort_date", "module_name", "user_count") == [(DAY, "main", 1)]
    kept = retention.module_retention(hits, members, catalog, D)
    assert found(kept, "offset_days", "cohort_date", "module_name", "user_count") == [
        (1, dt.date(2024, 2, 28), "homework", 1), (1, dt.date(2024, 2, 28), "main", 1), (3, dt.date(2024, 2, 26), "homework", 1)]
