"""Hand-worked cases on small rows built here, including odd ones (NULLs, repeats, bad text)."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from apptrail.functions.matching import later_join, split_join, until_ranges
from apptrail.functions.rates import half_up_rate
from apptrail.functions.sequence import with_neighbour
from apptrail.functions.timecols import parse_ts, wall_clock_hour
from apptrail.operators import lifecycle, navigation, recommend, slope_one, tags, time_spent, usage
from apptrail.sources import feed, logs

from helpers import FEED, LOGINS, MEMBERS, PAGE_HITS, POSTS, rows, ts

D = "2024-03-01"


def hits(spark, rows):
    return spark.createDataFrame(rows, PAGE_HITS)


def trail(user, pages, start="2024-02-29 10:00:00", step=10, platform="android"):
    t0 = ts(start)
    out = []
    for i, p in enumerate(pages):
        enter = t0 + dt.timedelta(seconds=step * i)
        out.append((user, p, "f", str(enter), str(enter + dt.timedelta(seconds=5)), platform, dt.date(2024, 2, 29)))
    return out


def test_parse_ts_is_strict(spark):
    texts = ["2024-02-03 10:00:00", "2024-2-3 9:5:7", "2024-02-30 10:00:00", "2024/02/03 10:00:00", "null", "NaN", "", None, "0"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "s string").select(parse_ts("s")).collect()]
    assert got == [dt.datetime(2024, 2, 3, 10)] + [None] * 8


def test_half_up_rate(spark):
    df = spark.createDataFrame([(29, 200), (3, 40), (1, 3), (2, 3), (5, 0), (0, 7)], "n long, d long")
    assert [r[0] for r in df.select(half_up_rate("n", "d")).collect()] == [0.15, 0.08, 0.33, 0.67, None, 0.0]


def test_device_tokens(spark):
    logins = spark.createDataFrame(
        [("u1", ts("2024-02-29 08:00:00"), "Android 7.0 2.1.3", "s", "wifi", "p", "c", "a", "st", None, None),
         ("u2", ts("2024-02-29 09:00:00"), "Android", "s", "wifi", "p", "c", "a", "st", None, None),
         ("u3", ts("2024-02-29 10:00:00"), None, "s", None, "p", "c", "a", "st", None, None),
         (None, ts("2024-02-29 11:00:00"), "Android", "s", "WIFI", "p", "c", "a", "st", None, None),
         ("u4", ts("2024-03-01 00:00:00"), "iOS 1 2", "s", "wifi", "p", "c", "a", "st", None, None)], LOGINS)
    apps = {(r.os_type, r.app_version): (r.user_count, r.login_count) for r in usage.app_version_usage(logins, D).collect()}
    assert apps == {("Android", "2.1.3"): (1, 1), ("Android", "Android"): (1, 1), (None, None): (1, 1)}
    oses = {(r.os_type, r.os_version) for r in usage.os_version_usage(logins, D).collect()}
    assert oses == {("Android", "7.0"), ("Android", "Android"), (None, None)}
    nets = {r.network: (r.user_count, r.login_count) for r in usage.network_type_usage(logins, D).collect()}
    assert nets == {"wifi": (2, 2), None: (1, 1), "WIFI": (0, 0)}


def test_transitions_count_self_moves(spark):
    got = {(r.from_page, r.to_page): r.pv for r in navigation.page_transitions(hits(spark, trail("u", "AAAABAB")), D).collect()}
    assert got == {("A", "A"): 3, ("A", "B"): 2, ("B", "A"): 1}


def test_conversion_rates_by_platform(spark):
    android = {(r.from_page, r.to_page): (r.start_rate, r.last_rate)
               for r in navigation.page_conversion_android(hits(spark, trail("u", "AAAABAB")), D).collect()}
    assert android == {("A", "B"): (1.0, 0.5), ("B", "A"): (0.5, 0.5)}
    ios_rows = trail("u", "AAAABAB", platform="ios") + trail("u", "A", platform="ios")  # repeats the first view
    ios = {(r.from_page, r.to_page): (r.start_rate, r.last_rate)
           for r in navigation.page_conversion_ios(hits(spark, ios_rows), D).collect()}
    assert ios == {("A", "A"): (1.0, 0.75), ("A", "B"): (0.67, 0.5), ("B", "A"): (0.33, 0.5)}


def test_exit_rate_example(spark):
    rows = [("u", "A", "f", "2024-02-29 10:00:00", "2024-02-29 10:00:00", "android", dt.date(2024, 2, 29)),
            ("u", "B", "f", "2024-02-29 10:00:30", "2024-02-29 10:01:00", "android", dt.date(2024, 2, 29)),
            ("u", "A", "f", "2024-02-29 10:01:30", "2024-02-29 10:02:01", "android", dt.date(2024, 2, 29)),
            ("", "A", "f", "2024-02-29 10:01:30", "2024-02-29 10:02:01", "android", dt.date(2024, 2, 29)),
            ("v", None, "f", "2024-02-29 10:01:30", "2024-02-29 10:02:01", "android", dt.date(2024, 2, 29))]
    got = {r.page_name: r.exit_rate for r in navigation.page_exit_rate(hits(spark, rows), D, gap=60).collect()}
    assert got == {"A": 0.5, "B": 1.0}


def test_funnel_example(spark):
    rows = trail("u1", "ABC") + trail("u2", "AB") + trail("u3", "A")
    got = {r.step_no: r.rate for r in navigation.page_funnel(hits(spark, rows), D, steps=["A", "B", "C"]).collect()}
    assert got == {1: 0.67, 2: 0.5}


def test_home_only_users(spark):
    rows = (trail("u1", ["MainActivity", "HomeFragment"]) + trail("u2", ["MainActivity", "NewsListActivity"])
            + trail("u3", ["IndexViewController"]))
    got = {r.user_id: r.views for r in navigation.home_only_users(hits(spark, rows), D).collect()}
    assert got == {"u1": 2, "u3": 1}


def test_neighbour_matches_plain_lead_for_a_hot_key(spark):
    random.seed(7)
    base = ts("2024-02-29 00:00:00")
    data = [("hot" if random.random() < 0.6 else f"u{random.randint(1, 9)}",
             base + dt.timedelta(seconds=random.randint(0, 3 * 86400)), random.randint(0, 999)) for _ in range(3000)]
    df = spark.createDataFrame(data, "k string, t timestamp_ntz, v int")
    order = [F.col("t"), F.col("v")]
    got = with_neighbour(df, ["k"], order, wall_clock_hour("t"), ["v"], "next")
    want = df.withColumn("want", F.lead("v").over(Window.partitionBy("k").orderBy(*order)))
    joined = got.join(want, ["k", "t", "v"])
    assert joined.filter(~F.col("next_v").eqNullSafe(F.col("want"))).count() == 0
    prev = with_neighbour(df, ["k"], order, wall_clock_hour("t"), ["v"], "previous")
    want_prev = df.withColumn("want", F.lag("v").over(Window.partitionBy("k").orderBy(*order)))
    assert prev.join(want_prev, ["k", "t", "v"]).filter(~F.col("prev_v").eqNullSafe(F.col("want"))).count() == 0


def test_transitions_total_is_views_minus_users(spark):
    rows = []
    for u in range(6):
        rows += trail(f"u{u}", "ABCAB"[: u + 1], start=f"2024-02-29 0{u}:59:58", step=1)
    views = len(rows)
    total = navigation.page_transitions(hits(spark, rows), D).agg(F.sum("pv")).first()[0]
    assert total == views - 6


def test_session_lines_and_capped_time(spark):
    lines = spark.createDataFrame([
        (dt.date(2024, 2, 29), "u1,2024-02-29 10:00:00,2024-02-29 10:01:40,d,n,v"),
        (dt.date(2024, 2, 29), "u1,2024-02-29 11:00:00,2024-02-29 11:59:59,d,n,v"),
        (dt.date(2024, 2, 29), "u1,2024-02-29 12:00:00,2024-02-29 13:00:00,d,n,v"),
        (dt.date(2024, 2, 29), "u1,2024-02-29 14:00:05,2024-02-29 14:00:00,d,n,v"),
        (dt.date(2024, 2, 29), "u2,2024-02-29 14:00:00,2024-02-29 14:00:10,,,,"),
        (dt.date(2024, 2, 29), "u3,2024-02-29 14:00:00,2024-02-29 14:00:10,d,n,v,extra"),
        (dt.date(2024, 2, 29), "x" * 41 + ",2024-02-29 14:00:00,2024-02-29 14:00:10,d,n,v"),
        (dt.date(2024, 2, 29), ""),
        (dt.date(2024, 2, 29), "u4,null,2024-02-29 14:00:10,d,n,v"),
    ], "log_date date, line string")
    assert logs.session_log_ingest(lines).count() == 5
    reasons = sorted(r.reject_reason for r in logs.session_log_rejects(lines).collect())
    assert reasons == ["field_count", "field_count", "field_count", "long_user"]
    got = {r.user_id: (r.session_count, r.seconds) for r in
           time_spent.user_session_time(lines, ts("2024-02-29 00:00:00"), ts("2024-03-01 00:00:00"), 3600).collect()}
    assert got == {"u1": (4, 100 + 3599 + 0 - 5)}


def test_stay_histogram_buckets(spark):
    def line(u, secs):
        return (dt.date(2024, 2, 29), f"{u},2024-02-29 10:00:00,{ts('2024-02-29 10:00:00') + dt.timedelta(seconds=secs)},d,n,v")
    lines = spark.createDataFrame([line("a", -1), line("b", 0), line("c", 3), line("d", 1800)], "log_date date, line string")
    got = {r.bucket_no: (r.lower_seconds, r.upper_seconds, r.user_count)
           for r in time_spent.stay_time_histogram(lines, D, cap=3600).collect()}
    assert got == {1: (0, 3, 1), 2: (3, 10, 1), 8: (1800, None, 1)}


def test_returning_and_lost(spark):
    def login(u, day):
        return (u, ts(f"{day} 12:00:00"), "d", "s", "n", "p", "c", "a", "st", None, None)
    logins = spark.createDataFrame([login("u1", "2024-02-28"), login("u2", "2024-02-10"), login("u3", "2024-02-20"),
                                    login("u3", "2024-02-28"), login("u4", "2024-02-28")], LOGINS)
    members = spark.createDataFrame([(u, "n", 1, "m", "acc", None, ts("2023-01-01 00:00:00"), "P", "C", area)
                                     for u, area in (("u1", "A"), ("u2", "A"), ("u3", "A"), ("u4", ""))], MEMBERS)
    assert [tuple(r) for r in lifecycle.returning_users(logins, members, D).collect()] == [("P", "C", "A", 1)]
    assert [tuple(r) for r in lifecycle.lost_users(logins, members, D).collect()] == [("P", "C", "A", 1)]
    report = lifecycle.lifecycle_report(logins, members, D).collect()
    assert [(r.continuous_count, r.loyal_count, r.returning_count, r.lost_count) for r in report] == [(0, 0, 1, 1)]


def test_module_usage_counts_pages_and_users(spark):
    rows = trail("u", ["P1", "P2", "X"])
    catalog = spark.createDataFrame([("P1", "M"), ("P2", "M")], "page_name string, module_name string")
    got = {r.module_name: (r.user_count, r.use_count, r.distinct_users) for r in usage.module_usage(hits(spark, rows), catalog, D).collect()}
    assert got == {"M": (2, 2, 1), None: (1, 1, 1)}


def test_user_module_daily_pages_and_views(spark):
    rows = trail("u", ["P1", "P1", "P1"])
    catalog = spark.createDataFrame([("P1", "M")], "page_name string, module_name string")
    members = spark.createDataFrame([("u", "n", 1, "m", "acc", None, ts("2023-01-01 00:00:00"), "P", "C", "A")], MEMBERS)
    got = usage.user_module_daily(hits(spark, rows), catalog, members, D).collect()
    assert [(r.pv, r.views, r.seconds) for r in got] == [(1, 3, 15)]


def _feed(spark, values, topic="access"):
    return spark.createDataFrame([(topic, 0, i, ts("2024-02-29 23:00:00"), v) for i, v in enumerate(values)], FEED)


def _access(url, user, item, time="2024-02-29 10:00:00", fields=16):
    parts = ["ip", "-", "-", "GET", url, "HTTP/1.1", time, user] + ["x"] * (fields - 9) + [item]
    return '"' + '","'.join(parts) + '"'


def test_access_routing(spark):
    values = [_access("/v1/getAdv?pos=1", "u1", "7"), _access("/v1/getAd", "u1", "8"),
              _access("/api/v1/getAllOtherAnswerInfo", "u2", "9"), _access("/v1/getAdv", "", "7"),
              _access("/api/v2/topics/my/42", "u3", "x", fields=15), _access("/v1/getAdv", "u4", "abc")]
    got = sorted((r.kind, r.user_id, r.item_id) for r in feed.access_log_events(_feed(spark, values)).collect())
    assert got == [("article", "u1", 7), ("question", "u2", 9), ("topic", "u3", 42)]


def test_login_lines(spark):
    good = "  u1 ,2024-02-29 10:00:00,Android 7.0 2.1.3,1080x1920,wifi,P,City,A,S,120.5,31.25"
    # Made up for the test: a city mangled into two replacement characters and an "e".
    garbled = "u2,2024-02-29 10:00:00,d,s,wifi,P,\ufffd\ufffde,A,S,1,2"
    no_net = "u3,2024-02-29 10:00:00,d,s,,P,City,A,S,1,2"
    short = "u4,2024-02-29 10:00:00,d,s,wifi,P,City,A,S,1"
    messages = _feed(spark, ["\n".join([good, garbled, no_net, short, good])], topic="login")
    doubled = messages.unionByName(messages)  # a redelivered copy of the same record
    got = feed.login_geo_feed(doubled).collect()
    assert [(r.user_id, r.city, r.lng) for r in got] == [("u1", "City", 120.5), ("u1", "City", 120.5)]


def test_interest_state_and_substring_recommendation(spark):
    posts = spark.createDataFrame([
        (1, "article", None, "c", "art;math", None, None, ts("2024-02-20 00:00:00"), None),
        (2, "article", None, "c", "party", None, None, ts("2024-02-20 00:00:00"), None),
        (3, "article", None, "c", "math", None, None, ts("2024-02-20 00:00:00"), None),
        (4, "article", None, "c", "party", None, None, ts("2024-02-29 12:00:00"), None),
    ], POSTS)
    events = spark.createDataFrame([("u", "art", 1, ts("2024-02-29 10:00:00"), 0, 1),
                                    ("u", "art", 1, ts("2024-02-29 13:00:00"), 0, 2)],
                                   "user_id string, tag string, level int, updated_at timestamp_ntz, kafka_partition int, kafka_offset bigint")
    empty_log = spark.createDataFrame([], "kind string, user_id string, tag string, level int, updated_at timestamp_ntz")
    state = recommend.interest_state(events, empty_log, "article")
    got = sorted((r.state, r.prev_ts) for r in state.collect())
    assert got == [("cold", None), ("warm", ts("2024-02-29 10:00:00"))]
    reads = spark.createDataFrame([("article", "u", 1, ts("2024-02-25 00:00:00"))], "kind string, user_id string, item_id long, read_at timestamp_ntz")
    cold = [r.article_id for r in recommend.recommend_articles_cold(state, posts, reads, D).collect()]
    assert cold == [2]
    warm = [r.article_id for r in recommend.recommend_articles_warm(state, posts, reads, D).collect()]
    assert warm == [4]


def test_publish_skips_items_published_since_yesterday(spark):
    candidates = spark.createDataFrame([("new_user", 10, ts("2024-02-01 00:00:00")), ("u2", 11, ts("2024-02-02 00:00:00"))],
                                       "user_id string, item_id long, item_time timestamp_ntz")
    published = spark.createDataFrame([("article", 10, "10", 1, 0, ts("2024-02-01 00:00:00"), ts("2024-02-29 12:00:00"))],
                                      "kind string, item_id long, audience_id string, recommend_type int, opt_type int, item_time timestamp_ntz, created_at timestamp_ntz")
    got = sorted((r.item_id, r.audience_id, r.opt_type) for r in recommend.publish_recommendations(candidates, published, D, "article").collect())
    assert got == [(10, "new_user", 1), (11, "11", 0), (11, "u2", 1)]


def test_hot_questions_need_pictures_and_answers(spark):
    def q(pid, picture):
        return (pid, "question", None, "c", None, "q", picture, ts("2024-01-01 00:00:00"), ts("2024-02-01 00:00:00"))

    def a(pid, parent):
        return (pid, "answer", parent, "c", None, "a", None, ts("2024-02-10 00:00:00"), ts("2024-02-10 00:00:00"))
    rows = [q(1, "p.png"), q(2, "p.png"), q(3, "")]
    rows += [a(100 + i, 1) for i in range(4)] + [a(200 + i, 2) for i in range(5)] + [a(300 + i, 3) for i in range(9)]
    posts = spark.createDataFrame(rows, POSTS)
    visits = spark.createDataFrame([("u", "qa", ts("2024-02-29 10:00:00"), 0, 1, "cold", None)],
                                   "user_id string, tag string, view_ts timestamp_ntz, kafka_partition int, kafka_offset long, state string, prev_ts timestamp_ntz")
    assert [r.question_id for r in recommend.recommend_questions_cold(visits, posts, D).collect()] == [2]


def test_slope_one_deviations_and_weighted_prediction(spark):
    # Item 20 is rated above item 10 by 2 and by 4 (mean 3, two readers); item 20 above item 30 by 1 (one reader).
    ratings = [("ann", 10, 1.0), ("ann", 20, 3.0), ("ben", 10, 2.0), ("ben", 20, 6.0), ("ben", 30, 5.0)]
    schema = "user_id string, item_id long, rating double"
    deviations = slope_one.slope_one_deviations(spark.createDataFrame(ratings, schema), block=2)
    dev = {(r.item_i, r.item_j): r.dev for r in deviations.collect() if r.item_i != r.item_j}
    assert dev == {(20, 10): 3.0, (10, 20): -3.0, (20, 30): 1.0, (30, 20): -1.0, (30, 10): 3.0, (10, 30): -3.0}
    me = spark.createDataFrame([("new", 10, 4.0), ("new", 30, 2.0)], schema)
    known = slope_one.slope_one_weighted(me, deviations).filter(~F.col("known")).collect()
    # From item 10: 4 + 3 with weight 2; from item 30: 2 + 1 with weight 1.
    assert {r.item_id: round(r.prediction, 6) for r in known} == {20: round((2 * 7 + 1 * 3) / 3, 6)}


def test_lifetime_counter_merge(spark):
    schema = "user_id string, member_code string, account string, login_count long, use_time long, registered_at timestamp_ntz, report_date date"
    history = spark.createDataFrame([("kim", None, "k", 7, 300, None, dt.date(2024, 1, 8)), ("lou", None, "l", 4, 50, None, dt.date(2024, 1, 9))], schema)
    counts = spark.createDataFrame([("kim", None, "k", None, 3, 40), ("mia", None, "m", None, 2, 15)],
                                   "user_id string, member_code string, account string, registered_at timestamp_ntz, session_count long, seconds long")
    once = time_spent.lifetime_merge_counts(history, counts, dt.date(2024, 1, 10)).drop("changed")
    assert {r.user_id: (r.login_count, r.use_time) for r in once.collect()} == {"kim": (10, 340), "lou": (4, 50), "mia": (2, 15)}
    twice = time_spent.lifetime_merge_counts(once, counts, dt.date(2024, 1, 10)).drop("changed")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_user_base_tags(spark):
    members = spark.createDataFrame([
        ("v", "n", 0, None, "acc", None, None, "P", "C", "A"), ("p", "n", 1, None, "acc", None, None, "P", "C", "A"),
        ("t", "n", 2, None, "acc", None, None, "P", "C", "A"), ("b", "n", 3, None, "acc", None, None, "P", "C", "A"),
        ("x", "n", 2, None, "acc", None, None, "P", "C", "A"), ("y", "n", 1, None, "acc", None, None, "P", "C", ""),
    ], MEMBERS)
    links = spark.createDataFrame([
        ("parent_student", "p", "s1"), ("student_school", "s1", "S1"), ("student_school", "s1", "S2"),
        ("teacher_school", "t", "S2"), ("teacher_school", "t", "S2"), ("parent_student", "b", "s1"),
        ("teacher_school", "b", "S3"), ("school_type", "S1", "4"), ("school_type", "S2", "2"), ("school_type", "S3", "6"),
        ("parent_student", "y", "s1"),
    ], "link_kind string, from_id string, to_id string")
    got = {r.user_id: (r.school_type, r.school_types) for r in tags.user_base_tags(members, links).collect()}
    assert got == {"v": ("0", ["0"]), "p": ("2", ["2", "4"]), "t": ("2", ["2"]), "b": ("2", ["2", "4", "6"])}


def test_all_pairs_gives_each_pair_once(spark):
    from apptrail.functions.matching import all_pairs

    left = spark.createDataFrame([(f"u{i}",) for i in range(23)] + [(None,)], "user_id string")
    right = spark.createDataFrame([(i, i * 10) for i in range(7)], "item_id long, w long")
    got = sorted(map(tuple, all_pairs(left, right, "user_id", "item_id", 4, 3).collect()),
                 key=lambda r: (str(r[0]), r[1]))
    want = sorted(((u, i, i * 10) for u in [f"u{i}" for i in range(23)] + [None] for i in range(7)),
                  key=lambda r: (str(r[0]), r[1]))
    assert got == want
    plan = all_pairs(left, right, "user_id", "item_id")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_chained_exits_cross_user_boundaries(spark):
    def view(user, enter, exit_):
        return (user, "P" + user[-1], "f", enter, exit_, "android", dt.date(2024, 2, 29))
    rows = [view("a", "2024-02-29 10:00:00", "2024-02-29 10:00:10"), view("a", "2024-02-29 10:00:20", "2024-02-29 10:00:30"),
            view("b", "2024-02-29 09:00:00", "2024-02-29 10:00:50"), view("b", "2024-02-29 11:00:00", "2024-02-29 11:00:10"),
            view("c", "2024-02-29 08:00:00", "2024-02-29 12:00:00")]
    user = {r.page_name: (r.views, r.exits) for r in navigation.page_exit_rate(hits(spark, rows), D, 60).collect()}
    assert user == {"Pa": (2, 1), "Pb": (2, 2), "Pc": (1, 1)}
    # Chained: a's last view (exit 10:00:30) meets b's first (exit 10:00:50, 20 s later: no exit);
    # b's last (11:00:10) meets c's first (12:00:00: exit); c's view is the very last: never an exit.
    chained = {r.page_name: (r.views, r.exits) for r in navigation.page_exit_rate(hits(spark, rows), D, 60, "chained").collect()}
    assert chained == {"Pb": (2, 2)}
    weighted = {(r.from_page, r.to_page): r.pv for r in
                navigation.page_transitions(hits(spark, trail("u", "AAB")), D, pv_weight=2).collect()}
    assert weighted == {("A", "A"): 2, ("A", "B"): 2}


def test_funnel_without_a_first_step(spark):
    rows = trail("u1", "BC") + trail("u2", "A")
    got = [(r.step_no, r.step_count, r.rate) for r in navigation.page_funnel(hits(spark, rows), D, steps=["A", "B", "C"]).collect()]
    assert got == [(2, 1, None)]


def test_home_exit_rate_without_home_views(spark):
    got = navigation.home_exit_rate(hits(spark, trail("u", "AB")), D).collect()
    assert [(r.home_views, r.home_exits, r.all_rate, r.android_rate, r.ios_rate) for r in got] == [(0, 0, None, None, None)]
    mixed = trail("u", ["MainActivity", "X"]) + trail("v", ["HomeViewController"], start="2024-02-29 12:00:00")
    got = navigation.home_exit_rate(hits(spark, mixed), D).first()
    assert (got.home_views, got.home_exits, got.android_rate, got.ios_rate, got.all_rate) == (2, 1, 0.0, 1.0, 0.5)


def test_sequences_ignore_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = ["2024-03-10 01:59:00", "2024-03-10 02:30:00", "2024-03-10 03:10:00"]
        df = spark.createDataFrame([("u", t, i) for i, t in enumerate(texts)], "k string, s string, v int")
        df = df.withColumn("t", parse_ts("s"))
        got = with_neighbour(df, ["k"], [F.col("t")], wall_clock_hour("t"), ["v"], "next")
        assert sorted((r.v, r.next_v) for r in got.collect()) == [(0, 1), (1, 2), (2, None)]
        assert [str(r.t) for r in df.orderBy("v").collect()] == texts
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_an_article_read_by_everybody_is_joined_by_many_tasks(spark):
    ratings = spark.createDataFrame(
        [(f"user {u}", item, float(1 + u % 5)) for u in range(900) for item in {0, 1 + u % 300}], "user_id string, item_id bigint, rating double")
    model = slope_one.slope_one_deviations(ratings).cache()
    keep = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        for k, v in zip(keep, ("false", "-1")):
            spark.conf.set(k, v)
        left, right = ratings.select("user_id", F.col("item_id").alias("item_j")), model.select("item_j", "item_i")
        tasks = lambda df: [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
        plain, split = tasks(left.join(right, "item_j")), tasks(split_join(left, right, "item_j", "user_id", 20))
        assert sum(plain) == sum(split) and max(plain) > 0.9 * sum(plain) and max(split) < 0.4 * sum(split)
        assert rows(slope_one._candidates(ratings, model, 20)) == rows(slope_one._candidates(ratings, model))
    finally:
        for k, v in keep.items():
            spark.conf.set(k, v)


def test_later_join_pairs_every_later_day_once_from_few_copies(spark):
    rng = random.Random(4)
    day = lambda n: dt.date(1969, 12, 20) + dt.timedelta(days=n)
    left = [(f"u{i}", day(rng.randrange(400))) for i in range(60)] + [("none", None)]
    right = [(i, day(rng.randrange(-5, 395))) for i in range(80)] + [(99, None)]
    users, items = spark.createDataFrame(left, "user_id string, since date"), spark.createDataFrame(right, "item bigint, day date")
    want = sorted((u, i) for u, since in left for i, d in right if since and d and d >= since)
    assert sorted(tuple(r) for r in later_join(users, items, "since", "day", "user_id").select("user_id", "item").collect()) == want
    copies = until_ranges(spark.range(1001), F.col("id").cast("int"), F.lit(1000)).groupBy("id").count()
    assert copies.count() == 1001 and copies.agg(F.max("count")).first()[0] <= 11
    for part in (users.limit(0), users.filter("user_id = 'none'")):
        assert later_join(part, items, "since", "day", "user_id").collect() == []


def test_warm_topics_and_questions_by_hand(spark):
    """Made up for the test: a reader who was here on the 10th and returns on the 20th gets what is new since then."""
    post = lambda i, kind, made, changed, parent=None, picture=None: (i, kind, parent, "w", None, "t", picture, ts(f"2024-02-{made} 08:00:00"), ts(f"2024-02-{changed} 08:00:00"))
    posts = spark.createDataFrame([
        post(1, "topic", "09", "09", 7), post(2, "topic", "11", "11", 7), post(3, "topic", "21", "21", 7), post(4, "topic", "12", "12", 8), post(5, "topic", "13", "13", 7),
        post(6, "question", "01", "10", picture="p"), post(7, "question", "01", "11", picture="p"), post(8, "question", "01", "25", picture=""), post(9, "question", "01", "28", picture="p")], POSTS)
    groups = spark.createDataFrame([(7, "g", "chessboard maths"), (8, "h", "Chess")], "group_id bigint, group_name string, keywords string")
    reads = spark.createDataFrame([("topic", "u", 5, ts("2024-02-14 08:00:00"))], "kind string, user_id string, item_id bigint, read_at timestamp_ntz")
    state = spark.createDataFrame([("u", "chess", ts("2024-02-20 08:00:00"), 0, 0, "warm", ts("2024-02-10 09:00:00"))],
                                  "user_id string, tag string, updated_at timestamp_ntz, kafka_partition int, kafka_offset bigint, state string, prev_ts timestamp_ntz")
    assert [r.topic_id for r in recommend.recommend_topics_warm(state, posts, groups, reads, D).collect()] == [2]
    assert sorted(r.question_id for r in recommend.recommend_questions_warm(state, posts).collect()) == [7, 9]
