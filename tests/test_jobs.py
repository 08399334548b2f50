"""Stores, reruns and streams: what is written, and that repeating a run changes nothing."""

import datetime as dt

from pyspark.sql import functions as F

from apptrail.operators import lifecycle, login_bits, navigation, retention
from apptrail.plans import jobs, reports
from apptrail.plans.store import read_live, write_run
from apptrail.sources import feed
from apptrail.sources.tables import read_table

from conftest import data_dir
from helpers import FEED, MEMBERS, PAGE_HITS, rows, ts


def test_runs_replace_only_their_partitions(spark, store):
    path = f"{store}/t"
    day1, day2 = dt.date(2024, 2, 28), dt.date(2024, 2, 29)
    schema = "k string, report_date date"
    write_run(spark.createDataFrame([("a", day1), ("b", day2)], schema), path, ["report_date"])
    write_run(spark.createDataFrame([("c", day2)], schema), path, ["report_date"])
    live = read_live(spark, path, spark.createDataFrame([], schema).schema, ["report_date"])
    assert sorted(r.k for r in live.collect()) == ["a", "c"]
    write_run(spark.createDataFrame([], schema), path, ["report_date"], [{"report_date": day1}])
    live = read_live(spark, path, spark.createDataFrame([], schema).schema, ["report_date"])
    assert sorted(r.k for r in live.collect()) == ["c"]


def test_a_snapshot_is_read_from_its_last_run_alone(spark, store):
    runs = [write_run(spark.range(n).coalesce(1), f"{store}/t") for n in (1, 2, 3)]
    live = read_live(spark, f"{store}/t", spark.range(1).schema)
    assert live.count() == 3 and all(runs[-1] in f for f in live.inputFiles())


def test_daily_jobs_rerun_without_duplicates(spark, store):
    root = data_dir("sf0.001")
    first = rows(jobs.daily_usage_job(spark, root, store))
    again = rows(jobs.daily_usage_job(spark, root, store))
    assert first == again and len(first) == 4
    counts = {r.report: r.row_count for r in jobs.daily_usage_job(spark, root, store).collect()}
    assert counts["network_type_usage"] == reports.network_type_usage(spark, root).count()


def test_lifetime_merge_is_idempotent_and_keeps_unmatched(spark, store):
    root = data_dir("sf0.001")
    history = jobs.lifetime_bootstrap_job(spark, root, store, "2023-12-01", "2024-02-29")
    merged = jobs.lifetime_merge_job(spark, root, store)
    assert rows(jobs.lifetime_merge_job(spark, root, store)) == rows(merged)
    assert merged.count() >= history.count()
    kept = history.join(merged, "user_id").filter(history.report_date != merged.report_date)
    assert kept.filter(merged.report_date != F.lit(dt.date(2024, 2, 29))).count() == 0


def test_replay_equals_bootstrap(spark, store):
    root = data_dir("sf0.001")
    totals = lambda rows: {r.user_id: (r.login_count, r.use_time) for r in rows.collect()}
    replay = totals(jobs.lifetime_daily_replay(spark, root, store, "2024-02-24", "2024-03-01"))
    assert replay == totals(jobs.lifetime_bootstrap_job(spark, root, f"{store}/b", "2024-02-24", "2024-03-01"))


def test_merge_after_missed_days_equals_a_fresh_store(spark, store):
    root = data_dir("sf0.001")
    totals = lambda rows: {r.user_id: (r.login_count, r.use_time) for r in rows.collect()}
    jobs.lifetime_merge_job(spark, root, f"{store}/old", "2024-02-10")
    assert totals(jobs.lifetime_merge_job(spark, root, f"{store}/old")) == totals(jobs.lifetime_merge_job(spark, root, f"{store}/new"))


def test_retention_after_missed_days_equals_a_fresh_store(spark, store):
    root = data_dir("sf0.01")
    jobs.module_retention_job(spark, root, f"{store}/old", "2024-02-10")
    late = jobs.module_retention_job(spark, root, f"{store}/old")
    assert sorted(map(tuple, late.collect())) == sorted(map(tuple, jobs.module_retention_job(spark, root, f"{store}/new").collect()))


def test_ingest_rerun_drops_a_platform_that_is_gone(spark, store):
    root, part = data_dir("sf0.001"), f"{store}/android"
    hits = read_table(spark, root, "page_hits")
    hits.filter("platform = 'android'").write.parquet(f"{part}/page_hits.parquet")
    jobs.page_log_ingest_job(spark, root, f"{store}/s")
    rerun = jobs.page_log_ingest_job(spark, part, f"{store}/s")
    assert rerun.count() == jobs.page_log_ingest_job(spark, part, f"{store}/fresh").count()


def test_view_log_of_a_replay_has_every_view_once(spark, store):
    from apptrail.plans import runs

    # Made up for the test: the same feed twice over, as if all of it had been delivered again.
    table = read_table(spark, data_dir("sf0.001"), "message_feed")
    table.unionAll(table).write.parquet(f"{store}/message_feed.parquet")
    for _ in range(2):
        got = runs.view_log_stream(spark, store)
        assert rows(got) == rows(feed.topic_view_log(table).withColumnRenamed("topic_id", "item_id").select(F.lit("topic").alias("kind"), "*").unionByName(
            feed.question_view_log(table).withColumnRenamed("question_id", "item_id").select(F.lit("question").alias("kind"), "*")))


def _click(offset, user, item, time):
    parts = ["ip", "-", "-", "GET", "/v1/getAdv?pos=1", "HTTP/1.1", time, user] + ["x"] * 7 + [f"{item}\""]
    return ("access", 0, offset, dt.datetime.fromisoformat(time), '"' + '","'.join(parts))


def test_lifetime_merge_keeps_creation_time_and_stamps_changes(spark, store):
    root = data_dir("sf0.001")
    jobs.lifetime_bootstrap_job(spark, root, store, "2023-12-01", "2024-02-29")
    before = {r.user_id: r for r in jobs.lifetime_table(spark, store).collect()}
    jobs.lifetime_merge_job(spark, root, store)
    after = {r.user_id: r for r in jobs.lifetime_table(spark, store).collect()}
    assert set(before) <= set(after)
    for user, row in after.items():
        old = before.get(user)
        if old is None:
            assert row.created_at is not None and row.report_date == dt.date(2024, 2, 29)
            continue
        assert row.created_at == old.created_at
        if (row.login_count, row.use_time) == (old.login_count, old.use_time):
            assert row.updated_at == old.updated_at
        else:
            assert row.updated_at >= old.updated_at and row.report_date == dt.date(2024, 2, 29)


SESSIONS = "log_date date, line string"


def _lifetime_input(spark, folder, sessions):
    """Three members and their sessions, made up for the test."""
    ids = {u: f"{u}" * 36 for u in "abc"}
    lines = [(dt.date.fromisoformat(enter[:10]), f"{ids[u]},{enter},{leave},phone,wifi,1.0") for u, enter, leave in sessions]
    spark.createDataFrame(lines, SESSIONS).write.parquet(f"{folder}/session_lines.parquet")
    spark.createDataFrame([(i, "n", 1, f"code {u}", u, None, ts("2023-12-01 00:00:00"), "p", "c", "a") for u, i in ids.items()], MEMBERS).write.parquet(
        f"{folder}/members.parquet")
    return folder


def _counters(rows):
    return {r.user_id[0]: (r.login_count, r.use_time, str(r.report_date)) for r in rows.collect()}


MINUTES = [("a", f"2024-01-0{d} 10:00:00", f"2024-01-0{d} 10:0{d}:00") for d in range(1, 8)] + [("b", "2024-01-02 09:00:00", "2024-01-02 09:10:00")]


def test_a_day_writes_only_the_members_it_changes(spark, store):
    root, log = _lifetime_input(spark, f"{store}/in", MINUTES), jobs._lifetime_log(spark, store)
    jobs.lifetime_bootstrap_job(spark, root, store, "2024-01-01", "2024-01-03")
    merge = lambda as_of, where=root: _counters(jobs.lifetime_merge_job(spark, where, store, as_of, history_start="2024-01-01"))
    created = {r.user_id: r.created_at for r in jobs.lifetime_table(spark, store).collect()}
    assert merge("2024-01-04") == {"a": (3, 360, "2024-01-03"), "b": (1, 600, "2024-01-02")}
    assert merge("2024-01-04") == {"a": (3, 360, "2024-01-03"), "b": (1, 600, "2024-01-02")}
    assert [r.user_id[0] for r in log.day_rows(log.head(), dt.date(2024, 1, 3)).collect()] == ["a"]
    # Late sessions of the same day: the rerun replaces the day.
    late = _lifetime_input(spark, f"{store}/late", [*MINUTES, ("a", "2024-01-03 12:00:00", "2024-01-03 12:00:30"), ("c", "2024-01-03 12:00:00", "2024-01-03 12:01:00")])
    assert merge("2024-01-04", late) == {"a": (4, 390, "2024-01-03"), "b": (1, 600, "2024-01-02"), "c": (1, 60, "2024-01-03")}
    assert created.items() <= {r.user_id: r.created_at for r in jobs.lifetime_table(spark, store).collect()}.items()


def test_compaction_changes_nothing(spark, store, monkeypatch):
    root = _lifetime_input(spark, f"{store}/in", MINUTES)
    results = []
    for name, after in (("often", 2), ("never", 30)):
        monkeypatch.setattr(jobs.ChangeLog.__init__, "__defaults__", (after,))
        days = [_counters(jobs.lifetime_merge_job(spark, root, f"{store}/{name}", f"2024-01-0{d}", history_start="2024-01-01")) for d in (3, 4, 5, 5, 6, 7, 8)]
        log = jobs._lifetime_log(spark, f"{store}/{name}")
        results.append((days, len(log.head()["changes"])))
    assert results[0][0] == results[1][0] and results[0][0][-1]["a"] == (7, 60 * 28, "2024-01-07")
    assert [n for _, n in results] == [2, 6]


def test_rebuilt_history_keeps_creation_times_and_its_parameters(spark, store):
    root = _lifetime_input(spark, f"{store}/in", MINUTES)
    # Another start: that shorter history is not taken for the whole one.
    jobs.lifetime_bootstrap_job(spark, root, store, "2024-01-03", "2024-01-04")
    first = {r.user_id: r.created_at for r in jobs.lifetime_table(spark, store).collect()}
    assert _counters(jobs.lifetime_merge_job(spark, root, store, "2024-01-05", history_start="2024-01-01"))["a"] == (4, 600, "2024-01-04")
    # Days without a run: the history is rebuilt.
    assert _counters(jobs.lifetime_merge_job(spark, root, store, "2024-01-08", history_start="2024-01-01"))["a"] == (7, 60 * 28, "2024-01-07")
    assert first.items() <= {r.user_id: r.created_at for r in jobs.lifetime_table(spark, store).collect()}.items()


def test_a_session_that_ends_before_it_begins_belongs_to_the_later_day(spark, store):
    root = _lifetime_input(spark, f"{store}/in", [("a", "2024-01-02 00:01:00", "2024-01-01 23:59:00"), ("b", "2024-01-01 23:59:00", "2024-01-02 00:01:00")])
    replay = _counters(jobs.lifetime_daily_replay(spark, root, store, "2024-01-01", "2024-01-04"))
    assert replay == {"a": (1, -120, "2024-01-02"), "b": (1, 120, "2024-01-02")}


def test_ingest_reruns_replace_their_dates(spark, store):
    root = data_dir("sf0.001")
    first = jobs.page_log_ingest_job(spark, root, store).count()
    assert jobs.page_log_ingest_job(spark, root, store).count() == first
    sessions = jobs.session_log_ingest_job(spark, root, store).count()
    assert jobs.session_log_ingest_job(spark, root, store).count() == sessions


def _posts(spark, rows):
    from helpers import POSTS
    return spark.createDataFrame([(i, kind, parent, "w", tags, "text", "p.png", ts(made), ts(changed)) for i, kind, parent, tags, made, changed in rows], POSTS)


def _batch_tables(spark, posts):
    """Catalogue tables made up for the test, with no history."""
    empty = {"interest_log": "kind string, user_id string, tag string, level int, updated_at timestamp_ntz",
             "item_reads": "kind string, user_id string, item_id bigint, read_at timestamp_ntz",
             "published_log": "kind string, item_id bigint, audience_id string, recommend_type int, opt_type int, item_time timestamp_ntz, created_at timestamp_ntz"}
    groups = spark.createDataFrame([(7, "g", "chess maths")], "group_id bigint, group_name string, keywords string")
    return lambda name: posts[-1] if name == "posts" else groups if name == "talk_groups" else spark.createDataFrame([], empty[name])


CLICKS = "kind string, user_id string, item_id bigint, click_ts timestamp_ntz, kafka_partition int, kafka_offset bigint"


def test_replayed_days_build_on_each_other(spark, store):
    made = "2024-02-20 08:00:00"
    tables = _batch_tables(spark, [_posts(spark, [(1, "article", None, "chess", made, made), (2, "article", None, "chess", "2024-02-28 09:00:00", made)])])
    clicks = [_click(0, "u", 1, "2024-02-27 10:00:00"), _click(1, "v", 1, "2024-02-28 08:00:00"), _click(2, "u", 2, "2024-02-28 12:00:00")]
    tables_of = {"message_feed": spark.createDataFrame(clicks, FEED), "published_log": spark.createDataFrame(
        [("article", 1, "x", 1, 1, ts(made), ts("2024-02-28 09:00:00"))],  # from after the first day: left out
        tables("published_log").schema)}
    for name in ("message_feed", "posts", "item_reads", "interest_log", "published_log"):
        (tables_of[name] if name in tables_of else tables(name)).write.parquet(f"{store}/in/{name}.parquet")
    replay = lambda: sorted((str(r.run_date), r.item_id, r.audience_id, r.opt_type) for r in jobs.article_recommend_replay(
        spark, f"{store}/in", f"{store}/s", "2024-02-27", "2024-02-28").collect())
    # On the second day article 1 gets no item row again, and the first reader only what is new since their last click.
    want = [("2024-02-28", 1, "1", 0), ("2024-02-28", 1, "u", 1), ("2024-02-29", 1, "v", 1), ("2024-02-29", 2, "2", 0), ("2024-02-29", 2, "u", 1)]
    assert replay() == want and replay() == want


def test_conversion_rates_from_day_summaries_equal_one_pass(spark, store):
    """The second day's run adds its own day to the stored ones; its result equals a pass over the whole log."""
    root, columns = data_dir("sf0.001"), ["platform", "horizon_days", "from_page", "to_page", "pv", "start_rate", "last_rate", "report_date"]
    hits = read_table(spark, root, "page_hits")
    for as_of in ("2024-02-29", "2024-03-01"):
        stored = jobs.page_conversion_job(spark, root, store, as_of)
        assert rows(stored.select(*columns)) == rows(navigation.page_conversion_report(hits, as_of)) and stored.count() > 0
    days = lambda run: {f.split("day=")[1][:10] for f in spark.read.parquet(f"{store}/trail_ends/run={run}").inputFiles()}
    first, second = sorted(r.run for r in spark.read.parquet(f"{store}/trail_ends/_runs").select("run").distinct().collect())
    assert len(days(first)) == 30 and days(second) == {"2024-02-28", "2024-02-29"}


def test_retention_from_stored_days_reads_no_old_pages(spark, store):
    root = data_dir("sf0.01")
    want = rows(reports.retention_matrix(spark, root))
    assert rows(jobs.retention_matrix_job(spark, root, store)) == want and sum(want.values()) > 0
    # A folder whose page log has only the last two days left gives the same table.
    for name in ("members", "page_catalog"):
        read_table(spark, root, name).write.parquet(f"{store}/in/{name}.parquet")
    read_table(spark, root, "page_hits").filter("enter_time >= '2024-02-28'").write.parquet(f"{store}/in/page_hits.parquet")
    assert rows(jobs.retention_matrix_job(spark, f"{store}/in", store)) == want


def test_retention_counts_by_hand(spark):
    """Made up for the test: two members register on the 1st, one on the 2nd; pages A and B belong to module m."""
    day = lambda n: f"2024-01-0{n} 10:00:00"
    member = lambda user, n: (user, "n", 1, None, user, None, ts(day(n)), "p", "c", "a")
    members = spark.createDataFrame([member("u", 1), member("v", 1), member("w", 2)], MEMBERS)
    view = lambda user, page, n: (user, page, "f", day(n), day(n), "android", dt.date(2024, 1, n))
    hits = spark.createDataFrame([view("u", "A", 1), view("u", "B", 1), view("v", "A", 2), view("u", "A", 2), view("u", "A", 4), view("w", "B", 3), view("x", "A", 1)], PAGE_HITS)
    catalog = spark.createDataFrame([("A", "m"), ("B", "m")], "page_name string, module_name string")
    matrix = retention.retention_matrix(hits, members, catalog, "2024-01-01", "2024-01-08")
    # The cohort of the 2nd did not use the module on its own day, so it has no row.
    assert list(map(tuple, matrix.collect())) == [(dt.date(2024, 1, 1), "m", 1, 2, 1, None, None, None)]


def test_segments_from_stored_login_bits_equal_the_whole_log(spark, store):
    """Run dates one week, one day and seven weeks apart; the last runs see a log that holds only the newest logins."""
    root = data_dir("sf0.01")
    logins = read_table(spark, root, "login_events")
    segments = lambda df: rows(df.select("user_id", *lifecycle.SEGMENTS).filter("continuous or loyal or returning or lost"))
    previous = None
    for as_of in ("2024-01-04", "2024-02-22", "2024-02-29", "2024-03-01"):
        folder = f"{store}/{as_of}"
        (logins.filter(F.col("login_time") >= F.lit(previous)) if previous else logins).write.parquet(f"{folder}/login_events.parquet")
        bits = jobs.stored_login_bits(spark, folder, store, as_of, late_days=0)
        want = segments(lifecycle.user_segments(logins, as_of))
        assert segments(login_bits.segments(bits)) == want and sum(want.values()) > 0
        previous = ts(f"{as_of} 00:00:00")


def test_segments_by_hand(spark):
    """Made up for the test: members with logins on the given numbers of days before the run date."""
    d, days = dt.date(2024, 3, 1), {"daily": range(1, 15), "gap": [*range(1, 14), 15], "weekly": range(3, 84, 7), "back": [5, 20], "gone": [16], "old": [85]}
    logins = spark.createDataFrame([(user, dt.datetime.combine(d - dt.timedelta(days=n), dt.time(8))) for user, ago in days.items() for n in ago],
                                   "user_id string, login_time timestamp_ntz")
    want = {"daily": ["continuous"], "gap": [], "weekly": ["loyal"], "back": ["returning"], "gone": ["lost"]}
    for found in (lifecycle.user_segments(logins, d), login_bits.segments(login_bits.login_bits(logins, d))):
        assert {r.user_id: [s for s in lifecycle.SEGMENTS if r[s]] for r in found.collect()} == want


def test_published_rows_are_found_once(spark, store):
    from apptrail.plans import jobs

    made = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    when = dt.datetime(2024, 2, 28, 8)
    found = spark.createDataFrame([("a", 1, when), ("b", 1, when), ("b", 2, when)], "user_id string, item_id bigint, item_time timestamp_ntz")
    log = spark.createDataFrame([("article", 2, 0, when)], "kind string, item_id bigint, opt_type int, created_at timestamp_ntz")
    events = spark.createDataFrame([("a", "art", 1, when)], "user_id string, tag string, level int, updated_at timestamp_ntz")
    got = jobs._recommend_batch(spark, store, "article", events, found.mapInArrow(counted, found.schema), log, "2024-02-29")
    assert sorted((r.item_id, r.audience_id, r.opt_type) for r in got.collect()) == [(1, "1", 0), (1, "a", 1), (1, "b", 1), (2, "b", 1)]
    assert made.value == 3
