"""Scheduled jobs: run operators for a date and store their results as runs (see ``store``).

Each job takes the Spark session, the folder of input tables and the store folder, writes its
tables and returns a small DataFrame describing what the store now holds for the run's date.
Writing is the only eager step; the returned DataFrames read the store back, so they show what was
committed, not what was meant to be.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apptrail import DEFAULT_AS_OF
from apptrail.functions.lineage import cached, cut_lineage
from apptrail.functions.timecols import as_date, ntz
from apptrail.operators import lifecycle, log_quality, login_bits, member_areas, navigation, recommend, retention, tags, time_spent, usage
from apptrail.plans.change_log import ChangeLog
from apptrail.plans.store import add_to_run, commit_run, covered_values, dataset_exists, has_table, new_run_id, read_live, write_run
from apptrail.sources import logs
from apptrail.sources.tables import read_table

COUNT_SCHEMA = "report string, report_date date, row_count bigint"


def _t(spark, root, name):
    return read_table(spark, root, name)


def _yesterday(as_of) -> dt.date:
    return as_date(as_of) - dt.timedelta(days=1)


def _store_day(df: DataFrame, store: str, table: str, day: dt.date, column: str = "report_date") -> DataFrame:
    """Write one day's rows of a daily report and return that day's live rows."""
    dated = df.withColumn(column, F.lit(day)) if column not in df.columns else df
    path = f"{store}/{table}"
    write_run(dated, path, [column], [{column: day}])
    live = read_live(df.sparkSession, path, dated.schema, [column]).filter(F.col(column) == F.lit(day))
    return live.select(*dated.columns)


def _counts(spark: SparkSession, day: dt.date, tables: dict[str, DataFrame], date_name: str = "report_date") -> DataFrame:
    rows = [(name, day, df.count()) for name, df in tables.items()]
    return spark.createDataFrame(rows, COUNT_SCHEMA.replace("report_date", date_name))


def daily_usage_job(spark, root, store, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Network, app-version, OS-version and module usage for ``D-1``, one report table each."""
    day = _yesterday(as_of)
    logins, hits, catalog = _t(spark, root, "login_events"), _t(spark, root, "page_hits"), _t(spark, root, "page_catalog")
    reports = {
        "network_type_usage": usage.network_type_usage(logins, as_of),
        "app_version_usage": usage.app_version_usage(logins, as_of),
        "os_version_usage": usage.os_version_usage(logins, as_of),
        "module_usage": usage.module_usage(hits, catalog, as_of),
    }
    return _counts(spark, day, {k: _store_day(v, store, k, day) for k, v in reports.items()})


LIFETIME_AUDIT = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("member_code", T.StringType()),
    T.StructField("account", T.StringType()), T.StructField("login_count", T.LongType()),
    T.StructField("use_time", T.LongType()), T.StructField("registered_at", T.TimestampNTZType()),
    T.StructField("report_date", T.DateType()), T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])


def _now() -> F.Column:
    return F.localtimestamp().cast("timestamp_ntz")


def _lifetime_log(spark, store) -> ChangeLog:
    return ChangeLog(spark, f"{store}/lifetime_log", LIFETIME_AUDIT, "user_id")


def lifetime_table(spark, store) -> DataFrame | None:
    log = _lifetime_log(spark, store)
    head = log.head()
    return log.rows(head) if head else None


def _stamp(rows: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Give rows their audit times. Members already stored keep their creation time, and rows that say the same as
    the ``stored`` one keep their update time too."""
    if stored is None:
        return rows.withColumns({"created_at": _now(), "updated_at": _now()})
    old = stored.select("user_id", "created_at", "updated_at", F.struct(*time_spent.LIFETIME_COLUMNS).alias("_old"))
    same = F.col("_old").eqNullSafe(F.struct(*time_spent.LIFETIME_COLUMNS))
    return rows.join(old, "user_id", "left").select(
        *time_spent.LIFETIME_COLUMNS, F.coalesce("created_at", _now()).alias("created_at"),
        F.when(same, F.col("updated_at")).otherwise(_now()).alias("updated_at"))


def lifetime_bootstrap_job(spark, root, store, start="2023-12-01", end="2024-02-29", cap=1800, id_len=36) -> DataFrame:
    """First load of the lifetime counters, replacing the stored table once complete. Members that it already held
    keep their creation time."""
    rows = time_spent.lifetime_bootstrap(_t(spark, root, "session_lines"), _t(spark, root, "members"), start, end, cap, id_len)
    parameters = {"start": str(as_date(start)), "cap": str(cap), "id_len": str(id_len)}
    _lifetime_log(spark, store).replace(_stamp(rows, lifetime_table(spark, store)), as_date(end), parameters)
    return lifetime_table(spark, store).select(*time_spent.LIFETIME_COLUMNS)


def lifetime_merge_job(spark, root, store, as_of=DEFAULT_AS_OF, cap=3600, id_len=36, history_start="2023-12-01", history_cap=1800) -> DataFrame:
    """Merge ``D-1``'s sessions into the stored lifetime table, writing only the members that have any.

    A rerun for the latest day replaces what that day changed, so it adds nothing twice and takes in late sessions. If the stored table
    began with other parameters, or does not end where ``D-1`` begins because days were missed, the history is first
    rebuilt over ``[history_start, D-1)``.
    """
    day, log = _yesterday(as_of), _lifetime_log(spark, store)
    parameters, head = {"start": str(as_date(history_start)), "cap": str(history_cap), "id_len": str(id_len)}, log.head()
    known_day = head is not None and (log.covers_up_to(head) == day or (head["changes"] and head["changes"][-1]["day"] == day))
    if not known_day or head["parameters"] != parameters:
        lifetime_bootstrap_job(spark, root, store, history_start, day, history_cap, id_len)
        head = log.head()
    with cached(time_spent.daily_member_counts(_t(spark, root, "session_lines"), _t(spark, root, "members"), day, as_date(as_of), cap, id_len)) as counts:
        merged = time_spent.lifetime_merge_counts(log.rows(head, before=day, keys=counts), counts, day).filter("changed")
        log.add_day(head, day, _stamp(merged.drop("created_at", "updated_at"), log.rows(head, keys=counts)))
    return lifetime_table(spark, store).select(*time_spent.LIFETIME_COLUMNS)


def lifetime_daily_replay(spark, root, store, start="2023-12-01", end="2024-03-01", cap=1800, id_len=36) -> DataFrame:
    """Rebuild lifetime counters by merging each day of ``[start, end)`` in date order.

    A session that crosses midnight counts on the day it ends, so the result equals a bootstrap over the
    whole range. Daily counts are computed in one pass and stored partitioned by day; each step reads one
    day's partition and the state before it, and writes the new state, which cuts the lineage. A finished step is
    then noted in the progress table, so a stopped replay resumes after the last noted day. A finished
    replay is never reused: the next call reads the sessions anew, late and corrected ones included.
    """
    first, last = as_date(start), as_date(end)
    base = f"{store}/lifetime_replays/{first}_{last}_{cap}_{id_len}"
    state_schema = T.StructType([LIFETIME_AUDIT[c] for c in time_spent.LIFETIME_COLUMNS])
    days = [first + dt.timedelta(days=i) for i in range((last - first).days)]
    if not days:
        return spark.createDataFrame([], state_schema)
    progress, noted = f"{base}/progress", "attempt string, day date"
    attempt, done = new_run_id(), None
    if dataset_exists(spark, progress):
        latest = spark.read.schema(noted).parquet(progress).groupBy("attempt").agg(F.max("day").alias("day")).orderBy(F.desc("attempt")).first()
        if latest["day"] < days[-1]:
            attempt, done = latest["attempt"], latest["day"]
    note = lambda day: spark.createDataFrame([(attempt, day)], noted).coalesce(1).write.mode("append").parquet(progress)
    counts_path, state = f"{base}/{attempt}/daily_counts", lambda day: f"{base}/{attempt}/state/day={day}"
    counts = time_spent.daily_member_counts(
        _t(spark, root, "session_lines"), _t(spark, root, "members"), first, last, cap, id_len, over_midnight=True)
    if done is None:
        counts.write.partitionBy("day").parquet(counts_path)
        done = first - dt.timedelta(days=1)
        note(done)
    daily = spark.read.schema(counts.schema).parquet(counts_path)
    for day in days:
        if day > done:
            before = day - dt.timedelta(days=1)
            history = spark.read.schema(state_schema).parquet(state(before)) if day > first else spark.createDataFrame([], state_schema)
            merged = time_spent.lifetime_merge_counts(history, daily.filter(F.col("day") == F.lit(day)), day)
            # A step that was stopped before it was noted is written again.
            merged.select(*time_spent.LIFETIME_COLUMNS).write.mode("overwrite").parquet(state(day))
            note(day)
    return spark.read.schema(state_schema).parquet(state(days[-1]))


def daily_time_job(spark, root, store, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Q&A volume and the stay-time histogram for ``D-1``, and the lifetime merge."""
    day = _yesterday(as_of)
    qa = _store_day(usage.qa_daily_volume(_t(spark, root, "posts"), as_of), store, "qa_daily_volume", day)
    hist = _store_day(time_spent.stay_time_histogram(_t(spark, root, "session_lines"), as_of), store, "stay_time_histogram", day)
    life = lifetime_merge_job(spark, root, store, as_of).filter(F.col("report_date") == F.lit(day))
    return _counts(spark, day, {"qa_daily_volume": qa, "lifetime": life, "stay_time_histogram": hist})


def stored_login_bits(spark, root, store, as_of=DEFAULT_AS_OF, late_days=2) -> DataFrame:
    """The login days of twelve weeks as bits, for run date ``D``. They are carried over from the last stored run date before ``D``,
    with the logins since then, and those of ``late_days`` more for logins that were stored late."""
    path, end, logins = f"{store}/login_bits", as_date(as_of), _t(spark, root, "login_events")
    schema = T.StructType.fromDDL("user_id string, recent bigint, older bigint, as_of date")
    earlier = [d for d in covered_values(spark, path, schema["as_of"]) if end - dt.timedelta(days=login_bits.DAYS) < d < end]
    on = lambda day: read_live(spark, path, schema, ["as_of"]).filter(F.col("as_of") == F.lit(day)).drop("as_of")
    if earlier:
        last = max(earlier)
        new = login_bits.login_bits(logins, end, last - dt.timedelta(days=late_days))
        bits = login_bits.merged(login_bits.aged(on(last), (end - last).days), new)
    else:
        bits = login_bits.login_bits(logins, end)
    write_run(bits.withColumn("as_of", F.lit(end)), path, ["as_of"], [{"as_of": end}])
    return on(end)


def weekly_activity_job(spark, root, store, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Member-module usage, login days and lifecycle segments for the week ending ``D-1``.

    The segments look back twelve weeks, but come from stored login bits: only the last weeks' logins are read."""
    week_end = _yesterday(as_of)
    hits, catalog, members, logins = (_t(spark, root, n) for n in ("page_hits", "page_catalog", "members", "login_events"))
    reports = {
        "user_module_weekly": usage.user_module_weekly(hits, catalog, members, as_of),
        "weekly_login_days": usage.weekly_login_days(logins, members, as_of),
        "lifecycle_report": lifecycle.report_from_segments(login_bits.segments(stored_login_bits(spark, root, store, as_of)), members, as_of).drop("report_date"),
    }
    stored = {}
    for name, df in reports.items():
        stamped = df.withColumn("week_start", F.lit(as_date(as_of) - dt.timedelta(days=7))) if "week_start" not in df.columns else df
        stored[name] = _store_day(stamped, store, name, week_end, "week_end")
    return _counts(spark, week_end, stored, "week_end")


def area_module_job(spark, root, store, as_of=DEFAULT_AS_OF, cap=1800) -> DataFrame:
    """Store the member-module facts for ``D-1``, then the area report built from those rows."""
    day = _yesterday(as_of)
    hits, catalog, members = (_t(spark, root, n) for n in ("page_hits", "page_catalog", "members"))
    facts = _store_day(usage.user_module_daily(hits, catalog, members, as_of, cap), store, "user_module_daily", day)
    area = _store_day(usage.area_module_usage_from(facts, members), store, "area_module_usage", day)
    return _counts(spark, day, {"user_module_daily": facts, "area_module_usage": area})


def page_exit_job(spark, root, store, as_of=DEFAULT_AS_OF, gap=60) -> DataFrame:
    day = _yesterday(as_of)
    hits = _t(spark, root, "page_hits")
    with cached(navigation.page_exit_counts(hits, as_of, gap)) as counts:
        reports = {
            "page_exit_rate": navigation.page_exit_rate_from(counts, as_of),
            "home_exit_rate": navigation.home_exit_rate_from(counts, as_of),
        }
        stored = {k: _store_day(v, store, k, day) for k, v in reports.items()}
    return _counts(spark, day, stored)


def _day_summaries(store: str, table: str, summarise, days: list[dt.date], late_days: int) -> DataFrame:
    """The stored summaries of ``days``. Days without one, and the last ``late_days``, whose log may still have grown, are summarised
    anew: ``summarise(start, end)`` covers the range that holds them."""
    one = dt.timedelta(days=1)
    path, columns, sample = f"{store}/{table}", ["day"], summarise(days[0], days[0] + one)
    spark, schema = sample.sparkSession, sample.schema
    known = covered_values(spark, path, schema["day"])
    due = [d for d in days if d not in known or d >= days[-late_days]]
    fresh = summarise(due[0], due[-1] + one).filter(F.col("day").isin(due))
    write_run(fresh.hint("rebalance", "day"), path, columns, [{"day": d} for d in due])
    return read_live(spark, path, schema, columns)


def page_conversion_job(spark, root, store, as_of=DEFAULT_AS_OF, horizons=navigation.HORIZONS, late_days=2) -> DataFrame:
    """All eight conversion reports (two platforms, four horizons) in one table for ``D-1``.

    They are put together from stored summaries of single days, so a daily run reads the page log of the last ``late_days`` days
    only. That many days back, a file may still bring views; what comes later is not counted.
    """
    day, hits = _yesterday(as_of), _t(spark, root, "page_hits")
    days = [as_date(as_of) - dt.timedelta(days=n) for n in range(max(horizons), 0, -1)]
    moves = _day_summaries(store, "trail_moves", lambda start, end: navigation.day_moves(hits, start, end), days, late_days)
    ends = _day_summaries(store, "trail_ends", lambda start, end: navigation.day_ends(hits, start, end), days, late_days)
    report = navigation.conversion_report_from(navigation.edges_from_days(moves, ends, as_of, horizons), as_of)
    return _store_day(report, store, "page_conversion", day)


def page_traffic_backfill(spark, root, store, start="2023-12-01", end="2024-02-29") -> DataFrame:
    """Rebuild daily page traffic for every day of ``[start, end]``; other days stay untouched."""
    first, last = as_date(start), as_date(end)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    rows = usage.page_traffic_by_day(_t(spark, root, "page_hits"), first, last).select("report_date", "page_name", "uv", "pv")
    path = f"{store}/page_traffic"
    write_run(rows, path, ["report_date"], [{"report_date": d} for d in days])
    live = read_live(spark, path, rows.schema, ["report_date"])
    return live.filter((F.col("report_date") >= F.lit(first)) & (F.col("report_date") <= F.lit(last))).select(*rows.columns)


def log_quality_job(spark, root, store, start="2023-12-01", end="2024-02-29") -> DataFrame:
    """Audit both raw logs for every day of ``[start, end]``; stored days outside the range stay."""
    first, last = as_date(start), as_date(end)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    audit = log_quality.log_quality(_t(spark, root, "page_hits"), _t(spark, root, "session_lines"), first, last)
    # The days are few and small, so one task writes their folders with one file each.
    path = f"{store}/log_quality"
    write_run(audit.repartition(1), path, ["report_date"], [{"report_date": d} for d in days])
    live = read_live(spark, path, audit.schema, ["report_date"])
    return live.filter(F.col("report_date").between(F.lit(first), F.lit(last))).select(*audit.columns)


def member_area_repair(spark, root, store) -> DataFrame:
    """Store a members table with missing areas filled in from logins; returns the areas found."""
    members = _t(spark, root, "members")
    found = cut_lineage(member_areas.found_areas(members, _t(spark, root, "login_events")))
    write_run(member_areas.with_found_areas(members, found), f"{store}/members")
    return found


MATRIX_CELLS = T.StructType([
    T.StructField("cohort_date", T.DateType()), T.StructField("module_name", T.StringType()),
    T.StructField("offset_days", T.IntegerType()), T.StructField("user_count", T.LongType()),
])


def _cohort_days(spark, root, store, days: list[dt.date], late_days: int) -> DataFrame:
    hits, members, catalog = (_t(spark, root, n) for n in ("page_hits", "members", "page_catalog"))
    return _day_summaries(store, "module_cohorts", lambda start, end: retention.day_cohorts(hits, members, catalog, start, end), days, late_days)


def retention_matrix_job(spark, root, store, start="2024-01-30", end="2024-02-29", late_days=2) -> DataFrame:
    """The cohort table for registration dates in ``[start, end]``, put together from stored counts of single days. The page
    log is read for days that have none yet, and for the last ``late_days``, to which files may still bring views."""
    first = as_date(start)
    days = [first + dt.timedelta(days=i) for i in range((as_date(end) - first).days + 1)]
    return retention.matrix_from_days(_cohort_days(spark, root, store, days, late_days), start, end)


def module_retention_job(spark, root, store, as_of=DEFAULT_AS_OF, offsets=retention.DEFAULT_OFFSETS, late_days=2) -> DataFrame:
    """Insert yesterday's cohort rows and set the offset cells of existing cohort rows.

    The matrix is stored as cells ``(cohort_date, module_name, offset_days, user_count)``; a
    cohort row exists when its offset-0 cell does. Updates never create rows. On a first run the
    store is seeded with the offset-0 cells earlier runs would have inserted for the cohorts the
    offsets reach; later runs add the ones of days on which the job did not run. All cells come from stored counts of single days.
    """
    path, day = f"{store}/retention_matrix", _yesterday(as_of)
    reached = [day - dt.timedelta(days=int(n)) for n in offsets]
    counts = _cohort_days(spark, root, store, sorted({day, *reached}), late_days)
    applied = cut_lineage(retention.matrix_writes(counts, as_of, offsets).select(*MATRIX_CELLS.names))
    seed = counts.filter((F.col("day") == F.col("cohort_date")) & F.col("day").isin(reached)).select(
        "cohort_date", "module_name", F.lit(0).alias("offset_days"), "user_count")
    stored = read_live(spark, path, MATRIX_CELLS) if has_table(spark, path) else spark.createDataFrame([], MATRIX_CELLS)
    key = ["cohort_date", "module_name", "offset_days"]
    stored = stored.unionByName(seed.join(stored, key, "left_anti").select(*MATRIX_CELLS.names))
    write_run(stored.join(applied, key, "left_anti").select(*MATRIX_CELLS.names).unionByName(applied), path)
    return applied


def user_tag_job(spark, root, store) -> DataFrame:
    """Replace the user tag snapshot as a whole once the new snapshot is complete."""
    rows = tags.user_base_tags(_t(spark, root, "members"), _t(spark, root, "school_links"))
    path = f"{store}/user_tags"
    write_run(rows, path)
    return read_live(spark, path, rows.schema)


def page_log_ingest_job(spark, root, store) -> DataFrame:
    """Typed page views partitioned by log date and platform, and a rejects table with reasons.

    A rerun of a log date replaces that date's partitions."""
    hits = _t(spark, root, "page_hits")
    views = logs.page_log_ingest(hits)
    rejects = logs.page_log_rejects(hits)
    dates = [{"log_date": r[0]} for r in hits.select("log_date").distinct().collect()]
    write_run(views, f"{store}/page_views", ["log_date", "platform"], dates, ["log_date"])
    write_run(rejects, f"{store}/page_view_rejects", ["log_date"], dates)
    return read_live(spark, f"{store}/page_views", views.schema, ["log_date"]).select(*views.columns)


def session_log_ingest_job(spark, root, store) -> DataFrame:
    """Typed sessions partitioned by log date, and rejected lines with a reason."""
    lines = _t(spark, root, "session_lines")
    sessions = logs.session_log_ingest(lines)
    rejects = logs.session_log_rejects(lines)
    dates = [{"log_date": r[0]} for r in lines.select("log_date").distinct().collect()]
    write_run(sessions, f"{store}/sessions", ["log_date"], dates)
    write_run(rejects, f"{store}/session_rejects", ["log_date"], dates)
    return read_live(spark, f"{store}/sessions", sessions.schema, ["log_date"]).select(*sessions.columns)


PUBLISHED = ["kind", "item_id", "audience_id", "opt_type", "recommend_type", "item_time"]
PUBLISHED_ROWS = "kind string, item_id bigint, audience_id string, opt_type int, recommend_type int, item_time timestamp_ntz, created_at timestamp_ntz"


def _publish(candidates: DataFrame, published_log: DataFrame, as_of, kind: str, path: str, stamps: dict, covers: dict) -> None:
    """Store what is published, with further columns from ``stamps``, as a run that replaces the rows with the values of ``covers``.

    There can be almost as many candidates as users times items. They are found once, for the audience rows; item rows are made from those.
    """
    run, parts = new_run_id(), list(covers)
    audience = recommend.audience_rows(candidates, kind, unique=True).withColumns(stamps)
    stored = add_to_run(audience, path, run, parts)
    stored = add_to_run(recommend.new_item_rows(stored, published_log, as_of, kind).withColumns(stamps), path, run, parts)
    commit_run(stored, path, run, parts, [covers])


def _recommend_batch(spark, store, kind: str, events: DataFrame, candidates: DataFrame, published_log: DataFrame, as_of) -> DataFrame:
    day = _yesterday(as_of)
    batch = {"kind": kind, "batch_date": day}
    interest_rows = events.select("user_id", "tag", "level", "updated_at").withColumn("kind", F.lit(kind)).withColumn("batch_date", F.lit(day))
    write_run(interest_rows, f"{store}/interests", ["kind", "batch_date"], [batch])
    now = ntz(spark.range(1).select(_now()).first()[0])
    _publish(candidates, published_log, as_of, kind, f"{store}/published", {"created_at": now, "batch_date": F.lit(day)}, batch)
    live = read_live(spark, f"{store}/published", T.StructType.fromDDL(f"{PUBLISHED_ROWS}, batch_date date"), ["kind", "batch_date"])
    return live.filter((F.col("kind") == kind) & (F.col("batch_date") == F.lit(day))).select(*PUBLISHED)


def article_recommend_batch(spark, root, store, as_of=DEFAULT_AS_OF, lookback=50) -> DataFrame:
    """One day's article run: clicks to interests, candidates and published rows, stored."""
    feed, posts, interest_log, reads, published_log = (
        _t(spark, root, n) for n in ("message_feed", "posts", "interest_log", "item_reads", "published_log"))
    events = recommend.article_interests(feed, posts, as_of, lookback)
    candidates = recommend.article_candidates(feed, posts, interest_log, reads, as_of, lookback)
    return _recommend_batch(spark, store, "article", events, candidates, published_log, as_of)


def topic_recommend_batch(spark, root, store, as_of=DEFAULT_AS_OF, lookback=50) -> DataFrame:
    """One day's topic run: clicks to keyword interests, candidates and published rows, stored."""
    feed, posts, groups, interest_log, reads, published_log = (
        _t(spark, root, n) for n in ("message_feed", "posts", "talk_groups", "interest_log", "item_reads", "published_log"))
    events = recommend.topic_interests(feed, posts, groups, as_of)
    candidates = recommend.topic_candidates(feed, posts, groups, interest_log, reads, as_of, lookback)
    return _recommend_batch(spark, store, "topic", events, candidates, published_log, as_of)


REPLAYED_INTERESTS = "kind string, user_id string, tag string, level int, updated_at timestamp_ntz, run_date date"
REPLAYED_ROWS = f"{PUBLISHED_ROWS}, run_date date"


def article_recommend_replay(spark, root, store, start="2024-02-27", end="2024-02-29", lookback=50) -> DataFrame:
    """Make up for article recommendations that an outage prevented: run every day of ``[start, end]`` in order, each with its own run
    date and on the stores as the day before left them.

    The stores begin with the interests from before ``start`` and what had been published by the end of that day; whatever
    was logged later is left out. Each day's interest events and published rows are added to them under its run date, so a
    repeated replay replaces its rows by the same ones. Returns the published rows of all days.
    """
    feed, posts, reads = (_t(spark, root, n) for n in ("message_feed", "posts", "item_reads"))
    first, last, one = as_date(start), as_date(end), dt.timedelta(days=1)
    base = f"{store}/article_replays/{first}_{lookback}"
    schemas = {"interests": T.StructType.fromDDL(REPLAYED_INTERESTS), "published": T.StructType.fromDDL(REPLAYED_ROWS)}

    def stored(name: str, before: dt.date) -> DataFrame:
        if not has_table(spark, f"{base}/{name}"):
            return spark.createDataFrame([], schemas[name])
        return read_live(spark, f"{base}/{name}", schemas[name], ["run_date"]).filter((F.col("run_date") > F.lit(first)) & (F.col("run_date") < F.lit(before)))

    interest_log = _t(spark, root, "interest_log").filter(F.col("updated_at") < ntz(first)).select(*schemas["interests"].names[:-1])
    published_log = _t(spark, root, "published_log").filter(F.col("created_at") < ntz(first + one)).select(*schemas["published"].names[:-1])
    for i in range((last - first).days + 1):
        run_date = first + (i + 1) * one
        events = cut_lineage(recommend.article_interests(feed, posts, run_date, lookback))
        interests = interest_log.unionByName(stored("interests", run_date).drop("run_date"))
        state = cut_lineage(recommend.interest_state(events, interests, "article"))
        found = recommend.article_candidates_from_state(state, posts, reads, run_date, lookback, "both").withColumnRenamed("article_id", "item_id")
        published = published_log.unionByName(stored("published", run_date).drop("run_date"))
        _publish(found, published, run_date, "article", f"{base}/published", {"created_at": ntz(run_date), "run_date": F.lit(run_date)}, {"run_date": run_date})
        new = events.withColumns({"kind": F.lit("article"), "run_date": F.lit(run_date)}).select(*schemas["interests"].names)
        write_run(new, f"{base}/interests", ["run_date"], [{"run_date": run_date}])
    rows = stored("published", last + 2 * one)
    return rows.select("run_date", *[c for c in schemas["published"].names if c not in ("run_date", "created_at")])
