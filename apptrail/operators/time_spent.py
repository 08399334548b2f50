"""Time spent in the app and on pages.

Session seconds follow one rule everywhere: a duration at or above the cap (or unparsable) counts
as 0 and negative durations are summed as they are, so a misbehaving clock shows up in the totals
instead of being hidden. Lifetime counters are a small state table (one row per member) that is
merged with one day of sessions at a time; the merge is a keyed full outer join, so it shuffles
the day's aggregate and the state by ``user_id`` and never touches raw sessions of other days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apptrail.functions.timecols import as_date, capped_seconds, day_window, in_window, seconds_between
from apptrail.operators.usage import _timed_views, entered_views, user_module_daily
from apptrail.sources.logs import entered_between, session_log_ingest

LIFETIME_COLUMNS = ["user_id", "member_code", "account", "login_count", "use_time", "registered_at", "report_date"]

DEFAULT_STAY_EDGES = (0, 3, 10, 30, 90, 180, 600, 1800)


def user_session_time(session_lines: DataFrame, start, end, cap: int = 1800) -> DataFrame:
    """Sessions and capped seconds per user; both ends of a session must lie in ``[start, end)``."""
    sessions = session_log_ingest(session_lines).filter(in_window("enter_ts", start, end) & in_window("exit_ts", start, end))
    return sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("session_count"),
        F.sum(capped_seconds(seconds_between("enter_ts", "exit_ts"), cap)).cast("long").alias("seconds"),
    )


def stay_time_histogram(session_lines: DataFrame, as_of, cap: int = 1200, edges=DEFAULT_STAY_EDGES) -> DataFrame:
    """Users per bucket of yesterday's capped app time.

    Bucket ``k`` holds totals in ``[edges[k-1], edges[k])``; the last bucket is open-ended.
    Totals below the first edge, and empty buckets, are not reported.
    """
    edges = [int(e) for e in edges]
    start, end = day_window(as_of, 1)
    totals = user_session_time(session_lines, start, end, cap)
    seconds = F.col("seconds")
    bucket = None
    for k in range(len(edges), 0, -1):
        cond = seconds >= edges[k - 1]
        bucket = F.when(cond, F.lit(k)) if bucket is None else bucket.when(cond, F.lit(k))
    lower = F.element_at(F.array(*[F.lit(e).cast("long") for e in edges]), F.col("bucket_no"))
    upper = F.element_at(F.array(*[F.lit(e).cast("long") for e in edges[1:]], F.lit(None).cast("long")), F.col("bucket_no"))
    return (
        totals.select(bucket.alias("bucket_no"))
        .filter(F.col("bucket_no").isNotNull())
        .groupBy("bucket_no")
        .agg(F.count(F.lit(1)).alias("user_count"))
        .select(
            F.col("bucket_no").cast("int").alias("bucket_no"),
            lower.alias("lower_seconds"),
            upper.alias("upper_seconds"),
            "user_count",
            F.lit(end - dt.timedelta(days=1)).alias("report_date"),
        )
    )


def _member_counts(session_lines: DataFrame, members: DataFrame, start, end, cap: int, id_len: int | None) -> DataFrame:
    """Session counts over ``[start, end)`` for known members with ids of the right length."""
    counts = user_session_time(session_lines, start, end, cap)
    if id_len is not None:
        counts = counts.filter(F.length("user_id") == id_len)
    return counts.join(members.select("user_id", "member_code", "account", "registered_at"), "user_id")


def lifetime_bootstrap(session_lines: DataFrame, members: DataFrame, start, end, cap: int = 1800, id_len: int | None = 36) -> DataFrame:
    """First load of lifetime counters: sessions over ``[start, end)`` for known members."""
    first, last = as_date(start), as_date(end)
    return _member_counts(session_lines, members, first, last, cap, id_len).select(
        "user_id", "member_code", "account",
        F.col("session_count").alias("login_count"), F.col("seconds").alias("use_time"),
        "registered_at", F.lit(last - dt.timedelta(days=1)).alias("report_date"),
    )


def daily_member_counts(session_lines: DataFrame, members: DataFrame, start, end, cap: int, id_len: int | None,
                        over_midnight: bool = False) -> DataFrame:
    """Per (day, known member): sessions with both ends on that day of ``[start, end)`` and their
    capped seconds. One pass serves any number of days. With ``over_midnight``, a session that touches two
    days counts too, on the later one."""
    first, last = as_date(start), as_date(end)
    sessions = session_log_ingest(session_lines).filter(
        in_window("enter_ts", first, last) & in_window("exit_ts", first, last)
        & (F.lit(over_midnight) | (F.to_date("enter_ts") == F.to_date("exit_ts")))
    )
    if id_len is not None:
        sessions = sessions.filter(F.length("user_id") == id_len)
    counts = sessions.groupBy(F.to_date(F.greatest("enter_ts", "exit_ts")).alias("day"), "user_id").agg(
        F.count(F.lit(1)).alias("session_count"),
        F.sum(capped_seconds(seconds_between("enter_ts", "exit_ts"), cap)).cast("long").alias("seconds"),
    )
    return counts.join(members.select("user_id", "member_code", "account", "registered_at"), "user_id")


def lifetime_merge_counts(history: DataFrame, counts: DataFrame, day) -> DataFrame:
    """Merge one day's member counts (``daily_member_counts`` rows of ``day``) into ``history``.

    A stored user whose ``report_date`` is already ``day`` is left alone, so merging the same day
    twice adds nothing. Matched users add their counters and move to ``day``; new users are
    inserted from the member profile; users without sessions that day are unchanged. Audit columns
    (``created_at``, ``updated_at``) in ``history`` are carried, and ``changed`` tells the writer
    which rows to stamp.
    """
    day = as_date(day)
    new = counts.select(
        "user_id",
        F.col("member_code").alias("new_member_code"),
        F.col("account").alias("new_account"),
        F.col("registered_at").alias("new_registered_at"),
        F.col("session_count").alias("new_count"),
        F.col("seconds").alias("new_seconds"),
    )
    audit = [c for c in ("created_at", "updated_at") if c in history.columns]
    old = history.select(*LIFETIME_COLUMNS, *audit).withColumn("_stored", F.lit(True))
    merged = old.join(new, "user_id", "full_outer")
    stored = F.col("_stored").isNotNull()
    apply = stored & F.col("new_count").isNotNull() & (F.col("report_date") < F.lit(day))
    insert = ~stored
    return merged.select(
        "user_id",
        F.when(insert, F.col("new_member_code")).otherwise(F.col("member_code")).alias("member_code"),
        F.when(insert, F.col("new_account")).otherwise(F.col("account")).alias("account"),
        F.when(insert, F.col("new_count")).when(apply, F.col("login_count") + F.col("new_count"))
        .otherwise(F.col("login_count")).alias("login_count"),
        F.when(insert, F.col("new_seconds")).when(apply, F.col("use_time") + F.col("new_seconds"))
        .otherwise(F.col("use_time")).alias("use_time"),
        F.when(insert, F.col("new_registered_at")).otherwise(F.col("registered_at")).alias("registered_at"),
        F.when(insert | apply, F.lit(day)).otherwise(F.col("report_date")).alias("report_date"),
        *[F.col(c) for c in audit],
        (insert | apply).alias("changed"),
    )


def lifetime_merge(history: DataFrame, session_lines: DataFrame, members: DataFrame, as_of,
                   cap: int = 3600, id_len: int | None = 36) -> DataFrame:
    """Upsert yesterday's session counters into the lifetime table; safe to rerun."""
    start, end = day_window(as_of, 1)
    counts = daily_member_counts(session_lines, members, start, end, cap, id_len)
    return lifetime_merge_counts(history, counts, start)


def page_dwell(page_hits: DataFrame, as_of) -> DataFrame:
    """Yesterday's views with an entry time, and their dwell seconds (NULL without an exit)."""
    start, end = day_window(as_of, 1)
    return entered_views(page_hits, start, end).select(
        "user_id", "page_name", "function_name", "platform", "enter_ts", "exit_ts",
        seconds_between("enter_ts", "exit_ts").alias("dwell_seconds"),
    )


def dwell_outliers(page_hits: DataFrame, min_seconds: int = 86400) -> DataFrame:
    """Audit of views that lasted at least ``min_seconds``, over the whole log."""
    return (
        _timed_views(page_hits)
        .filter(F.col("duration") >= min_seconds)
        .select("user_id", "page_name", "platform", "log_date", "enter_ts", "exit_ts",
                F.col("duration").alias("dwell_seconds"))
    )


def user_active_span(page_hits: DataFrame, members: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per user: views, first entry, last exit and the span between their dates in seconds."""
    start, end = day_window(as_of, days)
    spans = (
        _timed_views(entered_between(page_hits, start, end))
        .filter(F.col("user_id").isNotNull() & (F.col("user_id") != "") & in_window("enter_ts", start, end))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("pv"), F.min("enter_ts").alias("first_enter"), F.max("exit_ts").alias("last_exit"))
    )
    return spans.join(members.select("user_id", "user_name", "member_code"), "user_id", "left").select(
        "user_id", "user_name", "member_code", "pv", "first_enter", "last_exit",
        (F.datediff(F.to_date("last_exit"), F.to_date("first_enter")).cast("long") * 86400).alias("span_seconds"),
    )


def top_module_time(page_hits: DataFrame, page_catalog: DataFrame, members: DataFrame, as_of, n: int = 300, cap: int = 1800) -> DataFrame:
    """The ``n`` member-module rows with the most seconds yesterday, ranked.

    ``orderBy(...).limit(n)`` plans as a per-task top-n followed by one merge of at most
    ``n`` rows per task, so only the winners travel; the rank is numbered over those ``n`` rows.
    """
    order = [F.col("seconds").desc(), F.col("user_id").asc(), F.col("module_name").asc()]
    top = user_module_daily(page_hits, page_catalog, members, as_of, cap).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
        "user_id", "module_name", "user_name", "user_type", "member_code", "pv", "views", "seconds", "report_date",
    )


def approx_dwell_quantiles(page_hits: DataFrame, page_catalog: DataFrame, as_of, days: int = 7, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of dwell seconds per module over ``[D-days, D)``.

    ``percentile_approx`` keeps a bounded summary per module (rank error about ``1/accuracy`` of the
    group size), merged across tasks, instead of sorting every module's views.
    """
    start, end = day_window(as_of, days)
    views = (
        _timed_views(entered_between(page_hits, start, end))
        .filter(in_window("enter_ts", start, end) & (F.col("duration") >= 0))
        .join(page_catalog, "page_name")
    )
    return views.groupBy("module_name").agg(
        F.count(F.lit(1)).alias("views"),
        F.percentile_approx("duration", 0.5, accuracy).cast("long").alias("p50"),
        F.percentile_approx("duration", 0.9, accuracy).cast("long").alias("p90"),
    )
