"""Daily and weekly usage reports.

Every report filters on a half-open window ``[D-n, D)`` of the run date ``D`` and aggregates
before it joins dimension tables, so joins see one row per key instead of one per event. Joins
carry no broadcast hints: the page catalogue and member table are broadcast by Spark when their
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (and AQE re-plans a sort-merge
join into a broadcast at run time when a side turns out small), and they shuffle otherwise.
Per-key aggregates run partial aggregation before the shuffle, so a hot account collapses to one
row per task before any exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apptrail.functions.timecols import as_date, capped_seconds, day_window, in_window, seconds_between
from apptrail.sources.logs import entered_between, typed_page_views


def _report_date(as_of) -> F.Column:
    return F.lit(as_date(as_of) - dt.timedelta(days=1)).alias("report_date")


def daily_logins(login_events: DataFrame, as_of) -> DataFrame:
    start, end = day_window(as_of, 1)
    return login_events.filter(in_window("login_time", start, end))


def daily_login_profile(login_events: DataFrame, as_of, keys=("network", "device")) -> DataFrame:
    """Yesterday's logins reduced to one row per (``keys``, user) with their count.

    The three login reports below are exact roll-ups of this table (distinct users stay exact
    because the user is part of its key), so a job can compute it once with both keys and serve
    all three; a single report groups by its own key only, so its scan reads only that column.
    """
    return daily_logins(login_events, as_of).groupBy(*keys, "user_id").agg(F.count("user_id").alias("logins"))


def _login_measures() -> list:
    return [
        F.count_distinct("user_id").alias("user_count"),
        F.sum("logins").alias("login_count"),
    ]


def network_type_usage_from(profile: DataFrame, as_of) -> DataFrame:
    return (
        profile.groupBy("network")
        .agg(*_login_measures())
        .select("network", "user_count", "login_count", _report_date(as_of))
    )


def os_type(device: F.Column) -> F.Column:
    return F.substring_index(device, " ", 1)


def app_version(device: F.Column) -> F.Column:
    return F.substring_index(device, " ", -1)


def os_version(device: F.Column) -> F.Column:
    return F.substring_index(F.substring_index(device, " ", 2), " ", -1)


def app_version_usage_from(profile: DataFrame, as_of) -> DataFrame:
    device = F.col("device")
    return (
        profile.groupBy(os_type(device).alias("os_type"), app_version(device).alias("app_version"))
        .agg(*_login_measures())
        .select("os_type", "app_version", "user_count", "login_count", _report_date(as_of))
    )


def os_version_usage_from(profile: DataFrame, as_of) -> DataFrame:
    device = F.col("device")
    return (
        profile.groupBy(os_type(device).alias("os_type"), os_version(device).alias("os_version"))
        .agg(*_login_measures())
        .select("os_type", "os_version", "user_count", "login_count", _report_date(as_of))
    )


def network_type_usage(login_events: DataFrame, as_of) -> DataFrame:
    """Users and logins per network value, exactly as stored, for the day before ``as_of``."""
    return network_type_usage_from(daily_login_profile(login_events, as_of, ["network"]), as_of)


def app_version_usage(login_events: DataFrame, as_of) -> DataFrame:
    """Users and logins per (first token, last token) of the device string."""
    return app_version_usage_from(daily_login_profile(login_events, as_of, ["device"]), as_of)


def os_version_usage(login_events: DataFrame, as_of) -> DataFrame:
    """Users and logins per (first token, second token) of the device string."""
    return os_version_usage_from(daily_login_profile(login_events, as_of, ["device"]), as_of)


def entered_views(page_hits: DataFrame, start, end) -> DataFrame:
    """Page-log rows whose entry time parses and lies in ``[start, end)``."""
    return typed_page_views(entered_between(page_hits, start, end)).filter(in_window("enter_ts", start, end))


def _page_user_views(page_hits: DataFrame, as_of) -> DataFrame:
    start, end = day_window(as_of, 1)
    return (
        entered_views(page_hits, start, end)
        .filter(F.col("page_name").isNotNull())
        .groupBy("page_name", "user_id")
        .agg(F.count(F.lit(1)).alias("views"))
    )


def page_traffic(page_hits: DataFrame, as_of) -> DataFrame:
    """Unique visitors and views per page name for the day before ``as_of``."""
    return (
        _page_user_views(page_hits, as_of)
        .groupBy("page_name")
        .agg(F.count("user_id").alias("uv"), F.sum("views").alias("pv"))
        .select("page_name", "uv", "pv", _report_date(as_of))
    )


def page_traffic_by_day(page_hits: DataFrame, start, end) -> DataFrame:
    """``page_traffic`` for every day in ``[start, end]`` in one pass; a view belongs to the day
    of its entry time."""
    first, last = as_date(start), as_date(end)
    return (
        entered_views(page_hits, first, last + dt.timedelta(days=1))
        .filter(F.col("page_name").isNotNull())
        .groupBy(F.to_date("enter_ts").alias("report_date"), "page_name")
        .agg(F.count_distinct("user_id").alias("uv"), F.count(F.lit(1)).alias("pv"))
    )


def module_usage(page_hits: DataFrame, page_catalog: DataFrame, as_of) -> DataFrame:
    """Per module: the sum of its pages' visitors and views, plus truly distinct visitors.

    ``user_count`` adds page visitor counts, so one user on two pages of a module counts twice;
    ``distinct_users`` counts them once. Pages missing from the catalogue form a NULL module.
    """
    per_page_user = _page_user_views(page_hits, as_of).join(page_catalog, "page_name", "left")
    return (
        per_page_user.groupBy("module_name")
        .agg(
            F.count("user_id").alias("user_count"),
            F.sum("views").alias("use_count"),
            F.count_distinct("user_id").alias("distinct_users"),
        )
        .select("module_name", "user_count", "use_count", "distinct_users", _report_date(as_of))
    )


def weekly_login_days(login_events: DataFrame, members: DataFrame, as_of) -> DataFrame:
    """Distinct login dates in ``[D-7, D)`` per known member."""
    start, end = day_window(as_of, 7)
    days = (
        login_events.filter(F.col("user_id").isNotNull() & in_window("login_time", start, end))
        .groupBy("user_id")
        .agg(F.count_distinct(F.to_date("login_time")).alias("login_days"))
    )
    return days.join(members, "user_id").select(
        "user_id", "user_name", "user_type", "member_code", "login_days",
        F.lit(start).alias("week_start"), F.lit(end - dt.timedelta(days=1)).alias("week_end"),
    )


def _timed_views(page_hits: DataFrame) -> DataFrame:
    return (
        typed_page_views(page_hits)
        .filter(F.col("enter_ts").isNotNull() & F.col("exit_ts").isNotNull())
        .withColumn("duration", seconds_between("enter_ts", "exit_ts"))
    )


def user_module_weekly(page_hits: DataFrame, page_catalog: DataFrame, members: DataFrame, as_of, days: int = 7,
                       drop_negative: bool = True) -> DataFrame:
    """Views and uncapped seconds per member and module over ``[D-days, D)``.

    Views whose exit precedes their entry are dropped; ``drop_negative=False`` keeps them, which
    turns the report into an audit of clock problems.
    """
    start, end = day_window(as_of, days)
    timed = _timed_views(entered_between(page_hits, start, end)).filter(in_window("enter_ts", start, end))
    if drop_negative:
        timed = timed.filter(F.col("duration") >= 0)
    per_page = (
        timed
        .groupBy("user_id", "page_name")
        .agg(F.count(F.lit(1)).alias("pv"), F.sum("duration").alias("seconds"))
    )
    per_module = (
        per_page.join(page_catalog, "page_name")
        .groupBy("user_id", "module_name")
        .agg(F.sum("pv").alias("pv"), F.sum("seconds").alias("seconds"))
    )
    return per_module.join(members, "user_id").select(
        "user_id", "module_name", "user_name", "user_type", "member_code", "phone",
        F.col("pv").cast("long").alias("pv"), F.col("seconds").cast("long").alias("seconds"),
        F.lit(start).alias("week_start"), F.lit(end - dt.timedelta(days=1)).alias("week_end"),
    )


def _daily_module_seconds(page_hits: DataFrame, page_catalog: DataFrame, start, end, cap: int) -> DataFrame:
    """Per (day, user, module): capped seconds, distinct pages and views.

    A view counts when both its entry and its exit lie on the same day of ``[start, end)``.
    """
    per_page = (
        _timed_views(entered_between(page_hits, start, end))
        .filter(in_window("enter_ts", start, end) & (F.to_date("exit_ts") == F.to_date("enter_ts")))
        .groupBy(F.to_date("enter_ts").alias("day"), "user_id", "page_name")
        .agg(F.count(F.lit(1)).alias("views"), F.sum(capped_seconds(F.col("duration"), cap)).alias("seconds"))
    )
    return (
        per_page.join(page_catalog, "page_name")
        .groupBy("day", "user_id", "module_name")
        .agg(
            F.count(F.lit(1)).alias("pv"),
            F.sum("views").alias("views"),
            F.sum("seconds").alias("seconds"),
        )
    )


def user_module_daily_geo(page_hits: DataFrame, page_catalog: DataFrame, members: DataFrame, as_of, cap: int = 1800) -> DataFrame:
    """``user_module_daily`` plus the member's province, city and area."""
    start, end = day_window(as_of, 1)
    facts = _daily_module_seconds(page_hits, page_catalog, start, end, cap).filter(F.col("seconds") >= 0)
    return facts.join(members, "user_id").select(
        "user_id", "module_name", "user_name", "user_type", "member_code",
        F.col("pv").cast("long").alias("pv"), F.col("views").cast("long").alias("views"),
        F.col("seconds").cast("long").alias("seconds"), _report_date(as_of),
        "province", "city", "area",
    )


USER_MODULE_DAILY_COLUMNS = [
    "user_id", "module_name", "user_name", "user_type", "member_code", "pv", "views", "seconds", "report_date",
]


def user_module_daily(page_hits: DataFrame, page_catalog: DataFrame, members: DataFrame, as_of, cap: int = 1800) -> DataFrame:
    """Capped seconds, distinct pages (``pv``) and views (``views``) per member and module.

    Durations at or above ``cap`` count as 0, negative ones as they are; member-module totals
    below 0 are dropped.
    """
    return user_module_daily_geo(page_hits, page_catalog, members, as_of, cap).select(*USER_MODULE_DAILY_COLUMNS)


def area_module_usage_from(facts: DataFrame, members: DataFrame) -> DataFrame:
    """Members and seconds per (province, city, area, user type, module) from member-module rows."""
    geo = members.select("user_id", "province", "city", "area")
    return (
        facts.join(geo, "user_id")
        .groupBy("province", "city", "area", "user_type", "module_name", "report_date")
        .agg(F.count(F.lit(1)).alias("user_count"), F.sum("seconds").alias("seconds"))
        .select("province", "city", "area", "user_type", "module_name", "user_count",
                F.col("seconds").cast("long").alias("seconds"), "report_date")
    )


def area_module_usage(page_hits: DataFrame, page_catalog: DataFrame, members: DataFrame, as_of, cap: int = 1800) -> DataFrame:
    facts = user_module_daily_geo(page_hits, page_catalog, members, as_of, cap)
    return (
        facts.groupBy("province", "city", "area", "user_type", "module_name", "report_date")
        .agg(F.count(F.lit(1)).alias("user_count"), F.sum("seconds").alias("seconds"))
        .select("province", "city", "area", "user_type", "module_name", "user_count",
                F.col("seconds").cast("long").alias("seconds"), "report_date")
    )


def area_module_backfill(page_hits: DataFrame, page_catalog: DataFrame, members: DataFrame,
                         start, end, module: str = "homework", cap: int = 1800) -> DataFrame:
    """Area usage of one module for every day in ``[start, end]``, in a single pass.

    Unlike the daily report, member totals below zero are kept, as the repair run always did.
    """
    first, last = as_date(start), as_date(end)
    catalog = page_catalog.filter(F.col("module_name") == module)
    facts = _daily_module_seconds(page_hits, catalog, first, last + dt.timedelta(days=1), cap)
    return (
        facts.join(members.select("user_id", "province", "city", "area", "user_type"), "user_id")
        .groupBy(F.col("day").alias("report_date"), "province", "city", "area", "user_type")
        .agg(F.count(F.lit(1)).alias("user_count"), F.sum("seconds").cast("long").alias("seconds"))
        .select("report_date", "province", "city", "area", "user_type",
                F.lit(module).alias("module_name"), "user_count", "seconds")
    )


def qa_daily_volume(posts: DataFrame, as_of) -> DataFrame:
    """Questions asked and answers (with content) given the day before ``as_of``; no row when
    either count is zero."""
    start, end = day_window(as_of, 1)
    day_posts = posts.filter(F.col("kind").isin("question", "answer") & in_window("created_at", start, end))
    return (
        day_posts.agg(
            F.count_if(F.col("kind") == "question").alias("question_count"),
            F.count_if((F.col("kind") == "answer") & F.col("content").isNotNull()).alias("answer_count"),
        )
        .filter((F.col("question_count") > 0) & (F.col("answer_count") > 0))
        .select(_report_date(as_of), "question_count", "answer_count")
    )


def user_question_counts(posts: DataFrame, members: DataFrame, as_of) -> DataFrame:
    """Questions asked the day before ``as_of`` per known member."""
    start, end = day_window(as_of, 1)
    counts = (
        posts.filter((F.col("kind") == "question") & in_window("created_at", start, end))
        .groupBy(F.col("creator_id").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("question_count"))
    )
    return counts.join(members, "user_id").select(
        "user_id", "member_code", "user_name", "question_count", _report_date(as_of)
    )


def approx_page_uv(page_hits: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Views and approximate distinct visitors per (day, page) over the whole log.

    Visitors are counted with a mergeable HLL sketch (``hll_sketch_agg``), so memory per group is
    fixed however many users a page has, and daily sketches could be unioned into longer periods.
    At ``lg_config_k = 14`` the relative standard error is about 0.8%; small groups are counted
    exactly while the sketch is still in its list or set mode. The sketch skips empty strings, so
    ids are prefixed first: an empty user id is a visitor like any other, and NULL stays NULL.
    """
    views = typed_page_views(page_hits).filter(F.col("page_name").isNotNull() & F.col("enter_ts").isNotNull())
    visitor = F.concat(F.lit("u:"), F.col("user_id"))
    return (
        views.groupBy(F.to_date("enter_ts").alias("view_date"), "page_name")
        .agg(F.count(F.lit(1)).alias("pv"), F.hll_sketch_agg(visitor, lg_config_k).alias("sketch"))
        .select("view_date", "page_name", "pv", F.hll_sketch_estimate("sketch").alias("approx_uv"))
    )
