"""Module use by new members: yesterday's cohort, fixed-offset retention and the cohort matrix.

Views are first reduced to distinct ``(user, module, day)`` triples, then semi-joined with the
cohort members, so the cohort filter shuffles only the small triple table. All offsets are served
by one join keyed on the registration date instead of one query per offset.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apptrail.functions.timecols import as_date, day_window, in_window
from apptrail.sources.logs import entered_between, typed_page_views

DEFAULT_OFFSETS = (1, 3, 7, 14, 30)
MATRIX_OFFSETS = {"next_day": 1, "three_day": 3, "seven_day": 7, "fourteen_day": 14, "thirty_day": 30}


def module_days(page_hits: DataFrame, page_catalog: DataFrame, days) -> DataFrame:
    """Distinct ``(user_id, module_name, day)`` for views on the given dates."""
    days = sorted({as_date(x) for x in days})
    start, end = days[0], days[-1] + dt.timedelta(days=1)
    views = typed_page_views(entered_between(page_hits, start, end)).filter(
        in_window("enter_ts", start, end) & F.col("user_id").isNotNull()
    )
    day = F.to_date("enter_ts")
    if len(days) < (days[-1] - days[0]).days + 1:
        views = views.filter(day.isin(days))
    per_page = views.select("user_id", "page_name", day.alias("day")).distinct()
    return per_page.join(page_catalog, "page_name").select("user_id", "module_name", "day").distinct()


def cohorts(members: DataFrame, dates) -> DataFrame:
    """Members registered on one of ``dates``, with ``cohort_date``."""
    dates = sorted({as_date(x) for x in dates})
    reg = F.to_date("registered_at")
    return members.filter(
        in_window("registered_at", dates[0], dates[-1] + dt.timedelta(days=1)) & reg.isin(dates)
    ).select("user_id", reg.alias("cohort_date"))


def new_user_modules(page_hits: DataFrame, members: DataFrame, page_catalog: DataFrame, as_of) -> DataFrame:
    """Per module: members who registered yesterday and used it yesterday."""
    day, _ = day_window(as_of, 1)
    used = module_days(page_hits, page_catalog, [day]).join(cohorts(members, [day]), "user_id")
    return used.groupBy("cohort_date", "module_name").agg(F.count(F.lit(1)).alias("user_count"))


def module_retention(page_hits: DataFrame, members: DataFrame, page_catalog: DataFrame, as_of, offsets=DEFAULT_OFFSETS) -> DataFrame:
    """Per offset ``N`` and module: members registered on ``D-1-N`` who used the module on ``D-1``.

    These are counts, not rates, and the member need not have used the module on day 0.
    """
    day, _ = day_window(as_of, 1)
    offsets = sorted({int(n) for n in offsets})
    cohort = cohorts(members, [day - dt.timedelta(days=n) for n in offsets])
    used = module_days(page_hits, page_catalog, [day]).join(cohort, "user_id")
    return (
        used.groupBy("cohort_date", "module_name")
        .agg(F.count(F.lit(1)).alias("user_count"))
        .select(F.datediff(F.lit(day), F.col("cohort_date")).cast("int").alias("offset_days"),
                "cohort_date", "module_name", "user_count")
    )


def day_cohorts(page_hits: DataFrame, members: DataFrame, page_catalog: DataFrame, start, end, longest: int = 30) -> DataFrame:
    """Per day of ``[start, end)``, module and registration date up to ``longest`` days before: how many of the members who
    registered then used the module that day, as ``(day, module_name, cohort_date, user_count)``.

    A cell of a retention table is one of these counts, so stored days answer any later question about cohorts
    without the page log.
    """
    first, days = as_date(start), (as_date(end) - as_date(start)).days
    registered = members.filter(in_window("registered_at", first - dt.timedelta(days=longest), as_date(end))).select(
        "user_id", F.to_date("registered_at").alias("cohort_date"))
    used = module_days(page_hits, page_catalog, [first + dt.timedelta(days=i) for i in range(days)]).join(registered, "user_id")
    return used.filter(F.datediff("day", "cohort_date").between(0, longest)).groupBy("day", "module_name", "cohort_date").agg(
        F.count(F.lit(1)).alias("user_count"))


def matrix_from_days(counts: DataFrame, start, end) -> DataFrame:
    """The cohort table for the registration dates in ``[start, end]``, from rows of ``day_cohorts``."""
    first, last = F.lit(as_date(start)), F.lit(as_date(end))
    offset = F.datediff("day", "cohort_date")
    cells = {name: F.max(F.when(offset == n, F.col("user_count"))) for name, n in MATRIX_OFFSETS.items()}
    known = counts.filter((F.col("cohort_date") >= first) & (F.col("cohort_date") <= last) & (F.col("day") <= last))
    grouped = known.groupBy("cohort_date", "module_name").agg(
        F.max(F.when(offset == 0, F.col("user_count"))).alias("user_count"), *[v.alias(k) for k, v in cells.items()])
    return grouped.filter(F.col("user_count") > 0)


def retention_matrix(page_hits: DataFrame, members: DataFrame, page_catalog: DataFrame, start, end) -> DataFrame:
    """Cohort table for every registration date in ``[start, end]``.

    One row per (cohort date, module) with day-0 users; each offset column counts cohort users on
    that later day whether or not they used the module on day 0. Cells after ``end`` or with no
    users are NULL.
    """
    after = as_date(end) + dt.timedelta(days=1)
    return matrix_from_days(day_cohorts(page_hits, members, page_catalog, start, after), start, end)


def matrix_writes(counts: DataFrame, as_of, offsets=DEFAULT_OFFSETS) -> DataFrame:
    """The cells one daily run writes, from rows of ``day_cohorts``: yesterday's cohort rows (offset 0) and the offset cells of
    older cohorts that have a matrix row, i.e. day-0 users of that module."""
    day, _ = day_window(as_of, 1)
    offset = F.datediff("day", "cohort_date").cast("int")
    cells = counts.filter((F.col("day") == F.lit(day)) & offset.isin(0, *[int(n) for n in offsets])).select(
        "cohort_date", "module_name", offset.alias("offset_days"), "user_count")
    return cells.join(counts.filter(F.col("day") == F.col("cohort_date")), ["cohort_date", "module_name"], "left_semi")
