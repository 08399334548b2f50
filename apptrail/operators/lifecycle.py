"""Lifecycle segments per area: continuous, loyal, returning and lost members.

All four segments come from one per-user aggregate over distinct ``(user, login date)`` pairs,
so the login log is scanned and shuffled once however many segments are reported. Weeks are
seven-day blocks counted from the window start, not calendar weeks. Geography comes from the
member profile, and only members with a non-empty area are counted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apptrail.functions.timecols import as_date, in_window

SEGMENTS = ("continuous", "loyal", "returning", "lost")
GEO = ["province", "city", "area"]


def _lookback_days(segments, days: int, weeks: int) -> int:
    need = {"continuous": days, "loyal": 7 * weeks, "returning": 14, "lost": 21}
    return max(need[s] for s in segments)


def user_segments(login_events: DataFrame, as_of, days: int = 14, weeks: int = 12, segments=SEGMENTS) -> DataFrame:
    """One row per user active in the lookback, with a boolean column per requested segment."""
    d = as_date(as_of)
    login_days = _login_days(login_events, d - dt.timedelta(days=_lookback_days(segments, days, weeks)), d)
    return login_days.groupBy("user_id").agg(*_segment_flags(F.lit(d), days, weeks, segments))


def _login_days(login_events: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    logins = login_events.filter(F.col("user_id").isNotNull() & in_window("login_time", start, end))
    return logins.select("user_id", F.to_date("login_time").alias("day")).distinct()


def _segment_flags(until: Column, days: int, weeks: int, segments=SEGMENTS) -> list[Column]:
    """Whether a user with these login days, all before ``until``, belongs to each segment."""
    day = F.col("day")

    def since(n: int) -> Column:
        return day >= F.date_sub(until, n)

    def between(lo: int, hi: int) -> Column:
        return since(lo) & ~since(hi)

    week = F.floor(F.datediff(day, F.date_sub(until, 7 * weeks)) / 7)
    measures = {
        "continuous": F.count_if(since(days)) == days,
        "loyal": F.count_distinct(F.when(since(7 * weeks), week)) == weeks,
        "returning": F.max(since(7)) & ~F.max(between(14, 7)),
        "lost": F.max(between(21, 14)) & ~F.max(since(14)),
    }
    return [measures[s].alias(s) for s in segments]


def _area_members(members: DataFrame) -> DataFrame:
    return members.filter(F.col("area").isNotNull() & (F.col("area") != "")).select("user_id", *GEO)


def segment_counts(login_events: DataFrame, members: DataFrame, as_of, segment: str, days: int = 14, weeks: int = 12) -> DataFrame:
    """Users per area in one segment; areas without such users are absent."""
    users = user_segments(login_events, as_of, days, weeks, [segment]).filter(F.col(segment))
    return users.join(_area_members(members), "user_id").groupBy(*GEO).agg(F.count(F.lit(1)).alias("user_count"))


def continuous_active_users(login_events, members, as_of, days: int = 14) -> DataFrame:
    """Members who logged in on every date of ``[D-days, D)``."""
    return segment_counts(login_events, members, as_of, "continuous", days=days)


def loyal_users(login_events, members, as_of, weeks: int = 12) -> DataFrame:
    """Members with a login in each of the last ``weeks`` seven-day blocks."""
    return segment_counts(login_events, members, as_of, "loyal", weeks=weeks)


def returning_users(login_events, members, as_of) -> DataFrame:
    """Members active in ``[D-7, D)`` but not in ``[D-14, D-7)``; brand-new users count."""
    return segment_counts(login_events, members, as_of, "returning")


def lost_users(login_events, members, as_of) -> DataFrame:
    """Members active in ``[D-21, D-14)`` with no login since."""
    return segment_counts(login_events, members, as_of, "lost")


def _area_counts(users: DataFrame, members: DataFrame, keys: list[str]) -> DataFrame:
    """Members per segment for each value of ``keys`` with a member in any."""
    counts = users.join(_area_members(members), "user_id").groupBy(*keys).agg(
        *[F.count_if(F.col(s)).alias(f"{s}_count") for s in SEGMENTS])
    return counts.filter(F.greatest(*[F.col(f"{s}_count") for s in SEGMENTS]) > 0)


def lifecycle_report(login_events: DataFrame, members: DataFrame, as_of, days: int = 14, weeks: int = 12) -> DataFrame:
    """The four segments side by side per area, zero-filled; areas with no member in any
    segment are absent. A member may sit in several segments."""
    return report_from_segments(user_segments(login_events, as_of, days, weeks), members, as_of)


def report_from_segments(users: DataFrame, members: DataFrame, as_of) -> DataFrame:
    """The lifecycle report of members whose segments are known."""
    counts = _area_counts(users, members, GEO)
    return counts.select(
        *GEO, *[f"{s}_count" for s in SEGMENTS], F.lit(as_date(as_of) - dt.timedelta(days=1)).alias("report_date")
    )


def lifecycle_trend(login_events: DataFrame, members: DataFrame, start, end, days: int = 14, weeks: int = 12) -> DataFrame:
    """``lifecycle_report`` at the end of every whole seven-day week of ``[start, end)``, in one pass.

    Each login day is copied to the weeks whose report looks back to it, so the log is scanned once
    however many weeks there are.
    """
    first, back = as_date(start), _lookback_days(SEGMENTS, days, weeks)
    n = max(0, (as_date(end) - first).days // 7)
    logins = _login_days(login_events, first - dt.timedelta(days=back), first + dt.timedelta(days=7 * n))
    offset = F.datediff("day", F.lit(first))
    lowest = F.greatest(F.lit(1), F.floor(offset / 7) + 1)
    highest = F.least(F.lit(n), F.floor((offset + back) / 7))
    copies = logins.select("user_id", "day", F.explode(F.when(lowest <= highest, F.sequence(lowest, highest))).alias("week"))
    dated = copies.select("user_id", "day", F.date_add(F.lit(first), (7 * F.col("week")).cast("int")).alias("until"))
    users = dated.groupBy("user_id", "until").agg(*_segment_flags(F.col("until"), days, weeks))
    return _area_counts(users, members, ["until", *GEO]).select(
        F.date_sub("until", 7).alias("week_start"), F.date_sub("until", 1).alias("report_date"), *GEO, *[f"{s}_count" for s in SEGMENTS])
