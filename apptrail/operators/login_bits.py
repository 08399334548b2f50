"""The login days of the last twelve weeks as bits: one short row per member instead of a log.

``recent`` holds the six weeks before the run date, one bit for each day with a login (the lowest is yesterday's), and ``older``
the six weeks before those. Moving the run date on shifts the bits, so keeping them up to date takes
the new logins only. All lifecycle segments follow from them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apptrail.functions.timecols import as_date, in_window

HALF = 42
DAYS = 2 * HALF
ALL = (1 << HALF) - 1


def login_bits(login_events: DataFrame, as_of, since=None) -> DataFrame:
    """``(user_id, recent, older)`` from the logins in ``[since, D)``, by default those of all twelve weeks."""
    end = as_date(as_of)
    since = max(as_date(since), end - dt.timedelta(days=DAYS)) if since else end - dt.timedelta(days=DAYS)
    logins = login_events.filter(F.col("user_id").isNotNull() & in_window("login_time", since, end))
    ago = F.datediff(F.lit(end - dt.timedelta(days=1)), F.to_date("login_time"))

    def bits(first: int) -> Column:
        within = ago.between(first, first + HALF - 1)
        return F.coalesce(F.bit_or(F.when(within, F.call_function("shiftleft", F.lit(1).cast("bigint"), ago - first))), F.lit(0).cast("bigint"))

    return logins.groupBy("user_id").agg(bits(0).alias("recent"), bits(HALF).alias("older"))


def aged(bits: DataFrame, days: int) -> DataFrame:
    """The bits ``days`` days later, without new logins. Members without a login in twelve weeks drop out."""
    left = lambda column, n: F.shiftleft(column, n).bitwiseAND(F.lit(ALL))
    if days < HALF:
        recent, older = left("recent", days), left("older", days).bitwiseOR(F.shiftright("recent", HALF - days))
    else:
        recent, older = F.lit(0).cast("bigint"), left("recent", days - HALF) if days < DAYS else F.lit(0).cast("bigint")
    return bits.select("user_id", recent.alias("recent"), older.alias("older")).filter("recent != 0 or older != 0")


def merged(*parts: DataFrame) -> DataFrame:
    """The login days of all parts. Days that several parts know do no harm."""
    return reduce(DataFrame.unionByName, parts).groupBy("user_id").agg(F.bit_or("recent").alias("recent"), F.bit_or("older").alias("older"))


def segments(bits: DataFrame, days: int = 14, weeks: int = 12) -> DataFrame:
    """One row per member with the lifecycle segments as booleans; ``days`` may be 42 at most, ``weeks`` 12."""
    if days > HALF or weeks > DAYS // 7:
        raise ValueError("login bits reach back six weeks by day and twelve weeks in all")
    mask = lambda first, after: F.lit((1 << after) - (1 << first))
    any_of = lambda first, after, column="recent": F.col(column).bitwiseAND(mask(first, after)) != 0
    per_half = HALF // 7
    week = [any_of(7 * (i % per_half), 7 * (i % per_half) + 7, "recent" if i < per_half else "older") for i in range(weeks)]
    return bits.select(
        "user_id", (F.col("recent").bitwiseAND(mask(0, days)) == mask(0, days)).alias("continuous"), reduce(and_, week).alias("loyal"),
        (any_of(0, 7) & ~any_of(7, 14)).alias("returning"), (any_of(14, 21) & ~any_of(0, 14)).alias("lost"))
