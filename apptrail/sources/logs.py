"""Typed views over the raw page-view log and the app-session lines.

Both logs arrive as text. Parsing is a plain projection, so it stays inside whole-stage codegen and
Catalyst can push later filters and column pruning through it. Bad rows are not dropped silently:
each parser also returns a ``reject_reason`` so jobs can route them to a rejects table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apptrail.functions.timecols import in_text_window, parse_ts


def non_empty(col: str) -> Column:
    return F.col(col).isNotNull() & (F.col(col) != "")


def typed_page_views(page_hits: DataFrame) -> DataFrame:
    """All page-log rows with ``enter_ts`` / ``exit_ts`` parsed (NULL when unparsable).

    The raw ``exit_time`` text stays, because per-user trails break ties on it.
    """
    return page_hits.withColumn("enter_ts", parse_ts("enter_time")).withColumn("exit_ts", parse_ts("exit_time"))


def entered_between(page_hits: DataFrame, start, end) -> DataFrame:
    """The part of the page log that can hold views entered on the days ``[start, end)``, chosen by the
    stored text so that the scan reads no other row groups."""
    return page_hits.filter(in_text_window("enter_time", start, end))


def page_log_reject_reason() -> Column:
    return (
        F.when(F.col("user_id").isNull(), F.lit("null_user"))
        .when(F.col("user_id") == "", F.lit("empty_user"))
        .when(F.col("page_name").isNull(), F.lit("null_page"))
    )


def page_log_ingest(page_hits: DataFrame) -> DataFrame:
    """Usable page views: a user id that is neither NULL nor empty, and a page name."""
    return (
        typed_page_views(page_hits)
        .filter(page_log_reject_reason().isNull())
        .select("user_id", "page_name", "function_name", "enter_ts", "exit_ts", "platform", "log_date")
    )


def page_log_rejects(page_hits: DataFrame) -> DataFrame:
    """The rows ``page_log_ingest`` sets aside, as stored, with the reason."""
    reason = page_log_reject_reason()
    return page_hits.filter(reason.isNotNull()).withColumn("reject_reason", reason)


SESSION_FIELDS = 6
MAX_USER_ID_LENGTH = 40


def parse_session_lines(session_lines: DataFrame, max_id_len: int | None = MAX_USER_ID_LENGTH) -> DataFrame:
    """Split ``user,enter,exit,device,network,app_version`` lines.

    Trailing commas are stripped before the fields are counted, so a line whose last fields are
    empty has too few fields. A line is valid with exactly six fields and a non-empty user id of at
    most ``max_id_len`` characters (no limit when ``None``).
    """
    fields = F.split(F.regexp_replace("line", ",+$", ""), ",", -1)
    user = F.get(fields, 0)
    reason = (
        F.when(F.size(fields) != SESSION_FIELDS, F.lit("field_count"))
        .when(user == "", F.lit("empty_user"))
    )
    if max_id_len is not None:
        reason = reason.when(F.length(user) > max_id_len, F.lit("long_user"))
    return session_lines.select(
        "log_date",
        "line",
        user.alias("user_id"),
        parse_ts(F.get(fields, 1)).alias("enter_ts"),
        parse_ts(F.get(fields, 2)).alias("exit_ts"),
        F.get(fields, 3).alias("device"),
        F.get(fields, 4).alias("network"),
        F.get(fields, 5).alias("app_version"),
        reason.alias("reject_reason"),
    )


def session_log_ingest(session_lines: DataFrame, max_id_len: int | None = MAX_USER_ID_LENGTH) -> DataFrame:
    """Valid session lines as typed sessions; repeated lines stay."""
    return parse_session_lines(session_lines, max_id_len).filter(F.col("reject_reason").isNull()).select(
        "log_date", "user_id", "enter_ts", "exit_ts", "device", "network", "app_version"
    )


def session_log_rejects(session_lines: DataFrame, max_id_len: int | None = MAX_USER_ID_LENGTH) -> DataFrame:
    return parse_session_lines(session_lines, max_id_len).filter(F.col("reject_reason").isNotNull()).select(
        "log_date", "line", "reject_reason"
    )
