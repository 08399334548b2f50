"""How widely the app is used: active members over time, and linked and active people per school."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apptrail.functions.timecols import as_date, day_window, in_window

SPANS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}


def active_user_trend(login_events: DataFrame, members: DataFrame, start, end) -> DataFrame:
    """Per day of ``[start, end]`` and user type: distinct members who logged in on that day, in the seven days and in the thirty
    days that end with it. Days without such members in thirty days have no row.

    A login makes its member active from that day until the span has passed or the next login takes over. So a
    login day adds one member at its start and takes one away at its end, and running totals of these changes give exact counts:
    no login is copied to the days that look back to it.
    """
    first, last = as_date(start), as_date(end)
    logins = login_events.filter(in_window("login_time", first - dt.timedelta(days=max(SPANS.values()) - 1), last + dt.timedelta(days=1)))
    days = logins.filter(F.col("user_id").isNotNull()).select("user_id", F.to_date("login_time").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    changes = [F.struct(F.col("day").alias("report_date"), *[F.lit(1).alias(name) for name in SPANS])]
    for name, span in SPANS.items():
        until = F.least(F.date_add("day", span), F.col("next_day"))
        changes.append(F.struct(until.alias("report_date"), *[F.lit(-1 if n == name else 0).alias(n) for n in SPANS]))
    typed = days.withColumn("next_day", following).join(members.select("user_id", "user_type"), "user_id")
    moves = typed.select("user_type", F.inline(F.array(*changes))).groupBy("user_type", "report_date").agg(*[F.sum(n).alias(n) for n in SPANS])
    calendar = moves.select("user_type").distinct().select(
        "user_type", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("report_date"), *[F.lit(0).cast("bigint").alias(n) for n in SPANS])
    so_far = Window.partitionBy("user_type").orderBy("report_date")
    daily = moves.unionByName(calendar).groupBy("user_type", "report_date").agg(*[F.sum(n).alias(n) for n in SPANS])
    totals = daily.select("report_date", "user_type", *[F.sum(n).over(so_far).alias(n) for n in SPANS])
    return totals.filter((F.col("monthly_users") > 0) & F.col("report_date").between(F.lit(first), F.lit(last)))


def school_activity_report(school_links: DataFrame, login_events: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per school: its teachers and the parents of its students, and how many of them logged in during ``[D-days, D)``.

    Somebody linked to a school several times in one role counts once. Schools without people have a row of zeros.
    """
    start, end = day_window(as_of, days)
    links = school_links.select("link_kind", "from_id", "to_id").distinct()
    kind = lambda name, *names: links.filter(F.col("link_kind") == name).select(*[F.col(c).alias(n) for c, n in zip(("from_id", "to_id"), names) if n])
    teachers = kind("teacher_school", "user_id", "school_id").withColumn("role", F.lit("teacher"))
    parents = kind("parent_student", "user_id", "student").join(kind("student_school", "student", "school_id"), "student")
    people = teachers.unionByName(parents.select("user_id", "school_id", F.lit("parent").alias("role")).distinct())
    schools = kind("teacher_school", None, "school_id").union(kind("student_school", None, "school_id")).union(kind("school_type", "school_id", None))
    active = login_events.filter(in_window("login_time", start, end)).select("user_id", F.lit(True).alias("active")).distinct()
    everyone = people.join(active, "user_id", "left").unionByName(schools.distinct(), allowMissingColumns=True)
    count = lambda role, only_active=False: F.count_if((F.col("role") == role) & (F.col("active") if only_active else F.lit(True)))
    return everyone.groupBy("school_id").agg(
        count("teacher").alias("teacher_count"), count("teacher", True).alias("active_teachers"),
        count("parent").alias("parent_count"), count("parent", True).alias("active_parents"),
        F.lit(end - dt.timedelta(days=1)).alias("report_date"))
