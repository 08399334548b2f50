"""Filling in missing member areas from the places where members log in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apptrail.sources.feed import BAD_CITIES
from apptrail.sources.logs import non_empty


def lacks_area() -> Column:
    return ~F.coalesce(non_empty("area"), F.lit(False))


def found_areas(members: DataFrame, login_events: DataFrame) -> DataFrame:
    """The city and area where each member without an area logs in on the most days.

    Only logins in the member's province count, and only those in the member's city if it is known. Of
    places with equally many days, the one used last wins, then the first by name. Logins are reduced to one row
    per member and place before they meet the members.
    """
    usable = login_events.filter(non_empty("area") & F.col("city").isNotNull() & ~F.col("city").isin(BAD_CITIES))
    places = usable.groupBy("user_id", "province", "city", "area").agg(
        F.count_distinct(F.to_date("login_time")).alias("login_days"), F.max("login_time").alias("latest"))
    incomplete = members.filter(lacks_area()).select("user_id", "province", F.when(non_empty("city"), F.col("city")).alias("known_city"))
    fitting = places.join(incomplete, ["user_id", "province"]).filter(F.col("known_city").isNull() | (F.col("known_city") == F.col("city")))
    best = Window.partitionBy("user_id").orderBy(F.desc("login_days"), F.desc("latest"), "city", "area")
    return fitting.withColumn("_place", F.row_number().over(best)).filter("_place = 1").select("user_id", "province", "city", "area", "login_days")


def with_found_areas(members: DataFrame, found: DataFrame) -> DataFrame:
    """``members`` with the found cities and areas where the area is missing; all else stays as it is."""
    place = found.select("user_id", F.struct("city", "area").alias("_found"))
    use = lacks_area() & F.col("_found").isNotNull()
    filled = {c: F.when(use, F.col("_found")[c]).otherwise(F.col(c)) for c in ("city", "area")}
    return members.join(place, "user_id", "left").withColumns(filled).select(*members.columns)
