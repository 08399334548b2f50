"""Routes of any length that many users take through the app."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apptrail.functions.lineage import cut_lineage

PLACE = ["user_id", "session_start", "step_no"]
STRETCH = 1000


def next_places(places: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """``places`` that the next place of their session follows, with their own number as ``first`` and that place's as ``then``.

    Both come from one shuffle, by stretches of a session. The first place of a stretch also closes the stretch before.
    """
    here = F.floor(F.col("step_no") / stretch)
    both = F.when(F.col("step_no") % stretch == 0, F.array(here, here - 1)).otherwise(F.array(here))
    along = Window.partitionBy("user_id", "session_start", "stretch").orderBy("step_no")
    following = F.lead(F.struct("step_no", "number")).over(along)
    paired = places.select(*PLACE, "number", F.explode(both).alias("stretch")).withColumn("next", following)
    return paired.filter(F.col("next.step_no") == F.col("step_no") + 1).select(*PLACE, F.col("number").alias("first"), F.col("next.number").alias("then"))


def frequent_page_paths(sessions: DataFrame, min_percent: int = 5) -> DataFrame:
    """Paths of two or more pages that at least ``min_percent`` percent of all users took, from numbered session views.

    A path can only be frequent if it is so without its first and without its last page. Paths therefore grow by
    one page at a time: a place where a frequent path starts meets the next place of its session, and only
    places whose longer path is frequent again stay. Places carry a number instead of the path, and sessions are cut
    into stretches, so neither long paths nor an endless session make a task heavy.
    """
    views = cut_lineage(sessions.select(*PLACE, "page_name"))
    least = views.agg(F.count_distinct("user_id")).first()[0] * min_percent

    def frequent(rows: DataFrame, *path: str) -> DataFrame:
        counts = rows.groupBy(*path).agg(F.count_distinct("user_id").alias("users"), F.count("*").alias("times"))
        return counts.filter(F.col("users") * 100 >= least).withColumn("number", F.monotonically_increasing_id())

    known = cut_lineage(frequent(views, "page_name").withColumn("path", F.array("page_name")))
    places = views.join(known.select("page_name", "number"), "page_name").select(*PLACE, "number")
    found = known.filter("false").select("path", "users", "times")
    while True:
        moves = cut_lineage(next_places(places))
        head = known.select(F.col("number").alias("first"), F.col("path").alias("head"))
        tail = known.select(F.col("number").alias("then"), F.element_at("path", -1).alias("page"))
        known = cut_lineage(frequent(moves, "first", "then").join(head, "first").join(tail, "then").withColumn("path", F.concat("head", F.array("page"))))
        if known.isEmpty():
            return found
        found = found.union(known.select("path", "users", "times"))
        places = moves.join(known.select("first", "then", "number"), ["first", "then"]).select(*PLACE, "number")
