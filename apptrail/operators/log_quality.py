"""Daily audit of the raw logs: what arrived, what was unusable, and what came too late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apptrail.functions.timecols import as_date
from apptrail.sources.logs import page_log_reject_reason, parse_session_lines, typed_page_views

COUNTS = ("row_count", "rejected", "users", "repeated", "bad_time", "negative", "missed")


def _audit(rows: DataFrame, source: str, first, last) -> DataFrame:
    """Counts per file day of ``rows``: ``log_date``, ``user_id``, ``enter_ts``, ``exit_ts``, ``reject_reason`` and ``digest``.

    Plain counts are summed up where the rows are read. Only what tells users and rows apart is shuffled, each on its own, so
    a busy account is spread over all tasks. Late rows belong to the day they began on, whose reports ran without them,
    however late their file is.
    """
    kept, day = F.col("reject_reason").isNull(), F.to_date("enter_ts")
    late = kept & day.between(F.lit(first), F.lit(last)) & (F.col("log_date") > day)
    counts = rows.groupBy("log_date", F.when(late, day).alias("late_for")).agg(
        F.count("*").alias("row_count"),
        F.count_if(~kept).alias("rejected"),
        F.count_if(kept & (F.col("enter_ts").isNull() | F.col("exit_ts").isNull())).alias("bad_time"),
        F.count_if(kept & (F.col("exit_ts") < F.col("enter_ts"))).alias("negative"),
    )
    plain, none = ["row_count", "rejected", "bad_time", "negative"], F.lit(0).cast("long")
    of_file = F.struct(F.col("log_date").alias("report_date"), *plain, none.alias("missed"))
    of_late_day = F.struct(F.col("late_for").alias("report_date"), *[none.alias(c) for c in plain], F.col("row_count").alias("missed"))
    per_day = counts.select(F.inline(F.array(of_file, of_late_day))).groupBy("report_date").agg(*[F.sum(c).alias(c) for c in [*plain, "missed"]])
    different = rows.filter(F.col("log_date") <= F.lit(last)).groupBy(F.col("log_date").alias("report_date")).agg(
        F.count_distinct(F.when(kept, F.col("user_id"))).alias("users"), F.count_distinct(F.when(kept, F.col("digest"))).alias("different"))
    days = rows.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("report_date"))
    counted = days.join(per_day, "report_date", "left").join(different, "report_date", "left")
    counted = counted.withColumn("repeated", F.col("row_count") - F.col("rejected") - F.col("different"))
    return counted.select(F.lit(source).alias("source"), "report_date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS])


def log_quality(page_hits: DataFrame, session_lines: DataFrame, start, end) -> DataFrame:
    """One row per raw log and day of ``[start, end]``, with zeros for a day whose file is missing.

    A row is set aside for the same reasons as when the logs are loaded. The other counts are of usable rows:
    distinct users, rows that repeat another one in every column, rows without two readable times, rows that
    end before they begin, and rows that arrived in a later file than the day they began on.
    """
    first, last = as_date(start), as_date(end)
    # Only later files can hold rows of these days or of earlier ones that are missed.
    hits = page_hits.filter(F.col("log_date") >= F.lit(first))
    # JSON text replaces broken characters; user ids that differ in these alone still make different rows.
    digest = F.unhex(F.md5(F.concat(F.to_json(F.struct(*page_hits.columns)), "user_id")))
    views = typed_page_views(hits.withColumn("digest", digest)).withColumn("reject_reason", page_log_reject_reason())
    sessions = parse_session_lines(session_lines.filter(F.col("log_date") >= F.lit(first))).withColumn("digest", F.unhex(F.md5("line")))
    return _audit(views, "page_hits", first, last).union(_audit(sessions, "session_lines", first, last))
