"""Readers and writers at the edges: raw text logs, dated log folders, Hive, JDBC and text export.

The operators work on DataFrames; these functions only get data in and out. Raw logs are read as
text and split with the same rules as the stored tables (``sources.logs``). JDBC reads are
partitioned on a numeric or date column when one is given, so a large table is fetched by many
tasks instead of one connection; writes use batched inserts per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.functions.timecols import as_date, parse_ts
from apptrail.sources.logs import MAX_USER_ID_LENGTH

PAGE_FIELDS = ["user_id", "page_name", "function_name", "enter_time", "exit_time"]


def read_page_log_text(spark: SparkSession, paths, max_id_len: int | None = None) -> DataFrame:
    """Comma-separated page-view lines (user, page, function, enter, exit) as typed rows.

    Trailing commas are stripped before the fields are counted; a line is valid with exactly five
    fields (and, when ``max_id_len`` is given, a user id of at most that many characters). Invalid
    lines keep their text and get a ``reject_reason``.
    """
    lines = spark.read.text(paths)
    fields = F.split(F.regexp_replace("value", ",+$", ""), ",", -1)
    reason = F.when(F.size(fields) != len(PAGE_FIELDS), F.lit("field_count"))
    if max_id_len is not None:
        reason = reason.when(F.length(F.get(fields, 0)) > max_id_len, F.lit("long_user"))
    return lines.select(
        F.col("value").alias("line"),
        *[F.when(reason.isNull(), F.get(fields, i)).alias(name) for i, name in enumerate(PAGE_FIELDS)],
        reason.alias("reject_reason"),
    ).withColumn("enter_ts", parse_ts("enter_time")).withColumn("exit_ts", parse_ts("exit_time"))


def read_session_log_text(spark: SparkSession, paths, max_id_len: int | None = MAX_USER_ID_LENGTH) -> DataFrame:
    """App-session lines from text files, split like the stored ``session_lines`` table."""
    from apptrail.sources.logs import parse_session_lines
    lines = spark.read.text(paths).select(F.lit(None).cast("date").alias("log_date"), F.col("value").alias("line"))
    return parse_session_lines(lines, max_id_len)


def read_log(spark: SparkSession, paths, layout: str, max_id_len: int | None = None) -> DataFrame:
    """Raw comma-separated log files of the given ``layout``: ``"page"`` (five fields) or
    ``"session"`` (six fields)."""
    if layout == "page":
        return read_page_log_text(spark, paths, max_id_len)
    if layout == "session":
        return read_session_log_text(spark, paths, max_id_len)
    raise ValueError("layout must be 'page' or 'session'")


def read_log_window(spark: SparkSession, root: str, as_of, days: int = 1, platform: str | None = None,
                    date_col: str = "log_date") -> DataFrame:
    """A log stored partitioned by ``log_date`` (and ``platform``): only the partitions of
    ``[D-days, D)`` and the given platform are listed and read."""
    end = as_date(as_of)
    start = end - dt.timedelta(days=days)
    df = spark.read.parquet(root).filter((F.col(date_col) >= F.lit(start)) & (F.col(date_col) < F.lit(end)))
    if platform is not None:
        df = df.filter(F.col("platform") == platform)
    return df


def read_hive_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None, fetchsize: int = 10000) -> DataFrame:
    """A database table; split into ``num_partitions`` range reads on ``partition_column``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetchsize)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batchsize: int = 1000, num_partitions: int | None = None) -> None:
    """Append rows with batched inserts, one connection per task (at most ``num_partitions``)."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table).option("batchsize", batchsize)
    if num_partitions is not None:
        writer = writer.option("numPartitions", num_partitions)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def append_table(df: DataFrame, name: str) -> None:
    """Insert into an existing metastore table by position.

    In a partitioned table the rows replace the partitions they fall in, so a rerun of a day leaves no
    second copy; other partitions stay. Rows of an unpartitioned table are appended.
    """
    partitioned = any(c.isPartition for c in df.sparkSession.catalog.listColumns(name))
    # Only the session setting governs inserts into a stored table; the writer option is ignored there.
    conf, mode = df.sparkSession.conf, "spark.sql.sources.partitionOverwriteMode"
    before = conf.get(mode)
    conf.set(mode, "dynamic")
    try:
        df.write.insertInto(name, overwrite=partitioned)
    finally:
        conf.set(mode, before)


def export_text(df: DataFrame, path: str, sep: str = ",") -> None:
    """Dump rows as delimited text files for people and older tools."""
    df.write.mode("errorifexists").option("sep", sep).option("header", "true").csv(path)


def apply_updates(target: DataFrame, updates: DataFrame, keys, assign=(), add=()) -> DataFrame:
    """Update ``target`` rows by key: columns in ``assign`` take the update's value, columns in
    ``add`` are incremented by it. Updates without a matching target row are ignored, and
    target rows without an update are unchanged. Several updates of one key add up; of their assigned
    values the largest counts. An update may set a column to NULL."""
    keys = list(keys)
    upd = updates.groupBy(*keys).agg(
        F.lit(True).alias("_updated"), *[F.max(c).alias(f"_u_{c}") for c in assign], *[F.sum(c).alias(f"_u_{c}") for c in add])
    joined = target.join(upd, keys, "left")
    cols = []
    for c in target.columns:
        if c in assign:
            cols.append(F.when(F.col("_updated"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c))
        elif c in add:
            cols.append((F.col(c) + F.coalesce(F.col(f"_u_{c}"), F.lit(0))).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)
