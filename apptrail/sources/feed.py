"""The captured message feed: login lines for the heat map and routed request-log clicks.

Every function here is a stateless projection or filter, so the same code runs on a batch
DataFrame of the feed table and on a streaming DataFrame read from Kafka or from a file replay.
Records are identified by ``(topic, kafka_partition, kafka_offset)``; redelivered copies share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apptrail.functions.timecols import parse_ts, wall_clock_hour

FEED_KEY = ["topic", "kafka_partition", "kafka_offset"]

# Cities that the login feed writes when the device could not resolve one: empty, the text
# "null", and a mis-decoded name made of two U+FFFD replacement characters, with or without "e".
BAD_CITIES = ["", "null", "\ufffd\ufffd", "\ufffd\ufffde"]

LOGIN_FIELDS = [
    "user_id", "login_time", "device", "screen", "network",
    "province", "city", "area", "street", "lng", "lat",
]

# Request routes: (kind, number of quoted fields, literal text the URL field must contain).
ACCESS_ROUTES = [
    ("article", 16, "/v1/getAdv"),
    ("question", 16, "/api/v1/getAllOtherAnswerInfo"),
    ("topic", 15, "/api/v2/topics/my/"),
]
TOPIC_URL_PREFIX_LEN = len("/api/v2/topics/my/")


def records(feed: DataFrame, topic: str) -> DataFrame:
    """One row per record of ``topic``; redelivered copies collapse to one."""
    return feed.filter(F.col("topic") == topic).dropDuplicates(FEED_KEY)


def strip_ws(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def login_lines(messages: DataFrame) -> DataFrame:
    """Split login messages into their ``\\n``-separated lines and clean them.

    Keeps lines of exactly 11 comma-separated fields with a network and a usable city. Nothing
    is aggregated; a message carrying the same line twice yields it twice.
    """
    line = F.explode(F.split("value", "\n", -1)).alias("line")
    fields = F.split("line", ",", -1)
    f = [F.get(fields, i) for i in range(len(LOGIN_FIELDS))]
    return (
        messages.select("kafka_partition", "kafka_offset", line)
        .filter((F.size(fields) == len(LOGIN_FIELDS)) & (f[4] != "") & ~f[6].isin(BAD_CITIES))
        .select(
            "kafka_partition",
            "kafka_offset",
            strip_ws(f[0]).alias("user_id"),
            parse_ts(f[1]).alias("login_time"),
            *[f[i].alias(LOGIN_FIELDS[i]) for i in range(2, 9)],
            f[9].try_cast("double").alias("lng"),
            f[10].try_cast("double").alias("lat"),
        )
    )


def login_geo_feed(feed: DataFrame) -> DataFrame:
    """Cleaned login-with-location rows for the heat map, from the whole feed."""
    return login_lines(records(feed, "login")).drop("kafka_partition", "kafka_offset")


def route_requests(messages: DataFrame) -> DataFrame:
    """Route request records to article, question or topic clicks.

    Fields are separated by the three characters ``","``. URL patterns match literally. Records with
    an empty user, or an item id that is not an integer, are dropped.
    """
    fields = F.split("value", '","', -1)
    n = F.size(fields)
    url = F.get(fields, 4)
    kind = None
    for name, count, pattern in ACCESS_ROUTES:
        cond = (n == count) & url.contains(pattern)
        kind = F.when(cond, F.lit(name)) if kind is None else kind.when(cond, F.lit(name))
    last = F.get(fields, 15)
    item_text = F.when(
        F.col("kind") == "topic", F.substr(url, F.lit(TOPIC_URL_PREFIX_LEN + 1))
    ).otherwise(F.substring(last, F.lit(1), F.length(last) - 1))
    return (
        messages.select("kafka_partition", "kafka_offset", "value", kind.alias("kind"))
        .filter(F.col("kind").isNotNull())
        .select(
            "kind",
            F.get(fields, 7).alias("user_id"),
            item_text.try_cast("bigint").alias("item_id"),
            parse_ts(F.get(fields, 6)).alias("click_ts"),
            "kafka_partition",
            "kafka_offset",
        )
        .filter((F.col("user_id") != "") & F.col("item_id").isNotNull())
    )


def access_log_events(feed: DataFrame) -> DataFrame:
    """Article, question and topic clicks from the request log, one row per routed record.

    Redelivered copies are identical, so they collapse after routing: only clicks are shuffled, not the text
    of every request, and filters on the result apply before that.
    """
    return route_requests(feed.filter(F.col("topic") == "access")).distinct()


def topic_view_log(feed: DataFrame) -> DataFrame:
    return access_log_events(feed).filter(F.col("kind") == "topic").select(
        "user_id", F.col("item_id").alias("topic_id"), F.col("click_ts").alias("view_ts"),
        "kafka_partition", "kafka_offset",
    )


def question_view_log(feed: DataFrame) -> DataFrame:
    return access_log_events(feed).filter(F.col("kind") == "question").select(
        "user_id", F.col("item_id").alias("question_id"), F.col("click_ts").alias("view_ts"),
        "kafka_partition", "kafka_offset",
    )


def login_heatmap_grid(feed: DataFrame, cell_degrees: float = 0.01) -> DataFrame:
    """Logins and distinct users per hour and grid cell of ``cell_degrees`` longitude and latitude.

    Cells are numbered ``floor(coordinate / cell_degrees)``; lines without a time or a position are
    left out. This is the aggregate a heat map draws from the cleaned login lines.
    """
    rows = login_geo_feed(feed).filter(
        F.col("login_time").isNotNull() & F.col("lng").isNotNull() & F.col("lat").isNotNull()
        & ~F.isnan("lng") & ~F.isnan("lat")
    )
    # Divided as decimals: a double just below a cell's edge would fall into the cell before.
    cell = lambda c: F.floor(F.col(c).cast("decimal(18,9)") / F.lit(str(cell_degrees)).cast("decimal(18,9)")).cast("bigint")
    return rows.groupBy(
        wall_clock_hour("login_time").alias("hour"),
        cell("lng").alias("lng_cell"),
        cell("lat").alias("lat_cell"),
    ).agg(F.count(F.lit(1)).alias("logins"), F.count_distinct("user_id").alias("users"))
