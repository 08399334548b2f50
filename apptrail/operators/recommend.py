"""Tag-based recommendations of articles, topics and questions.

A day's clicks become interest events (one per tag of the clicked item). Each event is *cold*
when the user never showed that interest before, and *warm* otherwise, with the time of the
previous one; stored interests count as earlier events. Cold interests get the recent items
whose tags contain the interest, warm ones only items created since the previous interest; items
the user already read are removed. Candidates are then published as one item row per newly
published item and one audience row per (item, user).

Clicks of one batch are ordered per (user, tag) with ``with_neighbour``, split by hour, so the
"previous event" of a burst of clicks is exact without putting a hot user in one task. Tag
matching is the substring equi-join of ``functions.matching``, and ``functions.picks`` brings users and items together.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apptrail.functions.lineage import cut_lineage
from apptrail.functions.matching import substring_matches
from apptrail.functions.picks import pick_items
from apptrail.functions.sequence import with_neighbour
from apptrail.functions.timecols import as_date, day_window, in_window, ntz, wall_clock_hour
from apptrail.sources.feed import access_log_events, question_view_log

EVENT_COLUMNS = ["user_id", "tag", "level", "updated_at", "kafka_partition", "kafka_offset"]
QA_TAG = "qa"
RECOMMEND_TYPE = {"article": 1, "topic": 0, "question": 0}


def _clicks(feed: DataFrame, kind: str, as_of) -> DataFrame:
    start, end = day_window(as_of, 1)
    return access_log_events(feed).filter((F.col("kind") == kind) & in_window("click_ts", start, end))


def _split_tags(text: Column, sep: str) -> Column:
    """Distinct non-empty parts, untrimmed and case kept."""
    return F.array_distinct(F.filter(F.split(text, sep, -1), lambda x: x != ""))


def _events(clicks: DataFrame, tags: Column) -> DataFrame:
    return clicks.select(
        "user_id", F.explode(tags).alias("tag"), F.lit(1).alias("level"),
        F.col("click_ts").alias("updated_at"), "kafka_partition", "kafka_offset",
    )


def interests_from_article_clicks(clicks: DataFrame, posts: DataFrame, as_of, lookback: int = 50) -> DataFrame:
    """One interest event per (article click, distinct tag of the article).

    The article must exist, be created on or after ``D-lookback`` and not after the click.
    """
    articles = posts.filter((F.col("kind") == "article") & (F.col("created_at") >= ntz(as_date(as_of) - dt.timedelta(days=lookback))))
    joined = clicks.join(articles.select(F.col("post_id").alias("item_id"), "tags", "created_at"), "item_id").filter(
        F.col("created_at") <= F.col("click_ts"))
    return _events(joined, _split_tags(F.col("tags"), ";"))


def article_interests(feed: DataFrame, posts: DataFrame, as_of, lookback: int = 50) -> DataFrame:
    """Interest events from yesterday's article clicks."""
    return interests_from_article_clicks(_clicks(feed, "article", as_of), posts, as_of, lookback)


def interests_from_topic_clicks(clicks: DataFrame, posts: DataFrame, talk_groups: DataFrame) -> DataFrame:
    """One interest event per (topic click, distinct keyword of the topic's group)."""
    topics = posts.filter(F.col("kind") == "topic").select(F.col("post_id").alias("item_id"), F.col("parent_id").alias("group_id"))
    joined = clicks.join(topics, "item_id").join(talk_groups.select("group_id", "keywords"), "group_id")
    return _events(joined, _split_tags(F.col("keywords"), " "))


def topic_interests(feed: DataFrame, posts: DataFrame, talk_groups: DataFrame, as_of) -> DataFrame:
    """Keyword interest events from yesterday's topic clicks."""
    return interests_from_topic_clicks(_clicks(feed, "topic", as_of), posts, talk_groups)


def interest_state(events: DataFrame, interest_log: DataFrame, kind: str) -> DataFrame:
    """Mark events cold or warm against stored interests of ``kind`` and earlier events.

    Events of a (user, tag) are ordered by time, then partition and offset. ``prev_ts`` is the
    latest of the stored times and the earlier events' times (it may be later than the event).
    """
    keys = events.select("user_id", "tag").distinct()
    stored = (
        interest_log.filter(F.col("kind") == kind)
        .join(keys, ["user_id", "tag"], "left_semi")
        .groupBy("user_id", "tag")
        .agg(F.max("updated_at").alias("_stored_ts"))
    )
    order = [F.col("updated_at"), F.col("kafka_partition"), F.col("kafka_offset")]
    ordered = with_neighbour(events, ["user_id", "tag"], order, wall_clock_hour("updated_at"),
                             ["updated_at"], "previous")
    prev = F.greatest(F.col("_stored_ts"), F.col("prev_updated_at"))
    return ordered.join(stored, ["user_id", "tag"], "left").select(
        "user_id", "tag", "updated_at", "kafka_partition", "kafka_offset",
        F.when(prev.isNull(), F.lit("cold")).otherwise(F.lit("warm")).alias("state"),
        prev.alias("prev_ts"),
    )


def _reads(item_reads: DataFrame, kind: str) -> DataFrame:
    return item_reads.filter(F.col("kind") == kind).select("user_id", "item_id")


def _filed(matches: DataFrame, item: str) -> DataFrame:
    """Items under each tag that they match, by the time they were created."""
    return matches.select(F.col("tag").alias("topic"), F.col(item).alias("item_id"), F.col("created_at").alias("at"), F.col("created_at").alias("item_time"))


def article_candidates_from_state(state: DataFrame, posts: DataFrame, item_reads: DataFrame, as_of, lookback: int, which: str) -> DataFrame:
    """Articles for ``cold`` events, ``warm`` events, or ``both`` in one pass over the matches."""
    events = state if which == "both" else state.filter(F.col("state") == which)
    floor = ntz(as_date(as_of) - dt.timedelta(days=lookback))
    articles = posts.filter((F.col("kind") == "article") & (F.col("created_at") > floor)).select(
        F.col("post_id").alias("article_id"), "tags", "created_at"
    )
    matches = substring_matches(articles, "article_id", "tags", events.select("tag")).join(articles.drop("tags"), "article_id")
    wants = events.filter(F.col("updated_at").isNotNull() & ((F.col("state") == "cold") | F.col("prev_ts").isNotNull())).select(
        "user_id", F.col("tag").alias("topic"), F.when(F.col("state") != "cold", F.col("prev_ts")).alias("since"), F.col("updated_at").alias("until"))
    picked = pick_items(wants, _filed(matches, "article_id"), _reads(item_reads, "article"))
    return picked.withColumnRenamed("item_id", "article_id")


def recommend_articles_cold(state: DataFrame, posts: DataFrame, item_reads: DataFrame, as_of, lookback: int = 50) -> DataFrame:
    """For cold interests: articles created after ``D-lookback`` and not after the event whose tags
    contain the interest, minus articles the user has read."""
    return article_candidates_from_state(state, posts, item_reads, as_of, lookback, "cold")


def recommend_articles_warm(state: DataFrame, posts: DataFrame, item_reads: DataFrame, as_of, lookback: int = 50) -> DataFrame:
    """As the cold case, for warm interests, and only articles created after the previous interest."""
    return article_candidates_from_state(state, posts, item_reads, as_of, lookback, "warm")


def topic_candidates_from_state(state: DataFrame, posts: DataFrame, talk_groups: DataFrame, item_reads: DataFrame,
                      as_of, lookback: int | None, which: str) -> DataFrame:
    """Topics for ``cold`` events (with the lookback), ``warm`` events (created after the previous
    interest, no lookback), or ``both`` in one pass."""
    events = state if which == "both" else state.filter(F.col("state") == which)
    topics = posts.filter(F.col("kind") == "topic").select(
        F.col("post_id").alias("topic_id"), F.col("parent_id").alias("group_id"), "created_at"
    )
    matches = substring_matches(talk_groups, "group_id", "keywords", events.select("tag")).join(topics, "group_id")
    # Spans are open at their start, so the lookback's first moment is inside.
    floor = F.lit(None) if lookback is None else ntz(as_date(as_of) - dt.timedelta(days=lookback)) - F.expr("INTERVAL 0.000001 SECOND")
    wants = events.filter(F.col("updated_at").isNotNull() & ((F.col("state") == "cold") | (F.col("state") == "warm") & F.col("prev_ts").isNotNull())).select(
        "user_id", F.col("tag").alias("topic"), F.when(F.col("state") == "cold", floor).otherwise(F.col("prev_ts")).alias("since"),
        F.col("updated_at").alias("until"))
    picked = pick_items(wants, _filed(matches, "topic_id"), _reads(item_reads, "topic"))
    return picked.withColumnRenamed("item_id", "topic_id")


def recommend_topics_cold(state, posts, talk_groups, item_reads, as_of, lookback: int = 50) -> DataFrame:
    """For cold keyword interests: topics created on or after ``D-lookback`` and not after the event,
    in groups whose keywords contain the interest, minus topics the user has read."""
    return topic_candidates_from_state(state, posts, talk_groups, item_reads, as_of, lookback, "cold")


def recommend_topics_warm(state, posts, talk_groups, item_reads, as_of) -> DataFrame:
    """For warm keyword interests: matching topics created after the previous interest and not after
    the event; no lookback applies."""
    return topic_candidates_from_state(state, posts, talk_groups, item_reads, as_of, None, "warm")


def question_visits(feed: DataFrame, interest_log: DataFrame, as_of) -> DataFrame:
    """Yesterday's question views as ``qa`` interest events, marked cold or warm per user."""
    start, end = day_window(as_of, 1)
    return _mark_visits(question_view_log(feed).filter(in_window("view_ts", start, end)), interest_log)


def visits_from_question_clicks(clicks: DataFrame, interest_log: DataFrame) -> DataFrame:
    """Routed question clicks as ``qa`` interest events, marked cold or warm per user."""
    views = clicks.select("user_id", F.col("item_id").alias("question_id"), F.col("click_ts").alias("view_ts"),
                          "kafka_partition", "kafka_offset")
    return _mark_visits(views, interest_log)


def _mark_visits(views: DataFrame, interest_log: DataFrame) -> DataFrame:
    stored = (
        interest_log.filter((F.col("kind") == "question") & (F.col("tag") == QA_TAG))
        .join(views.select("user_id").distinct(), "user_id", "left_semi")
        .groupBy("user_id")
        .agg(F.max("updated_at").alias("_stored_ts"))
    )
    order = [F.col("view_ts"), F.col("kafka_partition"), F.col("kafka_offset")]
    ordered = with_neighbour(views, ["user_id"], order, wall_clock_hour("view_ts"), ["view_ts"], "previous")
    prev = F.greatest(F.col("_stored_ts"), F.col("prev_view_ts"))
    return ordered.join(stored, "user_id", "left").select(
        "user_id", F.lit(QA_TAG).alias("tag"), "view_ts", "kafka_partition", "kafka_offset",
        F.when(prev.isNull(), F.lit("cold")).otherwise(F.lit("warm")).alias("state"),
        prev.alias("prev_ts"),
    )


def _pictured_questions(posts: DataFrame) -> DataFrame:
    return posts.filter(
        (F.col("kind") == "question") & F.col("picture").isNotNull() & (F.col("picture") != "")
    ).select(F.col("post_id").alias("question_id"), "created_at", "updated_at")


def question_candidates_from_visits(visits: DataFrame, posts: DataFrame, as_of, lookback: int, min_answers: int, which: str) -> DataFrame:
    """Questions for ``cold`` visits, ``warm`` visits, or ``both``, each user's questions once."""
    wants, filed = [], []
    pictured = _pictured_questions(posts)
    if which != "warm":
        floor = ntz(as_date(as_of) - dt.timedelta(days=lookback))
        answers = (
            posts.filter((F.col("kind") == "answer") & (F.col("updated_at") > floor))
            .groupBy(F.col("parent_id").alias("question_id"))
            .agg(F.count(F.lit(1)).alias("_answers"))
            .filter(F.col("_answers") >= min_answers)
        )
        filed.append(pictured.join(answers, "question_id", "left_semi").select(F.lit("hot").alias("topic"), "question_id", F.col("created_at").alias("at"), "created_at"))
        wants.append(visits.filter(F.col("state") == "cold").select("user_id", F.lit("hot").alias("topic"), F.lit(None).cast("timestamp_ntz").alias("since")))
    if which != "cold":
        filed.append(pictured.select(F.lit("updated").alias("topic"), "question_id", F.col("updated_at").alias("at"), "created_at"))
        # Only a user's earliest previous visit matters: later ones select subsets.
        wants.append(visits.filter((F.col("state") == "warm") & F.col("prev_ts").isNotNull()).groupBy("user_id").agg(
            F.min("prev_ts").alias("since")).select("user_id", F.lit("updated").alias("topic"), "since"))
    items = reduce(DataFrame.unionByName, filed).select("topic", F.col("question_id").alias("item_id"), "at", F.col("created_at").alias("item_time"))
    picked = pick_items(reduce(DataFrame.unionByName, wants).distinct().withColumn("until", F.lit(None)), items)
    return picked.withColumnRenamed("item_id", "question_id")


def recommend_questions_cold(visits: DataFrame, posts: DataFrame, as_of, lookback: int = 40, min_answers: int = 5) -> DataFrame:
    """First-time Q&A visitors get every hot question: pictured, with at least ``min_answers``
    answers updated after ``D-lookback``. Read questions are not excluded."""
    return question_candidates_from_visits(visits, posts, as_of, lookback, min_answers, "cold")


def recommend_questions_warm(visits: DataFrame, posts: DataFrame) -> DataFrame:
    """Repeat Q&A visitors get pictured questions updated strictly after their previous visit, however long ago it was."""
    return question_candidates_from_visits(visits, posts, None, 0, 0, "warm")


def publish_recommendations(candidates: DataFrame, published_log: DataFrame, as_of, kind: str, unique: bool = False) -> DataFrame:
    """Item rows for items not yet published since ``D-1`` 00:00, and audience rows per (item, user).

    ``candidates`` has ``user_id``, ``item_id`` and ``item_time``. For topics and questions only
    item rows (``opt_type = 0``) of the log block a new item row. ``unique`` says that no candidate comes twice, as from the functions
    above; they then need no shuffle to become audience rows.
    """
    return new_item_rows(candidates, published_log, as_of, kind).unionByName(audience_rows(candidates, kind, unique))


def new_item_rows(candidates: DataFrame, published_log: DataFrame, as_of, kind: str) -> DataFrame:
    """The item rows of ``publish_recommendations``. Its audience rows will do as ``candidates``, so a job that has stored
    those need not find them again."""
    since, _ = day_window(as_of, 1)
    blocking = published_log.filter((F.col("kind") == kind) & (F.col("created_at") >= ntz(since)))
    if kind in ("topic", "question"):
        blocking = blocking.filter(F.col("opt_type") == 0)
    return (
        candidates.select("item_id", "item_time").distinct()
        .join(blocking.select("item_id").distinct(), "item_id", "left_anti")
        .select(F.lit(kind).alias("kind"), "item_id", F.col("item_id").cast("string").alias("audience_id"),
                F.lit(0).alias("opt_type"), F.lit(RECOMMEND_TYPE.get(kind, 0)).alias("recommend_type"), "item_time")
    )


def audience_rows(candidates: DataFrame, kind: str, unique: bool = False) -> DataFrame:
    """The audience rows of ``publish_recommendations``."""
    pairs = candidates.select("item_id", "user_id", "item_time")
    return (pairs if unique else pairs.distinct()).select(
        F.lit(kind).alias("kind"), "item_id", F.col("user_id").alias("audience_id"),
        F.lit(1).alias("opt_type"), F.lit(RECOMMEND_TYPE.get(kind, 0)).alias("recommend_type"), "item_time",
    )


def article_candidates(feed, posts, interest_log, item_reads, as_of, lookback: int = 50) -> DataFrame:
    """Cold and warm article candidates for the day's clicks, as ``(user_id, item_id, item_time)``."""
    state = cut_lineage(interest_state(article_interests(feed, posts, as_of, lookback), interest_log, "article"))
    both = article_candidates_from_state(state, posts, item_reads, as_of, lookback, "both")
    return both.withColumnRenamed("article_id", "item_id")


def topic_candidates(feed, posts, talk_groups, interest_log, item_reads, as_of, lookback: int = 50) -> DataFrame:
    """Cold and warm topic candidates for the day's clicks, as ``(user_id, item_id, item_time)``."""
    state = cut_lineage(interest_state(topic_interests(feed, posts, talk_groups, as_of), interest_log, "topic"))
    both = topic_candidates_from_state(state, posts, talk_groups, item_reads, as_of, lookback, "both")
    return both.withColumnRenamed("topic_id", "item_id")


def question_candidates(feed, posts, interest_log, as_of, lookback: int = 40, min_answers: int = 5) -> DataFrame:
    """Cold and warm question candidates for the day's views, as ``(user_id, item_id, item_time)``."""
    visits = cut_lineage(question_visits(feed, interest_log, as_of))
    both = question_candidates_from_visits(visits, posts, as_of, lookback, min_answers, "both")
    return both.withColumnRenamed("question_id", "item_id")


def recommendation_effect_report(published_log: DataFrame, item_reads: DataFrame, feed: DataFrame, days: int = 7) -> DataFrame:
    """Per publish date and kind: how many (item, user) pairs were recommended, and how many of these users opened the item within
    ``days`` times 24 hours after it was first recommended to them that day.

    An opening is a stored read or a click in the request log. A semi-join tells whether there is one, so a
    user who opens an item often adds no rows.
    """
    pairs = published_log.filter(F.col("opt_type") == 1).groupBy(
        F.to_date("created_at").alias("publish_date"), "kind", "item_id", F.col("audience_id").alias("user_id")
    ).agg(F.min("created_at").alias("since"))
    clicks = access_log_events(feed).select("kind", "user_id", "item_id", F.col("click_ts").alias("at"))
    openings = item_reads.select("kind", "user_id", "item_id", F.col("read_at").alias("at")).unionByName(clicks).alias("o")
    in_time = (F.col("at") >= F.col("since")) & (F.col("at") < F.col("since") + F.expr(f"INTERVAL {24 * int(days)} HOUR"))
    same = reduce(and_, [F.col(f"p.{c}") == F.col(f"o.{c}") for c in ("kind", "user_id", "item_id")])
    opened = pairs.alias("p").join(openings, same & in_time, "left_semi")
    count = lambda rows, name: rows.groupBy("publish_date", "kind").agg(F.count(F.lit(1)).alias(name))
    report = count(pairs, "recommended").join(count(opened, "opened"), ["publish_date", "kind"], "left")
    opened = F.coalesce("opened", F.lit(0))
    return report.select("publish_date", "kind", "recommended", opened.alias("opened"), (opened / F.col("recommended")).alias("open_rate"))
