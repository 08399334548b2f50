"""Jobs and streams over a folder of tables, each callable as ``fn(spark, root, **params)``.

They write to the application store (``store.store_root``: ``apptrail.store.dir`` or the
cluster's ``spark.checkpoint.dir``, one sub-store per input folder) and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apptrail import DEFAULT_AS_OF
from apptrail.plans import jobs
from apptrail.plans.store import has_table, store_root
from apptrail.sources.feed import login_geo_feed
from apptrail.sources.tables import read_table
from apptrail.streaming import feeds, recommender


def _store(spark, root):
    return store_root(spark, root)


def daily_usage_job(spark, root, as_of=DEFAULT_AS_OF):
    return jobs.daily_usage_job(spark, root, _store(spark, root), as_of)


def daily_time_job(spark, root, as_of=DEFAULT_AS_OF):
    return jobs.daily_time_job(spark, root, _store(spark, root), as_of)


def weekly_activity_job(spark, root, as_of=DEFAULT_AS_OF):
    return jobs.weekly_activity_job(spark, root, _store(spark, root), as_of)


def area_module_job(spark, root, as_of=DEFAULT_AS_OF, cap=1800):
    return jobs.area_module_job(spark, root, _store(spark, root), as_of, cap)


def page_exit_job(spark, root, as_of=DEFAULT_AS_OF, gap=60):
    return jobs.page_exit_job(spark, root, _store(spark, root), as_of, gap)


def page_conversion_job(spark, root, as_of=DEFAULT_AS_OF):
    return jobs.page_conversion_job(spark, root, _store(spark, root), as_of)


def page_traffic_backfill(spark, root, start="2023-12-01", end="2024-02-29"):
    return jobs.page_traffic_backfill(spark, root, _store(spark, root), start, end)


def log_quality_job(spark, root, start="2023-12-01", end="2024-02-29"):
    return jobs.log_quality_job(spark, root, _store(spark, root), start, end)


def member_area_repair(spark, root):
    return jobs.member_area_repair(spark, root, _store(spark, root))


def module_retention_job(spark, root, as_of=DEFAULT_AS_OF):
    return jobs.module_retention_job(spark, root, _store(spark, root), as_of)


def retention_matrix_job(spark, root, start="2024-01-30", end="2024-02-29"):
    return jobs.retention_matrix_job(spark, root, _store(spark, root), start, end)


def user_tag_job(spark, root):
    return jobs.user_tag_job(spark, root, _store(spark, root))


def page_log_ingest(spark, root):
    return jobs.page_log_ingest_job(spark, root, _store(spark, root))


def session_log_ingest(spark, root):
    return jobs.session_log_ingest_job(spark, root, _store(spark, root))


def lifetime_bootstrap_job(spark, root, start="2023-12-01", end="2024-02-29", cap=1800):
    return jobs.lifetime_bootstrap_job(spark, root, _store(spark, root), start, end, cap)


def lifetime_merge(spark, root, as_of=DEFAULT_AS_OF, cap=3600):
    return jobs.lifetime_merge_job(spark, root, _store(spark, root), as_of, cap)


def lifetime_daily_replay(spark, root, start="2023-12-01", end="2024-03-01", cap=1800):
    return jobs.lifetime_daily_replay(spark, root, _store(spark, root), start, end, cap)


def article_recommend_batch(spark, root, as_of=DEFAULT_AS_OF, lookback=50):
    return jobs.article_recommend_batch(spark, root, _store(spark, root), as_of, lookback)


def topic_recommend_batch(spark, root, as_of=DEFAULT_AS_OF, lookback=50):
    return jobs.topic_recommend_batch(spark, root, _store(spark, root), as_of, lookback)


def article_recommend_replay(spark, root, start="2024-02-27", end="2024-02-29", lookback=50):
    return jobs.article_recommend_replay(spark, root, _store(spark, root), start, end, lookback)


def _replay_source(spark, root, path, topic, records_per_file=20_000):
    """Stage a topic of the captured feed at ``path`` as offset-ordered files and stream them back, as a subscription to that
    topic alone would give them. Records captured since the last call are staged as further files. Each stream has a folder of
    its own, so streams can run side by side."""
    feeds.stage_replay(read_table(spark, root, "message_feed").filter(F.col("topic") == topic), path, records_per_file)
    return feeds.read_feed_stream(spark, "replay", path, max_per_trigger=1)


def login_heatmap_stream(spark, root) -> DataFrame:
    """Run the heat-map collector over the replayed feed until caught up; return the sink table."""
    store = _store(spark, root)
    sink = f"{store}/login_heatmap"
    query = feeds.login_heatmap_stream(_replay_source(spark, root, f"{store}/feed_replay/login_heatmap", "login"), sink, f"{store}/_checkpoints/login_heatmap")
    query.awaitTermination()
    return spark.read.schema(login_geo_feed(read_table(spark, root, "message_feed")).schema).parquet(sink)


def view_log_stream(spark, root) -> DataFrame:
    """Run the view-log collector over the replayed feed; return both view tables, tagged by kind."""
    store = _store(spark, root)
    topics, questions = f"{store}/topic_views", f"{store}/question_views"
    query = feeds.view_log_stream(_replay_source(spark, root, f"{store}/feed_replay/view_log", "access"), topics, questions, f"{store}/_checkpoints/view_log")
    query.awaitTermination()
    parts = []
    for kind, table in (("topic", topics), ("question", questions)):
        if has_table(spark, table):
            parts.append(feeds.read_views(spark, table).withColumn("kind", F.lit(kind)))
    cols = ["kind", "user_id", "item_id", "view_ts", "kafka_partition", "kafka_offset"]
    if not parts:
        return spark.createDataFrame([], "kind string, user_id string, item_id bigint, view_ts timestamp_ntz, "
                                         "kafka_partition int, kafka_offset bigint")
    out = parts[0].select(*cols)
    for p in parts[1:]:
        out = out.unionByName(p.select(*cols))
    return out


def _recommendation_stream(spark, root, kind, as_of):
    store = f"{_store(spark, root)}/stream_{kind}"
    query = recommender.recommendation_stream(
        _replay_source(spark, root, f"{store}/feed_replay", "access"), lambda name: read_table(spark, root, name), store,
        f"{store}/_checkpoint", as_of, kinds=(kind,))
    query.awaitTermination()
    return recommender.published_rows(spark, store).drop("batch_id", "created_at", "publish_date")


def article_recommend_stream(spark, root, as_of=DEFAULT_AS_OF):
    return _recommendation_stream(spark, root, "article", as_of)


def topic_recommend_stream(spark, root, as_of=DEFAULT_AS_OF):
    return _recommendation_stream(spark, root, "topic", as_of)


def question_recommend_stream(spark, root, as_of=DEFAULT_AS_OF):
    return _recommendation_stream(spark, root, "question", as_of)
