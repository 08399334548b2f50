"""Reports over a folder of stored tables, each callable as ``fn(spark, root, **params)``.

``root`` holds one Parquet dataset per table (``page_hits``, ``login_events``, ``members``, ...).
Parameters default to the run date ``D = 2024-03-01`` and the thresholds the app's reports use.
These functions build DataFrames and write no report tables. A few (the recommenders and the
conversion reports) store a small shared intermediate in the checkpoint folder while building,
so the branches that reuse it read it instead of recomputing it (``functions.lineage``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from apptrail import DEFAULT_AS_OF
from apptrail.operators import adoption, lifecycle, navigation, page_paths, recommend, retention, slope_one, tags, time_spent, usage
from apptrail.functions.lineage import cut_lineage
from apptrail.sources import feed, logs
from apptrail.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def network_type_usage(spark, root, as_of=DEFAULT_AS_OF):
    return usage.network_type_usage(_t(spark, root, "login_events"), as_of)


def app_version_usage(spark, root, as_of=DEFAULT_AS_OF):
    return usage.app_version_usage(_t(spark, root, "login_events"), as_of)


def os_version_usage(spark, root, as_of=DEFAULT_AS_OF):
    return usage.os_version_usage(_t(spark, root, "login_events"), as_of)


def page_traffic(spark, root, as_of=DEFAULT_AS_OF):
    return usage.page_traffic(_t(spark, root, "page_hits"), as_of)


def module_usage(spark, root, as_of=DEFAULT_AS_OF):
    return usage.module_usage(_t(spark, root, "page_hits"), _t(spark, root, "page_catalog"), as_of)


def weekly_login_days(spark, root, as_of=DEFAULT_AS_OF):
    return usage.weekly_login_days(_t(spark, root, "login_events"), _t(spark, root, "members"), as_of)


def user_module_weekly(spark, root, as_of=DEFAULT_AS_OF, days=7):
    return usage.user_module_weekly(_t(spark, root, "page_hits"), _t(spark, root, "page_catalog"),
                                    _t(spark, root, "members"), as_of, days)


def user_module_daily(spark, root, as_of=DEFAULT_AS_OF, cap=1800):
    return usage.user_module_daily(_t(spark, root, "page_hits"), _t(spark, root, "page_catalog"),
                                   _t(spark, root, "members"), as_of, cap)


def area_module_usage(spark, root, as_of=DEFAULT_AS_OF, cap=1800):
    return usage.area_module_usage(_t(spark, root, "page_hits"), _t(spark, root, "page_catalog"),
                                   _t(spark, root, "members"), as_of, cap)


def area_module_backfill(spark, root, start="2024-02-01", end="2024-02-29", module="homework", cap=1800):
    return usage.area_module_backfill(_t(spark, root, "page_hits"), _t(spark, root, "page_catalog"),
                                      _t(spark, root, "members"), start, end, module, cap)


def qa_daily_volume(spark, root, as_of=DEFAULT_AS_OF):
    return usage.qa_daily_volume(_t(spark, root, "posts"), as_of)


def user_question_counts(spark, root, as_of=DEFAULT_AS_OF):
    return usage.user_question_counts(_t(spark, root, "posts"), _t(spark, root, "members"), as_of)


def approx_page_uv(spark, root):
    return usage.approx_page_uv(_t(spark, root, "page_hits"))


def approx_dwell_quantiles(spark, root, as_of=DEFAULT_AS_OF):
    return time_spent.approx_dwell_quantiles(_t(spark, root, "page_hits"), _t(spark, root, "page_catalog"), as_of)


def user_session_time(spark, root, start="2024-02-29 00:00:00", end="2024-03-01 00:00:00", cap=1800):
    return time_spent.user_session_time(_t(spark, root, "session_lines"),
                                        dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end), cap)


def stay_time_histogram(spark, root, as_of=DEFAULT_AS_OF, cap=1200, edges=time_spent.DEFAULT_STAY_EDGES):
    return time_spent.stay_time_histogram(_t(spark, root, "session_lines"), as_of, cap, edges)


def page_dwell(spark, root, as_of=DEFAULT_AS_OF):
    return time_spent.page_dwell(_t(spark, root, "page_hits"), as_of)


def dwell_outliers(spark, root, min_seconds=86400):
    return time_spent.dwell_outliers(_t(spark, root, "page_hits"), min_seconds)


def user_active_span(spark, root, as_of=DEFAULT_AS_OF, days=7):
    return time_spent.user_active_span(_t(spark, root, "page_hits"), _t(spark, root, "members"), as_of, days)


def top_module_time(spark, root, as_of=DEFAULT_AS_OF, n=300, cap=1800):
    return time_spent.top_module_time(_t(spark, root, "page_hits"), _t(spark, root, "page_catalog"),
                                      _t(spark, root, "members"), as_of, n, cap)


def continuous_active_users(spark, root, as_of=DEFAULT_AS_OF, days=14):
    return lifecycle.continuous_active_users(_t(spark, root, "login_events"), _t(spark, root, "members"), as_of, days)


def loyal_users(spark, root, as_of=DEFAULT_AS_OF, weeks=12):
    return lifecycle.loyal_users(_t(spark, root, "login_events"), _t(spark, root, "members"), as_of, weeks)


def returning_users(spark, root, as_of=DEFAULT_AS_OF):
    return lifecycle.returning_users(_t(spark, root, "login_events"), _t(spark, root, "members"), as_of)


def lost_users(spark, root, as_of=DEFAULT_AS_OF):
    return lifecycle.lost_users(_t(spark, root, "login_events"), _t(spark, root, "members"), as_of)


def lifecycle_report(spark, root, as_of=DEFAULT_AS_OF, days=14, weeks=12):
    return lifecycle.lifecycle_report(_t(spark, root, "login_events"), _t(spark, root, "members"), as_of, days, weeks)


def lifecycle_trend(spark, root, start="2023-12-01", end="2024-03-01", days=14, weeks=12):
    return lifecycle.lifecycle_trend(_t(spark, root, "login_events"), _t(spark, root, "members"), start, end, days, weeks)


def page_session_paths(spark, root, start="2023-12-01", end="2024-03-01", gap=1800):
    return navigation.page_session_paths(_t(spark, root, "page_hits"), start, end, gap)


def frequent_page_paths(spark, root, start="2023-12-01", end="2024-03-01", gap=1800, min_percent=5):
    return page_paths.frequent_page_paths(page_session_paths(spark, root, start, end, gap), min_percent)


def new_user_modules(spark, root, as_of=DEFAULT_AS_OF):
    return retention.new_user_modules(_t(spark, root, "page_hits"), _t(spark, root, "members"),
                                      _t(spark, root, "page_catalog"), as_of)


def module_retention(spark, root, as_of=DEFAULT_AS_OF, offsets=retention.DEFAULT_OFFSETS):
    return retention.module_retention(_t(spark, root, "page_hits"), _t(spark, root, "members"),
                                      _t(spark, root, "page_catalog"), as_of, offsets)


def retention_matrix(spark, root, start="2024-01-30", end="2024-02-29"):
    return retention.retention_matrix(_t(spark, root, "page_hits"), _t(spark, root, "members"),
                                      _t(spark, root, "page_catalog"), start, end)


def page_exit_rate(spark, root, as_of=DEFAULT_AS_OF, gap=60):
    return navigation.page_exit_rate(_t(spark, root, "page_hits"), as_of, gap)


def home_exit_rate(spark, root, as_of=DEFAULT_AS_OF, gap=60):
    return navigation.home_exit_rate(_t(spark, root, "page_hits"), as_of, gap)


def page_transitions(spark, root, as_of=DEFAULT_AS_OF, days=1, platform=None):
    return navigation.page_transitions(_t(spark, root, "page_hits"), as_of, days, platform)


def page_conversion_android(spark, root, as_of=DEFAULT_AS_OF, days=1):
    return navigation.page_conversion_android(_t(spark, root, "page_hits"), as_of, days)


def page_conversion_ios(spark, root, as_of=DEFAULT_AS_OF, days=1):
    return navigation.page_conversion_ios(_t(spark, root, "page_hits"), as_of, days)


def page_funnel(spark, root, as_of=DEFAULT_AS_OF, days=1, steps=navigation.DEFAULT_FUNNEL):
    return navigation.page_funnel(_t(spark, root, "page_hits"), as_of, days, steps)


def home_only_users(spark, root, as_of=DEFAULT_AS_OF):
    return navigation.home_only_users(_t(spark, root, "page_hits"), as_of)


def page_trail_compare(spark, root, as_of=DEFAULT_AS_OF, target=navigation.DEFAULT_TARGET):
    return navigation.page_trail_compare(_t(spark, root, "page_hits"), as_of, target)


def access_log_events(spark, root):
    return feed.access_log_events(_t(spark, root, "message_feed"))


def topic_view_log(spark, root):
    return feed.topic_view_log(_t(spark, root, "message_feed"))


def question_view_log(spark, root):
    return feed.question_view_log(_t(spark, root, "message_feed"))


def login_geo_feed(spark, root):
    return feed.login_geo_feed(_t(spark, root, "message_feed"))


def user_base_tags(spark, root):
    return tags.user_base_tags(_t(spark, root, "members"), _t(spark, root, "school_links"))


def page_views(spark, root):
    return logs.page_log_ingest(_t(spark, root, "page_hits"))


def sessions(spark, root):
    return logs.session_log_ingest(_t(spark, root, "session_lines"))


def article_interests(spark, root, as_of=DEFAULT_AS_OF, lookback=50):
    return recommend.article_interests(_t(spark, root, "message_feed"), _t(spark, root, "posts"), as_of, lookback)


def topic_interests(spark, root, as_of=DEFAULT_AS_OF):
    return recommend.topic_interests(_t(spark, root, "message_feed"), _t(spark, root, "posts"),
                                     _t(spark, root, "talk_groups"), as_of)


def _interest_events(spark, root, as_of, kind, lookback=50):
    if kind == "topic":
        return topic_interests(spark, root, as_of)
    return article_interests(spark, root, as_of, lookback)


def interest_state(spark, root, as_of=DEFAULT_AS_OF, kind="article"):
    return recommend.interest_state(_interest_events(spark, root, as_of, kind), _t(spark, root, "interest_log"), kind)


def recommend_articles_cold(spark, root, as_of=DEFAULT_AS_OF, lookback=50):
    state = cut_lineage(recommend.interest_state(
        article_interests(spark, root, as_of, lookback), _t(spark, root, "interest_log"), "article"))
    return recommend.recommend_articles_cold(state, _t(spark, root, "posts"), _t(spark, root, "item_reads"), as_of, lookback)


def recommend_articles_warm(spark, root, as_of=DEFAULT_AS_OF, lookback=50):
    state = cut_lineage(recommend.interest_state(
        article_interests(spark, root, as_of, lookback), _t(spark, root, "interest_log"), "article"))
    return recommend.recommend_articles_warm(state, _t(spark, root, "posts"), _t(spark, root, "item_reads"), as_of, lookback)


def recommend_topics_cold(spark, root, as_of=DEFAULT_AS_OF, lookback=50):
    state = cut_lineage(recommend.interest_state(
        topic_interests(spark, root, as_of), _t(spark, root, "interest_log"), "topic"))
    return recommend.recommend_topics_cold(state, _t(spark, root, "posts"), _t(spark, root, "talk_groups"),
                                           _t(spark, root, "item_reads"), as_of, lookback)


def recommend_topics_warm(spark, root, as_of=DEFAULT_AS_OF):
    state = cut_lineage(recommend.interest_state(
        topic_interests(spark, root, as_of), _t(spark, root, "interest_log"), "topic"))
    return recommend.recommend_topics_warm(state, _t(spark, root, "posts"), _t(spark, root, "talk_groups"),
                                           _t(spark, root, "item_reads"), as_of)


def recommend_questions_cold(spark, root, as_of=DEFAULT_AS_OF, lookback=40, min_answers=5):
    visits = recommend.question_visits(_t(spark, root, "message_feed"), _t(spark, root, "interest_log"), as_of)
    return recommend.recommend_questions_cold(visits, _t(spark, root, "posts"), as_of, lookback, min_answers)


def recommend_questions_warm(spark, root, as_of=DEFAULT_AS_OF):
    visits = recommend.question_visits(_t(spark, root, "message_feed"), _t(spark, root, "interest_log"), as_of)
    return recommend.recommend_questions_warm(visits, _t(spark, root, "posts"))


def recommendation_candidates(spark, root, as_of=DEFAULT_AS_OF, kind="article"):
    feed, posts, interest_log = _t(spark, root, "message_feed"), _t(spark, root, "posts"), _t(spark, root, "interest_log")
    if kind == "article":
        return recommend.article_candidates(feed, posts, interest_log, _t(spark, root, "item_reads"), as_of)
    if kind == "topic":
        return recommend.topic_candidates(feed, posts, _t(spark, root, "talk_groups"), interest_log,
                                          _t(spark, root, "item_reads"), as_of)
    return recommend.question_candidates(feed, posts, interest_log, as_of)


def publish_recommendations(spark, root, as_of=DEFAULT_AS_OF, kind="article"):
    return recommend.publish_recommendations(recommendation_candidates(spark, root, as_of, kind),
                                             _t(spark, root, "published_log"), as_of, kind, unique=True)


def _ratings(spark, root):
    """The ratings, stored once for the model and the predictions."""
    return cut_lineage(slope_one.article_ratings(_t(spark, root, "item_reads")))


def slope_one_deviations(spark, root):
    return slope_one.slope_one_deviations(slope_one.article_ratings(_t(spark, root, "item_reads")))


def slope_one_weighted(spark, root):
    ratings = _ratings(spark, root)
    return slope_one.slope_one_weighted(ratings, slope_one.slope_one_deviations(ratings))


def slope_one_unweighted(spark, root):
    ratings = _ratings(spark, root)
    return slope_one.slope_one_unweighted(ratings, slope_one.slope_one_deviations(ratings))


def slope_one_backtest(spark, root, cutoff="2024-02-01"):
    return slope_one.slope_one_backtest(_t(spark, root, "item_reads"), cutoff)


def login_heatmap_grid(spark, root, cell_degrees=0.01):
    return feed.login_heatmap_grid(_t(spark, root, "message_feed"), cell_degrees)


def active_user_trend(spark, root, start="2023-12-01", end="2024-02-29"):
    return adoption.active_user_trend(_t(spark, root, "login_events"), _t(spark, root, "members"), start, end)


def school_activity_report(spark, root, as_of=DEFAULT_AS_OF, days=7):
    return adoption.school_activity_report(_t(spark, root, "school_links"), _t(spark, root, "login_events"), as_of, days)


def recommendation_effect_report(spark, root, days=7):
    return recommend.recommendation_effect_report(_t(spark, root, "published_log"), _t(spark, root, "item_reads"), _t(spark, root, "message_feed"), days)
