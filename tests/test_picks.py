"""Users and items that meet in blocks: right lists, and no shuffle of what they make together."""

import datetime as dt

import pytest
from apptrail.operators import recommend, slope_one
from tests.helpers import POSTS, rows, ts

D = "2024-03-01"
STATE = "user_id string, tag string, updated_at timestamp_ntz, state string, prev_ts timestamp_ntz"
READS = "kind string, user_id string, item_id bigint, read_at timestamp_ntz"
NOON = ts("2024-02-29 12:00:00")


def day(n):
    return dt.datetime(2024, 2, n)


def shuffles_last(df):
    """Whether rows are shuffled after users and items have met."""
    plan = df._jdf.queryExecution().sparkPlan().toString() + df._jdf.queryExecution().executedPlan().toString()
    return "MapInArrow" not in plan or "Exchange" in plan[plan.index("AdaptiveSparkPlan"):].split("MapInArrow")[0]


def test_questions_of_a_first_and_a_repeat_visit_come_once_without_a_shuffle(spark):
    posts = spark.createDataFrame([(1, "question", None, "u", None, "", "p.png", day(1), day(20))] + [
        (10 + i, "answer", 1, "u", None, "", None, day(20), day(20)) for i in range(5)], POSTS)
    visits = spark.createDataFrame([("a", "qa", NOON, "cold", None), ("a", "qa", NOON, "warm", day(10)), ("b", "qa", NOON, "warm", day(20))], STATE)
    found = recommend.question_candidates_from_visits(visits, posts, D, 40, 5, "both")
    assert [tuple(r) for r in found.collect()] == [("a", 1, day(1))]
    assert not shuffles_last(recommend.recommend_questions_warm(visits, posts))


def test_article_candidates_are_not_shuffled(spark):
    posts = spark.createDataFrame([(i, "article", None, "u", "art;sport", "", None, day(i), None) for i in (1, 2, 3)], POSTS)
    state = spark.createDataFrame([("a", "art", NOON, "cold", None), ("a", "sport", NOON, "cold", None), ("b", "art", NOON, "warm", day(2))], STATE)
    reads = spark.createDataFrame([("article", "a", 3, day(5)), ("topic", "a", 1, day(5))], READS)
    found = recommend.article_candidates_from_state(state, posts, reads, D, 50, "both")
    assert rows(found.select("user_id", "article_id")) == {("a", 1): 1, ("a", 2): 1, ("b", 3): 1}
    assert not shuffles_last(found)


@pytest.mark.parametrize("predict, dog", [(slope_one.slope_one_weighted, (2 * 4.5 + 1.0) / 3), (slope_one.slope_one_unweighted, 2.75)])
def test_predictions_are_not_shuffled(spark, predict, dog):
    pairs = spark.createDataFrame([(1, 2, 2, 1.5), (1, 3, 1, -1.0), (2, 1, 2, -1.5), (3, 1, 1, 1.0)], "item_i bigint, item_j bigint, freq bigint, dev double")
    ratings = spark.createDataFrame([("a", 2, 3.0), ("a", 3, 2.0), ("b", 4, 5.0)], "user_id string, item_id bigint, rating double")
    for most in (1, 100):
        found = predict(ratings, pairs, most)
        assert rows(found) == rows(spark.createDataFrame([("a", 1, dog, False), ("a", 2, 3.0, True), ("a", 3, 2.0, True), ("b", 4, 5.0, True)],
                                                         "user_id string, item_id bigint, prediction double, known boolean"))
    assert not shuffles_last(found)
