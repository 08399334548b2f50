"""Every query that has a reference statement returns exactly what DuckDB returns for it."""

import pytest

from apptrail import operators, plans
from apptrail.plans import reports, runs

from conftest import data_dir
from helpers import duck_rows, rows

# Queries whose result can legitimately be empty on the small data.
MAY_BE_EMPTY = {"recommend_topics_warm", "recommend_articles_warm", "qa_daily_volume", "user_question_counts",
                "new_user_modules", "module_retention", "page_funnel", "dwell_outliers", "recommend_questions_warm",
                "recommend_questions_cold", "continuous_active_users", "lost_users", "loyal_users", "home_only_users",
                "module_retention_job"}
SCALES = ["sf0.001", "sf0.01", "odd"]


def _check(spark, name, scale, statement):
    root = data_dir(scale)
    fn = getattr(reports, name, None) or getattr(runs, name)
    got = fn(spark, root)
    cols, want = duck_rows(root, statement)
    assert got.columns == cols
    assert rows(got) == want
    if scale == "sf0.01" and name not in MAY_BE_EMPTY:
        assert sum(want.values()) > 0


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", operators.reference_sql_names())
def test_report_matches_reference(spark, name, scale):
    _check(spark, name, scale, operators.reference_sql(name))


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", plans.reference_sql_names())
def test_job_matches_reference(spark, name, scale):
    _check(spark, name, scale, plans.reference_sql(name))
