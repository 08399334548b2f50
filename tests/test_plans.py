"""Physical plans: no Python UDFs, no Cartesian products or nested-loop joins, scans pruned."""

import pytest

from apptrail.plans import reports

from conftest import data_dir

import inspect

QUERIES = sorted(
    name for name, fn in vars(reports).items()
    if inspect.isfunction(fn) and fn.__module__ == reports.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_stays_in_the_jvm_without_products(spark, name):
    text = plan(getattr(reports, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_scan_reads_only_needed_columns(spark):
    text = plan(reports.network_type_usage(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<user_id:string,login_time:timestamp_ntz,network:string>" in text
    assert "PushedFilters: [IsNotNull(login_time), GreaterThanOrEqual(login_time" in text


def test_page_log_scan_is_limited_to_the_report_days(spark):
    # Plans shorten their filter lists to 100 characters by default.
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    for report in (reports.page_traffic, reports.user_module_weekly, reports.page_exit_rate, reports.page_transitions, reports.user_active_span):
        plan = report(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        assert "GreaterThanOrEqual(enter_time,2024-" in plan and "LessThan(enter_time,2024-03-01" in plan, report.__name__
