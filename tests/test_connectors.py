"""Text-log readers, dated windows, export round trip and keyed updates."""

import datetime as dt
import tempfile

from apptrail.sources import connectors


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_page_log_text_counts_fields_after_trailing_commas(spark):
    folder = _folder()
    with open(f"{folder}/day.log", "w") as out:
        out.write("u1,Home,open,2024-01-30 10:00:00,2024-01-30 10:00:20\n")
        out.write("u1,Home,open,2024-01-30 10:00:00,\n")
        out.write("u2,Home,open,2024-01-30 10:00:00,NaN\n")
        out.write("u3,Home,open\n")
    rows = connectors.read_page_log_text(spark, f"{folder}/day.log").orderBy("line").collect()
    reasons = {r.line: r.reject_reason for r in rows}
    assert reasons["u1,Home,open,2024-01-30 10:00:00,"] == "field_count"
    assert reasons["u3,Home,open"] == "field_count"
    good = {r.user_id: r.exit_ts for r in rows if r.reject_reason is None}
    assert good == {"u1": dt.datetime(2024, 1, 30, 10, 0, 20), "u2": None}


def test_session_log_text(spark):
    folder = _folder()
    with open(f"{folder}/s.log", "w") as out:
        out.write("u1,2024-01-30 10:00:00,2024-01-30 10:05:00,x,x,x\n" + "u2,a,b\n")
    got = connectors.read_session_log_text(spark, f"{folder}/s.log").collect()
    assert sorted((r.user_id, r.reject_reason) for r in got) == [("u1", None), ("u2", "field_count")]


def test_log_window_reads_only_its_days(spark):
    folder = _folder()
    df = spark.createDataFrame([("u", dt.date(2024, 2, d), p) for d in (27, 28, 29) for p in ("ios", "android")],
                               "user_id string, log_date date, platform string")
    df.write.partitionBy("log_date", "platform").parquet(f"{folder}/views")
    got = connectors.read_log_window(spark, f"{folder}/views", "2024-03-01", days=2, platform="ios")
    assert sorted(r.log_date for r in got.collect()) == [dt.date(2024, 2, 28), dt.date(2024, 2, 29)]
    assert "PartitionFilters" in got._jdf.queryExecution().executedPlan().toString()


def test_export_text_round_trip(spark):
    folder = _folder()
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    connectors.export_text(df, f"{folder}/out")
    back = spark.read.option("header", "true").schema("k string, v int").csv(f"{folder}/out")
    assert sorted(map(tuple, back.collect())) == [("a", 1), ("b", 2)]


def test_apply_updates_sets_and_adds_by_key(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "k string, n long, s string")
    updates = spark.createDataFrame([("a", 5, "z"), ("c", 9, "w")], "k string, n long, s string")
    got = connectors.apply_updates(target, updates, ["k"], assign=["s"], add=["n"])
    assert sorted(map(tuple, got.collect())) == [("a", 6, "z"), ("b", 2, "y")]


def test_read_log_dispatches_on_layout(spark):
    folder = _folder()
    with open(f"{folder}/p.log", "w") as out:
        out.write("u1,Home,open,2024-01-30 10:00:00,2024-01-30 10:00:20\n")
    assert connectors.read_log(spark, f"{folder}/p.log", "page").first().page_name == "Home"
    assert connectors.read_log(spark, f"{folder}/p.log", "session").first().reject_reason == "field_count"


def test_appending_a_day_again_replaces_only_that_day(spark):
    folder = _folder()
    spark.sql(f"CREATE TABLE daily_counts (n INT, day STRING) USING parquet PARTITIONED BY (day) LOCATION '{folder}/t'")
    try:
        for rows in ([(1, "a"), (2, "b")], [(3, "b")], [(3, "b")]):
            connectors.append_table(spark.createDataFrame(rows, "n int, day string"), "daily_counts")
        assert sorted(map(tuple, spark.table("daily_counts").collect())) == [(1, "a"), (3, "b")]
    finally:
        spark.sql("DROP TABLE daily_counts")
