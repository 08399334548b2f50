"""Approximate reports against exact brute-force counts and ranks."""

import math

import pytest
from pyspark.sql import functions as F

from apptrail.functions.timecols import in_window, seconds_between
from apptrail.plans import reports
from apptrail.sources.logs import typed_page_views
from apptrail.sources.tables import read_table

from conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_page_uv_close_to_exact(spark, scale):
    root = data_dir(scale)
    views = typed_page_views(read_table(spark, root, "page_hits")).filter(
        F.col("page_name").isNotNull() & F.col("enter_ts").isNotNull())
    exact = views.groupBy(F.to_date("enter_ts").alias("view_date"), "page_name").agg(
        F.count_distinct("user_id").alias("uv"), F.count(F.lit(1)).alias("exact_pv"))
    got = reports.approx_page_uv(spark, root)
    joined = got.join(exact, ["view_date", "page_name"], "full_outer").collect()
    assert joined and all(r.pv == r.exact_pv for r in joined)
    for r in joined:
        if r.uv <= 100:
            assert r.approx_uv == r.uv
        else:
            assert abs(r.approx_uv - r.uv) <= 0.05 * r.uv


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_dwell_quantiles_within_rank_error(spark, scale):
    root = data_dir(scale)
    views = (typed_page_views(read_table(spark, root, "page_hits"))
             .filter(F.col("exit_ts").isNotNull() & in_window("enter_ts", "2024-02-23", "2024-03-01"))
             .withColumn("dwell", seconds_between("enter_ts", "exit_ts")).filter(F.col("dwell") >= 0)
             .join(read_table(spark, root, "page_catalog"), "page_name"))
    values = {}
    for r in views.select("module_name", "dwell").collect():
        values.setdefault(r.module_name, []).append(r.dwell)
    got = reports.approx_dwell_quantiles(spark, root).collect()
    assert {r.module_name for r in got} == set(values)
    for r in got:
        ordered = sorted(values[r.module_name])
        n = len(ordered)
        assert r.views == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
            target = q * n
            # When no whole rank lies within 0.01 * n of q * n (small modules), the nearest ranks
            # on either side are the best any answer can do.
            nearest = {math.floor(target), math.ceil(target)}
            assert ranks and (min(abs(k - target) for k in ranks) <= 0.01 * n or nearest & set(ranks))


def test_login_heatmap_grid_matches_brute_force(spark):
    import collections
    from decimal import Decimal
    from apptrail.sources import feed

    table = read_table(spark, data_dir("sf0.01"), "message_feed")
    lines = feed.login_geo_feed(table).collect()
    want = collections.defaultdict(set)
    counts = collections.Counter()
    for r in lines:
        if r.login_time is None or r.lng is None or r.lat is None or math.isnan(r.lng) or math.isnan(r.lat):
            continue
        cell = (r.login_time.replace(minute=0, second=0), *(math.floor(Decimal(str(c)) / Decimal("0.01")) for c in (r.lng, r.lat)))
        counts[cell] += 1
        want[cell].add(r.user_id)
    got = {(r.hour, r.lng_cell, r.lat_cell): (r.logins, r.users) for r in feed.login_heatmap_grid(table).collect()}
    assert got and got == {k: (counts[k], len(v)) for k, v in want.items()}
