"""Navigation: exit rates, page-to-page moves, conversion, funnels, bounces and trail comparison.

Every operator starts from each user's views in order of entry time, with ties broken by exit
text, page name and function name (NULLs last). Consecutive views are paired with
``functions.sequence.with_neighbour``, which splits hot users into hourly buckets, so the busiest
account does not land in one task. Conversion reports for several horizons share one pass: a move
belongs to horizon ``h`` when its first view entered on or after ``D-h``, which is exactly the set
of pairs formed from the views of that window, because the window only cuts a prefix off each
user's ordered trail.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apptrail.functions.rates import half_up_rate
from apptrail.functions.lineage import cut_lineage
from apptrail.functions.sequence import with_neighbour
from apptrail.functions.timecols import as_date, day_window, in_window, ntz, seconds_between, wall_clock_minute
from apptrail.sources.logs import entered_between, typed_page_views

ANDROID_HOME_PAGES = ["MainActivity", "HomeFragment", "IndexFragment", "TabHostActivity"]
IOS_HOME_PAGES = ["HomeViewController", "MainTabBarController", "IndexViewController"]
HOME_PAGES = ANDROID_HOME_PAGES + IOS_HOME_PAGES

DEFAULT_FUNNEL = ["MainActivity", "NewsListActivity", "NewsDetailActivity"]
DEFAULT_TARGET = ["MainActivity", "NewsListActivity", "NewsDetailActivity", "HomeworkListActivity"]
HORIZONS = (1, 7, 14, 30)
# Up to so many views of a user, about 1 MB, always stay together when sessions are numbered.
FEW_VIEWS = 10_000


def trail_order() -> list:
    """Entry time, then exit text, page name and function name, NULLs last."""
    return [
        F.col("enter_ts").asc_nulls_last(),
        F.col("exit_time").asc_nulls_last(),
        F.col("page_name").asc_nulls_last(),
        F.col("function_name").asc_nulls_last(),
    ]


def entry_minute() -> F.Column:
    return wall_clock_minute("enter_ts")


def _non_empty_user() -> F.Column:
    return F.col("user_id").isNotNull() & (F.col("user_id") != "")


def trail_views(page_hits: DataFrame, start, end, platform: str | None = None) -> DataFrame:
    """Views that form user trails: a user, a page and an entry time in ``[start, end)``."""
    views = typed_page_views(entered_between(page_hits, start, end)).filter(
        _non_empty_user() & F.col("page_name").isNotNull() & in_window("enter_ts", start, end)
    )
    if platform is not None:
        views = views.filter(F.col("platform") == platform)
    return views


def dedupe_views(views: DataFrame) -> DataFrame:
    """Keep one view per ``(user, page, entry time)``: the first one in trail order."""
    w = Window.partitionBy("user_id", "page_name", "enter_ts").orderBy(*trail_order()[1:])
    return views.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def moves(views: DataFrame, key=("user_id",)) -> DataFrame:
    """Consecutive view pairs per trail key (the user, by default):
    ``(*key, from_page, to_page, from_enter)``."""
    key = list(key)
    paired = with_neighbour(views, key, trail_order(), entry_minute(), ["page_name"], "next")
    return paired.filter(F.col("next_exists")).select(
        *key, F.col("page_name").alias("from_page"), F.col("next_page_name").alias("to_page"),
        F.col("enter_ts").alias("from_enter"),
    )


def page_transitions(page_hits: DataFrame, as_of, days: int = 1, platform: str | None = None,
                     dedupe: bool = False, pv_weight: int = 1) -> DataFrame:
    """Counts of direct page-to-page moves in users' trails over ``[D-days, D)``.

    Self-moves count and there is no session gap; the total is views minus users. ``dedupe`` keeps
    one view per (user, page, entry time) first; ``pv_weight`` multiplies every count (2 reproduces
    older reports that emitted each move twice; rates are unaffected).
    """
    start, end = day_window(as_of, days)
    views = trail_views(page_hits, start, end, platform)
    if dedupe:
        views = dedupe_views(views)
    return moves(views).groupBy("from_page", "to_page").agg((F.count(F.lit(1)) * pv_weight).alias("pv"))


PLATFORM_RULES = {
    "android": {"dedupe": False, "denominator": "second", "keep_self_moves": False},
    "ios": {"dedupe": True, "denominator": "largest", "keep_self_moves": True},
}


def _platforms_with(rule: str, value) -> list:
    return [p for p, r in PLATFORM_RULES.items() if r[rule] == value]


def _platform_trails(page_hits: DataFrame, start, end, platforms) -> DataFrame:
    """The views that form trails per (platform, user). Platforms whose rule says so keep one view per
    (user, page, entry time)."""
    platforms = list(platforms)
    views = trail_views(page_hits, start, end).filter(F.col("platform").isin(platforms))
    deduped = [p for p in platforms if PLATFORM_RULES[p]["dedupe"]]
    if deduped:
        views = views.filter(~F.col("platform").isin(deduped)).unionByName(
            dedupe_views(views.filter(F.col("platform").isin(deduped))))
    return views


def _edges_by_horizon(counted: DataFrame, since: F.Column, as_of, horizons) -> DataFrame:
    """Edge counts per (platform, horizon, from_page, to_page): a move belongs to the horizons that ``since`` lies in."""
    member = [F.when(since >= F.lit(as_date(as_of) - dt.timedelta(days=h)), F.lit(h)) for h in sorted({int(h) for h in horizons})]
    return (
        counted.select("platform", "from_page", "to_page", "pv", F.explode(F.array_compact(F.array(*member))).alias("horizon_days"))
        .groupBy("platform", "horizon_days", "from_page", "to_page")
        .agg(F.sum("pv").alias("pv"))
    )


def _horizon_edges(page_hits: DataFrame, as_of, platforms, horizons) -> DataFrame:
    """Edge counts for all horizons from one pass over the log."""
    start, end = day_window(as_of, max(int(h) for h in horizons))
    found = moves(_platform_trails(page_hits, start, end, platforms), ["platform", "user_id"])
    return _edges_by_horizon(found.withColumn("pv", F.lit(1)), F.to_date("from_enter"), as_of, horizons)


def day_moves(page_hits: DataFrame, start, end, platforms=tuple(PLATFORM_RULES)) -> DataFrame:
    """Moves that begin and end on the same day of ``[start, end)``, counted: ``(day, platform, from_page, to_page, pv)``.

    With ``day_ends``, this is all that conversion rates need of a day, however long the horizon: see ``edges_from_days``.
    """
    views = _platform_trails(page_hits, start, end, platforms).withColumn("day", F.to_date("enter_ts"))
    return moves(views, ["day", "platform", "user_id"]).groupBy("day", "platform", "from_page", "to_page").agg(F.count(F.lit(1)).alias("pv"))


def day_ends(page_hits: DataFrame, start, end, platforms=tuple(PLATFORM_RULES)) -> DataFrame:
    """Each user's first and last page of every day in ``[start, end)``: ``(day, platform, user_id, first_page, last_page)``."""
    place = F.struct("enter_ts", F.col("exit_time").isNull(), "exit_time", "page_name", F.col("function_name").isNull(), "function_name")
    return _platform_trails(page_hits, start, end, platforms).groupBy(F.to_date("enter_ts").alias("day"), "platform", "user_id").agg(
        F.min_by("page_name", place).alias("first_page"), F.max_by("page_name", place).alias("last_page"))


def edges_from_days(moves_by_day: DataFrame, ends_by_day: DataFrame, as_of, horizons=HORIZONS) -> DataFrame:
    """Edge counts for all horizons from day summaries. Between two days a user makes one more move: from the last page of
    one to the first page of the next on which they return."""
    start, end = day_window(as_of, max(int(h) for h in horizons))
    within = lambda rows: rows.filter((F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(end)))
    following = F.lead("first_page").over(Window.partitionBy("platform", "user_id").orderBy("day"))
    between = within(ends_by_day).select("day", "platform", F.col("last_page").alias("from_page"), following.alias("to_page"))
    counted = between.filter(F.col("to_page").isNotNull()).groupBy("day", "platform", "from_page", "to_page").agg(F.count(F.lit(1)).alias("pv"))
    return _edges_by_horizon(within(moves_by_day).unionByName(counted), F.col("day"), as_of, horizons)


def conversion_rates(edges: DataFrame) -> DataFrame:
    """Rates per edge within each ``(platform, horizon_days)``, by the platform's rule.

    ``start_rate = pv / M``, where ``M`` is the largest edge pv (rule ``largest``) or the second
    entry of the pv list sorted descending with ties listed separately (rule ``second``; the only
    pv when there is one edge). ``last_rate = pv / inflow(from_page)``, the pv of all moves into
    the source page, self-moves included. Edges whose source has no inflow, and rows with a rounded
    rate above 1, are dropped; so are self-moves where the rule says so. An edge table holds at
    most one row per page pair and horizon, so its windows are small.
    """
    part = ["platform", "horizon_days"]
    ranked = Window.partitionBy(*part).orderBy(F.col("pv").desc())
    whole = Window.partitionBy(*part)
    second = F.coalesce(F.max(F.when(F.col("_rank") == 2, F.col("pv"))).over(whole), F.max("pv").over(whole))
    m = F.when(F.col("platform").isin(_platforms_with("denominator", "second")), second).otherwise(F.max("pv").over(whole))
    with_m = edges.withColumn("_rank", F.row_number().over(ranked)).withColumn("_m", m)
    inflow = edges.groupBy(*part, F.col("to_page").alias("from_page")).agg(F.sum("pv").alias("_inflow"))
    rated = with_m.join(inflow, [*part, "from_page"]).select(
        *part, "from_page", "to_page", "pv",
        half_up_rate("pv", "_m").alias("start_rate"),
        half_up_rate("pv", "_inflow").alias("last_rate"),
    )
    self_move_ok = F.col("platform").isin(_platforms_with("keep_self_moves", True)) | (F.col("from_page") != F.col("to_page"))
    return rated.filter((F.col("start_rate") <= 1) & (F.col("last_rate") <= 1) & self_move_ok)


def page_conversion(page_hits: DataFrame, as_of, platforms, horizons=HORIZONS) -> DataFrame:
    """Conversion rates of the given platforms for several horizons, from one pass over the log."""
    if isinstance(platforms, str):
        platforms = [platforms]
    edges = cut_lineage(_horizon_edges(page_hits, as_of, platforms, horizons))
    return conversion_rates(edges)


def page_conversion_android(page_hits: DataFrame, as_of, days: int = 1) -> DataFrame:
    """Android rates: relative to the second-busiest move; self-moves dropped."""
    return page_conversion(page_hits, as_of, "android", [days]).select("from_page", "to_page", "pv", "start_rate", "last_rate")


def page_conversion_ios(page_hits: DataFrame, as_of, days: int = 1) -> DataFrame:
    """iOS rates: repeated views removed first, relative to the busiest move, self-moves kept."""
    return page_conversion(page_hits, as_of, "ios", [days]).select("from_page", "to_page", "pv", "start_rate", "last_rate")


def page_conversion_report(page_hits: DataFrame, as_of, horizons=HORIZONS) -> DataFrame:
    """Both platforms for all horizons, keyed by platform and horizon, from one pass over the log."""
    return conversion_report_from(_horizon_edges(page_hits, as_of, list(PLATFORM_RULES), horizons), as_of)


def conversion_report_from(edges: DataFrame, as_of) -> DataFrame:
    """The conversion report of edge counts, which are stored first: its rates read them several times."""
    report_date = F.lit(as_date(as_of) - dt.timedelta(days=1)).alias("report_date")
    return conversion_rates(cut_lineage(edges)).select(
        "platform", F.col("horizon_days").cast("int").alias("horizon_days"), "from_page", "to_page", "pv",
        "start_rate", "last_rate", report_date,
    )


def exit_flags(page_hits: DataFrame, as_of, gap: int = 60, boundary: str = "user") -> DataFrame:
    """Yesterday's timed views with ``is_exit``: the user's next view ends more than ``gap``
    seconds after this one, or there is no next view.

    With ``boundary="chained"`` the scan runs over all users in user-id order, as older reports
    did: a user's last view is judged against the next user's first view, and the very last view
    is never an exit. The next user's first exit comes from a one-row-per-user table, paired with
    the same bucketed neighbour helper (buckets are user-id prefixes), so no step is global.
    """
    if boundary not in ("user", "chained"):
        raise ValueError("boundary must be 'user' or 'chained'")
    start, end = day_window(as_of, 1)
    views = typed_page_views(entered_between(page_hits, start, end)).filter(
        _non_empty_user() & F.col("page_name").isNotNull() & F.col("exit_ts").isNotNull()
        & in_window("enter_ts", start, end)
    )
    order = [F.col("enter_ts").asc(), F.col("exit_ts").asc(), F.col("page_name").asc(),
             F.col("function_name").asc_nulls_last()]
    paired = with_neighbour(views, ["user_id"], order, entry_minute(), ["exit_ts"], "next")
    if boundary == "user":
        is_exit = ~F.col("next_exists") | (seconds_between("exit_ts", "next_exit_ts") > gap)
        return paired.withColumn("is_exit", is_exit)
    firsts = views.groupBy("user_id").agg(
        F.min_by("exit_ts", F.struct("enter_ts", "exit_ts")).alias("first_exit"), F.lit(0).alias("_all"))
    following = with_neighbour(firsts, ["_all"], [F.col("user_id")], F.substring("user_id", 1, 2),
                               ["first_exit"], "next", prefix="following_")
    linked = paired.join(following.select("user_id", "following_first_exit", "following_exists"), "user_id")
    next_exit = F.when(F.col("next_exists"), F.col("next_exit_ts")).otherwise(F.col("following_first_exit"))
    has_next = F.col("next_exists") | F.col("following_exists")
    is_exit = has_next & (seconds_between("exit_ts", next_exit) > gap)
    return linked.withColumn("is_exit", is_exit).drop("following_first_exit", "following_exists")


def page_exit_counts(page_hits: DataFrame, as_of, gap: int = 60, boundary: str = "user") -> DataFrame:
    """Views and exits per page for yesterday, including pages without exits."""
    return exit_flags(page_hits, as_of, gap, boundary).groupBy("page_name").agg(
        F.count(F.lit(1)).alias("views"), F.count_if("is_exit").alias("exits"))


def page_exit_rate_from(counts: DataFrame, as_of) -> DataFrame:
    """Per page with at least one exit: views, exits and the rounded exit rate."""
    return counts.filter(F.col("exits") > 0).select(
        "page_name", "views", "exits", half_up_rate("exits", "views").alias("exit_rate"),
        F.lit(as_date(as_of) - dt.timedelta(days=1)).alias("report_date"))


def home_exit_rate_from(counts: DataFrame, as_of) -> DataFrame:
    """The home-page rates pooled from per-page counts: all seven pages, the Android four and the
    iOS three; a rate is NULL when its pages have no views."""
    home = counts.filter(F.col("page_name").isin(HOME_PAGES))
    android = F.col("page_name").isin(ANDROID_HOME_PAGES)
    ios = F.col("page_name").isin(IOS_HOME_PAGES)
    zero = F.lit(0).cast("long")
    sums = home.agg(
        F.coalesce(F.sum("views"), zero).alias("home_views"),
        F.coalesce(F.sum("exits"), zero).alias("home_exits"),
        F.sum(F.when(android, F.col("views"))).alias("_av"), F.sum(F.when(android, F.col("exits"))).alias("_ae"),
        F.sum(F.when(ios, F.col("views"))).alias("_iv"), F.sum(F.when(ios, F.col("exits"))).alias("_ie"),
    )
    return sums.select(
        F.lit(as_date(as_of) - dt.timedelta(days=1)).alias("report_date"),
        F.col("home_views").cast("long").alias("home_views"), F.col("home_exits").cast("long").alias("home_exits"),
        half_up_rate("home_exits", "home_views").alias("all_rate"),
        half_up_rate("_ae", "_av").alias("android_rate"),
        half_up_rate("_ie", "_iv").alias("ios_rate"),
    )


def page_exit_rate(page_hits: DataFrame, as_of, gap: int = 60, boundary: str = "user") -> DataFrame:
    """Per page with at least one exit: views, exits and the rounded exit rate."""
    return page_exit_rate_from(page_exit_counts(page_hits, as_of, gap, boundary), as_of)


def home_exit_rate(page_hits: DataFrame, as_of, gap: int = 60, boundary: str = "user") -> DataFrame:
    """Exit rate pooled over the home pages: all seven, the Android four and the iOS three.

    Exits are flagged over all views first, so leaving a home page for another page is judged by
    the next view whatever page it is.
    """
    return home_exit_rate_from(page_exit_counts(page_hits, as_of, gap, boundary), as_of)


def page_funnel(page_hits: DataFrame, as_of, days: int = 1, steps=DEFAULT_FUNNEL) -> DataFrame:
    """Conversion through consecutive steps of ``steps``.

    Step ``k`` counts direct moves ``steps[k-1] -> steps[k]``. Step 1 is divided by the views of the
    first page, later steps by the nearest earlier step with a non-zero count; steps with no moves
    are omitted. All counts come from one aggregate over the paired views (one pass over the log);
    only the handful of step rows are ordered afterwards.
    """
    steps = list(steps)
    start, end = day_window(as_of, days)
    paired = with_neighbour(trail_views(page_hits, start, end), ["user_id"], trail_order(), entry_minute(),
                            ["page_name"], "next")
    page, following = F.col("page_name"), F.col("next_page_name")
    totals = paired.agg(
        F.count_if(page == steps[0]).alias("_first_views"),
        *[F.count_if(F.col("next_exists") & (page == steps[k]) & (following == steps[k + 1])).alias(f"_step{k + 1}")
          for k in range(len(steps) - 1)],
    )
    step_rows = F.array(*[
        F.struct(F.lit(k + 1).alias("step_no"), F.lit(steps[k]).alias("from_page"),
                 F.lit(steps[k + 1]).alias("to_page"), F.col(f"_step{k + 1}").alias("step_count"))
        for k in range(len(steps) - 1)
    ]) if len(steps) > 1 else F.array().cast("array<struct<step_no:int,from_page:string,to_page:string,step_count:bigint>>")
    counts = totals.select("_first_views", F.explode(step_rows).alias("_s")).select("_first_views", "_s.*").filter(
        F.col("step_count") > 0)
    by_step = Window.orderBy("step_no")
    denominator = F.when(F.col("step_no") == 1, F.col("_first_views")).otherwise(F.lag("step_count").over(by_step))
    return counts.select(
        F.col("step_no").cast("int").alias("step_no"), "from_page", "to_page", "step_count",
        half_up_rate(F.col("step_count"), denominator).alias("rate"),
    )


def home_only_users(page_hits: DataFrame, as_of, home_pages=HOME_PAGES) -> DataFrame:
    """Users whose every view yesterday was a home page, with their number of views."""
    start, end = day_window(as_of, 1)
    return (
        trail_views(page_hits, start, end)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("views"), F.bool_and(F.col("page_name").isin(list(home_pages))).alias("_home"))
        .filter("_home")
        .drop("_home")
    )


def page_trail_compare(page_hits: DataFrame, as_of, target=DEFAULT_TARGET) -> DataFrame:
    """Compare each user's trail yesterday with ``target`` by set and by position.

    Only the first ``len(target)`` positions of a trail can align, so positions come from a
    ``row_number() <= len(target)`` filter, which Spark evaluates as a per-task group limit before
    the shuffle; the page sets are ``collect_set`` aggregates bounded by the number of pages.
    """
    target = list(target)
    start, end = day_window(as_of, 1)
    views = trail_views(page_hits, start, end)
    positions = (
        views.withColumn("_pos", F.row_number().over(Window.partitionBy("user_id").orderBy(*trail_order())))
        .filter(F.col("_pos") <= len(target))
    )
    target_arr = F.array(*[F.lit(p) for p in target])
    aligned = (
        positions.filter(F.col("page_name") == F.element_at(target_arr, F.col("_pos")))
        .groupBy("user_id")
        .agg(F.collect_set("page_name").alias("_aligned"))
    )
    trails = views.groupBy("user_id").agg(F.collect_set("page_name").alias("_trail"))
    goal = F.array_distinct(target_arr)
    trail = F.col("_trail")
    missing = F.array_sort(F.array_except(goal, trail))
    extra = F.array_sort(F.array_except(trail, goal))
    common = F.array_sort(F.array_intersect(trail, goal))
    aligned_col = F.array_sort(F.coalesce(F.col("_aligned"), F.array().cast("array<string>")))
    return trails.join(aligned, "user_id", "left").select(
        "user_id",
        missing.alias("missing"),
        extra.alias("extra"),
        common.alias("common"),
        F.array_sort(F.array_union(missing, extra)).alias("either_only"),
        aligned_col.alias("aligned"),
        F.array_sort(F.array_except(common, aligned_col)).alias("unaligned"),
    )


def busy_accounts(page_hits: DataFrame, start, end) -> DataFrame:
    """Accounts with too many views in ``[start, end)`` for one task: ``(user_id, busy)``.

    There are at most ten for each shuffle partition, however large the log is; every other account then has less than a
    tenth of an average task's views, or few anyway.
    """
    most = 10 * int(page_hits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = entered_between(page_hits, start, end).filter(_non_empty_user()).groupBy("user_id").agg(F.count("*").alias("n"))
    busiest = counts.filter(F.col("n") > FEW_VIEWS).orderBy(F.desc("n"), "user_id").limit(most)
    return busiest.select("user_id", F.lit(True).alias("busy"))


def page_session_paths(page_hits: DataFrame, start, end, gap: int = 1800) -> DataFrame:
    """Every view with its session and its place in it; a session ends where a user pauses for over ``gap`` seconds.

    The views of a user are numbered together, but those of a busy account within the minute they began. One summary row
    per user or busy minute then carries the running count and the open session on, so no long history meets in one task.
    """
    key, enter = ["user_id", "minute"], F.col("enter_ts")
    # Every view has a minute. Where Spark knows that, the join below adds no filter to one side, and both share a scan and a shuffle.
    minute = F.coalesce(F.when(F.col("busy"), entry_minute()), ntz(start))
    views = trail_views(page_hits, start, end).join(F.broadcast(busy_accounts(page_hits, start, end)), "user_id", "left")
    views = views.select("user_id", "page_name", "enter_ts", "exit_time", minute.alias("minute"))
    ordered = Window.partitionBy(*key).orderBy("enter_ts", F.col("exit_time").asc_nulls_first(), "page_name")
    pause = seconds_between(F.lag("enter_ts").over(ordered), "enter_ts") > gap
    placed = views.select("*", F.row_number().over(ordered).alias("place"), pause.alias("begins"))
    begun = F.when(F.col("begins"), F.struct("place", "enter_ts"))
    placed = placed.withColumn("begun", F.max(begun).over(ordered.rowsBetween(Window.unboundedPreceding, 0)))

    minutes = placed.groupBy(*key).agg(F.count("*").alias("n"), F.min(enter).alias("first"), F.max(enter).alias("last"), F.max("begun").alias("begun"))
    by_user = Window.partitionBy("user_id").orderBy("minute")
    before = by_user.rowsBetween(Window.unboundedPreceding, -1)
    silence = seconds_between(F.lag("last").over(by_user), "first")
    minutes = minutes.select("*", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"), (silence.isNull() | (silence > gap)).alias("opens"))
    at_first = F.when(F.col("opens"), F.struct((F.col("earlier") + 1).alias("step"), F.col("first").alias("start")))
    inside = F.when(F.col("begun").isNotNull(), F.struct((F.col("earlier") + F.col("begun.place")).alias("step"), F.col("begun.enter_ts").alias("start")))
    minutes = minutes.withColumns({"at_first": at_first, "latest": F.coalesce(inside, at_first)})
    minutes = minutes.select(*key, "earlier", F.coalesce("at_first", F.max("latest").over(before)).alias("session"))

    step = F.when(F.col("begun").isNotNull(), F.col("place") - F.col("begun.place")).otherwise(
        F.col("earlier") + F.col("place") - F.col("session.step")) + 1
    return placed.join(minutes, key).select(
        "user_id", F.coalesce("begun.enter_ts", "session.start").alias("session_start"), step.cast("long").alias("step_no"), "page_name", "enter_ts")
