"""Laws between jobs, checked on the small tables with NULLs and repeats:
steps equal backfills, streams equal batch loads, reruns change nothing,
approximations stay within their bounds, and plans stay in the JVM."""

import datetime as dt
import tempfile
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimfold.plans import actors, games, models, players, web
from dimfold.session import WAREHOUSE_CONF
from dimfold.sources.warehouse import Warehouse
from dimfold.streaming import activity_streams


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_player_steps_equal_backfill_except_attributes(spark, odd_dir):
    cols = ["player_name", "season_stats", "scoring_class", "years_since_last_active",
            "is_active", "current_season"]
    stepped = players.snapshots_by_steps_query(spark, odd_dir).select(cols)
    back = players.backfill_table(Warehouse(spark, odd_dir)).select(cols)
    assert same_rows(stepped, back)


def test_actor_step_equals_backfill(spark, odd_dir):
    back = actors.backfill_table(Warehouse(spark, odd_dir)).where("current_year = 2021")
    assert same_rows(actors.cumulative_step_query(spark, odd_dir), back)


def test_actor_history_step_equals_backfill(spark, odd_dir):
    assert same_rows(actors.history_incremental_query(spark, odd_dir).drop("current_year"),
                     actors.history_backfill(actors.backfill_table(Warehouse(spark, odd_dir)),
                                             2021).drop("current_year"))


def test_users_steps_equal_backfill(spark, odd_dir):
    assert same_rows(web.users_by_steps_query(spark, odd_dir),
                     web.users_backfill_query(spark, odd_dir))


def test_array_steps_equal_month_backfill(spark, odd_dir):
    jan = F.col("month_start") == F.lit(dt.date(2023, 1, 1))
    assert same_rows(web.array_metrics_step_query(spark, odd_dir),
                     web.array_metrics_backfill_query(spark, odd_dir).where(jan))
    jan = F.col("month") == F.lit(dt.date(2023, 1, 1))
    assert same_rows(web.host_reduced_step_query(spark, odd_dir),
                     web.host_reduced_backfill_query(spark, odd_dir).where(jan))


def test_reruns_change_nothing(spark, odd_dir):
    first = web.array_metrics_step_query(spark, odd_dir).collect()
    again = web.array_metrics_step_query(spark, odd_dir).collect()
    assert sorted(first) == sorted(again)
    run = {r.target: r.row_count for r in web.daily_activity_run(spark, odd_dir).collect()}
    rerun = {r.target: r.row_count for r in web.daily_activity_run(spark, odd_dir).collect()}
    assert run == rerun and len(run) == 5


@pytest.fixture
def fresh(spark):
    """A warehouse root of its own, so that loads start from nothing."""
    spark.conf.set(WAREHOUSE_CONF, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield
    spark.conf.unset(WAREHOUSE_CONF)


def test_month_loads_take_days_in_any_order(spark, odd_dir, fresh):
    day = lambda n: dt.date(2023, 1, n)
    wh = web._wh(spark, odd_dir)
    web.array_metrics_chain(wh, day(4), start=day(3))
    later = web.host_reduced_chain(wh, day(4)).collect()
    out_of_order = web.array_metrics_chain(wh, day(2))
    assert {len(r.metric_array) for r in out_of_order.collect()} == {4}
    again = web.array_metrics_chain(wh, day(2)).collect()
    assert sorted(again) == sorted(out_of_order.collect())
    assert sorted(web.host_reduced_chain(wh, day(2)).collect()) == sorted(later)
    whole = web.array_metrics_backfill_query(spark, odd_dir).where("month_start = '2023-01-01'")
    first_days = {r.user_id: r.metric_array[:4] for r in whole.collect() if any(r.metric_array[:4])}
    assert {r.user_id: r.metric_array for r in again} == first_days


def test_stopped_month_load_keeps_its_finished_days(spark, odd_dir, fresh, monkeypatch):
    wh, read = web._wh(spark, odd_dir), web.hits_of_day

    def stops_on_the_third(wh, day):
        if day.day == 3:
            raise InterruptedError
        return read(wh, day)

    monkeypatch.setattr(web, "hits_of_day", stops_on_the_third)
    with pytest.raises(InterruptedError):
        web.array_metrics_chain(wh, dt.date(2023, 1, 4))
    asked = []
    monkeypatch.setattr(web, "hits_of_day", lambda wh, day: asked.append(day.day) or read(wh, day))
    assert {len(r.metric_array) for r in web.array_metrics_chain(wh, dt.date(2023, 1, 4)).collect()} == {4}
    assert asked == [3, 4]


def test_a_delivery_reaches_every_web_table(spark, odd_dir, fresh):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("web_events", "devices", "web_events_next"):
        rows = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        if name == "web_events_next":  # two hits with times made up for the test
            bad = rows.limit(1).withColumn("event_time", F.explode(F.array(F.lit("yesterday"), F.lit(None))))
            rows = rows.unionByName(bad)
        rows.write.parquet(f"{folder}/{name}.parquet")
    january = web.array_metrics_step_query(spark, folder).collect()
    changes = web.delivery_run_query(spark, folder).collect()
    wh = web.with_delivery(spark, folder)
    assert wh.read(web.QUARANTINE_TABLE).count() == 2
    every = web.parse_hits(wh.raw("web_events").unionByName(wh.raw("web_events_next"))).where("_reason IS NULL")
    assert web.hits(wh).count() == every.count()
    for last in (dt.date(2023, 1, 31), dt.date(2023, 2, 2)):
        days = every.where(F.col("event_date").between(last.replace(day=1), last))
        sums = lambda df, array: {r[0]: r[1] for r in df.select(
            df.columns[0], F.slice(array, 1, last.day)).collect()}
        users = web.reduced.month_arrays(web.site_hits(days), ["user_id"], "date",
                                         {"metric_array": "num_site_hits"}, "float", "month_start")
        assert sums(web.array_metrics_chain(wh, last), "metric_array") == sums(users, "metric_array")
        hosts = web.reduced.month_arrays(web.host_daily(days), ["host"], "date",
                                         {"unique_visitors": "unique_visitors"}, "bigint", "month")
        assert sums(web.host_reduced_chain(wh, last).drop("month"), "unique_visitors") == sums(hosts, "unique_visitors")
    root = wh.path("array_metrics/site_hits/2023-01-01")
    assert [load[-2:] for load in web.storage.written_values(spark, root, "load")] == ["27", "28", "29", "30", "31"]
    assert sorted(web.delivery_run_query(spark, folder).collect()) == sorted(changes)
    assert sorted(web.array_metrics_step_query(spark, folder).collect()) == sorted(january)


def test_second_metric_leaves_the_first_alone(spark, odd_dir):
    both = web.array_metrics_two_query(spark, odd_dir)
    hits = both.where("metric_name = 'site_hits'")
    assert same_rows(hits, web.array_metrics_step_query(spark, odd_dir))
    of_user = {r.user_id: r.metric_array for r in hits.collect()}
    for r in both.where("metric_name = 'distinct_hosts'").collect():
        assert all(h <= n and (h == 0) == (n == 0) for h, n in zip(r.metric_array, of_user[r.user_id]))


def test_next_month_leaves_the_last_one_alone(spark, odd_dir):
    rows = web.host_month_change_query(spark, odd_dir)
    january = rows.where("month = '2023-01-01'")
    assert same_rows(january, web.host_reduced_step_query(spark, odd_dir))
    february = rows.where("month = '2023-02-01'").collect()
    assert february and all(len(r.hit_array) == 1 and r.hit_array[0] > 0 for r in february)


def test_history_by_steps_equals_backfill(spark, odd_dir):
    assert same_rows(actors.history_by_steps_query(spark, odd_dir),
                     actors.history_backfill_query(spark, odd_dir))


def test_one_pass_players_table_feeds_the_seasonal_step(spark, odd_dir, fresh):
    one_pass = players.backfill_latest_query(spark, odd_dir).collect()
    spark.conf.set(WAREHOUSE_CONF, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    stepped = players.snapshots_by_steps_query(spark, odd_dir).collect()
    assert sorted(map(repr, one_pass)) == sorted(map(repr, stepped))


def test_streams_read_a_folder_and_what_arrives_later(spark, odd_dir, fresh):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = f"{folder}/web_events.parquet"
    raw = spark.read.parquet(f"{odd_dir}/web_events.parquet")
    raw.repartition(3).write.parquet(table)
    count = lambda: activity_streams.host_hits_query(spark, folder).agg(F.sum("hits")).first()[0]
    dated = web.parse_hits(raw).where("_reason IS NULL").count()
    assert count() == dated and count() == dated
    raw.limit(50).coalesce(1).write.mode("append").parquet(table)
    more = web.parse_hits(spark.read.parquet(table)).where("_reason IS NULL").count()
    assert count() == more > dated


def test_tables_follow_their_own_files(spark, odd_dir, fresh):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(3).write.parquet(f"{folder}/games.parquet")
    root = lambda: Warehouse(spark, folder, reads=("games",)).root
    first = root()
    spark.range(3).write.parquet(f"{folder}/teams.parquet")
    assert root() == first
    spark.range(3).write.mode("append").parquet(f"{folder}/games.parquet")
    assert root() != first


def test_season_dimension_run(spark, odd_dir):
    got = {r.target: r.row_count for r in players.season_dimension_run(spark, odd_dir).collect()}
    snap = players.backfill_table(Warehouse(spark, odd_dir)).where("current_season = 2022")
    assert got["players"] == snap.count()
    assert got["players_scd"] == players.scd_incremental_query(spark, odd_dir).count()


def test_long_streams_merge_their_partial_results(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(activity_streams, "MERGE_EVERY", 2)
    assert activity_streams.partial_runs(7) == [(0, 4), (4, 2), (6, 1)]
    assert activity_streams.partial_runs(0) == []
    events = spark.read.parquet(f"{odd_dir}/web_events.parquet")
    events.repartition(7).write.parquet(f"{tmp_path}/data/web_events.parquet")
    monkeypatch.setattr(activity_streams, "FILES_PER_BATCH", 1)
    wh = Warehouse(spark, f"{tmp_path}/data", root=f"{tmp_path}/warehouse", reads=["web_events"])
    hits = activity_streams.host_hits(wh)
    assert len({f.rsplit("/", 1)[0] for f in hits.inputFiles()}) == 3
    good = web.parse_hits(events).where("_reason IS NULL")
    assert same_rows(hits, good.groupBy("host", F.col("event_date").alias("date")).agg(F.count("*").alias("hits")))


def test_streams_equal_batch(spark, odd_dir):
    assert same_rows(activity_streams.stream_ingest_query(spark, odd_dir),
                     web.ingest_query(spark, odd_dir))
    assert same_rows(activity_streams.site_hits_query(spark, odd_dir),
                     web.daily_site_hits_query(spark, odd_dir))
    assert same_rows(activity_streams.user_daily_active_query(spark, odd_dir),
                     web.daily_active_users_query(spark, odd_dir))
    assert same_rows(activity_streams.host_activity_reduced_query(spark, odd_dir),
                     web.host_reduced_backfill_query(spark, odd_dir))
    hits = web.hits(Warehouse(spark, odd_dir)).groupBy(
        "host", F.col("event_date").alias("date")).agg(F.count(F.lit(1)).alias("hits"))
    assert same_rows(activity_streams.host_hits_query(spark, odd_dir), hits)
    # a second run finds nothing new and counts nothing twice
    assert same_rows(activity_streams.host_hits_query(spark, odd_dir), hits)


def _within(est, exact):
    return abs(est - exact) <= 1 if exact < 20 else abs(est - exact) <= 0.05 * exact


def test_approximate_distinct_counts(spark, odd_dir):
    exact = {(r.host, r.date): r.n for r in web.hits(Warehouse(spark, odd_dir)).groupBy(
        "host", F.col("event_date").alias("date")).agg(
        F.count_distinct("user_id").alias("n")).collect()}
    for r in web.host_unique_visitors_approx_query(spark, odd_dir).collect():
        assert _within(r.approx_visitors, exact[(r.host, r.date)])
    monthly = {(r.host, r.month): r.visitors
               for r in web.host_monthly_unique_visitors_query(spark, odd_dir).collect()}
    for r in web.host_monthly_unique_visitors_approx_query(spark, odd_dir).collect():
        assert _within(r.approx_visitors, monthly[(r.host, r.month)])
    wh = Warehouse(spark, odd_dir)
    users = {r.browser_type: r.users for r in web.active_user_browsers(web.hits(wh), wh.raw("devices"))
             .groupBy("browser_type").agg(F.count_distinct("user_id").alias("users")).collect()}
    for r in web.browser_unique_users_approx_query(spark, odd_dir).collect():
        assert _within(r.approx_users, users[r.browser_type])


def test_quantiles_within_rank_tolerance(spark, odd_dir):
    fact = games.fact_table(Warehouse(spark, odd_dir)).where("m_pts IS NOT NULL")
    by_season = defaultdict(list)
    for r in fact.select("dim_season", "m_pts").collect():
        by_season[r.dim_season].append(r.m_pts)
    for r in games.points_quantiles_query(spark, odd_dir).collect():
        vals = sorted(by_season[r.season])
        n = len(vals)
        assert r.n_rows == n
        for q, v in ((0.5, r.p50_pts), (0.9, r.p90_pts)):
            ranks = [i for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(i - q * n) for i in ranks) <= max(0.01 * n, 1)


def test_points_trend_matches_least_squares(spark, odd_dir):
    src = spark.read.parquet(f"{odd_dir}/player_seasons.parquet").where("pts IS NOT NULL")
    per = defaultdict(list)
    for r in src.select("player_name", "season", "pts").collect():
        per[r.player_name].append((r.season, float(r.pts)))
    for r in players.points_trend_query(spark, odd_dir).collect():
        pts = per[r.player_name]
        assert r.n_seasons == len(pts)
        xs = np.array([p[0] for p in pts], float)
        ys = np.array([p[1] for p in pts], float)
        if len(set(xs)) < 2:
            assert r.slope is None
        else:
            assert abs(r.slope - np.polyfit(xs, ys, 1)[0]) < 1e-6
        assert abs(r.mean_pts - ys.mean()) < 1e-6


def test_components_match_union_find(spark, odd_dir):
    comps = {r.player_id: r.component_id
             for r in games.teammate_components_query(spark, odd_dir).collect()}
    parent = {p: p for p in comps}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    edges = games.player_pair_edges(spark.read.parquet(f"{odd_dir}/game_details.parquet"))
    for r in edges.where("edge_type = 'shares_team'").collect():
        a, b = find(int(r.subject_identifier)), find(int(r.object_identifier))
        parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for p in comps:
        groups[find(p)].append(p)
    for members in groups.values():
        assert {comps[m] for m in members} == {min(members)}


def test_grain_holds_after_dedup(spark, odd_dir):
    from dimfold.operators import checks
    deduped = games.dedup_query(spark, odd_dir)
    assert checks.grain_violations(deduped, games.GRAIN).count() == 0
    assert deduped.count() == deduped.select(*games.GRAIN).distinct().count()


def test_models_score_held_out_rows(spark, odd_dir):
    out = models.game_outcome_query(spark, odd_dir)
    assert out.count() > 0 and abs(out.first().heldout_accuracy - out.first().home_always_accuracy) < 0.2
    pred = models.actor_next_year_class_query(spark, odd_dir)
    assert {r.predicted_next_class for r in pred.collect()} <= {"star", "good", "average", "bad"}
    latest = actors.backfill_table(Warehouse(spark, odd_dir)).where("current_year = 2021")
    assert pred.count() == latest.count()


def test_plans_stay_in_the_jvm(spark, odd_dir):
    for df in [web.users_bitmap_query(spark, odd_dir),
               games.player_pair_edges_query(spark, odd_dir),
               players.cumulative_backfill_query(spark, odd_dir),
               web.array_daily_rollup_query(spark, odd_dir)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in plan


def test_backfill_with_latest_attributes_equals_steps(spark, odd_dir):
    from dimfold.operators import cumulative
    src = spark.read.parquet(f"{odd_dir}/player_seasons.parquet")
    latest = cumulative.cumulate_backfill(
        src, players.KEYS, "season", players.ATTRS, players.STATS, players.START,
        players.END, players._derive, history="season_stats", out_period="current_season",
        policy="latest")
    stepped = players.snapshots_by_steps_query(spark, odd_dir)
    assert same_rows(latest.select(*stepped.columns), stepped)
