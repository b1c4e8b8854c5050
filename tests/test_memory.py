"""Rows are dealt out before they are grouped, so what a task holds follows its
share of the keys and not the size of the files it reads."""

import datetime as dt

from pyspark.sql import functions as F

from dimfold.operators import activity, checks
from dimfold.plans import players, visitors, web
from dimfold.sources.warehouse import Warehouse


def plan_of(df) -> list[str]:
    """Lines of the physical plan, from the result down to the scans."""
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def assert_dealt_first(df, shuffles: int = 1):
    """No aggregate lies below the lowest shuffle, and there are no more shuffles than named."""
    at = [i for i, line in enumerate(plan_of(df)) if "Exchange" in line]
    assert len(at) == shuffles
    assert not any("Aggregate" in line for line in plan_of(df)[at[-1]:])


def hits(spark):
    day = dt.date(2023, 1, 5)
    rows = [("a", day, 1), ("a", day, 1), ("b", day, 1), ("b", day, 2), ("b", day, None)]
    return spark.createDataFrame(rows, "host string, event_date date, user_id bigint")


def test_duplicates_are_counted_after_dealing(spark):
    found = checks.grain_violations(hits(spark), ["host", "event_date", "user_id"], "copies")
    assert_dealt_first(found)
    assert [(r.host, r.user_id, r.copies) for r in found.collect()] == [("a", 1, 2)]


def test_site_hits_are_counted_after_dealing(spark):
    found = web.site_hits(hits(spark))
    assert_dealt_first(found)
    assert sorted((r.user_id, r.num_site_hits) for r in found.collect()) == [(1, 3), (2, 1)]


def test_active_users_are_told_apart_after_dealing(spark):
    found = web.active_users(hits(spark))
    assert_dealt_first(found)
    assert sorted(r.user_id for r in found.collect()) == ["1", "2"]


def test_host_visitors_are_told_apart_after_dealing(spark):
    found = web.host_daily(hits(spark))
    assert_dealt_first(found, shuffles=2)
    assert sorted((r.host, r.hits, r.unique_visitors) for r in found.collect()) == [("a", 2, 1), ("b", 3, 2)]


def test_a_day_is_dealt_once_to_meet_the_lists(spark):
    lists = spark.createDataFrame([("1", [dt.date(2023, 1, 4)])], "user_id string, dates_active array<date>")
    today = hits(spark).where("user_id IS NOT NULL").select(F.col("user_id").cast("string"))
    step = activity.datelist_step(lists, today, ["user_id"], "dates_active", "date", dt.date(2023, 1, 5), 4)
    assert sum("Exchange" in line for line in plan_of(step)) == 2  # the lists here lie in no buckets
    assert sorted((r.user_id, len(r.dates_active)) for r in step.collect()) == [("1", 2), ("2", 1)]


def test_bitmaps_are_not_copied_for_the_dates_they_count_for(spark):
    numbers = spark.createDataFrame([(1, 0), (2, 40000)], "user_id bigint, number bigint")
    days = visitors.visitor_bitmaps(hits(spark), numbers)
    rolling = visitors.rolling_visitors(days, dt.date(2023, 1, 1), dt.date(2023, 2, 10), visitors.SPANS)
    assert not any("Generate" in line and "visitors" in line for line in plan_of(rolling))
    got = {(r.host, r.date.isoformat()): tuple(r)[2:] for r in rolling.collect()}
    assert len(got) == 60 and got["b", "2023-01-05"] == (2, 2, 2) and got["b", "2023-01-11"] == (0, 2, 2)
    assert got["a", "2023-01-12"] == (0, 0, 1) and ("a", "2023-02-04") not in got


def test_all_snapshots_at_once_get_more_buckets(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("dimfold.sources.bucketed.BUCKET_BYTES", 8 << 10)
    wh = Warehouse(spark, odd_dir, str(tmp_path), reads=("player_seasons",))
    monkeypatch.setattr(players, "_wh", lambda *_: wh)
    assert players.backfill_latest_query(spark, odd_dir).count() > 0
    assert wh.buckets(players.LATEST_TABLE) > wh.buckets("once")
