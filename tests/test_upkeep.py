"""Changes to loaded hits: every table ends as a fresh load of the changed hits."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimfold.plans import upkeep, web
from dimfold.sources.warehouse import Warehouse

DAY = dt.date(2023, 1, 15)


def same_rows(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def assert_fresh(wh, tables, hits):
    fresh = upkeep.load_tables(wh, hits, "fresh")
    assert same_rows(tables.hits, hits)
    for name in ("users", "metrics", "hosts"):
        assert same_rows(getattr(tables, name), getattr(fresh, name)), name


@pytest.fixture
def wh(spark, odd_dir, tmp_path):
    return Warehouse(spark, odd_dir, str(tmp_path), reads=("web_events",))


def test_reloaded_day_replaces_its_hits(wh):
    """The day first gets the hits of the next one, which are wrong on purpose."""
    hits = web.hits(wh)
    date = F.col("event_date")
    wrong = hits.where(date == DAY + dt.timedelta(days=1)).withColumn("event_date", F.lit(DAY))
    faulty = upkeep.load_tables(wh, hits.where(date != DAY).unionByName(wrong), "faulty")
    tables, changes = upkeep.reload_day(wh, faulty, DAY, hits.where(date == DAY))
    assert_fresh(wh, tables, hits)
    kinds = {r.change: r["count"] for r in changes.groupBy("change").count().collect()}
    assert set(kinds) == {"added", "changed", "removed"}
    keys = ["user_id", "date"]
    assert changes.where("change = 'added'").count() == tables.users.join(faulty.users, keys, "left_anti").count()
    assert changes.where("change = 'removed'").count() == faulty.users.join(tables.users, keys, "left_anti").count()
    both = tables.users.join(faulty.users.withColumnRenamed("dates_active", "old"), keys)
    assert same_rows(changes.where("change = 'changed'").select(*keys, "dates_active"),
                     both.where("dates_active <> old").select(*keys, "dates_active"))
    assert upkeep.reload_day(wh, tables, DAY, hits.where(date == DAY + dt.timedelta(days=40)))[0].hits.where(
        date == DAY).isEmpty()


def test_deliveries_come_in_any_order(spark, odd_dir, tmp_path):
    wh = Warehouse(spark, odd_dir, str(tmp_path), reads=("web_events", "web_events_next"))
    raw = wh.raw("web_events_next")
    part = F.pmod(F.xxhash64("event_time", "url"), F.lit(3))
    parts = [raw.where(part == i) for i in range(3)]
    months, changes = upkeep.take_in_deliveries(wh, [*parts, parts[0]])
    every = web.parse_hits(wh.raw("web_events").unionByName(raw)).where("_reason IS NULL")
    assert same_rows(months, web.host_months(every))
    assert same_rows(months, upkeep.take_in_deliveries(wh, parts[::-1])[0])
    for number, delivery in enumerate(parts, 1):
        reached = web.parse_hits(delivery).where("_reason IS NULL").select(
            F.trunc("event_date", "month").alias("month"), "host").distinct()
        assert same_rows(changes.where(F.col("delivery") == number).select("month", "host"), reached)
    assert changes.where("delivery = 4").isEmpty()


def test_erased_users_leave_no_trace(wh):
    hits = web.hits(wh)
    loaded = upkeep.load_tables(wh, hits, "loaded")
    asked = web.user_text().endswith("4")
    tables, counts = upkeep.erase_users(wh, loaded, hits.where(asked).select("user_id"))
    rest = hits.where(~F.coalesce(asked, F.lit(False)))
    assert_fresh(wh, tables, rest)
    counts = {r.target: r for r in counts.collect()}
    for target, before in (("hits", hits), ("users_cumulated", loaded.users), ("array_metrics", loaded.metrics),
                           ("host_activity_reduced", loaded.hosts)):
        r = counts[target]
        assert r.rows_removed + r.rows_changed + r.rows_kept == before.count()
        assert (r.rows_changed > 0) == (target == "host_activity_reduced")
    assert counts["hits"].rows_removed == hits.where(asked).count() > 0
    nobody = hits.where("false").select("user_id")
    assert_fresh(wh, upkeep.erase_users(wh, tables, nobody)[0], rest)
