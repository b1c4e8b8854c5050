"""Changes to hits that are loaded already: a day delivered anew, deliveries
that come late and in any order, and users whose data is to be deleted.

Each change reads what it concerns and brings the tables built on hits to the
state that a load of the changed hits would give.  The outcome is written beside
the earlier state, under a name made from the change itself: the same change
again finds its tables complete, and a stopped one goes on at the first table
that isn't.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimfold.operators import activity, reduced
from dimfold.plans import web
from dimfold.sources import schemas, storage
from dimfold.sources.warehouse import Warehouse

DELIVERED_MONTHS = "month date, host string, hit_array array<bigint>, unique_visitors array<bigint>, delivery int"


def content_mark(rows: DataFrame) -> str:
    """A short text that equal sets of rows share, whatever their order;
    repeated rows count."""
    names = sorted(rows.columns)
    sums = [F.sum(F.xxhash64(F.lit(seed), *names).cast("decimal(20,0)")) for seed in (0, 1)]
    return hashlib.sha1(str(tuple(rows.agg(F.count(F.lit(1)), *sums).first())).encode()).hexdigest()[:16]


@dataclass(frozen=True)
class ActivityTables:
    """Typed hits and the tables built on them, in one state."""

    hits: DataFrame
    users: DataFrame
    metrics: DataFrame
    hosts: DataFrame


def load_tables(wh: Warehouse, hits: DataFrame, folder: str) -> ActivityTables:
    """All tables of ``hits``, each built in one pass under ``folder``; the users
    date lists are those of January's days."""
    return ActivityTables(
        hits,
        wh.build(f"{folder}/{web.USERS_TABLE}", lambda: activity.datelist_backfill(
            web.active_users(hits), ["user_id"], "date_active", "dates_active", "date", web.MONTH, web.LAST_DAY),
            "date", schemas.USERS_CUMULATED),
        wh.build(f"{folder}/{web.ARRAY_METRICS_TABLE}", lambda: web.site_hit_months(hits),
                 "month_start", schemas.ARRAY_METRICS),
        wh.build(f"{folder}/{web.HOST_REDUCED_TABLE}", lambda: web.host_months(hits),
                 "month", schemas.HOST_ACTIVITY_REDUCED))


# -- a day delivered anew --------------------------------------------------------

def moved_users(before: DataFrame, after: DataFrame, snapshot: DataFrame, day: dt.date) -> DataFrame:
    """Users active on ``day`` by only one of two sets of hits, with all their
    active dates ``before`` and ``after``, newest first.  ``snapshot`` is the
    latest date list of every user."""
    was, now = (h.where(F.col("user_id").isNotNull()).select(web.user_text().alias("user_id"), F.lit(side).alias("side"))
                for h, side in ((before, 0), (after, 1)))
    moved = (was.unionByName(now).groupBy("user_id")
             .agg(F.min("side").alias("first"), F.max("side").alias("side")).where("first = side"))
    dates = F.coalesce("dates_active", F.array().cast("array<date>"))
    active = F.sort_array(F.array_union(dates, F.array(F.lit(day))), asc=False)
    return moved.join(snapshot, "user_id", "left").select(
        "user_id", dates.alias("before"),
        F.when(F.col("side") == 1, active).otherwise(F.array_remove(dates, F.lit(day))).alias("after"))


def _replace_slot(rows: DataFrame, hits: DataFrame, table: web.MonthTable, day: dt.date) -> DataFrame:
    """The month rows of ``day`` with its slot measured from ``hits``; entities
    left without any activity in the month are dropped."""
    slots = (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    return reduced.metric_array_step(rows, table.measure(hits), table.keys, table.values, day, table.element_type,
                                     table.month, slots.day).where(reduced.any_activity(list(table.values)))


def reload_day(wh: Warehouse, tables: ActivityTables, day: dt.date, delivered: DataFrame,
               end: dt.date = web.LAST_DAY) -> tuple[ActivityTables, DataFrame]:
    """Put ``delivered`` in place of the hits of ``day``; the tables afterwards,
    and the rows of the users date lists that this adds, changes or removes.

    Only users who are active on ``day`` by one of both deliveries change.  Their
    lists of all later days follow from the latest one, so no day is loaded again
    and no chain of days is run.  Snapshots and months before ``day`` stay where
    they are.
    """
    folder = f"reloads/{day.isoformat()}-{content_mark(delivered)}"
    of_day, later = F.col("event_date") == F.lit(day), F.col("date") >= F.lit(day)
    hits = wh.build(f"{folder}/{web.HITS_TABLE}", lambda: delivered, "event_date", schemas.WEB_HITS)
    moved = wh.build(f"{folder}/moved_users", lambda: moved_users(
        tables.hits.where(of_day), hits, tables.users.where(F.col("date") == F.lit(end)), day))

    def until_date(dates: str):
        return F.filter(dates, lambda d: d <= F.col("date"))

    lists = (moved.withColumn("date", F.explode(F.sequence(F.lit(day), F.lit(end))))
             .select("user_id", "date", until_date("before").alias("before"), until_date("after").alias("after")))
    changes = lists.select(
        "user_id", "date",
        F.when(F.size("before") == 0, "added").when(F.size("after") == 0, "removed").otherwise("changed").alias("change"),
        F.when(F.size("after") > 0, F.col("after")).alias("dates_active"))
    users = wh.build(f"{folder}/{web.USERS_TABLE}", lambda: (
        tables.users.where(later).join(moved, "user_id", "left_anti")
        .unionByName(changes.where("change <> 'removed'").select("user_id", "dates_active", "date"))),
        "date", schemas.USERS_CUMULATED)

    month = F.lit(day.replace(day=1))
    site_hits = F.col("metric_name") == web.SITE_HITS
    metrics = wh.build(f"{folder}/{web.ARRAY_METRICS_TABLE}", lambda: _replace_slot(
        tables.metrics.where(site_hits), hits, web.USER_METRICS[web.SITE_HITS], day)
        .withColumn("metric_name", F.lit(web.SITE_HITS)), "month_start", schemas.ARRAY_METRICS)
    hosts = wh.build(f"{folder}/{web.HOST_REDUCED_TABLE}", lambda: _replace_slot(
        tables.hosts, hits, web.HOST_MONTHS, day), "month", schemas.HOST_ACTIVITY_REDUCED)
    return ActivityTables(
        tables.hits.where(~of_day).unionByName(hits),
        tables.users.where(~later).unionByName(users),
        tables.metrics.where(~(site_hits & (F.col("month_start") == month))).unionByName(metrics),
        tables.hosts.where(F.col("month") != month).unionByName(hosts)), changes


# -- deliveries in any order -----------------------------------------------------

def take_in_deliveries(wh: Warehouse, deliveries: Sequence[DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Take further deliveries of raw hits into the monthly host arrays, one
    after the other; the arrays after the last, and the rows that each delivery
    added or changed, with its number.

    A delivery is appended to the typed hits as files of its own, and its
    unreadable rows are quarantined.  Only days that it has hits for are counted
    again, for its hosts alone, and only months that it reaches are written.  One
    that comes again is known by its content and changes nothing.
    """
    def stored(table: str, month: dt.date) -> str:
        return storage.partition_path(wh.path(table), "part", month)

    def read(paths: list[str]) -> DataFrame:
        return wh.spark.read.schema(DELIVERED_MONTHS).parquet(*paths) if paths else wh.spark.createDataFrame(
            [], DELIVERED_MONTHS)

    def write(table: str, rows) -> None:
        built = wh.build(table, lambda: rows().withColumn("part", F.col("month")), "part")
        latest.update({r.part: stored(table, r.part) for r in built.select("part").distinct().collect()})

    latest: dict[dt.date, str] = {}  # where each month's rows lie
    loaded = web.hits(wh)
    write(f"deliveries/loaded/{web.HOST_REDUCED_TABLE}", lambda: web.host_months(loaded).withColumn("delivery", F.lit(0)))
    taken: list[str] = []
    changed: list[str] = []
    for number, raw in enumerate(deliveries, 1):
        mark = content_mark(raw)
        if mark in taken:
            continue
        taken.append(mark)
        folder = f"deliveries/{number}-{hashlib.sha1(' '.join(taken).encode()).hexdigest()[:16]}/"
        new = web.store_hits(wh, raw, folder)
        loaded = loaded.unionByName(new)
        days = [r.event_date for r in new.select("event_date").distinct().collect()]
        if not days:
            continue
        months = sorted({d.replace(day=1) for d in days})
        before = read([latest[m] for m in months if m in latest])

        def after():
            seen = (loaded.where(F.col("event_date").isin(days))
                    .join(new.select("host", "event_date").distinct(), ["host", "event_date"], "left_semi"))
            rows = reduced.merge_days(before, web.host_daily(seen), ["host"], "date", web.HOST_MONTHS.values, "bigint",
                                      "month", lambda slot, value: value).withColumn("delivery", F.lit(number))
            return before.join(rows, ["month", "host"], "left_anti").unionByName(rows)

        write(folder + web.HOST_REDUCED_TABLE, after)
        changed.append(read([latest[m] for m in months]).where(F.col("delivery") == number))
    columns = ["month", "host", "hit_array", "unique_visitors"]
    return (read(list(latest.values())).select(*columns),
            reduce(DataFrame.unionByName, changed, read([])).select("delivery", *columns))


# -- users to delete ---------------------------------------------------------------

def erase_users(wh: Warehouse, tables: ActivityTables, users: DataFrame) -> tuple[ActivityTables, DataFrame]:
    """Write all tables, and the quarantine of hits, without the given users
    (``user_id``); the tables afterwards, and per target the rows removed,
    changed and kept.

    Tables by user lose those users' rows.  Of the host arrays, what the users
    contributed is taken off, so the remaining hits are not counted again.  The
    list of users is not stored.  Raw files and the earlier state of the tables
    still hold the users until whoever keeps those folders drops them.
    """
    ids = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    texts = ids.select(web.user_text().alias("user_id"))
    folder = f"erasures/{content_mark(ids)}"

    def hosts_without() -> DataFrame:
        erased = web.host_daily(tables.hits.join(ids, "user_id", "left_semi"))
        rows = reduced.merge_days(tables.hosts, erased, ["host"], "date", web.HOST_MONTHS.values, "bigint", "month",
                                  lambda slot, value: slot - value)
        return (tables.hosts.join(rows, ["month", "host"], "left_anti")
                .unionByName(rows.where(reduced.any_activity(list(web.HOST_MONTHS.values)))))

    wh.build(f"{folder}/{web.QUARANTINE_TABLE}",
             lambda: wh.read(web.QUARANTINE_TABLE).join(ids, "user_id", "left_anti"))
    after = ActivityTables(
        wh.build(f"{folder}/{web.HITS_TABLE}", lambda: tables.hits.join(ids, "user_id", "left_anti"),
                 "event_date", schemas.WEB_HITS),
        wh.build(f"{folder}/{web.USERS_TABLE}", lambda: tables.users.join(texts, "user_id", "left_anti"),
                 "date", schemas.USERS_CUMULATED),
        wh.build(f"{folder}/{web.ARRAY_METRICS_TABLE}", lambda: tables.metrics.join(ids, "user_id", "left_anti"),
                 "month_start", schemas.ARRAY_METRICS),
        wh.build(f"{folder}/{web.HOST_REDUCED_TABLE}", hosts_without, "month", schemas.HOST_ACTIVITY_REDUCED))
    same_hosts = after.hosts.join(tables.hosts, tables.hosts.columns, "left_semi")
    return after, erasure_counts(wh, [
        ("hits", tables.hits, after.hits, after.hits),
        (web.USERS_TABLE, tables.users, after.users, after.users),
        (web.ARRAY_METRICS_TABLE, tables.metrics, after.metrics, after.metrics),
        (web.HOST_REDUCED_TABLE, tables.hosts, after.hosts, same_hosts)])


def erasure_counts(wh: Warehouse, targets: Sequence[tuple[str, DataFrame, DataFrame, DataFrame]]) -> DataFrame:
    """Rows removed, changed and kept of each target, from its rows before and
    after and those that are the same in both."""
    parts = []
    for name, *states in targets:
        for rows, state in [(wh.spark.range(1), None), *zip(states, range(3))]:
            parts.append(rows.select(F.lit(name).alias("target"), *[
                F.lit(int(state == i)).cast("bigint").alias(column)
                for i, column in enumerate(("before", "after", "same"))]))
    return reduce(DataFrame.unionByName, parts).groupBy("target").agg(
        (F.sum("before") - F.sum("after")).alias("rows_removed"),
        (F.sum("after") - F.sum("same")).alias("rows_changed"), F.sum("same").alias("rows_kept"))
