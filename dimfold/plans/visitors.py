"""Exact distinct visitors of a host over any span of days.

Users are numbered densely, and each day keeps one bitmap of user numbers per
host, cut into buckets.  Bitmaps of several days merge by OR, so a visitor of
many days counts once, and no hit is read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimfold.operators.numbering import number_ids
from dimfold.plans import web
from dimfold.sources.warehouse import Warehouse

NUMBERS_TABLE = "user_numbers"
DAYS_TABLE = "host_visitor_days"
LAST_DAY = dt.date(2023, 2, 2)
SPANS = {"daily_visitors": 1, "weekly_visitors": 7, "monthly_visitors": 30}


def user_numbers(wh: Warehouse) -> DataFrame:
    """A number for every user with a hit.  Users whom a delivery brings get the
    next ones, so earlier bitmaps stay valid."""
    known = user_numbers(wh.before) if wh.before else None

    def make():
        users = web.ingest(wh).where(F.col("user_id").isNotNull()).select("user_id").distinct()
        if known is None:
            return number_ids(users, "user_id")
        return number_ids(users.join(known, "user_id", "left_anti"), "user_id", known.count())

    new = wh.build(NUMBERS_TABLE, make)
    return new if known is None else known.unionByName(new)


def visitor_bitmaps(hits: DataFrame, numbers: DataFrame) -> DataFrame:
    """Bitmaps of the user numbers of each host and day.  A host with only
    anonymous hits has one without visitors.

    Visitors are dealt by bitmap before one is made of them, so a bitmap is
    made once and not in part by every task.
    """
    keys = ["host", "bucket", "event_date"]
    seen = hits.select("host", "event_date", "user_id").repartition("host", "event_date", "user_id").distinct()
    number = F.coalesce(F.col("number"), F.lit(0))
    placed = seen.join(numbers, "user_id", "left").select(
        "host", F.bitmap_bucket_number(number).alias("bucket"), "event_date",
        F.when(F.col("user_id").isNotNull(), F.bitmap_bit_position(number)).alias("position"))
    return placed.repartition(*keys).groupBy(*keys).agg(F.bitmap_construct_agg("position").alias("visitors"))


def visitor_days(wh: Warehouse) -> DataFrame:
    """The daily table.  After a delivery, only days that it has hits for are
    built again; the others are read from where they are."""
    if not wh.before:
        return wh.build(DAYS_TABLE, lambda: visitor_bitmaps(web.hits(wh), user_numbers(wh)), "event_date")
    changed = F.col("event_date").isin(list(web.delivered_days(wh)))
    new = wh.build(DAYS_TABLE, lambda: visitor_bitmaps(web.hits(wh).where(changed), user_numbers(wh)), "event_date")
    return visitor_days(wh.before).where(~changed).unionByName(new)


def rolling_visitors(days: DataFrame, start: dt.date, end: dt.date, spans: dict[str, int]) -> DataFrame:
    """Distinct visitors of each host in the ``spans`` (column to days) that end
    with each date from ``start`` to ``end``, for dates with a hit in the longest.

    Bitmaps are dealt by host and bucket once and merged over a window of days
    where they lie, so none is copied for the dates it counts for, and only
    counts move on.  Dates without a bitmap of their own get an empty one.
    """
    longest = max(spans.values())
    near = days.where(F.col("event_date").between(F.lit(start - dt.timedelta(days=longest - 1)), F.lit(end))).select(
        "host", "bucket", F.col("event_date").alias("date"), "visitors", F.lit(1).alias("seen"))
    dates = F.sequence(F.greatest(F.min("date"), F.lit(start)), F.lit(end))
    idle = (near.groupBy("host", "bucket").agg(F.array_except(dates, F.collect_set("date")).alias("dates"))
            .select("host", "bucket", F.explode("dates").alias("date"), F.lit(b"").alias("visitors"), F.lit(0).alias("seen")))
    by_day = Window.partitionBy("host", "bucket").orderBy(F.unix_date("date"))

    def trailing(n: int):
        return by_day.rangeBetween(1 - n, 0)

    merged = near.unionByName(idle).select(
        "host", "date", F.max("seen").over(trailing(longest)).alias("seen"),
        *[F.bitmap_count(F.bitmap_or_agg("visitors").over(trailing(n))).alias(name) for name, n in spans.items()])
    return (merged.where((F.col("seen") == 1) & (F.col("date") >= F.lit(start)))
            .groupBy("host", "date").agg(*[F.sum(name).alias(name) for name in spans]))


def host_rolling_visitors_query(spark, data_dir: str) -> DataFrame:
    """Exact visitors per host over the trailing day, week and month."""
    wh = web.with_delivery(spark, data_dir)
    return rolling_visitors(visitor_days(wh), web.MONTH, LAST_DAY, SPANS)
