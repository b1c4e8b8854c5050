"""Activity date lists and their bitmaps.

A date list holds, per entity and snapshot date, every date the entity was
active on, newest first.  The daily step full-joins yesterday's snapshot to
today's active entities; the backfill builds all snapshots of a period from
one aggregation per entity.  Bitmaps fold a list into an integer of the
trailing window (see :mod:`dimfold.functions.bits`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimfold.functions.arrays import or_empty
from dimfold.functions.bits import DEFAULT_WIDTH, active_within, bits_text, datelist_int


def daily_active(hits: DataFrame, keys: Sequence[str], date: str,
                 out_date: str | None = None) -> DataFrame:
    """Distinct (keys, date) pairs; rows with a NULL key are dropped.

    Rows are dealt by pair before repeats are dropped: most pairs occur once or
    twice, so dropping repeats where rows are read would hold nearly every row of
    a task in memory and move hardly fewer.
    """
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    pairs = hits.where(cond).select(*keys, F.col(date).alias(out_date or date))
    return pairs.repartition(*pairs.columns).distinct()


def datelist_step(prev: DataFrame, active_today: DataFrame, keys: Sequence[str],
                  list_col: str, date_col: str, as_of, buckets: int | None = None) -> DataFrame:
    """Snapshot ``as_of`` from snapshot ``as_of - 1`` and today's active keys.

    Active entities get ``as_of`` in front of their list; the others are
    carried unchanged.  Nobody is dropped.  If ``prev`` lies in ``buckets`` by
    key, today's keys are dealt into as many, once, and ``prev`` is neither
    shuffled nor sorted.
    """
    day = F.lit(as_of).cast("date")
    today = active_today.select(*keys)
    if buckets:
        today = today.repartition(buckets, *keys)
    today = today.distinct().withColumn("_active", F.lit(True))
    if buckets:
        today = today.hint("shuffle_hash")
    p = prev.select(*keys, list_col)
    j = p.join(today, list(keys), "full")
    new_list = F.when(F.col("_active").isNotNull(),
                      F.array_union(F.array(day), or_empty(F.col(list_col), "DATE"))
                      ).otherwise(F.col(list_col))
    return j.select(*keys, new_list.alias(list_col), day.alias(date_col))


def datelist_backfill(active: DataFrame, keys: Sequence[str], date: str, list_col: str,
                      date_col: str, start, end) -> DataFrame:
    """All snapshots ``start..end`` in one pass: each entity's active dates
    are collected once, then every snapshot keeps those up to its date."""
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    per_key = (active.where(F.col(date).between(lo, hi))
               .groupBy(*keys)
               .agg(F.sort_array(F.collect_set(date), asc=False).alias("_dates"),
                    F.min(date).alias("_first")))
    cur = F.col(date_col)
    return (per_key.withColumn(date_col, F.explode(F.sequence("_first", hi)))
            .select(*keys, F.filter("_dates", lambda d: d <= cur).alias(list_col), date_col))


def bitmap_columns(dates: Column, as_of: Column, width: int = DEFAULT_WIDTH,
                   flags: dict[str, int] | None = None) -> list[Column]:
    """``datelist_int``, ``datelist_bits`` and one flag per (name, days)."""
    bits = datelist_int(dates, as_of, width)
    cols = [bits.alias("datelist_int"), bits_text(bits, width).alias("datelist_bits")]
    for name, days in (flags or {}).items():
        cols.append(active_within(bits, days, width).alias(name))
    return cols


MONTHLY_WEEKLY_DAILY = {"dim_is_monthly_active": 30, "dim_is_weekly_active": 7,
                        "dim_is_daily_active": 1}
