"""Reduced facts: one row per entity and month holding a metric as an
array with one slot per day.

The daily step writes slot ``dayofmonth(day)`` of the month's array (a
rerun rewrites it, a skipped day is padded with 0, later slots are kept),
so loads are repeatable and order-free.  The backfill builds whole months
from daily values in one aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimfold.functions.arrays import or_empty


def month_of(date: Column) -> Column:
    return F.trunc(date, "month")


def days_in_month(month: Column) -> Column:
    return F.dayofmonth(F.last_day(month))


def slot_write(prev_arr: Column, day: int, value: Column, element_type: str, slots: int = 1) -> Column:
    """``prev_arr`` with slot ``day`` set to ``value`` (0 when NULL), padded
    with 0 up to ``day`` and to ``slots``, and keeping any later slots."""
    zero = F.lit(0).cast(element_type)
    before = or_empty(prev_arr, element_type)
    size = F.size(before)

    def zeros(n: Column) -> Column:
        return F.array_repeat(zero, F.greatest(n, F.lit(0)))

    return F.concat(F.slice(before, 1, day - 1), zeros(F.lit(day - 1) - size),
                    F.array(F.coalesce(value.cast(element_type), zero)),
                    F.slice(before, day + 1, F.greatest(size - day, F.lit(0))),
                    zeros(F.lit(slots) - F.greatest(size, F.lit(day))))


def metric_array_step(prev: DataFrame, daily: DataFrame, keys: Sequence[str],
                      arrays: dict[str, str], as_of, element_type: str,
                      month_col: str, slots: int = 1, buckets: int | None = None) -> DataFrame:
    """Load one day's values into the month rows, of ``slots`` slots or more.

    ``prev`` holds the month's rows (keys, ``month_col``, each array);
    ``daily`` the day's values (keys and the columns that ``arrays`` maps each
    array to).  Entities new this month get zero-padded arrays; entities
    idle today get a 0 in today's slot.  If ``prev`` lies in ``buckets`` by
    key, the day's values are dealt into as many and ``prev`` is neither shuffled
    nor sorted.
    """
    day = F.lit(as_of).cast("date")
    dom = as_of.day
    month = month_of(day)
    p = prev.where(F.col(month_col) == month).select(*keys, *arrays)
    d = daily.select(*keys, *[F.col(v).alias(f"_v_{a}") for a, v in arrays.items()])
    if buckets:
        d = d.repartition(buckets, *keys).hint("shuffle_hash")
    j = p.join(d, list(keys), "full")
    return j.select(*keys, month.alias(month_col),
                    *[slot_write(F.col(a), dom, F.col(f"_v_{a}"), element_type, slots).alias(a)
                      for a in arrays])


def _by_month(daily: DataFrame, keys: Sequence[str], date: str, values: dict[str, str],
              month_col: str) -> DataFrame:
    """One row per entity and month, with each array's values as a map by day of the month."""
    return (daily.groupBy(*keys, month_of(F.col(date)).alias(month_col))
            .agg(*[F.map_from_entries(F.collect_list(
                F.struct(F.dayofmonth(date), F.col(v)))).alias(f"_m_{a}")
                for a, v in values.items()]))


def month_arrays(daily: DataFrame, keys: Sequence[str], date: str,
                 values: dict[str, str], element_type: str, month_col: str) -> DataFrame:
    """Whole-month arrays from daily values: one slot per day of the month,
    0 where an entity has no value.  ``values`` maps array name to the
    daily value column."""
    grouped = _by_month(daily, keys, date, values, month_col)
    zero = F.lit(0).cast(element_type)
    n = days_in_month(F.col(month_col))

    def filled(a: str) -> Column:
        by_day = F.col(f"_m_{a}")
        return F.transform(F.sequence(F.lit(1), n),
                           lambda i: F.coalesce(by_day[i].cast(element_type), zero))

    return grouped.select(*keys, month_col, *[filled(a).alias(a) for a in values])


def merge_days(months: DataFrame, daily: DataFrame, keys: Sequence[str], date: str, values: dict[str, str],
               element_type: str, month_col: str, merge: Callable[[Column, Column], Column]) -> DataFrame:
    """The month rows that ``daily`` has values for, each such slot set to
    ``merge(slot, value)``; the other slots stay.  Entities new in a month start
    from zeros.  Any number of days and months is worked in with one join.
    """
    new = _by_month(daily, keys, date, values, month_col)
    old = months.select(*keys, month_col, *values)
    zero = F.lit(0).cast(element_type)

    def merged(a: str) -> Column:
        def slot(i: Column) -> Column:
            before = F.coalesce(F.try_element_at(F.col(a), i), zero)
            value = F.col(f"_m_{a}")[i].cast(element_type)
            return F.when(value.isNull(), before).otherwise(merge(before, value))
        return F.transform(F.sequence(F.lit(1), days_in_month(F.col(month_col))), slot)

    return new.join(old, [*keys, month_col], "left").select(*keys, month_col, *[merged(a).alias(a) for a in values])


def any_activity(arrays: Sequence[str]) -> Column:
    """Whether a month row has a slot other than 0 in one of its arrays."""
    return reduce(Column.__or__, [F.exists(a, lambda slot: slot != 0) for a in arrays])


MAX_SLOTS = 31


def sum_metric_arrays(df: DataFrame, group: Sequence[str], array: str,
                      out: str = "summed") -> DataFrame:
    """Slot-wise sum across rows of a group, up to its longest array.

    Thirty-one partial sums per group (map-side combined), so the shuffle
    moves one row per group and task instead of one per slot.
    """
    sums = [F.sum(F.try_element_at(F.col(array), F.lit(i))).alias(f"_s{i}")
            for i in range(1, MAX_SLOTS + 1)]
    agg = df.groupBy(*group).agg(F.max(F.size(array)).alias("_len"), *sums)
    return agg.select(*group, F.slice(F.array(*[f"_s{i}" for i in range(1, MAX_SLOTS + 1)]),
                                      1, F.col("_len")).alias(out))


def expand_arrays(df: DataFrame, keys: Sequence[str], month: str, arrays: Sequence[str],
                  date_col: str = "date") -> DataFrame:
    """Arrays back to one row per day: slot i is ``month + (i - 1)`` days."""
    zipped = F.arrays_zip(*[F.col(a) for a in arrays])
    return (df.select(*keys, month, F.posexplode(zipped).alias("_pos", "_v"))
            .select(*keys, F.date_add(F.col(month), F.col("_pos")).alias(date_col),
                    *[F.col("_v")[a].alias(a) for a in arrays]))
