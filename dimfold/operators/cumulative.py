"""Cumulative dimensions: one row per entity and period holding its whole
history as an array of structs.

Two ways to build them:

* ``cumulate_backfill`` builds every snapshot of a period range in one
  pass: one shuffle groups each entity's rows, then each snapshot is cut
  from the entity's sorted history with an array filter (no self-join, no
  per-period loop).
* ``cumulate_step`` folds one new period into the previous snapshot with a
  single full outer join on the key, reading nothing else.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimfold.functions.arrays import first_item, last_item, or_empty, safe_ratio


def period_spine(src: DataFrame, keys: Sequence[str], period: str, start: int,
                 end: int, out_period: str | None = None) -> DataFrame:
    """One row per entity and period from ``greatest(first, start)`` to ``end``.

    ``played`` tells whether the entity has a source row in that period.
    Entities first seen after ``end`` get no rows.
    """
    out_period = out_period or period
    seen = (src.groupBy(*keys)
            .agg(F.min(period).alias("_first"),
                 F.collect_set(period).alias("_played"))
            .where(F.col("_first") <= F.lit(end)))
    return (seen
            .select(*keys, "_played",
                    F.explode(F.sequence(F.greatest("_first", F.lit(start)),
                                         F.lit(end))).alias(out_period))
            .select(*keys, out_period,
                    F.array_contains("_played", F.col(out_period)).alias("played")))


def static_attributes(src: DataFrame, keys: Sequence[str], cols: Sequence[str],
                      period: str, policy: str = "latest") -> DataFrame:
    """One value per entity for each fixed attribute.

    ``latest``: the value of the latest period where it is not NULL.
    ``max``: the greatest value over all periods, NULLs ignored.
    """
    if policy == "max":
        aggs = [F.max(c).alias(c) for c in cols]
    elif policy == "latest":
        aggs = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col(period))).alias(c)
                for c in cols]
    else:
        raise ValueError(f"unknown policy {policy!r}")
    return src.groupBy(*keys).agg(*aggs)


def cumulate_backfill(src: DataFrame, keys: Sequence[str], period: str,
                      static: Sequence[str], item: Sequence[str], start: int,
                      end: int, derive: Callable[[Column, Column], dict[str, Column]],
                      history: str, out_period: str,
                      policy: str = "max") -> DataFrame:
    """Every snapshot ``start..end`` of a cumulative dimension in one pass.

    ``item`` columns (with ``period`` first) form the history structs, oldest
    first; only source rows inside ``[start, end]`` enter history, while
    every row feeds the first period and the fixed attributes.  ``derive``
    maps (history so far, snapshot period) to extra columns such as a tier
    or a recency.  ``policy`` picks fixed attributes: ``max`` over all
    periods, or ``latest`` non-NULL as of each snapshot.
    """
    in_range = F.col(period).between(F.lit(start), F.lit(end))
    entry = F.struct(*[F.col(c) for c in [period, *item]])
    aggs = [F.min(period).alias("_first"),
            F.sort_array(F.collect_list(F.when(in_range, entry))).alias("_all")]
    if policy == "max":
        aggs += [F.max(c).alias(c) for c in static]
    elif policy == "latest":
        aggs += [F.sort_array(F.collect_list(F.when(
            F.col(c).isNotNull(), F.struct(F.col(period).alias("p"), F.col(c).alias("v")))))
                 .alias(f"_v_{c}") for c in static]
    else:
        raise ValueError(f"unknown policy {policy!r}")
    grouped = src.groupBy(*keys).agg(*aggs).where(F.col("_first") <= F.lit(end))
    spine = grouped.withColumn(
        out_period, F.explode(F.sequence(F.greatest("_first", F.lit(start)), F.lit(end))))
    cur = F.col(out_period)
    hist = F.filter("_all", lambda x: x[period] <= cur)
    spine = spine.withColumn(history, hist)
    if policy == "latest":
        for c in static:
            spine = spine.withColumn(
                c, last_item(F.filter(f"_v_{c}", lambda x: x["p"] <= cur))["v"])
    extra = derive(F.col(history), cur)
    return spine.select(*keys, *static, history,
                        *[v.alias(k) for k, v in extra.items()], out_period)


def cumulate_step(prev: DataFrame, new: DataFrame, keys: Sequence[str],
                  static: Sequence[str], history: str, item: Column,
                  item_type: str, as_of: int, out_period: str,
                  on_new: dict[str, Column], on_carry: dict[str, Column],
                  ) -> DataFrame:
    """Fold period ``as_of`` (``new``, one row per key) into ``prev``.

    Entities are never dropped.  Fixed attributes take the new value unless
    it is NULL; ``item`` is appended to the history of entities present in
    ``new``.  ``on_new`` gives derived columns for entities in ``new``
    (expressions over ``new`` columns, prefixed ``n.``), ``on_carry`` those
    of entities only in ``prev`` (over ``p.``).
    """
    p = prev.alias("p")
    n = new.withColumn("_present", F.lit(True)).alias("n")
    cond = [F.col(f"p.{k}") == F.col(f"n.{k}") for k in keys]
    joined = p.join(n, cond, "full")
    present = F.col("n._present").isNotNull()
    cols = [F.coalesce(F.col(f"n.{k}"), F.col(f"p.{k}")).alias(k) for k in keys]
    cols += [F.coalesce(F.col(f"n.{c}"), F.col(f"p.{c}")).alias(c) for c in static]
    cols.append(F.when(present, F.concat(or_empty(F.col(f"p.{history}"), item_type),
                                         F.array(item)))
                .otherwise(F.col(f"p.{history}")).alias(history))
    for name in on_new:
        cols.append(F.when(present, on_new[name]).otherwise(on_carry[name]).alias(name))
    cols.append(F.lit(as_of).alias(out_period))
    return joined.select(*cols)


def unnest_history(snapshot: DataFrame, keys: Sequence[str], history: str) -> DataFrame:
    """One row per history item: the keys and the item's fields."""
    return snapshot.select(*keys, F.inline(history))


def first_last_ratio(snapshot: DataFrame, keys: Sequence[str], history: str,
                     field: str, first_name: str, latest_name: str,
                     ratio_name: str) -> DataFrame:
    """First and latest value of a history field and latest / first."""
    first = first_item(F.col(history))[field]
    latest = last_item(F.col(history))[field]
    return (snapshot
            .select(*keys, first.alias(first_name), latest.alias(latest_name))
            .withColumn(ratio_name, safe_ratio(F.col(latest_name), F.col(first_name))))
