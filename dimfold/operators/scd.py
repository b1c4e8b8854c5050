"""Type-2 slowly changing dimensions over periodic snapshots.

Rows are runs of unchanged tracked values with inclusive integer period
bounds ``start``..``end``; the open run of an entity ends at the as-of
period.  Tracked values compare NULL-safely.  The backfill needs one
shuffle (the window by entity; the grouping reuses its partitioning); the
step joins only the open rows to the new snapshot, and closed rows bypass
the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNCHANGED, CHANGED, NEW, MISSING = "unchanged", "changed", "new", "missing"


def _entity_window(keys: Sequence[str], period: str):
    return Window.partitionBy(*keys).orderBy(period)


def _differs(tracked: Sequence[str], period: str, w) -> Column:
    """True when a tracked value differs from the previous row, or the
    previous row is not the previous period; false on the first row."""
    prev_period = F.lag(period).over(w)
    diff = F.lit(False)
    for c in tracked:
        diff = diff | ~F.lag(F.col(c)).over(w).eqNullSafe(F.col(c))
    gap = F.col(period) - prev_period > F.lit(1)
    return F.when(prev_period.isNull(), F.lit(False)).otherwise(diff | gap)


def change_flags(df: DataFrame, keys: Sequence[str], period: str,
                 tracked: Sequence[str], name: str = "changed") -> DataFrame:
    """Mark rows whose tracked values differ from the entity's previous row."""
    return df.withColumn(name, _differs(tracked, period, _entity_window(keys, period)))


def streak_ids(df: DataFrame, keys: Sequence[str], period: str,
               tracked: Sequence[str], name: str = "streak_id") -> DataFrame:
    """Number each entity's runs of unchanged tracked values from 0."""
    w = _entity_window(keys, period)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = df.withColumn("_changed", _differs(tracked, period, w).cast("int"))
    return (flagged.withColumn(name, F.sum("_changed").over(running).cast("int"))
            .drop("_changed"))


def scd2_backfill(snapshots: DataFrame, keys: Sequence[str], period: str,
                  tracked: Sequence[str], as_of: int, start: str = "start",
                  end: str = "end", as_of_name: str = "as_of") -> DataFrame:
    """Collapse snapshots up to ``as_of`` into runs ``[start, end]``."""
    upto = snapshots.where(F.col(period) <= F.lit(as_of)).select(*keys, *tracked, period)
    streaks = streak_ids(upto, keys, period, tracked, "_streak")
    # Tracked values are constant within a run (NULLs group together), so
    # grouping by them as well keeps the result deterministic.
    return (streaks.groupBy(*keys, "_streak", *tracked)
            .agg(F.min(period).alias(start), F.max(period).alias(end))
            .select(*keys, *tracked, start, end,
                    F.lit(as_of).cast("int").alias(as_of_name)))


def _open_join(scd: DataFrame, snapshot: DataFrame, keys: Sequence[str],
               tracked: Sequence[str], as_of: int, end: str) -> DataFrame:
    open_rows = scd.where(F.col(end) == F.lit(as_of - 1)).alias("o")
    snap = snapshot.select(*keys, *tracked).withColumn("_present", F.lit(True)).alias("s")
    cond = [F.col(f"o.{k}") == F.col(f"s.{k}") for k in keys]
    return open_rows.withColumn("_open", F.lit(True)).alias("o").join(snap, cond, "full")


def _change_class(tracked: Sequence[str]) -> Column:
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"s.{c}"))
    in_open = F.col("o._open").isNotNull()
    in_snap = F.col("s._present").isNotNull()
    return (F.when(in_open & in_snap & same, UNCHANGED)
            .when(in_open & in_snap, CHANGED)
            .when(in_snap, NEW)
            .otherwise(MISSING))


def scd2_changes(scd: DataFrame, snapshot: DataFrame, keys: Sequence[str],
                 tracked: Sequence[str], as_of: int, end: str = "end") -> DataFrame:
    """Classify entities between the open rows as of ``as_of - 1`` and the
    snapshot of ``as_of``: unchanged, changed, new or missing."""
    joined = _open_join(scd, snapshot, keys, tracked, as_of, end)
    return joined.select(
        *[F.coalesce(F.col(f"o.{k}"), F.col(f"s.{k}")).alias(k) for k in keys],
        _change_class(tracked).alias("change_class"))


def scd2_step(scd: DataFrame, snapshot: DataFrame, keys: Sequence[str],
              tracked: Sequence[str], as_of: int, start: str = "start",
              end: str = "end", as_of_name: str = "as_of") -> DataFrame:
    """Advance a history as of ``as_of - 1`` by the snapshot of ``as_of``.

    Closed rows pass; unchanged open rows extend to ``as_of``; changed
    entities keep the old row and get a one-period row; new entities get a
    one-period row; open rows of missing entities stay closed.
    """
    cols = [*keys, *tracked, start, end]
    closed = scd.where(F.col(end) < F.lit(as_of - 1)).select(*cols)
    joined = _open_join(scd, snapshot, keys, tracked, as_of, end)
    cls = _change_class(tracked)

    def row(src: str, start_col: Column, end_col: Column) -> Column:
        return F.struct(*[F.coalesce(F.col(f"o.{k}"), F.col(f"s.{k}")).alias(k) for k in keys],
                        *[F.col(f"{src}.{c}").alias(c) for c in tracked],
                        start_col.cast("int").alias(start), end_col.cast("int").alias(end))

    old_row = row("o", F.col(f"o.{start}"), F.col(f"o.{end}"))
    extended = row("o", F.col(f"o.{start}"), F.lit(as_of))
    fresh = row("s", F.lit(as_of), F.lit(as_of))
    rows = (F.when(cls == UNCHANGED, F.array(extended))
            .when(cls == CHANGED, F.array(old_row, fresh))
            .when(cls == NEW, F.array(fresh))
            .otherwise(F.array(old_row)))
    advanced = joined.select(F.inline(rows))
    return (closed.unionByName(advanced)
            .withColumn(as_of_name, F.lit(as_of).cast("int")))


def scd2_expand(scd: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                start: str, end: str, period: str) -> DataFrame:
    """One row per entity and period covered by each history row."""
    return scd.select(*keys, F.explode(F.sequence(F.col(start), F.col(end))).alias(period),
                      *tracked)


def scd2_as_of(scd: DataFrame, keys: Sequence[str], tracked: Sequence[str],
               start: str, end: str, period: int) -> DataFrame:
    """The tracked values recorded for ``period``."""
    return (scd.where((F.col(start) <= F.lit(period)) & (F.col(end) >= F.lit(period)))
            .select(*keys, *tracked))


def year_start(year: Column) -> Column:
    return F.make_date(year, F.lit(1), F.lit(1))


def year_end(year: Column) -> Column:
    return F.make_date(year, F.lit(12), F.lit(31))


def to_dated(scd: DataFrame, start: str, end: str, start_date: str = "start_date",
             end_date: str = "end_date") -> DataFrame:
    """Year bounds to 1 January and 31 December dates."""
    return (scd.withColumn(start_date, year_start(F.col(start)))
            .withColumn(end_date, year_end(F.col(end))).drop(start, end))


def from_dated(scd: DataFrame, start: str, end: str, start_date: str = "start_date",
               end_date: str = "end_date") -> DataFrame:
    """Dated bounds back to years."""
    return (scd.withColumn(start, F.year(start_date)).withColumn(end, F.year(end_date))
            .drop(start_date, end_date))


def scd2_corrections(current: DataFrame, fresh: DataFrame, keys: Sequence[str], columns: Sequence[str],
                     version: int) -> DataFrame:
    """What ``version`` changes in a recorded history: rows it adds
    (``recorded_version``) and rows it replaces (``replaced_version``).

    ``fresh`` holds the whole corrected history of the entities concerned,
    ``current`` the rows recorded so far and not replaced.  Runs that are split,
    merged or moved are replaced; rows of equal ``columns`` stay as they are.
    """
    concerned = current.join(fresh.select(*keys).distinct(), list(keys), "left_semi")
    rows = concerned.select(*columns, "recorded_version", F.lit(False).alias("_fresh")).unionByName(
        fresh.select(*columns, F.lit(version).alias("recorded_version"), F.lit(True).alias("_fresh")))
    return (rows.groupBy(*columns).agg(F.min("recorded_version").alias("recorded_version"),
                                       F.bool_or("_fresh").alias("_after"), F.bool_and("_fresh").alias("_added"))
            .where(~F.col("_after") | F.col("_added"))
            .select(*columns, "recorded_version", F.when(~F.col("_after"), version).alias("replaced_version")))


def scd2_recorded(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The recorded history that the changes of all versions so far add up to."""
    return changes.groupBy(*columns, "recorded_version").agg(F.max("replaced_version").alias("replaced_version"))
