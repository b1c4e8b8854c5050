"""Joining facts to the history row valid at their time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN_DAYS = 3650


def valid_at(facts: DataFrame, history: DataFrame, keys: Sequence[str], at: Column, start: str, end: str,
             values: dict[str, str], span_days: int = SPAN_DAYS) -> DataFrame:
    """``facts`` with ``values`` (history column to output name) of the history
    row with equal ``keys`` and ``start <= at <= end``, NULL where there is none.

    History rows of an entity must not overlap; a NULL ``end`` is open.  Time
    is cut into spans, and each history row stands once in every span it
    touches.  So a fact meets only the rows of its own span, in a plain equality
    join whose crowded keys adaptive execution can split.
    """
    def span(day: Column) -> Column:
        return F.floor(F.unix_date(day) / span_days)

    last = F.lit(facts.agg(F.max(at)).first()[0]).cast("date")  # open rows end with the facts
    until = F.least(F.coalesce(F.col(end), last), last)
    rows = history.where(F.col(start) <= until).select(
        *[F.col(k).alias(f"_h_{k}") for k in keys], F.col(start).alias("_from"), until.alias("_until"),
        F.explode(F.sequence(span(F.col(start)), span(until))).alias("_h_span"),
        *[F.col(name).alias(f"_h_{name}_") for name in values])
    f = facts.withColumn("_at", at).withColumn("_span", span(F.col("_at")))
    valid = (F.col("_span") == F.col("_h_span")) & F.col("_at").between(F.col("_from"), F.col("_until"))
    for k in keys:
        valid = valid & (F.col(k) == F.col(f"_h_{k}"))
    return f.join(rows, valid, "left").select(
        *facts.columns, *[F.col(f"_h_{name}_").alias(out) for name, out in values.items()])
