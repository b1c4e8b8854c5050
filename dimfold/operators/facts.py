"""Fact-table operators: deduplication at a grain, marker flags, clock
text, and the grouped summary of a fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimfold.functions.text import has_marker


def deduplicate(df: DataFrame, keys: Sequence[str],
                order: Sequence[str] | None = None) -> DataFrame:
    """Keep one whole row per key.

    Rows of a key are ranked by ``order`` (default: every other column,
    NULLs last), so the kept copy does not depend on input order.  Spark
    plans the top-1 per key with a group limit on both sides of the
    shuffle, so a repeated key is cut down before it moves.
    """
    order = list(order) if order is not None else [c for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def marker_flags(df: DataFrame, text: str, markers: dict[str, str]) -> DataFrame:
    """One boolean column per marker: ``text`` contains it (false on NULL)."""
    return df.select("*", *[has_marker(F.col(text), m).alias(name)
                            for name, m in markers.items()])


def fact_summary(fact: DataFrame, dims: Sequence[str], measure: str, flag: str,
                 count_name: str, total_name: str, flagged_name: str,
                 share_name: str) -> DataFrame:
    """Per group: rows, measure total, rows with ``flag`` true, and their share."""
    return (fact.groupBy(*dims)
            .agg(F.count(F.lit(1)).alias(count_name),
                 F.sum(measure).alias(total_name),
                 F.count_if(F.col(flag).eqNullSafe(True)).alias(flagged_name))
            .withColumn(share_name,
                        F.col(flagged_name).cast("double") / F.col(count_name).cast("double")))
