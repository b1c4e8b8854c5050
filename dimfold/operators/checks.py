"""Table checks: grain violations, duplicates and the constraints a primary
key, an enum domain or a foreign key would enforce.

Parquet enforces none of these, so loads run them as queries.  Each is one
aggregation, never a self-join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VIOLATION_COLUMNS = ["table_name", "violation", "key_text", "row_count"]


def grain_violations(df: DataFrame, keys: Sequence[str],
                     count_name: str = "row_count") -> DataFrame:
    """Keys that occur on more than one row, with their row counts.

    NULL key parts group together, as one value.  Rows are dealt by key before
    they are counted: most keys occur once, so counting where rows are read would
    hold nearly every row of a task in memory and move no fewer.
    """
    return (df.select(*keys).repartition(*keys).groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def key_text(cols: Sequence[str]) -> Column:
    """Key values joined with ``|``; a NULL part is empty text."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def _report(df: DataFrame, table_name: str, violation: str) -> DataFrame:
    return (df.groupBy("key_text").agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table_name).alias("table_name"),
                    F.lit(violation).alias("violation"), "key_text", "row_count"))


def constraint_violations(df: DataFrame, table_name: str, primary_key: Sequence[str],
                          domains: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """What a primary key and enum domains would reject.

    ``duplicate_key``: a complete key on more than one row; ``null_key``: a
    row with a NULL key part; ``bad_domain``: a non-NULL value outside its
    domain.  One row per (violation, key_text) with the offending row count.
    """
    keyed = df.withColumn("key_text", key_text(primary_key))
    no_null = F.lit(True)
    for c in primary_key:
        no_null = no_null & F.col(c).isNotNull()
    dup = (keyed.where(no_null).groupBy("key_text")
           .agg(F.count(F.lit(1)).alias("row_count"))
           .where(F.col("row_count") > 1)
           .select(F.lit(table_name).alias("table_name"),
                   F.lit("duplicate_key").alias("violation"), "key_text", "row_count"))
    parts = [dup, _report(keyed.where(~no_null), table_name, "null_key")]
    for col, domain in (domains or {}).items():
        bad = F.col(col).isNotNull() & ~F.col(col).isin(list(domain))
        parts.append(_report(keyed.where(bad), table_name, "bad_domain"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dangling_references(child: DataFrame, table_name: str, child_key: Sequence[str],
                        refs: Sequence[tuple[Sequence[str], DataFrame, Sequence[str]]]
                        ) -> DataFrame:
    """Child rows whose reference columns match no parent row.

    ``refs`` holds (child columns, parent table, parent columns).  Each
    reference is one left join to the parent's distinct keys with a marker;
    a row dangling at several ends counts once.
    """
    joined = child
    found = []
    for i, (cols, parent, pcols) in enumerate(refs):
        marker = f"_found{i}"
        p = (parent.select(*[F.col(pc).alias(c) for c, pc in zip(cols, pcols)])
             .distinct().withColumn(marker, F.lit(True)))
        joined = joined.join(p, list(cols), "left")
        found.append(F.col(marker).isNull())
    missing = found[0]
    for f in found[1:]:
        missing = missing | f
    rows = joined.where(missing).withColumn("key_text", key_text(child_key))
    return _report(rows, table_name, "dangling")


def snapshot_counts(df: DataFrame, period: str, name: str = "row_count") -> DataFrame:
    """Row count per period."""
    return df.groupBy(period).agg(F.count(F.lit(1)).alias(name))
