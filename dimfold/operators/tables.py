"""Loading into declared tables: conforming a load to its schema, and
upserting new values into a keyed table without a merge-capable format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the declared types, in
    the declared order; a missing column fails the load."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str],
           update_cols: Sequence[str]) -> DataFrame:
    """The target after inserting new keys and overwriting ``update_cols``
    of existing ones (other columns keep the target's value).

    One full outer join on the key with a presence marker; the result is
    written as a new version (or partition) of the table, since a Parquet
    path cannot be overwritten while it is being read.
    """
    t = target.alias("t")
    u = updates.withColumn("_u", F.lit(True)).alias("u")
    cond = [F.col(f"t.{k}") == F.col(f"u.{k}") for k in keys]
    j = t.join(u, cond, "full")
    present = F.col("u._u").isNotNull()
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.coalesce(F.col(f"u.{c}"), F.col(f"t.{c}")).alias(c))
        elif c in update_cols:
            cols.append(F.when(present, F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            cols.append(F.col(f"t.{c}").alias(c))
    return j.select(*cols)
