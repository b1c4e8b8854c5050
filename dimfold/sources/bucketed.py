"""Tables kept in place by key: hashed into buckets.

A join on the key reads such a table as it lies.  Only the other side is
shuffled, into the same buckets, so adding a small table to a large one costs
what the small one holds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dimfold.sources import storage

# Small enough that a table has a few buckets for each core, so no core idles while
# the last ones are joined and written.
BUCKET_BYTES = 8 << 20
BUCKET_ROWS = 50_000
WRITE_OPTIONS = {"parquet.block.size": storage.ROW_GROUP_BYTES, **storage.CODEC}


def bucket_count(spark: SparkSession, source_bytes: int, rows: int | None = None) -> int:
    """Buckets for a table made from ``source_bytes`` of files: one for every
    ``BUCKET_BYTES``, and no more than the session's shuffle partitions or, if the
    number of ``rows`` is known, one for every ``BUCKET_ROWS``."""
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if rows is not None:
        most = min(most, max(1, -(-rows // BUCKET_ROWS)))
    return min(most, max(1, -(-source_bytes // BUCKET_BYTES)))


def _table(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], buckets: int,
           partition: str | None = None) -> str:
    """Name of the session's table over ``path``, registered if it wasn't."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    by = ", ".join(f"`{key}`" for key in keys)
    parts = f"PARTITIONED BY (`{partition}`)" if partition else ""
    name = "bucketed_" + hashlib.sha1(f"{path} {columns} {by} {buckets}".encode()).hexdigest()[:24]
    options = ", ".join(f"`{key}` '{value}'" for key, value in WRITE_OPTIONS.items())
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
              f"OPTIONS ({options}) {parts} CLUSTERED BY ({by}) "
              f"INTO {buckets} BUCKETS LOCATION '{location}'")
    return name


def write_bucketed(df: DataFrame, path: str, keys: Sequence[str], buckets: int,
                   partition: str | None = None) -> None:
    """Write (or replace) the table at ``path``, in a folder for each value of
    its last column if that is named as ``partition``.  Each such folder can be
    read as a table of its own.  Small row groups bound what a task's open files
    hold in memory.

    What a join with another table of as many buckets returns is dealt out
    already.  Anything else should be repartitioned by the keys before, or each
    task leaves a file in every bucket.
    """
    name = _table(df.sparkSession, path, df.schema, keys, buckets, partition)
    with storage.open_files(df.sparkSession):
        df.write.insertInto(name, overwrite=True)


def read_bucketed(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
                  buckets: int) -> DataFrame:
    """The table at ``path``, for joins on all of its ``keys`` without a shuffle."""
    name = _table(spark, path, schema, keys, buckets)
    spark.catalog.refreshTable(name)
    return spark.table(name)
