"""Where jobs keep the tables they write, and how chained loads resume.

A data folder has a home under the warehouse root.  Tables built from raw
tables lie there under the state of those raw tables (names, sizes and times
of their files): unchanged files find the earlier tables, changed or added
ones start new tables beside them, and nothing that an earlier result still
reads is replaced.  Streams keep their tables and checkpoints in the home
itself, so they go on where they stopped when files arrive.

Chained loads (a daily or seasonal step reading the partition the previous
step wrote) go through :meth:`Warehouse.run_chain`: each step reads the
previous partition back from storage, so the plan never grows with the
chain and a lost executor costs at most one step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimfold.session import warehouse_dir
from dimfold.sources import storage
from dimfold.sources.bucketed import bucket_count, read_bucketed, write_bucketed
from dimfold.sources.tables import read_table, table_path

# Raise when a job's result changes, so that tables written before are rebuilt.
TABLES_VERSION = 5

RAW_TABLES = ("actor_films", "devices", "game_details", "games", "player_seasons", "teams",
              "web_events")


def _digest(*parts: str) -> str:
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]


class Warehouse:
    """The raw tables of one data folder and the tables jobs derive from them.

    ``reads`` names the raw tables that the derived ones depend on.  ``before``
    is the warehouse that a further delivery came to: this one holds what the
    delivery adds or changes, and jobs read everything else from there.
    """

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None,
                 reads: Sequence[str] = RAW_TABLES, before: Warehouse | None = None):
        self.spark = spark
        self.before = before
        self.data_dir = data_dir.rstrip("/")
        self.reads = tuple(reads)
        self.home = f"{(root or warehouse_dir(spark)).rstrip('/')}/{_digest(self.data_dir)}"
        files = storage.files_state(spark, [table_path(self.data_dir, name) for name in reads])
        self.root = f"{self.home}/{_digest(str(TABLES_VERSION), *reads, files)}"

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def path(self, table: str) -> str:
        """Folder of a table; those under ``streams/`` outlast new files."""
        return f"{self.home if table.startswith('streams/') else self.root}/{table}"

    def exists(self, table: str) -> bool:
        return storage.exists(self.spark, self.path(table) + "/_SUCCESS")

    def write(self, df: DataFrame, table: str) -> DataFrame:
        """Write (or replace) a whole table and return it read back."""
        storage.write_dataset(df, self.path(table))
        return self.read(table, df.schema)

    def write_partitioned(self, df: DataFrame, table: str, column: str | list[str]) -> DataFrame:
        """Write ``df`` partitioned by ``column``, replacing the partitions it
        holds, and return the whole table read back."""
        storage.write_partitioned(df, self.path(table), column)
        storage.mark_complete(self.spark, self.path(table))
        return self.read(table, df.schema)

    def build(self, table: str, make: Callable[[], DataFrame],
              partition_by: str | list[str] | None = None, schema=None) -> DataFrame:
        """The table, written by ``make()`` unless a complete copy built from
        this same input already exists.

        Reusing the complete copy keeps files that other readers may still
        be scanning, and a resumed job skips work already done.
        """
        if self.exists(table):
            return self.read(table, schema)
        df = make()
        if partition_by is None:
            return self.write(df, table)
        return self.write_partitioned(df, table, partition_by)

    def read(self, table: str, schema=None) -> DataFrame:
        return storage.read_table_at(self.spark, self.path(table), schema)

    def read_partitions(self, table: str, column: str, values: Sequence,
                        schema) -> DataFrame:
        """The given partitions of a table written by :meth:`run_chain`,
        with the partition column restored from the folder names."""
        root = self.path(table)
        paths = [storage.partition_path(root, column, v) for v in values]
        return (self.spark.read.schema(schema).option("basePath", root)
                .parquet(*paths))

    def buckets(self, table: str, copies: int = 1, rows: Callable[[], int] | None = None) -> int:
        """Number of buckets of a bucketed table, settled when it is first written.
        A table written at once with up to ``copies`` rows for each row it is made
        from gets as many times the buckets, so that a task writes no more.  One
        that may be far smaller than its source gets no more than its ``rows`` need."""
        def count() -> int:
            source = sum(storage.size_of(self.spark, table_path(self.data_dir, name)) for name in self.reads)
            return bucket_count(self.spark, copies * source, rows and rows())

        return storage.noted(self.spark, self.path(table), "buckets", count)

    def run_chain(self, table: str, column: str, values: Sequence,
                  step: Callable[[DataFrame | None, object], DataFrame],
                  schema, keys: Sequence[str] | None = None) -> DataFrame:
        """Run ``step(previous_partition, value)`` for each value in order.

        Each step's result is written as partition ``column=value`` and the
        next step reads it back.  With ``keys``, partitions are bucketed
        by them, so a step that joins on the keys reads the previous
        partition as it lies and shuffles only what is new.

        Partitions already complete are skipped: they were built from the same
        files, and earlier results may still read them.  Returns the partitions
        of ``values`` read back.
        """
        root = self.path(table)
        done = set(storage.written_values(self.spark, root, column))
        values = list(values)
        missing = [i for i, v in enumerate(values) if storage.partition_text(v) not in done]
        buckets = self.buckets(table) if keys and missing else 0
        stored = StructType([f for f in schema.fields if f.name != column])
        for i in missing:
            path = storage.partition_path(root, column, values[i])
            if i == 0:
                prev = None
            elif keys:
                prev = read_bucketed(self.spark, storage.partition_path(root, column, values[i - 1]), stored, keys,
                                     buckets).withColumn(column, F.lit(values[i - 1]).cast(schema[column].dataType))
            else:
                prev = self.read_partitions(table, column, [values[i - 1]], schema)
            out = step(prev, values[i]).select(*stored.names)
            if not keys:
                storage.write_dataset(out, path)
                continue
            write_bucketed(out.repartition(buckets, *keys) if prev is None else out, path, keys, buckets)
        return self.read_partitions(table, column, values, schema)


def empty(spark: SparkSession, schema) -> DataFrame:
    """An empty DataFrame of ``schema``: the state before a chain's first step."""
    return spark.createDataFrame([], schema)
