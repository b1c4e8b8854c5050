"""Parquet table storage: partitions written one at a time, with resume.

A table is a folder of ``column=value`` partitions.  A partition counts
as written only once its ``_SUCCESS`` marker exists, so a job stopped in
the middle of a write redoes that partition and nothing else.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 64
ROW_GROUP_BYTES = 16 << 20
# Ids written as digits are packed by their letters, which snappy does not do.
CODEC = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def partition_path(root: str, column: str, value) -> str:
    return f"{root.rstrip('/')}/{column}={partition_text(value)}"


def partition_text(value) -> str:
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    return str(value)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``; 0 if it is absent."""
    fs, jpath = _hadoop_fs(spark, path)
    return fs.getContentSummary(jpath).getLength() if fs.exists(jpath) else 0


def noted(spark: SparkSession, root: str, name: str, value: int | Callable[[], int]) -> int:
    """The number noted in ``root`` under ``name``, which is ``value`` (or what it
    returns) if there was none.  Readers of the table don't see the note."""
    fs, jpath = _hadoop_fs(spark, f"{root.rstrip('/')}/_{name}=*")
    found = fs.globStatus(jpath) or []
    if len(found):
        return int(found[0].getPath().getName().partition("=")[2])
    value = value() if callable(value) else value
    fs.create(_hadoop_fs(spark, f"{root.rstrip('/')}/_{name}={value}")[1], True).close()
    return value


def files_state(spark: SparkSession, paths: list[str]) -> str:
    """A short text that changes with the name, size or change time of any file
    under ``paths``; absent paths are left out.  Spark lists the files, and
    their contents are not read."""
    paths = [path for path in paths if exists(spark, path)]
    if not paths:
        return ""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    state = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{state[0]}-{state[1]}"


def written_values(spark: SparkSession, root: str, column: str) -> list[str]:
    """Values of ``column`` whose partition under ``root`` is complete."""
    fs, _ = _hadoop_fs(spark, root)
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(
        f"{root.rstrip('/')}/{column}=*/_SUCCESS")
    statuses = fs.globStatus(pattern) or []
    prefix = f"{column}="
    return sorted(s.getPath().getParent().getName()[len(prefix):]
                  for s in statuses)


def greatest_number(spark: SparkSession, root: str) -> int | None:
    """The greatest number among the names in folder ``root``; None without any."""
    fs, jpath = _hadoop_fs(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []
    return max((int(name) for name in names if name.isdigit()), default=None)


def write_partition(df: DataFrame, root: str, column: str, value) -> None:
    """Write ``df`` (without ``column``) as partition ``column=value``.

    Overwrites that partition alone, so a rerun replaces it and leaves the
    others untouched.
    """
    df.drop(column).write.mode("overwrite").options(**CODEC).parquet(
        partition_path(root, column, value))


def read_partition(spark: SparkSession, root: str, column: str, value,
                   schema=None) -> DataFrame:
    """Read one partition, with ``column`` restored as a literal column."""
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(partition_path(root, column, value))


@contextmanager
def open_files(spark: SparkSession) -> Iterator[None]:
    """Let each task write up to ``OPEN_FILES`` files side by side, so its rows
    need no sort by file.  Beyond that many, Spark sorts the rest."""
    before = spark.conf.get(WRITERS_CONF)
    spark.conf.set(WRITERS_CONF, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(WRITERS_CONF, before)


def write_partitioned(df: DataFrame, root: str, column: str | list[str]) -> None:
    """Write ``df`` partitioned by ``column``, replacing only the partitions
    present in ``df`` (dynamic partition overwrite).  Small row groups bound
    what a task's open files hold in memory."""
    cols = [column] if isinstance(column, str) else list(column)
    with open_files(df.sparkSession):
        (df.write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .option("parquet.block.size", ROW_GROUP_BYTES)
           .options(**CODEC)
           .partitionBy(*cols).parquet(root))


def mark_complete(spark: SparkSession, root: str) -> None:
    """Leave a ``_SUCCESS`` marker in ``root``.  Dynamic partition overwrite
    writes none at the table root, and readers test for it."""
    fs, jpath = _hadoop_fs(spark, root.rstrip("/") + "/_SUCCESS")
    fs.create(jpath, True).close()


def read_table_at(spark: SparkSession, root: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def write_dataset(df: DataFrame, path: str) -> None:
    """Write (or replace) a whole unpartitioned dataset."""
    df.write.mode("overwrite").options(**CODEC).parquet(path)
