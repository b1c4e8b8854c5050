"""Reading the raw tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimfold.sources import schemas

# Raw tables whose columns are declared here rather than taken from files.
DECLARED = {
    "web_events": schemas.WEB_EVENTS,
    "web_events_next": schemas.WEB_EVENTS,
    "devices": schemas.DEVICES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir``.

    Tables with a declared schema are read with it, so a file whose
    columns drift fails the read instead of silently changing types.
    """
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(data_dir, name))
