"""Web-activity loads fed by a stream of arriving event files.

Every stream runs with a checkpoint in the warehouse, so a stopped run
resumes at the first unfinished micro-batch.  Two exactly-once patterns:

* Spark's file sink (typed hits, quarantine): its commit log makes a replayed batch invisible until it commits.
* ``foreachBatch`` writing the batch's partial aggregate into a folder named
  by the batch id, overwritten on replay.  Every ``MERGE_EVERY`` partials are
  combined into one, and as many of those again, so a result reads a few
  folders however long the stream has run.

No watermark drops late rows: every load here keeps late hits in
their own day and month.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimfold.operators import reduced
from dimfold.plans import web
from dimfold.sources import schemas, storage
from dimfold.sources.tables import table_path
from dimfold.sources.warehouse import Warehouse

EVENT_TABLE = "web_events"
FILES_PER_BATCH = 1000
MERGE_EVERY = 16


def event_stream(spark: SparkSession, source_dir: str, table: str = EVENT_TABLE,
                 files_per_batch: int | None = None) -> DataFrame:
    """Raw hits of a table as a stream of its files, read with the declared
    schema.  The table is a folder of files or a single one."""
    path = table_path(source_dir, table)
    reader = (spark.readStream.schema(schemas.WEB_EVENTS)
              .option("maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH))
    if storage.is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(source_dir)


def _checkpoint(wh: Warehouse, name: str) -> str:
    return wh.path(f"streams/{name}/checkpoint")


def _run(writer) -> None:
    """Process everything available now, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _typed(stream: DataFrame) -> DataFrame:
    return web.parse_hits(stream)


def stream_ingest(wh: Warehouse, source_dir: str | None = None) -> DataFrame:
    """Append parsed hits (partitioned by event date) and quarantined rows
    through two file sinks; returns the hit table."""
    src = _typed(event_stream(wh.spark, source_dir or wh.data_dir))
    good = src.where(F.col("_reason").isNull()).drop("_raw_time", "_reason")
    bad = src.where(F.col("_reason").isNotNull()).select(
        "url", "referrer", "user_id", "device_id", "host",
        F.col("_raw_time").alias("event_time"), F.col("_reason").alias("reason"))
    hits_path = wh.path("streams/web_hits/table")
    _run(good.writeStream.format("parquet").partitionBy("event_date")
         .option("path", hits_path)
         .option("checkpointLocation", _checkpoint(wh, "web_hits")))
    _run(bad.writeStream.format("parquet")
         .option("path", wh.path("streams/web_events_quarantine/table"))
         .option("checkpointLocation", _checkpoint(wh, "web_events_quarantine")))
    return wh.spark.read.schema(schemas.WEB_HITS).parquet(hits_path)


def partial_runs(batches: int) -> list[tuple[int, int]]:
    """The fewest runs (first batch, length) that make up the first ``batches``
    batches, if lengths are powers of ``MERGE_EVERY``, longest first."""
    runs, first, length = [], 0, 1
    while length * MERGE_EVERY <= batches:
        length *= MERGE_EVERY
    while first < batches:
        if first + length <= batches:
            runs.append((first, length))
            first += length
        else:
            length //= MERGE_EVERY
    return runs


def _keep_partials(wh: Warehouse, name: str, stream: DataFrame, combine: Callable[[DataFrame], DataFrame],
                   partial: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> DataFrame:
    """Run ``stream``, store ``partial(batch)`` of each micro-batch, and return
    all of them combined.

    ``combine`` turns stored rows into fewer of the same columns; combining
    results again must give the same as combining all at once, and what
    ``partial`` returns needs no combining by itself.  A replayed batch writes
    the same folders anew.
    """
    root = wh.path(f"streams/{name}/levels")
    checkpoint = f"{root}/checkpoint"

    def folder(first: int, length: int) -> str:
        return f"{root}/length={length}/first={first}"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial(batch).write.mode("overwrite").parquet(folder(batch_id, 1))
        length = MERGE_EVERY
        while (batch_id + 1) % length == 0:
            part = length // MERGE_EVERY
            parts = [folder(first, part) for first in range(batch_id + 1 - length, batch_id + 1, part)]
            combine(batch.sparkSession.read.parquet(*parts)).write.mode("overwrite").parquet(
                folder(batch_id + 1 - length, length))
            length *= MERGE_EVERY

    _run(stream.writeStream.outputMode("update").foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint))
    last = storage.greatest_number(wh.spark, f"{checkpoint}/commits")
    if last is None:
        return partial(wh.spark.createDataFrame([], stream.schema))
    runs = partial_runs(last + 1)
    stored = wh.spark.read.parquet(*[folder(*run) for run in runs])
    return combine(stored) if len(runs) > 1 else stored


def _good_hits(wh: Warehouse, source_dir: str | None) -> DataFrame:
    return _typed(event_stream(wh.spark, source_dir or wh.data_dir)).where(
        F.col("_reason").isNull()).drop("_raw_time", "_reason")


def host_hits(wh: Warehouse, source_dir: str | None = None) -> DataFrame:
    """Hits per host and day, summed from the stream's per-batch partials."""
    return _keep_partials(
        wh, "host_hits", _good_hits(wh, source_dir),
        lambda parts: parts.groupBy("host", "date").agg(F.sum("hits").alias("hits")),
        lambda hits: hits.groupBy("host", F.col("event_date").alias("date")).agg(F.count(F.lit(1)).alias("hits")))


def site_hits(wh: Warehouse, source_dir: str | None = None) -> DataFrame:
    """Hits per known user and day, summed from the stream's partials."""
    return _keep_partials(
        wh, "site_hits", _good_hits(wh, source_dir),
        lambda parts: parts.groupBy("user_id", "date").agg(F.sum("num_site_hits").alias("num_site_hits")),
        web.site_hits)


def user_daily_active(wh: Warehouse, source_dir: str | None = None) -> DataFrame:
    """Distinct (user, day): each batch stores its own, combined when read, so
    no state grows with the stream."""
    return _keep_partials(wh, "user_daily_active", _good_hits(wh, source_dir),
                          lambda parts: parts.select("user_id", "date_active").distinct(), web.active_users)


def host_activity_reduced(wh: Warehouse, source_dir: str | None = None) -> DataFrame:
    """Monthly host arrays kept current: each batch only stores its (host, day,
    visitor) partial; after the last one the arrays are built once from all."""
    visitors = _keep_partials(
        wh, "host_activity_reduced", _good_hits(wh, source_dir),
        lambda parts: parts.groupBy("host", "date", "user_id").agg(F.sum("hits").alias("hits")),
        lambda hits: (hits.groupBy("host", F.col("event_date").alias("date"), "user_id")
                      .agg(F.count(F.lit(1)).alias("hits"))))
    # one row per host, day and visitor, so counting the visitors is enough
    daily = visitors.groupBy("host", "date").agg(
        F.sum("hits").alias("hits"), F.count("user_id").alias("unique_visitors"))
    arrays = reduced.month_arrays(daily, ["host"], "date",
                                  {"hit_array": "hits", "unique_visitors": "unique_visitors"},
                                  "bigint", "month")
    return arrays.select("month", "host", "hit_array", "unique_visitors")


def user_sessions(wh: Warehouse, source_dir: str | None = None) -> DataFrame:
    """Each user's visits, kept current as hits arrive in any order.

    Each batch stores the visits that its own hits make, and stored visits are
    joined where they overlap or lie close enough.  So a hit may be as late as
    it likes: it extends a visit, starts one, or joins two.  A busy user has at
    most 48 visits a day in a batch, however many hits they have.
    """
    return _keep_partials(wh, "user_visits", _good_hits(wh, source_dir),
                          lambda parts: web.join_visits(parts, ["user_id"]), web.sessions)


# -- queries over (spark, data folder) ---------------------------------------

def stream_ingest_query(spark, data_dir: str) -> DataFrame:
    """Typed hits appended from the event stream."""
    return stream_ingest(Warehouse(spark, data_dir))


def host_hits_query(spark, data_dir: str) -> DataFrame:
    """Running hits per host and day from the event stream."""
    return host_hits(Warehouse(spark, data_dir))


def site_hits_query(spark, data_dir: str) -> DataFrame:
    """Running hits per user and day from the event stream."""
    return site_hits(Warehouse(spark, data_dir))


def user_daily_active_query(spark, data_dir: str) -> DataFrame:
    """Distinct daily users from the event stream."""
    return user_daily_active(Warehouse(spark, data_dir))


def host_activity_reduced_query(spark, data_dir: str) -> DataFrame:
    """Monthly host arrays kept current from the event stream."""
    return host_activity_reduced(Warehouse(spark, data_dir))


def user_sessions_query(spark, data_dir: str) -> DataFrame:
    """Visits of each user from the event stream."""
    return user_sessions(Warehouse(spark, data_dir))
