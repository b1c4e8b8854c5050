"""Web activity: typed hits, per-user / per-browser / per-host date lists
and bitmaps, monthly metric arrays, and distinct-visitor statistics.

Raw hits are parsed once into the ``web_hits`` table partitioned by event
date; daily loads then read one date partition (partition pruning) and the
previous day's snapshot, nothing else.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimfold.functions.times import parse_event_time
from dimfold.operators import activity, checks, facts, reduced
from dimfold.sources import schemas, storage
from dimfold.sources.bucketed import read_bucketed, write_bucketed
from dimfold.sources.warehouse import Warehouse, empty

MONTH = dt.date(2023, 1, 1)
LAST_DAY = dt.date(2023, 1, 31)
UNKNOWN_BROWSER = "unknown"
NEXT_DELIVERY = "web_events_next"
SESSION_GAP = "30 minutes"
SITE_HITS = "site_hits"
DISTINCT_HOSTS = "distinct_hosts"
HLL_LG_K = 14  # sketch size: about 0.8% relative standard error

HITS_TABLE = "web_hits"
QUARANTINE_TABLE = "web_events_quarantine"
DEVICES_TABLE = "devices_dedup"
USERS_TABLE = "users_cumulated"
USER_DEVICES_TABLE = "user_devices_cumulated"
HOSTS_TABLE = "hosts_cumulated"
ARRAY_METRICS_TABLE = "array_metrics"
HOST_REDUCED_TABLE = "host_activity_reduced"


def _wh(spark, data_dir) -> Warehouse:
    return Warehouse(spark, data_dir, reads=("web_events", "devices"))


def with_delivery(spark, data_dir) -> Warehouse:
    """The web tables after the delivery that follows ``web_events``."""
    return Warehouse(spark, data_dir, reads=("web_events", "devices", NEXT_DELIVERY),
                     before=_wh(spark, data_dir))


def _days(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


# -- ingest and devices --------------------------------------------------------

def parse_hits(raw: DataFrame) -> DataFrame:
    """Typed hits plus a ``_reason`` column, NULL for rows that parse."""
    ts = parse_event_time(F.col("event_time"))
    reason = (F.when(F.col("event_time").isNull(), F.lit("event_time is NULL"))
              .when(ts.isNull(), F.lit("event_time does not parse")))
    return raw.select("url", "referrer", "user_id", "device_id", "host",
                      F.col("event_time").alias("_raw_time"),
                      ts.alias("event_time"), ts.cast("date").alias("event_date"),
                      reason.alias("_reason"))


def store_hits(wh: Warehouse, raw: DataFrame, folder: str = "") -> DataFrame:
    """Parse raw hits; quarantine rows whose time is NULL or unparseable and
    write the others partitioned by event date (once per input), both under
    ``folder``.

    Rows are written where they are read, to one file for each date that a
    task meets, so no hit is shuffled or sorted and a heavy date is split over
    as many tasks as read it.
    """
    def make():
        parsed = parse_hits(raw)
        bad = parsed.where(F.col("_reason").isNotNull()).select(
            "url", "referrer", "user_id", "device_id", "host",
            F.col("_raw_time").alias("event_time"), F.col("_reason").alias("reason"))
        wh.write(bad, folder + QUARANTINE_TABLE)
        return parsed.where(F.col("_reason").isNull()).drop("_raw_time", "_reason")

    return wh.build(folder + HITS_TABLE, make, "event_date", schemas.WEB_HITS)


def ingest(wh: Warehouse) -> DataFrame:
    """The typed hits of ``wh`` (after a delivery, those it brought)."""
    return store_hits(wh, wh.raw(NEXT_DELIVERY if wh.before else "web_events"))


HITS_SCHEMA = schemas.WEB_HITS


def hits(wh: Warehouse) -> DataFrame:
    """The typed hit table, ingested once per input.  A delivery is appended as
    files of its own."""
    return hits(wh.before).unionByName(ingest(wh)) if wh.before else ingest(wh)


def hits_of_day(wh: Warehouse, day: dt.date) -> DataFrame:
    """One day of hits, read from that date's partition folders alone."""
    if not wh.exists(HITS_TABLE):
        ingest(wh)
    path = storage.partition_path(wh.path(HITS_TABLE), "event_date", day)
    rows = (wh.read_partitions(HITS_TABLE, "event_date", [day], HITS_SCHEMA)
            if storage.exists(wh.spark, path) else empty(wh.spark, HITS_SCHEMA))
    return hits_of_day(wh.before, day).unionByName(rows) if wh.before else rows


def delivered_days(wh: Warehouse) -> set[dt.date]:
    """Dates for which the delivery of ``wh`` brought hits."""
    return {r.event_date for r in ingest(wh).select("event_date").distinct().collect()}


def ingest_query(spark, data_dir: str) -> DataFrame:
    """Typed hits by event date, with unparseable rows quarantined."""
    return ingest(_wh(spark, data_dir))


def devices_dedup_query(spark, data_dir: str) -> DataFrame:
    """One whole devices row per device_id, written."""
    wh = _wh(spark, data_dir)
    return wh.build(DEVICES_TABLE, lambda: facts.deduplicate(wh.raw("devices"), ["device_id"]))


def devices_conflicts_query(spark, data_dir: str) -> DataFrame:
    """Devices whose rows disagree, with their browser types."""
    devices = _wh(spark, data_dir).raw("devices")
    cols = [c for c in devices.columns]
    return (devices.groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(F.struct(*cols)).alias("n_distinct"),
                 F.array_sort(F.collect_set("browser_type")).alias("browser_types"))
            .where(F.col("n_distinct") > 1))


def exact_duplicates_query(spark, data_dir: str) -> DataFrame:
    """Hits delivered more than once as identical rows."""
    raw = _wh(spark, data_dir).raw("web_events")
    cols = ["url", "referrer", "user_id", "device_id", "host", "event_time"]
    return checks.grain_violations(raw, cols, "copies")


def browser_types(devices: DataFrame) -> DataFrame:
    """Distinct (device_id, browser_type) with a NULL type read as unknown."""
    return (devices.select("device_id",
                           F.coalesce("browser_type", F.lit(UNKNOWN_BROWSER)).alias("browser_type"))
            .distinct())


def device_browsers(wh: Warehouse) -> tuple[DataFrame, int]:
    """The browser types of each device, kept in buckets by device, and the
    number of buckets."""
    table, keys = "device_browsers/rows", ["device_id"]
    types, buckets = browser_types(wh.raw("devices")), wh.buckets("device_browsers")
    if not wh.exists(table):
        write_bucketed(types.repartition(buckets, *keys), wh.path(table), keys, buckets)
    return read_bucketed(wh.spark, wh.path(table), types.schema, keys, buckets), buckets


def with_browser(pairs: DataFrame, types: DataFrame, buckets: int | None = None) -> DataFrame:
    """Attach every browser type of each row's device, from distinct ``types``;
    rows whose device is NULL or unknown get ``unknown``.  Rows with a NULL
    device skip the join, so they never pile onto one task.  If ``types`` lies
    in ``buckets`` by device, only ``pairs`` is shuffled."""
    known = pairs.where(F.col("device_id").isNotNull())
    if buckets:
        known = known.repartition(buckets, "device_id")
    joined = (known.join(types, "device_id", "left")
              .withColumn("browser_type",
                          F.coalesce("browser_type", F.lit(UNKNOWN_BROWSER))))
    no_device = (pairs.where(F.col("device_id").isNull())
                 .withColumn("browser_type", F.lit(UNKNOWN_BROWSER)))
    return joined.unionByName(no_device)


# -- users ---------------------------------------------------------------------

def user_text(col: str = "user_id"):
    """A user id as its decimal digits (ids exceed 64 bits)."""
    return F.col(col).cast("string")


def active_users(h: DataFrame) -> DataFrame:
    """Distinct (user, day) of hits by known users."""
    return activity.daily_active(h, ["user_id"], "event_date", "date_active").withColumn("user_id", user_text())


def daily_active_users_query(spark, data_dir: str) -> DataFrame:
    """Distinct active users per day."""
    return active_users(hits(_wh(spark, data_dir)))


def users_chain(wh: Warehouse, until: dt.date = LAST_DAY, start: dt.date = MONTH) -> DataFrame:
    """Daily users date-list snapshots ``start..until``, one step per day.
    After a delivery, those before its earliest hit stay as they are."""
    days = _days(start, until)
    kept: list[dt.date] = []
    if wh.before:
        changed = min((d for d in delivered_days(wh) if d >= start), default=dt.date.max)
        kept = [d for d in days if d < changed]
    earlier = users_chain(wh.before, kept[-1], start) if kept else empty(wh.spark, schemas.USERS_CUMULATED)
    if len(kept) == len(days):
        return earlier
    buckets = wh.buckets(USERS_TABLE)

    def step(prev, day):
        if prev is None:
            prev = earlier.where(F.col("date") == F.lit(kept[-1])) if kept else earlier
        # the step keeps one row per active key itself
        today = (hits_of_day(wh, day).where(F.col("user_id").isNotNull())
                 .select(user_text().alias("user_id")))
        return activity.datelist_step(prev, today, ["user_id"], "dates_active", "date", day, buckets)

    rows = wh.run_chain(USERS_TABLE, "date", days[len(kept):], step, schemas.USERS_CUMULATED, ["user_id"])
    return earlier.unionByName(rows) if kept else rows


def users_snapshot(wh: Warehouse, day: dt.date = LAST_DAY) -> DataFrame:
    """The users date-list snapshot of ``day``."""
    return users_chain(wh, day).where(F.col("date") == F.lit(day))


def late_users(delivered: DataFrame) -> DataFrame:
    """Known users of delivered hits that are dated in January: nobody else's
    lists of January can change."""
    late = delivered.where(F.col("user_id").isNotNull() & F.col("event_date").between(F.lit(MONTH), F.lit(LAST_DAY)))
    return late.select(user_text().alias("user_id")).distinct()


def lists_of(wh: Warehouse, day: dt.date, users: DataFrame) -> DataFrame:
    """The date lists that ``users`` have in the loaded snapshot of ``day``.  The
    snapshot is read as it lies, and only ``users`` are dealt out."""
    buckets = wh.buckets(USERS_TABLE)
    stored = StructType([f for f in schemas.USERS_CUMULATED if f.name != "date"])
    lists = read_bucketed(wh.spark, storage.partition_path(wh.path(USERS_TABLE), "date", day), stored, ["user_id"], buckets)
    return lists.join(users.repartition(buckets, "user_id").hint("shuffle_hash"), "user_id", "left_semi")


def users_step_query(spark, data_dir: str, day: dt.date = LAST_DAY) -> DataFrame:
    """The users date list of ``day`` after daily steps from the 1st."""
    return users_snapshot(_wh(spark, data_dir), day)


def users_by_steps_query(spark, data_dir: str) -> DataFrame:
    """Every daily users date-list snapshot of the month."""
    return users_chain(_wh(spark, data_dir), LAST_DAY)


def users_backfill_query(spark, data_dir: str, start: dt.date = MONTH,
                         end: dt.date = LAST_DAY) -> DataFrame:
    """Every daily users date-list snapshot of the month in one pass."""
    wh = _wh(spark, data_dir)
    return wh.build("users_cumulated_backfill", lambda: activity.datelist_backfill(
        active_users(hits(wh)), ["user_id"], "date_active", "dates_active", "date", start, end),
        "date", schemas.USERS_CUMULATED)


def users_bitmap(wh: Warehouse, day: dt.date = LAST_DAY) -> DataFrame:
    """Each user's trailing 30 days as an integer, bit string and flags."""
    snap = users_snapshot(wh, day)
    return snap.select("user_id", *activity.bitmap_columns(
        F.col("dates_active"), F.col("date"), flags=activity.MONTHLY_WEEKLY_DAILY), "date")


def users_bitmap_query(spark, data_dir: str, day: dt.date = LAST_DAY) -> DataFrame:
    """Each user's trailing 30 days as an integer, bit string and flags."""
    return users_bitmap(_wh(spark, data_dir), day)


def activity_histogram_query(spark, data_dir: str, day: dt.date = LAST_DAY) -> DataFrame:
    """Users per number of active days in the trailing 30."""
    b = users_bitmap(_wh(spark, data_dir), day)
    return (b.groupBy(F.bit_count("datelist_int").cast("int").alias("active_days"))
            .agg(F.count(F.lit(1)).alias("users")))


def active_user_counts_query(spark, data_dir: str, day: dt.date = LAST_DAY) -> DataFrame:
    """Daily, weekly and monthly active users on ``day``."""
    b = users_bitmap(_wh(spark, data_dir), day)
    return b.agg(F.lit(day).alias("date"),
                 F.count_if("dim_is_daily_active").alias("daily_active"),
                 F.count_if("dim_is_weekly_active").alias("weekly_active"),
                 F.count_if("dim_is_monthly_active").alias("monthly_active"))


# -- users by browser --------------------------------------------------------------

def active_user_browsers(h: DataFrame, devices: DataFrame) -> DataFrame:
    """Distinct (user, browser type, date) of hits by known users.  Hits are
    reduced to distinct (user, device, date) before the device join."""
    pairs = (h.where(F.col("user_id").isNotNull())
             .select(user_text().alias("user_id"), "device_id", "event_date").distinct())
    return with_browser(pairs, browser_types(devices)).select("user_id", "browser_type", "event_date").distinct()


def user_devices_chain(wh: Warehouse, until: dt.date = LAST_DAY,
                       start: dt.date = MONTH) -> DataFrame:
    """Daily date lists per user and browser type, one step per day."""
    types, type_buckets = device_browsers(wh)
    keys = ["user_id", "browser_type"]
    buckets = wh.buckets(USER_DEVICES_TABLE)

    def step(prev, day):
        prev = prev if prev is not None else empty(wh.spark, schemas.USER_DEVICES_CUMULATED)
        pairs = (hits_of_day(wh, day).where(F.col("user_id").isNotNull())
                 .select("user_id", "device_id"))
        today = with_browser(pairs, types, type_buckets).select(user_text().alias("user_id"), "browser_type")
        return activity.datelist_step(prev, today, keys, "device_activity_datelist",
                                      "date", day, buckets)

    return wh.run_chain(USER_DEVICES_TABLE, "date", _days(start, until), step,
                        schemas.USER_DEVICES_CUMULATED, keys)


def user_devices_snapshot(wh: Warehouse, day: dt.date = LAST_DAY) -> DataFrame:
    """The user-and-browser date lists of ``day``."""
    return user_devices_chain(wh, day).where(F.col("date") == F.lit(day))


def user_devices_query(spark, data_dir: str, day: dt.date = LAST_DAY) -> DataFrame:
    """Date lists per user and browser type as of ``day``."""
    return user_devices_snapshot(_wh(spark, data_dir), day)


def user_devices_map_query(spark, data_dir: str, day: dt.date = LAST_DAY) -> DataFrame:
    """Each user's per-browser lists as one map (a handful of keys per user)."""
    snap = user_devices_snapshot(_wh(spark, data_dir), day)
    return snap.groupBy("user_id", "date").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("browser_type", "device_activity_datelist"))))
        .alias("device_activity_datelist")).select("user_id", "device_activity_datelist", "date")


def user_devices_int_query(spark, data_dir: str, day: dt.date = LAST_DAY) -> DataFrame:
    """Each user-and-browser date list as a 30-day integer."""
    snap = user_devices_snapshot(_wh(spark, data_dir), day)
    return snap.select("user_id", "browser_type", *activity.bitmap_columns(
        F.col("device_activity_datelist"), F.col("date"),
        flags={"dim_is_weekly_active": 7}))


def browser_daily_active_query(spark, data_dir: str) -> DataFrame:
    """Distinct users and hits per browser type and day.  Hits are counted
    per (user, device, day) before the device join."""
    wh = _wh(spark, data_dir)
    per_device = (known_hits(hits(wh), "device_id").groupBy("user_id", "device_id", "event_date")
                  .agg(F.count(F.lit(1)).alias("_hits")))
    rows = with_browser(per_device, browser_types(wh.raw("devices")))
    return rows.groupBy("browser_type", F.col("event_date").alias("date")).agg(
        F.count_distinct("user_id").alias("users"), F.sum("_hits").alias("hits"))


def browser_unique_users_approx_query(spark, data_dir: str) -> DataFrame:
    """Sketch-estimated distinct users per browser type."""
    wh = _wh(spark, data_dir)
    pairs = (hits(wh).where(F.col("user_id").isNotNull())
             .select(user_text().alias("user_id"), "device_id").distinct())
    rows = with_browser(pairs, browser_types(wh.raw("devices")))
    return rows.groupBy("browser_type").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).alias("approx_users"))


# -- hosts ---------------------------------------------------------------------

def host_buckets(wh: Warehouse, table: str) -> int:
    """Buckets of a table with a row per host.  Many hits can come from few hosts,
    and each daily load starts a task for every bucket, also for empty ones."""
    return wh.buckets(table, rows=lambda: hits(wh).select("host").distinct().count())


def hosts_chain(wh: Warehouse, until: dt.date = LAST_DAY, start: dt.date = MONTH) -> DataFrame:
    """Daily host date lists, one step per day."""
    buckets = host_buckets(wh, HOSTS_TABLE)

    def step(prev, day):
        prev = prev if prev is not None else empty(wh.spark, schemas.HOSTS_CUMULATED)
        # many hits share a host, so repeats are dropped where hits are read
        today = hits_of_day(wh, day).select("host").distinct()
        return activity.datelist_step(prev, today, ["host"], "host_activity_datelist",
                                      "date", day, buckets)

    return wh.run_chain(HOSTS_TABLE, "date", _days(start, until), step,
                        schemas.HOSTS_CUMULATED, ["host"])


def hosts_query(spark, data_dir: str, day: dt.date = LAST_DAY) -> DataFrame:
    """Dates with any activity per host as of ``day``."""
    return hosts_chain(_wh(spark, data_dir), day).where(F.col("date") == F.lit(day))


def hosts_flags_query(spark, data_dir: str, day: dt.date = LAST_DAY) -> DataFrame:
    """Each host's trailing 30 days as an integer with flags."""
    snap = hosts_query(spark, data_dir, day)
    return snap.select("host", *activity.bitmap_columns(
        F.col("host_activity_datelist"), F.col("date"), flags=activity.MONTHLY_WEEKLY_DAILY))


def host_daily(h: DataFrame, buckets: int | None = None) -> DataFrame:
    """Hits and distinct known visitors per host and day.  Hits are dealt by
    visitor too, so a busy host is spread; its counts need no ``buckets``."""
    rows = h.select("host", F.col("event_date").alias("date"), "user_id").repartition("host", "date", "user_id")
    return rows.groupBy("host", "date").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("user_id").alias("unique_visitors"))


def host_unique_visitors_approx_query(spark, data_dir: str) -> DataFrame:
    """Hits and sketch-estimated visitors per host and day."""
    h = hits(_wh(spark, data_dir))
    return h.groupBy("host", F.col("event_date").alias("date")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.hll_sketch_estimate(F.hll_sketch_agg(user_text(), HLL_LG_K)).alias("approx_visitors"))


def host_monthly_unique_visitors_approx_query(spark, data_dir: str) -> DataFrame:
    """Daily sketches merged per month: a visitor of several days counts once."""
    h = hits(_wh(spark, data_dir))
    daily = h.groupBy("host", F.col("event_date").alias("date")).agg(
        F.hll_sketch_agg(user_text(), HLL_LG_K).alias("sketch"))
    return daily.groupBy("host", reduced.month_of(F.col("date")).alias("month")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_visitors"))


def host_monthly_unique_visitors_query(spark, data_dir: str) -> DataFrame:
    """Hits and exact distinct visitors per host and month."""
    h = hits(_wh(spark, data_dir))
    return h.groupBy("host", reduced.month_of(F.col("event_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("user_id").alias("visitors"))


def late_events_query(spark, data_dir: str, start: dt.date = MONTH) -> DataFrame:
    """Hits dated before the loaded period, per day."""
    h = hits(_wh(spark, data_dir)).where(F.col("event_date") < F.lit(start))
    return h.groupBy(F.col("event_date").alias("date")).agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("user_id").alias("users"))


# -- monthly arrays --------------------------------------------------------------

def known_hits(h: DataFrame, *columns: str, buckets: int | None = None) -> DataFrame:
    """User, date and ``columns`` of hits by known users, dealt by those columns
    (or by user into ``buckets``) to be grouped where they then lie.

    Most users have one or two hits a day.  Grouping hits where they are read
    would hold a group for nearly each hit of a task, and move hardly fewer.
    """
    rows = h.where(F.col("user_id").isNotNull()).select("user_id", "event_date", *columns)
    return rows.repartition(buckets, "user_id") if buckets else rows.repartition(*rows.columns)


def site_hits(h: DataFrame, buckets: int | None = None) -> DataFrame:
    """Hits per known user and day, dealt by user if ``buckets`` are given."""
    return (known_hits(h, buckets=buckets).groupBy("user_id", F.col("event_date").alias("date"))
            .agg(F.count(F.lit(1)).alias("num_site_hits")))


def daily_site_hits_query(spark, data_dir: str) -> DataFrame:
    """Hits per known user and day."""
    return site_hits(hits(_wh(spark, data_dir)))


@dataclass(frozen=True)
class MonthTable:
    """A table of monthly arrays, one row per entity and month with a slot for
    each day.  ``measure`` turns a day's hits into the keys and the ``values``
    columns (array to value) of its slot; it may deal them into the buckets of
    the table on the way.  ``buckets`` gives their number."""

    name: str
    schema: StructType
    month: str
    keys: list[str]
    values: dict[str, str]
    element_type: str
    measure: Callable[..., DataFrame]
    buckets: Callable[[Warehouse, str], int] = Warehouse.buckets


def load_month(wh: Warehouse, table: MonthTable, first: dt.date, last: dt.date,
               again: Collection[dt.date] = ()) -> tuple[DataFrame, set[dt.date]]:
    """Load days ``first..last`` of a month into ``table``; its month rows and
    the days that they hold.

    Each load joins one day's values to the month rows as they stand and stores
    the outcome as the next state of the month, so it reads those rows and that
    day alone.  Days can come in any order.  Loaded days are skipped, unless
    named in ``again``: their slots are written anew.  A stopped run goes on at
    the next day.  After a delivery, loading starts from the rows before it, and
    of the days loaded there only those that it has hits for are loaded again.
    """
    month, days = first.replace(day=1), set(_days(first, last))
    rows, loaded = empty(wh.spark, table.schema), set()
    if wh.before:
        changed = delivered_days(wh)
        if days - changed:
            rows, loaded = load_month(wh.before, table, min(days - changed), max(days - changed))
        days = (days | loaded) - (loaded - changed)
    root = wh.path(f"{table.name}/{month.isoformat()}")
    loads = storage.written_values(wh.spark, root, "load")
    have = {dt.date.fromisoformat(load.partition("_")[2]) for load in loads}
    buckets = table.buckets(wh, f"{table.name}/{month.isoformat()}")

    def state(load: str) -> DataFrame:
        return read_bucketed(wh.spark, storage.partition_path(root, "load", load), table.schema, table.keys, buckets)

    loaded |= have
    for day in sorted((days - have) | set(again)):
        loaded.add(day)
        new = reduced.metric_array_step(
            state(loads[-1]) if loads else rows, table.measure(hits_of_day(wh, day), buckets), table.keys, table.values,
            day, table.element_type, table.month, max(loaded).day, buckets).select(*table.schema.names)
        loads.append(f"{len(loads):04d}_{day.isoformat()}")
        write_bucketed(new if len(loads) > 1 else new.repartition(buckets, *table.keys),
                       storage.partition_path(root, "load", loads[-1]), table.keys, buckets)
    return (state(loads[-1]) if loads else rows), loaded


def distinct_hosts(h: DataFrame, buckets: int | None = None) -> DataFrame:
    """Different hosts per known user and day, dealt by user if ``buckets`` are given."""
    return (known_hits(h, "host", buckets=buckets).groupBy("user_id", F.col("event_date").alias("date"))
            .agg(F.count_distinct("host").alias("num_hosts")))


def _user_metric(metric: str, measure: Callable[..., DataFrame], value: str) -> MonthTable:
    fields = [f for f in schemas.ARRAY_METRICS if f.name != "metric_name"]
    return MonthTable(f"{ARRAY_METRICS_TABLE}/{metric}", StructType(fields), "month_start", ["user_id"],
                      {"metric_array": value}, "float", measure)


USER_METRICS = {SITE_HITS: _user_metric(SITE_HITS, site_hits, "num_site_hits"),
                DISTINCT_HOSTS: _user_metric(DISTINCT_HOSTS, distinct_hosts, "num_hosts")}
HOST_MONTHS = MonthTable(HOST_REDUCED_TABLE, schemas.HOST_ACTIVITY_REDUCED, "month", ["host"],
                         {"hit_array": "hits", "unique_visitors": "unique_visitors"}, "bigint", host_daily,
                         host_buckets)


def array_metrics_chain(wh: Warehouse, until: dt.date = LAST_DAY, metric: str = SITE_HITS,
                        start: dt.date | None = None) -> DataFrame:
    """Month rows of one user metric after loading the days up to ``until``."""
    rows, _ = load_month(wh, USER_METRICS[metric], start or until.replace(day=1), until)
    return rows.select("user_id", "month_start", F.lit(metric).alias("metric_name"), "metric_array")


def array_metrics_two_query(spark, data_dir: str, day: dt.date = LAST_DAY) -> DataFrame:
    """Monthly arrays of site hits and of distinct hosts per user, side by side."""
    wh = _wh(spark, data_dir)
    return array_metrics_chain(wh, day).unionByName(array_metrics_chain(wh, day, DISTINCT_HOSTS))


def array_metrics_step_query(spark, data_dir: str, day: dt.date = LAST_DAY) -> DataFrame:
    """Month rows of site-hit arrays after daily loads up to ``day``."""
    return array_metrics_chain(_wh(spark, data_dir), day)


def site_hit_months(h: DataFrame) -> DataFrame:
    """Whole-month site-hit arrays for every month with hits."""
    months = reduced.month_arrays(site_hits(h), ["user_id"], "date",
                                  {"metric_array": "num_site_hits"}, "float", "month_start")
    return months.select("user_id", "month_start", F.lit(SITE_HITS).alias("metric_name"),
                         "metric_array")


def array_metrics_backfill(wh: Warehouse) -> DataFrame:
    """Site-hit arrays of all hits loaded."""
    return site_hit_months(hits(wh))


def array_metrics_backfill_query(spark, data_dir: str) -> DataFrame:
    """Whole-month site-hit arrays, written by month and metric."""
    wh = _wh(spark, data_dir)
    table = wh.build("array_metrics_backfill", lambda: array_metrics_backfill(wh),
                     ["month_start", "metric_name"], schemas.ARRAY_METRICS)
    return table.select(
        "user_id", "month_start", "metric_name", "metric_array")


def array_length_audit_query(spark, data_dir: str, day: dt.date = LAST_DAY) -> DataFrame:
    """Rows per month and array length after the daily loads."""
    rows = array_metrics_chain(_wh(spark, data_dir), day)
    return rows.groupBy("month_start", F.size("metric_array").alias("array_length")).agg(
        F.count(F.lit(1)).alias("row_count"))


def array_daily_rollup_query(spark, data_dir: str) -> DataFrame:
    """Site-hit arrays summed slot by slot and expanded to daily totals."""
    months = array_metrics_backfill(_wh(spark, data_dir))
    summed = reduced.sum_metric_arrays(months, ["metric_name", "month_start"], "metric_array",
                                       "total")
    days = reduced.expand_arrays(summed, ["metric_name"], "month_start", ["total"])
    return days.select("metric_name", "date", F.col("total").cast("double").alias("total"))


def host_reduced_chain(wh: Warehouse, until: dt.date = LAST_DAY, start: dt.date | None = None,
                       table: str = HOST_REDUCED_TABLE) -> DataFrame:
    """Monthly host arrays after loading the days up to ``until``."""
    rows, _ = load_month(wh, replace(HOST_MONTHS, name=table), start or until.replace(day=1), until)
    return rows.select("month", "host", "hit_array", "unique_visitors")


def host_month_change_query(spark, data_dir: str) -> DataFrame:
    """Monthly host arrays after all of January and the first day of February."""
    wh = with_delivery(spark, data_dir)
    # A table of its own: the arrays that deliveries are loaded into go on to later days.
    return host_reduced_chain(wh.before, LAST_DAY).unionByName(
        host_reduced_chain(wh, dt.date(2023, 2, 1), table=f"{HOST_REDUCED_TABLE}_first_day"))


def delivery_run_query(spark, data_dir: str, end: dt.date = dt.date(2023, 2, 2)) -> DataFrame:
    """Take a further delivery into the hit table, the users date lists and both
    monthly tables: January is repaired for its late hits, and the days up to
    ``end`` are loaded.  Returns the rows of the users date lists that it adds
    or changes.
    """
    wh = with_delivery(spark, data_dir)
    for last in (LAST_DAY, end):
        array_metrics_chain(wh, last)
        host_reduced_chain(wh, last)
    rows = users_chain(wh, end).where(F.col("date") > F.lit(LAST_DAY))
    users_chain(wh.before, LAST_DAY)
    late = late_users(ingest(wh))
    first = min((d for d in delivered_days(wh) if d >= MONTH), default=end)
    for day in _days(first, min(end, LAST_DAY)):
        changed = lists_of(wh, day, late).join(lists_of(wh.before, day, late), ["user_id", "dates_active"], "left_anti")
        rows = rows.unionByName(changed.withColumn("date", F.lit(day)))
    return rows.select("user_id", "dates_active", "date")


def host_reduced_step_query(spark, data_dir: str, day: dt.date = LAST_DAY) -> DataFrame:
    """Monthly host arrays after daily loads up to ``day``."""
    return host_reduced_chain(_wh(spark, data_dir), day)


def host_months(h: DataFrame) -> DataFrame:
    """Whole-month host hit and visitor arrays."""
    return reduced.month_arrays(host_daily(h), ["host"], "date",
                                {"hit_array": "hits", "unique_visitors": "unique_visitors"},
                                "bigint", "month").select("month", "host", "hit_array",
                                                          "unique_visitors")


def host_reduced_backfill(wh: Warehouse) -> DataFrame:
    """Monthly host arrays of all hits loaded."""
    return host_months(hits(wh))


def host_reduced_backfill_query(spark, data_dir: str) -> DataFrame:
    """Whole-month host hit and visitor arrays, written by month."""
    wh = _wh(spark, data_dir)
    table = wh.build("host_activity_reduced_backfill", lambda: host_reduced_backfill(wh),
                     "month", schemas.HOST_ACTIVITY_REDUCED)
    return table.select(
        "month", "host", "hit_array", "unique_visitors")


def host_daily_rollup_query(spark, data_dir: str) -> DataFrame:
    """Monthly host arrays expanded to one row per host and day."""
    months = host_reduced_backfill(_wh(spark, data_dir))
    days = reduced.expand_arrays(months, ["host"], "month", ["hit_array", "unique_visitors"])
    return days.select("host", "date", F.col("hit_array").alias("hits"), "unique_visitors")


def daily_activity_run(spark, data_dir: str, day: dt.date = LAST_DAY) -> DataFrame:
    """Load day ``day`` into all five activity targets (resuming each chain)
    and report the rows each target holds for it."""
    wh = _wh(spark, data_dir)
    parts = [("users_cumulated", users_snapshot(wh, day)),
             ("user_devices_cumulated", user_devices_snapshot(wh, day)),
             ("hosts_cumulated", hosts_chain(wh, day).where(F.col("date") == F.lit(day))),
             ("array_metrics", array_metrics_chain(wh, day)),
             ("host_activity_reduced", host_reduced_chain(wh, day))]
    counts = [df.select(F.lit(name).alias("target")) for name, df in parts]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.groupBy("target").agg(F.count(F.lit(1)).alias("row_count"))


def retention_cohorts(snapshot: DataFrame) -> DataFrame:
    """Users by first active day (cohort) and days since it, from one
    date-list snapshot: how many of each cohort were active N days later.
    Each list is oldest last, so the cohort day is its last element; the
    work is one explode per user and one aggregation, no join."""
    first = F.element_at(F.col("dates_active"), -1)
    per_day = snapshot.select(first.alias("cohort_date"),
                              F.explode("dates_active").alias("active_date"))
    return (per_day.groupBy("cohort_date",
                            F.datediff("active_date", "cohort_date").alias("days_since"))
            .agg(F.count(F.lit(1)).alias("users"))
            .select("cohort_date", F.col("days_since").cast("int").alias("days_since"),
                    "users"))


def retention_cohorts_query(spark, data_dir: str, day: dt.date = LAST_DAY) -> DataFrame:
    """Retention cohorts from the users date lists of ``day``."""
    return retention_cohorts(users_snapshot(_wh(spark, data_dir), day))


def join_visits(visits: DataFrame, keys: list[str], gap: str = SESSION_GAP) -> DataFrame:
    """Visits joined where they overlap or lie at most ``gap`` apart."""
    order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    before = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = before.isNull() | (F.col("session_start") > before + F.expr(f"INTERVAL {gap}"))
    return (visits.withColumn("run", F.sum(opens.cast("int")).over(order))
            .groupBy(*keys, "run").agg(F.min("session_start").alias("session_start"),
                                       F.max("session_end").alias("session_end"),
                                       F.sum("hits").alias("hits")).drop("run"))


def sessions(h: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Visits of each user: runs of hits at most ``gap`` apart.

    Runs are first found within each day, then those of a user are joined
    across midnight, so one very busy user is spread over as many tasks as
    there are days.
    """
    moments = h.where(F.col("user_id").isNotNull()).select(
        "user_id", "event_date", F.col("event_time").alias("session_start"),
        F.col("event_time").alias("session_end"), F.lit(1).cast("bigint").alias("hits"))
    return join_visits(join_visits(moments, ["user_id", "event_date"], gap).drop("event_date"), ["user_id"], gap)


def user_sessions_query(spark, data_dir: str) -> DataFrame:
    """Each user's visits, separated by 30 minutes without a hit, written."""
    wh = _wh(spark, data_dir)
    return wh.build("user_sessions", lambda: sessions(hits(wh)))


def growth_accounting(snapshots: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per day, users by what changed since the day before, from the date
    lists (newest first) of every day."""
    latest, day = F.col("dates_active")[0], F.col("date")
    before = F.try_element_at("dates_active", F.lit(2))
    kind = (F.when((latest == day) & before.isNull(), "new_users")
            .when((latest == day) & (before == F.date_sub(day, 1)), "retained_users")
            .when(latest == day, "resurrected_users")
            .when(latest == F.date_sub(day, 1), "churned_users").otherwise("stale_users"))
    counts = snapshots.groupBy("date").agg(*[
        F.count_if(kind == name).alias(name) for name in
        ("new_users", "retained_users", "resurrected_users", "churned_users", "stale_users")])
    days = snapshots.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    return days.join(counts, "date", "left").fillna(0)


def growth_accounting_query(spark, data_dir: str) -> DataFrame:
    """New, retained, resurrected, churned and stale users of each day."""
    return growth_accounting(users_backfill_query(spark, data_dir), MONTH, LAST_DAY)
