"""Where visits and signups come from, and which pages draw them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimfold.operators import reduced
from dimfold.plans import web
from dimfold.sources.warehouse import Warehouse

SIGNUP_PAGE = "/signup"
NO_REFERRER = "direct"
NOTABLE_SHARE = 0.01
TRACKED_PAGES = 10_000  # counts are then at most 0.03% of a host's hits too high


def _wh(spark, data_dir) -> Warehouse:
    return Warehouse(spark, data_dir, reads=("web_events", "devices"))


def page() -> Column:
    """The URL before its query string."""
    return F.substring_index("url", "?", 1)


def signup_referrers(hits: DataFrame) -> DataFrame:
    """Signups by the first and by the last referrer that led to them.

    Each user's earliest signup is found first.  The touches before it are
    reduced per user before they move, so a busy user moves as one row a task.
    """
    known = hits.where(F.col("user_id").isNotNull())
    signups = known.where(page() == SIGNUP_PAGE).groupBy("user_id").agg(F.min("event_time").alias("signup"))
    touches = (known.where(F.col("referrer").isNotNull()).join(signups, "user_id")
               .where(F.col("event_time") <= F.col("signup")))
    before = F.expr("timestampdiff(MICROSECOND, event_time, signup)")
    ends = touches.groupBy("user_id").agg(F.min(F.struct(-before, "referrer")).alias("first"),
                                          F.min(F.struct(before, "referrer")).alias("last"))
    counted = signups.join(ends, "user_id", "left").select(F.inline(F.array(*[
        F.struct(F.coalesce(F.col(end)["referrer"], F.lit(NO_REFERRER)).alias("referrer"), F.lit(end).alias("end"))
        for end in ("first", "last")])))
    return counted.groupBy("referrer").agg(*[
        F.count_if(F.col("end") == end).alias(f"{end}_touch_signups") for end in ("first", "last")])


def signup_referrers_query(spark, data_dir: str) -> DataFrame:
    """Signups by first and last referrer."""
    return signup_referrers(web.hits(_wh(spark, data_dir)))


def attribute_anonymous(hits: DataFrame) -> DataFrame:
    """Each anonymous hit with the user last seen on its device before.

    Devices are worked through day by day.  What a day starts with comes from
    the last user of each earlier day, so a busy device is spread over days.
    Hits without a device skip all of this.
    """
    seen = (hits.where(F.col("user_id").isNotNull() & F.col("device_id").isNotNull())
            .groupBy("device_id", "event_date", "event_time").agg(F.min("user_id").alias("user_id")))
    user = F.struct(F.col("event_time").alias("last_seen"), F.col("user_id").alias("attributed_user_id"))
    anonymous = hits.where(F.col("user_id").isNull()).select("url", "host", "device_id", "event_date", "event_time")
    columns = ["url", "host", "device_id", "event_time"]

    days = seen.groupBy("device_id", "event_date").agg(F.max(user).alias("end")).unionByName(
        anonymous.where(F.col("device_id").isNotNull()).select("device_id", "event_date").distinct(),
        allowMissingColumns=True).groupBy("device_id", "event_date").agg(F.max("end").alias("end"))
    earlier = Window.partitionBy("device_id").orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("device_id", "event_date", F.last("end", ignorenulls=True).over(earlier).alias("carried"))

    rows = anonymous.where(F.col("device_id").isNotNull()).withColumn("hit", F.lit(True)).unionByName(
        seen.withColumn("seen", user).drop("user_id"), allowMissingColumns=True)
    so_far = Window.partitionBy("device_id", "event_date").orderBy("event_time").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = (rows.withColumn("today", F.max("seen").over(so_far)).where("hit")
             .join(carried, ["device_id", "event_date"])
             .select(*columns, F.coalesce("today", "carried").alias("by")))
    nobody = anonymous.where(F.col("device_id").isNull()).select(*columns, F.lit(None).cast(found.schema["by"].dataType).alias("by"))
    return found.unionByName(nobody).select(*columns, "by.attributed_user_id", "by.last_seen")


def anonymous_hits_query(spark, data_dir: str) -> DataFrame:
    """Anonymous hits credited to the user last seen on the device."""
    return attribute_anonymous(web.hits(_wh(spark, data_dir)))


def top_pages(hits: DataFrame, share: float = NOTABLE_SHARE) -> DataFrame:
    """Pages with at least ``share`` of their host's hits in a month.

    Hits are summarised per task by a frequent-items sketch, and sketches are
    merged, so a host's pages are never gathered in one place.
    """
    most = int(1 / share) + 10
    pages = hits.groupBy(reduced.month_of(F.col("event_date")).alias("month"), "host").agg(
        F.count(F.lit(1)).alias("host_hits"),
        F.call_function("approx_top_k", page(), F.lit(most), F.lit(TRACKED_PAGES)).alias("top"))
    return (pages.select("month", "host", "host_hits", F.inline("top").alias("page", "approx_hits"))
            .where(F.col("approx_hits") >= share * F.col("host_hits"))
            .select("month", "host", "page", "approx_hits", "host_hits"))


def top_pages_query(spark, data_dir: str) -> DataFrame:
    """The pages that draw a notable share of each host's hits in a month."""
    return top_pages(web.hits(_wh(spark, data_dir)))
