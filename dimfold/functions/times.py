"""Event-time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_event_time(text: Column) -> Column:
    """Zone-less timestamp of an event-time text; NULL when it does not parse."""
    return text.try_cast("timestamp_ntz")


def event_date(text: Column) -> Column:
    """Calendar date of an event-time text read without a zone."""
    return parse_event_time(text).cast("date")


def month_start(date: Column) -> Column:
    return F.trunc(date, "month")
