"""Packing recent activity dates into an integer bitmap.

For a snapshot day D and width W, a date at age ``D - date`` in days sets
bit ``W - 1 - age`` when ``0 <= age < W``; the leftmost of the W binary
digits is day D itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_WIDTH = 30


def datelist_int(dates: Column, as_of: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Fold an array of dates into a bigint bitmap of the trailing window."""
    if not 0 < width <= 62:
        raise ValueError("width must be between 1 and 62")
    in_window = F.filter(
        dates, lambda d: (F.datediff(as_of, d) >= 0) & (F.datediff(as_of, d) < width))
    return F.aggregate(
        F.array_distinct(in_window), F.lit(0).cast("bigint"),
        lambda acc, d: acc.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"),
                            F.lit(width - 1) - F.datediff(as_of, d))))


def age_mask(max_age: int, width: int = DEFAULT_WIDTH) -> int:
    """Mask of the bits for ages 0..max_age (inclusive)."""
    ages = range(0, min(max_age, width - 1) + 1)
    return sum(1 << (width - 1 - a) for a in ages)


def active_within(bitmap: Column, days: int, width: int = DEFAULT_WIDTH) -> Column:
    """True when any date of age below ``days`` is set."""
    return bitmap.bitwiseAND(F.lit(age_mask(days - 1, width))) != 0


def bits_text(bitmap: Column, width: int = DEFAULT_WIDTH) -> Column:
    """The bitmap as ``width`` binary digits, leftmost = the snapshot day."""
    return F.lpad(F.bin(bitmap), width, "0")
