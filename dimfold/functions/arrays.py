"""NULL-safe array helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_array(element_type: str) -> Column:
    return F.expr(f"CAST(array() AS ARRAY<{element_type}>)")


def or_empty(arr: Column, element_type: str) -> Column:
    """The array, or an empty array of ``element_type`` when NULL."""
    return F.coalesce(arr, empty_array(element_type))


def first_item(arr: Column) -> Column:
    """First element, NULL for a NULL or empty array."""
    return F.try_element_at(arr, F.lit(1))


def last_item(arr: Column) -> Column:
    """Last element, NULL for a NULL or empty array."""
    return F.try_element_at(arr, F.lit(-1))


def safe_ratio(latest: Column, first: Column) -> Column:
    """latest / first as a double; 1 when first is 0; NULL if either is."""
    return (F.when(first.isNull() | latest.isNull(), F.lit(None).cast("double"))
            .when(first == 0, F.lit(1.0))
            .otherwise(latest.cast("double") / first.cast("double")))
