"""Free-text parsing of box-score columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Did-not-play, did-not-dress and not-with-team markers of a box-score
# comment, matched as case-sensitive substrings.
COMMENT_MARKERS = {"did_not_play": "DNP", "did_not_dress": "DND",
                   "not_with_team": "NWT"}


def has_marker(text: Column, marker: str) -> Column:
    """True when ``text`` contains ``marker``; false for NULL text."""
    return F.coalesce(text.contains(marker), F.lit(False))


def _decimal(text: Column) -> Column:
    """A decimal number; NULL for any other text, such as ``12d`` or ``NaN``."""
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"), text.try_cast("double"))


def clock_minutes(text: Column) -> Column:
    """``MM:SS`` (or bare ``MM``, or ``MM:SS:xx``) as fractional minutes.

    A missing seconds part counts 0, parts after the second are ignored and
    a used part that is not a decimal number gives NULL.
    """
    parts = F.split(text, ":")
    minutes = _decimal(F.try_element_at(parts, F.lit(1)))
    seconds_text = F.try_element_at(parts, F.lit(2))
    seconds = F.when(seconds_text.isNull(), F.lit(0.0)).otherwise(
        _decimal(seconds_text))
    return minutes + seconds / F.lit(60.0)
