"""Labelling a measure by descending, strict thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scoring classes of a player season by points per game: over 20, over 15,
# over 10, otherwise (NULL included) bad.
PLAYER_SCORING_TIERS = [(20, "star"), (15, "good"), (10, "average")]
PLAYER_SCORING_DEFAULT = "bad"

# Quality classes of an actor year by mean film rating: over 8, over 7,
# over 6, otherwise bad.
ACTOR_QUALITY_TIERS = [(8, "star"), (7, "good"), (6, "average")]
ACTOR_QUALITY_DEFAULT = "bad"

CLASS_DOMAIN = ["star", "good", "average", "bad"]


def classify(measure: Column, tiers: Sequence[tuple[float, str]],
             default: str) -> Column:
    """First label whose threshold the measure strictly exceeds.

    ``tiers`` run from the highest threshold down.  A NULL measure exceeds
    nothing and takes ``default``.
    """
    expr = None
    for threshold, label in tiers:
        cond = measure > F.lit(threshold)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def scoring_class(pts: Column) -> Column:
    return classify(pts, PLAYER_SCORING_TIERS, PLAYER_SCORING_DEFAULT)


def quality_class(rating: Column) -> Column:
    return classify(rating, ACTOR_QUALITY_TIERS, ACTOR_QUALITY_DEFAULT)
