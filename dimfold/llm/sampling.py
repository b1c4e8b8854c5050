"""Bounded samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LABELS = 1000


def balanced_sample(df: DataFrame, label: str, per_label: int, *key: str, most: int | None = None) -> DataFrame:
    """About ``per_label`` rows of each non-NULL value of ``label``, or all if
    there are fewer; with ``most``, about as many rows in total.

    A row is taken if the hash of its ``key`` columns falls under its label's
    share, so reruns take the same rows and the counting pass reads only the
    label.  Only the ``MAX_LABELS`` commonest labels are sampled: a model for
    more would not fit the driver.
    """
    counts = (df.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("label")).count()
              .orderBy(F.desc("count"), "label").limit(MAX_LABELS).collect())
    if not counts:
        return df.where(F.lit(False))
    if most is not None:
        per_label = min(per_label, max(1, most // len(counts)))
    shares = F.create_map(*[F.lit(x) for r in counts
                            for x in (r["label"], min(1.0, per_label / r["count"]))])
    position = F.pmod(F.xxhash64(*key), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return df.where(F.col(label).isNotNull() & (position < shares[F.col(label)]))
