"""Intermediate results that outlive an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dimfold.session import checkpoint_dir


def durable(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and keep it in the session's shared checkpoint
    folder, so that what follows starts from files and not from the plan."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
