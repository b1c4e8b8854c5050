"""Mix sources to target token counts.

Entropy balancing: of all ways to repeat or leave out documents that meet
every source's target, take the one closest to using each document once.
Its rates are ``exp(a * size)``, at most ``MOST_COPIES``, with one number
``a`` for each source, which Newton's method finds in the convex dual.  Each
iteration is an aggregation over the counts of (source, size).  The rates
are then rounded to whole copies so that rounding errors cancel within a
source instead of adding up.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.llm.storage import durable

MOST_COPIES = 2
MAX_SOURCES = 100_000      # one row for each is sent to every executor
ROUNDS = 60
TOLERANCE = 1e-4           # of a source's target; rounding is coarser
GROUP_TOKENS = 4_000_000   # about as many are rounded together


def capped_targets(sizes: Sequence[int], weights: Sequence[float], share: float = 1.5,
                   cap: float = MOST_COPIES) -> list[float]:
    """Share ``share`` times the total among sources by weight; none gets more
    than ``cap`` times its own size, and what it leaves goes to the others."""
    targets = [0.0] * len(sizes)
    left, open_ = share * sum(sizes), set(range(len(sizes)))
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total > cap * sizes[i]}
        for i in full or open_:
            targets[i] = cap * sizes[i] if full else left * weights[i] / total
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def solve_tilts(counts: DataFrame, means: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """The tilt of every source: with rates ``min(2, exp(tilt * size / mean))``
    its expected tokens are the target.

    ``counts`` has one row per source index ``s`` and ``size`` with the number
    ``n`` of documents.  Newton steps are kept within the bounds found so far.
    """
    tilt = np.zeros(len(means))
    low, high = np.full(len(means), -np.inf), np.full(len(means), np.inf)
    spark = counts.sparkSession
    for _ in range(ROUNDS):
        now = spark.createDataFrame([(i, float(t), float(m)) for i, (t, m) in enumerate(zip(tilt, means))],
                                    "s int, tilt double, mean double")
        x = F.col("size") / F.col("mean")
        rate = F.exp(F.least(F.col("tilt") * x, F.lit(math.log(MOST_COPIES))))
        tokens = F.col("n") * F.col("size") * rate
        free = F.col("tilt") * x < math.log(MOST_COPIES)
        rows = (counts.join(F.broadcast(now), "s").groupBy("s")
                .agg(F.sum(tokens).alias("tokens"), F.sum(F.when(free, tokens * x).otherwise(0.0)).alias("slope"))
                .collect())
        most = targets.copy()
        slope = np.zeros(len(means))
        for r in rows:
            most[r["s"]], slope[r["s"]] = r["tokens"], r["slope"]
        gap = targets - most
        unsolved = np.abs(gap) > TOLERANCE * np.maximum(targets, 1)
        if not unsolved.any():
            break
        low = np.where(gap > 0, np.maximum(low, tilt), low)
        high = np.where(gap < 0, np.minimum(high, tilt), high)
        newton = tilt + gap / np.maximum(slope, 1e-9)
        beyond = np.clip(newton, tilt * 2 - 8, tilt * 2 + 8)
        between = np.isfinite(low) & np.isfinite(high)
        middle = np.where(between, np.where(between, low, 0) / 2 + np.where(between, high, 0) / 2, beyond)
        inside = (newton > low) & (newton < high) & (np.abs(newton - tilt) <= np.abs(tilt) + 8)
        tilt = np.where(unsolved, np.where(inside, newton, middle), tilt)
    return tilt


def whole_copies(size: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """Whole copies whose tokens follow the rates: each document, the longest
    first, takes the number closest to its own rate and what is owed so far."""
    copies = np.zeros(len(size), np.int32)
    owed = 0.0
    for i, (tokens, r) in enumerate(zip(size.tolist(), rate.tolist())):
        if tokens:
            owed += tokens * r
            copies[i] = n = min(MOST_COPIES, max(0, math.floor(owed / tokens + 0.5)))
            owed -= n * tokens
    return copies


def mix_sources(df: DataFrame, size: Column, weights: Sequence[float], source: str = "source",
                key: str = "doc_id", share: float = 1.5) -> DataFrame:
    """Add ``mix``: struct<size, source_size, target, copies>.

    Sources in order of code point, the NULL source last, weigh ``weights``,
    which repeat.  ``copies`` (0 to 2) says how often the mix takes the
    document.  A document of size 0 or NULL is taken as it is, once.  Rows of
    one source with equal key and size get equal copies.  Reruns agree; an
    existing column ``mix`` is replaced.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns if c != "mix"])
    rows = df.select(row.alias("row"), F.coalesce(size.cast("bigint"), F.lit(0)).alias("size"),
                     F.col(source).alias("source"), F.col(key).alias("key"))
    counts = durable(rows.select("source", "size").groupBy("source", "size").agg(F.count("*").alias("n")))
    sources = (counts.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("tokens"),
                                            F.sum("n").alias("n"))
               .orderBy(F.col("source").asc_nulls_last()).limit(MAX_SOURCES + 1).collect())
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    tokens = np.array([r["tokens"] for r in sources], float)
    targets = np.array(capped_targets(tokens.tolist(), [weights[i % len(weights)] for i in range(len(sources))], share))
    means = np.maximum(tokens / np.maximum([r["n"] for r in sources], 1), 1.0) if len(sources) else tokens
    spark = df.sparkSession
    index = spark.createDataFrame([(i, r["source"]) for i, r in enumerate(sources)], "s int, name string")
    indexed = durable(counts.join(F.broadcast(index), F.col("source").eqNullSafe(F.col("name")))
                      .select("s", "size", "n"))
    tilts = solve_tilts(indexed, means, targets)
    plan = spark.createDataFrame(
        [(i, r["source"], int(tokens[i]), float(targets[i]), float(tilts[i] / means[i]),
          int(1 + tokens[i] // GROUP_TOKENS)) for i, r in enumerate(sources)],
        "s int, name string, source_size bigint, target double, tilt double, parts int")
    rate = F.exp(F.least(F.col("tilt") * F.col("size"), F.lit(math.log(MOST_COPIES))))
    # Only keys and numbers are rounded; the rows themselves join in afterwards.
    rated = (rows.groupBy("key", "source", "size").agg(F.count("*").alias("n"))
             .join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name")))
             .select("key", "size", "n", "source_size", "target", rate.alias("rate"), "s",
                     F.pmod(F.xxhash64("key"), F.col("parts")).alias("part"), F.xxhash64("key").alias("order")))
    copied = T.StructType([T.StructField("of_key", rated.schema["key"].dataType),
                           T.StructField("of_size", T.LongType()), T.StructField("of_source", T.IntegerType()),
                           T.StructField("copies", T.IntegerType())])

    def round_group(table: pa.Table) -> pa.Table:
        size, n = table["size"].to_numpy(), table["n"].to_numpy()
        order = np.lexsort((table["order"].to_numpy(), -size))
        copies = np.ones(len(size), np.int32)
        copies[order] = whole_copies((size * n)[order], table["rate"].to_numpy()[order])
        return pa.table({"of_key": table["key"], "of_size": table["size"], "of_source": table["s"],
                         "copies": pa.array(np.where(size > 0, copies, 1), pa.int32())})

    copies = rated.groupBy("s", "part").applyInArrow(round_group, copied)
    return (rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name")))
            .join(copies, F.col("key").eqNullSafe(F.col("of_key")) & (F.col("size") == F.col("of_size"))
                  & (F.col("s") == F.col("of_source")))
            .select("row.*", F.struct("size", "source_size", "target", "copies").alias("mix")))


def take_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as ``mix.copies`` says."""
    return (mixed.withColumn("mix", F.explode(F.array_repeat(F.lit(0), F.col("mix.copies"))))
            .drop("mix"))
