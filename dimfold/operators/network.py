"""Measures of undirected networks, given as links (``src``, ``dst``,
``weight``) that stand once in either direction.

``checkpoint`` stores an intermediate result, so a lost executor costs one
round and plans don't grow with the rounds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Checkpoint = Callable[[DataFrame], DataFrame]
SKETCH_LG_K = 13  # about 1.2% relative standard error


def importance(ids: DataFrame, links: DataFrame, checkpoint: Checkpoint, damping: float = 0.85,
               tolerance: float = 2e-5) -> DataFrame:
    """Weighted PageRank: ``id`` and ``score``, which sum to 1.

    Vertices without links hand their score to all; what they hold in total
    follows from their number alone.  As links go both ways, the rounds can be
    combined by Chebyshev's recurrence and take about a third of the usual
    number.  They end when no score changes by more than ``tolerance``.
    """
    totals = links.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("total"))
    n, linked = ids.count(), totals.count()
    if not n:
        return ids.select("id", F.lit(0.0).alias("score"))
    alone = n - linked
    held = (1 - damping) * alone / (n - damping * alone)
    base = (1 - damping + damping * held) / n
    shares = checkpoint(links.join(totals.withColumnRenamed("id", "src"), "src")
                        .select("src", "dst", (F.col("weight") / F.col("total")).alias("share")))
    weight = totals.agg(F.sum("total")).first()[0] or 1
    now = F.col("total") / F.lit(weight) * F.lit(1 - held)
    state = checkpoint(totals.select("id", now.alias("score"), now.alias("before")))
    factor, change = 1.0, 1.0
    while linked and change > tolerance:
        given = shares.join(state, F.col("src") == F.col("id")).select(
            F.col("dst").alias("id"), (F.col("share") * F.col("score")).alias("got"), F.lit(0.0).alias("score"),
            F.lit(0.0).alias("before"))
        kept = state.select("id", F.lit(0.0).alias("got"), "score", "before")
        sums = given.unionByName(kept).groupBy("id").agg(*[F.sum(c).alias(c) for c in ("got", "score", "before")])
        new = factor * (damping * F.col("got") + base - F.col("before")) + F.col("before")
        state = checkpoint(sums.select("id", new.alias("score"), F.col("score").alias("before")))
        change = state.agg(F.max(F.abs(F.col("score") / F.col("before") - 1))).first()[0]
        factor = 1 / (1 - damping ** 2 / 2) if factor == 1 else 1 / (1 - damping ** 2 * factor / 4)
    return ids.join(state.select("id", "score"), "id", "left").fillna(base, ["score"])


def triangles(links: DataFrame) -> DataFrame:
    """``id`` and ``triangles``, the linked pairs among the vertex's neighbours;
    vertices in none are left out.

    Each link is kept from its end with fewer links to the other.  So also a
    hub starts few links, and pairs are formed only of those.
    """
    degrees = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("degree"))
    rank = F.struct("degree", "id")
    ranked = degrees.select(F.col("id").alias("_id"), rank.alias("_rank"))
    up = (links.select("src", "dst").join(ranked.toDF("src", "low"), "src").join(ranked.toDF("dst", "high"), "dst")
          .where(F.col("low") < F.col("high")))
    a, b = up.alias("a"), up.alias("b")
    corners = a.join(b, (F.col("a.src") == F.col("b.src")) & (F.col("a.high") < F.col("b.high"))).select(
        F.col("a.src").alias("x"), F.col("a.dst").alias("y"), F.col("b.dst").alias("z"))
    closed = corners.join(up.select(F.col("src").alias("y"), F.col("dst").alias("z")), ["y", "z"])
    return (closed.select(F.explode(F.array("x", "y", "z")).alias("id"))
            .groupBy("id").agg(F.count(F.lit(1)).alias("triangles")))


def reach(ids: DataFrame, links: DataFrame, steps: int, checkpoint: Checkpoint) -> DataFrame:
    """For 1 to ``steps`` links, about how many others each vertex can reach:
    ``id``, ``steps`` and ``reached``.

    Each vertex keeps a sketch of whom it reaches.  In a round it takes in the
    sketches of its neighbours, and only those that grew in the round before
    are sent again.
    """
    links = checkpoint(links.select("src", "dst"))
    state = checkpoint(ids.select("id", F.lit(True).alias("grew")).groupBy("id").agg(
        F.hll_sketch_agg("id", F.lit(SKETCH_LG_K)).alias("sketch"), F.first("grew").alias("grew")))
    counts = []
    for step in range(1, steps + 1):
        sent = links.join(state.where("grew"), F.col("src") == F.col("id")).select(F.col("dst").alias("id"), "sketch")
        merged = (sent.unionByName(state.select("id", "sketch")).groupBy("id")
                  .agg(F.hll_union_agg("sketch").alias("sketch")))
        size = F.hll_sketch_estimate
        state = checkpoint(merged.join(state.select("id", size("sketch").alias("before")), "id")
                           .select("id", "sketch", (size("sketch") > F.col("before")).alias("grew")))
        counts.append(state.select("id", F.lit(step).alias("steps"), (size("sketch") - 1).alias("reached")))
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out
