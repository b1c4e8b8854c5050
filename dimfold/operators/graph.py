"""Property-graph loads: vertices keyed by (identifier, type), edges keyed
by both typed ends and the edge type, properties as JSON object text.

Identifiers are the source ids written as decimal text; comparisons that
order ids (which end of a pair is the subject) are made on the source
integers before that cast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimfold.functions.jsonprops import json_object

VERTEX_COLUMNS = ["identifier", "type", "properties"]
EDGE_KEY = ["subject_identifier", "subject_type", "object_identifier", "object_type",
            "edge_type"]
EDGE_COLUMNS = [*EDGE_KEY, "properties"]


def vertices(df: DataFrame, identifier: Column, vertex_type: str,
             props: Mapping[str, Column]) -> DataFrame:
    """One vertex per input row."""
    return df.select(identifier.cast("string").alias("identifier"),
                     F.lit(vertex_type).alias("type"),
                     json_object(**props).alias("properties"))


def edges(df: DataFrame, subject: Column, subject_type: str, obj: Column,
          object_type: str, edge_type: Column | str,
          props: Mapping[str, Column]) -> DataFrame:
    """One edge per input row."""
    et = F.lit(edge_type) if isinstance(edge_type, str) else edge_type
    return df.select(subject.cast("string").alias("subject_identifier"),
                     F.lit(subject_type).alias("subject_type"),
                     obj.cast("string").alias("object_identifier"),
                     F.lit(object_type).alias("object_type"),
                     et.alias("edge_type"),
                     json_object(**props).alias("properties"))


def cooccurrence_pairs(df: DataFrame, event: str, member: str,
                       extra_condition=None) -> DataFrame:
    """Every two rows of the same event, once per pair: the larger member
    is ``a``, the smaller ``b``.

    An equi-join on the event with the inequality inside the join
    condition; a crowded event is split across tasks by adaptive skew-join
    handling rather than landing on one task.
    """
    a, b = df.alias("a"), df.alias("b")
    same_event = F.col(f"a.{event}") == F.col(f"b.{event}")
    cond = same_event & (F.col(f"a.{member}") > F.col(f"b.{member}"))
    if extra_condition is not None:
        cond = cond & extra_condition
    return a.join(b, cond, "inner")


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def parse_properties(col: str, ddl: str) -> Column:
    return F.from_json(F.col(col), ddl)


def connected_components(vertex_ids: DataFrame, pairs: DataFrame, checkpoint) -> DataFrame:
    """Smallest reachable id per vertex, over undirected ``pairs`` (src, dst).

    Min-label propagation with pointer jumping: each round every vertex
    takes the smallest label among itself and its neighbours, then the label
    of its label.  Labels only fall, so the rounds end when none changes
    (after a number of rounds logarithmic in the graph's diameter).
    Aggregations are partial before the shuffle, so a vertex of huge degree
    does not stall one task; ``checkpoint`` stores the pairs once and cuts
    the lineage every round.
    """
    both = checkpoint(pairs.select("src", "dst").unionByName(
        pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    labels = checkpoint(vertex_ids.select(F.col("id"), F.col("id").alias("label")).distinct())
    while True:
        via_edges = (both.join(labels.withColumnRenamed("id", "dst"), "dst")
                     .groupBy(F.col("src").alias("id")).agg(F.min("label").alias("nlabel")))
        step = (labels.join(via_edges, "id", "left")
                .select("id", F.least("label", F.coalesce("nlabel", "label")).alias("label")))
        jumped = (step.alias("s").join(step.alias("t"), F.col("s.label") == F.col("t.id"), "left")
                  .select(F.col("s.id").alias("id"),
                          F.least(F.col("s.label"), F.coalesce(F.col("t.label"), F.col("s.label")))
                          .alias("label")))
        new = checkpoint(jumped)
        changed = (new.alias("n").join(labels.alias("o"), "id")
                   .where(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = new
        if changed == 0:
            break
    return labels
