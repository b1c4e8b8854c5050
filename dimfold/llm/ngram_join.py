"""Documents whose sets of 5-word runs overlap by 80% or more.

Candidates come from banded MinHash: each text has a number of minima, cut
into bands, and texts that agree on all rows of a band meet.  The shape of
the bands follows from the recall asked for.  Only band hashes are shuffled
for this.  Texts that meet, directly or through others, form a candidate
group; within it the full sets are compared exactly.

Nothing is paired out.  Copies count as one text; a band links its texts to
one of them; and a task that compares texts returns one row for each, with
the number of its links.  A group too large for a task is cut into blocks,
and every two blocks are compared in a task of their own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.llm.storage import durable
from dimfold.llm.textarrays import mix, shingle_hashes, text_blocks, word_hashes
from dimfold.operators.graph import connected_components

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.995
MAX_MINIMA = 256
TASK_SHINGLES = 1_500_000  # about as many are compared in one task


def band_shape(threshold: float, recall: float, most: int = MAX_MINIMA) -> tuple[int, int]:
    """(bands, rows): the longest bands, so the fewest chance meetings, with
    which a pair at the threshold still meets with probability ``recall``."""
    best = None
    for rows in range(1, most + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-threshold ** rows))
        if bands * rows > most:
            break
        best = bands, rows
    if best is None:
        raise ValueError(f"{most} minima cannot reach a recall of {recall} at {threshold}")
    return best


def minima(hashes: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """``count`` minimum hashes for each text that has any shingle."""
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 1 << 31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    masks = rng.integers(0, 1 << 32, count, dtype=np.uint32)
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), count), np.uint32)
    for k in range(count):
        out[:, k] = np.minimum.reduceat((low ^ masks[k]) * factors[k], starts)
    return out


def band_hashes(bands: int, rows: int):
    """Column function: struct<n_shingles, bands> of each text; a text without
    words has no bands, so it never meets another."""
    factors = np.random.default_rng(13).integers(0, 1 << 63, rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    @F.arrow_udf("struct<n_shingles:int,bands:array<bigint>>")
    def hashes(text: pa.Array) -> pa.Array:
        counts, out = [], []
        for _, data, offsets in text_blocks(text):
            shingles, starts = shingle_hashes(*word_hashes(data, offsets), SHINGLE_WORDS)
            n = np.diff(starts)
            counts.append(n)
            found = np.zeros((0, bands), np.int64)
            if len(shingles):
                lows = minima(shingles, starts[:-1][n > 0], bands * rows).astype(np.uint64)
                keys = (lows.reshape(-1, bands, rows) * factors).sum(2, dtype=np.uint64)
                found = mix(keys + np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)
            out.append((n > 0, found))
        some = np.concatenate([s for s, _ in out]) if out else np.zeros(0, bool)
        values = np.concatenate([v for _, v in out]).ravel() if out else np.zeros(0, np.int64)
        ends = np.concatenate([[0], np.cumsum(some * bands)]).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(counts).astype(np.int32) if counts else np.zeros(0, np.int32)),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(values))], ["n_shingles", "bands"])

    return hashes


@F.arrow_udf(T.ArrayType(T.LongType()))
def shingle_set(text: pa.Array) -> pa.Array:
    """The different 5-word runs of each text, as sorted 64-bit hashes."""
    out: list[np.ndarray] = []
    for _, data, offsets in text_blocks(text):
        shingles, starts = shingle_hashes(*word_hashes(data, offsets), SHINGLE_WORDS)
        out += [np.unique(shingles[a:b]).view(np.int64) for a, b in zip(starts, starts[1:])]
    return pa.array(out, pa.list_(pa.int64()))


def count_links(values: np.ndarray, ends: np.ndarray, copies: np.ndarray, side: np.ndarray,
                across: bool, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each text to the others, copies counted, and the first text
    (by position) that it hangs together with.

    ``values`` holds the sets one after another, set i from ``ends[i]``.  With
    ``across``, only texts on different sides are compared.
    """
    n = len(copies)
    sizes = np.diff(ends)
    links, root = np.zeros(n, np.int64), np.arange(n)
    order = np.argsort(values, kind="stable")
    owners = np.repeat(np.arange(n), sizes)[order]
    sorted_values = values[order]
    first = np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]]) if len(values) else np.zeros(0, bool)
    begins = np.flatnonzero(first)
    lengths = np.diff(np.append(begins, len(values)))
    posting = np.empty(len(values), np.int64)
    posting[order] = np.cumsum(first) - 1
    for i in range(n):
        mine = posting[ends[i]:ends[i + 1]]
        mine = mine[lengths[mine] > 1]
        if not len(mine):
            continue
        many = lengths[mine]
        skips = np.repeat(begins[mine] - np.concatenate([[0], np.cumsum(many)[:-1]]), many)
        shared = np.bincount(owners[np.arange(many.sum()) + skips], minlength=n)
        alike = shared * (1 + threshold) >= threshold * (sizes + sizes[i]) - 1e-9
        alike[i] = False
        if across:
            alike &= side != side[i]
        partners = np.flatnonzero(alike)
        if len(partners):
            links[i] = copies[partners].sum()
            together = np.unique(np.append(root[partners], root[i]))
            if len(together) > 1:
                root[np.isin(root, together)] = together[0]
    return links, root


def _compare(threshold: float):
    """Grouped function: compares the texts of each component in its rows."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("component", "ascending"), ("text_id", "ascending")])
        ids, component = table["text_id"].to_numpy(), table["component"].to_numpy()
        keep = np.ones(len(ids), bool)  # a repeated row is one text
        keep[1:] = (ids[1:] != ids[:-1]) | (component[1:] != component[:-1])
        table = table.filter(pa.array(keep))
        ids, component = ids[keep], component[keep]
        copies, side = table["copies"].to_numpy(), table["block"].to_numpy()
        across = bool(table["i"][0].as_py() != table["j"][0].as_py())
        sets = table["shingles"].combine_chunks()
        values, ends = sets.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sets.value_lengths().to_numpy())])
        links, roots = np.zeros(len(ids), np.int64), ids.copy()
        cuts = np.flatnonzero(np.concatenate([[True], component[1:] != component[:-1], [True]]))
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                found, root = count_links(values[ends[a]:ends[b]], ends[a:b + 1] - ends[a],
                                          copies[a:b], side[a:b], across, threshold)
                links[a:b], roots[a:b] = found, ids[a:b][root]
        return pa.table({"text_id": ids, "links": links, "root": roots})

    return compare


def similar_documents(df: DataFrame, text: str = "text", key: str = "doc_id",
                      threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """One row per row of ``df``: its key, ``class_id`` (the smallest key of all
    documents that hang together through links) and ``n_links`` (other
    documents at or over the threshold, copies included).

    A document without words, NULL text included, is like no other: it has no
    links and its own key as class.  A text of fewer than five words has one
    run holding them all.  Rows with a NULL key are compared as well.
    Repeated rows are copies of each other.
    """
    return (_classes(df, text, key, threshold, recall)
            .select(F.col("key").alias(key),
                    F.when(F.col("n_links").isNull(), F.col("key")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def _classes(df: DataFrame, text: str, key: str, threshold: float = THRESHOLD,
             recall: float = RECALL) -> DataFrame:
    """For every row its ``key`` and ``text_id``, the ``class_id`` and
    ``n_links`` of its text, and ``class_text``, the class's text with the
    smallest key.  The last three are NULL for a text without words."""
    bands, rows = band_shape(threshold, recall)
    docs = df.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    docs = docs.withColumn("text_id", F.xxhash64("text"))
    sketches = durable(docs.select("key", "text_id", band_hashes(bands, rows)(F.col("text")).alias("s"))
                       .select("key", "text_id", "s.*"))
    texts = durable(sketches.where("n_shingles > 0").groupBy("text_id")
                    .agg(F.min("key").alias("first_key"), F.count("*").alias("copies"),
                         F.first("n_shingles").alias("n_shingles")))

    met = sketches.select("text_id", F.explode("bands").alias("band"))
    hubs = (met.groupBy("band").agg(F.min("text_id").alias("hub"), F.max("text_id").alias("last"))
            .where("hub < last").select("band", "hub"))
    meetings = durable(met.join(hubs, "band").where("text_id > hub")
                       .select(F.col("text_id").alias("src"), F.col("hub").alias("dst")).distinct())
    ends = meetings.select(F.col("src").alias("id")).union(meetings.select("dst"))
    groups = connected_components(ends, meetings, durable).select(
        F.col("id").alias("text_id"), F.col("label").alias("component"))

    compared = durable(_compare_groups(docs, texts, groups, threshold))
    linked = compared.groupBy("text_id").agg(F.sum("links").alias("links"))
    ties = compared.where("root != text_id").select(F.col("text_id").alias("src"), F.col("root").alias("dst"))
    ends = ties.select(F.col("src").alias("id")).union(ties.select("dst"))
    classes = connected_components(ends, ties, durable).select(F.col("id").alias("text_id"), "label")

    known = (texts.join(linked, "text_id", "left").join(classes, "text_id", "left")
             .select("text_id", "first_key", F.coalesce("label", "text_id").alias("label"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    first = F.min(F.struct(F.col("first_key").isNull().alias("no_key"), "first_key", "text_id"))
    firsts = known.groupBy("label").agg(first.alias("first")).select(
        "label", F.col("first.first_key").alias("class_id"), F.col("first.text_id").alias("class_text"))
    known = known.join(firsts, "label").select("text_id", "class_id", "class_text", "n_links")
    return sketches.select("key", "text_id").join(known, "text_id", "left")


def _compare_groups(docs: DataFrame, texts: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Compare the full sets within each candidate group, in tasks of about
    ``TASK_SHINGLES``: small groups share a task, large ones are cut into
    blocks of which every two meet once."""
    members = texts.join(groups, "text_id")
    sizes = members.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / TASK_SHINGLES).cast("int").alias("blocks"))
    total = members.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    shared = F.pmod(F.xxhash64("component"), F.lit(1 + total // (TASK_SHINGLES // 8)))
    block = F.pmod(F.xxhash64("text_id", F.lit(1)), F.col("blocks")).cast("int")
    places = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("i"), F.greatest("block", other).alias("j")))
    members = (members.join(sizes, "component").withColumn("block", block)
               .withColumn("task", F.when(F.col("blocks") == 1, shared).otherwise(F.col("component")))
               .select(F.col("text_id").alias("member"), F.col("first_key").alias("member_key"),
                       "copies", "component", "block", "blocks", "task"))
    rows = (docs.join(members, (F.col("text_id") == F.col("member"))
                      & F.col("key").eqNullSafe(F.col("member_key")))
            .select("text_id", "component", "copies", "block", "task", "blocks",
                    shingle_set(F.col("text")).alias("shingles")))
    rows = rows.select("*", F.inline(places)).drop("blocks")
    return rows.groupBy("task", "i", "j").applyInArrow(
        _compare(threshold), "text_id bigint, links bigint, root bigint")


def keep_one_of_each(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row of every class of near copies, columns unchanged: that with the
    smallest key, rows without a key last.

    Rows are told apart by key and text, so a key that repeats with another
    text loses nothing.  Of rows that repeat in both, one stays.  Rows without
    words are no copies and all stay.
    """
    first = F.col("key").eqNullSafe(F.col("class_id")) & (F.col("text_id") == F.col("class_text"))
    rows = durable(_classes(df, text, key).where("class_text IS NOT NULL")
                   .groupBy("key", "text_id").agg(F.first(first).alias("first"), F.count("*").alias("rows")))

    def among(marked: DataFrame, how: str, of: DataFrame) -> DataFrame:
        marked = marked.select(F.col("key").alias("marked_key"), F.col("text_id").alias("marked_text"))
        return of.join(marked, (F.xxhash64(F.coalesce(of[text], F.lit(""))) == F.col("marked_text"))
                       & of[key].eqNullSafe(F.col("marked_key")), how)

    kept = among(rows.where(~F.col("first")), "left_anti", df)
    repeated = rows.where(F.col("first") & (F.col("rows") > 1))
    if repeated.isEmpty():
        return kept
    one = (among(repeated, "left_semi", df).groupBy(key, text)
           .agg(F.min_by(F.struct(*df.columns), F.xxhash64(*df.columns)).alias("row")).select("row.*"))
    return among(repeated, "left_anti", kept).unionByName(one)
