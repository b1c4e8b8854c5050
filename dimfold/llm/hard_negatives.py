"""Hard negatives: rows of another label that come close to an anchor.

Scores are inner products of whole numbers, so they are exact and alike on
every machine.  Anchors meet all rows in tiles.  A tile is multiplied by
Strassen's recursion on int64 matrices, padded with zeros to even sizes.  Each
task keeps bounded heaps: first the best positives of every anchor, then, with
those known, the best negatives inside the window of each positive.  Heaps of
different tasks merge by rank.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimfold.llm.heaps import LOWEST, Heaps
from dimfold.llm.storage import durable
from dimfold.session import checkpoint_dir

SCALE = 256
LARGEST = 1 << 26  # components are held within this, so that scores of 2,000 components fit 64 bits
ANCHORS_PER_PASS = 1 << 15
TILE = 2048
LEAF = 32


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product of two int64 matrices, by seven half-size products at
    each level.  Intermediate sums may wrap around; the result is right if it
    fits 64 bits."""
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        largest = [int(max(m.max(initial=0), -int(m.min(initial=0)))) for m in (a, b)]
        if largest[0] * largest[1] * inner < 1 << 53:  # doubles hold every partial sum exactly
            return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, k, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :k], a[:r, k:], a[r:, :k], a[r:, k:]
    b11, b12, b21, b22 = b[:k, :c], b[:k, c:], b[k:, :c], b[k:, c:]
    out = np.zeros((2 * r, 2 * c), np.int64)
    p11, p12, p21, p22 = out[:r, :c], out[:r, c:], out[r:, :c], out[r:, c:]
    for left, right, plus, minus in (
            (a11 + a22, b11 + b22, (p11, p22), ()), (a21 + a22, b11, (p21,), (p22,)),
            (a11, b12 - b22, (p12, p22), ()), (a22, b21 - b11, (p11, p21), ()),
            (a11 + a12, b22, (p12,), (p11,)), (a21 - a11, b11 + b12, (p22,), ()),
            (a12 - a22, b21 + b22, (p11,), ())):
        product = multiply(left, right)
        for part in plus:
            part += product
        for part in minus:
            part -= product
    return out[:rows, :columns]


def offer_tile(heaps: Heaps, first: int, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
    """Offer the ``allowed`` cells of a tile to the owners from ``first`` on,
    less those that cannot be among the best."""
    scores = np.where(allowed, scores, LOWEST)
    least = heaps.scores[first:first + len(scores)].min(1)
    if scores.shape[1] > heaps.size:
        least = np.maximum(least, np.partition(scores, -heaps.size, 1)[:, -heaps.size])
    owner, column = np.nonzero((scores >= least[:, None]) & (scores > LOWEST))
    heaps.push(first + owner, scores[owner, column], ids[column])


def whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of floor(``SCALE`` * component), zeros at the end."""
    sizes = vectors.value_lengths().to_numpy()
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    out = np.zeros((len(sizes), width), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = column < width  # components that no anchor has add nothing
    out[row[inside], column[inside]] = np.clip(values[inside], -LARGEST, LARGEST)
    return out


def _scan(anchors: dict[str, np.ndarray], windows: tuple[np.ndarray, np.ndarray, np.ndarray] | None, size: int):
    """Partition function: the best rows of this partition for every anchor,
    of the same label or, with ``windows`` (anchor's place, lowest and highest
    score), of another label within each window."""
    owners = np.arange(len(anchors["id"])) if windows is None else windows[0]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = Heaps(len(owners), size)
        for batch in batches:
            for at in range(0, batch.num_rows, TILE):
                tile = batch.slice(at, TILE)
                ids, labels = tile["id"].to_numpy(), tile["label"].to_numpy()
                rows = whole_numbers(tile["vector"], anchors["vector"].shape[1]).T
                for first in range(0, len(anchors["id"]), TILE):
                    part = slice(first, first + TILE)
                    scores = multiply(anchors["vector"][part], rows)
                    same = anchors["label"][part, None] == labels
                    if windows is None:
                        offer_tile(heaps, first, scores, same & (anchors["id"][part, None] != ids), ids)
                        continue
                    begin, end = np.searchsorted(owners, [first, first + TILE])
                    for some in range(begin, end, TILE):
                        mine = slice(some, min(some + TILE, end))
                        of = owners[mine] - first
                        found = scores[of]
                        offer_tile(heaps, some, found, ~same[of] & (found >= windows[1][mine, None])
                                   & (found <= windows[2][mine, None]), ids)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in heaps.held()], ["owner", "score", "id"])

    return scan


def _merged(rows: DataFrame, scan, size: int) -> DataFrame:
    """Heaps of all partitions merged: the first ``size`` of each owner."""
    order = Window.partitionBy("owner").orderBy(F.desc("score"), "id")
    return (rows.mapInArrow(scan, "owner bigint, score bigint, id bigint")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size))


def mine_hard_negatives(df: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding",
                        label: str = "label", positives: int = 5, negatives: int = 10,
                        lowest_percent: int = 30, highest_percent: int = 90) -> DataFrame:
    """For each anchor and each of its best ``positives`` (rows of its label),
    the best ``negatives`` (rows of another label) whose score lies between the
    two percentages of the positive's score.

    Keys and labels are integers.  Rows with a NULL key or label, a NULL
    vector, or any NULL or non-finite component take no part.  Of rows with
    equal keys the one of smallest label and vector counts.  Shorter vectors
    end in zeros.  Anchors are taken ``ANCHORS_PER_PASS`` at a time, each pass
    reading all rows, so what is sent to tasks does not grow with the table.
    """
    spark = df.sparkSession
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = df.where(F.col(key).isNotNull() & F.col(label).isNotNull() & finite).select(
        F.col(key).cast("bigint").alias("id"), F.struct(
            F.col(label).cast("bigint").alias("label"), F.col(vector).alias("vector"),
            F.coalesce(is_anchor, F.lit(False)).alias("anchor")).alias("row"))
    rows = durable(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    chosen = rows.where("anchor")
    passes = -(-chosen.count() // ANCHORS_PER_PASS)
    folder = f"{checkpoint_dir(spark)}/negatives-{uuid.uuid4().hex}"
    result = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    spark.createDataFrame([], result).write.parquet(folder)
    for number in range(passes):
        table = chosen.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).orderBy("id").toArrow().combine_chunks()
        if not table.num_rows:
            continue
        vectors = table["vector"].combine_chunks()
        width = max(1, max(vectors.value_lengths().to_pylist()))
        anchors = {"id": table["id"].to_numpy(), "label": table["label"].to_numpy(),
                   "vector": whole_numbers(vectors, width)}
        rows_read = rows.select("id", "label", "vector")
        best = _merged(rows_read, _scan(anchors, None, positives), positives).orderBy("owner", "rank").toArrow()
        place, score, other = (best[c].to_numpy() for c in ("owner", "score", "id"))
        windows = place, -(-lowest_percent * score // 100), highest_percent * score // 100
        pairs = spark.createDataFrame(pa.table({
            "owner": np.arange(len(place)), "anchor_id": anchors["id"][place], "positive_id": other,
            "positive_score": score}))
        found = _merged(rows_read, _scan(anchors, windows, negatives), negatives)
        found.join(pairs, "owner").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.mode("append").parquet(folder)
    return spark.read.schema(result).parquet(folder)
