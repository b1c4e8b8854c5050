"""The best documents for each query text, by the terms they share.

A document is a vector: for each term, an impact that grows with the term's
share of the document.  A query is the weights of its terms.  The score is
their inner product in whole numbers.

Document vectors are ordered by length and read in buckets.  A bucket whose
longest vector is too short to reach a query's tenth score so far is passed
over for this query (Cauchy-Schwarz).  Inside a bucket, the exact part of the
query's heaviest terms plus a bound for the rest rules out most documents, and
those that are left are scored exactly.  The longest vectors of all are
searched first, so every task starts with a good tenth score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimfold.llm.heaps import Heaps
from dimfold.llm.storage import durable
from dimfold.llm.textarrays import text_blocks, word_hashes

QUERY_BYTES = 8_000_000  # texts of about so many bytes are searched for in one pass
FIRST_DOCS = 4096  # about as many of the longest vectors are searched first
BUCKET = 512
FOCUS = 6  # heaviest terms of a query that are looked up exactly
LAST = (1 << 63) - 1  # stands for a NULL key

# Bytes of terms: digits, letters in lower case, and all of non-ASCII characters.
_TERM = np.full(256, 0x20, np.uint8)
for _first, _last, _to in ((0x30, 0x39, 0x30), (0x61, 0x7A, 0x61), (0x41, 0x5A, 0x61), (0x80, 0xFF, 0x80)):
    _TERM[_first:_last + 1] = np.arange(_to, _to + _last - _first + 1)


def term_hashes(text: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """64-bit hashes of the terms of runs of texts, and where each text's start."""
    for _, data, offsets in text_blocks(text):
        yield word_hashes(_TERM[data], offsets)


class Queries:
    """Query texts as sets of terms.  ``terms`` are the hashes of all terms;
    query i has those at ``term[start[i]:start[i + 1]]``."""

    def __init__(self, texts: pa.Array):
        sets = [np.unique(hashes[a:b]) for hashes, starts in term_hashes(texts)
                for a, b in zip(starts, starts[1:])]
        self.terms, self.term = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_inverse=True)
        self.start = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def count_terms(terms: np.ndarray):
    """Column function: struct<n, terms, counts> of each text: how many terms
    it has, which of the given ``terms`` it holds, and how often."""

    @F.arrow_udf("struct<n:bigint,terms:array<int>,counts:array<int>>")
    def count(text: pa.Array) -> pa.Array:
        lengths, found, counts, sizes = [], [], [], []
        for hashes, starts in term_hashes(text):
            rows = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            place = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
            known = terms[place] == hashes if len(terms) else np.zeros(len(hashes), bool)
            cells, times = np.unique(rows[known] * len(terms) + place[known], return_counts=True)
            lengths.append(np.diff(starts))
            found.append(cells % max(len(terms), 1))
            counts.append(times)
            sizes.append(np.bincount(cells // max(len(terms), 1), minlength=len(starts) - 1))
        joined = [np.concatenate([*x, np.zeros(0, np.int64)]) for x in (lengths, found, counts, sizes)]
        ends = pa.array(np.concatenate([[0], np.cumsum(joined[3])]).astype(np.int32))
        return pa.StructArray.from_arrays(
            [pa.array(joined[0].astype(np.int64)), *[pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32)))
                                                     for x in joined[1:3]]], ["n", "terms", "counts"])

    return count


def impacts(weights: np.ndarray, n_docs: int, n_terms: int):
    """Column function: struct<length, impacts> of (n, terms, counts).  The
    square root of each term's weight is counted as part of either vector."""

    @F.arrow_udf("struct<length:double,impacts:array<int>>")
    def weigh(n: pa.Array, terms: pa.Array, counts: pa.Array) -> pa.Array:
        sizes = terms.value_lengths().to_numpy()
        spread = 10 + (90 * n.to_numpy() * n_docs) // max(n_terms, 1)
        times = counts.flatten().to_numpy().astype(np.int64)
        values = (1_000_000_000 * times) // (1000 * times + 8 * np.repeat(spread, sizes))
        squares = np.concatenate([[0.0], np.cumsum(weights[terms.flatten().to_numpy()] * (values * 1e-6) ** 2)])
        ends = np.concatenate([[0], np.cumsum(sizes)])
        lengths = np.sqrt(np.maximum(squares[ends[1:]] - squares[ends[:-1]], 0)) * 1e6
        return pa.StructArray.from_arrays(
            [pa.array(lengths), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values.astype(np.int32)))],
            ["length", "impacts"])

    return weigh


def _search(queries: Queries, weights: np.ndarray, reached: np.ndarray, size: int):
    """Partition function: the best documents of this partition for each query
    among those with a score of ``reached`` or more."""
    count, n_terms = len(queries.start) - 1, len(weights)
    owner = np.repeat(np.arange(count), np.diff(queries.start))
    order = np.lexsort((-weights[queries.term], owner))
    focus = order[np.arange(len(order)) - queries.start[owner] < FOCUS]
    total = np.bincount(owner, weights[queries.term], count)
    rest = np.sqrt(np.maximum(total - np.bincount(owner[focus], weights[queries.term[focus]], count), 0))
    longest = np.sqrt(total)
    # Queries by focus term, to look a document's terms up in.
    focus = focus[np.argsort(queries.term[focus], kind="stable")]
    begin = np.searchsorted(queries.term[focus], np.arange(n_terms + 1))
    slack = 1 + 1e-6  # rounding never rules a document out

    def pairs(row: np.ndarray, term: np.ndarray, impact: np.ndarray, lengths: np.ndarray, least: np.ndarray):
        """Documents and queries that may reach the query's least score."""
        asked = np.flatnonzero(longest * lengths.max() * slack >= least)
        if not len(asked):
            return np.zeros((2, 0), np.int64)
        many = begin[term + 1] - begin[term]
        at = np.arange(many.sum()) + np.repeat(begin[term] - np.cumsum(many) + many, many)
        cell = np.repeat(row, many) * count + owner[focus[at]]
        part = np.repeat(weights[term] * impact, many)
        exact = np.bincount(cell, part, len(lengths) * count).reshape(-1, count)[:, asked]
        square = np.bincount(cell, part * np.repeat(impact, many), len(lengths) * count).reshape(-1, count)[:, asked]
        bound = exact + rest[asked] * np.sqrt(np.maximum(lengths[:, None] ** 2 * slack - square, 0))
        docs, found = np.nonzero((bound * slack >= least[asked])
                                 & (lengths[:, None] * longest[asked] * slack >= least[asked]))
        return docs, asked[found]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = Heaps(count, size)
        whole = weights.astype(np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, BUCKET):
                bucket = batch.slice(at, BUCKET)
                sizes = bucket["terms"].value_lengths().to_numpy()
                row = np.repeat(np.arange(len(sizes)), sizes)
                term = bucket["terms"].flatten().to_numpy().astype(np.int64)
                impact = bucket["impacts"].flatten().to_numpy().astype(np.int64)
                least = np.maximum(heaps.scores.min(1), reached)
                docs, asked = pairs(row, term, impact, bucket["length"].to_numpy(), least)
                if not len(docs) or not len(term):
                    continue
                # Exact scores: each term of a query is looked up in the document.
                many = np.diff(queries.start)[asked]
                pair = np.repeat(np.arange(len(docs)), many)
                place = np.arange(many.sum()) + np.repeat(queries.start[asked] - np.cumsum(many) + many, many)
                wanted = docs[pair] * n_terms + queries.term[place]
                cells = row * n_terms + term
                hit = np.minimum(np.searchsorted(cells, wanted), len(cells) - 1)
                shared = cells[hit] == wanted
                scores = np.zeros(len(docs), np.int64)
                np.add.at(scores, pair[shared], whole[queries.term[place[shared]]] * impact[hit[shared]])
                good = scores >= least[asked]
                heaps.push(asked[good], scores[good], bucket["key"].to_numpy()[docs[good]])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in heaps.held()], ["query", "score", "key"])

    return search


def _best(rows: DataFrame, size: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def search_documents(docs: DataFrame, queries: DataFrame, text: str = "text", key: str = "doc_id",
                     query_text: str = "text", query_key: str = "item_id", size: int = 10) -> DataFrame:
    """The ``size`` best documents for each row of ``queries``: its key,
    ``rank`` from 1, the document's ``key`` and ``score`` (above 0).

    Terms are runs of letters, digits and non-ASCII characters; A-Z count as
    a-z.  Equal scores rank by smaller document key (an integer), documents
    without a key last.  Repeated documents rank each, repeated queries are
    answered each, and a text without terms, NULL included, matches nothing.
    Queries are taken ``QUERY_BYTES`` at a time, each pass reading all documents.
    """
    asked = queries.select(F.col(query_key).alias("query_key"), F.coalesce(F.col(query_text), F.lit("")).alias("text"))
    total = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = 1 + total // QUERY_BYTES
    asked = durable(asked.withColumn("pass", F.pmod(F.monotonically_increasing_id(), F.lit(passes))))
    found = [_search_pass(docs.select(F.coalesce(F.col(key).cast("bigint"), F.lit(LAST)).alias("key"),
                                      F.col(text).alias("text")),
                          asked.where(F.col("pass") == number), size) for number in range(passes)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.select(F.col("query_key").alias(query_key), "rank",
                      F.when(F.col("key") != LAST, F.col("key")).alias(key), "score")


def _search_pass(docs: DataFrame, asked: DataFrame, size: int) -> DataFrame:
    spark = docs.sparkSession
    table = asked.select("query_key", "text").toArrow().combine_chunks()
    queries = Queries(table["text"].combine_chunks() if table.num_rows else pa.array([], pa.string()))
    counted = durable(docs.select("key", count_terms(queries.terms)(F.col("text")).alias("t")).select("key", "t.*"))
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(queries.terms), np.int64)
    for term, held in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holders[term] = held
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1)))

    some = counted.where(F.size("terms") > 0).select(
        "key", "terms", impacts(weights, n_docs, n_terms)("n", "terms", "counts").alias("v"))
    vectors = durable(some.select("key", "terms", "v.*").repartitionByRange(F.desc("length"), "key")
                      .sortWithinPartitions(F.desc("length")))
    share = min(1.0, FIRST_DOCS / max(n_docs, 1))
    edge = (vectors.approxQuantile("length", [1 - share], share / 4) or [0.0])[0]
    found = "query bigint, score bigint, key bigint"
    longest = durable(_best(vectors.where(F.col("length") >= edge).mapInArrow(
        _search(queries, weights, np.ones(table.num_rows, np.int64), size), found), size))
    reached = np.ones(table.num_rows, np.int64)
    for query, score in longest.where(F.col("rank") == size).select("query", "score").collect():
        reached[query] = score
    others = vectors.where(F.col("length") < edge).mapInArrow(_search(queries, weights, reached, size), found)
    names = spark.createDataFrame(pa.table({"query": np.arange(table.num_rows),
                                            "query_key": table["query_key"]}))
    return _best(longest.drop("rank").unionByName(others), size).join(names, "query")
