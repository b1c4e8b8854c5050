"""Line deduplication, lexical search and hard negatives against plain versions."""

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimfold.llm import hard_negatives, lexical_search, line_dedup

BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def odd_documents():
    """Documents made up for the test: shared lines in many spellings, NULL and
    empty texts, NULL and repeated keys, one long text."""
    rng = random.Random(4)
    lines = ["Read our terms", "  read OUR terms\t", "Élan vital à tous", "élan vital à tous", "short", "", "   ", "nine char",
             "ten  chars", "x" * 300, *[f"Line number {i} of all" for i in range(30)]]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(1, 12)))) for i in range(40)]
    rows += [(None, "Read our terms\nonly here, without key"), (None, None), (50, None), (51, ""), (52, "\n\n"),
             (7, "Read our terms\nLine number 3 of all"), (60, "\n".join(f"long line number {i % 4000}" for i in range(9000)))]
    return rows


def spark_documents(spark):
    return spark.createDataFrame([(*r, "x", 1) for r in odd_documents()],
                                 "doc_id bigint, text string, lines string, dropped int")


@pytest.mark.parametrize("batches", [1, 4, 9])
def test_lines_stay_in_their_first_document(spark, batches):
    def key(line):
        return line.strip(BLANKS).translate(LOWER)

    rows = [(math.inf if i is None else i, i, t or "") for i, t in odd_documents()]
    first = {}
    for order, _, text in rows:
        for line in text.split("\n"):
            first[key(line)] = min(order, first.get(key(line), math.inf))
    expected = collections.Counter()
    for order, doc, text in rows:
        kept = [x for x in text.split("\n") if len(key(x)) < 10 or first[key(x)] == order]
        expected[doc, "\n".join(kept), text.count("\n") + 1, text.count("\n") + 1 - len(kept)] += 1
    got = line_dedup.dedup_lines(spark_documents(spark), batches=batches).select(
        "doc.doc_id", "kept", "n_lines", "n_dropped")
    assert collections.Counter(map(tuple, got.collect())) == expected


def test_later_lines_meet_runs_of_all_levels(spark, tmp_path):
    runs = line_dedup.LineRuns(spark, str(tmp_path), per_level=2)
    for batch in range(7):
        runs.compact()
        runs.add(spark.range(10 * batch, 10 * batch + 15).select(F.col("id").alias("h1"), F.lit(0).cast("bigint").alias("h2"),
                                                                 F.lit(batch).cast("bigint").alias("doc")))
    rows = [r for run in runs.runs() for r in run.collect()]
    assert {r.h1: r.first_doc for r in rows} == {i: max(0, (i - 5) // 10) for i in range(75)} and len(rows) == 75
    assert len(runs.levels) > 2 and all(len(level) <= 2 for level in runs.levels)


TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def best_documents(docs, queries, size):
    counts = [(i, collections.Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    held = collections.Counter(t for _, c in counts for t in c)
    for item, text in queries:
        scored = []
        for doc, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(TERM.findall((text or "").translate(LOWER))) if t in c)
            if score > 0:
                scored.append((-score, math.inf if doc is None else doc, doc))
        for rank, (score, _, doc) in enumerate(sorted(scored, key=lambda x: x[:2])[:size]):
            yield item, rank + 1, doc, -score


@pytest.mark.parametrize("query_bytes", [lexical_search.QUERY_BYTES, 60])
def test_search_returns_the_exact_best(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(lexical_search, "FIRST_DOCS", 8)
    monkeypatch.setattr(lexical_search, "BUCKET", 5)
    queries = [(1, "Read our terms, number 3"), (2, "élan VITAL"), (3, None), (4, "..."), (5, "unknown"),
               (6, " ".join(f"number {i} of line" for i in range(40))), (6, "short")]
    got = lexical_search.search_documents(spark_documents(spark), spark.createDataFrame(queries, "item_id int, text string"), size=4)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert collections.Counter(map(tuple, got.collect())) == collections.Counter(best_documents(odd_documents(), queries, 4))


def test_search_of_nothing(spark):
    nothing = spark.createDataFrame([], "doc_id bigint, item_id int, text string")
    assert lexical_search.search_documents(nothing, nothing).count() == 0
    assert lexical_search.search_documents(spark_documents(spark), nothing).count() == 0
    assert line_dedup.dedup_lines(nothing).count() == 0
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame(
        [], "vec_id bigint, embedding array<float>, label int"), F.lit(True)).count() == 0


def test_products_are_exact():
    rng = np.random.default_rng(3)
    for rows, inner, columns in ((1, 1, 1), (70, 65, 91), (200, 130, 77), (33, 40, 300)):
        for size in (300, 1 << 28):
            a, b = rng.integers(-size, size, (rows, inner)), rng.integers(-size, size, (inner, columns))
            assert (hard_negatives.multiply(a, b) == a @ b).all()


@pytest.mark.parametrize("per_pass", [hard_negatives.ANCHORS_PER_PASS, 4])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, per_pass):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_PASS", per_pass)
    monkeypatch.setattr(hard_negatives, "TILE", 16)
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=40).tolist() if i % 3 else [0.5] * 40, int(rng.integers(3))) for i in range(150)]
    rows[10] = (10, [0.25] * 12, 1)
    odd = [(None, [1.0] * 40, 1), (200, None, 1), (201, [1.0, None], 1), (202, [math.nan] * 40, 0), (203, [math.inf], 0),
           (204, [1.0] * 40, None), rows[20]]
    table = {i: (label, np.floor(256 * np.pad(np.float64(np.float32(v)), (0, 40 - len(v)))).astype(int)) for i, v, label in rows}
    expected = set()
    for anchor in range(0, 150, 10):
        label, vector = table[anchor]
        ranked = sorted((-int(v @ vector), i, other) for i, (other, v) in table.items() if i != anchor)
        for p, positive, _ in [x for x in ranked if x[2] == label][:5]:
            near = [x for x in ranked if x[2] != label and 30 * -p <= 100 * -x[0] <= 90 * -p][:10]
            expected |= {(anchor, positive, rank + 1, i, -p, -n) for rank, (n, i, _) in enumerate(near)}
    got = hard_negatives.mine_hard_negatives(
        spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id bigint, embedding array<float>, label int, score int"),
        F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
