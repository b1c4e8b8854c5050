"""Near-duplicate join and fingerprints against exact Jaccard likeness."""

import random
import re

import pytest
from pyspark.sql import functions as F

from dimfold.llm import ngram_join
from dimfold.llm.fingerprints import fingerprint, likeness


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 0.0


def varied_texts():
    """Families of texts with edits, copies and odd ones, made up for the test."""
    rng = random.Random(9)
    texts = [None, "", "  \n", "one two", "one two", "one  two\n", "one two three"]
    for family in range(12):
        words = [f"w{rng.randrange(10 ** 6)}" for _ in range(rng.choice([20, 80, 300]))]
        for _ in range(14):
            edited = list(words)
            for _ in range(rng.randrange(len(words) // 12 + 1)):
                edited[rng.randrange(len(edited))] = f"e{rng.randrange(10 ** 6)}"
            texts.append(" ".join(edited))
    return texts + [texts[10]] * 3


@pytest.mark.parametrize("task_shingles", [ngram_join.TASK_SHINGLES, 500])
def test_links_and_classes_match_all_pairs(spark, monkeypatch, task_shingles):
    monkeypatch.setattr(ngram_join, "TASK_SHINGLES", task_shingles)
    texts = varied_texts()
    sets = [shingles(t) for t in texts]
    links = [{j for j in range(len(texts)) if j != i and jaccard(sets[i], sets[j]) >= 0.8} for i in range(len(texts))]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min([label[i], *(label[j] for j in links[i])]) for i in range(len(texts))]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, class_id string")
    got = {r.doc_id: r for r in ngram_join.similar_documents(rows).collect()}
    assert {i: r.n_links for i, r in got.items()} == {i: len(links[i]) for i in range(len(texts))}
    assert {i: r.class_id for i, r in got.items()} == dict(enumerate(label))
    kept = ngram_join.keep_one_of_each(rows)
    assert kept.columns == rows.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label))


def test_one_row_of_each_class_stays(spark):
    """Keys that repeat or are missing cost no text that is the only one of its kind."""
    words = [f"w{i}" for i in range(60)]
    text, near, other = " ".join(words), " ".join(["edited", *words[1:]]), "a text that nothing else is like"
    rows = [(1, text), (2, text), (2, other), (3, near), (None, near), (None, "without a key"), (None, "without a key"),
            (4, "twice the same row"), (4, "twice the same row"), (5, ""), (5, ""), (6, None), (None, None)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, key string")
    kept = ngram_join.keep_one_of_each(df)
    assert kept.columns == df.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(1, text), (2, other), (None, "without a key"), (4, "twice the same row"), (5, ""), (5, ""), (6, None),
         (None, None)], key=str)


def test_join_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.similar_documents(empty).count() == 0
    assert ngram_join.keep_one_of_each(empty).count() == 0


def test_bands_reach_the_recall():
    for threshold, recall in ((0.8, 0.995), (0.5, 0.9), (0.9, 0.999)):
        bands, rows = ngram_join.band_shape(threshold, recall)
        assert 1 - (1 - threshold ** rows) ** bands >= recall and bands * rows <= ngram_join.MAX_MINIMA


def test_fingerprints_estimate_likeness(spark):
    texts = varied_texts()
    pairs = [(a, b) for a in texts[:40] for b in texts[:40]]
    got = (spark.createDataFrame(pairs, "a string, b string")
           .select("a", "b", fingerprint(F.col("a")).alias("x"), fingerprint(F.col("b")).alias("y"))
           .select("*", likeness(F.col("x"), F.col("y")).alias("near")).collect())
    errors = []
    for r in got:
        a, b = shingles(r.a), shingles(r.b)
        exact = jaccard(a, b) if a or b else 1.0
        assert (r.x == r.y) or a != b
        errors.append(abs(r.near - exact))
    assert max(errors) < 0.2 and sum(errors) / len(errors) < 0.03
