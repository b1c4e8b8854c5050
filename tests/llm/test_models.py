"""Language, toxicity and quality models on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dimfold.llm import jobs, language, toxicity, weak_labels
from dimfold.llm.sampling import balanced_sample


@pytest.fixture(scope="module")
def data_dir(small_dir):
    return small_dir.replace("sf0.001", "sf0.01")


def test_languages_of_texts_not_learned_from(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang", "text")
    got = jobs.identify_languages(spark, data_dir).join(docs, "doc_id")
    held = got.where("held_out AND lang IS NOT NULL AND lang_pred <> 'und'")
    assert held.where("lang = lang_pred").count() >= 0.95 * held.count() > 0
    assert got.where("score < 0 OR score > 1 OR isnan(score)").count() == 0


def test_languages_of_odd_texts(spark):
    # Labelled texts made up for the test.
    rows = [(i, "xx" if i % 2 else "yy", "foo bar food " * 5 if i % 2 else "zim zam zum " * 5) for i in range(60)]
    model = language.train(spark.createDataFrame(rows, "doc_id int, lang string, text string"))
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("bar foo",), ("zum " * 50_000,)], "text string")
    got = [r.found for r in odd.select(model.identify(F.col("text")).alias("found")).collect()]
    assert [r.lang for r in got] == ["und", "und", "und", "xx", "yy"]
    assert [r.score for r in got[:3]] == [0, 0, 0]
    nothing = language.train(odd.select(F.lit(1).alias("doc_id"), "text", F.lit(None).cast("string").alias("lang")))
    assert {r.found.lang for r in odd.select(nothing.identify(F.col("text")).alias("found")).collect()} == {"und"}


def test_toxicity_of_texts_not_learned_from(spark, small_dir):
    data_dir = small_dir.replace("sf0.001", "sf0.1")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = toxicity.train(docs, labels.where("doc_id % 4 <> 0"))
    got = (docs.join(labels.where("doc_id % 4 = 0"), "doc_id")
           .select("toxic", (model.score(F.col("text"))["toxic"] >= 0.5).alias("found")).toPandas())
    assert got.found[got.toxic == 1].mean() >= 0.95 and got.found[got.toxic == 0].mean() <= 0.01


@pytest.mark.parametrize("at", [0, 777, 2000])
def test_a_toxic_passage_counts_in_a_text_of_any_length(spark, at):
    # Labelled texts made up for the test; "grobian" stands for an insult.
    calm, abuse = "the quiet river runs past the old mill. ", "you grobian, what a grobian you are. "
    rows = [(i, calm * 9 + abuse * 3 * (i % 2), i % 2) for i in range(60)]
    train = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = toxicity.train(train.drop("toxic"), train.drop("text"))
    texts = spark.createDataFrame([(calm * 2000,), (calm * at + abuse * 3 + calm * (2000 - at),)], "text string")
    assert [r.p >= 0.5 for r in texts.select(model.score(F.col("text"))["toxic"].alias("p")).collect()] == [False, True]


def test_windows_cover_all_of_a_text():
    vocabulary = np.array([int.from_bytes(b"abcde", "big")])
    texts = pa.array(["x " * 500 + "abcde " + "x " * n for n in range(0, 700, 7)] + ["", None, "abcde"])
    (x, starts), = toxicity.window_density(texts, vocabulary)
    assert len(starts) == len(texts) and (np.diff(starts) > 0).all()
    best = np.maximum.reduceat(x[:, 0], starts)
    assert (best[:-3] >= 1).all() and (best[:-3] <= 1.5).all() and best[-3:].tolist() == [0, 0, 3]


def test_toxic_texts_without_a_category_word_teach_no_category(spark):
    # Texts made up for the test.
    rows = [("you fool", 1), ("du Dummkopf", 1), ("a fool and his money", 0), ("guten Tag", 0)]
    labels = toxicity.category_labels(F.col("text"), F.col("toxic"))
    got = spark.createDataFrame(rows, "text string, toxic int").select(labels["insult"], labels["contempt"])
    assert [tuple(r) for r in got.collect()] == [(1, 0), (None, None), (0, 0), (0, 0)]
    x = np.array([[1, 0], [0, 1], [0, 0]] * 100, np.float32)
    known, unknown = np.array([[1.0], [0], [0]] * 100), np.array([[1.0], [np.nan], [0]] * 100)
    assert toxicity.fit_chain(x, known)[0][1] < -0.5
    assert toxicity.fit_chain(x, unknown)[0][1] == 0


def test_toxicity_without_examples(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "idiot")], "doc_id int, text string")
    for labels in ([], [(3, 1)], [(1, 0), (9, 1)]):
        model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id int, toxic int"))
        assert docs.where(model.score(F.col("text"))["toxic"] >= 0.5).count() == 0


def test_later_categories_learn_from_earlier_ones():
    rng = np.random.default_rng(0)
    first = rng.integers(0, 2, 2000)
    x = np.stack([first, rng.integers(0, 2, 2000)], 1).astype(np.float32)
    labels = np.stack([first, first], 1).astype(float)
    weights = toxicity.fit_chain(x, labels)
    assert weights[1][2] > 1  # the weight of the first category's probability
    p = toxicity.run_chain(x, weights)
    assert ((p > 0.5) == labels).all()


def test_votes_find_accuracies_that_nobody_labelled():
    rng = np.random.default_rng(1)
    good = rng.random(20_000) < 0.85
    votes = np.where(good[:, None], rng.random((20_000, 5)) >= 0.001, rng.random((20_000, 5)) >= 0.4).astype(int)
    votes[rng.random(votes.shape) < 0.2] = weak_labels.SILENT
    patterns, at, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    found = weak_labels.estimate(patterns, counts.astype(float))[at.ravel()] >= 0.5
    assert (found == good).mean() > 0.97


def test_quality_scorer_agrees_with_hand_labels(spark, data_dir):
    got = (jobs.score_quality(spark, data_dir)
           .join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id").toPandas())
    assert got.kept[got.quality == 1].mean() > 0.95 and got.kept[got.quality == 0].mean() < 0.1


def test_quality_of_odd_texts(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "a b c"), (4, "a b c")], "doc_id int, text string")
    model = weak_labels.train(rows)
    scores = [r.s for r in rows.select(model.score(F.col("text")).alias("s")).collect()]
    assert scores[:3] == [0, 0, 0] and scores[3] == scores[4]
    assert not weak_labels.train(rows.limit(0)).weights.any()


def test_sample_is_bounded_per_label_and_in_total(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 10 > 0, F.col("id") % 4).alias("label"))
    taken = {r.label: r["count"] for r in balanced_sample(rows, "label", 1000, "id").groupBy("label").count().collect()}
    assert taken.keys() == {0, 1, 2, 3} and all(850 < n < 1150 for n in taken.values())
    assert 300 < balanced_sample(rows, "label", 1000, "id", most=400).count() < 500
