"""Tokenizer against the public library, source mixing against its targets,
and the whole pipeline."""

import random

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from dimfold.llm import byte_pairs, jobs, mixing

PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
RANKS = byte_pairs.read_ranks(jobs.multilingual_ranks())
ENCODER = byte_pairs.BytePairEncoder(RANKS)
PUBLIC = tiktoken.Encoding("public", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={})


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(max_size=200), st.text("aeinst h\n'", max_size=600), st.text("ab", max_size=900)))
def test_encoding_equals_the_public_library(text):
    ids = np.frombuffer(ENCODER.encode(text), np.int32)
    assert ids.tolist() == PUBLIC.encode_ordinary(text)
    assert ENCODER.decode(ids) == text.encode()


def test_tokens_of_odd_texts(spark):
    texts = [None, "", " ", "<|endoftext|>", "x" * 200_000, "été 😀\n\n  a", "été 😀\n\n  a"]
    tokenizer = byte_pairs.Tokenizer(spark, jobs.multilingual_ranks())
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = (rows.select("i", tokenizer.encode(F.col("text")).alias("ids"))
           .select("i", "ids", tokenizer.decode(F.col("ids")).alias("back")).collect())
    for r in got:
        assert r.ids == PUBLIC.encode_ordinary(texts[r.i] or "")
        assert bytes(r.back) == (texts[r.i] or "").encode()


def test_targets_stop_at_the_cap():
    assert mixing.capped_targets([100, 100, 100], [1, 1, 1]) == [150, 150, 150]
    assert mixing.capped_targets([10, 100, 200], [5, 2, 1]) == [20, 200, 245]
    assert mixing.capped_targets([0, 10], [5, 2]) == [0, 15]
    assert mixing.capped_targets([], []) == []


def test_mix_meets_its_targets_and_repeats(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), int(rng.paretovariate(1) * 20) % 5000, "x")
            for i in range(4000)] + [(9999, "d", None, "x"), (9998, "d", 0, "x")]
    df = spark.createDataFrame(rows, "doc_id int, source string, n int, size string")
    got = mixing.mix_sources(df, F.col("n"), (5, 2, 1)).select("doc_id", "source", "size", "mix").collect()
    assert {(r.doc_id, r.source) for r in got} == {r[:2] for r in rows} and len(got) == len(rows)
    assert {r.size for r in got} == {"x"}
    for source in ("a", "b", "c", None):
        of = [r.mix for r in got if r.source == source]
        assert abs(sum(m.size * m.copies for m in of) - of[0].target) <= 0.002 * of[0].target + 20
        assert max(m.copies for m in of) <= 2
    again = mixing.mix_sources(df.repartition(7), F.col("n"), (5, 2, 1)).collect()
    assert {(r.doc_id, r.mix.copies) for r in again} == {(r.doc_id, r.mix.copies) for r in got}
    taken = mixing.take_copies(mixing.mix_sources(df, F.col("n"), (5, 2, 1)))
    assert taken.columns == df.columns and taken.count() == sum(r.mix.copies for r in got)
    assert mixing.mix_sources(df.limit(0), F.col("n"), (1,)).count() == 0


def test_pipeline_stages_on_odd_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        empty = stage(spark, docs.limit(0), odd_dir)
        assert empty.columns == columns and empty.count() == 0
    tokens = corpus_pipeline.run(spark, odd_dir)
    assert 0 < tokens.count() < 2 * docs.count() and tokens.where("n_tokens = 0").count() == 0
