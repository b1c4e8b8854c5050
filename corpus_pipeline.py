"""From raw documents to training tokens, in five stages.

Each stage takes what the one before it kept, written and read again, so a
lost executor costs part of one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimfold.llm import byte_pairs, jobs, mixing, ngram_join, quality_rules, toxicity
from dimfold.session import checkpoint_dir
from dimfold.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the standard quality policy."""
    return quality_rules.keep_good(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models find clean."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score(F.col("text"))["toxic"] < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every class of near copies."""
    return ngram_join.keep_one_of_each(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their targets."""
    words = F.regexp_count("text", F.lit(jobs.WORD))
    return mixing.take_copies(mixing.mix_sources(docs, words, jobs.SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    tokenizer = byte_pairs.Tokenizer(spark, jobs.multilingual_ranks())
    return (docs.select("doc_id", "lang", "source", tokenizer.encode(F.col("text")).alias("token_ids"))
            .withColumn("n_tokens", F.size("token_ids")))


STAGES = [
    ("quality rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix_to_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; the last one's result."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
