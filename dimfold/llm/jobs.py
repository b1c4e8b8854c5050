"""The operators applied to the stored tables.

Each job takes the session and the folder of the raw tables and returns one
row for each row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimfold.llm import (byte_pairs, chat_format, language, lexical_search, line_dedup, mixing, ngram_join,
                         quality_rules, toxicity, url_filter, weak_labels)
from dimfold.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SITE_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]
SOURCE_WEIGHTS = (5, 2, 1)


def filter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page by the site rules."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, SITE_RULES).select("page_id", "url_match.*")


def set_aside(key: Column) -> Column:
    """Every fifth document, by a checksum of its id, is kept from training."""
    return F.pmod(F.crc32(key.cast("string")), F.lit(5)) == 0


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn languages from four fifths of the documents; name that of all."""
    docs = read_table(spark, data_dir, "documents")
    held_out = set_aside(F.col("doc_id"))
    model = language.train(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), model.identify(F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"))


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and render every conversation."""
    return chat_format.format_conversations(read_table(spark, data_dir, "conversations"))


def find_toxic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each toxicity category for every document, and the verdict."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    return (docs.select("doc_id", model.score(F.col("text")).alias("p"))
            .select("doc_id", (F.col("p.toxic") >= 0.5).alias("toxic"), F.col("p.toxic").alias("toxic_score"),
                    *[F.col(f"p.{c}").alias(f"{c}_score") for c in model.categories if c != "toxic"]))


def measure_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality ledger of every document with the verdicts of two policies."""
    docs = read_table(spark, data_dir, "documents")
    return (docs.select("doc_id", quality_rules.ledger(F.col("text")).alias("m"))
            .select("doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
                    (~quality_rules.passes(F.col("m.failed"), quality_rules.BASE)).alias("base_failed"),
                    quality_rules.passes(F.col("m.failed"), quality_rules.STANDARD).alias("kept"),
                    F.col("m.failed").alias("failed_rules"),
                    F.lit(quality_rules.STANDARD.version).alias("policy")))


def join_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of near duplicates of every document."""
    return ngram_join.similar_documents(read_table(spark, data_dir, "documents"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", F.regexp_count("text", F.lit(WORD)).alias("words"))
    return (mixing.mix_sources(docs, F.col("words"), SOURCE_WEIGHTS)
            .select("doc_id", "mix.size", "mix.source_size", "mix.target",
                    (F.col("mix.size") * F.col("mix.copies")).alias("taken"), "mix.copies"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by the scorer trained on weak labels."""
    docs = read_table(spark, data_dir, "documents")
    model = weak_labels.train(docs)
    return (docs.select("doc_id", model.score(F.col("text")).alias("score"))
            .select("doc_id", "score", (F.col("score") >= 0.5).alias("kept")))


def multilingual_ranks() -> str:
    """Rank file of the multilingual tokenizer, in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests of both."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = byte_pairs.Tokenizer(spark, multilingual_ranks())
    ids = docs.select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))
    return ids.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode(F.col("ids")), 256).alias("decoded_sha256"))


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds; digest of what is left of each."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return lexical_search.search_documents(read_table(spark, data_dir, "documents"),
                                           read_table(spark, data_dir, "benchmark"))
