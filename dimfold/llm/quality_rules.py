"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per text.  The ledger keeps the measurements
and one bit per failed rule; a policy is then a bit mask with a version, so
a new policy, or the question what one rule costs, is a bitwise scan of the
ledger and never reads the texts again.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")
CAPITAL = re.compile(r"[A-ZÀ-ÖØ-ÞΑ-ΩА-Я]")  # Latin, Greek and Cyrillic
WINDOW = 8

# Bit of each rule and what fails it.
RULES = {
    "few_words": 0,        # fewer than 20 words
    "repeated_text": 1,    # over 30% of words lie in 8-word windows found twice
    "symbols": 2,          # more than one symbol per ten words
    "shouting": 3,         # over 30% of the characters in words are capitals
    "stutter": 4,          # over 20% of words equal the word before
    "repeated_lines": 5,   # over half of the lines repeat an earlier one
    "word_length": 6,      # words of under 2 or over 20 characters on average
}

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_upper", "n_stutter"]
LEDGER = T.StructType([T.StructField(name, T.LongType()) for name in [*MEASURES, "failed"]])


@dataclass(frozen=True)
class Policy:
    """The rules a text must pass, under a version to store with results."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << RULES[name] for name in self.rules)


BASE = Policy("base-1", ("few_words", "repeated_text"))
STANDARD = Policy("standard-1", ("few_words", "repeated_text", "symbols", "shouting",
                                 "stutter", "repeated_lines"))


def repeated_words(ids: np.ndarray, window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words found at two or more
    places, the first included.  ``window`` is a power of two.

    Windows are named by doubling: the names of two adjacent halves make the
    name of the whole, so equal names mean equal words, without hashing.
    """
    span, names = 1, ids
    while span < window:
        if len(names) <= span:
            return 0
        pairs = names[:-span] * (int(names.max()) + 1) + names[span:]
        distinct, names = np.unique(pairs, return_inverse=True)
        span *= 2
        if len(distinct) == len(names):
            return 0
    twice = np.bincount(names)[names] > 1
    covered = np.zeros(len(ids) + 1, np.int64)
    at = np.flatnonzero(twice)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + window, -1)
    return int((np.cumsum(covered[:-1]) > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The ledger row of one text; a NULL text is measured as an empty one."""
    text = text or ""
    words = WORD.findall(text)
    n = len(words)
    names: dict[str, int] = {}
    ids = np.fromiter((names.setdefault(w, len(names)) for w in words), np.int64, n)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    upper = len(CAPITAL.findall(text))
    stutter = int((ids[1:] == ids[:-1]).sum()) if n else 0
    chars = sum(map(len, words))
    symbols = len(SYMBOL.findall(text))
    dup_lines = len(lines) - len(set(lines))
    repeated = repeated_words(ids)
    failed = sum(bit << RULES[name] for name, bit in (
        ("few_words", n < 20),
        ("repeated_text", 100 * repeated > 30 * n),
        ("symbols", 10 * symbols > n),
        ("shouting", 10 * upper > 3 * chars),
        ("stutter", 5 * stutter > n),
        ("repeated_lines", 2 * dup_lines > len(lines)),
        ("word_length", n > 0 and not 2 * n <= chars <= 20 * n)))
    return n, chars, symbols, dup_lines, repeated, len(lines), upper, stutter, failed


@F.arrow_udf(LEDGER)
def ledger(text: pa.Array) -> pa.Array:
    """Measurements and failure bits of each text, as one struct column."""
    rows = [measure(t) for t in text.to_pylist()]
    names = LEDGER.fieldNames()
    table = np.array(rows, np.int64).reshape(len(rows), len(names))
    return pa.StructArray.from_arrays([pa.array(table[:, i]) for i in range(len(names))], names)


def passes(failed: Column, policy: Policy) -> Column:
    """Whether none of the policy's rules failed."""
    return failed.bitwiseAND(F.lit(policy.mask)) == 0


def ablation(df: DataFrame, failed: str, policy: Policy) -> DataFrame:
    """What each rule of a policy costs: texts that fail it, texts that fail
    no other rule (those come back if it is dropped), and all texts.

    One row per rule and policy version; an empty ledger gives zero counts.
    The ledger is first counted per distinct set of bits.
    """
    bits = F.col(failed).bitwiseAND(F.lit(policy.mask))
    patterns = df.groupBy(bits.alias("bits")).count()
    counts = patterns.agg(*[
        F.struct(F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.lit(1 << RULES[name])) != 0,
                                         F.col("count"))), F.lit(0)).alias("failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == (1 << RULES[name]), F.col("count"))),
                            F.lit(0)).alias("failed_alone"),
                 F.coalesce(F.sum("count"), F.lit(0)).alias("texts")).alias(name)
        for name in policy.rules])
    rows = F.array(*[F.struct(F.lit(policy.version).alias("version"), F.lit(name).alias("rule"),
                              F.col(name)["failed"].alias("failed"),
                              F.col(name)["failed_alone"].alias("failed_alone"),
                              F.col(name)["texts"].alias("texts")) for name in policy.rules])
    return counts.select(F.inline(rows))


def keep_good(df: DataFrame, policy: Policy = STANDARD, text: str = "text") -> DataFrame:
    """The rows whose text passes the policy, with the columns they came with.

    A NULL or empty text has no words and so fails ``few_words``.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    judged = df.select(F.struct(*columns).alias("row"), ledger(F.col(text))["failed"].alias("failed"))
    return judged.where(passes(F.col("failed"), policy)).select("row.*")
