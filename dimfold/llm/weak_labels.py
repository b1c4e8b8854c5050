"""Text quality without hand labels.

Overlapping heuristics vote good, bad or nothing on every text.  Expectation
maximisation over the counts of vote patterns estimates how often each
heuristic votes what on good and on bad texts, and so how likely a text with
a given pattern is good.  Those likelihoods label a bounded sample, on which
a linear scorer over hashed byte runs learns to judge texts on which the
heuristics are silent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.llm.quality_rules import ledger
from dimfold.llm.textarrays import mix, shingle_hashes, text_blocks, word_hashes

BUCKETS = 2048
TRAINING_TEXTS = 6000   # about as many are read to train the scorer
FALSE_ALARMS = 0.002    # most good texts on which a heuristic may vote bad
BAD, GOOD, SILENT = 0, 1, 2


def votes(m: Column) -> dict[str, Column]:
    """Each heuristic's vote on a row of the quality ledger."""
    n, lines = m["n_words"], m["n_lines"]

    def vote(bad: Column, good: Column) -> Column:
        return F.when(bad, BAD).when(good, GOOD).otherwise(SILENT)

    return {
        "length": vote(n < 5, n >= 200),
        "symbols": vote(m["n_symbols"] * 10 > n, m["n_symbols"] == 0),
        "capitals": vote(m["n_upper"] * 10 > m["word_chars"] * 3, m["n_upper"] * 20 < m["word_chars"]),
        "stutter": vote(m["n_stutter"] * 5 > n, m["n_stutter"] * 50 < n),
        "repeats": vote(m["n_repeat_words"] * 100 > n * 30, m["n_repeat_words"] == 0),
        "lines": vote(m["n_dup_lines"] * 2 > lines, (m["n_dup_lines"] == 0) & (lines > 1)),
    }


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that texts of each vote pattern are good.

    Votes are taken as independent given the class, and silence says nothing.
    Learned for each heuristic: how often it votes bad on bad and on good
    texts.  The latter stays within ``FALSE_ALARMS``, as the heuristics look
    for what ordinary text hardly ever shows; without that bound two
    heuristics that often speak together would pass for the only true ones.
    """
    bad, good = patterns == BAD, patterns == GOOD
    alarm = np.tile([0.3, FALSE_ALARMS], (patterns.shape[1], 1))
    prior = np.array([0.2, 0.8])
    p = np.full((len(patterns), 2), 0.5)
    for _ in range(rounds):
        log = np.log(prior) + bad @ np.log(alarm) + good @ np.log(1 - alarm)
        new = np.exp(log - log.max(1, keepdims=True))
        new /= new.sum(1, keepdims=True)
        if np.abs(new - p).max() < 1e-6:
            break
        p = new
        weight = p * counts[:, None]
        prior = (weight.sum(0) + 1) / (weight.sum() + 2)
        alarm = (bad.T @ weight + 0.1) / ((bad | good).T @ weight + 1)
        alarm[:, 1] = np.minimum(alarm[:, 1], FALSE_ALARMS)
    return p[:, 1]


def hashed_features(text: pa.Array) -> np.ndarray:
    """Square roots of the shares of hashed two- and three-byte runs, of words
    that repeat the one before, and of repeated 5-word runs."""
    out = np.zeros((len(text), BUCKETS + 2), np.float32)
    for first, data, offsets in text_blocks(text):
        n = len(offsets) - 1
        rows = np.repeat(np.arange(n), np.diff(offsets))
        counts = np.zeros(n * BUCKETS)
        codes = data.astype(np.uint64)
        for size in (2, 3):
            if len(data) < size:
                continue
            codes = (codes[:-1] << np.uint64(8)) | data[size - 1:]
            inside = rows[:len(codes)] == rows[size - 1:]
            slot = (mix(codes + np.uint64(size)) >> np.uint64(53)).astype(np.int64)
            counts += np.bincount((rows[:len(codes)] * BUCKETS + slot)[inside], minlength=n * BUCKETS)
        counts = counts.reshape(n, BUCKETS)
        counts /= np.maximum(counts.sum(1, keepdims=True), 1)
        words, starts = word_hashes(data, offsets)
        runs, run_starts = shingle_hashes(words, starts, 5)
        same = np.concatenate([words[1:] == words[:-1], [False]]) if len(words) else np.zeros(0, bool)
        for i in range(n):
            a, b = starts[i], starts[i + 1]
            c, d = run_starts[i], run_starts[i + 1]
            if b > a:
                out[first + i, BUCKETS] = same[a:b - 1].sum() / (b - a)
                out[first + i, BUCKETS + 1] = 1 - len(np.unique(runs[c:d])) / (d - c)
        out[first:first + n, :BUCKETS] = counts
    return np.sqrt(out)


@F.arrow_udf(T.ArrayType(T.FloatType()))
def hashed(text: pa.Array) -> pa.Array:
    return pa.array(list(hashed_features(text)), pa.list_(pa.float32()))


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Probability that a text is good; 0 for a NULL, empty or blank one."""
        weights = self.weights

        @F.arrow_udf(T.DoubleType())
        def score(text: pa.Array) -> pa.Array:
            p = 1 / (1 + np.exp(-np.clip(hashed_features(text) @ weights[:-1] + weights[-1], -30, 30)))
            blank = np.array([not t or t.isspace() for t in text.to_pylist()], bool)
            return pa.array(np.where(blank, 0.0, p).astype(float))

        return score(text)


def fit_scorer(x: np.ndarray, good: np.ndarray, rounds: int = 300, rate: float = 20.0,
               penalty: float = 1e-5) -> np.ndarray:
    """Logistic regression on soft labels by accelerated gradient descent; both
    classes weigh the same."""
    balance = good / max(good.sum(), 1e-9) + (1 - good) / max((1 - good).sum(), 1e-9)
    balance /= max(balance.sum(), 1e-9)
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        new = ahead - np.float32(rate / 4) * (x.T @ (balance * (p - good)).astype(np.float32) + penalty * ahead)
        ahead = new + np.float32(k / (k + 3)) * (new - w)
        w = new
    return w


def train(df: DataFrame, text: str = "text", key: str = "doc_id",
          texts: int = TRAINING_TEXTS) -> QualityModel:
    """Estimate the heuristics on all texts, then fit the scorer on about
    ``texts`` of them, half from each side of the estimate where there are
    enough.  Without any text the model finds every text as likely good as bad.
    """
    judged = df.select(F.xxhash64(key, text).alias("order"), F.col(text).alias("text"),
                       ledger(F.col(text)).alias("m"))
    names = list(votes(F.col("m")))
    pattern = sum(v * 3 ** i for i, v in enumerate(votes(F.col("m")).values()))
    judged = judged.select("order", "text", pattern.alias("pattern"))
    # At most three votes to the power of the number of heuristics.
    counts = judged.groupBy("pattern").count().orderBy("pattern").toPandas()
    if counts.empty:
        return QualityModel(np.zeros(BUCKETS + 3, np.float32))
    codes = counts["pattern"].to_numpy()
    n = counts["count"].to_numpy(float)
    good = estimate(codes[:, None] // 3 ** np.arange(len(names)) % 3, n)
    share = np.where(good >= 0.5, texts / 2 / max(1.0, n[good >= 0.5].sum()),
                     texts / 2 / max(1.0, n[good < 0.5].sum()))
    shares = F.create_map(*[F.lit(x) for pair in zip(codes.tolist(), share.tolist()) for x in pair])
    position = F.pmod(F.col("order"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = (judged.where(position < shares[F.col("pattern")])
              .select("order", "pattern", hashed(F.col("text")).alias("x")).toArrow()
              .sort_by([("order", "ascending")]).combine_chunks())
    if not len(sample):
        return QualityModel(np.zeros(BUCKETS + 3, np.float32))
    x = sample["x"].combine_chunks().flatten().to_numpy().reshape(len(sample), -1)
    return QualityModel(fit_scorer(x, good[np.searchsorted(codes, sample["pattern"].to_numpy())]))
