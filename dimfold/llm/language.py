"""Language of a text from its subwords.

Every subword is hashed to a row of an embedding table; a text is the average
of its rows, and a linear softmax on top names the language.  Both are
trained together by stochastic gradient descent.  As averaging and the
softmax's weights are linear, the trained model folds into one table of
subword scores.  Texts set aside from training fix the temperature, which
makes scores read as probabilities, and the score under which an answer is
better refused.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.llm.sampling import balanced_sample
from dimfold.llm.textarrays import mix, subwords, text_blocks

SIZES = (2, 3)         # bytes per subword
BUCKETS = 1 << 13
DIMENSIONS = 16
SPREAD = 64            # how much faster embeddings learn than the softmax: a text names each rarely
PER_LANGUAGE = 800     # labelled texts per language that are read for training
MOST_TEXTS = 20_000    # and in total; each takes 6 bytes per different subword bucket on the driver
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


def _buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed subwords of a block and the text each belongs to."""
    parts = [subwords(data, offsets, size) for size in SIZES]
    codes = np.concatenate([c for c, _ in parts]).view(np.uint64)
    return ((mix(codes + np.uint64(1)) >> np.uint64(51)).astype(np.int64),
            np.concatenate([rows for _, rows in parts]))


@F.arrow_udf(T.StructType([T.StructField("buckets", T.ArrayType(T.ShortType())),
                           T.StructField("shares", T.ArrayType(T.FloatType()))]))
def subword_shares(text: pa.Array) -> pa.Array:
    """The buckets of a text's subwords, and the share of each among them."""
    ends, found, shares = [np.zeros(1, np.int64)], [], []
    for _, data, offsets in text_blocks(text):
        buckets, rows = _buckets(data, offsets)
        n = len(offsets) - 1
        pairs, counts = np.unique(rows * BUCKETS + buckets, return_counts=True)
        found.append((pairs % BUCKETS).astype(np.int16))
        shares.append((counts / np.bincount(rows, minlength=n)[pairs // BUCKETS]).astype(np.float32))
        ends.append(ends[-1][-1] + np.searchsorted(pairs, np.arange(1, n + 1) * BUCKETS))
    offsets = pa.array(np.concatenate(ends), pa.int32())
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(found) if found else [], pa.int16())),
         pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(shares) if shares else [], pa.float32()))],
        ["buckets", "shares"])


@dataclass(frozen=True)
class Shares:
    """Subword shares of many texts; those of text ``i`` lie from ``starts[i]``
    to ``starts[i + 1]``."""

    starts: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def dense(self, texts: np.ndarray) -> np.ndarray:
        """One row of BUCKETS numbers for each of a few texts."""
        out = np.zeros((len(texts), BUCKETS), np.float32)
        for row, i in zip(out, texts):
            part = slice(self.starts[i], self.starts[i + 1])
            row[self.buckets[part]] = self.values[part]
        return out


@dataclass(frozen=True)
class LanguageModel:
    """Scores per subword bucket and language, and how sure an answer must be."""

    languages: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    least_score: float

    def identify(self, text: Column) -> Column:
        """struct<lang, score, accepted>: the likeliest language, its
        probability, and whether that reaches the calibrated least score.

        A NULL text and one without a letter are ``und`` with score 0 and are
        not accepted.
        """
        languages = np.array([*self.languages, UNKNOWN], object)
        table, bias = self.table, self.bias
        temperature, least = self.temperature, self.least_score

        @F.arrow_udf("struct<lang:string,score:double,accepted:boolean>")
        def identify(text: pa.Array) -> pa.Array:
            score = np.zeros(len(text))
            best = np.full(len(text), len(languages) - 1)
            for first, data, offsets in text_blocks(text):
                buckets, rows = _buckets(data, offsets)
                n = len(offsets) - 1
                count = np.maximum(np.bincount(rows, minlength=n), 1)
                logits = np.stack([np.bincount(rows, table[buckets, k], n) / count
                                   for k in range(len(bias))], 1) + bias
                p = softmax(logits / temperature)
                best[first:first + n], score[first:first + n] = p.argmax(1), p.max(1)
            lettered = np.array([bool(t and LETTER.search(t)) for t in text.to_pylist()], bool)
            best[~lettered], score[~lettered] = len(languages) - 1, 0.0
            return pa.StructArray.from_arrays(
                [pa.array(languages[best], pa.string()), pa.array(score),
                 pa.array(lettered & (score >= least))], ["lang", "score", "accepted"])

        return identify(text)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit(shares: Shares, labels: np.ndarray, languages: tuple[str, ...],
        epochs: int = 12, rate: float = 1.0, seed: int = 0) -> LanguageModel:
    """Train on texts given by their subword shares; every fifth text is kept
    for calibration."""
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((DIMENSIONS, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    aside = np.arange(len(labels)) % 5 == 4
    train = np.flatnonzero(~aside)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(train), max(1, len(train) // 32)):
            x = shares.dense(batch)
            hidden = x @ embedding
            error = softmax(hidden @ weights + bias)
            error[np.arange(len(batch)), labels[batch]] -= 1
            error /= max(1, len(batch))
            back = error @ weights.T
            weights -= step * hidden.T @ error
            bias -= step * 0.1 * error.sum(0)
            used = np.flatnonzero(x.any(0))
            embedding[used] -= step * SPREAD * (x[:, used].T @ back)
    table = embedding @ weights
    check = np.flatnonzero(aside if aside.any() else ~aside)
    batches = np.array_split(check, max(1, len(check) // 256))
    logits, truth = np.concatenate([shares.dense(b) @ table for b in batches]) + bias, labels[check]
    temperatures = np.geomspace(0.05, 20, 60)
    losses = [-np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
              for t in temperatures] if len(truth) else [0.0] * 60
    temperature = float(temperatures[int(np.argmin(losses))])
    return LanguageModel(languages, table.astype(np.float32), bias, temperature,
                         _least_score(softmax(logits / temperature), truth))


def _least_score(p: np.ndarray, truth: np.ndarray, precision: float = 0.99) -> float:
    """Smallest score from which on at least ``precision`` of answers are right."""
    if not len(truth):
        return 0.0
    order = np.argsort(-p.max(1), kind="stable")
    right = np.cumsum((p.argmax(1) == truth)[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= precision)
    return float(p.max(1)[order][good[-1]]) if len(good) else 1.0


def train(df: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Fit on a sample of about ``per_language`` texts of each language, and
    ``MOST_TEXTS`` in total.

    Rows with a NULL language are ignored; without any labelled row the model
    knows no language and answers ``und`` to every text.
    """
    sample = balanced_sample(df, lang, per_language, key, most=MOST_TEXTS)
    rows = sample.select(F.col(lang).alias("lang"), F.xxhash64(key).alias("order"),
                         subword_shares(F.col(text)).alias("found")).select("lang", "order", "found.*").toArrow()
    if not len(rows):
        return LanguageModel((UNKNOWN,), np.zeros((BUCKETS, 1), np.float32), np.zeros(1), 1.0, 1.0)
    rows = rows.sort_by([("order", "ascending")]).combine_chunks()
    buckets, values = rows["buckets"].combine_chunks(), rows["shares"].combine_chunks()
    shares = Shares(np.concatenate([[0], np.cumsum(buckets.value_lengths().to_numpy())]),
                    buckets.flatten().to_numpy(), values.flatten().to_numpy())
    names = rows["lang"].to_pylist()
    languages = tuple(sorted(set(names)))
    number = {name: i for i, name in enumerate(languages)}
    return fit(shares, np.array([number[n] for n in names]), languages)
