"""Toxicity categories from a chain of linear models.

The models read how densely a passage holds a few hundred telling subwords,
which catch a word in all its inflections.  They run in order, and each also
sees the probabilities that the earlier ones gave, so that insults, say, can
speak for or against the categories behind them.  In training those
probabilities come from models that had not seen the text (out-of-fold), as
they will in use.

A text is read in overlapping windows that cover all of it, and its worst
window decides, so a long text cannot dilute an abusive passage.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.llm.sampling import balanced_sample
from dimfold.llm.textarrays import placed_subwords, subwords, text_blocks

WINDOW = 600           # bytes read together, about a hundred words
SUBWORD_BYTES = (5, 7)
FEATURES = 256
PER_CLASS = 3000       # labelled texts read for training, toxic and not
LEAST_TEXTS = 3        # a subword in fewer of them is not read
LEAST_RATIO = 5        # how much commoner than in other texts a subword must be in toxic ones
FOLDS = 5
PENALTY = 1.0

# English words that name the category of a text known to be toxic.
CATEGORY_WORDS = {
    "insult": ("idiot", "moron", "stupid", "clown", "fool", "dumb"),
    "contempt": ("loser", "pathetic", "worthless", "scum", "trash", "disgusting", "garbage"),
}


@F.arrow_udf(T.ArrayType(T.LongType()))
def distinct_subwords(text: pa.Array) -> pa.Array:
    """The different subwords of each text, packed into integers."""
    out: list[np.ndarray] = []
    for _, data, offsets in text_blocks(text):
        both = [(codes, np.searchsorted(rows, np.arange(len(offsets))))
                for codes, rows in (subwords(data, offsets, size) for size in SUBWORD_BYTES)]
        out += [np.unique(np.concatenate([codes[ends[i]:ends[i + 1]] for codes, ends in both]))
                for i in range(len(offsets) - 1)]
    return pa.array(out, pa.list_(pa.int64()))


def window_density(text: pa.Array, vocabulary: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """How often each window of each text holds each subword of the sorted
    ``vocabulary`` per ``WINDOW`` bytes, 3 at most; and where each text's
    windows start.  Yields runs of texts, in order.

    A longer text is cut into even parts of at most half a window, and every
    two neighbours make a window.  A subword counts where it starts.
    """
    slots = np.zeros(65521, bool)  # most subwords end here, without a search
    slots[vocabulary % 65521] = True
    for _, data, offsets in text_blocks(text):
        length = np.diff(offsets)
        parts = np.where(length > WINDOW, -(-length // (WINDOW // 2)), 1)
        ends = np.cumsum(parts)
        counts = np.zeros((ends[-1], len(vocabulary)), np.float32)
        for size in SUBWORD_BYTES if len(vocabulary) else ():
            codes, rows, places = placed_subwords(data, offsets, size)
            maybe = slots[codes % 65521]
            codes, rows, places = codes[maybe], rows[maybe], places[maybe]
            at = np.minimum(np.searchsorted(vocabulary, codes), len(vocabulary) - 1)
            found = vocabulary[at] == codes
            rows, places = rows[found], np.maximum(places[found], 0)
            part = (ends - parts)[rows] + places * parts[rows] // length[rows]
            np.add.at(counts, (part, at[found]), 1)
        paired = np.ones(len(counts), bool)
        paired[ends - 1] = False
        first = np.flatnonzero(paired)
        counts[first] += counts[first + 1]
        windows = np.maximum(parts - 1, 1)
        paired[(ends - 1)[parts == 1]] = True
        width = np.maximum(length, 1) / parts * np.minimum(parts, 2)
        counts = counts[paired] * np.repeat(WINDOW / width, windows)[:, None].astype(np.float32)
        yield np.minimum(counts, 3), np.cumsum(windows) - windows


def richest_window(text: pa.Array, vocabulary: np.ndarray) -> np.ndarray:
    """The densities of each text's window that holds the most subwords."""
    out = [np.zeros((0, len(vocabulary)), np.float32)]
    for x, starts in window_density(text, vocabulary):
        total = x.sum(axis=1)
        rows = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
        out.append(x[np.lexsort((-total, rows))[starts]])
    return np.concatenate(out)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Weights, then the intercept, of a penalised logistic regression by
    Newton's method.  Both classes weigh the same, however rare one is."""
    share = min(max(y.mean(), 1 / len(y)), 1 - 1 / len(y)) if len(y) else 0.5
    balance = np.where(y == 1, 0.5 / share, 0.5 / (1 - share))
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype(np.float64)
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = sigmoid(x @ w)
        gradient = x.T @ (balance * (p - y)) + ridge * w
        step = np.linalg.solve((x * (balance * p * (1 - p))[:, None]).T @ x + np.diag(ridge), gradient)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


@dataclass(frozen=True)
class ToxicityModel:
    """Categories in chain order, the subwords read, and one row of weights per
    category: subwords, earlier categories, intercept."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    weights: tuple[np.ndarray, ...]

    def score(self, text: Column) -> Column:
        """struct of one probability per category, each that of the window where
        it is highest.  A NULL or empty text is scored on the intercepts alone."""
        vocabulary, weights, categories = self.vocabulary, self.weights, self.categories

        @F.arrow_udf(T.StructType([T.StructField(c, T.DoubleType()) for c in categories]))
        def score(text: pa.Array) -> pa.Array:
            p = np.concatenate([np.zeros((0, len(weights))), *[
                np.maximum.reduceat(run_chain(x, weights), starts)
                for x, starts in window_density(text, vocabulary)]])
            return pa.StructArray.from_arrays([pa.array(c) for c in p.T], list(categories))

        return score(text)


def run_chain(x: np.ndarray, weights: Sequence[np.ndarray]) -> np.ndarray:
    """Probability per window (row) and category (column)."""
    p = np.zeros((len(x), len(weights)))
    for k, w in enumerate(weights):
        p[:, k] = sigmoid(x @ w[:x.shape[1]] + p[:, :k] @ w[x.shape[1]:-1] + w[-1])
    return p


def fit_chain(x: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, ...]:
    """Fit one model per column of ``labels``, in order, on the rows whose label
    is known (not NaN)."""
    folds = np.arange(len(x)) % FOLDS
    unseen = np.zeros(labels.shape)
    weights = []
    for k in range(labels.shape[1]):
        inputs = np.hstack([x, unseen[:, :k].astype(x.dtype)])
        known = ~np.isnan(labels[:, k])
        weights.append(fit_logistic(inputs[known], labels[known, k]))
        if k + 1 < labels.shape[1]:
            for fold in range(FOLDS):
                out = folds == fold
                w = fit_logistic(inputs[~out & known], labels[~out & known, k])
                unseen[out, k] = sigmoid(inputs[out] @ w[:-1] + w[-1])
    return tuple(weights)


def category_labels(text: Column, toxic: Column,
                    words: Mapping[str, Sequence[str]] = CATEGORY_WORDS) -> dict[str, Column]:
    """0/1 labels per category where only an overall label exists: a toxic text
    is of the categories whose words it holds.  One without any such word, as
    in another language, may be of any category: its labels are NULL."""
    holds = {name: text.rlike(r"(?i)\b(" + "|".join(terms) + r")\b") for name, terms in words.items()}
    named = F.greatest(F.lit(False), *holds.values())
    return {name: F.when(toxic == 0, 0).when(named, held.cast("int")) for name, held in holds.items()}


def train(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS, key: str = "doc_id",
          text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Fit on about ``per_class`` toxic and as many other labelled texts.

    ``labels`` holds the key and the 0/1 column ``toxic``; rows with NULL
    there, and labels of absent texts, are ignored.  A label says nothing of
    where in its text the abuse stands, so each text is learned from its window
    with the most telling subwords.  Without a toxic and a clean example the model finds every text clean.
    """
    chosen = balanced_sample(labels.select(F.col(key).alias("key"), F.col(toxic).alias("toxic")),
                             "toxic", per_class, "key")
    # At most about two classes of rows with two numbers each: small enough to send around.
    rows = (docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "key"))
    categories = category_labels(F.col("text"), F.col("toxic"))
    names = (*categories, "toxic")
    rows = rows.select("key", "toxic", "text", *[c.alias(n) for n, c in categories.items()]).persist()
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        rows.unpersist()
        silent = [np.append(np.zeros(k), -30.0) for k in range(len(names))]
        return ToxicityModel(names, np.zeros(0, np.int64), tuple(silent))
    hits, misses = F.sum("toxic") / F.lit(sizes[1]), F.sum(1 - F.col("toxic")) / F.lit(sizes[0])
    telling = (rows.select("toxic", F.explode(distinct_subwords(F.col("text"))).alias("code")).groupBy("code")
               .agg(hits.alias("hits"), misses.alias("misses"), F.count("*").alias("n"))
               .where((F.col("n") >= LEAST_TEXTS) & (F.col("hits") >= LEAST_RATIO * F.col("misses")))
               .orderBy(F.desc((F.col("hits") - F.col("misses")) / F.sqrt(F.col("hits") + F.col("misses"))), "code")
               .limit(FEATURES))
    vocabulary = np.array(sorted(r["code"] for r in telling.collect()), np.int64)

    @F.arrow_udf("array<float>")
    def measured(text: pa.Array) -> pa.Array:
        return pa.array(list(richest_window(text, vocabulary)), pa.list_(pa.float32()))

    sample = (rows.select("key", *names, measured(F.col("text")).alias("x"))
              .toPandas().sort_values(["key", "toxic"], kind="stable"))
    rows.unpersist()
    x = np.array(sample["x"].tolist(), np.float32).reshape(len(sample), len(vocabulary))
    return ToxicityModel(names, vocabulary, fit_chain(x, sample[list(names)].to_numpy(float)))
