"""Fixed-size fingerprints of texts whose agreement estimates their likeness.

One-permutation MinHash: every 5-word shingle is hashed once, the hash picks
one of 256 bins, and a bin keeps its smallest value.  An empty bin copies the
first filled bin in an order of its own, the same order for every text
(optimal densification).  Four bits of each bin are stored, 128 bytes a
text; bins agree by chance once in 16 times, which ``likeness`` corrects.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.llm.textarrays import mix, shingle_hashes, text_blocks, word_hashes

SHINGLE_WORDS = 5
BINS = 256
BITS = 4

# Row i: the order in which empty bin i looks for a filled one.
_SEARCH_ORDER = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1)
_BIN_SALT = np.arange(1, BINS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
_UNSET = np.uint64((1 << 64) - 1)


def bin_minima(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Smallest hash per text and bin, with the gaps of non-empty texts filled."""
    texts = len(offsets) - 1
    rows = np.repeat(np.arange(texts), np.diff(offsets))
    minima = np.full(texts * BINS, _UNSET)
    bins = (hashes >> np.uint64(56)).astype(np.int64)
    np.minimum.at(minima, rows * BINS + bins, hashes & np.uint64((1 << 56) - 1))
    minima = minima.reshape(texts, BINS)
    filled = minima != _UNSET
    for row in np.flatnonzero(filled.any(1) & ~filled.all(1)):
        gaps = np.flatnonzero(~filled[row])
        order = _SEARCH_ORDER[gaps]
        donors = order[np.arange(len(gaps)), filled[row][order].argmax(1)]
        minima[row, gaps] = minima[row, donors]
    return minima


@F.arrow_udf(T.StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """Fingerprint of each text as 256 hexadecimal digits, one per bin.

    A text without words, empty or NULL, has the empty fingerprint.  Equal
    texts have equal fingerprints.
    """
    out: list[str] = []
    for _, data, offsets in text_blocks(text):
        hashes, starts = shingle_hashes(*word_hashes(data, offsets), SHINGLE_WORDS)
        # Hashed with the bin's number, so that two texts that each fill many
        # bins from one shingle do not agree by chance in all of them.
        low = (mix(bin_minima(hashes, starts) + _BIN_SALT) >> np.uint64(64 - BITS)).astype(np.uint8)
        packed = (low[:, 0::2] << 4) | low[:, 1::2]
        out += [row.tobytes().hex() if some else ""
                for row, some in zip(packed, np.diff(starts) > 0, strict=True)]
    return pa.array(out, pa.string())


@F.arrow_udf(T.DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """Estimated Jaccard likeness, 0 to 1, of two fingerprinted texts.

    The share of agreeing bins, less the share that agrees by chance.  Two
    texts without words are alike (1); one without and one with are not (0);
    a NULL fingerprint counts as the empty one.
    """
    chance = 0.5 ** BITS
    out = np.zeros(len(left))
    for i, (a, b) in enumerate(zip(left.to_pylist(), right.to_pylist(), strict=True)):
        if not a or not b:
            out[i] = float(not a and not b)
            continue
        same = np.frombuffer(a.encode(), np.uint8) == np.frombuffer(b.encode(), np.uint8)
        out[i] = min(1.0, max(0.0, (same.mean() - chance) / (1 - chance)))
    return pa.array(out)
