"""Byte-level BPE encoding and decoding by tree reduction.

A text is cut by the tokenizer's split pattern and every piece encoded on its
own.  A long piece is halved until the parts are short; two encoded halves
are joined by encoding a window around the seam anew and widening it until
the tokens next to it can stay.  They can when encoding the two tokens at
each edge of the window together gives the same two tokens: an encoding in
which every two neighbours pass that test is the encoding of the whole.  So
the cost of a piece grows with its length, not with its square.
"""

from __future__ import annotations

import base64
import functools
import re
import sys

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _members(kind: str, stop: int) -> str:
    """The characters of a Unicode class below ``stop`` as ranges for a set."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, stop)]))
    runs = [m.span() for m in regex.finditer(f"{kind}+", every)]
    return "".join(f"{re.escape(every[a])}-{re.escape(every[b - 1])}" for a, b in runs)


@functools.lru_cache(maxsize=2)
def split_pattern(stop: int = 0x110000) -> re.Pattern:
    """English contractions; then letters, numbers or other signs, each with
    at most one blank before them; then white space, which leaves its last
    character to what follows.

    The classes are spelled out as character sets.  Sets that end below
    0x10000 (``stop``), for texts that do too, cost one table lookup.
    """
    letter, number, space = (_members(kind, stop) for kind in (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+"
                      f"| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+")


BEYOND_TABLES = re.compile("[\U00010000-\U0010ffff]")
NO_RANK = 1 << 62
LEAF_BYTES = 24           # parts of this size are merged directly
LEAF_TOKENS = 1024        # runs of this length are decoded directly
CACHED_PIECES = 400_000   # per Python worker; then the cache starts anew
CACHED_BYTES = 64         # longer pieces are not cached


class BytePairEncoder(dict):
    """The tokens of one rank table (bytes to rank, lower ranks merge first).

    As a dictionary it holds the pieces encoded so far.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.packed = {token: rank.to_bytes(4, sys.byteorder) for token, rank in ranks.items()}
        self.split, self.split_low = split_pattern(), split_pattern(0x10000)
        self.stable: dict[tuple[bytes, bytes], bool] = {}
        self.tokens = np.empty(max(ranks.values(), default=-1) + 1, object)
        self.tokens[:] = b""
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def merge(self, data: bytes) -> list[bytes]:
        """Tokens of a short run of bytes: merge the pair of lowest rank, the
        leftmost first, until none is left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        rank = self.ranks.get
        pairs = [rank(data[i:i + 2], NO_RANK) for i in range(len(data) - 1)]
        while pairs and (lowest := min(pairs)) < NO_RANK:
            at = pairs.index(lowest)
            merged = parts[at] = parts[at] + parts.pop(at + 1)
            del pairs[at]
            if at < len(pairs):
                pairs[at] = rank(merged + parts[at + 1], NO_RANK)
            if at:
                pairs[at - 1] = rank(parts[at - 1] + merged, NO_RANK)
        return parts

    def neighbours(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens stay as they are when encoded together."""
        key = left, right
        known = self.stable.get(key)
        if known is None:
            if len(self.stable) >= CACHED_PIECES:
                self.stable.clear()
            known = self.stable[key] = self.merge(left + right) == [left, right]
        return known

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """Encoding of two encoded runs of bytes put together."""
        before = after = 1
        while True:
            a, b = max(0, len(left) - before), min(len(right), after)
            window = self.merge(b"".join(left[a:] + right[:b]))
            left_stays = a == 0 or self.neighbours(left[a - 1], window[0])
            right_stays = b == len(right) or self.neighbours(window[-1], right[b])
            if left_stays and right_stays:
                return left[:a] + window + right[b:]
            before *= 1 if left_stays else 2
            after *= 1 if right_stays else 2

    def reduce(self, data: bytes) -> list[bytes]:
        if len(data) <= LEAF_BYTES:
            return self.merge(data)
        half = len(data) // 2
        return self.join(self.reduce(data[:half]), self.reduce(data[half:]))

    def __missing__(self, piece: str) -> bytes:
        """Ids of one piece, as packed 32-bit integers; short pieces are kept."""
        data = piece.encode()
        packed = self.packed.get(data) or b"".join(map(self.packed.__getitem__, self.reduce(data)))
        if len(piece) <= CACHED_BYTES:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Token ids of a text, pieces in order, as packed 32-bit integers."""
        split = self.split if BEYOND_TABLES.search(text) else self.split_low
        return b"".join(map(self.__getitem__, split.findall(text)))

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of token ids: runs of tokens first, then neighbours up a tree."""
        parts = [b"".join(self.tokens[ids[i:i + LEAF_TOKENS]]) for i in range(0, len(ids), LEAF_TOKENS)]
        while len(parts) > 1:
            parts = [b"".join(parts[i:i + 2]) for i in range(0, len(parts), 2)]
        return parts[0] if parts else b""


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank table of a ``.tiktoken`` file: a base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


_encoders: dict[str, BytePairEncoder] = {}


def _encoder(name: str) -> BytePairEncoder:
    """The encoder of a file that Spark sent to this worker; kept between tasks."""
    if name not in _encoders:
        _encoders[name] = BytePairEncoder(read_ranks(SparkFiles.get(name)))
    return _encoders[name]


class Tokenizer:
    """Column functions for one ``.tiktoken`` rank file on the driver's disk.

    Spark copies the file to the executors, which need no copy of their own.
    """

    def __init__(self, spark: SparkSession, path: str):
        spark.sparkContext.addFile(path)
        name = path.rstrip("/").rsplit("/", 1)[-1]

        @F.arrow_udf("array<int>")
        def encode(text: pa.Array) -> pa.Array:
            encoder = _encoder(name)
            ids = [encoder.encode(t.as_py() or "") for t in text]
            ends = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])]).astype(np.int32)
            return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32))

        @F.arrow_udf("binary")
        def decode(ids: pa.Array) -> pa.Array:
            encoder = _encoder(name)
            ends = np.asarray(ids.offsets)
            values = ids.values.to_numpy(zero_copy_only=False)
            return pa.array([encoder.decode(values[a:b]) for a, b in zip(ends, ends[1:])],
                            pa.binary())

        self._encode, self._decode = encode, decode

    def encode(self, text: Column) -> Column:
        """Token ids of each text; none for an empty or NULL one."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids stand for; empty for no ids or NULL."""
        return self._decode(F.coalesce(ids, F.array().cast("array<int>")))
