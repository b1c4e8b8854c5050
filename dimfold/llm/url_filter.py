"""Allow and block URLs by host and path.

Entries form one trie: reversed host labels first (``org``, ``example``),
then path segments.  A URL walks the trie once and takes the deepest entry on
its way, so an exception inside a blocked site costs nothing extra and the
time per URL does not depend on the number of entries.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The trie travels to every executor, so its number of entries is bounded.
MAX_RULES = 2_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` (``allow`` or ``block``) for a host, its subdomains and
    every path that starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def build_trie(rules: Sequence[Rule]) -> dict:
    """Nested dictionaries: host labels from the last to the first, then, under
    the key ``""``, path segments.  Under ``None`` a path node holds its
    entries as (start of the next segment, verdict, text), longest first.

    Of two entries for the same host and path, ``block`` wins.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} can be sent to every executor")
    trie: dict = {}
    for rule in rules:
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"verdict must be allow or block: {rule}")
        if not rule.host or (rule.path and not rule.path.startswith("/")):
            raise ValueError(f"a rule needs a host, and a path that starts with a slash: {rule}")
        node = trie
        for label in reversed(rule.host.translate(str.maketrans(UPPER, LOWER)).split(".")):
            node = node.setdefault(label or ".", {})
        *whole, last = (rule.path or "/").split("/")[1:]
        node = node.setdefault("", {})
        for segment in whole:
            node = node.setdefault(segment, {})
        node.setdefault(None, []).append((last, rule.verdict, rule.host + (rule.path or "/")))
    _sort_entries(trie)
    return trie


def _sort_entries(trie: dict) -> None:
    stack = [trie]
    while stack:
        node = stack.pop()
        for key, child in node.items():
            if key is None:
                child.sort(key=lambda e: (-len(e[0]), e[1] != "block", e[2]))
            else:
                stack.append(child)


def longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """(verdict, entry) of the entry with the most host labels and, among
    those, the longest path; None if no entry fits."""
    node, paths = trie, []
    for label in reversed(host.split(".")):
        node = node.get(label or ".")
        if node is None:
            break
        if "" in node:
            paths.append(node[""])
    if not path.startswith("/"):
        return None
    segments = path.split("/")[1:]
    for node in reversed(paths):
        best = None
        for segment in segments:
            for start, verdict, text in node.get(None, ()):
                if segment.startswith(start):
                    best = verdict, text
                    break
            node = node.get(segment)
            if node is None:
                break
        if best:
            return best
    return None


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to the path, query or fragment, with
    A-Z lower-cased; empty for NULL or a URL without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Text after the host up to the query or fragment; empty as for the host."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def filter_urls(df: DataFrame, rules: Sequence[Rule], url: str = "url",
                default: str = "allow") -> DataFrame:
    """Add ``url_match``: host, path, rule and verdict of each row's URL.

    No row is dropped.  A URL that no entry fits has a NULL rule and the
    ``default`` verdict, as have a NULL URL, an empty one and one without
    ``://``.  Repeated rows get equal answers.  An existing column named
    ``url_match`` is replaced.
    """
    trie = df.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.arrow_udf("struct<rule:string,verdict:string>")
    def judge(host: pa.Array, path: pa.Array) -> pa.Array:
        table = trie.value
        found = [longest_match(table, h, p) or (default, None)
                 for h, p in zip(host.to_pylist(), path.to_pylist(), strict=True)]
        return pa.StructArray.from_arrays(
            [pa.array([f[1] for f in found], pa.string()), pa.array([f[0] for f in found], pa.string())],
            ["rule", "verdict"])

    host, path = url_host(F.col(url)), url_path(F.col(url))
    found = judge(host, path)
    return df.withColumn("url_match", F.struct(
        host.alias("host"), path.alias("path"),
        found["rule"].alias("rule"), found["verdict"].alias("verdict")))
