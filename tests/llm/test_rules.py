"""URL filter, quality ledger and chat repair against plain versions."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimfold.llm import chat_format as chat
from dimfold.llm import quality_rules as quality
from dimfold.llm import url_filter as urls

RULES = [urls.Rule("allow", "org"), urls.Rule("block", "example.org", "/es/"),
         urls.Rule("block", "example.org", "/en/1"), urls.Rule("allow", "com", "/fr/"),
         urls.Rule("block", "com", "/de/")]


def plain_verdict(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: (r.host.count("."), len(r.path)), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_urls_match_a_scan_of_all_rules(spark):
    given = [None, "", "example.org/es/", "http://", "http://org", "http://ORG/", "https://a.Example.org/es/x?y",
             "http://example.org/es", "http://example.org/en/123/4", "http://example.org/en/2#/es/",
             "http://badexample.org/es/", "http://x.com/de/", "http://x.com/fr/de/", "http://x.com?/de/",
             "ftp://É.com/de/é", "http://example.org:80/es/", "http://a.b/://c", "http://.org/", "http://com/fr/"]
    rows = spark.createDataFrame([(u, "kept") for u in given * 2], "url string, path string")
    got = urls.filter_urls(rows, RULES).collect()
    assert [(r.url, r.path) for r in got] == [(u, "kept") for u in given * 2]
    assert [tuple(r.url_match) for r in got] == [plain_verdict(u) for u in given * 2]
    assert urls.filter_urls(rows.limit(0), RULES).count() == 0


def test_rules_are_checked():
    with pytest.raises(ValueError):
        urls.build_trie([urls.Rule("maybe", "org")])
    with pytest.raises(ValueError):
        urls.build_trie([urls.Rule("allow", "", "/")])
    both = urls.build_trie([urls.Rule("allow", "a.org"), urls.Rule("block", "a.org")])
    assert urls.longest_match(both, "a.org", "/")[0] == "block"


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered.update(range(i, i + 8))
    seen, dups = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dups += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), dups, len(covered))


def test_ledger_matches_a_word_by_word_count(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "one", "a b c\x1cd", "#|<x>\r\n&", "same line\nsame line\n \nsame line",
             " ".join("abcdefgh") * 2, " ".join("ab" * 30), "😀 " * 40]
    texts += ["".join(rng.choice("ab c\n") for _ in range(rng.randint(1, 400))) for _ in range(150)]
    texts += [" ".join(rng.choice("xyz") for _ in range(40_000))]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = rows.select("id", quality.ledger(F.col("text")).alias("m")).select("id", "m.*").collect()
    for r in got:
        assert tuple(r)[1:6] == plain_measures(texts[r.id]), texts[r.id]


def test_policies_and_ablation_read_only_the_bits(spark):
    good = " ".join(f"word{i}" for i in range(30))
    texts = [good, good, "short", None, "# " * 30, " ".join(f"WORD{chr(65 + i % 26)}{chr(65 + i // 26)}" for i in range(30))]
    rows = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, failed int")
    assert [r.failed for r in quality.keep_good(rows).orderBy("failed").collect()] == [0, 1]
    ledger = rows.select(quality.ledger(F.col("text"))["failed"].alias("bits"))
    costs = {r.rule: (r.failed, r.failed_alone, r.texts) for r in
             quality.ablation(ledger, "bits", quality.STANDARD).collect()}
    assert costs["few_words"] == (2, 2, 6) and costs["shouting"] == (1, 1, 6)
    assert costs["symbols"] == (1, 0, 6)
    assert {r.texts for r in quality.ablation(ledger.limit(0), "bits", quality.BASE).collect()} == {0}


def cheapest(roles):
    """Least cost over every assignment of roles."""
    best = chat.NEVER
    for given in itertools.product((1, 2, 3), repeat=len(roles)):
        cost, before = 0, 0
        for role, to in zip(roles, given):
            cost += chat.COST[role, before, to]
            before = to
        if before != chat.SYSTEM:
            best = min(best, cost)
    return best


def test_chat_repair_is_cheapest_and_blocks_agree():
    rng = random.Random(2)
    for _ in range(150):
        roles = np.array([rng.randrange(4) for _ in range(rng.randint(1, 7))])
        cut = rng.randint(0, len(roles))
        for parts in ([roles], [roles[:cut], roles[cut:]]):
            tables = np.array([chat.run_table(p) for p in parts])
            at = chat.seams(tables)
            assert sum(t[a, b] for t, a, b in zip(tables, at, at[1:])) == cheapest(roles)
            given = [g for p, a, b in zip(parts, at, at[1:]) for g in chat.repaired_roles(p, a, b)]
            cost = sum(chat.COST[r, a, b] for r, a, b in zip(roles, [0, *given], given))
            assert cost == cheapest(roles)


def test_conversations_are_rendered_whole(spark, monkeypatch):
    # Conversations made up for the test.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 1, "assistant", "hello"),
             (2, 0, "human", "a"), (2, 1, "user", "b"), (2, 5, "bot", None), (2, None, "user", "last"),
             (3, 0, "assistant", "x"), (None, 0, None, "y")]
    rows = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.format_conversations(rows).where("parts = 1").collect()}
    assert got[1].rendered == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n" and got[1].cost == 0
    assert got[3].rendered == "<|user|>\n<|end|>\n<|assistant|>\nx<|end|>\n" and got[3].roles == ["assistant"]
    assert got[None].roles == ["user"]
    # NULL turns lie in a block of their own; the parts read as one text.
    parts = chat.format_conversations(rows).where("conv_id = 2").orderBy("part").collect()
    assert "".join(p.rendered for p in parts) == (
        "<|user|>\na\n\nb<|end|>\n<|assistant|>\n<|end|>\n<|user|>\nlast<|end|>\n")
    many = spark.range(5000).select(F.lit(7).alias("conv_id"), F.col("id").alias("turn"),
                                    F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
                                    F.col("id").cast("string").alias("text"))
    blocks = chat.format_conversations(many).orderBy("part").collect()
    assert [b.part for b in blocks] == [0, 1, 2] and {b.cost for b in blocks} == {0}
    assert re.findall(r"\n(\d+)<", "".join(b.rendered for b in blocks)) == [str(i) for i in range(5000)]
    assert chat.format_conversations(rows.limit(0)).count() == 0


def test_crowded_turn_numbers_are_cut_into_small_blocks(spark, monkeypatch):
    """Most turns share a number or have none, and one turn is repeated often."""
    rng = random.Random(4)
    # Turns made up for the test.
    turns = [(1, rng.choice([0, 1, 1, 1, 2, 9, None, None]), rng.choice(["user", "assistant", None]), f"({i})")
             for i in range(600)] + [(1, 3, "user", "(again)")] * 100 + [(None, None, "user", "(alone)")]
    rows = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    whole = chat.format_conversations(rows).orderBy("part").where("conv_id = 1").collect()
    monkeypatch.setattr(chat, "BLOCK_TURNS", 16)
    for small_table in (100_000, 0):
        monkeypatch.setattr(chat, "SMALL_TABLE_ROWS", small_table)
        parts = chat.format_conversations(rows).orderBy("part").where("conv_id = 1").collect()
        assert len(whole) == 2 and len(parts) > 30 and max(len(p.roles) for p in parts) < 3 * 16
        assert {p.cost for p in parts} == {p.cost for p in whole}
        said = [re.findall(r"\(\w+\)", "".join(p.rendered for p in answer)) for answer in (whole, parts)]
        assert said[0] == said[1] and len(said[0]) == 601
