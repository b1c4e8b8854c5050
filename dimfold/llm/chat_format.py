"""Render conversations for training after repairing the order of turns.

A conversation may start with a system turn; then user and assistant take
turns.  Where the roles break this, a turn can be merged into the one before,
be given another role, or get an empty turn before it.  Each has a cost, and
dynamic programming over the role of the last turn finds the cheapest
repair.

The cost of a run of turns is a small table: from each role before it to each
role after it.  Tables of consecutive runs combine, so a conversation of any
length is cut into blocks that are solved apart: first the tables, then the
roles at the seams, then each block's own turns.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimfold.llm.storage import durable

ROLES = ("", "system", "user", "assistant")   # position 0: before the first turn
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, INSERT, RELABEL = 1, 3, 4
NEVER = 1 << 40
BLOCK_TURNS = 2048                             # a block holds under twice as many
SMALL_TABLE_ROWS = 100_000                     # up to as many rows, of some 50 bytes, go to every executor

ALIASES = {"human": "user", "prompter": "user", "bot": "assistant", "gpt": "assistant",
           "model": "assistant", "ai": "assistant"}
OPEN, CLOSE, JOINED = "<|{}|>\n", "<|end|>\n", "\n\n"


def _moves() -> tuple[np.ndarray, np.ndarray]:
    """Cost of a turn by (its role, role before, role after), relabelling
    included, and the role of the empty turn put before it (0: none)."""
    cost = np.full((4, 4, 4), NEVER, np.int64)
    between = np.zeros((4, 4), np.int64)
    for before in range(4):
        for after in (SYSTEM, USER, ASSISTANT):
            if after == before:
                step = MERGE
            elif after in FOLLOWS[before]:
                step = 0
            else:
                middle = [m for m in FOLLOWS[before] if after in FOLLOWS[m]]
                if not middle:
                    continue
                step, between[before, after] = INSERT, middle[-1]
            for role in range(4):
                cost[role, before, after] = step + (0 if role == after else RELABEL)
    return cost, between


COST, BETWEEN = _moves()


def run_table(roles: np.ndarray) -> np.ndarray:
    """Least cost of a run of turns from each role before to each role after."""
    table = np.where(np.eye(4, dtype=bool), 0, NEVER)
    for role in roles:
        table = np.minimum((table[:, :, None] + COST[role][None]).min(1), NEVER)
    return table


def seams(tables: np.ndarray) -> list[int]:
    """Role before each block and after the last, on a cheapest way through.

    Any role but a lone system turn may end a conversation.  Of equally cheap
    ways the one with the smallest role numbers, from the front, is taken.
    """
    ahead = [np.array([0, NEVER, 0, 0])]
    for table in tables[::-1]:
        ahead.append((table + ahead[-1]).min(1))
    at = [START]
    for table, rest in zip(tables, ahead[-2::-1]):
        at.append(int((table[at[-1]] + rest).argmin()))
    return at


def repaired_roles(roles: np.ndarray, before: int, after: int) -> list[int]:
    """Role given to each turn of a block between two seams."""
    rest = [np.where(np.arange(4) == after, 0, NEVER)]
    for role in roles[::-1]:
        rest.append(np.minimum((COST[role] + rest[-1]).min(1), NEVER))
    out = []
    for role, ahead in zip(roles, rest[-2::-1]):
        before = int((COST[role][before] + ahead).argmin())
        out.append(before)
    return out


def render(texts: list[str], roles: list[int], before: int, last: bool) -> str:
    """Text of a block; put after the blocks before it, it reads as one
    conversation.  A turn is closed when the next one opens."""
    parts = []
    for text, role in zip(texts, roles):
        if role == before:
            parts.append(JOINED + text)
        else:
            if before != START:
                parts.append(CLOSE)
            if empty := BETWEEN[before, role]:
                parts.append(OPEN.format(ROLES[empty]) + CLOSE)
            parts.append(OPEN.format(ROLES[role]) + text)
        before = role
    return "".join(parts) + (CLOSE if last and before != START else "")


def role_number(role: Column) -> Column:
    """1 system, 2 user, 3 assistant; 0 for NULL or an unknown role, which any
    role can replace at the same cost."""
    name = F.lower(F.trim(role))
    name = F.coalesce(F.create_map(*[F.lit(x) for pair in ALIASES.items() for x in pair])[name], name)
    return F.coalesce(*[F.when(name == r, i) for i, r in enumerate(ROLES) if i], F.lit(0))


def cut_blocks(turns: DataFrame) -> DataFrame:
    """Add ``block``, which follows the order of a conversation's turns and
    holds under twice ``BLOCK_TURNS`` of them.

    Turn numbers alone settle it for nearly every conversation.  Where numbers
    repeat or are NULL, turns are counted by number and role and placed by the
    turns before them; turns that agree in both are cut by the hash of their
    text, which also orders them.
    """
    span = F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(1 << 53))
    turns = turns.withColumn("span", span)
    # A span has at most BLOCK_TURNS numbers and four roles, so its window is small.
    earlier = (Window.partitionBy("conversation", "span").orderBy("turn", "role")
               .rowsBetween(Window.unboundedPreceding, -1))
    placed = (turns.groupBy("conversation", "span", "turn", "role").agg(F.count("*").alias("n"))
              .withColumn("at", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    crowded = durable(placed.where((F.col("at") >= BLOCK_TURNS) | (F.col("n") > BLOCK_TURNS)).select(
        F.col("conversation").alias("of"), F.col("turn").alias("of_turn"), F.col("role").alias("of_role"),
        F.floor(F.col("at") / BLOCK_TURNS).alias("piece"),
        F.when(F.col("n") > BLOCK_TURNS, F.ceil(F.col("n") / BLOCK_TURNS)).otherwise(0).alias("slices")))
    rows = crowded.count()
    if not rows:
        return turns.withColumn("block", F.struct("span", F.lit(0).cast("bigint").alias("piece"),
                                                  F.lit(0).cast("bigint").alias("slice"))).drop("span")
    slice_ = F.when(F.col("slices") > 0, 1 + F.floor(
        (F.col("hash") / F.lit(2.0 ** 64) + 0.5) * F.col("slices"))).otherwise(0)
    return (turns.join(F.broadcast(crowded) if rows <= SMALL_TABLE_ROWS else crowded,
                       F.col("conversation").eqNullSafe(F.col("of")) & F.col("turn").eqNullSafe(F.col("of_turn"))
                       & (F.col("role") == F.col("of_role")), "left")
            .withColumn("block", F.struct("span", F.coalesce("piece", F.lit(0)).alias("piece"),
                                          F.coalesce(slice_, F.lit(0)).alias("slice")))
            .drop("span", "of", "of_turn", "of_role", "piece", "slices"))


def format_conversations(df: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation and block of turns (see :func:`cut_blocks`):
    the conversation, ``part`` (from 0), ``parts``, ``rendered``, ``roles``
    (given to its turns, in order) and ``cost`` of the whole repair.  Nearly
    every conversation has one part; the texts of several, in order, make up
    the whole.  Only 16 numbers of each part meet in one task.

    Turns are ordered by number, NULL last, then role and text.  Rows repeated
    in full count once.  A NULL text is an empty turn.  Rows with a NULL
    conversation form one together.
    """
    turns = df.select(F.col(conversation).alias("conversation"), F.col(turn).cast("bigint").alias("turn"),
                      role_number(F.col(role)).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    turns = cut_blocks(turns.withColumn("hash", F.xxhash64("text")))
    order = ["turn", "role", "hash"]

    @F.arrow_udf("array<bigint>")
    def table(roles: pa.Array) -> pa.Array:
        return pa.array([run_table(r).ravel() for r in roles.to_pylist()], pa.list_(pa.int64()))

    @F.arrow_udf("struct<at:array<int>,cost:bigint>")
    def meet(tables: pa.Array) -> pa.Array:
        out = []
        for rows in tables.to_pylist():
            costs = np.array(rows, np.int64).reshape(-1, 4, 4)
            at = seams(costs)
            out.append({"at": at, "cost": int(sum(c[a, b] for c, a, b in zip(costs, at, at[1:])))})
        return pa.array(out, pa.struct([("at", pa.list_(pa.int32())), ("cost", pa.int64())]))

    @F.arrow_udf("struct<rendered:string,roles:array<string>>")
    def repair(roles: pa.Array, texts: pa.Array, before: pa.Array, after: pa.Array, last: pa.Array) -> pa.Array:
        out = []
        for r, t, a, b, end in zip(*(c.to_pylist() for c in (roles, texts, before, after, last)), strict=True):
            given = repaired_roles(np.array(r), a, b)
            out.append({"rendered": render(t, given, a, end), "roles": [ROLES[g] for g in given]})
        return pa.array(out, pa.struct([("rendered", pa.string()), ("roles", pa.list_(pa.string()))]))

    roles = (turns.groupBy("conversation", "block")
             .agg(F.sort_array(F.collect_set(F.struct(*order))).alias("turns"))
             .select("conversation", "block", table(F.col("turns.role")).alias("table")))
    whole = (roles.groupBy("conversation")
             .agg(F.sort_array(F.collect_list(F.struct("block", "table"))).alias("blocks"))
             .select("conversation", "blocks.block", meet(F.col("blocks.table")).alias("way")))
    ends = whole.select(
        F.col("conversation").alias("of"), F.size("block").alias("parts"), F.col("way.cost").alias("cost"),
        F.posexplode(F.arrays_zip("block", F.slice("way.at", F.lit(1), F.size("block")).alias("before"),
                                  F.slice("way.at", F.lit(2), F.size("block")).alias("after"))).alias("part", "seam"))
    texts = (turns.groupBy("conversation", "block")
             .agg(F.sort_array(F.collect_set(F.struct(*order, "text"))).alias("turns")))
    joined = texts.join(ends, F.col("conversation").eqNullSafe(F.col("of")) & (F.col("block") == F.col("seam.block")))
    done = repair(F.col("turns.role"), F.col("turns.text"), F.col("seam.before"), F.col("seam.after"),
                  F.col("part") == F.col("parts") - 1)
    return (joined.select("conversation", "part", "parts", "cost", done.alias("done"))
            .select(F.col("conversation").alias(conversation), "part", "parts",
                    "done.rendered", "done.roles", "cost"))
