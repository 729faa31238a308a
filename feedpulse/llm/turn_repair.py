"""Repair of chat structure with the fewest edits.

Training needs chats in which an optional system message is followed by pairs of user and assistant
turns. Logs have blank, repeated and cut turns, wrong roles and gaps. Each chat gets the cheapest
sequence of edits that puts it right, and an audit that spells these edits:

* ``K`` keeps a turn;
* ``R`` changes its role to user or assistant, at ``REROLE``;
* ``D`` deletes it, at ``DELETE``; blank and repeated turns must go;
* ``I`` inserts an empty turn, at ``INSERT``; a truncated turn that stays costs ``TRUNCATED``.

Of several cheapest audits the one that comes first in ASCII order counts. It is found by ranking:

1. The edits of a chat form a graph. A node is a number of turns read, with what may follow (the
   states of ``FOLLOWS``). A cost table, filled from the end, leaves the arcs of cheapest edits.
2. Nodes are ranked by the first letter of their best audit from there on, then by the first 2, 4,
   8 and more: two ranks of half the length make one of the whole. Pointers lead as far ahead.
3. Each node takes the arc with the least letter and then the least rank behind it. That is
   repeated until no node changes its arc. The doubled pointers then give all edits at once.

All chats of a batch go through these steps together. A long chat is cut into blocks of turns: the
costs of a block between any two states let the blocks before it be solved without it.

Defined cases: turns go by ``turn``, those without one first, ties by role and text. Null roles and
texts count as empty. Rows without a conversation take no part. Among equal turns of a chat only
the first is no duplicate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.inputs import stored
from feedpulse.llm.turns import NULLS_FIRST, turn_block, turn_blocks, turn_order

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
WHITE_SPACE = " \t\n\r\v\f"
SENTENCE_END = ".!?"

ROLES = {"s": 0, "u": 1, "a": 2}  # by initial; others are 3
# What a role leads to from each state: the start, after system, after user, after assistant.
FOLLOWS = np.array([[1, 2, -1, -1], [-1, 2, -1, -1], [-1, -1, 3, -1], [-1, 2, -1, -1]])
EXPECTED = np.array([2, 2, 3, 2])  # the state after a turn of the role that fits, and its role
EXPECTED_ROLE = np.array(["", "", "user", "assistant"])
NEVER = 2**40
ACCEPTED = (0, NEVER, NEVER, 0)  # costs at the end of a chat, by state
LETTERS = "DIKR"
FIELDS = ["at", "role", "text", "earlier"]

_PIECES = (
    "conv_id long, block long, audit string, cost long, blank long, duplicate long, truncated long, illegal long, "
    "numbers long, least long, most long, first string, final string, turns array<struct<edit: string, role: string, text: string>>"
)


class Graph:
    """The edit graphs of several blocks of turns.

    ``role`` (see ``ROLES``), ``must_go`` and ``cut`` describe all turns in a row, ``sizes`` the
    number of turns of each block, and ``after`` the costs behind each block, by state."""

    def __init__(self, role: np.ndarray, must_go: np.ndarray, cut: np.ndarray, sizes: np.ndarray, after: np.ndarray):
        self.begin = np.cumsum(sizes + 1) - sizes - 1  # node rows; a block has one more than turns
        self.end = self.begin + sizes
        rows = int((sizes + 1).sum())
        turn = np.ones(rows, bool)
        turn[self.end] = False
        self.role, self.must_go, self.stay = np.full(rows, 3), np.ones(rows, bool), np.zeros(rows, int)
        self.role[turn], self.must_go[turn], self.stay[turn] = role, must_go, cut * TRUNCATED
        self.cost = np.full((rows, 4), NEVER)
        self.cost[self.end] = after
        self._insert(self.end)
        self._fill(sizes)
        self._arcs(turn, after)

    def _edits(self, rows: np.ndarray) -> np.ndarray:
        """Costs of D, I, K and R for each row and state, if the rows after them are filled."""
        behind = self.cost[np.minimum(rows + 1, len(self.cost) - 1)]
        keep = FOLLOWS[:, self.role[rows]].T
        stays = np.where(self.must_go[rows], NEVER, self.stay[rows])[:, None]
        kept = np.where(keep < 0, NEVER, np.take_along_axis(behind, np.maximum(keep, 0), 1))
        return np.stack([DELETE + behind, INSERT + self.cost[rows][:, EXPECTED], stays + kept, stays + REROLE + behind[:, EXPECTED]], 2)

    def _insert(self, rows: np.ndarray) -> None:
        for _ in range(2):
            self.cost[rows] = np.minimum(self.cost[rows], INSERT + self.cost[rows][:, EXPECTED])

    def _fill(self, sizes: np.ndarray) -> None:
        for back in range(1, int(sizes.max(initial=0)) + 1):
            rows = (self.end - back)[sizes >= back]
            self.cost[rows] = self._edits(rows)[:, :, [0, 2, 3]].min(2)
            self._insert(rows)

    def _arcs(self, turn: np.ndarray, after: np.ndarray) -> None:
        """Where the cheapest edits lead from each node (row * 4 + state), or -1. At the end of a
        block only inserts may follow, and only if ending there costs more."""
        rows, states = np.arange(len(self.cost)), np.arange(4)
        keep = FOLLOWS[:, self.role].T
        ahead = 4 * (rows[:, None] + 1)
        target = np.stack([ahead + states, 4 * rows[:, None] + EXPECTED, ahead + keep, ahead + EXPECTED], 2)
        best = self._edits(rows) == self.cost[:, :, None]
        best[self.end[:, None], states, 1] &= self.cost[self.end] < after
        best[~turn] &= np.arange(4) == 1
        self.target = np.where(best, target, -1).reshape(-1, 4)

    def rank(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """The letter that each node's best audit begins with (4 at an end), and pointers 1, 2, 4,
        ... letters ahead on it."""
        nodes = np.arange(len(self.target))
        ends = (self.target < 0).all(1)
        choice = np.where(ends, 4, np.argmax(self.target >= 0, 1))
        while True:
            ahead = np.where(ends, nodes, self.target[nodes, np.minimum(choice, 3)])
            rank, pointers = np.where(ends, 0, choice + 1), [ahead]
            while not ends[ahead].all():
                rank = np.unique(rank * (rank.max() + 1) + rank[ahead], return_inverse=True)[1]
                ahead = ahead[ahead]
                pointers.append(ahead)
            behind = np.where(self.target < 0, NEVER, np.arange(4) * len(nodes) + rank[self.target])
            better = np.where(ends, 4, behind.argmin(1))
            if (better == choice).all():
                return choice, pointers
            choice = better

    def audits(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The edits of all blocks entered in ``states``: the block, node and letter of each."""
        choice, pointers = self.rank()
        start = 4 * self.begin + states
        length, last = np.zeros(len(start), int), start
        for level in reversed(range(len(pointers))):  # the furthest jumps that don't reach an end
            ahead = pointers[level][last]
            go = choice[ahead] < 4
            length, last = length + (go << level), np.where(go, ahead, last)
        length += choice[start] < 4
        block = np.repeat(np.arange(len(start)), length)
        step = np.arange(len(block)) - np.repeat(np.cumsum(length) - length, length)
        node = start[block]
        for level, pointer in enumerate(pointers):
            node = np.where(step >> level & 1, pointer[node], node)
        return block, node, choice[node]

    def exits(self) -> np.ndarray:
        """The state in which each block ends, for each state that it may begin in."""
        ahead = self.rank()[1][-1]
        return ahead[4 * self.begin[:, None] + np.arange(4)] % 4


class Turns:
    """The turns of a batch of blocks with their faults."""

    def __init__(self, batch: pa.RecordBatch):
        turns = batch.column("turns")
        self.sizes = np.array(turns.value_lengths(), dtype=int)
        flat = turns.flatten()
        self.number, self.role, self.text, earlier = (flat.field(i).to_pylist() for i in range(len(FIELDS)))
        seen: set[tuple] = set()
        self.fault = []
        at = 0
        for size in self.sizes:
            seen.clear()
            for i in range(at, at + size):
                turn = (self.role[i], self.text[i])
                left = self.text[i].strip(WHITE_SPACE)
                self.fault.append(
                    "blank" if not left else "duplicate" if earlier[i] or turn in seen
                    else "truncated" if left[-1] not in SENTENCE_END else ""
                )
                seen.add(turn)
            at += size
        fault = np.array(self.fault, dtype=object)
        self.must_go, self.cut = (fault == "blank") | (fault == "duplicate"), fault == "truncated"
        self.code = np.array([ROLES.get(role[:1], 3) for role in self.role], dtype=int)

    def graph(self, after: np.ndarray) -> Graph:
        return Graph(self.code, self.must_go, self.cut, self.sizes, after)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repairs blocks that know the state they begin in and the costs behind them."""
    names = [field.split()[0] for field in _PIECES.split(", ")[:14]]
    turn = pa.struct([("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
    kinds = [pa.int64(), pa.int64(), pa.string(), *[pa.int64()] * 8, pa.string(), pa.string(), pa.list_(turn)]
    for batch in batches:
        turns = Turns(batch)
        after, entry = np.array(batch.column("after").to_pylist()).reshape(-1, 4), batch.column("entry").to_numpy()
        graph = turns.graph(after)
        block, node, letter = graph.audits(entry)
        row, state = node // 4, node % 4
        place = row - block  # turns lie one row closer for each block before theirs
        made = [[] for _ in turns.sizes]
        cost = np.zeros(len(turns.sizes), int)
        price = np.array([DELETE, INSERT, 0, REROLE])[letter] + np.where(letter >= 2, graph.stay[row], 0)
        np.add.at(cost, block, price)
        for b, i, edit, role in zip(block.tolist(), place.tolist(), letter.tolist(), EXPECTED_ROLE[EXPECTED[state]].tolist()):
            old = edit != 1
            made[b].append((LETTERS[edit], role if edit in (1, 3) else turns.role[i], turns.text[i] if old else ""))
        rows, at = [], 0
        for b, (conv, number) in enumerate(zip(batch.column("conv_id").to_pylist(), batch.column("block").to_pylist())):
            own = slice(at, at + turns.sizes[b])
            at = own.stop
            faults, initials = turns.fault[own], [role[:1] for role in turns.role[own]]
            numbers = {n for n in turns.number[own] if n != NULLS_FIRST}
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            rows.append((
                conv, number, "".join(edit for edit, _, _ in made[b]), int(cost[b]), *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
                illegal, len(numbers), min(numbers, default=None), max(numbers, default=None), initials[0], initials[-1],
                [dict(zip(("edit", "role", "text"), t)) for t in made[b]],
            ))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def _block_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least costs of a block from each state (rows) to each state (columns)."""
    for batch in batches:
        turns = Turns(batch)
        ends = [np.tile(np.where(np.arange(4) == state, 0, NEVER), (len(turns.sizes), 1)) for state in range(4)]
        graphs = [turns.graph(after) for after in ends]
        costs = np.stack([graph.cost[graph.begin] for graph in graphs], 2).reshape(-1, 16)
        yield _with(batch, "costs", costs)


def _block_exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        after = np.array(batch.column("after").to_pylist()).reshape(-1, 4)
        yield _with(batch, "exits", Turns(batch).graph(after).exits())


def _with(batch: pa.RecordBatch, name: str, values: np.ndarray) -> pa.RecordBatch:
    lists = pa.array(values.tolist(), pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("block"), lists], names=["conv_id", "block", name])


def _costs_after(blocks: pd.DataFrame) -> pd.DataFrame:
    """The costs behind each block of a chat, from its last block to its first."""
    blocks = blocks.sort_values("block", ascending=False)
    after, out = np.array(ACCEPTED), []
    for costs in blocks["costs"]:
        out.append(after.tolist())
        after = (np.reshape(costs, (4, 4)) + after).min(1)
    return blocks[["conv_id", "block"]].assign(after=out)


def _entries(blocks: pd.DataFrame) -> pd.DataFrame:
    """The state in which each block of a chat begins."""
    blocks = blocks.sort_values("block")
    state, out = 0, []
    for exits in blocks["exits"]:
        out.append(state)
        state = exits[state]
    return blocks[["conv_id", "block"]].assign(entry=out)


def repair_turns(messages: DataFrame) -> DataFrame:
    """The repaired turns of ``messages`` (``conv_id``, ``turn``, ``role``, ``text``) in blocks.

    A block has ``turns``, an array of ``edit``, ``role`` and ``text`` that also lists deleted turns,
    and figures that :func:`repair_report` adds up."""
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    rows = messages.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"), turn_order().alias("at"), role, text)
    keys = ["conv_id", "block"]
    spans = F.min(turn_block()).alias("first_block"), F.max(turn_block()).alias("last_block")
    long = rows.groupBy("conv_id").agg(*spans).where("first_block < last_block").select("conv_id")
    if long.isEmpty():
        blocks = turn_blocks(rows.withColumn("earlier", F.lit(False)), FIELDS).withColumn("entry", F.lit(0))
        blocks = blocks.withColumn("after", F.array(*map(F.lit, ACCEPTED)))
    else:
        # Turns that repeat one of an earlier block; those within a block show there.
        turn = F.xxhash64("role", "text"), F.xxhash64(F.lit(1), "role", "text")
        hashed = rows.withColumns({"h1": turn[0], "h2": turn[1]})
        same = ["conv_id", "h1", "h2"]
        again = hashed.groupBy(*same).agg(*spans).where("first_block < last_block").drop("last_block")
        rows = hashed.join(again, same, "left").withColumn("earlier", F.coalesce(turn_block() > F.col("first_block"), F.lit(False)))
        blocks = stored(turn_blocks(rows, FIELDS), "turn-blocks")
        parts = blocks.join(long, "conv_id", "left_semi")
        costs = parts.mapInArrow(_block_costs, "conv_id long, block long, costs array<long>")
        after = stored(costs.groupBy("conv_id").applyInPandas(_costs_after, "conv_id long, block long, after array<long>"), "block-costs")
        exits = parts.join(after, keys).mapInArrow(_block_exits, "conv_id long, block long, exits array<long>")
        entries = exits.groupBy("conv_id").applyInPandas(_entries, "conv_id long, block long, entry long")
        blocks = blocks.join(after, keys, "left").join(entries, keys, "left")
        blocks = blocks.withColumns({"after": F.coalesce("after", F.array(*map(F.lit, ACCEPTED))), "entry": F.coalesce("entry", F.lit(0))})
    return blocks.mapInArrow(_repaired, _PIECES)


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row for each chat of :func:`repair_turns`: ``gaps``, the turn numbers missing between its
    first and last; how many turns are ``blank``, ``duplicate`` or ``truncated``, by their first fault;
    ``illegal``, the neighbours that may not follow each other; and ``cost`` and ``audit`` of its repair."""
    piece = F.struct("block", "audit", "first", "final")
    sums = ["blank", "duplicate", "truncated", "illegal", "cost"]
    chats = repaired.groupBy("conv_id").agg(
        *(F.sum(c).alias(c) for c in sums), F.sort_array(F.collect_list(piece)).alias("pieces"),
        (F.max("most") - F.min("least") + 1 - F.sum("numbers")).alias("gaps"),
    )
    seams = F.zip_with(
        F.slice("pieces", F.lit(1), F.size("pieces") - 1), F.slice("pieces", F.lit(2), F.size("pieces")),
        lambda one, two: F.concat(one["final"], two["first"]).isin("su", "ua", "au"),
    )
    illegal = F.col("illegal") + F.size(F.filter(seams, lambda legal: ~legal))
    audit = F.array_join("pieces.audit", "")
    return chats.select("conv_id", F.coalesce("gaps", F.lit(0)).alias("gaps"), *sums[:3], illegal.alias("illegal"), "cost", audit.alias("audit"))
