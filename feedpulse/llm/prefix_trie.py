"""The prefix trie of a chat corpus, from vertical bitmaps.

Chats that begin with the same turns share a path from the root, so the trie shows how much of a
corpus is repeated openings, and how much computation a prefix cache saves. It is built in shards:

1. A shard holds up to ``SHARD_BLOCKS`` conversations (or blocks of ``BLOCK_TURNS`` turns of
   longer ones). For each position and turn, a bitmap marks those that have the turn there.
2. The shard's nodes are found depth first. The bitmap of a node's members, cut with that of the
   turn that follows in its first member, gives a child; what the cut leaves gives the next one.
   Its bits count the child's members, and those without a further turn end there.
3. Nodes of different shards are the same where all turns up to them are. A 128-bit hash of the
   path tells, and counts add up.
4. A node belongs to its smallest member, whose own nodes form the end of its path. Sums over
   a subtree follow from the sums of these ends, one for each member, without walking the trie.

Defined cases: turns go by ``turn``, rows without one first, those with equal ones by hash. Null
roles and texts count as empty. Rows without a conversation take no part. Repeated rows are
turns of their own. Without conversations there is no node, not even the root.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.inputs import stored
from feedpulse.llm.turns import turn_blocks, turn_order

SHARD_BLOCKS = 2_048
CHAIN = 1_000  # depths of a path that are summed together

_SHARD_NODES = (
    "k1 long, k2 long, p1 long, p2 long, depth long, chars long, conv_id long, members array<long>, ends array<long>"
)


def _xor(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))


def conversation_paths(turns: DataFrame) -> DataFrame:
    """Blocks of turns with the hashes that lead to their nodes.

    A path's hash is the exclusive or of a hash for each turn and its depth. ``h1`` and ``h2``
    hold those of the block's turns, ``e1`` and ``e2`` those of all turns before it, ``before``
    their number, and ``last`` whether the conversation ends with the block."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), turn_order().alias("at"),
        F.xxhash64(F.lit(1), role, text).alias("h1"), F.xxhash64(F.lit(2), role, text).alias("h2"),
        F.char_length(text).cast("long").alias("chars"),
    )
    blocks = stored(turn_blocks(rows, ["at", "h1", "h2", "chars"]), "turn-blocks")
    nothing = F.lit(0).cast("long")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    count = F.count("*").over(Window.partitionBy("conv_id"))
    # Only long conversations have several blocks; the others need none of this.
    several = blocks.select("conv_id", "block", F.size("turns").cast("long").alias("n")).withColumn("blocks", count).where("blocks > 1")
    several = several.select(
        "conv_id", "block", F.coalesce(F.sum("n").over(earlier), nothing).alias("before"),
        F.lead("block").over(Window.partitionBy("conv_id").orderBy("block")).isNull().alias("last"),
    )
    hashed = lambda name: F.transform("turns", lambda turn, i: F.xxhash64(turn[name], F.coalesce("before", nothing) + i))
    placed = blocks.join(several, ["conv_id", "block"], "left").select(
        "conv_id", "block", F.coalesce("before", nothing).alias("before"), F.coalesce("last", F.lit(True)).alias("last"),
        hashed("h1").alias("h1"), hashed("h2").alias("h2"), F.col("turns.chars").alias("chars"),
    )
    entries = placed.where("before > 0 or not last").select("conv_id", "block", _xor(F.col("h1")).alias("e1"), _xor(F.col("h2")).alias("e2"))
    entries = entries.select("conv_id", "block", F.bit_xor("e1").over(earlier).alias("e1"), F.bit_xor("e2").over(earlier).alias("e2"))
    return placed.join(entries, ["conv_id", "block"], "left").withColumns({e: F.coalesce(e, nothing) for e in ("e1", "e2")})


def _paths(blocks: pa.Table) -> list[list[tuple]]:
    """For each block, the hashes of the node it enters at and of those that its turns lead to."""
    out = []
    for *entry, one, two in zip(*(blocks[c] for c in ("e1", "e2", "h1", "h2"))):
        halves = [np.bitwise_xor.accumulate(np.append(e.as_py(), h.values.to_numpy())) for e, h in zip(entry, (one, two))]
        out.append(list(zip(*(half.tolist() for half in halves))))
    return out


def _members(bits: int) -> list[int]:
    """Places of the bits that are set."""
    if bits.bit_count() < 16:
        found = []
        while bits:
            low = bits & -bits
            found.append(low.bit_length() - 1)
            bits ^= low
        return found
    data = np.frombuffer(bits.to_bytes(bits.bit_length() // 8 + 1, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(data, bitorder="little")).tolist()


def shard_nodes(blocks: pa.Table) -> list[tuple]:
    """The trie's nodes in one shard, whose blocks ascend by conversation."""
    paths = _paths(blocks)
    convs, before, last = (blocks[c].to_pylist() for c in ("conv_id", "before", "last"))
    chars = [c.values.to_pylist() for c in blocks["chars"]]
    turns = [list(zip(one.values.to_pylist(), two.values.to_pylist())) for one, two in zip(blocks["h1"], blocks["h2"])]
    bitmaps: dict[tuple, int] = defaultdict(int)  # the blocks that have a turn at a position; its hash tells both
    ended: dict[tuple, int] = defaultdict(int)  # those that end at a depth, or go on in another block
    entries: dict[tuple, int] = defaultdict(int)
    for i, own in enumerate(turns):
        for turn in own:
            bitmaps[turn] |= 1 << i
        ended[before[i] + len(own), last[i]] |= 1 << i
        entries[before[i], paths[i][0]] |= 1 << i
    out = []

    def add(members: int, depth: int, parent: tuple | None, i: int) -> None:
        place = depth - before[i]
        key = paths[i][place]
        ends = members & ended[depth, True]
        held = [convs[j] for j in _members(members)]
        out.append((*key, *(parent or (None, None)), depth, chars[i][place - 1] if place else 0, held[0], held, [convs[j] for j in _members(ends)]))

    for (depth, _), members in entries.items():
        if depth == 0:
            add(members, 0, None, (members & -members).bit_length() - 1)
        stack = [(members, depth)]
        while stack:
            members, depth = stack.pop()
            left = members & ~(ended[depth, True] | ended[depth, False])
            while left:
                i = (left & -left).bit_length() - 1
                child = left & bitmaps[turns[i][depth - before[i]]]
                left ^= child
                add(child, depth + 1, paths[i][depth - before[i]], i)
                stack.append((child, depth + 1))
    return out


def _find_nodes(paths: DataFrame) -> DataFrame:
    schema = pa.schema([(n, pa.list_(pa.int64()) if n in ("members", "ends") else pa.int64()) for n in (f.split()[0] for f in _SHARD_NODES.split(", "))])

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, SHARD_BLOCKS):
                found = shard_nodes(pa.Table.from_batches([batch.slice(begin, SHARD_BLOCKS)]))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), schema.types)], schema=schema)

    return paths.mapInArrow(nodes, _SHARD_NODES)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes, and where conversations end.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``conversations`` may name more
    ``conv_id`` than have turns; those end at the root. Nodes have ``conv_id``, their smallest
    member, which names them together with their ``depth``; ``parent_conv_id``; ``n_convs``, their
    members; ``n_children``; ``n_leaves``, the childless nodes of their subtree; and
    ``saved_tokens``, the characters that needn't be read again in it: those of each node's last
    turn, for every member but one. The second table has ``node_conv_id`` and ``depth`` of the node
    that each ``conv_id`` ends at."""
    paths = conversation_paths(turns)
    if conversations is not None:
        ids = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        paths = paths.join(ids, "conv_id", "full")
        empty = F.array().cast("array<long>")
        paths = paths.withColumns(
            {c: F.coalesce(c, F.lit(0).cast("long")) for c in ("before", "e1", "e2")}
            | {c: F.coalesce(c, empty) for c in ("h1", "h2", "chars")} | {"last": F.coalesce("last", F.lit(True))}
        )
    ordered = paths.repartitionByRange("before", "conv_id").sortWithinPartitions("before", "conv_id")
    local = stored(_find_nodes(ordered), "shard-nodes")

    key = ["k1", "k2", "depth"]
    nodes = local.groupBy(*key, "p1", "p2").agg(
        F.min("conv_id").alias("conv_id"), F.sum(F.size("members")).alias("n_convs"), F.first("chars").alias("chars")
    )
    nodes = stored(nodes, "trie-nodes")
    children = nodes.where("depth > 0").groupBy("p1", "p2", (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    children = children.withColumnsRenamed({"p1": "k1", "p2": "k2"})
    parents = nodes.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    none = F.lit(0).cast("long")
    nodes = nodes.join(children, key, "left").join(parents, ["p1", "p2", "depth"], "left").select(
        *key, "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", none).alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"), F.col("n_children").isNull().cast("long").alias("leaf"),
    )

    # From each node to the end of its owner's path: whole chains of depths, then the rest of one.
    nodes = nodes.withColumn("chain", F.floor(F.col("depth") / CHAIN))
    sums = ["saved", "leaf"]
    chains = nodes.groupBy("conv_id", "chain").agg(*(F.sum(c).alias(c) for c in sums))
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("chain")).rowsBetween(Window.unboundedPreceding, -1)
    chains = chains.select("conv_id", "chain", *(F.coalesce(F.sum(c).over(deeper), none).alias(f"{c}_after") for c in sums))
    rest = Window.partitionBy("conv_id", "chain").orderBy(F.desc("depth"))
    own = nodes.join(chains, ["conv_id", "chain"])
    own = stored(own.withColumns({c: F.sum(c).over(rest) + F.col(f"{c}_after") for c in sums}), "own-paths")

    # Every other member of a node brings all that it owns, which lies below.
    owned = nodes.groupBy(F.col("conv_id").alias("member")).agg(*(F.sum(c).alias(f"{c}_below") for c in sums))
    members = local.select(*key, F.explode("members").alias("member"))
    below = members.join(owned, "member").groupBy(*key).agg(*(F.sum(f"{c}_below").alias(f"{c}_below") for c in sums))
    whole = owned.withColumnsRenamed({"member": "conv_id", "saved_below": "saved_whole", "leaf_below": "leaf_whole"})
    total = lambda c: F.col(c) + F.coalesce(f"{c}_below", none) - F.col(f"{c}_whole")
    trie = own.join(below, key, "left").join(whole, "conv_id").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", total("leaf").alias("n_leaves"), total("saved").alias("saved_tokens")
    )
    ends = local.where(F.size("ends") > 0).select(*key, F.explode("ends").alias("end"))
    ends = ends.join(own.select(*key, "conv_id"), key).select(F.col("conv_id").alias("node_conv_id"), "depth", F.col("end").alias("conv_id"))
    return trie, ends
