"""Exact Jaccard join of documents on their word shingles, and the groups that it links.

Two documents link when their shingle sets have a Jaccard similarity of at least ``percent``
per cent. The join keeps a token-group matrix:

1. Documents with equal sets form a class; one text stands for it from here on.
2. Similar classes share a group: those with the same smallest hash, in groups of about
   ``GROUP_SETS``.
3. The matrix holds, for each group, the union of its sets' rarest tokens. Sets that link share
   at least ``SHARED`` of these, so two groups with fewer in common can't hold a link.
4. First, each group is opened by itself and with the first group of its tokens. That joins up
   crowds such as pages made from one template, of which any two link, in work that grows with their
   number and not with its square.
5. Then each group is parted in two: the sets that are connected with most of it, and the others. Parts
   are opened where they qualify. Two that are connected need no comparison, so a token that only
   they have is left out.

Texts that share a passage qualify too, though most are far from a link. So before groups are opened,
which takes all tokens of their sets, the parity bits of the sets (:func:`parity_bits`) tell whether any
two of them can link at all.

"Rarest" is by the cell of a count sketch of the whole corpus. The order only has to be the same
everywhere, so a full sketch makes more groups qualify and never loses a link. Each opened pair
of groups reports a spanning forest of its links, not every pair.

Defined cases: a text with fewer words than a shingle counts as one shingle; one without words,
or null, has none and links with nothing. Rows without an id take no part. Rows that repeat an
id with another text have links of their own; repeated rows count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.inputs import stored, table, text_key, texts
from feedpulse.llm.words import hash_runs, hash_words, mix, multipliers, split_words

GROUP_SETS = 128
SHARED = 4
CELL_BITS = 22  # cells of the count sketch
BLOCK_BITS = 18  # cells merged by one group
FLUSH_TOKENS = 4_000_000
SLAB = 32_768  # tokens compared at a time


def shingle_set(text: str, size: int) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles, A-Z in lower case."""
    hashes = hash_words([w.lower() for w in split_words(text)])
    size = min(size, len(hashes))
    return np.unique(hash_runs(hashes, multipliers(size, 100 + size))) if size else hashes


def parity_bits(tokens: np.ndarray) -> np.ndarray:
    """For each of at least ``len(tokens)`` cells whether it holds an odd number of the tokens.

    A token that only one of two sets has changes one cell, so the sets differ in at least as many
    tokens as their bits do. Both halves of the bits, combined by XOR, are the bits for half as many cells."""
    cells = max(64, 1 << (len(tokens) - 1).bit_length())
    odd = np.bincount((tokens & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view("<u8")


def may_link(one: list[tuple[int, np.ndarray]], two: list[tuple[int, np.ndarray]], percent: int) -> bool:
    """Whether a set of ``one`` can link with a set of ``two``, by their sizes and parity bits. Sets
    that do link are always found."""

    def folded(bits: np.ndarray, words: int) -> np.ndarray:
        return np.bitwise_xor.reduce(bits.reshape(len(bits), -1, words), axis=1)

    alike: dict[int, list[tuple[int, np.ndarray]]] = {}
    for n, bits in two:
        alike.setdefault(len(bits), []).append((n, bits))
    others = [(np.array([n for n, _ in sets]), np.stack([bits for _, bits in sets])) for sets in alike.values()]
    for n, bits in one:
        for sizes, rows in others:
            words = min(len(bits), rows.shape[1])
            apart = np.bitwise_count(folded(bits[None], words) ^ folded(rows, words)).sum(axis=1, dtype=np.int64)
            apart = np.maximum(apart, abs(sizes - n))
            if ((100 + percent) * apart <= (100 - percent) * (sizes + n)).any():
                return True
    return False


def _counts(tokens: list[np.ndarray]) -> Iterator[tuple[int, bytes]]:
    cells = np.concatenate(tokens) >> np.uint64(64 - CELL_BITS)
    counts = np.bincount(cells.astype(np.int64), minlength=1 << CELL_BITS).astype("<u4")
    for block, part in enumerate(counts.reshape(-1, 1 << BLOCK_BITS)):
        yield block, zstandard.compress(part.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    total = np.zeros(1 << BLOCK_BITS)
    for data in rows["cells"]:
        planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
        total += np.ascontiguousarray(planes.T).view("<u4").ravel()
    rank = np.minimum(8 * np.log2(total + 1), 255).astype(np.uint8)
    return pd.DataFrame({"block": [key[0]], "ranks": [rank.tobytes()]})


def describe_sets(docs: DataFrame, size: int) -> tuple[DataFrame, np.ndarray]:
    """One row a document (``doc_id``, ``text_id``, set size ``n``, a 128-bit signature of the set,
    its smallest hash ``low`` and its ``parity`` bits), and the corpus-wide frequency rank of every
    sketch cell."""
    schema = "doc_id long, text_id long, n int, s1 long, s2 long, low long, parity binary, block int, cells binary"
    second = multipliers(1, 5)[0]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            rows = [(None, None, None, None, None, None, None, *x) for x in _counts(held)]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

        kinds = [pa.int64(), pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.binary(), pa.int32(), pa.binary()]
        names = ["doc_id", "text_id", "n", "s1", "s2", "low", "parity", "block", "cells"]
        held, count = [], 0
        for batch in batches:
            rows = []
            ids = zip(batch.column("doc_id").to_pylist(), batch.column("text_id").to_pylist())
            for (doc_id, text_id), text in zip(ids, batch.column("text")):
                tokens = shingle_set(text.as_py(), size)
                sums = np.array([tokens.sum(), mix(tokens * second).sum()], np.uint64).view(np.int64)
                low = tokens[:1].view(np.int64).tolist() or [0]
                parity = parity_bits(tokens).tobytes()
                rows.append((doc_id, text_id, len(tokens), int(sums[0]), int(sums[1]), low[0], parity, None, None))
                held.append(tokens)
                count += len(tokens)
                if count >= FLUSH_TOKENS:
                    yield counted()
                    held, count = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)
        if count:
            yield counted()

    both = stored(docs.mapInArrow(describe, schema), "shingle-sets")
    ranks = np.zeros((1 << (CELL_BITS - BLOCK_BITS), 1 << BLOCK_BITS), np.uint8)
    sketches = both.where(F.col("block").isNotNull()).select("block", "cells")
    for row in sketches.groupBy("block").applyInPandas(_merge, "block int, ranks binary").toLocalIterator():
        ranks[row["block"]] = np.frombuffer(row["ranks"], np.uint8)
    return both.where(F.col("block").isNull()).drop("block", "cells"), ranks.ravel()


def rare_tokens(tokens: np.ndarray, ranks: np.ndarray, percent: int) -> np.ndarray:
    """The rarest tokens of a set: so many that linked sets share ``SHARED`` of them."""
    count = len(tokens) - -(-percent * len(tokens) // 100) + SHARED
    order = np.argsort(ranks[tokens >> np.uint64(64 - CELL_BITS)], kind="stable")
    return tokens[order[:count]]


def _token_lists(docs: DataFrame, pick) -> DataFrame:
    """``text_id`` and ``tokens``, what ``pick`` makes of each text."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [pick(text.as_py()).view(np.int64) for text in batch.column("text")]
            ends = np.cumsum([0, *map(len, rows)])
            flat = pa.array(np.concatenate(rows) if rows else np.zeros(0, np.int64))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([batch.column("text_id"), lists], names=["text_id", "tokens"])

    return docs.select("text_id", "text").mapInArrow(listed, "text_id long, tokens array<long>")


def _incidence(sets: list[np.ndarray], begin: int, end: int) -> np.ndarray:
    out = np.zeros((len(sets), end - begin), np.float32)
    for row, tokens in enumerate(sets):
        out[row, tokens[(tokens >= begin) & (tokens < end)] - begin] = 1
    return out


def linked_roots(ids: list[int], sets: list[np.ndarray], split: int, percent: int) -> list[tuple[int, int]]:
    """Links between the sets before and from ``split`` on (among all, if it is 0), as a
    forest: each linked id with the smallest id that it is connected to."""
    left, right = (sets[:split], sets[split:]) if split else (sets, sets)
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    places = np.split(flat, np.cumsum([len(s) for s in sets])[:-1])
    a, b = (places[:split], places[split:]) if split else (places, places)
    common = np.zeros((len(a), len(b)), np.float64)
    for begin in range(0, len(names), SLAB):
        end = min(begin + SLAB, len(names))
        common += _incidence(a, begin, end) @ _incidence(b, begin, end).T
    union = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right]) - common
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, j in np.argwhere(100 * common >= percent * union):
        x, y = find(i), find(j + split)
        if x != y:
            lo, hi = sorted((x, y), key=lambda k: ids[k])
            root[hi] = lo
    return [(ids[i], ids[find(i)]) for i in range(len(sets)) if find(i) != i]


def _named_groups(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``sets`` in the groups that ``pairs`` names."""
    wanted = pairs.select(F.col("a").alias("g")).union(pairs.where("b is not null").select("b")).distinct()
    return sets.join(wanted, "g")


def _with_members(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """``pairs`` with the ``members`` of both groups, as ``one`` and ``two``."""
    one = groups.select(F.col("g").alias("a"), F.col("members").alias("one"))
    two = groups.select(F.col("g").alias("b"), F.col("members").alias("two"))
    return pairs.join(one, "a").join(two, "b", "left")


def _possible_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` of groups in which two sets can link. Where ``b`` is null, both are of one group."""

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def members(group: pa.ListScalar) -> list[tuple[int, np.ndarray]]:
            return [(m["n"], np.frombuffer(m["parity"], "<u8")) for m in group.as_py()]

        def linkable(one: pa.ListScalar, two: pa.ListScalar) -> bool:
            sets = members(one)
            if two.is_valid:
                return may_link(sets, members(two), percent)
            return any(may_link([x], sets[i:], percent) for i, x in enumerate(sets[:-1], 1))

        for batch in batches:
            kept = [linkable(one, two) for one, two in zip(batch.column("one"), batch.column("two"))]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    # Different sets may have the same bits, so each comes with its id.
    member = F.struct("text_id", "n", "parity")
    groups = _named_groups(pairs, sets).groupBy("g").agg(F.collect_set(member).alias("members"))
    return _with_members(pairs, groups).select("a", "b", "one", "two").mapInArrow(possible, "a long, b long")


def _open_groups(pairs: DataFrame, percent: int) -> DataFrame:
    """``u`` and ``v``: the links found in pairs of groups. A row holds the members of both
    groups; the second is null where a group is compared with itself."""

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links: list[tuple[int, int]] = []
            for one, two in zip(batch.column("one"), batch.column("two")):
                members = [*one.values, *(two.values if two.is_valid else ())]
                ids = [m["text_id"].as_py() for m in members]
                sets = [m["tokens"].values.to_numpy() for m in members]
                links += linked_roots(ids, sets, len(one.values) if two.is_valid else 0, percent)
            u, v = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], names=["u", "v"])

    return pairs.select("one", "two").mapInArrow(opened, "u long, v long")


def connect(links: DataFrame) -> DataFrame:
    """``u`` and ``root``: for every id in the links ``u``-``v``, the smallest id reachable.

    Rounds of large-star and small-star steps: each hangs neighbours on a smaller one, until
    every tree is a star. A round's links are stored, so a lost executor costs one round."""

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            edges = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        hung = edges.join(least, "u")
        if larger:
            return hung.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        moved = hung.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges = stored(edges, "links")
    before, now = None, state(edges)
    while before != now:
        edges = stored(star(star(edges, True).where("u <> v"), False), "links")
        before, now = now, state(edges)
    return edges.withColumnRenamed("v", "root")


def text_ids(docs: DataFrame) -> Column:
    """A number for each distinct pair of id and text."""
    return F.xxhash64(docs["doc_id"].cast("long"), text_key(docs))


def _opened_links(docs: DataFrame, sets: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The links in groups of ``sets`` (``text_id``, ``g``, ``n``, ``parity``) that ``pairs`` (``a``, ``b``)
    names. Where ``b`` is null the group is compared with itself."""
    pairs = stored(_possible_pairs(pairs, sets, percent), "possible-pairs")
    members = _named_groups(pairs, sets).select("text_id", "g")
    full = _token_lists(docs.join(members.select("text_id").distinct(), "text_id", "left_semi"), lambda text: shingle_set(text, size))
    # Equal rows have one text_id and equal tokens.
    groups = full.join(members, "text_id").groupBy("g").agg(F.collect_set(F.struct("text_id", "tokens")).alias("members"))
    return stored(_open_groups(_with_members(pairs, stored(groups, "groups")), percent), "group-links")


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """For each document: ``doc_id``, ``text_id`` (:func:`text_ids`), ``n_shingles`` and ``component_id``, the smallest id that it reaches by links."""
    if not 80 <= percent <= 99:
        # Below 80 per cent, linked sets may share fewer than SHARED tokens.
        raise ValueError("percent must lie between 80 and 99")
    docs = texts(docs)
    docs = docs.withColumn("text_id", text_ids(docs))
    spark = docs.sparkSession
    described, ranks = describe_sets(docs, size)
    ranks = spark.sparkContext.broadcast(ranks)
    same = ["n", "s1", "s2"]
    classes = described.where("n > 0").groupBy(*same).agg(
        F.min("text_id").alias("rep"), F.first("low").alias("low"), F.first("parity").alias("parity")
    )
    crowds = classes.groupBy("low").agg(F.count("*").alias("sets")).where(F.col("sets") > GROUP_SETS)
    part = F.pmod(F.xxhash64("s1", "s2"), F.ceil(F.coalesce("sets", F.lit(1)) / GROUP_SETS).cast("long"))
    classes = stored(
        classes.join(crowds, "low", "left").select(*same, "rep", "parity", F.xxhash64("low", part).alias("g")), "classes"
    )

    # Smaller sets link with no other: one token apart is already too far.
    near = classes.where(F.col("n") >= percent // (100 - percent)).select(F.col("rep").alias("text_id"), "g", "n", "parity")
    rare = _token_lists(docs, lambda text: rare_tokens(shingle_set(text, size), ranks.value, percent))
    rare = stored(rare.join(near.select("text_id", "g"), "text_id"), "rare-tokens")

    # Each group by itself and with the first one of its tokens.
    entries = rare.select("g", F.explode("tokens").alias("token"))
    first = entries.groupBy("token").agg(F.min("g").alias("a"), F.max("g").alias("last")).where("a < last").drop("last")
    led = entries.join(first, "token").where("g > a").groupBy("a", F.col("g").alias("b")).agg(F.count("*").alias("shared"))
    led = led.where(F.col("shared") >= SHARED).select("a", "b")
    crowded = near.groupBy("g").agg(F.count("*").alias("sets")).where("sets > 1").select(F.col("g").alias("a"), F.lit(None).cast("long").alias("b"))
    links = _opened_links(docs, near, stored(led.union(crowded), "first-pairs"), size, percent)

    # All other groups that qualify, unless they are connected.
    joined = connect(links).select(F.col("u").alias("text_id"), "root")
    count = lambda *keys: F.count("*").over(Window.partitionBy(*keys))
    split = near.join(joined, "text_id", "left").withColumn("root", F.coalesce("root", "text_id"))
    split = split.withColumn("most", 2 * count("g", "root") > count("g"))
    part = F.xxhash64("g", "most")
    # The others have no root in common; their part counts as connected with no other.
    root = F.when(F.col("most"), F.col("root")).otherwise(part)
    split = stored(split.select("text_id", part.alias("g"), F.col("g").alias("old"), root.alias("root"), "n", "parity"), "split-groups")
    entries = rare.drop("g").join(split, "text_id").select("g", "old", "root", F.explode("tokens").alias("token"))
    spread = entries.groupBy("token").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most").select("token")
    matrix = entries.join(spread, "token").groupBy("token").agg(F.collect_set(F.struct("g", "old", "root")).alias("groups"))
    new = lambda g: (g["g"] > F.col("one.g")) & (g["root"] != F.col("one.root")) & (g["old"] != F.col("one.old"))
    qualified = (
        matrix.select("groups", F.explode("groups").alias("one"))
        .select(F.col("one.g").alias("a"), F.explode(F.filter("groups", new)).alias("two"))
        .groupBy("a", F.col("two.g").alias("b"))
        .agg(F.count("*").alias("shared"))
        .where(F.col("shared") >= SHARED)
        .select("a", "b")
    )
    more = _opened_links(docs, split, stored(qualified, "qualified-groups"), size, percent)

    roots = connect(joined.withColumnsRenamed({"text_id": "u", "root": "v"}).union(more)).select(F.col("u").alias("rep"), "root")
    found = classes.join(roots, "rep", "left").select(*same, F.coalesce("root", "rep").alias("root"))
    # A document without shingles is a component of its own.
    rows = described.join(found, same, "left").withColumn("root", F.coalesce("root", "text_id"))
    rows = rows.groupBy("doc_id", "text_id", "root").agg(F.max("n").cast("long").alias("n_shingles"))
    least = rows.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(least, "root").select("doc_id", "text_id", "n_shingles", "component_id")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(table(spark, data_dir, "documents"), size=3, percent=90).drop("text_id")
