"""Removal of word windows that an earlier document already holds.

A window is ``size`` consecutive words of one document. Every word covered by a window that
also starts in a document with a smaller id is removed. Windows are judged on the input.

Most windows of a corpus occur once, so shipping them all to be grouped would move several
times the corpus. Two passes avoid that:

1. Every task sketches its windows as the cells they fall on in a count-min sketch. The
   sketches are merged range by range into one bit per cell: was it hit twice?
2. A second pass drops the windows with a cell hit once, since those are certainly unique.
   The rest are grouped exactly, by 96 bits of hash. The sketch only overestimates, so no
   repeated window is lost; a full sketch costs traffic, never results.

The merged sketch is broadcast; ``MAX_CELL_BITS`` bounds it to 64 MB. Copies inside one batch
are settled there, so a passage held by a third of the corpus reaches the grouping as one row
a batch, not one a document.

Defined cases: a null or empty text has no words. A row without an id keeps all its words and
takes none from others. Rows that repeat an id with another text are parts of one document: they
take no words from each other, and no window reaches from one into the next.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.inputs import table, text_key
from feedpulse.llm.words import hash_runs, hash_words, multipliers, split_words

WINDOW_WORDS = 13
DEPTH = 2  # rows of the sketch
MAX_CELL_BITS = 28  # at most 2**28 cells a row, one bit each when merged
BLOCK_BITS = 22  # cells merged by one group
FLUSH_WINDOWS = 4_000_000  # windows sketched at a time by a task


def _cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    return ((hashes * multipliers(DEPTH, 7)[row]) >> np.uint64(64 - bits)).astype(np.uint32)


def _pack(cells: np.ndarray) -> bytes:
    """Sorted cells as compressed gaps, byte planes apart so that the empty ones vanish."""
    gaps = np.diff(cells, prepend=np.uint32(0)).astype("<u4")
    return zstandard.compress(gaps.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(), dtype=np.uint32)


def _sketch(hashes: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    rows, blocks, data = [], [], []
    for row in range(DEPTH):
        cells = np.sort(_cells(hashes, row, bits))
        block = cells >> np.uint32(BLOCK_BITS)
        for part in np.split(cells, np.flatnonzero(np.diff(block)) + 1):
            if len(part):
                rows.append(row)
                blocks.append(int(part[0]) >> BLOCK_BITS)
                data.append(_pack(part & np.uint32((1 << BLOCK_BITS) - 1)))
    yield pa.RecordBatch.from_arrays(
        [pa.array(rows, pa.int32()), pa.array(blocks, pa.int32()), pa.array(data, pa.binary())],
        names=["row", "block", "cells"],
    )


def _merge(key: tuple, sketches: pd.DataFrame) -> pd.DataFrame:
    hits = np.zeros(1 << BLOCK_BITS, np.uint8)
    for data in sketches["cells"]:
        cells = _unpack(data)
        for more in (cells, cells[1:][cells[1:] == cells[:-1]]):
            hits[more] = np.minimum(hits[more], 1) + 1
    return pd.DataFrame({"row": [key[0]], "block": [key[1]], "bits": [np.packbits(hits > 1).tobytes()]})


def repeated_cells(docs: DataFrame, size: int) -> tuple[int, np.ndarray]:
    """The merged sketch: the number of cell bits, and for each row of the sketch a bitmap of
    the cells that were hit at least twice."""
    written = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MAX_CELL_BITS, max(BLOCK_BITS, math.ceil(math.log2(written + 1))))
    factors = multipliers(size, 13)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for text in batch.column("text"):
                held.append(hash_runs(hash_words(split_words(text.as_py())), factors))
                count += len(held[-1])
                if count >= FLUSH_WINDOWS:
                    yield from _sketch(np.concatenate(held), bits)
                    held, count = [], 0
        if count:
            yield from _sketch(np.concatenate(held), bits)

    merged = np.zeros((DEPTH, 1 << (bits - 3)), np.uint8)
    width = 1 << (BLOCK_BITS - 3)
    blocks = (
        docs.select("text")
        .mapInArrow(sketch, "row int, block int, cells binary")
        .groupBy("row", "block")
        .applyInPandas(_merge, "row int, block int, bits binary")
    )
    for part in blocks.toLocalIterator():
        start = part["block"] * width
        merged[part["row"], start : start + width] = np.frombuffer(part["bits"], np.uint8)
    return bits, merged


def _is_repeated(hashes: np.ndarray, bits: int, merged: np.ndarray) -> np.ndarray:
    out = np.ones(len(hashes), bool)
    for row in range(DEPTH):
        cell = _cells(hashes, row, bits)
        out &= (merged[row][cell >> np.uint32(3)] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1
    return out


def _runs(docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Consecutive starts of a document joined to (document, first start, count)."""
    order = np.lexsort((starts, docs))
    docs, starts = docs[order], starts[order]
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (starts[1:] > starts[:-1] + 1)
    first = np.flatnonzero(new)
    return docs[first], starts[first], np.diff(np.append(first, len(docs)))


def with_offsets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``offset``, the place of a row's first word in its document. It is 0 but where
    rows repeat an id; their texts follow each other, with room for as many words as they can have."""
    several = docs.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1").select("doc_id")
    if several.isEmpty():
        return docs.withColumn("offset", F.lit(0).cast("long"))
    words = (F.octet_length(F.coalesce("text", F.lit(""))) / 2 + 1).cast("long")
    parts = docs.join(several, "doc_id", "left_semi").select("doc_id", text_key(docs).alias("key"), words.alias("words")).distinct()
    earlier = Window.partitionBy("doc_id").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("doc_id").alias("part_id"), F.col("key").alias("part_key"), F.sum("words").over(earlier).alias("offset"))
    placed = docs.join(parts, (docs["doc_id"] == parts["part_id"]) & (text_key(docs) == parts["part_key"]), "left")
    return placed.select(*(docs[c] for c in docs.columns), F.coalesce("offset", F.lit(0)).alias("offset"))


def covered_runs(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id`` and ``runs``: for each document with windows of earlier documents, the runs
    of their starts, each as ``first start * 2**32 + count``. ``docs`` has the ``offset`` of
    :func:`with_offsets`."""
    docs = docs.where(F.col("doc_id").isNotNull())
    bits, merged = repeated_cells(docs, size)
    sketch = docs.sparkSession.sparkContext.broadcast(merged)
    factors, second = multipliers(size, 13), multipliers(size, 17)
    schema = pa.schema([("h1", pa.int64()), ("h2", pa.int32()), ("doc_id", pa.int64()), ("run", pa.int64())])

    def settle(rows: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        h1, h2, ids, starts = (np.concatenate(x) for x in zip(*rows))
        order = np.lexsort((ids, h2, h1))
        h1, h2, ids, starts = h1[order], h2[order], ids[order], starts[order]
        new = np.ones(len(h1), bool)
        new[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
        first_id = ids[np.flatnonzero(new)][np.cumsum(new) - 1]
        open_ = np.flatnonzero(ids == first_id)  # the others repeat a document of this batch
        known_ = np.flatnonzero(ids != first_id)
        open_ = open_[np.lexsort((starts[open_], ids[open_]))]  # rows of a document together compress well
        known = _runs(ids[known_], starts[known_])
        spread = known[0] * np.int64(1_000_003) + known[1]
        nothing = np.zeros(len(known[0]), np.int32)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([h1[open_].view(np.int64), spread])),
                pa.array(np.concatenate([h2[open_], nothing])),
                pa.array(np.concatenate([ids[open_], known[0]])),
                pa.array(np.concatenate([(starts[open_] << 32) + 1, -((known[1] << 32) + known[2])])),
            ],
            schema=schema,
        )

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, count = [], 0
            places = zip(batch.column("doc_id").to_pylist(), batch.column("offset").to_pylist())
            for (doc_id, offset), text in zip(places, batch.column("text")):
                hashed = hash_words(split_words(text.as_py()))
                h1 = hash_runs(hashed, factors)
                at = np.flatnonzero(_is_repeated(h1, bits, sketch.value))
                if len(at):
                    h2 = (hash_runs(hashed, second)[at] >> np.uint64(33)).astype(np.int32)
                    held.append((h1[at], h2, np.full(len(at), doc_id), at.astype(np.int64) + offset))
                    count += len(at)
                if count >= FLUSH_WINDOWS:
                    yield settle(held)
                    held, count = [], 0
            if held:
                yield settle(held)

    first = F.min("doc_id").over(Window.partitionBy("h1", "h2"))
    return (
        docs.mapInArrow(candidates, "h1 long, h2 int, doc_id long, run long")
        .withColumn("first", first)
        .where((F.col("run") < 0) | (F.col("doc_id") > F.col("first")))
        .groupBy("doc_id")
        .agg(F.collect_list(F.abs("run")).alias("runs"))
    )


def keep_words(words: list[bytes], runs: np.ndarray, size: int, offset: int = 0) -> list[bytes]:
    """The words that no window starting in one of the ``runs`` covers."""
    edges = np.zeros(len(words) + 1, np.int64)
    start, count = (runs >> 32) - offset, runs & 0xFFFFFFFF
    own = (start >= 0) & (start < len(words))
    start, count = start[own], count[own]
    np.add.at(edges, start, 1)
    np.add.at(edges, np.minimum(start + count + size - 1, len(words)), -1)
    kept = np.cumsum(edges[:-1]) == 0
    return [words[i] for i in np.flatnonzero(kept)]


def drop_repeated_windows(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words
    left joined by single spaces."""
    rows = with_offsets(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    runs = covered_runs(rows, size).withColumnRenamed("doc_id", "run_id")
    schema = "doc_id long, n_words long, n_removed long, kept binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, runs, offset in zip(batch.column("text"), batch.column("runs"), batch.column("offset").to_pylist()):
                words = left = split_words(text.as_py())
                if runs.is_valid:
                    left = keep_words(words, runs.values.to_numpy(), size, offset)
                total.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    return (
        rows.join(runs, rows["doc_id"] == runs["run_id"], "left")
        .select("doc_id", "text", "offset", "runs")
        .mapInArrow(cut, schema)
    )


def window_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without word windows of earlier ones: word counts and a digest of the rest."""
    left = drop_repeated_windows(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
