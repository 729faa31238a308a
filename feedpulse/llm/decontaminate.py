"""Detection of benchmark passages in documents, tolerant of substituted words.

A passage copied with a few words changed shares no long run of words with its source. Spaced
seeds find it all the same: each of a few fixed masks hashes some positions of a short span and
ignores the others. Equal hashes in a document and a benchmark item are joined, and every hit is
verified: some ``WINDOW_WORDS`` words around it must agree in all but ``SUBSTITUTED`` places.
The masks are chosen so that any such window has a hit.

Documents far outnumber benchmark items, so their hashes pass a Bloom filter of the benchmark's
first. The filter has a fixed size; a full one lets more hashes through to the join and loses
none.

Words are compared in lower case and without punctuation. Items shorter than a window match
only if all of their words do; items under ``LEAST_WORDS`` words are no evidence and match
nothing. Null texts hold no words, and rows without an id take no part.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.inputs import table, text_key
from feedpulse.llm.words import hash_words, mix, multipliers

WINDOW_WORDS = 13
SUBSTITUTED = 3
LEAST_WORDS = 6
# Positions that count are 1. Every pattern of 3 substitutions in 13 words leaves one mask a
# place where none of its positions is hit.
MASKS = ("111011", "110100101", "111000101")
FILTER_BITS = 24

_PLAIN = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def plain_words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").translate(_PLAIN).split()


def seed_hashes(words: np.ndarray) -> Iterator[np.ndarray]:
    """For each mask, a hash of the unmasked words at every place of the mask."""
    factors = multipliers(max(map(len, MASKS)), 23)
    for number, mask in enumerate(MASKS):
        count = max(0, len(words) - len(mask) + 1)
        total = np.full(count, number, np.uint64)
        for i, used in enumerate(mask):
            if used == "1":
                total += words[i : i + count] * factors[i]
        yield mix(total)


def _filter_bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low = np.uint64((1 << FILTER_BITS) - 1)
    return hashes & low, (hashes >> np.uint64(32)) & low


def _seeds(rows: DataFrame, known=None) -> DataFrame:
    """``seed``, ``id``, ``key``, ``at`` and ``near``: each seed's hash with the word hashes
    around it, from a window before the seed to a window after it (0 beyond the text)."""
    pad = WINDOW_WORDS
    schema = pa.schema(
        [("seed", pa.int64()), ("id", pa.int64()), ("key", pa.int64()), ("at", pa.int32()), ("near", pa.list_(pa.int64()))]
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], [], [], []]
            for row_id, key, text in zip(batch.column("id").to_pylist(), batch.column("key").to_pylist(), batch.column("text")):
                words = hash_words(plain_words(text.as_py()))
                if len(words) < LEAST_WORDS:
                    continue
                padded = np.concatenate([np.zeros(pad, np.uint64), words, np.zeros(2 * pad, np.uint64)]).view(np.int64)
                for hashes in seed_hashes(words):
                    at = np.arange(len(hashes))
                    if known is not None:
                        one, two = _filter_bits(hashes)
                        at = np.flatnonzero(known.value[one] & known.value[two])
                    for i in at.tolist():
                        for column, value in zip(columns, (hashes[i].astype(np.int64), row_id, key, i, padded[i : i + 3 * pad])):
                            column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return rows.mapInArrow(hashed, "seed long, id long, key long, at int, near array<long>")


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1 << FILTER_BITS, bool)
        for batch in batches:
            for bits in _filter_bits(batch.column("seed").to_numpy().view(np.uint64)):
                found[bits] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(found).tobytes()], pa.binary())], names=["bits"])

    out = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in seeds.select("seed").mapInArrow(marked, "bits binary").toLocalIterator():
        out |= np.frombuffer(row["bits"], np.uint8)
    return np.unpackbits(out).astype(bool)


def agreeing_words(one: np.ndarray, two: np.ndarray) -> int:
    """The most words that agree in a window of the aligned surroundings of a hit, or -1 if no
    window has enough. Around items shorter than a window, all words must agree."""
    item = np.flatnonzero(two)
    if len(item) < WINDOW_WORDS:
        return len(item) if (one[item] == two[item]).all() else -1
    same = np.cumsum(np.concatenate([[0], (one == two) & (two != 0)]))
    best = int((same[WINDOW_WORDS:] - same[:-WINDOW_WORDS]).max())
    return best if best >= WINDOW_WORDS - SUBSTITUTED else -1


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``start`` (the first verified hit's word), ``hits`` and ``agreeing``
    (most equal words in a window) for each document that holds a passage of an item; ``key``
    tells rows apart that repeat an id."""
    items = benchmark.where("item_id is not null").select(
        F.col("item_id").cast("long").alias("id"), text_key(benchmark).alias("key"), "text"
    )
    items = _seeds(items).select("seed", F.col("id").alias("item_id"), F.col("near").alias("item_near"))
    known = docs.sparkSession.sparkContext.broadcast(_seed_filter(items))
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), text_key(docs).alias("key"), "text")

    @F.arrow_udf("int")
    def agreeing(one: pa.Array, two: pa.Array) -> pa.Array:
        pairs = zip(one, two)
        return pa.array([agreeing_words(a.values.to_numpy(), b.values.to_numpy()) for a, b in pairs], pa.int32())

    return (
        _seeds(rows, known)
        .join(items, "seed")
        .withColumn("agreeing", agreeing("near", "item_near"))
        .where("agreeing > 0")
        .groupBy(F.col("id").alias("doc_id"), "key", "item_id")
        .agg(F.min("at").alias("start"), F.count("*").alias("hits"), F.max("agreeing").alias("agreeing"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold benchmark passages, with the items they are from."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")).drop("key")
