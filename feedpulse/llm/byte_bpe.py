"""Byte-level BPE encoding and decoding of whole texts.

Short texts are encoded in one piece. A long text is cut into chunks that overlap, so that
many tasks share it: each chunk is split into pre-tokens on its own, and neighbouring chunks
are stitched at the first pre-token start that both found in their overlap. From such a start
on, the split of the text no longer depends on where it began. Each chunk then encodes the
pre-tokens between its two stitches. A text with an overlap that has no common start (one
endless word, say) is encoded whole.

Decoding joins the tokens' bytes, so any text comes back exactly.

Defined cases: a null or empty text has no tokens. Repeated rows are encoded alike.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.inputs import stored, table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# How the vocabulary's makers split text before merging bytes.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 1_024
# A match this close to a chunk's end might differ if the text went on.
UNSURE_CHARS = 8


def read_ranks(path: str) -> bytes:
    """The vocabulary file's content: one base64 token and its rank a line."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(ranks: bytes) -> np.ndarray:
    rows = [line.split() for line in ranks.splitlines()]
    out = np.full(max(int(rank) for _, rank in rows) + 1, b"", dtype=object)
    for token, rank in rows:
        out[int(rank)] = base64.b64decode(token)
    return out


def _lists(rows: Iterable[list[int]]) -> pa.Array:
    # Packed row by row: a batch of Python integers would take ten times the memory.
    packed = [np.array(row, np.int32) for row in rows]
    ends = np.cumsum([0, *map(len, packed)])
    flat = np.concatenate(packed) if packed else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def encode_whole(text: Column, ranks) -> Column:
    """Token ids of a text encoded in one piece; ``ranks`` is a broadcast vocabulary."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks.value)
        return _lists(encoding.encode_ordinary(t.as_py() or "") for t in texts)

    return encode(text)


def pretoken_starts(chunk: str, begin: int = 0) -> list[int]:
    return [m.start() for m in regex.finditer(PATTERN, chunk, pos=begin)]


def _encode_chunks(texts: DataFrame, ranks, size: int, overlap: int) -> DataFrame:
    """``key`` and ``tokens`` of distinct long texts, null where chunks could not be stitched."""

    @F.arrow_udf("struct<head: array<int>, tail: array<int>>")
    def starts(chunks: pa.Array) -> pa.Array:
        heads, tails = [], []
        for chunk in chunks:
            chunk = chunk.as_py()
            found = np.array(pretoken_starts(chunk), np.int64)
            heads.append(found[(found > 0) & (found < overlap)].tolist())
            tails.append((found[(found >= size) & (found < len(chunk) - UNSURE_CHARS)] - size).tolist())
        return pa.StructArray.from_arrays([_lists(heads), _lists(tails)], names=["head", "tail"])

    @F.arrow_udf("array<int>")
    def encode(chunks: pa.Array, begins: pa.Array, ends: pa.Array) -> pa.Array:
        encoding, known, out = _encoding(ranks.value), {}, []
        for chunk, begin, end in zip(chunks.to_pylist(), begins.to_pylist(), ends.to_pylist()):
            tokens: list[int] = []
            for match in regex.finditer(PATTERN, chunk, pos=begin):
                if match.start() >= end:
                    break
                piece = match.group()
                if piece not in known:
                    known[piece] = encoding.encode_ordinary(piece)
                tokens += known[piece]
            out.append(tokens)
        return _lists(out)

    last = F.floor((F.char_length("text") - 1) / size).cast("int")
    chunks = (
        texts.select("key", "text", F.explode(F.sequence(F.lit(0), last)).alias("i"))
        .select("key", "i", F.substring("text", F.col("i") * size + 1, F.lit(size + overlap)).alias("chunk"))
        .repartition("key", "i")
        .withColumn("starts", starts("chunk"))
    )
    in_text = Window.partitionBy("key").orderBy("i")
    common = F.array_min(F.array_intersect(F.lag("starts.tail").over(in_text), F.col("starts.head")))
    stitched = chunks.withColumn("begin", F.when(F.col("i") == 0, 0).otherwise(common))
    stitched = stitched.withColumn("more", F.lead("i").over(in_text).isNotNull()).withColumn(
        "end", F.when(F.col("more"), F.lead("begin").over(in_text) + size).otherwise(F.char_length("chunk"))
    )
    sound = F.col("begin").isNotNull() & F.col("end").isNotNull()
    pieces = stitched.select(
        "key", "i", sound.alias("sound"),
        encode("chunk", F.coalesce("begin", F.lit(0)), F.coalesce("end", F.lit(0))).alias("tokens"),
    )
    whole = F.transform(F.array_sort(F.collect_list(F.struct("i", "tokens"))), lambda x: x["tokens"])
    return pieces.groupBy("key").agg(F.when(F.every("sound"), F.flatten(whole)).alias("tokens"))


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """``docs`` with the token ids of ``text`` in ``tokens`` (replacing a column of that name)."""
    if not UNSURE_CHARS < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be longer than the unsure end and at most a chunk")
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    docs = docs.drop("tokens")
    is_long = F.coalesce(F.char_length("text"), F.lit(0)) > chunk_chars + overlap_chars
    short = docs.where(~is_long).withColumn("tokens", encode_whole(F.col("text"), ranks))
    long = docs.where(is_long)
    key = F.sha2("text", 256).alias("key")
    texts = long.select(key, "text").dropDuplicates(["key"])
    by_chunk = stored(_encode_chunks(texts, ranks, chunk_chars, overlap_chars), "long-texts")
    unstitched = by_chunk.where(F.col("tokens").isNull()).select("key")
    whole = texts.join(unstitched, "key", "left_semi").select("key", encode_whole(F.col("text"), ranks).alias("tokens"))
    encoded = by_chunk.where(F.col("tokens").isNotNull()).unionByName(whole).withColumnRenamed("key", "text_sha")
    joined = long.join(encoded, F.sha2(long["text"], 256) == encoded["text_sha"])
    long = joined.select(*(long[c] for c in long.columns), encoded["tokens"])
    return short.unionByName(long)


def decode_tokens(tokens: Column, ranks) -> Column:
    """The bytes that token ids stand for; ``ranks`` is a broadcast vocabulary."""

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        known = _token_bytes(ranks.value)
        return pa.array([b"".join(known[row.values.to_numpy()].tolist()) for row in rows], pa.binary())

    return decode(tokens)


def _ids_digest(tokens: Column) -> Column:
    @F.arrow_udf("string")
    def digest(rows: pa.Array) -> pa.Array:
        digits = np.array([b"%d" % i for i in range(1 << 16)], dtype=object)
        text = (b",".join(digits[row.values.to_numpy()].tolist()) for row in rows)
        return pa.array([hashlib.sha256(x).hexdigest() for x in text], pa.string())

    return digest(tokens)


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's text encoded and decoded again: token count and digests of both."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    ranks = spark.sparkContext.broadcast(read_ranks(path))
    encoded = encode_texts(docs, path).select("doc_id", "tokens")
    return encoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        _ids_digest(F.col("tokens")).alias("ids_sha256"),
        F.sha2(decode_tokens(F.col("tokens"), ranks), 256).alias("decoded_sha256"),
    )
