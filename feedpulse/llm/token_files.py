"""Token ids as compact files, in the order of the documents.

Every id gets a canonical Huffman code of at most ``MAX_BITS`` bits from its count in the whole
corpus. A token file is a folder:

* ``codes``: the code length of each id, which is all that a canonical code needs;
* ``blocks``: a row for each document, in folders ``part=0, 1, ...`` of ascending ``doc_id``, each
  sorted by it. A row has the document's code bits, packed into big-endian 32-bit words, and the
  bit offset of every ``MARK_TOKENS``-th token.

A document's stretches between these marks decode independently, so a reader takes them all a
token at a time with one table lookup for each step, and can start at any mark.

Defined cases: a null or empty text holds only the end id. Rows without a ``doc_id`` come first.
Rows that repeat an id are kept, each with its own place.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedpulse.llm.inputs import stored, table
from feedpulse.session import work_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
MAX_BITS = 16
MARK_TOKENS = 256
KNOWN_WORDS = 600_000  # words whose ids a worker remembers
CHUNK_TOKENS = 400_000  # tokens coded at a time

_PLAIN = re.compile(rb"[!-&(-~]+")  # printable ASCII but the apostrophe
_PIECE = re.compile(rb"[a-z]+|[0-9]|[^a-z0-9]+")


@lru_cache(maxsize=1)
def _word_encoder(tokenizer: str) -> "WordEncoder":
    return WordEncoder(tokenizer)


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, and so encodes each word by
    itself. Most words of a text have occurred before and are looked up."""

    def __init__(self, tokenizer: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # their names in a text are plain text
        self.known: dict[bytes, bytes] = {}

    def _learn(self, word: bytes) -> bytes:
        if _PLAIN.fullmatch(word):
            # Lower-case ASCII needs no normalising and splits into letters, digits and signs.
            pieces = _PIECE.findall(word)
            if len(pieces) == 1:
                ids = [t.id for t in self.tokenizer.model.tokenize(word.decode())]
            else:
                return b"".join(self.known.get(piece) or self._keep(piece) for piece in pieces)
        else:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def _keep(self, word: bytes) -> bytes:
        if len(self.known) >= KNOWN_WORDS:
            self.known.clear()
        ids = self.known[word] = self._learn(word)
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        known, keep = self.known, self._keep
        words = (text or "").encode().lower().split()
        return np.frombuffer(b"".join([known[w] if w in known else keep(w) for w in words]), "<u4")


def token_ids(text: Column, tokenizer, end_id: int) -> Column:
    """The ids of a text and the end id, as little-endian 16-bit integers; ``tokenizer`` is the
    broadcast content of a tokenizer file."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _word_encoder(tokenizer.value)
        end = np.array([end_id], "<u2").tobytes()
        return pa.array([encoder.encode(t.as_py()).astype("<u2").tobytes() + end for t in texts], pa.binary())

    return encode(text)


def code_lengths(counts: dict[int, int], max_bits: int = MAX_BITS) -> dict[int, int]:
    """Huffman code lengths for counted ids, none over ``max_bits``."""
    if len(counts) > 1 << max_bits:
        raise ValueError(f"{len(counts)} ids don't fit codes of {max_bits} bits")
    heap = [(n, i, None, None) for i, n in sorted(counts.items())]
    heapq.heapify(heap)
    serial = max(counts, default=0)
    while len(heap) > 1:
        one, two = heapq.heappop(heap), heapq.heappop(heap)
        serial += 1
        heapq.heappush(heap, (one[0] + two[0], serial, one, two))
    lengths, open_ = {}, [(heap[0], 0)] if heap else []
    while open_:
        (_, i, one, two), depth = open_.pop()
        if one is None:
            lengths[i] = min(max(depth, 1), max_bits)
        else:
            open_ += [(one, depth + 1), (two, depth + 1)]
    # Cut codes took room from others: lengthen the rarest ids that can still be longer.
    over = sum(1 << (max_bits - n) for n in lengths.values()) - (1 << max_bits)
    for i in sorted(lengths, key=lambda i: (-lengths[i], counts[i])):
        while over > 0 and lengths[i] < max_bits:
            lengths[i] += 1
            over -= 1 << (max_bits - lengths[i])
    return lengths


def canonical_codes(lengths: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Code and code length by id: codes count up through the ids, shorter ones first."""
    codes, sizes = np.zeros((2, max(lengths, default=0) + 1), np.uint64)
    code = before = 0
    for i in sorted(lengths, key=lambda i: (lengths[i], i)):
        code <<= lengths[i] - before
        codes[i], sizes[i], before = code, lengths[i], lengths[i]
        code += 1
    return codes, sizes


def decoding_table(lengths: dict[int, int], max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """For all next ``max_bits`` bits, the id they begin with and its length."""
    order = sorted(lengths, key=lambda i: (lengths[i], i))
    spans = [1 << (max_bits - lengths[i]) for i in order]
    ids, sizes = np.repeat(order, spans), np.repeat([lengths[i] for i in order], spans)
    rest = (1 << max_bits) - len(ids)
    return np.pad(ids, (0, rest)).astype(np.uint32), np.pad(sizes, (0, rest), constant_values=1).astype(np.int64)


def pack(docs: list[np.ndarray], codes: np.ndarray, sizes: np.ndarray) -> list[tuple[bytes, np.ndarray]]:
    """The code bits and marks of each document (which has at least one token)."""
    ids = np.concatenate(docs)
    ends = np.cumsum([len(d) for d in docs])
    starts = np.concatenate([[0], ends[:-1]])
    bits = sizes[ids].astype(np.int64)
    after = np.cumsum(bits)
    begun = after[starts] - bits[starts]
    words = (after[ends - 1] - begun + 31) // 32
    first_word = np.concatenate([[0], np.cumsum(words)])
    at = after - bits + np.repeat(32 * first_word[:-1] - begun, ends - starts)
    word = at >> 5
    value = codes[ids] << (64 - (at & 31) - bits).astype(np.uint64)
    out = np.zeros(first_word[-1] + 1, np.uint64)
    new = np.flatnonzero(np.diff(word, prepend=-1))
    out[word[new]] = np.add.reduceat(value >> np.uint64(32), new)
    low = value & np.uint64(0xFFFFFFFF)
    spilt = np.flatnonzero(low)
    out[word[spilt] + 1] += low[spilt]
    packed = out.astype(">u4")
    return [
        (packed[first_word[k] : first_word[k + 1]].tobytes(), (at[lo:hi:MARK_TOKENS] - 32 * first_word[k]).astype(np.uint32))
        for k, (lo, hi) in enumerate(zip(starts, ends))
    ]


def unpack(docs: list[tuple[bytes, np.ndarray, int]], ids: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """The tokens of documents given as code bits, marks and number of tokens."""
    words = np.frombuffer(b"".join(d[0] for d in docs) + bytes(8), ">u4").astype(np.uint64)
    begins = 32 * np.cumsum([0, *(len(d[0]) // 4 for d in docs[:-1])])
    at = np.concatenate([marks.astype(np.int64) + begin for (_, marks, _), begin in zip(docs, begins)])
    stretches = np.array([len(d[1]) for d in docs])
    out = np.zeros((len(at), MARK_TOKENS), np.uint32)
    left = np.full(len(at), MARK_TOKENS)
    left[np.cumsum(stretches) - 1] = [n - MARK_TOKENS * (len(marks) - 1) for _, marks, n in docs]
    order = np.argsort(-left, kind="stable")
    at, live = at[order], np.searchsorted(-left[order], -np.arange(MARK_TOKENS), side="left")
    for step, count in enumerate(live):
        here = at[:count]
        word = here >> 5
        both = (words[word] << np.uint64(32)) | words[word + 1]
        ahead = (both >> (64 - MAX_BITS - (here & 31)).astype(np.uint64)) & np.uint64((1 << MAX_BITS) - 1)
        out[order[:count], step] = ids[ahead]
        here += sizes[ahead]
    return [part.ravel()[:n] for part, (_, _, n) in zip(np.split(out, np.cumsum(stretches)[:-1]), docs)]


def _in_chunks(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Rows in lists of about ``CHUNK_TOKENS``; a row's last field is its number of tokens."""
    held, count = [], 0
    for row in rows:
        held.append(row)
        count += row[-1]
        if count >= CHUNK_TOKENS:
            yield held
            held, count = [], 0
    if held:
        yield held


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Encode ``text`` of each document and write the ids to a token file at ``path``."""
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    encoded = ordered.withColumn("part", F.spark_partition_id()).select(
        "part", "doc_id", token_ids(F.col("text"), tokenizer, end_id).alias("ids")
    )
    encoded = stored(encoded, "token-ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u2")
            total += np.bincount(ids, minlength=1 << 16)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["id", "n"])

    counts = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    lengths = code_lengths({row["id"]: row["n"] for row in counts.toLocalIterator()})
    spark.createDataFrame(sorted(lengths.items()), "id int, bits int").coalesce(1).write.parquet(f"{path}/codes")
    book = spark.sparkContext.broadcast(canonical_codes(lengths))
    names = ["part", "doc_id", "n_tokens", "bits", "marks"]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = (np.frombuffer(x.as_buffer(), "<u2") for x in batch.column("ids"))
            keys = zip(batch.column("part").to_pylist(), batch.column("doc_id").to_pylist())
            for rows in _in_chunks((*key, x, len(x)) for key, x in zip(keys, ids)):
                bits, marks = zip(*pack([r[2] for r in rows], *book.value))
                parts, doc_ids, _, sizes = zip(*rows)
                columns = [pa.array(parts, pa.int32()), pa.array(doc_ids, pa.int64()), pa.array(sizes, pa.int64())]
                columns += [pa.array(bits, pa.binary()), pa.array([m.tobytes() for m in marks], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    blocks = encoded.mapInArrow(coded, "part int, doc_id long, n_tokens long, bits binary, marks binary")
    blocks.sortWithinPartitions("part", "doc_id").write.partitionBy("part").parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``part``, ``doc_id``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers) of a token file."""
    lengths = {row["id"]: row["bits"] for row in spark.read.parquet(f"{path}/codes").toLocalIterator()}
    book = spark.sparkContext.broadcast(decoding_table(lengths))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("part", "doc_id")]
            bits = (x.as_py() for x in batch.column("bits"))
            marks = (np.frombuffer(x.as_buffer(), "<u4") for x in batch.column("marks"))
            for rows in _in_chunks(zip(*columns, bits, marks, batch.column("n_tokens").to_pylist())):
                ids = [x.astype("<u4").tobytes() for x in unpack([r[2:] for r in rows], *book.value)]
                parts, doc_ids, _, _, sizes = zip(*rows)
                columns_out = [pa.array(parts, pa.int32()), pa.array(doc_ids, pa.int64()), pa.array(sizes, pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns_out, pa.array(ids, pa.binary())], names=["part", "doc_id", "n_tokens", "ids"])

    schema = "doc_id long, n_tokens long, bits binary, marks binary, part int"
    blocks = spark.read.schema(schema).parquet(f"{path}/blocks")
    return blocks.mapInArrow(decoded, "part int, doc_id long, n_tokens long, ids binary")


def with_starts(tokens: DataFrame, path: str) -> DataFrame:
    """``tokens`` with ``start``, the number of ids in all documents before."""
    spark = tokens.sparkSession
    sizes = spark.read.schema("n_tokens long, part int").parquet(f"{path}/blocks").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before, offsets = 0, []
    for row in sizes.orderBy("part").toLocalIterator():  # one row a file
        offsets.append((row["part"], before))
        before += row["n"]
    parts = F.broadcast(spark.createDataFrame(offsets, "part int, offset long"))
    earlier = Window.partitionBy("part").orderBy("doc_id", "n_tokens").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))
    return tokens.join(parts, "part").withColumn("start", start)


def token_file_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, path: str | None = None) -> DataFrame:
    """Write every document's token ids to a token file and describe them as read from it."""
    path = path or work_dir(spark, "token-file")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_tokens(table(spark, data_dir, "documents"), path, tokenizer)
    tokens = read_tokens(spark, path).select("part", "doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return with_starts(tokens, path).select("doc_id", "start", "n_tokens", "ids_crc32")
