"""Removal of lines that a document shares with earlier ones.

Deleting every line seen before would tear holes into documents that merely have a short line
in common. Here a line goes only as part of a common block:

1. Every document is cut into runs of lines: the least runs with ``LEAST_CHARS`` characters, so a
   long line is one by itself, and each long line with the next. A run is rarer than its lines, and
   where it recurs, documents overlap.
2. A run leads to the first document that holds it. A document is compared with those that its runs
   lead to, which are no more than its lines, however many documents hold them.
3. The two are aligned by patience diff: lines that both have once are anchors, in the longest order
   common to both. Between anchors the same starts again, and blocks grow over equal neighbours.
4. Aligned lines go, if they make a block of ``LEAST_CHARS`` characters. A document loses what any of
   its comparisons finds.

Defined cases: lines are compared without surrounding white space. Blank lines are passed
over: they part no block, and stay unless all others go. A null text stays null. Rows without an id
stay as they are and are no source. Rows that repeat an id are no sources for each other. Lines
repeated within one document stay, and so does a line's second copy where the source has one.
Columns named as those added here (``gone_id``, ``gone_key``, ``gone_lines``) are kept;
``lines_removed`` is replaced.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.inputs import stored, table, text_key
from feedpulse.llm.words import hash_words

LEAST_CHARS = 24


def line_runs(sizes: list[int]) -> set[tuple[int, int]]:
    """The runs (begin, end) by which lines of these ``sizes`` are compared: from each line, forwards
    and backwards, as many as have ``LEAST_CHARS`` characters; and each long line with the next."""
    runs = {(i, i + 2) for i in range(len(sizes) - 1) if min(sizes[i : i + 2]) >= LEAST_CHARS}
    for i in range(len(sizes)):
        for step in (1, -1):
            end, total = i, 0
            while 0 <= end < len(sizes) and total < LEAST_CHARS:
                total += sizes[end]
                end += step
            if total >= LEAST_CHARS:
                runs.add((i, end) if step > 0 else (end + 1, i + 1))
    return runs


def distinct_runs(docs: DataFrame) -> DataFrame:
    """Each distinct run of each document: its hash ``run``, the hashes of its ``lines``, and the
    places ``at`` where it begins. Places count the lines that are not blank."""
    names = ["run", "doc_id", "key", "at", "lines"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in names]
            ids, keys = batch.column("doc_id").to_pylist(), batch.column("key").to_pylist()
            for doc_id, key, text in zip(ids, keys, batch.column("text")):
                lines = [line for line in map(str.strip, (text.as_py() or "").split("\n")) if line]
                hashes = hash_words([line.encode("utf-8", "replace") for line in lines])
                runs = sorted(line_runs([len(line) for line in lines]))
                joined = hash_words([hashes[begin:end].tobytes() for begin, end in runs])
                hashes = hashes.view("int64").tolist()
                places: dict[int, list[int]] = defaultdict(list)
                parts: dict[int, list[int]] = {}
                for value, (begin, end) in zip(joined.view("int64").tolist(), runs):
                    places[value].append(begin)
                    parts[value] = hashes[begin:end]
                columns[0] += places
                columns[1] += [doc_id] * len(places)
                columns[2] += [key] * len(places)
                columns[3] += places.values()
                columns[4] += parts.values()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)

    return docs.mapInArrow(split, "run long, doc_id long, key long, at array<int>, lines array<long>")


def longest_increasing(values: list[int]) -> list[int]:
    """Places of a longest strictly increasing subsequence."""
    tails: list[int] = []
    ends: list[int] = []
    before = [-1] * len(values)
    for i, value in enumerate(values):
        k = bisect_left(tails, value)
        if k:
            before[i] = ends[k - 1]
        tails[k : k + 1], ends[k : k + 1] = [value], [i]
    out, i = [], ends[-1] if ends else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def patience(one: list, two: list) -> list[tuple[int, int]]:
    """Pairs of places where the two agree, in order, by patience diff. Where no line is single on
    both sides, each side's first, second and further copies of a line count as different lines."""
    out = []
    parts = [(0, len(one), 0, len(two))]
    while parts:
        a, b, c, d = parts.pop()
        while a < b and c < d and one[a] == two[c]:
            out.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and one[b - 1] == two[d - 1]:
            b, d = b - 1, d - 1
            out.append((b, d))
        if a == b or c == d:
            continue
        here, there = ({line: i for i, line in lines} for lines in (_single(one, a, b), _single(two, c, d)))
        common = [line for line in here if line in there]
        if not common:
            here, there = ({line: i for i, line in _numbered(lines, *part)} for lines, part in ((one, (a, b)), (two, (c, d))))
            common = [line for line in here if line in there]
        order = longest_increasing([there[line] for line in common])
        anchors = [(here[common[k]], there[common[k]]) for k in order]
        out += anchors
        for (i, j), (k, m) in zip([(a - 1, c - 1), *anchors], [*anchors, (b, d)]):
            if anchors:
                parts.append((i + 1, k, j + 1, m))
    return sorted(out)


def _single(lines: list, begin: int, end: int) -> Iterator[tuple]:
    held = Counter(lines[begin:end])
    return ((i, lines[i]) for i in range(begin, end) if held[lines[i]] == 1)


def _numbered(lines: list, begin: int, end: int) -> Iterator[tuple]:
    copies: Counter = Counter()
    for i in range(begin, end):
        copies[lines[i]] += 1
        yield i, (lines[i], copies[lines[i]])


def common_blocks(shared: list[tuple[list[int], list[int], list[int]]]) -> set[int]:
    """The document's lines in blocks that it has in common with one source. ``shared`` has for each
    run that both hold its places here and there, and its lines."""
    here, there = ({at + i: line for run in shared for at in run[side] for i, line in enumerate(run[2])} for side in (0, 1))
    own, source = sorted(here), sorted(there)
    pairs = patience([here[i] for i in own], [there[j] for j in source])
    to = {own[i]: source[j] for i, j in pairs}
    gone: set[int] = set()
    for starts, _, lines in shared:
        for at in starts:
            if at in to and all(to.get(at + i) == to[at] + i for i in range(len(lines))):
                gone.update(range(at, at + len(lines)))
    return gone


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``key`` and ``gone``, the places of the lines to delete among those that are
    not blank, for each document that loses any."""
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), text_key(docs).alias("key"), "text")
    runs = stored(distinct_runs(docs), "line-runs")
    held = runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    shared = runs.join(held.drop("last"), "run")
    sources = shared.where(F.col("doc_id") == F.col("first")).select("run", F.col("key").alias("source_key"), F.col("at").alias("there"))
    pairs = shared.where(F.col("doc_id") > F.col("first")).join(sources, "run")

    @F.arrow_udf("array<int>")
    def gone(rows: pa.Array) -> pa.Array:
        out = []
        for row in rows:
            by_source = defaultdict(list)
            for run in row.as_py():
                by_source[run["first"], run["source_key"]].append((run["at"], run["there"], run["lines"]))
            out.append(sorted(set().union(*map(common_blocks, by_source.values()))))
        return pa.array(out, pa.list_(pa.int32()))

    found = pairs.groupBy("doc_id", "key").agg(F.collect_list(F.struct("first", "source_key", "at", "there", "lines")).alias("shared"))
    return found.select("doc_id", "key", gone("shared").alias("gone")).where(F.size("gone") > 0)


def _without(text: Column, gone: Column) -> Column:
    @F.arrow_udf("string")
    def cut(texts: pa.Array, gone: pa.Array) -> pa.Array:
        out = []
        for text, places in zip(texts, gone):
            text = text.as_py()
            if text is not None and places.is_valid:
                drop = set(places.as_py())
                place = count()
                left = [line for line in text.split("\n") if not line.strip() or next(place) not in drop]
                text = "\n".join(left) if any(map(str.strip, left)) else ""
            out.append(text)
        return pa.array(out, pa.string())

    return cut(text, gone)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated blocks cut from ``text``, and their number of lines in
    ``lines_removed``. A document that only held such blocks keeps an empty text."""
    gone = repeated_lines(docs).select(
        F.col("doc_id").alias("gone_id"), F.col("key").alias("gone_key"), F.col("gone").alias("gone_lines")
    )
    joined = docs.join(gone, (docs["doc_id"] == gone["gone_id"]) & (text_key(docs) == gone["gone_key"]), "left")
    others = [docs[c] for c in docs.columns if c not in ("text", "lines_removed")]
    removed = F.coalesce(F.size(gone["gone_lines"]), F.lit(0)).alias("lines_removed")
    return joined.select(*others, _without(docs["text"], gone["gone_lines"]).alias("text"), removed)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the text left after removing blocks of earlier documents."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "lines_removed", "text")
