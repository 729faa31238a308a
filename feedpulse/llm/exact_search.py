"""Exact search for the vectors with the largest inner products, by buckets of similar length.

An inner product is at most the product of the two lengths, so short vectors can be ruled out
unseen once a query knows some good candidates:

1. Vectors are grouped by length: ``BANDS`` buckets for every doubling, split into parts of about
   ``PART_VECTORS``, so a length that a third of all vectors have fills many parts.
2. Every query is compared with the ``FIRST_VECTORS`` longest vectors. Its ``count``-th best
   product there is a score that its answers reach for certain.
3. A query visits only the buckets whose longest vector could reach that score. There the score,
   divided by both lengths, is the least cosine that a candidate must have. Where it is high
   (``COSINE`` or more), the query's largest coordinates narrow the candidates to those within
   reach of them; where it is low, only vectors that are too short go.
4. The products of all candidates left are computed exactly, in whole numbers.

Defined cases: vectors take part if all their components are finite numbers below ``LARGEST`` in
size and they are as long as most. Repeated rows count once; rows that repeat an id with another
vector are candidates and queries of their own, but never candidates of their own id. Ties go
to smaller ids. With fewer candidates than ``count``, a query gets them all.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.inputs import stored, table

BANDS = 8
PART_VECTORS = 20_000
BLOCK_QUERIES = 50_000
FIRST_VECTORS = 2_000
COSINE = 0.8
FOCUS = 3  # coordinates of a query that narrow its candidates
LARGEST = 2**26
AT_ONCE = 256  # queries multiplied together


def whole_vectors(vectors: DataFrame, scale: int = 1) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down, of the distinct
    rows that take part."""
    fits = lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale < LARGEST)  # false for NaN, which is largest
    good = vectors.where(F.col("vec_id").isNotNull() & F.forall("embedding", fits))
    size = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    right = good.where(F.size("embedding") == (size["n"] if size else 0))
    return right.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector")).distinct()


def _matrix(vectors: pa.Array | pd.Series) -> np.ndarray:
    """Vectors as rows of doubles, or of integers where sums of products could be inexact."""
    if isinstance(vectors, pa.Array):
        rows = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    else:
        rows = np.stack(vectors)
    exact = rows.shape[1] * LARGEST * (np.abs(rows).max(initial=0) + 1) < 2**53
    return rows.astype(np.float64) if exact else rows


def products(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """All inner products, exactly."""
    if one.dtype != two.dtype:
        one, two = one.astype(np.int64), two.astype(np.int64)
    return one @ two.T


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``count`` highest scores, with all that tie with the last
    up to the smallest ids. ``ids`` ascend."""
    if scores.shape[1] > count:
        last = np.partition(scores, -count, axis=1)[:, -count][:, None]
        wanted = scores >= last
        for row in np.flatnonzero(wanted.sum(1) > count):
            above = int((scores[row] > last[row]).sum())
            wanted[row, np.flatnonzero(scores[row] == last[row])[count - above :]] = False
        return np.nonzero(wanted)
    return np.nonzero(np.ones(scores.shape, bool))


def narrowed(query: np.ndarray, cosine: float, unit: np.ndarray) -> np.ndarray:
    """Rows of ``unit`` that may have at least this cosine with ``query``, both of length one.

    If they have, they differ on a coordinate q by at most what the rest of both leaves over:
    between q * cosine - r and q * cosine + r, where r is sqrt(1 - q^2) * sqrt(1 - cosine^2)."""
    left = np.arange(len(unit))
    for at in np.argsort(-np.abs(query))[:FOCUS]:
        middle = query[at] * cosine
        reach = math.sqrt(max(0.0, (1 - query[at] ** 2) * (1 - cosine**2))) + 1e-9
        value = unit[left, at]
        # The axis itself may be near enough to the query; then no value is too large.
        left = left[((value >= middle - reach) | (-query[at] >= cosine)) & ((value <= middle + reach) | (query[at] >= cosine))]
    return left


def _search(count: int):
    """The best candidates of one part of a bucket for a block of queries."""

    def search(queries: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "query": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(queries) and len(index):
            index = index.sort_values("vec_id")
            ids, length = index["vec_id"].to_numpy(), index["length"].to_numpy()
            x, longest = _matrix(index["vector"]), length.max()
            unit = x / np.maximum(length, 1e-300)[:, None]
            floor, size = queries["least"].to_numpy(), queries["length"].to_numpy()
            with np.errstate(divide="ignore", invalid="ignore"):
                shortest = np.where(floor > 0, floor / size * (1 - 1e-9), 0)  # that reaches the score
                cosine = np.minimum(np.where(floor > 0, floor / (size * longest) * (1 - 1e-9), 0), 1.0)

            def add(part: pd.DataFrame, among: np.ndarray) -> None:
                scores = products(_matrix(part["vector"]), x[among])
                own = part["query_id"].to_numpy()[:, None] == ids[among]
                scores[own] = np.iinfo(np.int64).min // 2
                row, at = best(scores, ids[among], count)
                keep = ~own[row, at]
                row, at = row[keep], at[keep]
                found.append(pd.DataFrame({
                    "query_id": part["query_id"].to_numpy()[row], "query": part["query"].to_numpy()[row],
                    "vec_id": ids[among][at], "score": scores[row, at].astype(np.int64),
                }))

            by_coordinate = cosine >= COSINE
            for i in np.flatnonzero(by_coordinate):
                query = np.asarray(queries["vector"].iat[i], float) / size[i]
                among = narrowed(query, cosine[i], unit)
                if len(among):
                    add(queries.iloc[i : i + 1], among)
            others = np.flatnonzero(~by_coordinate)
            others = others[np.argsort(shortest[others], kind="stable")]
            for begin in range(0, len(others), AT_ONCE):
                part = others[begin : begin + AT_ONCE]
                among = np.flatnonzero(length >= shortest[part[0]])
                if len(among):
                    add(queries.iloc[part], among)
        return pd.concat(found)

    return search


def largest_products(vectors: DataFrame, is_query: Column, count: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: for each row of ``vectors`` (``vec_id``,
    and ``vector`` as :func:`whole_vectors` gives it) that ``is_query`` selects, the ``count``
    others with the largest inner products."""
    spark = vectors.sparkSession
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    band = F.floor(F.log2("length") * BANDS).cast("int")
    vectors = vectors.withColumn("length", length).withColumn("band", F.coalesce(band, F.lit(-1)))  # no logarithm of 0
    vectors = stored(vectors, "whole-vectors")

    first = vectors.orderBy(F.desc("length"), "vec_id").limit(FIRST_VECTORS).select("vec_id", "vector").toPandas()
    first = spark.sparkContext.broadcast(first.sort_values("vec_id"))

    @F.arrow_udf("double")
    def least(ids: pa.Array, rows: pa.Array) -> pa.Array:
        """The score that a query's last answer reaches, as far as the longest vectors tell."""
        scores = products(_matrix(rows), _matrix(first.value["vector"])).astype(float)
        scores[ids.to_numpy()[:, None] == first.value["vec_id"].to_numpy()] = -np.inf
        if scores.shape[1] < count:
            return pa.array(np.full(len(ids), -np.inf))
        return pa.array(np.partition(scores, -count, axis=1)[:, -count])

    # Lengths below LARGEST * sqrt(dimensions) make a few hundred bands at most, however many vectors.
    parts = F.ceil(F.count("*") / PART_VECTORS).cast("int").alias("parts")
    bands = vectors.groupBy("band").agg(F.max("length").alias("longest"), parts).collect()
    if not bands:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    listed = F.array(*(F.struct(*(F.lit(value).alias(name) for name, value in row.asDict().items())) for row in bands))
    queries = vectors.where(is_query).drop("band").withColumn("query", F.xxhash64("vector")).withColumn("least", least("vec_id", "vector"))
    queries = stored(queries.withColumnRenamed("vec_id", "query_id"), "searches")
    blocks = math.ceil(max(queries.count(), 1) / BLOCK_QUERIES)

    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    one_of = lambda column, n: F.pmod(F.xxhash64(column), n).cast("int")
    visited = F.filter(listed, lambda band: F.col("length") * band["longest"] * (1 + 1e-9) >= F.col("least"))
    asked = queries.withColumn("block", one_of("query_id", F.lit(blocks))).withColumn("visited", F.explode(visited))
    asked = asked.select("*", "visited.band", every(F.col("visited.parts")).alias("part")).drop("visited")
    own = F.filter(listed, lambda band: band["band"] == F.col("band"))[0]["parts"]
    index = vectors.withColumn("part", one_of("vec_id", own)).withColumn("block", every(F.lit(blocks)))
    keys = ["band", "part", "block"]
    found = asked.groupBy(*keys).cogroup(index.groupBy(*keys))
    found = found.applyInPandas(_search(count), "query_id long, query long, vec_id long, score long")
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding, in 256ths."""
    return largest_products(whole_vectors(table(spark, data_dir, "embeddings"), 256), F.col("vec_id") % 50 == 0, 5)
