"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each of ``TABLES`` tables projects vectors on random Gaussian directions and cuts each projection
into ``INTERVALS`` intervals, which gives a table's buckets. A larger table has more directions. A neighbour of
a query at distance d differs from it by a normal deviate of width d on every direction, so the
chance that it lies in a bucket is a product of normal probabilities. A query visits the buckets
in the order of that chance, until their chances add up to ``SUCCESS``: few buckets where
neighbours are close, many where all vectors are far from each other. The candidates of all
tables are merged and ranked by their exact distance.

The typical d comes from a sample of at most ``SAMPLE`` vectors; every vector is indexed. A query
whose last neighbour lies farther off than that is searched again with its own distance as d, and
one that found too few in all buckets. Where the tables together would visit more buckets than
there are, one table is searched whole instead, which is exact.

Buckets that agree on the first directions form a region. Queries go to the regions they visit, and
a region is shipped again only for every ``BLOCK_QUERIES`` that visit it. The number of regions grows
with the table, so where neighbours are close, work and traffic grow in proportion. Regions are
searched in slices of bounded size, so a bucket that holds a third of all vectors is split.

Defined cases: vectors that are null, zero, or hold null or non-finite components take no part,
nor do those without an id or of another length than most. Equal vectors are indexed once, with
as many of their ids as an answer can need; all of them appear in results as they should. Repeated
rows count once; an id with several vectors is a query and a candidate with each. Ties go to
smaller ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.inputs import stored, table

TABLES = 3
PROJECTIONS = 8  # at least
INTERVALS = 3
REGION_PROJECTIONS = 2  # at least
SUCCESS = 0.94
SAMPLE = 2_000
SLICE_VECTORS = 20_000
BLOCK_QUERIES = 20_000

_erf = np.frompyfunc(math.erf, 1, 1)


@dataclass(frozen=True)
class HashTables:
    directions: np.ndarray  # table, dimension, projection
    edges: np.ndarray  # table, projection, inner interval bound
    reach: float  # distance at which neighbours are expected
    regions: int  # groups of buckets that are searched together

    @property
    def projections(self) -> int:
        return self.directions.shape[2]

    def project(self, vectors: np.ndarray, number: int) -> np.ndarray:
        return vectors @ self.directions[number]

    def buckets(self, vectors: np.ndarray, number: int) -> np.ndarray:
        inner = (self.project(vectors, number)[:, :, None] >= self.edges[number]).sum(2)
        return inner @ INTERVALS ** np.arange(self.projections)

    def probes(self, query: np.ndarray, reach: float) -> np.ndarray:
        """For each table and bucket, whether the query visits it to find neighbours within
        ``reach``."""
        whole = np.zeros((TABLES, INTERVALS**self.projections), bool)
        whole[0] = True
        if math.isinf(reach):
            return whole
        visits = np.array([self._visits(query, number, reach) for number in range(TABLES)])
        return visits if visits.sum() < whole.sum() else whole

    def _visits(self, query: np.ndarray, number: int, reach: float) -> np.ndarray:
        below = (self.edges[number] - self.project(query[None], number)[0][:, None]) / reach
        below = 0.5 * (1 + _erf(below / math.sqrt(2)).astype(float))
        each = np.diff(np.pad(below, ((0, 0), (1, 1)), constant_values=((0, 0), (0, 1))), axis=1)
        chance = np.ones(1)
        for one in each:
            chance = (one[:, None] * chance).ravel()
        order = np.argsort(-chance, kind="stable")
        visited = np.zeros(len(chance), bool)
        visited[order[: np.searchsorted(np.cumsum(chance[order]), SUCCESS) + 1]] = True
        return visited


def fit_tables(sample: np.ndarray, rank: int, held: int, seed: int = 3) -> HashTables:
    """Random directions, interval bounds with a random offset, and the sample's typical
    distance to its ``rank``-th nearest other vector. ``held`` vectors are to be filed, so that a
    region has about ``SLICE_VECTORS`` of them."""
    rng = np.random.default_rng(seed)
    shared = max(REGION_PROJECTIONS, round(math.log(held / SLICE_VECTORS, INTERVALS)))
    projections = max(PROJECTIONS, shared)
    directions = rng.normal(size=(TABLES, sample.shape[1], projections))
    spread = np.einsum("nd,tdp->tnp", sample, directions)
    width = spread.std(1) + 1e-12
    middle = np.arange(1, INTERVALS) - INTERVALS / 2
    shift = rng.uniform(-0.25, 0.25, size=(TABLES, projections, 1))
    edges = spread.mean(1)[:, :, None] + width[:, :, None] * (middle + shift)
    some = sample[:200]
    squared = (some**2).sum(1)[:, None] + (sample**2).sum(1) - 2 * some @ sample.T
    squared[np.arange(len(some)), np.arange(len(some))] = np.inf
    nearest = np.sqrt(np.maximum(np.sort(squared, 1)[:, min(rank, len(sample)) - 1], 0))
    nearest = nearest[np.isfinite(nearest) & (nearest > 0)]
    reach = float(np.quantile(nearest, 0.75)) if len(nearest) else 1.0
    return HashTables(directions, edges, reach, INTERVALS**shared)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    size = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("embedding") == (size["n"] if size else 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")
    )


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _hashed(rows: DataFrame, tables, probing: bool) -> DataFrame:
    """A row for each table and region that a vector is filed in (or that a query visits),
    with its bucket there (or the visited ones)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        regions = tables.value.regions
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column("vector"))
            if probing:
                reaches = batch.column("reach").to_pylist()
                probes = np.array([tables.value.probes(v, reach) for v, reach in zip(vectors, reaches)])
            for number in range(TABLES):
                if probing:
                    visits = probes[:, number].reshape(len(vectors), -1, regions)
                    row, region = np.nonzero(visits.any(1))
                    bucket = [visits[i, :, r].tobytes() for i, r in zip(row, region)]
                else:
                    code = tables.value.buckets(vectors, number)
                    row, region, bucket = np.arange(len(code)), code % regions, code // regions
                kind = pa.binary() if probing else pa.int64()
                where = [pa.array(np.full(len(row), number, np.int32)), pa.array(region.astype(np.int32)), pa.array(bucket, kind)]
                yield pa.RecordBatch.from_arrays(
                    [*where, *(c.take(pa.array(row)) for c in batch.columns)],
                    names=["tbl", "region", "bucket", *batch.schema.names],
                )

    kind = "binary" if probing else "long"
    columns = ", ".join(f"{name} {type_}" for name, type_ in rows.dtypes)
    return rows.mapInArrow(hashed, f"tbl int, region int, bucket {kind}, {columns}")


def _search(count: int):
    """Ranks a slice of the index for a block of queries, each among the buckets it visits."""

    def search(queries: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        found: list[pd.DataFrame] = []
        if len(queries) and len(index):
            x, bucket, ids = np.stack(index["vector"]), index["bucket"].to_numpy(), index["ids"].to_numpy()
            length, most = (x**2).sum(1), min(2 * count, len(x))
            for begin in range(0, len(queries), 64):
                part = queries.iloc[begin : begin + 64]
                asked = np.stack(part["vector"])
                near = length - 2 * asked @ x.T
                visits = np.array([np.frombuffer(v, bool) for v in part["bucket"]])
                near[~visits[:, bucket]] = np.inf
                # Rounding can't move a neighbour out of twice as many as are wanted.
                at = np.argpartition(near, most - 1, axis=1)[:, :most]
                row, place = np.nonzero(np.isfinite(np.take_along_axis(near, at, 1)))
                at = at[row, place]
                distance = np.sqrt(((x[at] - asked[row]) ** 2).sum(1))
                found.append(pd.DataFrame({"query": part["query"].to_numpy()[row], "vec_id": ids[at], "score": distance}))
        out = pd.concat(found) if found else pd.DataFrame({"query": [], "vec_id": [], "score": []})
        out = out.explode("vec_id").astype({"query": "int64", "vec_id": "int64", "score": "float64"})
        return out.sort_values(["query", "score", "vec_id"]).groupby("query").head(count)

    return search


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``count`` nearest vectors found for
    each row of ``vectors`` (``vec_id``, ``embedding``) that ``is_query`` selects."""
    vectors = usable(vectors)
    spark = vectors.sparkSession
    # A query can need its own vector's first count + 1 ids: one of them is its own.
    few = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id")) <= count + 1
    distinct = vectors.withColumn("few", few).where("few").groupBy("vector").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
    distinct = stored(distinct, "distinct-vectors")
    sample = distinct.orderBy(F.xxhash64("vector")).limit(SAMPLE).select("vector").toPandas()["vector"]
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    held = distinct.count()
    # The sample is thinner than the table, so its neighbours of a lower rank lie as far.
    tables = spark.sparkContext.broadcast(fit_tables(np.stack(sample), math.ceil(count * len(sample) / held), held))

    asked = vectors.where(is_query).distinct()

    @F.arrow_udf("double")
    def reach(vectors: pa.Array) -> pa.Array:
        """How far a query's first search finds neighbours: without end, if it visits all buckets."""
        near = tables.value.reach
        return pa.array([math.inf if tables.value.probes(v, near)[0].all() else near for v in _matrix(vectors)], pa.float64())

    queries = asked.select("vector").distinct().withColumn("query", F.xxhash64("vector")).withColumn("reach", reach("vector"))
    queries = stored(queries, "distinct-queries")
    every = lambda n: F.explode(F.sequence(F.lit(0), n.cast("int") - 1))
    one_of = lambda n: F.pmod(F.xxhash64("vector"), n).cast("int")
    keys = ["tbl", "region", "slice", "block"]

    def searched(queries: DataFrame) -> DataFrame:
        index, probes = _hashed(distinct, tables, False), _hashed(queries, tables, True)
        sizes = index.groupBy("tbl", "region").agg(F.ceil(F.count("*") / SLICE_VECTORS).alias("slices"))
        if queries.count() > BLOCK_QUERIES:
            probes = stored(probes, "probes")
            sizes = sizes.join(probes.groupBy("tbl", "region").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("blocks")), ["tbl", "region"])
        else:
            sizes = sizes.withColumn("blocks", F.lit(1))
        sizes = stored(sizes, "regions")  # a few for every slice of the table
        place = lambda rows, own, other: (
            rows.join(sizes, ["tbl", "region"]).withColumn(own, one_of(F.col(f"{own}s"))).withColumn(other, every(F.col(f"{other}s")))
            .drop("slices", "blocks")
        )
        index, probes = place(index, "slice", "block"), place(probes, "block", "slice")
        found = probes.groupBy(*keys).cogroup(index.groupBy(*keys))
        return found.applyInPandas(_search(count + 1), "query long, vec_id long, score double")

    def nearest(found: DataFrame) -> DataFrame:
        found = found.groupBy("query", "vec_id").agg(F.min("score").alias("score"))  # tables find the same neighbours
        best = Window.partitionBy("query").orderBy("score", "vec_id")
        return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= count + 1)

    found = stored(nearest(searched(queries)), "neighbours")
    last = found.where(F.col("place") == count + 1).select("query", F.col("score").alias("last"))
    farther = queries.join(last, "query", "left").where(F.coalesce("last", F.lit(math.inf)) > F.col("reach"))
    farther = stored(farther.select("vector", "query", F.coalesce("last", F.lit(math.inf)).alias("reach")), "farther-queries")
    if not farther.isEmpty():
        found = nearest(found.drop("place").unionByName(searched(farther)))

    # Back from distinct query vectors to all queries, each without itself.
    same = queries.select("vector", "query").join(asked.withColumnRenamed("vec_id", "query_id"), "vector")
    answers = same.select("query", "query_id").join(found, "query").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id", "query").orderBy("score", "vec_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
