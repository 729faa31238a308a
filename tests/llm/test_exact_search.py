"""The exact search for inner products against all products. All vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedpulse.llm import exact_search

SCHEMA = "vec_id long, embedding array<double>, band string, query int"


def _expected(rows, scale, step, count):
    ids = np.array([i for i, _ in rows])
    whole = np.array([[math.floor(scale * x) for x in v] for _, v in rows])
    found = []
    for query, vector in zip(ids, whole):
        if query % step == 0:
            scores = whole @ vector
            order = [j for j in np.lexsort((ids, -scores)) if ids[j] != query][:count]
            found += [(query, rank, ids[j], scores[j]) for rank, j in enumerate(order, 1)]
    return sorted(found)


def _found(spark, rows, scale, step, count):
    vectors = spark.createDataFrame([(*row, "clash", 1) for row in rows], SCHEMA)
    found = exact_search.largest_products(exact_search.whole_vectors(vectors, scale), F.col("vec_id") % step == 0, count)
    return sorted(map(tuple, found.collect()))


@pytest.mark.parametrize("part, block", [(20_000, 50_000), (100, 7)])
def test_close_vectors_of_many_lengths(spark, monkeypatch, part, block):
    monkeypatch.setattr(exact_search, "PART_VECTORS", part)
    monkeypatch.setattr(exact_search, "BLOCK_QUERIES", block)
    monkeypatch.setattr(exact_search, "FIRST_VECTORS", 200)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(10, 12))
    rows = [(i, ((centres[i % 10] + rng.normal(size=12) * 0.02) * (1 + i % 7)).tolist()) for i in range(1_500)]
    rows += [(2_000 + i, rows[3][1]) for i in range(100)] + [(2_500, [0.0] * 12)]  # copies tie
    odd = [(3_000, None), (3_010, [None] * 12), (3_020, [math.nan] * 12), (3_030, [math.inf] * 12), (None, rows[0][1]), (3_040, [1.0])]
    assert _found(spark, rows + odd + rows[:5], 100, 10, 5) == _expected(rows, 100, 10, 5)


def test_few_large_and_no_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-(2**25), 2**25, 6).astype(float).tolist()) for i in range(4)]
    assert _found(spark, rows, 1, 1, 5) == _expected(rows, 1, 1, 5)
    assert _found(spark, [], 1, 1, 5) == []


def test_narrowing_loses_no_near_vector():
    rng = np.random.default_rng(3)
    unit = rng.normal(size=(4_000, 3))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    for query in [*unit[:50], np.array([1.0, 0, 0]), np.array([0, -1.0, 0])]:
        for cosine in (0.8, 0.97, 1.0):
            assert set(np.flatnonzero(unit @ query >= cosine)) <= set(exact_search.narrowed(query, cosine, unit))
