"""Nearest neighbours against exact inner products of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import tillstar.llm.nearest as nearest_module
from tillstar.llm.nearest import Codes, best_in_block, nearest


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(nearest_module, "VECTOR_BLOCK", 300)
    monkeypatch.setattr(nearest_module, "QUERY_BLOCK", 20)


def exact(rows, queries, k):
    found = {}
    for q in queries:
        scored = sorted((-float(np.dot(rows[q], v)), i) for i, v in rows.items() if i != q)[:k]
        found[q] = [(r + 1, i, -s) for r, (s, i) in enumerate(scored)]
    return found


def test_recall_and_scores_over_blocks(spark, small_blocks):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 48))
    rows = {i: (centres[i % 8] + rng.normal(size=48)).astype(np.float32).astype(float) for i in range(1000)}
    rows[998] = rows[999] = rows[5]  # ties
    odd = [(2000, None, 1), (2020, [0.0] * 48, 1), (2040, [float("nan")] * 48, 1), (2060, [1.0, None] * 24, 1), (2080, [1.0], 1)]
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in rows.items()] + odd, "vec_id long, embedding array<float>, rank int")
    out = {}
    for r in nearest(table, table.where(F.col("vec_id") % 20 == 0)).collect():
        out.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    expected = exact(rows, [i for i in rows if i % 20 == 0], 20)
    assert out.keys() == expected.keys()
    hits = 0
    for q, found in out.items():
        found.sort()
        assert [r for r, _, _ in found] == list(range(1, 21))
        assert all(abs(s - np.dot(rows[q], rows[i])) < 1e-9 for _, i, s in found)
        hits += len({i for _, i, _ in found} & {i for _, i, _ in expected[q]})
    assert hits / (20 * len(out)) > 0.99


def test_few_rows_and_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest(table, table.where("vec_id = 0")).orderBy("rank").collect()] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]
    assert nearest(table.limit(0), table.limit(0)).count() == 0
    assert nearest(table, table.limit(0)).count() == 0


def test_repeated_rows_count_once(spark):
    rows = [(i, [1.0, float(i)]) for i in range(30)]
    table = spark.createDataFrame([*rows, rows[0], rows[0], rows[29]], "vec_id long, embedding array<float>")
    got = [r.vec_id for r in nearest(table, table.where("vec_id = 0")).orderBy("rank").collect()]
    assert got == list(range(1, 21))


def test_error_bound_passes_over_hardly_any_neighbour():
    vectors = np.random.default_rng(4).normal(size=(8000, 64)).astype(np.float32)
    ids, queries = np.arange(8000), vectors[:400]
    codes = Codes(vectors.mean(0))
    scores = queries @ vectors.T
    scores[ids[:400], ids[:400]] = -np.inf
    expected = {(q, v) for q, best in enumerate(np.argsort(-scores, 1)[:, :20].tolist()) for v in best}
    found = {pair for query, vector, _ in best_in_block(codes, ids[:400], queries, ids, vectors, *codes.encode(vectors), 20)
             for pair in zip(query.tolist(), vector.tolist())}
    assert len(found & expected) / len(expected) > 0.999
