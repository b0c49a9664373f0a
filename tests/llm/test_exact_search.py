"""Exact search and hard negatives against brute force over all pairs."""

import numpy as np
import pytest

from tillstar.llm import exact_search, vector_blocks
from tillstar.llm.exact_search import SEGMENT_LENGTHS, descriptions, surviving_scores, top_scores
from tillstar.llm.hard_negatives import hard_negatives, windows

SCHEMA = "vec_id long, embedding array<float>, label int, query_id string"


def made_up_rows(count, seed=3, width=20):
    """Vectors around four centres, one of them repeated many times, and rows that take no part."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, width))
    label = rng.integers(0, 4, count)
    vectors = (centres[label] + rng.normal(size=(count, width))) / 8
    vectors[rng.random(count) < 0.2] = vectors[0]
    rows = [(i, [float(x) for x in v], int(lab), "x") for i, (v, lab) in enumerate(zip(vectors.astype(np.float32), label))]
    odd = [(None, [1.0] * width, 1, None), (count, None, 1, None), (count + 1, [None] * width, 1, None),
           (count + 2, [float("nan")] * width, 1, None), (count + 3, [float("inf")] * width, 1, None),
           rows[7], (count + 4, [0.5, 0.25], 2, None), (count + 5, [], 3, None)]
    return rows, odd


def whole_numbers(rows, width=20):
    found = {r[0]: np.array([int(np.floor(256.0 * x)) for x in r[1]] + [0] * (width - len(r[1])), dtype=object) for r in rows}
    return found


@pytest.fixture(params=[64, 4096])
def small_blocks(request, monkeypatch):
    monkeypatch.setattr(vector_blocks, "LEAST_ROWS", request.param)


def test_top_scores_equal_brute_force(spark, small_blocks):
    rows, odd = made_up_rows(300)
    df = spark.createDataFrame(rows + odd, SCHEMA)
    got = [tuple(r) for r in top_scores(df, df.where("vec_id % 7 = 0"), k=5).collect()]
    vectors = whole_numbers(rows + odd[-2:])
    expected = []
    for query in [i for i in vectors if i % 7 == 0]:
        ranked = sorted((-int(vectors[query] @ v), i) for i, v in vectors.items() if i != query)[:5]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(ranked, 1)]
    assert sorted(got) == sorted(expected)


def test_fewer_candidates_than_asked_for(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [0.5, 0.5])], "vec_id long, embedding array<double>")
    got = sorted(tuple(r) for r in top_scores(df, df.where("vec_id = 0"), k=5).collect())
    assert got == [(0, 1, 2, 32768), (0, 2, 1, -65536)]
    assert top_scores(df.where("false"), df, k=5).count() == 0
    assert top_scores(df, df.where("false"), k=5).count() == 0


def test_descriptions_bound_the_inner_product_ever_closer():
    rng = np.random.default_rng(5)
    a, b = rng.normal(size=(2, 200, 30)) + 0.3
    exact = np.einsum("ij,ij->i", a, b)
    bounds = [np.einsum("ij,ij->i", descriptions(a, n), descriptions(b, n)) for n in (*SEGMENT_LENGTHS, 1)]
    for bound in bounds:
        assert (bound >= exact - 1e-9).all()
    assert np.allclose(bounds[-1], exact)
    assert bounds[0].mean() > bounds[-2].mean()


def test_vectors_that_cannot_be_among_the_best_are_not_scored():
    rng = np.random.default_rng(6)
    vectors = np.floor(rng.normal(size=(2000, 32)) * 20)
    vectors[:20] += 200
    queries = vectors[:3]
    scores = surviving_scores(queries, vectors, np.ones((3, 2000), bool), 5)
    assert np.isfinite(scores).sum() < 3 * 40
    exact = queries @ vectors.T
    assert (np.sort(scores, axis=1)[:, -5:] == np.sort(exact, axis=1)[:, -5:]).all()


def brute_force_negatives(vectors, labels, anchors, positives=5, negatives=10):
    found = []
    for a in anchors:
        ranked = sorted((-int(vectors[a] @ v), i) for i, v in vectors.items() if i != a)
        for falling, p in [x for x in ranked if labels[x[1]] == labels[a]][:positives]:
            inside = [(-s, i) for s, i in ranked if labels[i] != labels[a] and 30 * -falling <= 100 * -s <= 90 * -falling]
            found += [(a, p, rank, i, -falling, s) for rank, (s, i) in enumerate(inside[:negatives], 1)]
    return found


def test_hard_negatives_equal_brute_force(spark, small_blocks):
    rows, odd = made_up_rows(300, seed=9)
    odd.append((900, [0.1] * 20, None, None))
    df = spark.createDataFrame(rows + odd, SCHEMA)
    got = [tuple(r) for r in hard_negatives(df, df.where("vec_id % 10 = 0")).collect()]
    vectors, labels = whole_numbers(rows + odd[-3:-1]), {r[0]: r[2] for r in rows + odd[-3:-1]}
    expected = brute_force_negatives(vectors, labels, [i for i in vectors if i % 10 == 0])
    assert len(expected) > 500
    assert sorted(got) == sorted(expected)
    assert hard_negatives(df.where("false"), df.where("false")).count() == 0


def test_a_positive_of_score_zero_takes_negatives_of_score_zero(spark):
    df = spark.createDataFrame([(100, [0.0, 1.0], 1), (5, [1.0, 0.0], 1), (1, [2.0, 0.0], 2), (7, [3.0, 0.0], 2),
                                (8, [0.0, -1.0], 2)], "vec_id long, embedding array<double>, label int")
    got = sorted(tuple(r) for r in hard_negatives(df, df.where("vec_id = 100")).collect())
    assert got == [(100, 5, 1, 1, 0, 0), (100, 5, 2, 7, 0, 0)]


def test_windows_are_filled_from_a_stream():
    keys = iter([((1, -100, 0, 4), None), ((1, -95, 1, 5), None), ((1, -90, 1, 6), None), ((1, -80, 0, 7), None),
                 ((1, -50, 1, 8), None), ((2, -50, 1, 8), None)])
    assert list(windows(keys, negatives=2)) == [(1, 4, 1, 6, 100, 90), (1, 4, 2, 8, 100, 50), (1, 7, 1, 8, 80, 50)]
