import math

import numpy as np
import pytest

from spograph.llm import nearest, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, score int"


def table(spark, vectors, first=0):
    return spark.createDataFrame([(first + i, v if v is None else [c if c is None else float(c) for c in v], 1, "x", 0) for i, v in enumerate(vectors)], SCHEMA)


@pytest.fixture(scope="module")
def odd_vectors():
    """Vectors in 12 dimensions with groups, equal rows, and unusable ones at the end."""
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((30, 12))
    rows = centres[draw.integers(0, 30, 700)] + 0.3 * draw.standard_normal((700, 12))
    rows[100:140] = rows[100]
    return [*rows.astype(np.float32).tolist(), None, [], [0.0] * 12, [None, *[1.0] * 11], [math.nan] * 12, [math.inf] * 12, [1.0, 2.0]]


def test_nearest_vectors_recall_and_order(spark, odd_vectors):
    vectors = table(spark, odd_vectors)
    found = nearest.nearest_vectors(vectors, vectors.where("vec_id % 7 = 0"), k=10).collect()
    whole = np.array(odd_vectors[:700], float)
    exact = whole @ whole.T
    by_query: dict = {}
    for row in found:
        by_query.setdefault(row.query_id, []).append(row)
    assert set(by_query) == set(range(0, 700, 7))
    hits = 0
    for query, rows in by_query.items():
        rows.sort(key=lambda row: row.rank)
        assert [row.rank for row in rows] == list(range(1, 11))
        assert [(-row.score, row.vec_id) for row in rows] == sorted((-row.score, row.vec_id) for row in rows)
        assert all(row.vec_id != query and abs(row.score - exact[query, row.vec_id]) < 1e-9 for row in rows)
        others = sorted((-exact[query, i], i) for i in range(700) if i != query)
        hits += sum(row.score >= -others[9][0] - 1e-9 for row in rows)
    assert hits >= 0.9 * 10 * len(by_query)


def test_nearest_vectors_across_blocks(spark, odd_vectors, monkeypatch):
    vectors = table(spark, odd_vectors)
    whole = nearest.nearest_vectors(vectors, vectors.where("vec_id < 40"), k=5).collect()
    monkeypatch.setattr(nearest, "BLOCK_VECTORS", 100)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 16)
    parts = nearest.nearest_vectors(vectors, vectors.where("vec_id < 40"), k=5).collect()
    assert len(set(whole) & set(parts)) >= 0.9 * len(whole) and len(parts) == len(whole)


def test_nearest_vectors_of_small_tables(spark):
    few = table(spark, [[1.0, 0.0], [1.0, 1.0], [-1.0, 0.0]])
    found = nearest.nearest_vectors(few, few, k=20).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in found[:2]] == [(0, 1, 1, 1.0), (0, 2, 2, -1.0)] and len(found) == 6
    nothing = few.where("vec_id < 0")
    assert nearest.nearest_vectors(nothing, nothing).count() == 0
    assert nearest.nearest_vectors(few, nothing).count() == 0
    repeated = few.union(few)
    assert nearest.nearest_vectors(repeated, repeated, k=20).count() == 12


def test_whitened_grid_equals_direct_computation(spark, odd_vectors):
    rows = whitening.whitened_grid(table(spark, odd_vectors)).collect()
    vectors = np.floor(np.array([*odd_vectors[:700], [0.0] * 12], float) * 256)
    fit = np.unique(vectors, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    white = (vectors - fit.mean(axis=0)) @ directions / np.sqrt(values)
    deviations = ((len(fit) * vectors - fit.sum(axis=0)) ** 2).sum(axis=1)
    assert len(rows) == 4 * 701
    got = {(r.vec_id, r.component): r for r in rows}
    for component in range(4):
        column = np.array([got[i if i < 700 else 702, component + 1].whitened for i in range(701)])
        expected = white[:, component]
        assert np.allclose(column, expected * np.sign(column @ expected), atol=1e-9)
    for (vec_id, component), row in got.items():
        assert row.n == len(fit) and row.deviation == int(deviations[min(vec_id, 700)])
        assert abs(row.explained - values[component - 1] / values.sum()) < 1e-9 and row.identity_error < 1e-9


def test_whitening_keeps_digits_of_weak_directions(spark):
    """The covariance matrix of these columns loses the weakest direction; its factor doesn't."""
    draw = np.random.default_rng(5)
    vectors = draw.standard_normal((400, 3)) @ np.diag([1.0, 1e-4, 1e-7]) @ np.linalg.qr(draw.standard_normal((3, 3)))[0]
    rows = spark.createDataFrame([(v.tolist(),) for v in vectors], "vector array<double>")
    model = whitening.fit(rows, 3)
    exact = np.linalg.svd(vectors - vectors.mean(axis=0))[1] ** 2 / 400
    assert np.allclose(model.variances, exact, rtol=1e-6)
    assert whitening.identity_error(rows, model) < 1e-6


def test_whitening_of_flat_and_empty_tables(spark):
    flat = table(spark, [[1, 2, 2], [2, 2, 2], [5, 2, 2]])
    assert {(r.component, r.n) for r in whitening.whitened_grid(flat).collect()} == {(1, 3)}
    assert whitening.whitened_grid(table(spark, [[1, 2]] * 3)).count() == 0
    assert whitening.whitened_grid(flat.where("vec_id < 0")).count() == 0
    assert whitening.whitened_grid(table(spark, [None, [None]])).count() == 0
