"""Vector and matrix jobs against NumPy on the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tableworks.operators import matrices as mx
from tableworks.plans import matrices as jobs
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def tables(sf01):
    feats = pq.read_table(os.path.join(sf01, "feature_rows.parquet")).to_pylist()
    cells = pq.read_table(os.path.join(sf01, "matrix_cells.parquet")).to_pylist()
    weights = pq.read_table(os.path.join(sf01, "weight_cells.parquet")).to_pylist()
    return feats, cells, weights


def _valid(v):
    return v is not None and len(v) == 8 and all(x is not None for x in v)


def test_dot_scores(spark, sf01, tables):
    w = jobs.DEFAULT_WEIGHTS
    exp = Counter((r["row_id"], float(np.dot(r["vec"], w)) if _valid(r["vec"]) else None) for r in tables[0])
    assert_same_rows(jobs.vector_dot_scores_job(spark, sf01), exp)


def test_vector_transform(spark, sf01, tables):
    def each(v, fn):
        return None if v is None else tuple(None if x is None else float(fn(x)) for x in v)

    exp = Counter()
    for r in tables[0]:
        v = r["vec"]
        exp[(r["row_id"], None if v is None or len(v) < 1 else v[0],
             None if v is None else tuple(v[1:4]),
             each(v, lambda x: x + 2), each(v, lambda x: math.floor(x + 0.5)), each(v, math.ceil),
             each(v, math.floor), each(v, lambda x: (x > 0) - (x < 0)), each(v, abs))] += 1
    assert_same_rows(jobs.vector_transform_job(spark, sf01), exp)


def test_small_examples(spark):
    a = spark.createDataFrame([(0, 0, 1.0), (0, 1, 2.0), (1, 0, 3.0), (1, 1, 4.0)], "i bigint, j bigint, v double")
    b = spark.createDataFrame([(0, 0, 5.0), (0, 1, 6.0), (1, 0, 7.0), (1, 1, 8.0)], "i bigint, j bigint, v double")
    prod = {(r.i, r.k): r.v for r in mx.multiply(a, b, 4, 1).collect()}
    assert prod == {(0, 0): 19.0, (0, 1): 22.0, (1, 0): 43.0, (1, 1): 50.0}
    sums = {(r.i, r.j): r.sum_v for r in mx.elementwise(a, b).collect()}
    assert sums == {(0, 0): 6.0, (0, 1): 8.0, (1, 0): 10.0, (1, 1): 12.0}
    nine = spark.createDataFrame([([1.0, 2.0, 3.0],), ([4.0, 5.0, 6.0],), ([7.0, 8.0, 9.0],)], "vec array<double>")
    sigma = mx.singular_values(mx.tall_r(nine, "vec", 3)[0])
    assert mx.numerical_rank(sigma, 3, 3) == 2


def test_matrix_cell_jobs(spark, sf01, tables):
    cells = tables[1]
    by = defaultdict(dict)
    for c in cells:
        by[c["matrix_name"]][(c["i"], c["j"])] = c["v"]
    summary, axes = Counter(), Counter()
    for name, m in by.items():
        rows = sorted({i for i, _ in m})
        ncols = max(j for _, j in m) + 1
        dense = [m.get((i, j), 0.0) for i in rows for j in range(ncols)]
        summary[(name, len(rows), ncols, len(m), max(dense), min(dense), round(sum(m.values()), 6))] += 1
        for i in rows:
            axes[(name, "row", i, round(sum(v for (ii, _), v in m.items() if ii == i), 6))] += 1
        for j in range(ncols):
            axes[(name, "col", j, round(sum(v for (_, jj), v in m.items() if jj == j), 6))] += 1
    assert_same_rows(jobs.matrix_summary_job(spark, sf01), summary)
    assert_same_rows(jobs.matrix_axis_sums_job(spark, sf01), axes)
    a, b = by["a"], by["b"]
    ew = Counter()
    for key in set(a) | set(b):
        x, y = a.get(key, 0.0), b.get(key, 0.0)
        ew[(key[0], key[1], x + y, None if y == 0 else x / y, x == y)] += 1
    assert_same_rows(jobs.matrix_elementwise_job(spark, sf01), ew)
    w = {(c["i"], c["j"]): c["v"] for c in tables[2]}
    kmax = max(k for _, k in w)
    mm = Counter()
    for i in sorted({i for i, _ in a}):
        for k in range(kmax + 1):
            mm[(i, k, round(sum(v * w.get((j, k), 0.0) for (ii, j), v in a.items() if ii == i), 6))] += 1
    assert_same_rows(jobs.matrix_multiply_job(spark, sf01), mm)
    assert_same_rows(jobs.matrix_transpose_job(spark, sf01), Counter((j, i, v) for (i, j), v in a.items()))
    ra = {i: n for n, i in enumerate(sorted({i for i, _ in a}))}
    rb = {i: n + len(ra) for n, i in enumerate(sorted({i for i, _ in b}))}
    st = Counter((ra[i], j, v) for (i, j), v in a.items()) + Counter((rb[i], j, v) for (i, j), v in b.items())
    assert_same_rows(jobs.matrix_stack_job(spark, sf01), st)


def test_least_squares_and_spectrum(spark, sf01, tables):
    used = [r for r in tables[0] if _valid(r["vec"])]
    x = np.array([r["vec"] for r in used])
    fit = [r for r in used if r["target"] is not None]
    b = np.linalg.lstsq(np.array([r["vec"] for r in fit]), np.array([r["target"] for r in fit]), rcond=None)[0]
    got = {r.j: r.coefficient for r in jobs.least_squares_fit_job(spark, sf01).collect()}
    assert np.allclose([got[j] for j in range(8)], b, rtol=1e-7, atol=1e-9)
    sigma = np.linalg.svd(x, compute_uv=False)
    got_s = [r.sigma for r in sorted(jobs.matrix_singular_values_job(spark, sf01).collect(), key=lambda r: r.k)]
    assert np.allclose(got_s, sigma, rtol=1e-8)
    rank = jobs.matrix_rank_job(spark, sf01).first()
    assert (rank.n_rows, rank.n_cols, rank.rank) == (len(used), 8, int(np.linalg.matrix_rank(x)))


def test_transform_keeps_elements_beyond_whole_numbers(spark):
    odd = [1e19, -1e300, float("inf"), float("nan"), 2.0 ** 52 + 1, -2.5, None]
    row = mx.transform_vectors(spark.createDataFrame([(1, odd)], "id int, vec array<double>"), "id", "vec").first()
    for column, expected in (("rounded", -2.0), ("ceiled", -2.0), ("floored", -3.0)):
        got = row[column]
        assert got[:3] == odd[:3] and math.isnan(got[3]) and got[4:] == [odd[4], expected, None]


def test_components_and_projection(spark, sf01, tables):
    used = {r["row_id"]: r["vec"] for r in tables[0] if _valid(r["vec"])}
    x = np.array(list(used.values()))
    _, sigma, vectors = np.linalg.svd(x, full_matrices=False)
    vectors *= np.sign(vectors[np.arange(8), np.abs(vectors).argmax(1)])[:, None]
    rows = sorted(jobs.vector_components_job(spark, sf01).collect(), key=lambda r: r.k)
    assert np.allclose([r.sigma for r in rows], sigma, rtol=1e-8) and [r.k for r in rows] == list(range(1, 9))
    assert np.allclose([r.component for r in rows], vectors, atol=1e-7)
    for k in (3, 8):
        got = {r.row_id: r.projected for r in jobs.vector_projection_job(spark, sf01, k).collect()}
        assert got.keys() == used.keys()
        assert np.allclose(np.array([got[i] for i in used]), x @ vectors[:k].T, atol=1e-6 * np.abs(x).max())


def test_pseudo_inverse(spark, sf01, tables):
    used = {r["row_id"]: r["vec"] for r in tables[0] if _valid(r["vec"])}
    got = {r.row_id: r.inverse for r in jobs.matrix_pseudo_inverse_job(spark, sf01).collect()}
    expected = np.linalg.pinv(np.array(list(used.values())))
    assert np.allclose(np.array([got[i] for i in used]).T, expected, atol=1e-7 * np.abs(expected).max())


@pytest.mark.parametrize("rank", [0, 1, 2, 3])
def test_least_squares_and_inverse_without_full_rank(spark, rank):
    rng = np.random.default_rng(rank)
    x = np.round(rng.normal(size=(40, rank)), 2) @ np.round(rng.normal(size=(rank, 3)), 2) if rank else np.zeros((40, 3))
    y = rng.normal(size=40)
    table = spark.createDataFrame([(i, v, t) for i, (v, t) in enumerate(zip(x.tolist(), y.tolist()))],
                                  "id int, vec array<double>, target double")
    inverse = np.linalg.pinv(x, rcond=1e-12)
    assert np.allclose(mx.least_squares(table, "vec", "target", 3), inverse @ y, atol=1e-9)
    got = {r.id: r.inverse for r in mx.inverse_columns(table, "id", "vec", 3).collect()}
    assert np.allclose(np.array([got[i] for i in range(40)]).T, inverse, atol=1e-9)


def test_large_factors_are_multiplied_in_blocks(spark, sf01, monkeypatch):
    whole = Counter(tuple(r) for r in jobs.matrix_multiply_job(spark, sf01).collect())
    monkeypatch.setattr(mx, "MAX_BROADCAST_CELLS", 0)
    assert Counter(tuple(r) for r in jobs.matrix_multiply_job(spark, sf01).collect()) == whole
    rng = np.random.default_rng(4)
    a, b = (rng.integers(-4, 5, size=shape) * (rng.random(shape) < 0.2) for shape in ((90, 70), (70, 50)))

    def table(m):
        return spark.createDataFrame([(int(i), int(j), float(m[i, j])) for i, j in zip(*np.nonzero(m))], "i long, j long, v double")

    product = mx.multiply_blocks(table(a), table(b), block=16, group_blocks=2)
    assert "Broadcast" not in product._jdf.queryExecution().executedPlan().toString()
    assert {(r.i, r.k): r.v for r in product.collect()} == {(i, k): (a @ b)[i, k] for i, k in zip(*np.nonzero(a @ b))}
    assert mx.multiply_blocks(table(a), table(b).limit(0)).count() == 0
    square = a.T @ a
    half = mx.multiply_blocks(table(a.T), table(a), block=16, group_blocks=2, upper=True)
    assert {(r.i, r.k): r.v for r in half.collect()} == {(i, k): square[i, k] for i, k in zip(*np.nonzero(square)) if i <= k}


def test_full_inner_numbers_are_dealt_into_more_groups(spark):
    """Rows 0-15 fill 10 blocks of 16 columns; rows 16-31 have a cell each, so they are sent once."""
    full = spark.range(16 * 160).selectExpr("id % 16 AS i", "id div 16 AS j")
    sparse = spark.range(16).selectExpr("id + 16 AS i", "id * 10 AS j")
    cells = full.union(sparse).selectExpr("i", "j", "1D AS v")
    assert {r.inner: r.n_right for r in mx._groups(cells, "right", 16, 64).collect()} == {0: 3, 1: 1}
    assert {r.inner: r.n_right for r in mx._groups(cells, "right", 16, 1).collect()} == {0: 10, 1: 1}
