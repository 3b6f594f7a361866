"""Whitened components against numpy's eigenvectors and exact integers."""

import math

import numpy as np
import pytest

from tidemark.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def embeddings(n=300, dims=7):
    rng = np.random.default_rng(3)
    made = rng.normal(size=(n, dims)) @ rng.normal(size=(dims, dims))
    made[:, 1] = made[:, 0]  # one dimension repeats another
    return made.astype(np.float32)


def test_results_equal_those_of_numpy(spark):
    made = embeddings()
    odd = [(900, None, "a"), (901, [1.0] * 6 + [None], "b"), (902, [math.nan] * 7, "c"), (903, [math.inf] + [0.0] * 6, "d"), (904, [], "e")]
    rows = [(i // 2, v.tolist(), "x") for i, v in enumerate(made)]
    got = whitening.whitened(spark.createDataFrame(rows + odd, SCHEMA), most=5).toPandas()
    x = np.floor(made.astype(float) * 64).astype(int) + 1_000_000
    n, off = len(x), len(x) * x - x.sum(0)
    values, ways = np.linalg.eigh(np.cov((x - x.mean(0)).T, bias=True))
    assert len(got) == n * 5 and set(got.n) == {n} and got.identity_error.max() < 1e-9
    assert sorted(got[got.component == 1].deviation) == sorted((off ** 2).sum(1))
    for k in range(1, 6):
        mine = got[got.component == k]
        want = (x - x.mean(0)) @ ways[:, -k] / math.sqrt(values[-k])
        want = want if abs(want.max() - mine.whitened.max()) < 1e-6 else -want
        assert np.allclose(np.sort(mine.whitened), np.sort(want), atol=1e-8)
        assert np.allclose(mine.explained, values[-k] / values.sum(), rtol=1e-9)


def test_components_without_variance_are_left_out(spark):
    made = embeddings()
    frame = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(made)], SCHEMA)
    assert whitening.whitened(frame).agg({"component": "max"}).first()[0] == 6
    assert whitening.whitened(frame.where("vec_id = 1")).count() == 0
    assert whitening.whitened(frame.limit(0)).count() == 0


def test_vectors_of_two_lengths_are_refused(spark):
    with pytest.raises(ValueError):
        whitening.whitened(spark.createDataFrame([(1, [1.0], ""), (2, [1.0, 2.0], "")], SCHEMA))


@pytest.mark.parametrize("dims", [1, 2, 9, 40])
def test_small_eigenvalues_keep_their_digits(dims):
    rng = np.random.default_rng(dims)
    way = np.linalg.qr(rng.normal(size=(dims, dims)))[0]
    scale = 10.0 ** -rng.integers(0, 5, dims)
    matrix = (way * scale) @ way.T
    values, ways = whitening.components((matrix + matrix.T) / 2)
    assert np.allclose(values, np.sort(scale)[::-1], rtol=1e-9)
    assert np.allclose(ways.T @ ways, np.eye(dims), atol=1e-10)


def test_deviations_beyond_a_long_are_null(spark):
    frame = spark.createDataFrame([(i, [float(1 << 33) * (i % 2), 1.0], "") for i in range(4)], SCHEMA)
    got = whitening.whitened(frame).collect()
    assert len(got) == 4 and {r.deviation for r in got} == {None}
