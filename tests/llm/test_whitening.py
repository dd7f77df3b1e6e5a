import numpy as np
import pytest

from demandcast.llm.whitening import largest_directions, whiten

SCHEMA = "vec_id long, x array<long>, n int"


@pytest.mark.parametrize("width, k", [(200, 6), (40, 40), (9, 20), (1, 1)])
def test_directions_of_known_matrices(width, k):
    rng = np.random.default_rng(width)
    turn = np.linalg.qr(rng.normal(size=(width, width)))[0]
    values = np.sort(rng.random(width) ** 4)[::-1] * 50
    values[:2] = values[:2].mean()  # equal ones, too
    whole = (turn * values) @ turn.T
    got, found = largest_directions(lambda w: whole @ w, width, k)
    assert np.abs(got - np.sort(values)[::-1][:k]).max() < 1e-12 * values[0]
    assert np.abs(whole @ found - found * got).max() < 1e-12 * values[0]
    assert np.abs(found.T @ found - np.eye(found.shape[1])).max() < 1e-12


def test_equals_full_decomposition(spark):
    rng = np.random.default_rng(5)
    x = np.floor(rng.normal(size=(900, 12)) @ rng.normal(size=(12, 12)) * 30).astype(int) + 1_000_000
    x[100:400] = x[0]
    odd = [(-1, None, 0), (-2, [], 0), (-3, [None] * 12, 0), (-4, [1, 2], 0)]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), 7).orderBy("vec_id").collect()
    assert [r.vec_id for r in got] == list(range(900)) and {r.n for r in got} == {900}
    z = x - x.mean(0)
    values, vectors = np.linalg.eigh(z.T @ z / 900)
    values, want = values[::-1][:7], z @ vectors[:, ::-1][:, :7] / np.sqrt(values[::-1][:7])
    have = np.array([r.whitened for r in got])
    assert np.abs(have - want * np.sign((have * want).sum(0))).max() < 1e-9
    assert np.allclose(got[0].explained, values / (z**2).sum() * 900, rtol=1e-12)
    assert got[0].identity_error < 1e-10
    sums = x.sum(0)
    assert [int(r.squares) for r in got] == [sum(int(900 * a - b) ** 2 for a, b in zip(v, sums)) for v in x]


def test_without_variance(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    got = whiten(spark.createDataFrame([(1, [5, 5], 0), (None, [5, 5], 0)], SCHEMA)).collect()
    assert [(r.whitened, r.squares, r.identity_error) for r in got] == [([], 0, 0.0)] * 2
    got = whiten(spark.createDataFrame([(1, [5, 5], 0), (2, [7, 7], 0)], SCHEMA)).collect()
    assert sorted(len(r.whitened) for r in got) == [1, 1] and abs(abs(got[0].whitened[0]) - 1) < 1e-12
