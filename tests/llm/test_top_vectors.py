import numpy as np
from pyspark.sql import functions as F

from demandcast.llm import top_vectors
from demandcast.llm.top_vectors import add_slices, slices_of, top_vectors as search

SCHEMA = "vec_id long, embedding array<float>, rank int"


def by_hand(rows, divisor, k):
    x = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)) for i, v in rows]
    out = {}
    for own, q in x:
        if own % divisor == 0:
            best = sorted((-int(q @ v), i) for i, v in x if i != own)[:k]
            out.update({(own, rank): (i, -score) for rank, (score, i) in enumerate(best, 1)})
    return out


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_vectors, "QUERIES", 40)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(2_000, 24)) / 5
    x[300:1_000] = x[7]  # many copies, so ties are settled by id
    x[1_000:1_200] = x[8] + rng.normal(size=(200, 24)) / 500
    x[0] = 0
    rows = [(i * 3, v.tolist()) for i, v in enumerate(x)]
    odd = [None, [], [float("nan")] * 24, [float("inf")] + [0.0] * 23, [None] * 24, [1.0] * 3, [1e30] * 24]
    table = [(i, v, 0) for i, v in rows] + [(20 * i + 100_000, v, 0) for i, v in enumerate(odd)] + [(None, rows[0][1], 0)]
    for parts in (1, 7):
        got = search(spark.createDataFrame(table, SCHEMA).repartition(parts), F.col("vec_id") % 20 == 0).collect()
        assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got} == by_hand(rows, 20, 5)
        assert len(got) == 5 * 100


def test_few_or_no_rows(spark):
    table = [(0, [0.5, 1.0], 0), (1, [0.25, -1.0], 0), (1, [0.25, -1.0], 0)]
    got = search(spark.createDataFrame(table, SCHEMA), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 128 * 64 - 256 * 256)] * 2
    assert search(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0


def test_slices_add_up():
    rng = np.random.default_rng(3)
    x, query = rng.integers(-300, 300, (130, 9)), rng.integers(-300, 300, 9)
    sums = np.unpackbits(add_slices(query, slices_of(x)).view(np.uint8), 1, bitorder="little")[:, :130].astype(int)
    whole = (sums << np.arange(len(sums))[:, None]).sum(0) - ((x - x.min(0)) >> 3) @ query
    assert (whole == whole[0]).all()
