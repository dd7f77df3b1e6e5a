import numpy as np

from demandcast.llm.vectors import k_means, linked_pairs, near_vectors, nearest_cells, needed_visits, regions_of

SCHEMA = "vec_id long, embedding array<float>, component_id int"


def test_recall_against_all_pairs(spark):
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(300, 16))
    x = (centers[rng.integers(0, 300, 3000)] + rng.normal(size=(3000, 16)) * 0.35).astype(np.float32)
    x[100:900] = x[100]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 3]
    rows = [(i + 10, v.tolist(), 0) for i, v in enumerate(x)] + [(i, v, 0) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    assert all(got[i].n_links == 0 and got[i].kept and got[i].component_id == i for i in range(len(odd)))
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    want = links.sum(1) - 1
    n = np.array([got[i + 10].n_links for i in range(len(x))])
    assert (n <= want).all() and n.sum() >= 0.97 * want.sum()
    label = np.arange(len(x))
    while (new := np.where(links, label, len(x)).min(1)).tolist() != label.tolist():
        label = new
    same = np.mean([got[i + 10].component_id == label[i] + 10 for i in range(len(x))])
    assert same > 0.95 and all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_no_rows(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_visits_suffice_for_large_tables_without_pairs_in_the_sample():
    rng = np.random.default_rng(5)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    sample, x = unit(rng.normal(size=(6_000, 64))), unit(rng.normal(size=(1_000, 64)))
    aside = rng.normal(size=x.shape)
    y = 0.9 * x + np.sqrt(0.19) * unit(aside - (aside * x).sum(1, keepdims=True) * x)
    fitted, fresh = sample[:4_500], sample[4_500:]
    books = [k_means(fitted[:, :32], 288), k_means(fitted[:, 32:], 288)]  # as for a million vectors
    for width in (1, 40):
        visits = needed_visits(sample, fresh, books, 0.9, width)
        (own_x, from_x), (own_y, from_y) = (
            [regions_of(nearest_cells(v, books, n), 288, width) for n in (1, visits)] for v in (x, y)
        )
        assert ((from_x == own_y).any(1) | (from_y == own_x).any(1)).mean() > 0.97


def test_cosines_at_the_limit_are_decided_in_double_precision():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(50, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    exact = x @ x.T
    # double precision itself depends on the order of additions in the last digits
    for least in exact[np.triu_indices(50, 1)][:200] + np.tile([1e-14, -1e-14], 100):
        assert (linked_pairs(x, x, least) == (exact >= least)).all()
