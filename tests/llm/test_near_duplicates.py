import random

import numpy as np

from demandcast.llm import near_duplicates as module
from demandcast.llm.components import components
from demandcast.llm.near_duplicates import HASHES, connecting, least_equal, likely, near_duplicates

SCHEMA = "component_id string, doc_id long, text string, node int"


def by_hand(rows):
    """Compare all pairs and follow the links."""
    sets = []
    for _, text in rows:
        w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and label[i] != label[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                label = [label[j] if x == label[i] else x for x in label]
    least = {}
    for (i, _), x in zip(rows, label):
        if i is not None:
            least[x] = min(i, least.get(x, i))
    return sorted(((i if i is not None else -1), len(s), least[x] if i is not None else -1) for (i, _), s, x in zip(rows, sets, label))


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(2)
    word = lambda: rng.choice(["a", "The", "é"] + [f"w{i}" for i in range(400)])
    rows, i = [], 500
    for group in range(12):
        base = [word() for _ in range(rng.choice([3, 5, 60, 90, 400]))]
        for _ in range(rng.choice([1, 2, 30])):
            copy = [word() if rng.random() < 0.012 * (group % 4) else w for w in base]
            rows.append((i := i - 1, " ".join(copy)))
    rows += [(900, rows[0][1].upper()), (900, rows[0][1]), (900, "other text"), (901, None), (902, ""), (903, " \n"), (904, "one two"), (905, "One  two"), (906, "two one")]
    rows += [(None, rows[3][1]), (None, None)]
    got = near_duplicates(spark.createDataFrame([("x", i, t, 0) for i, t in rows], SCHEMA)).collect()
    number = lambda x: -1 if x is None else x
    assert sorted((number(r.doc_id), r.n_shingles, number(r.component_id)) for r in got) == by_hand(rows)
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in got)


def test_copies_around_the_threshold_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 16)
    rng = random.Random(5)
    base = [f"w{k}" for k in range(200)]
    rows = []
    for i in range(150):
        copy = list(base)
        for k in rng.sample(range(200), rng.choice((4, 5))):  # most pairs are 60 to 75 % similar
            copy[k] = f"x{i}-{k}"
        rows.append((i, " ".join(copy)))
    rows.append((150, " ".join(f"v{k}" for k in range(60_000))))
    rows.append((151, " ".join(f"v{k}" for k in range(2_000, 60_000))))
    got = near_duplicates(spark.createDataFrame([("x", i, t, 0) for i, t in rows], SCHEMA)).collect()
    want = by_hand(rows)
    assert 2 < len({x for *_, x in want}) < 150
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == want


def test_pairs_that_connect_nothing_new_are_not_compared():
    i, j = (k.ravel() for k in np.indices((100, 100)))
    asked = []
    kept = connecting(i, j, np.arange(100), np.arange(100), lambda p, q: asked.append((p, q)) or p // 50 == q // 50)
    assert len(kept) == 98 and {(int(i[k]) // 50, int(j[k]) // 50) for k in kept} == {(0, 0), (1, 1)}
    assert not [(p, q) for p, q in asked if p >= 1 and p // 50 == q // 50 == 0]


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_chains_and_stars_have_one_component(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, k) for k in range(101, 140)] + [(200, 200), (202, 201), (201, 202)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({found[i] for i in range(1, 61)}) == 1 and len({found[i] for i in range(100, 140)}) == 1
    assert found[201] == found[202] and len(set(found.values())) == 3


def test_similar_pairs_are_rarely_given_up():
    rng = np.random.default_rng(0)
    a = rng.integers(0, 1 << 16, (5_000, HASHES), dtype=np.uint16)
    every = np.arange(len(a))
    other = lambda s: np.where(rng.random(a.shape) < s, a, a + 1).astype(np.uint16)
    kept = lambda s: len(likely(a, other(s), every, every, least_equal(0.75, 0.005))) / len(a)
    assert kept(0.75) > 0.97 and kept(0.8) > 0.999 and kept(0.5) < 0.001


def test_all_looks_together_keep_to_the_miss_probability():
    rng = np.random.default_rng(1)
    a = np.zeros((40_000, HASHES), np.uint16)
    every = np.arange(len(a))
    other = (rng.random(a.shape, np.float32) >= 0.75).astype(np.uint16)
    assert len(likely(a, other, every, every, least_equal(0.75, 0.005))) >= 0.995 * len(a)
