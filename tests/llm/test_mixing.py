import random
from collections import Counter, defaultdict

from demandcast.llm.mixing import mix_sources, share_targets

SCHEMA = "doc_id long, source string, text string, taken string, target int"


def test_targets_share_all_words_within_the_limit():
    assert share_targets([100, 100, 100], [5, 2, 1], 3) == [187.5, 75.0, 37.5]
    got = share_targets([10, 1000, 90], [5, 2, 1], 3)
    assert got[0] == 30 and abs(sum(got) - 1100) < 1e-9 and got[2] == 270 and got[1] == 800


def made_up_rows():
    rng = random.Random(5)
    rows = [(i, rng.choice(["b", "b", "b", "a", "é", None]), "w " * int(rng.paretovariate(0.8) * 3)) for i in range(900)]
    rows += [(7, "a", None), (7, "a", None), (8, "a", ""), (8, "a", ""), (None, "b", "x y"), (None, "b", "x y"), (900, "tiny", "one"), (901, "none", "")]
    return [(*r, "clash", 1) for r in rows]


def test_sources_reach_their_targets(spark):
    rows = made_up_rows()
    mix = mix_sources(spark.createDataFrame(rows, SCHEMA), lambda s: [(5.0, 2.0, 1.0)[i % 3] for i in range(len(s))])
    docs = mix.docs.collect()
    assert Counter((r.doc_id, r.size) for r in docs) == Counter((r[0], len((r[2] or "").split())) for r in rows)
    taken, target = defaultdict(int), {}
    for r in docs:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target), (taken, target)
    assert abs(sum(target.values()) - sum(r.size for r in docs)) < 1e-6
    again = mix_sources(spark.createDataFrame(rows[::-1], SCHEMA), lambda s: [(5.0, 2.0, 1.0)[i % 3] for i in range(len(s))])
    assert Counter(map(tuple, again.docs.collect())) == Counter(map(tuple, docs))
    slots = mix.slots.orderBy("slot").collect()
    assert sum(r.words for r in slots) == sum(taken.values())
    head = slots[: len(slots) // 4]  # every stretch has the shares of the whole
    got, every = sum(r.words for r in head if r.source == "b"), sum(r.words for r in head)
    assert abs(got / every - target["b"] / sum(target.values())) < 0.03


def test_no_rows_and_no_words(spark):
    one = lambda s: [1.0] * len(s)
    assert mix_sources(spark.createDataFrame([], SCHEMA), one).docs.count() == 0
    assert [r.taken for r in mix_sources(spark.createDataFrame([(1, None, " ", "", 0)], SCHEMA), one).docs.collect()] == [0]
