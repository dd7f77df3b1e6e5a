import random
from collections import Counter

from demandcast.llm.substrings import drop_repeats

SCHEMA = "n_words string, doc_id long, text string, lang string"


def by_hand(rows, size):
    """Every window of every pair of documents."""
    first = {}
    for _, i, text, _ in rows:
        words = (text or "").split()
        for k in range(len(words) - size + 1):
            if i is not None:
                first.setdefault(tuple(words[k : k + size]), set()).add(i)
    out = []
    for _, i, text, _ in rows:
        words, gone = (text or "").split(), set()
        for k in range(len(words) - size + 1):
            if i is not None and min(first[tuple(words[k : k + size])]) < i:
                gone |= set(range(k, k + size))
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return Counter(out)


def test_equals_a_search_of_all_windows(spark):
    rng = random.Random(11)
    word = lambda: rng.choice(["a", "b", "É", "the", "x" * 40] + [f"w{i}" for i in range(30)])
    passage = [word() for _ in range(70)]
    rows = []
    for i in range(150):
        words = [word() for _ in range(rng.randrange(0, 160))]
        if i % 3 == 0:
            a = rng.randrange(0, 30)
            words[len(words) // 2 : len(words) // 2] = passage[a : a + rng.randrange(20, 70)]
        rows.append((1000 - i, "".join(w + rng.choice([" ", "\n", "  ", "\t"]) for w in words)))
    rows += [(2000, rows[5][1]), (2000, rows[5][1]), (2000, " ".join(passage)), (3, None), (4, ""), (None, " ".join(passage)), (5, "lo " * 300), (6, "lo " * 49)]
    rows = [("clash", i, t, "en") for i, t in rows]
    for size in (50, 12):
        got = drop_repeats(spark.createDataFrame(rows, SCHEMA), size)
        assert got.columns == ["doc_id", "text", "lang", "n_words", "n_removed"]
        got = got.collect()
        assert Counter((r.doc_id, r.n_words, r.n_removed, " ".join((r.text or "").split())) for r in got) == by_hand(rows, size)
        assert {r.text for r in got if not r.n_removed} <= {t for _, _, t, _ in rows}


def test_no_rows(spark):
    assert drop_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
