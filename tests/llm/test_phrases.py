"""Collocations against counts made phrase by phrase in plain Python. All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from demandcast.llm.phrases import collocations

SCHEMA = "doc_id long, text string, lang string, rank int, n string"


def by_hand(rows, least, top=2_000):
    words, times = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            run = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(run)
            times.update((lang, tuple(run[i : i + n])) for n in range(1, 5) for i in range(len(run) - n + 1))
    frequent = {k: a for k, a in times.items() if len(k[1]) > 1 and a >= least}
    longer = Counter()
    for (lang, p), a in frequent.items():
        for n in range(2, len(p)):
            for i in range(len(p) - n + 1):
                longer[lang, p[i : i + n]] = max(longer[lang, p[i : i + n]], a)
    found = {}
    for (lang, p), a in frequent.items():
        if 100 * longer[lang, p] >= 80 * a:
            continue
        cuts = [(times[lang, p[:k]], times[lang, p[k:]]) for k in range(1, len(p))]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), l, r))
    return {
        (lang, i): (p.decode(), -a, l, r, words[lang], -score)
        for lang, all_of in found.items()
        for i, (score, a, p, l, r) in enumerate(sorted(all_of)[:top], 1)
    }


def texts():
    rng = random.Random(4)
    words = ["New", "york", "city", "HALL", "größe", "Ärger", "x\x01y", "of", "the", "and", "日本", "a-b"]
    ends = [" ", " ", " ", " ", "  ", "\t", ", ", ". ", "\n", "?", "\x0b"]
    rows = []
    for i in range(300):
        text = "".join(rng.choice(words[: 4 + i % 9]) + rng.choice(ends) for _ in range(rng.randrange(60)))
        rows.append((i % 290, text, ("en", "de", None, "und")[i % 4], 0, ""))
    rows += [(900, None, "en", 0, ""), (901, "", "en", 0, ""), (None, " \t.,", "fr", 0, ""), (903, "new york " * 40_000, "en", 0, "")]
    return rows + [(904, "cut the ribbon, now", "es", 0, "")] * 50


@pytest.mark.parametrize("bits", [64, 9])
def test_equals_counts_by_hand(spark, bits):
    rows = texts()
    got = collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), least=10, bits=bits).collect()
    assert {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in got} == by_hand(rows, 10)
    assert len(got) > 30


def test_only_the_best(spark):
    rows = texts()
    got = collocations(spark.createDataFrame(rows, SCHEMA), least=10, top=3).collect()
    assert {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in got} == by_hand(rows, 10, 3)


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
