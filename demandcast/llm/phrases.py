"""Collocations: frequent phrases whose words occur together more often than apart.

Every run of words is a Rabin-Karp fingerprint, made by NumPy from prefix polynomials over the words'
hashes. Spark adds up the occurrences of each fingerprint together with a pointer to a text that
holds one. Only phrases that turn out to be frequent are then read from those texts. A second,
independent hash travels with each fingerprint; where one fingerprint stands for two phrases, the
phrases are counted again by their text.

Phrases are counted by length. A run of words can only be frequent if both runs that are one word shorter
are, so a bitmap of frequent fingerprints keeps most rare runs out of the next shuffle. Its false
positives cost shuffled rows and change no result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.joins import sized
from demandcast.llm.words import BLOCK, Powers, Texts, mix, slices
from demandcast.session import materialize

LONGEST = 4
#: Fingerprints that a task adds up before it passes them on.
HELD = 1 << 21
#: Bits of the bitmap for each frequent run, and in all.
BITS, MOST_BITS = 16, 1 << 28

_U = np.uint64
_SPLITS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\v\f\r", np.uint8))
_SPACED = np.where(_SPLITS, 32, np.arange(256)).astype(np.uint8)
_LETTERS = mix(np.arange(256, dtype=_U) + _U(0x5851F42D4C957F2D))
_LETTERS[65:91] = _LETTERS[97:123]
_LETTERS[[32, 9]] = 0
_RUNS, _CHECKS = Powers(0xD6E8FEB86659FD93), Powers(0xA0761D6478BD642F)


class Phrases:
    """The words of some texts, the pieces they lie in, and fingerprints of their runs."""

    def __init__(self, texts: Texts) -> None:
        self.texts = spaced = Texts(_SPACED[texts.data], texts.ends, texts.first)
        self.starts, bounds = spaced.spans()
        self.bounds = bounds
        self.text = np.repeat(np.arange(len(texts)), np.diff(bounds))
        splits = _SPLITS[texts.data].cumsum()
        self.piece = (splits[self.starts] if len(splits) else self.starts) + self.text
        self.words = self._prefix(spaced.hashes(self.starts, lower=True), _RUNS)
        self.checks = self._prefix(self._second_hashes(), _CHECKS)

    @staticmethod
    def _prefix(hashes: np.ndarray, powers: Powers) -> np.ndarray:
        powers.need(len(hashes) + 1)
        return np.concatenate([np.zeros(1, _U), np.add.accumulate(hashes * powers.up[: len(hashes)])])

    def _second_hashes(self) -> np.ndarray:
        """Another hash of each word: its letters times random numbers, one for each place in the word."""
        starts, data, out, i = self.starts, self.texts.data, np.empty(len(self.starts), _U), 0
        while i < len(starts):
            j = max(i + 1, int(np.searchsorted(starts, starts[i] + BLOCK)))
            end = int(starts[j]) if j < len(starts) else len(data)
            at = starts[i:j] - starts[i]
            place = np.arange(end - starts[i]) - np.repeat(at, np.diff(np.append(at, end - starts[i])))
            out[i:j] = mix(np.add.reduceat(_LETTERS[data[starts[i] : end]] * mix(place.astype(_U) + _U(1)), at))
            i = j
        return out

    def runs(self, n: int) -> np.ndarray:
        """First words of all runs of ``n`` words within one piece."""
        last = len(self.starts) - n + 1
        return np.flatnonzero(self.piece[:last] == self.piece[n - 1 :]) if last > 0 else np.empty(0, np.int64)

    def fingerprints(self, first: np.ndarray, n: int, seeds: np.ndarray, bits: int) -> np.ndarray:
        """Fingerprints of the runs of ``n`` words that start at ``first``; seeds tell languages apart."""
        sums = (self.words[first + n] - self.words[first]) * _RUNS.down[first]
        return mix(sums + seeds[self.text[first]] * _U(2 * n + 1)) >> _U(64 - bits)

    def second(self, first: np.ndarray, n: int, seeds: np.ndarray) -> np.ndarray:
        """31 bits that differ, almost always, between phrases or languages with equal fingerprints."""
        sums = (self.checks[first + n] - self.checks[first]) * _CHECKS.down[first]
        return mix(sums + mix(seeds[self.text[first]])) >> _U(33)

    def written(self, first: np.ndarray, n: int) -> list[str]:
        """The phrases that start at ``first``, in lower case, with one space between words."""
        stops = self.texts.stops(self.starts, self.bounds)
        whole = self.texts.data
        return [
            b" ".join(whole[a:b].tobytes() for a, b in zip(self.starts[i : i + n], stops[i : i + n])).lower().decode("utf-8", "replace")
            for i in first
        ]


def _seeds(langs: pa.Array, texts: Texts) -> np.ndarray:
    codes = langs.slice(texts.first, len(texts)).dictionary_encode()
    seeds = [int.from_bytes(hashlib.blake2b(str(v).encode(), digest_size=8).digest(), "little") for v in codes.dictionary.to_pylist()]
    return np.array(seeds, _U)[codes.indices.to_numpy()]


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Phrases, np.ndarray]]:
    """Columns of each batch: text, lang, then others."""
    for batch in batches:
        for texts in slices(batch.column(0)):
            yield batch.slice(texts.first, len(texts)), Phrases(texts), _seeds(batch.column(1), texts)


def _known(bitmap: np.ndarray, prints: np.ndarray) -> np.ndarray:
    at = prints & _U(len(bitmap) * 64 - 1)
    return (bitmap[at >> _U(6)] >> (at & _U(63))) & _U(1) == 1


def _bitmap(frequent: DataFrame) -> np.ndarray:
    """A bit for each fingerprint, set by Spark word by word; its size follows their number up to MOST_BITS."""
    size = min(MOST_BITS, 1 << max(10, (frequent.count() * BITS - 1).bit_length()))
    at = F.col("print").bitwiseAND(F.lit(size - 1))
    bit = F.expr("shiftleft(1L, cast(print & 63 as int))")
    words = frequent.groupBy(F.shiftright(at, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(size // 64, np.int64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return out.view(_U)


def _counter(n: int, shorter: Broadcast | None, bits: int) -> Callable:
    """Occurrences of runs of ``n`` words whose shorter runs are all frequent, added up in each task."""

    def added(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        prints, times, low, high = (np.concatenate(p) for p in zip(*parts))
        order = np.argsort(prints)
        prints = prints[order]
        at = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]]))
        return prints[at], np.add.reduceat(times[order], at), np.minimum.reduceat(low[order], at), np.maximum.reduceat(high[order], at)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        batch_of = lambda found: pa.record_batch([pa.array(c.view(np.int64)) for c in found], ["print", "times", "low", "high"])
        for batch, phrases, seeds in _phrases(batches):
            first = phrases.runs(n)
            if n > 1 and len(first):
                known = _known(shorter.value, phrases.fingerprints(np.arange(len(phrases.starts) - n + 2), n - 1, seeds, bits))
                first = first[known[first] & known[first + 1]]
            if not len(first):
                continue
            where = batch.column(2).to_numpy().astype(_U)[phrases.text[first]]
            pointer = phrases.second(first, n, seeds) << _U(32) | where
            held.append((phrases.fingerprints(first, n, seeds, bits), np.ones(len(first), np.int64), pointer, pointer))
            size += len(first)
            if size >= HELD:
                held = [added(held)]
                size = len(held[0][0])
                if size >= HELD // 2:
                    yield batch_of(held[0])
                    held, size = [], 0
        if held:
            yield batch_of(added(held))

    return count


def frequent_phrases(docs: DataFrame, least: int = 30, bits: int = 64) -> DataFrame:
    """Every phrase of 1 to LONGEST words that occurs ``least`` times or more in a language: lang, words, phrase, times.

    Texts are lower-cased (A-Z) and split into pieces at ``.,;:!?`` and line breaks, and pieces into words at spaces
    and tabs; all runs within a piece count, overlapping ones too. A null text is empty, a null language ``und``.
    ``bits`` is the length of fingerprints.
    """
    context = docs.sparkSession.sparkContext
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(text.alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    texts = texts.withColumn("where", F.xxhash64("text").bitwiseAND(F.lit(0xFFFFFFFF)))

    levels, shorter = [], None
    for n in range(1, LONGEST + 1):
        found = texts.mapInArrow(_counter(n, shorter, bits), "print bigint, times bigint, low bigint, high bigint")
        found = found.groupBy("print").agg(F.sum("times").alias("times"), F.min("low").alias("low"), F.max("high").alias("high"))
        found = materialize(found.filter(F.col("times") >= least), f"runs_of_{n}")
        levels.append(found.withColumn("words", F.lit(n)))
        if n < LONGEST:
            shorter = context.broadcast(_bitmap(found))
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    one = F.shiftright("low", 32) == F.shiftright("high", 32)

    wanted = found.filter(one).groupBy(F.col("low").bitwiseAND(F.lit(0xFFFFFFFF)).alias("where"))
    wanted = materialize(wanted.agg(F.sort_array(F.collect_list(F.struct("print", "words", "times", F.shiftright("low", 32).alias("second")))).alias("wanted")), "pointers")
    # copies of a text are one text here
    held = texts.join(sized(wanted.select("where")), "where", "left_semi").groupBy("where", "lang", F.xxhash64("text", F.lit(1))).agg(F.first("text").alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The phrases that pointers to each text name."""
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                columns = [f.to_numpy() for f in row.column(2).flatten().flatten()]
                for _, phrases, seeds in _phrases([row]):
                    for n in np.unique(columns[1]).tolist():
                        prints, _, times, second = (c[columns[1] == n] for c in columns)
                        first = phrases.runs(n)
                        here = phrases.fingerprints(first, n, seeds, bits).view(np.int64)
                        at = np.minimum(np.searchsorted(prints, here), len(prints) - 1)
                        same = (prints[at] == here) & (second[at] == phrases.second(first, n, seeds).view(np.int64))
                        at, one_of = np.unique(at[same], return_index=True)
                        written = pa.array(phrases.written(first[same][one_of], n), pa.string())
                        found = [pa.array([row.column(1)[0].as_py()] * len(at), pa.string()), pa.array(np.full(len(at), n, np.int32)), written, pa.array(times[at])]
                        yield pa.record_batch(found, ["lang", "words", "phrase", "times"])

    schema = "lang string, words int, phrase string, times bigint"
    phrases = held.join(wanted, "where").select("text", "lang", "wanted").mapInArrow(read, schema).distinct()

    mixed = materialize(found.filter(~one).select("print", "words"), "shared_fingerprints")
    if mixed.isEmpty():
        return phrases
    shared = context.broadcast(_bitmap(mixed))

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Occurrences of all phrases whose fingerprints may be shared, by their text."""
        for batch, phrases, seeds in _phrases(batches):
            for n in range(1, LONGEST + 1):
                first = phrases.runs(n)
                prints = phrases.fingerprints(first, n, seeds, bits)
                some = _known(shared.value, prints)
                langs = batch.column(1).take(pa.array(phrases.text[first[some]]))
                columns = [langs, pa.array(np.full(some.sum(), n, np.int32)), pa.array(phrases.written(first[some], n), pa.string()), pa.array(prints[some].view(np.int64))]
                yield pa.record_batch(columns, ["lang", "words", "phrase", "print"])

    again = texts.mapInArrow(recount, "lang string, words int, phrase string, print bigint").join(sized(mixed), ["print", "words"], "left_semi")
    again = again.groupBy("lang", "words", "phrase").agg(F.count("*").alias("times")).filter(F.col("times") >= least)
    return phrases.unionByName(again)


def collocations(docs: DataFrame, least: int = 30, top: int = 2_000, covered: int = 80, bits: int = 64) -> DataFrame:
    """The ``top`` phrases of 2 to LONGEST words of each language whose parts occur together most often.

    A phrase that occurs ``a`` times, cut into two parts that occur ``l`` and ``r`` times, scores floor(2000000 a / (l + r));
    its weakest cut counts, the earliest of equal ones. Phrases inside a longer frequent phrase that occurs at least
    ``covered`` percent as often are left out. Returns lang, rank (from 1), phrase, a, l, r, n (all words of the
    language) and score. Ties go to the more frequent phrase, then to the first in byte order. Without words there are no rows.
    """
    found = materialize(frequent_phrases(docs, least, bits), "frequent_phrases")
    long = found.filter("words > 1").withColumn("_words", F.split("phrase", " "))
    counts = found.select("lang", "phrase", "times")

    part = lambda start, length: F.array_join(F.slice("_words", start, length), " ")
    cuts = long.select("lang", "phrase", F.col("times").alias("a"), "words", "_words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("_first"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("_rest"))
    cuts = cuts.join(counts.toDF("lang", "_first", "l"), ["lang", "_first"]).join(counts.toDF("lang", "_rest", "r"), ["lang", "_rest"])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    cuts = cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
    scored = cuts.agg(F.min(F.struct("score", "k", "l", "r")).alias("_cut")).select("lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score")

    inner = long.filter("words > 2").select("lang", "times", "words", "_words", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("_n"))
    inner = inner.select("lang", "times", "_words", "_n", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("_n") + 1)).alias("_at"))
    inner = inner.groupBy("lang", part(F.col("_at"), F.col("_n")).alias("phrase")).agg(F.max("times").alias("_longer"))
    inside = F.col("_longer").cast("decimal(20, 0)") * 100 >= F.col("a").cast("decimal(20, 0)") * covered
    scored = scored.join(inner, ["lang", "phrase"], "left").filter(~F.coalesce(inside, F.lit(False)))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return best.join(sized(materialize(word_totals(docs), "word_totals")), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def word_totals(docs: DataFrame) -> DataFrame:
    """The number of words of each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(0)):
                _, bounds = Texts(_SPACED[texts.data], texts.ends, texts.first).spans()
                yield pa.record_batch([batch.column(1).slice(texts.first, len(texts)), pa.array(np.diff(bounds))], ["lang", "n"])

    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    return texts.mapInArrow(count, "lang string, n bigint").groupBy("lang").agg(F.sum("n").alias("n"))
