"""Near-duplicate documents by MinHash, with candidates checked in sequence.

Documents whose sets of word shingles are equal are one class from the start. The classes'
MinHash signatures are cut into bands; classes that share a band are candidates. Candidates are
compared by batches of their signatures: after each batch, the posterior of their similarity says
whether it can still reach the threshold, and a pair is given up once that is so unlikely
that all batches together keep to the chosen miss probability. Pairs that come through are decided on their full sets.

No bucket is expanded into all its pairs. At first its members are compared with one of them. Then
only members still apart from the bucket's largest component are compared, as arrays in blocks. A pair
of blocks gives no more links than it takes to connect its members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.components import components
from demandcast.llm.joins import sized
from demandcast.llm.words import grams, mix, slices
from demandcast.session import materialize

#: A pair at similarity 0.75 misses all bands with a probability of 0.0004.
BANDS, BAND_ROWS = 40, 6
#: Hashes of a candidate's signature; the first BANDS * BAND_ROWS make the bands.
HASHES = 3 * BANDS * BAND_ROWS
#: Hashes compared between two looks at the posterior.
BATCH = 80
#: Members of a bucket in one block, and shingles that their sets have together; one larger set can be a block.
BLOCK, BLOCK_SHINGLES = 256, 1 << 18

_RANDOM = np.random.default_rng(20)
_TIMES = _RANDOM.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
_PLUS = _RANDOM.integers(0, 1 << 32, HASHES, dtype=np.uint32)


def signatures(shingles: np.ndarray, bounds: np.ndarray, hashes: int = HASHES) -> np.ndarray:
    """16 bits of each of the first ``hashes`` MinHashes for every text that has shingles."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    texts = np.flatnonzero(np.diff(bounds))
    out = np.empty((len(texts), hashes), np.uint32)
    i = 0
    while i < len(texts):  # some texts at a time, so that the arrays stay in the processor's cache
        j = max(i + 1, int(np.searchsorted(bounds[texts], bounds[texts[i]] + (1 << 14))))
        part, at = short[bounds[texts[i]] : bounds[texts[j - 1] + 1]], bounds[texts[i:j]] - bounds[texts[i]]
        for k in range(hashes):
            out[i:j, k] = np.minimum.reduceat(part * _TIMES[k] + _PLUS[k], at)
        i = j
    return (mix(out.astype(np.uint64)) >> np.uint64(48)).astype(np.uint16)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """A 64-bit key of each band of each signature."""
    rows = signature[:, : BANDS * BAND_ROWS].reshape(len(signature), BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2]).copy()
    for k in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k] + np.uint64(1))
    return keys


@cache
def least_equal(similarity: float, miss: float) -> list[int]:
    """After each batch, the equal hashes below which a pair is given up.

    With a uniform prior and m of n hashes equal, the similarity has a beta posterior; the bound is
    the smallest m that leaves ``similarity`` or more a high enough probability. A pair of just that
    similarity is given up by all batches together with a chance of ``miss`` at most: a batch has an equal
    share of it, and the chance of so few equal hashes is at most the posterior over 1 - ``similarity``.
    """
    least = miss * (1 - similarity) / (HASHES // BATCH)
    grid = (np.arange(4000) + 0.5) / 4000
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        m = np.arange(n + 1)[:, None]
        log = m * np.log(grid) + (n - m) * np.log1p(-grid)
        density = np.exp(log - log.max(1, keepdims=True))
        tail = density[:, grid >= similarity].sum(1) / density.sum(1)
        out.append(int(np.argmax(tail >= least)))
    return out


def likely(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, bounds: list[int]) -> np.ndarray:
    """Which pairs of signatures a[i], b[j] no batch rules out, as indexes into i and j."""
    left, equal = np.arange(len(i)), np.zeros(len(i), np.int32)
    for step, least in enumerate(bounds):
        part = slice(step * BATCH, (step + 1) * BATCH)
        equal = equal + (a[i[left], part] == b[j[left], part]).sum(1)
        left, equal = left[equal >= least], equal[equal >= least]
    return left


def _text_sets(column: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """By slice: its first row, all shingles with their bounds, and each text's hash of its set."""
    for texts in slices(column):
        starts, ends = texts.spans()
        yield texts.first, *grams(texts.hashes(starts, lower=True), ends, n, lone=True)


def _set_key(shingles: np.ndarray) -> int:
    """A hash of a set, given as distinct values."""
    with np.errstate(over="ignore"):
        return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def fingerprints(docs: DataFrame, n: int) -> DataFrame:
    """Per row: doc_id, text_hash, n_shingles, ``node`` (a hash of its set) and band keys; null without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, shingles, bounds in _text_sets(batch.column(1), n):
                some = np.diff(bounds) > 0
                sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                keys = band_keys(signatures(shingles, bounds, BANDS * BAND_ROWS)).view(np.int64).reshape(-1)
                ends = np.concatenate([[0], np.cumsum(some * BANDS)]).astype(np.int32)
                bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys))
                node = pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64())
                ids = [batch.column(c).slice(first, len(sets)) for c in (0, 2)]
                yield pa.record_batch([*ids, pa.array([len(s) for s in sets], pa.int64()), node, bands], ["doc_id", "text_hash", "n_shingles", "node", "bands"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(run, "doc_id bigint, text_hash bigint, n_shingles bigint, node bigint, bands array<bigint>")


def candidate_sets(docs: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """``node``, signature and full set of the documents whose ids ``wanted`` has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, shingles, bounds in _text_sets(batch.column(0), n):
                whole = signatures(shingles, bounds)
                sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:]) if a < b]
                columns = [pa.array([_set_key(s) for s in sets], pa.int64()), pa.array([r.tobytes() for r in whole], pa.binary())]
                yield pa.record_batch([*columns, pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "signature", "shingles"])

    texts = docs.select("doc_id", "text").join(sized(wanted), "doc_id", "left_semi").select("text")
    found = texts.mapInArrow(run, "node bigint, signature binary, shingles binary")
    return materialize(found.dropDuplicates(["node"]), "candidate_sets")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, HASHES)


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets, given as sorted distinct values, are at least ``percent`` % similar."""
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def confirm(pairs: DataFrame, sets: DataFrame, percent: int, miss: float) -> DataFrame:
    """The pairs (a, b) whose sets are at least ``percent`` % similar: first by signature, then exactly."""
    bounds = least_equal(percent / 100, miss)

    def by_signature(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = np.arange(len(batch))
            kept = likely(_matrix(batch.column(2)), _matrix(batch.column(3)), every, every, bounds)
            yield batch.select(["a", "b"]).take(pa.array(kept))

    def by_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [i for i, (x, y) in enumerate(zip(batch.column(2), batch.column(3))) if similar(_set(x), _set(y), percent)]
            yield batch.select(["a", "b"]).take(pa.array(kept, pa.int64()))

    def beside(rows: DataFrame, value: str) -> DataFrame:
        for side in ("a", "b"):
            rows = rows.join(sets.select(F.col("node").alias(side), F.col(value).alias(f"_{side}")), side)
        return rows.select("a", "b", "_a", "_b")

    rest = beside(pairs, "signature").mapInArrow(by_signature, "a bigint, b bigint")
    return beside(rest, "shingles").mapInArrow(by_sets, "a bigint, b bigint")


def connecting(i: np.ndarray, j: np.ndarray, a_in: np.ndarray, b_in: np.ndarray, linked: Callable[[int, int], bool]) -> list[int]:
    """Indexes of pairs (i, j) that are ``linked`` and join components ``a_in[i]`` and ``b_in[j]`` not yet joined by earlier ones."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while x in above:
            above[x] = x = above.get(above[x], above[x])
        return x

    kept = []
    for k, (p, q) in enumerate(zip(i.tolist(), j.tolist())):
        x, y = top(int(a_in[p])), top(int(b_in[q]))
        if x != y and linked(p, q):
            above[x] = y
            kept.append(k)
    return kept


def links_apart(members: DataFrame, joined: DataFrame, sets: DataFrame, percent: int, miss: float) -> DataFrame:
    """Links that connect the components of a bucket which its ``center`` leaves apart."""
    bounds = least_equal(percent / 100, miss)
    rows = members.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = rows.groupBy("bucket", "component").agg(F.count("*").alias("_n"), F.sum("n_shingles").alias("_shingles"))
    parts = F.ceil(F.greatest(F.sum("_n") / BLOCK, F.sum("_shingles") / BLOCK_SHINGLES)).alias("_blocks")
    mixed = sizes.groupBy("bucket").agg(F.max_by("component", "_n").alias("_largest"), F.count("*").alias("_parts"), F.sum("_n").alias("_all"), parts)
    mixed = materialize(mixed.filter("_parts > 1 and _all > 2").select("bucket", "_largest", "_blocks"), "mixed_buckets")
    rows = rows.filter("node <> center").join(mixed, "bucket").join(sets, "node")
    rows = rows.withColumn("_block", F.pmod(F.xxhash64("node"), F.col("_blocks")))

    def blocks(some: DataFrame, side: str) -> DataFrame:
        lists = [F.collect_list(F.struct("node", "component", "n_shingles", "signature", "shingles")).alias(side)]
        return some.groupBy("bucket", "_block").agg(*lists).drop("_block")

    both = blocks(rows.filter("component <> _largest"), "x").join(blocks(rows, "y"), "bucket")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, x, y in zip(*(batch.column(c) for c in ("bucket", "x", "y"))):
                (a, a_in, a_n, a_sig, a_set), (b, b_in, b_n, b_sig, b_set) = (_columns(side.values) for side in (x, y))
                i, j = np.nonzero((a_in[:, None] != b_in) & (100 * np.minimum(a_n[:, None], b_n) >= percent * np.maximum(a_n[:, None], b_n)))
                kept = likely(a_sig, b_sig, i, j, bounds)
                i, j = i[kept], j[kept]
                if not len(i):
                    continue
                # a pair is decided in the first bucket that it shares
                a_keys, b_keys = band_keys(a_sig), band_keys(b_sig)
                first = a_keys[i, (a_keys[i] == b_keys[j]).argmax(1)].view(np.int64) == bucket.as_py()
                i, j = i[first], j[first]
                kept = connecting(i, j, a_in, b_in, lambda p, q: similar(_set(a_set[p]), _set(b_set[q]), percent))
                yield pa.record_batch([pa.array(a[i[kept]]), pa.array(b[j[kept]])], ["a", "b"])

    return both.mapInArrow(compare, "a bigint, b bigint")


def _set(value: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), np.uint64)


def _columns(rows: pa.StructArray) -> tuple[np.ndarray | pa.Array, ...]:
    return (*(rows.field(k).to_numpy() for k in range(3)), _matrix(rows.field(3)), rows.field(4))


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 75, miss: float = 0.0001) -> DataFrame:
    """Group documents (doc_id, text) whose sets of ``n``-word shingles are ``percent`` % similar or more.

    Words compare without the case of A-Z; a text with fewer than ``n`` words has one shingle, all
    of them. Returns a row for each row: doc_id, n_shingles, component_id (the smallest doc_id that
    links reach), kept (doc_id = component_id) and text_hash.

    Null, empty and blank texts link with nothing: each is its own component. Rows without an id
    have no component, are kept and connect nothing. Rows that share an id are compared
    by their own texts. ``miss`` is the chance that signatures give up a pair that is just similar enough.
    """
    prints = materialize(fingerprints(docs, n), "fingerprints")
    classes = prints.filter("node is not null").groupBy("node")
    classes = materialize(classes.agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "classes")

    keyed = classes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    centers = keyed.groupBy("bucket").agg(F.min(F.struct("node", "n_shingles")).alias("_center"), F.count("*").alias("_n"))
    members = keyed.join(centers.filter("_n > 1"), "bucket")
    members = members.select("bucket", "node", "n_shingles", F.col("_center.node").alias("center"), F.col("_center.n_shingles").alias("_size"))
    members = materialize(members, "bucket_members")

    wanted = classes.join(members.select("node").distinct(), "node", "left_semi").filter("first_id is not null")
    sets = candidate_sets(docs, materialize(wanted.select(F.col("first_id").alias("doc_id")), "candidate_ids"), n)

    close = 100 * F.least("n_shingles", "_size") >= percent * F.greatest("n_shingles", "_size")
    stars = members.filter((F.col("node") != F.col("center")) & close).select(F.col("center").alias("a"), F.col("node").alias("b"))
    links = materialize(confirm(stars.distinct(), sets, percent, miss), "star_links")
    joined = components(links)
    more = materialize(links_apart(members, joined, sets, percent, miss), "more_links")
    if not more.isEmpty():
        joined = components(links.unionByName(more))

    ids = classes.select("node", "first_id").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = ids.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = materialize(ids.join(least, "component").select("node", "component_id"), "class_components")
    rows = prints.select("doc_id", "text_hash", "n_shingles", "node").join(found, "node", "left")
    rows = rows.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
    return rows.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"), "text_hash")
