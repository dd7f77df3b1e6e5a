"""Exact top-k search by integer inner product over a bit-sliced index.

The index keeps blocks of vectors by bit instead of by row: one bitmap for each dimension and bit, without
the lowest bits. A query's scores for all rows of a block are sums of such bitmaps, which carry-save
adders make 64 rows at a time; the sums are bit-sliced again. The k-th best of these rounded scores is
read from the most significant slice downward. The lowest bits can only move a score by a known amount, so
the rows within that distance of the k-th best are the only ones whose exact scores are needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.session import materialize

#: Vectors of a block, and low bits that its slices leave out.
BLOCK, LOW = 1 << 14, 3
#: Queries that are sent to all blocks at once.
QUERIES = 1 << 16
#: Components beyond this size could push scores out of 64 bits.
LARGEST = 1 << 24


def slices_of(x: np.ndarray) -> np.ndarray:
    """``[j, b]``: bit b + LOW of what column j exceeds its smallest value by, for all rows, 64 to a number."""
    above = ((x - x.min(0)) >> LOW).T
    n = max(1, int(above.max()).bit_length())
    rows = np.zeros((x.shape[1], n, -(-len(x) // 64) * 64), bool)
    rows[:, :, : len(x)] = (above[:, None, :] >> np.arange(n)[:, None]) & 1
    return np.packbits(rows, 2, bitorder="little").view(np.uint64)


def signed_digits(values: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each value as a sum of few powers of two, added or subtracted: for each power, the places that add and that subtract it."""
    out, left = [], values.astype(np.int64)
    while left.any():
        digit = np.where(left & 1, 2 - (left & 3), 0)
        out.append((np.flatnonzero(digit > 0), np.flatnonzero(digit < 0)))
        left = (left - digit) >> 1
    return out


def add_slices(query: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """For all rows, the sum of the query's components times the sliced ones, up to a constant: slices from the lowest bit up."""
    stacks = {}
    for power, (plus, minus) in enumerate(signed_digits(query)):
        for b in range(bits.shape[1]):
            # -x is (1 - x) - 1: bits to subtract are turned round, which adds the same to all rows
            stacks.setdefault(power + b, []).extend([bits[plus, b], ~bits[minus, b]])
    sums, at = [], 0
    while at <= max(stacks, default=-1):
        stack = np.concatenate(stacks.get(at, [bits[:0, 0]]))
        while len(stack) > 2:
            n = len(stack) // 3
            a, b, c = stack[:n], stack[n : 2 * n], stack[2 * n : 3 * n]
            either = a ^ b
            stacks.setdefault(at + 1, []).append((a & b) | (either & c))
            stack = np.concatenate([either ^ c, stack[3 * n :]])
        if len(stack) == 2:
            stacks.setdefault(at + 1, []).append(stack[:1] & stack[1:])
            stack = stack[:1] ^ stack[1:]
        sums.append(stack[0] if len(stack) else np.zeros(bits.shape[2], np.uint64))
        at += 1
    return np.array(sums).reshape(-1, bits.shape[2])


def kth_best(sums: np.ndarray, rows: np.ndarray, k: int) -> int:
    """The k-th largest sum among ``rows``, a bitmap of at least k, from the top slice downward."""
    above, value = 0, 0
    for at in range(len(sums) - 1, -1, -1):
        ones = rows & sums[at]
        n = int(np.bitwise_count(ones).sum())
        value <<= 1
        if above + n >= k:
            rows, value = ones, value | 1
        else:
            rows, above = rows & ~sums[at], above + n
    return value


def at_least(sums: np.ndarray, rows: np.ndarray, value: int) -> np.ndarray:
    """Those of ``rows`` whose sum is ``value`` or more."""
    above = np.zeros_like(rows)
    for at in range(len(sums) - 1, -1, -1):
        if value >> at & 1:
            rows = rows & sums[at]
        else:
            above |= rows & sums[at]
            rows = rows & ~sums[at]
    return above | rows


def best_rows(query: np.ndarray, x: np.ndarray, bits: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``rows`` that can be among its ``k`` best, with their exact scores."""
    sums = add_slices(query, bits)
    if k := min(k, int(np.bitwise_count(rows).sum())):
        # two scores whose slices are equal differ by less than this
        unseen = int(np.abs(query).sum()) * ((1 << LOW) - 1)
        rows = at_least(sums, rows, max(0, kth_best(sums, rows, k) - (unseen >> LOW)))
    found = np.flatnonzero(np.unpackbits(rows.view(np.uint8), bitorder="little"))
    return found, x[found].astype(np.int64) @ query


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``x``, the components times ``scale`` rounded down, packed as 32-bit integers.

    Vectors take no part if they have no id, are null or empty, hold null, non-finite or very large components (LARGEST),
    or have another length than most.
    """
    fine = ~F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v.cast("double")) * scale >= LARGEST))
    rows = vectors.select("vec_id", "embedding").filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & fine)
    lengths = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size("embedding") == (lengths.n if lengths else 0))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.floor(scale * batch.column(1).flatten().to_numpy().astype(np.float64)).astype(np.int32)
            packed = pa.array([v.tobytes() for v in x.reshape(len(batch), -1)], pa.binary()) if len(batch) else pa.array([], pa.binary())
            yield pa.record_batch([batch.column(0), packed], ["vec_id", "x"])

    return rows.mapInArrow(pack, "vec_id bigint, x binary")


def _matrix(packed: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.int32).reshape(len(packed), -1)


def build_index(rows: DataFrame) -> DataFrame:
    """Blocks of up to BLOCK vectors of ``quantised``: their ids, values and slices. Blocks form where the rows lie."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), BLOCK):
                part = batch.slice(i, BLOCK)
                ids, x = part.column(0).to_numpy(), _matrix(part.column(1))
                bits = slices_of(x)
                columns = [pa.array([v.tobytes()], pa.binary()) for v in (ids, x, bits)]
                yield pa.record_batch([*columns, pa.array([bits.shape[1]])], ["ids", "x", "bits", "n_bits"])

    return rows.mapInArrow(build, "ids binary, x binary, bits binary, n_bits bigint")


def top_vectors(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the largest integer inner product for each query.

    ``vectors``: vec_id and embedding; ``is_query``: a condition on vec_id. Returns query_id, rank (from 1), vec_id and score;
    ties go to the smaller vec_id. Rows with the query's own id are left out. Components are rounded as in
    ``quantised``, whose left-out vectors neither ask nor answer. Repeated rows count one by one as answers, and
    once as a query.
    """
    spark = vectors.sparkSession
    rows = materialize(quantised(vectors, scale), "quantised_vectors")
    index = materialize(build_index(rows), "vector_slices")
    asked = materialize(rows.filter(is_query).distinct(), "queries")

    def search(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            query_ids, queries, first = shared.value
            for batch in batches:
                for block in range(len(batch)):
                    ids, x, bits = (np.frombuffer(batch.column(c)[block].as_buffer(), t) for c, t in enumerate((np.int64, np.int32, np.uint64)))
                    x = x.reshape(len(ids), -1)
                    bits = bits.reshape(x.shape[1], batch.column(3)[block].as_py(), -1)
                    every = np.packbits(np.arange(bits.shape[2] * 64) < len(ids), bitorder="little").view(np.uint64)
                    out = []
                    for i, (own, query) in enumerate(zip(query_ids, queries)):
                        others = every
                        if (same := np.flatnonzero(ids == own)).size:
                            others = every.copy()
                            np.bitwise_and.at(others, same >> 6, ~(np.uint64(1) << (same & 63).astype(np.uint64)))
                        found, scores = best_rows(query, x, bits, others, k)
                        order = np.lexsort([ids[found], -scores])[:k]
                        out.append((np.full(len(order), first + i), np.full(len(order), own), ids[found[order]], scores[order]))
                    yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out)], ["query", "query_id", "vec_id", "score"])

        return run

    def answers(ids: list[int], packed: list[bytes], first: int) -> DataFrame:
        shared = spark.sparkContext.broadcast((np.array(ids), np.frombuffer(b"".join(packed), np.int32).reshape(len(ids), -1).astype(np.int64), first))
        found = index.mapInArrow(search(shared), "query bigint, query_id bigint, vec_id bigint, score bigint")
        best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        found = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        found = materialize(found.select("query_id", "rank", "vec_id", "score"), "best_vectors")
        shared.unpersist()
        return found

    parts, ids, packed, first = [], [], [], 0
    for row in asked.toLocalIterator():  # at most QUERIES of them are held here at a time
        ids.append(row.vec_id)
        packed.append(bytes(row.x))
        if len(ids) == QUERIES:
            parts.append(answers(ids, packed, first))
            ids, packed, first = [], [], first + QUERIES
    if ids or not parts:
        parts.append(answers(ids, packed, first) if ids else spark.createDataFrame([], "query_id long, rank int, vec_id long, score long"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
