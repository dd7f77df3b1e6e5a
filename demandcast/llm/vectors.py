"""Near-duplicate vectors by an inverted multi-index.

Two codebooks, one for each half of the vectors, span a grid of cells. Every vector lies in one cell
and searches those nearest to it, in the order of its distance to both codewords. Neighbouring cells
form a region of about one block of vectors; a vector is sent once to each region that it comes to,
and compared with all that lie there, as blocks of matrices.
A pair is found if either of the two comes to the other's region. How many cells a vector visits is
settled on a sample: enough for the wanted recall of its pairs found by brute force, and of
neighbours made for its vectors that are just close enough to link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from demandcast.llm.components import components
from demandcast.session import materialize

#: Vectors that codebooks and the number of visits are fitted to, at most.
FITTED = 6_000
RECALL = 0.99
#: Codewords of a half at most, and vectors that a cell should hold.
CODEWORDS, CELL = 1_024, 12
#: Vectors in a block, and about as many in a region.
BLOCK = 1_024


def _distances(x: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (x**2).sum(1)[:, None] - 2 * x @ codes.T + (codes**2).sum(1)


def k_means(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    codes = x[np.random.default_rng(3).choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        near = _distances(x, codes).argmin(1)
        sums = np.zeros_like(codes)
        np.add.at(sums, near, x)
        n = np.bincount(near, minlength=len(codes))
        codes = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], codes)
    return codes


def nearest_cells(x: np.ndarray, books: list[np.ndarray], n: int) -> np.ndarray:
    """The ``n`` cells nearest to each vector, in order of the sum of both distances.

    The cells whose codewords are both at least as near come before a cell, so codewords are only combined
    if the product of their ranks is at most n.
    """
    half, k = x.shape[1] // 2, len(books[1])
    halves = [_distances(part, book) for part, book in zip((x[:, :half], x[:, half:]), books)]
    ranks = [np.argsort(d, 1)[:, :n] for d in halves]
    near = [np.take_along_axis(d, r, 1) for d, r in zip(halves, ranks)]
    a, b = np.nonzero(np.outer(np.arange(ranks[0].shape[1]) + 1, np.arange(ranks[1].shape[1]) + 1) <= n)
    sums = near[0][:, a] + near[1][:, b]
    cells = ranks[0][:, a] * k + ranks[1][:, b]
    n = min(n, sums.shape[1])
    first = np.argpartition(sums, n - 1, 1)[:, :n]
    order = np.argsort(np.take_along_axis(sums, first, 1), 1)
    return np.take_along_axis(cells, np.take_along_axis(first, order, 1), 1)


def visits_between(x: np.ndarray, y: np.ndarray, books: list[np.ndarray], width: int = 1) -> np.ndarray:
    """How many cells each vector of ``x`` visits until it comes to the region of its partner in ``y``."""
    half, out = x.shape[1] // 2, np.empty(len(x), np.int64)
    (a, own_a), (b, own_b) = (
        (_distances(x[:, part], book), _distances(y[:, part], book).argmin(1)) for part, book in zip((slice(half), slice(half, None)), books)
    )
    nearest = np.minimum.reduceat(b, np.arange(0, b.shape[1], width), axis=1)
    for i in range(len(x)):
        out[i] = np.searchsorted(np.sort(b[i]), a[i, own_a[i]] + nearest[i, own_b[i] // width] - a[i]).sum()
    return out + 1


def needed_visits(x: np.ndarray, fresh: np.ndarray, books: list[np.ndarray], least: float, width: int = 1) -> int:
    """Visits of both vectors after which RECALL of linked pairs are found, both of the sample's own, if it has enough,
    and of ``fresh`` vectors, which the codebooks weren't fitted to, with neighbours made at a cosine of ``least``."""
    rng = np.random.default_rng(4)
    aside = rng.normal(size=fresh.shape)
    aside -= (aside * fresh).sum(1, keepdims=True) * fresh
    aside /= np.maximum(np.sqrt((aside**2).sum(1, keepdims=True)), 1e-9)
    pairs = [(fresh, least * fresh + np.sqrt(max(0, 1 - least**2)) * aside)]
    i, j = np.nonzero(np.triu(x @ x.T >= least, 1))
    if len(i) >= 50:
        picked = rng.permutation(len(i))[:4_000]
        pairs.append((x[i[picked]], x[j[picked]]))
    needed = [np.minimum(visits_between(x, y, books, width), visits_between(y, x, books, width)) for x, y in pairs]
    most = max(int(np.quantile(n, RECALL, method="higher")) for n in needed)
    return min(most, len(books[0]) * len(books[1]))


def regions_of(cells: np.ndarray, k: int, width: int) -> np.ndarray:
    """Numbers of the regions of cells: up to ``width`` neighbours of the second codebook for one codeword of the first."""
    return cells // k * -(-k // width) + cells % k // width


def _rows(column: pa.Array, kind: type) -> np.ndarray:
    """Unit vectors, in double precision, from the bytes of vectors."""
    if not len(column):
        return np.empty((0, 0))
    x = np.stack([np.frombuffer(v.as_buffer(), kind) for v in column]).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)  # so that squares neither vanish nor overflow
    return x / np.sqrt((x**2).sum(1, keepdims=True))


def linked_pairs(x: np.ndarray, y: np.ndarray, least: float) -> np.ndarray:
    """Which unit vectors have a cosine of ``least`` or more, in double precision.

    Single precision decides all pairs but those within its error of ``least``.
    """
    cosine = x.astype(np.float32) @ y.astype(np.float32).T
    linked = cosine >= least
    close = np.flatnonzero((np.abs(cosine - np.float32(least)) <= 1e-7 * (x.shape[1] + 8)).any(1))
    linked[close] = x[close] @ y.T >= least
    return linked


def _visits_back(own: np.ndarray, visited: pa.ListArray) -> np.ndarray:
    """Whether each vector's ``own`` region (rows) is among those that another one visits (columns)."""
    homes, home = np.unique(own, return_inverse=True)
    visitor = np.repeat(np.arange(len(visited)), np.diff(visited.offsets.to_numpy()))
    regions = visited.flatten().to_numpy()
    at = np.minimum(np.searchsorted(homes, regions), len(homes) - 1)
    known = homes[at] == regions
    back = np.zeros((len(homes), len(visited)), bool)
    back[at[known], visitor[known]] = True
    return back[home]


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Link vectors (vec_id, embedding) with a cosine of ``least`` or more, in double precision.

    Returns a row for each row: vec_id, n_links (other rows linked directly), component_id (the
    smallest vec_id that links reach) and kept (vec_id = component_id). Vectors that are null, empty,
    zero, or hold null or non-finite components link with nothing, as do vectors of a length other
    than the most common one. Equal vectors are one entry of the index. Rows without an id count
    as linked, have no component and are kept.
    """
    context = vectors.sparkSession.sparkContext
    wrong = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v.cast("double")) == float("inf")))
    rows = vectors.select("vec_id", "embedding", (F.coalesce(~wrong & F.exists("embedding", lambda v: v != 0), F.lit(False))).alias("_fit"))
    lengths = rows.filter("_fit").groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = lengths.n if lengths else 0
    fit = F.col("_fit") & (F.size("embedding") == width)
    # + 0.0 turns a negative zero into the usual one
    node = F.when(fit, F.xxhash64(F.transform("embedding", lambda v: v.cast("double") + F.lit(0.0))))
    rows = rows.select("vec_id", "embedding", node.alias("node"))
    classes = rows.filter("node is not null").groupBy("node").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))

    kind = np.float32 if vectors.schema["embedding"].dataType.elementType == FloatType() else np.float64

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(3).flatten().to_numpy().astype(kind).reshape(-1, width)
            yield pa.record_batch([*batch.columns[:3], pa.array([v.tobytes() for v in x], pa.binary())], ["node", "first_id", "copies", "vector"])

    classes = materialize(classes.mapInArrow(pack, "node bigint, first_id bigint, copies bigint, vector binary"), "vector_classes")
    total = classes.count()
    if not total:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    # neighbours in the sample share cells as all vectors do, so codebooks follow the whole table's size
    sample = classes.filter(F.pmod(F.xxhash64("node"), F.lit(1 << 20)) <= int(FITTED / total * (1 << 20))).select("vector").toArrow()
    sample = sample if len(sample) else classes.select("vector").limit(FITTED).toArrow()
    x = _rows(sample.column(0).combine_chunks(), kind)
    k, half = int(np.clip(np.sqrt(total / CELL), 1, CODEWORDS)), width // 2
    is_fresh = np.arange(len(x)) % 4 == 3
    fitted, fresh = (x[~is_fresh], x[is_fresh]) if is_fresh.any() else (x, x)
    books = [k_means(fitted[:, :half], k), k_means(fitted[:, half:], k)]
    # codewords in the order of their main direction, so that those of a region are near each other
    books[1] = books[1][np.argsort(np.linalg.svd(books[1] - books[1].mean(0), full_matrices=False)[0][:, 0])]
    span = int(np.clip(BLOCK * k * k / total, 1, k))
    shared = context.broadcast((books, needed_visits(x, fresh, books, least, span)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector's own region, and all that it comes to."""
        books, visits = shared.value
        for batch in batches:
            for i in range(0, len(batch), 1 << 10):
                part = batch.slice(i, 1 << 10)
                regions = regions_of(nearest_cells(_rows(part.column(2), kind), books, visits), len(books[1]), span)
                own, regions = regions[:, 0].copy(), np.sort(regions, 1)
                new = np.ones(regions.shape, bool)
                new[:, 1:] = regions[:, 1:] != regions[:, :-1]
                ends = np.concatenate([[0], np.cumsum(new.sum(1))]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(regions[new].astype(np.int32)))
                yield pa.record_batch([*part.columns, pa.array(own.astype(np.int32)), lists], ["node", "copies", "vector", "own", "regions"])

    placed = classes.select("node", "copies", "vector").mapInArrow(search, "node bigint, copies bigint, vector binary, own int, regions array<int>")
    placed = materialize(placed, "placed_vectors")
    visits = placed.select("node", "copies", "vector", "own", F.explode("regions").alias("region"))
    sizes = visits.groupBy("region").agg(F.count("*").alias("_all"), F.count_if(F.col("own") == F.col("region")).alias("_own"))
    # at most CODEWORDS**2 rows of three numbers
    sizes = F.broadcast(materialize(sizes.filter("_own > 0"), "region_sizes"))

    def blocks(some: DataFrame, size: str, side: str, *columns: str) -> DataFrame:
        """Rows of up to about BLOCK vectors of one region."""
        block = F.pmod(F.xxhash64("node"), F.ceil(F.col(size) / BLOCK))
        packed = F.collect_list(F.struct("node", "copies", "vector", *columns)).alias(side)
        return some.join(sizes, "region").groupBy("region", block.alias("_block")).agg(packed).drop("_block")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Numbers of links, and for each linked vector another one that its links in the blocks reach."""
        for batch in batches:
            for a, b in zip(batch.column("a"), batch.column("b")):
                (i, copies_i, x), (j, copies_j, y) = (
                    (s.field(0).to_numpy(), s.field(1).to_numpy(), _rows(s.field(2), kind)) for s in (a.values, b.values)
                )
                linked = linked_pairs(x, y, least) & (i[:, None] != j)
                from_a = np.flatnonzero(linked.any(1))
                if not len(from_a):
                    continue
                # a pair that finds each other from both sides counts where the smaller node is the visitor
                twice = _visits_back(a.values.field(3).to_numpy()[from_a], b.values.field(3)) & (i[from_a, None] > j)
                linked = linked[from_a] & ~twice
                from_b, some = np.flatnonzero(linked.any(0)), linked.any(1)
                from_a, linked = from_a[some], linked[np.ix_(some, from_b)]
                if not len(from_a):
                    continue
                links = np.concatenate([linked @ copies_j[from_b], copies_i[from_a] @ linked])
                i, j = i[from_a], j[from_b]
                label, other, last = i.copy(), j.copy(), None
                most = np.iinfo(np.int64).max
                while last is None or (label != last).any():
                    last = label
                    other = np.minimum(other, np.where(linked, label[:, None], most).min(0))
                    label = np.minimum(label, np.where(linked, other, most).min(1))
                columns = [np.concatenate([i, j]), np.concatenate([label, other]), links]
                yield pa.record_batch([pa.array(c) for c in columns], ["a", "b", "links"])

    own = placed.select("node", "copies", "vector", "regions", F.col("own").alias("region"))
    pairs = blocks(visits, "_all", "a", "own").join(blocks(own, "_own", "b", "regions"), "region").select("a", "b")
    found = materialize(pairs.mapInArrow(compare, "a bigint, b bigint, links bigint"), "vector_links")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    ids = classes.select("node", "first_id", "copies").join(components(found.select("a", "b")), "node", "left")
    ids = ids.withColumn("component", F.coalesce("component", "node")).join(counts, "node", "left")
    least_id = ids.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = ids.join(least_id, "component").select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = rows.select("vec_id", "node").join(materialize(ids, "vector_components"), "node", "left")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    out = out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
