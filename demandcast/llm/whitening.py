"""Whitening of vectors: uncorrelated components of unit variance, by principal directions.

The covariance matrix is never built. Its products with a few vectors are sums over all rows that tasks make from
their own rows, centred first. Jacobi-Davidson finds the directions from such products alone: Rayleigh-Ritz
in a small subspace, which grows by approximate solutions of each direction's correction equation (MINRES, for
all directions at once, so one pass over the rows serves them all). Directions are locked, largest
variance first, when their residuals are as small as double precision allows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.session import materialize

#: Sums of so many tasks are added up in a task before the driver gets them.
FAN_IN = 512
#: Directions sought beyond those wanted, and steps of MINRES for a correction at most.
SPARE, STEPS = 8, 12
#: Residual of a found direction, by the largest variance.
PRECISION = 1e-14

Product = Callable[[np.ndarray], np.ndarray]


def corrections(product: Product, values: np.ndarray, residuals: np.ndarray, known: np.ndarray) -> np.ndarray:
    """MINRES for (1 - KK')(V - value)(1 - KK') t = -residual, K being the directions ``known``; a column each."""
    aside = lambda w: w - known @ (known.T @ w)
    length = lambda w: np.maximum(np.sqrt((w**2).sum(0)), np.finfo(float).tiny)
    v = aside(-residuals)
    beta = length(v)
    v, v_old = v / beta, np.zeros_like(v)
    found, w, w_old = (np.zeros_like(v) for _ in range(3))
    cos = cos_old = np.ones_like(beta)
    sin = sin_old = np.zeros_like(beta)
    left, first = beta, beta
    for _ in range(STEPS):
        image = aside(product(v) - values * v)
        alpha = (v * image).sum(0)
        after = image - alpha * v - beta * v_old
        beta_after = length(after)
        delta = cos * alpha - cos_old * sin * beta
        size = np.maximum(np.hypot(delta, beta_after), np.finfo(float).tiny)
        w, w_old = (v - sin_old * beta * w_old - (sin * alpha + cos_old * cos * beta) * w) / size, w
        cos_old, sin_old, cos, sin = cos, sin, delta / size, beta_after / size
        found += cos * left * w
        left = -sin * left
        v, v_old, beta = after / beta_after, v, beta_after
        if (np.abs(left) <= first / 8).all():
            break
    return found


def largest_directions(product: Product, width: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric, non-negative operator and their unit eigenvectors, as columns."""
    k = min(k, width)
    basis = np.linalg.qr(np.random.default_rng(7).normal(size=(width, min(width, k + SPARE))))[0]
    image = product(basis)
    found, values = np.empty((width, 0)), np.empty(0)
    while True:
        inner = basis.T @ image
        theta, turn = np.linalg.eigh((inner + inner.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residuals = image - basis * theta
        residuals -= found @ (found.T @ residuals)
        whole = found.shape[1] + basis.shape[1] == width  # nothing is left to add, so only rounding remains
        good = (np.sqrt((residuals**2).sum(0)) <= PRECISION * np.sqrt(width) * np.append(values, theta)[0]) | whole
        n = min(int(np.append(good, False).argmin()), k - len(values))
        found, values = np.hstack([found, basis[:, :n]]), np.append(values, theta[:n])
        if len(values) == k:
            return values, found
        basis, image, residuals, theta, good = basis[:, n:], image[:, n:], residuals[:, n:], theta[n:], good[n:]
        wanted = np.flatnonzero(~good[: k - len(values)])
        more = corrections(product, theta[wanted], residuals[:, wanted], np.hstack([found, basis[:, wanted]]))
        basis, image = basis[:, : 2 * k + SPARE], image[:, : 2 * k + SPARE]
        known = np.hstack([found, basis])
        for _ in range(2):  # the second time removes what rounding left
            more -= known @ (known.T @ more)
            more, sizes, _ = np.linalg.svd(more / np.maximum(np.sqrt((more**2).sum(0)), np.finfo(float).tiny), full_matrices=False)
            more = more[:, sizes > 1e-8][:, : width - known.shape[1]]
        basis, image = np.hstack([basis, more]), np.hstack([image, product(more)])


def _matrix(packed: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.int64).reshape(len(packed), -1)


def _added(rows: DataFrame, tasks: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all rows, a block of rows at a time, added in the same order in every run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                one = part(_matrix(batch.column(0)))
                total = one if total is None else total + one
        if total is not None:
            yield pa.record_batch([pa.array([TaskContext.get().partitionId()]), pa.array([total.tobytes()], pa.binary()), pa.array([total.dtype.str])], ["task", "total", "kind"])

    def add(table: pa.Table) -> pa.Table:
        table = table.sort_by("task")
        totals = [np.frombuffer(t, k) for t, k in zip(table["total"].to_pylist(), table["kind"].to_pylist())]
        return pa.table({"task": table["task"][:1], "total": pa.array([sum(totals[1:], totals[0]).tobytes()], pa.binary()), "kind": table["kind"][:1]})

    schema = "task bigint, total binary, kind string"
    found = rows.select("x").mapInArrow(run, schema)
    if tasks > FAN_IN:
        found = found.groupBy(F.floor(F.col("task") / FAN_IN)).applyInArrow(add, schema)
    total = add(found.toArrow())
    return np.frombuffer(total["total"][0].as_py(), total["kind"][0].as_py())


def whiten(vectors: DataFrame, most: int = 32) -> DataFrame:
    """Project ``x`` (array of whole numbers) of each row on the ``most`` directions of largest variance, scaled to unit variance.

    Returns vec_id, whitened (a value for each direction, by falling variance), explained (their shares of all variance), n (rows),
    squares (the exact sum over dimensions of (n x - sum of x)**2, up to 38 digits) and identity_error (how far the covariance
    of the whitened rows is from the identity matrix, at most). Rows that are null or empty, hold nulls, or have another length
    than most take no part. Directions without variance can't be scaled and are left out; equal rows have none at all.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "x").filter((F.size("x") > 0) & ~F.exists("x", lambda v: v.isNull()))
    lengths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    schema = "vec_id bigint, whitened array<double>, explained array<double>, n bigint, squares decimal(38, 0), identity_error double"
    if not lengths:
        return spark.createDataFrame([], schema)
    width, n = lengths.width, lengths["count"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, width)
            yield pa.record_batch([batch.column(0), pa.array([v.tobytes() for v in x], pa.binary())], ["vec_id", "x"])

    rows = materialize(rows.filter(F.size("x") == width).mapInArrow(pack, "vec_id bigint, x binary"), "whole_vectors")
    tasks = rows.rdd.getNumPartitions()
    sums = _added(rows, tasks, lambda x: x.sum(0))
    # the mean is ``near`` + rest / n: subtracting the whole number first keeps all digits
    near = sums // n
    rest = sums - n * near
    centred = lambda x: (x - near) - rest / n

    def product(w: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            z = centred(x)
            return (z.T @ (z @ w)).ravel()

        return _added(rows, tasks, part).reshape(w.shape) / n

    variance = _added(rows, tasks, lambda x: np.array([(centred(x) ** 2).sum()]))[0] / n
    values, directions = largest_directions(product, width, most) if variance else (np.empty(0), np.empty((width, 0)))
    some = values > variance * width * np.finfo(float).eps
    values, scaled = values[some], directions[:, some] / np.sqrt(values[some])
    means = _added(rows, tasks, lambda x: (centred(x) @ scaled).sum(0)) / n

    def spread(x: np.ndarray) -> np.ndarray:
        y = centred(x) @ scaled - means
        return (y.T @ y).ravel()

    error = np.abs(_added(rows, tasks, spread).reshape(len(values), len(values)) / n - np.eye(len(values))).max(initial=0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1)) - near if len(batch) else np.empty((0, width), np.int64)
            y = (x - rest / n) @ scaled
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(values)), pa.array(y.ravel()))
            yield pa.record_batch([batch.column(0), lists, pa.array((x**2).sum(1)), pa.array(x @ rest)], ["vec_id", "whitened", "own", "cross"])

    whole = lambda v: F.lit(Decimal(v)).cast("decimal(38, 0)")
    # (n x - sum)**2 with x taken from the whole number near the mean
    squares = whole(n * n) * F.col("own") - whole(2 * n) * F.col("cross") + whole(sum(int(r) ** 2 for r in rest))
    explained = F.array(*(F.lit(float(v / variance)) for v in values)).cast("array<double>")
    out = rows.mapInArrow(project, "vec_id bigint, whitened array<double>, own bigint, cross bigint")
    return out.select("vec_id", "whitened", explained.alias("explained"), F.lit(n).cast("long").alias("n"), squares.cast("decimal(38, 0)").alias("squares"), F.lit(float(error)).alias("identity_error"))
