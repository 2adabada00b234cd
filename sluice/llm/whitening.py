"""Whitened embeddings: principal components by contour integration.

The covariance of all vectors is summed up on Spark; it is as small as the
number of dimensions squared.  FEAST then finds its greatest eigenvalues
interval by interval: complex shifted systems, solved at the nodes of a contour
around an interval, project random vectors onto the eigenvectors inside it, and
a Rayleigh-Ritz step reads those off.  The inertia of shifted matrices tells how
many eigenvalues an interval holds, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Eigenvalues below this share of their sum are rounding errors of zero.
LEAST_SHARE = 1e-12
NODES, NODE_WEIGHTS = np.polynomial.legendre.leggauss(8)
WHITENED = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def fixed_point(rows: DataFrame, vector: str = "embedding", scale: int = 1024, shift: int = 100_000) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down, plus ``shift``, as long.

    Rows whose vector is null, empty or has a null or non-finite component are left out.
    Components beyond 2**60 after scaling are set to that bound.
    """
    most = float(1 << 60)
    whole = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x))
    return rows.filter(F.col(vector).isNotNull() & (F.size(vector) > 0) & whole).select(
        "vec_id", F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(most)), F.lit(-most)))
                              + F.lit(shift).cast("long")).alias("vector"))


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of the shifted matrix."""
    a = matrix - shift * np.eye(len(matrix))
    tiny = 1e-14 * np.abs(matrix).max()
    above = 0
    while len(a):
        k = int(np.argmax(np.abs(a.diagonal())))
        pivot = a[k, k]
        if abs(pivot) <= tiny:
            if np.abs(a).max() > 100 * tiny:  # no pivot on the diagonal: look from right beside the shift
                return eigenvalues_above(matrix, shift + 1e3 * tiny)
            return above
        above += pivot > 0
        rest = np.delete(np.arange(len(a)), k)
        a = a[np.ix_(rest, rest)] - np.outer(a[rest, k], a[rest, k]) / pivot
    return above


def eigenvectors_between(matrix: np.ndarray, low: float, high: float, count: int, seed: int = 0) -> np.ndarray:
    """Orthonormal eigenvectors, as columns, of the ``count`` eigenvalues in ``(low, high]``.

    An interval on which the iteration doesn't settle is halved.
    """
    size, norm = len(matrix), np.abs(matrix).sum(1).max()
    middle, radius = (low + high) / 2, (high - low) / 2
    basis = np.random.default_rng(seed).normal(size=(size, min(size, 2 * count + 8)))
    turn = np.exp(0.5j * np.pi * (NODES + 1))
    for _ in range(30):
        projected = np.zeros_like(basis)
        for z, weight in zip(turn, NODE_WEIGHTS):
            shifted = (middle + radius * z) * np.eye(size) - matrix
            projected += 0.5 * weight * (radius * z * np.linalg.solve(shifted, basis.astype(complex))).real
        q = np.linalg.qr(projected)[0]
        values, turned = np.linalg.eigh(q.T @ matrix @ q)
        basis = q @ turned
        inside = (values > low) & (values <= high)
        found = basis[:, inside]
        if inside.sum() == count and np.abs(matrix @ found - found * values[inside]).max(initial=0) <= 1e-14 * norm:
            return found
    if radius <= 1e-12 * norm:  # equal to double precision: any basis of their space will do
        return basis[:, np.argsort(np.abs(values - middle))[:count]]
    upper = eigenvalues_above(matrix, middle) - eigenvalues_above(matrix, high)
    parts = [(low, middle, count - upper), (middle, high, upper)]
    return np.concatenate([eigenvectors_between(matrix, a, b, n, seed + 1) for a, b, n in parts if n], axis=1)


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues, falling, and their unit eigenvectors as columns; at most ``most``, and none that is zero.

    Of each vector the entry furthest from zero is positive.
    """
    total, high = float(np.trace(matrix)), float(np.abs(matrix).sum(1).max()) * 1.001
    low = LEAST_SHARE * total
    wanted = min(most, eigenvalues_above(matrix, low)) if total > 0 else 0
    if not wanted:
        return np.zeros(0), np.zeros((len(matrix), 0))
    top = high
    while (held := eigenvalues_above(matrix, low)) > wanted and top - low > 1e-13 * high:
        middle = (low + top) / 2
        low, top = (middle, top) if eigenvalues_above(matrix, middle) >= wanted else (low, middle)
    basis = np.linalg.qr(eigenvectors_between(matrix, low, high, held))[0]
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    vectors = (basis @ turned)[:, ::-1][:, :wanted]
    sign = np.sign(vectors[np.argmax(np.abs(vectors), axis=0), np.arange(wanted)])
    return values[::-1][:wanted], vectors * sign


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors and their exact sum in each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                x = _matrix(batch.column("vector").filter(pa.array(lengths == length)))
                # high and low parts, which don't overflow
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, pa.int64()) for v in (np.full(length, length), np.arange(length), np.full(length, len(x)),
                                                       (x >> 30).sum(0), (x & (1 << 30) - 1).sum(0))],
                    ["length", "dimension", "n", "high", "low"])

    rows = (vectors.select("vector").mapInArrow(add, "length long, dimension long, n long, high long, low long")
            .groupBy("length", "dimension").agg(F.sum("n").alias("n"), *(F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in ("high", "low")))
            .orderBy("length", "dimension").collect())  # one row a dimension
    if len({r.length for r in rows}) > 1:
        raise ValueError(f"vectors of different lengths: {sorted({r.length for r in rows})}")
    return (rows[0].n if rows else 0), [(int(r.high) << 30) + int(r.low) for r in rows]


def covariance(vectors: DataFrame, n: int, centre: np.ndarray, onto: np.ndarray | None = None) -> np.ndarray:
    """The covariance, with divisor ``n``, of vectors moved by their ``centre`` and then multiplied with ``onto``, if given."""
    size = len(centre) if onto is None else onto.shape[1]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = _matrix(batch.column("vector")) - centre if batch.num_rows else np.zeros((0, len(centre)))
            x = x if onto is None else x @ onto
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array([r.tobytes() for r in total], pa.binary())], ["line", "cells"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, cells in zip(batch.column("line").to_pylist(), batch.column("cells")):
                lines[k] = lines.get(k, 0) + np.frombuffer(cells.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array(list(lines), pa.int64()), pa.array([r.tobytes() for r in lines.values()], pa.binary())],
                                         ["line", "cells"])

    schema = "line long, cells binary"
    out = np.zeros((size, size))
    for row in vectors.select("vector").mapInArrow(multiply, schema).repartition("line").mapInArrow(add, schema).collect():
        out[row.line] = np.frombuffer(bytes(row.cells))  # one row a dimension
    return (out + out.T) / (2 * n)


def deviations(x: np.ndarray, n: int, total: list[int]) -> list[Decimal]:
    """The exact sum over dimensions of ``(n * x - total) ** 2`` for every row; Python's integers where 64 bits are too few."""
    reach = n * int(np.abs(x).max(initial=0)) + max(map(abs, total), default=0)
    far = (n * x if reach < 1 << 63 else n * x.astype(object)) - np.array(total, np.int64 if reach < 1 << 63 else object)
    most = max(int(far.max(initial=0)), -int(far.min(initial=0)))
    if most * most * x.shape[1] >= 1 << 63:
        far = far.astype(object)
    return [Decimal(int(v)) for v in (far * far).sum(1)]


def whiten(vectors: DataFrame, most: int = 8) -> DataFrame:
    """``vectors(vec_id, vector array<long>)`` -> one row for every vector and leading component, at most ``most`` of them.

    Adds ``component`` (from 1, by falling eigenvalue), ``n`` (all vectors),
    ``deviation`` (sum over dimensions of ``(n * x - sum) ** 2``), ``whitened``
    (the centred vector along the component, over the eigenvalue's root),
    ``explained`` (share of all variance) and ``identity_error`` (the largest
    entry of the whitened vectors' covariance minus the identity).  Repeated
    rows count each.  Components without variance are left out, so equal
    vectors only, a single one or none give no rows.  All vectors need the same length.
    """
    spark = vectors.sparkSession
    schema = vectors.select("vec_id").schema
    for field in spark.createDataFrame([], WHITENED).schema:
        schema = schema.add(field)
    n, total = sums(vectors)
    centre = np.array([t / n for t in total])
    values, components = leading_components(v := covariance(vectors, n, centre), most) if n else (np.zeros(0), None)
    if not len(values):
        return spark.createDataFrame([], schema)
    onto = components / np.sqrt(values)
    # whitened vectors are centred already
    error = float(np.abs(covariance(vectors, n, centre, onto) - np.eye(len(values))).max())
    explained = values / np.trace(v)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("vector"))
                again = np.repeat(np.arange(len(x)), k)
                deviation = pa.array(deviations(x, n, total), pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(again)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                     pa.array(np.full(len(again), n)), deviation.take(pa.array(again)), pa.array(((x - centre) @ onto).ravel()),
                     pa.array(np.tile(explained, len(x))), pa.array(np.full(len(again), error))], schema.names)

    return vectors.select("vec_id", "vector").mapInArrow(project, schema)
