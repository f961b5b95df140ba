"""Whitening of embedding vectors: uncorrelated directions of unit variance.

Tasks reduce their centred vectors block by block to a small triangular matrix
with a QR factorisation, and these matrices are stacked and reduced in turn until
one is left. It has the singular values of the whole centred table, which is never
multiplied with itself, so small ones keep their digits.

The triangle is bidiagonalised with Householder reflections. Its singular values
come from differential quotient-difference steps with shifts (dqds), each singular
vector from a twisted factorisation: one elimination from the top and one from the
bottom, joined where the pivot is smallest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.session import run_dir
from demandcast.sources.storage import overwrite_parquet, read_parquet
from demandcast.sources.tables import read_table

EPS = 2.0**-52
#: How many triangles one task stacks.
STACKED = 16
#: Vectors are whole numbers of steps of 1/1024, counted from here.
STEPS, ORIGIN = 1024, 100_000


def bidiagonalise(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right basis V of a square matrix: ``a = U B V'``."""
    a, size = a.copy(), len(a)
    v = np.eye(size)

    def mirror(x: np.ndarray) -> np.ndarray:
        w, length = x.copy(), np.linalg.norm(x)
        w[0] += math.copysign(length, w[0])
        norm = np.linalg.norm(w)
        return w / norm if norm else w

    for k in range(size):
        w = mirror(a[k:, k])
        a[k:, k:] -= 2 * np.outer(w, w @ a[k:, k:])
        if k + 2 < size:
            w = mirror(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ w, w)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def shifted_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float]:
    """One dqds step. The last value is negative where ``shift`` exceeds the smallest eigenvalue."""
    new_q, new_e, d = [], [], q[0] - shift
    for k in range(len(e)):
        if d < 0:
            return q, e, d
        pivot = d + e[k]
        ratio = q[k + 1] / pivot if pivot else 1.0
        new_q.append(pivot)
        new_e.append(e[k] * ratio)
        d = d * ratio - shift
    return [*new_q, d], new_e, d


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> list[float]:
    """Squared singular values of an upper bidiagonal matrix, in no order."""
    found, parts = [], [([float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in above], 0.0)]
    while parts:
        q, e, total = parts.pop()
        while len(q) > 1:
            cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= EPS**2 * (total + q[k] + q[k + 1])), None)
            if cut is not None:
                parts.append((q[: cut + 1], e[:cut], total))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            # The last two rows tell where the smallest eigenvalue is likely to be.
            shift = max(0.0, math.sqrt(max(q[-1], 0.0)) - math.sqrt(e[-1])) ** 2
            while True:
                new_q, new_e, d = shifted_step(q, e, shift)
                if d >= 0 or shift == 0:
                    break
                shift = shift / 4 if shift > EPS * (total + q[-1]) else 0.0
            q, e, total = [*new_q[:-1], max(new_q[-1], 0.0)], new_e, total + shift
        found.append(total + q[0])
    return found


def twisted_vectors(diagonal: np.ndarray, above: np.ndarray, value: float) -> Iterator[np.ndarray]:
    """Unit eigenvectors of B'B at ``value``, the best twist first."""
    size, tiny = len(diagonal), EPS * max(value, 1e-290)
    pivot = np.where(diagonal == 0, math.sqrt(tiny), diagonal)
    d, low = pivot**2, above / pivot[:-1]
    down, up = np.empty(size - 1), np.empty(size - 1)
    top, bottom = np.empty(size), np.empty(size)
    safe = lambda x: x if abs(x) > tiny * EPS else tiny * EPS
    top[0], bottom[-1] = -value, d[-1] - value
    for k in range(size - 1):
        down[k] = d[k] * low[k] / safe(d[k] + top[k])
        top[k + 1] = down[k] * low[k] * top[k] - value
    for k in range(size - 2, -1, -1):
        ratio = d[k] / safe(d[k] * low[k] ** 2 + bottom[k + 1])
        up[k] = low[k] * ratio
        bottom[k] = bottom[k + 1] * ratio - value
    for twist in np.argsort(np.abs(top + bottom + value), kind="stable"):
        z = np.zeros(size)
        z[twist] = 1
        for k in range(twist - 1, -1, -1):
            z[k] = -down[k] * z[k + 1]
        for k in range(twist, size - 1):
            z[k + 1] = -up[k] * z[k]
        if np.isfinite(z).all():
            yield z / np.linalg.norm(z)


def principal_directions(triangle: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest squared singular values of a square matrix with their right vectors (as columns), and the sum of all.

    Directions without variance are left out, so there may be fewer than ``most``.
    """
    diagonal, above, basis = bidiagonalise(triangle)
    scale = max(np.abs(diagonal).max(), np.abs(above).max(initial=0.0))
    edges = [0, *(np.flatnonzero(np.abs(above) <= EPS * scale) + 1), len(diagonal)]
    values = []
    for begin, end in zip(edges, edges[1:]):
        values += [(v, begin, end) for v in squared_singular_values(diagonal[begin:end], above[begin : end - 1])]
    values.sort(key=lambda v: (-v[0], v[1]))
    least = values[0][0] * (len(diagonal) * EPS) ** 2
    kept, vectors = [], []
    for value, begin, end in [v for v in values if v[0] > least][:most]:
        close = [z[begin:end] for (other, b, _), z in zip(kept, vectors) if b == begin and other - value < 1e-3 * other]
        for z in twisted_vectors(diagonal[begin:end], above[begin : end - 1], value):
            for _ in range(2):
                for known in close:
                    z = z - (z @ known) * known
            # Values that nearly agree may give one vector twice; another twist then leads to the next one.
            if np.linalg.norm(z) > 0.1:
                break
        whole = np.zeros(len(diagonal))
        whole[begin:end] = z / np.linalg.norm(z)
        kept.append((value, begin, end))
        vectors.append(whole)
    found = np.array([v[0] for v in kept])
    return found, (basis @ np.array(vectors).reshape(-1, len(diagonal)).T)


@dataclass
class Whitening:
    """Fitted on a table of vectors; small, whatever the size of the table."""

    rows: int
    sums: list[int]          # of each dimension, exact
    variances: np.ndarray    # of each component, falling
    matrix: np.ndarray       # dimensions x components: centred vector to whitened one
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        whole = np.array([s // self.rows for s in self.sums], np.int64)
        rest = np.array([s % self.rows / self.rows for s in self.sums])
        return (x - whole) - rest


def steps_of(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """Vectors of a batch (column ``vector``) as whole numbers of steps."""
    flat = batch.column("vector").flatten().to_numpy(False).reshape(-1, width)
    return np.floor(STEPS * flat).astype(np.int64) + ORIGIN


def usable_vectors(vectors: DataFrame, id_column: str, column: str) -> tuple[DataFrame, int]:
    """Rows with a whole vector of the usual length (columns id, vector), and that length; 0 without any."""
    wide = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(column).cast("array<double>").alias("vector"))
    # NaN is larger than every number here; beyond the limit steps do not fit a long.
    whole = wide.where(F.size("vector") > 0).where(F.forall("vector", lambda c: c.isNotNull() & (F.abs(c) < 2.0**52)))
    usual = whole.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = usual["width"] if usual else 0
    return whole.where(F.size("vector") == width), width


def fit_whitening(usable: DataFrame, width: int, most: int = 8) -> Whitening | None:
    """Fits up to ``most`` components on all rows of :func:`usable_vectors`; None if there are none."""
    if not width:
        return None
    spark = usable.sparkSession
    folder = run_dir(spark, "whitening")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = steps_of(batch, width)
                yield pa.RecordBatch.from_pydict({"n": [len(x)], "total": [x.sum(axis=0)]})

    parts = usable.mapInArrow(add_up, "n long, total array<long>").select("n", F.posexplode("total").alias("dimension", "total"))
    sums = parts.groupBy("dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("dimension").collect()
    fitted = Whitening(sums[0]["n"], [r["total"] for r in sums], np.empty(0), np.empty((width, 0)), 0.0)

    def packed(triangle: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        if triangle is not None:
            yield pa.RecordBatch.from_pydict({"triangle": [triangle.tobytes()]})

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = np.zeros((0, width))
        for batch in batches:
            triangle = np.linalg.qr(np.vstack([triangle, fitted.centred(steps_of(batch, width))]), mode="r")
        yield from packed(triangle if len(triangle) else None)

    def stack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = None
        for batch in batches:
            for data in batch.column("triangle").to_pylist():
                block = np.frombuffer(data).reshape(-1, width)
                triangle = block if triangle is None else np.linalg.qr(np.vstack([triangle, block]), mode="r")
        yield from packed(triangle)

    schema, level = "triangle binary", 0
    triangles = read_parquet(spark, overwrite_parquet(usable.mapInArrow(reduce, schema), f"{folder}/0"))
    while (left := triangles.count()) > 1:
        level += 1
        fewer = triangles.repartition(-(-left // STACKED)).mapInArrow(stack, schema)
        triangles = read_parquet(spark, overwrite_parquet(fewer, f"{folder}/{level}"))
    last = np.frombuffer(triangles.first()["triangle"]).reshape(-1, width)
    square = np.vstack([last, np.zeros((width - len(last), width))])
    fitted.total_variance = float((square**2).sum()) / fitted.rows
    if fitted.total_variance:
        values, directions = principal_directions(square, most)
        fitted.variances = values / fitted.rows
        fitted.matrix = directions / np.sqrt(fitted.variances)
    return fitted


def whiten(usable: DataFrame, width: int, fitted: Whitening) -> DataFrame:
    """Whitened vectors: id, deviation, whitened (array of doubles).

    ``deviation`` is the squared distance to the mean, times the squared number of
    rows, exact; null where it does not fit a long.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.array(fitted.sums, np.int64)
        for batch in batches:
            x = steps_of(batch, width)
            centred = fitted.centred(x)
            # Whole numbers that overflow on the way are right in the end if the result fits.
            exact = ((fitted.rows * x - sums) ** 2).sum(axis=1)
            fits = (centred**2).sum(axis=1) * float(fitted.rows) ** 2 < 2.0**62.9
            white = centred @ fitted.matrix
            ends = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(exact, mask=~fits), pa.ListArray.from_arrays(ends, white.ravel())], names=["id", "deviation", "whitened"]
            )

    return usable.mapInArrow(apply, "id long, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of whitened vectors is from the identity: the largest difference of an entry."""
    at = lambda k: F.get("whitened", F.lit(k))
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    row = whitened.agg(*(F.covar_pop(at(i), at(j)) for i, j in pairs)).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(row, pairs))


def whitened_components(vectors: DataFrame, id_column: str, column: str, most: int = 8) -> DataFrame:
    """Whitened vectors of a table, one row per vector and component.

    Rows whose vector is null, empty or of an unusual length, or holds null, NaN or
    infinite entries are left out. Entries count as whole numbers of steps of 1/1024.
    Returns vec_id, component (from 1, by falling variance), n (vectors), deviation,
    whitened, explained (share of all variance) and identity_error. Directions without
    variance have no component, so equal vectors alone give an empty result, as does
    an empty table. Repeated rows count each time.
    """
    spark = vectors.sparkSession
    usable, width = usable_vectors(vectors, id_column, column)
    fitted = fit_whitening(usable, width, most)
    if fitted is None or not len(fitted.variances):
        return spark.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        )
    path = f"{run_dir(spark, 'whitened')}/vectors"
    white = read_parquet(spark, overwrite_parquet(whiten(usable, width, fitted), path))
    error = identity_error(white, len(fitted.variances))
    share = F.array(*(F.lit(float(v / fitted.total_variance)) for v in fitted.variances))
    return white.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), F.lit(fitted.rows).cast("long").alias("n"),
        "deviation", "whitened", F.get(share, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight strongest whitened components of every embedding."""
    return whitened_components(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
