"""Whiten vectors: rotate them to their principal components and give each unit variance.

Tasks sum the products of centred vectors.  The eigenvectors of that covariance
are first found in single precision, then corrected by matrix products in
extended precision (Ogita and Aishima's iteration), which doubles the number of
right digits with every round.  Eigenvalues too close to be told apart by a
round are separated by a small problem of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affectlake.llm.tables import batch, in_tasks, read_table

#: Entries are counted in steps of 1/64 from this origin.
STEPS = 64
ORIGIN = 1_000_000
#: Entries further than this many steps from the origin count as that far.
_FURTHEST = 2.0**40
_ROUNDS = 30


def refine_eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix in extended precision."""
    a = a.astype(np.longdouble)
    size = np.abs(a).max(initial=0)
    if size == 0:
        return np.zeros(len(a), np.longdouble), np.eye(len(a), dtype=np.longdouble)
    a = a / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    one = np.eye(len(a), dtype=np.longdouble)
    tiny = 64 * len(a) * np.finfo(np.longdouble).eps
    last = np.inf
    for _ in range(_ROUNDS):
        r, s = one - x.T @ x, x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        order = np.argsort(-values, kind="stable")
        x, values, r, s = x[:, order], values[order], r[np.ix_(order, order)], s[np.ix_(order, order)]
        close = 2 * (np.linalg.norm((s - np.diag(values)).astype(float)) + np.linalg.norm(r.astype(float))) + tiny
        gap = values - values[:, None]
        apart = np.abs(gap) > close
        step = np.where(apart, (s + values * r) / np.where(apart, gap, 1), r / 2)
        x = x + x @ step
        starts = np.flatnonzero(np.append(True, values[:-1] - values[1:] > close))
        for lo, hi in zip(starts, np.append(starts[1:], len(values)), strict=True):
            if hi - lo > 1:
                x[:, lo:hi] = _separate(a, x[:, lo:hi], values[lo:hi].mean())
        change = np.abs(step).max()
        if change <= tiny or (change >= last / 2 and change < 1e-15):
            break
        last = change
    x = x + x @ (one - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, a @ x) / (x**2).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order] * size, x[:, order] / np.sqrt((x[:, order]**2).sum(axis=0))


def _separate(a: np.ndarray, x: np.ndarray, centre: np.longdouble) -> np.ndarray:
    """Turn the basis ``x`` of close eigenvalues to their eigenvectors: without their common part they lie far apart."""
    inner = x.T @ (a @ x - centre * x)
    scale = np.abs(inner).max()
    if scale == 0:
        return x
    return x @ np.linalg.eigh(((inner + inner.T) / (2 * scale)).astype(float))[1].astype(np.longdouble)


@dataclass
class Whitening:
    """What was learned from ``n`` vectors: exact sums in steps, eigenvalues and one direction for each column."""

    n: int
    sums: list[int]
    values: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    @property
    def scaled(self) -> np.ndarray:
        """Directions that also bring each component to unit variance."""
        return self.directions / np.sqrt(self.values)


def _steps(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows that can be used, and their entries as whole steps; short vectors are filled up with zeros."""
    length = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    x = np.zeros((len(column), size))
    row = np.repeat(np.arange(len(column)), length)
    x[row, np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)] = flat
    good = np.isfinite(x).all(axis=1) & ~column.is_null().to_numpy(zero_copy_only=False)
    steps = np.clip(np.floor(np.clip(x[good], -_FURTHEST, _FURTHEST) * STEPS), -_FURTHEST, _FURTHEST)
    return np.flatnonzero(good), steps.astype(np.int64) + ORIGIN


def _sum(size: int):
    """Number of vectors (place -1) and the sum of each entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            good, x = _steps(b.column("vector"), size)
            yield batch(place=np.arange(-1, size), total=np.append(len(good), x.sum(axis=0)))
    return run


def _centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """Steps less their mean: the whole part of the mean is taken off first, so nothing is rounded away."""
    whole = [s // n for s in sums]
    return (x - np.array(whole)) - np.array([(s - n * w) / n for s, w in zip(sums, whole, strict=True)])


def _multiply(n: int, sums: list[int], scaled: np.ndarray | None):
    """The task's sum of the products of each two entries, or of each two whitened components."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for b in batches:
            x = _centred(_steps(b.column("vector"), len(sums))[1], n, sums)
            x = x if scaled is None else x @ scaled
            total = total + x.T @ x
        if not np.isscalar(total):
            row, col = np.triu_indices(len(total))
            yield batch(row=row, col=col, total=total[row, col])
    return run


def _covariance(vectors: DataFrame, n: int, sums: list[int], scaled: np.ndarray | None = None) -> np.ndarray:
    size = len(sums) if scaled is None else scaled.shape[1]
    sent = in_tasks(vectors, _multiply(n, sums, scaled), "row long, col long, total double") \
        .groupBy("row", "col").agg(F.sum("total").alias("total")).toPandas()
    out = np.zeros((size, size))
    out[sent["row"], sent["col"]] = out[sent["col"], sent["row"]] = sent["total"] / n
    return out


def fit_whitening(vectors: DataFrame, most_components: int = 32, vector_col: str = "embedding") -> Whitening | None:
    """Learn the strongest components of all usable vectors; None if there is none.

    What the driver gathers is a matrix of vector length by vector length,
    whatever the number of vectors.  Components without variance are left out.
    """
    given = vectors.select(F.col(vector_col).cast("array<double>").alias("vector"))
    size = given.agg(F.max(F.size("vector"))).first()[0] or 0
    if size <= 0:
        return None
    totals = dict(in_tasks(given, _sum(size), "place long, total long").groupBy("place")
                  .agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect())
    n = int(totals.get(-1, 0))
    if n == 0:
        return None
    sums = [int(totals[i]) for i in range(size)]
    covariance = _covariance(given, n, sums)
    values, directions = refine_eigenvectors(covariance)
    trace = np.trace(covariance)
    top = np.flatnonzero(values > trace * size * np.finfo(float).eps)[:most_components]
    return Whitening(n, sums, values[top].astype(float), directions[:, top].astype(float),
                     (values[top] / trace).astype(float) if trace else np.zeros(0))


def identity_error(vectors: DataFrame, model: Whitening, vector_col: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    given = vectors.select(F.col(vector_col).cast("array<double>").alias("vector"))
    return float(np.abs(_covariance(given, model.n, model.sums, model.scaled) - np.eye(len(model.values))).max(initial=0))


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int]:
    """Squared distance of each vector from the mean, times n squared, in whole numbers of any size."""
    furthest = max((max(abs(n * int(lo) - s), abs(n * int(hi) - s))
                    for lo, hi, s in zip(x.min(axis=0), x.max(axis=0), sums, strict=True)), default=0)
    fits = len(sums) * furthest**2 < 2**63 and n * int(np.abs(x).max(initial=0)) < 2**63 and max(map(abs, sums)) < 2**63
    kind = np.int64 if fits else object
    off = x.astype(kind) * n - np.array(sums, dtype=kind)
    return (off * off).sum(axis=1).tolist()


def _whiten(model: Whitening):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            good, x = _steps(b.column("vector"), len(model.sums))
            if len(good):
                out = _centred(x, model.n, model.sums) @ model.scaled
                starts = np.arange(len(good) + 1, dtype=np.int32) * out.shape[1]
                yield batch(id=b.column("id").take(pa.array(good)),
                            deviation=pa.array([str(d) for d in _deviations(x, model.n, model.sums)], pa.string()),
                            whitened=pa.ListArray.from_arrays(pa.array(starts), pa.array(out.ravel())))
    return run


def whiten(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whiten every usable vector.

    Returns the id, ``deviation`` (squared distance from the mean in steps, times
    the squared number of vectors fitted on; exact, as text, since it may pass
    any number type) and ``whitened``, the components by falling variance.

    Vectors that are null or hold null or non-finite entries are left out.
    Shorter vectors are filled up with zeros.  Null and repeated ids keep their
    rows.  Other columns are ignored.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    given = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return in_tasks(given, _whiten(model), f"id {kind}, deviation string, whitened array<double>") \
        .withColumnRenamed("id", id_col)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 32 whitened components of each embedding, one a row.

    ``deviation`` is null where it passes 64 bits.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], schema)
    error = identity_error(vectors, model)
    explained = F.array(*[F.lit(float(e)) for e in model.explained])
    return whiten(vectors, model).select("vec_id", F.expr("try_cast(deviation as long)").alias("deviation"),
                                         F.posexplode("whitened").alias("place", "whitened")) \
        .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                "whitened", F.get(explained, "place").alias("explained"), F.lit(error).alias("identity_error"))
