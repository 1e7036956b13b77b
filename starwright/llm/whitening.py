"""Whiten embeddings: uncorrelated components of unit variance, largest variance first.

The components are eigenvectors of the covariance of the distinct embeddings. They are found
by the Jacobi-Davidson method, which never forms the covariance. It only multiplies it by a
few vectors at a time, and each such product is one pass of Spark over the embeddings:

* Rayleigh-Ritz picks the best eigenvectors inside a small search space.
* For those that are not yet exact, MINRES solves a projected equation for what is missing,
  and the answers widen the search space.
* Eigenvectors whose residual is down to rounding are locked and kept out of the further search.

Embeddings are taken in steps of 1/64, as whole numbers, so that sums over them are exact.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.common import column, written

STEPS = 64
OFFSET = 1_000_000
# Entries of this size or more count as not finite.
LIMIT = float(1 << 40)
ROWS_AT_A_TIME = 8192
INNER_STEPS = 6
MOST_SEARCHES = 200

Product = Callable[[np.ndarray], np.ndarray]


def whole_numbers(embeddings: DataFrame, id_: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id`` and ``x``, the embedding as whole numbers, of all usable rows.

    Left out are rows whose vector is null or empty, holds a null or an entry that is not
    finite, or has another length than most vectors.
    """
    entries = column(vector).cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) < LIMIT, F.lit(False))) & (F.size(entries) > 0)
    x = F.transform(entries, lambda c: F.floor(c * STEPS).cast("long") + OFFSET)
    rows = embeddings.where(usable).select(column(id_).alias("id"), x.alias("x"))
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    usual = lengths.first()
    return rows.where(F.size("x") == usual["length"]) if usual else rows


def apart(x: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Rows less the mean, times ``count``: exact whole numbers."""
    return x.reshape(-1, len(sums)) * count - sums


@dataclass
class FitList:
    """The distinct embeddings, packed into blocks, with their number and their sums per dimension."""

    blocks: DataFrame
    count: int
    sums: np.ndarray

    def total(self, of_rows: Product) -> np.ndarray:
        """Sum over all embeddings of what ``of_rows`` makes of some centred ones; one array a task comes to the driver."""
        count, sums = self.count, self.sums

        def run(batches):
            total = None
            for batch in batches:
                for packed in batch.column(0).to_pylist():
                    part = of_rows(apart(np.frombuffer(packed, np.int64), count, sums) / count)
                    total = part if total is None else total + part
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([list(total.shape)])], names=["total", "shape"])

        found = _few_tasks(self.blocks).mapInArrow(run, "total binary, shape array<long>").collect()
        return np.sum([np.frombuffer(r["total"]).reshape(r["shape"]) for r in found], axis=0)

    def covariance_times(self, vectors: np.ndarray) -> np.ndarray:
        return self.total(lambda rows: rows.T @ (rows @ vectors)) / self.count


def _few_tasks(blocks: DataFrame) -> DataFrame:
    """No more tasks than the cluster runs in two waves, which bounds what they send to the driver."""
    return blocks.coalesce(2 * blocks.sparkSession.sparkContext.defaultParallelism)


def fit_list(vectors: DataFrame) -> FitList | None:
    """The distinct ones of ``whole_numbers``; None if there are none."""
    def pack(batches):
        for batch in batches:
            x = batch.column(0)
            flat, length = x.flatten().to_numpy(), len(x.flatten()) // max(len(x), 1)
            for at in range(0, len(x), ROWS_AT_A_TIME):
                part = flat[at * length:(at + ROWS_AT_A_TIME) * length].reshape(-1, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.tobytes()]), pa.array([len(part)]), pa.array([part.sum(axis=0)], pa.list_(pa.int64()))],
                    names=["block", "size", "sums"])

    blocks = written(vectors.select("x").distinct().mapInArrow(pack, "block binary, size long, sums array<long>"), "embedding-blocks")
    sums = blocks.select("size", F.posexplode("sums").alias("at", "part")).groupBy("at").agg(F.sum("part").alias("sum"), F.sum("size").alias("n"))
    rows = sums.orderBy("at").collect()
    return FitList(blocks.select("block"), rows[0]["n"], np.array([r["sum"] for r in rows])) if rows else None


def minres(times: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``times(x) = right``, column by column, for a symmetric operator."""
    tiny = np.finfo(float).tiny
    size = np.linalg.norm(right, axis=0)
    v, v_old, beta, eta = right / np.maximum(size, tiny), np.zeros_like(right), size, size.copy()
    x, w, w_old = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    cos, cos_old, sin, sin_old = np.ones_like(size), np.ones_like(size), np.zeros_like(size), np.zeros_like(size)
    for _ in range(steps):
        new = times(v)
        alpha = np.sum(v * new, axis=0)
        new = new - alpha * v - beta * v_old
        beta_new = np.linalg.norm(new, axis=0)
        delta = cos * alpha - cos_old * sin * beta
        length = np.maximum(np.hypot(delta, beta_new), tiny)
        w, w_old = (v - sin_old * beta * w_old - (sin * alpha + cos_old * cos * beta) * w) / length, w
        cos, cos_old, sin, sin_old = delta / length, cos, beta_new / length, sin
        x += cos * eta * w
        eta = -sin * eta
        v, v_old, beta = new / np.maximum(beta_new, tiny), v, beta_new
    return x


def _orthonormal(vectors: np.ndarray, against: np.ndarray) -> np.ndarray:
    """A basis of what ``vectors`` add to the space of ``against``."""
    for _ in range(2):
        vectors = vectors - against @ (against.T @ vectors)
        sizes = np.linalg.norm(vectors, axis=0)
        left, found, _ = np.linalg.svd(vectors[:, sizes > 0] / sizes[sizes > 0], full_matrices=False)
        vectors = left[:, found > 1e-8]
    return vectors


def leading_eigenpairs(times: Product, dimensions: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric operator without negative ones, falling, and their eigenvectors.

    An eigenvector is locked when its residual is below rounding of the largest eigenvalue.
    """
    wanted = min(wanted, dimensions)
    locked, values = np.zeros((dimensions, 0)), np.zeros(0)
    space = _orthonormal(np.random.default_rng(1).standard_normal((dimensions, wanted)), locked)
    images = times(space)
    for _ in range(MOST_SEARCHES):
        inner = space.T @ images
        ritz, mix = np.linalg.eigh((inner + inner.T) / 2)
        ritz, mix = ritz[::-1], mix[:, ::-1]
        space, images = space @ mix, images @ mix
        missing = wanted - len(values)
        residuals = images[:, :missing] - space[:, :missing] * ritz[:missing]
        residuals -= locked @ (locked.T @ residuals)
        exact = np.linalg.norm(residuals, axis=0) <= 8 * dimensions * np.finfo(float).eps * max(ritz[0], *values, 0)
        done = missing if exact.all() else int(np.argmin(exact))
        locked, values = np.hstack([locked, space[:, :done]]), np.append(values, ritz[:done])
        if len(values) == wanted:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        keep = slice(done, done + max(4 * wanted, 2 * missing))
        space, images, ritz, residuals = space[:, keep], images[:, keep], ritz[done:missing], residuals[:, done:]
        known = np.hstack([locked, space[:, :len(ritz)]])
        outside = lambda v: v - known @ (known.T @ v)
        shifted = lambda v: outside(times(p := outside(v)) - p * ritz)
        wider = _orthonormal(minres(shifted, -outside(residuals), INNER_STEPS), np.hstack([locked, space]))
        space, images = np.hstack([space, wider]), np.hstack([images, times(wider)])
    raise ArithmeticError(f"{wanted - len(values)} eigenvectors did not reach double precision")


@dataclass
class Whitening:
    """Fitted components: eigenvalues, eigenvectors as columns, and how they describe the fit list."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float

    @classmethod
    def without_components(cls, count: int, sums: np.ndarray) -> Whitening:
        return cls(count, sums, np.zeros(0), np.zeros((len(sums), 0)), np.zeros(0), 0.0)


def fit(vectors: DataFrame, components: int) -> Whitening:
    """Components of the distinct vectors among ``whole_numbers``.

    There are fewer than asked for if the vectors vary in fewer directions, and none without vectors.
    """
    data = fit_list(vectors)
    if data is None:
        return Whitening.without_components(0, np.zeros(0, np.int64))
    variance = float(data.total(lambda rows: np.array([np.sum(rows * rows)]))[0]) / data.count
    if variance == 0:
        return Whitening.without_components(data.count, data.sums)
    values, found = leading_eigenpairs(data.covariance_times, len(data.sums), components)
    real = values > 1e-12 * values[0]
    values, found = values[real], found[:, real]
    scaled = found / np.sqrt(values)
    with_one = lambda rows: np.hstack([rows @ scaled, np.ones((len(rows), 1))])
    moments = data.total(lambda rows: with_one(rows).T @ with_one(rows)) / data.count
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    return Whitening(data.count, data.sums, values, found, values / variance, float(np.abs(covariance - np.eye(len(values))).max()))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``id``, ``deviation`` and ``whitened`` (one number a component) of every row of ``whole_numbers``.

    ``deviation`` is the squared distance from the mean times the square of the fit list's
    length: a whole number, exact while it fits into 63 bits.
    """
    scaled = model.vectors / np.sqrt(model.values)

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_A_TIME):
                part = batch.slice(at, ROWS_AT_A_TIME)
                distance = apart(part.column(1).flatten().to_numpy(), model.count, model.sums)
                white = (distance / model.count) @ scaled
                edges = np.arange(len(part) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array((distance * distance).sum(axis=1)), pa.ListArray.from_arrays(edges, white.ravel())],
                    names=["id", "deviation", "whitened"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "x").mapInArrow(run, f"id {kind}, deviation long, whitened array<double>")
