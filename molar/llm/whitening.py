"""Whitening of embedding vectors: directions of largest variance, each scaled to variance one.

The covariance is added up in Spark tasks and only it reaches the driver.  Its leading eigenvalues are found by
spectrum slicing.  Once the matrix is reduced to three diagonals, the signs in the LDLᵀ factors of the matrix less a
shift tell how many eigenvalues lie above the shift.  Halving by these counts isolates each eigenvalue, Rayleigh
quotient iteration then converges to it in a few steps, and counts on either side confirm its number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molar.llm.common import keep
from molar.llm.vectors import add_up, finite, matrix, totals

#: Rows of a task that are turned into components together.
ROWS = 4096


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``diagonal, side, q`` with ``a = q t qᵀ`` for orthogonal ``q`` and symmetric ``t`` of three diagonals."""
    a, q = a.copy(), np.eye(len(a))
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if (size := np.linalg.norm(v)) > 0:
            v /= size
            a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
            q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def above(diagonal: np.ndarray, side: np.ndarray, shift: float) -> int:
    """Eigenvalues above ``shift``: positive entries of D where ``t - shift`` is LDLᵀ."""
    tiny = np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(side).max(initial=0)) + np.finfo(float).tiny
    count, d = 0, 1.0
    for a, b in zip((diagonal - shift).tolist(), [0.0, *(side * side).tolist()]):
        d = a - b / d
        if abs(d) < tiny:
            d = -tiny
        count += d > 0
    return count


def leading(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    diagonal, side, q = tridiagonal(a)
    t = np.diag(diagonal) + np.diag(side, 1) + np.diag(side, -1)
    radius = np.abs(t).sum(1).max() or 1.0
    close = 16 * np.finfo(float).eps * radius * len(a)
    values, vectors = np.empty(count), np.empty((len(a), count))
    random = np.random.default_rng(0)

    def step(x, shift, done):
        """Inverse iteration, kept away from the eigenvectors that are done."""
        try:
            x = np.linalg.solve(t - shift * np.eye(len(t)), x)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            x = np.linalg.solve(t - (shift + close) * np.eye(len(t)), x)
        for _ in range(2):
            x = x / np.linalg.norm(x)
            x -= done @ (done.T @ x)
        return x / np.linalg.norm(x)

    for k in range(count):
        done = vectors[:, :k]
        low, high = -radius - close, (values[k - 1] if k else radius) + close
        while True:
            while high - low > close:  # until the interval holds this eigenvalue alone
                middle = (low + high) / 2
                if above(diagonal, side, middle) > k:
                    low = middle
                else:
                    high = middle
                if above(diagonal, side, low) - above(diagonal, side, high) == 1 and high - low < radius / 64:
                    break
            x, shift, near = random.normal(size=len(t)), (low + high) / 2, False
            for turn in range(12):
                x = step(x, shift, done)
                value = x @ t @ x
                if turn:
                    shift = min(max(value, low), high)
                if near:  # one step more than needed, for the last digits of the vector
                    break
                near = np.linalg.norm(t @ x - value * x) <= close
            sure = above(diagonal, side, value - 2 * close) > k >= above(diagonal, side, value + 2 * close)
            if sure or high - low <= close:
                break
            middle = (low + high) / 2  # the iteration went to a neighbour: halve again and repeat
            low, high = (middle, high) if above(diagonal, side, middle) > k else (low, middle)
        values[k], vectors[:, k] = value, x
    return values, q @ vectors


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Every vector's leading whitened components, one row each.

    ``vectors`` has ``vec_id, embedding``.  An entry ``c`` counts as ``x = floor(scale * c) + offset``.  Means and
    covariance are those of the distinct vectors ``x``, so copies do not weigh more.  Columns: ``vec_id``; ``component``
    from 1 by falling variance; ``n`` distinct vectors; ``deviation``, the exact squared distance of ``n * x`` from the
    sums (null where it exceeds a long); ``whitened``; ``explained``, the component's share of all variance; and
    ``identity_error``, the largest difference of the whitened covariance from the identity.

    Null vectors and those with a null or non-finite entry are left out.  There are no rows for directions without
    variance, so none at all for an empty table or for equal vectors only.  All vectors must be equally long.
    """
    kept = vectors.where(finite("embedding")).select("vec_id", F.transform(
        "embedding", lambda c: F.floor(c.cast("double") * scale) + offset).alias("x"))
    fit = keep(kept.select("x").distinct(), "distinct_vectors")
    name = kept.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {name}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    n, width = fit.agg(F.count("*"), F.max(F.size("x"))).first()
    if not n:
        return kept.sparkSession.createDataFrame([], schema)

    def sums(batches):
        total = np.zeros(width, dtype=np.int64)
        for batch in batches:
            total += matrix(batch["x"]).sum(0)
        yield totals(total.tolist(), pa.int64())

    total = np.array(add_up(fit.mapInArrow(sums, "place int, total long"), width))

    def products(project: np.ndarray):
        """Task that adds up the products of every two entries of the centred and projected vectors."""
        def task(batches):
            out = np.zeros((project.shape[1],) * 2)
            for batch in batches:
                x = (matrix(batch["x"]) - total / n) @ project
                out += x.T @ x
            yield totals(out.ravel().tolist(), pa.float64())
        return task

    def covariance(project: np.ndarray) -> np.ndarray:
        size = project.shape[1]
        found = add_up(fit.mapInArrow(products(project), "place int, total double"), size * size)
        return np.array(found).reshape(size, size) / n

    v = covariance(np.eye(width))
    values, directions = leading((v + v.T) / 2, min(components, width))
    real = values > 1e-12 * max(np.trace(v), 0)
    values, project = values[real], directions[:, real] / np.sqrt(values[real])
    if not len(values):
        return kept.sparkSession.createDataFrame([], schema)
    error, shares = float(np.abs(covariance(project) - np.eye(len(values))).max()), values / np.trace(v)

    def rows(batches):
        for whole in batches:
            for low in range(0, whole.num_rows, ROWS):
                batch = whole.slice(low, ROWS)
                x = matrix(batch["x"])
                apart = n * x - total  # in whole numbers, which wrap around; right wherever the result fits
                far = ((n * (x - total / n)) ** 2).sum(1) >= 2.0 ** 63
                size, count = len(x), len(values)
                yield pa.RecordBatch.from_arrays([
                    batch["vec_id"].take(pa.array(np.repeat(np.arange(size), count))),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), size)),
                    pa.array(np.full(size * count, n)),
                    pa.array(np.repeat((apart ** 2).sum(1), count), mask=np.repeat(far, count)),
                    pa.array(((x - total / n) @ project).ravel()), pa.array(np.tile(shares, size)),
                    pa.array(np.full(size * count, error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return kept.mapInArrow(rows, schema)
