"""Whitening of embeddings: uncorrelated components of variance 1.

The centred vectors are the rows of a matrix X too large for one machine.  Its
singular vectors come from Golub-Kahan-Lanczos bidiagonalisation, which needs X
only in products with one vector, Xv and the transposed X times u.  Spark
computes both in one pass over the rows; what comes back has as many numbers as
a vector has entries.  The singular values of the small bidiagonal matrix are
those of X, and so give the deviations of the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from budgetscope.llm.storage import written

# Lengths under this part of the largest one are rounding errors.
NOTHING = 1e-12


@dataclass
class Whitening:
    """What turns a vector into components, by falling variance."""

    n: int  # vectors learnt from
    mean: np.ndarray
    rest: np.ndarray  # what the rounded mean lacks
    directions: np.ndarray  # one column of length 1 for each component
    deviations: np.ndarray
    explained: np.ndarray  # each component's part of the whole variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean - self.rest) @ (self.directions / self.deviations)


def usable(vector: Column) -> Column:
    """Whether a vector has finite numbers only; false for null and for an empty one."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)


def _total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over blocks of rows; one sum for each partition is shuffled."""

    def add(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for found in parts:
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["part"])

    sums = vectors.mapInArrow(lambda batches: add(part(_matrix(b)) for b in batches if b.num_rows), "part array<double>")
    whole = sums.repartition(1).mapInArrow(lambda batches: add(_matrix(b).sum(0) for b in batches if b.num_rows), "part array<double>")
    # Not first(): workers whose output is read to its end serve the next pass.
    return np.array(whole.collect()[0][0])


def _bidiagonalise(vectors: DataFrame, centre: Callable[[np.ndarray], np.ndarray], width: int, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal columns V and an upper bidiagonal B, so that XV = UB for an orthonormal U.

    Every column of U is X times a short vector, which is kept in its place.
    New columns of U and V are made orthogonal to all earlier ones.
    """
    chosen = np.random.default_rng(1)
    right, left, images = np.zeros((width, 0)), np.zeros((width, 0)), np.zeros((width, 0))
    band = np.zeros((steps, steps))
    largest = 0.0

    def fresh(direction: np.ndarray) -> tuple[np.ndarray, float]:
        for _ in range(2):
            direction = direction - right @ (right.T @ direction)
        return direction, float(np.linalg.norm(direction))

    v = chosen.standard_normal(width)
    v /= np.linalg.norm(v)
    for k in range(steps):
        short = v - band[k - 1, k] * left[:, -1] if k else v

        def products(rows: np.ndarray, short: np.ndarray = short) -> np.ndarray:
            x = centre(rows)
            u = x @ short
            return np.append(u @ x, u @ u)

        *image, square = _total(vectors, products)
        image = np.array(image)
        common = left.T @ image  # with the earlier columns of U
        short, image = short - left @ common, image - images @ common
        length = float(np.sqrt(max(square - common @ common, 0.0)))
        largest = max(largest, length)
        if length <= NOTHING * largest:  # X v lies within the columns so far
            length, short, image = 0.0, np.zeros(width), np.zeros(width)
        else:
            short, image = short / length, image / length
        band[k, k] = length
        right, left, images = (np.column_stack(pair) for pair in ((right, v), (left, short), (images, image)))
        if k + 1 < steps:
            v, length = fresh(image - band[k, k] * v)
            if length <= NOTHING * largest:  # nothing new from here: go on in any other direction
                (v, norm), length = fresh(chosen.standard_normal(width)), 0.0
            else:
                norm = length
            band[k, k + 1] = length
            v = v / norm
    return right, band


def learn_whitening(rows: DataFrame, vector: str, components: int, steps: int | None = None) -> Whitening:
    """The components of largest variance of all usable vectors, as many as asked for and as have any variance.

    There is one pass over the vectors for each of their entries.  Fewer
    ``steps`` than entries will do for long vectors whose first variances
    stand out; then the smaller components are less exact, and one of several
    equal variances may be missed.  All vectors must have the same length.
    """
    vectors = written(rows.where(usable(F.col(vector))).select(F.col(vector).cast("array<double>").alias("vector")), "vectors")
    n, width, least = vectors.agg(F.count("*"), F.max(F.size("vector")), F.min(F.size("vector"))).first()
    if not n:
        return Whitening(0, *(np.zeros(0) for _ in range(2)), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    if width != least:
        raise ValueError(f"vectors have {least} to {width} entries")
    # Two passes, so that a large common part of the entries costs no digits.
    mean = _total(vectors, lambda rows: rows.sum(0)) / n
    rest = _total(vectors, lambda rows: (rows - mean).sum(0)) / n
    centre = lambda rows: rows - mean - rest
    right, band = _bidiagonalise(vectors, centre, width, min(steps or width, width))
    whole = _total(vectors, lambda rows: np.array([np.square(centre(rows)).sum()]))[0]
    _, values, turn = np.linalg.svd(band)
    # What rounding alone may amount to has no direction.
    noise = max(1e-9 * values[0], 1e-15 * np.abs(mean).max() * np.sqrt(n))
    kept = min(components, int((values > noise).sum()))
    return Whitening(n, mean, rest, (right @ turn.T)[:, :kept], values[:kept] / np.sqrt(n), np.square(values[:kept]) / whole)


def whitened(vector: Column, model: Whitening) -> Column:
    """The components of a vector, each with mean 0 and variance 1 over the vectors learnt from; null for an unusable one."""

    @F.pandas_udf("array<double>")
    def applied(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), dtype=object)
        known = np.flatnonzero(vectors.notna())
        if len(known):
            out.iloc[known] = list(model.apply(np.stack(vectors.iloc[known].to_list())))
        return out

    return applied(F.when(usable(vector), vector.cast("array<double>")))


def identity_error(rows: DataFrame, vector: str, model: Whitening) -> float:
    """The largest difference between the whitened vectors' covariance and the identity."""
    if not model.n or not len(model.deviations):
        return 0.0
    vectors = rows.where(usable(F.col(vector))).select(F.col(vector).cast("array<double>"))
    size = len(model.deviations)

    def products(rows: np.ndarray) -> np.ndarray:
        white = model.apply(rows)
        return (white.T @ white).ravel()

    return float(np.abs(_total(vectors, products).reshape(size, size) / model.n - np.eye(size)).max())
