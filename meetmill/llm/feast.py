"""Compute the leading eigenpairs of a covariance matrix by FEAST contour integration (Polizzi, 2009).

Integrating the resolvent around an interval of the spectrum projects onto the eigenvectors inside it. Quadrature
reduces the integral to a few complex shifted solves, and Rayleigh-Ritz extracts eigenpairs from the projected block.
Inertia counts give the number of eigenvalues in an interval. They are used to partition the spectrum into independent
intervals, each solved by one Spark task, and to verify that no eigenpair is missed.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from meetmill.llm.frames import broadcast_model

QUADRATURE_POINTS = 8
MAX_SWEEPS = 30
PAIRS_PER_INTERVAL = 32
# Residual tolerance and eigenvalue noise floor, both relative to the matrix norm.
RESIDUAL, NOISE = 1e-13, 1e-10


class EigenvalueCounter:
    """Counts the eigenvalues of a symmetric matrix by Sylvester's law of inertia, without computing them."""

    def __init__(self, matrix: np.ndarray):
        # Reduce to tridiagonal form with Householder reflections so that each count takes linear time.
        submatrix = np.array(matrix)
        self._diagonal = []
        self._squares = [0.0]
        while len(submatrix):
            self._diagonal.append(float(submatrix[0, 0]))
            column = submatrix[1:, 0].copy()
            submatrix = submatrix[1:, 1:]
            self._squares.append(float(column @ column))
            if self._squares[-1] > np.finfo(float).tiny:
                column[0] += np.copysign(np.linalg.norm(column), column[0])
                reflector = column / np.linalg.norm(column)
                update = 2 * submatrix @ reflector
                update -= (reflector @ update) * reflector
                submatrix -= np.column_stack([reflector, update]) @ np.vstack(
                    [update, reflector]
                )

    def above(self, shift: float) -> int:
        """Count the eigenvalues above ``shift`` by counting the positive pivots of the shifted matrix."""
        pivot, num_positive = 1.0, 0
        for diagonal, off_diagonal_sq in zip(self._diagonal, self._squares):
            pivot = (diagonal - float(shift) - off_diagonal_sq / pivot) or -1e-300
            num_positive += pivot > 0
        return num_positive

    def between(self, low: float, high: float) -> int:
        return self.above(low) - self.above(high)

    def clear_point(self, low: float, high: float) -> float:
        """Find a point in a spectral gap near the interval midpoint, where a contour can safely cross."""
        num_cells = 2 * self.between(low, high) + 1
        step = (high - low) / (2 * num_cells)
        points = (
            (low + high) / 2 + step * i
            for i in sorted(range(-(num_cells // 2), num_cells // 2 + 1), key=abs)
        )
        return next(
            point
            for point in points
            if not self.between(point - step / 2, point + step / 2)
        )


class Interval(NamedTuple):
    low: float
    high: float
    pairs: int
    # The quadrature filter also passes eigenvectors just outside the interval, so the block needs extra columns.
    block_width: int


def find_leading_intervals(matrix: np.ndarray, k: int) -> list[Interval]:
    """Return intervals covering the ``k`` largest eigenvalues, highest first. The matrix norm must be at most 1."""
    counter, intervals = EigenvalueCounter(matrix), []
    pending = [(counter.clear_point(NOISE / 2, NOISE * 3 / 2), 1.01)]
    while pending and k > 0:
        low, high = pending.pop()
        count = counter.between(low, high)
        margin = (high - low) / 2
        if count > min(k, PAIRS_PER_INTERVAL) and margin > high / 1000:
            split_point = counter.clear_point(low, high)
            pending += [(low, split_point), (split_point, high)]
        elif count:
            intervals.append(
                Interval(
                    low,
                    high,
                    count,
                    min(counter.between(low - margin, high + margin) + 2, len(matrix)),
                )
            )
            k -= count
    return intervals


def _apply_spectral_projector(
    matrix: np.ndarray, interval: Interval, block: np.ndarray
) -> np.ndarray:
    """Project ``block`` by Gauss-Legendre quadrature on the upper semicircle; the lower half follows by symmetry."""
    centre = (interval.low + interval.high) / 2
    radius = (interval.high - interval.low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(QUADRATURE_POINTS)
    offsets = radius * np.exp(0.5j * np.pi * (nodes + 1))
    identity = np.eye(len(matrix))
    integrands = (
        offset * np.linalg.solve((centre + offset) * identity - matrix, block)
        for offset in offsets
    )
    return sum(
        weight / 2 * integrand.real for weight, integrand in zip(weights, integrands)
    )


def compute_interval_eigenpairs(
    matrix: np.ndarray, interval: Interval
) -> tuple[np.ndarray, np.ndarray]:
    """Return an interval's eigenvalues and unit eigenvectors (as rows). Raise if the inertia count is not matched."""
    block = np.random.default_rng(0).standard_normal(
        (len(matrix), interval.block_width)
    )
    for _ in range(MAX_SWEEPS):
        basis = np.linalg.qr(_apply_spectral_projector(matrix, interval, block)).Q
        values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ rotation
        converged = np.linalg.norm(matrix @ block - block * values, axis=0) <= RESIDUAL
        accepted = converged & (values > interval.low) & (values <= interval.high)
        if accepted.sum() == interval.pairs:
            return values[accepted], block.T[accepted]
    raise ArithmeticError(f"Found {accepted.sum()} eigenvalues in {interval}")


def compute_leading_eigenpairs(
    spark: SparkSession, covariance: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` leading eigenvalues in descending order and their unit eigenvectors as rows.

    Each eigenvector's largest-magnitude entry is made positive. Numerically zero eigenvalues are omitted, and repeated
    eigenvalues get an arbitrary orthonormal basis of their eigenspace.
    """
    norm = np.abs(covariance).sum(axis=1).max(initial=0)
    intervals = find_leading_intervals(covariance / norm, k) if norm else []
    if not intervals:
        return np.zeros(0), np.zeros((0, len(covariance)))
    matrix_bc = broadcast_model(spark, covariance / norm)

    def solve_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for interval_id in (
            interval_id for batch in batches for interval_id in batch["id"].to_pylist()
        ):
            values, vectors = compute_interval_eigenpairs(
                matrix_bc.value, intervals[interval_id]
            )
            yield pa.record_batch({"value": values, "vector": list(vectors)})

    intervals_df = spark.range(len(intervals), numPartitions=len(intervals))
    eigenpairs = intervals_df.mapInArrow(
        solve_intervals, "value double, vector array<double>"
    ).toArrow()
    eigenpairs = eigenpairs.sort_by([("value", "descending")]).slice(0, k)
    vectors = np.stack(eigenpairs["vector"].to_numpy())
    signs = np.sign(vectors[np.arange(len(vectors)), np.abs(vectors).argmax(axis=1)])
    return norm * eigenpairs["value"].to_numpy(), vectors * signs[:, None]
