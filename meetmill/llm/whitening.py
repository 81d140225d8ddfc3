"""Whiten embeddings: centre them, project them onto their principal components and scale each to unit variance.

Each task computes partial sums and centred cross-products, which Spark then sums element-wise. The driver therefore
holds one value per pair of dimensions, regardless of the number of vectors. :mod:`meetmill.llm.feast` computes the
principal components.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    arrow_udf,
    col,
    floor,
    forall,
    lit,
    posexplode,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    when,
    zeroifnull,
    zip_with,
)

from meetmill.llm.feast import compute_leading_eigenpairs
from meetmill.llm.frames import broadcast_model

# A covariance matrix with this many dimensions takes 128 MB, both on the driver and as a broadcast variable.
MAX_DIMENSIONS = 4096

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Moments:
    """Count, mean and population covariance of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class WhiteningModel:
    """PCA whitening model fitted from ``moments``.

    Each row of ``components`` is a unit-length principal component, in descending order of ``variances``.
    """

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and contains only finite values."""
    # Spark orders NaN above infinity.
    return forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")).eqNullSafe(
        True
    )


def quantize_vector(vector: Column, scale: int) -> Column:
    """Quantize a valid vector to integer units of ``1 / scale``, rounding down. Returns null on 64-bit overflow."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    return when(
        forall(scaled, lambda x: F.abs(x) < 2.0**63),
        F.transform(scaled, lambda x: floor(x)),
    )


def _to_matrix(vectors: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as matrix rows, truncated or zero-padded to ``dim``, along with a validity mask.

    Rows for invalid vectors are set to zero.
    """
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    row_indices = np.repeat(np.arange(len(vectors)), lengths)
    is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
    is_valid[row_indices[~np.isfinite(values)]] = False
    if (lengths == dim).all():
        matrix = values.astype(float).reshape(len(vectors), dim)
    else:
        col_indices = (
            np.arange(len(values)) - (np.cumsum(lengths) - lengths)[row_indices]
        )
        matrix = np.zeros((len(vectors), dim))
        matrix[np.arange(dim) < lengths[:, None]] = values[col_indices < dim]
    matrix[~is_valid] = 0
    return matrix, is_valid


def _partition_sums(batches: Batches) -> Batches:
    """Yield the element-wise sums of a partition's valid vectors, preceded by the vector count at index 0."""
    sums = np.zeros(1)
    for batch in batches:
        vectors = batch["vector"].filter(_to_matrix(batch["vector"], 0)[1])
        dim = max(pc.max(pc.list_value_length(vectors)).as_py() or 0, len(sums) - 1)
        if dim > MAX_DIMENSIONS:
            raise ValueError(
                f"A vector has {dim} dimensions, but a covariance may have at most {MAX_DIMENSIONS}"
            )
        sums = np.pad(sums, (0, dim + 1 - len(sums))) + [
            len(vectors),
            *_to_matrix(vectors, dim)[0].sum(axis=0),
        ]
    yield pa.record_batch({"place": np.arange(len(sums)), "part": sums})


def _merge_partial_sums(partial_sums: DataFrame) -> np.ndarray:
    totals = partial_sums.groupBy("place").agg(F.sum("part").alias("total")).toArrow()
    return totals.sort_by("place")["total"].to_numpy()


def compute_moments(df: DataFrame, column: str = "embedding") -> Moments:
    """Compute the moments of the valid vectors in a column, using two passes to centre them before multiplying."""
    vectors = df.select(col(column).alias("vector"))
    schema = "place long, part double"
    sums = _merge_partial_sums(vectors.mapInArrow(_partition_sums, schema))
    count = int(sums[:1].sum())
    mean = sums[1:] / sums[:1]
    dim = len(mean)

    def sum_cross_products(batches: Batches) -> Batches:
        cross_products = np.zeros((dim, dim))
        for batch in batches:
            matrix, is_valid = _to_matrix(batch["vector"], dim)
            centred = matrix[is_valid] - mean
            cross_products += centred.T @ centred
        upper_triangle = cross_products[np.triu_indices(dim)]
        yield pa.record_batch(
            {"place": np.arange(len(upper_triangle)), "part": upper_triangle}
        )

    covariance = np.zeros((dim, dim))
    if dim:
        covariance[np.triu_indices(dim)] = (
            _merge_partial_sums(vectors.mapInArrow(sum_cross_products, schema)) / count
        )
    return Moments(count, mean, covariance + np.triu(covariance, 1).T)


def fit_whitening(
    df: DataFrame, num_components: int, column: str = "embedding"
) -> WhiteningModel:
    """Fit a whitening model with the top ``num_components`` principal components of a numeric array column.

    Null vectors and vectors with null or non-finite elements are skipped. Shorter vectors are zero-padded, and every
    duplicate is counted. Zero-variance directions cannot be whitened, so the model may have fewer components than
    requested, and has none if there are fewer than two distinct vectors. Raises an error if a vector exceeds
    ``MAX_DIMENSIONS``.
    """
    moments = compute_moments(df, column)
    return WhiteningModel(
        moments,
        *compute_leading_eigenpairs(
            df.sparkSession, moments.covariance, num_components
        ),
    )


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add or replace the ``whitened`` column, an array with one value per component.

    Invalid vectors produce null. Dimensions beyond those the model was fitted on are ignored. No rows are dropped.
    """
    broadcast = broadcast_model(
        df.sparkSession,
        (model.moments.mean, model.components.T / np.sqrt(model.variances)),
    )

    @arrow_udf("array<double>")
    def whiten_vectors(vectors: pa.Array) -> pa.Array:
        mean, transform = broadcast.value
        matrix, is_valid = _to_matrix(vectors, len(mean))
        offsets = pa.array(np.cumsum([0, *is_valid]) * transform.shape[1], pa.int32())
        return pa.ListArray.from_arrays(
            offsets,
            ((matrix[is_valid] - mean) @ transform).ravel(),
            mask=pa.array(~is_valid),
        )

    # Mark the UDF as non-deterministic so that a downstream filter on its output does not evaluate it twice.
    return df.withColumn("whitened", whiten_vectors.asNondeterministic()(column))


def identity_error(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix."""
    covariance = compute_moments(whiten(df, model, column), "whitened").covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def scaled_deviation(
    vector: Column, training_df: DataFrame, column: str = "embedding"
) -> Column:
    """Return an integer vector's squared distance from the mean of the n vectors in ``training_df``, times n squared.

    The result is exact, or null on 64-bit overflow.
    """
    elements = training_df.select(
        posexplode(array_prepend(column, 1)).alias("place", "entry")
    )
    count, *sums = [
        total
        for _, total in sorted(
            elements.groupBy("place").agg(try_sum("entry")).collect()
        )
    ] or [0]

    def compute_scaled_diff(value: Column, total: Column) -> Column:
        return try_subtract(try_multiply(zeroifnull(value), lit(count)), total)

    diffs = zip_with(vector, lit(sums).cast("array<long>"), compute_scaled_diff)
    return aggregate(
        diffs, lit(0).cast("long"), lambda acc, x: try_add(acc, try_multiply(x, x))
    )
