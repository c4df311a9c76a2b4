"""Expressions over dense vectors stored as numeric arrays, and their NumPy counterparts for use on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    coalesce,
    lit,
    nanvl,
    size,
    sqrt,
    try_divide,
    zip_with,
)

DIMENSIONS = 100

# Sentinel score for undefined cosine similarity, chosen so that these rows rank last.
UNDEFINED_COSINE = -100_000.0

_INFINITY = float("inf")


def is_finite_vector(vector: Column, dimensions: int = DIMENSIONS) -> Column:
    """Check whether the array has exactly ``dimensions`` elements, none of them null, NaN or infinite."""
    # Spark orders NaN above infinity, and array_contains returns null if there is no match and the array has a null.
    finite = (
        (size(vector) == dimensions)
        & (array_max(vector) < _INFINITY)
        & ~array_contains(vector, -_INFINITY)
    )
    return coalesce(finite, lit(False))


def is_finite_nonzero_vector(vector: Column, dimensions: int = DIMENSIONS) -> Column:
    """Check whether the vector is finite and nonzero, so that cosine similarity is defined."""
    return is_finite_vector(vector, dimensions) & (
        (array_max(vector) > 0) | (array_min(vector) < 0)
    )


def cosine_similarity(left: Column, right: Column) -> Column:
    """Return the cosine similarity of two vectors, or ``UNDEFINED_COSINE`` if it is null or NaN."""
    left, right, zero = (
        left.cast("array<double>"),
        right.cast("array<double>"),
        lit(0.0),
    )
    dot = aggregate(
        zip_with(left, right, lambda a, b: a * b),
        zero,
        lambda acc, product: acc + product,
    )
    norms = [
        sqrt(aggregate(vector, zero, lambda acc, x: acc + x * x))
        for vector in (left, right)
    ]
    cosine = try_divide(dot, norms[0] * norms[1])
    return coalesce(nanvl(cosine, lit(None)), lit(UNDEFINED_COSINE))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert an Arrow list array, or a binary array from :func:`to_packed`, to a matrix of doubles.

    Lists that do not consist of exactly ``dimensions`` finite values become zero rows.
    """
    if pa.types.is_binary(vectors.type) or pa.types.is_large_binary(vectors.type):
        return np.frombuffer(b"".join(vectors.to_numpy(zero_copy_only=False))).reshape(
            -1, dimensions
        )
    valid_mask = pc.fill_null(
        pc.equal(pc.list_value_length(vectors), dimensions), False
    )
    matrix = np.zeros((len(vectors), dimensions))
    values = pc.list_flatten(
        vectors if pc.all(valid_mask).as_py() else vectors.filter(valid_mask)
    )
    matrix[valid_mask.to_numpy(zero_copy_only=False)] = values.to_numpy(
        zero_copy_only=False
    ).reshape(-1, dimensions)
    matrix[~np.isfinite(matrix).all(axis=1)] = 0
    return matrix


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, pa.array(matrix.ravel())
    )


def to_packed(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as raw doubles, which Spark stores and shuffles several times faster than arrays."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged. Rows are prescaled to avoid overflow and underflow."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
