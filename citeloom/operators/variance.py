"""Compute the variance explained by each principal component of a table of vectors."""

import numpy as np
from pyspark.sql import DataFrame

from citeloom.operators.vector_blocks import pack_vectors, sum_over_blocks
from citeloom.sources.files import create_inline_table

VARIANCE_RATIO_TOLERANCE = 1e-12


def scatter_matrix(vectors: DataFrame) -> np.ndarray:
    """Sum the outer products of the centred ``features`` in a single pass. The features must be finite.

    The data is shifted by one of its vectors, so the sums are exact for identical vectors and numerically stable far
    from the origin. MLlib's ``PCA`` skips centring for sparse data, and then has neither property.
    """
    first_row = vectors.select("features").first()
    if first_row is None:
        return np.zeros((0, 0))
    shift = np.array(first_row.features)

    def compute_moments(block: np.ndarray) -> np.ndarray:
        augmented = np.insert(block.reshape(-1, len(shift)) - shift, 0, 1.0, axis=1)
        return augmented.T @ augmented

    moments = sum_over_blocks(
        pack_vectors(vectors, len(shift)), compute_moments
    ).reshape(len(shift) + 1, -1)
    count = moments[0, 0]
    sums = moments[0, 1:]
    cross_products = moments[1:, 1:]
    return cross_products - np.outer(sums, sums) / count


def pca_variance(vectors: DataFrame) -> DataFrame:
    """Return the ``explained`` and ``cumulative`` variance ratios for each ``component``.

    The result is empty if there are fewer than two distinct vectors.
    """
    scatter = scatter_matrix(vectors)
    ratios = np.empty(0)
    if scatter.any():
        ratios = np.linalg.eigvalsh(scatter)[::-1] / scatter.trace()
        ratios[ratios < VARIANCE_RATIO_TOLERANCE] = 0
    rows = zip(
        range(1, len(ratios) + 1),
        ratios.tolist(),
        np.minimum(ratios.cumsum(), 1).tolist(),
    )
    return create_inline_table(
        vectors.sparkSession, rows, "component int, explained double, cumulative double"
    )
