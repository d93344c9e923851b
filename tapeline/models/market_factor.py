"""Market factor: the dominant common movement of all symbols, as the leading eigenvector of X'X.

X holds the clipped changes, with one row per window and one column per symbol. X'X has an entry for
every pair of symbols and is never materialized. As a time series over the windows, the same factor
is the leading eigenvector of XX', and multiplying by XX' reduces to a sum over the symbols.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tapeline.models.vectors import (
    change_vectors,
    period_totals,
    max_vectors_per_matrix,
    iter_matrix_batches,
)
from tapeline.storage import materialize

_DIRECTIONS_PER_PASS = 32
_RESIDUAL_TOLERANCE = 1e-4


def factor_loadings(bars: DataFrame) -> DataFrame:
    """Return each symbol's `window_count` and `loading`, with the factor's `eigenvalue`.

    The loading vector has unit norm and a non-negative sum. `loading` and `eigenvalue` are null if
    no price ever changed.
    """
    vectors = materialize(change_vectors(bars))
    periods, totals = period_totals(vectors)
    if not len(periods):
        null_double = lit(None).cast("double")
        symbols = vectors.select("symbol", "window_count")
        return symbols.withColumns({"loading": null_double, "eigenvalue": null_double})

    eigenvector, gram_product = _leading_eigenvector(
        lambda directions: _multiply_gram_matrix(vectors, periods, directions),
        size=len(periods),
        width=min(_DIRECTIONS_PER_PASS, max_vectors_per_matrix(periods)),
    )
    rayleigh_quotient = eigenvector @ gram_product
    weights = eigenvector * np.copysign(rayleigh_quotient**-0.5, eigenvector @ totals)
    broadcast = bars.sparkSession.sparkContext.broadcast((periods, weights))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        periods, weights = broadcast.value
        for batch, matrix in iter_matrix_batches(batches, periods):
            symbols = batch.select(["symbol", "window_count"])
            yield symbols.append_column("loading", pa.array(matrix @ weights))

    loadings = vectors.mapInArrow(
        project, "symbol string, window_count long, loading double"
    )
    return loadings.withColumn(
        "eigenvalue", lit(float(gram_product @ gram_product / rayleigh_quotient))
    )


def _multiply_gram_matrix(
    vectors: DataFrame, periods: np.ndarray, directions: np.ndarray
) -> np.ndarray:
    """Compute XX' @ `directions` in a single pass over the symbols."""
    broadcast = vectors.sparkSession.sparkContext.broadcast((periods, directions))

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        periods, directions = broadcast.value
        product = np.zeros(directions.shape)
        for _, matrix in iter_matrix_batches(batches, periods):
            product += matrix.T @ (matrix @ directions)
        yield pa.record_batch(
            {"entry": np.arange(product.size), "value": product.ravel()}
        )

    partial_products = vectors.mapInArrow(
        compute_partial_product, "entry long, value double"
    )
    product = (
        partial_products.groupBy("entry")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("entry")
    )
    broadcast.unpersist()
    return product["value"].to_numpy().reshape(directions.shape)


def _leading_eigenvector(
    multiply: Callable[[np.ndarray], np.ndarray], size: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading unit eigenvector v of a positive semi-definite matrix A, and A @ v.

    Each call to `multiply` costs a pass over the data, so it receives a block of `width` new search
    directions: the residuals of the top Ritz vectors. This converges in a few passes even when the
    leading eigenvalues are clustered and power iteration would need hundreds.
    """
    basis = product = np.empty((size, 0))
    directions = np.random.default_rng(0).standard_normal((size, width))
    while True:
        directions = np.linalg.qr(np.hstack([basis, directions])).Q[:, basis.shape[1] :]
        basis = np.hstack([basis, directions])
        product = np.hstack([product, multiply(directions)])
        eigenvalues, rotation = np.linalg.eigh(basis.T @ product)
        top_indices = np.argsort(-eigenvalues)[: 4 * width]
        eigenvalues = eigenvalues[top_indices]
        basis = basis @ rotation[:, top_indices]
        product = product @ rotation[:, top_indices]
        directions = (product - basis * eigenvalues)[:, :width]
        if np.linalg.norm(directions[:, 0]) <= _RESIDUAL_TOLERANCE * eigenvalues[0]:
            return basis[:, 0], product[:, 0]
