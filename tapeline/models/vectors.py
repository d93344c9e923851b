"""Vector representation of symbols, with one entry per calendar period.

The number of symbols grows with data volume, while the number of periods grows only with time. The
models therefore partition by symbol, and collect or broadcast only a few period-length vectors.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    inline,
    sort_array,
    struct,
    unix_seconds,
    when,
)

from tapeline.functions.prices import clip_pct

# Maximum number of doubles in a matrix that is broadcast or held in memory by a task (64 MB).
MAX_MATRIX_ENTRIES = 1 << 23


def change_vectors(bars: DataFrame) -> DataFrame:
    """Return each symbol's `window_count` and non-zero clipped `changes` with their `periods`."""
    change = clip_pct(col("change_pct"))
    entry = struct(unix_seconds("bar_start").alias("periods"), change.alias("changes"))
    entries = sort_array(collect_list(when(change != 0, entry)))
    return (
        bars.groupBy("symbol")
        .agg(count("*").alias("window_count"), entries.alias("entries"))
        .select("symbol", "window_count", "entries.periods", "entries.changes")
    )


def period_totals(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors' distinct periods in ascending order, and the sum of changes in each."""
    entries = vectors.select(inline(arrays_zip("periods", "changes")))
    totals = entries.groupBy("periods").agg(F.sum("changes").alias("total")).toArrow()
    totals = totals.sort_by("periods")
    return totals["periods"].to_numpy(), totals["total"].to_numpy()


def max_vectors_per_matrix(periods: np.ndarray) -> int:
    """Return how many dense vectors over `periods` fit within the matrix size limit (at least 1)."""
    return max(1, MAX_MATRIX_ENTRIES // max(1, len(periods)))


def as_matrix(vectors: pa.Table | pa.RecordBatch, periods: np.ndarray) -> np.ndarray:
    """Convert sparse `change_vectors` rows to a dense matrix with one column per period."""
    lengths = np.asarray(pc.list_value_length(vectors["periods"]))
    row_indices = np.repeat(np.arange(vectors.num_rows), lengths)
    column_indices = np.searchsorted(
        periods, np.asarray(pc.list_flatten(vectors["periods"]))
    )
    matrix = np.zeros((vectors.num_rows, len(periods)))
    matrix[row_indices, column_indices] = np.asarray(
        pc.list_flatten(vectors["changes"])
    )
    return matrix


def iter_matrix_batches(
    batches: Iterator[pa.RecordBatch], periods: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield a task's vectors in batches that fit in memory, each with its dense matrix."""
    max_rows = max_vectors_per_matrix(periods)
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            sub_batch = batch.slice(start, max_rows)
            yield sub_batch, as_matrix(sub_batch, periods)
