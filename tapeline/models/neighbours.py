"""Approximate nearest-neighbour search for symbols, by cosine similarity of their price changes.

About sqrt(n) of the n symbols are sampled as pivots. Each symbol is indexed in the cell of its
nearest pivot and probes the cells of its few nearest pivots. Cells are searched in bounded tiles
that each return only their top k neighbours per symbol, so a skewed cell is spread across many
tasks and no other pairs are shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from tapeline.models.vectors import (
    as_matrix,
    change_vectors,
    period_totals,
    max_vectors_per_matrix,
    iter_matrix_batches,
)
from tapeline.storage import materialize

_TILE_ROWS = 2048
_MIN_PROBES = 12


def similar_symbols(
    bars: DataFrame, k: int = 5, min_moves: int = 10, probe_factor: float = 3.0
) -> DataFrame:
    """Return the `k` nearest neighbours of each symbol that moved in at least `min_moves` bars.

    Similarities are exact; only neighbour selection is approximate. Each symbol probes about
    `probe_factor` * sqrt(number of cells) cells, so a higher factor improves recall.
    """
    vectors = (
        change_vectors(bars).filter(size("changes") >= min_moves).drop("window_count")
    )
    vectors = materialize(vectors)
    periods, _ = period_totals(vectors)
    num_cells = min(
        math.ceil(math.sqrt(vectors.count())), max_vectors_per_matrix(periods)
    )
    num_probes = min(
        num_cells, max(_MIN_PROBES, math.ceil(probe_factor * math.sqrt(num_cells)))
    )
    pivots = vectors.orderBy(xxhash64("symbol"), "symbol").limit(num_cells).toArrow()
    vectors_with_cells = materialize(
        _with_closest_cells(vectors, pivots, periods, num_probes)
    )

    tiles = _assign_tiles(
        _build_cell_assignments(vectors_with_cells, k),
        min(_TILE_ROWS, max_vectors_per_matrix(periods)),
    )
    candidates = tiles.groupBy("cell", "seeker_part", "member_part").applyInArrow(
        lambda tile: _top_k_in_tile(tile, k),
        "symbol string, neighbour string, similarity double",
    )
    rank_window = Window.partitionBy("symbol").orderBy(desc("similarity"), "neighbour")
    return candidates.select(
        "symbol",
        "neighbour",
        row_number().over(rank_window).alias("place"),
        "similarity",
    ).filter(col("place") <= k)


def _with_closest_cells(
    vectors: DataFrame, pivots: pa.Table, periods: np.ndarray, num_probes: int
) -> DataFrame:
    """Add the `cells` of each symbol's nearest pivots, starting with its own cell."""
    broadcast = vectors.sparkSession.sparkContext.broadcast((periods, pivots))

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        periods, pivots = broadcast.value
        unit_pivots = _normalize_rows(as_matrix(pivots, periods))
        for batch, matrix in iter_matrix_batches(batches, periods):
            scores = matrix @ unit_pivots.T
            # Assign each pivot to its own cell even if it ties with another, so no cell is empty.
            scores[_self_match_indices(batch, pivots)] = np.inf
            closest_cells = np.argsort(-scores, axis=1, kind="stable")[:, :num_probes]
            yield batch.append_column("cells", pa.array(list(closest_cells)))

    return vectors.mapInArrow(
        assign_cells, f"{vectors.schema.toDDL()}, cells array<long>"
    )


def _build_cell_assignments(vectors_with_cells: DataFrame, k: int) -> DataFrame:
    """Emit a query row (`seeks`) for each cell a symbol probes, and a member row for its own cell.

    Members with identical vectors are capped at `k` + 1, as the rest can never rank in a top k.
    """
    duplicate_window = Window.partitionBy("cell", "periods", "changes").orderBy(
        "symbol"
    )
    members = (
        vectors_with_cells.withColumn("cell", col("cells")[0])
        .withColumn("twin", row_number().over(duplicate_window))
        .filter(col("twin") <= k + 1)
        .withColumn("seeks", lit(False))
        .drop("twin")
    )
    queries = vectors_with_cells.withColumn("cell", explode("cells")).withColumn(
        "seeks", lit(True)
    )
    return queries.unionByName(members).drop("cells")


def _assign_tiles(assignments: DataFrame, tile_rows: int) -> DataFrame:
    """Hash each cell's queries and members into buckets; each query-member bucket pair is a tile."""
    side_filters = {"seeker": col("seeks"), "member": ~col("seeks")}
    bucket_counts = assignments.groupBy("cell").agg(
        *(
            ceil(count_if(predicate) / tile_rows).alias(side)
            for side, predicate in side_filters.items()
        )
    )

    def explode_buckets(side: str) -> Column:
        hash_bucket = array(pmod(xxhash64("symbol"), side))
        all_buckets = sequence(lit(0), col(side) - 1)
        return explode(when(side_filters[side], hash_bucket).otherwise(all_buckets))

    return (
        assignments.join(bucket_counts, "cell")
        .withColumn("seeker_part", explode_buckets("seeker"))
        .withColumn("member_part", explode_buckets("member"))
    )


def _top_k_in_tile(tile: pa.Table, k: int) -> pa.Table:
    queries = tile.filter(tile["seeks"])
    members = tile.filter(pc.invert(tile["seeks"]))
    periods = np.unique(np.asarray(pc.list_flatten(tile["periods"])))
    similarity = (
        _normalize_rows(as_matrix(queries, periods))
        @ _normalize_rows(as_matrix(members, periods)).T
    )
    similarity[_self_match_indices(queries, members)] = -np.inf
    effective_k = min(k, members.num_rows)
    member_indices = np.argpartition(-similarity, effective_k - 1, axis=1)[
        :, :effective_k
    ].ravel()
    query_indices = np.repeat(np.arange(queries.num_rows), effective_k)
    candidates = {
        "symbol": queries["symbol"].take(query_indices),
        "neighbour": members["symbol"].take(member_indices),
        "similarity": similarity[query_indices, member_indices],
    }
    return pa.table(candidates).filter(np.isfinite(candidates["similarity"]))


def _self_match_indices(
    rows: pa.Table | pa.RecordBatch, columns: pa.Table
) -> tuple[np.ndarray, ...]:
    """Return the indices in a `rows`-by-`columns` matrix where both sides have the same symbol."""
    column_indices = np.asarray(
        pc.index_in(rows["symbol"], columns["symbol"]).fill_null(-1)
    )
    row_indices = np.flatnonzero(column_indices >= 0)
    return row_indices, column_indices[row_indices]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
