"""Approximate nearest neighbour search by Euclidean distance, using a random-projection forest.

The forest is fitted on a bounded sample, and every row is indexed by its leaf in each tree. The top
levels of the first tree partition the rows into regions. Each query traverses the forest once and
is routed only to regions with rows in its probed leaves. Within a region, rows and queries are
hash-partitioned into bounded blocks and cogrouped, so a skewed leaf is spread across tasks. Exact
distances are computed only for the rows in a query's probed leaves.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    ceil,
    col,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftright,
    size,
    xxhash64,
)
from pyspark.sql.types import StructType

from tapeline.llm.forest import Forest, euclidean_distances
from tapeline.llm.staging import stage
from tapeline.llm.texts import lengths_to_offsets, concat_ranges
from tapeline.operators.joins import join_lookup
from tapeline.storage import create_empty_df

_REGION_KEYS = ["length", "region"]
_CELL_KEYS = [*_REGION_KEYS, "row_block", "query_block"]
_CANDIDATE_SCHEMA = "query_row long, query_id long, vec_id long, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_INT_LIST_TYPE = pa.list_(pa.int32())


class ForestIndex:
    """An approximate nearest neighbour index over `vectors` (`vec_id`, `embedding`).

    Fits `trees` trees with about `leaf_size` sampled points per leaf on at most `sample_rows` rows,
    sampled using `seed`. Rows with a null id are excluded, as are vectors that are null, empty or
    all zero, or that contain a null or non-finite value. Duplicate rows are all indexed. Other
    columns are ignored.

    Only vectors of the same dimension are compared. The forest covers the most common dimension;
    vectors of any other dimension share a single leaf and are searched by brute force.
    """

    def __init__(
        self,
        vectors: DataFrame,
        trees: int = 32,
        leaf_size: int = 16,
        sample_rows: int = 8192,
        seed: int = 0,
    ):
        valid_vectors = _filter_valid_vectors(vectors)
        length_counts = valid_vectors.groupBy("length").count()
        self._length, self._count = length_counts.orderBy(
            desc("count"), "length"
        ).first() or (0, 0)
        if not self._count:
            return
        forest_vectors = valid_vectors.filter(col("length") == self._length)
        self._sample = _sample(forest_vectors, self._count, sample_rows, seed)
        self._forest = Forest.grow(self._sample, trees, leaf_size, seed)
        self._shared = broadcast_forest = vectors.sparkSession.sparkContext.broadcast(
            tuple(self._forest)
        )

        @arrow_udf("array<int>")
        def assign_leaves(embeddings: pa.Array) -> pa.Array:
            leaf_ids = Forest(*broadcast_forest.value).leaves_of(_to_matrix(embeddings))
            return pa.ListArray.from_arrays(
                np.arange(len(leaf_ids) + 1) * trees, leaf_ids.ravel()
            )

        self._rows = stage(self._with_leaves(valid_vectors, assign_leaves("embedding")))

    def search(
        self,
        queries: DataFrame,
        neighbours: int = 10,
        recall: float = 0.98,
        block_rows: int = 16_384,
    ) -> DataFrame:
        """Find the nearest neighbours of each query (`vec_id`, `embedding`).

        Returns `query_id`, `rank`, `vec_id` and `score`, the exact distance in double precision.
        The smaller id breaks ties, and rows with the query's own id are excluded. Queries that are
        not valid for indexing return no rows, and duplicate queries each get their own results.

        Each query probes enough leaves to reach `recall` against brute force on the sample, and
        more if those contain too few rows. `block_rows` is the approximate number of rows and
        queries per task, and does not affect the results.
        """
        if not self._count:
            return create_empty_df(
                queries.sparkSession, StructType.fromDDL(_RESULT_SCHEMA)
            )
        broadcast_forest = self._shared
        leaf_count = len(self._forest.leaf_sizes)
        num_probes = self._forest.leaves_needed(self._sample, neighbours, recall)

        @arrow_udf("array<int>")
        def probe_leaves(embeddings: pa.Array) -> pa.Array:
            forest = Forest(*broadcast_forest.value)
            probed_leaves = [
                forest.probe(query, num_probes, neighbours + 1)
                for query in _to_matrix(embeddings)
            ]
            return pa.array(probed_leaves, _INT_LIST_TYPE)

        def rerank(query_block: pa.Table, rows: pa.Table) -> pa.Table:
            return _rerank(query_block, rows, neighbours, leaf_count)

        query_rows = self._with_leaves(
            _filter_valid_vectors(queries), probe_leaves("embedding")
        )
        query_rows, rows = _deal(*self._route(query_rows, block_rows), block_rows)
        candidates = (
            query_rows.groupBy(*_CELL_KEYS)
            .cogroup(rows.groupBy(*_CELL_KEYS))
            .applyInArrow(rerank, _CANDIDATE_SCHEMA)
        )
        rank = row_number().over(
            Window.partitionBy("query_row").orderBy("score", "vec_id")
        )
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.filter(col("rank") <= neighbours)

    def _with_leaves(self, vectors: DataFrame, leaves: Column) -> DataFrame:
        in_forest = col("length") == self._length
        brute_force_vectors = vectors.filter(~in_forest).withColumn("leaves", lit([0]))
        assigned = (
            vectors.filter(in_forest)
            .withColumn("leaves", leaves)
            .union(brute_force_vectors)
        )
        return assigned.withColumn("row", monotonically_increasing_id())

    def _route(
        self, queries: DataFrame, block_rows: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the queries, replicated per probed `region`, and the rows with their `region`.

        A region is the smallest subtree of the first tree that is expected to exceed one block.
        """
        leaves_per_tree = self._forest.offsets.shape[1]
        region_shift = min(
            leaves_per_tree, leaves_per_tree * block_rows // self._count
        ).bit_length()
        rows = self._rows.withColumn(
            "region", shiftright(col("leaves")[0], region_shift)
        )
        bitmaps = _regions_by_leaf(rows, len(self._forest.leaf_sizes))
        broadcast_bitmaps = rows.sparkSession.sparkContext.broadcast(bitmaps)

        @arrow_udf("array<int>")
        def find_regions(probed_leaves: pa.Array) -> pa.Array:
            query_bitmaps = (
                np.bitwise_or.reduce(broadcast_bitmaps.value[leaves.values.to_numpy()])
                for leaves in probed_leaves
            )
            masks = (
                np.unpackbits(bits.view(np.uint8), bitorder="little")
                for bits in query_bitmaps
            )
            return pa.array(
                [np.flatnonzero(mask).astype(np.int32) for mask in masks],
                _INT_LIST_TYPE,
            )

        routed = stage(queries.withColumn("regions", find_regions("leaves")))
        return routed.withColumn("region", explode("regions")).drop("regions"), rows


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    is_nonzero = exists("embedding", lambda x: x != 0)
    length = size("embedding").alias("length")
    rows = vectors.select(col("vec_id").cast("long"), "embedding", length)
    return rows.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _sample(vectors: DataFrame, count: int, sample_size: int, seed: int) -> np.ndarray:
    """Sample the vectors with the smallest seeded hashes, filtering first to keep the sort small."""
    sort_key = pmod(xxhash64("vec_id", lit(seed)), lit(1 << 53)) / (1 << 53)
    min_key = vectors.agg(F.min(sort_key)).first()[0]
    sampled = vectors.filter(sort_key <= min_key + 2 * sample_size / count).orderBy(
        sort_key, "embedding"
    )
    return _to_matrix(sampled.limit(sample_size).toArrow()["embedding"])


def _regions_by_leaf(rows: DataFrame, leaf_count: int) -> np.ndarray:
    """Return one bitmap per leaf, marking the regions that contain its rows.

    The result's size is bounded by the forest's size alone: at most 1 MB for the default forest.
    """
    leaf_regions = rows.select(explode("leaves").alias("leaf"), "region")
    bits = bit_or(expr("shiftleft(1L, region % 64)"))
    bitmap_words = (
        leaf_regions.groupBy("leaf", shiftright("region", 6)).agg(bits).toArrow()
    )
    leaves, word_indices, values = (
        column.to_numpy() for column in bitmap_words.columns
    )
    bitmaps = np.zeros((leaf_count, word_indices.max() + 1), "<i8")
    bitmaps[leaves, word_indices] = values
    return bitmaps


def _deal(
    queries: DataFrame, rows: DataFrame, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Hash each row to a block in its region, and replicate it for each block on the other side."""

    def count_blocks(df: DataFrame, block_col: str) -> DataFrame:
        return df.groupBy(*_REGION_KEYS).agg(
            ceil(F.count("*") / block_rows).cast("int").alias(block_col)
        )

    block_counts = count_blocks(queries, "query_block").join(
        count_blocks(rows, "row_block"), _REGION_KEYS
    )
    block_counts = stage(block_counts)

    def assign_blocks(df: DataFrame, block_col: str, other_block_col: str) -> DataFrame:
        with_counts = join_lookup(
            df, block_counts, _REGION_KEYS, "inner", spread_by="row"
        )
        assigned = with_counts.withColumn(block_col, pmod(F.hash("row"), block_col))
        return assigned.withColumn(
            other_block_col, explode(sequence(lit(0), col(other_block_col) - 1))
        )

    return assign_blocks(queries, "query_block", "row_block"), assign_blocks(
        rows, "row_block", "query_block"
    )


def _to_matrix(list_array: pa.Array | pa.ChunkedArray, dtype=np.float64) -> np.ndarray:
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return np.asarray(list_array.flatten(), dtype).reshape(len(list_array), -1)


def _rerank(
    queries: pa.Table, rows: pa.Table, neighbours: int, leaf_count: int
) -> pa.Table:
    """Return the nearest rows in each query's probed leaves, ranked by exact distance."""
    query_indices, neighbour_ids, scores = [], [], []
    if len(queries) and len(rows):
        points = _to_matrix(rows["embedding"])
        ids = rows["vec_id"].to_numpy()
        row_leaves = _to_matrix(rows["leaves"], np.int32)
        rows_by_leaf = np.argsort(row_leaves, axis=None) // row_leaves.shape[1]
        leaf_sizes = np.bincount(row_leaves.ravel(), minlength=leaf_count)
        leaf_offsets = lengths_to_offsets(leaf_sizes)
        query_ids = queries["vec_id"].to_numpy()
        probed_leaves = queries["leaves"].to_numpy()
        for i, (query, leaves) in enumerate(
            zip(_to_matrix(queries["embedding"]), probed_leaves)
        ):
            is_probed = np.zeros(len(ids), bool)
            is_probed[
                rows_by_leaf[concat_ranges(leaf_offsets[leaves], leaf_sizes[leaves])]
            ] = True
            candidates = np.flatnonzero(is_probed & (ids != query_ids[i]))
            distances = euclidean_distances(points[candidates], query)
            if len(distances) > neighbours:
                within_cutoff = (
                    distances <= np.partition(distances, neighbours)[neighbours]
                )
                candidates = candidates[within_cutoff]
                distances = distances[within_cutoff]
            top_k = np.lexsort((ids[candidates], distances))[:neighbours]
            query_indices += [i] * len(top_k)
            neighbour_ids += ids[candidates[top_k]].tolist()
            scores += distances[top_k].tolist()
    query_keys = queries.select(["row", "vec_id"]).take(
        pa.array(query_indices, pa.int64())
    )
    columns = [
        *query_keys.columns,
        pa.array(neighbour_ids, pa.int64()),
        pa.array(scores, pa.float64()),
    ]
    return pa.table(columns, ["query_row", "query_id", "vec_id", "score"])
