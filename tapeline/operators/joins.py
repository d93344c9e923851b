"""Skew-resistant joins that distribute hot keys across the cluster."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
)

BROADCAST_LIMIT_SETTING = "spark.tapeline.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 64 << 20
_BYTES_PER_VALUE = 24
_NUM_SALTS = 16
_TILE_ROWS = 256


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: str | None = None,
) -> DataFrame:
    """Join a large `df` to a smaller `lookup` of unknown size (inner, left or left_semi).

    The lookup is broadcast if its estimated size fits `spark.tapeline.broadcastBytes`. Otherwise
    the join is salted by the `spread_by` column of `df`. Salting also keeps downstream steps from
    relying on the join's partitioning, so adaptive query execution can split any remaining skewed
    partitions. Omit `spread_by` when there are no hot keys, such as when joining on ids.

    The lookup is read twice, so it should be a stored or materialized table.
    """
    broadcast_limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_BYTES)
    )
    if _estimate_size_bytes(lookup) <= int(broadcast_limit):
        return df.join(broadcast(lookup), list(keys), how)
    if spread_by is None:
        return df.join(lookup, list(keys), how)
    salted = df.withColumn("_salt", pmod(F.hash(spread_by), lit(_NUM_SALTS)))
    replicated_lookup = lookup.withColumn("_salt", _explode_range(lit(_NUM_SALTS)))
    return salted.join(replicated_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def join_tiled(
    left: DataFrame, right: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Perform a many-to-many inner join, splitting hot keys into tiles.

    The output is far larger than the input, so Spark's skew handling, which is based on input size,
    does not detect the skew. Each key's right rows are hashed by `spread_by` into tiles of a few
    hundred rows. Tiles are joined independently, which limits a left row's fan-out in each task.
    """
    tile_counts = right.groupBy(key).agg(
        ceil(F.count("*") / _TILE_ROWS).cast("int").alias("_tiles")
    )
    left_tiled = left.join(tile_counts, key).withColumn(
        "_tile", _explode_range(col("_tiles"))
    )
    right_tiled = right.join(tile_counts, key).withColumn(
        "_tile", pmod(F.hash(spread_by), "_tiles")
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left_tiled, right_tiled = (
        side.drop("_tiles").repartition(num_partitions, key, "_tile")
        for side in (left_tiled, right_tiled)
    )
    return left_tiled.join(right_tiled.hint("merge"), [key, "_tile"]).drop("_tile")


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size of `df` in a hash table, in bytes, erring on the high side."""
    row_bytes = lit(_BYTES_PER_VALUE * (len(df.columns) + 1)).cast("long")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += coalesce(octet_length(name), lit(0))
        elif dtype.startswith("array"):
            row_bytes += coalesce(array_size(name), lit(0)) * _BYTES_PER_VALUE
    return df.agg(F.sum(row_bytes)).first()[0] or 0
