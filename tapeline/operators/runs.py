"""Detect runs of consecutive rows with equal values (gaps and islands), slice by slice."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tapeline.operators.slices import SLICE_KEY, Slices


def find_constant_runs(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    slices: Slices,
    keep: Column | None = None,
) -> DataFrame:
    """Return one row per maximal run of equal `value_cols` within a key, using null-safe equality.

    Along with the key and value columns, each run has `run_start` and `run_end` (values of
    `slices.axis`), `run_length`, `first_tie` (the tiebreaker of its first row) and `next_start`
    (the start of the key's next run). `keep` filters the runs on start, end and length.

    Runs in the interior of a slice are already complete, so they are filtered early. Only the
    first and last partial run of each slice are shuffled together to be merged across slices.
    """
    keep = lit(True) if keep is None else keep
    is_boundary = (col("piece") == 1) | col("ends_slice")
    position = struct(*SLICE_KEY, "piece")
    partial_runs = (
        _pieces(df, keys, value_cols, slices)
        .filter(is_boundary | keep)
        .withColumn("inner_piece", when(~is_boundary, position))
    )

    boundary_window = Window.partitionBy(*keys, "inner_piece").orderBy(
        *SLICE_KEY, "piece"
    )
    value = struct(*value_cols)
    continues_run = (col("piece") == 1) & value.eqNullSafe(
        lag(value).over(boundary_window)
    )
    next_slice_start = when(col("ends_slice"), lead("run_start").over(boundary_window))
    numbered = partial_runs.withColumns(
        {
            "opens": ~continues_run,
            "next_start": next_slice_start.otherwise(col("next_start")),
        }
    ).withColumn("run", count_if("opens").over(boundary_window))
    runs = numbered.groupBy(*keys, "inner_piece", "run", *value_cols).agg(
        F.min("run_start").alias("run_start"),
        F.max("run_end").alias("run_end"),
        F.sum("run_length").alias("run_length"),
        min_by("first_tie", position).alias("first_tie"),
        max_by("next_start", position).alias("next_start"),
    )
    return runs.filter(keep).drop("inner_piece", "run")


def _pieces(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], slices: Slices
) -> DataFrame:
    """Find the partial runs within each slice, numbered from 1 in the `piece` column."""
    slice_window = slices.within(*keys)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    value = struct(*value_cols)
    flagged = slices.assign(df).withColumns(
        {
            "opens": ~value.eqNullSafe(lag(value).over(slice_window)),
            "following": lead(slices.axis).over(slice_window),
        }
    )
    numbered = flagged.withColumn("piece", count_if("opens").over(running_window))
    return numbered.groupBy(*keys, *SLICE_KEY, "piece", *value_cols).agg(
        F.min(slices.axis).alias("run_start"),
        F.max(slices.axis).alias("run_end"),
        count("*").alias("run_length"),
        F.max(when(col("opens"), col(slices.order[-1]))).alias("first_tie"),
        F.max("following").alias("next_start"),
        bool_or(col("following").isNull()).alias("ends_slice"),
    )
