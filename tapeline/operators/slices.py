"""Range partitioning for ordered window operations on skewed keys.

`Window.partitionBy("symbol").orderBy("event_time")` sorts a symbol's ticks in a single task, and
one symbol may account for a third of the archive. This module range-partitions rows into slices of
roughly equal size. Each (key, slice) pair is sorted independently, and only one summary row per
slice is combined across a key's slices. Slice boundaries affect work distribution, never results.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_first,
    lit,
    unix_micros,
    when,
    xxhash64,
)

SLICE_COUNT_SETTING = "spark.tapeline.slices"

# Columns added by `Slices.assign`. Together they increase with the sort order of the rows.
SLICE_KEY = ("slice", "share")

# Slice ID for keys that are not split.
UNSLICED = -1

_MAX_SLICES = 50_000
_SAMPLES_PER_SLICE = 30
_MAX_EXACT_DOUBLE_INT = 2**53


@dataclass(frozen=True)
class Slices:
    """Range boundaries for rows sorted by `axis` (timestamp or numeric), then by a numeric `tie`.

    `crowded` lists skewed axis values with too many rows for one slice. Each gets its own slice,
    split further at `tie_cuts` into sub-slices numbered from 1 in `share`. Otherwise `share` is 0.

    If `key` is set, only hot keys, whose hashes are listed in `busy`, are split. Other keys are
    small enough to stay unsplit in slice -1. `total` is the row count of the measured DataFrame.
    """

    axis: str
    tie: str | None = None
    cuts: Sequence[float] = ()
    crowded: Sequence[float] = ()
    tie_cuts: Sequence[float] = ()
    key: str | None = None
    busy: Sequence[int] = ()
    total: int = 0

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        sort_col: str,
        tiebreak_col: str | None = None,
        key: str | None = None,
    ) -> "Slices":
        """Estimate slice boundaries from sampled quantiles, as Spark does for range partitioning.

        The slice count grows with the square root of the row count, which keeps both rows per
        slice and slices per key small. Set `spark.tapeline.slices` to override it.
        """
        row_count = df.count()
        override = df.sparkSession.conf.get(SLICE_COUNT_SETTING, None)
        num_slices = (
            int(override)
            if override
            else min(math.ceil(math.sqrt(row_count) / 50), _MAX_SLICES)
        )
        if num_slices < 2 or row_count == 0:
            return cls(sort_col, tiebreak_col, total=row_count)
        projected = df.select(
            _as_double(df, sort_col),
            _as_double(df, tiebreak_col or sort_col),
            xxhash64(key or sort_col),
        )
        fraction = min(1.0, _SAMPLES_PER_SLICE * num_slices / row_count)
        sample = projected.toDF("axis", "tie", "key").sample(fraction, seed=1).toArrow()
        sample = sample.sort_by([("axis", "ascending"), ("tie", "ascending")])
        quantile_indices = [len(sample) * i // num_slices for i in range(1, num_slices)]
        quantiles = list(
            zip(*sample.take(quantile_indices).to_pydict().values(), strict=True)
        )

        value_counts = Counter(value for value, _, _ in quantiles)
        skewed_values = {
            v
            for v, n in value_counts.items()
            if tiebreak_col and n > 1 and abs(v) < _MAX_EXACT_DOUBLE_INT
        }
        bounds = {
            *value_counts,
            *(math.nextafter(value, math.inf) for value in skewed_values),
        }
        tiebreak_bounds = {
            tie_value for value, tie_value, _ in quantiles if value in skewed_values
        }
        key_hashes, key_counts = np.unique(sample["key"], return_counts=True)
        hot_key_hashes = key_hashes[key_counts >= len(sample) / num_slices / 2].tolist()
        return cls(
            sort_col,
            tiebreak_col,
            sorted(bounds),
            sorted(skewed_values),
            sorted(tiebreak_bounds),
            key,
            hot_key_hashes,
            row_count,
        )

    @property
    def order(self) -> list[str]:
        return [self.axis, self.tie] if self.tie else [self.axis]

    @property
    def is_cut(self) -> Column:
        """Whether a row's key is split into slices."""
        return xxhash64(self.key).isin(*self.busy) if self.key else lit(True)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the `slice` and `share` columns."""
        is_skewed = self.is_cut & _as_double(df, self.axis).isin(*self.crowded)
        sliced = _with_bucket(df, "slice", self.axis, self.cuts)
        return _with_bucket(sliced, "share", self.tie, self.tie_cuts).withColumns(
            {
                "slice": when(self.is_cut, col("slice")).otherwise(UNSLICED),
                "share": when(is_skewed, col("share") + 1).otherwise(0),
            }
        )

    def within(self, *keys: str) -> WindowSpec:
        """Return an ordered window partitioned by `keys` and slice."""
        return Window.partitionBy(*keys, *SLICE_KEY).orderBy(*self.order)


class WindowFrame(Enum):
    """The frame of a running aggregate within a key, relative to the current row.

    `BEFORE` and `AFTER` are row frames over the full sort order that exclude the current row.
    `UP_TO` and `FROM` are range frames that include it and all rows with the same axis value.
    """

    BEFORE = "before"
    AFTER = "after"
    UP_TO = "up to"
    FROM = "from"

    @property
    def inclusive(self) -> bool:
        return self in (WindowFrame.UP_TO, WindowFrame.FROM)

    def over(
        self, keys: Sequence[str], sort_cols: Sequence[str], inclusive: bool
    ) -> WindowSpec:
        """Return an expanding window in this frame's direction; nulls always sort first."""
        direction = (
            desc_nulls_first
            if self in (WindowFrame.AFTER, WindowFrame.FROM)
            else asc_nulls_first
        )
        window = Window.partitionBy(*keys).orderBy(*map(direction, sort_cols))
        if inclusive:
            return window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class RunningAggregate:
    """A running `F.sum`, `F.min` or `F.max` of `value`; null if the frame has no non-null value."""

    combine: Callable[[Column | str], Column]
    value: Column
    span: WindowFrame


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    slices: Slices,
    source: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, equivalent to a single window over all the key's rows.

    Partial aggregates are computed per slice and accumulated per key. Each slice is then seeded
    with a carry-in row holding the other slices' contribution. `slices.axis` must have no nulls.

    If `df` was aggregated from a `source` that yields the same partial aggregates, pass `source`
    to avoid computing `df` twice.
    """
    input_exprs = {name: agg.value for name, agg in aggregates.items()}
    sliced = slices.assign(df).withColumns(input_exprs)
    partial_aggregates = (
        (sliced if source is None else slices.assign(source).withColumns(input_exprs))
        .filter(col("slice") != UNSLICED)
        .groupBy(*keys, *SLICE_KEY)
        .agg(*(agg.combine(name).alias(name) for name, agg in aggregates.items()))
    )
    carry_in_rows = partial_aggregates.withColumns(
        {
            name: _slice_carry_in(name, agg, keys, slices)
            for name, agg in aggregates.items()
        }
    ).dropna("all", subset=list(aggregates))
    accumulated = sliced.unionByName(
        carry_in_rows, allowMissingColumns=True
    ).withColumns(
        {
            name: _running_within_slice(name, agg, keys, slices)
            for name, agg in aggregates.items()
        }
    )
    return accumulated.filter(col(slices.axis).isNotNull()).drop(*SLICE_KEY)


def _slice_carry_in(
    name: str, agg: RunningAggregate, keys: Sequence[str], slices: Slices
) -> Column:
    exclusive_carry = agg.combine(name).over(
        agg.span.over(keys, SLICE_KEY, inclusive=False)
    )
    if not (agg.span.inclusive and slices.crowded):
        return exclusive_carry
    # All rows at a skewed axis value have the same result, so precompute it for each sub-slice.
    inclusive_carry = agg.combine(name).over(
        agg.span.over(keys, ["slice"], inclusive=True)
    )
    return when(col("share") > 0, inclusive_carry).otherwise(exclusive_carry)


def _running_within_slice(
    name: str, agg: RunningAggregate, keys: Sequence[str], slices: Slices
) -> Column:
    partition_cols = [*keys, *SLICE_KEY]
    if not agg.span.inclusive:
        return agg.combine(name).over(
            agg.span.over(partition_cols, slices.order, inclusive=False)
        )
    uncounted_value = when((col("share") == 0) | col(slices.axis).isNull(), col(name))
    window = agg.span.over(partition_cols, [slices.axis], inclusive=True)
    return agg.combine(uncounted_value if slices.crowded else name).over(window)


def _as_double(df: DataFrame, name: str) -> Column:
    is_timestamp = dict(df.dtypes)[name] == "timestamp"
    return (unix_micros(name) if is_timestamp else col(name)).cast("double")


def _with_bucket(
    df: DataFrame, output_col: str, input_col: str, bounds: Sequence[float]
) -> DataFrame:
    """Add a bucket index, the number of `bounds` at or below `input_col`, using binary search."""
    if not bounds:
        return df.withColumn(output_col, lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol="_point", outputCol="_bucket"
    )
    bucketed = bucketizer.transform(df.withColumn("_point", _as_double(df, input_col)))
    return bucketed.select(*df.columns, col("_bucket").cast("int").alias(output_col))
