"""Price arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

# Absolute percentage change above which a price move counts as a spike.
SPIKE_PCT = 2.0

# Statistics and models clip percentage changes to this limit, so one bad price cannot dominate.
CLIP_PCT = 5.0


def pct_change(start: str, end: str) -> Column:
    """Return the percentage change between two price columns, or null when `start` is zero."""
    return try_divide(col(end) - col(start), col(start)) * 100


def pct_below(high: str, low: str) -> Column:
    """Return the drop from `high` to `low` as a percentage of `high`."""
    return try_divide(col(high) - col(low), col(high)) * 100


def clip_pct(pct: Column) -> Column:
    """Clip a percentage to the range `[-CLIP_PCT, CLIP_PCT]`."""
    return (
        when(pct > CLIP_PCT, CLIP_PCT).when(pct < -CLIP_PCT, -CLIP_PCT).otherwise(pct)
    )


def is_spike(change_pct: Column | str, threshold_pct: float = SPIKE_PCT) -> Column:
    """Check whether the absolute change is strictly greater than the threshold."""
    return F.abs(change_pct) > threshold_pct
