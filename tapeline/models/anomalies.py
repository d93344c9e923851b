"""Detect anomalous minute bars by Mahalanobis distance from each symbol's own history."""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, covar_samp, log, try_divide, when

from tapeline.functions.clock import DAY, period_number
from tapeline.functions.prices import clip_pct, pct_below
from tapeline.storage import materialize

# The 99.9% quantile of the chi-squared distribution with three degrees of freedom.
ANOMALY_THRESHOLD = 16.27

_SINGULARITY_TOLERANCE = 1e-12
_AXES = range(3)


def anomaly_scores(minute_bars: DataFrame, min_history: int = 30) -> DataFrame:
    """Score each bar on the last date by squared Mahalanobis distance from its symbol's history.

    The features are price change, price range and log tick count. The score is null if earlier
    dates have fewer than `min_history` bars or their covariance matrix is singular.
    """
    features = materialize(
        minute_bars.select(
            "symbol",
            col("bar_start").alias("minute_start"),
            period_number("bar_start", DAY).alias("day"),
            clip_pct(col("change_pct")).alias("x0"),
            clip_pct(pct_below("high_price", "low_price")).alias("x1"),
            log("tick_count").alias("x2"),
        )
    )
    is_training = col("day") < features.agg(F.max("day")).first()[0]
    train_cols = [when(is_training, col(f"x{i}")) for i in _AXES]
    symbol_window = Window.partitionBy("symbol")
    model_cols = {
        "train_minutes": count_if(is_training).over(symbol_window),
        **{
            f"offset{i}": col(f"x{i}") - avg(train_cols[i]).over(symbol_window)
            for i in _AXES
        },
        **{
            f"cov{i}{j}": covar_samp(train_cols[i], train_cols[j]).over(symbol_window)
            for i, j in itertools.combinations_with_replacement(_AXES, 2)
        },
    }

    determinant = sum(_covariance(0, j) * _cofactor(0, j) for j in _AXES)
    quadratic_form = sum(
        col(f"offset{i}") * _cofactor(i, j) * col(f"offset{j}")
        for i, j in itertools.product(_AXES, _AXES)
    )
    can_score = (col("train_minutes") >= min_history) & (
        determinant >= _SINGULARITY_TOLERANCE
    )
    return (
        features.withColumns(model_cols)
        .filter(~is_training)
        .withColumn("score", when(can_score, try_divide(quadratic_form, determinant)))
        .withColumn("is_anomaly", col("score") > ANOMALY_THRESHOLD)
        .select("symbol", "minute_start", "train_minutes", "score", "is_anomaly")
    )


def _covariance(i: int, j: int) -> Column:
    low, high = sorted((i % 3, j % 3))
    return col(f"cov{low}{high}")


def _cofactor(i: int, j: int) -> Column:
    """Return entry (i, j) of the inverse covariance matrix, multiplied by the determinant."""
    diagonal_product = _covariance(i + 1, j + 1) * _covariance(i + 2, j + 2)
    return diagonal_product - _covariance(i + 1, j + 2) * _covariance(i + 2, j + 1)
