"""Short-term forecasts from minute bars, trained on earlier dates and applied to the last one.

Features use only the current and earlier minutes, which avoids look-ahead bias.
"""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    exp,
    greatest,
    least,
    lit,
    log,
    sin,
    unix_seconds,
    var_pop,
    when,
)

from tapeline.functions.clock import DAY, MINUTE, period_number, shift_time
from tapeline.functions.prices import CLIP_PCT, clip_pct, is_spike, pct_below
from tapeline.storage import materialize


def spike_risk(minutes: DataFrame, horizon_minutes: int = 5) -> DataFrame:
    """Predict the probability of a spike within the horizon for each minute of the last date.

    Return the predicted `risk` and the actual `label`. The model is a logistic regression trained
    on minutes whose horizon ends before the last date. If either class is missing from the
    training data, `risk` is constant.
    """
    range_pct = _range_pct()
    spike = is_spike("change_pct").cast("int")
    hour_angle = unix_seconds("bar_start") % DAY * (2 * math.pi / DAY)
    # Smooth short histories with priors of a 0.3% range and one spike per 100 minutes.
    baseline_range = (F.sum(range_pct).over(_expanding_window()) + 1) / (
        F.count(_observed_range_pct()).over(_expanding_window()) + 3
    )
    spike_rate = (F.sum(spike).over(_expanding_window()) + 0.2) / (
        F.count("*").over(_expanding_window()) + 20
    )
    features = {
        "width": range_pct,
        "log_width": log(range_pct + 0.05),
        "log_recent_width": log(
            coalesce(_mean_range(_trailing_window(5)), baseline_range) + 0.05
        ),
        "log_spike_rate": log(spike_rate),
        "log_recent_ticks": log(F.sum("tick_count").over(_trailing_window(5))),
        # A minute needs at least two ticks to spike.
        "share_with_range": F.count(_observed_range_pct()).over(_expanding_window())
        / F.count("*").over(_expanding_window()),
        "hour_sine": sin(hour_angle),
        "hour_cosine": cos(hour_angle),
    }
    label = coalesce(
        F.max(spike).over(_symbol_window().rangeBetween(1, horizon_minutes)), lit(0)
    )
    examples, last_day = _build_examples(minutes, features, label)
    horizon_end = shift_time("minute_start", horizon_minutes * MINUTE)
    train_df = examples.filter(period_number(horizon_end, DAY) < last_day)

    base_rate = train_df.agg(avg("label")).first()[0] or 0.0
    risk = lit(base_rate)
    if 0 < base_rate < 1:
        estimator = LogisticRegression(regParam=0.01, tol=1e-4)
        risk = 1 / (1 + exp(-_fit_linear_model(estimator, train_df, list(features))))
    return examples.filter(period_number("minute_start", DAY) == last_day).select(
        "symbol", "minute_start", "label", risk.alias("risk")
    )


def range_forecast(minutes: DataFrame) -> DataFrame:
    """Return the forecast and actual next-minute price range for each minute of the last date.

    A minute needs at least two ticks to have a range. The model is a linear regression on the mean
    range over increasing lookback windows. Without training data, the forecast falls back to the
    current minute's range.
    """
    features = {
        "width": _observed_range_pct(),
        "width_5": _mean_range(_trailing_window(5)),
        "width_30": _mean_range(_trailing_window(30)),
        "usual_width": _mean_range(_expanding_window()),
        "move": F.abs(clip_pct(col("change_pct"))),
        "log_ticks": log("tick_count"),
    }
    label = F.max(_observed_range_pct()).over(_symbol_window().rangeBetween(1, 1))
    examples, last_day = _build_examples(minutes, features, label)
    examples = examples.dropna(subset=["width", "label"])
    train_df = examples.filter(
        period_number(shift_time("minute_start", MINUTE), DAY) < last_day
    )

    count, mean, variance = train_df.agg(
        F.count("*"), avg("label"), var_pop("label")
    ).first()
    forecast = lit(mean) if count else col("width")
    if count and variance > 1e-12:
        estimator = LinearRegression(regParam=0.01, solver="normal")
        prediction = _fit_linear_model(estimator, train_df, list(features))
        forecast = greatest(least(prediction, lit(CLIP_PCT)), lit(0.0))
    return examples.filter(period_number("minute_start", DAY) == last_day).select(
        "symbol",
        "minute_start",
        col("label").alias("next_range_pct"),
        forecast.alias("forecast_pct"),
    )


def _build_examples(
    minutes: DataFrame, features: dict[str, Column], label: Column
) -> tuple[DataFrame, int | None]:
    """Return the features and label for each minute, and the day number of the last date."""
    examples = materialize(
        minutes.select(
            "symbol",
            col("bar_start").alias("minute_start"),
            label.alias("label"),
            *(feature.alias(name) for name, feature in features.items()),
        )
    )
    return examples, examples.agg(F.max(period_number("minute_start", DAY))).first()[0]


def _fit_linear_model(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    feature_cols: Sequence[str],
) -> Column:
    """Fit a linear model and return its linear predictor as a column expression."""
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    model = estimator.fit(assembler.transform(train_df))
    weights = zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
    return sum((col(name) * weight for name, weight in weights), lit(model.intercept))


def _range_pct() -> Column:
    return clip_pct(pct_below("high_price", "low_price"))


def _observed_range_pct() -> Column:
    return when(col("tick_count") > 1, _range_pct())


def _mean_range(window: WindowSpec) -> Column:
    return avg(_observed_range_pct()).over(window)


def _symbol_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy(period_number("bar_start", MINUTE))


def _trailing_window(minutes: int) -> WindowSpec:
    return _symbol_window().rangeBetween(1 - minutes, Window.currentRow)


def _expanding_window() -> WindowSpec:
    return _symbol_window().rangeBetween(Window.unboundedPreceding, Window.currentRow)
