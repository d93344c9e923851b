"""Test the models against dense linear algebra references and baselines on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_trunc,
    format_string,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from tapeline.models import regimes
from tapeline.models.clusters import symbol_clusters
from tapeline.models.forecasts import range_forecast, spike_risk
from tapeline.models.market_factor import factor_loadings
from tapeline.models.neighbours import similar_symbols
from tapeline.models.regimes import volatility_regimes
from tapeline.operators.bars import minute_bars
from tapeline.plans import load_sql_definition
from tapeline.sources.tables import read_table
from tests.compare import assert_same_rows, run_sql_definition, run_sql, to_pandas
from tests.rows import make_df, tick, values

MINUTE_KEY = ["symbol", "minute_start"]


def parametrize_job(job_name):
    return pytest.mark.parametrize("job", [job_name])


def load_bar_features(definition_name, data_dir):
    bars = run_sql_definition(definition_name, data_dir).to_pandas()
    range_pct = (bars["high_price"] - bars["low_price"]) / bars["high_price"] * 100
    return bars.assign(width=range_pct, move=bars["change_pct"].clip(-5, 5))


def load_minute_bars(data_dir):
    """Load minute bars indexed by symbol and start time, flagging the last date as held out."""
    bars = load_bar_features("minute_bars", data_dir).rename(
        columns={"bar_start": "minute_start"}
    )
    dates = bars["minute_start"].dt.normalize()
    return bars.assign(held_out=dates == dates.max()).set_index(MINUTE_KEY).sort_index()


def lead_by_minutes(series, minutes):
    symbols, starts = (series.index.get_level_values(level) for level in MINUTE_KEY)
    lead_index = pd.MultiIndex.from_arrays(
        [symbols, starts + pd.Timedelta(minutes=minutes)]
    )
    return series.reindex(lead_index).set_axis(series.index)


def index_by_minute(result):
    return result.to_pandas().set_index(MINUTE_KEY).sort_index()


def area_under_curve(scores, labels):
    positive_ranks = scores.rank()[labels == 1]
    num_positives = labels.sum()
    return (positive_ranks.mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def bars_from_matrix(spark, changes):
    """Build 15-minute bars from a symbol-by-period matrix of percentage changes."""
    symbol_idx, period_idx = np.indices(changes.shape).reshape(2, -1)
    pdf = pd.DataFrame(
        {"row": symbol_idx, "period": period_idx, "change_pct": changes.ravel()}
    )
    return spark.createDataFrame(pdf).select(
        format_string("%05d", "row").alias("symbol"),
        timestamp_seconds(col("period") * 900).alias("bar_start"),
        "change_pct",
    )


def assert_valid_neighbours(actual, vectors):
    """Check neighbours against exact cosine similarity. `vectors` has a row per eligible symbol."""
    unit_vectors = vectors.to_numpy() / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -np.inf)
    k = min(5, len(vectors) - 1)
    actual = actual.sort_values(
        ["symbol", "similarity", "neighbour"], ascending=[True, False, True]
    )
    assert actual["place"].tolist() == list(range(1, k + 1)) * len(vectors)
    assert not actual.duplicated(["symbol", "neighbour"]).any()
    if k > 0:
        rows, cols = (
            vectors.index.get_indexer(actual[name]) for name in ("symbol", "neighbour")
        )
        np.testing.assert_allclose(
            actual["similarity"], similarities[rows, cols], atol=1e-9
        )
        exact_means = np.sort(similarities)[:, -k:].mean(axis=1)
        approx_means = actual.groupby("symbol")["similarity"].mean()[vectors.index]
        assert (exact_means - approx_means <= 0.05).mean() >= 0.9


@parametrize_job("spike_risk_model")
def test_spike_risk_holdout_auc_is_comparable_to_range_baseline(result, data_dir):
    bars = load_minute_bars(data_dir)
    scored = index_by_minute(result)
    future_spikes = [
        lead_by_minutes(bars["change_pct"], step).abs() > 2 for step in range(1, 6)
    ]
    bars["label"] = np.any(future_spikes, axis=0).astype(int)
    held_out = bars[bars["held_out"]]
    assert scored["label"].to_dict() == held_out["label"].to_dict()
    assert scored["risk"].between(0, 1).all()
    if len(scored):
        baseline_auc = area_under_curve(held_out["width"], held_out["label"])
        tolerance = (
            0.01 if bars.value_counts(["held_out", "label"]).min() >= 150 else 0.05
        )
        assert (
            area_under_curve(scored["risk"], scored["label"])
            >= baseline_auc - tolerance
        )


@parametrize_job("volatility_forecast")
def test_range_forecast_holdout_mse_beats_persistence_and_mean_baselines(
    result, data_dir
):
    bars = load_minute_bars(data_dir)
    forecasts = index_by_minute(result)
    bars["own"] = bars["width"].clip(upper=5).where(bars["tick_count"] > 1)
    examples = bars.assign(next=lead_by_minutes(bars["own"], 1)).dropna(
        subset=["own", "next"]
    )
    training = examples[~examples["held_out"]]
    held_out = examples[examples["held_out"]]
    assert forecasts["next_range_pct"].to_dict() == pytest.approx(
        held_out["next"].to_dict()
    )
    assert forecasts["forecast_pct"].between(0, 5).all()
    if min(len(training), len(held_out)) >= 200:
        predictions = (
            forecasts["forecast_pct"],
            held_out["own"],
            training["next"].mean(),
        )
        mse, *baseline_mses = (
            ((pred - held_out["next"]) ** 2).mean() for pred in predictions
        )
        assert mse < min(baseline_mses)


@pytest.mark.parametrize(
    "model, output", [(spike_risk, "risk"), (range_forecast, "forecast_pct")]
)
def test_forecasts_have_no_lookahead_bias(spark, table_sets, model, output):
    ticks = read_table(spark, table_sets["sample"], "ticks")
    last_day = date_trunc("day", F.max("event_time"))
    cutoff = timestamp_seconds(
        lit(ticks.agg(unix_seconds(last_day)).first()[0] + 18 * 3600)
    )
    partial = model(minute_bars(ticks.where(col("event_time") < cutoff)))
    partial = index_by_minute(partial.toArrow())
    full = index_by_minute(model(minute_bars(ticks)).toArrow())
    assert len(partial) > 50
    np.testing.assert_allclose(partial[output], full[output][partial.index], rtol=1e-6)


def test_forecasts_fall_back_without_training_data(spark):
    prices = [100, 101, 100, 104, 104, 104]
    bars = minute_bars(
        make_df(spark, "ticks", [tick(30 * n, p) for n, p in enumerate(prices)])
    )
    assert len(set(values(spike_risk(bars), "risk"))) == 1
    current_ranges = [1 / 101 * 100, 4 / 104 * 100]
    assert values(range_forecast(bars), "forecast_pct") == pytest.approx(current_ranges)


@parametrize_job("window_anomaly_scores")
def test_anomaly_scores_are_squared_mahalanobis_distances(result, data_dir):
    bars = load_minute_bars(data_dir)
    scored = index_by_minute(result)
    assert scored.index.tolist() == bars.index[bars["held_out"]].tolist()
    for symbol, actual in scored.groupby("symbol"):
        group = bars.loc[symbol]
        features = np.c_[
            group["move"], group["width"].clip(upper=5), np.log(group["tick_count"])
        ]
        training = features[~group["held_out"]]
        held_out = features[group["held_out"]]
        assert (actual["train_minutes"] == len(training)).all()
        if len(training) < 30 or np.linalg.det(np.cov(training.T)) < 1e-12:
            assert actual[["score", "is_anomaly"]].isna().all(axis=None)
            continue
        deviations = held_out - training.mean(axis=0)
        expected = (deviations @ np.linalg.inv(np.cov(training.T)) * deviations).sum(
            axis=1
        )
        np.testing.assert_allclose(actual["score"], expected, rtol=1e-8)
        assert actual["is_anomaly"].tolist() == (expected > 16.27).tolist()


@parametrize_job("symbol_clusters")
def test_clusters_converge_with_inertia_near_best_random_restart(result, data_dir):
    bars = load_bar_features("five_minute_changes", data_dir)
    bars = bars.assign(
        width=bars["width"].clip(upper=5), moved=bars["change_pct"].abs() > 2
    )
    by_symbol = (
        bars.groupby("symbol").filter(lambda group: len(group) >= 10).groupby("symbol")
    )
    features = np.c_[
        np.log(by_symbol["tick_count"].sum()), by_symbol[["width", "moved"]].mean()
    ]
    actual = result.to_pandas().set_index("symbol").sort_index()
    labels = actual.pop("cluster_id").to_numpy()
    np.testing.assert_allclose(actual, features)
    assert set(labels) <= {0, 1, 2, 3}
    if not len(labels):
        return
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)

    def squared_distances(labels):
        centroids = pd.DataFrame(scaled).groupby(labels).mean().to_numpy()
        return ((scaled[:, None] - centroids) ** 2).sum(axis=2)

    def compute_restart_inertia(seed):
        labels = np.random.default_rng(seed).integers(4, size=len(scaled))
        for _ in range(12):
            labels = squared_distances(labels).argmin(axis=1)
        return squared_distances(labels).min(axis=1).sum()

    costs = squared_distances(labels)[
        np.arange(len(scaled)), np.unique(labels, return_inverse=True)[1]
    ]
    assert (costs <= squared_distances(labels).min(axis=1) + 1e-12).mean() >= 0.99
    assert costs.sum() <= 1.05 * min(map(compute_restart_inertia, range(100)))


@parametrize_job("market_factor_loadings")
def test_loadings_are_the_leading_eigenvector(result, data_dir):
    bars = load_bar_features("five_minute_changes", data_dir)
    actual = result.to_pandas().set_index("symbol").sort_index()
    assert actual["window_count"].to_dict() == bars.groupby("symbol").size().to_dict()
    if not len(actual):
        return
    changes = bars.pivot(index="window_start", columns="symbol", values="move").fillna(
        0
    )
    gram, (eigenvalue,) = changes.T @ changes, actual["eigenvalue"].unique()
    assert np.linalg.norm(actual["loading"]) == pytest.approx(1)
    assert actual["loading"].sum() >= 0
    assert eigenvalue == pytest.approx(actual["loading"] @ gram @ actual["loading"])
    assert eigenvalue == pytest.approx(np.linalg.eigvalsh(gram)[-1], rel=1e-3)
    assert (
        np.linalg.norm(gram @ actual["loading"] - eigenvalue * actual["loading"])
        <= 0.01 * eigenvalue
    )


def test_loadings_converge_without_dominant_factor(spark):
    changes = np.random.default_rng(1).uniform(-1, 1, (150, 200))
    actual = to_pandas(factor_loadings(bars_from_matrix(spark, changes)))
    max_eigenvalue = np.linalg.eigvalsh(changes @ changes.T)[-1]
    assert actual["eigenvalue"][0] == pytest.approx(max_eigenvalue, rel=1e-3)


def test_loadings_are_null_for_constant_prices(spark):
    loadings = factor_loadings(bars_from_matrix(spark, np.zeros((1, 3))))
    assert values(loadings) == [("00000", 3, None, None)]


@parametrize_job("approx_similar_symbols")
def test_approximate_neighbours_are_close_to_exact(result, data_dir):
    bars_15min_sql = load_sql_definition("five_minute_changes").replace(
        "5 MINUTES", "15 MINUTES"
    )
    bars = run_sql(bars_15min_sql, data_dir).to_pandas()
    vectors = bars.pivot(
        index="symbol", columns="window_start", values="change_pct"
    ).fillna(0)
    eligible_vectors = vectors[(vectors != 0).sum(axis=1) >= 10]
    assert_valid_neighbours(result.to_pandas(), eligible_vectors.clip(-5, 5))


@pytest.mark.parametrize("sector_weight", [0, 1])
def test_approximate_neighbours_are_close_to_exact_with_many_index_cells(
    spark, sector_weight
):
    rng = np.random.default_rng(2)
    sector_changes = rng.normal(size=(30, 40))[rng.integers(30, size=3000)]
    changes = (
        sector_weight * sector_changes + rng.normal(size=sector_changes.shape)
    ).clip(-5, 5)
    changes[:1000] = changes[0]
    actual = to_pandas(similar_symbols(bars_from_matrix(spark, changes)))
    assert_valid_neighbours(
        actual, pd.DataFrame(changes, [f"{row:05d}" for row in range(3000)])
    )


@parametrize_job("volatility_regimes")
def test_every_minute_gets_a_regime(result, data_dir):
    bars = run_sql_definition("minute_bars", data_dir).rename_columns(
        {"bar_start": "minute_start"}
    )
    assert_same_rows(result.select(MINUTE_KEY), bars.select(MINUTE_KEY))
    actual = result.to_pandas()
    assert actual["turbulent_probability"].between(0, 1).all()
    assert (actual["calm_volatility"] <= actual["turbulent_volatility"]).all()


def test_regime_model_recovers_synthetic_regimes_and_per_symbol_volatility(spark):
    rng = np.random.default_rng(3)
    is_turbulent = np.arange(2000) // 50 % 3 == 0
    scales, ticks = {"quiet": 0.05, "wild": 0.25}, []
    for symbol, scale in scales.items():
        changes = rng.normal(0, np.where(is_turbulent, 5 * scale, scale))
        prices = 100 * np.cumprod(1 + changes / 100)
        ticks += [
            tick(60 * minute, price, symbol) for minute, price in enumerate(prices)
        ]
    labelled = index_by_minute(
        volatility_regimes(minute_bars(make_df(spark, "ticks", ticks))).toArrow()
    )
    for symbol, scale in scales.items():
        actual = labelled.loc[symbol]
        assert ((actual["regime"] == "turbulent") == is_turbulent).mean() > 0.95
        assert actual["calm_volatility"].iloc[0] == pytest.approx(scale, rel=0.15)
        assert actual["turbulent_volatility"].iloc[0] == pytest.approx(
            5 * scale, rel=0.15
        )


def test_regimes_are_fitted_to_convergence(spark, table_sets, monkeypatch):
    bars = minute_bars(read_table(spark, table_sets["sample"], "ticks"))
    fitted = index_by_minute(volatility_regimes(bars).toArrow())
    monkeypatch.setattr(regimes, "_TOLERANCE", 1e-6)
    reference = index_by_minute(volatility_regimes(bars).toArrow())
    assert fitted["converged"].all()
    assert (fitted["regime"] != reference["regime"]).mean() < 0.001


def test_spike_risk_has_no_leakage_across_midnight_split(spark):
    midnight = 14 * 3600

    def predict_midnight_risk(future_close):
        closes = {
            minute: 104.0 if minute % 17 == 3 else 100.5 for minute in range(-60, 1)
        }
        ticks = [
            tick(midnight + 60 * minute + second, price)
            for minute, close in {**closes, 2: future_close}.items()
            for second, price in enumerate([100.0, close])
        ]
        return values(spike_risk(minute_bars(make_df(spark, "ticks", ticks))))[0][-1]

    assert predict_midnight_risk(100.0) == pytest.approx(predict_midnight_risk(110.0))


def test_four_distinct_symbols_form_four_clusters_even_if_two_are_similar(spark):
    flat_bar = (1.0, 1.0, 0.0)
    rows = [
        (str(count), count, *flat_bar) for count in (1, 10, 100, 110) for _ in range(10)
    ]
    columns = ["symbol", "tick_count", "high_price", "low_price", "change_pct"]
    clusters = symbol_clusters(spark.createDataFrame(rows, columns))
    assert values(clusters, "cluster_id") == [0, 1, 2, 3]
