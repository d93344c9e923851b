"""Tests for every job's output on sample, edge-case and empty tables.

Most jobs are compared with their SQL definition. The rest are compared with a brute-force
implementation or checked against their documented error bounds.
"""

import itertools
import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tapeline.plans import get_all_jobs, writes_tables, load_sql_definition
from tests.compare import assert_same_rows, run_sql_definition, run_sql


def parametrize_job(name):
    return pytest.mark.parametrize("job", [name])


def assert_same_as_frame(result, expected):
    expected_table = pa.Table.from_pylist(expected.to_dict("records"), result.schema)
    assert_same_rows(result, expected_table)


def assert_is_quantile(estimate, sample, quantile, accuracy):
    sorted_sample = np.sort(sample)
    min_rank = np.searchsorted(sorted_sample, estimate) + 1
    max_rank = np.searchsorted(sorted_sample, estimate, side="right")
    tolerance = accuracy * len(sorted_sample) + 1
    assert min_rank <= max_rank, "the estimate is none of the values"
    assert min_rank - tolerance <= quantile * len(sorted_sample) <= max_rank + tolerance


@pytest.mark.parametrize("data_dir", ["awkward"], indirect=True)
@pytest.mark.parametrize(
    "job", [name for name, job in get_all_jobs().items() if writes_tables(job)]
)
def test_job_rerun_is_idempotent(job, data_dir, job_runs):
    first, second = job_runs[job, "awkward"].result()
    if job == "metrics_backfill_upsert":
        assert "inserted" not in second["origin"].to_pylist()
        first = first.drop_columns("origin")
        second = second.drop_columns("origin")
    assert_same_rows(second, first)


@pytest.mark.parametrize("job", ["stream_top_movers", "archive_top_movers"])
def test_top_movers_are_sorted_by_change_descending_with_nulls_last(result):
    changes = result["change_pct"].fill_null(-np.inf).to_pylist()
    assert changes == sorted(changes, reverse=True)


@pytest.mark.parametrize(
    "job",
    ["dashboard_latest_windows", "dashboard_current_windows", "quotes_to_dashboard"],
)
def test_dashboard_row_order_matches_sql_definition(job, result, data_dir):
    key = ["window_start", "symbol"]
    assert (
        result.select(key).to_pylist()
        == run_sql_definition(job, data_dir).select(key).to_pylist()
    )


@parametrize_job("quote_publish_job")
def test_published_messages_preserve_provider_values(result, data_dir):
    expected_sql = f"FROM ({load_sql_definition('quotes_normalized')}) SEMI JOIN watchlists USING (symbol)"
    assert_same_rows(
        result.drop_columns(["msg_key", "msg_value"]), run_sql(expected_sql, data_dir)
    )

    responses = run_sql("SELECT request_id, payload FROM quote_responses", data_dir)
    payloads = dict(zip(*responses.to_pydict().values(), strict=True))
    for row in result.to_pylist():
        payload, message = json.loads(payloads[row["request_id"]]), json.loads(
            row["msg_value"]
        )
        quote_values = [payload[key] for key in ("c", "d", "dp", "h", "l", "o", "pc")]
        assert list(message) == result.column_names[3:]
        assert list(message.values()) == [
            row["symbol"],
            *quote_values,
            row["timestamp"],
            row["source"],
        ]
        assert row["msg_key"] == (row["symbol"] or None)


@parametrize_job("dashboard_table_takeover")
def test_table_takeover_preserves_existing_rows_and_appends_every_window(
    result, data_dir
):
    table, dashboard = (
        result.filter(pc.field("view_name") == view).drop_columns("view_name")
        for view in ("table", "dashboard")
    )
    assert_same_rows(table, run_sql_definition("metrics_appended_by_date", data_dir))
    latest_rows = table.sort_by(
        [("window_start", "descending"), ("symbol", "ascending")]
    )[:50]
    key = ["window_start", "symbol"]
    assert_same_rows(dashboard.select(key), latest_rows.select(key))


@parametrize_job("stream_move_alerts")
def test_move_alerts_match_sequential_scan(result, data_dir):
    ticks = run_sql(
        f"""SELECT DISTINCT tick_id, symbol, event_time, price
            FROM ({load_sql_definition("positive_ticks")}) ORDER BY symbol, event_time, tick_id""",
        data_dir,
    )
    alerts = []
    for _, symbol_ticks in itertools.groupby(
        ticks.to_pylist(), lambda tick: tick["symbol"]
    ):
        anchor = next(symbol_ticks)["price"]
        alert_numbers = itertools.count(1)
        for tick in symbol_ticks:
            change = (tick["price"] - anchor) / anchor * 100
            if abs(change) > 2:
                tick.update(
                    anchor_price=anchor,
                    change_pct=change,
                    alert_number=next(alert_numbers),
                )
                alerts.append(tick)
                anchor = tick["price"]
    assert_same_as_frame(result, pd.DataFrame(alerts))


@parametrize_job("ema_macd")
def test_ema_and_macd_match_reference_recurrence(result, data_dir):
    def compute_ema(series, span):
        averages = itertools.accumulate(
            series, lambda ema, x: ema + (x - ema) * 2 / (span + 1)
        )
        return list(averages)

    bars = (
        run_sql_definition("minute_bars", data_dir).to_pandas().sort_values("bar_start")
    )
    bars["ema_12"] = bars.groupby("symbol")["close_price"].transform(compute_ema, 12)
    bars["ema_26"] = bars.groupby("symbol")["close_price"].transform(compute_ema, 26)
    bars["macd"] = bars["ema_12"] - bars["ema_26"]
    bars["macd_signal"] = bars.groupby("symbol")["macd"].transform(compute_ema, 9)
    assert_same_as_frame(result, bars.rename(columns={"bar_start": "minute_start"}))


@parametrize_job("approx_price_quantiles")
def test_price_quantile_rank_error_is_within_tolerance(result, data_dir):
    groups = run_sql(
        f"""SELECT symbol, event_time::DATE AS trade_date, list(price) AS prices
            FROM ({load_sql_definition("positive_ticks")}) GROUP BY ALL""",
        data_dir,
    )
    prices = {
        (row["symbol"], row["trade_date"]): row["prices"] for row in groups.to_pylist()
    }
    for row in result.to_pylist():
        sample = prices.pop((row["symbol"], row["trade_date"]))
        assert row["tick_count"] == len(sample)
        assert row["p05"] <= row["p50"] <= row["p95"]
        for name, quantile in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items():
            assert_is_quantile(row[name], sample, quantile, accuracy=0.01)
    assert not prices


@parametrize_job("stream_lag_percentiles")
def test_lag_percentile_rank_error_is_within_tolerance(result, data_dir):
    groups = run_sql(
        """SELECT feed, date_trunc('hour', received_at) AS hour_start,
                  list(epoch_us(received_at) - epoch_us(event_time)) AS lags
           FROM ticks GROUP BY ALL""",
        data_dir,
    )
    lags = {(row["feed"], row["hour_start"]): row["lags"] for row in groups.to_pylist()}
    for row in result.to_pylist():
        sample = lags.pop((row["feed"], row["hour_start"]))
        assert (row["tick_count"], row["max_lag"]) == (len(sample), max(sample))
        assert row["p50_lag"] <= row["p95_lag"] <= row["p99_lag"]
        for name, quantile in {
            "p50_lag": 0.5,
            "p95_lag": 0.95,
            "p99_lag": 0.99,
        }.items():
            assert_is_quantile(row[name], sample, quantile, accuracy=0.002)
    assert not lags


@parametrize_job("approx_active_symbols")
def test_active_symbol_counts_are_within_five_percent(result, data_dir):
    exact = run_sql(
        """SELECT ['hour', 'day', 'all'][grouping(hour, day)] AS grain,
                  coalesce(hour, day) AS period_start,
                  count(*) AS tick_count,
                  count(DISTINCT symbol) AS active_symbols
           FROM (SELECT symbol, date_trunc('hour', event_time) AS hour, event_time::DATE AS day
                 FROM ticks WHERE symbol IS NOT NULL AND price IS NOT NULL)
           GROUP BY GROUPING SETS (hour, day, ())""",
        data_dir,
    )
    assert_same_rows(
        result.drop_columns("active_symbols"), exact.drop_columns("active_symbols")
    )
    sort_keys = [("grain", "ascending"), ("period_start", "ascending")]
    approx_counts, exact_counts = (
        table.sort_by(sort_keys)["active_symbols"].to_numpy()
        for table in (result, exact)
    )
    assert (
        abs(approx_counts - exact_counts) <= np.maximum(2, 0.05 * exact_counts)
    ).all()
