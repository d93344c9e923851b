"""Boundary-condition tests for jobs, using small inputs and hand-computed expected results."""

import pytest

from tapeline.plans import get_all_jobs
from tests.rows import at, tick, values, write_tables

SECOND = 1_000_000
DAY = 86_400
MIDNIGHT = 14 * 3600


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, **tables):
        return values(
            get_all_jobs()[name](spark, write_tables(tmp_path / "data", **tables))
        )

    return run_job


def approx_value(expected):
    return pytest.approx(expected, abs=1e-9)


def path(symbol, *prices, step=1):
    return [tick(step * n, price, symbol) for n, price in enumerate(prices)]


def make_ticks_with_change(percent, window, symbol):
    return [
        tick(300 * window, 100.0, symbol),
        tick(300 * window + 1, 100.0 + percent, symbol),
    ]


def profile(fetch_id, seconds, symbol="A", **columns):
    return {
        "fetch_id": fetch_id,
        "symbol": symbol,
        "fetched_at": at(seconds),
        **columns,
    }


def make_stored_row(row_id, run_id, batch_id, start, count, length=30, **metrics):
    window = {
        "window_start": at(start),
        "window_end": at(start + length),
        "tick_count": count,
    }
    return {
        "row_id": row_id,
        "run_id": run_id,
        "batch_id": batch_id,
        **window,
        **metrics,
    }


def test_time_weighted_price_caps_duration_at_five_minutes_and_splits_by_hour(run):
    ticks = [tick(0, 99.0), tick(0, 10.0), tick(100, -1.0), tick(3500, 50.0)]
    assert run("time_weighted_price", ticks=ticks) == [
        ("A", at(0), 400 * SECOND, approx_value(20.0)),
        ("A", at(3600), 200 * SECOND, approx_value(50.0)),
    ]


def test_max_drawdown_uses_earliest_peak_and_trough_and_recovers_at_peak_price(run):
    ticks = path("A", 80.0, 100.0, 100.0, 50.0, 99.0, 100.0, 200.0, 100.0) + path(
        "B", 1.0, 2.0
    )
    assert run("max_drawdown", ticks=ticks) == [
        ("A", 50.0, 100.0, at(1), 50.0, at(3), at(5)),
        ("B", 0.0, 1.0, at(0), 1.0, at(0), None),
    ]


def test_trailing_window_excludes_start_and_includes_all_ticks_at_end(run):
    quotes = [(0, 1.0), (0.000001, 3.0), (300, 5.0), (300, 10.0)]
    ticks = [tick(*quote, tick_id=n) for n, quote in enumerate(quotes)]
    assert [
        row[4:] for row in run("trailing_tick_stats", ticks=[*ticks, ticks[1]])
    ] == [
        (1, approx_value(1.0), 1.0, 1.0),
        (2, approx_value(2.0), 3.0, 1.0),
        (3, approx_value(6.0), 10.0, 3.0),
        (3, approx_value(6.0), 10.0, 3.0),
    ]


def test_bad_print_requires_four_neighbours_and_price_outside_half_to_twice_median(run):
    candidates = {"twice": 22.0, "over": 22.5, "half": 5.5, "under": 0.0}
    ticks = [
        t
        for symbol, price in candidates.items()
        for t in path(symbol, 10.0, 12.0, price, 10.0, 12.0)
    ]
    bad_prints = run(
        "bad_print_detection", ticks=ticks + path("few", 10.0, 10.0, 99.0, 10.0)
    )
    assert [row[1:] for row in bad_prints] == [
        ("over", at(2), 22.5, 11.0),
        ("under", at(2), 0.0, 11.0),
    ]


def test_stale_run_requires_three_ticks_spanning_five_minutes_on_same_date(run):
    stale = path("stale", 7.0, None, 7.0, 0.0, 7.0, step=75)
    too_short = path("brief", 7.0, 7.0, 7.0, step=149.9)
    too_few = path("few", 7.0, 7.0, step=900)
    overnight = [
        tick(MIDNIGHT + offset, 7.0, "overnight") for offset in (-400, -1, 0, 400)
    ]
    assert run(
        "stale_price_runs", ticks=stale + too_short + too_few + too_few + overnight
    ) == [(stale[0]["tick_id"], "stale", 7.0, at(0), at(300), 3)]


def test_feed_gap_must_exceed_twice_the_shortest_polling_interval(run):
    intervals = [("A", 60), ("A", 5), ("B", 60), (None, 5)]
    watchlists = [
        {"watchlist_id": 1, "symbol": s, "interval_seconds": n} for s, n in intervals
    ]
    ticks = [
        tick(0, 1.0),
        tick(0, 2.0),
        tick(10, 0.0),
        tick(15, None),
        tick(20.000001, 1.0),
    ]
    assert run("feed_gaps", ticks=ticks, watchlists=watchlists) == [
        ("A", at(0).date(), 5, 3, 1, 10 * SECOND + 1, 10 * SECOND + 1),
        ("B", at(0).date(), 60, 0, 0, 0, None),
    ]


def test_profile_history_adds_version_when_text_attribute_changes_or_becomes_null(run):
    profiles = [
        profile(5, 0, industry="Oil"),
        profile(4, 10, industry="Oil", market_cap=9.0),
        profile(3, 10, industry="Lost"),
        profile(2, 20),
        profile(1, 30),
        profile(6, 40, industry="Oil"),
    ]
    assert run("profile_history", company_profiles=profiles) == [
        ("A", at(0), at(20), None, "Oil", None, 2),
        ("A", at(20), at(40), None, None, None, 2),
        ("A", at(40), None, None, "Oil", None, 1),
    ]


def test_industry_movers_uses_profile_as_of_window_start(run):
    changes = {"A": 10, "B": 2, "C": 6, "D": 4}
    ticks = [
        t
        for symbol, percent in changes.items()
        for t in make_ticks_with_change(percent, 0, symbol)
    ]
    profiles = [
        profile(1, 0, "A", industry="Oil", market_cap=1.0),
        profile(2, 0.000001, "A", industry="Late", market_cap=1.0),
        profile(4, -9, "B", industry="Oil", market_cap=3.0),
        profile(3, -9, "B", industry="Lost", market_cap=3.0),
        profile(5, -9, "C", industry="Oil", market_cap=0.0),
    ]
    assert run("industry_movers", ticks=ticks, company_profiles=profiles) == [
        (at(0), None, 1, approx_value(4.0), None),
        (at(0), "Oil", 3, approx_value(6.0), approx_value(4.0)),
    ]


def test_beta_regresses_on_clipped_peer_returns_and_requires_ten_shared_windows(run):
    ticks = make_ticks_with_change(3, 10, "A")
    for window in range(10):
        ticks += make_ticks_with_change([1, 50][window % 2], window, "A")
        ticks += make_ticks_with_change([0, 2][window % 2], window, "B")
    for window in range(11, 20):
        ticks += make_ticks_with_change(
            window % 3, window, "nine"
        ) + make_ticks_with_change(window % 2, window, "other nine")
    assert run("market_beta", ticks=ticks) == [
        ("A", 10, approx_value(2.0), approx_value(1.0), approx_value(1.0)),
        ("B", 10, approx_value(0.5), approx_value(-0.5), approx_value(1.0)),
    ]


def test_ma_crossover_requires_prior_trend_regardless_of_its_age(run):
    ticks = [tick(0, 10.0), tick(300, 20.0), tick(DAY, 30.0), tick(DAY + 300, 10.0)]
    assert run("ma_crossover_signals", ticks=ticks) == [
        ("A", at(DAY + 360), "down", 10.0, 20.0)
    ]


def test_backtest_fills_at_next_price_and_marks_open_position_to_last_price(run):
    quotes = [
        (0, 10),
        (300, 20),
        (DAY, 40),
        (DAY + 300, 10),
        (2 * DAY, 20),
        (2 * DAY + 300, 30),
    ]
    quotes += [(2 * DAY + 360, 50), (2 * DAY + 361, 100)]
    never_filled = [tick(0, 10.0, "B"), tick(300, 20.0, "B")]
    assert run(
        "crossover_backtest", ticks=[tick(*quote) for quote in quotes] + never_filled
    ) == [
        ("A", at(360), 40.0, at(DAY + 360), 20.0, 0.5, 0.5),
        ("A", at(2 * DAY + 360), 50.0, None, 100.0, 1.0, 2.5),
    ]


def test_audit_distinguishes_replayed_superseded_and_shrunk_rows(run):
    first_run = [
        make_stored_row(1, 1, 0, 0, 2),
        make_stored_row(2, 1, 7, 0, 5),
        make_stored_row(3, 1, 7, 0, 5),
    ]
    rows = [*first_run, make_stored_row(4, 1, 7, 10, 1), make_stored_row(0, 2, 0, 0, 1)]
    assert run("aggregates_audit", stock_aggregates=rows) == [
        (1, 4, 2, 2, 1, 1, 0),
        (2, 1, 1, 1, 0, 1, 1),
    ]


def test_hourly_rollup_uses_only_latest_revisions_of_non_overlapping_windows(run):
    def price_metrics(first, last, stddev=None):
        ohlc = {
            "period_open": first,
            "period_close": last,
            "min_price": first,
            "max_price": last,
        }
        return {"avg_price": (first + last) / 2, "price_stddev": stddev, **ohlc}

    rows = [
        make_stored_row(1, 1, 0, 0, 0),
        make_stored_row(2, 1, 0, 30, 9, **price_metrics(70.0, 90.0)),
        make_stored_row(3, 1, 1, 30, 2, **price_metrics(1.0, 3.0, 2**0.5)),
        make_stored_row(4, 1, 1, 40, 9, **price_metrics(70.0, 90.0)),
        make_stored_row(5, 1, 1, 60, 9, length=60, **price_metrics(70.0, 90.0)),
        make_stored_row(6, 1, 1, 3570, 1, **price_metrics(5.0, 5.0)),
        make_stored_row(7, 1, 2, MIDNIGHT + 10, 0),
    ]
    assert run("aggregates_retention", stock_aggregates=rows) == [
        (
            "hourly",
            None,
            at(0),
            at(3600),
            3.0,
            5.0,
            1.0,
            3,
            approx_value(2.0),
            1.0,
            5.0,
            400.0,
        ),
        (
            "recent",
            None,
            at(MIDNIGHT + 10),
            at(MIDNIGHT + 40),
            *[None] * 3,
            0,
            *[None] * 4,
        ),
    ]


def test_table_takeover_appends_window_spanning_midnight_once_per_date(run):
    ticks = [tick(MIDNIGHT - 1, 1.0), tick(MIDNIGHT + 15, 3.0)]
    existing_rows = [make_stored_row(1, 1, 0, 0, 7), make_stored_row(2, 1, 0, 0, 7)]
    rows = run("dashboard_table_takeover", ticks=ticks, stock_aggregates=existing_rows)
    appended = [(-30, 1), (-20, 1), (-10, 1), (-10, 2), (0, 1), (10, 1)]
    windows = [(at(0), 7)] * 2 + [
        (at(MIDNIGHT + start), count) for start, count in appended
    ]
    expected = [
        (view, *window) for view in ("dashboard", "table") for window in windows
    ]
    assert [(row[0], row[2], row[7]) for row in rows] == expected
