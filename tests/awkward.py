"""A small synthetic market dataset for testing edge cases.

The data is skewed: a third of the rows share one symbol and a sixth share one timestamp. Sessions
cross midnight, IDs span all 64 bits and are not ordered by time, and coarse prices often tie.
"""

import json
import random
from datetime import timedelta

from tests.rows import at, quote, make_record, make_response, tick

_DAY = 86_400
_BEFORE_MIDNIGHT = 13.6 * 3600
_SESSION_SECONDS = 3600

# The last two symbols sort in opposite orders by code point and by UTF-16 code unit.
_EDGE_CASE_SYMBOLS = ["", " A", "a", "A", "B.x", 'Q"\\', "x" * 300, "Ａ", "\U0001f600"]
_SYMBOLS = ["HOT"] * 7 + _EDGE_CASE_SYMBOLS + ["C", "D", "E", "F", None]

# Deliberately corrupted or unexpected message values.
_EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b"\xff\xfe{}",
    b'{"symbol": "A\xc3"}',
    "null",
    "17",
    '[{"symbol": "A", "price": 1}]',
    '{"symbol": "A", "price": 1',
    '{"symbol": "A", "price": 1} trailing',
    '{"symbol": "A", "price": 1}{"symbol": "B"}',
    "{'symbol': 'A', 'price': 1}",
    "{}",
    ' {"symbol": "A", "price": 7}\n',
    '{"Symbol": "A", "PRICE": 1}',
    '{"symbol": 12, "price": 3, "source": {"z": [1, true], "a": null}}',
    '{"symbol": "A", "current_price": "12.5", "price": 4, "high": true, "low": [1]}',
    '{"symbol": "}", "price": 1e2, "extra": {"price": 9}}',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "ticks": _generate_ticks(rng, 6000),
        "tick_records": _generate_records(rng),
        "quote_responses": _generate_responses(rng),
        "stock_aggregates": _generate_revisions(rng),
        "watchlists": _generate_watchlists(rng),
        "company_profiles": _generate_profiles(rng),
    }


def _random_time(rng: random.Random) -> float:
    if rng.random() < 1 / 6:
        return _DAY + _BEFORE_MIDNIGHT + 600
    granularity = rng.choice([60, 10, 1, 1e-3, 1e-6, 1e-6])
    session_offset = rng.uniform(0, _SESSION_SECONDS) // granularity * granularity
    return rng.choice([0, 1, 4]) * _DAY + _BEFORE_MIDNIGHT + session_offset


def _generate_quotes(
    rng: random.Random, count: int
) -> list[tuple[float, float | None, str | None]]:
    """Generate (time, price, symbol) tuples from a random walk, with some invalid or outlier prices."""
    prices = dict.fromkeys(_SYMBOLS, 100.0)
    quotes = []
    for seconds in sorted(_random_time(rng) for _ in range(count)):
        symbol = rng.choice(_SYMBOLS)
        prices[symbol] = max(
            20.0, prices[symbol] + rng.choice([0] * 7 + [-2, -0.5, 0.5, 2.5])
        )
        bad_price = rng.choice([None, None, 0.0, -1.0, prices[symbol] * 10])
        quotes.append(
            (seconds, bad_price if rng.random() < 0.04 else prices[symbol], symbol)
        )
    return quotes


def _generate_ticks(rng: random.Random, count: int) -> list[dict]:
    rows = [
        tick(
            seconds,
            price,
            symbol,
            tick_id=rng.getrandbits(64) - 2**63,
            received_at=at(
                seconds + rng.choice([0] * 20 + [0.25, -3, 10, 61, 400, _DAY])
            ),
            feed=rng.choice(["one", "One", "", None]),
            price_change=rng.choice([None, 0.0, (price or 0) - 100]),
            percent_change=rng.choice([None, 0.5, (price or 0) - 100]),
            previous_close=rng.choice([None, 0.0, 100.0]),
            day_high=rng.choice([None, 90.0, 120.0]),
            day_low=rng.choice([None, 95.0]),
        )
        for seconds, price, symbol in _generate_quotes(rng, count)
    ]
    resent_rows = [
        {**row, "tick_id": new_id} for new_id, row in enumerate(rng.sample(rows, 100))
    ]
    rows += resent_rows + rng.sample(rows, 100) + [rows[count // 2]] * 200
    rng.shuffle(rows)
    return rows


def _generate_records(rng: random.Random) -> list[dict]:
    def make_payload(seconds: float, price: float | None, symbol: str | None) -> str:
        event_time = at(seconds)
        valid_timestamps = [
            event_time.isoformat(),
            f"{event_time.isoformat(timespec='milliseconds')}Z",
        ] * 8
        offset_timestamp = f"{(event_time - timedelta(hours=3.5)).isoformat()}-03:30"
        malformed_timestamps = [
            None,
            "12:30",
            str(event_time),
            "2025-02-30T10:00:00",
            f"{event_time:%FT%T.%f}1",
            10**9,
        ]
        fields = {
            "symbol": symbol,
            rng.choice(["current_price", "current_price", "price"]): price,
            "percent_change": rng.choice([None, -1.25, 3, "4"]),
            "timestamp": rng.choice(
                [*valid_timestamps, offset_timestamp, *malformed_timestamps]
            ),
        }
        return json.dumps(fields, ensure_ascii=rng.random() < 0.5)

    messages = [
        (make_payload(*quote_row), quote_row[0])
        for quote_row in _generate_quotes(rng, 1500)
    ]
    messages += rng.sample(messages, 30) + [
        (value, _random_time(rng)) for value in _EDGE_CASE_PAYLOADS
    ]
    offsets = rng.sample(range(2**40, 2**40 + 2500), len(messages))
    return [
        make_record(
            value,
            seconds + 0.5,
            partition_id=rng.choice([0, 0, 0, 1, 2**31 - 1]),
            msg_offset=offset,
            msg_key=rng.choice([None, b"", b"HOT", b"HOT", b"\xff"]),
        )
        for offset, (value, seconds) in zip(offsets, messages, strict=True)
    ]


def _generate_responses(rng: random.Random) -> list[dict]:
    # Deliberately corrupted or incomplete payloads.
    malformed_payloads = [
        None,
        "",
        "[]",
        '{"c": 1',
        '{"c": 2.5}',
        quote("7"),
        quote(3, d=None, h="n/a"),
        "<html>",
    ]
    return [
        make_response(
            rng.choice(malformed_payloads) if rng.random() < 0.15 else quote(price),
            seconds,
            "unlisted" if symbol is None else symbol,
            provider=rng.choice(["p", "P"]),
            http_status=rng.choice([200] * 12 + [None, 304, 400, 429, 503]),
        )
        for seconds, price, symbol in _generate_quotes(rng, 900)
    ]


def _generate_revisions(rng: random.Random) -> list[dict]:
    def make_revision(row_id: int) -> dict:
        start = rng.choice([-_DAY, _BEFORE_MIDNIGHT]) + 10 * rng.randrange(12)
        metric_cols = (
            "avg_price",
            "max_price",
            "min_price",
            "price_stddev",
            "period_open",
        )
        return {
            "row_id": row_id,
            "run_id": rng.choice([-1, 2, 2**62]),
            "batch_id": rng.randrange(3),
            "symbol": rng.choice(_SYMBOLS),
            "window_start": at(start),
            "window_end": at(start + rng.choice([30] * 9 + [20])),
            "tick_count": rng.randrange(5),
            **{name: rng.choice([None, rng.random()]) for name in metric_cols},
        }

    return [make_revision(row_id) for row_id in rng.sample(range(-500, 500), 700)]


def _generate_watchlists(rng: random.Random) -> list[dict]:
    symbols = [symbol for symbol in _SYMBOLS if symbol not in ("E", "F")] + ["retired"]
    return [
        {
            "watchlist_id": rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7]),
            "symbol": rng.choice(symbols),
            "interval_seconds": rng.choice([5, 60, 300, 2**31 - 1]),
        }
        for _ in range(60)
    ]


def _generate_profiles(rng: random.Random) -> list[dict]:
    return [
        {
            "fetch_id": fetch_id,
            "symbol": rng.choice(
                [symbol for symbol in _SYMBOLS if symbol not in (None, "C")]
            ),
            "company_name": rng.choice(["Acme"] * 8 + ["acme", None]),
            "industry": rng.choice(["Tools"] * 6 + ["N/A", "", None]),
            "market_cap": rng.choice([None, 0.0, -5.0, 10.0, 2500.0]),
            "fetched_at": at(_random_time(rng)),
        }
        for fetch_id in rng.sample(range(1000), 400)
    ]
