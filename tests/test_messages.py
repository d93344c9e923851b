"""Tests for decoding topic messages. The malformed values are synthetic."""

import json
import random

from tapeline.operators.message_audits import field_audit
from tapeline.operators.messages import (
    decode_prices,
    decode_rows,
    decode_ticks,
    encode_rows,
    filter_rejected_ticks,
)
from tests.compare import assert_same_rows
from tests.rows import at, make_df, make_record, tick, values

UNREADABLE = (None, None, "unreadable")

# Maps each raw message value to its expected (symbol, price, outcome).
CASES = {
    '{"symbol": "A", "price": 2.5}': ("A", 2.5, "valid"),
    '{"symbol": "A", "current_price": 1, "price": 9}': ("A", 1.0, "valid"),
    '{"symbol": "A", "current_price": "12.5", "price": 9}': ("A", 9.0, "valid"),
    '{"symbol": "A", "current_price": "NaN", "price": "Infinity"}': (
        "A",
        None,
        "no_price",
    ),
    '{"symbol": "A", "current_price": "", "price": true}': ("A", None, "no_price"),
    '{"high": [1, {"price": 5}], "symbol": "A", "price": 3}': ("A", 3.0, "valid"),
    '{"symbol": "", "price": -1e2, "zzz": 1}': ("", -100.0, "valid"),
    '{"symbol": "A", "price": 1, "symbol": "B", "price": 2}': ("B", 2.0, "valid"),
    '{"symbol": "A", "price": 1, "price": "2"}': ("A", None, "no_price"),
    '{"symbol": "A", "price": 1, "symbol": null}': (None, 1.0, "no_symbol"),
    '{"symbol": 7, "price": 0}': ("7", 0.0, "valid"),
    '{"symbol": [1, {"a": null}], "price": 1}': ('[1,{"a":null}]', 1.0, "valid"),
    '{"sym\\u0062ol": "\\u00d6}", "price": 1}': ("Ö}", 1.0, "valid"),
    '\t{"symbol": "A"}\r\n': ("A", None, "no_price"),
    '{"Symbol": "A", "Price": 1}': (None, None, "no_symbol"),
    '{"symbol": "A", "price": NaN}': UNREADABLE,
    '{"symbol": "A", "price": 01}': UNREADABLE,
    '{"symbol": "A", "price": 1,}': UNREADABLE,
    '{"symbol": "A", "price": 1}}': UNREADABLE,
    '{"symbol": "A"}, {"symbol": "B"}': UNREADABLE,
    '[{"symbol": "A", "price": 1}]': UNREADABLE,
    "{'symbol': 'A'}": UNREADABLE,
    '{"symbol": "A"': UNREADABLE,
    '"{}"': UNREADABLE,
    b'{"symbol": "\xff"}': UNREADABLE,
    "": UNREADABLE,
    None: UNREADABLE,
}


def make_records_df(spark, texts):
    rows = [make_record(text, msg_offset=offset) for offset, text in enumerate(texts)]
    return make_df(spark, "tick_records", rows)


def decode_texts(spark, texts, *columns):
    ticks = values(decode_ticks(make_records_df(spark, texts)), "msg_offset", *columns)
    return {text: row[1:] for text, row in zip(texts, ticks, strict=True)}


def parse_json_strictly(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_invalid_field_becomes_null_and_malformed_json_is_unreadable(spark):
    assert decode_texts(spark, CASES, "symbol", "price", "outcome") == CASES


def test_fuzzed_message_decoding_matches_strict_json_parser(spark):
    rng = random.Random(5)
    originals = [
        '{"low":[2],"symbol":"A","price":10.5}',
        '{"x":{"y":null},"price":3,"symbol":"B"}',
    ]

    def mutate(text):
        pos = rng.randrange(len(text) + 1)
        replacement = rng.choice(["", *'{}[]",:. \\0-ex'])
        return text[:pos] + replacement + text[pos + rng.randrange(3) :]

    texts = {mutate(text) for text in originals * 600}
    texts = sorted(texts | {mutate(text) for text in sorted(texts)})
    for text, (price, outcome) in decode_texts(
        spark, texts, "price", "outcome"
    ).items():
        parsed = parse_json_strictly(text)
        raw_price = (parsed or {}).get("price")
        assert (outcome == "unreadable") == (parsed is None), text
        assert price == (
            raw_price if isinstance(raw_price, int | float) else None
        ), text

    message_counts = values(field_audit(make_records_df(spark, texts)), "message_count")
    assert sum(message_counts) == sum(
        len(parse_json_strictly(text) or ()) for text in texts
    )


def test_missing_or_invalid_timestamp_falls_back_to_broker_time(spark):
    timestamps = [at(-5).isoformat(), "12:30", None, 1_740_000_000]
    texts = [json.dumps({"timestamp": timestamp}) for timestamp in timestamps]
    assert list(decode_texts(spark, texts, "event_time").values()) == [
        (at(-5),),
        *[(at(0),)] * 3,
    ]


def test_decode_prices_matches_decode_ticks(spark):
    records = make_records_df(spark, CASES)
    prices = decode_prices(records)
    assert_same_rows(prices, decode_ticks(records).select(prices.columns))


def test_rejected_ticks_preserve_raw_bytes(spark):
    records = make_records_df(spark, [b"\xff", '{"symbol": "A", "price": 0}'])
    rejects = filter_rejected_ticks(decode_ticks(records, keep=["msg_value"]))
    assert values(rejects, "msg_value", "outcome") == [(b"\xff", "unreadable")]


def test_rows_round_trip_with_microsecond_precision(spark):
    df = make_df(spark, "ticks", [tick(0.000001, 0.1 + 0.2, 'Ö"'), tick(1, None, None)])
    messages = encode_rows(df)
    assert values(messages, "msg_key") == [None, 'Ö"'.encode()]
    assert values(decode_rows(messages, df.schema), *df.columns) == values(df)


def test_json_injection_into_wrapper_array_is_rejected(spark):
    # Crafted to mimic the JSON wrapper used to parse potentially malformed messages.
    malicious_record = make_record('],"items":[{"symbol":"B","price":1}')
    decoded = decode_ticks(make_df(spark, "tick_records", [malicious_record]))
    assert values(decoded, "outcome", "symbol", "price") == [("unreadable", None, None)]
