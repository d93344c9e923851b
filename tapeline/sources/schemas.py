"""Explicit schemas for messages and stored tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_DOUBLE = DoubleType()
_LONG = LongType()
_INT = IntegerType()
_BINARY = BinaryType()
_TIMESTAMP = TimestampType()


def _schema(**fields: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


# JSON payload of a tick message. Some feeds send `price` instead of `current_price`.
TICK_MESSAGE_SCHEMA = _schema(
    symbol=_STRING,
    current_price=_DOUBLE,
    price=_DOUBLE,
    change=_DOUBLE,
    percent_change=_DOUBLE,
    high=_DOUBLE,
    low=_DOUBLE,
    open=_DOUBLE,
    previous_close=_DOUBLE,
    timestamp=_STRING,
    source=_STRING,
)

# JSON payload of a message on the metrics output topic.
METRICS_MESSAGE_SCHEMA = _schema(
    period_start=_TIMESTAMP,
    period_end=_TIMESTAMP,
    symbol=_STRING,
    avg_price=_DOUBLE,
    max_price=_DOUBLE,
    min_price=_DOUBLE,
    tick_count=_LONG,
    price_stddev=_DOUBLE,
    avg_change_pct=_DOUBLE,
    period_open=_DOUBLE,
    period_close=_DOUBLE,
    period_change_pct=_DOUBLE,
)

# Message envelope: key, value, headers and broker metadata.
ENVELOPE_SCHEMA = _schema(
    msg_offset=_LONG,
    partition_id=_LONG,
    topic=_STRING,
    msg_key=_BINARY,
    msg_value=_BINARY,
    broker_time=_TIMESTAMP,
    timestamp_type=_INT,
    headers=ArrayType(_schema(key=_STRING, value=_BINARY)),
)

TABLE_SCHEMAS = {
    "tick_records": ENVELOPE_SCHEMA,
    "ticks": _schema(
        tick_id=_LONG,
        symbol=_STRING,
        price=_DOUBLE,
        price_change=_DOUBLE,
        percent_change=_DOUBLE,
        day_high=_DOUBLE,
        day_low=_DOUBLE,
        day_open=_DOUBLE,
        previous_close=_DOUBLE,
        event_time=_TIMESTAMP,
        received_at=_TIMESTAMP,
        feed=_STRING,
    ),
    "quote_responses": _schema(
        request_id=_LONG,
        symbol=_STRING,
        provider=_STRING,
        fetched_at=_TIMESTAMP,
        http_status=_INT,
        payload=_STRING,
    ),
    "stock_aggregates": _schema(
        row_id=_LONG,
        run_id=_LONG,
        batch_id=_LONG,
        symbol=_STRING,
        window_start=_TIMESTAMP,
        window_end=_TIMESTAMP,
        avg_price=_DOUBLE,
        max_price=_DOUBLE,
        min_price=_DOUBLE,
        tick_count=_LONG,
        price_stddev=_DOUBLE,
        period_open=_DOUBLE,
        period_close=_DOUBLE,
        period_change_pct=_DOUBLE,
    ),
    "watchlists": _schema(watchlist_id=_LONG, symbol=_STRING, interval_seconds=_INT),
    "company_profiles": _schema(
        fetch_id=_LONG,
        symbol=_STRING,
        company_name=_STRING,
        industry=_STRING,
        market_cap=_DOUBLE,
        country=_STRING,
        exchange_name=_STRING,
        ipo=_STRING,
        website=_STRING,
        fetched_at=_TIMESTAMP,
    ),
}
