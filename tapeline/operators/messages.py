"""Decode topic messages into typed ticks and encode result rows as messages, batch or streaming."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from tapeline.functions.clock import parse_iso_time
from tapeline.functions.strict_json import with_parsed_json
from tapeline.sources.schemas import TICK_MESSAGE_SCHEMA

# Tie-breaker columns for decoded ticks with the same event time.
TOPIC_ORDER = ("partition_id", "msg_offset")

VALID = "valid"

_PRICE_FIELDS = ("symbol", "current_price", "price", "percent_change", "timestamp")
_ISO_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def decode_ticks(
    records: DataFrame,
    keep: Sequence[str] = (),
    schema: StructType = TICK_MESSAGE_SCHEMA,
) -> DataFrame:
    """Decode each message into exactly one tick, including invalid messages.

    `price` is `current_price`, falling back to the message's `price`. `event_time` is the message
    timestamp if well-formed, otherwise broker time, which unlike wall-clock time is deterministic
    on replay. `outcome` is `valid` or the first applicable of `unreadable`, `no_symbol` and
    `no_price`. The partition, offset and envelope columns listed in `keep` are passed through.
    """
    tick = col("tick")
    fields = {name: tick[name] for name in schema.names}
    fields["price"] = coalesce(tick["current_price"], tick["price"])
    fields["event_time"] = coalesce(parse_iso_time(tick["timestamp"]), "broker_time")
    fields["outcome"] = (
        when(tick.isNull(), "unreadable")
        .when(fields["symbol"].isNull(), "no_symbol")
        .when(fields["price"].isNull(), "no_price")
        .otherwise(VALID)
    )
    return with_parsed_json(records, "tick", col("msg_value"), schema).select(
        *TOPIC_ORDER, *(value.alias(name) for name, value in fields.items()), *keep
    )


def decode_prices(records: DataFrame) -> DataFrame:
    """Decode only the tick columns that the windowed views need; other fields are not parsed."""
    ticks = decode_ticks(
        records, schema=StructType([TICK_MESSAGE_SCHEMA[n] for n in _PRICE_FIELDS])
    )
    return ticks.select(*TOPIC_ORDER, "symbol", "event_time", "price", "percent_change")


def filter_rejected_ticks(decoded: DataFrame) -> DataFrame:
    """Return the decoded ticks that are unparseable or missing a symbol or price."""
    return decoded.filter(col("outcome") != VALID)


def encode_rows(df: DataFrame) -> DataFrame:
    """Serialize each row to a message keyed by symbol, with non-null columns as a JSON object."""
    return df.select(
        col("symbol").cast("binary").alias("msg_key"),
        to_json(struct(*df.columns), _ISO_TIMESTAMP_OPTIONS)
        .cast("binary")
        .alias("msg_value"),
    )


def decode_rows(records: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize messages written by `encode_rows`, appending the payload fields as columns."""
    row = from_json(col("msg_value").cast("string"), schema, _ISO_TIMESTAMP_OPTIONS)
    return records.select("*", inline(array(row)))
