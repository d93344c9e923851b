"""Validate responses from polled quote providers and convert the accepted ones to ticks."""

import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    is_variant_null,
    lit,
    map_entries,
    map_from_entries,
    nullif,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DataType, DoubleType, StructField, StructType, VariantType

from tapeline.functions.clock import format_iso_time
from tapeline.functions.strict_json import as_number, with_parsed_json
from tapeline.sources.schemas import TICK_MESSAGE_SCHEMA

# Maps provider quote keys to tick field names.
QUOTE_FIELDS = {
    "c": "current_price",
    "d": "change",
    "dp": "percent_change",
    "h": "high",
    "l": "low",
    "o": "open",
    "pc": "previous_close",
}

ACCEPTED = "ok"

TOO_MANY_REQUESTS = 429
_FIRST_ERROR_STATUS = 400


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed `quote` and an `outcome` that is `ok` or the first validation failure.

    A valid quote has all seven keys and a non-null price. Zero and string prices are accepted.
    """
    status = col("http_status")
    quote = col("quote")
    has_missing_key = functools.reduce(
        operator.or_, (quote[key].isNull() for key in QUOTE_FIELDS)
    )
    outcome = (
        when(status.isNull(), "no_reply")
        .when(status == TOO_MANY_REQUESTS, "rate_limited")
        .when(status >= _FIRST_ERROR_STATUS, "http_error")
        .when(quote.isNull(), "unreadable")
        .when(quote["c"].isNull() | is_variant_null(quote["c"]), "no_data")
        .when(has_missing_key, "incomplete")
        .otherwise(ACCEPTED)
    )
    return _with_parsed_quote(responses, QUOTE_FIELDS, VariantType()).withColumn(
        "outcome", outcome
    )


def normalize_quotes(classified: DataFrame) -> DataFrame:
    """Convert accepted responses to typed ticks; values that are not JSON numbers become null."""
    values = [as_number(col("quote")[key]) for key in QUOTE_FIELDS]
    return classified.filter(col("outcome") == ACCEPTED).select(
        "request_id", *_tick_fields(values)
    )


def with_tick_message(classified: DataFrame) -> DataFrame:
    """Add `msg_key`, `msg_value` and `headers`; `msg_value` is null for rejected responses.

    Provider values pass through unchanged, including nulls and strings. The request ID is stored
    in a header so a message can be traced to its request without extending the tick schema.
    """
    tick = struct(*_tick_fields([col("quote")[key] for key in QUOTE_FIELDS]))
    tick_json = when(
        col("outcome") == ACCEPTED, to_json(tick, {"ignoreNullFields": "false"})
    )
    request_id = col("request_id").cast("string").cast("binary")
    return classified.withColumns(
        {
            "msg_key": nullif(col("symbol"), lit("")).cast("binary"),
            "msg_value": tick_json.cast("binary"),
            "headers": map_entries(create_map(lit("request_id"), request_id)),
        }
    )


def decode_published_ticks(records: DataFrame) -> DataFrame:
    """Decode `with_tick_message` messages into request ID, string key and value, and tick fields."""
    request_id = map_from_entries("headers")["request_id"].cast("string").cast("long")
    return (
        with_parsed_json(records, "tick", col("msg_value"), TICK_MESSAGE_SCHEMA)
        .select(
            request_id.alias("request_id"),
            col("msg_key").cast("string"),
            col("msg_value").cast("string"),
            "tick.*",
        )
        .drop("price")
    )


def extract_quote_prices(responses: DataFrame) -> DataFrame:
    """Return `request_id`, `symbol`, `fetched_at` and `quote_price` where the price is positive."""
    return (
        _with_parsed_quote(responses, ["c"], DoubleType())
        .select(
            "request_id", "symbol", "fetched_at", col("quote.c").alias("quote_price")
        )
        .filter(col("quote_price") > 0)
    )


def _with_parsed_quote(
    responses: DataFrame, keys: Iterable[str], dtype: DataType
) -> DataFrame:
    """Parse the payloads of successful responses, skipping error pages since they can be large."""
    payload = when(col("http_status") < _FIRST_ERROR_STATUS, col("payload"))
    schema = StructType([StructField(key, dtype) for key in keys])
    return with_parsed_json(responses, "quote", payload, schema)


def _tick_fields(values: list[Column]) -> list[Column]:
    return [
        col("symbol"),
        *(
            value.alias(name)
            for value, name in zip(values, QUOTE_FIELDS.values(), strict=True)
        ),
        format_iso_time("fetched_at").alias("timestamp"),
        col("provider").alias("source"),
    ]
