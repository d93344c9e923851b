"""Data quality audits for the fields, keys and timestamps of topic messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    when,
)
from pyspark.sql.types import StringType, StructType

from tapeline.functions.clock import micros_between, parse_iso_time
from tapeline.functions.strict_json import (
    json_type,
    explode_json_fields,
    with_parsed_json,
)
from tapeline.sources.schemas import TICK_MESSAGE_SCHEMA


def field_audit(records: DataFrame) -> DataFrame:
    """Validate each top-level field and JSON type in parseable messages against the tick schema."""
    name = col("field_name")
    actual_type = col("json_type")
    string_fields = [
        field.name for field in TICK_MESSAGE_SCHEMA if field.dataType == StringType()
    ]
    expected_type = when(name.isin(string_fields), "string").otherwise("number")
    verdict = (
        when(~name.isin(TICK_MESSAGE_SCHEMA.names), "unknown")
        .when((actual_type == expected_type) | (actual_type == "null"), "ok")
        .otherwise("wrong_type")
    )
    return (
        explode_json_fields(records, col("msg_value"))
        .groupBy(
            col("key").alias("field_name"), json_type(col("value")).alias("json_type")
        )
        .agg(
            count("*").alias("message_count"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
        .withColumn("verdict", verdict)
    )


def key_audit(records: DataFrame) -> DataFrame:
    """Count each symbol's partitions and its messages with a null or mismatched key.

    Ordering is only guaranteed within a partition, so a symbol on several can arrive out of order.
    """
    symbol, key = col("symbol"), col("msg_key")
    return (
        _parse_readable_messages(records, "symbol")
        .filter(symbol.isNotNull())
        .groupBy(symbol)
        .agg(
            count("*").alias("message_count"),
            count_distinct("partition_id").alias("partition_count"),
            count_if(key.isNull()).alias("unkeyed_count"),
            count_if(key != symbol.cast("binary")).alias("miskeyed_count"),
        )
    )


def time_audit(records: DataFrame) -> DataFrame:
    """Count messages per source whose timestamp is missing, malformed or ahead of broker time.

    Missing and malformed timestamps fall back to broker time. Future timestamps advance the
    watermark, making ticks from other sources appear late.
    """
    raw_timestamp = col("timestamp")
    ahead_micros = col("ahead")
    return (
        _parse_readable_messages(records, "timestamp", "source")
        .withColumn(
            "ahead", micros_between("broker_time", parse_iso_time(raw_timestamp))
        )
        .groupBy("source")
        .agg(
            count("*").alias("message_count"),
            count_if(raw_timestamp.isNull()).alias("missing_count"),
            (count(raw_timestamp) - count(ahead_micros)).alias("malformed_count"),
            count_if(ahead_micros > 0).alias("ahead_count"),
            greatest(F.max(ahead_micros), lit(0)).alias("max_ahead_micros"),
        )
    )


def _parse_readable_messages(records: DataFrame, *fields: str) -> DataFrame:
    """Parse the given tick fields into columns, dropping unparseable messages."""
    schema = StructType([TICK_MESSAGE_SCHEMA[name] for name in fields])
    parsed = with_parsed_json(records, "tick", col("msg_value"), schema)
    return parsed.filter(col("tick").isNotNull()).select(*records.columns, "tick.*")
