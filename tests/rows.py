"""Helpers for building small input tables in tests."""

import itertools
import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tapeline.functions.clock import to_ntz_timestamps
from tapeline.sources.schemas import TABLE_SCHEMAS

START = datetime(2025, 3, 3, 10)

_ids = itertools.count(1)


def at(seconds: float) -> datetime:
    """Return the naive UTC datetime `seconds` after `START`, which is aligned to the hour."""
    return START + timedelta(seconds=seconds)


def tick(
    seconds: float, price: float | None, symbol: str | None = "A", **columns
) -> dict:
    """Build a `ticks` row. IDs auto-increment in call order unless overridden."""
    timestamps = {"event_time": at(seconds), "received_at": at(seconds)}
    return {
        "tick_id": next(_ids),
        "symbol": symbol,
        "price": price,
        **timestamps,
        **columns,
    }


def make_record(value: bytes | str | None, seconds: float = 0, **columns) -> dict:
    """Build a `tick_records` row with a broker timestamp `seconds` after `START`."""
    return {
        "msg_offset": next(_ids),
        "partition_id": 0,
        "topic": "ticks",
        "msg_value": value.encode() if isinstance(value, str) else value,
        "broker_time": at(seconds),
        "timestamp_type": 1,
        **columns,
    }


def make_tick_record(
    seconds: float, price: float | None, symbol: str = "A", **columns
) -> dict:
    """Build a `tick_records` row containing a well-formed tick."""
    value = {
        "symbol": symbol,
        "current_price": price,
        "timestamp": at(seconds).isoformat(),
    }
    return make_record(json.dumps(value), seconds, **columns)


def make_response(
    payload: str | None, seconds: float = 0, symbol: str = "A", **columns
) -> dict:
    """Build a `quote_responses` row."""
    request = {
        "request_id": next(_ids),
        "symbol": symbol,
        "provider": "p",
        "fetched_at": at(seconds),
    }
    return {**request, "http_status": 200, "payload": payload, **columns}


def quote(price: object, **overrides) -> str:
    """Build the JSON payload of a complete quote."""
    return json.dumps(
        {"c": price, "d": 1, "dp": 2, "h": 3, "l": 4, "o": 5, "pc": 6, **overrides}
    )


def make_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the input table's schema, treating datetimes as UTC."""

    def localize_utc(value):
        return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value

    utc_rows = [
        {name: localize_utc(value) for name, value in row.items()} for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(utc_rows, to_arrow_schema(TABLE_SCHEMAS[table]))
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        arrow_schema = to_arrow_schema(schema, timestamp_utc=False)
        table = pa.Table.from_pylist(tables.get(name, []), arrow_schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples (scalars if one column is given), with timestamps in UTC."""
    rows = to_ntz_timestamps(df.select(*columns or df.columns)).collect()
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] if len(columns) == 1 else tuple(row) for row in sorted_rows]
