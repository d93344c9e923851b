"""Operations on the stored metrics table, which has one row per revision of a symbol's window.

A window's latest revision has the highest `run_id`, then `batch_id`, then `row_id` if present.
A later run takes precedence even if it processed fewer ticks. If the table has none of these
columns, the revision with the highest `tick_count` is treated as the latest.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from tapeline.functions.clock import timestamp_literal
from tapeline.operators.messages import decode_rows
from tapeline.sources.schemas import METRICS_MESSAGE_SCHEMA, TABLE_SCHEMAS

WINDOW_KEY = ("window_start", "symbol", "window_end")
REVISION_ORDER = ("run_id", "batch_id", "row_id")

STORED_METRICS_SCHEMA = StructType(
    [
        field
        for field in TABLE_SCHEMAS["stock_aggregates"]
        if field.name not in REVISION_ORDER
    ]
)

DASHBOARD_COLUMNS = (
    "symbol",
    "window_start",
    "window_end",
    "avg_price",
    "max_price",
    "min_price",
)
DASHBOARD_ROWS = 50


def to_stored_metrics(metrics: DataFrame) -> DataFrame:
    """Rename and select the table's eleven columns from `windows.compute_symbol_metrics` output."""
    column_mapping = {"period_start": "window_start", "period_end": "window_end"}
    return metrics.withColumnsRenamed(column_mapping).select(
        STORED_METRICS_SCHEMA.names
    )


def get_latest_revisions(
    stored: DataFrame,
    key: Sequence[str] = WINDOW_KEY,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Return each window's latest row unchanged, adding the window's row count as `stored_rows`."""
    order = order or _revision_order(stored)
    value_struct = struct(*(name for name in stored.columns if name not in key))
    latest = stored.groupBy(*key).agg(
        max_by(value_struct, struct(*order)).alias("newest"),
        count("*").alias("stored_rows"),
    )
    return latest.select(*key, "newest.*", "stored_rows").select(
        *stored.columns, "stored_rows"
    )


def get_latest_published_metrics(records: DataFrame) -> DataFrame:
    """Decode a topic of `windows.compute_symbol_metrics` rows, keeping the latest per window."""
    messages = decode_rows(records, METRICS_MESSAGE_SCHEMA).select(
        col("msg_key").cast("string"),
        col("msg_value").cast("string"),
        *METRICS_MESSAGE_SCHEMA.names,
        "msg_offset",
    )
    latest = get_latest_revisions(
        messages, key=["period_start", "msg_key"], order=["msg_offset"]
    )
    return latest.drop("msg_offset", "stored_rows")


def with_revision_numbers(
    stored: DataFrame, key: Sequence[str] = WINDOW_KEY
) -> DataFrame:
    """Add a 1-based `revision` number per window and an `is_latest` flag.

    Assumes that a batch writes each window at most once.
    """
    revision_window = Window.partitionBy(*key).orderBy(*_revision_order(stored))
    return stored.withColumns(
        {
            "revision": row_number().over(revision_window),
            "is_latest": lead("batch_id").over(revision_window).isNull(),
        }
    )


def latest_rows(
    stored: DataFrame,
    limit: int = DASHBOARD_ROWS,
    columns: Sequence[str] = DASHBOARD_COLUMNS,
) -> DataFrame:
    """Return the latest `limit` rows by window start, without deduplicating revisions."""
    tiebreak_cols = (
        ["row_id"] if "row_id" in stored.columns else _revision_order(stored)
    )
    sort_order = [
        desc("window_start"),
        asc_nulls_last("symbol"),
        *map(desc, tiebreak_cols),
    ]
    return stored.orderBy(*sort_order).limit(limit).select(*columns)


def current_windows(stored: DataFrame, limit: int = DASHBOARD_ROWS) -> DataFrame:
    """Return the latest revision of each of the `limit` most recent windows.

    These all fall within the latest `limit` distinct window starts. That cutoff is computed first
    so the scan of the remaining columns can skip older row groups.
    """
    latest_starts = (
        stored.select("window_start")
        .distinct()
        .orderBy(desc("window_start"))
        .limit(limit)
    )
    cutoff_micros = latest_starts.agg(unix_micros(F.min("window_start"))).first()[0]
    recent = stored.filter(col("window_start") >= timestamp_literal(cutoff_micros))
    return (
        get_latest_revisions(
            recent.select(*DASHBOARD_COLUMNS, *_revision_order(stored))
        )
        .orderBy(desc("window_start"), asc_nulls_last("symbol"), "window_end")
        .limit(limit)
        .select(*DASHBOARD_COLUMNS)
    )


def get_latest_window_per_symbol(stored: DataFrame) -> DataFrame:
    """Return the latest revision of each symbol's most recent window."""
    sort_key = struct("window_start", "window_end", *_revision_order(stored))
    value_struct = struct(*(name for name in DASHBOARD_COLUMNS if name != "symbol"))
    latest = stored.groupBy("symbol").agg(
        max_by(value_struct, sort_key).alias("newest")
    )
    return latest.select("symbol", "newest.*")


def upsert_windows(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `target`, replacing matched rows in full.

    Both inputs must have one row per window. Null symbols match each other. `origin` records
    whether a window was `updated`, `inserted` or `kept`.
    """
    value_cols = [name for name in updates.columns if name not in WINDOW_KEY]
    existing = target.select(*updates.columns, lit(False).alias("is_new"))
    combined = existing.unionByName(updates.withColumn("is_new", lit(True)))
    origin = (
        when(F.min("is_new"), "inserted")
        .when(F.max("is_new"), "updated")
        .otherwise("kept")
    )
    merged = combined.groupBy(*WINDOW_KEY).agg(
        *(max_by(name, "is_new").alias(name) for name in value_cols),
        origin.alias("origin"),
    )
    return merged.select(*updates.columns, "origin")


def audit_runs(stored: DataFrame) -> DataFrame:
    """Count current rows, duplicate writes and windows that lost ticks, per run.

    `replayed_rows` counts duplicates of a window within one batch. `shrunk_windows` counts current
    rows with fewer ticks than another revision, which indicates state loss after a restart.
    """
    per_window_batch = stored.groupBy(*WINDOW_KEY, "run_id", "batch_id").agg(
        count("*").alias("rows"),
        F.max("tick_count").alias("most_ticks"),
        max_by("tick_count", "row_id").alias("ticks"),
    )
    per_window_run = per_window_batch.groupBy(*WINDOW_KEY, "run_id").agg(
        F.sum("rows").alias("rows"),
        F.sum(col("rows") - 1).alias("replayed"),
        F.max("most_ticks").alias("most_ticks"),
        max_by("ticks", "batch_id").alias("ticks"),
    )
    # Each window now has at most one row per run, regardless of its number of revisions.
    across_runs = Window.partitionBy(*WINDOW_KEY)
    flagged = per_window_run.withColumns(
        {
            "is_current": col("run_id") == F.max("run_id").over(across_runs),
            "has_shrunk": col("ticks") < F.max("most_ticks").over(across_runs),
        }
    )
    run_stats = flagged.groupBy("run_id").agg(
        F.sum("rows").alias("stored_rows"),
        count("*").alias("window_count"),
        F.sum("replayed").alias("replayed_rows"),
        count_if("is_current").alias("current_rows"),
        count_if(col("is_current") & col("has_shrunk")).alias("shrunk_windows"),
    )
    batch_counts = stored.groupBy("run_id").agg(
        count_distinct("batch_id").alias("batch_count")
    )
    return run_stats.join(batch_counts, "run_id").select(
        *run_stats.columns[:2], "batch_count", *run_stats.columns[2:]
    )


def _revision_order(stored: DataFrame) -> list[str]:
    return [name for name in REVISION_ORDER if name in stored.columns] or ["tick_count"]
