"""Streaming price move alerts, with each symbol's anchor price stored in a table between batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, unix_micros
from pyspark.sql.types import StructType

from tapeline.functions.prices import SPIKE_PCT, pct_change
from tapeline.operators.anchors import anchor_moves
from tapeline.operators.joins import join_lookup
from tapeline.operators.slices import Slices
from tapeline.operators.ticks import deduplicate_ticks, positive_ticks
from tapeline.sinks.parquet import BatchTable, SnapshotTable
from tapeline.storage import Folder, materialize
from tapeline.streaming.group import StreamGroup

_ALERT_SCHEMA = (
    "tick_id long, symbol string, event_time timestamp, price double,"
    " anchor_price double, change_pct double, alert_number long"
)
_ANCHOR_SCHEMA = "symbol string, anchor_price double, alert_number long, seen struct<micros:long,id:long>"
_TICK_SCHEMA = "tick_id long, symbol string, event_time timestamp, price double"


def passed_over_ticks(folder: Folder) -> BatchTable:
    """Return the table of late or redelivered ticks skipped by the alerts query in `folder`."""
    return BatchTable(folder / "passed_over_ticks", StructType.fromDDL(_TICK_SCHEMA))


def start_move_alerts(
    streams: StreamGroup,
    ticks: DataFrame,
    folder: Folder,
    threshold_pct: float = SPIKE_PCT,
) -> BatchTable:
    """Alert when a price moves over `threshold_pct` from the last alert; return the alerts table.

    Spark's per-key state would send all of a hot symbol's rows to one task, so anchors are stored
    in a table instead. It also tracks each symbol's last tick as a high-water mark. Late or duplicate
    ticks at or before that mark trigger no alerts and are written to `passed_over_ticks`.
    """
    alerts_table = BatchTable(folder / "move_alerts", StructType.fromDDL(_ALERT_SCHEMA))
    anchors_table = SnapshotTable(
        folder / "anchors", StructType.fromDDL(_ANCHOR_SCHEMA)
    )
    sort_key = struct(
        unix_micros("event_time").alias("micros"), col("tick_id").alias("id")
    )

    def emit_alerts(batch: DataFrame, batch_id: int) -> None:
        previous_anchors = anchors_table.read()
        joined_df = join_lookup(
            deduplicate_ticks(batch), previous_anchors, ["symbol"], "left", "tick_id"
        )
        new_ticks = joined_df.filter(col("seen").isNull() | (sort_key > col("seen")))
        skipped_ticks = joined_df.filter(sort_key <= col("seen"))
        passed_over_ticks(folder).append(skipped_ticks, streams.run_id, batch_id)
        slices = Slices.measure(batch, "event_time", "tick_id", key="symbol")
        moves = materialize(anchor_moves(new_ticks.drop("seen"), slices, threshold_pct))
        alerts = moves.filter("alert_number > 0")
        change_pct = pct_change("anchor_price", "price")
        alerts_table.append(
            alerts.withColumn("change_pct", change_pct), streams.run_id, batch_id
        )
        anchors_table.replace(
            _update_anchors(
                previous_anchors, moves, batch.select("symbol", sort_key.alias("seen"))
            )
        )

    streams.for_each_batch("move_alerts", positive_ticks(ticks), "append", emit_alerts)
    streams.at_stop(anchors_table.retire)
    return alerts_table


def _update_anchors(
    anchors: DataFrame, moves: DataFrame, tick_positions: DataFrame
) -> DataFrame:
    """Merge a batch's moves and tick positions into each symbol's anchor and high-water mark."""
    new_anchors = moves.select(
        "symbol", col("price").alias("anchor_price"), "alert_number"
    )
    return (
        anchors.unionByName(new_anchors, allowMissingColumns=True)
        .unionByName(tick_positions, allowMissingColumns=True)
        .groupBy("symbol")
        .agg(
            max_by("anchor_price", "alert_number").alias("anchor_price"),
            F.max("alert_number").alias("alert_number"),
            F.max("seen").alias("seen"),
        )
    )
