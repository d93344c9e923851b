"""Live analytics: four continuously updated outputs derived from one stream of tick messages."""

import functools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tapeline.functions.clock import MINUTE
from tapeline.operators import windows
from tapeline.operators.bars import partial_bars, merge_bars, price_bars, tick_panes
from tapeline.operators.messages import TOPIC_ORDER, decode_prices, encode_rows
from tapeline.operators.revisions import (
    STORED_METRICS_SCHEMA,
    to_stored_metrics,
    get_latest_published_metrics,
    get_latest_revisions,
)
from tapeline.sinks.parquet import SnapshotTable
from tapeline.sinks.revision_table import RevisionTable
from tapeline.sources.topics import Topic
from tapeline.storage import Folder, materialize
from tapeline.streaming.group import AppendableTable, StreamGroup, unchanged

ViewName = Literal["moving_averages", "top_movers"]

# Names of the open, close and percent change columns in each output.
_PRICE_COLUMNS = {
    "moving_averages": ("open_5min", "close_5min", "change_pct_5min"),
    "price_spikes": ("start_price", "end_price", "change_pct"),
    "metrics": ("period_open", "period_close", "period_change_pct"),
    "top_movers": ("start_price", "current_price", "change_pct"),
    "metrics_topic": ("period_open", "period_close", "period_change_pct"),
}


@dataclass(frozen=True)
class IncrementalView:
    """A view that stores each batch's changed windows and reads the latest revision of each."""

    revisions: RevisionTable
    order: Sequence[Column] = ()

    def read(self) -> DataFrame:
        latest_df = get_latest_revisions(
            self.revisions.read(), key=["window_start", "symbol"]
        )
        view_df = latest_df.select(self.revisions.schema.names)
        return view_df.orderBy(*self.order) if self.order else view_df


@dataclass(frozen=True)
class LiveOutputs:
    """Output tables of the live analytics. They can be read while the queries are running."""

    moving_averages: SnapshotTable | IncrementalView
    price_spikes: RevisionTable
    metrics: AppendableTable
    top_movers: SnapshotTable | IncrementalView
    metrics_topic: Topic | None = None

    def overview(self) -> DataFrame:
        """Return the current open, close and change of every window, tagged with `output_name`."""
        output_dfs = {
            "moving_averages": self.moving_averages.read(),
            "price_spikes": self.price_spikes.read(),
            "metrics": get_latest_revisions(self.metrics.read()),
            "top_movers": self.top_movers.read(),
        }
        if self.metrics_topic:
            output_dfs["metrics_topic"] = to_stored_metrics(
                get_latest_published_metrics(self.metrics_topic.read())
            )
        price_dfs = (
            df.select(lit(name), "window_start", "symbol", *_PRICE_COLUMNS[name])
            for name, df in output_dfs.items()
        )
        return functools.reduce(DataFrame.union, price_dfs).toDF(
            "output_name",
            "window_start",
            "symbol",
            "open_price",
            "close_price",
            "change_pct",
        )


def start_live_analytics(
    streams: StreamGroup,
    records: DataFrame,
    folder: Folder,
    *,
    metrics_table: AppendableTable | None = None,
    metrics_topic: Topic | None = None,
    whole_boards: bool = True,
    console: bool = False,
) -> LiveOutputs:
    """Start the four output queries on a stream of topic records, with their tables in `folder`.

    Parsing costs more than any of the outputs, so messages are read and decoded only once, then
    pre-aggregated into ten-second panes. No output reads or sorts individual ticks.
    A spike is emitted once, when its one-minute window closes. Changed metrics windows are appended
    to `metrics_table` (by default a table in `folder`) and published to `metrics_topic` if given.

    With `whole_boards`, moving averages and sorted movers are rewritten in full after each batch.
    They then never drop late ticks, but their state is unbounded. Otherwise they accept ticks up
    to two minutes late and write only the windows that changed.
    """
    panes = start_shared_panes(streams, records, folder)
    start_view = start_whole_board if whole_boards else start_revised_board
    spikes = windows.price_spikes(panes)
    metrics = windows.compute_symbol_metrics(panes)
    outputs = LiveOutputs(
        start_view(streams, "moving_averages", panes, folder, console),
        RevisionTable(folder / "price_spikes", spikes.schema),
        metrics_table or RevisionTable(folder / "metrics", STORED_METRICS_SCHEMA),
        start_view(streams, "top_movers", panes, folder, console),
        metrics_topic,
    )
    for table in (outputs.price_spikes, outputs.metrics):
        if isinstance(table, RevisionTable):
            streams.at_stop(table.retire)
    streams.to_table("price_spikes", spikes, outputs.price_spikes, "append", console)
    _start_metrics(streams, metrics, outputs.metrics, metrics_topic)
    return outputs


def start_whole_board(
    streams: StreamGroup,
    name: ViewName,
    ticks: DataFrame,
    folder: Folder,
    console: bool = False,
) -> SnapshotTable:
    """Write a full snapshot of moving averages or sorted movers after each batch of ticks or panes.

    Moving averages keep only minute bars in state, so a tick is aggregated once, not five times.
    """
    is_sliding = name == "moving_averages"
    bar_seconds, build_view = (5 * MINUTE, windows.movers_of_bars)
    if is_sliding:
        bar_seconds, build_view = (MINUTE, windows.moving_averages_of_bars)
    if "first_tick" in ticks.columns:
        aggregated_df, finalize_bars = price_bars(ticks, bar_seconds), unchanged
    else:
        aggregated_df, finalize_bars = (
            partial_bars(ticks, bar_seconds, bar_seconds, TOPIC_ORDER),
            merge_bars,
        )

    def transform_batch(batch: DataFrame) -> DataFrame:
        return build_view(finalize_bars(batch))

    order = _get_sort_order(name)
    return streams.to_board(
        name,
        aggregated_df,
        folder / name,
        console,
        transform_batch,
        order,
        cache=is_sliding,
    )


def start_revised_board(
    streams: StreamGroup,
    name: ViewName,
    panes: DataFrame,
    folder: Folder,
    console: bool = False,
) -> IncrementalView:
    """Append the moving averages or movers updated by each batch of panes."""
    view_df = (
        windows.compute_movers(panes)
        if name == "top_movers"
        else windows.moving_averages(panes)
    )
    view = IncrementalView(
        RevisionTable(folder / name, view_df.schema), _get_sort_order(name)
    )
    streams.to_table(name, view_df, view.revisions, "update", console, order=view.order)
    streams.at_stop(view.revisions.retire)
    return view


def store_metrics(records: DataFrame, folder: Folder) -> RevisionTable:
    """Update the metrics table in `folder` with all available messages in the stream."""
    table = RevisionTable(folder / "metrics", STORED_METRICS_SCHEMA)
    with StreamGroup(folder / "progress") as streams:
        metrics = windows.compute_symbol_metrics(
            start_shared_panes(streams, records, folder)
        )
        streams.to_table("metrics", to_stored_metrics(metrics), table)
        streams.wait()
    return table


def start_shared_panes(
    streams: StreamGroup, records: DataFrame, folder: Folder
) -> DataFrame:
    """Decode and pre-aggregate messages once for all windowed views started afterwards."""

    def aggregate_panes(ticks: DataFrame) -> DataFrame:
        return tick_panes(ticks, windows.METRICS_SLIDE, TOPIC_ORDER)

    return streams.share(
        "tick_panes", decode_prices(records), folder / "tick_panes", aggregate_panes
    )


def _start_metrics(
    streams: StreamGroup,
    metrics: DataFrame,
    table: AppendableTable,
    topic: Topic | None,
) -> None:
    """Write metrics to the table and optional topic from one query, to avoid duplicating state."""

    def store_and_publish(batch: DataFrame, batch_id: int) -> None:
        updates_df = materialize(batch)
        table.append(to_stored_metrics(updates_df), streams.run_id, batch_id)
        topic.publish(encode_rows(updates_df), label=streams.label("metrics", batch_id))

    if topic:
        streams.for_each_batch("metrics", metrics, "update", store_and_publish)
    else:
        streams.to_table("metrics", to_stored_metrics(metrics), table)


def _get_sort_order(name: ViewName) -> list[Column]:
    return windows.top_movers_order() if name == "top_movers" else []
