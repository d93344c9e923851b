"""Run one streaming query over all available input, with its output and checkpoint in one folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tapeline.sinks.parquet import BatchTable
from tapeline.sources.replay import Replay
from tapeline.storage import Folder
from tapeline.streaming.group import (
    BatchTransform,
    StreamGroup,
    processing_time_trigger,
    infer_output_schema,
    unchanged,
)


def run_to_files(
    name: str, stream_df: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append the stream's available rows to `folder/name` and return all committed rows."""
    with StreamGroup(folder / "progress") as streams:
        streams.to_files(name, stream_df, folder / name, partition_by)
        streams.wait()
    return read_committed_files(folder / name, stream_df)


def run_to_table(
    name: str,
    stream_df: DataFrame,
    folder: Folder,
    output_mode: str = "update",
    transform: BatchTransform = unchanged,
) -> DataFrame:
    """Process available input into the `BatchTable` at `folder/name` and return its contents."""
    table = BatchTable(folder / name, infer_output_schema(stream_df, transform))
    with StreamGroup(folder / "progress") as streams:
        streams.to_table(name, stream_df, table, output_mode, finish=transform)
        streams.wait()
    return table.read()


def run_closed_windows(
    name: str, stream_df: DataFrame, folder: Folder, transform: BatchTransform
) -> DataFrame:
    """Like `run_to_table`, but in append mode, so each window is written once when it closes.

    All rows of a window are emitted in the same batch, so `transform` can merge or rank them.
    """
    return run_to_table(name, stream_df, folder, "append", transform).drop(
        "run_id", "batch_id"
    )


def replay_to_table(
    name: str, stream_df: DataFrame, replay: Replay, folder: Folder
) -> DataFrame:
    """Like `run_to_table`, but for a stream derived from a replay, with one batch per delivery."""
    table = BatchTable(folder / name, stream_df.schema)
    with StreamGroup(folder / "progress", processing_time_trigger()) as streams:
        streams.to_table(name, stream_df, table)
        streams.play(replay)
    return table.read()


def run_to_snapshot(
    name: str, stream_df: DataFrame, folder: Folder, console: bool = False
) -> DataFrame:
    """Process available input into the snapshot table at `folder/name` and return its contents."""
    with StreamGroup(folder / "progress") as streams:
        snapshot = streams.to_board(name, stream_df, folder / name, console)
        streams.wait()
    return snapshot.read()


def read_committed_files(folder: Folder, stream_df: DataFrame) -> DataFrame:
    """Read the rows of `stream_df` that `StreamGroup.to_files` has committed to `folder` so far."""
    return (
        folder.spark.read.schema(stream_df.schema)
        .parquet(folder.path)
        .select(stream_df.columns)
    )
