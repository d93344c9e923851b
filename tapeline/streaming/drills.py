"""Rehearsing the failure that is hardest on a stream's table: a batch written but not confirmed."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tapeline.sources.replay import Replay
from tapeline.storage import Folder
from tapeline.streaming.group import (
    AppendableTable,
    StreamGroup,
    processing_time_trigger,
)


class SimulatedCrash(Exception):
    """Raised to deliberately fail a streaming query."""


class _CrashingTable:
    """Table wrapper that, when `armed` is set, fails immediately after writing a batch."""

    def __init__(self, table: AppendableTable):
        self.table = table
        self.armed = False
        self.crashed = False

    def append(self, df: DataFrame, run_id: int, batch_id: int) -> bool:
        was_written = self.table.append(df, run_id, batch_id)
        if self.armed:
            self.crashed = True
            raise SimulatedCrash(
                f"batch {batch_id} is written, and is left unconfirmed on purpose"
            )
        return was_written

    def read(self) -> DataFrame:
        return self.table.read()


def replay_with_crash(
    query_name: str,
    df: DataFrame,
    table: AppendableTable,
    replay: Replay,
    checkpoint_folder: Folder,
) -> None:
    """Stream `df`, derived from `replay`, into a table, with a crash and restart halfway through.

    The restarted query restores its state, reprocesses the uncommitted batch and continues. Any
    failure other than the injected one is propagated.
    """
    delivery_ids = replay.pending()
    crash_index = len(delivery_ids) // 2
    crashing_table = _CrashingTable(table)
    try:
        with StreamGroup(checkpoint_folder, processing_time_trigger()) as streams:
            streams.to_table(query_name, df, crashing_table)
            for index, delivery_id in enumerate(delivery_ids[: crash_index + 1]):
                crashing_table.armed = index == crash_index
                replay.release(delivery_id)
                streams.catch_up()
    except StreamingQueryException:
        if not crashing_table.crashed:
            raise
    with StreamGroup(checkpoint_folder, processing_time_trigger()) as streams:
        streams.to_table(query_name, df, table)
        streams.play(replay)
