"""Parquet table of window revisions, compacted to keep reads fast for long-running streams."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tapeline.functions.clock import utc_date, to_ntz_timestamps
from tapeline.sinks.parquet import read_folders
from tapeline.storage import Folder, PublishedFolder

_DATE_COLUMN = "window_date"
_FOLDER_PATTERN = re.compile(r"run_id=(\d+)/batches=(\d+)-(\d+)")


class _Batches(NamedTuple):
    run_id: int
    first: int
    last: int

    def covers(self, other: "_Batches") -> bool:
        return (
            self.run_id == other.run_id
            and self.first <= other.first
            and other.last <= self.last
        )

    def __str__(self) -> str:
        return f"run_id={self.run_id}/batches={self.first}-{self.last}"


class RevisionTable:
    """Rows with `symbol` and `window_start`, partitioned as `run_id=R/batches=F-L/window_date=D`.

    Each batch is first written to its own folder. Once a run has `merge_every` folders spanning
    equal numbers of batches, they are compacted into one, so the folder count grows logarithmically
    with the batch count. Readers skip any folder whose batch range is contained in another's. Such
    a folder is deleted at the next compaction if this instance wrote it.
    """

    def __init__(self, folder: Folder, schema: StructType, merge_every: int = 32):
        self.folder = folder.create()
        self.schema = schema
        self.merge_every = merge_every
        self._written: dict[_Batches, PublishedFolder] = {}
        self._covered: list[PublishedFolder] = []

    def append(self, df: DataFrame, run_id: int, batch_id: int) -> bool:
        """Write a batch unless it already exists. Return whether it was written."""
        new_range = _Batches(run_id, batch_id, batch_id)
        run_ranges = [
            batch_range
            for batch_range in self._current()
            if batch_range.run_id == run_id
        ]
        if any(batch_range.covers(new_range) for batch_range in run_ranges):
            return False
        self._write(df.withColumn("batch_id", lit(batch_id).cast("long")), new_range)
        run_ranges.append(new_range)
        while len(
            tail := run_ranges[-self.merge_every :]
        ) == self.merge_every and _can_compact(tail):
            run_ranges[-self.merge_every :] = [self._merge(tail)]
        return True

    def read(self) -> DataFrame:
        """Return all rows with their `run_id` and `batch_id`."""
        return self._read(self._current())

    def newest(self, num_windows: int) -> DataFrame:
        """Read only the latest date partitions needed to cover `num_windows` windows."""
        active_paths = set(map(str, self._current()))
        paths_by_date = {}
        for path in self.folder.matching(f"run_id=*/batches=*/{_DATE_COLUMN}=*"):
            range_path, date = path.rsplit("/", 1)
            if range_path in active_paths:
                paths_by_date.setdefault(date, []).append(path)
        selected_paths = []
        for date in sorted(paths_by_date, reverse=True):
            if num_windows <= 0:
                break
            selected_paths += paths_by_date[date]
            windows = (
                self._read(paths_by_date[date])
                .select("window_start", "symbol")
                .distinct()
            )
            num_windows -= windows.limit(num_windows).count()
        return self._read(selected_paths)

    def retire(self) -> None:
        """Delete folders written by this instance that compaction has superseded."""
        while self._covered:
            self._covered.pop().withdraw()

    def _current(self) -> list[_Batches]:
        paths = self.folder.matching("run_id=*/batches=*")
        ranges = (
            _Batches(*map(int, _FOLDER_PATTERN.fullmatch(path).groups()))
            for path in paths
        )
        active_ranges: list[_Batches] = []
        for batch_range in sorted(ranges, key=lambda r: (r.run_id, r.first, -r.last)):
            if not (active_ranges and active_ranges[-1].covers(batch_range)):
                active_ranges.append(batch_range)
        return active_ranges

    def _merge(self, ranges: Sequence[_Batches]) -> _Batches:
        if ranges[0].first == ranges[0].last:
            self.retire()
        merged_range = _Batches(ranges[0].run_id, ranges[0].first, ranges[-1].last)
        self._write(
            self._read(ranges).repartitionByRange("window_start", "symbol"),
            merged_range,
        )
        self._covered += [self._written.pop(r) for r in ranges if r in self._written]
        return merged_range

    def _write(self, df: DataFrame, batch_range: _Batches) -> None:
        output_df = df.select(
            *self.schema.names, "batch_id", utc_date("window_start").alias(_DATE_COLUMN)
        )
        writer = to_ntz_timestamps(output_df).write.partitionBy(_DATE_COLUMN)
        self._written[batch_range] = self.folder.publish(
            str(batch_range), writer.parquet
        )

    def _read(self, folders: Sequence[_Batches | str]) -> DataFrame:
        schema = (
            StructType(list(self.schema)).add("run_id", "long").add("batch_id", "long")
        )
        return read_folders(self.folder, list(map(str, folders)), schema)


def _can_compact(ranges: Sequence[_Batches]) -> bool:
    """Return whether the batch ranges are contiguous and equal in length."""
    length = ranges[0].last - ranges[0].first + 1
    return all(r.last == ranges[0].last + i * length for i, r in enumerate(ranges))
