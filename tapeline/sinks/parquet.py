"""Parquet tables supporting batch appends, full overwrites or date partition overwrites."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64
from pyspark.sql.types import StructType

from tapeline.functions.clock import to_ntz_timestamps
from tapeline.storage import Folder, PublishedFolder, create_empty_df

# Retain each version for this many writes so that in-flight readers have time to finish.
_RETAINED_VERSIONS = 10


class BatchTable:
    """Append-only table with one `run_id=R/batch_id=B` partition per micro-batch.

    It is plain partitioned Parquet that any engine can read. Appends are idempotent: a batch
    replayed after a failure is skipped if its partition already exists.
    """

    def __init__(self, folder: Folder, schema: StructType):
        self.folder = folder.create()
        self.schema = schema

    def append(self, df: DataFrame, run_id: int, batch_id: int) -> bool:
        """Write a batch unless it already exists. Return whether it was written."""
        name = f"run_id={run_id}/batch_id={batch_id}"
        return write_once(df.select(self.schema.names), self.folder, name)

    def read(self) -> DataFrame:
        """Return all rows with their `run_id` and `batch_id`."""
        schema = (
            StructType(list(self.schema)).add("run_id", "long").add("batch_id", "long")
        )
        return self.folder.spark.read.schema(schema).parquet(self.folder.path)


class ExternalParquetTable:
    """Existing Parquet table that a stream appends to without changing its schema.

    Each batch is a subfolder, with the run and batch IDs recorded only in its name, so the table
    must be read recursively.
    """

    def __init__(self, folder: Folder, schema: StructType):
        self.folder = folder
        self.schema = schema

    def append(self, df: DataFrame, run_id: int, batch_id: int) -> bool:
        """Write a batch unless it already exists. Return whether it was written."""
        name = f"run-{run_id}-batch-{batch_id}"
        return write_once(df.select(self.schema.names), self.folder, name)

    def read(self) -> DataFrame:
        """Return all rows, both pre-existing and appended."""
        reader = self.folder.spark.read.schema(self.schema)
        return reader.parquet(self.folder.path, recursiveFileLookup=True)


class SnapshotTable:
    """Table that is overwritten by writing a full snapshot to the next `version=N` folder.

    Readers see the latest committed version, so a failed write leaves the previous one readable.
    An instance deletes only the old versions it wrote itself. Reads are sorted by `order`.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        partition_by: Sequence[str] = (),
        order: Sequence[Column] = (),
    ):
        self.folder = folder
        self.schema = schema
        self.partition_by = partition_by
        self.order = order
        self._written: list[PublishedFolder] = []

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        version = max(self.folder.numbers("version"), default=0) + 1
        df = df.select(self.schema.names)
        self._written.append(
            _publish_version(self.folder, version, df, self.partition_by)
        )
        self.retire(_RETAINED_VERSIONS)

    def replace_if_changed(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, rolling back the new version if the data is unchanged."""
        if not self.folder.numbers("version"):
            self.replace(df)
            return
        previous_checksum = _compute_checksum(self.read())
        self.replace(df)
        if _compute_checksum(self.read()) == previous_checksum:
            self._written.pop().withdraw()

    def retire(self, num_retained: int = 1) -> None:
        """Delete the versions written by this instance, except the latest `num_retained`."""
        while len(self._written) > num_retained:
            self._written.pop(0).withdraw()

    def read(self) -> DataFrame:
        """Return the latest snapshot, or an empty DataFrame before the first write."""
        latest_paths = [
            f"version={version}" for version in self.folder.numbers("version")[-1:]
        ]
        df = read_folders(self.folder, latest_paths, self.schema)
        return df.orderBy(*self.order) if self.order else df


class DatePartitionedTable:
    """Date-partitioned table with dynamic partition overwrite semantics.

    Each write creates a `version=N` folder partitioned by date, and each date is read from the
    latest version containing it. Merge cost therefore scales with the affected partitions, not
    the table size. An instance deletes only the superseded partitions it wrote itself.
    """

    def __init__(self, folder: Folder, schema: StructType, date_column: str):
        self.folder = folder
        self.schema = schema
        self.date_column = date_column
        self._written: dict[str, list[PublishedFolder]] = {}

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return self.folder.numbers("version")

    def replace_dates(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the date partitions in `df`, committing as `version` (default: the next)."""
        latest = max(self.versions(), default=None)
        if version is None:
            version = (latest or 0) + 1
        elif latest is not None and version <= latest:
            raise ValueError(f"version {version} does not follow version {latest}")
        df = df.select(self.schema.names)
        version_folder = _publish_version(self.folder, version, df, [self.date_column])
        for date in version_folder.labels(self.date_column):
            self._written.setdefault(date, []).append(
                version_folder / f"{self.date_column}={date}"
            )
        self.retire(_RETAINED_VERSIONS)

    def retire(self, num_retained: int = 1) -> None:
        """Delete this instance's versions of each partition, except the latest `num_retained`."""
        for partition_versions in self._written.values():
            while len(partition_versions) > num_retained:
                partition_versions.pop(0).withdraw()

    def read(self) -> DataFrame:
        """Read the latest version of every date partition."""
        return read_folders(self.folder, self._current_folders().values(), self.schema)

    def read_dates_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions whose dates appear in `df`."""
        path_by_date = self._current_folders()
        dates_df = df.select(col(self.date_column).cast("string")).distinct()
        affected_dates = (
            [date for (date,) in dates_df.collect()] if path_by_date else []
        )
        paths = [path_by_date[date] for date in affected_dates if date in path_by_date]
        return read_folders(self.folder, paths, self.schema)

    def _current_folders(self) -> dict[str, str]:
        return {
            date: f"version={version}/{self.date_column}={date}"
            for version in self.versions()
            for date in (self.folder / f"version={version}").labels(self.date_column)
        }


def write_once(df: DataFrame, folder: Folder, name: str) -> bool:
    """Atomically write `df` to `folder / name` unless it exists. Return whether it was written."""
    if (folder / name).exists():
        return False
    folder.publish(name, to_ntz_timestamps(df).write.parquet)
    return True


def save_snapshot(
    df: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the `SnapshotTable` in `folder` with `df` and read it back."""
    table = SnapshotTable(folder, df.schema, partition_by)
    table.replace_if_changed(df)
    return table.read()


def _compute_checksum(df: DataFrame) -> tuple:
    """Return an order-independent checksum: the row count and the sum of row hashes."""
    null_flags = (df[name].isNull() for name in df.columns)
    row_hash = xxhash64(*df.columns, *null_flags).cast("decimal(38,0)")
    return tuple(df.agg(count("*"), F.sum(row_hash)).first())


def _publish_version(
    folder: Folder, version: int, df: DataFrame, partition_by: Sequence[str]
) -> PublishedFolder:
    writer = to_ntz_timestamps(df).write.partitionBy(list(partition_by))
    return folder.publish(f"version={version}", writer.parquet)


def read_folders(root: Folder, paths: Collection[str], schema: StructType) -> DataFrame:
    """Read `paths` relative to `root`, including any partition columns listed in `schema`."""
    if not paths:
        return create_empty_df(root.spark, schema)
    reader = root.spark.read.schema(schema).option("basePath", root.path)
    return reader.parquet(*(f"{root.path}/{path}" for path in paths)).select(
        schema.names
    )
