"""Replay stored rows as a stream, one batch at a time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, unix_micros

from tapeline.functions.clock import DAY, period_number, to_ntz_timestamps
from tapeline.sources.files import stream_files
from tapeline.storage import Folder


class Replay:
    """Rows split once into numbered `delivery` partitions, then released to a stream in order.

    A partition is released by renaming its folder, so the stream reads it in a single micro-batch.
    Reopening a replay on the same folder resumes with the pending partitions.
    """

    def __init__(self, df: DataFrame, delivery_expr: Column, folder: Folder):
        self._schema = df.schema
        self._held = folder / "held"
        self._released = (folder / "released").create()
        if not self._held.exists():
            staged_df = to_ntz_timestamps(df.withColumn("delivery", delivery_expr))
            folder.publish("held", staged_df.write.partitionBy("delivery").parquet)

    @classmethod
    def by_date(cls, df: DataFrame, time_column: str, folder: Folder) -> "Replay":
        """Create a replay with one partition per UTC date, numbered by days since the epoch."""
        return cls(df, period_number(time_column, DAY), folder)

    @classmethod
    def by_ranges(
        cls, df: DataFrame, time_column: str, num_ranges: int, folder: Folder
    ) -> "Replay":
        """Create a replay that is range-partitioned on `time_column` into `num_ranges` partitions.

        Each holds roughly the same number of distinct timestamps. There are fewer partitions only
        if `df` has fewer than `num_ranges` distinct timestamps.
        """
        micros = unix_micros(time_column)
        quantiles = [i / num_ranges for i in range(1, num_ranges)]
        distinct_times = df.select(time_column).distinct()
        bounds = (
            distinct_times.agg(percentile_approx(micros, quantiles)).first()[0] or []
        )
        return cls(
            df, sum(((micros > bound).cast("int") for bound in bounds), lit(0)), folder
        )

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads partitions as they are released."""
        released = self._released
        return stream_files(
            released.spark, released.path, self._schema, recursiveFileLookup=True
        )

    def pending(self) -> list[int]:
        """Return the delivery IDs of the unreleased partitions."""
        return self._held.numbers("delivery")

    def release(self, delivery_id: int) -> None:
        """Move one partition into the stream's input folder."""
        partition = f"delivery={delivery_id}"
        (self._held / partition).move_to(self._released / partition)
