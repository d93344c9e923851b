"""Idempotent merges of new rows into stored tables."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, unix_micros
from pyspark.sql.types import StructType

from tapeline.functions.clock import timestamp_literal, utc_date
from tapeline.operators.bars import MERGEABLE_METRICS, merge_bars, minute_bars
from tapeline.operators.revisions import (
    STORED_METRICS_SCHEMA,
    get_latest_revisions,
    upsert_windows,
)
from tapeline.operators.ticks import filter_priced_ticks
from tapeline.sinks.parquet import DatePartitionedTable, SnapshotTable, read_folders
from tapeline.sources.schemas import TABLE_SCHEMAS
from tapeline.storage import Folder, materialize, create_empty_df


class WindowStore:
    """Metrics table with one row per window, partitioned by window start date."""

    def __init__(self, folder: Folder):
        schema = StructType(list(STORED_METRICS_SCHEMA)).add("origin", "string")
        self._table = DatePartitionedTable(
            folder, schema.add("window_date", "date"), "window_date"
        )

    def seed(self, revisions: DataFrame) -> None:
        """Initialize the store with each window's latest revision. No-op if already initialized."""
        if not self._table.versions():
            latest_df = get_latest_revisions(revisions).withColumn(
                "origin", lit("kept")
            )
            self._table.replace_dates(self._dated(latest_df))

    def upsert(self, windows: DataFrame) -> None:
        """Atomically update matching windows and insert new ones."""
        updates_df = materialize(self._dated(windows))
        self._table.replace_dates(
            upsert_windows(self._table.read_dates_of(updates_df), updates_df)
        )

    def read(self) -> DataFrame:
        """Return all windows. `origin` is each row's outcome in its partition's last merge."""
        return self._table.read().drop("window_date")

    @staticmethod
    def _dated(windows: DataFrame) -> DataFrame:
        return windows.withColumn("window_date", utc_date("window_start"))


class BarStore:
    """Minute bars maintained by incremental daily loads, including late-arriving ticks.

    Each bar stores its sums and the positions of its first and last ticks, so a load needs only
    its own ticks and the bars in the affected date partitions.
    """

    def __init__(self, folder: Folder):
        empty_df = create_empty_df(folder.spark, TABLE_SCHEMAS["ticks"])
        self._table = DatePartitionedTable(
            folder, self._bars_by_load(empty_df).schema, "bar_date"
        )
        self._loads = folder / "_loads"

    def load(self, ticks: DataFrame) -> None:
        """Merge the ticks received since the last load, running one load per arrival date.

        A load's version number is its latest arrival time, so its bars and high-water mark are
        committed atomically. A partially loaded date is completed. If the archive has gained ticks
        at or before the high-water mark, raise `ValueError` without loading anything, as they
        cannot be distinguished from ticks that were already counted.
        """
        loaded_count = 0
        if versions := self._table.versions():
            total_count = ticks.count()
            ticks = ticks.filter(col("received_at") > timestamp_literal(versions[-1]))
            loaded_count = total_count - ticks.count()
            if loaded_count > max(
                (self._loads / f"through={versions[-1]}").numbers("ticks"), default=0
            ):
                raise ValueError(
                    "ticks were added to times that are loaded; start a new table"
                )

        by_date = ticks.groupBy(utc_date("received_at"))
        daily_stats = sorted(
            by_date.agg(unix_micros(F.max("received_at")), count("*")).collect()
        )
        writer = self._bars_by_load(ticks).write.partitionBy("last_load")
        staging = self._table.folder.publish(
            f"_staging-{uuid.uuid4().hex}", writer.parquet
        )
        try:
            staged_dates = staging.labels("last_load")
            for date, high_water_mark, tick_count in daily_stats:
                loaded_count += tick_count
                (
                    self._loads / f"through={high_water_mark}" / f"ticks={loaded_count}"
                ).create()
                partitions = [f"last_load={date}"] if str(date) in staged_dates else []
                self._fold_in(
                    read_folders(staging, partitions, self._table.schema),
                    high_water_mark,
                )
        finally:
            staging.withdraw()
            self._table.retire()

    def _fold_in(self, bars: DataFrame, version: int) -> None:
        # Completing a partially loaded date does not count as an additional load.
        is_same_load = (count("*") > 1) & (F.min("last_load") == F.max("last_load"))
        merged_df = merge_bars(
            self._table.read_dates_of(bars).unionByName(bars),
            (F.sum("load_count") - is_same_load.cast("long")).alias("load_count"),
            F.max("last_load").alias("last_load"),
            F.max("bar_date").alias("bar_date"),
        )
        self._table.replace_dates(merged_df, version)

    def read(self) -> DataFrame:
        """Return the current bars, each with its load count and last load date."""
        return self._table.read().select(
            "symbol",
            col("bar_start").alias("minute_start"),
            "open_price",
            "high_price",
            "low_price",
            "close_price",
            (col("price_sum") / col("tick_count")).alias("avg_price"),
            "tick_count",
            "load_count",
            "last_load",
        )

    @staticmethod
    def _bars_by_load(ticks: DataFrame) -> DataFrame:
        dated_ticks = ticks.withColumn("last_load", utc_date("received_at"))
        return minute_bars(dated_ticks, keys=["last_load"]).select(
            "symbol",
            "bar_start",
            *MERGEABLE_METRICS,
            lit(1).cast("long").alias("load_count"),
            "last_load",
            utc_date("bar_start").alias("bar_date"),
        )


class LatestQuoteStore:
    """Latest quote per symbol. An out-of-order tick never overwrites a newer quote."""

    _FIELDS = ("tick_id", "event_time", "price", "percent_change", "feed")

    def __init__(self, folder: Folder):
        schema = StructType(
            [TABLE_SCHEMAS["ticks"][name] for name in ("symbol", *self._FIELDS)]
        )
        self._table = SnapshotTable(folder, schema)

    def update(self, ticks: DataFrame) -> None:
        """Upsert each symbol's latest priced tick if it is newer than the stored quote."""
        candidates = self.read().unionByName(
            filter_priced_ticks(ticks).select("symbol", *self._FIELDS)
        )
        latest_quote = max_by(struct(*self._FIELDS), struct("event_time", "tick_id"))
        quotes = candidates.groupBy("symbol").agg(latest_quote.alias("quote"))
        self._table.replace(quotes.select("symbol", "quote.*"))

    def read(self) -> DataFrame:
        """Return the latest quote for each symbol."""
        return self._table.read()

    def retire(self) -> None:
        """Delete superseded snapshots written by this instance."""
        self._table.retire()
