"""Service that connects the live analytics to a deployment's broker and database."""

from pyspark.sql import DataFrame

from tapeline.operators.messages import decode_prices
from tapeline.operators.revisions import (
    DASHBOARD_ROWS,
    STORED_METRICS_SCHEMA,
    current_windows,
    latest_rows,
)
from tapeline.operators.windows import price_summary
from tapeline.sinks.jdbc import JdbcTable
from tapeline.sinks.revision_table import RevisionTable
from tapeline.sources.topics import FolderTopic, KafkaTopic, StartingOffsets, Topic
from tapeline.storage import Folder
from tapeline.streaming.group import StreamGroup
from tapeline.streaming.live import LiveOutputs, start_live_analytics

BROKER_SETTING = "spark.tapeline.kafka.servers"
DATABASE_SETTING = "spark.tapeline.jdbc.url"


class Service:
    """Resolves the topics and the metrics table from the Spark session config.

    - `spark.tapeline.kafka.servers`: bootstrap servers; if unset, topics are folders in `folder`
    - `spark.tapeline.kafka.option.*`: additional Kafka connector options
    - `spark.tapeline.topic.ticks`, `spark.tapeline.topic.metrics`: the names of the two topics
    - `spark.tapeline.jdbc.url`: the database URL; if unset, metrics go to a table in `folder`
    - `spark.tapeline.jdbc.table`: the name of the metrics table
    - `spark.tapeline.jdbc.option.*`: connection properties, such as `user` and `password`
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._settings = folder.spark.conf.getAll

    def tick_topic(self) -> Topic:
        """Return the topic that the producer writes to and the analytics consume."""
        return self._topic(
            self._settings.get("spark.tapeline.topic.ticks", "price-ticks")
        )

    def metrics_topic(self) -> Topic:
        """Return the topic for publishing updated metrics windows."""
        return self._topic(
            self._settings.get("spark.tapeline.topic.metrics", "price-metrics")
        )

    def metrics_table(self) -> RevisionTable | JdbcTable:
        """Return the table of metrics revisions that backs the dashboard."""
        url = self._settings.get(DATABASE_SETTING)
        if not url:
            return RevisionTable(self.folder / "metrics", STORED_METRICS_SCHEMA)
        table_name = self._settings.get("spark.tapeline.jdbc.table", "stock_aggregates")
        properties = self._settings_under("spark.tapeline.jdbc.option.")
        return JdbcTable(
            self.folder.spark, url, table_name, STORED_METRICS_SCHEMA, properties
        )

    def dashboard(self, all_revisions: bool = False) -> DataFrame:
        """Return the latest windows or stored revisions without a full scan of the metrics table."""
        table = self.metrics_table()
        if all_revisions and isinstance(table, JdbcTable):
            return latest_rows(table.latest_rows(DASHBOARD_ROWS))
        return (latest_rows if all_revisions else current_windows)(
            table.newest(DASHBOARD_ROWS)
        )

    def start(
        self,
        streams: StreamGroup,
        start: StartingOffsets = "latest",
        *,
        publish_metrics: bool = False,
        whole_boards: bool = False,
        console: bool = False,
    ) -> LiveOutputs:
        """Subscribe to the tick topic and start the live analytics on it.

        The service runs indefinitely, so by default all outputs evict state for closed windows.
        """
        return start_live_analytics(
            streams,
            self.tick_topic().stream(streams.progress, start),
            self.folder,
            metrics_table=self.metrics_table(),
            metrics_topic=self.metrics_topic() if publish_metrics else None,
            whole_boards=whole_boards,
            console=console,
        )

    def start_summary(
        self, streams: StreamGroup, start: StartingOffsets = "latest"
    ) -> None:
        """Subscribe to the tick topic and print only its 30-second price summary."""
        ticks = decode_prices(self.tick_topic().stream(streams.progress, start))
        streams.to_console("price_summary", price_summary(ticks))

    def _topic(self, name: str) -> Topic:
        servers = self._settings.get(BROKER_SETTING)
        if not servers:
            return FolderTopic(self.folder / "topics" / name)
        options = self._settings_under("spark.tapeline.kafka.option.")
        return KafkaTopic(self.folder.spark, servers, name, options)

    def _settings_under(self, prefix: str) -> dict[str, str]:
        return {
            key.removeprefix(prefix): value
            for key, value in self._settings.items()
            if key.startswith(prefix)
        }
