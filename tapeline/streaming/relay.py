"""Fan out one stream's micro-batches to multiple queries through a staging folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tapeline.sources.files import stream_files
from tapeline.storage import Folder, PublishedFolder

_BATCH_COLUMN = "relayed_batch"


class Relay:
    """Stages each batch in its own partition, retained until the slowest consumer has processed it."""

    def __init__(self, name: str, folder: Folder, schema: StructType):
        self._name = name
        self._folder = folder.create()
        self._schema = schema
        self._landed: dict[int, PublishedFolder] = {}
        self._confirmed: dict[str, int] = {}

    def land(self, batch: DataFrame, batch_id: int) -> None:
        """Stage a batch for the consumers, unless it is already staged."""
        partition_name = f"{_BATCH_COLUMN}={batch_id}"
        if not (self._folder / partition_name).exists():
            self._landed[batch_id] = self._folder.publish(
                partition_name, batch.write.parquet
            )

    def stream(self) -> DataFrame:
        """Stream the staged rows. Consumers report their latest batch ID as an observed metric."""
        schema = StructType(list(self._schema)).add(_BATCH_COLUMN, "long")
        # An already processed batch may be deleted while a consumer is listing the folder.
        stream_df = stream_files(
            self._folder.spark, self._folder.path, schema, ignoreMissingFiles=True
        )
        return stream_df.observe(
            self._name, F.max(_BATCH_COLUMN).alias(_BATCH_COLUMN)
        ).drop(_BATCH_COLUMN)

    def retire(self, consumers: Sequence[StreamingQuery]) -> None:
        """Delete the batches staged by this instance that all `consumers` have advanced past."""
        if len(self._landed) < 2 or not consumers:
            return
        min_processed_id = min(map(self._last_confirmed, consumers))
        for batch_id in [
            staged_id
            for staged_id in list(self._landed)
            if staged_id < min_processed_id
        ]:
            self._landed.pop(batch_id).withdraw()

    def _last_confirmed(self, consumer: StreamingQuery) -> int:
        for progress in consumer.recentProgress:
            metrics = progress.observedMetrics.get(self._name)
            if metrics and metrics[_BATCH_COLUMN] is not None:
                self._confirmed[consumer.id] = metrics[_BATCH_COLUMN]
        return self._confirmed.get(consumer.id, -1)
