"""Producer that converts quote provider responses into tick messages."""

import logging
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tapeline.operators.joins import join_lookup
from tapeline.operators.quotes import ACCEPTED, classify_responses, with_tick_message
from tapeline.operators.watchlists import get_watched_symbols
from tapeline.sources.topics import Topic
from tapeline.storage import materialize
from tapeline.streaming.group import StreamGroup

log = logging.getLogger(__name__)


def start_producer(
    streams: StreamGroup,
    responses: DataFrame,
    topic: Topic,
    watchlists: DataFrame | None = None,
) -> Counter[str]:
    """Start publishing a stream of responses, resuming from the checkpoint after a restart.

    The returned counter is kept up to date with the number of responses per outcome.
    """
    outcome_counts: Counter[str] = Counter()

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        label = streams.label("producer", batch_id)
        outcome_counts.update(publish_quotes(batch, topic, watchlists, label))

    streams.for_each_batch("producer", responses, "append", publish_batch)
    return outcome_counts


def publish_quotes(
    responses: DataFrame,
    topic: Topic,
    watchlists: DataFrame | None = None,
    label: str = "",
) -> dict[str, int]:
    """Publish valid responses as JSON ticks, preserving fetch order within each symbol.

    If `watchlists` is given, responses for other symbols are dropped as `unwatched`. Invalid
    responses never fail the job: the response count per outcome is logged and returned.
    """
    classified_df = classify_responses(responses)
    if watchlists is not None:
        watched_symbols = materialize(get_watched_symbols(watchlists))
        joined_df = join_lookup(
            classified_df, watched_symbols, ["symbol"], "left", "request_id"
        )
        unwatched_outcome = when(col("interval_seconds").isNull(), "unwatched")
        classified_df = joined_df.withColumn(
            "outcome", unwatched_outcome.otherwise(col("outcome"))
        )
    order_cols = ["fetched_at", "request_id"]
    messages = materialize(
        with_tick_message(classified_df).select(
            *order_cols, "outcome", "msg_key", "msg_value", "headers"
        )
    )
    topic.publish(messages.filter(col("outcome") == ACCEPTED), order_cols, label)

    outcome_counts = dict(messages.groupBy("outcome").count().collect())
    dropped_counts = {
        outcome: count
        for outcome, count in outcome_counts.items()
        if outcome != ACCEPTED
    }
    log.log(
        logging.WARNING if dropped_counts else logging.INFO,
        "published %d replies and dropped %d: %s",
        outcome_counts.get(ACCEPTED, 0),
        sum(dropped_counts.values()),
        dropped_counts,
    )
    return outcome_counts
