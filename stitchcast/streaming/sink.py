"""Exactly-once sink for writing micro-batches to a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stitchcast.sources.store import Store

_MAX_PARTS = 200


def write_stream_to_store(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream in which ``process_batch(batch_df, label)`` commits one labeled store batch.

    The checkpoint is kept inside the store, so the two stay consistent. A failure between the
    commit and the checkpoint replays the micro-batch, which is detected by its label and skipped.
    Tables are compacted once they exceed ``_MAX_PARTS`` parts.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        label = f"{name} {batch_id}"
        if store.has_batch(label):
            # Stateful aggregations only commit their state when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, label)
            store.compact_crowded(_MAX_PARTS)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch_once)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
