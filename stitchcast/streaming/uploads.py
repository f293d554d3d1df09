"""Streaming job for uploaded files."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stitchcast.plans.upload_load import load_uploads
from stitchcast.sources.store import Store
from stitchcast.streaming.sink import write_stream_to_store


def start_upload_stream(
    uploads_df: DataFrame,
    store: Store,
    priors_df: DataFrame | None = None,
    every: str | None = None,
    clock: Callable[[], datetime] = datetime.now,
) -> StreamingQuery:
    """Ingest files as they arrive, using the same tables and rules as a batch load."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        load_uploads(store, batch_df, priors_df, label=label, loaded_at=clock())

    return write_stream_to_store(uploads_df, store, "uploads", process_batch, every)
