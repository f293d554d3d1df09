"""Streaming job for donor purchases."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stitchcast.operators.calibration import donor_indices, donor_series
from stitchcast.sources.store import Store
from stitchcast.streaming.sink import write_stream_to_store

_DAY_KEYS = ["purchase_day"]


def start_donor_indices_stream(
    purchases_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert ``donor_days`` and recompute ``donor_indices`` from it in one atomic commit.

    Each micro-batch's counts are added to the stored totals. There is only one row per calendar
    day, too few to justify a state store on every shuffle partition.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        increments_df = donor_series(batch_df)
        stored_df = store.read("donor_days", like=increments_df)
        totals_df = increments_df.join(
            stored_df.withColumnRenamed("units", "earlier"), _DAY_KEYS, "left"
        ).selectExpr(*_DAY_KEYS, "units + coalesce(earlier, 0) AS units")
        with store.batch(label) as batch:
            upserted_df = batch.upsert("donor_days", totals_df, _DAY_KEYS)
            all_days_df = upserted_df.unionByName(
                stored_df.join(upserted_df, _DAY_KEYS, "left_anti")
            )
            batch.replace("donor_indices", donor_indices(all_days_df))

    return write_stream_to_store(
        purchases_df, store, "donor_indices", process_batch, every
    )
