"""Streaming job for training runs."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stitchcast.functions.expressions import exprs
from stitchcast.settings import SHOP
from stitchcast.sources.store import Store
from stitchcast.streaming.sink import write_stream_to_store


def start_latest_runs_stream(
    runs_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert each shop's latest run and run count into ``latest_runs``.

    The streaming state is one row per shop.
    """
    run_struct = "struct(run_id, run_at, winner, n_days, baseline_mape)"
    latest_df = (
        runs_df.groupBy(*SHOP)
        .agg(
            *exprs(
                f"max_by({run_struct}, struct(run_at, run_id)) AS latest",
                "count(*) AS n_runs",
            )
        )
        .selectExpr("shop_id", "latest.*", "n_runs")
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with store.batch(label) as batch:
            batch.upsert("latest_runs", batch_df, SHOP)

    return write_stream_to_store(latest_df, store, "latest_runs", process_batch, every)
