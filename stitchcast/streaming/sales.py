"""Streaming jobs for the sales ledger.

Duplicate or late sales can arrive at any time, so processed IDs must be retained indefinitely.
They are kept in a store table to avoid unbounded streaming state on the executors.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stitchcast.functions.expressions import literal
from stitchcast.operators.accuracy import compare_actuals_to_band
from stitchcast.operators.ledger import (
    count_dropped_lines,
    deduplicate_sales,
    with_revenue,
)
from stitchcast.operators.series import daily_totals, aggregate_daily_units
from stitchcast.plans.sales_merge import SHOP_DAY, ingest_new_sales
from stitchcast.session import run_concurrently
from stitchcast.sources.store import Store
from stitchcast.streaming.sink import write_stream_to_store


def start_daily_totals_stream(
    ledger_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert ``daily_totals`` by shop and day, and log each batch's ``dropped_lines``."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        sales_df = deduplicate_sales(batch_df, "product", "unit_price")
        dropped_df = count_dropped_lines(batch_df).selectExpr(
            f"{literal(label)} AS label", "*"
        )
        with store.batch(label) as batch:

            def update_daily_totals() -> None:
                affected_df = ingest_new_sales(batch, "counted_sales", sales_df)
                batch.upsert(
                    "daily_totals", daily_totals(with_revenue(affected_df)), SHOP_DAY
                )

            run_concurrently(
                store.spark,
                update_daily_totals,
                partial(batch.append, "dropped_lines", dropped_df),
            )

    return write_stream_to_store(ledger_df, store, "daily_totals", process_batch, every)


def start_forecast_tracking_stream(
    ledger_df: DataFrame,
    winning_forecasts_df: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert ``forecast_verdicts`` by shop and day, updating them as late sales arrive.

    ``winning_forecasts_df`` is static. Sales it does not cover are also stored, so that totals are
    complete when the stream is restarted with newer forecasts.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with store.batch(label) as batch:
            affected_df = ingest_new_sales(
                batch, "tracked_sales", deduplicate_sales(batch_df)
            )
            verdicts_df = compare_actuals_to_band(
                aggregate_daily_units(affected_df), winning_forecasts_df
            )
            batch.upsert("forecast_verdicts", verdicts_df, ["shop_id", "forecast_day"])

    return write_stream_to_store(
        ledger_df, store, "forecast_verdicts", process_batch, every
    )
