"""Queries that run each streaming job over all available data in its input table.

Rerunning a query with the same ``store_dir`` processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from stitchcast.operators.series import DAILY_MEASURES
from stitchcast.queries.inputs import Inputs, open_store
from stitchcast.sources.tables import stream_table
from stitchcast.streaming.donor import start_donor_indices_stream
from stitchcast.streaming.runs import start_latest_runs_stream
from stitchcast.streaming.sales import (
    start_daily_totals_stream,
    start_forecast_tracking_stream,
)
from stitchcast.streaming.uploads import start_upload_stream


def stream_daily_totals(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain exact daily totals per shop, handling duplicate and late-arriving ledger rows."""
    store = open_store(spark, store_dir)
    start_daily_totals_stream(
        stream_table(spark, data_dir, "shop_sales"), store
    ).awaitTermination()
    return store.read("daily_totals")


def stream_forecast_tracking(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Check whether incoming daily sales fall within the band of each shop's winning forecast."""
    store = open_store(spark, store_dir)
    sales_stream = stream_table(spark, data_dir, "shop_sales")
    start_forecast_tracking_stream(
        sales_stream, Inputs(spark, data_dir).winning(), store
    ).awaitTermination()
    return store.read("forecast_verdicts")


def stream_latest_runs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain the latest training run per shop, handling out-of-order records."""
    store = open_store(spark, store_dir)
    start_latest_runs_stream(
        stream_table(spark, data_dir, "training_runs"), store
    ).awaitTermination()
    return store.read("latest_runs")


def stream_donor_indices(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update the donor's weekday and month seasonal indices as new purchases arrive."""
    store = open_store(spark, store_dir)
    start_donor_indices_stream(
        stream_table(spark, data_dir, "donor_purchases"), store
    ).awaitTermination()
    return store.read("donor_indices").drop("mean_units")


def stream_upload_etl(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Keep each shop's daily series in sync with its latest valid upload."""
    store = open_store(spark, store_dir)
    start_upload_stream(
        stream_table(spark, data_dir, "upload_files"), store
    ).awaitTermination()
    daily = store.read("daily_series")
    return daily.selectExpr("shop_id", "sale_day", "upload_id", *DAILY_MEASURES)
