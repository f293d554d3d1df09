"""Queries for daily demand series and their features."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stitchcast.functions.expressions import literal
from stitchcast.operators import features, series
from stitchcast.operators.autocorrelation import autocorrelations
from stitchcast.operators.factors import describe_factors, with_shared_factors
from stitchcast.operators.ledger import with_revenue
from stitchcast.operators.series_reports import find_trends, paginate_history
from stitchcast.plans.sales_merge import merge_report, merge_sales
from stitchcast.queries.inputs import Inputs, open_store
from stitchcast.settings import SHOP_CATEGORY


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's gap-filled daily sales with cumulative revenue and calendar fields."""
    sales = with_revenue(Inputs(spark, data_dir).sales("product", "unit_price"))
    return series.build_daily_series(sales)


def category_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per shop and category, gap-filled through the shop's last sale date."""
    sales = with_revenue(
        Inputs(spark, data_dir).sales("category", "product", "unit_price")
    )
    totals = series.with_shop_span(series.daily_totals(sales, SHOP_CATEGORY))
    daily = series.fill_gaps(
        totals, SHOP_CATEGORY, series.DAILY_MEASURES, end="shop_last_day"
    )
    return series.with_running_revenue(daily, SHOP_CATEGORY)


def sales_history_page(
    spark: SparkSession, data_dir: str, limit: int = 500, offset: int = 0
) -> DataFrame:
    """Return a page of each shop's daily history, newest first, with the total day count."""
    return paginate_history(
        daily_series(spark, data_dir), limit=limit, offset=offset
    ).selectExpr(
        "shop_id",
        "sale_day",
        "position",
        *series.DAILY_MEASURES,
        "day_name",
        "is_weekend",
        "total_days",
    )


def merge_late_sales(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = datetime(2025, 12, 1),
) -> DataFrame:
    """Store the series as of ``cutoff``, merge late-arriving sales, and report the changes."""
    ledger = Inputs(spark, data_dir)["shop_sales"]
    store = open_store(spark, store_dir)
    before_cutoff = f"received_at < {literal(cutoff)}"
    merge_sales(store, ledger.filter(before_cutoff))
    merge_sales(store, ledger.filter(f"({before_cutoff}) IS NOT TRUE"))
    return merge_report(store, cutoff)


def daily_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 28 lag, rolling, seasonal, cyclical and trend features per shop and day."""
    inputs = Inputs(spark, data_dir)
    history = features.history_features(series.fill_gaps(inputs.daily()))
    return features.feature_matrix(
        with_shared_factors(history, inputs["seasonal_priors"])
    )


def causal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time history features for each day, using only data from earlier days."""
    history = features.history_features(
        series.fill_gaps(Inputs(spark, data_dir).daily())
    )
    return features.causal_features(history).drop("days_since_start", "trend")


def next_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 26 model inputs for the day after each shop's history ends."""
    inputs = Inputs(spark, data_dir)
    packed_series = inputs.with_shop_factors(series.pack_series(inputs.daily()))
    return features.next_day_features(packed_series).selectExpr(
        "shop_id", "forecast_day", *features.MODEL_INPUTS
    )


def series_autocorrelation(
    spark: SparkSession, data_dir: str, max_lag: int = 28
) -> DataFrame:
    """Compute the autocorrelations and partial autocorrelations of each shop's daily demand."""
    return autocorrelations(
        series.pack_series(Inputs(spark, data_dir).daily()), max_lag=max_lag
    )


def trend_insights(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each shop's peak weekday and month, and its trend direction over the last 30 days.

    Also writes the default factors displayed alongside these results to ``factor_list``.
    """
    inputs = Inputs(spark, data_dir)
    default_factors = describe_factors(inputs["seasonal_priors"].coalesce(1))
    with open_store(spark, store_dir).batch() as batch:
        batch.replace("factor_list", default_factors)
    return find_trends(series.build_seasonal_profile(inputs.daily()))
