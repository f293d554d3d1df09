"""Production plans and recommendations based on each shop's winning forecast."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stitchcast.operators import planning
from stitchcast.operators.sales_reports import list_top_categories, sales_spans
from stitchcast.operators.series import build_seasonal_profile
from stitchcast.plans import forecast_refresh
from stitchcast.queries.inputs import Inputs, open_store
from stitchcast.settings import AS_OF


def production_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's conservative, central and optimistic production volumes."""
    return planning.forecast_outlook(Inputs(spark, data_dir).winning()).selectExpr(
        "shop_id",
        "run_id",
        "model_name",
        "n_days",
        "conservative",
        "central",
        "optimistic",
        "daily_mean",
    )


def weekly_production_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three production scenarios per shop and week."""
    return planning.weekly_scenarios(Inputs(spark, data_dir).winning())


def peak_week_and_launch_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's highest- and lowest-demand forecast weeks and best launch weekday."""
    return planning.forecast_outlook(Inputs(spark, data_dir).winning()).selectExpr(
        "shop_id",
        "peak_week",
        "peak_units",
        "low_week",
        "low_week_units",
        "launch_weekday",
        "launch_mean",
    )


def demand_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag overproduction risk or opportunity where forecasts deviate from the historical mean."""
    inputs = Inputs(spark, data_dir)
    outlook = planning.forecast_outlook(inputs.winning())
    return planning.with_demand_signal(outlook, sales_spans(inputs.sales())).selectExpr(
        "shop_id", "daily_mean AS forecast_mean", "history_mean", "change_pct", "signal"
    )


def production_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prioritized shop recommendations: volume, peak week, launch day, categories, risks."""
    inputs = Inputs(spark, data_dir)
    sales = inputs.sales("category")
    outlook = planning.forecast_outlook(inputs.winning())
    signals = planning.with_demand_signal(outlook, sales_spans(sales))
    return planning.recommend(signals, list_top_categories(sales))


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each shop's daily actuals and winning forecast, with intervals, into one timeline."""
    inputs = Inputs(spark, data_dir)
    return planning.timeline(inputs.daily(), inputs.winning())


def refresh_stale_forecasts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Keep fresh winning forecasts and generate seasonal-transfer forecasts for all other shops."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, store_dir)
    run_tables = inputs["training_runs"], inputs["stored_forecasts"]
    forecast_refresh.promote_winning_forecasts(store, *run_tables)
    profiles = build_seasonal_profile(inputs.daily())
    forecast_refresh.refresh_forecasts(
        store, profiles, inputs["shops"], inputs["seasonal_priors"], as_of=as_of
    )
    return forecast_refresh.get_fresh_forecasts(store, as_of).drop("issued_at")
