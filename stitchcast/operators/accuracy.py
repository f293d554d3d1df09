"""Evaluate stored forecasts against actual sales."""

from pyspark.sql import DataFrame

from stitchcast.functions import scores
from stitchcast.functions.arithmetic import round_half_up
from stitchcast.functions.expressions import exprs, over
from stitchcast.operators.runs import run_join_keys
from stitchcast.partitioning import prevent_broadcast
from stitchcast.settings import HORIZON_DAYS, SHOP

_RUN_MODEL_KEYS = ("run_id", "model_name", "shop_id")


def with_actuals(
    runs: DataFrame,
    forecasts: DataFrame,
    daily_series: DataFrame,
    naive_lag: int = HORIZON_DAYS,
) -> DataFrame:
    """Join the forecasts of logged runs to each shop's gap-free daily series.

    Adds the ``actual`` units and the ``naive`` baseline, which is the units ``naive_lag`` days
    earlier. Forecast days without actuals are dropped.
    """
    actuals = daily_series.selectExpr(
        "shop_id",
        "sale_day AS forecast_day",
        "units AS actual",
        f"lag(units, {naive_lag}, 0) {over(SHOP, 'sale_day')} AS naive",
    )
    return (
        forecasts.filter("units IS NOT NULL")
        .join(runs.selectExpr("shop_id", "run_id"), run_join_keys(forecasts))
        .join(prevent_broadcast(actuals), ["shop_id", "forecast_day"])
    )


def score_forecasts(forecasts_with_actuals: DataFrame) -> DataFrame:
    """Compute error metrics and count actuals within the forecast interval, per run and model."""
    return forecasts_with_actuals.groupBy(*_RUN_MODEL_KEYS).agg(
        *exprs(
            "count(*) AS n_scored",
            *scores.error_aggregates(predicted="units"),
            "count_if(actual BETWEEN low_units AND high_units) AS n_in_band",
        )
    )


def reevaluate_models(forecasts_with_actuals: DataFrame) -> DataFrame:
    """Compare each run's models with the naive baseline on actual sales and reselect the best.

    As in training, models are selected by MAPE while improvement is measured by absolute error, so
    the best model can still miss the improvement goal.
    """
    metrics = forecasts_with_actuals.groupBy(*_RUN_MODEL_KEYS).agg(
        *exprs(
            *scores.error_aggregates(predicted="units"),
            "avg(abs(actual - naive)) AS baseline_mae",
            "sum(abs(actual - units)) AS model_error",
            "sum(abs(actual - naive)) AS naive_error",
        )
    )
    order_by = f"{round_half_up('mape', 2)}, {scores.model_preference('model_name')}, model_name"
    return metrics.selectExpr(
        *_RUN_MODEL_KEYS,
        "mae",
        "mape",
        "baseline_mae",
        f"{scores.improvement_pct('double(model_error)', 'naive_error')} AS improvement_pct",
        f"{scores.meets_goal('model_error', 'naive_error')} AS meets_goal",
        f"row_number() {over(['shop_id', 'run_id'], order_by)} = 1 AS is_winner",
    )


def compare_actuals_to_band(
    daily_totals: DataFrame, best_forecasts: DataFrame
) -> DataFrame:
    """Classify each day's sales as ``above``, ``below`` or ``within`` the forecast interval."""
    actuals = daily_totals.selectExpr(
        "shop_id", "sale_day AS forecast_day", "units AS actual"
    )
    return actuals.join(best_forecasts, ["shop_id", "forecast_day"]).selectExpr(
        *actuals.columns,
        "units AS forecast_units",
        """CASE WHEN actual > high_units THEN 'above'
                WHEN actual < low_units THEN 'below'
                ELSE 'within' END AS verdict""",
    )
