"""Shop-level and category-level forecast queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from stitchcast.models import forest, sarima, transfer, trend
from stitchcast.models.baseline import score_baseline
from stitchcast.models.holdout import model_eligibility, trial_days
from stitchcast.models.smoothing import forecast_by_smoothing
from stitchcast.models.tree_training import Forest
from stitchcast.operators.calibration import calibrate
from stitchcast.operators.factors import with_shared_factors
from stitchcast.operators.features import MODEL_INPUTS
from stitchcast.operators.sales_reports import sales_spans
from stitchcast.operators.series import (
    PACKED_COLUMNS,
    pack_series,
    build_seasonal_profile,
)
from stitchcast.plans import training
from stitchcast.plans.category_forecasts import (
    category_forecast_report,
    publish_category_forecasts,
)
from stitchcast.plans.pilot import run_pilot
from stitchcast.queries.inputs import Inputs, open_store, resolve_run_id
from stitchcast.scratch import materialize
from stitchcast.settings import AS_OF, SHOP, SHOP_CATEGORY
from stitchcast.sources.store import Store


def training_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which models each shop has enough history for, and its train/holdout split."""
    inputs = Inputs(spark, data_dir)
    spans = (
        inputs["shops"]
        .select("shop_id")
        .join(sales_spans(inputs.sales()), "shop_id", "left")
    )
    return model_eligibility(spans.fillna(0, ["n_days"]))


def naive_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for each shop's naive baseline forecast."""
    return score_baseline(pack_series(Inputs(spark, data_dir).daily()))


def transfer_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each shop's next 30 days from its saved seasonal factors, scaled to its sales."""
    inputs = Inputs(spark, data_dir)
    return transfer.forecast_by_transfer(
        inputs.with_shop_factors(build_seasonal_profile(inputs.daily()))
    )


def transfer_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the fit of the :func:`transfer_forecast` model on each shop's last 30 days."""
    inputs = Inputs(spark, data_dir)
    return transfer.backtest_transfer(
        inputs.with_shop_factors(build_seasonal_profile(inputs.daily()))
    )


def category_forecast_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each shop's categories by 30-day forecast demand, using the default factors."""
    inputs = Inputs(spark, data_dir)
    profiles = with_shared_factors(
        inputs.category_profiles(), inputs["seasonal_priors"]
    )
    return transfer.rank_category_forecasts(
        transfer.forecast_by_transfer(profiles, SHOP_CATEGORY)
    )


def category_transfer_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days per category, with intervals, using calibrated donor seasonality."""
    inputs = Inputs(spark, data_dir)
    profiles = calibrate(
        inputs.category_profiles(), inputs.donor(), inputs["seasonal_priors"]
    )
    return transfer.forecast_by_transfer(profiles, SHOP_CATEGORY)


def category_production_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units to produce per shop, category and forecast week."""
    return transfer.plan_weeks(category_transfer_forecast(spark, data_dir))


def production_plan_pilot(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    first_monday: date = date(2025, 11, 17),
    n_weeks: int = 4,
) -> DataFrame:
    """Backtest weekly plans using the sales known each Monday; report surplus and shortfall."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, store_dir)
    tables = inputs["shop_sales"], inputs.donor(), inputs["seasonal_priors"]
    run_pilot(store, *tables, first_monday=first_monday, n_weeks=n_weeks)
    return store.read("pilot_weeks")


def category_fitted_forecast(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Forecast each category's holdout and next 30 days, with intervals, by SARIMA or smoothing."""
    store = open_store(spark, store_dir)
    publish_category_forecasts(store, Inputs(spark, data_dir)["shop_sales"])
    return category_forecast_report(store)


def holt_winters_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each shop's next 30 days with Holt-Winters, which needs only a week of history."""
    return forecast_by_smoothing(pack_series(Inputs(spark, data_dir).daily()))


def sarima_forecast(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Forecast each shop's holdout and next 30 days with SARIMA; write fits to ``sarima_fits``."""
    trials = sarima.sarima_trials(pack_series(Inputs(spark, data_dir).daily()))
    recorded_trials = training.record_fits(
        open_store(spark, store_dir), "sarima_fits", trials
    )
    return trial_days(recorded_trials, SHOP, "is_fallback")


def sarima_fit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, coefficients and AIC of each shop's holdout and final SARIMA fits."""
    return sarima.sarima_trials(
        pack_series(Inputs(spark, data_dir).daily())
    ).selectExpr(
        "shop_id",
        "phase",
        "n_days",
        "fit_status",
        "error AS reason",
        *sarima.COEFFICIENTS,
        "aic",
        "iterations",
    )


def category_sarima_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SARIMA coefficients and diagnostics per category.

    Categories with less than 14 weeks of history fall back to exponential smoothing.
    """
    profiles = Inputs(spark, data_dir).category_profiles()
    return sarima.diagnose_fits(profiles.select(*SHOP_CATEGORY, *PACKED_COLUMNS))


def trend_seasonal_forecast(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Forecast each shop's holdout and next 30 days as trend times weekday factor.

    Fits are written to ``trend_fits``.
    """
    trials = trend.trend_trials(pack_series(Inputs(spark, data_dir).daily()))
    predictions = trial_days(
        training.record_fits(open_store(spark, store_dir), "trend_fits", trials),
        SHOP,
        f"{trend.trend_at('step')} AS trend",
        f"{trend.weekly_factor_at('step')} AS weekly_factor",
    )
    return predictions.selectExpr("* EXCEPT (predicted)", "predicted")


def _with_default_factors(inputs: Inputs) -> DataFrame:
    return with_shared_factors(pack_series(inputs.daily()), inputs["seasonal_priors"])


def forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each shop's holdout days from their stored features with a random forest.

    The features include the predicted day, so target leakage makes the errors optimistic;
    use :func:`forest_recursive_forecast` for an out-of-sample evaluation.
    """
    return forest.predict_holdout(_with_default_factors(Inputs(spark, data_dir)))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the daily features by importance in the :func:`forest_holdout` model."""
    return forest.rank_features(_with_default_factors(Inputs(spark, data_dir)))


def forest_recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each shop's holdout and next 30 days recursively with a random forest."""
    inputs = Inputs(spark, data_dir)
    series = materialize(inputs.with_shop_factors(pack_series(inputs.daily())))
    return trial_days(forest.run_forest(series).trials)


def _train(inputs: Inputs, store: Store, run_id: int, as_of: datetime) -> None:
    tables = inputs.daily(), inputs.donor(), inputs["seasonal_priors"]
    training.train_models(
        store, *tables, run_id=run_id, as_of=as_of, shops=inputs["shops"]
    )


def train_and_publish(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_id: int | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Train three models per shop on the ledger, publish the run and report per-model metrics."""
    store = open_store(spark, store_dir)
    run_id = resolve_run_id(store_dir, run_id)
    _train(Inputs(spark, data_dir), store, run_id, as_of)
    return training.training_report(store, run_id).selectExpr(
        "shop_id",
        "model_name",
        "n_days",
        "double(baseline_mae) AS baseline_mae",
        "status",
        "double(mae) AS mae",
        "double(mape) AS mape",
        "r2",
        "improvement_pct",
        "meets_goal",
        "forecast_units",
        "is_winner",
    )


def published_forest_importance(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_id: int | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rank features by importance in the random forest from :func:`train_and_publish`.

    If the run is already in the store, its results are read without retraining.
    """
    store = open_store(spark, store_dir)
    run_id = resolve_run_id(store_dir, run_id)
    try:
        _train(Inputs(spark, data_dir), store, run_id, as_of)
    except training.NoSalesError:
        return Forest().rank_inputs(spark, MODEL_INPUTS)
    return training.importance_report(store, run_id)


def all_model_contest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare each shop's fitted, seasonal-transfer, ensemble and naive models on one holdout."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, store_dir)
    tables = inputs.daily(), inputs.donor(), inputs["seasonal_priors"]
    training.hold_open_contest(store, *tables, shops=inputs["shops"])
    return store.read("model_comparison")
