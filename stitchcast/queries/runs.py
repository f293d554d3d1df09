"""Queries for training run history, ensemble forecasts and forecast accuracy."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stitchcast.functions.expressions import literal
from stitchcast.models.ensemble import blend_by_error, fit_blend_weights
from stitchcast.operators import accuracy, runs
from stitchcast.operators.series import fill_gaps
from stitchcast.plans.run_records import publication_report, publish_runs
from stitchcast.queries.inputs import Inputs, open_store
from stitchcast.settings import AS_OF, CONTEST_MODELS


def _read_run_tables(inputs: Inputs) -> tuple[DataFrame, DataFrame, DataFrame]:
    return inputs["training_runs"], inputs["model_metrics"], inputs["stored_forecasts"]


def _get_forecasts_with_actuals(inputs: Inputs) -> DataFrame:
    daily = fill_gaps(inputs.daily())
    return accuracy.with_actuals(
        inputs["training_runs"], inputs["stored_forecasts"], daily
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models in each shop's latest run and compare them with the naive baseline."""
    inputs = Inputs(spark, data_dir)
    return runs.leaderboard(inputs["training_runs"], inputs["model_metrics"])


def run_history(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return each shop's most recent training runs with the winning model's error metrics."""
    inputs = Inputs(spark, data_dir)
    return runs.get_recent_runs(inputs["training_runs"], inputs["model_metrics"], limit)


def active_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model to show each shop, with a fallback if the winner is hidden or missing."""
    inputs = Inputs(spark, data_dir)
    return runs.resolve_active_models(inputs["shops"], *_read_run_tables(inputs))


def forecast_listing(
    spark: SparkSession,
    data_dir: str,
    models: tuple[str, ...] = CONTEST_MODELS,
    days: int = 14,
) -> DataFrame:
    """List each shop's latest forecasts up to ``days`` ahead, with the winner and improvement."""
    return runs.list_forecasts(*_read_run_tables(Inputs(spark, data_dir)), models, days)


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast totals per model for each shop's latest run."""
    inputs = Inputs(spark, data_dir)
    return runs.summarize_forecasts(inputs["training_runs"], inputs["stored_forecasts"])


def freshness_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report whether each shop's models and sales data are fresh, stale or missing."""
    inputs = Inputs(spark, data_dir)
    return runs.check_freshness(
        inputs["shops"], inputs["training_runs"], inputs.sales(), as_of
    )


def ensemble_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the forecasts from each shop's latest run using inverse-error weights."""
    training_runs, metrics, forecasts = _read_run_tables(Inputs(spark, data_dir))
    return blend_by_error(runs.latest_runs(training_runs), metrics, forecasts)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for each stored forecast against actual sales."""
    return accuracy.score_forecasts(
        _get_forecasts_with_actuals(Inputs(spark, data_dir))
    )


def realized_model_contest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's best model on actual sales and each model's improvement over the baseline."""
    return accuracy.reevaluate_models(
        _get_forecasts_with_actuals(Inputs(spark, data_dir))
    )


def optimal_ensemble_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ensemble weights that best match actual sales for each past run."""
    inputs = Inputs(spark, data_dir)
    return fit_blend_weights(
        _get_forecasts_with_actuals(inputs), inputs["stored_forecasts"]
    )


def publish_run_records(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = datetime(2025, 11, 1),
) -> DataFrame:
    """Publish runs before ``cutoff``, then all remaining records, and return a per-shop report."""
    run_tables = _read_run_tables(Inputs(spark, data_dir))
    store = open_store(spark, store_dir)
    early_run_ids = run_tables[0].filter(f"run_at < {literal(cutoff)}").select("run_id")
    for join_type in ("left_semi", "left_anti"):
        publish_runs(
            store, *(df.join(early_run_ids, "run_id", join_type) for df in run_tables)
        )
    return publication_report(store)
