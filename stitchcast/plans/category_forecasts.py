"""Fit a forecast per category. Each run overwrites the stored results for the shops it covers.

Tables: ``category_forecasts`` and their ``category_ranking``; ``category_holdouts`` and their
``category_errors``; and ``category_fit_notes`` for series not fitted with seasonal ARIMA.
"""

from functools import partial

from pyspark.sql import DataFrame

from stitchcast.functions.arithmetic import upper_bound, lower_bound
from stitchcast.functions.expressions import exprs
from stitchcast.functions.scores import error_aggregates
from stitchcast.models import smoothing
from stitchcast.models.holdout import trial_days
from stitchcast.models.sarima import fitted_trials
from stitchcast.models.transfer import rank_category_forecasts
from stitchcast.operators.ledger import deduplicate_sales
from stitchcast.operators.series import (
    aggregate_daily_units,
    pack_series,
    with_shop_span,
)
from stitchcast.scratch import materialize
from stitchcast.session import run_concurrently
from stitchcast.settings import SHOP, SHOP_CATEGORY
from stitchcast.sources.store import Store


def _build_fit_metadata(series: DataFrame, trials: DataFrame) -> DataFrame:
    fallback_fits = trials.filter("fallback_reason IS NOT NULL").selectExpr(
        *SHOP_CATEGORY, "phase", "method", "fallback_reason AS reason"
    )
    short_series = series.filter(f"n_days < {smoothing.MIN_DAYS}").selectExpr(
        *SHOP_CATEGORY, f"'under {smoothing.MIN_DAYS} days of history' AS reason"
    )
    return fallback_fits.unionByName(short_series, allowMissingColumns=True)


def publish_category_forecasts(store: Store, ledger: DataFrame) -> None:
    """Fit, evaluate and store category forecasts, extending each series to its shop's last day."""
    daily_units = with_shop_span(
        aggregate_daily_units(deduplicate_sales(ledger, "category"), SHOP_CATEGORY)
    )
    series = materialize(pack_series(daily_units, SHOP_CATEGORY, end="shop_last_day"))
    trials = materialize(fitted_trials(series))
    predictions = trial_days(trials, SHOP_CATEGORY, "method").selectExpr(
        "* EXCEPT (actual, predicted)",
        "actual",
        "predicted",
        f"{lower_bound('predicted')} AS low_units",
        f"{upper_bound('predicted')} AS high_units",
    )
    forecasts = predictions.filter("phase = 'future'")
    holdout = predictions.filter("phase = 'holdout'")
    errors = holdout.groupBy(*SHOP_CATEGORY, "method").agg(*exprs(*error_aggregates()))
    tables = {
        "category_forecasts": forecasts,
        "category_ranking": rank_category_forecasts(
            forecasts.selectExpr("*", "predicted AS units")
        ),
        "category_holdouts": holdout,
        "category_errors": errors,
        "category_fit_notes": _build_fit_metadata(series, trials),
    }
    with store.batch("category forecasts") as batch:
        writes = (
            partial(batch.upsert, *table, SHOP, renewed=series)
            for table in tables.items()
        )
        run_concurrently(store.spark, *writes)


def category_forecast_report(store: Store) -> DataFrame:
    """Return the stored daily holdout predictions and forecasts for every category."""
    return store.read("category_holdouts").unionByName(store.read("category_forecasts"))
