"""Random forest and gradient-boosted trees that predict weekly category demand one week ahead.

Both models are pooled across all shops. The label is weekly units divided by the series' recent
level, so one model fits categories of any size. That level is also the sample weight, since the
normalized label is less noisy for large categories.
"""

from functools import partial

from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame

from stitchcast.functions import dates, scores
from stitchcast.functions.expressions import (
    UNBOUNDED_FRAME,
    exprs,
    trailing_frame,
    named,
    over,
)
from stitchcast.models.tree_training import boost, grow_forest, with_features
from stitchcast.operators.weekly import PANEL_KEYS, weekly_window_clause
from stitchcast.partitioning import salted_lookup
from stitchcast.scratch import materialize
from stitchcast.session import run_concurrently
from stitchcast.settings import SHOP

# Early stopping ends boosting once validation error stops improving, long before maxIter.
_BOOSTING = {
    "maxIter": 1000,
    "validationTol": 1e-4,
    "maxDepth": 4,
    "stepSize": 0.2,
    "minInstancesPerNode": 10,
    "seed": 42,
}
_VALIDATE_EVERY_WEEKS = 5

# Added to a series' recent mean to keep the level positive for categories with no recent sales.
_MIN_LEVEL = 0.5


def with_category_means(df: DataFrame) -> DataFrame:
    """Target-encode each category with its mean training ``label``; supports high cardinality."""
    mean_expr = "round(avg(label), 9) AS mean_label"
    category_means = df.filter("is_training").groupBy("category").agg(*exprs(mean_expr))
    encoded = salted_lookup(df, category_means, ["category"], spread_by="shop_id")
    return encoded.selectExpr(*df.columns, "coalesce(mean_label, 1) AS category_mean")


def _build_model_dataset(
    panel: DataFrame, holdout_weeks: int, min_weeks: int
) -> DataFrame:
    history_exprs = {
        **{
            f"lag_{n}": f"lag(units, {n}) {weekly_window_clause()}"
            for n in (1, 2, 3, 4)
        },
        **{
            f"mean_{n}": f"avg(units) {weekly_window_clause(trailing_frame(n, 1))}"
            for n in (2, 4, 13)
        },
        "std_4": f"stddev_samp(units) {weekly_window_clause(trailing_frame(4, 1))}",
        "max_4": f"max(units) {weekly_window_clause(trailing_frame(4, 1))}",
        "mean_so_far": f"avg(units) {weekly_window_clause('UNBOUNDED PRECEDING AND 1 PRECEDING')}",
    }
    feature_exprs = {
        **{f"relative_{name}": f"{name} / level" for name in history_exprs},
        "log_level": "ln(level)",
        "weeks_known": "least(weeks_before, 26)",
        "month": "month(week_start)",
        "iso_week": "weekofyear(week_start)",
        "day_of_month": "day(week_start)",
        "is_resolution": dates.is_resolution("week_start"),
        "is_event_week": "has_event",
    }
    weekly_features = (
        panel.selectExpr(
            "*",
            *(f"coalesce({expr}, 0) AS {name}" for name, expr in history_exprs.items()),
            f"row_number() {weekly_window_clause()} - 1 AS weeks_before",
            f"count(*) {weekly_window_clause(UNBOUNDED_FRAME)} AS n_weeks",
        )
        .filter(f"n_weeks >= {min_weeks} AND weeks_before > 0")
        .selectExpr("*", f"mean_13 + {_MIN_LEVEL} AS level")
        .selectExpr(
            *PANEL_KEYS,
            *named(feature_exprs),
            "units AS actual",
            "lag_1 AS naive",
            "level",
            "units / level AS label",
            f"weeks_before < n_weeks - {holdout_weeks} AS is_training",
            f"weeks_before % {_VALIDATE_EVERY_WEEKS} = 0 AS is_validation",
        )
    )
    encoded = with_category_means(materialize(weekly_features))
    return with_features(encoded, [*feature_exprs, "category_mean"]).drop(
        *feature_exprs
    )


def _with_boosted_predictions(earlier: DataFrame, holdout: DataFrame) -> DataFrame:
    column_params = {"weightCol": "level", "validationIndicatorCol": "is_validation"}
    regressor = GBTRegressor(predictionCol="boosted", **column_params, **_BOOSTING)
    model = boost(regressor, earlier, PANEL_KEYS)
    return (
        model.transform(holdout) if model else holdout.selectExpr("*", "0D AS boosted")
    )


def compare_tree_models(
    panel: DataFrame, holdout_weeks: int = 4, min_weeks: int = 14
) -> DataFrame:
    """Train both models and predict the holdout weeks of each shop with at least ``min_weeks``.

    ``panel`` is a gap-free weekly panel with ``units`` and ``has_event``. A week's features never
    depend on its own units, and holdout weeks are excluded from training.
    """
    dataset = materialize(_build_model_dataset(panel, holdout_weeks, min_weeks))
    training = dataset.filter("is_training")
    holdout = dataset.filter("NOT is_training")
    forest, boosted_predictions = run_concurrently(
        panel.sparkSession,
        partial(grow_forest, training, PANEL_KEYS, weightCol="level"),
        partial(_with_boosted_predictions, training, holdout),
    )
    return (
        forest.transform(boosted_predictions, "forest")
        .selectExpr(
            "*",
            "stack(2, 'forest', forest, 'boosted', boosted) AS (model_name, multiple)",
        )
        .selectExpr(
            *PANEL_KEYS,
            "model_name",
            "actual",
            "naive",
            "greatest(0D, multiple * level) AS predicted",
        )
    )


def rank_weekly_models(predictions: DataFrame) -> DataFrame:
    """Score both models and the ``naive`` baseline per shop, and rank them by MAPE."""
    naive_flags = "IF(model_name = 'forest', array(false, true), array(false))"
    metrics = (
        predictions.selectExpr("*", f"explode({naive_flags}) AS is_naive")
        .selectExpr(
            "* EXCEPT (model_name, predicted)",
            "IF(is_naive, 'naive', model_name) AS model_name",
            "IF(is_naive, double(naive), predicted) AS predicted",
        )
        .groupBy("shop_id", "model_name")
        .agg(
            *exprs(
                "count(*) AS n_scored",
                *scores.error_aggregates(),
                "avg(abs(actual - naive)) AS naive_mae",
            )
        )
    )
    return metrics.selectExpr(
        "* EXCEPT (naive_mae)",
        f"{scores.improvement_pct('mae', 'naive_mae')} AS improvement_pct",
        f"{scores.meets_goal('mae', 'naive_mae')} AS meets_goal",
        f"row_number() {over(SHOP, 'mape, mae, model_name')} AS position",
    )
