"""Weekly demand queries by shop and category, excluding rare categories."""

from pyspark.sql import DataFrame, SparkSession

from stitchcast.functions.dates import SEASONS
from stitchcast.models.weekly_trees import compare_tree_models, rank_weekly_models
from stitchcast.operators import weekly
from stitchcast.operators.factors import with_shared_factors
from stitchcast.operators.ledger import MONEY_COLUMNS, with_net_revenue
from stitchcast.operators.outliers import clip_outliers
from stitchcast.operators.retail_calendar import with_event_weeks
from stitchcast.plans.weekly_forest import publish_weekly_forest
from stitchcast.plans.weekly_load import (
    load_weekly_matrix,
    load_weekly_tables,
    weekly_report,
)
from stitchcast.queries.inputs import Inputs, open_store
from stitchcast.settings import SHOP_CATEGORY
from stitchcast.sources.store import Store


def _build_weekly_units(inputs: Inputs) -> DataFrame:
    return weekly.build_panel(inputs.sales("category")).drop("n_sales")


def weekly_category_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense shop-category-week panel with revenue, distinct counts and event flags."""
    inputs = Inputs(spark, data_dir)
    sales = with_net_revenue(
        inputs.sales("category", "product", "ship_state", *MONEY_COLUMNS)
    )
    panel = weekly.build_panel(
        sales, weekly.MONEY_MEASURES, weekly.DISTINCT_COUNT_COLUMNS
    )
    panel_with_week = weekly.with_week_calendar(panel).selectExpr(
        *panel.columns, "year_week"
    )
    return with_event_weeks(panel_with_week, inputs["event_calendar"])


def weekly_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags, rolling statistics and growth for every week of the panel."""
    return weekly.with_lag_features(_build_weekly_units(Inputs(spark, data_dir)))


def weekly_naive_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly errors of a naive previous-week forecast for each category."""
    return weekly.compute_naive_errors(_build_weekly_units(Inputs(spark, data_dir)))


def weekly_outlier_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel with outliers clipped to 2.5 interquartile ranges beyond the quartiles."""
    clipped = clip_outliers(_build_weekly_units(Inputs(spark, data_dir)), SHOP_CATEGORY)
    return clipped.withColumnRenamed("clipped_units", "smoothed_units")


def weekly_transfer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected units from seasonal priors and the prior week's actual-to-expected ratio."""
    inputs = Inputs(spark, data_dir)
    panel = weekly.build_panel(inputs.sales("category"), weekly.ACTIVE_DAYS)
    panel_with_factors = with_shared_factors(
        panel.drop("n_sales"), inputs["seasonal_priors"]
    )
    return weekly.with_transfer_features(panel_with_factors)


def weekly_model_matrix(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store the full weekly training matrix, and return its target, lags and one-hot columns."""
    store = open_store(spark, store_dir)
    load_weekly_matrix(store, Inputs(spark, data_dir)["shop_sales"])
    return store.read("weekly_matrix").selectExpr(
        *SHOP_CATEGORY,
        "week_start",
        "target",
        *(f"lag_{weeks}" for weeks in (1, 2, 3, 4)),
        "category_flags",
        *(f"is_{season}" for season in SEASONS),
    )


def weekly_tree_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each shop's holdout weeks one week ahead with a random forest and boosted trees."""
    inputs = Inputs(spark, data_dir)
    return compare_tree_models(
        with_event_weeks(_build_weekly_units(inputs), inputs["event_calendar"])
    )


def weekly_model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models from :func:`weekly_tree_models` against the naive baseline for each shop."""
    return rank_weekly_models(weekly_tree_models(spark, data_dir))


def _build_weekly_forest_store(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> Store:
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, store_dir)
    publish_weekly_forest(store, inputs["shop_sales"], inputs["seasonal_priors"])
    return store


def weekly_transfer_forest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Predict recent weeks and next week per category with a random forest using seasonal priors."""
    return _build_weekly_forest_store(spark, data_dir, store_dir).read(
        "weekly_forest_predictions"
    )


def weekly_forest_importance(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the feature importances of the :func:`weekly_transfer_forest` model."""
    return _build_weekly_forest_store(spark, data_dir, store_dir).read(
        "weekly_forest_importances"
    )


def weekly_category_etl(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store enriched sales, panel, matrix, naive errors and profiles; return a summary per shop."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, store_dir)
    load_weekly_tables(
        store, inputs["shop_sales"], inputs["shops"], inputs["event_calendar"]
    )
    return weekly_report(store)
