"""Random forest that predicts weekly category demand from lags and transferred seasonality."""

from pyspark.sql import DataFrame, SparkSession

from stitchcast.functions.arithmetic import upper_bound, lower_bound
from stitchcast.functions.expressions import UNBOUNDED_FRAME, literals
from stitchcast.models.tree_training import (
    Forest,
    ForestSettings,
    grow_forest,
    with_features,
)
from stitchcast.operators import weekly
from stitchcast.operators.factors import with_shared_factors
from stitchcast.scratch import materialize

_LAG_FEATURES = (
    "lag_1",
    "lag_2",
    "lag_3",
    "lag_4",
    "mean_2",
    "std_2",
    "mean_4",
    "std_4",
    "max_4",
)
_GROWTH_FEATURES = ("change", "change_ratio", "cum_units")
_TRANSFER_FEATURES = ("month_factor", "expected_units", "prior_ratio")
FEATURE_COLUMNS = (*_LAG_FEATURES, *_GROWTH_FEATURES, *_TRANSFER_FEATURES)

# Only features needed in the prediction output are also stored outside the feature vector.
_PASSTHROUGH_COLUMNS = (*weekly.PANEL_KEYS, "phase", "units", "lag_1", "expected_units")

_IS_TRAINING = "phase = 'training'"

# Features are unscaled unit counts, so many candidate splits are needed to separate large categories.
_SPLIT_CANDIDATES = 128


def build_model_dataset(
    sales: DataFrame, priors: DataFrame, holdout_weeks: int = 4, min_weeks: int = 14
) -> DataFrame:
    """Build ``training``, ``holdout`` and ``future`` rows for shops with at least ``min_weeks``.

    To avoid leakage, growth features are lagged one week and the local scale is computed from
    training weeks only.
    """
    weeks_left = f"datediff(max(week_start) {weekly.weekly_window_clause(UNBOUNDED_FRAME)}, week_start) div 7"
    phase = f"""CASE WHEN {weeks_left} = 0 THEN 'future'
        WHEN {weeks_left} <= {holdout_weeks} THEN 'holdout' ELSE 'training' END"""
    panel = (
        weekly.build_panel(sales, weekly.ACTIVE_DAYS, pad_weeks=1)
        .selectExpr(
            "*",
            f"{phase} AS phase",
            f"count(*) {weekly.weekly_window_clause(UNBOUNDED_FRAME)} AS span",
        )
        .filter(f"span > {min_weeks}")
    )
    seasonal_panel = weekly.with_transfer_features(
        with_shared_factors(panel, priors), _IS_TRAINING
    )
    weekly_features = weekly.with_lag_features(seasonal_panel).selectExpr(
        *weekly.PANEL_KEYS,
        "phase",
        "units",
        *_LAG_FEATURES,
        *(
            f"lag({name}, 1, 0) {weekly.weekly_window_clause()} AS {name}"
            for name in _GROWTH_FEATURES
        ),
        *_TRANSFER_FEATURES,
    )
    return materialize(
        with_features(weekly_features, FEATURE_COLUMNS).select(
            *_PASSTHROUGH_COLUMNS, "features"
        )
    )


def train(dataset: DataFrame, settings: ForestSettings = ForestSettings()) -> Forest:
    """Train a single random forest on the training weeks of all shops."""
    training = dataset.filter(_IS_TRAINING)
    return grow_forest(
        training,
        weekly.PANEL_KEYS,
        settings,
        labelCol="units",
        maxBins=_SPLIT_CANDIDATES,
    )


def predict(forest: Forest, dataset: DataFrame) -> DataFrame:
    """Return one-step-ahead predictions and forecast intervals for the holdout and future weeks."""
    return forest.transform(
        dataset.filter(f"NOT {_IS_TRAINING}"), "predicted"
    ).selectExpr(
        *weekly.PANEL_KEYS,
        "phase",
        "IF(phase = 'holdout', units, NULL) AS actual",
        "lag_1 AS naive",
        "expected_units",
        "predicted",
        f"{lower_bound('predicted')} AS low_units",
        f"{upper_bound('predicted')} AS high_units",
    )


def rank_inputs(spark: SparkSession, forest: Forest) -> DataFrame:
    """Rank features by importance; ``is_transfer`` flags the transferred seasonality features."""
    return forest.rank_inputs(spark, FEATURE_COLUMNS).selectExpr(
        "feature",
        f"feature IN ({literals(_TRANSFER_FEATURES)}) AS is_transfer",
        "* EXCEPT (feature)",
    )
