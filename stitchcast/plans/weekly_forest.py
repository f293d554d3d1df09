"""Train, evaluate and save the weekly random forest. A rerun replaces all outputs atomically.

Tables: ``weekly_forest`` (the saved model's path), ``weekly_forest_predictions``,
``weekly_forest_errors`` and ``weekly_forest_importances``.
"""

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame

from stitchcast.functions.expressions import exprs, literal
from stitchcast.functions.scores import error_aggregates
from stitchcast.models import weekly_transfer
from stitchcast.models.tree_training import Forest, ForestSettings
from stitchcast.operators.ledger import deduplicate_sales
from stitchcast.sources.store import Store


def publish_weekly_forest(
    store: Store,
    ledger: DataFrame,
    priors: DataFrame,
    settings: ForestSettings = ForestSettings(),
) -> None:
    """Save the model, predictions, feature importances, and per-shop forest and naive errors."""
    dataset = weekly_transfer.build_model_dataset(
        deduplicate_sales(ledger, "category"), priors
    )
    forest = weekly_transfer.train(dataset, settings)
    with store.batch("weekly forest") as batch:
        model_dir = f"_models/{batch.id}"
        model_location = store.spark.sql(f"SELECT {literal(model_dir)} AS folder")
        if forest.model:
            forest.model.save(f"{store.root}/{model_dir}")
        batch.replace(
            "weekly_forest", model_location if forest.model else model_location.limit(0)
        )
        batch.replace(
            "weekly_forest_importances",
            weekly_transfer.rank_inputs(store.spark, forest),
        )

        predictions = batch.replace(
            "weekly_forest_predictions", weekly_transfer.predict(forest, dataset)
        )
        unpivot_expr = "stack(2, 'forest', predicted, 'naive', double(naive)) AS (model_name, predicted)"
        holdout = predictions.filter("phase = 'holdout'").selectExpr(
            "shop_id", "actual", unpivot_expr
        )
        errors = holdout.groupBy("shop_id", "model_name").agg(
            *exprs(*error_aggregates())
        )
        batch.replace("weekly_forest_errors", errors)


def load_weekly_forest(store: Store) -> Forest:
    """Load the random forest that produced the stored predictions."""
    model_location = store.read("weekly_forest").first()
    return Forest(
        model_location
        and RandomForestRegressionModel.load(f"{store.root}/{model_location.folder}")
    )
