"""End-to-end pipeline: load uploads, train models and publish recommendations.

Tables, in addition to those from loading and training: ``demand_signals``, ``recommendations`` and
``weekly_plan``.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from stitchcast.operators import planning
from stitchcast.operators.runs import get_winning_forecasts
from stitchcast.operators.sales_reports import list_top_categories, sales_spans
from stitchcast.plans.training import train_models
from stitchcast.plans.upload_load import load_uploads, upload_report
from stitchcast.session import run_concurrently
from stitchcast.sources.store import Store


def publish_recommendations(store: Store, *, label: str) -> None:
    """Publish a demand signal, recommendations and weekly plan from each shop's winning forecast."""
    if store.has_batch(label):
        return
    winning_forecasts = get_winning_forecasts(
        store.read("training_runs"), store.read("stored_forecasts")
    )
    sales = store.read("transactions")
    outlook = planning.with_demand_signal(
        planning.forecast_outlook(winning_forecasts), sales_spans(sales)
    )
    top_categories = list_top_categories(sales)
    with store.batch(label) as batch:

        def write_recommendations() -> None:
            signals = batch.replace("demand_signals", outlook)
            batch.replace(
                "recommendations", planning.recommend(signals, top_categories)
            )

        write_plan = partial(
            batch.replace, "weekly_plan", planning.weekly_scenarios(winning_forecasts)
        )
        run_concurrently(store.spark, write_recommendations, write_plan)


def run_service(
    store: Store,
    uploads: DataFrame,
    donor: DataFrame,
    priors: DataFrame,
    *,
    run_id: int,
    as_of: datetime,
) -> None:
    """Load, train and publish recommendations. Reruns of a ``run_id`` skip completed stages.

    Returns after loading if no shop has a usable file yet.
    """
    load_uploads(store, uploads, priors, label=f"load {run_id}", loaded_at=as_of)
    daily_series = store.read("daily_series")
    features = store.read("daily_features")
    if daily_series.isEmpty():
        return
    # Safe to drop days without sales: a series starts and ends with a sale, and packing fills gaps.
    active_days = daily_series.filter("n_sales > 0")
    train_models(
        store, active_days, donor, priors, run_id=run_id, as_of=as_of, features=features
    )
    publish_recommendations(store, label=f"advise {run_id}")


def recommendation_report(store: Store) -> DataFrame:
    """Return each shop's current upload, winning model, volumes and signal (null if no model won)."""
    schema_template = store.spark.sql(
        """SELECT 0L AS shop_id, '' AS model_name, 0D AS central, 0D AS conservative,
                  0D AS optimistic, '' AS signal"""
    )
    return (
        upload_report(store)
        .filter("is_current")
        .join(store.read("demand_signals", like=schema_template), "shop_id", "left")
        .selectExpr(
            "shop_id",
            "upload_id",
            "series_days",
            "units",
            "model_name AS winner",
            "double(central) AS central_units",
            "double(conservative) AS low_units",
            "double(optimistic) AS high_units",
            "signal",
        )
    )
