"""Queries over training runs and their metrics and forecasts."""

from datetime import datetime

from pyspark.sql import DataFrame

from stitchcast.functions.arithmetic import mean_of_cents
from stitchcast.functions.dates import whole_days_since
from stitchcast.functions.expressions import exprs, literal, literals, over
from stitchcast.functions.scores import improvement_pct, meets_goal, model_preference
from stitchcast.partitioning import top_n_per_key
from stitchcast.settings import CONTEST_MODELS, SHOP

STALE_AFTER_DAYS = 30
EXPIRING_AFTER_DAYS = 14

_NEWEST_FIRST = "run_at DESC, run_id DESC"
_IMPROVEMENT = f"CAST({improvement_pct('mae', 'baseline_mae')} AS DECIMAL(38, 1))"


def run_join_keys(df: DataFrame) -> list[str]:
    """Return the keys for joining metrics or forecasts to a shop's run.

    ``run_id`` is enough for single-shop runs. Records from multi-shop runs also include
    ``shop_id``.
    """
    return [column for column in ("shop_id", "run_id") if column in df.columns]


def latest_runs(runs: DataFrame) -> DataFrame:
    """Return the latest run for each shop, whether or not it has a winning model."""
    return top_n_per_key(runs, SHOP, _NEWEST_FIRST, 1).drop("position")


def _filter_to_latest_run(
    runs: DataFrame, df: DataFrame, *run_columns: str
) -> DataFrame:
    latest = latest_runs(runs).selectExpr("shop_id", "run_id", "winner", *run_columns)
    return df.join(latest, run_join_keys(df))


def get_winning_forecasts(runs: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return the winner's forecasts from each shop's latest run, with no fallback to older runs."""
    winners = latest_runs(runs).selectExpr(
        "shop_id", "run_id", "run_at", "winner AS model_name"
    )
    return forecasts.filter("units IS NOT NULL").join(
        winners, [*run_join_keys(forecasts), "model_name"]
    )


def _with_winner_errors(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    join_keys = run_join_keys(metrics)
    error_metrics = metrics.selectExpr(
        *join_keys, "model_name AS winner", "mae", "mape"
    )
    return runs.join(error_metrics, [*join_keys, "winner"], "left")


def get_recent_runs(runs: DataFrame, metrics: DataFrame, limit: int = 10) -> DataFrame:
    """Return each shop's recent runs with the winner's errors and improvement over the baseline."""
    if not 1 <= limit <= 100:
        raise ValueError(f"limit must be from 1 to 100, not {limit}.")
    return _with_winner_errors(
        top_n_per_key(runs, SHOP, _NEWEST_FIRST, limit), metrics
    ).selectExpr(
        "run_id",
        "shop_id",
        "position",
        "run_at",
        "winner",
        "n_days",
        "horizon",
        "baseline_mae",
        "mae",
        "mape",
        f"{_IMPROVEMENT} AS improvement_pct",
    )


def leaderboard(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Rank the models in each shop's latest run by MAPE and compare them with its baseline."""
    order_by = f"mape NULLS LAST, {model_preference('model_name')}, model_name"
    return _filter_to_latest_run(
        runs, metrics, "baseline_mae", "baseline_mape"
    ).selectExpr(
        "shop_id",
        "model_name",
        "run_id",
        f"row_number() {over(SHOP, order_by)} AS position",
        "mae",
        "mape",
        "r2",
        "baseline_mae",
        "baseline_mape",
        f"{_IMPROVEMENT} AS improvement_pct",
        f"{meets_goal('mae', 'baseline_mae')} AS meets_goal",
        "model_name <=> winner AS is_winner",
    )


def resolve_active_models(
    shops: DataFrame,
    runs: DataFrame,
    metrics: DataFrame,
    forecasts: DataFrame,
    allowed_models: tuple[str, ...] = CONTEST_MODELS,
) -> DataFrame:
    """Select an allowed model to display for each shop and record the rule used in ``chosen_by``.

    In order of precedence: the latest run's ``winner``, its model with the lowest MAPE
    (``metrics``), its model with the lowest mean forecast (``forecasts``), then the first allowed
    model (``default``).
    """
    allowed_sql = literals(allowed_models)
    preference = f"{model_preference('model_name', allowed_models)} AS preference"
    latest = latest_runs(runs).selectExpr("shop_id", "run_id", "winner")
    lowest_mape_models = (
        metrics.filter(f"model_name IN ({allowed_sql})")
        .groupBy(*run_join_keys(metrics))
        .agg(
            *exprs(
                f"min(struct(mape IS NULL, mape, {preference}, model_name)) AS most_accurate"
            )
        )
    )
    lowest_forecast_models = (
        forecasts.filter(f"model_name IN ({allowed_sql}) AND units IS NOT NULL")
        .groupBy(*run_join_keys(forecasts), "model_name")
        .agg(*exprs(f"{mean_of_cents('units')} AS mean_units"))
        .groupBy(*run_join_keys(forecasts))
        .agg(
            *exprs(
                f"min(struct(mean_units, {preference}, model_name)) AS most_cautious"
            )
        )
    )
    model_by_rule = {
        "winner": f"IF(winner IN ({allowed_sql}), winner, NULL)",
        "metrics": "most_accurate.model_name",
        "forecasts": "most_cautious.model_name",
        "default": literal(allowed_models[0]),
    }
    when_clauses = " ".join(
        f"WHEN {model} IS NOT NULL THEN '{rule}'"
        for rule, model in model_by_rule.items()
    )
    candidates = latest.join(lowest_mape_models, run_join_keys(metrics), "left").join(
        lowest_forecast_models, run_join_keys(forecasts), "left"
    )
    return (
        shops.select("shop_id")
        .join(candidates, "shop_id", "left")
        .selectExpr(
            "shop_id",
            "run_id",
            f"coalesce({', '.join(model_by_rule.values())}) AS model_name",
            f"CASE {when_clauses} END AS chosen_by",
        )
    )


def list_forecasts(
    runs: DataFrame,
    metrics: DataFrame,
    forecasts: DataFrame,
    models: tuple[str, ...] | None = None,
    days: int | None = None,
) -> DataFrame:
    """Return each shop's latest-run forecasts, optionally filtered by ``models`` and ``days``."""
    if days is not None:
        if not 1 <= days <= 90:
            raise ValueError(f"days must be from 1 to 90, not {days}.")
        forecasts = forecasts.filter(f"days_ahead <= {days}")
    if models is not None:
        forecasts = forecasts.filter(forecasts["model_name"].isin(list(models)))
    return _with_winner_errors(
        _filter_to_latest_run(runs, forecasts, "baseline_mae"), metrics
    ).selectExpr(
        "shop_id",
        "model_name",
        "forecast_day",
        "run_id",
        f"row_number() {over(SHOP, 'model_name, forecast_day')} AS position",
        "days_ahead",
        "units",
        "low_units",
        "high_units",
        "winner",
        f"{_IMPROVEMENT} AS improvement_pct",
    )


def summarize_forecasts(runs: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return the total, bounds, daily mean and horizon per model in each shop's latest run."""
    totals = (
        forecasts.filter("units IS NOT NULL")
        .groupBy(*run_join_keys(forecasts), "model_name")
        .agg(
            *exprs(
                "CAST(sum(units) AS DECIMAL(38, 1)) AS total_units",
                "CAST(coalesce(sum(low_units), 0) AS DECIMAL(38, 1)) AS total_low",
                "CAST(coalesce(sum(high_units), 0) AS DECIMAL(38, 1)) AS total_high",
                "CAST(sum(units) / int(count(*)) AS DECIMAL(38, 2)) AS mean_units",
                "max(days_ahead) AS horizon",
            )
        )
    )
    return _filter_to_latest_run(runs, totals).selectExpr(
        "shop_id",
        "model_name",
        "* EXCEPT (shop_id, model_name, winner)",
        "model_name <=> winner AS is_winner",
    )


def check_freshness(
    shops: DataFrame, runs: DataFrame, sales: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the age and freshness state (``none`` if missing) of each shop's last run and sale."""
    last_runs = runs.groupBy(*SHOP).agg(*exprs("max(run_at) AS last_run_at"))
    last_sales = sales.groupBy(*SHOP).agg(*exprs("max(sale_day) AS last_sale_day"))
    return (
        shops.select("shop_id")
        .join(last_runs, "shop_id", "left")
        .join(last_sales, "shop_id", "left")
        .selectExpr(
            "*",
            f"{whole_days_since('last_run_at', as_of)} AS model_age_days",
            f"datediff({literal(as_of.date())}, last_sale_day) AS data_age_days",
        )
        .selectExpr(
            "shop_id",
            "last_run_at",
            "model_age_days",
            f"""CASE WHEN model_age_days IS NULL THEN 'none'
                     WHEN model_age_days > {STALE_AFTER_DAYS} THEN 'stale'
                     WHEN model_age_days > {EXPIRING_AFTER_DAYS} THEN 'expiring'
                     ELSE 'fresh' END AS model_state""",
            "last_sale_day",
            "data_age_days",
            f"""CASE WHEN data_age_days IS NULL THEN 'none'
                     WHEN data_age_days > {STALE_AFTER_DAYS} THEN 'stale'
                     ELSE 'fresh' END AS data_state""",
        )
    )
