"""Production volumes and recommendations derived from each shop's winning forecast."""

from pyspark.sql import DataFrame

from stitchcast.functions import dates
from stitchcast.functions.arithmetic import mean_of_cents, percent_change, ratio
from stitchcast.functions.expressions import array_of, exprs, literal, over
from stitchcast.operators.series import fill_gaps
from stitchcast.settings import SHOP

OVERPRODUCTION_PCT = -10
OPPORTUNITY_PCT = 20

_SCENARIO_AGGREGATES = (
    "CAST(count(*) AS INT) AS n_days",
    "CAST(coalesce(sum(low_units), 0) AS DECIMAL(38, 2)) AS conservative",
    "CAST(sum(units) AS DECIMAL(38, 2)) AS central",
    "CAST(coalesce(sum(high_units), 0) AS DECIMAL(38, 2)) AS optimistic",
)


def weekly_scenarios(winning_forecasts: DataFrame) -> DataFrame:
    """Sum conservative, central and optimistic volumes per shop and week, keeping partial weeks."""
    with_week = winning_forecasts.selectExpr(
        "*", f"{dates.week_start('forecast_day')} AS week_start"
    )
    return with_week.groupBy("shop_id", "week_start").agg(*exprs(*_SCENARIO_AGGREGATES))


def timeline(daily: DataFrame, winning_forecasts: DataFrame) -> DataFrame:
    """Union daily ``actual`` and ``forecast`` rows for charting, keeping only shops with both."""
    daily_with_forecast = daily.join(
        winning_forecasts.select("shop_id").distinct(), "shop_id", "left_semi"
    )
    actuals = fill_gaps(daily_with_forecast).selectExpr(
        "shop_id",
        "sale_day AS timeline_day",
        "'actual' AS kind",
        "CAST(units AS DECIMAL(38, 2)) AS units",
    )
    forecasts = winning_forecasts.selectExpr(
        "shop_id",
        "forecast_day AS timeline_day",
        "'forecast' AS kind",
        "model_name",
        "CAST(units AS DECIMAL(38, 2)) AS units",
        "low_units",
        "high_units",
    )
    return (
        forecasts.unionByName(actuals, allowMissingColumns=True)
        .selectExpr("*", f"bool_or(kind = 'actual') {over(SHOP)} AS has_sales")
        .filter("has_sales")
        .drop("has_sales")
    )


def forecast_outlook(winning_forecasts: DataFrame) -> DataFrame:
    """Return one row per shop with its scenario totals, peak and low weeks, and best weekday.

    A winning forecast has one row per day, so a single shuffle by shop is enough. Ties go to the
    earlier week or weekday.
    """
    daily_forecasts = (
        winning_forecasts.repartition(*SHOP)
        .selectExpr(
            "*",
            f"{dates.week_start('forecast_day')} AS week_start",
            "weekday(forecast_day) AS weekday",
        )
        .selectExpr(
            "*",
            f"sum(units) {over([*SHOP, 'week_start'])} AS week_units",
            f"{mean_of_cents('units', over([*SHOP, 'weekday']))} AS weekday_mean",
        )
    )
    outlook = daily_forecasts.groupBy("shop_id", "run_id", "model_name").agg(
        *exprs(
            *_SCENARIO_AGGREGATES,
            f"{mean_of_cents('units')} AS daily_mean",
            "min(struct(-week_units, week_start)).week_start AS peak_monday",
            "max(week_units) AS peak_units",
            "min(struct(week_units, week_start)).week_start AS low_monday",
            "min(week_units) AS low_week_units",
            "min(struct(-weekday_mean, weekday)).weekday AS launch_weekday",
            "max(weekday_mean) AS launch_mean",
        )
    )
    return outlook.selectExpr(
        "* EXCEPT (peak_monday, peak_units, low_monday, low_week_units)",
        f"{dates.year_week('peak_monday')} AS peak_week",
        "CAST(peak_units AS DECIMAL(38, 2)) AS peak_units",
        f"{dates.year_week('low_monday')} AS low_week",
        "CAST(low_week_units AS DECIMAL(38, 2)) AS low_week_units",
    )


def with_demand_signal(outlook: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a demand signal comparing each shop's forecast and historical daily means.

    ``signal`` is ``overproduction`` if producing at the historical rate would leave a surplus,
    ``opportunity`` if it would leave a shortfall, and ``stable`` otherwise. Thresholds are checked
    against exact totals, so a change equal to a threshold is stable.
    """
    history = spans.selectExpr(
        "shop_id", "total_units AS sold_units", "n_days AS history_days"
    )
    scaled_forecast = "central * history_days"
    scaled_history = "decimal(n_days) * sold_units"
    signal = f"""CASE
        WHEN 100 * {scaled_forecast} < {100 + OVERPRODUCTION_PCT} * {scaled_history} THEN 'overproduction'
        WHEN 100 * {scaled_forecast} > {100 + OPPORTUNITY_PCT} * {scaled_history} THEN 'opportunity'
        ELSE 'stable' END"""
    return outlook.join(history, "shop_id").selectExpr(
        "*",
        f"{ratio('sold_units', 'history_days')} AS history_mean",
        f"{percent_change(scaled_forecast, scaled_history)} AS change_pct",
        f"{signal} AS signal",
    )


def _recommendation_struct(
    name: str,
    priority: str,
    template: str,
    format_args: str,
    subject: str = "NULL",
    amount: str = "NULL",
) -> str:
    return f"""struct(
        '{name}' AS advice, '{priority}' AS priority, string({subject}) AS subject,
        double({amount}) AS amount, format_string({literal(template)}, {format_args}) AS message)"""


def recommend(signals: DataFrame, top_categories: DataFrame) -> DataFrame:
    """Recommend volume, timing and categories per shop, with a warning if demand is shifting."""
    launch_day = dates.day_name("launch_weekday")
    base_recommendations = [
        _recommendation_struct(
            "volume",
            "high",
            "Plan for %.0f units in the next %d days: %.2f in a slow month, %.2f in a strong one.",
            "double(central), n_days, double(conservative), double(optimistic)",
            amount="central",
        ),
        _recommendation_struct(
            "peak_week",
            "high",
            "Week %s should be the busiest, at %.0f units. Book press time and blanks ahead of it.",
            "peak_week, double(peak_units)",
            subject="peak_week",
            amount="peak_units",
        ),
        _recommendation_struct(
            "launch_day",
            "medium",
            "Release new designs on a %s, when about %.1f units are expected to sell.",
            f"{launch_day}, launch_mean",
            subject=launch_day,
            amount="launch_mean",
        ),
        _recommendation_struct(
            "categories",
            "medium",
            "Draw new designs for what has sold best so far: %s.",
            "top_categories",
            subject="top_categories",
        ),
    ]
    warnings = [
        _recommendation_struct(
            "overproduction",
            "high",
            "Expect %.0f%% fewer sales a day than so far. Print smaller batches or to order.",
            "-change_pct",
            amount="change_pct",
        ),
        _recommendation_struct(
            "opportunity",
            "high",
            "Expect %.0f%% more sales a day than so far. Order materials before they run short.",
            "change_pct",
            amount="change_pct",
        ),
    ]
    triggered_warnings = (
        f"filter({array_of(warnings)}, warning -> warning.advice = signal)"
    )
    return signals.join(top_categories, "shop_id").selectExpr(
        "shop_id", f"inline({array_of(base_recommendations)} || {triggered_warnings})"
    )
