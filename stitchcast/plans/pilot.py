"""Point-in-time backtest of weekly production plans, using only data available each Monday.

Tables: ``pilot_weeks`` by shop, category and week, and ``pilot_shops`` with each shop's totals.
"""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame

from stitchcast.functions.arithmetic import percent
from stitchcast.functions.dates import week_start
from stitchcast.functions.expressions import exprs, literal
from stitchcast.models.transfer import forecast_by_transfer
from stitchcast.operators.calibration import calibrate
from stitchcast.operators.ledger import deduplicate_sales
from stitchcast.operators.series import aggregate_daily_units, build_seasonal_profile
from stitchcast.operators.weekly import PANEL_KEYS
from stitchcast.scratch import materialize
from stitchcast.settings import SHOP, SHOP_CATEGORY
from stitchcast.sources.store import Store


def _plan_week(
    sales: DataFrame, donor: DataFrame, priors: DataFrame, monday: date
) -> DataFrame:
    """Compute each category's planned units and previous-week naive baseline as of ``monday``."""
    cutoff = literal(monday)
    available_sales = aggregate_daily_units(
        sales.filter(f"known_from <= {cutoff}"), SHOP_CATEGORY
    )
    with_end_date = available_sales.selectExpr("*", f"date_sub({cutoff}, 1) AS sunday")
    profiles = build_seasonal_profile(
        with_end_date, SHOP_CATEGORY, end="sunday"
    ).selectExpr(
        "*",
        "aggregate(slice(reverse(history), 1, 7), 0L, (sum, n) -> sum + n) AS naive_units",
    )
    calibrated = calibrate(profiles, donor.filter(f"purchase_day < {cutoff}"), priors)
    keys = [*SHOP_CATEGORY, "naive_units"]
    daily_forecasts = forecast_by_transfer(calibrated, keys, horizon=7)
    return daily_forecasts.groupBy(*keys).agg(
        *exprs(f"{cutoff} AS week_start", "sum(units) AS planned_units")
    )


def backtest_plans(
    ledger: DataFrame,
    donor: DataFrame,
    priors: DataFrame,
    first_monday: date,
    n_weeks: int,
) -> DataFrame:
    """Compare weekly plans per category with actual sales, including late-arriving records.

    A sale is available for planning from the first Monday after it was both sold and received.
    """
    if first_monday.weekday() != 0 or n_weeks < 1:
        raise ValueError("A pilot starts on a Monday and lasts at least one week.")
    mondays = [first_monday + timedelta(weeks=week) for week in range(n_weeks)]
    start_date = literal(mondays[0])
    end_date = literal(mondays[-1] + timedelta(days=6))
    next_monday = f"greatest({start_date}, next_day(greatest(sale_day, date(received_at)), 'Monday'))"
    sales = materialize(
        deduplicate_sales(ledger, "category", "received_at")
        .filter(f"sale_day <= {end_date}")
        .selectExpr("*", f"IF(received_at IS NULL, NULL, {next_monday}) AS known_from")
        .groupBy(*SHOP_CATEGORY, "sale_day", "known_from")
        .agg(*exprs("sum(quantity) AS quantity"))
    )
    donor = materialize(donor)
    plans = (_plan_week(sales, donor, priors, monday) for monday in mondays)
    actuals = (
        sales.filter(f"sale_day >= {start_date}")
        .groupBy(*SHOP_CATEGORY, *exprs(f"{week_start('sale_day')} AS week_start"))
        .agg(*exprs("sum(quantity) AS actual_units"))
    )
    volume_columns = ("planned_units", "naive_units", "actual_units")
    return (
        reduce(DataFrame.unionByName, plans)
        .join(actuals, PANEL_KEYS, "full")
        .selectExpr(
            *PANEL_KEYS, *(f"coalesce({name}, 0) AS {name}" for name in volume_columns)
        )
        .selectExpr(
            "*",
            "greatest(0D, planned_units - actual_units) AS surplus_units",
            "greatest(0D, actual_units - planned_units) AS shortage_units",
        )
    )


def run_pilot(
    store: Store,
    ledger: DataFrame,
    donor: DataFrame,
    priors: DataFrame,
    *,
    first_monday: date,
    n_weeks: int = 4,
) -> None:
    """Store backtest results and each shop's surplus, shortage and MAPE (over weeks with sales)."""
    total_exprs = (
        f"sum({name}) AS {name}" for name in ("surplus_units", "shortage_units")
    )
    mape_exprs = (
        f"avg(abs({percent(f'{name}_units - actual_units', 'actual_units')})) AS {name}_mape"
        for name in ("planned", "naive")
    )
    backtest = backtest_plans(ledger, donor, priors, first_monday, n_weeks)
    with store.batch("pilot") as batch:
        weekly_results = batch.replace("pilot_weeks", backtest)
        batch.replace(
            "pilot_shops",
            weekly_results.groupBy(*SHOP).agg(*exprs(*total_exprs, *mape_exprs)),
        )
