"""History, seasonality and trend reports for daily demand series."""

from pyspark.sql import DataFrame

from stitchcast.functions import dates
from stitchcast.functions.arithmetic import array_sum, percent_change, ratio
from stitchcast.functions.expressions import over
from stitchcast.operators.factors import explode_factors
from stitchcast.settings import SHOP, Keys


def paginate_history(
    daily: DataFrame, keys: Keys = SHOP, limit: int = 500, offset: int = 0
) -> DataFrame:
    """Paginate each gap-filled series, newest day first, adding ``position`` and ``total_days``."""
    if not 1 <= limit <= 5000:
        raise ValueError(f"limit must be from 1 to 5000, not {limit}.")
    if offset < 0:
        raise ValueError(f"offset must not be negative, but is {offset}.")
    return daily.selectExpr(
        "*",
        f"datediff(max(sale_day) {over(keys)}, sale_day) + 1 AS position",
        f"CAST(count(*) {over(keys)} AS INT) AS total_days",
    ).filter(f"position BETWEEN {offset + 1} AND {offset + limit}")


def _with_slot_means(profiles: DataFrame) -> DataFrame:
    """Add mean daily units by weekday and month, including zero-sales days; null if unobserved."""
    weekday_mean = ratio("units", dates.count_weekdays("i", "first_day", "n_days"))
    month_mean = ratio(
        "units", dates.count_month_days("i + 1", "first_day", "last_day")
    )
    return profiles.selectExpr(
        "*",
        f"transform(weekday_units, (units, i) -> {weekday_mean}) AS weekday_means",
        f"transform(month_units, (units, i) -> {month_mean}) AS month_means",
    )


def compare_seasonality(profiles: DataFrame, keys: Keys = SHOP) -> DataFrame:
    """Compare observed weekday and month means with those implied by each series' ``factors``."""
    means = _with_slot_means(profiles).selectExpr(
        "*", "total_units / n_days AS overall_mean"
    )
    observed_mean = (
        "IF(kind = 'weekday', get(weekday_means, slot), get(month_means, slot - 1))"
    )
    return (
        explode_factors(
            means, *keys, "weekday_means", "month_means", "overall_mean", "origin"
        )
        .filter("kind != 'correction'")
        .selectExpr(
            *keys,
            "kind",
            "slot",
            f"coalesce({observed_mean}, 0D) AS own_mean",
            "overall_mean",
            "factor",
            "factor * overall_mean AS scaled_mean",
            "origin",
        )
    )


def find_trends(
    profiles: DataFrame, keys: Keys = SHOP, window_days: int = 30
) -> DataFrame:
    """Return each series' peak weekday and month, and its period-over-period change in units.

    The change compares the last ``window_days`` days with the preceding window of equal length.
    """
    recent_units = array_sum(f"slice(history, {-window_days}, {window_days})")
    previous_units = array_sum(f"slice(history, {-2 * window_days}, {window_days})")
    direction = (
        "CASE WHEN change_pct > 0 THEN 'up' WHEN change_pct <= 0 THEN 'down' END"
    )
    return (
        _with_slot_means(profiles)
        .selectExpr(
            *keys,
            "int(array_position(weekday_means, array_max(weekday_means))) - 1 AS best_weekday",
            "array_max(weekday_means) AS best_weekday_mean",
            "int(array_position(month_means, array_max(month_means))) AS best_month",
            "array_max(month_means) AS best_month_mean",
            f"IF(n_days >= {2 * window_days}, {percent_change(recent_units, previous_units)}, NULL) AS change_pct",
        )
        .selectExpr("*", f"{direction} AS direction")
    )
