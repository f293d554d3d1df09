"""Additive Holt-Winters smoothing with weekly seasonality, for series too short to fit a model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from stitchcast.functions.arithmetic import array_mean
from stitchcast.functions.expressions import literal
from stitchcast.settings import HORIZON_DAYS, SHOP, Keys

MIN_DAYS = 7


@dataclass(frozen=True)
class SmoothingWeights:
    """Weights of a new observation in the level (alpha), slope (beta) and season (gamma)."""

    level: float = 0.3
    slope: float = 0.05
    season: float = 0.2


def _blend(weight: float, new: str, old: str) -> str:
    return f"({literal(float(weight))} * ({new}) + {literal(1.0 - weight)} * ({old}))"


def smoothed_state(history: str, weights: SmoothingWeights = SmoothingWeights()) -> str:
    """Build SQL for a history's final ``level``, ``slope``, ``season`` and total ``squared_error``.

    The seasonal array rotates at each step, so its first element always applies to the next day.
    """
    first_week = f"slice({history}, 1, 7)"
    initial_level = array_mean(first_week)
    level = _blend(weights.level, "y - s.season[0]", "s.level + s.slope")
    slope = _blend(weights.slope, f"{level} - s.level", "s.slope")
    season = _blend(weights.season, f"y - {level}", "s.season[0]")
    return f"""aggregate(
        slice({history}, 8, size({history})),
        struct(
            {initial_level} AS level,
            0D AS slope,
            transform({first_week}, y -> y - {initial_level}) AS season,
            0D AS squared_error),
        (s, y) -> struct(
            {level} AS level,
            {slope} AS slope,
            slice(s.season, 2, 6) || array({season}) AS season,
            s.squared_error + pow(y - s.level - s.slope - s.season[0], 2) AS squared_error))"""


def smoothed_units(state: str, days_ahead: str) -> str:
    """Build SQL for the forecast ``days_ahead`` days after the history, clipped at zero."""
    trend = f"{state}.level + {days_ahead} * {state}.slope"
    return f"greatest(0D, {trend} + {state}.season[({days_ahead} - 1) % 7])"


def forecast_by_smoothing(
    series: DataFrame,
    keys: Keys = SHOP,
    horizon: int = HORIZON_DAYS,
    weights: SmoothingWeights = SmoothingWeights(),
) -> DataFrame:
    """Forecast the next ``horizon`` days for each packed series with at least a week of history."""
    return (
        series.filter(f"n_days >= {MIN_DAYS}")
        .selectExpr(*keys, "last_day", f"{smoothed_state('history', weights)} AS state")
        .selectExpr("*", f"explode(sequence(1, {horizon})) AS days_ahead")
        .selectExpr(
            *keys,
            "date_add(last_day, days_ahead) AS forecast_day",
            "days_ahead",
            f"{smoothed_units('state', 'days_ahead')} AS units",
        )
    )
