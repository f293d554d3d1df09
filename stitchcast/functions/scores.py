"""Forecast error metrics and model comparison."""

from stitchcast.functions.arithmetic import percent, ratio
from stitchcast.functions.expressions import literals
from stitchcast.settings import CONTEST_MODELS, IMPROVEMENT_GOAL_PCT


def error_aggregates(actual: str = "actual", predicted: str = "predicted") -> list[str]:
    """Build the ``mae``, ``mape`` and ``r2`` aggregate expressions.

    MAPE excludes zero-demand days and is 100 if no days remain. R squared is 0 for constant
    demand, which has no variance to explain.
    """
    error = f"CAST({actual} - {predicted} AS DOUBLE)"
    unexplained_fraction = ratio(f"avg({error} * {error})", f"var_pop({actual})")
    return [
        f"avg(abs({error})) AS mae",
        f"coalesce(avg(abs({percent(error, actual)})), 100D) AS mape",
        f"IF(min({actual}) = max({actual}), 0D, 1 - {unexplained_fraction}) AS r2",
    ]


def improvement_pct(error: str, baseline: str) -> str:
    """Return the percentage error reduction versus the baseline, or 0 if the baseline error is 0.

    Decimal inputs yield a decimal, and the result is null if either input is null.
    """
    return f"""CASE
        WHEN {error} IS NULL OR {baseline} IS NULL THEN NULL
        WHEN {baseline} > 0 THEN try_divide(100 * ({baseline} - {error}), {baseline})
        ELSE 0 END"""


def meets_goal(error: str, baseline: str, goal_pct: int = IMPROVEMENT_GOAL_PCT) -> str:
    """Check whether the improvement meets the goal. Avoids division so decimals compare exactly."""
    goal_met = f"{baseline} > 0 AND 100 * {error} <= {100 - goal_pct} * {baseline}"
    return f"coalesce({goal_met}, false)"


def model_preference(model_name: str, models: tuple[str, ...] = CONTEST_MODELS) -> str:
    """Build a sort key that ranks ``models`` in the given order, followed by all other models."""
    position = f"array_position(array({literals(models)}), {model_name})"
    return f"coalesce(nullif({position}, 0), {len(models) + 1})"
