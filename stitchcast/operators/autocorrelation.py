"""Autocorrelation and partial autocorrelation of daily demand, used to choose model orders."""

from pyspark.sql import DataFrame

from stitchcast.settings import SHOP, Keys


def _sum_over(start: str, end: str, term: str) -> str:
    return f"aggregate(sequence({start}, {end}, 1), 0D, (total, i) -> total + {term})"


def _durbin_levinson(acf: str) -> str:
    """Build SQL for the PACF by solving the Yule-Walker equations recursively, one lag at a time.

    The state holds the autoregressive coefficients of the current order and the residual variance.
    """
    order = "size(state.weights)"
    predicted_acf = _sum_over("1", order, f"state.weights[i - 1] * {acf}[{order} - i]")
    next_state = f"""struct(
        transform(state.weights, (weight, i) -> weight - last * state.weights[{order} - 1 - i])
            || array(last) AS weights,
        state.variance * (1 - last * last) AS variance,
        state.partials || array(last) AS partials)"""
    return f"""aggregate(
        slice({acf}, 2, size({acf})),
        struct(
            slice({acf}, 1, 1) AS weights,
            1 - pow({acf}[0], 2) AS variance,
            slice({acf}, 1, 1) AS partials),
        (state, next) -> transform(
            array(try_divide(next - {predicted_acf}, state.variance)), last -> {next_state})[0],
        state -> state.partials)"""


def autocorrelations(
    series: DataFrame, keys: Keys = SHOP, max_lag: int = 28
) -> DataFrame:
    """Compute ``acf`` and ``pacf`` per packed series and ``lag_days``, skipping constant series."""
    lagged_product_sum = _sum_over(
        "lag", "n_days - 1", "deviations[i] * deviations[i - lag]"
    )
    lags = f"sequence(0, least({max_lag}, n_days - 1))"
    acf = f"IF(sums[0] > 0, transform(slice(sums, 2, {max_lag}), lagged -> lagged / sums[0]), NULL)"
    return (
        series.selectExpr(
            "*", "transform(history, y -> y - total_units / n_days) AS deviations"
        )
        .selectExpr(
            *keys, "n_days", f"transform({lags}, lag -> {lagged_product_sum}) AS sums"
        )
        .selectExpr(*keys, "n_days", f"{acf} AS acfs")
        .selectExpr("*", f"posexplode({_durbin_levinson('acfs')}) AS (step, pacf)")
        .selectExpr(
            *keys, "step + 1 AS lag_days", "n_days", "acfs[step] AS acf", "pacf"
        )
    )
