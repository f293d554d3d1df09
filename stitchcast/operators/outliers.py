"""Outlier detection for daily and weekly series using interquartile range (IQR) fences."""

from pyspark.sql import DataFrame

from stitchcast.functions.expressions import exprs, literal, over
from stitchcast.settings import Keys

IQR_MULTIPLIER = 2.5
"""Distance from each quartile to its fence, as a multiple of the IQR."""


def _iqr_fences(iqr_multiplier: float) -> list[str]:
    margin = f"{literal(float(iqr_multiplier))} * (quartiles[1] - quartiles[0])"
    return [
        f"quartiles[0] - {margin} AS low_fence",
        f"quartiles[1] + {margin} AS high_fence",
    ]


def clip_outliers(
    series: DataFrame, keys: Keys = (), iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Add exact IQR fences per series, ``is_outlier``, and ``clipped_units`` clipped to the fences.

    Expects one row per series and period, so the date range bounds the sort for exact quartiles.
    """
    quartiles = "percentile(units, array(0.25D, 0.75D))"
    if keys:
        with_quartiles = series.selectExpr(
            "*", f"{quartiles} {over(keys)} AS quartiles"
        )
    else:
        with_quartiles = series.withColumn(
            "quartiles", series.selectExpr(quartiles).scalar()
        )
    return with_quartiles.selectExpr(
        "* EXCEPT (quartiles)", *_iqr_fences(iqr_multiplier)
    ).selectExpr(
        "*",
        "units NOT BETWEEN low_fence AND high_fence AS is_outlier",
        "least(greatest(units, low_fence), high_fence) AS clipped_units",
    )


def estimate_fences(
    df: DataFrame,
    keys: Keys,
    iqr_multiplier: float = IQR_MULTIPLIER,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate IQR fences for groups of any size using approximate quartiles.

    The relative rank error of the quartiles is at most 1 / ``accuracy``.
    """
    quartiles = (
        f"percentile_approx(units, array(0.25D, 0.75D), {accuracy}) AS quartiles"
    )
    return (
        df.groupBy(*keys)
        .agg(*exprs("count(*) AS n_values", quartiles))
        .selectExpr(
            *keys,
            "n_values",
            "quartiles[0] AS q1",
            "quartiles[1] AS q3",
            *_iqr_fences(iqr_multiplier),
        )
    )
