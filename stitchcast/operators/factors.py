"""Seasonal factors, represented as (kind, slot, factor) rows or as a single ``factors`` column.

The column is a struct of three arrays: ``weekday`` starts on Monday, and ``month`` and
``correction`` start in January. It always holds 31 values, so it is cheap to attach to any series.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stitchcast.functions.dates import day_name
from stitchcast.functions.expressions import array_of, exprs, over

SLOTS = {"weekday": range(7), "month": range(1, 13), "correction": range(1, 13)}

# Default factors for fashion retail, ordered Monday to Sunday and January to December. Used until
# the service has its own priors.
DEFAULT_FACTORS = {
    "weekday": (0.94, 0.89, 0.91, 0.95, 1.05, 1.16, 1.10),
    "month": (0.92, 0.90, 0.86, 0.95, 1.14, 1.41, 1.16, 0.95, 1.03, 0.93, 0.93, 0.84),
    "correction": (1.1, 1.529, 1.754, 1.2, 1.0, 1.0, 1.0, 1.0, 1.0, 0.704, 0.702, 0.9),
}


def build_default_priors(spark: SparkSession) -> DataFrame:
    """Return :data:`DEFAULT_FACTORS` as a DataFrame with the ``seasonal_priors`` table schema."""
    rows = [
        (kind, slot, factor)
        for kind, factors in DEFAULT_FACTORS.items()
        for slot, factor in zip(SLOTS[kind], factors, strict=True)
    ]
    return spark.createDataFrame(rows, "kind STRING, slot INT, factor DOUBLE")


def factor_struct(build_array: Callable[[str], str]) -> str:
    """Build SQL for a ``factors`` struct, calling ``build_array`` for each kind's array."""
    return f"struct({', '.join(f'{build_array(kind)} AS {kind}' for kind in SLOTS)})"


def aggregate_factors() -> str:
    """Build SQL to aggregate factor rows into a ``factors`` struct; missing slots default to 1."""
    return factor_struct(
        lambda kind: array_of(
            f"coalesce(max(IF(kind = '{kind}' AND slot = {slot}, double(factor), NULL)), 1D)"
            for slot in SLOTS[kind]
        )
    )


def factor_on(kind: str, day: str) -> str:
    """Build SQL to look up the factor of the given ``kind`` for ``day``."""
    index = f"weekday({day})" if kind == "weekday" else f"month({day}) - 1"
    return f"factors.{kind}[{index}]"


def combined_factor_on(day: str) -> str:
    """Build SQL to multiply the weekday, month and correction factors for ``day``."""
    return " * ".join(factor_on(kind, day) for kind in SLOTS)


def with_shared_factors(
    df: DataFrame, factors: DataFrame, output_col: str = "factors"
) -> DataFrame:
    """Add the same 31-value factors struct to every row using a scalar subquery."""
    return df.withColumn(
        output_col, factors.coalesce(1).agg(*exprs(aggregate_factors())).scalar()
    )


def explode_factors(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode ``factors`` into 31 rows of ``kind``, ``slot`` and ``factor``."""
    factor_arrays = ", ".join(
        f"""transform(factors.{kind},
            (value, i) -> struct('{kind}' AS kind, i + {slots.start} AS slot, value AS factor))"""
        for kind, slots in SLOTS.items()
    )
    return df.selectExpr(*passthrough_columns, f"inline(concat({factor_arrays}))")


def describe_factors(factors: DataFrame) -> DataFrame:
    """List factors with a ``description`` and a ``position`` per kind, sorting slots as strings."""
    month = "date_format(make_date(2000, pmod(slot - 1, 12) + 1, 1), 'MMMM')"
    weekday = day_name("pmod(slot, 7)")
    description = f"""CASE kind
        WHEN 'weekday' THEN concat('Demand on ', {weekday}, 's against an average day')
        WHEN 'month' THEN concat('Daily demand in ', {month}, ' against an average day')
        WHEN 'correction' THEN concat('Local adjustment of the borrowed factor for ', {month})
        END"""
    return factors.selectExpr(
        "kind",
        "slot",
        "factor",
        f"{description} AS description",
        f"row_number() {over(['kind'], 'CAST(slot AS STRING)')} AS position",
    )
