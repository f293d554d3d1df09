"""Helpers for collecting metrics while writing a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, Observation

from stitchcast.functions.expressions import exprs, named

WriteFn = Callable[[DataFrameWriter], None]


def write_with_metrics(
    df: DataFrame, write_fn: WriteFn, **aggregates: str
) -> dict[str, int]:
    """Run a write and return aggregates of the written rows, without a second pass."""
    observation = Observation()
    write_fn(df.observe(observation, *exprs(*named(aggregates))).write)
    return observation.get


def write_with_row_count(df: DataFrame, write_fn: WriteFn) -> int:
    """Run a write and return the number of rows written."""
    return write_with_metrics(df, write_fn, n_rows="count(*)")["n_rows"]
