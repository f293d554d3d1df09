"""Builders for SQL literals, expression lists and window clauses."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

from stitchcast.settings import Keys

RUNNING_FRAME = "UNBOUNDED PRECEDING AND CURRENT ROW"
UNBOUNDED_FRAME = "UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns for ``agg``, which has no ``selectExpr`` equivalent."""
    return [expr(expression) for expression in expressions]


def named(expressions: Mapping[str, str]) -> list[str]:
    """Alias each expression with its key."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def literal(value: str | float | date | datetime) -> str:
    """Format a value as a SQL literal. Floats become DOUBLE and datetimes TIMESTAMP_NTZ."""
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(int(value))


def literals(values: Iterable[str | float]) -> str:
    """Format values as comma-separated literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def array_of(items: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(items)})"


def flag(condition: str) -> str:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def over(keys: Keys, order_by: str = "", frame: str = "") -> str:
    """Build an ``OVER`` clause; ``frame`` is the window frame that follows ``ROWS BETWEEN``."""
    clauses = {
        "PARTITION BY": ", ".join(keys),
        "ORDER BY": order_by,
        "ROWS BETWEEN": frame,
    }
    return f"OVER ({' '.join(f'{keyword} {spec}' for keyword, spec in clauses.items() if spec)})"


def trailing_frame(n_rows: int, skip: int = 0) -> str:
    """Build a window frame of ``n_rows`` rows ending ``skip`` rows before the current row."""
    end = f"{skip} PRECEDING" if skip else "CURRENT ROW"
    return f"{n_rows + skip - 1} PRECEDING AND {end}"
