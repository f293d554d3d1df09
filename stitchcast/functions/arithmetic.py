"""SQL expressions for ratios, rounding and array statistics."""

from stitchcast.functions.expressions import literal
from stitchcast.settings import BAND_WIDTH


def ratio(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if the denominator is 0."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning 0 if the result is undefined."""
    return f"coalesce({ratio(numerator, denominator)}, 0D)"


def percent(part: str, total: str) -> str:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return ratio(f"100D * ({part})", total)


def percent_change(new: str, old: str) -> str:
    """Return the percentage change from ``old`` to ``new``, or 0 if it is undefined."""
    return f"coalesce({percent(f'({new}) - ({old})', old)}, 0D)"


def round_half_up(value: str, digits: int) -> str:
    """Round a computed double, with ties rounded away from zero.

    Floating-point error can leave an exact tie a few ULPs too small. The scale factor compensates
    for this and is too small to affect other values.
    """
    return f"round(({value}) * (1D + 1E-14D), {digits})"


def mean_of_cents(amount: str, window: str = "") -> str:
    """Average a two-decimal column as a double, using whole cents so equal means compare equal."""
    return ratio(f"100 * sum({amount}) {window}", f"100 * count({amount}) {window}")


def array_sum(values: str) -> str:
    """Return the sum of an array as a double."""
    return f"aggregate({values}, 0D, (total, value) -> total + value)"


def array_mean(values: str) -> str:
    """Return the mean of an array, or null if it is empty."""
    return f"try_divide({array_sum(values)}, size({values}))"


def sorted_median(values: str) -> str:
    """Return the median of a sorted array, or null if it is empty."""
    lower = f"get({values}, CAST((size({values}) - 1) div 2 AS INT))"
    upper = f"get({values}, CAST(size({values}) div 2 AS INT))"
    return f"(({lower} + {upper}) / 2)"


def lower_bound(units: str, width: float = BAND_WIDTH) -> str:
    """Return the lower bound of the fixed planning band around a forecast."""
    return f"{literal(1.0 - width)} * {units}"


def upper_bound(units: str, width: float = BAND_WIDTH) -> str:
    """Return the upper bound of the fixed planning band around a forecast."""
    return f"{literal(1.0 + width)} * {units}"
