"""Calendar arithmetic. Weekdays run from 0 (Monday) to 6 and weeks start on Monday."""

from datetime import datetime

from stitchcast.functions.expressions import flag, literal, literals

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

SEASONS = ("winter", "spring", "summer", "autumn")
"""Meteorological seasons of three months each, starting in December."""


def day_name(weekday: str) -> str:
    """Return the English name for a weekday number."""
    return f"elt({weekday} + 1, {literals(DAY_NAMES)})"


def week_start(day: str) -> str:
    """Truncate a date to the Monday of its week."""
    return f"trunc({day}, 'week')"


def year_week(day: str) -> str:
    """Format a date as its ISO year and week, e.g. 2026-W01 for 29 December 2025."""
    year = f"extract(YEAROFWEEK FROM {day})"
    week = f"weekofyear({day})"
    return f"concat(lpad({year}, 4, '0'), '-W', lpad({week}, 2, '0'))"


def season(day: str) -> str:
    """Return the northern hemisphere meteorological season for a date."""
    return f"elt(CAST(month({day}) % 12 div 3 AS INT) + 1, {literals(SEASONS)})"


def is_weekend(day: str) -> str:
    """Return 1 on Saturday and Sunday, else 0."""
    return flag(f"weekday({day}) >= 5")


def is_payday(day: str) -> str:
    """Return 1 around the mid-month and month-end paydays, else 0."""
    return flag(f"day({day}) IN (14, 15, 16, 29, 30, 31)")


def is_month_start(day: str) -> str:
    """Return 1 on the first five days of a month, else 0."""
    return flag(f"day({day}) <= 5")


def is_resolution(day: str) -> str:
    """Return 1 in the New Year's resolution period (1 January to 15 February), else 0."""
    return flag(f"dayofyear({day}) <= 46")


def whole_days_since(timestamp: str, as_of: datetime) -> str:
    """Count the 24-hour periods from ``timestamp`` to ``as_of``, rounded down."""
    microseconds = f"timestampdiff(MICROSECOND, {timestamp}, {literal(as_of)})"
    return f"CAST(floor(CAST({microseconds} AS DECIMAL(20, 0)) / 86400000000) AS INT)"


def count_weekdays(weekday: str, start_date: str, n_days: str) -> str:
    """Count the occurrences of a weekday in the ``n_days`` days starting on ``start_date``."""
    return f"(({n_days} + 6 - pmod({weekday} - weekday({start_date}), 7)) div 7)"


def count_month_days(month: str, start_date: str, end_date: str) -> str:
    """Count the days of an inclusive date range that fall in ``month``, across all years."""
    month_start = f"make_date(calendar_year, {month}, 1)"
    start = f"greatest({start_date}, {month_start})"
    end = f"least({end_date}, last_day({month_start}))"
    return f"""aggregate(
        sequence(year({start_date}), year({end_date})), 0,
        (days, calendar_year) -> days + greatest(0, datediff({end}, {start}) + 1))"""
