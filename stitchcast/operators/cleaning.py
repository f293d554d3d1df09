"""Parsing and cleaning rules for manually entered sales, shared by sheets and uploaded files."""

from pyspark.sql import DataFrame

from stitchcast.functions import parsing
from stitchcast.settings import DEFAULT_CATEGORY, DEFAULT_PRODUCT

# Spreadsheet serial dates count days from 1899, so smaller values would be dates before mid-2009.
_SERIAL_DATE_THRESHOLD = 40_000

DATE_PROFILE_AGGREGATES = {
    "n_text_dates": "count(as_text)",
    "first_text_date": "min(as_text)",
    "last_text_date": "max(as_text)",
    "n_serial_dates": "count(as_serial)",
    "first_serial_date": "min(as_serial)",
    "last_serial_date": "max(as_serial)",
    "n_numbers": "count(as_number)",
    "n_large_numbers": f"count_if(as_number > {_SERIAL_DATE_THRESHOLD})",
    "least_large_number": f"min(IF(as_number > {_SERIAL_DATE_THRESHOLD}, as_number, NULL))",
    "greatest_small_number": f"max(IF(as_number <= {_SERIAL_DATE_THRESHOLD}, as_number, NULL))",
}
"""Aggregates over :func:`with_date_candidates` output, used to infer a column's date format."""


def with_date_candidates(df: DataFrame, text: str) -> DataFrame:
    """Parse ``text`` into ``as_text`` and ``as_serial`` dates and ``as_number``; null on failure."""
    return (
        df.selectExpr("*", f"{parsing.strip(text)} AS stripped")
        .selectExpr(
            "* EXCEPT (stripped)",
            f"{parsing.text_date('stripped')} AS as_text",
            f"{parsing.parse_double('stripped')} AS as_number",
        )
        .selectExpr("*", f"{parsing.serial_date('as_number')} AS as_serial")
    )


def is_serial_date_column(n_rows: str) -> str:
    """Build SQL to check that most rows are numeric, with a median above the serial date threshold.

    The median is compared using counts, which is exact and avoids a sort. The nearest value on
    each side of the threshold is only needed when the values split evenly around it.
    """
    return f"""(2 * n_numbers > {n_rows} AND IF(
        2 * n_large_numbers = n_numbers,
        least_large_number + greatest_small_number > {2 * _SERIAL_DATE_THRESHOLD},
        2 * n_large_numbers > n_numbers))"""


def is_implausible_start_date(first_date: str) -> str:
    """Build SQL to check whether a column's earliest date is too old to be a sale date."""
    return f"coalesce(year({first_date}) < 2000, false)"


def is_valid_date_fallback(n_dates: str, first_date: str, n_rows: str) -> str:
    """Build SQL to check whether a date column is complete and recent enough to be a fallback."""
    return f"(2 * {n_dates} > {n_rows} AND year({first_date}) >= 2020)"


def with_sold_at(df: DataFrame, text: str, is_serial: str) -> DataFrame:
    """Add ``sold_at`` by parsing ``text`` as a serial date if ``is_serial``, else as a text date."""
    serial_date_expr = parsing.serial_date("days")
    return (
        df.selectExpr("*", f"{parsing.strip(text)} AS stripped")
        .selectExpr(
            "*", f"IF({is_serial}, {parsing.parse_double('stripped')}, NULL) AS days"
        )
        .selectExpr(
            "* EXCEPT (stripped, days)",
            f"IF({is_serial}, {serial_date_expr}, {parsing.text_date('stripped')}) AS sold_at",
        )
    )


def with_clean_values(df: DataFrame, price_is_total: bool = False) -> DataFrame:
    """Add ``quantity``, ``unit_price``, ``revenue``, ``product`` and ``category`` from raw text.

    Unparseable quantities default to 1 and unparseable prices to 0. Fractional quantities are
    truncated, so the caller must still filter out quantities below 1. With ``price_is_total`` the
    price is treated as the line total rather than the unit price.
    """
    roles = ("quantity", "price", "product", "category")
    unit_price = "try_divide(price, quantity)" if price_is_total else "price"
    revenue = "price" if price_is_total else "quantity * price"
    return (
        df.selectExpr(
            "*", *(f"{parsing.strip(f'{role}_text')} AS bare_{role}" for role in roles)
        )
        .selectExpr(
            *df.columns,
            f"coalesce(CAST({parsing.parse_decimal('bare_quantity')} AS BIGINT), 1) AS quantity",
            f"coalesce(CAST({parsing.parse_decimal('bare_price')} AS DECIMAL(12, 2)), 0) AS price",
            f"coalesce(bare_product, '{DEFAULT_PRODUCT}') AS product",
            f"coalesce({parsing.title_case('bare_category')}, '{DEFAULT_CATEGORY}') AS category",
        )
        .selectExpr(
            "* EXCEPT (price)",
            f"CAST({unit_price} AS DECIMAL(12, 2)) AS unit_price",
            f"CAST({revenue} AS DECIMAL(38, 2)) AS revenue",
        )
    )


def sale_code(length: int = 12) -> str:
    """Build SQL for a cleaned row's deterministic ID; 12 hex digits suffice per sheet or file."""
    return f"left(md5(concat_ws('_', string(sold_at), product, quantity, row_no)), {length})"
