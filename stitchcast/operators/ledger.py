"""Clean and deduplicate raw ledger lines into valid sales."""

from pyspark.sql import DataFrame

from stitchcast.functions.expressions import exprs
from stitchcast.partitioning import repartition_for_aggregation
from stitchcast.settings import DEFAULT_CATEGORY, DEFAULT_PRODUCT, Keys

MONEY_COLUMNS = ("unit_price", "selling_fee", "shipping_cost")
"""Ledger columns used to compute gross and net revenue."""

_DEFAULTS = {
    "product": f"'{DEFAULT_PRODUCT}'",
    "category": f"'{DEFAULT_CATEGORY}'",
    **dict.fromkeys(MONEY_COLUMNS, "0"),
}


def clean_sale_lines(ledger: DataFrame, *columns: str) -> DataFrame:
    """Drop lines with a null date or non-positive quantity and fill nulls, without deduplicating.

    Returns ``sale_id``, ``shop_id``, ``sale_day``, ``quantity`` and the requested ledger columns.
    """
    column_exprs = [
        f"coalesce({name}, {_DEFAULTS[name]}) AS {name}" if name in _DEFAULTS else name
        for name in columns
    ]
    return ledger.filter(
        "sold_at IS NOT NULL AND (quantity IS NULL OR quantity > 0)"
    ).selectExpr(
        "sale_id",
        "shop_id",
        "CAST(sold_at AS DATE) AS sale_day",
        "CAST(coalesce(quantity, 1) AS BIGINT) AS quantity",
        *column_exprs,
    )


def deduplicate_sales(ledger: DataFrame, *columns: str, by: Keys = ()) -> DataFrame:
    """Return one row per sale, with the same columns as :func:`clean_sale_lines`.

    Lines that share a ``sale_id`` are exact duplicates, so only the columns a job needs are read
    and shuffled. The default shuffle is by sale, which avoids skew from large shops. Pass ``by``
    when the next step needs the output partitioned by specific columns.
    """
    lines = clean_sale_lines(ledger, *columns)
    return repartition_for_aggregation(lines, by or lines.columns).distinct()


def count_dropped_lines(ledger: DataFrame) -> DataFrame:
    """Return one row with the total line count and dropped line counts by first failed check."""
    return ledger.agg(
        *exprs(
            "count(*) AS n_lines",
            "count_if(sold_at IS NULL) AS missing_date",
            "count_if(sold_at IS NOT NULL AND quantity < 1) AS bad_quantity",
        )
    )


def with_revenue(sales: DataFrame) -> DataFrame:
    """Add ``revenue``, the quantity times the unit price."""
    return sales.selectExpr(
        "*", "CAST(quantity * unit_price AS DECIMAL(38, 2)) AS revenue"
    )


def with_net_revenue(sales: DataFrame) -> DataFrame:
    """Add ``gross`` and ``net`` revenue; net subtracts the line's selling fee and shipping cost."""
    return sales.selectExpr(
        "*",
        "CAST(quantity * unit_price AS DECIMAL(38, 2)) AS gross",
        "CAST(quantity * unit_price - selling_fee - shipping_cost AS DECIMAL(38, 2)) AS net",
    )
