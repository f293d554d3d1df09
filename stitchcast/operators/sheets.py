"""Date parsing, cleaning and rejection reporting for manually maintained sales sheets.

Sheet-level properties are aggregated and joined back with a salt based on row ranges, so a sheet
of any size is distributed across many tasks.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from stitchcast.functions import parsing
from stitchcast.functions.expressions import exprs, literal, named
from stitchcast.operators import cleaning
from stitchcast.partitioning import salted_join
from stitchcast.scratch import materialize
from stitchcast.settings import Keys

RAW_INPUT_COLUMNS = (
    "order_ref",
    "date_text",
    "other_date_text",
    "quantity_text",
    "price_text",
    "product_text",
    "category_text",
)

_ROW_SPAN = ("min(row_no) AS first_row", "max(row_no) AS last_row")


def _join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: Keys, how: str = "left"
) -> DataFrame:
    span = ("first_row", "last_row")
    return salted_join(
        df, aggregates, keys, position="row_no", span=span, width=100_000, how=how
    )


def split_by_arrival(
    sheet_rows: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split rows into sheets first uploaded before ``cutoff`` and the rest, keeping sheets intact."""
    early_sheets = materialize(
        sheet_rows.groupBy("sheet_id")
        .agg(*exprs(*_ROW_SPAN, "min(uploaded_at) AS arrived_at"))
        .filter(f"arrived_at < {literal(cutoff)}")
    )
    return (
        _join_group_aggregates(sheet_rows, early_sheets, ["sheet_id"], "left_semi"),
        _join_group_aggregates(sheet_rows, early_sheets, ["sheet_id"], "left_anti"),
    )


def detect_date_sources(sheet_rows: DataFrame) -> DataFrame:
    """Detect whether each sheet's dates are ``text``, ``serial`` or in the ``other`` column."""
    date_profiles = (
        cleaning.with_date_candidates(sheet_rows, "date_text")
        .selectExpr("*", f"{parsing.strip('other_date_text')} AS other")
        .selectExpr("*", f"{parsing.text_date('other')} AS other_date")
        .groupBy("sheet_id")
        .agg(
            *exprs(
                *_ROW_SPAN,
                *named(cleaning.DATE_PROFILE_AGGREGATES),
                "count(*) AS n_rows",
                "count(other_date) AS n_other_dates",
                "min(other_date) AS first_other_date",
            )
        )
        .selectExpr("*", f"{cleaning.is_serial_date_column('n_rows')} AS is_serial")
    )
    source_expr = f"""CASE
        WHEN {cleaning.is_implausible_start_date("IF(is_serial, first_serial_date, first_text_date)")}
            AND {cleaning.is_valid_date_fallback("n_other_dates", "first_other_date", "n_rows")} THEN 'other'
        WHEN is_serial THEN 'serial'
        ELSE 'text' END"""
    return date_profiles.selectExpr(
        "sheet_id", "first_row", "last_row", f"{source_expr} AS date_source"
    )


def with_sheet_dates(df: DataFrame, date_sources: DataFrame) -> DataFrame:
    """Add each sheet's ``date_source`` and parse ``sold_at`` from it (null if unparseable)."""
    return cleaning.with_sold_at(
        _join_group_aggregates(df, date_sources, ["sheet_id"]).drop(
            "first_row", "last_row"
        ),
        text="IF(date_source = 'other', other_date_text, date_text)",
        is_serial="date_source = 'serial'",
    )


def clean_sheets(sheet_rows: DataFrame, price_is_total: bool = False) -> DataFrame:
    """Return sales with a valid date and a quantity of at least 1, deduplicated per sheet."""
    deduplicated = sheet_rows.groupBy("sheet_id", *RAW_INPUT_COLUMNS).agg(
        *exprs(
            "min(row_no) AS row_no",
            "min_by(shop_id, row_no) AS shop_id",
            "min_by(uploaded_at, row_no) AS uploaded_at",
        )
    )
    dated_rows = with_sheet_dates(deduplicated, detect_date_sources(sheet_rows))
    return (
        cleaning.with_clean_values(dated_rows, price_is_total)
        .filter("sold_at IS NOT NULL AND quantity >= 1")
        .selectExpr(
            "sheet_id",
            "row_no",
            "shop_id",
            "uploaded_at",
            f"{cleaning.sale_code()} AS sale_code",
            "sold_at",
            "product",
            "category",
            "quantity",
            "unit_price",
            "revenue",
        )
    )


def _rejection_reason_expr(is_duplicate: str) -> str:
    return f"""CASE WHEN sold_at IS NULL THEN 'bad_date'
                    WHEN quantity < 1 THEN 'bad_quantity'
                    WHEN {is_duplicate} THEN 'duplicate' END"""


def get_rejected_rows(sheet_rows: DataFrame) -> DataFrame:
    """Return the full rows that :func:`clean_sheets` drops, with the first matching ``reason``."""
    dedup_keys = ["sheet_id", "line"]
    keyed_rows = sheet_rows.selectExpr(
        "*", f"struct({', '.join(RAW_INPUT_COLUMNS)}) AS line"
    )
    duplicates = (
        keyed_rows.groupBy(*dedup_keys)
        .agg(*exprs(*_ROW_SPAN))
        .filter("first_row < last_row")
    )
    flagged = _join_group_aggregates(keyed_rows, duplicates, dedup_keys).selectExpr(
        *sheet_rows.columns, "nullif(first_row, row_no) AS earlier_copy"
    )
    return (
        cleaning.with_clean_values(
            with_sheet_dates(flagged, detect_date_sources(sheet_rows))
        )
        .selectExpr(
            "*", f"{_rejection_reason_expr('earlier_copy IS NOT NULL')} AS reason"
        )
        .filter("reason IS NOT NULL")
        .selectExpr(
            *sheet_rows.columns,
            "reason",
            "IF(reason = 'duplicate', earlier_copy, NULL) AS duplicate_of",
        )
    )


def count_rejections(rejected_rows: DataFrame) -> DataFrame:
    """Count rejected rows per sheet and reason."""
    return rejected_rows.groupBy("sheet_id", "reason").agg(*exprs("count(*) AS n_rows"))


def count_rejections_from_raw(sheet_rows: DataFrame) -> DataFrame:
    """Derive the counts of :func:`get_rejected_rows` from distinct rows and their frequencies."""
    distinct_rows = sheet_rows.groupBy("sheet_id", *RAW_INPUT_COLUMNS).agg(
        *exprs("min(row_no) AS row_no", "count(*) AS n_copies")
    )
    return (
        cleaning.with_clean_values(
            with_sheet_dates(distinct_rows, detect_date_sources(sheet_rows))
        )
        .selectExpr("*", f"{_rejection_reason_expr('n_copies > 1')} AS reason")
        .filter("reason IS NOT NULL")
        .groupBy("sheet_id", "reason")
        .agg(*exprs("sum(n_copies - int(reason = 'duplicate')) AS n_rows"))
    )
