"""Queries for cleaning and loading manually maintained sales spreadsheets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stitchcast.operators import sheets
from stitchcast.operators.cleaning import with_clean_values
from stitchcast.plans.sheet_load import (
    load_sheets,
    quarantine_sheet_rows,
    snapshot_report,
)
from stitchcast.queries.inputs import open_store
from stitchcast.settings import AS_OF
from stitchcast.sources.tables import read_table


def _read_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_rows")


def parse_sheet_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse sale timestamps from text, a spreadsheet serial date or the second date column."""
    raw_rows = _read_sheet_rows(spark, data_dir)
    parsed = sheets.with_sheet_dates(raw_rows, sheets.detect_date_sources(raw_rows))
    return parsed.selectExpr("sheet_id", "row_no", "sold_at", "date_source")


def clean_sheet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse quantities, prices, products and categories, keeping rows with at least one unit."""
    cleaned = with_clean_values(_read_sheet_rows(spark, data_dir)).filter(
        "quantity >= 1"
    )
    return cleaned.selectExpr(
        "sheet_id", "row_no", "quantity", "unit_price", "revenue", "product", "category"
    )


def sheet_sales_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, deduplicated sales from all sheets, each with a deterministic ID."""
    return sheets.clean_sheets(_read_sheet_rows(spark, data_dir)).drop("uploaded_at")


def sheet_quarantine(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine rows rejected during cleaning and return them so shops can correct them."""
    store = open_store(spark, store_dir)
    quarantine_sheet_rows(store, _read_sheet_rows(spark, data_dir))
    return store.read("rejected_sheet_rows").selectExpr(
        "sheet_id",
        "row_no",
        "shop_id",
        "reason",
        "duplicate_of",
        "date_text",
        "quantity_text",
    )


def sheet_rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows by sheet and rejection reason."""
    return sheets.count_rejections_from_raw(_read_sheet_rows(spark, data_dir))


def replace_shop_snapshots(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = datetime(2025, 11, 1),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load sheets uploaded before ``cutoff``, then the rest, and report each shop's snapshot."""
    store = open_store(spark, store_dir)
    early_rows, late_rows = sheets.split_by_arrival(
        _read_sheet_rows(spark, data_dir), cutoff
    )
    for rows, loaded_at in ((early_rows, cutoff), (late_rows, as_of)):
        load_sheets(store, rows, loaded_at=loaded_at)
    return snapshot_report(store)
