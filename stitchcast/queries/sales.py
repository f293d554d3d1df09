"""Reports and exports built directly from the sales ledger."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stitchcast.functions.expressions import literal
from stitchcast.operators import sales_reports
from stitchcast.operators.ledger import (
    MONEY_COLUMNS,
    clean_sale_lines,
    with_net_revenue,
    with_revenue,
)
from stitchcast.operators.outliers import estimate_fences
from stitchcast.operators.retail_calendar import with_nearby_event, with_retail_calendar
from stitchcast.operators.series import aggregate_daily_units
from stitchcast.plans.exports import export_history, load_ledger_table, read_history
from stitchcast.queries.inputs import Inputs
from stitchcast.scratch import new_scratch_path
from stitchcast.settings import SHOP_CATEGORY
from stitchcast.sources.catalog import drop_external_table


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's sales KPIs and the date range they cover."""
    sales = with_revenue(Inputs(spark, data_dir).sales("product", "unit_price"))
    return sales_reports.summarize_sales_kpis(sales)


def financial_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's gross and net revenue, margin and average transaction value."""
    return sales_reports.summarize_finances(
        with_net_revenue(Inputs(spark, data_dir).sales(*MONEY_COLUMNS))
    )


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each shop's categories by units and by revenue, flagging the top three by units."""
    sales = with_revenue(Inputs(spark, data_dir).sales("category", "unit_price"))
    return sales_reports.rank_categories(sales)


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales per shop and category.

    Includes sales volume, revenue, distinct product and state counts, date range and the most
    frequent garment.
    """
    sales = Inputs(spark, data_dir).sales(
        "category", "product", "garment", "ship_state", *MONEY_COLUMNS
    )
    return sales_reports.profile_categories(with_net_revenue(sales))


def garment_and_state_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's sales shares by garment type and by destination state."""
    sales = Inputs(spark, data_dir).sales("garment", "ship_state")
    return sales_reports.compute_dimension_shares(
        sales, {"garment": "garment", "state": "ship_state"}
    )


def monthly_category_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's top category per month to show shifts and spikes in demand."""
    return sales_reports.get_monthly_top_categories(
        Inputs(spark, data_dir).sales("category")
    )


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sale with net revenue, an international flag and retail calendar fields."""
    inputs = Inputs(spark, data_dir)
    sales = with_net_revenue(inputs.sales("ship_country", *MONEY_COLUMNS))
    enriched = with_retail_calendar(sales, inputs["shops"])
    return enriched.drop("sale_day", "quantity", "ship_country", *MONEY_COLUMNS)


def nearby_event_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale to the earliest shopping event within a week of it, if any."""
    inputs = Inputs(spark, data_dir)
    return with_nearby_event(inputs.sales(), inputs["event_calendar"]).drop("quantity")


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product and shop counts per category and month, across all shops."""
    sale_lines = clean_sale_lines(
        Inputs(spark, data_dir)["shop_sales"], "category", "product"
    )
    return sales_reports.estimate_distinct_counts(sale_lines)


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-category outlier thresholds for a shop's daily units sold."""
    daily = aggregate_daily_units(
        Inputs(spark, data_dir).sales("category"), SHOP_CATEGORY
    )
    return estimate_fences(daily, ["category"])


def export_history_csv(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export all transactions and daily series as CSV, then read back the transactions."""
    output_dir = export_dir or new_scratch_path(spark, "history")
    export_history(Inputs(spark, data_dir)["shop_sales"], output_dir)
    return read_history(spark, output_dir).transactions


def table_write_modes(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 7, 1)
) -> DataFrame:
    """Apply each write mode to a ledger table and report its state after every write.

    Create the table from rows received before ``cutoff``, append the rest, attempt a second
    create (which is rejected), and overwrite the table with the deduplicated rows.
    """
    ledger = Inputs(spark, data_dir)["shop_sales"]
    before_cutoff = f"received_at < {literal(cutoff)}"
    writes = [
        ("fail", ledger.filter(before_cutoff)),
        ("append", ledger.filter(f"NOT {before_cutoff}")),
        ("fail", ledger),
        ("replace", ledger.distinct()),
    ]
    table_name = f"ledger_{uuid.uuid4().hex}"
    report = load_ledger_table(writes, table_name, new_scratch_path(spark, "ledger"))
    drop_external_table(spark, table_name)
    return report
