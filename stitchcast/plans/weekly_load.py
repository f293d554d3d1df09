"""Build weekly per-category tables from the sales ledger. A rerun replaces them atomically.

Tables: ``enriched_sales``, ``weekly_panel``, ``weekly_matrix`` with its ``category_order``,
``weekly_naive_errors`` and ``category_profiles``.
"""

from functools import partial

from pyspark.sql import DataFrame

from stitchcast.functions.dates import week_start
from stitchcast.functions.expressions import exprs
from stitchcast.operators import weekly
from stitchcast.operators.ledger import (
    MONEY_COLUMNS,
    deduplicate_sales,
    with_net_revenue,
)
from stitchcast.operators.retail_calendar import (
    with_event_weeks,
    with_nearby_event,
    with_retail_calendar,
)
from stitchcast.operators.sales_reports import profile_categories
from stitchcast.partitioning import repartition_for_compute
from stitchcast.session import run_concurrently
from stitchcast.settings import SHOP, SHOP_CATEGORY, SHOP_DAY
from stitchcast.sources.store import Batch, Store

_SALE_DETAIL_COLUMNS = (
    "sold_at",
    "product",
    "category",
    "garment",
    "ship_state",
    "ship_country",
    *MONEY_COLUMNS,
)


def _build_full_panel(sales: DataFrame) -> DataFrame:
    panel = weekly.build_panel(
        sales, weekly.MONEY_MEASURES, weekly.DISTINCT_COUNT_COLUMNS
    )
    return weekly.with_week_calendar(panel)


def _write_matrix(batch: Batch, panel: DataFrame) -> None:
    category_order = batch.replace("category_order", weekly.category_order(panel))
    batch.replace(
        "weekly_matrix",
        weekly.build_model_matrix(
            repartition_for_compute(panel, SHOP_CATEGORY), category_order
        ),
    )


def load_weekly_matrix(store: Store, ledger: DataFrame) -> None:
    """Write only the panel, the model matrix and the order of its one-hot category flags."""
    sales = with_net_revenue(
        deduplicate_sales(ledger, "product", "category", "ship_state", *MONEY_COLUMNS)
    )
    with store.batch("weekly matrix") as batch:
        _write_matrix(batch, batch.replace("weekly_panel", _build_full_panel(sales)))


def load_weekly_tables(
    store: Store, ledger: DataFrame, shops: DataFrame, events: DataFrame
) -> None:
    """Write all weekly tables, building downstream tables from the materialized upstream ones."""
    spark = store.spark
    sales_with_revenue = with_net_revenue(
        deduplicate_sales(ledger, *_SALE_DETAIL_COLUMNS, by=SHOP_DAY)
    )
    enriched = with_nearby_event(
        with_retail_calendar(sales_with_revenue, shops), events
    )
    with store.batch("weekly tables") as batch:
        sales = batch.replace("enriched_sales", enriched)

        def write_panel_tables() -> None:
            panel = batch.replace(
                "weekly_panel", with_event_weeks(_build_full_panel(sales), events)
            )
            run_concurrently(
                spark,
                partial(_write_matrix, batch, panel),
                partial(
                    batch.replace,
                    "weekly_naive_errors",
                    weekly.compute_naive_errors(panel),
                ),
            )

        write_profiles = partial(
            batch.replace, "category_profiles", profile_categories(sales)
        )
        run_concurrently(spark, write_panel_tables, write_profiles)


def weekly_report(store: Store) -> DataFrame:
    """Summarize the stored weekly tables by shop."""

    def aggregate_by_shop(table: str, *aggregates: str) -> DataFrame:
        return store.read(table).groupBy(*SHOP).agg(*exprs(*aggregates))

    sales_stats = aggregate_by_shop(
        "category_profiles",
        "sum(n_sales) AS n_sales",
        "count(*) AS n_categories",
        "sum(gross) AS gross",
        "sum(net) AS net",
        f"{week_start('min(first_day)')} AS first_week",
        f"{week_start('max(last_day)')} AS last_week",
    )
    panel_stats = aggregate_by_shop(
        "weekly_panel",
        "count_if(weeks_since_start = 0) AS kept_categories",
        "count(*) AS panel_rows",
        "sum(units) AS panel_units",
        "sum(has_event) AS event_rows",
    )
    count_exprs = [
        f"coalesce({name}, 0) AS {name}"
        for name in (*panel_stats.columns[1:], "matrix_rows")
    ]
    return (
        sales_stats.join(panel_stats, "shop_id", "left")
        .join(
            aggregate_by_shop("weekly_matrix", "count(*) AS matrix_rows"),
            "shop_id",
            "left",
        )
        .join(
            aggregate_by_shop("weekly_naive_errors", "avg(abs_error) AS naive_mae"),
            "shop_id",
            "left",
        )
        .selectExpr(*sales_stats.columns, *count_exprs, "naive_mae")
    )
