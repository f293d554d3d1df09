"""Sales reports per shop. Ranks and shares are computed after aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from stitchcast.functions.arithmetic import percent, ratio
from stitchcast.functions.expressions import exprs, literal, over
from stitchcast.partitioning import with_row_number, top_n_per_key
from stitchcast.settings import SHOP, SHOP_CATEGORY, Keys

_PERIOD_AGGREGATES = ("min(sale_day) AS first_day", "max(sale_day) AS last_day")
_DAYS_SPANNED = "datediff(max(sale_day), min(sale_day)) + 1"


def _percent_of_total(measure: str, keys: Keys = SHOP) -> str:
    return percent(measure, f"sum({measure}) {over(keys)}")


def sales_spans(sales: DataFrame, keys: Keys = SHOP) -> DataFrame:
    """Return ``first_day``, ``last_day``, ``n_days`` and ``total_units`` for each series."""
    return sales.groupBy(*keys).agg(
        *exprs(
            *_PERIOD_AGGREGATES,
            f"{_DAYS_SPANNED} AS n_days",
            "sum(quantity) AS total_units",
        )
    )


def summarize_sales_kpis(sales: DataFrame, keys: Keys = SHOP) -> DataFrame:
    """Aggregate units, revenue, date range, days with sales and distinct products by ``keys``."""
    return sales.groupBy(*keys).agg(
        *exprs(
            "sum(quantity) AS units",
            "sum(revenue) AS revenue",
            *_PERIOD_AGGREGATES,
            f"{_DAYS_SPANNED} AS total_days",
            "count(DISTINCT sale_day) AS active_days",
            "count(DISTINCT product) AS n_products",
        )
    )


def summarize_finances(sales: DataFrame, keys: Keys = SHOP) -> DataFrame:
    """Aggregate gross and net revenue, fees, shipping, margin and mean ticket size by ``keys``."""
    totals = sales.groupBy(*keys).agg(
        *exprs(
            "count(*) AS n_sales",
            "sum(gross) AS gross",
            "CAST(sum(selling_fee) AS DECIMAL(38, 2)) AS fees",
            "CAST(sum(shipping_cost) AS DECIMAL(38, 2)) AS shipping",
        )
    )
    return totals.selectExpr("*", "gross - fees - shipping AS net").selectExpr(
        "*",
        f"{percent('net', 'gross')} AS margin_pct",
        f"{ratio('gross', 'n_sales')} AS mean_ticket",
    )


def rank_categories(sales: DataFrame, top_n: int = 3) -> DataFrame:
    """Rank each shop's categories by units and by revenue, and add their share of units."""
    totals = sales.groupBy(*SHOP_CATEGORY).agg(
        *exprs("sum(quantity) AS units", "sum(revenue) AS revenue")
    )
    return totals.selectExpr(
        "*",
        f"{_percent_of_total('units')} AS units_pct",
        f"row_number() {over(SHOP, 'units DESC, category')} AS units_rank",
        f"row_number() {over(SHOP, 'revenue DESC, category')} AS revenue_rank",
    ).selectExpr("*", f"units_rank <= {top_n} AS is_top")


def list_top_categories(sales: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each shop's best-selling categories as a comma-separated ``top_categories`` string."""
    totals = sales.groupBy(*SHOP_CATEGORY).agg(*exprs("sum(quantity) AS units"))
    sorted_categories = "sort_array(collect_list(struct(position, category))).category"
    return (
        top_n_per_key(totals, SHOP, "units DESC, category", top_n)
        .groupBy(*SHOP)
        .agg(*exprs(f"array_join({sorted_categories}, ', ') AS top_categories"))
    )


def profile_categories(sales: DataFrame) -> DataFrame:
    """Summarize sales per shop and category.

    Includes the sale count, revenue, distinct products and shipping states, date range and most
    frequent garment.
    """
    totals = (
        sales.groupBy(*SHOP_CATEGORY, "garment")
        .agg(
            *exprs(
                "count(*) AS sold",
                "sum(gross) AS gross",
                "sum(net) AS net",
                *_PERIOD_AGGREGATES,
            )
        )
        .groupBy(*SHOP_CATEGORY)
        .agg(
            *exprs(
                "sum(gross) AS gross",
                "sum(net) AS net",
                "min(first_day) AS first_day",
                "max(last_day) AS last_day",
                "min(struct(garment IS NULL, -sold, garment)).garment AS top_garment",
            )
        )
    )
    # Both aggregations count sales, so they reuse the same deduplication scan and shuffle.
    count_distinct_exprs = (
        "count(DISTINCT product) AS n_products",
        "count(DISTINCT ship_state) AS n_states",
    )
    counts = sales.groupBy(*SHOP_CATEGORY).agg(
        *exprs("count(*) AS n_sales", *count_distinct_exprs)
    )
    return totals.join(counts, list(SHOP_CATEGORY)).selectExpr(
        *SHOP_CATEGORY,
        "n_sales",
        "gross",
        "net",
        f"{ratio('gross', 'n_sales')} AS mean_ticket",
        "n_products",
        "n_states",
        "first_day",
        "last_day",
        "top_garment",
        f"{_percent_of_total('n_sales')} AS sales_pct",
        f"{percent('net', 'gross')} AS margin_pct",
    )


def compute_dimension_shares(sales: DataFrame, dimensions: dict[str, str]) -> DataFrame:
    """Break down each shop's sales by dimension value. ``dimensions`` maps names to columns."""
    stack_args = ", ".join(
        f"{literal(name)}, coalesce({column}, 'unknown')"
        for name, column in dimensions.items()
    )
    counts = (
        sales.selectExpr(
            "shop_id", f"stack({len(dimensions)}, {stack_args}) AS (dimension, label)"
        )
        .groupBy("shop_id", "dimension", "label")
        .agg(*exprs("count(*) AS n_sales"))
    )
    partition_keys = ["shop_id", "dimension"]
    return counts.selectExpr(
        "*",
        f"{_percent_of_total('n_sales', partition_keys)} AS share_pct",
        f"row_number() {over(partition_keys, 'n_sales DESC, label')} AS position",
    )


def get_monthly_top_categories(sales: DataFrame) -> DataFrame:
    """Return each shop's best-selling category per month, its share, and a new-leader flag."""
    monthly_leaders = (
        sales.selectExpr("*", "trunc(sale_day, 'month') AS month_start")
        .groupBy("shop_id", "month_start", "category")
        .agg(*exprs("sum(quantity) AS sold"))
        .groupBy("shop_id", "month_start")
        .agg(
            *exprs(
                "min(struct(-sold, category)).category AS category",
                "max(sold) AS units",
                "sum(sold) AS month_units",
            )
        )
    )
    return monthly_leaders.selectExpr(
        "*",
        f"{percent('units', 'month_units')} AS share_pct",
        f"coalesce(category != lag(category) {over(SHOP, 'month_start')}, false) AS is_new_leader",
    )


def estimate_distinct_counts(sales: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Estimate the number of distinct products and shops per category and month.

    Theta sketches retain the smallest hashes, so they have a bounded size, merge in any order and
    ignore duplicates. They are exact up to 2 ** ``log2_entries`` distinct values; beyond that, the
    default gives a relative error of about 1%.
    """

    def approx_distinct_expr(column: str) -> str:
        return f"theta_sketch_estimate(theta_sketch_agg(xxhash64({column}), {log2_entries}))"

    return (
        sales.selectExpr("*", "trunc(sale_day, 'month') AS month_start")
        .groupBy("category", "month_start")
        .agg(
            *exprs(
                f"{approx_distinct_expr('product')} AS n_products",
                f"{approx_distinct_expr('shop_id')} AS n_shops",
            )
        )
    )


def list_transactions(sales: DataFrame) -> DataFrame:
    """Assign row numbers to each shop's sales, newest first. Scales to shops of any size."""
    return with_row_number(sales, SHOP, desc("sold_at"), "sale_id")
