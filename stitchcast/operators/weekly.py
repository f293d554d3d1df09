"""Weekly demand panel per shop and category, with model features and naive forecast errors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from stitchcast.functions import dates
from stitchcast.functions.arithmetic import percent, ratio_or_zero
from stitchcast.functions.expressions import (
    RUNNING_FRAME,
    exprs,
    flag,
    trailing_frame,
    named,
    over,
)
from stitchcast.operators.factors import combined_factor_on, factor_on
from stitchcast.operators.series import fill_gaps, with_shop_span
from stitchcast.partitioning import (
    repartition_for_aggregation,
    with_row_number,
    repartition_for_compute,
)
from stitchcast.settings import SHOP_CATEGORY

MONEY_MEASURES = {
    "gross": "sum(gross)",
    "net": "sum(net)",
    "mean_ticket": ratio_or_zero("sum(gross)", "count(*)"),
}
DISTINCT_COUNT_COLUMNS = {"n_products": "product", "n_states": "ship_state"}
ACTIVE_DAYS = {"active_days": "bit_count(bit_or(shiftleft(1, weekday(sale_day))))"}

PANEL_KEYS = [*SHOP_CATEGORY, "week_start"]


def weekly_window_clause(window_frame: str = "") -> str:
    """Return an ``OVER`` clause partitioned by shop and category and ordered by week."""
    return over(SHOP_CATEGORY, "week_start", window_frame)


def _with_first_occurrence_flags(
    sales: DataFrame, distinct_columns: dict[str, str]
) -> DataFrame:
    """Flag one sale per panel key and value, avoiding the row expansion of multiple distinct counts."""
    flag_exprs = (
        f"{column} IS NOT NULL AND row_number() {over([*PANEL_KEYS, column], column)} = 1 AS adds_{name}"
        for name, column in distinct_columns.items()
    )
    return repartition_for_aggregation(sales, PANEL_KEYS).selectExpr("*", *flag_exprs)


def build_panel(
    sales: DataFrame,
    extra_measures: dict[str, str] | None = None,
    distinct_columns: dict[str, str] | None = None,
    min_sales: int = 2,
    pad_weeks: int = 0,
) -> DataFrame:
    """Build a weekly panel over each shop's date range for categories with at least ``min_sales``.

    Computes ``units``, ``n_sales``, ``extra_measures`` and the distinct counts of
    ``distinct_columns``, all 0 in weeks without sales. ``pad_weeks`` appends empty weeks after the
    shop's last sale.
    """
    measures = {
        "units": "sum(quantity)",
        "n_sales": "count(*)",
        **(extra_measures or {}),
    }
    distinct_counts = {
        name: f"count_if(adds_{name})" for name in distinct_columns or {}
    }
    with_week = sales.selectExpr("*", f"{dates.week_start('sale_day')} AS week_start")
    grouped = (
        _with_first_occurrence_flags(with_week, distinct_columns)
        if distinct_columns
        else with_week
    ).groupBy(*PANEL_KEYS)
    weekly_totals = grouped.agg(*exprs(*named(measures), *named(distinct_counts)))
    eligible_totals = (
        repartition_for_compute(
            with_shop_span(weekly_totals, period="week_start"), SHOP_CATEGORY
        )
        .selectExpr("*", f"sum(n_sales) {over(SHOP_CATEGORY)} AS category_sales")
        .filter(f"category_sales >= {min_sales}")
    )
    return fill_gaps(
        eligible_totals,
        SHOP_CATEGORY,
        [*measures, *distinct_counts],
        period="week_start",
        step=7,
        start="shop_first_day",
        end=f"date_add(shop_last_day, {7 * pad_weeks})",
    )


def with_week_calendar(panel: DataFrame) -> DataFrame:
    """Add calendar columns derived from each week's Monday, plus ``weeks_since_start``."""
    return panel.selectExpr(
        "*",
        f"{dates.year_week('week_start')} AS year_week",
        "year(week_start) AS year",
        "month(week_start) AS month",
        "weekofyear(week_start) AS iso_week",
        f"{dates.season('week_start')} AS season",
        f"{dates.is_resolution('week_start')} AS is_resolution",
        f"row_number() {weekly_window_clause()} - 1 AS weeks_since_start",
    )


def with_lag_features(panel: DataFrame) -> DataFrame:
    """Add lags, rolling stats of prior weeks, weekly change and cumulative units (0 if undefined)."""
    features = {
        f"lag_{weeks}": f"lag(units, {weeks}) {weekly_window_clause()}"
        for weeks in (1, 2, 3, 4)
    }
    for weeks in (2, 4):
        features[f"mean_{weeks}"] = (
            f"avg(units) {weekly_window_clause(trailing_frame(weeks, skip=1))}"
        )
        features[f"std_{weeks}"] = (
            f"stddev_samp(units) {weekly_window_clause(trailing_frame(weeks, skip=1))}"
        )
    features["max_4"] = f"max(units) {weekly_window_clause(trailing_frame(4, skip=1))}"
    features["change"] = f"units - {features['lag_1']}"
    return panel.selectExpr(
        "*",
        *(f"coalesce({expr}, 0) AS {name}" for name, expr in features.items()),
        f"{ratio_or_zero(features['change'], features['lag_1'])} AS change_ratio",
        f"sum(units) {weekly_window_clause(RUNNING_FRAME)} AS cum_units",
    )


def category_order(panel: DataFrame) -> DataFrame:
    """Assign a 1-based index to the distinct categories across all shops, in code-point order."""
    return with_row_number(panel.select("category").distinct(), [], "category")


def build_model_matrix(panel: DataFrame, category_index: DataFrame) -> DataFrame:
    """Build training rows from a panel with calendar columns, using units as the ``target``.

    Category and season are one-hot encoded; ``category_flags`` follows ``category_index``. A shop's
    first week has no history, so it is only used to compute lags. The index is safe to broadcast
    because it has no more entries than a single row's one-hot vector.
    """
    leading_zeros = "array_repeat(0, int(position - 1))"
    trailing_zeros = "array_repeat(0, int(size - position))"
    features = with_lag_features(panel).filter("weeks_since_start > 0")
    return (
        features.join(broadcast(category_index), "category", "left")
        .withColumn("size", category_index.selectExpr("count(*)").scalar())
        .selectExpr(
            *SHOP_CATEGORY,
            "* EXCEPT (shop_id, category, position, size)",
            "units AS target",
            f"{leading_zeros} || array(1) || {trailing_zeros} AS category_flags",
            *(
                f"{flag(f'season = {season!r}')} AS is_{season}"
                for season in dates.SEASONS
            ),
        )
    )


def compute_naive_errors(panel: DataFrame) -> DataFrame:
    """Compute naive (previous-week) forecast errors. Any error on a zero actual counts as 100%."""
    pct_error = (
        f"coalesce({percent('abs_error', 'actual')}, IF(predicted > 0, 100D, 0D))"
    )
    return (
        panel.selectExpr(
            *PANEL_KEYS,
            "units AS actual",
            f"lag(units) {weekly_window_clause()} AS predicted",
        )
        .filter("predicted IS NOT NULL")
        .selectExpr("*", "abs(actual - predicted) AS abs_error")
        .selectExpr("*", f"{pct_error} AS pct_error")
    )


def with_transfer_features(panel: DataFrame, is_observed: str = "true") -> DataFrame:
    """Add seasonal-transfer expected units and the previous week's actual-to-expected ratio.

    The panel must have the :data:`ACTIVE_DAYS` measure and a ``factors`` column. Factors are scaled
    by the mean units per day with sales in weeks matching ``is_observed``, or 0 if there are none.
    """
    series_window = over(SHOP_CATEGORY)
    observed_totals = (
        f"sum(IF({is_observed}, {name}, 0)) {series_window}"
        for name in ("units", "active_days")
    )
    days = (f"date_add(week_start, {weekday})" for weekday in range(7))
    expected_units = " + ".join(
        f"greatest(0D, active_mean * {combined_factor_on(day)})" for day in days
    )
    prior_ratio = ratio_or_zero(
        f"lag(units) {weekly_window_clause()}",
        f"lag(expected_units) {weekly_window_clause()}",
    )
    return (
        panel.selectExpr("*", f"{ratio_or_zero(*observed_totals)} AS active_mean")
        .selectExpr(
            "* EXCEPT (active_mean, active_days, factors)",
            f"{factor_on('month', 'week_start')} AS month_factor",
            f"{expected_units} AS expected_units",
        )
        .selectExpr("*", f"{prior_ratio} AS prior_ratio")
    )
