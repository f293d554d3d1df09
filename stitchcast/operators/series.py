"""Daily demand series.

Sales are first reduced to one row per series and day, using partial aggregation. The size of a
series is then bounded by its date range regardless of sales volume, so it fits safely in a single
window partition (:func:`fill_gaps`) or a single row (:func:`pack_series`).
"""

from pyspark.sql import DataFrame

from stitchcast.functions import dates
from stitchcast.functions.expressions import RUNNING_FRAME, array_of, exprs, over
from stitchcast.partitioning import repartition_for_compute
from stitchcast.settings import SHOP, SHOP_CATEGORY, Keys

DAILY_MEASURES = ("units", "revenue", "n_sales", "n_products")
PACKED_COLUMNS = ("first_day", "last_day", "total_units", "n_days", "history")


def aggregate_daily_units(sales: DataFrame, keys: Keys = SHOP) -> DataFrame:
    """Sum the ``units`` sold per series and ``sale_day``. Days without sales are omitted."""
    return sales.groupBy(*keys, "sale_day").agg(*exprs("sum(quantity) AS units"))


def daily_totals(sales: DataFrame, keys: Keys = SHOP) -> DataFrame:
    """Aggregate units, revenue, sale count and distinct products per series and day with sales."""
    return sales.groupBy(*keys, "sale_day").agg(
        *exprs(
            "sum(quantity) AS units",
            "sum(revenue) AS revenue",
            "count(*) AS n_sales",
            "count(DISTINCT product) AS n_products",
        )
    )


def _repartition_for_reuse(df: DataFrame, keys: Keys) -> DataFrame:
    """Repartition by ``keys`` so that consumers of different columns can reuse one shuffle.

    Non-key columns are wrapped in an array to block column pruning, which would otherwise make
    Spark recompute the input for each consumer.
    """
    value_columns = ", ".join(column for column in df.columns if column not in keys)
    wrapped = repartition_for_compute(
        df.selectExpr(*keys, f"array(struct({value_columns})) AS wrapped"), keys
    )
    return wrapped.selectExpr(*keys, "inline(wrapped)").select(*df.columns)


def with_shop_span(
    totals: DataFrame, keys: Keys = SHOP_CATEGORY, period: str = "sale_day"
) -> DataFrame:
    """Add ``shop_first_day`` and ``shop_last_day``, the shop's first and last period with units.

    An inactive category must extend to its shop's last day, or its forecast would start from a
    stale date. Both sides of the join reuse one shuffle by series, so sales are scanned once and a
    large shop's daily rows are not concentrated in a single task.
    """
    has_extra_columns = not {*totals.columns} <= {*keys, period, "units"}
    partitioned = (
        _repartition_for_reuse(totals, keys)
        if has_extra_columns
        else repartition_for_compute(totals, keys)
    )
    active_period = f"IF(units > 0, {period}, NULL)"
    series_spans = partitioned.groupBy(*keys).agg(
        *exprs(f"min({active_period}) AS first", f"max({active_period}) AS last")
    )
    shop_spans = series_spans.selectExpr(
        *keys,
        f"min(first) {over(SHOP)} AS shop_first_day",
        f"max(last) {over(SHOP)} AS shop_last_day",
    )
    return partitioned.join(shop_spans, list(keys))


def fill_gaps(
    totals: DataFrame,
    keys: Keys = SHOP,
    measures: Keys = ("units",),
    *,
    period: str = "sale_day",
    step: int = 1,
    start: str | None = None,
    end: str | None = None,
    carried: Keys = (),
) -> DataFrame:
    """Fill missing periods with zero ``measures`` so each series has a row every ``step`` days.

    A series spans its own first to last period unless ``start`` or ``end`` extend it. Each row
    generates the missing periods that follow it, which avoids a calendar table join. Generated
    rows inherit the ``carried`` columns of their source row.
    """
    window = over(keys, period)
    is_first = f"lag({period}) {window} IS NULL"
    start_offset = f"IF({is_first}, datediff({start}, {period}), 0)" if start else "0"
    fill_end = f"coalesce(date_sub(lead({period}) {window}, {step}), {end or period})"
    return (
        repartition_for_compute(totals, keys)
        .selectExpr(
            "*",
            f"{start_offset} AS first_shift",
            f"datediff({fill_end}, {period}) AS last_shift",
        )
        .selectExpr("*", f"explode(sequence(first_shift, last_shift, {step})) AS shift")
        .selectExpr(
            *keys,
            f"date_add({period}, shift) AS {period}",
            *(f"IF(shift = 0, {measure}, 0) AS {measure}" for measure in measures),
            *carried,
        )
    )


def with_running_revenue(daily: DataFrame, keys: Keys = SHOP) -> DataFrame:
    """Add ``cum_revenue``, the cumulative revenue per series including the current day."""
    return daily.selectExpr(
        "*", f"sum(revenue) {over(keys, 'sale_day', RUNNING_FRAME)} AS cum_revenue"
    )


def with_calendar_fields(daily: DataFrame) -> DataFrame:
    """Add the weekday, its name, a weekend flag, the ISO week and the calendar month and year."""
    return daily.selectExpr(
        "*",
        "weekday(sale_day) AS weekday",
        f"{dates.day_name('weekday(sale_day)')} AS day_name",
        f"{dates.is_weekend('sale_day')} AS is_weekend",
        "weekofyear(sale_day) AS iso_week",
        "month(sale_day) AS month",
        "year(sale_day) AS year",
    )


def build_daily_series(sales: DataFrame, keys: Keys = SHOP) -> DataFrame:
    """Build gap-filled daily totals per series, with cumulative revenue and calendar fields.

    Cumulative revenue is computed before gap filling to avoid sorting days without sales. Those
    days have zero revenue, so the total is non-null from the first gap on, even if all prices are
    null.
    """
    running_window = over(keys, "sale_day", RUNNING_FRAME)
    totals = repartition_for_compute(
        daily_totals(sales.filter("sale_day IS NOT NULL"), keys), keys
    )
    running_totals = with_running_revenue(totals, keys).selectExpr(
        "*",
        f"datediff(sale_day, min(sale_day) {running_window}) >= count(*) {running_window} AS follows_gap",
    )
    daily = fill_gaps(
        running_totals, keys, DAILY_MEASURES, carried=("cum_revenue", "follows_gap")
    )
    cum_revenue_expr = (
        "coalesce(cum_revenue, IF(follows_gap OR n_sales = 0, 0, NULL)) AS cum_revenue"
    )
    return with_calendar_fields(
        daily.selectExpr("* EXCEPT (cum_revenue, follows_gap)", cum_revenue_expr)
    )


def pack_series(
    daily: DataFrame,
    keys: Keys = SHOP,
    *aggregates: str,
    end: str = "sale_day",
    fill_value: str = "0",
) -> DataFrame:
    """Pack each series into a single row, for models that need an ordered history.

    ``history`` holds the units for the ``n_days`` days from ``first_day`` to ``last_day``, with
    ``fill_value`` for missing days, and ``total_units`` is the sum of units. ``end`` names a column
    that extends the series. Spark builds the array only for plans that use it.
    """
    next_day = "coalesce(get(days, i + 1).sale_day, date_add(last_day, 1))"
    padding = f"array_repeat({fill_value}, datediff({next_day}, day.sale_day) - 1)"
    history = f"flatten(transform(days, (day, i) -> array(day.units) || {padding}))"
    grouped = repartition_for_compute(daily, keys).groupBy(*keys)
    packed = grouped.agg(
        *exprs(
            "min(sale_day) AS first_day",
            f"max({end}) AS last_day",
            "sum(units) AS total_units",
            "sort_array(collect_list(struct(sale_day, units))) AS days",
            *aggregates,
        )
    )
    n_days = "datediff(last_day, first_day) + 1"
    return packed.selectExpr(
        "* EXCEPT (days)", f"{n_days} AS n_days", f"{history} AS history"
    )


def unpack_series(packed: DataFrame, keys: Keys = SHOP) -> DataFrame:
    """Explode packed series into gap-filled daily ``units``."""
    exploded = repartition_for_compute(packed, keys).selectExpr(
        "*", "posexplode(history) AS (day, units)"
    )
    return exploded.selectExpr(*keys, "date_add(first_day, day) AS sale_day", "units")


def build_seasonal_profile(
    daily: DataFrame, keys: Keys = SHOP, end: str = "sale_day"
) -> DataFrame:
    """Apply :func:`pack_series` with the aggregates needed to compute seasonal factors.

    ``active_days`` counts the days with sales and ``active_mean`` is their mean units.
    ``weekday_units`` is an array starting on Monday. ``month_units`` and ``month_active_days`` are
    arrays starting in January, aggregated across years.
    """
    weekday_units = (f"sum(IF(weekday = {weekday}, units, 0))" for weekday in range(7))
    month_units = (f"sum(IF(month = {month}, units, 0))" for month in range(1, 13))
    month_active_days = (
        f"count_if(month = {month} AND units > 0)" for month in range(1, 13)
    )
    return pack_series(
        daily.selectExpr(
            *keys,
            *dict.fromkeys(["sale_day", end]),
            "units",
            "weekday(sale_day) AS weekday",
            "month(sale_day) AS month",
        ),
        keys,
        "count_if(units > 0) AS active_days",
        "avg(IF(units > 0, units, NULL)) AS active_mean",
        f"{array_of(weekday_units)} AS weekday_units",
        f"{array_of(month_units)} AS month_units",
        f"{array_of(month_active_days)} AS month_active_days",
        end=end,
    )
