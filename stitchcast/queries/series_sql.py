"""DuckDB SQL equivalents of the queries in :mod:`stitchcast.queries.series`."""

from stitchcast.queries.inputs_sql import (
    CATEGORY_SERIES,
    DEFAULT_FACTORS,
    SAVED_FACTORS,
    SERIES,
    SHOP_FACTORS,
    daily_series_sql,
)

_DAILY_WINDOW = "WINDOW w AS (PARTITION BY shop_id ORDER BY sale_day)"
_LAGS = ", ".join(f"lag(units, {k}, 0) OVER w AS lag_{k}" for k in (1, 7, 14, 21, 28))
_CYCLICAL_FEATURES = """
    round(sin(2 * pi() * weekday / 7), 6) AS weekday_sin,
    round(cos(2 * pi() * weekday / 7), 6) AS weekday_cos,
    round(sin(2 * pi() * month / 12), 6) AS month_sin,
    round(cos(2 * pi() * month / 12), 6) AS month_cos"""


def _rolling_agg_sql(agg_func: str, window_days: int, offset: int) -> str:
    frame = f"{window_days + offset - 1} PRECEDING AND {offset} PRECEDING"
    return f"{agg_func}(units) OVER (w ROWS BETWEEN {frame})"


def _rolling_stats_sql(std_func: str, offset: int) -> str:
    stats = [("mean", "avg", k) for k in (7, 14, 30)] + [
        ("std", std_func, k) for k in (7, 14, 30)
    ]
    stats += [("max", "max", 7), ("min", "min", 7)]
    return ", ".join(
        f"coalesce({_rolling_agg_sql(agg_func, k, offset)}, 0) AS {name}_{k}"
        for name, agg_func, k in stats
    )


_CAUSAL_FEATURE_EXPRS = f"""
    {_LAGS}, {_rolling_stats_sql("stddev_pop", 1)},
    coalesce(CASE WHEN day_no > 14 THEN
        100 * ({_rolling_agg_sql("sum", 7, 1)} / nullif({_rolling_agg_sql("sum", 7, 8)}, 0) - 1) END, 0)
        AS week_change_pct,
    if(day_no > 7, lag_1 - lag_7, 0) AS momentum_7"""

DAILY_SERIES = f"""
WITH {SERIES}
SELECT shop_id, sale_day, units, revenue, n_sales, n_products, cum_revenue, weekday,
       dayname(sale_day) AS day_name, (weekday >= 5)::INT AS is_weekend,
       week(sale_day)::INT AS iso_week, month, year(sale_day)::INT AS year
FROM series"""

CATEGORY_DAILY_SERIES = f"""
WITH {CATEGORY_SERIES}
SELECT * EXCLUDE (month),
       sum(revenue) OVER (PARTITION BY shop_id, category ORDER BY sale_day) AS cum_revenue
FROM category_series"""

SALES_HISTORY_PAGE = f"""
WITH {SERIES}
SELECT shop_id, sale_day, n_days - day_no + 1 AS position, units, revenue, n_sales, n_products,
       dayname(sale_day) AS day_name, (weekday >= 5)::INT AS is_weekend, n_days AS total_days
FROM series WHERE n_days - day_no < 500"""

MERGE_LATE_SALES = f"""
WITH {SERIES},
early_sales AS (SELECT * FROM sales WHERE received_at < TIMESTAMP '2025-12-01'),
early AS ({daily_series_sql("early_sales")})
SELECT shop_id, sale_day, s.units, s.revenue, s.n_sales, s.n_products, s.cum_revenue,
       CASE WHEN e.units IS NULL THEN 'inserted'
            WHEN (s.units, s.revenue, s.n_sales, s.n_products, s.cum_revenue)
               = (e.units, e.revenue, e.n_sales, e.n_products, e.cum_revenue) THEN 'unchanged'
            ELSE 'updated' END AS change
FROM series s LEFT JOIN early e USING (shop_id, sale_day)"""

DAILY_FEATURE_MATRIX = f"""
WITH {SERIES}, {DEFAULT_FACTORS}
SELECT shop_id, sale_day, units, weekday, month, (weekday >= 5)::INT AS is_weekend,
       {_LAGS}, {_rolling_stats_sql("stddev_samp", 0)},
       coalesce(100 * (mean_7 / nullif({_rolling_agg_sql("avg", 7, 7)}, 0) - 1), 0) AS week_change_pct,
       coalesce(units - lag(units, 7) OVER w, 0) AS momentum_7,
       factors['weekday' || weekday] AS weekday_factor, factors['month' || month] AS month_factor,
       factors['correction' || month] AS correction_factor,
       weekday_factor * month_factor * correction_factor AS combined_factor, {_CYCLICAL_FEATURES},
       day_no - 1 AS days_since_start, coalesce((day_no - 1) / nullif(n_days - 1, 0), 0) AS trend
FROM (SELECT *, (SELECT factors FROM defaults) AS factors FROM series) {_DAILY_WINDOW}"""

CAUSAL_FEATURES = f"""
WITH {SERIES}
SELECT shop_id, sale_day, units, {_CAUSAL_FEATURE_EXPRS} FROM series {_DAILY_WINDOW}"""

NEXT_DAY_FEATURES = f"""
WITH {SERIES}, {SAVED_FACTORS},
extended AS (
    SELECT shop_id, sale_day, units, day_no FROM series
    UNION ALL SELECT shop_id, sale_day + 1, NULL, day_no + 1 FROM series WHERE day_no = n_days),
next_days AS (
    SELECT *, (isodow(sale_day) - 1)::INT AS weekday, month(sale_day)::INT AS month,
           {SHOP_FACTORS} AS factors
    FROM (SELECT *, {_CAUSAL_FEATURE_EXPRS} FROM extended {_DAILY_WINDOW}) LEFT JOIN saved USING (shop_id)
    WHERE units IS NULL)
SELECT shop_id, sale_day AS forecast_day, weekday, month, (weekday >= 5)::INT AS is_weekend,
       lag_1, lag_7, lag_14, lag_21, lag_28, mean_7, mean_14, mean_30, std_7, std_14, max_7, min_7,
       week_change_pct, momentum_7, factors['weekday' || weekday] AS weekday_factor,
       factors['month' || month] AS month_factor,
       weekday_factor * month_factor * factors['correction' || month] AS combined_factor, {_CYCLICAL_FEATURES},
       day_no - 1 AS days_since_start, coalesce((day_no - 1) / nullif(day_no - 2, 0), 0) AS trend
FROM next_days"""

TREND_INSIGHTS = f"""
WITH {SERIES},
means AS (
    SELECT *, avg(units) OVER (PARTITION BY shop_id, weekday) AS weekday_mean,
           avg(units) OVER (PARTITION BY shop_id, month) AS month_mean,
           (n_days - day_no) // 30 AS months_back
    FROM series)
SELECT shop_id, first(weekday ORDER BY weekday_mean DESC, weekday) AS best_weekday,
       max(weekday_mean) AS best_weekday_mean,
       first(month ORDER BY month_mean DESC, month) AS best_month,
       max(month_mean) AS best_month_mean,
       CASE WHEN count(*) >= 60 THEN coalesce(100 * (sum(units) FILTER (months_back = 0)
           / nullif(sum(units) FILTER (months_back = 1), 0) - 1), 0) END AS change_pct,
       CASE WHEN count(*) >= 60 THEN if(change_pct > 0, 'up', 'down') END AS direction
FROM means GROUP BY shop_id"""
