"""DuckDB reference queries for :mod:`stitchcast.queries.forecasts`, excluding fitted models."""

from stitchcast.queries.inputs_sql import (
    CATEGORY_SERIES,
    DEFAULT_FACTORS,
    DONOR,
    ERROR_METRICS,
    SAVED_FACTORS,
    SERIES,
    SHOP_FACTORS,
)
from stitchcast.queries.seasonality_sql import calibrated_slots_sql

_CATEGORY_KEYS = "shop_id, category"


def _transfer_forecast_sql(
    series: str, keys: str, factors: str, join_clause: str = ""
) -> str:
    """Build CTEs that apply seasonal transfer to the last 30 and next 30 days of each series."""
    return f"""
own_months AS (
    SELECT {keys}, month, avg(units) AS month_mean FROM {series}
    GROUP BY ALL HAVING sum(units) > 0),
horizons AS (
    SELECT *, last_day + days_ahead AS forecast_day, month(forecast_day) AS month,
           {factors} AS factors
    FROM (SELECT {keys}, max(sale_day) AS last_day, avg(units) FILTER (units > 0) AS active_mean,
                 unnest(range(-29, 31))::INT AS days_ahead
          FROM {series} GROUP BY {keys}) {join_clause}),
transferred AS (
    SELECT {keys}, forecast_day, days_ahead,
           greatest(0, factors['weekday' || (isodow(forecast_day) - 1)] * CASE
               WHEN month_mean IS NOT NULL AND factors['month' || month] > 0 THEN month_mean
               ELSE active_mean * factors['month' || month] * factors['correction' || month] END)
               AS units
    FROM horizons LEFT JOIN own_months USING ({keys}, month))"""


SHOP_TRANSFER = f"""{SERIES}, {SAVED_FACTORS},
{_transfer_forecast_sql("series", "shop_id", SHOP_FACTORS, "LEFT JOIN saved USING (shop_id)")}"""

_CATEGORY_TRANSFER = f"""{CATEGORY_SERIES}, {DONOR}, {DEFAULT_FACTORS},
{calibrated_slots_sql("category_series", _CATEGORY_KEYS, "category_series")},
own AS (SELECT {_CATEGORY_KEYS}, map(list(kind || slot), list(factor)) AS fitted
        FROM calibrated GROUP BY ALL),
{_transfer_forecast_sql("category_series", _CATEGORY_KEYS, "fitted", f"JOIN own USING ({_CATEGORY_KEYS})")}"""

TRAINING_ELIGIBILITY = f"""
WITH {SERIES},
offers AS (
    SELECT shop_id, unnest(['sarima', 'trend', 'forest', 'transfer']) AS model_name,
           count(units)::INT AS n_days, count(units) >= unnest([14, 14, 30, 1]) AS is_eligible,
           min(sale_day) AS first_day
    FROM shops LEFT JOIN series USING (shop_id) GROUP BY shop_id)
SELECT shop_id, model_name, n_days, is_eligible,
       CASE WHEN NOT is_eligible THEN if(n_days = 0, 'no_sales', 'too_short') END AS reason,
       n_days - test_days AS train_days, test_days, first_day + train_days AS test_start
FROM (SELECT *, CASE WHEN is_eligible AND model_name != 'transfer'
                     THEN least(30, greatest(7, n_days // 5)) END AS test_days
      FROM offers)"""

NAIVE_BASELINE = f"""
WITH {SERIES},
days AS (
    SELECT shop_id, n_days, avg(units) AS mean, n_days - unnest(range(30)) AS day_no
    FROM series GROUP BY shop_id, n_days),
pairs AS (
    SELECT d.shop_id, d.n_days, coalesce(now.units, mean) AS actual,
           if(d.n_days >= 60, earlier.units, mean) AS predicted
    FROM days d
    LEFT JOIN series now ON now.shop_id = d.shop_id AND now.day_no = d.day_no
    LEFT JOIN series earlier ON earlier.shop_id = d.shop_id AND earlier.day_no = d.day_no - 30)
SELECT shop_id, n_days, if(n_days >= 60, 'lag', 'mean') AS method, {ERROR_METRICS}
FROM pairs GROUP BY shop_id, n_days"""

TRANSFER_FORECAST = f"""
WITH {SHOP_TRANSFER}
SELECT *, 0.7 * units AS low_units, 1.3 * units AS high_units
FROM transferred WHERE days_ahead > 0"""

TRANSFER_BACKTEST = f"""
WITH {SHOP_TRANSFER},
pairs AS (
    SELECT s.shop_id, s.units AS actual, t.units AS predicted
    FROM series s JOIN transferred t ON t.shop_id = s.shop_id AND forecast_day = sale_day
    WHERE n_days >= 30)
SELECT * FROM (SELECT DISTINCT shop_id, n_days FROM series)
LEFT JOIN (SELECT shop_id, {ERROR_METRICS} FROM pairs GROUP BY shop_id) USING (shop_id)"""

CATEGORY_FORECAST_RANKING = f"""
WITH {CATEGORY_SERIES}, {DEFAULT_FACTORS},
{_transfer_forecast_sql("category_series", _CATEGORY_KEYS, "(SELECT factors FROM defaults)")}
SELECT *, 0.7 * total_units AS low_units, 1.3 * total_units AS high_units,
       row_number() OVER (PARTITION BY shop_id ORDER BY total_units DESC, category)::INT AS position
FROM (SELECT {_CATEGORY_KEYS}, round(sum(units) + 1e-11, 6) AS total_units
      FROM transferred WHERE days_ahead > 0 GROUP BY ALL)"""

CATEGORY_TRANSFER_FORECAST = f"""
WITH {_CATEGORY_TRANSFER}
SELECT *, 0.7 * units AS low_units, 1.3 * units AS high_units
FROM transferred WHERE days_ahead > 0"""

CATEGORY_PRODUCTION_PLAN = f"""
WITH {_CATEGORY_TRANSFER}
SELECT {_CATEGORY_KEYS}, date_trunc('week', forecast_day)::DATE AS week_start, count(*)::INT AS n_days,
       0.7 * sum(units) AS low_units, sum(units) AS central_units, 1.3 * sum(units) AS high_units
FROM transferred WHERE days_ahead > 0 GROUP BY ALL"""

HOLT_WINTERS_FORECAST = f"""
WITH RECURSIVE {SERIES},
states(shop_id, day_no, level, slope, season) AS (
    SELECT shop_id, 7, any_value(mean), 0::DOUBLE, list(units - mean ORDER BY weekday)
    FROM (SELECT *, avg(units) OVER (PARTITION BY shop_id) AS mean FROM series WHERE day_no <= 7)
    WHERE n_days >= 7 GROUP BY shop_id
    UNION ALL
    SELECT shop_id, day_no, new_level, 0.05 * (new_level - level) + 0.95 * slope,
           season[1:weekday] || [0.2 * (units - new_level) + 0.8 * season[weekday + 1]]
               || season[weekday + 2:7]
    FROM (SELECT d.*, level, slope, season,
                 0.3 * (units - season[weekday + 1]) + 0.7 * (level + slope) AS new_level
          FROM states s JOIN series d ON d.shop_id = s.shop_id AND d.day_no = s.day_no + 1))
SELECT shop_id, sale_day + days_ahead AS forecast_day, days_ahead,
       greatest(0, level + days_ahead * slope + season[isodow(forecast_day)]) AS units
FROM (SELECT *, unnest(range(1, 31))::INT AS days_ahead
      FROM states JOIN series USING (shop_id, day_no) WHERE day_no = n_days)"""
