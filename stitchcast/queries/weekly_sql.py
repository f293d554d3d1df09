"""DuckDB SQL equivalents of :mod:`stitchcast.queries.weekly`, except queries that fit models."""

from stitchcast.queries.inputs_sql import DEFAULT_FACTORS, SALES, date_range_sql

_PANEL = f"""{SALES},
dated AS (SELECT *, date_trunc('week', sale_day)::DATE AS week_start FROM sales),
grid AS (
    FROM (SELECT shop_id, category FROM dated GROUP BY ALL HAVING count(*) >= 2)
    JOIN (SELECT shop_id, {date_range_sql("min(week_start)", "max(week_start)", 7)} AS week_start
          FROM dated GROUP BY shop_id) USING (shop_id)),
panel AS (
    SELECT shop_id, category, week_start, coalesce(sum(quantity), 0)::BIGINT AS units,
           count(sale_id) AS n_sales, coalesce(sum(gross), 0) AS gross,
           coalesce(sum(net), 0) AS net, coalesce(avg(gross), 0) AS mean_ticket,
           count(DISTINCT product) AS n_products, count(DISTINCT ship_state) AS n_states,
           strftime(week_start, '%G-W%V') AS year_week,
           EXISTS (FROM event_calendar WHERE event_day BETWEEN week_start AND week_start + 6)::INT
               AS has_event
    FROM grid LEFT JOIN dated USING (shop_id, category, week_start)
    GROUP BY shop_id, category, week_start)"""

_WEEKLY_WINDOW = "WINDOW w AS (PARTITION BY shop_id, category ORDER BY week_start)"
_LAGS = ", ".join(f"lag(units, {k}, 0) OVER w AS lag_{k}" for k in (1, 2, 3, 4))


def _prior_weeks_agg_sql(agg_func: str, weeks: int) -> str:
    return f"coalesce({agg_func}(units) OVER (w ROWS BETWEEN {weeks} PRECEDING AND 1 PRECEDING), 0)"


WEEKLY_CATEGORY_PANEL = f"WITH {_PANEL} SELECT * FROM panel"

WEEKLY_LAG_FEATURES = f"""
WITH {_PANEL}
SELECT shop_id, category, week_start, units, {_LAGS},
       {_prior_weeks_agg_sql("avg", 2)} AS mean_2, {_prior_weeks_agg_sql("stddev_samp", 2)} AS std_2,
       {_prior_weeks_agg_sql("avg", 4)} AS mean_4, {_prior_weeks_agg_sql("stddev_samp", 4)} AS std_4,
       {_prior_weeks_agg_sql("max", 4)} AS max_4, units - lag(units, 1, units) OVER w AS change,
       coalesce(change / nullif(lag_1, 0), 0) AS change_ratio,
       (sum(units) OVER w)::BIGINT AS cum_units
FROM panel {_WEEKLY_WINDOW}"""

WEEKLY_NAIVE_ERRORS = f"""
WITH {_PANEL}
SELECT *, abs(actual - predicted) AS abs_error,
       CASE WHEN actual > 0 THEN 100 * abs_error / actual WHEN predicted > 0 THEN 100 ELSE 0 END
           AS pct_error
FROM (SELECT shop_id, category, week_start, units AS actual, lag(units) OVER w AS predicted
      FROM panel {_WEEKLY_WINDOW})
WHERE predicted IS NOT NULL"""

WEEKLY_OUTLIER_SMOOTHING = f"""
WITH {_PANEL}
SELECT shop_id, category, week_start, units, q1 - 2.5 * (q3 - q1) AS low_fence,
       q3 + 2.5 * (q3 - q1) AS high_fence, units < low_fence OR units > high_fence AS is_outlier,
       CASE WHEN units < low_fence THEN low_fence WHEN units > high_fence THEN high_fence
            ELSE units END AS smoothed_units
FROM panel
JOIN (SELECT shop_id, category, quantile_cont(units, 0.25) AS q1, quantile_cont(units, 0.75) AS q3
      FROM panel GROUP BY ALL) USING (shop_id, category)"""

WEEKLY_TRANSFER_FEATURES = f"""
WITH {_PANEL}, {DEFAULT_FACTORS},
days AS (
    SELECT *, week_start + unnest(range(7))::INT AS day, (SELECT factors FROM defaults) AS factors
    FROM panel
    JOIN (SELECT shop_id, category, sum(quantity) / count(DISTINCT sale_day) AS active_mean
          FROM sales GROUP BY ALL) USING (shop_id, category)),
expected AS (
    SELECT shop_id, category, week_start, units,
           any_value(factors['month' || month(week_start)]) AS month_factor,
           sum(greatest(0, active_mean * factors['weekday' || (isodow(day) - 1)]
               * factors['month' || month(day)] * factors['correction' || month(day)]))
               AS expected_units
    FROM days GROUP BY shop_id, category, week_start, units)
SELECT *, coalesce(lag(units / nullif(expected_units, 0)) OVER w, 0) AS prior_ratio
FROM expected {_WEEKLY_WINDOW}"""

WEEKLY_MODEL_MATRIX = f"""
WITH {_PANEL}
SELECT shop_id, category, week_start, units AS target, {_LAGS},
       [(level = category)::INT FOR level IN levels] AS category_flags,
       (month(week_start) IN (12, 1, 2))::INT AS is_winter,
       (month(week_start) IN (3, 4, 5))::INT AS is_spring,
       (month(week_start) IN (6, 7, 8))::INT AS is_summer,
       (month(week_start) IN (9, 10, 11))::INT AS is_autumn
FROM (SELECT *, (SELECT list_sort(list(DISTINCT category)) FROM panel) AS levels FROM panel)
{_WEEKLY_WINDOW} QUALIFY row_number() OVER w > 1"""

WEEKLY_CATEGORY_ETL = f"""
WITH {_PANEL},
shop_totals AS (
    SELECT shop_id, count(*) AS n_sales, count(DISTINCT category) AS n_categories,
           sum(gross) AS gross, sum(net) AS net, min(week_start) AS first_week,
           max(week_start) AS last_week
    FROM dated GROUP BY shop_id)
SELECT t.*, count(DISTINCT category) AS kept_categories, count(units) AS panel_rows,
       coalesce(sum(units), 0)::BIGINT AS panel_units,
       count(*) FILTER (has_event = 1) AS event_rows,
       count(change) AS matrix_rows, avg(abs(change)) AS naive_mae
FROM shop_totals t
LEFT JOIN (SELECT *, units - lag(units) OVER w AS change FROM panel {_WEEKLY_WINDOW}) USING (shop_id)
GROUP BY ALL"""
