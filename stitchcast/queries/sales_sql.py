"""DuckDB SQL equivalents of the queries in :mod:`stitchcast.queries.sales`."""

from stitchcast.queries.inputs_sql import SALES

SALES_KPIS = f"""
WITH {SALES}
SELECT shop_id, sum(quantity)::BIGINT AS units, sum(gross) AS revenue, min(sale_day) AS first_day,
       max(sale_day) AS last_day, (last_day - first_day + 1)::INT AS total_days,
       count(DISTINCT sale_day) AS active_days, count(DISTINCT product) AS n_products
FROM sales GROUP BY shop_id"""

FINANCIAL_SUMMARY = f"""
WITH {SALES}
SELECT shop_id, count(*) AS n_sales, sum(gross) AS gross, sum(fee) AS fees,
       sum(shipping) AS shipping, sum(net) AS net,
       100 * sum(net)::DOUBLE / nullif(sum(gross), 0) AS margin_pct,
       sum(gross)::DOUBLE / count(*) AS mean_ticket
FROM sales GROUP BY shop_id"""

CATEGORY_PERFORMANCE = f"""
WITH {SALES}
SELECT *, 100 * units / sum(units) OVER (PARTITION BY shop_id) AS units_pct,
       row_number() OVER (PARTITION BY shop_id ORDER BY units DESC, category)::INT AS units_rank,
       row_number() OVER (PARTITION BY shop_id ORDER BY revenue DESC, category)::INT
           AS revenue_rank,
       units_rank <= 3 AS is_top
FROM (SELECT shop_id, category, sum(quantity)::BIGINT AS units, sum(gross) AS revenue
      FROM sales GROUP BY shop_id, category)"""

CATEGORY_PROFILE = f"""
WITH {SALES},
counted AS (SELECT *, count(*) OVER (PARTITION BY shop_id, category, garment) AS worn FROM sales)
SELECT shop_id, category, count(*) AS n_sales, sum(gross) AS gross, sum(net) AS net,
       sum(gross)::DOUBLE / count(*) AS mean_ticket, count(DISTINCT product) AS n_products,
       count(DISTINCT ship_state) AS n_states,
       min(sale_day) AS first_day, max(sale_day) AS last_day,
       any_value(garment ORDER BY worn DESC, garment) AS top_garment,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY shop_id) AS sales_pct,
       100 * sum(net)::DOUBLE / nullif(sum(gross), 0) AS margin_pct
FROM counted GROUP BY shop_id, category"""

GARMENT_AND_STATE_SHARES = f"""
WITH {SALES},
labelled AS (
    SELECT shop_id, 'garment' AS dimension, coalesce(garment, 'unknown') AS label FROM sales
    UNION ALL SELECT shop_id, 'state', coalesce(ship_state, 'unknown') FROM sales)
SELECT *, 100 * n_sales / sum(n_sales) OVER (PARTITION BY shop_id, dimension) AS share_pct,
       row_number() OVER (PARTITION BY shop_id, dimension ORDER BY n_sales DESC, label)::INT
           AS position
FROM (SELECT *, count(*) AS n_sales FROM labelled GROUP BY ALL)"""

MONTHLY_CATEGORY_LEADER = f"""
WITH {SALES},
leaders AS (
    SELECT *, sum(units) OVER month::BIGINT AS month_units
    FROM (SELECT shop_id, date_trunc('month', sale_day)::DATE AS month_start, category,
                 sum(quantity)::BIGINT AS units
          FROM sales GROUP BY ALL)
    WINDOW month AS (PARTITION BY shop_id, month_start)
    QUALIFY row_number() OVER (month ORDER BY units DESC, category) = 1)
SELECT *, 100 * units / month_units AS share_pct,
       category != lag(category, 1, category) OVER (PARTITION BY shop_id ORDER BY month_start)
           AS is_new_leader
FROM leaders"""

ENRICH_SALES = f"""
WITH {SALES}
SELECT sale_id, shop_id, gross, net,
       coalesce(ship_country != home_country, false)::INT AS is_international,
       strftime(sale_day, '%G-W%V') AS year_week, day(sale_day)::INT AS day_of_month,
       (isodow(sale_day) - 1)::INT AS weekday,
       CASE WHEN month(sale_day) IN (12, 1, 2) THEN 'winter' WHEN month(sale_day) <= 5 THEN 'spring'
            WHEN month(sale_day) <= 8 THEN 'summer' ELSE 'autumn' END AS season,
       (isodow(sale_day) >= 6)::INT AS is_weekend,
       (day_of_month BETWEEN 14 AND 16 OR day_of_month >= 29)::INT AS is_payday,
       (day_of_month <= 5)::INT AS is_month_start,
       (strftime(sale_day, '%m-%d') <= '02-15')::INT AS is_resolution,
       ((sale_day - min(sale_day) OVER (PARTITION BY shop_id)) // 7)::INT AS weeks_since_start
FROM sales LEFT JOIN shops USING (shop_id)"""

NEARBY_EVENT_SALES = f"""
WITH {SALES}
SELECT sale_id, shop_id, sale_day, coalesce(event_name, 'none') AS event_name, event_day,
       (event_day IS NOT NULL)::INT AS has_event
FROM sales LEFT JOIN event_calendar ON event_day BETWEEN sale_day - 7 AND sale_day + 7
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY event_day, event_name) = 1"""

EXPORT_HISTORY_CSV = f"""
WITH {SALES}
SELECT sale_id, shop_id,
       row_number() OVER (PARTITION BY shop_id ORDER BY sold_at DESC, sale_id) AS position,
       sold_at, product, category, quantity, unit_price, gross AS revenue
FROM sales"""

TABLE_WRITE_MODES = """
WITH early AS (SELECT * FROM shop_sales WHERE received_at < TIMESTAMP '2025-07-01'),
states AS (
    SELECT 1 AS write_no, * FROM early
    UNION ALL SELECT unnest([2, 3]), * FROM shop_sales
    UNION ALL SELECT DISTINCT 4, * FROM shop_sales),
writes(write_no, write_mode) AS (VALUES (1, 'fail'), (2, 'append'), (3, 'fail'), (4, 'replace'))
SELECT write_no, write_mode, write_no = 3 AS refused,
       CASE write_no WHEN 2 THEN count(sale_id) - (SELECT count(*) FROM early)
                     WHEN 3 THEN 0 ELSE count(sale_id) END AS rows_written,
       count(sale_id) AS rows_stored, count(DISTINCT shop_id) AS shops_stored,
       coalesce(sum(quantity), 0)::BIGINT AS quantity_stored
FROM writes LEFT JOIN states USING (write_no) GROUP BY write_no, write_mode"""
