"""Common table expressions shared by this package's DuckDB reference queries."""

SALES = """
sales AS (
    SELECT sale_id, shop_id, sold_at, received_at, sold_at::DATE AS sale_day,
           coalesce(product, 'general') AS product, coalesce(category, 'General') AS category,
           garment, ship_state, ship_country, coalesce(quantity, 1)::BIGINT AS quantity,
           coalesce(unit_price, 0)::DECIMAL(12,2) AS unit_price,
           coalesce(selling_fee, 0) AS fee, coalesce(shipping_cost, 0) AS shipping,
           (coalesce(quantity, 1) * coalesce(unit_price, 0)::DECIMAL(24,2))::DECIMAL(38,2) AS gross,
           gross - fee - shipping AS net
    FROM (SELECT DISTINCT * FROM shop_sales)
    WHERE sold_at IS NOT NULL AND coalesce(quantity, 1) > 0)"""

DAY_MEASURES = """
    coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(gross), 0)::DECIMAL(38,2) AS revenue,
    count(sale_id) AS n_sales, count(DISTINCT product) AS n_products"""


def date_range_sql(start: str, end: str, step: int = 1) -> str:
    """Build a SELECT expression that yields one row per ``step`` days of an inclusive range."""
    return f"unnest(generate_series({start}, {end}, INTERVAL {step} DAY))::DATE"


def daily_series_sql(sales: str) -> str:
    """Build a query for each shop's gap-filled daily series from the ``sales`` relation."""
    return f"""
    SELECT *, sum(revenue) OVER (PARTITION BY shop_id ORDER BY sale_day) AS cum_revenue,
           (isodow(sale_day) - 1)::INT AS weekday, month(sale_day)::INT AS month,
           row_number() OVER (PARTITION BY shop_id ORDER BY sale_day)::INT AS day_no,
           count(*) OVER (PARTITION BY shop_id)::INT AS n_days
    FROM (
        SELECT shop_id, sale_day, {DAY_MEASURES}
        FROM (SELECT shop_id, {date_range_sql("min(sale_day)", "max(sale_day)")} AS sale_day
              FROM {sales} GROUP BY shop_id)
        LEFT JOIN {sales} USING (shop_id, sale_day)
        GROUP BY shop_id, sale_day)"""


SERIES = f"{SALES}, series AS ({daily_series_sql('sales')})"

CATEGORY_SERIES = f"""{SALES},
category_series AS (
    SELECT shop_id, category, sale_day, {DAY_MEASURES}, month(sale_day) AS month
    FROM (SELECT shop_id, category, {date_range_sql("min(sale_day)", "max(shop_end)")} AS sale_day
          FROM (SELECT *, max(sale_day) OVER (PARTITION BY shop_id) AS shop_end FROM sales)
          GROUP BY shop_id, category)
    LEFT JOIN sales USING (shop_id, category, sale_day)
    GROUP BY shop_id, category, sale_day)"""

DONOR = """
donor AS (
    SELECT purchase_day, count(*) AS units FROM donor_purchases
    WHERE purchase_day IS NOT NULL GROUP BY purchase_day),
donor_slots AS (
    SELECT kind, slot::INT AS slot, count(*) AS n_days, sum(units)::BIGINT AS units,
           avg(units) AS mean_units,
           round(avg(units) / (SELECT avg(units) FROM donor) + 1e-13, 4) AS factor
    FROM (SELECT 'weekday' AS kind, isodow(purchase_day) - 1 AS slot, units FROM donor
          UNION ALL SELECT 'month', month(purchase_day), units FROM donor)
    GROUP BY kind, slot)"""

DEFAULT_FACTORS = """
slots AS (
    SELECT 'weekday' AS kind, unnest(range(7))::INT AS slot
    UNION ALL SELECT 'month', unnest(range(1, 13))::INT
    UNION ALL SELECT 'correction', unnest(range(1, 13))::INT),
default_slots AS (
    SELECT kind, slot, coalesce(factor, 1)::DOUBLE AS factor
    FROM slots LEFT JOIN seasonal_priors USING (kind, slot)),
defaults AS (SELECT map(list(kind || slot), list(factor)) AS factors FROM default_slots)"""

SAVED_FACTORS = f"""{DEFAULT_FACTORS},
shop_slots AS (
    SELECT shop_id, unnest((SELECT list(default_slots) FROM default_slots), recursive := true)
    FROM shops),
members AS (
    SELECT shop_id, unnest(['weekday', 'month', 'correction']) AS kind, index_json
    FROM (SELECT shop_id, try_cast(index_json AS JSON) AS index_json FROM shops)),
entries AS (
    SELECT shop_id, kind, key, index_json -> kind -> ('$."' || key || '"') AS value
    FROM (SELECT *, unnest(json_keys(index_json, kind)) AS key FROM members)),
usable AS (
    SELECT shop_id FROM members
    GROUP BY shop_id HAVING count_if(json_type(index_json, kind) = 'OBJECT') = 3
    EXCEPT
    SELECT shop_id FROM entries
    WHERE NOT regexp_full_match(key, '[+-]?[0-9]+')
       OR coalesce(json_type(value), 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')),
saved_slots AS (
    SELECT s.shop_id, s.kind, s.slot,
           if(u.shop_id IS NULL, s.factor, coalesce(try_cast(e.value AS DOUBLE), 1)) AS factor,
           if(u.shop_id IS NULL, 'default', 'saved') AS origin
    FROM shop_slots s
    LEFT JOIN usable u ON u.shop_id = s.shop_id
    LEFT JOIN entries e
           ON e.shop_id = u.shop_id AND e.kind = s.kind AND try_cast(e.key AS INT) = s.slot),
saved AS (
    SELECT shop_id, origin, map(list(kind || slot), list(factor)) AS saved_factors
    FROM saved_slots GROUP BY shop_id, origin)"""

SHOP_FACTORS = "coalesce(saved_factors, (SELECT factors FROM defaults))"

LATEST_RUNS = """
latest AS (
    SELECT * FROM training_runs
    QUALIFY row_number() OVER (PARTITION BY shop_id ORDER BY run_at DESC, run_id DESC) = 1)"""

WINNING_FORECASTS = f"""{LATEST_RUNS},
winning AS (
    SELECT shop_id, run_at, f.*
    FROM latest JOIN stored_forecasts f ON f.run_id = latest.run_id AND model_name = winner
    WHERE units IS NOT NULL)"""

ERROR_METRICS = """
    avg(abs(actual - predicted)) AS mae,
    coalesce(100 * avg(abs(actual - predicted) / actual) FILTER (actual != 0), 100) AS mape,
    if(count(DISTINCT actual) = 1, 0, 1 - avg((actual - predicted) ** 2) / var_pop(actual)) AS r2"""
