"""DuckDB SQL for the final results of :mod:`stitchcast.queries.streams`, except the upload ETL."""

from stitchcast.queries.inputs_sql import (
    DAY_MEASURES,
    DONOR,
    LATEST_RUNS,
    SALES,
    WINNING_FORECASTS,
)

STREAM_DAILY_TOTALS = f"""
WITH {SALES}
SELECT shop_id, sale_day, {DAY_MEASURES} FROM sales GROUP BY shop_id, sale_day"""

STREAM_FORECAST_TRACKING = f"""
WITH {SALES}, {WINNING_FORECASTS}
SELECT shop_id, forecast_day, actual, units AS forecast_units,
       CASE WHEN actual > high_units THEN 'above' WHEN actual < low_units THEN 'below'
            ELSE 'within' END AS verdict
FROM winning
JOIN (SELECT shop_id, sale_day AS forecast_day, sum(quantity)::BIGINT AS actual
      FROM sales GROUP BY ALL) USING (shop_id, forecast_day)"""

STREAM_LATEST_RUNS = f"""
WITH {LATEST_RUNS}
SELECT shop_id, run_id, run_at, winner, n_days, baseline_mape, n_runs
FROM latest JOIN (SELECT shop_id, count(*) AS n_runs FROM training_runs GROUP BY ALL)
USING (shop_id)"""

STREAM_DONOR_INDICES = f"WITH {DONOR} SELECT * EXCLUDE (mean_units) FROM donor_slots"
