"""DuckDB reference queries for :mod:`stitchcast.queries.planning`."""

from stitchcast.queries.forecasts_sql import SHOP_TRANSFER
from stitchcast.queries.inputs_sql import SERIES, WINNING_FORECASTS

_SCENARIOS = """
    count(*)::INT AS n_days, sum(coalesce(low_units, 0)) AS conservative, sum(units) AS central,
    sum(coalesce(high_units, 0)) AS optimistic"""

_TIMING = """
weeks AS (
    SELECT shop_id, strftime(forecast_day, '%G-W%V') AS week, sum(units) AS units
    FROM winning GROUP BY ALL),
weekdays AS (
    SELECT shop_id, (isodow(forecast_day) - 1)::INT AS launch_weekday, avg(units) AS launch_mean
    FROM winning GROUP BY shop_id, launch_weekday
    QUALIFY row_number()
        OVER (PARTITION BY shop_id ORDER BY round(launch_mean, 9) DESC, launch_weekday) = 1),
timing AS (
    FROM (SELECT shop_id, first(week ORDER BY units DESC, week) AS peak_week,
                 max(units) AS peak_units, first(week ORDER BY units, week) AS low_week,
                 min(units) AS low_week_units
          FROM weeks GROUP BY shop_id)
    JOIN weekdays USING (shop_id))"""

_SIGNALS = """
signals AS (
    SELECT *, 100 * (forecast_mean - history_mean) / history_mean AS change_pct,
           CASE WHEN round(change_pct, 9) < -10 THEN 'overproduction'
                WHEN round(change_pct, 9) > 20 THEN 'opportunity' ELSE 'stable' END AS signal
    FROM (SELECT shop_id, avg(units) AS forecast_mean FROM winning GROUP BY shop_id)
    JOIN (SELECT shop_id, avg(units) AS history_mean FROM series GROUP BY shop_id)
    USING (shop_id))"""


def _round_for_display(value: str, digits: int) -> str:
    return f"round(({value})::DECIMAL(38,9), {digits})"


PRODUCTION_SCENARIOS = f"""
WITH {WINNING_FORECASTS}
SELECT shop_id, run_id, model_name, {_SCENARIOS}, avg(units) AS daily_mean
FROM winning GROUP BY ALL"""

WEEKLY_PRODUCTION_PLAN = f"""
WITH {WINNING_FORECASTS}
SELECT shop_id, date_trunc('week', forecast_day)::DATE AS week_start, {_SCENARIOS}
FROM winning GROUP BY ALL"""

PEAK_WEEK_AND_LAUNCH_DAY = f"WITH {WINNING_FORECASTS}, {_TIMING} SELECT * FROM timing"

DEMAND_SIGNAL = f"WITH {SERIES}, {WINNING_FORECASTS}, {_SIGNALS} SELECT * FROM signals"

PRODUCTION_RECOMMENDATIONS = f"""
WITH {SERIES}, {WINNING_FORECASTS}, {_TIMING}, {_SIGNALS},
categories AS (
    SELECT shop_id, array_to_string(list(category ORDER BY sold DESC, category)[1:3], ', ') AS best
    FROM (SELECT shop_id, category, sum(quantity) AS sold FROM sales GROUP BY ALL) GROUP BY ALL),
facts AS (
    SELECT *, dayname(DATE '2024-01-01' + launch_weekday) AS launch_day
    FROM signals JOIN timing USING (shop_id) JOIN categories USING (shop_id)
    JOIN (SELECT shop_id, {_SCENARIOS} FROM winning GROUP BY ALL) USING (shop_id))
SELECT shop_id, 'volume' AS advice, 'high' AS priority, NULL AS subject, central::DOUBLE AS amount,
       concat('Plan for ', round(central), ' units in the next ', n_days, ' days: ', conservative,
              ' in a slow month, ', optimistic, ' in a strong one.') AS message
FROM facts
UNION ALL
SELECT shop_id, 'peak_week', 'high', peak_week, peak_units,
       concat('Week ', peak_week, ' should be the busiest, at ', round(peak_units),
              ' units. Book press time and blanks ahead of it.')
FROM facts
UNION ALL
SELECT shop_id, 'launch_day', 'medium', launch_day, launch_mean,
       concat('Release new designs on a ', launch_day, ', when about ', {_round_for_display("launch_mean", 1)},
              ' units are expected to sell.')
FROM facts
UNION ALL
SELECT shop_id, 'categories', 'medium', best, NULL,
       concat('Draw new designs for what has sold best so far: ', best, '.')
FROM facts
UNION ALL
SELECT shop_id, signal, 'high', NULL, change_pct,
       concat('Expect ', {_round_for_display("abs(change_pct)", 0)}, if(change_pct < 0,
              '% fewer sales a day than so far. Print smaller batches or to order.',
              '% more sales a day than so far. Order materials before they run short.'))
FROM facts WHERE signal != 'stable'"""

HISTORY_WITH_FORECAST = f"""
WITH {SERIES}, {WINNING_FORECASTS}
SELECT shop_id, forecast_day AS timeline_day, 'forecast' AS kind, model_name,
       units::DECIMAL(38,2) AS units, low_units, high_units
FROM winning SEMI JOIN series USING (shop_id)
UNION ALL
SELECT shop_id, sale_day, 'actual', NULL, units, NULL, NULL
FROM series SEMI JOIN winning USING (shop_id)"""

REFRESH_STALE_FORECASTS = f"""
WITH {SHOP_TRANSFER}, {WINNING_FORECASTS},
kept AS (FROM winning WHERE run_at > TIMESTAMP '2025-12-24' - INTERVAL 31 DAY)
SELECT shop_id, forecast_day, 'kept' AS source, run_id, units::DOUBLE AS units,
       low_units::DOUBLE AS low_units, high_units::DOUBLE AS high_units
FROM kept
UNION ALL
SELECT shop_id, forecast_day, 'refreshed', NULL, units, 0.7 * units, 1.3 * units
FROM transferred ANTI JOIN kept USING (shop_id) WHERE days_ahead > 0"""
