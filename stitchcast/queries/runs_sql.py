"""DuckDB SQL equivalents of the queries in :mod:`stitchcast.queries.runs`."""

from stitchcast.queries.inputs_sql import ERROR_METRICS, LATEST_RUNS, SALES, SERIES

_MODELS = "['sarima', 'trend', 'forest']"
_MODEL_PRIORITY_ORDER = f"list_position({_MODELS}, model_name) NULLS LAST, model_name"

_IMPROVEMENT = """
    CASE WHEN baseline_mae > 0
         THEN round(round(100 * (baseline_mae - mae)::DOUBLE / baseline_mae, 9)::DECIMAL(30,9), 1)
         WHEN baseline_mae <= 0 AND mae IS NOT NULL THEN 0 END::DECIMAL(38,1) AS improvement_pct"""

_WINNER_METRICS_JOIN = """
    LEFT JOIN (SELECT run_id, model_name AS winner, mae, mape FROM model_metrics)
    USING (run_id, winner)"""

_SCORED = f"""{SERIES},
scored AS (
    SELECT run_id, model_name, r.shop_id, now.units AS actual, f.units AS predicted, low_units,
           high_units, coalesce(earlier.units, 0) AS naive
    FROM stored_forecasts f JOIN training_runs r USING (run_id)
    JOIN series now ON now.shop_id = r.shop_id AND now.sale_day = forecast_day
    LEFT JOIN series earlier ON earlier.shop_id = r.shop_id AND earlier.sale_day = forecast_day - 30
    WHERE f.units IS NOT NULL)"""

MODEL_LEADERBOARD = f"""
WITH {LATEST_RUNS}
SELECT shop_id, model_name, run_id,
       row_number() OVER (PARTITION BY shop_id ORDER BY mape NULLS LAST, {_MODEL_PRIORITY_ORDER})::INT
           AS position,
       mae, mape, r2, baseline_mae, baseline_mape, {_IMPROVEMENT},
       coalesce(baseline_mae > 0 AND mae <= 0.8 * baseline_mae, false) AS meets_goal,
       coalesce(model_name = winner, false) AS is_winner
FROM latest JOIN model_metrics USING (run_id)"""

RUN_HISTORY = f"""
SELECT run_id, shop_id,
       row_number() OVER (PARTITION BY shop_id ORDER BY run_at DESC, run_id DESC)::INT AS position,
       run_at, winner, n_days, horizon, baseline_mae, mae, mape, {_IMPROVEMENT}
FROM training_runs {_WINNER_METRICS_JOIN}
QUALIFY position <= 10"""

ACTIVE_MODEL = f"""
WITH {LATEST_RUNS},
options AS (
    SELECT run_id, winner AS model_name, 'winner' AS chosen_by, 1 AS turn, 0::DOUBLE AS score
    FROM latest
    UNION ALL SELECT run_id, model_name, 'metrics', 2, mape FROM model_metrics
    UNION ALL SELECT run_id, model_name, 'forecasts', 3, round(avg(units), 9) FROM stored_forecasts
              WHERE units IS NOT NULL GROUP BY run_id, model_name)
SELECT shop_id, run_id, coalesce(model_name, 'sarima') AS model_name,
       coalesce(chosen_by, 'default') AS chosen_by
FROM shops LEFT JOIN latest USING (shop_id)
LEFT JOIN (FROM options WHERE list_contains({_MODELS}, model_name)) USING (run_id)
QUALIFY row_number() OVER (PARTITION BY shop_id ORDER BY turn, score NULLS LAST, {_MODEL_PRIORITY_ORDER}) = 1
"""

FORECAST_LISTING = f"""
WITH {LATEST_RUNS}
SELECT shop_id, model_name, forecast_day, run_id,
       row_number() OVER (PARTITION BY shop_id ORDER BY model_name, forecast_day)::INT AS position,
       days_ahead, units, low_units, high_units, winner, {_IMPROVEMENT}
FROM latest {_WINNER_METRICS_JOIN} JOIN stored_forecasts USING (run_id)
WHERE list_contains({_MODELS}, model_name) AND days_ahead <= 14"""

FORECAST_SUMMARY = f"""
WITH {LATEST_RUNS}
SELECT shop_id, model_name, run_id, round(sum(units), 1) AS total_units,
       round(sum(coalesce(low_units, 0)), 1) AS total_low,
       round(sum(coalesce(high_units, 0)), 1) AS total_high,
       round(avg(units)::DECIMAL(38,9), 2) AS mean_units, max(days_ahead) AS horizon,
       coalesce(model_name = winner, false) AS is_winner
FROM latest JOIN stored_forecasts USING (run_id)
WHERE units IS NOT NULL GROUP BY shop_id, model_name, run_id, winner"""

FRESHNESS_ALERTS = f"""
WITH {SALES}
SELECT shop_id, last_run_at,
       floor((epoch_us(TIMESTAMP '2025-12-24') - epoch_us(last_run_at)) / 86400e6)::INT
           AS model_age_days,
       CASE WHEN model_age_days > 30 THEN 'stale' WHEN model_age_days > 14 THEN 'expiring'
            WHEN last_run_at IS NULL THEN 'none' ELSE 'fresh' END AS model_state,
       last_sale_day, (DATE '2025-12-24' - last_sale_day)::INT AS data_age_days,
       CASE WHEN data_age_days > 30 THEN 'stale' WHEN last_sale_day IS NULL THEN 'none'
            ELSE 'fresh' END AS data_state
FROM shops
LEFT JOIN (SELECT shop_id, max(run_at) AS last_run_at FROM training_runs GROUP BY ALL)
    USING (shop_id)
LEFT JOIN (SELECT shop_id, max(sale_day) AS last_sale_day FROM sales GROUP BY ALL)
    USING (shop_id)"""

ENSEMBLE_FORECAST = f"""
WITH {LATEST_RUNS}
SELECT *, 0.7 * units AS low_units, 1.3 * units AS high_units
FROM (SELECT shop_id, forecast_day, run_id, count(*)::INT AS n_models,
             if(min(mae) = 0, avg(units) FILTER (mae = 0),
                sum(units / mae::DOUBLE) FILTER (mae > 0) / sum(1 / mae::DOUBLE) FILTER (mae > 0))
                 AS units
      FROM latest JOIN model_metrics USING (run_id) JOIN stored_forecasts USING (run_id, model_name)
      WHERE mae >= 0 AND units IS NOT NULL GROUP BY shop_id, forecast_day, run_id)"""

FORECAST_ACCURACY = f"""
WITH {_SCORED}
SELECT run_id, model_name, shop_id, count(*) AS n_scored, {ERROR_METRICS},
       count(*) FILTER (actual >= low_units AND actual <= high_units) AS n_in_band
FROM scored GROUP BY run_id, model_name, shop_id"""

REALIZED_MODEL_CONTEST = f"""
WITH {_SCORED}
SELECT * EXCLUDE (r2),
       coalesce(100 * (baseline_mae - mae) / nullif(baseline_mae, 0), 0) AS improvement_pct,
       improvement_pct >= 20 - 1e-9 AS meets_goal,
       row_number() OVER (PARTITION BY run_id ORDER BY round(mape + 1e-9, 2), {_MODEL_PRIORITY_ORDER}) = 1
           AS is_winner
FROM (SELECT run_id, model_name, shop_id, {ERROR_METRICS}, avg(abs(actual - naive)) AS baseline_mae
      FROM scored GROUP BY run_id, model_name, shop_id)"""

PUBLISH_RUN_RECORDS = """
SELECT shop_id, count(*) AS n_runs, coalesce(sum(n_metrics), 0)::BIGINT AS n_metric_rows,
       last(run_id ORDER BY run_at, run_id) AS latest_run_id,
       last(run_id ORDER BY run_at, run_id) FILTER (winner IS NOT NULL AND n_forecasts > 0)
           AS forecast_run_id,
       coalesce(last(n_forecasts ORDER BY run_at, run_id)
           FILTER (winner IS NOT NULL AND n_forecasts > 0), 0) AS n_forecast_rows
FROM training_runs
LEFT JOIN (SELECT run_id, count(*) AS n_metrics FROM model_metrics GROUP BY ALL) USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS n_forecasts FROM stored_forecasts GROUP BY ALL) USING (run_id)
GROUP BY shop_id"""
