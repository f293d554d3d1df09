"""DuckDB SQL equivalents of the queries in :mod:`stitchcast.queries.seasonality`."""

from stitchcast.queries.inputs_sql import DONOR, SAVED_FACTORS, SERIES, SHOP_FACTORS


def calibrated_slots_sql(series_table: str, keys: str, keys_table: str) -> str:
    """Build CTEs that calibrate 31 factors per key in ``keys_table``.

    The factors are calibrated against the daily units in ``series_table``.
    """
    return f"""
month_ratios AS (
    SELECT {keys}, 'correction' AS kind, month AS slot,
           avg(s.units) / nullif(any_value(active_mean * coalesce(factor, 1)), 0) AS ratio,
           if(count(*) >= 3, ratio, (ratio + 1) / 2) AS correction
    FROM (SELECT *, avg(units) OVER (PARTITION BY {keys}) AS active_mean
          FROM {series_table} WHERE units > 0) s
    LEFT JOIN donor_slots d ON d.kind = 'month' AND d.slot = month
    GROUP BY {keys}, month),
calibrated AS (
    SELECT {keys}, kind, slot,
           CASE WHEN NOT EXISTS (FROM donor) THEN s.factor
                WHEN kind != 'correction' THEN coalesce(d.factor, 1)
                WHEN middle IS NULL THEN s.factor
                ELSE round(coalesce(correction, middle) + 1e-13, 4) END AS factor
    FROM (SELECT {keys}, unnest((SELECT list(default_slots) FROM default_slots), recursive := true)
          FROM (SELECT DISTINCT {keys} FROM {keys_table})) s
    LEFT JOIN donor_slots d USING (kind, slot)
    LEFT JOIN month_ratios USING ({keys}, kind, slot)
    LEFT JOIN (SELECT {keys}, coalesce(median(correction), 1) AS middle
               FROM month_ratios GROUP BY {keys}) USING ({keys}))"""


DONOR_DAILY_TOTALS = f"""
WITH {DONOR}
SELECT *, (isodow(purchase_day) - 1)::INT AS weekday, month(purchase_day)::INT AS month
FROM donor"""

DONOR_SEASONAL_INDICES = f"WITH {DONOR} SELECT * EXCLUDE (units) FROM donor_slots"

DONOR_OUTLIER_CORRECTION = f"""
WITH {DONOR}
SELECT purchase_day, units, q1 - 2.5 * (q3 - q1) AS low_fence, q3 + 2.5 * (q3 - q1) AS high_fence,
       units < low_fence OR units > high_fence AS is_outlier,
       CASE WHEN units < low_fence THEN low_fence WHEN units > high_fence THEN high_fence
            ELSE units END AS corrected_units
FROM (SELECT *, quantile_cont(units, 0.25) OVER () AS q1, quantile_cont(units, 0.75) OVER () AS q3
      FROM donor)"""

CALIBRATE_INDICES = f"""
WITH {SERIES}, {DONOR}, {SAVED_FACTORS}, {calibrated_slots_sql("series", "shop_id", "shops")}
SELECT * FROM calibrated"""

CALIBRATION_AUDIT = f"""
WITH {SERIES}, {DONOR}
SELECT shop_id,
       CASE WHEN donor_days = 0 THEN 'default' WHEN active_days = 0 THEN 'donor_only'
            ELSE 'calibrated' END AS origin,
       * EXCLUDE (shop_id),
       if(origin = 'calibrated', round(active_mean / donor_mean, 8), 0.0000346) AS scale_factor
FROM (SELECT shop_id, count(units) AS active_days, count(DISTINCT month)::INT AS months_with_data,
             avg(units) AS active_mean, (SELECT count(*) FROM donor) AS donor_days,
             (SELECT avg(donor.units) FROM donor) AS donor_mean
      FROM shops LEFT JOIN (FROM series WHERE units > 0) USING (shop_id) GROUP BY shop_id)"""

LOAD_SAVED_INDICES = f"WITH {SAVED_FACTORS} SELECT * FROM saved_slots"

SAVED_INDEX_AUDIT = f"""
WITH {SAVED_FACTORS}
SELECT shop_id, if(document IS NULL, 'default', coalesce(document ->> 'origin', 'saved')) AS origin,
       try_cast(document ->> 'computed_at' AS TIMESTAMP) AS computed_at,
       try_cast(document ->> 'scale_factor' AS DOUBLE) AS scale_factor,
       try_cast(document ->> 'active_days' AS BIGINT) AS active_days,
       try_cast(document ->> 'donor_days' AS BIGINT) AS donor_days
FROM shops LEFT JOIN (
    SELECT shop_id, try_cast(index_json AS JSON) AS document FROM shops JOIN usable USING (shop_id)
) USING (shop_id)"""

DEFAULT_FACTOR_LIST = f"""
WITH {DONOR}
SELECT kind, slot, p.factor,
       CASE kind
           WHEN 'weekday' THEN 'Demand on ' || dayname(DATE '2024-01-01' + slot)
               || 's against an average day'
           WHEN 'month' THEN 'Daily demand in ' || monthname(make_date(2024, slot, 1))
               || ' against an average day'
           ELSE 'Local adjustment of the borrowed factor for '
               || monthname(make_date(2024, slot, 1)) END AS description,
       row_number() OVER (PARTITION BY kind ORDER BY slot::VARCHAR)::INT AS position,
       d.factor AS donor_factor
FROM seasonal_priors p LEFT JOIN donor_slots d USING (kind, slot)"""

SEASONALITY_REPORT = f"""
WITH {SERIES}, {SAVED_FACTORS},
own AS (
    SELECT shop_id, 'weekday' AS kind, weekday AS slot, avg(units) AS mean FROM series GROUP BY ALL
    UNION ALL SELECT shop_id, 'month', month, avg(units) FROM series GROUP BY ALL),
grid AS (
    SELECT *, unnest((SELECT list(slots) FROM slots WHERE kind != 'correction'), recursive := true)
    FROM (SELECT shop_id, avg(units) AS overall_mean FROM series GROUP BY shop_id))
SELECT shop_id, kind, slot, coalesce(mean, 0) AS own_mean, overall_mean, factor,
       factor * overall_mean AS scaled_mean, coalesce(origin, 'default') AS origin
FROM (SELECT *, {SHOP_FACTORS}[kind || slot] AS factor FROM grid LEFT JOIN saved USING (shop_id))
LEFT JOIN own USING (shop_id, kind, slot)"""
