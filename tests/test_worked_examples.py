"""Test queries against hand-calculated results for small tables, including ties and thresholds."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from stitchcast.queries.index import QUERIES
from tests.compare import assert_same_rows
from tests.tables import make_sales_rows, write_tables


def _make_date(month, day):
    return date(2025, month, day)


def _make_rows(columns, *rows):
    return [dict(zip(columns.split(), row, strict=False)) for row in rows]


def _make_sales(columns, *rows):
    sales = _make_rows(f"shop_id sold_at quantity {columns}", *rows)
    return [
        sale | {"sale_id": sale_id, "sold_at": datetime(2025, *sale["sold_at"])}
        for sale_id, sale in enumerate(sales, 1)
    ]


# The donor averages 4 units per day, with seasonal factors of 0.5 in January, 1.5 in February,
# 4 on Saturdays and 0.5 on other days. Category a averages 4 over 3 days, so its correction factor
# is 2 and its February level is 12. Category b has one day of 6 units, which gives 1.5 and 13.5.
SAVED_SEASONALITY = {
    "weekday": {"0": 2, "1": -1},
    "month": {"2": 3},
    "correction": {"2": 0.5},
}
CALIBRATION_METADATA = {"origin": "calibrated", "active_days": 9}
SEASONALITY_TABLES = {
    "donor_purchases": [
        {"purchase_day": monday + timedelta(weekday)}
        for monday, units in ((date(2023, 1, 2), 1), (date(2023, 2, 6), 3))
        for weekday in range(7)
        for _ in range(units * (8 if weekday == 5 else 1))
    ],
    "shop_sales": _make_sales(
        "category unit_price",
        (1, (1, 23), 6, "b", 10),
        (1, (1, 24), 2, "a"),
        (1, (1, 25), 4, "a"),
        (1, (1, 26), 6, "a"),
        (2, (1, 26), 1, "a"),
        (2, (1, 26), 1, "B"),
    ),
    "shops": _make_rows(
        "shop_id index_json",
        (1, json.dumps(SAVED_SEASONALITY | CALIBRATION_METADATA)),
        (
            2,
            json.dumps(
                SAVED_SEASONALITY | CALIBRATION_METADATA | {"month": {"May": 1}}
            ),
        ),
        (3, json.dumps(SAVED_SEASONALITY)),
    ),
}
HISTORY_LENGTH_TABLES = {
    "shop_sales": make_sales_rows(
        {1: [1, 3] * 15, 2: [1] * 29, 3: [2] * 7 + [12]}, _make_date(1, 1)
    ),
    "shops": _make_rows("shop_id", (1,), (2,), (4,)),
}
TRAINING_RUN_TABLES = {
    "shop_sales": make_sales_rows(
        {1: [10, 5] + [0] * 28 + [5, 0, 1]}, _make_date(1, 1)
    ),
    "shops": _make_rows("shop_id", (1,), (2,), (3,), (4,)),
    "training_runs": _make_rows(
        "run_id shop_id run_at winner",
        (1, 1, datetime(2025, 1, 30), "trend"),
        (2, 2, datetime(2025, 1, 30), "transfer"),
        (3, 3, datetime(2025, 1, 30), None),
    ),
    "model_metrics": _make_rows(
        "run_id model_name mae mape",
        (1, "trend", 1),
        (1, "forest", 3),
        (2, "forest", None, 5),
        (2, "trend", None, 5),
    ),
    "stored_forecasts": _make_rows(
        "run_id model_name forecast_day units low_units high_units",
        (1, "trend", _make_date(1, 31), 9, 5, 9),
        (1, "trend", _make_date(2, 1), 4),
        (1, "trend", _make_date(2, 9), 13),
        (1, "forest", _make_date(1, 31), 1),
        (1, "forest", _make_date(2, 1), 6),
        (3, "sarima", _make_date(2, 1), 3),
        (3, "forest", _make_date(2, 1), 2),
    ),
}
REVENUE_TABLES = {
    "shop_sales": 2
    * _make_sales(
        "category unit_price selling_fee shipping_cost garment ship_state ship_country product",
        (1, (1, 31), 2, "a", 10, 1, 3, "tee", "X", "US", "p"),
        (1, (2, 15), None, "a", 30, None, 1, "Cap"),
        (1, (2, 16), 1, "B", None, 2, None, None, "X", "MX"),
        (1, (2, 17), 0, "a", 99),
    ),
    "shops": _make_rows(
        "shop_id home_country search_terms search_months", (1, "MX", " a, ,a,b,c,d", 1)
    ),
    "event_calendar": _make_rows(
        "event_day event_name",
        (_make_date(2, 8), "b"),
        (_make_date(2, 8), "a"),
        (_make_date(2, 16), "c"),
    ),
    "search_interest": _make_rows(
        "keyword geo interest_day score fetched_at",
        ("a", "MX", _make_date(11, 23), 9, datetime(2025, 12, 1)),
        ("a", "MX", _make_date(11, 24), 9, datetime(2025, 12, 1)),
        ("a", "MX", _make_date(11, 24), 2, datetime(2025, 12, 2)),
        ("b", "", _make_date(12, 1), 9, datetime(2025, 12, 2)),
        ("c", "MX", _make_date(12, 24), None, datetime(2025, 12, 24)),
        ("d", "MX", _make_date(12, 1), 9, datetime(2025, 12, 2)),
    ),
}
# Weekly totals of 2, 0, 4, 2 and 12 units from 24 February, over five sales days with a mean of 4.
WEEKLY_SALES_TABLES = {
    "shop_sales": _make_sales(
        "",
        (1, (2, 24), 2),
        (1, (3, 10), 1),
        (1, (3, 16), 3),
        (1, (3, 17), 2),
        (1, (3, 30), 12),
    ),
    "seasonal_priors": _make_rows("kind slot factor", ("month", 3, 2)),
}

# Query name -> (input tables, filter condition, selected columns, expected rows).
EXAMPLES = {
    "category_production_plan": (
        SEASONALITY_TABLES,
        "shop_id = 1",
        "category week_start n_days low_units central_units high_units",
        [
            ("a", _make_date(1, 27), 7, 44.8, 64.0, 83.2),
            *(
                ("a", _make_date(2, monday), 7, 58.8, 84.0, 109.2)
                for monday in (3, 10, 17)
            ),
            ("a", _make_date(2, 24), 2, 8.4, 12.0, 15.6),
            ("b", _make_date(1, 27), 7, 45.15, 64.5, 83.85),
            *(
                ("b", _make_date(2, monday), 7, 66.15, 94.5, 122.85)
                for monday in (3, 10, 17)
            ),
            ("b", _make_date(2, 24), 2, 9.45, 13.5, 17.55),
        ],
    ),
    "category_transfer_forecast": (
        SEASONALITY_TABLES,
        "shop_id = 1 AND days_ahead IN (5, 6)",
        "category days_ahead units",
        [("a", 5, 2.0), ("a", 6, 48.0), ("b", 5, 0.75), ("b", 6, 54.0)],
    ),
    "transfer_forecast": (
        SEASONALITY_TABLES,
        "shop_id = 1 AND days_ahead IN (1, 2, 3, 8)",
        "forecast_day units",
        [
            (_make_date(1, 27), 9.0),
            (_make_date(1, 28), 0.0),
            (_make_date(1, 29), 4.5),
            (_make_date(2, 3), 13.5),
        ],
    ),
    "category_forecast_ranking": (
        SEASONALITY_TABLES,
        "true",
        "shop_id category total_units position",
        [(1, "b", 157.5, 1), (1, "a", 120.0, 2), (2, "B", 30.0, 1), (2, "a", 30.0, 2)],
    ),
    "category_daily_series": (
        SEASONALITY_TABLES,
        "category = 'b'",
        "sale_day units n_sales cum_revenue",
        [
            (_make_date(1, 23), 6, 1, 60),
            *((_make_date(1, day), 0, 0, 60) for day in (24, 25, 26)),
        ],
    ),
    "donor_seasonal_indices": (
        SEASONALITY_TABLES,
        "kind = 'month' OR slot > 4",
        "kind slot n_days mean_units factor",
        [
            ("month", 1, 7, 2.0, 0.5),
            ("month", 2, 7, 6.0, 1.5),
            ("weekday", 5, 2, 16.0, 4.0),
            ("weekday", 6, 2, 2.0, 0.5),
        ],
    ),
    "donor_outlier_correction": (
        SEASONALITY_TABLES,
        "units > 3",
        "units low_fence high_fence is_outlier corrected_units",
        [(8, -4.0, 8.0, False, 8.0), (24, -4.0, 8.0, True, 8.0)],
    ),
    "saved_index_audit": (
        SEASONALITY_TABLES,
        "true",
        "shop_id origin active_days",
        [(1, "calibrated", 9), (2, "default", None), (3, "saved", None)],
    ),
    "transfer_backtest": (
        HISTORY_LENGTH_TABLES,
        "shop_id < 3",
        "n_days mae mape r2",
        [(30, 1.0, 200 / 3, 0.0), (29, None, None, None)],
    ),
    "holt_winters_forecast": (
        HISTORY_LENGTH_TABLES,
        "shop_id = 3 AND days_ahead IN (1, 7)",
        "days_ahead units",
        [(1, 5.15), (7, 7.45)],
    ),
    "training_eligibility": (
        HISTORY_LENGTH_TABLES,
        "model_name = 'forest'",
        "n_days reason train_days test_start",
        [
            (30, None, 23, _make_date(1, 24)),
            (29, "too_short", None, None),
            (0, "no_sales", None, None),
        ],
    ),
    "forecast_accuracy": (
        TRAINING_RUN_TABLES,
        "true",
        "model_name n_scored mae mape r2 n_in_band",
        [("trend", 2, 4.0, 80.0, -1.56, 1), ("forest", 2, 5.0, 80.0, -3.16, 0)],
    ),
    "realized_model_contest": (
        TRAINING_RUN_TABLES,
        "true",
        "model_name baseline_mae improvement_pct meets_goal is_winner",
        [("trend", 5.0, 20.0, True, True), ("forest", 5.0, 0.0, False, False)],
    ),
    "ensemble_forecast": (
        TRAINING_RUN_TABLES,
        "true",
        "forecast_day n_models units",
        [
            (_make_date(1, 31), 2, 7.0),
            (_make_date(2, 1), 2, 4.5),
            (_make_date(2, 9), 1, 13.0),
        ],
    ),
    "peak_week_and_launch_day": (
        TRAINING_RUN_TABLES,
        "true",
        "peak_week peak_units low_week launch_weekday launch_mean",
        [("2025-W05", 13, "2025-W05", 6, 13.0)],
    ),
    "active_model": (
        TRAINING_RUN_TABLES,
        "true",
        "run_id model_name chosen_by",
        [
            (1, "trend", "winner"),
            (2, "trend", "metrics"),
            (3, "forest", "forecasts"),
            (None, "sarima", "default"),
        ],
    ),
    "financial_summary": (
        REVENUE_TABLES,
        "true",
        "n_sales gross fees shipping net margin_pct mean_ticket",
        [(3, 50, 3, 4, 43, 86.0, 50 / 3)],
    ),
    "category_profile": (
        REVENUE_TABLES,
        "true",
        "category n_sales gross net n_products n_states top_garment sales_pct margin_pct",
        [
            ("a", 2, 50, 45, 2, 1, "Cap", 200 / 3, 90.0),
            ("B", 1, 0, -2, 1, 1, None, 100 / 3, None),
        ],
    ),
    "garment_and_state_shares": (
        REVENUE_TABLES,
        "true",
        "dimension label share_pct position",
        [
            ("garment", "Cap", 100 / 3, 1),
            ("garment", "tee", 100 / 3, 2),
            ("garment", "unknown", 100 / 3, 3),
            ("state", "X", 200 / 3, 1),
            ("state", "unknown", 100 / 3, 2),
        ],
    ),
    "monthly_category_leader": (
        REVENUE_TABLES,
        "true",
        "month_start category share_pct is_new_leader",
        [(_make_date(1, 1), "a", 100.0, False), (_make_date(2, 1), "B", 50.0, True)],
    ),
    "enrich_sales": (
        REVENUE_TABLES,
        "true",
        "net is_international year_week is_weekend is_payday is_resolution weeks_since_start",
        [
            (16, 1, "2025-W05", 0, 1, 1, 0),
            (29, 0, "2025-W07", 1, 1, 1, 2),
            (-2, 0, "2025-W07", 1, 1, 0, 2),
        ],
    ),
    "nearby_event_sales": (
        REVENUE_TABLES,
        "true",
        "sale_id event_name event_day",
        [(1, "none", None), (2, "a", _make_date(2, 8)), (3, "c", _make_date(2, 16))],
    ),
    "interest_over_time": (
        REVENUE_TABLES,
        "true",
        "keyword interest_day geo score",
        [("a", _make_date(11, 24), "MX", 2), ("c", _make_date(12, 24), "MX", None)],
    ),
    "weekly_lag_features": (
        WEEKLY_SALES_TABLES,
        "units IN (0, 12)",
        "lag_1 lag_4 mean_2 std_2 mean_4 std_4 max_4 change change_ratio cum_units",
        [
            (2, 0, 2.0, 0.0, 2.0, 0.0, 2, -2, -1.0, 2),
            (2, 2, 3.0, 2**0.5, 2.0, (8 / 3) ** 0.5, 4, 10, 5.0, 20),
        ],
    ),
    "weekly_model_matrix": (
        WEEKLY_SALES_TABLES,
        "true",
        "target lag_1 lag_2 category_flags is_spring",
        [(0, 2, 0, [1], 1), (4, 0, 2, [1], 1), (2, 4, 0, [1], 1), (12, 2, 4, [1], 1)],
    ),
    "weekly_naive_errors": (
        WEEKLY_SALES_TABLES,
        "true",
        "actual abs_error pct_error",
        [(0, 2, 100.0), (4, 4, 100.0), (2, 2, 100.0), (12, 10, 250 / 3)],
    ),
    "weekly_outlier_smoothing": (
        WEEKLY_SALES_TABLES,
        "units > 2",
        "units low_fence high_fence is_outlier smoothed_units",
        [(4, -3.0, 9.0, False, 4.0), (12, -3.0, 9.0, True, 9.0)],
    ),
    "weekly_transfer_features": (
        WEEKLY_SALES_TABLES,
        "week_start < DATE '2025-03-10'",
        "units month_factor expected_units prior_ratio",
        [(2, 1.0, 36.0, 0.0), (0, 2.0, 56.0, 1 / 18)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all examples concurrently, since each mostly waits on Spark query planning."""

    def run_example(name, input_dir):
        tables, condition, columns, _ = EXAMPLES[name]
        result_df = QUERIES[name](spark, write_tables(input_dir, **tables))
        return result_df.filter(condition).select(columns.split()).collect()

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in EXAMPLES
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_calculated_values(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][-1])


def test_audit_and_loader_agree_on_shops_using_default_factors(spark, data_dir):
    audit_shop_ids, loader_shop_ids = (
        {
            row.shop_id
            for row in QUERIES[name](spark, data_dir).collect()
            if row.origin == "default"
        }
        for name in ("saved_index_audit", "load_saved_indices")
    )
    assert audit_shop_ids == loader_shop_ids != set()


def test_trend_insights_writes_factor_list_in_lexicographic_order(
    spark, store, tmp_path
):
    priors = _make_rows("kind slot factor", ("month", 2, 1), ("month", 10, 3))
    QUERIES["trend_insights"](
        spark, write_tables(tmp_path, seasonal_priors=priors), store.root
    )
    assert dict(store.read("factor_list").select("slot", "position").collect()) == {
        10: 1,
        2: 2,
    }
