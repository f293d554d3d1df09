"""Check time series, features and statistics against worked examples and brute-force results."""

from datetime import date, datetime

import numpy as np
import pytest

from stitchcast.operators import series
from stitchcast.operators.ledger import deduplicate_sales
from stitchcast.operators.sales_reports import estimate_distinct_counts
from stitchcast.operators.search import summarize_interest, unpivot_interest
from stitchcast.operators.weekly import build_panel
from stitchcast.queries.index import QUERIES
from stitchcast.queries.inputs_sql import SALES
from tests.compare import assert_same_rows, run_sql
from tests.tables import (
    make_edge_case_tables,
    create_input_df,
    make_sales_rows,
    write_tables,
)


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query on a sales table built from daily units per shop."""

    def run_query(name, histories, **parameters):
        input_dir = write_tables(tmp_path / name, shop_sales=make_sales_rows(histories))
        return sorted(QUERIES[name](spark, input_dir, **parameters).collect())

    return run_query


def _select_fields(row, field_names):
    return {name: row[name] for name in field_names}


def test_next_day_features(ask):
    expected = {"lag_1": 10, "lag_7": 4, "mean_7": 7, "std_7": 2, "week_change_pct": 0}
    expected |= {"momentum_7": 6, "days_since_start": 10, "trend": 10 / 9}
    [row] = ask("next_day_features", {1: range(1, 11)})
    assert _select_fields(row, expected) == pytest.approx(expected)


def test_naive_baseline(ask):
    long_series, short_series = ask("naive_baseline", {1: range(1, 61), 2: [2, 6]})
    assert (long_series.method, short_series.method) == ("lag", "mean")
    assert (long_series.mae, long_series.mape, long_series.r2) == pytest.approx(
        (30, 68.49, -11.0133), abs=0.005
    )
    assert (short_series.mae, short_series.mape, short_series.r2) == pytest.approx(
        (4 / 30, 100 * (1 + 1 / 3) / 30, 0)
    )


def test_autocorrelations_satisfy_yule_walker_equations(ask):
    noise = np.random.default_rng(2).poisson(1 + 3 * (np.arange(150) % 7 == 5))
    histories = {1: [1, *noise, 1], 2: [3, 0, 0, 1], 3: [1, 2], 4: [7, 0] * 40 + [7]}
    expected = []
    for shop_id, history in histories.items():
        centred = np.array(history) - np.mean(history)
        acf = np.correlate(centred, centred, "full")[len(history) - 1 :] / (
            centred @ centred
        )
        for lag in range(1, min(29, len(history))):
            acf_matrix = acf[np.abs(np.subtract.outer(range(lag), range(lag)))]
            pacf = np.linalg.solve(acf_matrix, acf[1 : lag + 1])[-1]
            expected.append((shop_id, lag, len(history), acf[lag], pacf))
    constant_histories = {5: [4], 6: [3] * 50}
    assert_same_rows(
        ask("series_autocorrelation", histories | constant_histories), expected
    )


def test_sales_history_pagination(ask):
    page = ask("sales_history_page", {1: range(1, 11), 2: [1, 2]}, limit=3, offset=2)
    assert [(row.shop_id, row.position, row.units, row.total_days) for row in page] == [
        (1, 5, 6, 10),
        (1, 4, 7, 10),
        (1, 3, 8, 10),
    ]


@pytest.mark.parametrize(
    ("name", "parameters"),
    [
        ("sales_history_page", {"limit": 0}),
        ("sales_history_page", {"limit": 5001}),
        ("sales_history_page", {"offset": -1}),
        ("forecast_listing", {"days": 0}),
        ("forecast_listing", {"days": 91}),
        ("run_history", {"limit": 101}),
    ],
)
def test_out_of_range_parameters_are_rejected(spark, data_dir, name, parameters):
    with pytest.raises(ValueError):
        QUERIES[name](spark, data_dir, **parameters)


def test_series_can_be_keyed_by_any_columns(spark):
    sales = deduplicate_sales(
        create_input_df(spark, "shop_sales", make_sales_rows({1: [1, 2, 0, 1]}))
    )
    product_sales = sales.selectExpr("*", "concat('design ', quantity) AS product")
    daily_units = series.aggregate_daily_units(product_sales, ["product"])
    packed = series.pack_series(daily_units, ["product"])
    histories = dict(packed.select("product", "history").collect())
    assert histories == {"design 1": [1, 0, 0, 1], "design 2": [2]}
    unpacked = series.unpack_series(packed, ["product"])
    assert_same_rows(
        unpacked.collect(), series.fill_gaps(daily_units, ["product"]).collect()
    )


def test_panel_pads_weeks_after_last_sale(spark):
    sales = deduplicate_sales(
        create_input_df(spark, "shop_sales", make_sales_rows({1: [1, 2]})), "category"
    )
    weekly_units = build_panel(sales, pad_weeks=1).select("week_start", "units")
    assert dict(weekly_units.collect()) == {date(2025, 1, 6): 3, date(2025, 1, 13): 0}


def test_wide_interest_export_is_unpivoted(spark):
    export = spark.createDataFrame(
        [("2025-12-22", 10, 1, False), ("2025-12-23", 20, 4, True)],
        ["date", "printed tee", "kid's `cap`", "isPartial"],
    )
    interest = unpivot_interest(export, "MX", datetime(2025, 12, 24))
    summary = summarize_interest(interest, date(2025, 12, 24), [1]).select(
        "keyword", "mean_score"
    )
    assert dict(summary.collect()) == {"printed tee": 15, "kid's `cap`": 2.5}


@pytest.fixture(params=["sample", "awkward"])
def tables(request, data_dir, tmp_path):
    return (
        data_dir
        if request.param == "sample"
        else write_tables(tmp_path, **make_edge_case_tables())
    )


def test_small_distinct_counts_are_exact(spark, tables):
    query = f"""WITH {SALES} SELECT category, date_trunc('month', sale_day)::DATE,
                count(DISTINCT product), count(DISTINCT shop_id) FROM sales GROUP BY ALL"""
    estimates = QUERIES["approx_distinct_products"](spark, tables).collect()
    assert_same_rows(estimates, run_sql(query, tables).to_pylist())


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    sales = spark.range(200_000).selectExpr(
        "'a' AS category",
        "DATE '2025-01-01' AS sale_day",
        "string(id) AS product",
        "id % 3 AS shop_id",
    )
    estimate = estimate_distinct_counts(sales).first()
    assert (estimate.n_products, estimate.n_shops) == (
        pytest.approx(200_000, rel=0.03),
        3,
    )
    assert (
        estimate_distinct_counts(sales.union(sales).repartition(5)).first() == estimate
    )


def test_approximate_quartiles_are_within_rank_tolerance(spark, tables):
    query = f"""WITH {SALES} SELECT category, list(units ORDER BY units) AS units
                FROM (SELECT category, sum(quantity)::BIGINT AS units FROM sales
                      GROUP BY category, shop_id, sale_day) GROUP BY ALL"""
    units_by_category = {
        row["category"]: row["units"] for row in run_sql(query, tables).to_pylist()
    }
    fences = QUERIES["approx_outlier_fences"](spark, tables).collect()
    assert {row.category: row.n_values for row in fences} == {
        k: len(v) for k, v in units_by_category.items()
    }
    for row in fences:
        for probability, quartile in ((0.25, row.q1), (0.75, row.q3)):
            ranks = 1 + np.flatnonzero(
                np.array(units_by_category[row.category]) == quartile
            )
            assert (
                np.abs(ranks - probability * row.n_values).min()
                <= 1 + 0.01 * row.n_values
            )
        iqr_margin = 2.5 * (row.q3 - row.q1)
        assert (row.low_fence, row.high_fence) == (
            row.q1 - iqr_margin,
            row.q3 + iqr_margin,
        )
