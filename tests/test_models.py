"""Tests for the Spark model jobs: holdout accuracy, data leakage and edge-case series."""

from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from stitchcast.models.weekly_trees import rank_weekly_models, with_category_means
from stitchcast.operators import series
from stitchcast.queries.index import QUERIES
from stitchcast.queries.inputs_sql import SERIES
from tests.compare import STATEMENTS, run_sql
from tests.tables import make_edge_case_tables, make_sales_rows, write_tables

MIN_DAYS = {
    "sarima_forecast": 14,
    "trend_seasonal_forecast": 14,
    "forest_recursive_forecast": 30,
}


def _holdout_length(n_days):
    return min(30, max(7, n_days // 5))


def _run_query(spark, name, input_dir):
    return QUERIES[name](spark, str(input_dir)).toArrow().to_pandas()


@pytest.fixture(scope="module")
def histories(data_dir):
    daily_sales = run_sql(
        f"WITH {SERIES} FROM series ORDER BY sale_day", data_dir
    ).to_pandas()
    return dict(list(daily_sales.groupby("shop_id")))


@pytest.fixture(scope="module")
def odd_histories():
    rng = np.random.default_rng(0)
    shop_histories = {
        n: 1 + rng.poisson(4, n) for n in (1, 13, 14, 29, 30, 39, 40, 149, 150)
    }
    return shop_histories | {
        200: [3] * 60,
        201: [1] + [0] * 98 + [1],
        202: [1] * 40 + [10**9] + [1] * 40,
    }


@pytest.mark.parametrize("name", MIN_DAYS)
def test_forecasts_beat_seasonal_naive_and_capture_weekly_seasonality(
    spark, data_dir, histories, name
):
    result = _run_query(spark, name, data_dir).sort_values("forecast_day")
    beats_baseline, captures_seasonality = [], []
    for shop_id, rows in result[result.phase == "holdout"].groupby("shop_id"):
        if len(histories[shop_id]) < 150:
            continue
        training = histories[shop_id][:-30]
        holdout = histories[shop_id][-30:]
        actual = holdout.units.to_numpy()
        predicted = rows.predicted.to_numpy()
        seasonal_naive = np.resize(training.units[-7:], 30)
        beats_baseline.append(
            ((predicted - actual) ** 2).sum() < ((seasonal_naive - actual) ** 2).sum()
        )
        training_means = training.groupby("weekday").units.mean()
        predicted_means = (
            pd.Series(predicted).groupby(holdout.weekday.to_numpy()).mean()
        )
        captures_seasonality.append(
            predicted_means[training_means.idxmax()]
            > predicted_means[training_means.idxmin()]
        )
    assert len(beats_baseline) >= 40
    assert np.mean(beats_baseline) > 0.75 and np.mean(captures_seasonality) > 0.75


@pytest.mark.parametrize("name", MIN_DAYS)
def test_forecasts_cover_expected_dates_without_holdout_leakage(
    spark, tmp_path, odd_histories, name
):
    def run_forecast(shop_histories, subdir):
        rows = _run_query(
            spark,
            name,
            write_tables(tmp_path / subdir, shop_sales=make_sales_rows(shop_histories)),
        )
        return rows.sort_values(["shop_id", "forecast_day"], ignore_index=True)

    result = run_forecast(odd_histories, "real")
    eligible = {
        shop_id: history
        for shop_id, history in odd_histories.items()
        if len(history) >= MIN_DAYS[name]
    }
    assert set(result.shop_id) == set(eligible)
    assert np.isfinite(result.predicted).all() and (result.predicted >= 0).all()
    perturbed_histories = {}
    for shop_id, rows in result.groupby("shop_id"):
        history = list(eligible[shop_id])
        train_size = len(history) - _holdout_length(len(history))
        expected_days = [
            date(2025, 1, 6) + timedelta(day)
            for day in range(train_size, len(history) + 30)
        ]
        assert list(rows.forecast_day) == expected_days
        assert (
            list(rows.phase)
            == ["holdout"] * (len(expected_days) - 30) + ["future"] * 30
        )
        assert (
            list(rows.actual[:-30]) == history[train_size:]
            and rows.actual[-30:].isna().all()
        )
        perturbed_histories[shop_id] = history[:train_size] + [
            units + 50 for units in history[train_size:]
        ]

    is_holdout = result.phase == "holdout"
    assert list(
        run_forecast(perturbed_histories, "tampered").predicted[is_holdout]
    ) == pytest.approx(list(result.predicted[is_holdout]), rel=1e-9)


def test_sarima_falls_back_to_seasonal_naive_and_logs_fit_status(
    spark, store, tmp_path
):
    shop_histories = {1: range(1, 15), 2: 1 + np.random.default_rng(1).poisson(5, 100)}
    input_dir = write_tables(
        tmp_path / "data", shop_sales=make_sales_rows(shop_histories)
    )
    rows = sorted(QUERIES["sarima_forecast"](spark, input_dir, store.root).collect())
    assert {(row.shop_id, row.is_fallback) for row in rows} == {(1, True), (2, False)}
    assert [row.predicted for row in rows[:37]] == [
        *range(1, 8),
        *np.resize(range(8, 15), 30),
    ]
    for fit_log in (
        store.read("sarima_fits"),
        QUERIES["sarima_fit_log"](spark, input_dir),
    ):
        log_entries = [
            (row.shop_id, row.fit_status, row.aic is None) for row in fit_log.collect()
        ]
        assert (
            sorted(log_entries) == [(1, "fallback", True)] * 2 + [(2, "ok", False)] * 2
        )


def test_sarima_fits_future_phase_for_short_histories(spark, tmp_path):
    shop_histories = {
        n: 1 + np.random.default_rng(n).poisson(6, n) for n in (14, 18, 21)
    }
    result = _run_query(
        spark,
        "sarima_forecast",
        write_tables(tmp_path, shop_sales=make_sales_rows(shop_histories)),
    )
    assert set(map(tuple, result[result.is_fallback][["shop_id", "phase"]].values)) == {
        (14, "holdout")
    }


def test_trend_forecast_is_linear_trend_times_weekday_factors(
    spark, tmp_path, odd_histories
):
    input_dir = write_tables(tmp_path, shop_sales=make_sales_rows(odd_histories))
    result = _run_query(spark, "trend_seasonal_forecast", input_dir).sort_values(
        "forecast_day"
    )
    for _, rows in result.groupby(["shop_id", "phase"]):
        trend = rows.trend.to_numpy()
        factor = rows.weekly_factor.to_numpy()
        assert trend == pytest.approx(
            np.linspace(trend[0], trend[-1], len(trend)), abs=1e-6
        )
        assert factor[:7].mean() == pytest.approx(1) and list(factor[7:]) == list(
            factor[:-7]
        )
        assert rows.predicted.to_numpy() == pytest.approx(np.maximum(0, trend * factor))


def test_category_diagnostics_select_method_by_series_length(spark, tmp_path):
    rng = np.random.default_rng(2)
    shop_histories = {n: 1 + rng.poisson(5, n) for n in (3, 7, 97, 98, 400)} | {
        500: [2] * 120
    }
    input_dir = write_tables(tmp_path, shop_sales=make_sales_rows(shop_histories))
    result = (
        _run_query(spark, "category_sarima_diagnostics", input_dir)
        .set_index("shop_id")
        .sort_index()
    )
    assert list(result.method) == [
        "mean",
        *["smoothing"] * 2,
        *["sarima"] * 2,
        "smoothing",
    ]
    is_sarima = result.method == "sarima"
    assert (result.aic.notna() == is_sarima).all() and (
        result.fallback_reason.isna() == is_sarima
    ).all()
    assert result.residual_rmse[400] == pytest.approx(5**0.5, rel=0.1)
    assert result.forecast_units[400] == pytest.approx(180, rel=0.1)
    simulated_p_value = (rng.chisquare(10, 100_000) > result.ljung_box[400]).mean()
    assert result.ljung_box_p[400] == pytest.approx(simulated_p_value, abs=0.01)
    holt_winters_totals = (
        _run_query(spark, "holt_winters_forecast", input_dir)
        .groupby("shop_id")
        .units.sum()
    )
    assert list(result.forecast_units[[7, 97, 500]]) == pytest.approx(
        list(holt_winters_totals[[7, 97, 500]])
    )


def test_donor_study_beats_training_mean_baseline(spark, data_root):
    input_dir = f"{data_root}/sf0.1"
    donor = run_sql(STATEMENTS["donor_outlier_correction"], input_dir).to_pandas()
    donor = donor.sort_values("purchase_day")
    is_holdout = donor.purchase_day > donor.purchase_day.max() - timedelta(30)
    study = _run_query(spark, "donor_sarima_study", input_dir).sort_values(
        "purchase_day"
    )
    summary = _run_query(spark, "donor_study_errors", input_dir).set_index("variant")
    reported_mape = summary.mape
    assert set(summary.fit_status) == {"ok"}
    for variant, units in (("raw", donor.units), ("corrected", donor.corrected_units)):
        rows = study[study.variant == variant]
        assert list(rows.actual) == list(units[is_holdout])
        errors = (rows.actual - rows.predicted).abs()
        assert errors.mean() < (rows.actual - units[~is_holdout].mean()).abs().mean()
        assert reported_mape[variant] == pytest.approx(
            100 * (errors / rows.actual).mean()
        )


@pytest.mark.parametrize(("n_days", "n_rows"), [(43, 0), (44, 60), (140, 58)])
def test_donor_study_keeps_weekdays_aligned_across_gaps(
    spark, tmp_path, n_days, n_rows
):
    days = [
        date(2023, 1, 2) + timedelta(day)
        for day in range(n_days)
        if day not in (50, 108, 120)
    ]
    purchases = [
        {"purchase_day": day} for day in days for _ in range(2 + day.weekday())
    ] + [{}]
    purchases += [{"purchase_day": day} for day in days[20:90:11] if n_days > 100]
    study = _run_query(
        spark, "donor_sarima_study", write_tables(tmp_path, donor_purchases=purchases)
    )
    assert len(study) == n_rows
    assert list(study.predicted) == pytest.approx(list(study.actual), abs=0.5)


def test_forest_excludes_holdout_days_from_training(spark, tmp_path, odd_histories):
    def predict_all_but_last_day(last_units):
        shop_histories = {
            shop_id: [*history[:-1], last_units]
            for shop_id, history in odd_histories.items()
        }
        input_dir = write_tables(
            tmp_path / str(last_units), shop_sales=make_sales_rows(shop_histories)
        )
        result = _run_query(spark, "forest_holdout", input_dir).sort_values(
            ["shop_id", "sale_day"]
        )
        assert np.isfinite(result.predicted).all() and (result.predicted >= 0).all()
        return list(result.groupby("shop_id").head(-1).predicted)

    assert predict_all_but_last_day(1) == pytest.approx(predict_all_but_last_day(900))


def test_forest_holdout_beats_training_mean_baseline(spark, data_dir, histories):
    result = _run_query(spark, "forest_holdout", data_dir).sort_values("sale_day")
    assert set(result.shop_id) == {
        shop_id for shop_id, history in histories.items() if len(history) >= 30
    }
    beats_baseline = []
    for shop_id, rows in result.groupby("shop_id"):
        units = histories[shop_id].units
        assert list(rows.actual) == list(units[-_holdout_length(len(units)) :])
        if len(units) >= 150:
            baseline_sse = ((rows.actual - units[:-30].mean()) ** 2).sum()
            beats_baseline.append(
                ((rows.actual - rows.predicted) ** 2).sum() < baseline_sse
            )
    assert np.mean(beats_baseline) > 0.9


def test_weekly_trees_beat_naive_baseline(spark, data_dir):
    result = _run_query(spark, "weekly_tree_models", data_dir)
    query = f"""SELECT shop_id, category, week_start, actual, predicted AS naive
                FROM ({STATEMENTS["weekly_naive_errors"]})
                WINDOW w AS (PARTITION BY shop_id, category)
                QUALIFY count(*) OVER w >= 13 AND week_start > max(week_start) OVER w - 28"""
    expected = run_sql(query, data_dir).to_pandas()
    assert (
        set(result.model_name) == {"forest", "boosted"}
        and (result.predicted >= 0).all()
    )
    for _, rows in result.groupby("model_name"):
        assert sorted(rows[expected.columns].values.tolist()) == sorted(
            expected.values.tolist()
        )
        error_reduction = (rows.actual - rows.naive) ** 2 - (
            rows.actual - rows.predicted
        ) ** 2
        assert (
            error_reduction.groupby(rows.shop_id).sum() > 0
        ).mean() > 0.75 and error_reduction.sum() > 0


def test_weekly_trees_have_no_target_leakage(spark, tmp_path):
    history = list(1 + np.random.default_rng(4).poisson(2, 140))
    predictions = []
    for variant, daily_units in (("real", history), ("tampered", history[:-1] + [500])):
        input_dir = write_tables(
            tmp_path / variant, shop_sales=make_sales_rows({1: daily_units})
        )
        result = _run_query(spark, "weekly_tree_models", input_dir)
        predictions.append(
            list(result.sort_values(["model_name", "week_start"]).predicted)
        )
    assert len(predictions[0]) == 8 and predictions[0] == pytest.approx(predictions[1])


def test_category_target_encoding_uses_only_training_weeks(spark):
    weeks = spark.range(400).selectExpr(
        "id shop_id",
        "string(id % 101) category",
        "id / 2 label",
        "id < 100 is_training",
    )
    encoded = with_category_means(weeks).select("category", "category_mean").distinct()
    assert dict(encoded.collect()) == {str(n): n / 2 for n in range(100)} | {"100": 1}


def test_weekly_models_are_ranked_against_naive_baseline(spark):
    predictions = spark.sql("""SELECT 1 AS shop_id, * FROM VALUES
               ('forest', 2, 4, 3D), ('forest', 4, 2, 4D),
               ('boosted', 2, 4, 8D), ('boosted', 4, 2, 4D)
           AS weeks(model_name, actual, naive, predicted)""")
    assert sorted(rank_weekly_models(predictions).collect()) == [
        (1, "boosted", 2, 3, 150, -17, -50, False, 3),
        (1, "forest", 2, 0.5, 25, 0.5, 75, True, 1),
        (1, "naive", 2, 2, 75, -3, 0, False, 2),
    ]


def _brute_force_min_rmse(errors):
    """Return the minimum ensemble RMSE by searching every subset of models.

    The optimal non-negative weights are the sum-to-one least-squares solution for some subset.
    """
    candidates = []
    for size in range(1, errors.shape[1] + 1):
        for first, *others in combinations(range(errors.shape[1]), size):
            error_diffs = errors[:, others] - errors[:, [first]]
            weights = np.linalg.lstsq(error_diffs, -errors[:, first])[0]
            if (weights >= 0).all() and weights.sum() <= 1:
                candidates.append(errors[:, first] + error_diffs @ weights)
    return min(np.sqrt(np.mean(residuals**2)) for residuals in candidates)


@pytest.mark.parametrize("awkward", [False, True])
def test_ensemble_weights_are_optimal(spark, data_dir, tmp_path, awkward):
    input_dir = (
        write_tables(tmp_path, **make_edge_case_tables()) if awkward else data_dir
    )
    query = f"""WITH {SERIES}
        SELECT run_id, model_name, forecast_day, (f.units - s.units)::DOUBLE AS error
        FROM stored_forecasts f JOIN training_runs r USING (run_id)
        LEFT JOIN series s ON s.shop_id = r.shop_id AND sale_day = forecast_day
        WHERE f.units IS NOT NULL"""
    errors_by_run = {
        run_id: rows.pivot(
            index="forecast_day", columns="model_name", values="error"
        ).dropna()
        for run_id, rows in run_sql(query, input_dir).to_pandas().groupby("run_id")
    }
    result = _run_query(spark, "optimal_ensemble_weights", input_dir).sort_values(
        "model_name"
    )
    assert set(result.run_id) == {
        run_id for run_id, errors in errors_by_run.items() if len(errors)
    }
    for run_id, rows in result.groupby("run_id"):
        errors, weights = errors_by_run[run_id].to_numpy(), rows.weight.to_numpy()
        assert list(rows.model_name) == list(errors_by_run[run_id]) and set(
            rows.n_scored
        ) == {len(errors)}
        assert (weights >= 0).all() and weights.sum() == pytest.approx(1)
        assert rows.model_rmse.to_numpy() == pytest.approx(
            np.sqrt(np.mean(errors**2, axis=0))
        )
        actual_rmse = np.sqrt(np.mean((errors @ weights) ** 2))
        assert [actual_rmse, *rows.ensemble_rmse] == pytest.approx(
            [_brute_force_min_rmse(errors)] * (len(rows) + 1), abs=1e-7
        )


@pytest.mark.parametrize(
    "name", sorted(set(QUERIES) - set(STATEMENTS) - {"train_and_publish"})
)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert QUERIES[name](spark, write_tables(tmp_path)).collect() == []
