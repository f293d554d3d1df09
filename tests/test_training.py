"""Tests for training runs and the end-to-end pipeline."""

import json
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from stitchcast.operators.runs import leaderboard
from stitchcast.operators.series import pack_series
from stitchcast.queries.index import QUERIES
from stitchcast.settings import AS_OF, CONTEST_MODELS
from tests.compare import STATEMENTS, run_sql
from tests.plain_uploads import make_upload_rows
from tests.tables import make_sales_rows, write_tables


def _make_sales_history(n_days):
    return 1 + np.random.default_rng(n_days).poisson(
        np.resize([2, 2, 2, 3, 4, 9, 3], n_days)
    )


def _make_sales_csv(history):
    lines = (
        f"{date(2025, 1, 6) + timedelta(day)},{units},gym"
        for day, units in enumerate(history)
    )
    return "date,qty,category\n" + "\n".join(lines)


def _read_as_pandas(store, table_name):
    return store.read(table_name).toArrow().to_pandas()


def test_training_run_is_evaluated_and_published(spark, store, tmp_path):
    sales = make_sales_rows(
        {n: _make_sales_history(n) for n in (13, 14, 29, 30, 200)} | {7: [2] * 70}
    )
    input_dir = write_tables(tmp_path / "data", shop_sales=sales)
    report = (
        QUERIES["train_and_publish"](spark, input_dir, store.root, 42)
        .toArrow()
        .to_pandas()
    )
    assert len(report) == 18
    is_eligible = report.n_days >= np.where(report.model_name == "forest", 30, 14)
    assert list(report.status) == list(np.where(is_eligible, "ok", "skipped"))
    for column in (
        "mae",
        "mape",
        "r2",
        "improvement_pct",
        "meets_goal",
        "forecast_units",
    ):
        assert (report[column].notna() == is_eligible).all()

    baseline_mae = (
        run_sql(STATEMENTS["naive_baseline"], input_dir)
        .to_pandas()
        .set_index("shop_id")
        .mae
    )
    assert list(report.baseline_mae) == pytest.approx(
        list(baseline_mae[report.shop_id].round(4))
    )
    trained = report[is_eligible].set_index(["shop_id", "model_name"]).sort_index()
    expected_improvement = (100 - 100 * trained.mae / trained.baseline_mae).where(
        trained.baseline_mae > 0, 0
    )
    assert list(trained.improvement_pct) == pytest.approx(list(expected_improvement))
    assert list(trained.meets_goal) == list(expected_improvement >= 20)
    holdout = (
        QUERIES["sarima_forecast"](spark, input_dir).toArrow().to_pandas().dropna()
    )
    sarima_mae = (
        (holdout.actual - holdout.predicted).abs().groupby(holdout.shop_id).mean()
    )
    assert list(trained.mae[:, "sarima"]) == pytest.approx(list(sarima_mae.round(4)))

    ranked = sorted(
        trained.index, key=lambda key: (trained.mape[key], CONTEST_MODELS.index(key[1]))
    )
    best_models = dict(reversed(ranked))
    assert (
        dict(report[report.is_winner][["shop_id", "model_name"]].values) == best_models
    )
    runs = _read_as_pandas(store, "training_runs")
    assert dict(zip(runs.shop_id, runs.winner)) == best_models | {13: None}
    assert set(zip(runs.run_id, runs.run_at, runs.horizon)) == {(42, AS_OF, 30)}
    leaderboard_rows = leaderboard(
        store.read("training_runs"), store.read("model_metrics")
    ).collect()
    assert len(leaderboard_rows) == len(trained)
    assert {
        row.shop_id: row.model_name for row in leaderboard_rows if row.position == 1
    } == best_models

    forecasts = _read_as_pandas(store, "stored_forecasts").astype(
        {"units": float, "high_units": float}
    )
    by_model = forecasts.groupby(["shop_id", "model_name"])
    assert by_model.days_ahead.apply(sorted).tolist() == [list(range(1, 31))] * len(
        trained
    )
    assert list(by_model.units.sum()) == pytest.approx(
        list(trained.forecast_units), abs=0.15
    )
    assert list(forecasts.high_units) == pytest.approx(
        list(1.3 * forecasts.units), abs=0.012
    )
    assert len(_read_as_pandas(store, "factor_documents")) == 6
    importances = QUERIES["published_forest_importance"](
        spark, input_dir, store.root, 42
    ).collect()
    assert len(importances) == 26 and sum(
        row.importance for row in importances
    ) == pytest.approx(1)
    assert len(store.parts("forest_importances")) == 1

    external_runs = [
        {"run_id": 1, "shop_id": 7, "run_at": datetime(2024, 1, 1), "baseline_mae": 1}
    ]
    import_dir = write_tables(tmp_path / "imported", training_runs=external_runs)
    published = QUERIES["publish_run_records"](spark, import_dir, store.root)
    assert published.where("shop_id = 7").collect() == [(7, 2, 3, 42, 42, 90)]


def test_training_without_sales_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="no sales"):
        QUERIES["train_and_publish"](spark, write_tables(tmp_path))


@pytest.mark.parametrize("name", ["train_and_publish", "upload_to_advice"])
def test_explicit_store_requires_run_id(spark, store, tmp_path, name):
    with pytest.raises(ValueError, match="run_id"):
        QUERIES[name](spark, write_tables(tmp_path / "data"), store.root)


def test_pipeline_resumes_after_last_completed_stage(
    spark, store, tmp_path, stopping_after
):
    histories = [
        _make_sales_history(5),
        _make_sales_history(20),
        range(10, 130),
        range(130, 10, -1),
        [4] * 60,
    ]
    uploads = make_upload_rows(
        [("sales.csv", _make_sales_csv(history)) for history in histories]
    )
    input_dir = write_tables(tmp_path / "data", upload_files=uploads)
    with stopping_after("weekly_plan"):
        QUERIES["upload_to_advice"](spark, input_dir, store.root, run_id=1)
    resumed = QUERIES["upload_to_advice"](spark, input_dir, store.root, run_id=1)
    skipped_shop, *trained_shops = sorted(resumed.collect())
    assert len(store.parts("daily_series")) == len(store.parts("training_runs")) == 1

    assert skipped_shop == (0, 0, 5, sum(histories[0]), None, None, None, None, None)
    assert trained_shops[0].winner in ("sarima", "trend")
    assert [shop.signal for shop in trained_shops[1:]] == [
        "opportunity",
        "overproduction",
        "stable",
    ]
    planned_totals = (
        _read_as_pandas(store, "weekly_plan").groupby("shop_id").central.sum()
    )
    for shop in trained_shops:
        assert shop.central_units == float(planned_totals[shop.shop_id])
        expected_bounds = (0.7 * shop.central_units, 1.3 * shop.central_units)
        assert (shop.low_units, shop.high_units) == pytest.approx(
            expected_bounds, abs=0.5
        )
    recommendation_counts = (
        _read_as_pandas(store, "recommendations").groupby("shop_id").size()
    )
    assert list(recommendation_counts) == [
        4 + (shop.signal != "stable") for shop in trained_shops
    ]
