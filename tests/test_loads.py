"""Tests for the store load jobs: output, failure recovery, idempotency and out-of-order input."""

from datetime import date, datetime
from pathlib import Path

import pytest
from stitchcast.plans.exports import export_history, read_history
from stitchcast.plans.sales_merge import merge_report, merge_sales
from stitchcast.plans.sheet_load import (
    load_sheets,
    quarantine_sheet_rows,
    snapshot_report,
)
from stitchcast.queries.index import QUERIES
from stitchcast.session import run_concurrently
from stitchcast.sources.tables import read_table
from tests.compare import STATEMENTS, assert_same_rows, run_sql
from tests.plain_uploads import make_upload_rows
from tests.tables import create_input_df, make_sales_rows, write_tables

MONDAY = datetime(2025, 12, 1)
TUESDAY = datetime(2025, 12, 2)


def _read_sorted_rows(store, table, *columns):
    return sorted(tuple(row) for row in store.read(table).select(*columns).collect())


def _make_sheet_rows(sheet_id, shop_id, upload_day, *date_texts):
    metadata = {
        "sheet_id": sheet_id,
        "shop_id": shop_id,
        "uploaded_at": datetime(2025, 11, upload_day),
    }
    return [
        metadata | {"row_no": row_no, "date_text": text}
        for row_no, text in enumerate(date_texts)
    ]


def test_stale_invalid_and_replayed_sheets_do_not_replace_snapshots(
    spark, store, stopping_after
):
    initial_df = create_input_df(
        spark,
        "sheet_rows",
        _make_sheet_rows(1, 1, 9, "1/1/2025") + _make_sheet_rows(2, 2, 9, "1/1/2025"),
    )
    second_batch = (
        _make_sheet_rows(3, 1, 1, "2/2/2025")
        + _make_sheet_rows(4, 1, 20, "never")
        + _make_sheet_rows(5, 2, 9, "3/3/2025")
    )
    second_batch = create_input_df(spark, "sheet_rows", second_batch)
    load_sheets(store, initial_df, label="first", loaded_at=MONDAY)
    with stopping_after("sheet_sales"):
        load_sheets(store, second_batch, label="second", loaded_at=TUESDAY)
    assert _read_sorted_rows(store, "sheet_sales", "sheet_id") == [(1,), (2,)]

    for label in ("second", "second again"):
        load_sheets(store, second_batch, label=label, loaded_at=TUESDAY)
    assert _read_sorted_rows(store, "sheet_sales", "sheet_id", "loaded_at") == [
        (1, MONDAY),
        (5, TUESDAY),
    ]
    assert [row.replaced_sheets for row in snapshot_report(store).collect()] == [1, 1]


def test_quarantine_stores_full_rows_and_rejection_counts(spark, store):
    sheet_df = create_input_df(
        spark,
        "sheet_rows",
        _make_sheet_rows(1, 1, 1, "1/1/2025", "1/1/2025", "never", "never"),
    )
    quarantine_sheet_rows(store, sheet_df, label="first")
    assert store.read("rejected_sheet_rows").columns == [
        *sheet_df.columns,
        "reason",
        "duplicate_of",
    ]
    assert _read_sorted_rows(store, "sheet_rejections", "*") == [
        (1, "bad_date", 2),
        (1, "duplicate", 1),
    ]


def test_corrected_sheet_is_removed_from_quarantine(spark, store):
    for rows in (
        _make_sheet_rows(1, 1, 1, "never") + _make_sheet_rows(2, 1, 1, "never"),
        _make_sheet_rows(1, 1, 2, "1/1/2025"),
    ):
        quarantine_sheet_rows(store, create_input_df(spark, "sheet_rows", rows))
    for table in ("rejected_sheet_rows", "sheet_rejections"):
        assert _read_sorted_rows(store, table, "sheet_id") == [(2,)]


def _make_incremental_tables(size):
    """Build input tables where a larger ``size`` gives a strict superset of a smaller one."""
    runs = [
        (1, 1, 9, "trend"),
        (2, 2, 10, "trend"),
        (3, 1, 12, "trend"),
        (4, 2, 13, None),
    ]
    training_runs = [
        {
            "run_id": run_id,
            "shop_id": shop_id,
            "run_at": datetime(2025, 12, day),
            "winner": winner,
        }
        for run_id, shop_id, day, winner in runs[: 2 * size]
    ]
    forecast = {"model_name": "trend", "forecast_day": date(2026, 1, 1)}
    model_rows = [
        forecast | {"run_id": run["run_id"], "units": run["run_id"]}
        for run in training_runs
    ]
    sales = make_sales_rows({1: [3, 50], 2: [1, 2], 3: [4, 8]}, date(2025, 11, 28))
    sales += make_sales_rows({4: [1, 1], 5: [0, 2, 7]}, date(2025, 11, 30))
    sheets = [
        _make_sheet_rows(1, 1, 1, "1/1/2025", "never"),
        _make_sheet_rows(2, 1, 2, "2/1/2025", "2/1/2025"),
    ]
    files = make_upload_rows(
        [("a.csv", "date\n1/1/2025"), ("b.csv", "date\n2/1/2025")], shops=[1, 1]
    )
    return {
        "training_runs": training_runs,
        "model_metrics": model_rows,
        "stored_forecasts": model_rows,
        "shop_sales": sales[:: 3 - size],
        "sheet_rows": [row for sheet in sheets[:size] for row in sheet],
        "upload_files": files[:size],
    }


@pytest.mark.parametrize(
    "name",
    [
        "upload_etl",
        "merge_late_sales",
        "publish_run_records",
        "replace_shop_snapshots",
        "sheet_quarantine",
        "refresh_stale_forecasts",
    ],
)
def test_incremental_load_matches_full_load(spark, store, tmp_path, name):
    partial_dir, full_dir = (
        write_tables(tmp_path / str(size), **_make_incremental_tables(size))
        for size in (1, 2)
    )

    def load_incrementally():
        return [
            QUERIES[name](spark, folder, store.root).collect()
            for folder in (partial_dir, full_dir, full_dir)
        ]

    (initial, incremental, rerun), expected = run_concurrently(
        spark, load_incrementally, lambda: QUERIES[name](spark, full_dir).collect()
    )
    assert set(initial) != set(expected)
    assert_same_rows(incremental, expected)
    assert_same_rows(rerun, expected)


def test_merge_reads_only_affected_partitions(spark, store):
    backfill = make_sales_rows({1: [1] * 730}, date(2024, 1, 1))
    merge_sales(store, create_input_df(spark, "shop_sales", backfill))
    # Corrupt all unaffected partitions so that the merge fails if it reads any of them.
    files = list(Path(store.root, "merged_sales").glob("*/sale_day=*/*.parquet"))
    for file in (file for file in files if file.parent.name != "sale_day=2024-01-03"):
        file.write_bytes(b"damaged")

    late_sales = make_sales_rows({2: [5]}, date(2024, 1, 3)) + make_sales_rows(
        {3: [7]}, date(2025, 12, 31)
    )
    sales = [backfill[2], *(sale | {"shop_id": 1} for sale in late_sales)]
    merge_sales(store, create_input_df(spark, "shop_sales", sales))
    units_by_day = dict(_read_sorted_rows(store, "merged_series", "sale_day", "units"))
    assert (len(files), units_by_day[date(2024, 1, 3)], sum(units_by_day.values())) == (
        730,
        6,
        742,
    )


def test_merge_writes_only_changed_rows(spark, store, stopping_after):
    sales = make_sales_rows({1: [1, 1, 1, 0, 1], 2: [4, 0, 4]})
    sales[1]["received_at"] = sales[3]["received_at"] = TUESDAY
    late_df = create_input_df(spark, "shop_sales", [sales[1], sales[3], sales[4]])
    merge_sales(
        store,
        create_input_df(spark, "shop_sales", [sales[0], sales[2], *sales[4:]]),
        label="early",
    )
    with stopping_after("merged_series"):
        merge_sales(store, late_df, label="late")
    merge_sales(store, late_df, label="late")
    assert store.rows_written("late") == {"merged_sales": 2, "merged_series": 4}
    report_rows = sorted(merge_report(store, MONDAY).filter("shop_id = 1").collect())
    assert [(row.cum_revenue, row.change) for row in report_rows] == [
        (10, "unchanged"),
        (20, "updated"),
        (30, "updated"),
        (30, "inserted"),
        (40, "inserted"),
    ]
    merge_sales(store, late_df, label="late again")
    assert store.rows_written("late again") == {"merged_sales": 0, "merged_series": 0}


def test_forecast_refresh_is_idempotent(spark, store, data_root, stopping_after):
    folder = f"{data_root}/sf0.001"
    with stopping_after("current_forecasts"):
        QUERIES["refresh_stale_forecasts"](spark, folder, store.root)
    QUERIES["refresh_stale_forecasts"](spark, folder, store.root)
    rerun_rows = QUERIES["refresh_stale_forecasts"](spark, folder, store.root).collect()
    assert_same_rows(
        rerun_rows, run_sql(STATEMENTS["refresh_stale_forecasts"], folder).to_pylist()
    )
    assert store.parts("current_forecasts")[-1].n_rows == 0


def test_weekly_load_overwrites_all_output_tables(spark, store, data_root, tmp_path):
    initial_dir = write_tables(
        tmp_path / "earlier", shop_sales=make_sales_rows({1: [1] * 20})
    )
    QUERIES["weekly_category_etl"](spark, initial_dir, store.root)
    folder = f"{data_root}/sf0.001"
    QUERIES["weekly_category_etl"](spark, folder, store.root)
    for table, query_name in [
        ("enriched_sales", "enrich_sales"),
        ("enriched_sales", "nearby_event_sales"),
        ("weekly_panel", "weekly_category_panel"),
        ("weekly_matrix", "weekly_model_matrix"),
        ("weekly_naive_errors", "weekly_naive_errors"),
        ("category_profiles", "category_profile"),
    ]:
        expected = run_sql(STATEMENTS[query_name], folder)
        stored_df = store.read(table).select(*expected.column_names)
        assert_same_rows(stored_df.toArrow().to_pylist(), expected.to_pylist())


def test_daily_series_export_round_trips(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    export_history(read_table(spark, folder, "shop_sales"), str(tmp_path))
    daily_df = read_history(spark, str(tmp_path)).daily_series
    assert_same_rows(
        daily_df.collect(), run_sql(STATEMENTS["daily_series"], folder).to_pylist()
    )
