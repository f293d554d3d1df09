"""Incrementally maintain exact daily aggregates with late-arriving and duplicate sales.

Distinct counts are not additive, and a duplicate may arrive weeks after the original. The store
therefore retains all processed sales, and each batch recomputes only the affected days.

Tables: ``merged_sales`` and ``merged_series``.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from stitchcast.functions.expressions import exprs, literal
from stitchcast.operators import series
from stitchcast.operators.ledger import deduplicate_sales, with_revenue
from stitchcast.partitioning import (
    repartition_for_aggregation,
    prevent_broadcast,
    repartition_for_compute,
)
from stitchcast.scratch import materialize
from stitchcast.settings import SHOP
from stitchcast.sources.store import Batch, Store

SHOP_DAY = ["shop_id", "sale_day"]

_VALUE_COLUMNS = (*series.DAILY_MEASURES, "cum_revenue")


def _filter_to_matching_days(reference_sales: DataFrame, df: DataFrame) -> DataFrame:
    return df.join(reference_sales.select(*SHOP_DAY).distinct(), SHOP_DAY, "left_semi")


def ingest_new_sales(batch: Batch, table: str, sales: DataFrame) -> DataFrame:
    """Append new rows from deduplicated ``sales`` and return all sales for the affected shop-days.

    A duplicate has the same shop and day as its original, and the table is partitioned by day. A
    batch thus reads only matching partitions, however old, and collects at most one row per date.
    """
    sales = materialize(sales)
    if not batch.store.parts(table):
        batch.append_by_day(table, sales, "sale_day")
        return sales
    batch_days = [row.sale_day for row in sales.select("sale_day").distinct().collect()]
    existing_sales = materialize(
        _filter_to_matching_days(
            sales, batch.store.read_days(table, "sale_day", batch_days)
        )
    )
    new_sales = materialize(sales.join(existing_sales, "sale_id", "left_anti"))
    batch.append_by_day(table, new_sales, "sale_day")
    return new_sales.unionByName(_filter_to_matching_days(new_sales, existing_sales))


def _aggregate_daily_totals(sales: DataFrame) -> DataFrame:
    return series.daily_totals(
        with_revenue(repartition_for_aggregation(sales, SHOP_DAY))
    )


def _build_series_from_totals(totals: DataFrame, *extra_measures: str) -> DataFrame:
    measures = (*series.DAILY_MEASURES, *extra_measures)
    return series.with_running_revenue(series.fill_gaps(totals, measures=measures))


def find_changed_days(recomputed: DataFrame, previous: DataFrame) -> DataFrame:
    """Return the days inserted or updated by merging ``recomputed`` into the ``previous`` series.

    A single shuffle by shop combines old and new values and is reused for gap filling and running
    revenue.
    """
    old_columns = [f"old_{name}" for name in _VALUE_COLUMNS]
    old_values = previous.selectExpr(
        *SHOP_DAY, *(f"{name} AS old_{name}" for name in _VALUE_COLUMNS)
    )
    latest_exprs = (
        f"coalesce(max({name}), max(old_{name})) AS {name}"
        for name in series.DAILY_MEASURES
    )
    old_exprs = (f"max({name}) AS {name}" for name in old_columns)
    totals = (
        repartition_for_compute(
            recomputed.unionByName(old_values, allowMissingColumns=True), SHOP
        )
        .groupBy(*SHOP_DAY)
        .agg(*exprs(*latest_exprs, *old_exprs, "count(old_n_sales) AS n_stored"))
    )
    is_unchanged = " AND ".join(f"{name} <=> old_{name}" for name in _VALUE_COLUMNS)
    merged = _build_series_from_totals(totals, *old_columns, "n_stored")
    return merged.filter(f"n_stored = 0 OR NOT ({is_unchanged})").select(
        *SHOP_DAY, *_VALUE_COLUMNS
    )


def _with_change_type(current: DataFrame, previous: DataFrame) -> DataFrame:
    value_struct = f"struct({', '.join(_VALUE_COLUMNS)})"
    old_values = prevent_broadcast(
        previous.selectExpr(*SHOP_DAY, f"{value_struct} AS old")
    )
    change_expr = f"""CASE WHEN old IS NULL THEN 'inserted'
                      WHEN old <=> {value_struct} THEN 'unchanged' ELSE 'updated' END"""
    return current.join(old_values, SHOP_DAY, "left").selectExpr(
        *SHOP_DAY, *_VALUE_COLUMNS, f"{change_expr} AS change"
    )


def merge_sales(store: Store, ledger: DataFrame, *, label: str | None = None) -> None:
    """Merge a batch of ledger rows into the stored gap-filled daily series.

    Only shops with new sales are recomputed, and only their changed days are upserted, so the merge
    is idempotent. A batch whose ``label`` is already committed is skipped without being read.
    """
    if store.has_batch(label):
        return
    deduplicated = deduplicate_sales(ledger, "product", "unit_price", "received_at")
    with store.batch(label) as batch:
        affected_sales = ingest_new_sales(batch, "merged_sales", deduplicated)
        recomputed = materialize(_aggregate_daily_totals(affected_sales))
        stored_series = store.read(
            "merged_series", series.with_running_revenue(recomputed), unique=True
        )
        previous = stored_series.join(
            recomputed.select("shop_id").distinct(), "shop_id", "left_semi"
        )
        is_initial_load = not store.parts("merged_series")
        changed_days = (
            _build_series_from_totals(recomputed)
            if is_initial_load
            else find_changed_days(recomputed, previous)
        )
        batch.upsert("merged_series", changed_days, SHOP_DAY)


def merge_report(store: Store, since: datetime) -> DataFrame:
    """Return the stored series with each day's change type due to sales received from ``since`` on."""
    earlier_sales = store.read("merged_sales").filter(f"received_at < {literal(since)}")
    return _with_change_type(
        store.read("merged_series", unique=True),
        _build_series_from_totals(_aggregate_daily_totals(earlier_sales)),
    )
