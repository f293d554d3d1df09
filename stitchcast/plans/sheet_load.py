"""Load manually maintained sheets, replacing each shop's data with its latest valid sheet.

Tables: ``sheet_log`` and ``sheet_sales``; ``rejected_sheet_rows`` and ``sheet_rejections``.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from stitchcast.functions.expressions import exprs, literal
from stitchcast.operators.sheets import (
    clean_sheets,
    count_rejections,
    get_rejected_rows,
)
from stitchcast.partitioning import salted_join, top_n_per_key
from stitchcast.scratch import stage_as_parquet, workspace
from stitchcast.settings import SHOP
from stitchcast.sources.store import Store

_SHOP_SHEET = ["shop_id", "sheet_id"]
_ROWS_PER_SALT = 10_000


def _aggregate_sheet_stats(sales: DataFrame) -> DataFrame:
    row_bounds = ("min(row_no) AS first_row", "max(row_no) AS last_row")
    return sales.groupBy(*_SHOP_SHEET).agg(
        *exprs("max(uploaded_at) AS uploaded_at", *row_bounds)
    )


def get_latest_sheet_sales(sales: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return the sales from each shop's latest sheet. Salting avoids skew from large sheets."""
    latest_sheets = top_n_per_key(sheets, SHOP, "uploaded_at DESC, sheet_id DESC", 1)
    salt_args = {
        "position": "row_no",
        "span": ("first_row", "last_row"),
        "width": _ROWS_PER_SALT,
    }
    return salted_join(sales, latest_sheets, _SHOP_SHEET, **salt_args, how="left_semi")


def load_sheets(
    store: Store,
    sheet_rows: DataFrame,
    *,
    loaded_at: datetime,
    label: str | None = None,
) -> None:
    """Clean a batch of complete sheets and upsert those that are now the latest for their shop.

    Other shops are not rewritten, and batches may arrive out of order. The batch is skipped if
    its ``label`` has already been committed.
    """
    if store.has_batch(label):
        return
    with workspace(store.spark) as scratch_dir, store.batch(label) as batch:
        sales = stage_as_parquet(clean_sheets(sheet_rows), f"{scratch_dir}/sales")
        timestamped_sales = sales.selectExpr("*", f"{literal(loaded_at)} AS loaded_at")
        batch_log = batch.upsert(
            "sheet_log", _aggregate_sheet_stats(sales), _SHOP_SHEET
        )
        existing_log = store.read("sheet_log", like=batch_log).join(
            batch_log, _SHOP_SHEET, "left_anti"
        )
        batch.upsert(
            "sheet_sales",
            get_latest_sheet_sales(
                timestamped_sales, batch_log.unionByName(existing_log)
            ),
            SHOP,
        )


def snapshot_report(store: Store) -> DataFrame:
    """Summarize each shop's current snapshot and count the valid sheets it supersedes."""
    sales_by_sheet = store.read("sheet_sales").groupBy(*_SHOP_SHEET)
    snapshots = sales_by_sheet.agg(
        *exprs(
            "count(*) AS stored_rows",
            "sum(quantity) AS units",
            "sum(revenue) AS revenue",
            "date(min(sold_at)) AS first_day",
            "date(max(sold_at)) AS last_day",
        )
    )
    replaced_counts = (
        store.read("sheet_log")
        .groupBy(*SHOP)
        .agg(*exprs("count(*) - 1 AS replaced_sheets"))
    )
    return snapshots.join(replaced_counts, "shop_id")


def quarantine_sheet_rows(
    store: Store, sheet_rows: DataFrame, *, label: str | None = None
) -> None:
    """Write the full rows rejected during cleaning, and their counts by sheet and reason.

    Earlier rejections for the batch's sheets are replaced, so a corrected sheet leaves quarantine.
    """
    if store.has_batch(label):
        return
    with store.batch(label) as batch:
        upsert_args = {"keys": ["sheet_id"], "renewed": sheet_rows}
        rejected_rows = batch.upsert(
            "rejected_sheet_rows", get_rejected_rows(sheet_rows), **upsert_args
        )
        batch.upsert("sheet_rejections", count_rejections(rejected_rows), **upsert_args)
