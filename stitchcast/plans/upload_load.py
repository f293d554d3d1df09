"""Load uploaded files into a store, replacing each shop's data with its latest valid file.

Tables: ``upload_log`` and ``refused_uploads`` keyed by upload; ``transactions``, ``daily_series``
and ``daily_features`` keyed by shop; and ``default_factors``.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from stitchcast.functions.expressions import literal
from stitchcast.operators import layouts
from stitchcast.operators.factors import describe_factors, with_shared_factors
from stitchcast.operators.features import feature_matrix, history_features
from stitchcast.operators.series import build_daily_series
from stitchcast.partitioning import salted_join, repartition_for_compute, top_n_per_key
from stitchcast.scratch import materialize, stage_as_parquet, workspace
from stitchcast.session import run_concurrently
from stitchcast.settings import SHOP
from stitchcast.sources.store import Batch, Store
from stitchcast.sources.uploads import parse_upload_records

_UPLOAD_KEYS = ("upload_id",)
_ROWS_PER_SALT = 10_000


def _get_current_uploads(upload_log: DataFrame) -> DataFrame:
    latest_uploads = top_n_per_key(
        upload_log.filter("status = 'ok'"), SHOP, "uploaded_at DESC, upload_id DESC", 1
    )
    return latest_uploads.select("upload_id", "raw_rows")


def get_current_sales(sales: DataFrame, upload_log: DataFrame) -> DataFrame:
    """Return sales from each shop's latest valid upload. Salting avoids skew from large files."""
    salt_args = {
        "position": "row_no",
        "span": ("0", "raw_rows"),
        "width": _ROWS_PER_SALT,
    }
    return salted_join(
        sales,
        _get_current_uploads(upload_log),
        _UPLOAD_KEYS,
        **salt_args,
        how="left_semi",
    )


def _write_tables(
    batch: Batch,
    file_summaries: DataFrame,
    sales: DataFrame,
    priors: DataFrame | None,
    loaded_at: datetime,
) -> None:
    def with_loaded_at(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"{literal(loaded_at)} AS loaded_at")

    batch_log = batch.upsert("upload_log", with_loaded_at(file_summaries), _UPLOAD_KEYS)
    full_log = batch_log.unionByName(batch.store.read("upload_log", like=batch_log))

    def write_shop_tables() -> None:
        current_sales = batch.upsert(
            "transactions", with_loaded_at(get_current_sales(sales, full_log)), SHOP
        )
        series = build_daily_series(current_sales, [*SHOP, *_UPLOAD_KEYS])
        daily = batch.upsert("daily_series", with_loaded_at(series), SHOP)
        if priors is not None:
            history = with_shared_factors(
                history_features(repartition_for_compute(daily, SHOP)), priors
            )
            batch.upsert(
                "daily_features", with_loaded_at(feature_matrix(history)), SHOP
            )

    def write_rejections_and_factors() -> None:
        rejected_uploads = batch_log.filter("status != 'ok'").selectExpr(
            "upload_id",
            "shop_id",
            "uploaded_at",
            "file_name",
            "status",
            "reason",
            "loaded_at",
        )
        batch.upsert("refused_uploads", rejected_uploads, _UPLOAD_KEYS)
        if priors is not None:
            batch.replace("default_factors", with_loaded_at(describe_factors(priors)))

    run_concurrently(batch.store.spark, write_shop_tables, write_rejections_and_factors)


def load_uploads(
    store: Store,
    uploads: DataFrame,
    priors: DataFrame | None,
    *,
    label: str | None = None,
    loaded_at: datetime,
    keywords: layouts.RoleKeywords = layouts.ROLE_KEYWORDS,
    price_is_total: bool = False,
) -> None:
    """Validate, clean and store a batch of uploads, unless its ``label`` is already committed.

    Rejected files are quarantined without affecting other files. A file older than its shop's
    current upload is logged but does not replace it. If ``priors`` is None, the store's default
    factors are used; if there are none, no features are written.
    """
    if store.has_batch(label):
        return
    if priors is None and store.parts("default_factors"):
        priors = store.read("default_factors")
    with workspace(store.spark) as scratch_dir, store.batch(label) as batch:
        records = stage_as_parquet(
            parse_upload_records(uploads), f"{scratch_dir}/records"
        )
        file_layouts = materialize(layouts.infer_file_layouts(records, keywords))
        raw_sales = layouts.extract_raw_sales(records, file_layouts)
        sales = stage_as_parquet(
            layouts.clean_upload_rows(raw_sales, price_is_total), f"{scratch_dir}/sales"
        )
        file_summaries = layouts.summarize_files(
            layouts.validate_files(records, file_layouts), sales
        )
        _write_tables(batch, file_summaries, sales, priors, loaded_at)


def upload_report(store: Store) -> DataFrame:
    """Return the upload log, with ``is_current`` flagging uploads whose data is in the store."""
    upload_log = store.read("upload_log")
    current_uploads = _get_current_uploads(upload_log).selectExpr(
        "upload_id", "true AS is_stored"
    )
    return upload_log.join(current_uploads, "upload_id", "left").selectExpr(
        *upload_log.columns, "coalesce(is_stored, false) AS is_current"
    )
