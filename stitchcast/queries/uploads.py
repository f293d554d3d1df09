"""Queries that parse uploaded sales files, load the sales and generate recommendations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stitchcast.operators import layouts
from stitchcast.plans.service import recommendation_report, run_service
from stitchcast.plans.upload_load import load_uploads, upload_report
from stitchcast.queries.inputs import Inputs, open_store, resolve_run_id
from stitchcast.scratch import materialize
from stitchcast.settings import AS_OF
from stitchcast.sources import uploads
from stitchcast.sources.store import Store
from stitchcast.sources.tables import read_table


def _read_uploads(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    if folder is not None:
        return uploads.read_upload_folder(spark, folder)
    return read_table(spark, data_dir, "upload_files")


def _read_upload_records(
    spark: SparkSession, data_dir: str, folder: str | None
) -> DataFrame:
    return materialize(
        uploads.parse_upload_records(_read_uploads(spark, data_dir, folder))
    )


def _profile_upload_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return layouts.profile_columns(
        uploads.parse_upload_records(_read_uploads(spark, data_dir))
    )


def _quarantine_unreadable_files(
    records: DataFrame, store: Store, table: str
) -> DataFrame:
    """Parse files once, quarantine unreadable ones with a reason and return the remaining rows."""
    records = materialize(records)
    with store.batch() as batch:
        unreadable = records.filter("reason IS NOT NULL")
        batch.replace(table, unreadable.select(*uploads.FILE_COLUMNS, "reason"))
    return records.filter("reason IS NULL")


def read_delimited_uploads(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the records and detected delimiter of every uploaded text file.

    Unreadable files are recorded in ``unreadable_text_files`` with the failure reason.
    """
    records = uploads.delimited_records(_read_uploads(spark, data_dir))
    readable = _quarantine_unreadable_files(
        records, open_store(spark, store_dir), "unreadable_text_files"
    )
    return readable.selectExpr("upload_id", "record_no", "delimiter", "cells")


def read_workbook_cells(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the non-empty cells on the first sheet of every uploaded workbook.

    Unreadable files are recorded in ``unreadable_workbooks`` with the failure reason.
    """
    rows = uploads.workbook_rows(_read_uploads(spark, data_dir))
    return (
        _quarantine_unreadable_files(
            rows, open_store(spark, store_dir), "unreadable_workbooks"
        )
        .selectExpr("upload_id", "row_no", "posexplode(cells) AS (col_no, cell_text)")
        .filter("cell_text IS NOT NULL")
    )


def workbook_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each workbook's header row and populated columns, skipping blank and title rows."""
    return layouts.profile_columns(
        uploads.workbook_rows(_read_uploads(spark, data_dir))
    ).selectExpr(
        "upload_id",
        "col_no",
        "header_row",
        "header_text",
        "filled_cells",
        "bigint(data_rows) AS data_rows",
    )


def upload_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's normalised column names, flagging quantity, price, product and category."""
    role_flags = [f"is_{role}" for role in layouts.ROLE_KEYWORDS]
    column_profiles = layouts.with_roles(_profile_upload_columns(spark, data_dir))
    return column_profiles.selectExpr("upload_id", "col_no", "column_name", *role_flags)


def upload_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's sale date column with its detection method and date range."""
    date_columns = layouts.with_date_role(
        _profile_upload_columns(spark, data_dir)
    ).filter("is_date")
    return date_columns.selectExpr(
        "upload_id",
        "col_no",
        "column_name",
        "found_by",
        "is_serial",
        "dated_rows",
        "first_day",
        "last_day",
    )


def unify_upload_layouts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Map the data rows of all files to one raw sales schema, regardless of format or layout.

    If ``folder`` is given, uploads are read from it instead of the ``upload_files`` table.
    """
    records = _read_upload_records(spark, data_dir, folder)
    raw_sales = layouts.extract_raw_sales(records, layouts.infer_file_layouts(records))
    return raw_sales.drop("is_serial", "uncleaned_cells")


def refused_uploads(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return files that are unsupported, unreadable or have no dates, with a user-facing reason."""
    records = _read_upload_records(spark, data_dir, folder)
    files = layouts.validate_files(records, layouts.infer_file_layouts(records))
    return files.filter("status != 'ok'").drop("data_rows")


def upload_etl(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    folder: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load all uploads into transactions, daily series and features; return a summary per file."""
    store = open_store(spark, store_dir)
    priors = read_table(spark, data_dir, "seasonal_priors")
    files = _read_uploads(spark, data_dir, folder)
    load_uploads(store, files, priors, loaded_at=as_of)
    return upload_report(store).drop("uploaded_at", "file_name", "reason", "loaded_at")


def upload_to_advice(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    folder: str | None = None,
    run_id: int | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load uploads, train models and generate recommendations; return a summary per shop."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, store_dir)
    files = _read_uploads(spark, data_dir, folder)
    run_id = resolve_run_id(store_dir, run_id)
    run_service(
        store,
        files,
        inputs.donor(),
        inputs["seasonal_priors"],
        run_id=run_id,
        as_of=as_of,
    )
    return recommendation_report(store)
