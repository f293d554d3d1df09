"""Read uploaded sales files in any supported format as records of text cells."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from stitchcast.functions.expressions import literal
from stitchcast.partitioning import ensure_min_parallelism
from stitchcast.session import get_file_system
from stitchcast.sources.delimited import split_records
from stitchcast.sources.workbooks import parse_workbooks

_FILE_KIND = r"""CASE
    WHEN file_name RLIKE r'(?i)\.csv\z' THEN 'delimited'
    WHEN file_name RLIKE r'(?i)\.xlsx?\z' THEN 'workbook'
    ELSE 'other' END"""
_HIDDEN_FILE_REASON = (
    "a name that starts with _ or . marks it as hidden or unfinished; rename it"
)

FILE_COLUMNS = ("upload_id", "shop_id", "uploaded_at", "file_name", "file_kind")


def _find_skipped_files(
    spark: SparkSession, folder: str, input_files: list[str]
) -> DataFrame:
    """Return the empty and hidden files that Spark's reader skips."""
    fs, make_path = get_file_system(spark, folder)
    visible_paths = {urlsplit(uri).path for uri in input_files}
    rows = []
    for match in fs.globStatus(make_path(folder)):
        entries = fs.listFiles(match.getPath(), True)
        while entries.hasNext():
            entry = entries.next()
            path = entry.getPath()
            is_empty = entry.getLen() == 0
            if is_empty or path.toUri().getRawPath() not in visible_paths:
                rejection_reason = None if is_empty else _HIDDEN_FILE_REASON
                rows.append(
                    (path.toString(), entry.getModificationTime(), rejection_reason)
                )
    return spark.createDataFrame(
        rows, "path STRING, millis BIGINT, refusal STRING"
    ).selectExpr(
        "path",
        "timestamp_millis(millis) AS modificationTime",
        "X'' AS content",
        "refusal",
    )


def read_upload_folder(
    spark: SparkSession, folder: str, shop_id: int | None = None
) -> DataFrame:
    """Read a folder as one upload row per file. Raises an error if the path does not exist.

    If ``shop_id`` is omitted, it is parsed from each file's parent folder name, as in
    ``inbox/1042/orders.csv``. The upload ID is a hash of the path and modification time, so a
    re-sent file counts as a new upload. Spark cannot read a file whose name or folder name starts
    with ``_`` or ``.``; such files are returned with a rejection reason in ``refusal``.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(folder))
    )
    skipped_df = _find_skipped_files(spark, str(folder), files_df.inputFiles())
    shop_id_expr = r"""coalesce(
        try_cast(regexp_extract(path, r'/(\d+)/[^/]*\z', 1) AS BIGINT),
        IF(length(content) = 0, NULL,
            raise_error('This file is not in a folder named after a shop: ' || path)))"""
    return files_df.unionByName(skipped_df, allowMissingColumns=True).selectExpr(
        "xxhash64(path, modificationTime) AS upload_id",
        f"CAST({shop_id_expr if shop_id is None else literal(shop_id)} AS BIGINT) AS shop_id",
        "CAST(modificationTime AS TIMESTAMP_NTZ) AS uploaded_at",
        "substring_index(path, '/', -1) AS file_name",
        "content AS file_bytes",
        "refusal",
    )


def _classify_uploads(uploads: DataFrame) -> DataFrame:
    """Add ``file_kind``, and a ``reason`` for files that are rejected before parsing."""
    rejection_expr = "refusal" if "refusal" in uploads.columns else "NULL"
    reason_expr = f"IF(file_kind = 'other', 'the name does not end in .csv, .xlsx or .xls', {rejection_expr})"
    return uploads.selectExpr("*", f"{_FILE_KIND} AS file_kind").selectExpr(
        "*", f"{reason_expr} reason"
    )


def _filter_files_by_kind(uploads: DataFrame, kind: str) -> DataFrame:
    files_df = _classify_uploads(uploads).filter(
        f"file_kind = '{kind}' AND reason IS NULL"
    )
    return files_df.selectExpr(*FILE_COLUMNS, "file_bytes")


def delimited_records(uploads: DataFrame) -> DataFrame:
    """Parse ``.csv`` uploads into records."""
    return split_records(
        ensure_min_parallelism(_filter_files_by_kind(uploads, "delimited"), "upload_id")
    )


def workbook_rows(uploads: DataFrame) -> DataFrame:
    """Parse ``.xlsx`` and ``.xls`` uploads into sheet rows."""
    return parse_workbooks(
        ensure_min_parallelism(_filter_files_by_kind(uploads, "workbook"), "upload_id")
    )


def parse_upload_records(uploads: DataFrame) -> DataFrame:
    """Parse uploads of any format into header (``record_no`` 0) and data rows.

    No upload is dropped: a file without a header record produces a single row with a ``reason``.
    """
    columns = [*FILE_COLUMNS, "reason", "header_row", "data_rows", "record_no", "cells"]
    rejected_df = (
        _classify_uploads(uploads)
        .filter("reason IS NOT NULL")
        .select(*FILE_COLUMNS, "reason")
    )
    workbooks_df = workbook_rows(uploads).filter("reason IS NOT NULL OR record_no >= 0")
    return (
        delimited_records(uploads)
        .selectExpr("*", "0 AS header_row")
        .selectExpr(*columns)
        .unionByName(workbooks_df.selectExpr(*columns))
        .unionByName(rejected_df, allowMissingColumns=True)
    )
