"""Test the upload queries against a pure Python reference implementation."""

import csv
import io
from dataclasses import dataclass

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from stitchcast.queries import streams, uploads
from stitchcast.sources.delimited import DELIMITERS
from stitchcast.sources.store import Store
from stitchcast.sources.uploads import delimited_records, workbook_rows
from tests.compare import assert_same_rows
from tests.plain_uploads import (
    EDGE_CASE_FILES,
    ReferenceUpload,
    get_latest_valid_uploads,
    make_upload_rows,
    workbook,
)
from tests.tables import create_input_df, write_tables


@dataclass
class UploadCase:
    spark: object
    folder: str
    files: list

    def check(self, query, expected):
        assert_same_rows(query(self.spark, self.folder).toArrow().to_pylist(), expected)


@pytest.fixture(scope="module")
def case(spark, data_dir, tmp_path_factory):
    """Combine the sample uploads with edge-case files that cover every ingestion rule."""
    rows = pq.read_table(f"{data_dir}/upload_files.parquet").to_pylist()
    rows += make_upload_rows(
        EDGE_CASE_FILES, [index // 2 for index in range(len(EDGE_CASE_FILES))]
    )
    input_dir = write_tables(tmp_path_factory.mktemp("uploads"), upload_files=rows)
    return UploadCase(spark, input_dir, [ReferenceUpload(**row) for row in rows])


def test_parses_delimited_files_into_records(case):
    expected = [
        (file.upload_id, record_no, file.text[0], cells)
        for file in case.files
        if file.text
        for record_no, cells in enumerate(file.text[1])
    ]
    case.check(uploads.read_delimited_uploads, expected)


def test_parses_workbooks_into_cells(case):
    expected = [
        (file.upload_id, *position, text)
        for file in case.files
        for position, text in (file.cells or {}).items()
    ]
    case.check(uploads.read_workbook_cells, expected)


def test_detects_workbook_headers(case):
    expected = [
        (file.upload_id, col, file.header_row, text, non_empty_count, len(file.rows))
        for file in case.files
        if file.kind == "workbook"
        for col, text in file.headers.items()
        if (non_empty_count := sum(map(bool, file.column(col))))
    ]
    case.check(uploads.workbook_headers, expected)


def test_infers_column_roles(case):
    expected = [
        (
            file.upload_id,
            col,
            name,
            *(col == role_col for role_col in file.roles.values()),
        )
        for file in case.files
        for col, name in file.names.items()
    ]
    case.check(uploads.upload_column_roles, expected)


def test_detects_date_columns(case):
    expected = []
    for file in (file for file in case.files if file.date_col is not None):
        days = [timestamp.date() for timestamp in file.dates if timestamp]
        date_col_info = (
            file.date_col,
            file.names[file.date_col],
            file.found_by,
            file.is_serial,
        )
        date_stats = len(days), min(days, default=None), max(days, default=None)
        expected.append((file.upload_id, *date_col_info, *date_stats))
    assert {row[3] for row in expected} == {"name", "substring", "values", "rescue"}
    case.check(uploads.upload_date_columns, expected)


def test_normalizes_all_layouts_to_common_schema(case):
    expected = [
        (file.upload_id, row_index, file.shop_id, file.kind)
        + tuple(row.get(col) for col in (file.date_col, *file.roles.values()))
        for file in case.files
        if file.date_col is not None
        for row_index, row in enumerate(file.rows)
    ]
    case.check(uploads.unify_upload_layouts, expected)


def test_etl_summarizes_every_upload(case):
    latest_uploads = get_latest_valid_uploads(case.files)
    expected = []
    for file in case.files:
        metrics = [None] * 7
        if file.status == "ok":
            days, units, revenue, *_ = zip(*file.daily_series())
            counts = len(file.rows), len(file.sales)
            metrics = [*counts, days[0], days[-1], len(days), sum(units), sum(revenue)]
        expected.append(
            (
                file.upload_id,
                file.shop_id,
                file.status,
                *metrics,
                file in latest_uploads,
            )
        )
    assert {row[2] for row in expected} == {
        "ok",
        "empty",
        "no_date",
        "unreadable",
        "unsupported",
    }
    case.check(uploads.upload_etl, expected)


def test_stream_writes_daily_series_for_latest_valid_uploads(case):
    expected = [
        (file.shop_id, day, file.upload_id, *measures)
        for file in get_latest_valid_uploads(case.files)
        for day, *measures in file.daily_series()
    ]
    case.check(streams.stream_upload_etl, expected)


def test_rejected_uploads_include_reason(case):
    rejected_rows = uploads.refused_uploads(case.spark, case.folder).collect()
    assert {row.upload_id: row.status for row in rejected_rows} == {
        file.upload_id: file.status
        for file in case.files
        if file.status not in ("ok", "empty")
    }
    reasons = {row.file_name: row.reason for row in rejected_rows}
    assert all(reasons.values())
    assert reasons["wide.csv"] == "record wider than the header"
    assert reasons["unclosed.csv"] == reasons["unclosed header.csv"] == "unclosed quote"
    assert reasons["latin.csv"] == "invalid UTF-8"
    assert reasons["empty.csv"] == reasons["blank.csv"] == "no record"


def test_reads_uploads_from_directory(spark, tmp_path):
    files = {"7/a.csv": b"date\n1/1/2025", "8/b.xlsx": workbook([["Date"], [45930]])}
    for path, content in files.items():
        (tmp_path / path).parent.mkdir()
        (tmp_path / path).write_bytes(content)
    raw_df = uploads.unify_upload_layouts(spark, "unused", folder=str(tmp_path))
    assert_same_rows(
        raw_df.select("shop_id", "file_kind", "date_text").collect(),
        [(7, "delimited", "1/1/2025"), (8, "workbook", "45930")],
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        uploads.unify_upload_layouts(spark, "unused", folder=str(tmp_path / "missing"))


def test_every_file_in_directory_is_loaded_or_rejected(spark, tmp_path):
    names = [
        "7/ok é%20.csv",
        "7/_ventas.csv",
        "7/.old/a.csv",
        "_SUCCESS",
        "7/e.csv",
        "7/e.xlsx",
    ]
    for index, name in enumerate(names):
        (tmp_path / "inbox" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "inbox" / name).write_bytes(b"date\n1/1/2025" if index < 3 else b"")
    input_dir = write_tables(tmp_path / "data")
    store = Store(spark, str(tmp_path / "store"))
    uploads.upload_etl(spark, input_dir, store.root, folder=str(tmp_path / "inbox"))
    log_by_file = {row.file_name: row for row in store.read("upload_log").collect()}
    assert (
        store.read("upload_log").count() == 6
        and log_by_file.pop("ok é%20.csv").units == 1
    )
    assert len(log_by_file) == 5 and all(
        row.status != "ok" and row.reason for row in log_by_file.values()
    )
    assert (
        "rename it" in log_by_file["_ventas.csv"].reason
        and log_by_file["_ventas.csv"].shop_id == 7
    )


@pytest.mark.parametrize(
    ("query", "table", "endings"),
    [
        (uploads.read_delimited_uploads, "unreadable_text_files", ".csv"),
        (uploads.read_workbook_cells, "unreadable_workbooks", (".xlsx", ".xls")),
    ],
)
def test_readers_log_unreadable_files(case, store, query, table, endings):
    query(case.spark, case.folder, store.root)
    unreadable_files = [file for file in case.files if file.status == "unreadable"]
    assert {row.upload_id for row in store.read(table).collect() if row.reason} == {
        file.upload_id
        for file in unreadable_files
        if file.file_name.lower().endswith(endings)
    }


def _read_records(spark, reader, file_name, contents):
    files_df = create_input_df(
        spark,
        "upload_files",
        make_upload_rows([(file_name, content) for content in contents]),
    )
    rows = sorted(reader(files_df).collect(), key=lambda row: row.record_no or 0)
    return [
        [row.cells for row in rows if row.upload_id == i] for i in range(len(contents))
    ]


_TABLE_STRATEGY = st.lists(
    st.lists(st.text('ab ,;\t|"\r\n\\é\U0001f455', max_size=6), min_size=2, max_size=2),
    max_size=5,
)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(_TABLE_STRATEGY, st.sampled_from(list(DELIMITERS.values()))),
        min_size=30,
    )
)
def test_csv_writer_output_round_trips(spark, files):
    contents = []
    for rows, delimiter in files:
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=delimiter).writerows([["x", "y"], *rows])
        contents.append(buffer.getvalue())
    expected = [
        [["x", "y"], *([x or None, y or None] for x, y in rows)] for rows, _ in files
    ]
    assert _read_records(spark, delimited_records, "a.csv", contents) == expected


def test_parses_misplaced_quotes_carriage_returns_and_large_fields(spark):
    large_field = 'x"\n' * 200_000
    contents = ['a,b\n"x"y,c\rd\n', 'a\n"' + large_field.replace('"', '""') + '"']
    assert _read_records(spark, delimited_records, "a.csv", contents) == [
        [["a", "b"], ["xy", "c\rd"]],
        [["a"], [large_field]],
    ]


def test_parses_workbook_shared_strings_formulas_and_implicit_positions(spark):
    shared_strings = (
        "<si><r><t>Ca</t></r><r><t> fé</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    )
    data = """<row><c t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="str"><f>A1</f><v>x</v></c></row>
              <row><c r="AA2" t="b"><v>1</v></c><c><v>1.50</v></c><c s="3"/></row>"""
    valid_workbook = workbook(sheet_data=data, strings=shared_strings)
    corrupt_workbook = valid_workbook.replace(b"not this sheet", b"not THIS sheet")
    assert _read_records(
        spark, workbook_rows, "a.xlsx", [valid_workbook, corrupt_workbook]
    ) == [
        [["Ca fé", None, "x"], [None] * 26 + ["1", "1.50"]],
        [None],
    ]


def test_reads_all_rows_from_large_and_out_of_order_sheets(spark):
    large_sheet_rows = [[None], ["n"], *([number] for number in range(1, 12_000))]
    out_of_order_xml = "".join(
        f'<row r="{row}"><c><v>{row}</v></c></row>' for row in (3, 1, 2)
    )
    contents = [workbook(large_sheet_rows), workbook(sheet_data=out_of_order_xml)]
    assert _read_records(spark, workbook_rows, "a.xlsx", contents) == [
        [[str(cell)] for (cell,) in large_sheet_rows[1:]],
        [["1"], ["2"], ["3"]],
    ]
