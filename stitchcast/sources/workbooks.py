"""Read cell values from the first sheet of uploaded xlsx workbooks.

Spark cannot open zip archives, so this is the only reader that runs in Python workers.
"""

import io
import posixpath
import zipfile
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

_LAST_HEADER_ROW = 5
_MAX_COLUMNS = 16_384
_ROWS_PER_BATCH = 10_000
_MAX_IN_MEMORY_PARSE_BYTES = 1 << 20

_ROW_SCHEMA = pa.schema(
    {
        "reason": pa.string(),
        "header_row": pa.int32(),
        "data_rows": pa.int32(),
        "row_no": pa.int32(),
        "record_no": pa.int32(),
        "cells": pa.list_(pa.string()),
    }
)

Row = tuple[int, dict[int, str]]
"""A row index and the row's non-blank cells keyed by column index. Both are zero-based."""


@lru_cache
def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]


def _iter_elements(
    package: zipfile.ZipFile, part: str, name: str
) -> Iterator[ElementTree.Element]:
    """Yield a part's XML elements with the given name, clearing each after use to free memory."""
    with package.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _local_name(element.tag) == name:
                yield element
                element.clear()


def _read_all_elements(
    package: zipfile.ZipFile, part: str, name: str
) -> Iterable[ElementTree.Element]:
    """Like :func:`_iter_elements`, for parts read in full. Small parts are parsed in memory."""
    if package.getinfo(part).file_size > _MAX_IN_MEMORY_PARSE_BYTES:
        return _iter_elements(package, part, name)
    with package.open(part) as stream:
        tree = ElementTree.parse(stream)
    return [element for element in tree.iter() if _local_name(element.tag) == name]


def _links(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in _iter_elements(
        package, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(
            posixpath.join("/", folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _rich_text(item: ElementTree.Element) -> str:
    """Concatenate a string's rich text runs, ignoring phonetic hints."""
    fragments = []
    for child in item:
        if (name := _local_name(child.tag)) == "t":
            fragments.append(child.text or "")
        elif name in ("r", "is"):
            fragments.append(_rich_text(child))
    return "".join(fragments)


def _cell_text(cell: ElementTree.Element, shared_strings: pa.Array) -> str | None:
    if cell.get("t") == "inlineStr":
        return _rich_text(cell)
    for child in cell:
        if _local_name(child.tag) == "v" and child.text:
            return (
                shared_strings[int(child.text)].as_py()
                if cell.get("t") == "s"
                else child.text
            )
    return None


@lru_cache(_MAX_COLUMNS)
def _column_index(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 1 <= number <= _MAX_COLUMNS:
        raise ValueError(f"{address} is not a cell address")
    return number - 1


class _Sheet:
    """The first sheet of a workbook. Rows are re-parsed lazily on each iteration."""

    def __init__(self, content: bytes):
        self._package = package = zipfile.ZipFile(io.BytesIO(content))
        if corrupt_entry := package.testzip():
            raise zipfile.BadZipFile(f"{corrupt_entry} is damaged")
        workbook_part = _links(package, "")["officeDocument"]
        rels = _links(package, workbook_part)
        sheet_attrs = next(
            dict(sheet.attrib)
            for sheet in _iter_elements(package, workbook_part, "sheet")
        )
        self._part = rels[
            next(value for key, value in sheet_attrs.items() if key.endswith("}id"))
        ]
        strings_part = rels.get("sharedStrings")
        items = _read_all_elements(package, strings_part, "si") if strings_part else ()
        self._shared = pa.array(map(_rich_text, items), pa.large_string())

    def __iter__(self) -> Iterator[Row]:
        row_no = -1
        for row in _read_all_elements(self._package, self._part, "row"):
            row_no = int(row.attrib["r"]) - 1 if "r" in row.attrib else row_no + 1
            if not 0 <= row_no < 2**31:
                raise ValueError(f"{row_no + 1} is not a row number")
            cells, col_no = {}, -1
            for cell in row:
                address = cell.get("r")
                col_no = col_no + 1 if address is None else _column_index(address)
                if text := _cell_text(cell, self._shared):
                    cells[col_no] = text
            if cells:
                yield row_no, cells


def _merge_and_sort_rows(rows: Iterable[Row]) -> list[Row]:
    merged = defaultdict(dict)
    for row_no, cells in rows:
        merged[row_no] |= cells
    return sorted(merged.items())


def _measure(sheet: Iterable[Row]) -> tuple[Iterable[Row], int, int]:
    """Validate a sheet with a full scan and return its ordered rows, row count and column count.

    Small sheets are cached; large ones are re-parsed to limit memory use. Only a sheet with
    out-of-order rows, which the format forbids, has to be sorted in memory.
    """
    cached_rows = []
    n_rows = 0
    n_columns = 0
    last_row_no = -1
    for row_no, cells in sheet:
        if row_no <= last_row_no:
            return _measure(_merge_and_sort_rows(sheet))
        n_rows = n_rows + 1
        n_columns = max(n_columns, max(cells) + 1)
        last_row_no = row_no
        if n_rows <= _ROWS_PER_BATCH:
            cached_rows.append((row_no, cells))
    return cached_rows if n_rows <= _ROWS_PER_BATCH else sheet, n_rows, n_columns


def _detect_header_row(top_rows: dict[int, dict[int, str]], n_columns: int) -> int:
    """Return the header index: 0, unless row 0 is blank and a candidate row is over half filled."""
    candidates = () if 0 in top_rows else range(1, _LAST_HEADER_ROW + 1)
    return next(
        (
            row_no
            for row_no in candidates
            if 2 * len(top_rows.get(row_no, ())) > n_columns
        ),
        0,
    )


def _iter_sheet_rows(content: bytes) -> Iterator[dict]:
    try:
        sheet, n_rows, n_columns = _measure(_Sheet(content))
    except Exception as error:
        # Corrupt archives raise many exception types, and one bad file must not fail the batch.
        yield {"reason": f"not an intact xlsx package: {error!r}"}
        return
    rows = iter(sheet)
    top_rows = dict(islice(rows, _LAST_HEADER_ROW + 1))
    header_row = _detect_header_row(top_rows, n_columns)
    n_title_rows = sum(row_no < header_row for row_no in top_rows)
    n_data_rows = n_rows - n_title_rows - (header_row in top_rows)
    top_rows.setdefault(header_row, {})
    for record_no, (row_no, cells) in enumerate(
        chain(sorted(top_rows.items()), rows), -n_title_rows
    ):
        yield {
            "header_row": header_row,
            "data_rows": n_data_rows,
            "row_no": row_no,
            "record_no": record_no,
            "cells": [
                cells.get(col_no) for col_no in range(max(cells, default=-1) + 1)
            ],
        }


def _parse_workbook_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passthrough = batch.drop_columns("file_bytes")
        rows = (
            (file_index, row)
            for file_index, content in enumerate(batch["file_bytes"])
            for row in _iter_sheet_rows(content.as_py())
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            file_metadata = passthrough.take([file_index for file_index, _ in chunk])
            parsed = pa.RecordBatch.from_pylist([row for _, row in chunk], _ROW_SCHEMA)
            names = file_metadata.schema.names + parsed.schema.names
            yield pa.RecordBatch.from_arrays(
                file_metadata.columns + parsed.columns, names
            )


def parse_workbooks(files_df: DataFrame) -> DataFrame:
    """Parse each ``file_bytes`` value as a workbook, passing other columns through.

    Returns one row for the header and each other non-blank row, with its sheet ``row_no`` and its
    ``cells`` starting at column A. ``record_no`` is 0 for the header, 1 to ``data_rows`` for data
    rows and negative for title rows. An unreadable file produces a single row with a ``reason``
    and no record.
    """
    passthrough_fields = [
        field for field in files_df.schema if field.name != "file_bytes"
    ]
    return files_df.mapInArrow(
        _parse_workbook_batches,
        StructType(passthrough_fields + from_arrow_schema(_ROW_SCHEMA).fields),
    )
