"""Pure-Python reference implementation of per-file upload processing, with synthetic test files."""

import csv
import io
import re
import statistics
import zipfile
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from xml.sax.saxutils import escape

from stitchcast.operators import layouts
from stitchcast.sources.delimited import DELIMITERS

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def workbook(rows=(), sheet_data=None, strings=None):
    """Build an XLSX file from rows or raw sheet XML, storing its first sheet as sheet2.xml."""

    def cell_xml(address, value):
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def rels_xml(*targets):
        entries = (
            f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NS}/{kind}" Target="{target}"/>'
            for index, (kind, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(entries)}</Relationships>"

    def sheet_xml(data):
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{data}</sheetData></worksheet>'

    rows_xml = "".join(
        f'<row r="{r}">{"".join(cell_xml(f"{chr(65 + c)}{r}", v) for c, v in enumerate(row))}</row>'
        for r, row in enumerate(rows, start=1)
    )
    targets = [
        ("worksheet", "worksheets/sheet1.xml"),
        ("worksheet", "/xl/worksheets/sheet2.xml"),
    ]
    parts = {
        "_rels/.rels": rels_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f"""<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>
            <sheet name="Sales" r:id="r1"/><sheet name="Notes" r:id="r0"/></sheets></workbook>""",
        "xl/worksheets/sheet1.xml": sheet_xml(
            f'<row r="1">{cell_xml("A1", "not this sheet")}</row>'
        ),
        "xl/worksheets/sheet2.xml": sheet_xml(sheet_data or rows_xml),
    }
    if strings:
        targets.append(("sharedStrings", "sharedStrings.xml"))
        parts["xl/sharedStrings.xml"] = (
            f'<sst xmlns="{_SPREADSHEET_NS}">{strings}</sst>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        for name, text in {
            **parts,
            "xl/_rels/workbook.xml.rels": rels_xml(*targets),
        }.items():
            package.writestr(name, text)
    return buffer.getvalue()


def parse_delimited_text(content):
    """Return a text file's delimiter name and records, or None if it is unreadable."""
    try:
        text = content.decode("utf-8-sig")
        header = re.sub(r'"[^"]*"', "", text.lstrip("\r\n")).split("\n")[0]
        name = next(
            (name for name, sep in DELIMITERS.items() if sep in header), "comma"
        )
        reader = csv.reader(
            io.StringIO(text, newline=""), delimiter=DELIMITERS[name], strict=True
        )
        records = [record for record in reader if record]
    except (UnicodeDecodeError, csv.Error):
        return None
    if not records or max(map(len, records)) > len(records[0]):
        return None
    padded = [record + [""] * (len(records[0]) - len(record)) for record in records]
    return name, [[cell or None for cell in record] for record in padded]


def read_workbook_cells(content):
    """Return the first sheet's cells keyed by (row, column), or None if the file is unreadable."""

    def find_elements(part, tag):
        return minidom.parseString(package.read(part)).getElementsByTagName(tag)

    def get_text(node, tag):
        return "".join(
            t.data for item in node.getElementsByTagName(tag) for t in item.childNodes
        )

    try:
        package = zipfile.ZipFile(io.BytesIO(content))
        rel_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
        rels = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
        target = next(
            r.getAttribute("Target") for r in rels if r.getAttribute("Id") == rel_id
        )
        has_strings = "xl/sharedStrings.xml" in package.namelist()
        shared_strings = (
            find_elements("xl/sharedStrings.xml", "si") if has_strings else []
        )
        nodes = find_elements("xl/" + target.removeprefix("/xl/"), "c")
    except (zipfile.BadZipFile, KeyError, ExpatError):
        return None
    cells = {}
    for node in nodes:
        value = get_text(node, "v")
        address = node.getAttribute("r")
        text = (
            get_text(shared_strings[int(value)], "t")
            if node.getAttribute("t") == "s"
            else value
        )
        if text := text or get_text(node, "t"):
            cells[int(address[1:]) - 1, ord(address[0]) - 65] = text
    return cells


def _timestamp_in_range_or_none(timestamp):
    return timestamp if 1678 <= timestamp.year <= 2261 else None


def text_date(text):
    text = (text or "").strip()
    time_pattern = r"(?:[ T](\d\d):(\d\d)(?::(\d\d))?)?"
    if match := re.fullmatch(rf"(\d{{4}})-(\d\d)-(\d\d){time_pattern}", text, re.ASCII):
        year, month, day, *time_parts = match.groups()
    elif match := re.fullmatch(
        rf"(\d\d?)([/-])(\d\d?)\2(\d{{4}}){time_pattern}", text, re.ASCII
    ):
        day, _, month, year, *time_parts = match.groups()
    else:
        return None
    try:
        return _timestamp_in_range_or_none(
            datetime(*(int(part or 0) for part in (year, month, day, *time_parts)))
        )
    except ValueError:
        return None


def _parse_decimal(text, exponent_pattern=""):
    match = re.fullmatch(
        rf"[+-]?(\d+\.?\d*|\.\d+){exponent_pattern}", (text or "").strip(), re.ASCII
    )
    return match and Decimal(match[0])


def number(text, default):
    value = _parse_decimal(text, r"([eE][+-]?\d+)?")
    return value if value is not None and abs(value) < 10**9 else Decimal(default)


def _parse_date_column(cells):
    """Return whether the column holds Excel serial dates, along with its parsed timestamps."""
    serials = [_parse_decimal(cell) for cell in cells]
    numeric_values = [serial for serial in serials if serial is not None]
    if (
        2 * len(numeric_values) <= len(cells)
        or statistics.median(numeric_values) <= 40000
    ):
        return False, [text_date(cell) for cell in cells]
    epoch = datetime(1899, 12, 30)
    return True, [
        (
            None
            if serial is None
            else _timestamp_in_range_or_none(
                epoch + timedelta(seconds=round(serial * 86400))
            )
        )
        for serial in serials
    ]


def _normalise_header(header):
    unaccented = (
        (header or "")
        .strip()
        .lower()
        .translate(str.maketrans("áéíóúàèìòùñ", "aeiouaeioun"))
    )
    return "".join(c for c in "_".join(unaccented.split()) if c.isalnum() or c == "_")


@dataclass
class ReferenceUpload:
    """Expected results of the upload queries for a single file."""

    upload_id: int
    shop_id: int
    uploaded_at: datetime
    file_name: str
    file_bytes: bytes
    status: str = "unreadable"
    kind: str | None = None
    text: tuple | None = None
    cells: dict | None = None
    header_row: int = 0
    headers: dict = field(default_factory=dict)
    rows: list = field(default_factory=list)
    date_col: int | None = None
    sales: list = field(default_factory=list)

    def __post_init__(self):
        self._read()
        self.names = {
            col: _normalise_header(header) for col, header in self.headers.items()
        }
        self.roles = {
            role: next(
                (c for keywords in keyword_groups for c in self._named_like(keywords)),
                None,
            )
            for role, keyword_groups in layouts.ROLE_KEYWORDS.items()
        }
        if self.kind:
            self._find_dates()
        if self.date_col is not None:
            self._clean()

    def _read(self):
        name = self.file_name.lower()
        if not name.endswith((".csv", ".xlsx", ".xls")):
            self.status = "unsupported"
        elif name.endswith(".csv"):
            self.text = parse_delimited_text(self.file_bytes)
        else:
            self.cells = read_workbook_cells(self.file_bytes)
        if self.text:
            self.kind = "delimited"
            self.headers, *self.rows = (
                dict(enumerate(record)) for record in self.text[1]
            )
        if self.cells is not None:
            self.kind = "workbook"
            grid = {}
            for (row, col), text in sorted(self.cells.items()):
                grid.setdefault(row, {})[col] = text
            width = max((col + 1 for _, col in self.cells), default=0)
            header_candidates = [
                row for row in grid if row <= 5 and width - len(grid[row]) < width / 2
            ]
            self.header_row = (
                0 if 0 in grid or not header_candidates else header_candidates[0]
            )
            self.rows = [cells for row, cells in grid.items() if row > self.header_row]
            populated_cols = sorted({col for row in self.rows for col in row})
            self.headers = {
                col: self.cells.get((self.header_row, col)) for col in populated_cols
            }

    def _named_like(self, keywords):
        return [
            col
            for col, name in self.names.items()
            if any(word in name for word in keywords)
        ]

    def column(self, col):
        return [row.get(col) for row in self.rows]

    def _find_dates(self):
        dates_by_col = {
            col: list(filter(None, map(text_date, self.column(col))))
            for col in self.names
        }
        date_like_cols = [
            col for col in dates_by_col if 2 * len(dates_by_col[col]) > len(self.rows)
        ]
        candidates = [
            ("name", col) for col in self.names if self.names[col] in layouts.DATE_NAMES
        ]
        candidates += [
            ("substring", col) for col in self._named_like(layouts.DATE_KEYWORDS)
        ]
        candidates += [("values", col) for col in date_like_cols]
        candidates = [
            c for c in candidates if self.names[c[1]] not in layouts.OTHER_DATE_NAMES
        ]
        if not candidates:
            self.status = "no_date"
            return
        self.found_by, self.date_col = candidates[0]
        recent_date_cols = [
            col for col in date_like_cols if min(dates_by_col[col]).year >= 2020
        ]
        _, candidate_dates = _parse_date_column(self.column(self.date_col))
        if recent_date_cols and any(
            timestamp and timestamp.year < 2000 for timestamp in candidate_dates
        ):
            self.found_by, self.date_col = "rescue", recent_date_cols[0]
        self.is_serial, self.dates = _parse_date_column(self.column(self.date_col))

    def _clean(self):
        sales_by_key = {}
        for row, sold_at in zip(self.rows, self.dates):
            quantity, price, product, category = (
                row.get(col) for col in self.roles.values()
            )
            sale = (
                sold_at,
                int(number(quantity, 1)),
                number(price, 0).quantize(Decimal("0.01"), ROUND_HALF_UP),
                "general" if product is None else product.strip(),
                "General" if category is None else category.strip().title(),
            )
            cleaned = dict(zip(layouts.CLEANED_NAMES, sale))
            if sold_at and sale[1] >= 1:
                dedup_key = tuple(
                    cleaned.get(name, row.get(col)) for col, name in self.names.items()
                )
                sales_by_key.setdefault(dedup_key, sale)
        self.sales = list(sales_by_key.values())
        self.status = "ok" if self.sales else "empty"

    def daily_series(self):
        """Yield (day, units, revenue, n_sales, n_products) for each day from first to last sale."""
        sales_by_day = {}
        for sold_at, quantity, price, product, _ in self.sales:
            sales_by_day.setdefault(sold_at.date(), []).append(
                (quantity, quantity * price, product)
            )
        first_day = min(sales_by_day)
        for offset in range((max(sales_by_day) - first_day).days + 1):
            sales = sales_by_day.get(day := first_day + timedelta(offset), [])
            units, revenue, products = zip(*sales) if sales else ((), (), ())
            yield day, sum(units), sum(revenue), len(sales), len(set(products))


def get_latest_valid_uploads(uploads):
    """Return the latest upload with status ``ok`` for each shop."""
    sorted_uploads = sorted(
        uploads, key=lambda upload: (upload.uploaded_at, upload.upload_id)
    )
    return list(
        {
            upload.shop_id: upload for upload in sorted_uploads if upload.status == "ok"
        }.values()
    )


def make_upload_rows(files, shops=None):
    """Build ``upload_files`` rows from (name, content) pairs, with one shop per file by default."""
    return [
        {
            "upload_id": index,
            "shop_id": shops[index] if shops else index,
            "uploaded_at": datetime(2025, 12, 1) + timedelta(hours=index // 2),
            "file_name": name,
            "file_bytes": content.encode() if isinstance(content, str) else content,
        }
        for index, (name, content) in enumerate(files)
    ]


# Synthetic test files; several are intentionally malformed.
EDGE_CASE_FILES = [
    ("plain.CSV", "date,qty,total\n2025-01-01,2,3.5\n2025-01-03,1,\n"),
    (
        "semi.csv",
        '\ufeff\r\n"a,b";Fecha\r\n\r\n"x\r\n""y""";3/4/2025\r\n"";\r\nlast;4/4/2025',
    ),
    ("tab.csv", "Order Date\tUnits|Packs\n45930.5\t2\n45931\t0.5\n12\t1\n"),
    ("pipe.csv", 'when|size\n2025-03-09 02:30|5" tall\n2025-03-10\n'),
    ("one column.csv", 'Fecha\n1/1/2025\n""\n \n1/1/2025\n01/01/2025\n'),
    (
        "cleaned.csv",
        "fecha,producto,categoria\n1/1/2025, Tee,gym\n2025-01-01,Tee ,GYM\n",
    ),
    ("uncleaned.csv", "date,product\n1/1/2025, Tee\n1/1/2025,Tee\n1/1/2025,Tee\n"),
    (
        "rescue.csv",
        "date,old,update_date\n1970-01-01,1/1/2019,1/2/2025\n,1/1/2025,2/2/2025\n",
    ),
    ("passed over.csv", "update_date,dia_semana,Día\n1/1/2025,1/1/2025,2/1/2025\n"),
    ("half.csv", "a,b\n1/1/2025,x\nx,1/1/2025\n"),
    (
        "roles.csv",
        "date,Precio ($), Sub  Total ,TOTAL,,Product Type,,Antigüedad\n1/1/2025,1,2,3",
    ),
    ("header only.csv", "date,qty\n"),
    ("no rows left.csv", "date,qty\nsoon,1\n1/1/2025,0\n"),
    ("wide.csv", "date,qty\n1/1/2025,1,\n"),
    ("unclosed.csv", 'date,note\n1/1/2025,"oops\n'),
    ("unclosed header.csv", '"date,note\n1/1/2025,x\n'),
    ("cut header.csv", 'date;"quant'),
    ("latin.csv", b"date,d\xeda\n1/1/2025,x\n"),
    ("empty.csv", b""),
    ("blank.csv", "\ufeff\n\r\n"),
    ("notes.txt", "date\n1/1/2025\n"),
    ("csv", "date\n1/1/2025\n"),
    (
        "book.XLSX",
        workbook(
            [["Date", None, "Qty", "Unused"], [45930, "a & b", 2], [], [45932.25]]
        ),
    ),
    (
        "titled.xls",
        workbook([[], ["Sales"], ["Fecha", "Producto", " "], ["1/1/2025", "", "x"]]),
    ),
    (
        "title on top.xlsx",
        workbook([["Sales"], ["Date", "Qty"], ["1/1/2025", 1], ["2/1/2025", 2]]),
    ),
    ("low header.xlsx", workbook([[]] * 6 + [["Date"], ["1/1/2025"], ["2/1/2025"]])),
    (
        "defaults.xlsx",
        workbook([["fecha", "producto"], ["1/1/2025", "general"], ["1/1/2025"]]),
    ),
    ("blank.xlsx", workbook([])),
    ("cut.xlsx", workbook([["Date"], [45930]])[:-30]),
    (
        "bad xml.xlsx",
        workbook(sheet_data='<row r="1"><c r="A1"><v>1</v></c></row><row>'),
    ),
    ("text.xls", "date\n1/1/2025\n"),
]
