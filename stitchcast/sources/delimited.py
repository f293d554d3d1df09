"""Parse uploaded text files, each with its own delimiter and schema.

Spark's CSV source requires one dialect and one schema for all files, so uploads are parsed with
built-in regex functions instead. The task that reads a file only finds its record boundaries;
records are then repartitioned in blocks and split into cells in parallel.
"""

from pyspark.sql import DataFrame

from stitchcast.functions.expressions import literal
from stitchcast.partitioning import repartition_for_compute

# Supported delimiters, in order of preference.
DELIMITERS = {"comma": ",", "semicolon": ";", "tab": "\t", "pipe": "|"}

_RECORDS_PER_BLOCK = 10_000

# In these patterns <d> is a placeholder for the delimiter. All repetition is possessive, so
# matching takes linear time and constant stack space regardless of field length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_QUOTED = f'"{_QUOTED_TEXT}"'
_FIELD = rf'(?:{_QUOTED}|(?!"))(?:[^<d>\r\n]++|\r(?!\n))*+'
_RECORD = rf"{_FIELD}(?:[<d>]{_FIELD})*+"
_EMPTY_LINES = r"(?:\r?\n)*+"
_ALL_QUOTES_CLOSED = rf"\A{_RECORD}(?:\r?\n{_RECORD})*+\z"
_CELL = rf"[<d>]((?:{_QUOTED})?+[^<d>]*+)"

# Matches the header, stopping early at an unclosed quote.
_FIRST_RECORD = rf"\A{_EMPTY_LINES}({_RECORD}[<d>]?)"

# Matches a record with at most <n> delimiters. Otherwise it consumes the rest of the file without
# capturing, so an empty last record indicates a malformed file.
_NEXT_RECORD = rf"\G{_EMPTY_LINES}(?!\z)(?:({_FIELD}(?:[<d>]{_FIELD}){{0,<n>}}+)(?:\r?\n|\z)|(?s:.++))"


def _substitute_separator(pattern: str) -> str:
    return f"replace({literal(pattern)}, '<d>', separator)"


def _unquoted_header_expr(text: str) -> str:
    """Return SQL that extracts the header without its quoted fields, for any supported delimiter."""
    delimiter_chars = "".join(DELIMITERS.values())
    header_expr = f"regexp_extract({text}, {literal(_FIRST_RECORD.replace('<d>', delimiter_chars))}, 1)"
    return f"regexp_replace({header_expr}, {literal(f'(?<![^{delimiter_chars}]){_QUOTED}')}, '')"


def _split_fields_expr(record: str) -> str:
    return rf"""IF(contains({record}, '"'),
        regexp_extract_all(separator || {record}, {_substitute_separator(_CELL)}, 1),
        split({record}, '\\' || separator))"""


def _cell_value_expr(field: str) -> str:
    pattern = literal(f'(?s)"({_QUOTED_TEXT})"(.*)')
    unescaped_expr = f"""replace(regexp_extract({field}, {pattern}, 1), '""', '"')"""
    unquoted_expr = f"{unescaped_expr} || regexp_extract({field}, {pattern}, 2)"
    return f"""CASE
        WHEN {field} IN ('', '""') THEN NULL
        WHEN startswith({field}, '"') THEN {unquoted_expr}
        ELSE {field} END"""


def split_records(files: DataFrame, key: str = "upload_id") -> DataFrame:
    """Split ``file_bytes`` into records for each ``key``, passing other columns through.

    Adds ``delimiter``, ``record_no`` (0 is the header), ``cells`` (unquoted, null if empty,
    padded to the header width) and ``data_rows`` (the file's data row count). An unreadable file
    produces a single row with a ``reason`` and no record.
    """
    passthrough_cols = [name for name in files.columns if name != "file_bytes"]
    delimiter_candidates = ", ".join(
        f"IF(contains(unquoted_header, {literal(delimiter)}), {literal(delimiter)}, NULL)"
        for delimiter in DELIMITERS.values()
    )
    when_clauses = " ".join(
        f"WHEN {literal(delimiter)} THEN '{name}'"
        for name, delimiter in DELIMITERS.items()
    )
    record_pattern = f"replace({_substitute_separator(_NEXT_RECORD)}, '<n>', CAST(width - 1 AS STRING))"
    reason_expr = f"""CASE
        WHEN text IS NULL THEN 'invalid UTF-8'
        WHEN size(records) = 0 THEN 'no record'
        WHEN try_element_at(records, -1) != '' THEN NULL
        WHEN text RLIKE {_substitute_separator(_ALL_QUOTES_CLOSED)} THEN 'record wider than the header'
        ELSE 'unclosed quote' END"""

    records = (
        files.selectExpr(
            *passthrough_cols,
            "try_validate_utf8(CAST(file_bytes AS STRING)) AS decoded",
        )
        .selectExpr(
            *passthrough_cols,
            "IF(startswith(decoded, '\ufeff'), substr(decoded, 2), decoded) AS text",
        )
        .selectExpr("*", f"{_unquoted_header_expr('text')} AS unquoted_header")
        .selectExpr("*", f"coalesce({delimiter_candidates}, ',') AS separator")
        .selectExpr(
            "*",
            f"regexp_extract(text, {_substitute_separator(_FIRST_RECORD)}, 1) AS header",
        )
        .selectExpr("*", f"size({_split_fields_expr('header')}) AS width")
        .selectExpr("*", f"regexp_extract_all(text, {record_pattern}, 1) AS records")
        .selectExpr("*", f"{reason_expr} AS reason", "size(records) - 1 AS data_rows")
        .selectExpr(
            "*", "posexplode_outer(nvl2(reason, NULL, records)) AS (record_no, record)"
        )
        .selectExpr("*", f"record_no div {_RECORDS_PER_BLOCK} AS block")
    )
    values_expr = f"transform({_split_fields_expr('record')}, field -> {_cell_value_expr('field')})"
    parsed_records = repartition_for_compute(records, [key, "block"]).selectExpr(
        "*", f"{values_expr} AS filled"
    )
    return parsed_records.selectExpr(
        *passthrough_cols,
        "reason",
        f"CASE separator {when_clauses} END AS delimiter",
        "IF(reason IS NULL, data_rows, NULL) AS data_rows",
        "record_no",
        "concat(filled, array_repeat(CAST(NULL AS STRING), width - size(filled))) AS cells",
    )
