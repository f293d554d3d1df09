"""WARC 1.1 support: SQL expressions to build and parse records, plus a file reader and writer.

A record consists of a *head* (the WARC header and any HTTP header, with their blank lines), a
*payload* and two trailing CRLFs.
"""

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stitchcast.functions.expressions import literal
from stitchcast.llm.columns import let
from stitchcast.llm.mapping import map_rows

BLANK_LINE = r"'\r\n\r\n'"

# The base32 alphabets of Spark's conv() and of RFC 4648, respectively.
_BASE32HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_GZIP_MAGIC = b"\x1f\x8b"


def sha1_base32(payload: str) -> str:
    """Build SQL for the conventional base32 SHA-1 payload digest, without the ``sha1:`` prefix."""
    chunks = (
        f"lpad(conv(substr(digest, {pos}, 10), 16, 32), 8, '0')"
        for pos in (1, 11, 21, 31)
    )
    encoded = f"translate(concat({', '.join(chunks)}), '{_BASE32HEX_DIGITS}', '{_BASE32_DIGITS}')"
    return let(encoded, digest=f"sha1({payload})")


def record_id(name: str) -> str:
    """Build SQL for a name-based UUID record id, so that reruns write identical records."""
    pattern = "'^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*'"
    return f"regexp_replace(sha1({name}), {pattern}, '<urn:uuid:$1-$2-5$3-8$4-$5>')"


def target_uri(url: str) -> str:
    """Build SQL for a header-safe URL, with spaces and control characters percent-encoded."""
    unsafe = literal(r"[\x00-\x20\x7f]")
    escaped = f"transform(split({url}, ''), c -> IF(c RLIKE {unsafe}, concat('%', hex(c)), c))"
    safe_url = f"IF({url} RLIKE {unsafe}, array_join({escaped}, ''), nullif({url}, ''))"
    return f"coalesce({safe_url}, 'about:blank')"


def header_block(first_line: str, fields: Mapping[str, str]) -> str:
    """Build SQL for a header and its trailing blank line, omitting fields with null values."""
    lines = ", ".join(f"concat('{name}: ', {value})" for name, value in fields.items())
    return rf"concat(concat_ws('\r\n', {literal(first_line)}, {lines}), {BLANK_LINE})"


def warc_header(record: str) -> str:
    """Build SQL that extracts the WARC header from a record or its head as a string."""
    return f"substring_index(string({record}), {BLANK_LINE}, 1)"


def field(header: str, name: str) -> str:
    """Build SQL for the value of the first header field with this name (ignoring case), or null."""
    pattern = literal(rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)")
    return f"nullif(regexp_extract({header}, {pattern}, 1), '')"


def head_length(record: str) -> str:
    """Build SQL for the number of bytes before a record's payload."""
    is_http = (
        f"lower({field(warc_header(record), 'Content-Type')}) LIKE 'application/http%'"
    )
    head = f"substring_index(string({record}), {BLANK_LINE}, IF({is_http}, 2, 1))"
    return f"least(octet_length({head}) + 4, length({record}) - 4)"


def write_warc_files(
    records_df: DataFrame, path: str, *, compress: bool = True
) -> None:
    """Write the ``record`` column to a new directory, with one WARC file per partition."""
    # The text writer emits each string's bytes unchanged, followed by the line separator.
    bodies_df = records_df.selectExpr(
        "string(substr(record, 1, length(record) - 4))"
    ).dropna()
    bodies_df.write.text(
        path, compression="gzip" if compress else "none", lineSep="\r\n\r\n"
    )


def _iter_records(stream: BinaryIO, path: str) -> Iterator[bytes]:
    while first_line := stream.readline():
        lines = [first_line]
        while lines[-1].strip():
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d+)", header)
        if not (header.startswith(b"WARC/") and length_match):
            raise ValueError(f"{path} holds a record without a valid WARC header.")
        content_length = int(length_match[1])
        body = stream.read(content_length + 4)
        if body[content_length:] != b"\r\n\r\n":
            raise ValueError(f"{path} holds a record that does not end where it says.")
        yield header + body


def read_warc_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of plain or gzipped WARC files as ``path``, ``record_no`` and ``record``.

    A task holds one raw file in memory and decompresses it record by record. A corrupt file raises
    an error.
    """

    def parse_files(files: Iterator[tuple]) -> Iterator[tuple]:
        for path, content in files:
            stream = io.BytesIO(content)
            stream = (
                gzip.GzipFile(fileobj=stream)
                if content.startswith(_GZIP_MAGIC)
                else stream
            )
            yield from (
                (path, *entry) for entry in enumerate(_iter_records(stream, path))
            )

    files_df = spark.read.format("binaryFile").load(input_dir).select("path", "content")
    columns = {"path": pa.string(), "record_no": pa.int64(), "record": pa.binary()}
    return map_rows(files_df, parse_files, columns)
