"""Tests for lossless round trips through the content-addressed archive."""

import base64
import hashlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stitchcast.llm import queries, warc
from stitchcast.llm.archive import archive_pages, archive_records, read_archive
from tests.llm.corpus import collect_multiset, generate_text_lines, table

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING, payload STRING, head INT"
HTML_WITH_WARC_HEADER = "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
ROWS = [
    (7, "http://a.example/", HTML_WITH_WARC_HEADER),
    (3, "http://b.example/a b\r\nWARC-Type: forged", HTML_WITH_WARC_HEADER),
    (None, None, HTML_WITH_WARC_HEADER),
    (4, "", None),
    (5, "http://c.example/", ""),
    (6, "http://d.example/", generate_text_lines(200_000)),
    (8, "http://e.example/", "twice"),
    (8, "http://e.example/", "twice"),
]


def _create_pages_df(spark, rows):
    return spark.createDataFrame([(*row, "other", 0) for row in rows], PAGES_SCHEMA)


def _digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def _parse_warc_record(record):
    header, _, body = record.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert version == "WARC/1.1" and len(fields) == len(lines)
    assert body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    return fields, body[:-4].partition(b"\r\n\r\n")[2]


def _build_warc_record(
    record_id, block, content_type="application/http; msgtype=response"
):
    header = f"WARC/1.0\r\nwarc-record-id:  <urn:x:{record_id}>\r\ncontent-type: {content_type}\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_lowest_page_id_is_response_for_duplicate_payloads(spark, tmp_path):
    _create_pages_df(spark, ROWS).write.parquet(str(tmp_path / "pages.parquet"))
    result = queries.archive_round_trip(spark, str(tmp_path))
    expected_refs = [3, None, 3, None, 4, None, None, 8]
    assert collect_multiset(result.drop("record_id")) == Counter(
        (
            page_id,
            len((html or "").encode()),
            _digest(html),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for (page_id, _, html), refers_to in zip(ROWS, expected_refs, strict=True)
    )


def test_records_are_valid_and_payloads_are_deduplicated(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")
    archive_pages(_create_pages_df(spark, ROWS), archive_dir, min_revisit_bytes=6)
    records = [
        _parse_warc_record(row.record)
        for row in read_archive(spark, archive_dir).collect()
    ]
    records_by_id = {
        fields["WARC-Record-ID"]: (fields, payload) for fields, payload in records
    }
    assert len(records_by_id) == len(ROWS)
    assert Counter(fields["WARC-Type"] for fields, _ in records) == {
        "response": 6,
        "revisit": 2,
    }
    for fields, payload in records:
        if fields["WARC-Type"] == "revisit":
            assert payload == b""
            _, payload = records_by_id[fields["WARC-Refers-To"]]
        assert fields["WARC-Payload-Digest"] == f"sha1:{_digest(payload.decode())}"
    uris = {fields.get("Page-ID"): fields["WARC-Target-URI"] for fields, _ in records}
    assert uris["3"] == "http://b.example/a%20b%0D%0AWARC-Type:%20forged"
    assert uris["4"] == uris[None] == "about:blank"
    assert spark.read.parquet(f"{archive_dir}/payloads").count() == 4


@pytest.mark.parametrize("compress", [True, False])
def test_external_warc_records_round_trip_byte_for_byte(spark, tmp_path, compress):
    response = (
        b"HTTP/1.1 200 OK\r\nX-Raw: \xff\xfe\r\n\r\n" + bytes(range(256)) + b"\r\n\r\n"
    )
    records = [_build_warc_record(record_id, response) for record_id in range(2500)]
    records += [
        _build_warc_record(0, b"", "text/plain"),
        _build_warc_record(1, b"a\r\n\r\nb", "text/plain"),
    ] * 2
    records += [_build_warc_record(2, b"HTTP/1.1 204 No Content")]
    df = spark.createDataFrame(
        [(record,) for record in [*records, None]], "record BINARY"
    )
    warc.write_warc_files(df, str(tmp_path / "files"), compress=compress)
    archive_records(
        warc.read_warc_files(spark, str(tmp_path / "files")), str(tmp_path / "kept")
    )

    restored_df = read_archive(spark, str(tmp_path / "kept"))
    assert Counter(row.record for row in restored_df.collect()) == Counter(records)
    assert spark.read.parquet(str(tmp_path / "kept" / "payloads")).count() == 3
    assert (
        len(
            collect_multiset(
                spark.read.parquet(str(tmp_path / "kept" / "heads")), "lane"
            )
        )
        == 3
    )


def test_read_raises_on_corrupt_payload(spark, tmp_path):
    archive_pages(_create_pages_df(spark, ROWS[:1]), str(tmp_path / "archive"))
    (file,) = (tmp_path / "archive" / "payloads").glob("*.parquet")
    # The payload is corrupted on purpose.
    pq.write_table(
        pq.read_table(file).set_column(1, "payload", pa.array([b"changed"])), file
    )
    file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(Exception, match="missing or damaged"):
        read_archive(spark, str(tmp_path / "archive")).collect()


def test_read_raises_on_truncated_warc_file(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(_build_warc_record(1, b"some block")[:-6])
    with pytest.raises(Exception, match="does not end where it says"):
        warc.read_warc_files(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(_create_pages_df(spark, []), str(tmp_path / "archive"))
    assert read_archive(spark, str(tmp_path / "archive")).collect() == []


def test_query_returns_digest_for_every_sample_page(spark, sample_dir):
    pages = table(sample_dir, "pages")
    result = queries.archive_round_trip(spark, sample_dir)
    assert collect_multiset(result, "page_id", "payload_digest") == Counter(
        (page["page_id"], _digest(page["html"])) for page in pages
    )
