"""A content-addressed web archive.

An archive is a folder of three tables. ``payloads`` stores deduplicated payloads keyed by
*address*, the SHA-256 of their bytes. ``heads`` stores each record's exact header bytes and payload
address. ``layout`` is written last and serves as the commit marker. Joining the first two
reconstructs the original records byte for byte. Payloads are bucketed by address, so they are
shuffled once on write and need no shuffle on read.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stitchcast.functions.expressions import exprs, literal
from stitchcast.llm import warc
from stitchcast.llm.bucketed import default_buckets, read_bucketed, write_bucketed
from stitchcast.partitioning import prevent_broadcast, with_group_aggregates
from stitchcast.scratch import materialize

_HEADS_SCHEMA = "head BINARY, address BINARY, holds_payload BOOLEAN, lane INT"
_PAYLOADS_SCHEMA = "address BINARY, payload BINARY"
_RECORDS_PER_SALT = 1000
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_EPOCH = datetime(1970, 1, 1)

_PAYLOAD_HASH = "unhex(sha2(payload, 256))"


def _write(heads: DataFrame, payloads: DataFrame, folder: str) -> None:
    """Write the archive tables, salting hot addresses via ``lane`` to avoid join skew."""
    spark = heads.sparkSession
    n_buckets = default_buckets(spark)
    counted = with_group_aggregates(
        heads, ["address"], {"n_records": "count(*)"}, spread_by="head"
    )
    salt = f"int(pmod(xxhash64(head), ceil(n_records / {_RECORDS_PER_SALT}))) AS lane"
    counted.selectExpr("head", "address", "holds_payload", salt).write.parquet(
        f"{folder}/heads"
    )
    deduped = payloads.selectExpr(
        f"{_PAYLOAD_HASH} AS address", "payload"
    ).dropDuplicates(["address"])
    write_bucketed(deduped, f"{folder}/payloads", "address", n_buckets)
    spark.sql(f"SELECT {n_buckets} AS buckets").write.parquet(f"{folder}/layout")


def archive_records(records: DataFrame, folder: str) -> None:
    """Write the WARC records in the binary column ``record`` to a new archive.

    Addresses are computed from the payload bytes, never read from a header. Duplicate records are
    preserved on write and read, null records are skipped and other columns are ignored. A missing
    record terminator raises an error.
    """
    is_complete = f"substr(record, -4) = binary({warc.BLANK_LINE})"
    parts = (
        records.filter("record IS NOT NULL")
        .selectExpr(
            f"IF({is_complete}, record, raise_error('A WARC record is cut off.')) AS record"
        )
        .selectExpr("record", f"{warc.head_length('record')} AS n_head")
        .selectExpr(
            "substr(record, 1, n_head) AS head",
            "substr(record, n_head + 1, length(record) - n_head - 4) AS payload",
        )
    )
    heads = parts.selectExpr(
        "head", f"{_PAYLOAD_HASH} AS address", "true AS holds_payload"
    )
    _write(materialize(heads), parts, folder)


def _build_page_heads(captures: DataFrame, captured_at: datetime) -> DataFrame:
    warc_date = literal(captured_at.strftime("%Y-%m-%dT%H:%M:%SZ"))
    http_fields = {
        "Content-Type": "'text/html; charset=utf-8'",
        "Content-Length": "n_bytes",
    }
    revisit_fields = {
        "WARC-Profile": literal(_REVISIT_PROFILE),
        "WARC-Refers-To": "original.record_id",
        "WARC-Refers-To-Target-URI": "original.uri",
        "WARC-Refers-To-Date": warc_date,
        "Refers-To-Page-ID": "original.page_id",
    }
    warc_fields = {
        "WARC-Type": "IF(is_response, 'response', 'revisit')",
        "WARC-Record-ID": "record_id",
        "WARC-Date": warc_date,
        "WARC-Target-URI": "uri",
        "WARC-Payload-Digest": "concat('sha1:', digest)",
        "Page-ID": "page_id",
        **{
            name: f"IF(is_response, NULL, {value})"
            for name, value in revisit_fields.items()
        },
        "Content-Type": "'application/http; msgtype=response'",
        "Content-Length": "octet_length(http) + IF(is_response, n_bytes, 0)",
    }
    with_http = captures.selectExpr(
        "*", f"{warc.header_block('HTTP/1.1 200 OK', http_fields)} AS http"
    )
    head = f"binary(concat({warc.header_block('WARC/1.1', warc_fields)}, http)) AS head"
    return with_http.selectExpr(head, "address", "is_response AS holds_payload")


def archive_pages(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime = _EPOCH,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new archive.

    The payload is the full HTML in UTF-8, or empty if ``html`` is null. Among identical payloads
    of at least ``min_revisit_bytes``, the smallest ``page_id`` becomes the response record and the
    rest become revisit records; null ids sort last, and the smaller record id breaks ties.
    Duplicate rows each get a record. Page ids are stored in the ``Page-ID`` and
    ``Refers-To-Page-ID`` headers. A null or empty URL becomes ``about:blank``, ``captured_at`` is
    UTC, other columns are ignored, and empty input produces an empty archive.
    """
    payloads = pages.selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    metadata = payloads.selectExpr(
        "page_id",
        f"{warc.target_uri('url')} AS uri",
        f"{_PAYLOAD_HASH} AS address",
        f"{warc.sha1_base32('payload')} AS digest",
        "bigint(length(payload)) AS n_bytes",
    )
    record_key = "concat_ws(' ', page_id, uri, hex(address), copy_no)"
    captures = materialize(
        metadata.groupBy(*metadata.columns)
        .agg(*exprs("count(*) AS n_copies"))
        .selectExpr("*", "explode(sequence(1, n_copies)) AS copy_no")
        .selectExpr(*metadata.columns, f"{warc.record_id(record_key)} AS record_id")
    )
    original_agg = {"original": "min(struct(page_id IS NULL, page_id, record_id, uri))"}
    classified = with_group_aggregates(
        captures, ["address"], original_agg, spread_by="record_id"
    ).selectExpr(
        "*",
        f"record_id = original.record_id OR n_bytes < {int(min_revisit_bytes)} AS is_response",
    )
    _write(materialize(_build_page_heads(classified, captured_at)), payloads, folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read every original ``record`` from an archive, along with its ``head`` and ``payload``.

    A page's revisit record is returned with the payload it references. Each payload is rehashed,
    and the read fails if one is missing or does not match its address.
    """
    n_buckets = (
        spark.read.schema("buckets INT").parquet(f"{folder}/layout").first().buckets
    )
    heads = spark.read.schema(_HEADS_SCHEMA).parquet(f"{folder}/heads")
    payloads = read_bucketed(
        spark, f"{folder}/payloads", _PAYLOADS_SCHEMA, "address", n_buckets
    )
    payloads = prevent_broadcast(payloads)

    salted_heads = heads.filter("lane > 0")
    salted_payloads = (
        salted_heads.select("address", "lane").distinct().join(payloads, "address")
    )
    unsalted_rows = heads.filter("lane = 0").join(payloads, "address", "left")
    salted_rows = salted_heads.join(
        prevent_broadcast(salted_payloads), ["address", "lane"], "left"
    )

    error_expr = (
        "raise_error(concat('Payload ', hex(address), ' is missing or damaged.'))"
    )
    verified = unsalted_rows.unionByName(salted_rows).selectExpr(
        "head",
        "holds_payload",
        f"IF({_PAYLOAD_HASH} = address, payload, {error_expr}) AS payload",
    )
    record = f"concat(head, IF(holds_payload, payload, X''), binary({warc.BLANK_LINE})) AS record"
    return verified.selectExpr(record, "head", "payload")
