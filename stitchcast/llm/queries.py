"""Named queries that each apply one operator to a full table with production settings.

Each query takes ``(spark, data_dir)`` and returns digests in place of large values.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stitchcast.functions.expressions import literals
from stitchcast.llm import warc
from stitchcast.llm.archive import archive_pages, read_archive
from stitchcast.llm.bpe import encode_documents
from stitchcast.llm.cap_filters import cluster_embeddings
from stitchcast.llm.html_text import extract_main_text
from stitchcast.llm.jaccard import cluster_near_duplicates
from stitchcast.llm.line_dedup import drop_common_lines
from stitchcast.llm.packing import pack_mixture
from stitchcast.llm.quality import evaluate_quality
from stitchcast.llm.secret_scan import BASE_RULES, RULES, find_secrets
from stitchcast.llm.sharding import assign_shards
from stitchcast.llm.tokens import ByteBpe
from stitchcast.scratch import new_scratch_path

END_OF_DOCUMENT = 1
N_SHARDS = 24


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``pages`` or ``embeddings`` from a folder of Parquet tables."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Return packed pieces with a CRC-32 of their token IDs, placing ``source`` and ``ids`` last."""
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each page as a WARC record, then read the records back and return their metadata."""
    folder = new_scratch_path(spark, "archive")
    archive_pages(read_corpus(spark, data_dir, "pages"), folder)
    records = read_archive(spark, folder)
    return records.selectExpr(
        f"{warc.warc_header('record')} AS header", "payload"
    ).selectExpr(
        f"bigint({warc.field('header', 'Page-ID')}) AS page_id",
        "bigint(length(payload)) AS payload_bytes",
        f"{warc.sha1_base32('payload')} AS payload_digest",
        f"{warc.field('header', 'WARC-Type')} AS record_type",
        f"bigint({warc.field('header', 'Refers-To-Page-ID')}) AS refers_to",
        f"{warc.field('header', 'WARC-Record-ID')} AS record_id",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences that each follow the corpus source mixture."""
    pieces = pack_mixture(
        read_corpus(spark, data_dir), ByteBpe(), end_id=END_OF_DOCUMENT
    )
    return piece_checksums(pieces).drop("ids")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count at 0.8 Jaccard similarity on word 5-grams."""
    clusters = cluster_near_duplicates(read_corpus(spark, data_dir))
    return clusters.selectExpr("*", "doc_id <=> class_id AS kept")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token IDs and decoded text."""
    return encode_documents(
        read_corpus(spark, data_dir), ByteBpe(), decode=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected secrets as ``kind:start:end``, with a count per base kind.

    Base rule spans cover the whole match, so an assignment's span starts at the variable name.
    """

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    kinds = [rule.kind for rule in BASE_RULES]
    base_spans = f"filter(spans, s -> s.kind IN ({literals(kinds)}))"
    rules = [replace(rule, whole_match=rule in BASE_RULES) for rule in RULES]
    return find_secrets(read_corpus(spark, data_dir), rules).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans(base_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 24 shards balanced by byte size."""
    documents = read_corpus(spark, data_dir).select("doc_id", "text")
    return assign_shards(documents, N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts.selectExpr("*", "bigint(length(text)) AS n_chars")


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents; return line counts and text digests."""
    return drop_common_lines(read_corpus(spark, data_dir)).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter."""
    return evaluate_quality(read_corpus(spark, data_dir)).drop(
        "n_lines", "n_distinct_words"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges and connected component at 0.98 cosine similarity, per label."""
    return cluster_embeddings(read_corpus(spark, data_dir, "embeddings"))
