"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` that consumes the previous stage's full output.
All stages except the last preserve the columns of ``docs``, regardless of their names, and keep
``n_chars`` in sync with the text. Texts are never truncated, and empty input yields empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stitchcast.llm.columns import pack_columns, unpack_columns
from stitchcast.llm.jaccard import drop_near_duplicates
from stitchcast.llm.line_dedup import drop_common_lines
from stitchcast.llm.packing import pack_mixture
from stitchcast.llm.quality import drop_low_quality
from stitchcast.llm.queries import END_OF_DOCUMENT, piece_checksums, read_corpus
from stitchcast.llm.secret_scan import find_secrets, mask_secrets
from stitchcast.llm.tokens import ByteBpe
from stitchcast.scratch import new_scratch_path, stage_as_parquet


def _transform_text(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text transform, packing the other columns into a struct to avoid name collisions."""
    packed = pack_columns(docs, doc_id="doc_id", text="text")
    transformed = transform(
        packed.withColumn("given", col("given").withField("text", lit("")))
    )
    length_update = (
        {"n_chars": "bigint(length(text))"} if "n_chars" in docs.columns else {}
    )
    return unpack_columns(transformed, text="text", **length_update)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or outliers for their language and source.

    A null language or source forms its own group. Duplicate rows are kept or dropped together.
    """
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents from all but the one with the largest id.

    No rows are dropped, even if the text is null or becomes empty. Rows with the same id count as
    one document.
    """
    return _transform_text(docs, drop_common_lines)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates.

    Identical rows are deduplicated too, and all null, empty and blank texts form one cluster.
    """
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every secret. No rows are dropped, and null or secret-free texts are unchanged."""
    return _transform_text(docs, lambda texts: mask_secrets(find_secrets(texts)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences that preserve the source mixture.

    Returns the pieces of each sequence with their token ids. A null or empty text yields only the
    end-of-document token, and duplicate rows are each packed.
    """
    return piece_checksums(pack_mixture(docs, ByteBpe(), end_id=END_OF_DOCUMENT))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging intermediates as Parquet in shared scratch space."""
    staging_dir = new_scratch_path(spark, "corpus")
    docs = read_corpus(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        docs = stage_as_parquet(stage(spark, docs, sf_dir), f"{staging_dir}/{name}")
    return final_stage(spark, docs, sf_dir)
