"""Tests that every corpus pipeline stage is applied and clean documents are left unchanged."""

from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from stitchcast.llm.tokens import TOKEN_ID_DTYPE
from stitchcast.scratch import stage_as_parquet
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    edge_case_rows,
    generate_text_lines,
    words,
)

FOOTER = "Subscribe to our weekly newsletter"


def test_packed_ids_decode_to_cleaned_corpus(spark, bpe, tmp_path):
    original = words(300, 6)
    texts = {
        1: generate_text_lines(200, 1),
        2: "too short",
        3: f"{generate_text_lines(90, 3)}\n{FOOTER}",
        4: f"{FOOTER}\n{generate_text_lines(90, 4)}",
        5: f"{generate_text_lines(90, 5)}\n{FOOTER}",
        6: " ".join(original),
        7: " ".join([*original[:150], "edit", *original[151:]]),
        # Fake password to exercise secret redaction.
        8: f"{generate_text_lines(150, 8)} password: correcthorse",
        9: "$$$ ".join(words(120, 9)),
    }
    df = documents(
        spark, [(doc_id, text, "en", "web") for doc_id, text in texts.items()]
    )
    df.write.parquet(str(tmp_path / "documents.parquet"))

    ids_by_doc = defaultdict(bytes)
    for piece in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        ids_by_doc[piece.doc_id] += piece.ids
    assert {
        doc_id: bpe.decode(np.frombuffer(packed, TOKEN_ID_DTYPE)[:-1])
        for doc_id, packed in ids_by_doc.items()
    } == {
        1: texts[1],
        3: generate_text_lines(90, 3),
        4: generate_text_lines(90, 4),
        5: texts[5],
        6: texts[6],
        8: f"{generate_text_lines(150, 8)} password: [SECRET]",
    }


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_stages_preserve_schema_on_edge_case_and_empty_input(spark, tmp_path, rows):
    docs_df = documents(spark, [*rows, *((n, FOOTER) for n in range(len(rows)))])
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for name, transform in cleaning_stages:
        result = stage_as_parquet(transform(spark, docs_df, ""), str(tmp_path / name))
        assert result.dtypes == docs_df.dtypes
        for row in result.collect():
            assert (row.n_chars or 0, list(row[5:])) == (
                len(row.text or ""),
                CONFLICTING_COLUMN_NAMES,
            )
    packed_doc_ids = Counter(
        row.doc_id for row in pack(spark, docs_df, "").collect() if row.start == 0
    )
    assert packed_doc_ids == Counter(row.doc_id for row in docs_df.collect())
