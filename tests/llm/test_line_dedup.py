"""Tests that line deduplication over sorted runs matches a brute-force count of all lines."""

import os
import random
from collections import Counter, defaultdict

import duckdb
import pytest

from stitchcast.llm import queries, queries_sql
from stitchcast.llm.line_dedup import (
    LineIndex,
    drop_common_lines,
    extract_line_occurrences,
    get_active_runs,
    remove_lines,
)
from tests.llm.corpus import (
    collect_multiset,
    documents,
    edge_case_rows,
    generate_text_lines,
)

COMMON_LINE = "A line that many documents share"


def _brute_force_line_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    common_lines = {
        line: ids
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    canonical_doc_ids = {line: max(ids - {None}) for line, ids in common_lines.items()}
    result = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        result[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return result


def _make_corpus():
    rng = random.Random(0)
    pool = [
        *generate_text_lines(900).split("\n"),
        "",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        f" {COMMON_LINE}",
    ]
    pool += [
        COMMON_LINE,
        f" \t{COMMON_LINE.upper()}\x0b\x0c\r",
        f"é {COMMON_LINE}",
        f"é {COMMON_LINE.lower()}",
    ]
    rows = [(n, "\n".join(rng.choices(pool, k=rng.randint(1, 8)))) for n in range(60)]
    return [*rows, rows[3], (None, rows[4][1]), (None, COMMON_LINE), *edge_case_rows()]


@pytest.mark.parametrize("n_batches", [1, 7])
def test_result_is_independent_of_batch_count(spark, n_batches):
    rows = _make_corpus()
    result = drop_common_lines(documents(spark, rows), n_batches=n_batches)
    assert collect_multiset(
        result, "doc_id", "text", "n_lines", "n_dropped"
    ) == _brute_force_line_dedup(rows)
    assert collect_multiset(result, "given", "row_key") == {
        ("given", "row_key"): len(rows)
    }


def test_each_level_has_at_most_one_merged_run():
    assert list(get_active_runs(2, 3)) == [(2, "fresh"), (1, "fresh")]
    assert list(get_active_runs(9, 3)) == [(9, "merged")]
    assert list(get_active_runs(25, 3)) == [
        (25, "fresh"),
        (24, "merged"),
        (18, "merged"),
    ]


def test_index_resumes_from_last_committed_batch(spark, tmp_path):
    rows = [(n, f"{COMMON_LINE}\n{generate_text_lines(10, n)}") for n in range(5)]
    for row in rows:
        index = LineIndex(spark, str(tmp_path), buckets=3 + row[0], fan_in=2)
        index.add(extract_line_occurrences(documents(spark, [row])))
    failing_df = extract_line_occurrences(documents(spark, rows)).filter(
        "boolean(raise_error('stopped by the test'))"
    )
    with pytest.raises(Exception, match="stopped by the test"):
        index.add(failing_df)

    index = LineIndex(spark, str(tmp_path))
    assert [run.count() for run in index.runs()] == [1, 5]
    buckets = [path.rpartition("_")[2] for path in index.runs()[1].inputFiles()]
    assert len(buckets) == len(set(buckets)) <= 3
    cleaned_df = remove_lines(documents(spark, rows), index.dropped_lines())
    assert collect_multiset(cleaned_df, "doc_id", "n_dropped") == Counter(
        enumerate([0, 1, 1, 1, 1])
    )
    assert index.dropped_lines(min_docs=6).isEmpty()


def test_empty_input(spark):
    assert drop_common_lines(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(os.path.join(data_dir, "documents.parquet")).to_view(
            "documents"
        )
        expected = Counter(connection.sql(queries_sql.COMMON_LINE_REMOVAL).fetchall())
    assert collect_multiset(queries.common_line_removal(spark, data_dir)) == expected
