"""Tests for the physical plan properties that let the corpus operators scale to large clusters."""

import re

import pytest

from stitchcast.llm import queries
from stitchcast.llm.line_dedup import LineIndex, extract_line_occurrences


@pytest.fixture
def large_inputs(spark):
    """Return a session with auto-broadcast joins and AQE disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def _get_query_plan(df, capsys):
    df.explain()
    return re.sub(r"#\d+L?", "", capsys.readouterr().out)


@pytest.mark.parametrize(
    "query",
    ["secret_findings", "balanced_shards", "common_line_removal", "quality_verdicts"],
)
def test_native_operators_avoid_python_udfs_and_cross_joins(
    large_inputs, sample_dir, capsys, query
):
    plan = _get_query_plan(getattr(queries, query)(large_inputs, sample_dir), capsys)
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


def test_stored_payloads_are_read_without_a_shuffle(large_inputs, sample_dir, capsys):
    plan = _get_query_plan(queries.archive_round_trip(large_inputs, sample_dir), capsys)
    assert plan.count("Bucketed: true") == 2


def test_batch_join_does_not_shuffle_index_runs(
    large_inputs, sample_dir, tmp_path, capsys
):
    occurrences_df = extract_line_occurrences(
        queries.read_corpus(large_inputs, sample_dir)
    )
    index = LineIndex(large_inputs, str(tmp_path))
    index.add(occurrences_df)
    plan = _get_query_plan(
        occurrences_df.join(*index.runs(), "line_hash", "left_anti"), capsys
    )
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1
