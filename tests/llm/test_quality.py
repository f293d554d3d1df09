"""Tests text statistics against a Python reference and robust estimates on injected outliers."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from stitchcast.llm import mcd, queries
from stitchcast.llm.quality import drop_low_quality, evaluate_quality
from tests.llm.corpus import (
    collect_multiset,
    documents,
    edge_case_rows,
    generate_text_lines,
    table,
    words,
)

BASE_STAT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def _compute_base_stats(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    tokens = word_pattern.findall(text or "")
    lines = list(filter(word_pattern.search, (text or "").split("\n")))
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def test_statistics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "é#", "a b", "<😀>", " ", " ", " ", "\n", "\x0b", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 200))) for _ in range(200)]
    half_repeated = words(15, 1) * 2 + words(30, 2)
    texts += [
        " ".join(tokens)
        for tokens in (half_repeated, half_repeated[:-1], words(49), words(50))
    ]
    rows = [*enumerate([*texts, "a a a", "a a a a"]), *edge_case_rows()]
    assert collect_multiset(
        evaluate_quality(documents(spark, rows)), "doc_id", *BASE_STAT_COLUMNS
    ) == Counter((doc_id, *_compute_base_stats(text)) for doc_id, text in rows)


def test_outliers_are_detected_per_group(spark):
    def make_delimited_text(seed):
        return " | ".join(words(100, seed))

    clean_rows = [(n, generate_text_lines(100 + n, n), "en", None) for n in range(40)]
    tabular_rows = [
        (100 + n, make_delimited_text(n), "en", "tables") for n in range(40)
    ]
    outlier_rows = [
        (200 + n, make_delimited_text(n % 5), "en", None) for n in range(60)
    ]
    singleton_row = (300, make_delimited_text(0), None, "en")
    df = documents(
        spark,
        [
            *clean_rows,
            *tabular_rows,
            *outlier_rows,
            singleton_row,
            clean_rows[0],
            (None, "short"),
            (1, None),
        ],
    )
    assert collect_multiset(drop_low_quality(df)) == collect_multiset(
        documents(spark, [*clean_rows, *tabular_rows, singleton_row, clean_rows[0]])
    )


def test_chi_square_quantiles():
    assert mcd.chi_square_quantile(0.975, 5) == pytest.approx(12.8325, abs=1e-4)
    assert mcd.chi_square_quantile(1 - 1e-6, 2) == pytest.approx(-2 * np.log(1e-6))


@pytest.mark.parametrize("broadcast_groups", [0, 10])
def test_mcd_estimates_are_robust_to_outlier_masking(
    spark, monkeypatch, broadcast_groups
):
    monkeypatch.setattr(mcd, "_MAX_BROADCAST_GROUPS", broadcast_groups)
    rng = np.random.default_rng(0)
    covariance = np.array([[900, 850], [850, 900]])
    inliers = rng.multivariate_normal([5, -5], covariance, 2000)
    points = np.vstack([inliers, rng.normal([50, -50], 3, (400, 2))])
    rows = [
        (group, (points[n] * group).tolist(), n)
        for group in (1, -2)
        for n in range(2400)
    ]
    df = spark.createDataFrame(rows, "group_key INT, point ARRAY<DOUBLE>, number INT")

    model = mcd.GroupedMcd(df, 2)
    for fit in model.fits.collect():
        estimate = np.linalg.inv(np.reshape(fit.precision, (2, 2)))
        assert estimate == pytest.approx(covariance * fit.group_key**2, rel=0.12)
        assert fit.log_det == pytest.approx(np.linalg.slogdet(estimate)[1])
    outliers_df = model.with_distances(df).filter("squared_distance > 25")
    assert collect_multiset(outliers_df, "number") == {
        (n,): 2 for n in range(2000, 2400)
    }


def test_empty_input(spark):
    assert drop_low_quality(documents(spark, [])).collect() == []


def test_query_agrees_with_held_out_labels(spark, data_dir):
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, data_dir).collect()
    }
    for row in table(data_dir):
        assert tuple(
            verdicts[row["doc_id"]][name] for name in BASE_STAT_COLUMNS
        ) == _compute_base_stats(row["text"])
    labelled = [
        (row["quality"], verdicts[row["doc_id"]]) for row in table(data_dir, "labels")
    ]
    confusion_matrix = Counter(
        (quality, row.kept) for quality, row in labelled if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False]
    assert not any(row.kept and row.base_failed for row in verdicts.values())
