"""Quality rules: two fixed thresholds, then robust outliers within each language and source.

Only built-in functions are used. A text's statistics are computed inside its row, so words are
never shuffled, and all later steps work on a few numbers per document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stitchcast.functions.expressions import array_of, literal, named
from stitchcast.llm.columns import ROW_KEY, pack_columns, let, unpack_columns
from stitchcast.llm.mcd import GroupedMcd, chi_square_quantile
from stitchcast.partitioning import prevent_broadcast
from stitchcast.scratch import materialize

_WORD = literal(r"[^\x20\x09-\x0D]+")
_SYMBOL = literal("[#*$%&|<>]")


@dataclass(frozen=True)
class QualityRules:
    """What counts as a poor document.

    It fails with under ``min_words`` words, or over ``max_repeat_pct`` percent of them in repeated
    windows. The others are compared within the groups of ``by``, on ``features``: statistics on
    scales that steady their variance, each with the least spread that it is granted. The norm rests
    on the most concentrated ``support`` of a group, and a document is rejected if a normal
    population would lie as far out with a probability under ``tail``.
    """

    min_words: int = 50
    max_repeat_pct: int = 50
    by: Sequence[str] = ("lang", "source")
    features: Sequence[tuple[str, float]] = (
        ("ln(word_chars / n_words)", 0.08),
        ("ln(1 + n_distinct_words) / ln(1 + n_words)", 0.03),
        ("asin(sqrt(n_symbols / word_chars))", 0.04),
        ("asin(sqrt(n_dup_lines / n_lines))", 0.25),
        ("asin(sqrt(n_repeat_words / n_words))", 0.25),
    )
    support: float = 0.75
    tail: float = 1e-6


_DEFAULT_RULES = QualityRules()


def _count_repeated_words() -> str:
    """How many ``words`` lie in a three-word window that occurs twice. Sorting finds the twins."""
    shifted = ", ".join(
        f"slice(words, {first}, size(words) - 2)" for first in (1, 2, 3)
    )
    is_twin = " AND ".join(
        f"sorted[at].`{word}` = sorted[at - 1].`{word}`" for word in (2, 1, 0)
    )
    places = (
        "flatten(transform(twins, at -> array(sorted[at - 1].`3`, sorted[at].`3`)))"
    )
    covered = "transform(starts, (start, at) -> least(3, get(starts, at + 1) - start))"
    count = let(
        f"aggregate({covered}, 0, (total, n) -> total + n)",
        sorted=f"sort_array(arrays_zip({shifted}, sequence(3, size(words))))",
        twins=f"filter(sequence(1, size(sorted) - 1), at -> {is_twin})",
        starts=f"sort_array({places})",
    )
    return f"IF(size(words) > 3, {count}, 0)"


def _text_statistics() -> str:
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": f"regexp_count(whole, {_SYMBOL})",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words(),
        "n_lines": "size(lines)",
        "n_distinct_words": "size(array_distinct(words))",
    }
    return let(
        f"struct({', '.join(f'bigint({count}) AS {name}' for name, count in counts.items())})",
        whole="coalesce(text, '')",
        words=f"regexp_extract_all(whole, {_WORD}, 0)",
        lines=rf"filter(split(whole, '\n'), line -> line RLIKE {_WORD})",
    )


def _keys(by: Sequence[str]) -> dict[str, str]:
    return {"row_key": ROW_KEY, "group_key": f"struct({', '.join(['0', *by])})"}


def _apply_quality_rules(documents: DataFrame, rules: QualityRules) -> DataFrame:
    counted = documents.selectExpr(
        *named(_keys(rules.by)), f"{_text_statistics()} AS counts"
    )
    too_short = f"n_words < {max(rules.min_words, 1)}"
    repetitive = f"100 * n_repeat_words > {rules.max_repeat_pct} * n_words"
    point = array_of(
        f"({feature}) / {literal(float(unit))}" for feature, unit in rules.features
    )
    points = (
        materialize(counted)
        .select("row_key", "group_key", "counts.*")
        .selectExpr("*", f"{too_short} OR {repetitive} AS base_failed")
        .selectExpr("*", f"IF(base_failed, NULL, {point}) AS point")
    )
    model = GroupedMcd(
        points.filter("NOT base_failed"), len(rules.features), rules.support
    )
    cutoff = literal(chi_square_quantile(1 - rules.tail, len(rules.features)))
    return model.with_distances(points).selectExpr(
        "* EXCEPT (point, squared_distance)",
        f"NOT base_failed AND squared_distance <= {cutoff} AS kept",
        "round(sqrt(squared_distance), 4) AS distance",
    )


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = _DEFAULT_RULES
) -> DataFrame:
    """The statistics of every whole ``text``, and the verdict on it, by ``doc_id``.

    Words are runs without ASCII white space. ``word_chars`` counts their code points, ``n_symbols``
    the characters ``#*$%&|<>``, ``n_lines`` the lines with a word, ``n_dup_lines`` those equal to
    an earlier one, and ``n_repeat_words`` the words in three-word windows that occur twice.
    ``base_failed`` tells of the fixed thresholds. The other documents get a robust ``distance``
    from their group, and are ``kept`` unless it is beyond the cutoff; a tie is kept.

    A null or empty text has no words and fails. A null language or source is a group like any
    other, and in a group of under four distinct documents none is an outlier. Every row gives one
    row, null and repeated ids included, no rows give no rows, and other columns are ignored.
    """
    return _apply_quality_rules(documents, rules).selectExpr(
        "row_key.doc_id", "* EXCEPT (row_key, group_key)"
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = _DEFAULT_RULES
) -> DataFrame:
    """The rows that :func:`judge_quality` keeps, with all their columns as they were."""
    keys = _keys(rules.by)
    rejected = _apply_quality_rules(documents, rules).filter("NOT kept").select(*keys)
    rows = pack_columns(documents, **keys)
    return unpack_columns(
        rows.join(prevent_broadcast(rejected), list(keys), "left_anti")
    )
