"""Build a trigram index of texts and derive Boolean trigram queries from regular expressions.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are three bytes of
the lowercased text, so one index serves both case-sensitive and case-insensitive rules.
"""

import re
import warnings
from collections.abc import Iterable, Mapping
from re import _parser
from typing import NamedTuple

from pyspark.sql import DataFrame

from stitchcast.functions.expressions import exprs, named
from stitchcast.llm.columns import ROW_KEY

_BYTES_PER_CHUNK = 1 << 16
_MAX_CHOICES = 8


def _binary_literal(trigram: str) -> str:
    return f"X'{trigram.encode().hex()}'"


class TrigramQuery(NamedTuple):
    """An ``AND`` or ``OR`` of trigrams and subqueries. A query with no terms matches every text."""

    operator: str = "AND"
    terms: frozenset = frozenset()

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        nested = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*nested)

    def condition(self, trigrams_col: str) -> str:
        """Build a SQL predicate that evaluates the query against an array of a text's trigrams."""
        predicates = sorted(
            (
                f"array_contains({trigrams_col}, {_binary_literal(term)})"
                if isinstance(term, str)
                else term.condition(trigrams_col)
            )
            for term in self.terms
        )
        return f"({f' {self.operator} '.join(predicates) or 'true'})"


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery("AND", frozenset(query for query in queries if query.terms))


def _any_of(queries: list[TrigramQuery]) -> TrigramQuery:
    return (
        TrigramQuery("OR", frozenset(queries))
        if all(query.terms for query in queries)
        else TrigramQuery()
    )


def _expand_char_class(items: list[tuple]) -> set[str]:
    """Return the lowercased characters of a small printable ASCII class, otherwise an empty set."""
    codes = set()
    for opcode, value in items:
        if opcode is _parser.LITERAL:
            codes.add(value)
        elif opcode is _parser.RANGE:
            codes.update(range(value[0], value[1] + 1)[:128])
        else:
            codes.add(0)
    if ord("[") in codes and len(items) > 1:
        raise re.error("Java reads a bracket within a class as another class")
    chars = {chr(code).lower() for code in codes}
    is_expandable = len(chars) <= _MAX_CHOICES and all(
        0x20 <= code < 0x7F for code in codes
    )
    return chars if is_expandable else set()


def _analyze_regex(
    items: Iterable[tuple], suffixes: set[str]
) -> tuple[TrigramQuery, set[str]]:
    """Return the trigram query for parsed regex items and the possible suffixes of a match.

    ``suffixes`` holds the strings of up to two characters that can precede the items. A shorter
    suffix carries less information, and "" means the preceding text is unknown.
    """
    queries = []
    for opcode, value in items:
        if opcode in (_parser.LITERAL, _parser.IN):
            chars = _expand_char_class(
                value if opcode is _parser.IN else [(opcode, value)]
            )
            ngrams = {suffix + char for suffix in suffixes for char in chars}
            ngrams = ngrams if len(ngrams) <= 2 * _MAX_CHOICES else chars
            if all(len(ngram) == 3 for ngram in ngrams):
                queries.append(TrigramQuery("OR", frozenset(ngrams)))
            suffixes = {ngram[-2:] for ngram in ngrams} or {""}
        elif opcode is _parser.SUBPATTERN:
            query, suffixes = _analyze_regex(value[-1], suffixes)
            queries.append(query)
        elif opcode is _parser.BRANCH:
            branches = [_analyze_regex(branch, suffixes) for branch in value[1]]
            queries.append(_any_of([query for query, _ in branches]))
            suffixes = set().union(
                *(branch_suffixes for _, branch_suffixes in branches)
            )
        elif opcode in (
            _parser.MAX_REPEAT,
            _parser.MIN_REPEAT,
            _parser.POSSESSIVE_REPEAT,
        ):
            min_repeats, max_repeats, body = value
            query, suffixes = _analyze_regex(list(body) * min(min_repeats, 3), suffixes)
            queries.append(query)
            for _ in range(min(max_repeats - min_repeats, 2)):
                suffixes = suffixes | _analyze_regex(body, suffixes)[1]
        elif opcode not in (_parser.AT, _parser.ASSERT, _parser.ASSERT_NOT):
            suffixes = {""}
    return _all_of(queries), suffixes


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query satisfied by every text that contains a match of the pattern.

    The query has no terms if no trigram is required or if the pattern uses Java-only syntax.
    """
    try:
        with warnings.catch_warnings(action="error"):
            return _analyze_regex(_parser.parse(pattern), {""})[0]
    except (re.error, FutureWarning):
        return TrigramQuery()


def build_trigram_index(documents: DataFrame) -> DataFrame:
    """Build an inverted index with one posting per distinct ``trigram`` and document ``row_key``.

    When searched directly, Spark pushes down the trigram filter and builds only the matching
    postings. Save it with :func:`write_index` to search the same documents repeatedly.
    """
    chunk_starts = f"sequence(1, greatest(length(folded), 1), {_BYTES_PER_CHUNK})"
    return (
        documents.selectExpr(f"{ROW_KEY} AS row_key", "binary(lower(text)) AS folded")
        .selectExpr("*", f"explode({chunk_starts}) AS start")
        .selectExpr(
            "row_key", f"substr(folded, start, {_BYTES_PER_CHUNK + 2}) AS chunk"
        )
        .selectExpr(
            "*",
            "explode(IF(length(chunk) > 2, sequence(1, length(chunk) - 2), NULL)) at",
        )
        .selectExpr("substr(chunk, at, 3) AS trigram", "row_key")
        .distinct()
    )


def write_index(index: DataFrame, path: str) -> None:
    """Write postings to a new directory, range-partitioned by trigram for file skipping."""
    sort_keys = ("trigram", "row_key")
    index.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys).write.parquet(
        path
    )


def search(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return the ``row_key`` of each document matching any query, with a flag column per query.

    Postings are intersected per document, so a trigram found in every text is not a hot key.
    """
    trigrams = sorted(set().union(*(query.trigrams() for query in queries.values())))
    flags = {name: query.condition("found") for name, query in queries.items()}
    return (
        index.filter(f"trigram IN ({', '.join(map(_binary_literal, trigrams))})")
        .groupBy("row_key")
        .agg(*exprs("collect_list(trigram) AS found"))
        .selectExpr("row_key", *named(flags))
        .filter(" OR ".join(flags))
    )
