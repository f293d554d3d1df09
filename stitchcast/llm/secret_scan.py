"""Detect and mask credentials in text using only built-in Spark functions.

Each rule's pattern is converted to a trigram query and looked up in an index, so the regex runs
only on candidate documents. A rule with no required trigrams runs on every document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stitchcast.functions.expressions import literal
from stitchcast.llm.columns import ROW_KEY, TEXT, pack_columns, let, unpack_columns
from stitchcast.llm.trigrams import search, build_trigram_index, build_trigram_query
from stitchcast.partitioning import prevent_broadcast


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret, as a Java regex that cannot match the empty string.

    ``group`` is the capture group holding the secret and must extend to the end of the match.
    Secrets shorter than ``min_chars`` characters are ignored. The reported span covers only the
    secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    whole_match: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", min_chars=16),
    SecretRule("hex", "[0-9a-f]{32,}"),
)

# Match a private key through its END line, including any escapes, indentation or headers. If that
# line is missing, match the base64 lines that follow. Possessive quantifiers keep both linear.
_KEY_LABEL = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_COMPLETE_KEY = rf"(?:[^-]++|-(?!----))*+-----END {_KEY_LABEL}"
_TRUNCATED_KEY = r"(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]{20,}+)*+[A-Za-z0-9+/=\r\n]*"

# Documented formats of common credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key", f"-----BEGIN {_KEY_LABEL}(?:{_COMPLETE_KEY}|{_TRUNCATED_KEY})"
    ),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "bearer", r"(?i)\bbearer +([A-Za-z0-9._~+/-]+=*)", group=1, min_chars=24
    ),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/:@]+)(?=@)", group=1),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
)

RULES = BASE_RULES + FORMAT_RULES


def _prefix_scan(values: str, combine: str) -> str:
    """Build SQL for an array prefix scan by recursive doubling; appending would be quadratic."""
    previous = "so_far[at - shiftleft(1, level)]"
    step = f"IF(at < shiftleft(1, level), value, {combine.format('value', previous)})"
    levels = "sequence(0, int(log2(greatest(size(items), 1))))"
    scan_pass = f"transform(so_far, (value, at) -> {step})"
    return let(
        f"aggregate({levels}, items, (so_far, level) -> {scan_pass})", items=values
    )


def _match_spans(rule: SecretRule, rank: int, is_candidate: str) -> str:
    """Build SQL for a rule's spans, deriving offsets from the lengths of matches and gaps."""
    pattern = literal(rule.pattern)
    kind = literal(rule.kind)
    deltas = "transform(matches, (found, at) -> length(gaps[at]) + length(found))"
    targets = "matches" if rule.whole_match else "secrets"
    span = f"struct(end - length({targets}[at]) AS start, {rank} AS rank, end, {kind} AS kind)"
    spans = let(
        f"transform(ends, (end, at) -> IF(length(secrets[at]) >= {rule.min_chars}, {span}, NULL))",
        gaps=f"split(text, {pattern})",
        matches=f"regexp_extract_all(text, {pattern}, 0)",
        secrets=(
            f"regexp_extract_all(text, {pattern}, {rule.group})"
            if rule.group
            else "matches"
        ),
        ends=_prefix_scan(deltas, "{} + {}"),
    )
    valid_spans = f"filter({spans}, span -> span IS NOT NULL)"
    return f"IF({is_candidate} AND text RLIKE {pattern}, {valid_spans}, array())"


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    *,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add a ``spans`` column with the (``kind``, ``start``, ``end``) of every secret in ``text``.

    Matches are leftmost and do not overlap within a kind. Offsets are zero-based code points with
    an exclusive end. Spans are sorted by start, then by rule order. ``index`` is an optional
    precomputed trigram index of these documents.

    Null or empty text has no spans. Each input row produces one output row, including rows with
    null or duplicate ids, and empty input produces empty output. Other columns are preserved,
    except that an existing ``spans`` column is replaced.
    """
    if not rules:
        raise ValueError("At least one rule is needed.")
    queries = {
        f"may_match_{rank}": build_trigram_query(rule.pattern)
        for rank, rule in enumerate(rules)
    }
    prefilters = {name: query for name, query in queries.items() if query.terms}
    packed_df = pack_columns(documents, row_key=ROW_KEY)
    if prefilters:
        candidates_df = search(
            build_trigram_index(documents) if index is None else index, prefilters
        )
        packed_df = packed_df.join(prevent_broadcast(candidates_df), "row_key", "left")

    # Use IS TRUE because a null flag would not short-circuit the regex evaluation.
    rule_spans = [
        _match_spans(rule, rank, f"{name} IS TRUE" if name in prefilters else "true")
        for rank, (rule, name) in enumerate(zip(rules, queries, strict=True))
    ]
    sorted_spans = f"sort_array(concat({', '.join(rule_spans)}))"
    spans = f"transform({sorted_spans}, s -> struct(s.kind AS kind, s.start AS start, s.end AS end))"
    return unpack_columns(packed_df.selectExpr("*", "given.text AS text"), spans=spans)


def mask_secrets(scanned_df: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Mask the ``spans`` from :func:`find_secrets` in ``text``, merging overlapping spans.

    Texts without spans, including nulls, and all other columns are unchanged.
    """

    # UTF-32 is fixed-width, so code point offsets map to byte offsets and a slice costs only its
    # own length. Prepend a byte-order mark so the decoder does not strip one from the text.
    def slice_text(start: str, end: str) -> str:
        byte_slice = f"substr(wide, 4 * ({start}) + 1, 4 * ({end} - {start}))"
        return f"decode(concat(X'0000FEFF', {byte_slice}), 'UTF-32')"

    masked = f"concat({slice_text('covered[at]', 'span.start')}, {literal(mask)})"
    parts = (
        f"transform(spans, (span, at) -> IF(span.start < covered[at], '', {masked}))"
    )
    suffix = slice_text("covered[size(spans)]", "int(length(wide) / 4)")
    masked_text = let(
        f"concat(array_join({parts}, ''), {suffix})",
        wide=f"encode({TEXT}, 'UTF-32')",
        covered=_prefix_scan("concat(array(0), spans.end)", "greatest({}, {})"),
    )
    packed_df = pack_columns(scanned_df, text="text", spans="spans")
    return unpack_columns(packed_df, text=f"IF(size(spans) > 0, {masked_text}, text)")
