"""Web search interest for the keywords that shops track."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from stitchcast.functions.expressions import exprs, literal, literals
from stitchcast.functions.parsing import strip
from stitchcast.partitioning import top_n_per_key

PERIOD_MONTHS = (1, 3, 12)
DEFAULT_MONTHS = 3
DEFAULT_GEO = "MX"
MAX_KEYWORDS = 5

_KEYWORD_GEO = ("keyword", "geo")
_SHOP_SALT_BUCKETS = 256


def unpivot_interest(export: DataFrame, geo: str, fetched_at: datetime) -> DataFrame:
    """Unpivot an export with ``date`` and one column per keyword into ``search_interest`` rows."""
    keywords = [
        column for column in export.columns if column not in ("date", "isPartial")
    ]
    is_partial = "isPartial" if "isPartial" in export.columns else "false"
    stack_args = ", ".join(
        f"{literal(keyword)}, try_cast(`{keyword.replace('`', '``')}` AS INT)"
        for keyword in keywords
    )
    return export.selectExpr(
        f"stack({len(keywords)}, {stack_args}) AS (keyword, score)",
        f"{literal(geo)} AS geo",
        "CAST(date AS DATE) AS interest_day",
        f"boolean({is_partial}) AS is_partial",
        f"{literal(fetched_at)} AS fetched_at",
    )


def _period_start_expr(as_of: date, months: str | int) -> str:
    return f"add_months({literal(as_of)}, -{months})"


def _get_latest_scores(interest: DataFrame, as_of: date, months: int) -> DataFrame:
    """Return the most recently fetched score per keyword, country and day, even if it is null."""
    in_period = (
        f"interest_day BETWEEN {_period_start_expr(as_of, months)} AND {literal(as_of)}"
    )
    grouped = interest.filter(in_period).groupBy(*_KEYWORD_GEO, "interest_day")
    return grouped.agg(*exprs("max_by(score, fetched_at) AS score"))


def explode_shop_keywords(shops: DataFrame) -> DataFrame:
    """Return one row per shop and keyword, with the country and lookback period in months."""
    raw_terms = f"slice(split(search_terms, ','), 1, {MAX_KEYWORDS})"
    keywords = f"array_remove(array_distinct(transform({raw_terms}, piece -> {strip('piece')})), '')"
    is_supported_period = f"search_months IN ({literals(PERIOD_MONTHS)})"
    return shops.selectExpr(
        "shop_id",
        f"explode({keywords}) AS keyword",
        f"coalesce(search_geo, '{DEFAULT_GEO}') AS geo",
        f"IF({is_supported_period}, search_months, {DEFAULT_MONTHS}) AS months",
    )


def get_interest_by_shop(
    shops: DataFrame, interest: DataFrame, as_of: date
) -> DataFrame:
    """Return daily scores for each shop's keywords, country and lookback period.

    Each keyword's year of scores is collected into one row, making the join one-to-many. To avoid
    skew from popular keywords, the join key is salted by shop, and scores are replicated only to
    salt buckets with a shop tracking that keyword.
    """
    shop_keywords = explode_shop_keywords(shops).selectExpr(
        "*",
        f"{_period_start_expr(as_of, 'months')} AS since",
        f"pmod(xxhash64(shop_id), {_SHOP_SALT_BUCKETS}) AS salt",
    )
    keyword_salts = shop_keywords.groupBy(*_KEYWORD_GEO).agg(
        *exprs("collect_set(salt) AS salts")
    )
    salted_scores = (
        _get_latest_scores(interest, as_of, max(PERIOD_MONTHS))
        .repartition(*_KEYWORD_GEO)
        .groupBy(*_KEYWORD_GEO)
        .agg(*exprs("collect_list(struct(interest_day, score)) AS days"))
        .join(keyword_salts, list(_KEYWORD_GEO))
        .selectExpr(*_KEYWORD_GEO, "days", "explode(salts) AS salt")
    )
    return (
        shop_keywords.join(salted_scores, [*_KEYWORD_GEO, "salt"])
        .selectExpr("shop_id", *_KEYWORD_GEO, "since", "inline(days)")
        .filter("interest_day >= since")
        .selectExpr("shop_id", "keyword", "interest_day", "geo", "score")
    )


def summarize_interest(
    interest: DataFrame, as_of: date, periods: Sequence[int] = PERIOD_MONTHS
) -> DataFrame:
    """Return the mean, min and max non-null score per keyword, country and lookback period."""
    return (
        _get_latest_scores(interest, as_of, max(periods))
        .filter("score IS NOT NULL")
        .selectExpr("*", f"explode(array({literals(periods)})) AS months")
        .filter(f"interest_day >= {_period_start_expr(as_of, 'months')}")
        .groupBy(*_KEYWORD_GEO, "months")
        .agg(
            *exprs(
                "count(*) AS n_days",
                "avg(score) AS mean_score",
                "max(score) AS max_score",
                "min(score) AS min_score",
            )
        )
    )


def get_top_related_searches(related_searches: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the highest-scoring distinct related searches for each keyword and country."""
    max_scores = (
        related_searches.filter("related_query IS NOT NULL AND score IS NOT NULL")
        .groupBy(*_KEYWORD_GEO, "related_query")
        .agg(*exprs("max(score) AS score"))
    )
    return top_n_per_key(
        max_scores, _KEYWORD_GEO, "score DESC, related_query", top_n
    ).selectExpr(*_KEYWORD_GEO, "position", "related_query", "score")
