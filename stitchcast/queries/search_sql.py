"""DuckDB SQL equivalents of the queries in :mod:`stitchcast.queries.search`."""

from stitchcast.queries.sheets_sql import stripped

_LATEST_SCORES = """
fetched AS (
    SELECT * FROM search_interest
    QUALIFY row_number()
        OVER (PARTITION BY keyword, geo, interest_day ORDER BY fetched_at DESC) = 1)"""

_IN_PERIOD = (
    "interest_day BETWEEN DATE '2025-12-24' - to_months(months) AND DATE '2025-12-24'"
)

INTEREST_OVER_TIME = f"""
WITH {_LATEST_SCORES},
watches AS (
    SELECT DISTINCT shop_id, {stripped("piece")} AS keyword, coalesce(search_geo, 'MX') AS geo,
           if(search_months IN (1, 3, 12), search_months, 3) AS months
    FROM (SELECT *, unnest(string_split(search_terms, ',')[1:5]) AS piece FROM shops))
SELECT shop_id, keyword, interest_day, geo, score
FROM watches JOIN fetched USING (keyword, geo) WHERE keyword != '' AND {_IN_PERIOD}"""

INTEREST_SUMMARY = f"""
WITH {_LATEST_SCORES}
SELECT keyword, geo, months, count(*) AS n_days, avg(score) AS mean_score, max(score) AS max_score,
       min(score) AS min_score
FROM (SELECT *, unnest([1, 3, 12]) AS months FROM fetched)
WHERE score IS NOT NULL AND {_IN_PERIOD} GROUP BY ALL"""

TOP_RELATED_SEARCHES = """
SELECT keyword, geo,
       row_number() OVER (PARTITION BY keyword, geo ORDER BY score DESC, related_query)::INT
           AS position,
       related_query, score
FROM (SELECT keyword, geo, related_query, max(score) AS score FROM related_searches
      WHERE related_query IS NOT NULL AND score IS NOT NULL GROUP BY ALL)
QUALIFY position <= 5"""
