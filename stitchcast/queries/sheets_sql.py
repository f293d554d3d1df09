"""DuckDB SQL equivalents of the queries in :mod:`stitchcast.queries.sheets`."""

_WHITESPACE_PATTERN = r"[\pZ\t\n\v\f\r\x{85}]+"
_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)"
_DATE_PATTERN = (
    r"(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|\d\d?-\d\d?-\d{4})([ T]\d\d:\d\d(:\d\d)?)?"
)


def stripped(text: str) -> str:
    """Return a SQL expression that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def _valid_timestamp_sql(timestamp: str) -> str:
    return f"CASE WHEN year({timestamp}) BETWEEN 1678 AND 2261 THEN {timestamp} END"


def _parse_date_sql(text: str) -> str:
    def strptime_sql(date_format: str) -> str:
        formats = [
            date_format + time_format for time_format in ("", " %H:%M", " %H:%M:%S")
        ]
        return f"try_strptime(translate({text}, 'T/', ' -'), {formats})"

    timestamp = rf"if(regexp_matches({text}, '^\d{{4}}'), {strptime_sql('%Y-%m-%d')}, {strptime_sql('%d-%m-%Y')})"
    return f"CASE WHEN regexp_full_match({text}, '{_DATE_PATTERN}') THEN {_valid_timestamp_sql(timestamp)} END"


def _parse_number_sql(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '{_DECIMAL_PATTERN}([eE][+-]?\d+)?')
        AND abs(try_cast({text} AS DOUBLE)) < 1e9 THEN try_cast({text} AS DECIMAL(30,18)) END"""


_PARSED_ROWS = rf"""
read AS (
    SELECT *, {stripped("date_text")} AS date_cell, {stripped("other_date_text")} AS other_cell,
           {_parse_date_sql("date_cell")} AS text_date, {_parse_date_sql("other_cell")} AS other_date,
           CASE WHEN regexp_full_match(date_cell, '{_DECIMAL_PATTERN}')
                THEN try_cast(date_cell AS DOUBLE) END AS days,
           {_valid_timestamp_sql("try(TIMESTAMP '1899-12-30' + to_seconds(round(days * 86400)))")}
               AS serial_date,
           coalesce(trunc({_parse_number_sql(stripped("quantity_text"))}), 1)::BIGINT AS quantity,
           coalesce(round({_parse_number_sql(stripped("price_text"))}, 2), 0)::DECIMAL(12,2) AS unit_price,
           (quantity * unit_price)::DECIMAL(38,2) AS revenue,
           coalesce({stripped("product_text")}, 'general') AS product,
           if(category_text IS NULL, 'General', coalesce(array_to_string(
               [upper(run[1]) || lower(run[2:])
                FOR run IN regexp_extract_all({stripped("category_text")}, '\pL+|\PL+')], ''), ''))
               AS category,
           min(row_no) OVER (PARTITION BY sheet_id, order_ref, date_text, other_date_text,
               quantity_text, price_text, product_text, category_text) AS first_copy
    FROM sheet_rows),
sheets AS (
    SELECT sheet_id, 2 * count(days) > count(*) AND median(days) > 40000 AS is_serial,
           CASE WHEN year(if(is_serial, min(serial_date), min(text_date))) < 2000
                 AND 2 * count(other_date) > count(*) AND year(min(other_date)) >= 2020 THEN 'other'
                WHEN is_serial THEN 'serial' ELSE 'text' END AS date_source
    FROM read GROUP BY sheet_id),
judged AS (
    SELECT *, CASE date_source WHEN 'other' THEN other_date WHEN 'serial' THEN serial_date
                               ELSE text_date END AS sold_at,
           CASE WHEN sold_at IS NULL THEN 'bad_date' WHEN quantity < 1 THEN 'bad_quantity'
                WHEN row_no > first_copy THEN 'duplicate' END AS reason
    FROM read JOIN sheets USING (sheet_id))"""

PARSE_SHEET_DATES = (
    f"WITH {_PARSED_ROWS} SELECT sheet_id, row_no, sold_at, date_source FROM judged"
)

CLEAN_SHEET_VALUES = f"""
WITH {_PARSED_ROWS}
SELECT sheet_id, row_no, quantity, unit_price, revenue, product, category
FROM read WHERE quantity >= 1"""

SHEET_SALES_WITH_IDS = f"""
WITH {_PARSED_ROWS}
SELECT sheet_id, row_no, shop_id,
       md5(concat_ws('_', strftime(sold_at, '%Y-%m-%d %H:%M:%S'), product, quantity, row_no))[:12]
           AS sale_code,
       sold_at, product, category, quantity, unit_price, revenue
FROM judged WHERE reason IS NULL"""

SHEET_QUARANTINE = f"""
WITH {_PARSED_ROWS}
SELECT sheet_id, row_no, shop_id, reason,
       CASE WHEN reason = 'duplicate' THEN first_copy END AS duplicate_of, date_text, quantity_text
FROM judged WHERE reason IS NOT NULL"""

SHEET_REJECTION_COUNTS = f"""
WITH {_PARSED_ROWS}
SELECT sheet_id, reason, count(*) AS n_rows FROM judged WHERE reason IS NOT NULL GROUP BY ALL"""

REPLACE_SHOP_SNAPSHOTS = f"""
WITH {_PARSED_ROWS}
SELECT shop_id, sheet_id, count(*) AS stored_rows, sum(quantity)::BIGINT AS units,
       sum(revenue) AS revenue, min(sold_at)::DATE AS first_day, max(sold_at)::DATE AS last_day,
       count(*) OVER (PARTITION BY shop_id) - 1 AS replaced_sheets
FROM judged WHERE reason IS NULL GROUP BY shop_id, sheet_id
QUALIFY row_number() OVER (PARTITION BY shop_id ORDER BY max(uploaded_at) DESC, sheet_id DESC) = 1
"""
