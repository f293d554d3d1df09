"""Infer the column layout of each uploaded file and use it to extract sales.

Layouts can differ between files, so they are represented as DataFrame rows. Cells are aggregated
into one profile per column, profiles into one layout per file, and the layouts are joined back to
the records.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stitchcast.functions import parsing
from stitchcast.functions.expressions import exprs, literal, literals, named, over
from stitchcast.operators import cleaning
from stitchcast.partitioning import salted_join, repartition_for_compute

RoleKeywords = Mapping[str, Sequence[Sequence[str]]]

# Keyword groups are tried in priority order. Each role is assigned to the leftmost column whose
# name contains a keyword from the first matching group.
ROLE_KEYWORDS: RoleKeywords = {
    "quantity": [("quantity", "cantidad", "unidades", "qty", "units")],
    "price": [("total",), ("precio", "price", "ingreso", "revenue", "monto")],
    "product": [
        ("product", "diseno", "design", "sku", "article", "nombre", "lineitem_name")
    ],
    "category": [("category", "categoria", "linea", "product_type")],
}

# Exact names, substrings and known false positives for detecting the sale date column.
DATE_NAMES = ("date", "fecha", "t_dat", "created_at", "order_date", "fecha_de_venta")
DATE_KEYWORDS = ("fecha", "date", "t_dat")
OTHER_DATE_NAMES = ("dia_semana", "dia_nombre", "dias_desde_inicio", "update_date")

# Deduplication compares these columns by their cleaned values rather than their raw text.
CLEANED_NAMES = ("fecha", "cantidad", "precio_unitario", "producto", "categoria")

_PER_FILE = over(["upload_id"])
_SALE_FIELDS = ("sold_at", "product", "category", "quantity", "unit_price", "revenue")


def _name_contains(keywords: Sequence[str]) -> str:
    return " OR ".join(
        f"contains(column_name, {literal(keyword)})" for keyword in keywords
    )


def _first_matching_column(condition: str) -> str:
    return f"min(IF({condition}, col_no, NULL)) {_PER_FILE}"


def profile_columns(records: DataFrame) -> DataFrame:
    """Return one row per file and column with its header, non-null count and date statistics.

    Empty workbook columns are dropped, since they are often artifacts of cell formatting.
    """
    group_keys = ("upload_id", "file_kind", "header_row", "data_rows", "col_no")
    aggregates = {"filled_cells": "count(value)", **cleaning.DATE_PROFILE_AGGREGATES}
    # Use an outer explode: Spark infers a filter from an inner one, splitting every record twice.
    cells = (
        records.filter("record_no >= 0")
        .selectExpr("*", "posexplode_outer(cells) AS (col_no, cell)")
        .filter("col_no IS NOT NULL AND (record_no = 0 OR cell IS NOT NULL)")
        .selectExpr(
            *group_keys,
            "IF(record_no = 0, cell, NULL) AS header_text",
            "IF(record_no > 0, cell, NULL) AS value",
        )
    )
    # Grouping by the header keeps all aggregates fixed-width, so the pass over all cells can use
    # hash aggregation. Each column's header row and data row are merged afterwards.
    partial_profiles = (
        cleaning.with_date_candidates(cells, "value")
        .groupBy(*group_keys, "header_text")
        .agg(*exprs(*named(aggregates)))
    )
    return (
        repartition_for_compute(partial_profiles, ["upload_id"])
        .groupBy(*group_keys)
        .agg(
            *exprs(*(f"max({name}) AS {name}" for name in ("header_text", *aggregates)))
        )
        .filter("file_kind = 'delimited' OR filled_cells > 0")
        .selectExpr("*", f"{parsing.column_name('header_text')} AS column_name")
    )


def with_roles(
    profiles: DataFrame, keywords: RoleKeywords = ROLE_KEYWORDS
) -> DataFrame:
    """Add an ``is_<role>`` flag per role. A column may match several, and a role may be absent."""
    flags = {}
    for role, keyword_groups in keywords.items():
        candidates = ", ".join(
            _first_matching_column(_name_contains(group)) for group in keyword_groups
        )
        flags[f"is_{role}"] = f"col_no <=> coalesce({candidates})"
    return profiles.selectExpr("*", *named(flags))


def with_date_role(profiles: DataFrame) -> DataFrame:
    """Flag each file's date column with ``is_date`` and add its date format and statistics.

    ``found_by`` records the detection method, in priority order: exact ``name``, ``substring``,
    then parseable ``values``. If the selected column starts implausibly early, the first valid
    fallback column is used instead and ``found_by`` is ``rescue``.
    """
    rank = f"""CASE
        WHEN column_name IN ({literals(DATE_NAMES)}) THEN 1
        WHEN column_name IN ({literals(OTHER_DATE_NAMES)}) THEN NULL
        WHEN {_name_contains(DATE_KEYWORDS)} THEN 2
        WHEN 2 * n_text_dates > data_rows THEN 3 END"""
    is_valid_fallback = cleaning.is_valid_date_fallback(
        "n_text_dates", "first_text_date", "data_rows"
    )
    use_fallback = f"{cleaning.is_implausible_start_date('choice.first_day')} AND stand_in IS NOT NULL"
    return (
        profiles.selectExpr(
            "*", f"{cleaning.is_serial_date_column('data_rows')} AS is_serial"
        )
        .selectExpr(
            "*",
            f"{rank} AS rank",
            "IF(is_serial, n_serial_dates, n_text_dates) AS dated_rows",
            "date(IF(is_serial, first_serial_date, first_text_date)) AS first_day",
            "date(IF(is_serial, last_serial_date, last_text_date)) AS last_day",
        )
        .selectExpr(
            "*",
            f"min(IF(rank IS NULL, NULL, struct(rank, col_no, first_day))) {_PER_FILE} AS choice",
            f"{_first_matching_column(is_valid_fallback)} AS stand_in",
        )
        .selectExpr(
            "* EXCEPT (rank, choice, stand_in)",
            f"col_no <=> IF({use_fallback}, stand_in, choice.col_no) AS is_date",
            f"IF({use_fallback}, 'rescue', elt(choice.rank, 'name', 'substring', 'values')) AS found_by",
        )
    )


def infer_file_layouts(
    records: DataFrame, keywords: RoleKeywords = ROLE_KEYWORDS
) -> DataFrame:
    """Return one row per file that has a date column, with each role's index in ``<role>_col``."""
    profiles = with_date_role(with_roles(profile_columns(records), keywords))
    uncleaned_col = f"IF(column_name IN ({literals(CLEANED_NAMES)}), NULL, col_no)"
    layouts = profiles.groupBy("upload_id").agg(
        *exprs(
            *(
                f"min(IF(is_{role}, col_no, NULL)) AS {role}_col"
                for role in ("date", *keywords)
            ),
            "bool_or(is_date AND is_serial) AS is_serial",
            "max(data_rows) AS last_record",
            f"sort_array(collect_list({uncleaned_col})) AS uncleaned_cols",
        )
    )
    return layouts.filter("date_col IS NOT NULL")


def extract_raw_sales(records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Map every file's data rows to a common schema: ``row_no`` and a ``<role>_text`` per role."""
    joined = salted_join(
        records.filter("record_no > 0"),
        layouts,
        ["upload_id"],
        position="record_no",
        span=("0", "last_record"),
        width=100_000,
    )
    return joined.selectExpr(
        "upload_id",
        "record_no - 1 AS row_no",
        "shop_id",
        "file_kind",
        *(
            f"get(cells, {role}_col) AS {role}_text"
            for role in ("date", *ROLE_KEYWORDS)
        ),
        "is_serial",
        "transform(uncleaned_cols, col_no -> get(cells, col_no)) AS uncleaned_cells",
    )


def clean_upload_rows(raw_sales: DataFrame, price_is_total: bool = False) -> DataFrame:
    """Parse and deduplicate each upload's rows, keeping those with a date and at least one unit."""
    dated_sales = cleaning.with_sold_at(raw_sales, "date_text", "is_serial")
    # Validate inside the aggregate: Spark would push a filter down and parse every row twice.
    first_valid_row = (
        "min(IF(sold_at IS NOT NULL AND quantity >= 1, row_no, NULL)) AS row_no"
    )
    return (
        cleaning.with_clean_values(dated_sales, price_is_total)
        .groupBy("upload_id", "shop_id", *_SALE_FIELDS, "uncleaned_cells")
        .agg(*exprs(first_valid_row))
        .filter("row_no IS NOT NULL")
        .selectExpr(
            "shop_id",
            "upload_id",
            "row_no",
            f"{cleaning.sale_code()} AS sale_code",
            "date(sold_at) AS sale_day",
            *_SALE_FIELDS,
        )
    )


def validate_files(records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return one row per upload with its ``status`` and a failure ``reason`` unless it is ``ok``."""
    files = records.filter("record_no IS NULL OR record_no = 0")
    status = """CASE WHEN file_kind = 'other' THEN 'unsupported'
                     WHEN reason IS NOT NULL THEN 'unreadable'
                     WHEN date_col IS NULL THEN 'no_date'
                     ELSE 'ok' END"""
    return files.join(layouts, "upload_id", "left").selectExpr(
        "upload_id",
        "shop_id",
        "uploaded_at",
        "file_name",
        f"{status} AS status",
        "coalesce(reason, IF(date_col IS NULL, 'no column holds dates', NULL)) AS reason",
        "data_rows",
    )


def summarize_files(files: DataFrame, sales: DataFrame) -> DataFrame:
    """Add sales statistics to validated files, marking valid files without sales as ``empty``."""
    sales_stats = sales.groupBy("upload_id").agg(
        *exprs(
            "count(*) AS clean_rows",
            "min(sale_day) AS first_day",
            "max(sale_day) AS last_day",
            "datediff(max(sale_day), min(sale_day)) + 1 AS series_days",
            "sum(quantity) AS units",
            "sum(revenue) AS revenue",
        )
    )
    is_empty = "status = 'ok' AND clean_rows IS NULL"
    return files.join(sales_stats, "upload_id", "left").selectExpr(
        "upload_id",
        "shop_id",
        "uploaded_at",
        "file_name",
        f"IF({is_empty}, 'empty', status) AS status",
        f"IF({is_empty}, 'no row has both a date and a quantity', reason) AS reason",
        "IF(clean_rows IS NULL, NULL, bigint(data_rows)) AS raw_rows",
        *sales_stats.columns[1:],
    )
