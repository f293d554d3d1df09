"""Export sales history to CSV files and SQL tables."""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stitchcast.functions.expressions import literal
from stitchcast.operators.ledger import deduplicate_sales, with_revenue
from stitchcast.operators.sales_reports import list_transactions
from stitchcast.operators.series import build_daily_series
from stitchcast.scratch import materialize
from stitchcast.session import run_concurrently
from stitchcast.sources.catalog import TableExistsError, write_named_table
from stitchcast.sources.csv_files import read_csv, write_csv

_TRANSACTIONS_SCHEMA = {
    "sale_id": "BIGINT",
    "shop_id": "BIGINT",
    "position": "BIGINT",
    "sold_at": "TIMESTAMP_NTZ",
    "product": "STRING",
    "category": "STRING",
    "quantity": "BIGINT",
    "unit_price": "DECIMAL(12,2)",
    "revenue": "DECIMAL(38,2)",
}
_DAILY_SERIES_SCHEMA = {
    "shop_id": "BIGINT",
    "sale_day": "DATE",
    "units": "BIGINT",
    "revenue": "DECIMAL(38,2)",
    "n_sales": "BIGINT",
    "n_products": "BIGINT",
    "cum_revenue": "DECIMAL(38,2)",
    "weekday": "INT",
    "day_name": "STRING",
    "is_weekend": "INT",
    "iso_week": "INT",
    "month": "INT",
    "year": "INT",
}

_LEDGER_TOTALS_SQL = """
    SELECT count(*) AS rows_stored,
           count(DISTINCT shop_id) AS shops_stored,
           coalesce(sum(quantity), 0) AS quantity_stored
    FROM {stored}"""


class HistoryExport(NamedTuple):
    """The transactions and daily series of a sales history export."""

    transactions: DataFrame
    daily_series: DataFrame


def export_history(ledger: DataFrame, export_dir: str) -> None:
    """Write all sales, numbered newest first per shop, and the daily series as CSV."""
    detail_columns = ("sold_at", "product", "category", "unit_price")
    sales = with_revenue(list_transactions(deduplicate_sales(ledger, *detail_columns)))
    daily_series = build_daily_series(sales)
    run_concurrently(
        ledger.sparkSession,
        partial(
            write_csv,
            sales.selectExpr(*_TRANSACTIONS_SCHEMA),
            f"{export_dir}/transactions",
        ),
        partial(
            write_csv,
            daily_series.selectExpr(*_DAILY_SERIES_SCHEMA),
            f"{export_dir}/daily_series",
        ),
    )


def read_history(spark: SparkSession, export_dir: str) -> HistoryExport:
    """Read a sales history export using its declared schemas."""

    def read_table(name: str, column_types: dict[str, str]) -> DataFrame:
        schema = ", ".join(
            f"{column} {data_type}" for column, data_type in column_types.items()
        )
        return read_csv(spark, f"{export_dir}/{name}", schema)

    return HistoryExport(
        read_table("transactions", _TRANSACTIONS_SCHEMA),
        read_table("daily_series", _DAILY_SERIES_SCHEMA),
    )


def load_ledger_table(
    writes: Sequence[tuple[str, DataFrame]], table_name: str, location: str
) -> DataFrame:
    """Apply (mode, ledger rows) writes to a named table in order and return a report row for each.

    A write rejected because the table exists changes nothing and does not stop subsequent writes.
    """
    reports = []
    for write_no, (mode, df) in enumerate(writes, start=1):
        spark = df.sparkSession
        try:
            is_rejected, rows_written = False, write_named_table(
                df, table_name, location, mode
            )
        except TableExistsError:
            is_rejected, rows_written = True, 0
        totals = materialize(
            spark.sql(_LEDGER_TOTALS_SQL, stored=spark.table(table_name))
        )
        reports.append(
            totals.selectExpr(
                f"{write_no} AS write_no",
                f"{literal(mode)} AS write_mode",
                f"{is_rejected} AS refused",
                f"bigint({rows_written}) AS rows_written",
                "*",
            )
        )
    return reduce(DataFrame.unionByName, reports)
