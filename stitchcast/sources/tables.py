"""Input table schemas and readers. Each table is a ``NAME.parquet`` file or folder in ``data_dir``."""

import re

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "shops": """
        shop_id BIGINT, shop_name STRING, home_country STRING, search_terms STRING,
        search_geo STRING, search_months INT, index_json STRING""",
    "shop_sales": """
        sale_id BIGINT, shop_id BIGINT, sold_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ,
        product STRING, category STRING, garment STRING, quantity INT, unit_price DECIMAL(12,2),
        selling_fee DECIMAL(12,2), shipping_cost DECIMAL(12,2), ship_state STRING,
        ship_country STRING""",
    "upload_files": """
        upload_id BIGINT, shop_id BIGINT, uploaded_at TIMESTAMP_NTZ, file_name STRING,
        file_bytes BINARY""",
    "sheet_rows": """
        sheet_id BIGINT, row_no INT, shop_id BIGINT, uploaded_at TIMESTAMP_NTZ, order_ref STRING,
        date_text STRING, other_date_text STRING, quantity_text STRING, price_text STRING,
        product_text STRING, category_text STRING""",
    "donor_purchases": """
        purchase_day DATE, buyer_id BIGINT, article_id BIGINT, price DOUBLE, sales_channel INT""",
    "training_runs": """
        run_id BIGINT, shop_id BIGINT, run_at TIMESTAMP_NTZ, winner STRING, n_days INT,
        horizon INT, baseline_mae DECIMAL(12,4), baseline_mape DECIMAL(8,2)""",
    "model_metrics": """
        run_id BIGINT, model_name STRING, mae DECIMAL(12,4), mape DECIMAL(8,2), r2 DECIMAL(8,4),
        settings_text STRING""",
    "stored_forecasts": """
        run_id BIGINT, model_name STRING, forecast_day DATE, days_ahead INT, units DECIMAL(10,2),
        low_units DECIMAL(10,2), high_units DECIMAL(10,2)""",
    "search_interest": """
        keyword STRING, geo STRING, interest_day DATE, score INT, is_partial BOOLEAN,
        fetched_at TIMESTAMP_NTZ""",
    "related_searches": "keyword STRING, geo STRING, related_query STRING, score INT",
    "seasonal_priors": "kind STRING, slot INT, factor DECIMAL(8,4)",
    "event_calendar": "event_day DATE, event_name STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 10_000
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(data_dir))
    # The file stream source rejects a single file path, but accepts a glob that matches it.
    pattern = f"{escaped_dir}/{{{name}.parquet}}"
    # The default maxFileAge would skip a file that is moved in a week after it was written.
    options = {"maxFilesPerTrigger": max_files_per_trigger, "maxFileAge": "36500d"}
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(pattern)
