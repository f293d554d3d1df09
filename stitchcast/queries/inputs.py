"""Views of the input tables shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from stitchcast.operators.calibration import donor_series
from stitchcast.operators.factor_documents import with_saved_factors
from stitchcast.operators.ledger import deduplicate_sales
from stitchcast.operators.runs import get_winning_forecasts
from stitchcast.operators.series import (
    aggregate_daily_units,
    build_seasonal_profile,
    with_shop_span,
)
from stitchcast.scratch import new_scratch_path
from stitchcast.settings import SHOP_CATEGORY
from stitchcast.sources.store import Store
from stitchcast.sources.tables import read_table


class Inputs:
    """Reader for the input tables in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def __getitem__(self, table: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, table)

    def sales(self, *columns: str) -> DataFrame:
        """Return deduplicated sales with the given ledger columns."""
        return deduplicate_sales(self["shop_sales"], *columns)

    def daily(self) -> DataFrame:
        """Return daily units per shop, omitting days without sales."""
        return aggregate_daily_units(self.sales())

    def category_profiles(self) -> DataFrame:
        """Return the seasonal profile per shop and category, through the shop's last sale date."""
        daily = with_shop_span(
            aggregate_daily_units(self.sales("category"), SHOP_CATEGORY)
        )
        return build_seasonal_profile(daily, SHOP_CATEGORY, end="shop_last_day")

    def with_shop_factors(self, series: DataFrame) -> DataFrame:
        """Add the shop's saved seasonal factors to each series, falling back to the defaults."""
        return with_saved_factors(series, self["shops"], self["seasonal_priors"])

    def donor(self) -> DataFrame:
        """Return the donor dataset's daily totals."""
        return donor_series(self["donor_purchases"])

    def winning(self) -> DataFrame:
        """Return each shop's winning forecast."""
        return get_winning_forecasts(self["training_runs"], self["stored_forecasts"])


def open_store(spark: SparkSession, store_dir: str | None) -> Store:
    """Open the store at ``store_dir``, or a new one in the shared scratch directory."""
    return Store(spark, store_dir or new_scratch_path(spark, "store"))


def resolve_run_id(store_dir: str | None, run_id: int | None) -> int:
    """Return the training run ID, defaulting to 1.

    Completed runs are skipped, so ``run_id`` is required when ``store_dir`` is set.
    """
    if store_dir and run_id is None:
        raise ValueError("A run_id is needed along with store_dir.")
    return 1 if run_id is None else run_id
