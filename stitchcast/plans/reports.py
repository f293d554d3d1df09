"""Shop dashboard reports, read from a store after loading and training have run."""

from datetime import datetime

from pyspark.sql import DataFrame

from stitchcast.operators import planning, runs, sales_reports, series_reports
from stitchcast.operators.factor_documents import read_audit_trail, with_saved_factors
from stitchcast.operators.series import build_seasonal_profile
from stitchcast.plans.seasonality import saved_documents
from stitchcast.sources.store import Store


class Reports:
    """Reports for all shops in a store, optionally filtered by ``shop_id``."""

    def __init__(self, store: Store, shop_id: int | None = None):
        self._store = store
        self._shop_id = shop_id

    def _read(self, table: str) -> DataFrame:
        df = self._store.read(table)
        return (
            df
            if self._shop_id is None
            else df.filter(f"shop_id = {int(self._shop_id)}")
        )

    def kpis(self) -> DataFrame:
        """Return summary sales KPIs."""
        return sales_reports.summarize_sales_kpis(self._read("transactions"))

    def categories(self) -> DataFrame:
        """Rank categories by units and by revenue."""
        return sales_reports.rank_categories(self._read("transactions"))

    def history(self, limit: int = 500, offset: int = 0) -> DataFrame:
        """Return a page of the daily series, newest first."""
        return series_reports.paginate_history(
            self._read("daily_series"), limit=limit, offset=offset
        )

    def trends(self) -> DataFrame:
        """Return the peak weekday, peak month and 30-day trend."""
        return series_reports.find_trends(
            build_seasonal_profile(self._read("daily_series"))
        )

    def factors(self) -> DataFrame:
        """Return the default factors shared by all shops, with descriptions, ordered by kind."""
        return self._store.read("default_factors").orderBy("kind", "position")

    def seasonality(self) -> DataFrame:
        """Compare observed and transferred seasonality, including the calibration audit trail."""
        factor_documents = saved_documents(self._store)
        priors = self._store.read("default_factors")
        profiles = build_seasonal_profile(self._read("daily_series"))
        comparison = series_reports.compare_seasonality(
            with_saved_factors(profiles, factor_documents, priors)
        )
        return comparison.join(
            read_audit_trail(factor_documents).drop("origin"), "shop_id", "left"
        )

    def leaderboard(self) -> DataFrame:
        """Compare the latest run's models against its baseline."""
        return runs.leaderboard(
            self._read("training_runs"), self._read("model_metrics")
        )

    def run_history(self, limit: int = 10) -> DataFrame:
        """Return the most recent training runs."""
        return runs.get_recent_runs(
            self._read("training_runs"), self._read("model_metrics"), limit
        )

    def forecasts(self, models: tuple[str, ...] = (), days: int = 90) -> DataFrame:
        """Return the latest run's daily forecasts, optionally filtered to ``models``."""
        tables = map(self._read, ("training_runs", "model_metrics", "stored_forecasts"))
        return runs.list_forecasts(*tables, models or None, days)

    def forecast_totals(self) -> DataFrame:
        """Return forecast totals per model."""
        return runs.summarize_forecasts(
            self._read("training_runs"), self._read("stored_forecasts")
        )

    def timeline(self) -> DataFrame:
        """Return daily actuals followed by the winning forecast."""
        winning_forecasts = runs.get_winning_forecasts(
            *map(self._read, ("training_runs", "stored_forecasts"))
        )
        return planning.timeline(self._read("daily_series"), winning_forecasts)

    def freshness(self, as_of: datetime | None = None) -> DataFrame:
        """Return the age of the models and data at ``as_of``, which defaults to now."""
        daily_series = self._read("daily_series")
        shops = daily_series.select("shop_id").distinct()
        reference_time = as_of or datetime.now()
        return runs.check_freshness(
            shops, self._read("training_runs"), daily_series, reference_time
        )
