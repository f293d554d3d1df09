"""Refresh stale forecasts with seasonal-transfer forecasts between training runs.

Tables: ``current_forecasts`` (one forecast per shop) and ``adopted_runs`` (their source runs).
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, xxhash64

from stitchcast.functions.dates import whole_days_since
from stitchcast.functions.expressions import literal
from stitchcast.models.transfer import forecast_by_transfer
from stitchcast.operators.factor_documents import with_saved_factors
from stitchcast.operators.runs import (
    STALE_AFTER_DAYS,
    latest_runs,
    get_winning_forecasts,
)
from stitchcast.scratch import materialize
from stitchcast.settings import SHOP
from stitchcast.sources.store import Store

_TABLE = "current_forecasts"
_VOLUME_COLUMNS = ("units", "low_units", "high_units")


def _compute_forecast_checksums(forecasts: DataFrame) -> DataFrame:
    """Compute a checksum of each shop's forecast rows for change detection."""
    return forecasts.groupBy(*SHOP).agg(
        bit_xor(xxhash64(*forecasts.columns)).alias("digest")
    )


def promote_winning_forecasts(
    store: Store, runs: DataFrame, forecasts: DataFrame
) -> None:
    """Promote each shop's winning forecast to current, unless it has already been promoted.

    If a shop's latest run has no winning forecast, its current forecast is removed.
    """
    winning_forecasts = materialize(
        get_winning_forecasts(runs, forecasts).selectExpr(
            "shop_id",
            "forecast_day",
            "'kept' AS source",
            "run_id",
            *(f"double({name}) AS {name}" for name in _VOLUME_COLUMNS),
            "run_at AS issued_at",
        )
    )
    candidate_runs = (
        latest_runs(runs)
        .select("shop_id", "run_id")
        .join(_compute_forecast_checksums(winning_forecasts), "shop_id", "left")
    )
    changed_runs = candidate_runs.exceptAll(
        store.read("adopted_runs", like=candidate_runs)
    )
    with store.batch() as batch:
        promoted_runs = batch.upsert("adopted_runs", changed_runs, SHOP)
        batch.upsert(
            _TABLE,
            winning_forecasts.join(promoted_runs, "shop_id", "left_semi"),
            SHOP,
            renewed=promoted_runs,
        )


def get_fresh_forecasts(
    store: Store, as_of: datetime, max_age_days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Return the current forecasts that are at most ``max_age_days`` whole days old."""
    return store.read(_TABLE).filter(
        f"{whole_days_since('issued_at', as_of)} <= {max_age_days}"
    )


def refresh_forecasts(
    store: Store,
    profiles: DataFrame,
    factor_documents: DataFrame,
    priors: DataFrame,
    *,
    as_of: datetime,
    max_age_days: int = STALE_AFTER_DAYS,
) -> None:
    """Upsert a seasonal-transfer forecast for each profiled shop without a fresh winning forecast.

    Only shops whose forecast changes are written.
    """
    fresh_winners = get_fresh_forecasts(store, as_of, max_age_days).filter(
        "source = 'kept'"
    )
    fresh_shops = fresh_winners.select("shop_id").distinct()
    stale_shops = with_saved_factors(
        profiles.join(fresh_shops, "shop_id", "left_anti"), factor_documents, priors
    )
    forecasts = forecast_by_transfer(stale_shops).selectExpr(
        "shop_id",
        "forecast_day",
        "'refreshed' AS source",
        "CAST(NULL AS BIGINT) AS run_id",
        *_VOLUME_COLUMNS,
        f"{literal(as_of)} AS issued_at",
    )
    forecasts = materialize(forecasts)
    changed_shops = _compute_forecast_checksums(forecasts).join(
        _compute_forecast_checksums(store.read(_TABLE)),
        ["shop_id", "digest"],
        "left_anti",
    )
    with store.batch() as batch:
        batch.upsert(
            _TABLE, forecasts.join(changed_shops, "shop_id", "left_semi"), SHOP
        )
