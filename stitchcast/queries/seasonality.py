"""Queries for donor seasonality and per-shop calibration of seasonal factors."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stitchcast.operators.calibration import calibrate, donor_indices
from stitchcast.operators.factor_documents import parse_documents, read_audit_trail
from stitchcast.operators.factors import describe_factors, explode_factors
from stitchcast.operators.outliers import clip_outliers
from stitchcast.operators.series import build_seasonal_profile
from stitchcast.operators.series_reports import compare_seasonality
from stitchcast.plans import seasonality
from stitchcast.queries.inputs import Inputs, open_store
from stitchcast.scratch import new_scratch_path
from stitchcast.settings import AS_OF


def donor_daily_totals(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export the donor's daily unit totals to the calibration input CSV and read it back."""
    path = export_dir or new_scratch_path(spark, "donor-days")
    seasonality.export_donor_file(Inputs(spark, data_dir)["donor_purchases"], path)
    return seasonality.read_donor_file(spark, path)


def donor_seasonal_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekday and month seasonal indices relative to the donor's daily mean."""
    return donor_indices(Inputs(spark, data_dir).donor()).drop("units")


def donor_outlier_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the donor's daily units to the range [Q1 - 2.5 * IQR, Q3 + 2.5 * IQR]."""
    clipped = clip_outliers(Inputs(spark, data_dir).donor())
    return clipped.withColumnRenamed("clipped_units", "corrected_units")


def donor_sarima_study(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Forecast the donor's last 30 days using SARIMA, with and without outlier clipping."""
    store = open_store(spark, store_dir)
    seasonality.run_donor_study(store, Inputs(spark, data_dir).donor())
    return store.read("donor_study_days").drop("fit_status")


def donor_study_errors(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return holdout errors and fit status for :func:`donor_sarima_study` to evaluate clipping."""
    store = open_store(spark, store_dir)
    seasonality.run_donor_study(store, Inputs(spark, data_dir).donor())
    return store.read("donor_study_errors")


def _calibrate_shops(inputs: Inputs) -> DataFrame:
    shop_ids = inputs["shops"].select("shop_id")
    profiles = shop_ids.join(build_seasonal_profile(inputs.daily()), "shop_id", "left")
    return calibrate(profiles, inputs.donor(), inputs["seasonal_priors"])


def calibrate_indices(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Calibrate each shop's 31 factors, save them as a JSON document, and read them back."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, store_dir)
    seasonality.save_calibration(store, _calibrate_shops(inputs), as_of=as_of)
    saved_factors = parse_documents(
        store.read("factor_documents"), inputs["seasonal_priors"]
    )
    return explode_factors(saved_factors, "shop_id")


def calibration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's scale factor relative to the donor and its calibration sample sizes."""
    return _calibrate_shops(Inputs(spark, data_dir)).selectExpr(
        "shop_id",
        "origin",
        "active_days",
        "months_with_data",
        "active_mean",
        "donor_days",
        "donor_mean",
        "scale_factor",
    )


def load_saved_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each shop's saved factors, using the defaults if its document is missing or corrupt."""
    inputs = Inputs(spark, data_dir)
    factors = parse_documents(inputs["shops"], inputs["seasonal_priors"])
    return explode_factors(factors, "shop_id", "origin").selectExpr(
        "* EXCEPT (origin)", "origin"
    )


def saved_index_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calibration timestamp and sample sizes for each shop's current factors."""
    return read_audit_trail(Inputs(spark, data_dir)["shops"])


def default_factor_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the default factors by kind, each with a description and the matching donor factor."""
    inputs = Inputs(spark, data_dir)
    donor = donor_indices(inputs.donor()).selectExpr(
        "kind", "slot", "factor AS donor_factor"
    )
    factors = describe_factors(inputs["seasonal_priors"]).join(
        donor, ["kind", "slot"], "left"
    )
    return factors.orderBy("kind", "position")


def seasonality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shop's observed weekday and month seasonality with its donor-derived factors."""
    inputs = Inputs(spark, data_dir)
    return compare_seasonality(
        inputs.with_shop_factors(build_seasonal_profile(inputs.daily()))
    )
