"""Transfer seasonality from a large retailer (the donor) and calibrate it to small shops.

A shop with a few sales a week has too little data to estimate weekday and month seasonality. It
uses the donor's factors, with monthly corrections where its own sales data supports them.
"""

from pyspark.sql import DataFrame

from stitchcast.functions.arithmetic import ratio, round_half_up, sorted_median
from stitchcast.functions.expressions import exprs, literal, over
from stitchcast.operators.factors import aggregate_factors, with_shared_factors

DEFAULT_SCALE_FACTOR = 0.0000346
"""Typical ratio of shop volume to donor volume, reported when the ratio cannot be computed."""


def count_daily_purchases(purchases: DataFrame) -> DataFrame:
    """Count donor purchases per ``purchase_day`` as ``units``; null dates form their own group."""
    return purchases.groupBy("purchase_day").agg(*exprs("count(*) AS units"))


def donor_series(purchases: DataFrame) -> DataFrame:
    """Return the donor's daily totals. Days without purchases are missing data, not zero-filled."""
    return count_daily_purchases(purchases.filter("purchase_day IS NOT NULL"))


def donor_indices(donor: DataFrame) -> DataFrame:
    """Compute donor day counts, units, daily mean and seasonal ``factor`` per weekday and month."""
    slots = "stack(2, 'weekday', weekday(purchase_day), 'month', month(purchase_day))"
    totals = (
        donor.selectExpr(f"{slots} AS (kind, slot)", "units")
        .repartition("kind")
        .groupBy("kind", "slot")
        .agg(*exprs("count(*) AS n_days", "sum(units) AS units"))
    )
    total_days, total_units = (
        f"double(sum({name}) {over(['kind'])})" for name in ("n_days", "units")
    )
    factor = ratio(f"units * {total_days}", f"n_days * {total_units}")
    return totals.selectExpr(
        "*", "units / n_days AS mean_units", f"{round_half_up(factor, 4)} AS factor"
    )


def calibrate(
    profiles: DataFrame, donor: DataFrame, priors: DataFrame, min_active_days: int = 3
) -> DataFrame:
    """Add calibrated ``factors`` and their supporting statistics to seasonal profiles.

    A month's correction is the series' active-day mean divided by the mean expected from the
    donor's month factor. It is shrunk halfway toward 1 if the month has fewer than
    ``min_active_days`` active days. Months with none are imputed with the median of the others.

    ``origin`` is ``default`` if the donor is empty, ``donor_only`` for a series without sales
    (which keeps the corrections in ``priors``), and ``calibrated`` otherwise.
    """
    summary_expr = f"""struct(
        {aggregate_factors()} AS factors,
        coalesce(sum(IF(kind = 'weekday', n_days, 0)), 0) AS n_days,
        sum(IF(kind = 'weekday', units, 0)) AS units)"""
    donor_summary = donor_indices(donor).coalesce(1).selectExpr(summary_expr)
    raw_correction = ratio(
        "units", "month_active_days[i] * active_mean * donor.factors.month[i]"
    )
    shrunk_corrections = f"""zip_with(
        transform(month_units, (units, i) -> {raw_correction}), month_active_days,
        (observed, days) -> IF(days >= {min_active_days}, observed, (observed + 1) / 2))"""
    correction = round_half_up(f"coalesce(own, {sorted_median('known')}, 1D)", 4)
    factors = f"""IF(origin = 'default', defaults, struct(
        donor.factors.weekday AS weekday,
        donor.factors.month AS month,
        IF(origin = 'calibrated', transform(shrunk, own -> {correction}), defaults.correction)
            AS correction))"""
    origin = """CASE
        WHEN donor.n_days = 0 THEN 'default'
        WHEN active_days > 0 THEN 'calibrated'
        ELSE 'donor_only' END"""
    scale = round_half_up(ratio("active_mean", "donor_mean"), 8)
    return (
        with_shared_factors(profiles, priors, "defaults")
        .withColumn("donor", donor_summary.scalar())
        .selectExpr(
            "*",
            f"{origin} AS origin",
            f"{shrunk_corrections} AS shrunk",
            f"{ratio('donor.units', 'donor.n_days')} AS donor_mean",
        )
        .selectExpr("*", "sort_array(array_compact(shrunk)) AS known")
        .selectExpr(
            "* EXCEPT (defaults, donor, shrunk, known, active_days)",
            f"{factors} AS factors",
            "coalesce(active_days, 0) AS active_days",
            "coalesce(array_size(array_remove(month_active_days, 0)), 0) AS months_with_data",
            "donor.n_days AS donor_days",
            f"coalesce({scale}, {literal(DEFAULT_SCALE_FACTOR)}) AS scale_factor",
        )
    )
