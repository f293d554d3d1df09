"""Robust Mahalanobis distances within groups, with built-in functions only.

Each group gets a minimum-covariance-determinant estimate by concentration steps (Rousseeuw and Van
Driessen, 1999) from two deterministic starts, followed by one reweighting. The identity is added to
every covariance (as in Boudt et al., 2020), so a coordinate that is constant over most of a group
does not make it singular; give coordinates in units of the smallest difference that matters.

No group is ever gathered or sorted. A step sums moments over thin shells of equal distance, and
then takes the nearest shells until they hold the wanted share of the group.
"""

import math
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from stitchcast.functions.expressions import RUNNING_FRAME, array_of, exprs, named, over
from stitchcast.partitioning import salted_lookup
from stitchcast.scratch import materialize

_SHELLS_PER_DOUBLING = 32
_MAX_BROADCAST_GROUPS = 20_000
_MIN_GAIN = 1e-3
_REWEIGHTING_SHARE = 0.975
_FIT = ["group_key", "start", "center", "precision", "log_det"]


def chi_square_cdf(value: float, degrees: int) -> float:
    """The chi-square distribution function, by the series of the incomplete gamma function."""
    shape, half = degrees / 2, value / 2
    powers = (shape + term for term in range(int(value) + 60))
    return sum(math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers)


def chi_square_quantile(share: float, degrees: int) -> float:
    """The squared distance within which that share of a normal population lies."""
    low, high = 0.0, 10.0 * degrees + 100
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, degrees) < share else (low, middle)
        )
    return high


class GroupedMcd:
    """The estimates for rows of a non-null ``group_key`` and a ``point`` of ``size`` doubles.

    ``support`` is the share of a group that an estimate rests on; the rest may be anything. Equal
    points count once, so a mass of copies cannot pass for the norm.
    """

    def __init__(self, points: DataFrame, size: int, support: float = 0.75) -> None:
        if not 0.5 <= support <= 1:
            raise ValueError("support must lie between 0.5 and 1.")
        self._axes = range(size)
        self._pairs = list(combinations_with_replacement(self._axes, 2))
        self._points = materialize(points.select("group_key", "point").distinct())
        moving = materialize(self._starts())
        self._few_groups = moving.count() <= 2 * _MAX_BROADCAST_GROUPS

        shell = f"floor({_SHELLS_PER_DOUBLING} * log2(squared_distance + 1e-6))"
        fit = ["group_key", "start"]
        nearer = f"sum(n) {over(fit, 'shell', RUNNING_FRAME)} - n"
        nearest = f"least(1, greatest(0, (ceil({support} * sum(n) {over(fit)}) - ({nearer})) / n))"
        settled = moving.limit(0)
        while not moving.isEmpty():
            stepped = materialize(self._refit(moving, shell, nearest, support))
            settled = settled.unionByName(
                stepped.filter(f"gain <= {_MIN_GAIN}").select(*_FIT)
            )
            moving = stepped.filter(f"gain > {_MIN_GAIN}").select(*_FIT)

        smallest = (
            "min(struct(round(log_det, 9), start, center, precision, log_det)) AS best"
        )
        best = (
            settled.groupBy("group_key")
            .agg(*exprs(smallest))
            .select("group_key", "best.*")
        )
        is_near = (
            f"int(squared_distance <= {chi_square_quantile(_REWEIGHTING_SHARE, size)})"
        )
        self.fits = materialize(self._refit(best, is_near, "shell", _REWEIGHTING_SHARE))

    def with_distances(self, rows: DataFrame) -> DataFrame:
        """Add each ``point``'s ``squared_distance`` from its group; null for an unknown group."""
        return self._measure(rows, self.fits).select(*rows.columns, "squared_distance")

    def _measure(self, rows: DataFrame, fits: DataFrame) -> DataFrame:
        fits = fits.select(*_FIT)
        if self._few_groups:
            joined = rows.join(broadcast(fits), "group_key", "left")
        else:
            joined = salted_lookup(
                rows, fits, ["group_key"], spread_by=", ".join(rows.columns)
            )
        terms = (
            f"{1 + (i != j)} * precision[{i * len(self._axes) + j}]"
            f" * (point[{i}] - center[{i}]) * (point[{j}] - center[{j}])"
            for i, j in self._pairs
        )
        return joined.selectExpr("*", f"abs({' + '.join(terms)}) AS squared_distance")

    def _moments(self) -> dict[str, str]:
        sums = {f"sum_{i}": f"sum(point[{i}])" for i in self._axes}
        products = {
            f"sum_{i}_{j}": f"sum(point[{i}] * point[{j}])" for i, j in self._pairs
        }
        return {"n": "count(*)", **sums, **products}

    def _starts(self) -> DataFrame:
        """Per group, the classical estimate, and a sphere around the medians.

        Rounding bounds the number of values that an exact median has to hold.
        """
        medians = array_of(f"median(round(point[{i}], 1))" for i in self._axes)
        sums = self._points.groupBy("group_key").agg(
            *exprs(*named(self._moments()), f"{medians} AS medians")
        )
        identity = array_of(f"{int(i == j)}D" for i, j in product(self._axes, repeat=2))
        classical = "struct(0 AS start, center, precision)"
        sphere = f"struct(1 AS start, medians AS center, {identity} AS precision)"
        return self._estimate(sums, 1).selectExpr(
            "group_key",
            f"inline(array({classical}, {sphere}))",
            "double('inf') AS log_det",
        )

    def _refit(
        self, fits: DataFrame, shell: str, weight: str, share: float
    ) -> DataFrame:
        """Estimate anew from the weighted shells around each fit, with the ``gain`` in log det."""
        keys = ["group_key", "start", "log_det_before"]
        moments = self._moments()
        sums = (
            self._measure(self._points, fits)
            .filter("start IS NOT NULL")
            .selectExpr("*", "log_det AS log_det_before", f"{shell} AS shell")
            .groupBy(*keys, "shell")
            .agg(*exprs(*named(moments)))
            .selectExpr("*", f"double({weight}) AS weight")
            .groupBy(*keys)
            .agg(*exprs(*(f"sum(weight * {name}) AS {name}" for name in moments)))
        )
        return self._estimate(sums, share).selectExpr(
            *_FIT, "log_det_before - log_det AS gain"
        )

    def _estimate(self, sums: DataFrame, share: float) -> DataFrame:
        """Add ``center``, ``precision`` and ``log_det`` to the moments of a group's central share.

        The covariance is scaled up to what the whole of a normal population would have, and is
        inverted by Gauss-Jordan elimination, whose pivots multiply to the determinant.
        """
        size = len(self._axes)
        scale = share / chi_square_cdf(chi_square_quantile(share, size), size + 2)
        covariance = array_of(
            f"{scale}D * (sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / n) / n + {int(i == j)}"
            for i, j in product(self._axes, repeat=2)
        )
        row = f"int(at div {size})"
        column = f"at % {size}"
        pivot = f"state.cells[k * {size + 1}]"
        across = f"state.cells[{row} * {size} + k] * state.cells[k * {size} + {column}]"
        cell = f"""CASE WHEN {row} = k AND {column} = k THEN 1 / {pivot}
            WHEN {row} = k THEN cell / {pivot} WHEN {column} = k THEN -cell / {pivot}
            ELSE cell - {across} / {pivot} END"""
        inverse = f"""aggregate(
            sequence(0, {size - 1}), struct(covariance AS cells, 0D AS log_det),
            (state, k) -> struct(transform(state.cells, (cell, at) -> {cell}) AS cells,
                state.log_det + ln({pivot}) AS log_det))"""
        center = array_of(f"sum_{i} / n" for i in self._axes)
        return (
            sums.selectExpr("*", f"{center} AS center", f"{covariance} AS covariance")
            .selectExpr("*", f"{inverse} AS inverse")
            .selectExpr("*", "inverse.cells AS precision", "inverse.log_det AS log_det")
        )
