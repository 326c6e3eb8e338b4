"""Outlier-resistant scaling of amount and hour: subtract the median, divide by the quartile range.

The anonymous components arrive already centred, so they are left alone.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from paysift.functions.numeric import all_finite, double_sql
from paysift.functions.payments import explode_features, feature_name
from paysift.operators.quantiles import (
    approximate_quantiles,
    exact_quantiles,
    add_cumulative_counts,
    value_counts,
)
from paysift.runtime import materialize, create_small_dataframe
from paysift.schema import CLASSES, FEATURES, LABEL, ClassSizes

SCALED_FEATURES = ("amount", "hour")
QUARTILES = {"q1": 0.25, "center": 0.5, "q3": 0.75}

_BY_FEATURE = ("feature_no",)


@dataclass(frozen=True)
class Scaler:
    """Four fitted numbers, which enter plans as literals. The defaults change nothing."""

    amount_center: float = 0.0
    amount_scale: float = 1.0
    hour_center: float = 0.0
    hour_scale: float = 1.0

    @classmethod
    def from_quartiles(cls, quartiles: Iterable[Row]) -> "Scaler":
        """From the rows of :func:`scaling_quartiles`; a feature without values stays unscaled."""
        fitted = [row for row in quartiles if row.n_values]
        centers = {f"{row.feature}_center": row.center for row in fitted}
        return cls(**centers, **{f"{row.feature}_scale": row.scale for row in fitted})

    def centers_and_scales(self) -> tuple[np.ndarray, np.ndarray]:
        """For all features in training order: what is subtracted, and what is divided by."""
        centers = [getattr(self, f"{feature}_center", 0.0) for feature in FEATURES]
        scales = [getattr(self, f"{feature}_scale", 1.0) for feature in FEATURES]
        return np.array(centers), np.array(scales)

    def features_sql(self) -> list[str]:
        """SQL for all features as a classifier sees them, in training order."""
        return [
            self._scaled_sql(name) if name in SCALED_FEATURES else name
            for name in FEATURES
        ]

    def apply(self, rows: DataFrame) -> DataFrame:
        """Replace ``amount`` and ``hour`` by their scaled values, null where not finite."""
        return rows.withColumns(
            {
                name: F.when(all_finite(name), F.expr(self._scaled_sql(name)))
                for name in SCALED_FEATURES
            }
        )

    def apply_to_matrix(self, features: np.ndarray) -> np.ndarray:
        """Scale a matrix that has one row per feature, inside a task."""
        centers, scales = self.centers_and_scales()
        return (features - centers[:, None]) / scales[:, None]

    def _scaled_sql(self, feature: str) -> str:
        center = getattr(self, f"{feature}_center")
        scale = getattr(self, f"{feature}_scale")
        return f"(({feature} - {double_sql(center)}) / {double_sql(scale)})"


class FeatureValueCounts:
    """How often each amount and hour occurs per class and part, such as a fold or a week.

    One scan of the usable rows then gives the class sizes and the exact scaler of any set of parts.
    ``part`` must be an integer with few values; without it all rows are in part 0.
    """

    def __init__(self, usable: DataFrame, part: Column | None = None):
        part = F.lit(0) if part is None else part
        values = usable.select(
            part.alias("part"), LABEL, explode_features(SCALED_FEATURES)
        )
        self._counts = materialize(value_counts(values, ["part", LABEL, "feature_no"]))
        groups = self._counts.groupBy("part", LABEL).agg(
            F.expr("sum(n) FILTER (WHERE feature_no = 0)"), F.count("*")
        )
        self._sizes: dict[int, dict[int, int]] = defaultdict(dict)
        self._n_counts = 0
        for number, label, size, n_counts in groups.collect():
            self._sizes[number][label] = size
            self._n_counts += n_counts

    @property
    def parts(self) -> list[int]:
        """The parts that have rows, in ascending order."""
        return sorted(self._sizes)

    def sizes(self, parts: Collection[int] | None = None) -> ClassSizes:
        """The class sizes of some parts together, by default of all."""
        chosen = [
            size for part, size in self._sizes.items() if parts is None or part in parts
        ]
        return {label: sum(size.get(label, 0) for size in chosen) for label in CLASSES}

    def scaler(self, parts: Collection[int] | None = None) -> Scaler:
        """The scaler fitted on some parts together, by default on all."""
        counts = (
            self._counts
            if parts is None
            else self._counts.filter(F.col("part").isin(*parts))
        )
        counts = counts.groupBy("feature_no", "value").agg(F.sum("n").alias("n"))
        ranked = add_cumulative_counts(counts, _BY_FEATURE, at_most=self._n_counts)
        return Scaler.from_quartiles(
            _with_scale(exact_quantiles(ranked, _BY_FEATURE, QUARTILES))
        )


def scaling_quartiles(rows: DataFrame, exact: bool = True) -> DataFrame:
    """One row each for amount and hour: ``n_values``, ``q1``, ``center``, ``q3`` and ``scale``.

    Each feature uses all its finite values, whatever else its rows hold.
    """
    values = rows.select(explode_features(SCALED_FEATURES)).filter(all_finite("value"))
    if exact:
        ranked = add_cumulative_counts(value_counts(values, _BY_FEATURE), _BY_FEATURE)
        quartiles = exact_quantiles(ranked, _BY_FEATURE, QUARTILES)
    else:
        quartiles = approximate_quantiles(values, _BY_FEATURE, QUARTILES)
    found = {row.feature: row for row in _with_scale(quartiles)}
    return create_small_dataframe(
        rows.sparkSession,
        [
            found.get(name, (name, 0, None, None, None, None))
            for name in SCALED_FEATURES
        ],
        "feature string, n_values bigint, q1 double, center double, q3 double, scale double",
    )


def _with_scale(quartiles: DataFrame) -> list[Row]:
    """The two features' quartiles by name. A quartile range of 0 gives a scale of 1."""
    scale = F.expr("if(q3 = q1, 1d, q3 - q1) AS scale")
    name = feature_name(columns=SCALED_FEATURES)
    return quartiles.select(name, "n_values", *QUARTILES, scale).collect()
